"""Reference DuckDB SQL for the mart queries, computed directly from the source records without the vault layer."""

from __future__ import annotations

from tallyhouse.plans.intake.sql import (
    AMOUNT_FIELDS,
    COUNTRY_NAME,
    MARGIN,
    NET_REVENUE,
    NORMALIZED_CURRENCY,
    GROSS_PROFIT,
    TYPED_RECORDS,
    build_select_list,
    rounded_quotient,
)
from tallyhouse.plans.vault.sql import with_hub_ids

_SALE_KEY_COLUMNS = [
    "order_number",
    "order_item",
    "order_date",
    "customer_id",
    "product_id",
    "prod_cat",
    "sales_org",
]
_HAS_COMPLETE_KEY = " AND ".join(
    f"{column} IS NOT NULL" for column in _SALE_KEY_COLUMNS
)


def _build_mart_ctes(source: str, dedup_order_by: str) -> str:
    """Build the CTEs for the sales, their deduplicated amounts and the resulting facts."""
    return f"""
WITH records AS MATERIALIZED {with_hub_ids(source)},
sales AS (SELECT DISTINCT {", ".join(_SALE_KEY_COLUMNS)}, id_date, id_customer, id_product, id_salesorg FROM records),
countries AS (
    SELECT DISTINCT sales_org, key_country AS country_code, id_country FROM records WHERE key_country IS NOT NULL
),
amounts AS (
    SELECT order_number, order_item, sales_quantity, unit_of_measure, {NORMALIZED_CURRENCY} AS currency,
           {build_select_list({name: f"coalesce({name}, 0)" for name in AMOUNT_FIELDS})},
           round({NET_REVENUE}, 2) AS net, round({GROSS_PROFIT}, 2) AS profit, {MARGIN} AS margin
    FROM records QUALIFY row_number() OVER (PARTITION BY order_number, order_item ORDER BY {dedup_order_by}) = 1
),
facts AS (
    SELECT *, year(order_date) AS year
    FROM sales JOIN countries USING (sales_org) JOIN amounts USING (order_number, order_item)
    WHERE {_HAS_COMPLETE_KEY} AND coalesce(abs(margin), 0) <= 999.99
)
"""


MART_CTES = _build_mart_ctes("order_lines", "load_date DESC, row_num")

MART_REFRESH = f"""{MART_CTES}
SELECT row_number() OVER (
           ORDER BY order_number, order_item, id_date, id_customer, id_product, id_salesorg, id_country) AS sales_key,
       id_date AS date_key, id_customer AS customer_key, id_product AS product_key, id_salesorg AS sales_org_key,
       id_country AS country_key, order_number, order_item, coalesce(sales_quantity, 0) AS sales_quantity,
       coalesce(unit_of_measure, 'ST') AS unit_of_measure, revenue, discount, revenue_usd, discount_usd, costs_usd,
       coalesce(currency, 'EUR') AS currency, revenue - discount AS net_revenue, net AS net_revenue_usd,
       profit AS gross_profit, margin AS gross_profit_margin
FROM facts
"""

EXPORT_TO_REPORT = f"""{_build_mart_ctes(TYPED_RECORDS, "file_name, row_num")}
SELECT year, country_code, count(*) AS transactions, sum(net) AS net_revenue_usd, sum(profit) AS gross_profit
FROM facts GROUP BY ALL
"""

MART_ROW_COUNTS = f"""{MART_CTES}
UNPIVOT (
    SELECT count(DISTINCT order_date) AS "DimDate", count(DISTINCT key_country) AS "DimCountry",
           count(DISTINCT sales_org) AS "DimSalesOrg", count(DISTINCT customer_id) AS "DimCustomer",
           count(DISTINCT product_id) FILTER (prod_cat IS NOT NULL) AS "DimProduct",
           (SELECT count(*) FROM facts) AS "FactSales"
    FROM records
) ON COLUMNS(*) INTO NAME dimension VALUE record_count
"""

FACT_TOTALS = f"""{MART_CTES}
SELECT count(*) AS total_transactions, sum(coalesce(sales_quantity, 0))::BIGINT AS total_quantity,
       sum(net) AS total_net_revenue_usd, sum(profit) AS total_gross_profit,
       {rounded_quotient("sum(margin)", "nullif(count(margin), 0)", 2)} AS avg_gross_profit_margin
FROM facts
"""

SALES_BY_YEAR_COUNTRY = f"""{MART_CTES}
SELECT year, {COUNTRY_NAME} AS country_name, count(*) AS transactions, sum(net) AS total_revenue,
       sum(profit) AS total_profit
FROM facts GROUP BY ALL ORDER BY year, total_revenue DESC, country_name
"""

YEARLY_SUMMARY = f"""{MART_CTES}
SELECT year, count(*) AS transactions, sum(net) AS net_revenue_usd, sum(profit) AS gross_profit
FROM facts GROUP BY year ORDER BY year
"""

MONTHLY_TREND = f"""{MART_CTES}
SELECT year, month(order_date) AS month, rpad(monthname(order_date), 9, ' ') AS month_name,
       count(*) AS transactions, sum(net) AS revenue, avg(margin)::DOUBLE AS avg_margin
FROM facts GROUP BY ALL ORDER BY year, month
"""

MART_DIM_PRODUCT = """
WITH products AS (
    SELECT row_number() OVER (ORDER BY product_id) AS product_key, product_id, min(prod_cat) AS prod_cat,
           first(prod_descr ORDER BY load_date DESC, row_num) AS prod_descr,
           first(division ORDER BY load_date DESC, row_num) AS division
    FROM order_lines WHERE product_id IS NOT NULL GROUP BY product_id
),
categories AS (
    SELECT prod_cat, first(cat_descr ORDER BY load_date DESC, row_num) AS cat_descr FROM order_lines GROUP BY prod_cat
)
SELECT product_key, product_id, coalesce(prod_descr, 'Unknown') AS product_name, prod_cat AS product_category_id,
       coalesce(cat_descr, 'Unknown') AS product_category_name, coalesce(division, 'Unknown') AS division
FROM products JOIN categories USING (prod_cat)
"""

TOP_PRODUCTS = f"""{MART_CTES}
SELECT product_name, product_category_name, count(*) AS units_sold, sum(net) AS total_revenue
FROM facts JOIN ({MART_DIM_PRODUCT}) USING (product_id)
GROUP BY ALL ORDER BY total_revenue DESC, product_name, product_category_name LIMIT 10
"""

MART_FACT_REJECTS = f"""{MART_CTES}
SELECT {", ".join(_SALE_KEY_COLUMNS)},
       CASE WHEN NOT ({_HAS_COMPLETE_KEY}) THEN 'missing_key' WHEN placed IS NULL THEN 'no_country'
            WHEN abs(margin) > 999.99 THEN 'margin_overflow' END AS reason,
       net AS net_revenue_usd
FROM sales
LEFT JOIN amounts USING (order_number, order_item)
LEFT JOIN (SELECT DISTINCT sales_org, true AS placed FROM countries) USING (sales_org)
WHERE reason IS NOT NULL
"""

MART_DIM_DATE = """
SELECT row_number() OVER (ORDER BY order_date) AS date_key, order_date AS calendar_date, year(order_date) AS year,
       month(order_date) AS month, day(order_date) AS day, quarter(order_date) AS quarter,
       rpad(monthname(order_date), 9, ' ') AS month_name, dayofweek(order_date) AS day_of_week,
       rpad(dayname(order_date), 9, ' ') AS day_name, isodow(order_date) >= 6 AS is_weekend
FROM order_lines WHERE order_date IS NOT NULL GROUP BY order_date
"""

MART_DIM_COUNTRY_ORG = f"""
WITH records AS (SELECT *, key_country AS country_code FROM {with_hub_ids("order_lines")})
SELECT 'DimCountry' AS dimension, id_country AS member_key, country_code AS code, {COUNTRY_NAME} AS name
FROM records WHERE id_country > 0
UNION SELECT 'DimSalesOrg', id_salesorg, sales_org, NULL FROM records WHERE id_salesorg > 0
"""

MART_DIM_CUSTOMER = """
SELECT hub_customer_id AS customer_key, customer_id::VARCHAR AS customer_id,
       coalesce(cust_descr, 'Unknown') AS customer_name, coalesce(city, 'Unknown') AS city
FROM stored_customer_hub LEFT JOIN stored_customer_sat s USING (hub_customer_id)
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY hub_customer_id ORDER BY s.load_date DESC) = 1
"""

_PRE_UPDATE_CTES = _build_mart_ctes(
    "(FROM order_lines WHERE load_date < '2023-07-01')", "load_date DESC, row_num"
)

# Each fact's change type after an update. Sales keys are excluded because new facts may be assigned them in any order.
FACT_CHANGES = f"""
SELECT {", ".join(_SALE_KEY_COLUMNS)}, country_code AS country,
       CASE WHEN old.net IS NULL THEN 'inserted' WHEN new.net IS NULL THEN 'deleted'
            WHEN (old.net, old.profit) != (new.net, new.profit) THEN 'updated' ELSE 'kept' END AS change,
       new.net AS net_revenue_usd, new.profit AS gross_profit
FROM ({_PRE_UPDATE_CTES} FROM facts) AS old FULL JOIN ({MART_CTES} FROM facts) AS new
USING ({", ".join(_SALE_KEY_COLUMNS)}, country_code)
"""

MART_PERIOD_SALES = """
WITH days AS (
    SELECT date_key, first(calendar_date ORDER BY row_id) AS fact_day
    FROM stored_mart WHERE table_name = 'DimDate' GROUP BY date_key
),
facts AS (
    SELECT *, unnest([if(year(fact_day) = 2022, 'year', NULL),
                      if(fact_day BETWEEN '2019-11-15' AND '2020-02-29', 'winter', NULL),
                      if(fact_day BETWEEN '2023-06-05' AND '2023-06-11', 'week', NULL), 'all']) AS period
    FROM stored_mart LEFT JOIN days USING (date_key) WHERE table_name = 'FactSales'
),
members AS (
    SELECT *, unnest(['product', 'customer', 'country']) AS dimension,
           unnest([product_key, customer_key, country_key]) AS member_key
    FROM facts WHERE period IS NOT NULL
)
SELECT period, dimension, member_key, count(*) AS transactions,
       sum(coalesce(sales_quantity, 0))::BIGINT AS sales_quantity,
       sum(coalesce(net_revenue_usd, 0)) AS net_revenue_usd, sum(coalesce(gross_profit, 0)) AS gross_profit
FROM members GROUP BY period, dimension, member_key
"""


def _build_deduplicated_dimension_join(table: str, key: str, attribute: str) -> str:
    return f"""LEFT JOIN (SELECT {key}, first({attribute} ORDER BY row_id) AS {attribute}
           FROM stored_mart WHERE table_name = '{table}' GROUP BY {key}) AS {table} USING ({key})"""


MART_ORDER_LOOKUP = f"""
WITH facts AS (FROM stored_mart WHERE table_name = 'FactSales' AND order_number IS NOT NULL),
largest AS (SELECT order_number FROM facts GROUP BY order_number ORDER BY count(*) DESC, order_number LIMIT 1),
found AS (
    SELECT 'lowest' AS lookup, * FROM facts WHERE order_number = (SELECT min(order_number) FROM facts)
    UNION ALL SELECT 'highest', * FROM facts WHERE order_number = (SELECT max(order_number) FROM facts)
    UNION ALL SELECT 'largest', * FROM facts WHERE order_number = (FROM largest)
    UNION ALL SELECT 'line', * FROM facts WHERE order_number = (FROM largest) AND order_item = 20
)
SELECT lookup, row_id, sales_key, order_number, order_item, DimDate.calendar_date, DimCustomer.customer_name,
       DimProduct.product_name, DimSalesOrg.sales_org_id, DimCountry.country_code,
       sales_quantity, net_revenue_usd, gross_profit
FROM found
{_build_deduplicated_dimension_join("DimDate", "date_key", "calendar_date")}
{_build_deduplicated_dimension_join("DimCustomer", "customer_key", "customer_name")}
{_build_deduplicated_dimension_join("DimProduct", "product_key", "product_name")}
{_build_deduplicated_dimension_join("DimSalesOrg", "sales_org_key", "sales_org_id")}
{_build_deduplicated_dimension_join("DimCountry", "country_key", "country_code")}
"""
