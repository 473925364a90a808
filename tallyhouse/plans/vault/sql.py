"""DuckDB SQL equivalents of the vault queries."""

from __future__ import annotations

from tallyhouse.plans.intake.sql import (
    COUNTRY_NAME,
    NORMALIZED_COUNTRY,
    NORMALIZED_CURRENCY,
    TYPED_RECORDS,
    build_select_list,
)

# SQL expression for each hub's business key as a string.
_HUB_KEY_EXPRS = {
    "country": NORMALIZED_COUNTRY,
    "customer": "customer_id::VARCHAR",
    "date": "strftime(order_date, '%Y%m%d')",
    "factsales": "order_number || '-' || order_item",
    "product": "product_id",
    "productcategory": "prod_cat",
    "salesorg": "sales_org",
}
_PAIR_LINKS = {
    "linkcustomercountry": ["customer", "country"],
    "linkproductproductcategory": ["product", "productcategory"],
    "linksalesorgcountry": ["salesorg", "country"],
}
_LINKS = _PAIR_LINKS | {
    "linkfactsales": [hub for hub in _HUB_KEY_EXPRS if hub != "country"]
}
_SALES_LINK_COLUMNS = """id_product AS hub_product_id, id_customer AS hub_customer_id, id_date AS hub_date_id,
    id_factsales AS hub_fact_sales_id, id_productcategory AS hub_product_category_id, id_salesorg AS hub_sales_org_id"""


def with_hub_ids(source: str, load_expr: str = "1") -> str:
    """Return a subquery that adds ``key_<hub>`` and ``id_<hub>`` columns. Keys from earlier loads get lower ids."""
    key_exprs = {f"key_{hub}": key_expr for hub, key_expr in _HUB_KEY_EXPRS.items()}
    first_load_exprs = {
        f"since_{hub}": f"min(load) OVER (PARTITION BY key_{hub})"
        for hub in _HUB_KEY_EXPRS
    }
    id_exprs = {
        f"id_{hub}": f"if(key_{hub} IS NULL, 0, dense_rank() OVER (ORDER BY key_{hub} IS NULL, since_{hub}, key_{hub}))"
        for hub in _HUB_KEY_EXPRS
    }
    keyed_sql = (
        f"SELECT *, {load_expr} AS load, {build_select_list(key_exprs)} FROM {source}"
    )
    return f"(SELECT *, {build_select_list(id_exprs)} FROM (SELECT *, {build_select_list(first_load_exprs)} FROM ({keyed_sql})))"


def _control_totals_sql(source: str, sat_version_expr: str) -> str:
    tables = [
        *(("Hubs", f"hub{hub}", [hub], "NULL") for hub in _HUB_KEY_EXPRS),
        *(("Links", name, hubs, "NULL") for name, hubs in _LINKS.items()),
        *(("Sats", f"sat{hub}", [hub], sat_version_expr) for hub in _HUB_KEY_EXPRS),
    ]
    table_queries = [
        f"""SELECT '{layer}' AS layer, '{name}' AS table_name, count(*) AS row_count,
                   coalesce(sum({" + ".join(f"id_{hub}" for hub in hubs)}), 0)::DECIMAL(38, 0) AS id_sum
            FROM (SELECT DISTINCT {", ".join(f"id_{hub}" for hub in hubs)}, {version_expr} FROM resolved)"""
        for layer, name, hubs, version_expr in tables
    ]
    return f"WITH resolved AS MATERIALIZED {with_hub_ids(source)} {' UNION ALL '.join(table_queries)}"


_RESOLVED_CTE = f"WITH resolved AS {with_hub_ids('order_lines')}"

VAULT_LOAD = _control_totals_sql(TYPED_RECORDS, "NULL")

VAULT_LOAD_SUMMARY = f"""
SELECT layer, sum(row_count)::BIGINT AS row_count, count(*) AS tables FROM ({VAULT_LOAD}) GROUP BY layer
"""

DATABASE_EXPORT = f"SELECT layer, table_name, row_count FROM ({_control_totals_sql('order_lines', 'load_date')})"

VAULT_APPEND = f"""
SELECT {_SALES_LINK_COLUMNS}, min(load) AS first_load
FROM {with_hub_ids("order_lines", "if(load_date < DATE '2020-01-01', 1, 2)")} GROUP BY ALL
"""

VAULT_HUBS = _RESOLVED_CTE + " UNION ".join(
    f"SELECT '{hub}' AS hub, id_{hub} AS hub_id, key_{hub} AS business_key FROM resolved"
    for hub in _HUB_KEY_EXPRS
    if hub != "factsales"
)

VAULT_HUB_ORDER_LINE = f"""{_RESOLVED_CTE}
SELECT DISTINCT id_factsales AS hub_fact_sales_id, if(id_factsales > 0, order_number, NULL) AS order_number,
       if(id_factsales > 0, order_item, NULL) AS order_item
FROM resolved
"""

VAULT_PAIR_LINKS = _RESOLVED_CTE + " UNION ".join(
    f"SELECT '{name}' AS link, id_{left} AS left_id, id_{right} AS right_id FROM resolved"
    for name, (left, right) in _PAIR_LINKS.items()
)

VAULT_LINK_SALES = (
    f"{_RESOLVED_CTE} SELECT DISTINCT {_SALES_LINK_COLUMNS} FROM resolved"
)

VAULT_DESCRIPTIVE_SATELLITES = f"""{_RESOLVED_CTE}
SELECT 'satcustomer' AS satellite, load_date, id_customer AS hub_id, cust_descr AS description, city AS detail
FROM resolved
UNION SELECT 'satproduct', load_date, id_product, prod_descr, division FROM resolved
UNION SELECT 'satproductcategory', load_date, id_productcategory, cat_descr, NULL FROM resolved
UNION SELECT 'satcountry', load_date, id_country, {COUNTRY_NAME}, NULL
      FROM (SELECT *, key_country AS country_code FROM resolved)
"""

VAULT_SAT_DATE = f"""{_RESOLVED_CTE}
SELECT DISTINCT id_date AS hub_date_id, load_date, year(order_date) AS year, month(order_date) AS month,
       day(order_date) AS day
FROM resolved
"""

VAULT_SAT_SALES_ORG = f"{_RESOLVED_CTE} SELECT DISTINCT id_salesorg AS hub_sales_org_id, load_date FROM resolved"

VAULT_SAT_SALES = f"""{_RESOLVED_CTE}
SELECT load_date, id_factsales AS hub_fact_sales_id, sales_quantity, unit_of_measure, revenue_usd, discount_usd,
       costs_usd, revenue, discount, {NORMALIZED_CURRENCY} AS currency
FROM resolved
"""

VAULT_HUB_MERGE = """
SELECT hub_customer_id, load_date, source_system, customer_id, false AS inserted FROM stored_customer_hub
UNION ALL
SELECT (SELECT greatest(max(hub_customer_id), 0) FROM stored_customer_hub)
       + row_number() OVER (ORDER BY min(load_date), customer_id::VARCHAR),
       min(load_date), 'order_lines', customer_id, true
FROM order_lines ANTI JOIN stored_customer_hub USING (customer_id)
WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

CUSTOMER_IDS = "(SELECT customer_id, min(hub_customer_id) AS hub_customer_id FROM stored_customer_hub GROUP BY ALL)"

VAULT_SATELLITE_MERGE = f"""
WITH offered AS (
    SELECT hub_customer_id, load_date, cust_descr, city FROM order_lines JOIN {CUSTOMER_IDS} USING (customer_id)
    QUALIFY row_number() OVER (PARTITION BY customer_id, load_date ORDER BY row_num) = 1
),
merged AS (
    SELECT hub_customer_id, load_date, cust_descr, city, false AS inserted FROM stored_customer_sat
    UNION ALL
    SELECT *, true FROM offered ANTI JOIN stored_customer_sat USING (hub_customer_id, load_date)
)
SELECT *, row_number() OVER history = 1 OR cust_descr IS DISTINCT FROM lag(cust_descr) OVER history
          OR city IS DISTINCT FROM lag(city) OVER history AS changed
FROM merged WINDOW history AS (PARTITION BY hub_customer_id ORDER BY load_date)
"""
