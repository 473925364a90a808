"""DuckDB SQL equivalents of the data quality checks."""

from __future__ import annotations

from tallyhouse.plans.intake.sql import (
    AMOUNT_FIELDS,
    CURRENT_LINES,
    FIELDS,
    NET_REVENUE,
    NORMALIZED_COUNTRY,
    NORMALIZED_CURRENCY,
    amount,
    integer,
    trim_to_null,
    rounded_quotient,
    strict_date,
)
from tallyhouse.plans.mart.sql import MART_CTES

CHECK_UNIQUE = """
SELECT order_number, order_item, count(*) AS records FROM order_lines
WHERE order_number IS NOT NULL AND order_item IS NOT NULL GROUP BY ALL HAVING records > 1
"""

CHECK_SATELLITE_KEYS = """
WITH offered(satellite, load_date, business_key) AS (
    SELECT DISTINCT 'satcustomer', load_date, customer_id::VARCHAR, cust_descr, city FROM order_lines
    UNION ALL SELECT DISTINCT 'satproduct', load_date, product_id, prod_descr, division FROM order_lines
    UNION ALL SELECT DISTINCT 'satproductcategory', load_date, prod_cat, cat_descr, NULL FROM order_lines
    UNION ALL SELECT 'satfactsales', load_date, order_number || '-' || order_item, NULL, NULL FROM order_lines
)
SELECT satellite, load_date, business_key, count(*) AS offered_rows FROM offered GROUP BY ALL HAVING offered_rows > 1
"""

CHECK_FOREIGN_KEYS = """
WITH orphans(child_table, missing_key) AS (
    SELECT 'order_lines', customer_id FROM order_lines ANTI JOIN stored_customer_hub USING (customer_id)
    UNION ALL SELECT 'stored_facts', customer_id FROM stored_facts ANTI JOIN stored_customer_hub USING (customer_id)
    UNION ALL SELECT 'stored_customer_sat', hub_customer_id
              FROM stored_customer_sat ANTI JOIN stored_customer_hub USING (hub_customer_id)
    UNION ALL SELECT 'diagnosis_groups', chapter FROM diagnosis_groups ANTI JOIN diagnosis_chapters USING (chapter)
)
SELECT child_table, missing_key, count(*) AS child_rows FROM orphans WHERE missing_key IS NOT NULL GROUP BY ALL
"""

CHECK_COLUMN_DOMAINS = f"""
WITH cells AS (
    SELECT row_num, unnest({FIELDS}) AS column_name, unnest([{", ".join(FIELDS)}]) AS raw_value FROM export_records
),
read AS (
    SELECT *, {trim_to_null("raw_value")} AS text, {integer("raw_value")} AS whole, {amount("raw_value")} AS money,
           {strict_date("raw_value")} AS day
    FROM cells
)
SELECT row_num, column_name, CASE
    WHEN text IS NULL THEN if(column_name IN ('order_number', 'order_item', 'order_date', 'customer_id',
                                              'product_id', 'prod_cat', 'sales_org', 'country'), 'missing', NULL)
    WHEN column_name IN ('order_number', 'order_item', 'customer_id', 'sales_quantity') AND whole IS NULL
      OR column_name IN {AMOUNT_FIELDS} AND money IS NULL
      OR column_name = 'order_date' AND day IS NULL THEN 'unreadable'
    WHEN column_name IN ('order_item', 'sales_quantity') AND whole NOT BETWEEN -2147483648 AND 2147483647
      OR column_name IN {AMOUNT_FIELDS} AND abs(money) >= 9999999999999.995 THEN 'out_of_range'
    WHEN column_name IN ('country', 'currency', 'unit_of_measure') AND length(text) > 10
      OR column_name IN ('sales_org', 'product_id', 'prod_cat', 'division') AND length(text) > 50
      OR column_name IN ('city', 'cat_descr') AND length(text) > 100
      OR column_name IN ('cust_descr', 'prod_descr') AND length(text) > 254 THEN 'too_long'
    END AS rule, raw_value
FROM read WHERE rule IS NOT NULL
"""

CUSTOMER_DELETE_RESTRICT = """
SELECT *, satellite_rows + fact_rows + incoming_rows = 0 AS deletable FROM (
    SELECT hub_customer_id, customer_id,
           (SELECT count(*) FROM stored_customer_sat s WHERE s.hub_customer_id = h.hub_customer_id) AS satellite_rows,
           (SELECT count(*) FROM stored_facts f WHERE f.customer_id = h.customer_id) AS fact_rows,
           (SELECT count(*) FROM order_lines l WHERE l.customer_id = h.customer_id) AS incoming_rows
    FROM stored_customer_hub h
)
"""

DELIVERY_QUALITY_SCORECARD = f"""
WITH classed AS (
    SELECT load_date, order_date, CASE
        WHEN order_number IS NULL OR order_item IS NULL THEN 'keyless'
        WHEN row_number() OVER (PARTITION BY order_number, order_item ORDER BY load_date, row_num) = 1 THEN 'new'
        WHEN row_number() OVER (PARTITION BY {", ".join(FIELDS)} ORDER BY load_date, row_num) > 1 THEN 'repeat'
        ELSE 'correction' END AS class
    FROM order_lines
)
SELECT load_date, count(*) AS records, count(*) FILTER (class = 'keyless') AS keyless,
       count(*) FILTER (class = 'new') AS new_lines, count(*) FILTER (class = 'repeat') AS repeats,
       count(*) FILTER (class = 'correction') AS corrections,
       count(*) FILTER (order_date < date_trunc('month', load_date) - INTERVAL 1 MONTH) AS late,
       count(*) FILTER (order_date > load_date) AS future
FROM classed GROUP BY load_date
"""

EXCHANGE_RATE_OUTLIERS = f"""
WITH rates AS (
    SELECT row_num, date_trunc('month', order_date) AS month,
           CASE {NORMALIZED_CURRENCY} WHEN '$' THEN 'USD' WHEN '£' THEN 'GBP' ELSE {NORMALIZED_CURRENCY} END AS currency,
           {rounded_quotient("revenue_usd", "revenue", 6)} AS rate
    FROM order_lines
    WHERE order_date IS NOT NULL AND currency IS NOT NULL AND revenue_usd IS NOT NULL AND revenue <> 0
),
usual AS (
    SELECT currency, month, list(rate ORDER BY rate)[(count(*) + 1) // 2] AS usual_rate
    FROM rates GROUP BY currency, month
)
SELECT row_num, currency, rate, usual_rate FROM rates JOIN usual USING (currency, month)
WHERE abs(rate - usual_rate) * 10 > abs(usual_rate)
"""

LAYER_RECONCILIATION = f"""{MART_CTES},
held(layer, order_date, net) AS (
    SELECT 'mart', order_date, net FROM facts
    UNION ALL SELECT 'source', order_date, {NET_REVENUE} FROM records
    UNION ALL SELECT 'vault', order_date, {NET_REVENUE} FROM records
              QUALIFY row_number() OVER (PARTITION BY key_factsales ORDER BY load_date DESC, row_num) = 1
    UNION ALL SELECT 'warehouse', order_date, {NET_REVENUE} FROM records WHERE order_item IS NOT NULL
              QUALIFY row_number() OVER (PARTITION BY order_number, order_item ORDER BY load_date, row_num) = 1
)
SELECT layer, year(order_date) AS year, count(*) AS line_count, sum(net) AS net_revenue_usd FROM held GROUP BY ALL
"""

COUNTRY_FANOUT_AUDIT = f"""
WITH organisations AS (
    SELECT sales_org, list_sort(list_distinct(list({NORMALIZED_COUNTRY}))) AS countries
    FROM order_lines WHERE sales_org IS NOT NULL GROUP BY sales_org
)
SELECT sales_org, countries, count(net) AS line_count, coalesce(sum(net), 0) AS net_revenue_usd,
       net_revenue_usd * (len(countries) - 1) AS overstated_usd
FROM organisations LEFT JOIN {CURRENT_LINES} USING (sales_org) GROUP BY sales_org, countries
"""
