"""DuckDB SQL equivalents of the profiling queries."""

from __future__ import annotations

from tallyhouse.plans.intake.sql import (
    FIELDS,
    FILE_RECORDS,
    amount,
    integer,
    loose_date,
    unmarked,
)

PREVIEW_ROWS = f"""
SELECT file_name, row_num, {", ".join(FIELDS)} FROM {FILE_RECORDS}
WHERE field_count <= 21 ORDER BY file_name, row_num LIMIT 5
"""

SOURCE_PROFILE = f"""
WITH cells AS (
    SELECT unnest({FIELDS}) AS field, unnest([{", ".join(map(unmarked, FIELDS))}]) AS value
    FROM {FILE_RECORDS} WHERE field_count <= 21
),
read AS (
    SELECT *, {integer("value")} AS whole, {amount("value")} AS money, {loose_date("value")} AS day FROM cells
)
SELECT position, column_name,
       CASE WHEN column_name = 'order_date' THEN 'date' WHEN count(value) = 0 THEN 'text'
            WHEN count(whole) = count(value) THEN 'integer' WHEN count(money) = count(value) THEN 'decimal'
            ELSE 'text' END AS inferred_type,
       count(value) AS non_null,
       if(column_name = 'order_date', count(day), count(*) FILTER (whole IS NOT NULL OR money IS NOT NULL)) AS readable,
       count(field) AS records
FROM (SELECT unnest(range(1, 22)) AS position, unnest({FIELDS}) AS column_name) LEFT JOIN read ON field = column_name
GROUP BY position, column_name
"""

_COMBINATIONS = """(
    SELECT 'name_city_org' AS combination, NULL::BIGINT AS customer_id, cust_descr, city, sales_org, row_num,
           cust_descr || city || sales_org IS NOT NULL AS complete
    FROM order_lines
    UNION ALL
    SELECT 'customer_name', customer_id, cust_descr, NULL, NULL, row_num, customer_id || cust_descr IS NOT NULL
    FROM order_lines
)"""

DISTINCT_COMBINATIONS = f"""
SELECT combination, row_number() OVER (PARTITION BY combination ORDER BY min(row_num)) AS position,
       customer_id, cust_descr, city, sales_org, min(row_num) AS first_row_num,
       count(*) OVER (PARTITION BY combination) AS distinct_total
FROM {_COMBINATIONS} GROUP BY combination, customer_id, cust_descr, city, sales_org
"""

COMBINATION_FREQUENCIES = f"""
SELECT combination,
       row_number() OVER (
           PARTITION BY combination ORDER BY count(*) DESC, customer_id, cust_descr, city, sales_org) AS position,
       customer_id, cust_descr, city, sales_org, count(*) AS frequency
FROM {_COMBINATIONS} WHERE complete GROUP BY combination, customer_id, cust_descr, city, sales_org
QUALIFY position <= 20
"""

DIVISIONS_PER_PRODUCT = """
SELECT row_number() OVER (ORDER BY count(DISTINCT division) DESC, product_id) AS position, product_id,
       count(DISTINCT division) AS divisions
FROM order_lines WHERE product_id IS NOT NULL GROUP BY product_id QUALIFY position <= 20
"""

DEPENDENCY_VIOLATIONS = """
WITH pairs(key_column, attribute, key_value, value) AS (
    SELECT 'product_id', 'division', product_id, division FROM order_lines
    UNION ALL SELECT 'product_id', 'prod_cat', product_id, prod_cat FROM order_lines
    UNION ALL SELECT 'prod_cat', 'cat_descr', prod_cat, cat_descr FROM order_lines
    UNION ALL SELECT 'customer_id', 'cust_descr', customer_id::VARCHAR, cust_descr FROM order_lines
    UNION ALL SELECT 'customer_id', 'city', customer_id::VARCHAR, city FROM order_lines
    UNION ALL SELECT 'customer_id', 'sales_org', customer_id::VARCHAR, sales_org FROM order_lines
),
counted AS (SELECT *, count(*) AS n FROM pairs WHERE key_value IS NOT NULL AND value IS NOT NULL GROUP BY ALL)
SELECT key_column, attribute, key_value, count(*) AS value_count, first(value ORDER BY n DESC, value) AS usual_value,
       (sum(n) - max(n))::BIGINT AS other_rows
FROM counted GROUP BY ALL HAVING value_count > 1
"""

APPROX_FREQUENT_COMBINATIONS = """
SELECT customer_id, product_id, count(*) AS approx_frequency, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM order_lines WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY customer_id, product_id QUALIFY approx_frequency * 1000 >= total_rows
"""
