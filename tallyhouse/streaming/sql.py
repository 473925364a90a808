"""DuckDB batch queries that define the expected final output of each streaming pipeline."""

from __future__ import annotations

from tallyhouse.plans.intake.sql import CURRENT_LINES, PARSED_NUMBERS, trim
from tallyhouse.plans.warehouse.sql import DELIVERY_CTES

_INVALID_NUMBER_CONDITION = " OR ".join(
    f"({trim(f'raw_{name}')} <> '' AND {name} IS NULL)" for name in PARSED_NUMBERS
)

STREAM_VALIDATION = f"""{DELIVERY_CTES},
met AS (
    SELECT load_date,
           if({trim("raw_currency")} IN ('€', '$', '£'), ['currency_repaired'], [])
           || if({trim("raw_country")} IN ('GER', 'USA', 'UK', 'FRA'), ['country_repaired'], [])
           || if('' IN ({trim("raw_order_number")}, {trim("raw_customer_id")}, raw_order_item, raw_country),
                 ['missing'], [])
           || if(order_date IS NULL, ['bad_date'], [])
           || if({_INVALID_NUMBER_CONDITION}, ['bad_number'], [])
           || if(length(currency) <> 3 OR length(country) <> 2, ['bad_code'], []) AS rules
    FROM cleaned
)
SELECT load_date, rule, count(*) AS records
FROM (SELECT load_date, unnest(if(len(rules) = 0, ['clean'], rules)) AS rule FROM met) GROUP BY ALL
"""

STREAM_WAREHOUSE_LOAD = f"""{DELIVERY_CTES}
SELECT f.line_key, f.row_num, f.product_id, f.customer_id, f.date_id, f.sales_quantity, f.revenue_usd,
       o.sales_org AS sales_org_id
FROM facts f LEFT JOIN order_heads o ON o.order_number = f.order_number
"""

STREAM_MONTHLY_REVENUE = f"""
SELECT year, month, sales_org, count(*) AS transactions, sum(net) AS net_revenue_usd, sum(profit) AS gross_profit
FROM {CURRENT_LINES} WHERE order_date IS NOT NULL GROUP BY ALL
"""

# Surrogate keys are excluded because their assignment depends on arrival order.
CUSTOMER_VERSIONS = """
SELECT customer_id, load_date, cust_descr, city FROM order_lines
QUALIFY row_number() OVER (PARTITION BY customer_id, load_date ORDER BY row_num) = 1
"""
