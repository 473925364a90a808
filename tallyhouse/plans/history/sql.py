"""DuckDB SQL equivalents of the history queries."""

from __future__ import annotations

from tallyhouse.plans.intake.sql import CURRENT_LINES, FIELDS, LINE_VERSIONS
from tallyhouse.plans.vault.sql import CUSTOMER_IDS

CURRENT_LINES_UPSERT = f"""
SELECT order_number, order_item, row_num, load_date, min(load_date) OVER line AS first_load_date, order_date,
       customer_id, product_id, sales_quantity, revenue_usd, discount_usd, costs_usd
FROM {LINE_VERSIONS} WINDOW line AS (PARTITION BY order_number, order_item)
QUALIFY load_date = max(load_date) OVER line
"""

CUSTOMER_HISTORY_INTERVALS = """
WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY hub_customer_id ORDER BY load_date)
              - row_number() OVER (PARTITION BY hub_customer_id, cust_descr, city ORDER BY load_date) AS island
    FROM stored_customer_sat
)
SELECT hub_customer_id, row_number() OVER history AS version, cust_descr, city, min(load_date) AS valid_from,
       lead(min(load_date)) OVER history AS valid_to, count(*) AS loads
FROM islands GROUP BY hub_customer_id, cust_descr, city, island
WINDOW history AS (PARTITION BY hub_customer_id ORDER BY min(load_date))
"""

SALES_AS_OF_CUSTOMER_VERSION = f"""
SELECT order_number, order_item, order_date, h.hub_customer_id, s.load_date AS version_date, s.cust_descr, s.city
FROM {CURRENT_LINES} l
LEFT JOIN {CUSTOMER_IDS} h USING (customer_id)
LEFT JOIN stored_customer_sat s ON s.hub_customer_id = h.hub_customer_id AND s.load_date <= l.order_date
QUALIFY row_number() OVER (PARTITION BY order_number, order_item ORDER BY s.load_date DESC) = 1
"""

_CHANGED_FIELDS = " || ".join(
    f"if({name} IS DISTINCT FROM lag({name}) OVER line, ['{name}'], [])"
    for name in FIELDS[2:]
)

LINE_CORRECTIONS = f"""
SELECT order_number, order_item, load_date, lag(load_date) OVER line AS previous_load_date,
       {_CHANGED_FIELDS} AS changed_fields, net - lag(net) OVER line AS net_change_usd
FROM {LINE_VERSIONS} WINDOW line AS (PARTITION BY order_number, order_item ORDER BY load_date)
QUALIFY previous_load_date IS NOT NULL AND len(changed_fields) > 0
"""

REVENUE_RESTATEMENTS = f"""
WITH versions AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, net, load_date AS since,
           lead(load_date, 1, 'infinity'::DATE) OVER (PARTITION BY order_number, order_item ORDER BY load_date) AS until
    FROM {LINE_VERSIONS}
)
SELECT order_month, load_date, count(*) FILTER (load_date < until) AS line_count,
       line_count - count(*) FILTER (since < load_date) AS line_change,
       coalesce(sum(net) FILTER (load_date < until), 0) AS net_revenue_usd,
       net_revenue_usd - coalesce(sum(net) FILTER (since < load_date), 0) AS net_change_usd
FROM versions JOIN (SELECT DISTINCT load_date FROM order_lines) ON load_date BETWEEN since AND until
WHERE order_month IS NOT NULL GROUP BY order_month, load_date HAVING line_change <> 0 OR net_change_usd <> 0
"""
