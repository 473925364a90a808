"""DuckDB reference SQL for the analytics queries that have exact results."""

from __future__ import annotations

from tallyhouse.plans.intake.sql import CURRENT_LINES, trim_to_null

SALES_CUBE = f"""
SELECT grouping(year, sales_org, prod_cat) AS rolled_up, year, sales_org, prod_cat, count(*) AS line_count,
       count(DISTINCT customer_id) AS customers, sum(net) AS net_revenue_usd, sum(profit) AS gross_profit
FROM {CURRENT_LINES} GROUP BY CUBE (year, sales_org, prod_cat) HAVING line_count > 0
"""

CATEGORY_GROWTH = f"""
WITH months AS (
    SELECT prod_cat, year, month, sum(net) AS net FROM {CURRENT_LINES}
    WHERE order_date IS NOT NULL AND prod_cat IS NOT NULL GROUP BY ALL
)
SELECT m.prod_cat, m.year, m.month, m.net AS net_revenue_usd,
       sum(m.net) OVER (PARTITION BY m.prod_cat, m.year ORDER BY m.month) AS year_to_date_usd,
       p.net AS prior_year_usd, CASE WHEN p.net > 0 THEN (m.net - p.net)::DOUBLE / p.net::DOUBLE END AS growth
FROM months m LEFT JOIN months p ON p.prod_cat = m.prod_cat AND p.year = m.year - 1 AND p.month = m.month
"""

TOP_CUSTOMERS_PER_ORG = f"""
SELECT sales_org, year, row_number() OVER (organisation ORDER BY sum(net) DESC, customer_id) AS position,
       customer_id, count(DISTINCT order_number) AS order_count, sum(net) AS net_revenue_usd,
       CASE WHEN sum(sum(net)) OVER organisation > 0
            THEN sum(net)::DOUBLE / (sum(sum(net)) OVER organisation)::DOUBLE END AS share
FROM {CURRENT_LINES} WHERE order_date IS NOT NULL AND sales_org IS NOT NULL AND customer_id IS NOT NULL
GROUP BY sales_org, year, customer_id WINDOW organisation AS (PARTITION BY sales_org, year) QUALIFY position <= 5
"""

CUSTOMER_ABC_CLASSES = f"""
WITH customers AS (
    SELECT customer_id, sum(net) AS net, greatest(sum(net), 0) AS gain FROM {CURRENT_LINES}
    WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT customer_id, row_number() OVER ranking AS position, net AS net_revenue_usd,
       sum(gain) OVER ranking AS cumulative_usd,
       CASE WHEN net > 0 AND (cumulative_usd - gain) * 100 < sum(gain) OVER () * 80 THEN 'A'
            WHEN net > 0 AND (cumulative_usd - gain) * 100 < sum(gain) OVER () * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM customers WINDOW ranking AS (ORDER BY net DESC, customer_id)
"""

CUSTOMER_COHORT_RETENTION = f"""
WITH lines AS (
    SELECT customer_id, year, net, min(year) OVER (PARTITION BY customer_id) AS cohort_year FROM {CURRENT_LINES}
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
cohorts AS (SELECT cohort_year, count(DISTINCT customer_id) AS cohort_size FROM lines GROUP BY cohort_year)
SELECT cohort_year, year, cohort_size, count(DISTINCT customer_id) AS active_customers,
       active_customers / cohort_size AS retention, sum(net) AS net_revenue_usd
FROM lines JOIN cohorts USING (cohort_year) GROUP BY cohort_year, year, cohort_size
"""

CUSTOMER_IDENTITY_CLUSTERS = f"""
WITH RECURSIVE identities AS (
    SELECT DISTINCT customer_id, lower({trim_to_null("cust_descr")}) AS name, lower({trim_to_null("city")}) AS town
    FROM order_lines WHERE customer_id IS NOT NULL
),
links AS (
    SELECT DISTINCT a.customer_id AS here, b.customer_id AS there FROM identities a JOIN identities b USING (name, town)
),
reached(customer_id, origin) AS (
    SELECT customer_id, customer_id FROM identities
    UNION
    SELECT there, origin FROM reached JOIN links ON here = customer_id WHERE origin < there
)
SELECT customer_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached GROUP BY customer_id
"""

FREQUENT_PRODUCT_SETS = f"""
WITH RECURSIVE items AS (SELECT DISTINCT order_number, product_id FROM {CURRENT_LINES} WHERE product_id IS NOT NULL),
singles AS (
    SELECT product_id, list(order_number) AS baskets, (SELECT count(DISTINCT order_number) FROM items) AS n
    FROM items GROUP BY product_id
),
popular AS MATERIALIZED (FROM singles WHERE len(baskets) >= 3 AND len(baskets) * 500 >= n),
sets(products, baskets, n) AS (
    SELECT [product_id], baskets, n FROM popular
    UNION ALL
    SELECT list_append(s.products, p.product_id), list_intersect(s.baskets, p.baskets) AS shared, s.n
    FROM sets s JOIN popular p ON p.product_id > s.products[-1]
    WHERE len(shared) >= 3 AND len(shared) * 500 >= s.n
)
SELECT products, len(products) AS set_size, len(baskets) AS order_count, len(baskets) / n AS support
FROM sets WHERE len(products) > 1
"""
