"""DuckDB SQL equivalents of the warehouse queries."""

from __future__ import annotations

from tallyhouse.plans.intake.sql import (
    FIELDS,
    FILE_RECORDS,
    PARSED_NUMBERS,
    REPAIRED_COUNTRY,
    REPAIRED_CURRENCY,
    build_select_list,
    trim_to_null,
    strict_date,
    trim,
)
from tallyhouse.plans.warehouse.model import WAREHOUSE
from tallyhouse.sources.schema import Table

_CLEAN_FIELD_EXPRS = (
    {name: trim_to_null(name) for name in FIELDS}
    | PARSED_NUMBERS
    | {
        "order_date": strict_date("order_date"),
        "currency": trim_to_null(REPAIRED_CURRENCY),
        "country": trim_to_null(REPAIRED_COUNTRY),
    }
)
_RAW_FIELD_EXPRS = {f"raw_{name}": f"coalesce({name}, '')" for name in FIELDS}


def _invalid_number_message_sql(field: str, header_name: str) -> str:
    return f"""CASE WHEN {trim(f"raw_{field}")} <> '' AND {field} IS NULL
                    THEN '{header_name} hat ungültigen Wert ''' || raw_{field} || '''' END"""


_MESSAGES_EXPR = f"""list_filter([
    CASE WHEN {trim("raw_currency")} IN ('€', '$', '£')
         THEN format('Währung ''{{}}'' automatisch zu ''{{}}'' korrigiert', {trim("raw_currency")}, currency) END,
    CASE WHEN {trim("raw_country")} IN ('GER', 'USA', 'UK', 'FRA')
         THEN format('Ländercode ''{{}}'' automatisch zu ''{{}}'' korrigiert', {trim("raw_country")}, country) END,
    CASE WHEN raw_order_number = '' THEN 'OrderNumber fehlt' END,
    CASE WHEN raw_order_item = '' THEN 'OrderItem fehlt' END,
    CASE WHEN raw_country = '' THEN 'Country fehlt' END,
    CASE WHEN order_date IS NULL THEN 'Ungültiges Datumsformat ''' || raw_order_date || '''' END,
    {_invalid_number_message_sql("customer_id", "Customer")},
    CASE WHEN {trim("raw_customer_id")} = '' THEN 'Customer fehlt oder ist leer' END,
    {_invalid_number_message_sql("order_number", "OrderNumber")},
    CASE WHEN {trim("raw_order_number")} = '' THEN 'OrderNumber fehlt oder ist leer' END,
    {_invalid_number_message_sql("sales_quantity", "SalesQuantity")},
    {_invalid_number_message_sql("revenue", "Revenue")},
    {_invalid_number_message_sql("discount", "Discount")},
    {_invalid_number_message_sql("revenue_usd", "RevenueUSD")},
    {_invalid_number_message_sql("discount_usd", "DiscountUSD")},
    {_invalid_number_message_sql("costs_usd", "CostsUSD")},
    CASE WHEN length(currency) <> 3 THEN 'Ungültige Währung ''' || currency || ''' (sollte 3-stelliger Code sein)' END,
    CASE WHEN length(country) <> 2 THEN 'Ungültiger Ländercode ''' || country || ''' (sollte 2-stellig sein)' END
], lambda message: message IS NOT NULL)"""


def _build_warehouse_ctes(source: str, delivery_column: str) -> str:
    """Build the CTEs for the cleaned records, their validation messages and the first record per key."""

    def first_per_key_sql(key: str, condition: str = "true") -> str:
        return f"""(FROM cleaned WHERE {key} IS NOT NULL AND {condition}
                    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {delivery_column}, row_num) = 1)"""

    return f"""
WITH converted AS (SELECT * REPLACE ({build_select_list(_CLEAN_FIELD_EXPRS)}), {build_select_list(_RAW_FIELD_EXPRS)} FROM {source}),
cleaned AS (
    SELECT *, coalesce(order_number::VARCHAR, 'None') || '-' || order_item AS line_key,
           strftime(order_date, '%Y%m%d')::INT AS date_id,
           CASE WHEN order_item IS NULL THEN 'no_item'
                WHEN length(line_key) > 254 OR length(product_id) > 254 OR length(unit_of_measure) > 254
                    THEN 'too_long'
                WHEN sales_quantity NOT BETWEEN -2147483648 AND 2147483647 THEN 'out_of_range' END AS unfit
    FROM converted
),
checked AS (SELECT *, {_MESSAGES_EXPR} AS messages FROM cleaned),
customers AS {first_per_key_sql("customer_id")},
order_heads AS {first_per_key_sql("order_number")},
products AS {first_per_key_sql("product_id")},
categories AS {first_per_key_sql("prod_cat")},
facts AS {first_per_key_sql("line_key", "unfit IS NULL")}
"""


DELIVERY_CTES = _build_warehouse_ctes("export_records", "load_date")
FILE_CTES = _build_warehouse_ctes(FILE_RECORDS, "file_name")
_FACT_COLUMNS = """line_key, product_id, customer_id, order_number, date_id, sales_quantity, unit_of_measure,
                   revenue_usd, discount_usd, costs_usd"""

WAREHOUSE_LOAD = f"""{FILE_CTES}
SELECT f.line_key, f.product_id, f.customer_id, f.date_id, f.sales_quantity, f.revenue_usd,
       c.country AS country_code, c.city, o.sales_org AS sales_org_id, o.currency,
       p.prod_cat AS prod_cat_id, g.cat_descr
FROM facts f
LEFT JOIN customers c ON c.customer_id = f.customer_id
LEFT JOIN order_heads o ON o.order_number = f.order_number
LEFT JOIN products p ON p.product_id = f.product_id
LEFT JOIN categories g ON g.prod_cat = p.prod_cat
"""

WAREHOUSE_ERROR_REPORT = f"""{DELIVERY_CTES}
SELECT row_num, list_transform(messages, lambda message: 'Zeile ' || row_num || ': ' || message) AS errors
FROM checked WHERE len(messages) > 0
"""

VALIDATED_RECORDS = f"""{DELIVERY_CTES}
SELECT row_num, line_key, {", ".join(FIELDS)}, len(messages) > 0 AS flagged FROM checked
"""

EXPORT_ERROR_LOG = f"""{FILE_CTES}
SELECT file_name, row_num, list_transform(
           if(field_count < 21, ['Unerwarteter Fehler: nur ' || field_count || ' von 21 Feldern'], messages),
           lambda message: 'Zeile ' || row_num || ': ' || message) AS errors
FROM checked WHERE len(messages) > 0 OR field_count < 21
"""

WAREHOUSE_MERGE = f"""{DELIVERY_CTES}
SELECT {_FACT_COLUMNS}, false AS inserted FROM stored_facts
UNION ALL
SELECT {_FACT_COLUMNS}, true FROM facts ANTI JOIN stored_facts USING (line_key)
"""

QUARANTINE_REJECTS = f"""{DELIVERY_CTES}
SELECT r.row_num, r.line_key,
       coalesce(r.unfit, CASE WHEN s.line_key IS NOT NULL THEN 'already_stored'
                              WHEN f.row_num <> r.row_num THEN 'repeated_key' END) AS reason,
       if(reason = 'repeated_key', f.row_num, NULL) AS winner_row_num
FROM cleaned r LEFT JOIN stored_facts s ON s.line_key = r.line_key LEFT JOIN facts f ON f.line_key = r.line_key
WHERE reason IS NOT NULL
"""

WAREHOUSE_LOAD_SUMMARY = f"""{DELIVERY_CTES}
UNPIVOT (
    SELECT count(DISTINCT country) AS "Country", count(DISTINCT customer_id) AS "Customer",
           count(DISTINCT order_date) AS "Date", count(DISTINCT sales_org) AS "SalesOrg",
           count(DISTINCT order_number) AS "Order", count(DISTINCT prod_cat) AS "ProductCategory",
           count(DISTINCT product_id) AS "Product", count(order_item) AS "FactSales",
           count(*) FILTER (len(messages) > 0) AS "Errors"
    FROM checked
) ON COLUMNS(*) INTO NAME name VALUE row_count
"""

WH_COUNTRY = f"""{DELIVERY_CTES}
SELECT DISTINCT country AS country_code, NULL::VARCHAR AS country_name FROM cleaned WHERE country IS NOT NULL
"""

WH_SALES_ORG = f"""{DELIVERY_CTES}
SELECT DISTINCT sales_org AS sales_org_id, sales_org AS sales_org_code FROM cleaned WHERE sales_org IS NOT NULL
"""

WH_DATE = f"""{DELIVERY_CTES}
SELECT DISTINCT date_id, order_date AS date, year(order_date) AS year, month(order_date) AS month,
       day(order_date) AS day
FROM cleaned WHERE order_date IS NOT NULL
"""

WH_CUSTOMER = f"{DELIVERY_CTES} SELECT customer_id, country AS country_code, cust_descr, city FROM customers"

WH_ORDER = f"""{DELIVERY_CTES}
SELECT order_number, sales_org AS sales_org_id, currency, revenue, discount FROM order_heads
"""

WH_PRODUCT_CATEGORY = (
    f"{DELIVERY_CTES} SELECT prod_cat AS prod_cat_id, cat_descr FROM categories"
)

WH_PRODUCT = f"""{DELIVERY_CTES}
SELECT p.product_id, p.prod_cat AS prod_cat_id, p.prod_descr, p.division AS division_code, g.cat_descr
FROM products p LEFT JOIN categories g ON g.prod_cat = p.prod_cat
"""

WH_FACT_SALES = f"{DELIVERY_CTES} SELECT {_FACT_COLUMNS} FROM facts"


def _merge_source_cte(table: Table) -> str:
    """Build a CTE that checks a table's null-key, length and foreign key constraints and finds the first valid row per key."""
    (key,) = table.key
    length_checks = (
        f"coalesce(length({field.name}), 0) <= {field.max_length}"
        for field in table.fields
        if field.max_length
    )
    foreign_key_checks = (
        f"({column} IS NULL OR {column} IN (SELECT {column} FROM sent_{parent} WHERE row_id = winner))"
        for column, parent in table.references.items()
    )
    return f"""sent_{table.name} AS (
    SELECT *, min(row_id) FILTER (fits AND has_parents) OVER (PARTITION BY {key}) AS winner
    FROM (SELECT *, {" AND ".join([f"{key} IS NOT NULL", *length_checks])} AS fits,
                 {" AND ".join(["true", *foreign_key_checks])} AS has_parents
          FROM stored_warehouse WHERE table_name = '{table.name}')
)"""


def _merge_counts_sql(table: Table, run: int) -> str:
    column_names = [
        "orderitem" if column == "line_key" else column.replace("_", "")
        for column in table.columns
    ]
    revenue_expr = (
        "revenue_usd" if "revenue_usd" in table.columns else "NULL::DECIMAL(19, 6)"
    )
    return f"""
SELECT {run} AS run, '{table.name}' AS table_name, count(*) FILTER ({run} = 1 AND row_id = winner) AS inserted,
       count(winner) FILTER (fits AND ({run} = 2 OR row_id > winner)) AS skipped,
       count(*) - inserted - skipped AS refused, count(*) FILTER (row_id = winner) AS row_count,
       {column_names} AS column_names, sum({revenue_expr}) FILTER (row_id = winner) AS revenue_usd
FROM sent_{table.name}
"""


WAREHOUSE_DATABASE_MERGE = (
    f"WITH {', '.join(map(_merge_source_cte, WAREHOUSE.tables))}"
    + "UNION ALL".join(
        _merge_counts_sql(table, run) for run in (1, 2) for table in WAREHOUSE.tables
    )
)
