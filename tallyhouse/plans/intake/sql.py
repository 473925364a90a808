"""DuckDB SQL equivalents of the text parsers and intake queries. Other packages' SQL reuses these fragments."""

from __future__ import annotations

from tallyhouse.sources.inputs import SALES_FIELDS

FIELDS = list(SALES_FIELDS)
AMOUNT_FIELDS = ["revenue", "discount", "revenue_usd", "discount_usd", "costs_usd"]
NET_REVENUE = "(coalesce(revenue_usd, 0) - coalesce(discount_usd, 0))"
GROSS_PROFIT = f"({NET_REVENUE} - coalesce(costs_usd, 0))"


def trim(text: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace."""
    return rf"regexp_replace({text}, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')"


def trim_to_null(text: str) -> str:
    """Return SQL that trims a string and converts blanks to null."""
    return f"nullif({trim(text)}, '')"


def unmarked(text: str) -> str:
    """Return SQL that converts missing-value markers to null."""
    return f"CASE WHEN {text} NOT IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN {text} END"


def integer(text: str) -> str:
    """Return SQL that parses an integer."""
    return f"CASE WHEN regexp_full_match({trim(text)}, '[+-]?[0-9]+') THEN TRY_CAST({trim(text)} AS BIGINT) END"


def amount(text: str) -> str:
    """Return SQL that parses an amount with a decimal point or comma."""
    return f"""CASE WHEN regexp_full_match({trim(text)}, '[+-]?[0-9]{{0,13}}([.,][0-9]{{0,6}})?')
                     AND regexp_matches({text}, '[0-9]')
                    THEN TRY_CAST(replace({trim(text)}, ',', '.') AS DECIMAL(19, 6)) END"""


def strict_date(text: str) -> str:
    """Return SQL that parses a ``d.m.yy`` date."""
    return rf"""CASE WHEN regexp_full_match({text}, '\d\d?\.\d\d?\.\d\d')
                     THEN try_strptime({text}, '%d.%m.%y')::DATE END"""


def loose_date(text: str) -> str:
    """Return SQL that parses an ISO or day-first date."""
    text = trim(text)
    day_month_pattern = r"\d\d?(\.\d\d?\.|/\d\d?/|-\d\d?-)"
    return rf"""CASE
        WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') AND {text} >= '1900' THEN TRY_CAST({text} AS DATE)
        WHEN regexp_full_match({text}, '{day_month_pattern}\d\d')
            THEN try_strptime(translate({text}, '/-', '..'), '%d.%m.%y')::DATE
        WHEN regexp_full_match({text}, '{day_month_pattern}\d{{4}}') AND right({text}, 4) >= '1900'
            THEN try_strptime(translate({text}, '/-', '..'), '%d.%m.%Y')::DATE
    END"""


def rounded_quotient(numerator: str, denominator: str, places: int) -> str:
    """Return SQL that divides and rounds half up in integer arithmetic, because DuckDB divides decimals as floats."""
    dividend, divisor = (
        f"(({operand})::DECIMAL(30, 6) * 1000000)::HUGEINT"
        for operand in (numerator, denominator)
    )
    scaled_quotient = (
        f"(abs({dividend}) * {2 * 10**places} + abs({divisor})) // (2 * abs({divisor}))"
    )
    return f"((sign({dividend}) * sign({divisor}) * ({scaled_quotient}))::DECIMAL(30, 0) * {10**-places:.{places}f})"


def build_select_list(expressions: dict[str, str]) -> str:
    """Build a SELECT list from a mapping of column aliases to expressions."""
    return ", ".join(
        f"{expression} AS {name}" for name, expression in expressions.items()
    )


MARGIN = f"CASE WHEN {NET_REVENUE} > 0 THEN {rounded_quotient(f'100 * {GROSS_PROFIT}', NET_REVENUE, 2)} END"

REPAIRED_CURRENCY = f"""CASE {trim("currency")}
    WHEN '€' THEN 'EUR' WHEN '$' THEN 'USD' WHEN '£' THEN 'GBP' ELSE currency END"""
REPAIRED_COUNTRY = f"""CASE {trim("country")}
    WHEN 'GER' THEN 'DE' WHEN 'USA' THEN 'US' WHEN 'UK' THEN 'GB' WHEN 'FRA' THEN 'FR' ELSE country END"""
NORMALIZED_CURRENCY = f"""CASE upper({trim("currency")})
    WHEN '€' THEN 'EUR' WHEN 'EURO' THEN 'EUR' ELSE upper({trim("currency")}) END"""
NORMALIZED_COUNTRY = f"""CASE upper({trim("country")})
    WHEN 'GER' THEN 'DE' WHEN 'DEU' THEN 'DE' WHEN 'USA' THEN 'US' WHEN 'U.S.' THEN 'US'
    ELSE upper({trim("country")}) END"""
COUNTRY_NAME = "CASE country_code WHEN 'DE' THEN 'Germany' WHEN 'US' THEN 'United States' ELSE country_code END"

CURRENT_LINES = f"""(
    SELECT *, year(order_date) AS year, month(order_date) AS month, {NET_REVENUE} AS net, {GROSS_PROFIT} AS profit
    FROM order_lines WHERE order_number IS NOT NULL AND order_item IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_number, order_item ORDER BY load_date DESC, row_num) = 1
)"""

LINE_VERSIONS = f"""(
    SELECT *, {NET_REVENUE} AS net
    FROM order_lines WHERE order_number IS NOT NULL AND order_item IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_number, order_item, load_date ORDER BY row_num) = 1
)"""

FILE_RECORDS = f"""(
    WITH lines AS (FROM export_lines QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name)),
    cut AS (
        SELECT *, list_transform(
            regexp_extract_all(';' || line_text, ';("(?:[^"]|"")*[^;]*|[^;]*)', 1),
            lambda field: CASE WHEN field[1] = '"'
                THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
                     || regexp_replace(field, '^"(?:[^"]|"")*"?', '')
                ELSE field END
        ) AS fields
        FROM lines WHERE line_text <> ''
    )
    SELECT file_name, line_no, line_text,
           1 + row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS row_num,
           len(fields) AS field_count,
           {build_select_list({name: f"nullif(fields[{position}], '')" for position, name in enumerate(FIELDS, start=1)})}
    FROM cut
)"""

_TYPED_FIELDS = (
    {name: unmarked(name) for name in FIELDS}
    | {
        name: integer(name)
        for name in ("order_number", "order_item", "customer_id", "sales_quantity")
    }
    | {name: amount(name) for name in AMOUNT_FIELDS}
    | {"order_date": strict_date("order_date")}
)
TYPED_RECORDS = f"(SELECT file_name, row_num, {build_select_list(_TYPED_FIELDS)} FROM {FILE_RECORDS} WHERE field_count <= 21)"

CSV_SCAN_NUMBERED = f"SELECT * EXCLUDE (line_no, line_text) FROM {FILE_RECORDS}"

CSV_SCAN_TYPED = f"SELECT * EXCLUDE (row_num) FROM {TYPED_RECORDS}"

CSV_MALFORMED_RECORDS = f"""
SELECT file_name, line_no, field_count, if(field_count < 21, 'short', 'long') AS kind,
       {FIELDS}[field_count + 1] AS first_missing, line_text
FROM {FILE_RECORDS} WHERE field_count <> 21
"""

REPAIR_CODES = f"""
SELECT row_num, new_currency AS currency, new_country AS country,
       new_currency IS DISTINCT FROM currency AS currency_repaired,
       new_country IS DISTINCT FROM country AS country_repaired,
       coalesce(length({trim_to_null("new_currency")}) <> 3, false) AS currency_invalid,
       coalesce(length({trim_to_null("new_country")}) <> 2, false) AS country_invalid
FROM (SELECT *, {REPAIRED_CURRENCY} AS new_currency, {REPAIRED_COUNTRY} AS new_country FROM export_records)
"""

NORMALIZE_CODES = f"""
SELECT row_num, {NORMALIZED_COUNTRY} AS country_code, {COUNTRY_NAME} AS country_name, {NORMALIZED_CURRENCY} AS currency
FROM order_lines
"""

PARSE_DATES = f"""
SELECT row_num, {strict_date("order_date")} AS strict_date, strftime(strict_date, '%Y%m%d')::INT AS date_key,
       {loose_date("order_date")} AS loose_date
FROM export_records
"""

PARSED_NUMBERS = {
    name: integer(name) for name in ("customer_id", "order_number", "sales_quantity")
} | {name: amount(name) for name in AMOUNT_FIELDS}
_PARSE_FAILURE_CHECKS = [
    f"if({trim_to_null(name)} IS NOT NULL AND {sql} IS NULL, ['{name}'], [])"
    for name, sql in PARSED_NUMBERS.items()
]

PARSE_NUMBERS = f"SELECT row_num, {build_select_list(PARSED_NUMBERS)}, {' || '.join(_PARSE_FAILURE_CHECKS)} AS unreadable_fields FROM export_records"

LINE_MEASURES = f"""
WITH amounts AS (SELECT row_num, {build_select_list(PARSED_NUMBERS)} FROM export_records)
SELECT row_num, round(coalesce(revenue, 0) - coalesce(discount, 0), 2) AS net_revenue,
       round({NET_REVENUE}, 2) AS net_revenue_usd, round({GROSS_PROFIT}, 2) AS gross_profit,
       if(abs(margin) <= 999.99, margin, NULL) AS gross_profit_margin,
       coalesce(abs(margin) > 999.99, false) AS margin_overflow
FROM (SELECT *, {MARGIN} AS margin FROM amounts)
"""
