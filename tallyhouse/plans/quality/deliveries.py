"""Data quality checks on sales records before they are loaded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import codes
from tallyhouse.functions.numbers import overflows_type
from tallyhouse.functions.text import content_digest, is_blank, trimmed
from tallyhouse.operators.constraints import find_duplicate_keys
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.numbering import lower_medians
from tallyhouse.plans.intake.exports import AMOUNT_FIELDS, parse_field
from tallyhouse.plans.intake.lines import LINE_KEY, has_line_key
from tallyhouse.plans.mart import model as mart
from tallyhouse.plans.mart.direct import SALE_KEY
from tallyhouse.plans.vault import builders
from tallyhouse.plans.vault.model import HUBS, ORDER_LINE
from tallyhouse.sources.inputs import SALES_FIELDS
from tallyhouse.sources.scratch import materialize

# Maps each source field to the mart column that constrains its length or range.
_MART_TARGET_FIELDS = {
    "cust_descr": mart.DIM_CUSTOMER["customer_name"],
    "city": mart.DIM_CUSTOMER["city"],
    "sales_org": mart.DIM_SALES_ORG["sales_org_id"],
    "country": mart.DIM_COUNTRY["country_code"],
    "product_id": mart.DIM_PRODUCT["product_id"],
    "prod_descr": mart.DIM_PRODUCT["product_name"],
    "prod_cat": mart.DIM_PRODUCT["product_category_id"],
    "cat_descr": mart.DIM_PRODUCT["product_category_name"],
    "division": mart.DIM_PRODUCT["division"],
} | {
    field: mart.FACT_SALES[field]
    for field in (
        "order_item",
        "sales_quantity",
        "unit_of_measure",
        "currency",
        *AMOUNT_FIELDS,
    )
}
# The mart has a default for every other field.
_REQUIRED_FIELDS = (*SALE_KEY, "country")


def find_domain_violations(records: DataFrame) -> DataFrame:
    """Return one row per raw record and field that violates a mart column constraint, with the first failed rule."""
    parsed_columns = {
        f"{field}_value": parse_field(field)
        for field, sql_type in SALES_FIELDS.items()
        if sql_type != "string"
    }
    violations = F.array_compact(F.array(*map(_get_first_violation, SALES_FIELDS)))
    return records.withColumns(parsed_columns).select("row_num", F.inline(violations))


def find_satellite_key_conflicts(records: DataFrame) -> DataFrame:
    """Return the business keys that have multiple candidate satellite rows within one delivery.

    Master data repeats on every order line, so it is deduplicated before counting. Order lines are not deduplicated.
    """
    keyed_df = builders.with_business_keys(records)
    conflict_dfs = []
    for hub in (hub for hub in HUBS if not hub.derived):
        candidates_df = (
            keyed_df
            if hub is ORDER_LINE
            else keyed_df.select("load_date", *hub.key, *hub.attributes).distinct()
        )
        conflict_dfs.append(
            find_duplicate_keys(
                candidates_df, ["load_date", *hub.key], "offered_rows"
            ).select(
                F.lit(hub.satellite.name).alias("satellite"),
                "load_date",
                builders.format_business_key(hub).alias("business_key"),
                "offered_rows",
            )
        )
    return union_all(conflict_dfs)


def build_quality_scorecard(records: DataFrame) -> DataFrame:
    """Count the keyless, new, repeated, corrected, late and future-dated records in each delivery.

    The counts come from aggregates, without comparing records to their predecessors. A line is new in the first
    delivery that contains its key. The first occurrence of any other version of that line is a correction, and the
    remaining records with a key are repeats.
    """

    def count_first_seen(count_column: str, *content_columns: Column) -> DataFrame:
        first_seen_df = (
            records.filter(has_line_key())
            .groupBy(*LINE_KEY, *content_columns)
            .agg(F.min("load_date").alias("load_date"))
        )
        return first_seen_df.groupBy("load_date").agg(F.count("*").alias(count_column))

    order_date = F.col("order_date")
    delivery_counts_df = records.groupBy("load_date").agg(
        F.count("*").alias("records"),
        F.count_if(~has_line_key()).alias("keyless"),
        F.count_if(order_date < F.add_months(F.trunc("load_date", "month"), -1)).alias(
            "late"
        ),
        F.count_if(order_date > F.col("load_date")).alias("future"),
    )
    return (
        delivery_counts_df.join(count_first_seen("new_lines"), "load_date", "left")
        .join(
            count_first_seen("new_contents", content_digest(*SALES_FIELDS)),
            "load_date",
            "left",
        )
        .fillna(0)
        .select(
            "load_date",
            "records",
            "keyless",
            "new_lines",
            (F.col("records") - F.col("keyless") - F.col("new_contents")).alias(
                "repeats"
            ),
            (F.col("new_contents") - F.col("new_lines")).alias("corrections"),
            "late",
            "future",
        )
    )


def find_exchange_rate_outliers(records: DataFrame) -> DataFrame:
    """Return the records whose implied USD rate is more than 10% off the median for their currency and month."""
    # Divide at a higher scale so that intermediate rounding cannot affect the sixth decimal place.
    rate = F.try_divide(F.col("revenue_usd").cast("decimal(20,9)"), "revenue").cast(
        "decimal(20,6)"
    )
    rates_df = (
        records.dropna(subset=["order_date", "currency", "revenue_usd"])
        .filter(F.col("revenue") != 0)
        .select(
            "row_num",
            codes.normalize_code(
                "currency", codes.CURRENCY_ALIASES | codes.CURRENCY_CORRECTIONS
            ).alias("currency"),
            F.trunc("order_date", "month").alias("month"),
            rate.alias("rate"),
        )
    )
    medians_df = materialize(
        lower_medians(rates_df, ["currency", "month"], "rate").withColumnRenamed(
            "rate", "usual_rate"
        )
    )
    return (
        lookup(rates_df, medians_df, ["currency", "month"], "inner")
        .filter(F.abs(F.col("rate") - F.col("usual_rate")) * 10 > F.abs("usual_rate"))
        .select("row_num", "currency", "rate", "usual_rate")
    )


def _get_first_violation(field: str) -> Column:
    """Return a struct of the field's name, first failed rule and raw value, or null if the field is valid."""

    def build_violation(rule: str) -> Column:
        return F.expr(
            f"named_struct('column_name', '{field}', 'rule', '{rule}', 'raw_value', {field})"
        )

    target_field = _MART_TARGET_FIELDS.get(field)
    blank_violation = (
        build_violation("missing") if field in _REQUIRED_FIELDS else F.lit(None)
    )
    if SALES_FIELDS[field] == "string":
        is_too_long = (F.octet_length(field) > target_field.max_length) & (
            F.length(trimmed(field)) > target_field.max_length
        )
        return F.when(is_too_long, build_violation("too_long")).otherwise(
            F.when(is_blank(field), blank_violation)
        )
    parsed_column = f"{field}_value"
    parse_violation = F.when(
        F.isnull(parsed_column),
        F.when(is_blank(field), blank_violation).otherwise(
            build_violation("unreadable")
        ),
    )
    return (
        parse_violation.when(
            overflows_type(parsed_column, target_field.fits),
            build_violation("out_of_range"),
        )
        if target_field
        else parse_violation
    )
