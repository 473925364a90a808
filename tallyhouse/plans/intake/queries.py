"""Queries that scan export files and parse and clean their fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import codes, dates, measures
from tallyhouse.functions.text import is_blank, trimmed
from tallyhouse.plans.intake import exports
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.layer import Layer


def csv_scan_numbered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all export records as strings, with their per-file row number and field count."""
    return exports.read_text_records(
        spark, exports.unpack_exports(spark, data_dir)
    ).drop("line_text")


def csv_scan_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read export records with typed fields, skipping those with extra fields and null-padding short ones."""
    records, _ = exports.read_typed_records(
        spark, exports.unpack_exports(spark, data_dir)
    )
    return records.drop("row_num")


def csv_malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records with too many or too few fields and return the quarantine table."""
    malformed = exports.malformed_records(read_input(spark, data_dir, "export_lines"))
    return Layer.scratch(spark, exports.INTAKE, malformed_records=malformed)[
        "malformed_records"
    ]


def repair_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the warehouse's currency and country corrections, flagging repaired and still-invalid codes."""
    currency = codes.repaired("currency", codes.CURRENCY_CORRECTIONS)
    country = codes.repaired("country", codes.COUNTRY_CORRECTIONS)
    return read_input(spark, data_dir, "export_records").select(
        "row_num",
        currency.alias("currency"),
        country.alias("country"),
        codes.needs_correction("currency", codes.CURRENCY_CORRECTIONS).alias(
            "currency_repaired"
        ),
        codes.needs_correction("country", codes.COUNTRY_CORRECTIONS).alias(
            "country_repaired"
        ),
        codes.has_wrong_length(trimmed(currency), codes.CURRENCY_LENGTH).alias(
            "currency_invalid"
        ),
        codes.has_wrong_length(trimmed(country), codes.COUNTRY_LENGTH).alias(
            "country_invalid"
        ),
    )


def normalize_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each record's country and currency to the vault's canonical codes and add the country name."""
    return (
        read_input(spark, data_dir, "order_lines")
        .withColumn("country_code", codes.normalized_country("country"))
        .select(
            "row_num",
            "country_code",
            codes.country_name("country_code").alias("country_name"),
            codes.normalized_currency("currency").alias("currency"),
        )
    )


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each order date strictly (as in loads) and leniently (as in profiling), and derive its date key."""
    return (
        read_input(spark, data_dir, "export_records")
        .withColumn("strict_date", dates.to_short_year_date("order_date"))
        .select(
            "row_num",
            "strict_date",
            dates.date_key("strict_date").alias("date_key"),
            F.coalesce("strict_date", dates.to_loose_date("order_date")).alias(
                "loose_date"
            ),
        )
    )


def parse_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's integers and amounts, and list the non-blank fields that failed to parse."""
    fields = ("customer_id", "order_number", "sales_quantity", *exports.AMOUNT_FIELDS)
    parse_failures = [
        F.when(F.isnull(field) & ~is_blank(f"raw.{field}"), field) for field in fields
    ]
    return (
        read_input(spark, data_dir, "export_records")
        .select(
            "row_num",
            F.struct(*fields).alias("raw"),
            *(exports.parse_field(f).alias(f) for f in fields),
        )
        .select(
            "row_num",
            *fields,
            F.array_compact(F.array(*parse_failures)).alias("unreadable_fields"),
        )
    )


def line_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each record's net revenue, profit and margin from unrounded amounts, rounding only the results."""
    unrounded = (
        read_input(spark, data_dir, "export_records")
        .withColumns(
            {field: exports.parse_field(field) for field in exports.AMOUNT_FIELDS}
        )
        .withColumns(measures.net_measures())
    )
    profit = F.col("gross_profit")
    net_revenue = F.col("net_revenue_usd")
    return unrounded.select(
        "row_num",
        *(
            F.col(name).cast(measures.MONEY_TYPE)
            for name in ("net_revenue", "net_revenue_usd", "gross_profit")
        ),
        measures.margin_or_null(profit, net_revenue).alias("gross_profit_margin"),
        measures.margin_overflows(profit, net_revenue).alias("margin_overflow"),
    )
