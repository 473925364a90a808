"""Build the warehouse dimension and fact tables from cleaned records.

``order_by`` always names the two columns that define arrival order: the delivery and the row number within it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_key, date_parts
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.winners import first_per_key, propagate_first_values
from tallyhouse.plans.warehouse import model
from tallyhouse.sources.schema import Table
from tallyhouse.sources.scratch import materialize

_COLUMN_RENAMES = {
    "country": "country_code",
    "sales_org": "sales_org_id",
    "prod_cat": "prod_cat_id",
    "division": "division_code",
}


def rename_to_warehouse_columns(cleaned: DataFrame) -> DataFrame:
    """Rename the source columns to match the warehouse schema and add ``date_id``."""
    return cleaned.withColumnsRenamed(_COLUMN_RENAMES).withColumn(
        "date_id", date_key("order_date")
    )


def build_from_first_records(
    cleaned: DataFrame, table: Table, order_by: tuple[str, str]
) -> DataFrame:
    """Build a table from the first record per non-null key, keeping that record's attributes even when null."""
    return first_per_key(
        rename_to_warehouse_columns(cleaned).dropna(subset=table.key),
        table.key,
        order_by,
        table.attributes,
    )


def countries(cleaned: DataFrame) -> DataFrame:
    """Return the distinct countries. ``country_name`` is null because the exports do not include it."""
    codes = (
        rename_to_warehouse_columns(cleaned).select("country_code").dropna().distinct()
    )
    return codes.withColumn("country_name", F.lit(None).cast("string"))


def sales_orgs(cleaned: DataFrame) -> DataFrame:
    """Return the distinct sales organisations. The exports only provide a code, which is also used as the ID."""
    ids = (
        rename_to_warehouse_columns(cleaned).select("sales_org_id").dropna().distinct()
    )
    return ids.withColumn("sales_org_code", F.col("sales_org_id"))


def dates(cleaned: DataFrame) -> DataFrame:
    """Return the distinct valid order dates with their date key and date parts."""
    order_dates = cleaned.select(F.col("order_date").alias("date")).dropna().distinct()
    return order_dates.select(date_key("date").alias("date_id"), "date").withColumns(
        date_parts("date")
    )


def build_dimensions(
    cleaned: DataFrame, order_by: tuple[str, str]
) -> dict[str, DataFrame]:
    """Build the seven dimension tables, keyed by name. Records with validation errors are included."""
    builders = {
        model.COUNTRY: countries,
        model.SALES_ORG: sales_orgs,
        model.DATE: dates,
    }
    return {
        table.name: (
            builders[table](cleaned)
            if table in builders
            else build_from_first_records(cleaned, table, order_by)
        )
        for table in model.DIMENSIONS
    }


def filter_fact_candidates(cleaned: DataFrame) -> DataFrame:
    """Keep the records with a non-null ``order_item``, the only requirement for a fact candidate."""
    return cleaned.filter(F.isnotnull("order_item"))


def filter_valid_facts(cleaned: DataFrame) -> DataFrame:
    """Keep the fact candidates that satisfy the fact table's constraints."""
    return filter_fact_candidates(cleaned).filter(F.isnull("refusal"))


def build_facts(cleaned: DataFrame, order_by: tuple[str, str]) -> DataFrame:
    """Build the fact table, deduplicating on line key and keeping the first valid record."""
    table = model.FACT_SALES
    return table.conform(
        first_per_key(
            rename_to_warehouse_columns(filter_valid_facts(cleaned)),
            table.key,
            order_by,
            table.attributes,
        )
    )


def build_refused_facts(cleaned: DataFrame, order_by: tuple[str, str]) -> DataFrame:
    """Build the quarantine rows for records that violate the fact table's constraints."""
    delivery_column, row_num_column = order_by
    return cleaned.filter(F.isnotnull("refusal")).select(
        F.col(delivery_column).cast("string").alias("delivery"),
        row_num_column,
        F.col("refusal").alias("reason"),
        "raw.*",
    )


def find_rejected_records(
    cleaned: DataFrame, stored_facts: DataFrame, order_by: tuple[str, str]
) -> DataFrame:
    """Return the records a merge would not insert, with the reason and, for duplicates, the retained row number."""
    invalid_reason = F.when(F.isnull("order_item"), "no_item").otherwise(
        F.col("refusal")
    )
    constraint_results = cleaned.select(
        "row_num", "line_key", invalid_reason.alias("reason")
    )

    # Stored keys have null ordering columns, so they sort first and leave winner_row_num null for their key.
    incoming_keys = filter_valid_facts(cleaned).select(
        "line_key", *order_by, F.col("row_num").alias("winner_row_num")
    )
    all_keys = union_all([incoming_keys, stored_facts.select("line_key")])
    with_first_row_num = propagate_first_values(
        all_keys, ["line_key"], order_by, ["winner_row_num"]
    )
    first_row_num = F.col("winner_row_num")
    duplicate_reason = F.when(first_row_num.isNull(), "already_stored").when(
        first_row_num != F.col("row_num"), "repeated_key"
    )
    duplicate_results = with_first_row_num.select(
        "row_num", "line_key", duplicate_reason.alias("reason"), "winner_row_num"
    )
    return union_all([constraint_results, duplicate_results]).dropna(
        subset=["row_num", "reason"]
    )


def join_products_with_category(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Join each product with its category description."""
    joined = lookup(tables["Product"], tables["ProductCategory"], ["prod_cat_id"])
    return joined.select(*model.PRODUCT.columns, "cat_descr")


def join_facts_with_dimensions(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Join each fact with its order, customer, product and category attributes."""
    facts = tables["FactSales"]
    enriched = lookup(facts, tables["Order"], ["order_number"], salt_by=["line_key"])
    enriched = lookup(
        enriched,
        tables["Customer"],
        ["customer_id"],
        skew_from=facts,
        salt_by=["line_key"],
    )
    products = materialize(join_products_with_category(tables))
    return lookup(
        enriched, products, ["product_id"], skew_from=facts, salt_by=["line_key"]
    )
