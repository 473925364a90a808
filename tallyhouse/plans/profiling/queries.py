"""Data profiling queries for the export files and the delivered records."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import all_not_null
from tallyhouse.operators.frames import constant_table, union_all
from tallyhouse.operators.sketches import find_heavy_hitters
from tallyhouse.plans.intake.exports import SALES_LAYOUT, unpack_exports
from tallyhouse.plans.intake.lines import LINE_KEY
from tallyhouse.plans.profiling import columns, combinations, dependencies
from tallyhouse.session import map_concurrently
from tallyhouse.sources.delimited import preview_records
from tallyhouse.sources.inputs import SALES_FIELDS, read_input
from tallyhouse.sources.scratch import new_scratch_path

# Column sets that might uniquely identify a customer.
CUSTOMER_CANDIDATE_KEYS = {
    "name_city_org": ("cust_descr", "city", "sales_org"),
    "customer_name": ("customer_id", "cust_descr"),
}
# Functional dependencies that the data model assumes, as (key column, dependent attribute) pairs.
EXPECTED_DEPENDENCIES = (
    ("product_id", "division"),
    ("product_id", "prod_cat"),
    ("prod_cat", "cat_descr"),
    ("customer_id", "cust_descr"),
    ("customer_id", "city"),
    ("customer_id", "sales_org"),
)
# Columns that determine how the flat export is normalized into tables.
DEPENDENCY_DISCOVERY_COLUMNS = (
    "order_number",
    "customer_id",
    "city",
    "sales_org",
    "product_id",
    "prod_cat",
    "division",
    "currency",
)
MIN_SUPPORT = Fraction(1, 1000)


def _profile_customer_keys(
    records: DataFrame,
    profile_fn: Callable[[DataFrame, Sequence[str]], DataFrame],
    *metric_columns: str,
) -> DataFrame:
    profiles = map_concurrently(
        records.sparkSession,
        lambda name: profile_fn(records, CUSTOMER_CANDIDATE_KEYS[name]),
        CUSTOMER_CANDIDATE_KEYS,
    )
    combined_df = union_all(
        df.withColumn("combination", F.lit(name)) for name, df in profiles.items()
    )
    return combined_df.select(
        "combination",
        "position",
        "customer_id",
        "cust_descr",
        "city",
        "sales_org",
        *metric_columns,
    )


def source_profile(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return each column's inferred type and value counts, and write them under ``root`` with a file preview."""
    profile = columns.profile_files(
        spark, unpack_exports(spark, data_dir), SALES_LAYOUT, ["order_date"]
    )
    return profile.store(root or new_scratch_path(spark, "profile"))["columns"]


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five records of the export files, in file order."""
    return preview_records(spark, unpack_exports(spark, data_dir), SALES_LAYOUT, 5)


def distinct_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer candidate key's distinct values in order of first appearance, with the distinct count."""
    records = read_input(spark, data_dir, "order_lines")
    return _profile_customer_keys(
        records, combinations.in_order_of_appearance, "first_row_num", "distinct_total"
    )


def combination_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent values of each customer candidate key."""
    return _profile_customer_keys(
        read_input(spark, data_dir, "order_lines"),
        combinations.most_frequent,
        "frequency",
    )


def divisions_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 products with the most distinct divisions."""
    ranked_df = combinations.find_most_ambiguous_keys(
        read_input(spark, data_dir, "order_lines"), "product_id", "division"
    )
    return ranked_df.withColumnRenamed("values", "divisions")


def dependency_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that violate an expected functional dependency by mapping to multiple attribute values."""
    return dependencies.find_ambiguous_keys(
        read_input(spark, data_dir, "order_lines"), EXPECTED_DEPENDENCIES
    )


def dependency_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minimal functional dependencies with up to three determinant columns and at most 2% violating records."""
    discovered = dependencies.discover_dependencies(
        read_input(spark, data_dir, "order_lines"), DEPENDENCY_DISCOVERY_COLUMNS
    )
    return constant_table(
        spark,
        [
            (",".join(determinant), dependent, violations)
            for (determinant, dependent), violations in discovered.items()
        ],
        "determinant string, dependent string, violating_rows bigint",
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every field and candidate key."""
    column_sets = [
        *([field] for field in SALES_FIELDS),
        LINE_KEY,
        *CUSTOMER_CANDIDATE_KEYS.values(),
    ]
    return columns.estimate_cardinalities(
        read_input(spark, data_dir, "order_lines"), column_sets
    )


def approx_frequent_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customer-product pairs that occur in at least 0.1% of the records, without counting every pair."""
    key_columns = ("customer_id", "product_id")
    records = read_input(spark, data_dir, "order_lines").filter(
        all_not_null(*key_columns)
    )
    return find_heavy_hitters(records, key_columns, MIN_SUPPORT).withColumnRenamed(
        "frequency", "approx_frequency"
    )
