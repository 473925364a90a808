"""Profile combinations of column values to identify candidate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import all_not_null
from tallyhouse.operators.numbering import number_rows, top_n_rows


def in_order_of_appearance(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct combinations, including nulls, numbered by first ``row_num`` and with their total count."""
    first_seen_df = records.groupBy(*columns).agg(
        F.min("row_num").alias("first_row_num")
    )
    return number_rows(
        first_seen_df, ["first_row_num"], "position", count="distinct_total"
    )


def most_frequent(
    rows: DataFrame, columns: Sequence[str], count: int = 20
) -> DataFrame:
    """Return the most frequent combinations that contain no nulls, breaking ties by value."""
    counts_df = (
        rows.filter(all_not_null(*columns))
        .groupBy(*columns)
        .agg(F.count("*").alias("frequency"))
    )
    return top_n_rows(counts_df, [-F.col("frequency"), *columns], count)


def find_most_ambiguous_keys(
    rows: DataFrame, key: str, attribute: str, count: int = 20
) -> DataFrame:
    """Return the non-null keys with the most distinct non-null ``values`` of an attribute, breaking ties by key."""
    counts_df = (
        rows.filter(all_not_null(key))
        .groupBy(key)
        .agg(F.count_distinct(attribute).alias("values"))
    )
    return top_n_rows(counts_df, [-F.col("values"), key], count)
