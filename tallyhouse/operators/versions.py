"""Change detection between consecutive dated versions of a key.

A key has at most one version per day, so the number of days bounds the size of every window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_previous(
    versions_df: DataFrame, keys: Sequence[str], date_col: str, columns: Sequence[str]
) -> DataFrame:
    """Add a ``previous`` struct with ``columns`` from the key's preceding version, or null for its first version."""
    return versions_df.withColumn(
        "previous",
        F.lag(F.struct(*columns)).over(Window.partitionBy(*keys).orderBy(date_col)),
    )


def with_change_flag(
    versions_df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    attributes: Sequence[str],
) -> DataFrame:
    """Add a ``changed`` flag, true for a key's first version and whenever ``attributes`` differ from the preceding one."""
    lagged_df = with_previous(versions_df, keys, date_col, attributes)
    return lagged_df.withColumn(
        "changed", ~F.struct(*attributes).eqNullSafe(F.col("previous"))
    ).drop("previous")


def build_validity_periods(
    versions_df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    attributes: Sequence[str],
) -> DataFrame:
    """Collapse consecutive identical versions into SCD Type 2 rows with a version number, half-open period and load count."""
    version_window = Window.partitionBy(*keys).orderBy(date_col)
    periods_df = (
        with_change_flag(versions_df, keys, date_col, attributes)
        .withColumn("version", F.count_if("changed").over(version_window).cast("int"))
        .groupBy(*keys, "version", *attributes)
        .agg(F.min(date_col).alias(date_col), F.count("*").alias("loads"))
    )
    valid_from = F.col(date_col).alias("valid_from")
    valid_to = F.lead(date_col).over(version_window).alias("valid_to")
    return periods_df.select(
        *keys, "version", *attributes, valid_from, valid_to, "loads"
    )
