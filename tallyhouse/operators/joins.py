"""Skew-aware lookup joins, and the anti-join used for insert-if-absent."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.text import ColumnOrName, all_not_null, as_column
from tallyhouse.operators.skew import HotKeys
from tallyhouse.sources.scratch import materialize

# A table at least this many times larger than the other side of the join is pruned before the shuffle.
_SIZE_IMBALANCE_RATIO = 100


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame, which is based on its source files."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def materialize_unless_broadcastable(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame unless it is known to be small enough to broadcast.

    Spark estimates an aggregate to be as large as its input.
    """
    return df if fits_broadcast(df) else materialize(df)


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    skew_from: DataFrame | None = None,
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Run an inner, left, semi or anti join to a lookup table with few rows per key, handling skew in ``df``.

    A lookup table within the broadcast threshold is broadcast. A larger one is shuffled, with the hot keys of ``df``
    salted. Detecting hot keys scans the join keys; if ``df`` is expensive to compute, pass a cheaper DataFrame with
    a similar key distribution as ``skew_from``. ``salt_by`` optionally names columns that distinguish rows with the
    same key, so that computing the salt does not read the other columns.

    The size of a join or an aggregate is unknown until it has run, so materialize such a lookup table first.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    hot_keys = HotKeys.of(df if skew_from is None else skew_from, keys)
    return hot_keys.join(df, prune_to_keys(lookup_df, df, keys), how, salt_by)


def anti_join(df: DataFrame, existing_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` with no null-safe key match in ``existing_df``. ``df`` must be unique by ``keys``."""
    return df.join(
        _prefix_keys(prune_to_keys(existing_df, df, keys), keys),
        _null_safe_join_condition(keys),
        "left_anti",
    )


def in_batch_key_range(key: ColumnOrName, batch: DataFrame) -> Column:
    """Build a predicate for keys that could match the batch: null, or between the batch's minimum and maximum.

    For a key that increases with each load, this filters out most of a large table before joining it to the batch.
    """
    key = as_column(key)
    return key.isNull() | (
        (key >= batch.agg(F.min(key)).scalar())
        & (key <= batch.agg(F.max(key)).scalar())
    )


def key_pruning_filter(batch: DataFrame, key: str, num_ranges: int = 32) -> Column:
    """Build a predicate of up to ``num_ranges`` key ranges that cover all ids of a materialized batch.

    The bounds are literals, so predicate pushdown skips the files, row groups and pages outside the ranges.
    """
    min_key, max_key = batch.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return F.lit(False)
    bucket = F.expr(
        f"(`{key}` - {min_key}) DIV {(max_key - min_key) // num_ranges + 1}"
    )
    bounds = (
        batch.dropna(subset=key).groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    )
    return F.expr(
        " OR ".join(
            f"`{key}` >= {low} AND `{key}` <= {high}" for _, low, high in sorted(bounds)
        )
    )


def as_of_lookup(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    date_col: str,
    valid_from: str,
) -> DataFrame:
    """Join each row to the latest version of its key valid on or before its date, or to nulls if there is none.

    All version columns come from the same version. To avoid comparing each row with every version of its key, the
    distinct lookup dates are unioned with the versions into one timeline per key, whose size is bounded by the number
    of calendar days. The rows are then equi-joined on key and date. ``df`` is scanned more than once, so it should
    be materialized.
    """
    version = F.struct(*(name for name in versions.columns if name not in keys))
    timeline = (
        versions.select(
            *keys, F.col(valid_from).alias(date_col), version.alias("_version")
        )
        .unionByName(df.select(*keys, date_col).distinct(), allowMissingColumns=True)
        .filter(all_not_null(*keys, date_col))
        .withColumn("_asked", F.isnull("_version"))
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(date_col, "_asked")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    versions_by_date = (
        timeline.withColumn(
            "_version", F.last("_version", ignorenulls=True).over(running_window)
        )
        .filter(F.col("_asked") & F.isnotnull("_version"))
        .select(*keys, date_col, "_version.*")
    )
    return lookup(df, materialize(versions_by_date), [*keys, date_col])


def prune_to_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Filter a large ``df`` to the keys in ``keys_df`` with a broadcast semi-join, if ``keys_df`` is small enough."""
    if (
        fits_broadcast(df)
        or not fits_broadcast(keys_df)
        or estimated_bytes(df) < _SIZE_IMBALANCE_RATIO * estimated_bytes(keys_df)
    ):
        return df
    return df.join(
        F.broadcast(_prefix_keys(keys_df, keys)),
        _null_safe_join_condition(keys),
        "left_semi",
    )


def _prefix_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.selectExpr(*(f"`{key}` AS `_other_{key}`" for key in keys))


def _null_safe_join_condition(keys: Sequence[str]) -> Column:
    return F.expr(" AND ".join(f"`{key}` <=> `_other_{key}`" for key in keys))
