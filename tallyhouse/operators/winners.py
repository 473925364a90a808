"""Deduplication by selecting the first row per key. Nulls in that row are never filled from later rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.text import ColumnOrName
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.skew import HotKeys
from tallyhouse.sources.scratch import materialize


def latest_first(date_col: ColumnOrName) -> Column:
    """Return an ascending sort key that puts the latest date first."""
    return -F.unix_date(date_col)


def first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    columns: Sequence[ColumnOrName],
    /,
    **aggregates: Column,
) -> DataFrame:
    """Return one row per key with ``columns`` from the first row in ``order``, plus any additional ``aggregates``.

    Uses an aggregation instead of a window, so each task reduces a hot key to one row before the shuffle.
    """
    first_row = F.min_by(F.struct(*columns), F.struct(*order)).alias("_first")
    extra_aggregates = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return (
        rows.groupBy(*keys)
        .agg(first_row, *extra_aggregates)
        .select(*keys, "_first.*", *aggregates)
    )


def propagate_first_values(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    columns: Sequence[str],
) -> DataFrame:
    """Overwrite ``columns`` in every row with the values from the first row of its key. Keys must not be null.

    Non-hot keys use a window, which takes a single shuffle. Hot keys bypass the window: their first rows are found
    by aggregation and attached with a salted join.
    """
    hot_keys = HotKeys.of(rows, keys)
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    first_values = {name: F.first(name).over(window) for name in columns}
    if not hot_keys:
        return rows.withColumns(first_values)
    hot_df = rows.filter(hot_keys.holds_row())
    joined_df = hot_keys.join(
        hot_df.drop(*columns), first_per_key(hot_df, keys, order, columns), "inner"
    )
    return (
        rows.filter(~hot_keys.holds_row())
        .withColumns(first_values)
        .unionByName(joined_df)
    )


def first_row_flags(
    keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> dict[str, Column]:
    """Return the flag columns that :func:`flag_first_row` adds, for data known to have no hot keys."""
    values = F.struct(*columns)
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return {
        "is_first": F.row_number().over(window) == 1,
        "differs": F.first(values).over(window) != values,
    }


def flag_first_row(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``is_first``, true for exactly one row per key, and ``differs``, true where ``columns`` differ from that row.

    Null is treated as a regular key value. As in :func:`propagate_first_values`, hot keys bypass the window.
    """
    keyed_df = rows.withColumn("_key", F.struct(*keys))
    values = F.struct(*columns)
    hot_keys = HotKeys.of(keyed_df, ["_key"])
    flags = first_row_flags(keys, order, columns)
    # Repartition first so that the window's copy of the columns is not shuffled.
    if not hot_keys:
        return rows.repartition(*keys).withColumns(flags)
    hot_df = keyed_df.filter(hot_keys.holds_row())
    first_rows_df = materialize(
        first_per_key(
            hot_df, ["_key"], order, [F.struct(*rows.columns).alias("_winner")]
        )
    )
    first_sort_key, first_values = (
        F.struct(*(F.col("_winner")[name] for name in names))
        for names in (order, columns)
    )
    duplicates_df = hot_keys.join(hot_df, first_rows_df, "inner", order).filter(
        F.struct(*order) != first_sort_key
    )
    flagged_dfs = (
        keyed_df.filter(~hot_keys.holds_row()).repartition(*keys).withColumns(flags),
        first_rows_df.select("_winner.*").withColumns(
            {"is_first": F.lit(True), "differs": F.lit(False)}
        ),
        duplicates_df.withColumns(
            {"is_first": F.lit(False), "differs": values != first_values}
        ),
    )
    return union_all(df.select(*rows.columns, *flags) for df in flagged_dfs)
