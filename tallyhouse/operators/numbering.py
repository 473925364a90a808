"""Global row numbers, running totals and exact medians, without moving all rows to a single partition.

Rows are range-partitioned and each partition is processed independently. Only one subtotal per partition is
collected. The partitions are materialized first: range boundaries are sampled, so recomputing them could produce
a different partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.text import ColumnOrName
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ranges import RangePartitioner
from tallyhouse.sources.scratch import materialize, new_scratch_path

_PARTITION_ID_COL = "_slice"
_ROW_NUMBER_COL = "_place"
# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_NUMBER_MASK = (1 << 33) - 1


def _with_partition_row_numbers(
    rows: DataFrame,
    order: Sequence[ColumnOrName],
    ranges: RangePartitioner | None = None,
) -> DataFrame:
    """Range-partition and sort the rows, adding the partition ID and a 1-based row number within each partition."""
    row_number = F.monotonically_increasing_id().bitwiseAND(_ROW_NUMBER_MASK) + 1
    partitioned_df = (
        rows.repartitionByRange(*order) if ranges is None else ranges.partition(rows)
    )
    return partitioned_df.sortWithinPartitions(*order).withColumns(
        {_PARTITION_ID_COL: F.spark_partition_id(), _ROW_NUMBER_COL: row_number}
    )


def _partition_offsets(
    subtotals: Mapping[int, object], sql_type: str
) -> tuple[Column, Column]:
    """Return columns for the sum of the preceding partitions' subtotals and for the grand total."""
    partition_ids = range(max(subtotals, default=0) + 1)
    prefix_sums = accumulate(
        (subtotals.get(partition_id) or 0 for partition_id in partition_ids), initial=0
    )
    offsets = F.split(F.lit(" ".join(map(str, prefix_sums))), " ").cast(
        f"array<{sql_type}>"
    )
    return F.get(offsets, _PARTITION_ID_COL), F.get(offsets, len(partition_ids))


def number_rows(
    rows: DataFrame,
    order: Sequence[ColumnOrName],
    output_col: str,
    *,
    after: int = 0,
    skip: Column | None = None,
    count: str | None = None,
    ranges: RangePartitioner | None = None,
) -> DataFrame:
    """Assign consecutive row numbers ``after + 1``, ``after + 2``, ... in the given order.

    Tied rows land in the same partition, so the sort key should be unique or nearly so. Rows matching ``skip`` are
    kept with a null row number. ``count`` names an optional column for the total row count.

    Sampling the range boundaries evaluates the input an extra time, unless ``ranges`` supplies a partitioner on the
    leading sort columns.
    """
    partitioned_df = materialize(
        _with_partition_row_numbers(
            rows, order if skip is None else [skip, *order], ranges
        )
    )
    is_single_partition = len(partitioned_df.inputFiles()) == 1
    count_exprs = F.count("*"), F.count_if(F.lit(True) if skip is None else ~skip)
    partition_counts = (
        []
        if is_single_partition and not count
        else partitioned_df.groupBy(_PARTITION_ID_COL).agg(*count_exprs).collect()
    )
    offset, _ = _partition_offsets(
        {
            partition_id: numbered_count
            for partition_id, _, numbered_count in partition_counts
        },
        "bigint",
    )
    total_count = F.lit(sum(size for _, size, _ in partition_counts)).cast("bigint")
    row_number = offset + F.col(_ROW_NUMBER_COL) + after
    new_columns = {
        output_col: row_number if skip is None else F.when(~skip, row_number)
    } | ({count: total_count} if count else {})
    return partitioned_df.withColumns(new_columns).drop(
        _PARTITION_ID_COL, _ROW_NUMBER_COL
    )


def number_rows_by_group(
    rows: DataFrame,
    group_col: str,
    num_groups: int,
    order: Sequence[ColumnOrName],
    output_col: str,
) -> list[DataFrame]:
    """Number the rows of each group from 1 using a single sort, and return one DataFrame per group.

    Intended for a small number of groups. ``group_col`` must hold group IDs from 0 to ``num_groups - 1``.
    """
    spark = rows.sparkSession
    path = new_scratch_path(rows.sparkSession, "table")
    partitioned_df = _with_partition_row_numbers(rows, [group_col, *order])
    partitioned_df.write.partitionBy(group_col).parquet(path)
    partition_stats = (
        spark.read.schema(partitioned_df.schema)
        .parquet(path)
        .groupBy(group_col, _PARTITION_ID_COL)
        .agg(F.count("*"), F.min(_ROW_NUMBER_COL))
    )
    partition_stats, schema, numbered_dfs = (
        sorted(partition_stats.collect()),
        partitioned_df.drop(group_col).schema,
        [],
    )
    for group_id in range(num_groups):
        group_stats = [stats[1:] for stats in partition_stats if stats[0] == group_id]
        # Read each group from its own directory so the join planner can tell when it is small.
        group_df = spark.read.schema(schema).parquet(
            *([f"{path}/{group_col}={group_id}"] if group_stats else [])
        )
        offset, _ = _partition_offsets(
            {partition_id: size for partition_id, size, _ in group_stats}, "bigint"
        )
        # Only a group's first partition can start with rows from other groups.
        first_partition_id, _, first_row_number = (
            group_stats[0] if group_stats else (0, 0, 1)
        )
        other_group_count = F.when(
            F.col(_PARTITION_ID_COL) == first_partition_id, first_row_number - 1
        ).otherwise(0)
        numbered_dfs.append(
            group_df.withColumn(
                output_col, offset + F.col(_ROW_NUMBER_COL) - other_group_count
            ).drop(_PARTITION_ID_COL, _ROW_NUMBER_COL)
        )
    return numbered_dfs


def top_n_rows(rows: DataFrame, order: Sequence[ColumnOrName], count: int) -> DataFrame:
    """Return the first ``count`` rows in ascending ``order`` with their ``position``. Each task emits at most ``count`` rows."""
    entry = F.struct(
        F.struct(*order).alias("rank"), F.struct(*rows.columns).alias("row")
    )
    top_entries_df = (
        rows.orderBy(*order)
        .limit(count)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    )
    return top_entries_df.select(F.posexplode("entries")).select(
        (F.col("pos") + 1).alias("position"), "col.row.*"
    )


def with_running_total(
    rows: DataFrame, order: Sequence[ColumnOrName], value_col: str
) -> DataFrame:
    """Add ``position``, plus the ``running_total`` and ``grand_total`` of a non-null integer or decimal column."""
    partitioned_df = materialize(_with_partition_row_numbers(rows, order))
    subtotals_df = partitioned_df.groupBy(_PARTITION_ID_COL).agg(
        F.count("*"), F.sum(value_col)
    )
    subtotals = subtotals_df.collect()
    row_offset, _ = _partition_offsets(
        {partition_id: size for partition_id, size, _ in subtotals}, "bigint"
    )
    sum_offset, grand_total = _partition_offsets(
        {partition_id: total for partition_id, _, total in subtotals},
        subtotals_df.dtypes[-1][1],
    )
    running_window = (
        Window.partitionBy(_PARTITION_ID_COL)
        .orderBy(_ROW_NUMBER_COL)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    new_columns = {
        "position": row_offset + F.col(_ROW_NUMBER_COL),
        "running_total": sum_offset + F.sum(value_col).over(running_window),
        "grand_total": grand_total,
    }
    return partitioned_df.withColumns(new_columns).drop(
        _PARTITION_ID_COL, _ROW_NUMBER_COL
    )


def lower_medians(rows: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the lower median for each non-null key: the ``ceil(n / 2)``-th smallest of its ``n`` non-null values.

    Spark's exact percentile holds all distinct values of a key in one task. This keeps them spread across partitions.
    """
    value_counts_df = (
        rows.dropna(subset=[*keys, value_col]).groupBy(*keys, value_col).count()
    )
    ranked_df = with_running_total(value_counts_df, [*keys, value_col], "count").select(
        *keys,
        value_col,
        (F.col("running_total") - F.col("count") + 1).alias("first_rank"),
        F.col("running_total").alias("last_rank"),
    )
    median_ranks_df = ranked_df.groupBy(*keys).agg(
        F.shiftright(F.min("first_rank") + F.max("last_rank"), 1).alias("middle")
    )
    is_median = F.col("middle").between(F.col("first_rank"), F.col("last_rank"))
    return (
        lookup(ranked_df, median_ranks_df, keys, "inner")
        .filter(is_median)
        .select(*keys, value_col)
    )
