"""Data skew detection, salted joins and partition sizing.

Rows are counted per hash bucket instead of per key. This takes one narrow scan and a shuffle of bounded size,
regardless of key cardinality. A key can only be hot if its bucket is.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

_BUCKETS_PER_TASK = 32
_PIECES_PER_TASK = 4
_ROWS_PER_TASK = 125_000
_SALT = "_salt"


def key_bucket(keys: Sequence[Column | str], num_buckets: int) -> Column:
    """Return the hash bucket of a key. Null keys are also assigned a bucket."""
    return F.pmod(F.xxhash64(*keys), num_buckets)


def bucket_sizes(rows: DataFrame, keys: Sequence[str], num_buckets: int) -> DataFrame:
    """Return ``bucket`` and ``count`` for each non-empty hash bucket, at most ``num_buckets`` rows."""
    return rows.groupBy(key_bucket(keys, num_buckets).alias("bucket")).count()


def num_shuffle_partitions(rows: DataFrame) -> int:
    """Return the configured number of shuffle partitions, preferring AQE's initial partition count if set."""
    conf = rows.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def num_partitions_for_tables(*tables: DataFrame, copies: int = 1) -> int:
    """Choose a partition count from the row counts of materialized tables, so each partition fits a small hash table.

    Spark sizes partitions by compressed bytes, which is a poor estimate of the memory needed to group narrow rows.
    ``copies`` is the number of rows a task produces per input row.
    """
    return num_partitions_for_rows(
        tables[0].sparkSession, copies * sum(table.count() for table in tables)
    )


def num_partitions_for_rows(spark: SparkSession, count: int) -> int:
    """Choose a partition count like :func:`num_partitions_for_tables`, but for a known row count."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(count / _ROWS_PER_TASK))


def repartition_by_key(rows: DataFrame, keys: Sequence[str], count: int) -> DataFrame:
    """Repartition roughly ``count`` rows by key, into partitions small enough to sort without spilling."""
    if count <= _ROWS_PER_TASK:
        return rows.repartition(*keys)
    return rows.repartition(num_partitions_for_rows(rows.sparkSession, count), *keys)


@dataclass(frozen=True)
class HotKeys:
    """The hot hash buckets of a key, with the number of salt values for each in ``pieces``. Falsy if there are none."""

    key_types: Mapping[str, DataType]
    buckets: int
    pieces: Mapping[int, int]
    counted_rows: int

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Detect hot buckets with a full count. The collected result scales with the partition count, not the data size."""
        num_partitions = num_shuffle_partitions(rows)
        num_buckets = num_partitions * _BUCKETS_PER_TASK
        observation = Observation()
        bucket_counts_df = bucket_sizes(rows, keys, num_buckets).observe(
            observation, F.sum("count").alias("rows")
        )
        # The number of buckets that exceed the target split size cannot be greater than the number of splits.
        largest_buckets = (
            bucket_counts_df.orderBy(F.desc("count"))
            .limit(num_partitions * _PIECES_PER_TASK)
            .collect()
        )
        total_rows = observation.get["rows"] if largest_buckets else 0
        split_size = math.ceil(total_rows / (num_partitions * _PIECES_PER_TASK))
        salt_counts = {
            bucket: math.ceil(size / split_size)
            for bucket, size in largest_buckets
            if size > split_size
        }
        return cls(
            {key: rows.schema.toNullable()[key].dataType for key in keys},
            num_buckets,
            salt_counts,
            total_rows,
        )

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def holds_row(self) -> Column:
        """Return a predicate that is true for rows whose key falls in a hot bucket."""
        return self._pieces_of_row() > 1

    def join(
        self,
        rows: DataFrame,
        lookup_df: DataFrame,
        how: str,
        salt_by: Sequence[str] = (),
    ) -> DataFrame:
        """Join on the key, salting hot rows and replicating the matching ``lookup_df`` rows for each salt value.

        The salt is a hash of the ``salt_by`` columns instead of a random number, so task retries are deterministic.
        These columns should distinguish rows that share a key. The default is all columns except floating-point
        ones, whose low-order bits can differ on a retry; this prevents those default columns from being pruned.
        """
        keys = list(self.key_types)
        if not self:
            return rows.join(lookup_df, keys, how)
        num_salts = self._pieces_of_row()
        non_float_cols = [
            name
            for name, sql_type in rows.dtypes
            if "double" not in sql_type and "float" not in sql_type
        ]
        salted_df = rows.withColumn(
            _SALT, F.pmod(F.hash(*keys, *(salt_by or non_float_cols)), num_salts)
        )
        replicated_df = lookup_df.withColumn(
            _SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted_df.join(replicated_df, [*keys, _SALT], how).drop(_SALT)

    def _pieces_of_row(self) -> Column:
        # Equal numbers of different widths hash differently, so cast both sides to the types used for skew detection.
        bucket = key_bucket(
            [F.col(key).try_cast(key_type) for key, key_type in self.key_types.items()],
            self.buckets,
        )
        # Spark's map lookup is a linear scan, so list the largest buckets first and skip it for non-hot rows.
        map_entries = ", ".join(
            f"{hot_bucket}L, {num_salts}"
            for hot_bucket, num_salts in Counter(self.pieces).most_common()
        )
        return F.when(
            bucket.isin(*self.pieces), F.expr(f"map({map_entries})")[bucket]
        ).otherwise(1)


def repartition_unless_skewed(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by key so that downstream operations on that key share one shuffle.

    If any key is hot, return the input unchanged so that partial aggregation can reduce it before the shuffle.
    """
    return rows if HotKeys.of(rows, keys) else rows.repartition(*keys)
