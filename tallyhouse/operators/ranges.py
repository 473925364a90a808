"""Range partitioning with boundaries precomputed from a sample of a narrow, materialized table.

Spark's built-in range partitioning samples the DataFrame it is about to shuffle. That evaluates the input twice,
including any joins, and may pick different boundaries each time. Precomputed boundaries avoid both problems and can
be shared by several tables.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SAMPLE_PER_RANGE = 100
_MAX_SAMPLE = 1_000_000


@dataclass(frozen=True)
class RangePartitioner:
    """Partitions rows on the integer columns ``keys``, using ``starts`` as ascending, inclusive lower bounds.

    Keys below the first bound go to the first partition, so every row has a partition. Nulls sort first.
    """

    keys: tuple[str, ...]
    starts: tuple[tuple[int, ...], ...]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        num_partitions: int,
        *,
        min_rows: int = 1,
        keys_of: Callable[[DataFrame], DataFrame] = lambda sample_df: sample_df,
    ) -> RangePartitioner:
        """Build a partitioner that splits the materialized ``df`` into up to ``num_partitions`` ranges of similar size.

        Each range holds roughly ``min_rows`` rows or more. ``keys_of`` maps a sample of ``df`` to the key columns.
        The sample has about 100 rows per range, capped at a million, so it is safe to broadcast. It only affects
        how balanced the partitions are.
        """
        total_rows = df.count()
        num_partitions = max(min(num_partitions, total_rows // min_rows), 1)
        sample_size = min(num_partitions * _SAMPLE_PER_RANGE, _MAX_SAMPLE)
        sample_df = keys_of(
            df.sample(sample_size / max(total_rows, sample_size), seed=0)
        )
        sampled_keys = (
            sorted(map(tuple, sample_df.dropna().collect()))
            if num_partitions > 1
            else []
        )
        sampled_keys = sampled_keys or [(0,) * len(sample_df.columns)]
        lower_bounds = {
            sampled_keys[len(sampled_keys) * partition_id // num_partitions]
            for partition_id in range(num_partitions)
        }
        return cls(tuple(sample_df.columns), tuple(sorted(lower_bounds)))

    def __len__(self) -> int:
        return len(self.starts)

    def key(self) -> Column:
        """Return the key columns as a single struct."""
        return F.struct(*(F.col(key).cast("bigint").alias(key) for key in self.keys))

    def start(self, partition_id: Column) -> Column:
        """Return the lower bound of a partition as a struct."""
        return F.struct(
            *(value.alias(key) for key, value in self._start_values(partition_id))
        )

    def number(self) -> Column:
        """Return each row's 0-based partition ID, found by binary search."""
        strides = [1 << level for level in reversed(range(len(self).bit_length()))]

        def search_step(current_id: Column, stride: Column) -> Column:
            candidate_id = current_id + stride
            return F.when(
                (candidate_id < len(self)) & self._has_reached(candidate_id),
                candidate_id,
            ).otherwise(current_id)

        return F.aggregate(F.lit(strides), F.lit(0), search_step)

    def partition(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` so that range ``i`` lands in partition ``i``."""
        return df.repartitionById(len(self), self.number())

    def _start_values(self, partition_id: Column) -> list[tuple[str, Column]]:
        bound_arrays = (
            F.split(F.lit(" ".join(map(str, bounds))), " ").cast("array<bigint>")
            for bounds in zip(*self.starts)
        )
        # Spark constant-folds these arrays, but zipping them would be re-evaluated for every row.
        return [
            (key, F.get(bound_array, partition_id))
            for key, bound_array in zip(self.keys, bound_arrays)
        ]

    def _has_reached(self, partition_id: Column) -> Column:
        """Check whether a row's key is at or above a partition's lower bound. Later columns are only evaluated on ties."""
        is_at_or_above = F.lit(True)
        for key, lower_bound in reversed(self._start_values(partition_id)):
            is_at_or_above = F.when(
                F.col(key) == lower_bound, is_at_or_above
            ).otherwise(F.col(key) > lower_bound)
        return is_at_or_above
