"""Sketches and other bounded-memory summaries for high-cardinality data."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import ColumnOrName, as_column
from tallyhouse.operators.skew import bucket_sizes, key_bucket

# 2^14 registers give a standard error of 0.8%, so a 5% error is six standard errors.
_REGISTER_BITS = 14
_BUCKETS_PER_HEAVY_KEY = 32


def distinct_sketch(column: ColumnOrName) -> Column:
    """Aggregate the non-null values into a HyperLogLog sketch."""
    return F.hll_sketch_agg(column, _REGISTER_BITS)


def estimate_distinct_count(sketch: ColumnOrName) -> Column:
    """Aggregate HyperLogLog sketches into the estimated distinct count of their union."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch, allowDifferentLgConfigK=True))


def median_and_iqr(
    column: ColumnOrName, *, places: int, limit: float, weight: str | None = None
) -> Column:
    """Aggregate values into a struct of the median (``centre``) and the interquartile range (``spread``).

    Values are clipped to ``[-limit, limit]`` and rounded to ``places`` decimal places. This bounds the size of the
    aggregate's histogram and, unlike an approximate percentile, the result does not depend on row order.
    """
    column = as_column(column)
    quantized = (
        F.rint(
            F.when(F.abs(column) > limit, F.signum(column) * limit).otherwise(column)
            * 10**places
        )
        / 10**places
    )
    quartiles = F.percentile(
        quantized, [0.25, 0.5, 0.75], F.col(weight) if weight else 1
    )
    return F.struct(
        quartiles[1].alias("centre"), (quartiles[2] - quartiles[0]).alias("spread")
    )


def find_heavy_hitters(
    df: DataFrame, keys: Sequence[str], min_share: Fraction
) -> DataFrame:
    """Return the keys found in at least ``min_share`` of the rows, with their exact ``frequency`` and ``total_rows``.

    The first pass counts rows per hash bucket; at most ``1 / min_share`` buckets can reach the threshold. The second
    pass counts only the keys in those buckets, so about 97% of the infrequent keys are never shuffled (Fang et al.,
    "Computing Iceberg Queries Efficiently", 1998).
    """
    num_buckets = math.ceil(_BUCKETS_PER_HEAVY_KEY / min_share)
    bucket_counts = dict(bucket_sizes(df, keys, num_buckets).collect())
    total_rows = sum(bucket_counts.values())
    min_count = math.ceil(total_rows * min_share)
    heavy_buckets = [
        bucket for bucket, size in bucket_counts.items() if size >= min_count
    ]
    return (
        df.filter(key_bucket(keys, num_buckets).isin(heavy_buckets))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("frequency"),
            F.lit(total_rows).cast("bigint").alias("total_rows"),
        )
        .filter(F.col("frequency") >= min_count)
    )
