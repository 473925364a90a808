"""Split conversations of any length into bounded-size segments and aggregate the segments per conversation."""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.functions.text import ColumnOrName
from tallyhouse.llm.execution import Batches, map_batches, store
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.numbering import number_rows
from tallyhouse.operators.skew import HotKeys

SEGMENT_TURNS = 256
SEGMENT = ["conv_id", "segment", "segments"]

# Per-conversation limit; an aggregation task holds up to 128 conversations in memory at once.
_MAX_JOINED_BYTES = 1 << 20


def with_conversation_key(rows: DataFrame) -> DataFrame:
    """Add ``conversation``, a non-null join key that lets rows with a null ``conv_id`` match each other."""
    return rows.withColumn("conversation", F.struct("conv_id"))


def assign_segments(
    turns_df: DataFrame, order: Sequence[ColumnOrName], size: int = SEGMENT_TURNS
) -> DataFrame:
    """Add a zero-based ``segment`` index and ``segments``, the segment count of the row's conversation.

    A segment is ``size`` consecutive rows sorted by ``order``, regardless of their turn numbers. Ties are broken
    arbitrarily, so tied rows must be interchangeable. Only conversations longer than ``size`` are sorted.
    """
    keyed_df = with_conversation_key(turns_df)
    single_segment_cols = {"segment": F.expr("0L"), "segments": F.expr("1L")}
    long_keys_df = store(
        keyed_df.groupBy("conversation")
        .count()
        .where(F.col("count") > size)
        .drop("count")
    )
    if long_keys_df.isEmpty():
        return turns_df.withColumns(single_segment_cols)
    # Salting cannot spread identical rows, so hot keys bypass all joins until each row has a unique number.
    hot_keys = HotKeys.of(keyed_df, ["conversation"])
    is_hot = hot_keys.holds_row() if hot_keys else F.lit(False)
    short_df, long_df = (
        lookup(keyed_df.where(~is_hot), long_keys_df, ["conversation"], how)
        for how in ("left_anti", "left_semi")
    )
    hot_or_long_df = store(
        keyed_df.where(is_hot)
        .unionByName(long_df)
        .withColumn("tie", F.monotonically_increasing_id())
    )
    numbered_df = number_rows(hot_or_long_df, ["conv_id", *order, "tie"], "place")
    ranges_df = numbered_df.groupBy("conversation").agg(
        F.min("place").alias("first_place"), F.count("*").alias("places")
    )
    segmented_df = lookup(
        numbered_df, store(ranges_df), ["conversation"], "inner", salt_by=["place"]
    ).select(
        *turns_df.columns,
        F.expr(f"(place - first_place) DIV {size} AS segment"),
        F.expr(f"(places + {size - 1}) DIV {size} AS segments"),
    )
    return segmented_df.unionByName(
        short_df.drop("conversation").withColumns(single_segment_cols)
    )


def aggregate_by_conversation(
    segments: DataFrame,
    *,
    sums: Sequence[str],
    digests: Sequence[str],
    joined: Sequence[str] = (),
) -> DataFrame:
    """Return one row per ``conv_id``, summing the ``sums`` columns and concatenating ``joined`` in segment order.

    For each column in ``digests``, only the SHA-256 of the concatenated text is returned, as ``<name>_sha256``.

    Conversations that fit in memory use built-in functions. Spark has no incremental SHA-256, so the segments of larger
    conversations are streamed through ``hashlib`` instead. Both paths produce the same digest.
    """
    is_single_segment = F.col("segments") == 1
    digest_cols = (
        F.when(is_single_segment, F.sha2(name, 256)).otherwise(F.col(name)).alias(name)
        for name in digests
    )
    keyed_df = with_conversation_key(
        store(segments.select(*SEGMENT, *sums, *joined, *digest_cols))
    )
    multi_segment_df = keyed_df.where(~is_single_segment)
    num_bytes = sum(F.octet_length(name).cast("bigint") for name in digests)
    sizes_df = multi_segment_df.groupBy("conversation").agg(
        F.sum(num_bytes).alias("bytes")
    )
    oversized_df = store(sizes_df.where(F.col("bytes") > _MAX_JOINED_BYTES))
    flagged_df = lookup(
        multi_segment_df, oversized_df, ["conversation"], salt_by=["segment"]
    )
    fits_in_memory = F.isnull("bytes")

    def concat_segments(name: str, condition: Column) -> Column:
        return F.array_join(
            F.sort_array(F.collect_list(F.when(condition, F.struct("segment", name))))[
                name
            ],
            "",
        )

    totals_df = flagged_df.groupBy("conversation").agg(
        *(F.sum(name).alias(name) for name in sums),
        *(concat_segments(name, F.lit(True)).alias(name) for name in joined),
        *(
            F.sha2(concat_segments(name, fits_in_memory), 256).alias(name)
            for name in digests
        ),
    )
    if not oversized_df.isEmpty():
        streamed_df = _compute_digests_incrementally(
            flagged_df.where(~fits_in_memory), digests
        ).withColumn("streamed", F.struct(*digests))
        totals_df = totals_df.join(streamed_df.drop(*digests), "conversation", "left")
        totals_df = totals_df.withColumns(
            {name: F.coalesce(f"streamed.{name}", name) for name in digests}
        ).drop("streamed")
    sha256_cols = (F.col(name).alias(f"{name}_sha256") for name in digests)
    combined_df = (
        keyed_df.where(is_single_segment).select(*totals_df.columns).union(totals_df)
    )
    return combined_df.select("conversation.conv_id", *sums, *joined, *sha256_cols)


def _compute_digests_incrementally(
    segments_df: DataFrame, column_names: Sequence[str]
) -> DataFrame:
    sorted_df = segments_df.repartition("conversation").sortWithinPartitions(
        "conversation", "segment"
    )
    sorted_df = sorted_df.select("conversation", *column_names)
    schema = sorted_df.schema.toNullable()

    def hash_partition(batches: Batches) -> Batches:
        segments = (segment for batch in batches for segment in batch.to_pylist())
        for conversation, conversation_segments in groupby(
            segments, key=itemgetter("conversation")
        ):
            hashers = {name: sha256() for name in column_names}
            for segment in conversation_segments:
                for name, hasher in hashers.items():
                    hasher.update(segment[name].encode())
            row = {"conversation": conversation} | {
                name: hasher.hexdigest() for name, hasher in hashers.items()
            }
            yield pa.RecordBatch.from_pylist([row], to_arrow_schema(schema))

    return map_batches(sorted_df, hash_partition, schema.toDDL())
