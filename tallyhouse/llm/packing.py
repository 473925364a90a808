"""Pack tokenized documents into fixed-capacity training sequences, splitting only documents that exceed it."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import concat_ranges, slice_by_bytes
from tallyhouse.llm.bin_plan import plan_bins
from tallyhouse.llm.corpus import sanitized_text, wrap_rows
from tallyhouse.llm.execution import Batches, make_arrow_udf, map_batches, store
from tallyhouse.llm.tokenizing import (
    TEXT_AT_ONCE,
    Vocabulary,
    encode_documents,
    ids_to_binary,
)
from tallyhouse.operators.numbering import number_rows


def tokenize_and_split(
    docs: DataFrame, vocabulary: Vocabulary, *, end_id: int, capacity: int = 2048
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, and split the token ids into pieces of at most ``capacity``.

    Returns one row per piece: ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length``,
    and ``ids`` as little-endian uint32. Only a document's last piece may be shorter than ``capacity``. A null or empty
    text produces one piece containing only ``end_id``. Duplicate rows and rows with a null id are processed like any
    other, and an empty input produces an empty result.
    """

    def split_batches(batches: Batches) -> Batches:
        encoder = vocabulary.encoder()
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in slice_by_bytes(batch["text"], TEXT_AT_ONCE)
        ):
            ids, token_counts = encode_documents(encoder, rows["text"], end_id)
            piece_counts = -(-token_counts // capacity)
            doc_idx = np.repeat(np.arange(len(rows)), piece_counts)
            piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            lengths = np.minimum(token_counts[doc_idx] - piece_idx * capacity, capacity)
            pieces = {
                "doc_id": rows["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * capacity,
                "length": lengths,
                "ids": ids_to_binary(ids, lengths),
            }
            yield pa.record_batch(pieces)

    texts = docs.select(F.col("doc_id").cast("bigint"), sanitized_text().alias("text"))
    return map_batches(
        texts,
        split_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack(
    pieces: DataFrame,
    *,
    capacity: int = 2048,
    groups: int = 512,
    small_share: float = 1 / 3,
) -> DataFrame:
    """Bin-pack pieces into few sequences, adding a ``sequence_id`` and ``offset`` that start at 0 and leave no gaps.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other length raises
    ``ValueError``. Other columns are passed through, but existing ``sequence_id`` and ``offset`` columns are replaced.
    Pieces of equal length are assigned in ``doc_id``, ``piece`` order, and each duplicate row gets its own position.

    Pieces longer than ``small_share`` of the capacity are rounded to at most ``groups`` sizes (see ``bin_plan``).
    The plan is built from a histogram of lengths, and each piece's position is then looked up by its rank.
    """
    spark = pieces.sparkSession
    rows = store(
        wrap_rows(pieces.drop("sequence_id", "offset"), F.col("length").cast("bigint"))
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    length_counts = dict(rows.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces have no length from 1 to {capacity}"
        )
    plan = spark.sparkContext.broadcast(
        plan_bins(length_counts, capacity, groups, int(small_share * capacity))
    )

    def locate(ranks: pa.Array, lengths: pa.Array) -> pa.Array:
        positions = plan.value.locate(ranks.to_numpy(), lengths.to_numpy())
        return pa.StructArray.from_arrays(positions, ["sequence_id", "offset"])

    position = make_arrow_udf(spark, locate, "sequence_id bigint, offset bigint")(
        "rank", "length"
    )
    ranked = number_rows(
        rows, [F.desc("length"), "row.doc_id", "row.piece"], "rank", after=-1
    )
    return ranked.select("row", position.alias("place")).select("row.*", "place.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence, with ``sequence_id``, ``length`` and ``ids``.

    The parallel arrays ``doc_ids``, ``offsets`` and ``pieces`` hold each piece's document, start offset and index.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "piece", "ids"))
    ).alias("placed")
    # A sequence's pieces are scattered across partitions, so map-side aggregation would not reduce the shuffle.
    grouped = (
        packed.repartition("sequence_id")
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces)
    )
    return grouped.select(
        "sequence_id",
        "length",
        F.aggregate(
            "placed.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("placed.doc_id").alias("doc_ids"),
        F.col("placed.offset").alias("offsets"),
        F.col("placed.piece").alias("pieces"),
    )


def pack_sequences(pieces: DataFrame, *, capacity: int = 2048) -> DataFrame:
    """Compute ``assemble_sequences(pack(pieces))`` with less shuffle I/O.

    The token ids are materialized first and joined back only after positions have been assigned.
    """
    stored = store(
        pieces.withColumn("piece_id", F.monotonically_increasing_id()),
        compression="zstd",
    )
    positions = pack(
        stored.select("piece_id", "doc_id", "piece", "length"), capacity=capacity
    )
    positions = store(positions.select("piece_id", "sequence_id", "offset"))
    return assemble_sequences(
        stored.drop("sequence_id", "offset").join(positions, "piece_id")
    )
