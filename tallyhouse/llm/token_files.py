"""Compressed storage for a tokenized corpus, with parallel reads and writes.

The directory contains two Parquet tables. ``blocks/shard=N`` stores token ids in ascending ``doc_id`` order as rANS
blocks of whole documents (see ``rans``). Each block records its documents' ids and lengths and its corpus offset.
``frequencies`` stores the frequency table shared by all blocks. It is written last, so a directory without it is
incomplete.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import slice_by_weight, offsets, slice_by_bytes
from tallyhouse.llm.corpus import DOC_KEY_COLUMNS, doc_key_exprs, sanitized_text
from tallyhouse.llm.execution import Batches, map_batches, store
from tallyhouse.llm.rans import FrequencyTable, decode_block, encode_block
from tallyhouse.llm.tokenizing import (
    TEXT_AT_ONCE,
    Vocabulary,
    encode_documents,
    ids_to_binary,
)
from tallyhouse.sources.scratch import scratch_scope

_BLOCK_SCHEMA = (
    "start bigint, n_tokens bigint, first_id bigint, last_id bigint, "
    "doc_ids array<bigint>, lengths array<bigint>, payload binary, shard int"
)
_FREQUENCY_SCHEMA = "id int, frequency bigint"
# Each row can be several megabytes, and by default Parquet checks page and row group sizes only every 100 rows.
_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": str(32 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
}


def write_token_files(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    *,
    end_id: int,
    block_tokens: int = 1 << 21,
) -> None:
    """Tokenize each document's full text, append ``end_id``, and write the token ids to a new directory.

    A null or empty text is encoded as just ``end_id``. Duplicate rows are preserved, and rows with a null id are
    written last. A document with more than ``block_tokens`` tokens gets its own block. Empty input produces a
    directory with no blocks. Existing files are never overwritten.
    """
    spark = docs.sparkSession
    vocab_size = max(vocabulary.encoder().size, end_id + 1)
    id_type = np.min_scalar_type(vocab_size - 1).newbyteorder("<")
    with scratch_scope(spark):
        texts = docs.select(
            *doc_key_exprs(),
            F.col("doc_id").cast("bigint"),
            sanitized_text().alias("text"),
        )
        sorted_texts = (
            texts.repartitionByRange(*DOC_KEY_COLUMNS)
            .sortWithinPartitions(*DOC_KEY_COLUMNS)
            .drop(*DOC_KEY_COLUMNS)
        )
        tokenize = partial(
            _build_uncompressed_blocks, vocabulary, end_id, block_tokens, id_type
        )
        raw_blocks = store(
            map_batches(sorted_texts, tokenize, f"{_BLOCK_SCHEMA}, id_counts binary"),
            **_LARGE_ROW_WRITE_OPTIONS,
        )
        table = FrequencyTable.of_counts(_count_token_ids(raw_blocks, vocab_size))
        compress = partial(
            _compress, table, _compute_shard_offsets(raw_blocks), id_type
        )
        blocks = map_batches(raw_blocks.drop("id_counts"), compress, _BLOCK_SCHEMA)
        writer = blocks.sortWithinPartitions("shard", "start").write.options(
            compression="none", **_LARGE_ROW_WRITE_OPTIONS
        )
        writer.partitionBy("shard").parquet(f"{path}/blocks")
    frequencies = pa.table(
        {
            "id": np.arange(vocab_size, dtype=np.int32),
            "frequency": table.frequencies.astype(np.int64),
        }
    )
    spark.createDataFrame(frequencies).coalesce(1).write.parquet(f"{path}/frequencies")


def read_token_files(
    spark: SparkSession, path: str, doc_ids: range | None = None
) -> DataFrame:
    """Return each document's ``doc_id``, ``start`` (token offset), ``n_tokens`` and ``ids`` (little-endian uint32).

    If ``doc_ids`` is given, only the blocks and segments containing those documents are decoded. A corrupt block
    fails the job.
    """
    frequencies = (
        spark.read.schema(_FREQUENCY_SCHEMA)
        .parquet(f"{path}/frequencies")
        .toArrow()
        .sort_by("id")
    )
    blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(f"{path}/blocks")
    if doc_ids is not None:
        blocks = blocks.filter(
            (F.col("last_id") >= doc_ids.start) & (F.col("first_id") < doc_ids.stop)
        )
    decode = partial(
        _decompress, FrequencyTable(frequencies["frequency"].to_numpy()), doc_ids
    )
    return map_batches(
        blocks, decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _build_uncompressed_blocks(
    vocabulary: Vocabulary,
    end_id: int,
    block_tokens: int,
    id_type: np.dtype,
    batches: Batches,
) -> Batches:
    """Yield uncompressed blocks with their token id counts. ``start`` is relative to the beginning of the shard."""
    encoder = vocabulary.encoder()
    shard = TaskContext.get().partitionId()
    start = 0
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"], TEXT_AT_ONCE)
    ):
        ids, lengths = encode_documents(encoder, rows["text"], end_id)
        doc_offsets = offsets(lengths)
        for doc_slice in slice_by_weight(lengths, block_tokens):
            token_ids = ids[doc_offsets[doc_slice.start] : doc_offsets[doc_slice.stop]]
            doc_ids = rows["doc_id"][doc_slice]
            non_null_ids = doc_ids.drop_null().to_pylist() or [None]
            block = {
                "start": [start],
                "n_tokens": [len(token_ids)],
                "first_id": pa.array(non_null_ids[:1], pa.int64()),
                "last_id": pa.array(non_null_ids[-1:], pa.int64()),
                "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                "lengths": [lengths[doc_slice]],
                "payload": [token_ids.astype(id_type).tobytes()],
                "shard": pa.array([shard], pa.int32()),
                "id_counts": [np.bincount(token_ids).astype("<u4").tobytes()],
            }
            yield pa.record_batch(block)
            start += len(token_ids)


def _count_token_ids(raw_blocks: DataFrame, vocab_size: int) -> np.ndarray:
    """Count the occurrences of each token id in the corpus. Each task pre-aggregates to one count per id."""

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(vocab_size, np.int64)
        for block_counts in (
            np.frombuffer(block.as_buffer(), "<u4")
            for batch in batches
            for block in batch["id_counts"]
        ):
            counts[: len(block_counts)] += block_counts
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = map_batches(
        raw_blocks.select("id_counts"), count_partition, "id bigint, count bigint"
    )
    totals = partial_counts.groupBy("id").sum("count").toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals.column(0).to_numpy()] = totals.column(1).to_numpy()
    return counts


def _compute_shard_offsets(raw_blocks: DataFrame) -> np.ndarray:
    """Return the starting token offset of each shard. There is one shard per shuffle partition."""
    shard_sizes = dict(raw_blocks.groupBy("shard").sum("n_tokens").collect())
    return offsets(
        np.array(
            [shard_sizes.get(shard, 0) for shard in range(max(shard_sizes, default=0))],
            np.int64,
        )
    )


def _compress(
    table: FrequencyTable, shard_starts: np.ndarray, id_type: np.dtype, batches: Batches
) -> Batches:
    for batch in batches:
        payloads = [
            encode_block(np.frombuffer(payload.as_buffer(), id_type), table)
            for payload in batch["payload"]
        ]
        starts = batch["start"].to_numpy() + shard_starts[batch["shard"].to_numpy()]
        updated_columns = {"start": starts, "payload": pa.array(payloads, pa.binary())}
        yield pa.record_batch(
            dict(zip(batch.column_names, batch.columns)) | updated_columns
        )


def _decompress(
    table: FrequencyTable, wanted: range | None, batches: Batches
) -> Batches:
    for block in (block for batch in batches for block in batch.to_struct_array()):
        doc_ids, lengths = block["doc_ids"].values, block["lengths"].values.to_numpy()
        is_selected = [
            wanted is None or doc_id is not None and doc_id in wanted
            for doc_id in doc_ids.to_pylist()
        ]
        if not any(is_selected):
            continue
        first, last = np.flatnonzero(is_selected)[[0, -1]]
        doc_offsets = offsets(lengths)
        doc_slice = slice(first, last + 1)
        ids = decode_block(
            block["payload"].as_py(), table, doc_offsets[first], doc_offsets[last + 1]
        )
        documents = {
            "doc_id": doc_ids[doc_slice],
            "start": block["start"].as_py() + doc_offsets[doc_slice],
            "n_tokens": lengths[doc_slice],
            "ids": ids_to_binary(ids, lengths[doc_slice]),
        }
        yield (
            pa.record_batch(documents)
            if all(is_selected)
            else pa.record_batch(documents).filter(is_selected[doc_slice])
        )
