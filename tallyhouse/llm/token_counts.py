"""Exact token counting, including for documents too large to tokenize in a single call.

A large text is tokenized in overlapping chunks. Adjacent chunks are spliced at a unit (a token or pre-tokenized word)
that has the same character span in both and is clear of either chunk's edge. Splicing there is exact:

* A token sequence is a text's BPE encoding if and only if every pair of adjacent tokens is the encoding of its own
  characters (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Every adjacent pair in the spliced
  sequence occurs in one of the chunks, so that sequence is the encoding of the full text.
* If a regex pre-tokenizer splits the text into words, matching restarts at each word and words are encoded
  independently. From a shared word onward, the later chunk therefore yields the same tokens as the full text.

If the chunks share no unit, e.g. in a long run of one character, the overlap is widened until they do.
"""

from __future__ import annotations

from bisect import bisect_left
from functools import lru_cache
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import slice_by_bytes
from tallyhouse.llm.corpus import sanitized_text
from tallyhouse.llm.execution import Batches, map_batches
from tallyhouse.llm.tokenizing import TEXT_AT_ONCE, Encoder, Vocabulary


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each document's full text, without a shuffle.

    Counts match a single tokenizer call regardless of chunk size. Each input row produces one output row, including
    duplicates and rows with a null id. Null and empty texts have zero bytes and zero tokens.
    """
    if min(chunk_chars, overlap_chars) < 1:
        raise ValueError("chunks and overlaps need at least one character")

    def count_partition(batches: Batches) -> Batches:
        encoder = vocabulary.encoder()
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(batch["text"], TEXT_AT_ONCE)
        ):
            texts = rows["text"]
            is_large = pc.greater(pc.utf8_length(texts), chunk_chars)
            counts = (
                encoder.encode(pc.if_else(is_large, "", texts))
                .value_lengths()
                .to_numpy()
                .astype(np.int64)
            )
            for row_index in pc.indices_nonzero(is_large).to_pylist():
                counts[row_index] = count_tokens_chunked(
                    encoder, texts[row_index].as_py(), chunk_chars, overlap_chars
                )
            yield rows.drop_columns("text").append_column("n_tokens", pa.array(counts))

    texts = docs.select(F.col("doc_id").cast("bigint"), sanitized_text().alias("text"))
    with_byte_counts = texts.withColumn(
        "n_bytes", F.octet_length("text").cast("bigint")
    )
    return map_batches(
        with_byte_counts,
        count_partition,
        "doc_id bigint, n_bytes bigint, n_tokens bigint",
    )


class _Chunk(NamedTuple):
    """A character range whose tokens are valid from index ``first``, preceded by ``before`` tokens of the full text."""

    start: int
    stop: int
    first: int = 0
    before: int = 0


def count_tokens_chunked(
    encoder: Encoder, text: str, chunk_chars: int, overlap_chars: int
) -> int:
    """Count the tokens in a text, keeping the tokens of only two chunks in memory at a time."""

    @lru_cache(maxsize=2)
    def get_spans(start: int, stop: int) -> list[tuple[int, int]]:
        return encoder.spans(text[start:stop])

    def find_units(chunk: _Chunk, low: int, high: int) -> dict[tuple[int, int], int]:
        """Map the span of each unit between two text offsets to its token index in the chunk."""
        chunk_spans = get_spans(chunk.start, chunk.stop)
        offset = chunk.start
        begin, end = (
            bisect_left(chunk_spans, bound - offset, chunk.first, key=itemgetter(0))
            for bound in (low, high)
        )
        absolute_spans = (
            (chunk_spans[i][0] + offset, chunk_spans[i][1] + offset, i)
            for i in range(begin, end)
        )
        return {
            (start, stop): i
            for start, stop, i in absolute_spans
            if start < stop <= high
        }

    def try_splice(left: _Chunk, right: _Chunk) -> _Chunk | None:
        overlap = right.start + encoder.margin, left.stop - encoder.margin
        left_units = find_units(left, *overlap)
        right_units = find_units(right, *overlap)
        unit = min(left_units.keys() & right_units.keys(), default=None)
        return unit and right._replace(
            first=right_units[unit], before=left.before + left_units[unit] - left.first
        )

    chunks = [_Chunk(0, chunk_chars)]
    while (boundary := chunks[-1].stop) < len(text):
        next_chunk, overlap = None, overlap_chars
        while next_chunk is None:
            candidate = _Chunk(
                max(boundary - overlap, 0), boundary + max(chunk_chars, overlap)
            )
            while chunks and chunks[-1].start >= candidate.start:
                chunks.pop()
            next_chunk = try_splice(chunks[-1], candidate) if chunks else candidate
            overlap = 2 * overlap + 1
        chunks.append(next_chunk)
    last_chunk = chunks[-1]
    return (
        last_chunk.before
        + len(get_spans(last_chunk.start, last_chunk.stop))
        - last_chunk.first
    )
