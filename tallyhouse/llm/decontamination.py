"""Detect and drop documents that contain exact or approximate copies of benchmark passages.

The benchmark is indexed in blocks of bounded size (see ``passage_index``). A block's text is much smaller than its
index, so each corpus pass broadcasts many blocks: a task buffers a chunk of its documents and searches it with each
index in turn. If the benchmark fits in one pass, no documents are shuffled or materialized. Otherwise each pass
materializes its matches, which are then joined to the contaminated documents. Both paths give the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import batched, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tallyhouse.llm.arrays import normalize_texts, slice_by_bytes
from tallyhouse.llm.corpus import (
    DOC_KEY_COLUMNS,
    doc_key_exprs,
    sanitized_text,
    wrap_rows,
)
from tallyhouse.llm.execution import (
    Batches,
    make_arrow_udf,
    map_batches,
    might_contain,
    store,
)
from tallyhouse.llm.passage_index import MatchRule, PassageIndex
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.numbering import with_running_total

BLOCK_CHARS = 1 << 21
BLOCKS_PER_PASS = 16

# Bytes of text a task buffers while iterating over the blocks. Each row adds a fixed overhead for its matches.
_HELD_BYTES = 32 << 20
_ROW_BYTES = 64

_ITEM = {"item_id": pa.int64(), "item_hash": pa.int64()}
_EXTENT = {"start": pa.int32(), "stop": pa.int32()}
_PASSAGE = pa.struct({**_ITEM, "offset": pa.int32(), "text": pa.string()})
_SPANS = pa.list_(pa.struct({**_ITEM, **_EXTENT, "edits": pa.int32()}))
_MATCHES = pa.list_(
    pa.struct(
        {
            "edits": pa.int32(),
            "item_id": pa.int64(),
            **_EXTENT,
            "matched_chars": pa.int32(),
        }
    )
)


class _Passage(NamedTuple):
    item_id: int | None
    item_hash: int
    offset: int
    text: str


class _Span(NamedTuple):
    item_id: int | None
    item_hash: int
    start: int
    stop: int
    edits: int


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    *,
    block_chars: int = BLOCK_CHARS,
    blocks_per_pass: int = BLOCKS_PER_PASS,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and ``matches`` for every row, searching the full text without truncation.

    ``benchmark`` has columns ``item_id`` and ``text``. Each match holds the item id, the minimum ``edits`` over its
    windows, the ``start`` of the first and ``stop`` of the last matching window in the normalized item, and the number
    of characters those windows cover (``matched_chars``). Matches are sorted by fewest edits, most characters, then item.

    Every non-blank item is searched, so a very short one such as "yes" matches many clean texts. Use ``matched_chars``
    to filter out these false positives.

    Null and empty texts are never contaminated, and an empty benchmark matches nothing. Duplicate rows and rows with
    a null id are searched normally, and empty input gives empty output. Items are deduplicated and may have null ids.

    ``block_chars`` limits a task's index size and ``blocks_per_pass`` the broadcast size. Neither affects the result.
    """
    matches_df = _with_matches(docs, benchmark, rule, block_chars, blocks_per_pass)
    return matches_df.select(
        "row.doc_id", (F.size("matches") > 0).alias("contaminated"), "matches"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    *,
    block_chars: int = BLOCK_CHARS,
    blocks_per_pass: int = BLOCKS_PER_PASS,
) -> DataFrame:
    """Return the rows for which ``find_contamination`` reports no matches, preserving all columns."""
    matches_df = _with_matches(docs, benchmark, rule, block_chars, blocks_per_pass)
    return matches_df.where(F.size("matches") == 0).select("row.*")


def _with_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule,
    block_chars: int,
    blocks_per_pass: int,
) -> DataFrame:
    spark = docs.sparkSession
    passages = _assign_blocks(benchmark, rule, block_chars)
    block_ids = sorted(
        row.block for row in passages.select("block").distinct().collect()
    )

    def broadcast_blocks(selected_ids: Iterable[int]) -> Broadcast:
        blocks = (
            passages.where(F.col("block") == block_id).drop("block")
            for block_id in selected_ids
        )
        return spark.sparkContext.broadcast(
            [[_Passage(*row) for row in block.collect()] for block in blocks]
        )

    if len(block_ids) <= blocks_per_pass:
        return wrap_rows(
            docs,
            _search_blocks(
                spark, broadcast_blocks(block_ids), rule, _best_match_per_item, _MATCHES
            ).alias("matches"),
        )

    pass_dfs = []
    for blocks in map(broadcast_blocks, batched(block_ids, blocks_per_pass)):
        pass_dfs.append(
            store(
                docs.select(
                    *doc_key_exprs(),
                    F.explode(_search_blocks(spark, blocks, rule, list, _SPANS)),
                )
            )
        )
        blocks.destroy()
    spans = union_all(pass_dfs)

    def aggregate_spans(span_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                _best_match_per_item(_Span(**span) for span in doc_spans)
                for doc_spans in span_lists.to_pylist()
            ],
            _MATCHES,
        )

    matches = make_arrow_udf(spark, aggregate_spans, _sql_type(_MATCHES))(
        "spans"
    ).alias("matches")
    spans_by_doc = spans.groupBy(*DOC_KEY_COLUMNS).agg(
        F.collect_set("col").alias("spans")
    )
    contaminated_df = store(spans_by_doc.select(*DOC_KEY_COLUMNS, matches))
    keyed_df = wrap_rows(docs, *doc_key_exprs())
    is_candidate = might_contain(contaminated_df, "digest")
    result_df = union_all(
        [
            lookup(
                keyed_df.where(is_candidate),
                contaminated_df,
                DOC_KEY_COLUMNS,
                skew_from=spans,
            ),
            keyed_df.where(~is_candidate),
        ]
    )
    return result_df.select("row", F.coalesce("matches", F.array()).alias("matches"))


def _assign_blocks(
    benchmark: DataFrame, rule: MatchRule, block_chars: int
) -> DataFrame:
    """Materialize the passages with a ``block`` id: their cumulative start offset divided by ``block_chars``."""
    passages = store(_split_into_passages(benchmark, rule, block_chars)).withColumn(
        "size", F.length("text") + rule.window
    )
    cumulative_df = with_running_total(
        passages, ["item_id", "item_hash", "offset"], "size"
    )
    return store(
        cumulative_df.select(
            F.expr(f"(running_total - size) DIV {block_chars} AS block"),
            *_Passage._fields,
        )
    )


def _split_into_passages(
    benchmark: DataFrame, rule: MatchRule, block_chars: int
) -> DataFrame:
    """Normalize the items and split long ones into passages that together contain exactly the item's windows."""
    step = max(block_chars // rule.stride, 1) * rule.stride

    def split_items(batches: Batches) -> Batches:
        for batch in batches:
            columns = (
                column.to_pylist()
                for column in (
                    batch["item_id"],
                    batch["item_hash"],
                    normalize_texts(batch["text"]),
                )
            )
            passages = [
                (
                    item_id,
                    item_hash,
                    offset,
                    normalized[offset : offset + step + rule.window],
                )
                for item_id, item_hash, normalized in zip(*columns)
                if normalized
                for offset in range(0, max(len(normalized) - rule.window, 1), step)
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(passages, _PASSAGE))

    items = benchmark.select(
        F.col("item_id").cast("bigint").alias("item_id"), sanitized_text().alias("text")
    ).distinct()
    return map_batches(
        items.withColumn("item_hash", F.xxhash64("item_id", "text")),
        split_items,
        _sql_type(_PASSAGE),
    )


def _search_blocks(
    spark: SparkSession,
    blocks: Broadcast,
    rule: MatchRule,
    finish: Callable[[list[_Span]], list],
    result: pa.DataType,
) -> Column:
    """Search ``text`` for the blocks' items and apply ``finish`` to each row's spans. A task holds one index at a time."""

    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        indexed_passages = index = None
        for texts in _buffer_texts(batches) if len(blocks.value) > 1 else batches:
            spans_by_row = [[] for _ in range(len(texts))]
            for passages in blocks.value:
                if passages is not indexed_passages:
                    del index
                    indexed_passages = passages
                    index = PassageIndex([passage.text for passage in passages], rule)
                for row_idx, span in _find_spans(index, passages, texts):
                    spans_by_row[row_idx].append(span)
            yield pa.array(list(map(finish, spans_by_row)), result)

    return make_arrow_udf(spark, search, _sql_type(result))(sanitized_text())


def _buffer_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Concatenate batches, in order, into chunks large enough to amortize building an index."""
    buffer, buffered_bytes = [], 0
    for texts in batches:
        buffer.append(texts)
        buffered_bytes += texts.nbytes + _ROW_BYTES * len(texts)
        if buffered_bytes >= _HELD_BYTES:
            chunk = pa.concat_arrays(buffer)
            buffer = []
            buffered_bytes = 0
            yield chunk
    if buffer:
        yield pa.concat_arrays(buffer)


def _find_spans(
    index: PassageIndex, passages: list[_Passage], texts: pa.Array
) -> Iterator[tuple[int, _Span]]:
    """Yield ``(row index, span)`` for each span of the indexed passages found in ``texts``."""
    for text_slice in slice_by_bytes(texts):
        for row_idx, passage_idx, start, stop, edits in index.copies(
            normalize_texts(texts[text_slice]).to_pylist()
        ).tolist():
            item_id, item_hash, offset, _ = passages[passage_idx]
            yield text_slice.start + row_idx, _Span(
                item_id, item_hash, offset + start, offset + stop, edits
            )


def _best_match_per_item(spans: Iterable[_Span]) -> list[tuple]:
    """Merge a document's spans into one match per item, sorted best match first."""
    ranked = []
    sorted_spans = sorted(spans, key=lambda span: (span.item_hash, span.start))
    for (item_id, _), item_spans in groupby(
        sorted_spans, key=lambda span: (span.item_id, span.item_hash)
    ):
        item_spans, stop, matched_chars = list(item_spans), 0, 0
        for span in item_spans:
            matched_chars += max(span.stop - max(span.start, stop), 0)
            stop = max(span.stop, stop)
        edits = min(span.edits for span in item_spans)
        ranked.append(
            (
                edits,
                -matched_chars,
                item_id is None,
                (edits, item_id, item_spans[0].start, stop, matched_chars),
            )
        )
    return [match for *_, match in sorted(ranked)]


def _sql_type(arrow_type: pa.DataType) -> str:
    return from_arrow_type(arrow_type).simpleString()
