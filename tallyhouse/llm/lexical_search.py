"""BM25 top-k document retrieval for many search items, using integer arithmetic and scoring identical bags once.

A document's scores depend only on its bag of words: its term frequencies over the items' vocabulary, and its length
factor. Documents with the same bag form an equivalence class, which covers exact duplicates as well as texts that
differ only in out-of-vocabulary words. Classes are grouped by a hash of the bag, verified against the bag itself and
scored once; only the top classes are expanded back into documents. No text is shuffled, and each task emits only its
top classes per item.

A term is a run of ASCII letters, ASCII digits and non-ASCII characters. Only A-Z are lowercased.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import slice_by_weight, offsets, concat_ranges
from tallyhouse.llm.corpus import sanitized_text
from tallyhouse.llm.execution import Batches, make_arrow_udf, map_batches, store
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.numbering import with_running_total

BLOCK_BYTES = 16 << 20

_POSTING_BYTES = 16
_SUMS_AT_ONCE = 1 << 18
_LAST_ID = (1 << 63) - 1
# Translation table for UTF-8 bytes: lowercases ASCII letters and maps every term separator to a space.
_TERM_BYTES = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
).lower()


@dataclass(frozen=True)
class Bm25:
    """BM25 with ``k1`` in tenths and ``b`` in hundredths. Every step rounds down, so ties compare exactly equal.

    Given ``N`` documents with at least one term and ``L`` terms in total, a document of ``n`` terms has length factor
    ``m = 100 - b + b n N // L``. A term with document frequency ``df`` has IDF weight
    ``w = floor(1000 ln((2 N + 2) / (2 df + 1)))``. With term frequency ``tf``, it adds
    ``w (10^9 tf // (1000 tf + k1 m))`` to the document's score for every item that contains the term.
    """

    k1: int = 20
    b: int = 50

    def __post_init__(self):
        if self.k1 < 0 or not 0 <= self.b <= 100:
            raise ValueError("k1 must not be negative, and b must be from 0 to 100")

    def length_factor(self, num_docs: int, terms: int) -> Column:
        """Compute ``m`` from the ``length`` column. Uses a decimal product to avoid overflow on large corpora."""
        return F.expr(
            f"{100 - self.b} + length * {self.b * num_docs}BD DIV {max(terms, 1)}"
        )

    def weights(self, num_docs: int, doc_freqs: np.ndarray) -> np.ndarray:
        """Return the IDF weight ``w`` of each term."""
        return np.floor(1000 * np.log((2 * num_docs + 2) / (2 * doc_freqs + 1))).astype(
            np.int64
        )

    def saturated(self, counts: np.ndarray, length_factors: np.ndarray) -> np.ndarray:
        """Return the saturated term frequencies, which multiply the IDF weights."""
        return 1_000_000_000 * counts // (1000 * counts + self.k1 * length_factors)


class _ItemBlock:
    """Inverted index over a block of items: their ids, their vocabulary, and a posting list of items per term."""

    def __init__(self, block: pa.Table):
        terms = block["terms"].combine_chunks()
        encoded = terms.flatten().dictionary_encode()
        self.ids = block["item_id"].combine_chunks()
        self.vocabulary = encoded.dictionary
        term_ids = encoded.indices.to_numpy()
        self.postings = terms.value_parent_indices().to_numpy()[np.argsort(term_ids)]
        self.posting_counts = np.bincount(term_ids, minlength=len(self.vocabulary))
        self.first_postings = offsets(self.posting_counts)


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    *,
    top: int = 50,
    bm25: Bm25 = Bm25(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the ``top`` documents with a positive BM25 score for each item.

    The output columns are ``item_id``, ``rank`` (1-based), ``doc_id`` and ``score``.

    ``items`` must have ``item_id`` and ``text``; terms are deduplicated within an item. Rows with the same ``item_id``
    (including null) form one item. Ties are broken by ascending ``doc_id``, nulls last. Every row of ``docs`` counts
    as a document, duplicates included, and no text is truncated. Null and empty texts have no terms and never match.
    An empty input produces an empty result.

    Items are broadcast in blocks of about ``block_bytes``, or a single item if that is larger. Each block costs one
    pass over the documents; the block size does not affect the result.
    """
    if top < 1:
        raise ValueError("top must be at least 1")
    block_results = []
    for block in map(
        docs.sparkSession.sparkContext.broadcast, _iter_item_blocks(items, block_bytes)
    ):
        block_results.append(store(_rank_block(docs, block, top, bm25)))
        block.destroy()
    return union_all(block_results)


def _iter_item_blocks(items: DataFrame, block_bytes: int) -> Iterator[_ItemBlock]:
    """Yield at least one item block. Executors tokenize the items; the driver collects one block at a time."""
    terms = F.explode(
        make_arrow_udf(items.sparkSession, _tokenize, "array<string>")(sanitized_text())
    )
    item_terms = (
        items.select(F.col("item_id").cast("bigint"), terms.alias("term"))
        .filter("term != ''")
        .distinct()
    )
    size = F.sum(F.octet_length("term") + _POSTING_BYTES).alias("size")
    terms_by_item = store(
        item_terms.groupBy("item_id").agg(F.collect_list("term").alias("terms"), size)
    )
    block = F.expr(f"(running_total - size) DIV {block_bytes} AS block")
    item_blocks = store(
        with_running_total(terms_by_item, ["item_id"], "size").select(
            block, "item_id", "terms"
        )
    )
    for block_id in sorted(
        row.block for row in item_blocks.select("block").distinct().collect()
    ) or [0]:
        yield _ItemBlock(item_blocks.filter(F.col("block") == block_id).toArrow())


def _rank_block(docs: DataFrame, block: Broadcast, top: int, bm25: Bm25) -> DataFrame:
    texts = docs.select(F.col("doc_id").cast("bigint"), sanitized_text().alias("text"))
    schema = "doc_id bigint, length bigint, terms array<int>, counts array<int>"
    term_counts = store(map_batches(texts, partial(_count_terms, block), schema))
    num_docs, num_terms = term_counts.agg(
        F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))
    ).first()
    bag = F.struct(
        bm25.length_factor(num_docs, num_terms).alias("m"), "terms", "counts"
    )
    bags = term_counts.filter(F.size("terms") > 0).select(
        "doc_id", _bag_hash(bag).alias("hash"), bag.alias("bag")
    )

    classes = bags.groupBy("hash", "bag").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("size")
    )
    classes = store(classes.withColumn("class_id", F.monotonically_increasing_id()))
    docs_per_term = (
        classes.select(F.explode("bag.terms").alias("term"), "size")
        .groupBy("term")
        .sum("size")
        .toArrow()
    )
    doc_freqs = np.zeros(len(block.value.vocabulary), np.int64)
    doc_freqs[docs_per_term[0].to_numpy()] = docs_per_term[1].to_numpy()

    # A higher-ranked class has a document that outranks every member of a lower-ranked class, so the top classes
    # contain the top documents.
    score_fn = partial(
        _top_classes_per_item, block, bm25, bm25.weights(num_docs, doc_freqs), top
    )
    candidates = classes.select(
        "class_id", F.coalesce("doc_id", F.lit(_LAST_ID)).alias("first_id"), "bag.*"
    )
    scored = map_batches(
        candidates,
        score_fn,
        "item_id bigint, score bigint, first_id bigint, class_id bigint",
    )
    top_classes = store(
        _top_n_per_group(scored, "item_id", [F.desc("score"), "first_id"], top).drop(
            "rank"
        )
    )
    expanded = top_classes.join(
        _top_class_members(bags, classes, top_classes, top), "class_id"
    )
    ranked = _top_n_per_group(
        expanded, "item_id", [F.desc("score"), F.asc_nulls_last("doc_id")], top
    )
    return ranked.select("item_id", "rank", "doc_id", "score")


def _top_class_members(
    bags: DataFrame, classes: DataFrame, top_classes: DataFrame, top: int
) -> DataFrame:
    """Return ``class_id`` and ``doc_id`` for the ``top`` members with the lowest ids in each top class.

    Any other member is outranked by at least ``top`` documents, so it cannot appear in the result.
    """
    selected = store(
        lookup(
            classes,
            store(top_classes.select("class_id").distinct()),
            ["class_id"],
            "left_semi",
        )
    )
    multi_doc_classes = store(
        selected.filter("size > 1").select(
            "hash", "class_id", F.col("bag").alias("class_bag")
        )
    )
    members = lookup(
        bags, multi_doc_classes, ["hash"], "inner", salt_by=["doc_id"]
    ).filter("bag = class_bag")
    top_members = _top_n_per_group(
        members.select("class_id", "doc_id"),
        "class_id",
        [F.asc_nulls_last("doc_id")],
        top,
    )
    return (
        selected.filter("size = 1")
        .select("class_id", "doc_id")
        .union(top_members.drop("rank"))
    )


def _top_n_per_group(
    rows: DataFrame, group: str, order: list[Column | str], top: int
) -> DataFrame:
    """Keep the first ``top`` rows of each group and add their ``rank``.

    Spark applies the limit in every task before the shuffle, so a large group does not cause skew.
    """
    rank = F.row_number().over(Window.partitionBy(group).orderBy(*order))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= top)


def _bag_hash(bag: Column) -> Column:
    return F.xxhash64(bag)


def _tokenize(texts: pa.Array) -> pa.Array:
    """Split each text into its terms, in order. A text without terms produces a single empty string."""
    validity, value_offsets, data = texts.buffers()
    translated = pa.py_buffer(bytes(data or b"").translate(_TERM_BYTES))
    normalized = pa.Array.from_buffers(
        texts.type,
        len(texts),
        [validity, value_offsets, translated],
        offset=texts.offset,
    )
    return pc.ascii_split_whitespace(pc.ascii_trim_whitespace(normalized))


def _count_terms(block: Broadcast, batches: Batches) -> Batches:
    """Yield each text's total term count, and its in-vocabulary term ids (ascending) with their frequencies."""
    for batch in batches:
        term_lists = _tokenize(batch["text"])
        terms = term_lists.flatten()
        rows = term_lists.value_parent_indices().to_numpy()
        lengths = np.bincount(
            rows[pc.binary_length(terms).to_numpy() > 0], minlength=len(batch)
        )
        term_ids = pc.index_in(terms, block.value.vocabulary).fill_null(-1).to_numpy()
        pairs, counts = np.unique(
            (rows << 32 | term_ids)[term_ids >= 0], return_counts=True
        )
        starts = offsets(np.bincount(pairs >> 32, minlength=len(batch))).astype(
            np.int32
        )
        terms, counts = (
            pa.ListArray.from_arrays(starts, values.astype(np.int32))
            for values in (pairs, counts)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "length": lengths,
                "terms": terms,
                "counts": counts,
            }
        )


def _top_classes_per_item(
    block: Broadcast, bm25: Bm25, weights: np.ndarray, top: int, batches: Batches
) -> Batches:
    """Yield the partition's ``top`` classes per item, pruning those that score below the running top-k threshold."""
    items = block.value
    min_scores = np.ones(len(items.ids), np.int64)
    buffered = [np.empty((4, 0), np.int64)]
    num_new = 0
    for batch in batches:
        first_ids = batch["first_id"].to_numpy()
        class_ids = batch["class_id"].to_numpy()
        for chunk, scores in _score_bags(items, bm25, weights, batch):
            rows, item_idx = np.nonzero(scores >= min_scores)
            buffered.append(
                np.stack(
                    [
                        item_idx,
                        scores[rows, item_idx],
                        first_ids[chunk][rows],
                        class_ids[chunk][rows],
                    ]
                )
            )
            num_new += len(rows)
            if num_new > top * len(items.ids):
                best, is_cutoff = _top_per_item(np.hstack(buffered), top)
                min_scores[best[0, is_cutoff]], buffered, num_new = (
                    best[1, is_cutoff],
                    [best],
                    0,
                )
    (item_idx, *other_columns), _ = _top_per_item(np.hstack(buffered), top)
    yield pa.record_batch(
        [items.ids.take(item_idx), *other_columns],
        ["item_id", "score", "first_id", "class_id"],
    )


def _score_bags(
    items: _ItemBlock, bm25: Bm25, weights: np.ndarray, bags: pa.RecordBatch
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield slices of ``bags``, each with its bag-by-item score matrix."""
    terms, counts = (
        bags[name].flatten().to_numpy().astype(np.int64) for name in ("terms", "counts")
    )
    sizes = bags["terms"].value_lengths().to_numpy()
    rows = np.repeat(np.arange(len(bags)), sizes)
    starts = offsets(sizes)
    term_scores = weights[terms] * bm25.saturated(counts, bags["m"].to_numpy()[rows])
    posting_counts = items.posting_counts[terms]
    for chunk in slice_by_weight(
        np.diff(offsets(posting_counts)[starts]) + len(items.ids), _SUMS_AT_ONCE
    ):
        term_slice = slice(starts[chunk.start], starts[chunk.stop])
        flat_idx = items.postings[
            concat_ranges(
                items.first_postings[terms[term_slice]], posting_counts[term_slice]
            )
        ]
        flat_idx += np.repeat(
            (rows[term_slice] - chunk.start) * len(items.ids),
            posting_counts[term_slice],
        )
        scores = np.zeros((chunk.stop - chunk.start, len(items.ids)), np.int64)
        np.add.at(
            scores.ravel(),
            flat_idx,
            np.repeat(term_scores[term_slice], posting_counts[term_slice]),
        )
        yield chunk, scores


def _top_per_item(candidates: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``top`` candidates per item and a mask of those ranked exactly at the cutoff.

    Each column of ``candidates`` is (item index, score, first id, class id).
    """
    candidates = candidates[
        :, np.lexsort((candidates[2], -candidates[1], candidates[0]))
    ]
    ranks = np.arange(candidates.shape[1]) - np.searchsorted(
        candidates[0], candidates[0]
    )
    return candidates[:, ranks < top], ranks[ranks < top] == top - 1
