"""Per-language interpolated Kneser-Ney character models, estimated with Spark and stored in sorted hash arrays.

Based on Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling" (1998). Each count is
discounted, and the probability mass removed from a context is redistributed by the next lower-order model. Lower
orders use continuation counts: the number of distinct characters that precede an n-gram. The lowest order backs off
to a uniform distribution over Unicode, so no character has zero probability.

A character's log-probability is stored as a sum: each observed context contributes the log of its backoff weight, and
each observed n-gram contributes the log gain from its own count. A text's log-probability is therefore also a sum
over model entries, so a model that is too large to broadcast can be applied block by block.

Texts are normalized, and line feeds, which never occur in normalized text, pad the start and mark the end. N-grams are
encoded as UTF-32 bytes. An entry's key is a full-order n-gram with a tab as the wildcard for each unspecified position.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    STRETCH,
    TextBuffer,
    normalize_texts,
    offsets,
    slice_by_bytes,
)
from tallyhouse.llm.corpus import sanitized_text
from tallyhouse.llm.execution import Batches, make_arrow_udf, map_batches, store
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import lookup

BLOCK_ENTRIES = 1 << 22

_GRAMS_PER_TASK = 200_000
_CHAR_BYTES = 4
_OPEN = "\t"
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class HashArray(NamedTuple):
    """Model entries for one language: key hashes in ascending order and their additive log-probability weights."""

    hashes: np.ndarray
    weights: np.ndarray

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Return the weight for each hash, or 0 if the hash is not present."""
        if not len(self.hashes):
            return np.zeros(len(hashes))
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.weights[indices], 0)


@dataclass(frozen=True)
class CharacterModels:
    """Per-language character models. ``entries`` is a materialized table of ``lang``, ``hash`` and ``weight``."""

    order: int
    languages: tuple[str, ...]
    entries: DataFrame

    def cross_entropies(
        self, rows: DataFrame, passthrough: Column, block_entries: int = BLOCK_ENTRIES
    ) -> DataFrame:
        """Return the fields of the ``passthrough`` struct, ``symbols`` and per-language ``entropies`` for each row.

        ``symbols`` counts the characters of the full normalized ``text`` plus the end marker. Entropies are in nats
        per symbol. A blank or null text has zero symbols and null entropies.

        Models with up to ``block_entries`` entries (16 bytes each) are broadcast, with no shuffle. Larger models are
        hash-partitioned into blocks of about that size. Each extra block costs one more pass; the result is the same.
        """
        sc = rows.sparkSession.sparkContext
        num_blocks = max(math.ceil(self.entries.count() / block_entries), 1)
        content_hash = F.sha2(sanitized_text(), 256).alias("content")
        first_surprisal = self._surprisal(sc.broadcast(self._block(0, num_blocks)))
        scored_df = rows.select(
            passthrough.alias("row"), content_hash, first_surprisal.alias("own")
        ).select("row", "content", "own.*")
        for block_id in range(1, num_blocks):
            block = sc.broadcast(self._block(block_id, num_blocks))
            block_scores = rows.select(
                content_hash, self._surprisal(block)["nats"].alias("further")
            ).dropDuplicates(["content"])
            block_scores = store(block_scores)
            block.destroy()
            total_nats = F.zip_with("nats", "further", lambda acc, x: acc + x)
            scored_df = (
                lookup(store(scored_df), block_scores, ["content"])
                .withColumn("nats", total_nats)
                .drop("further")
            )
        entropies = F.transform(
            "nats", lambda nats: F.try_divide(nats, F.col("symbols"))
        )
        return scored_df.select("row.*", "symbols", entropies.alias("entropies"))

    def _block(self, number: int, num_blocks: int) -> list[HashArray]:
        lang_idx = (
            F.array_position(
                F.lit(list(self.languages)).cast("array<string>"), F.col("lang")
            ).cast("int")
            - 1
        )
        block = (
            self.entries.filter(F.pmod("hash", num_blocks) == number)
            .withColumn("lang", lang_idx)
            .toArrow()
        )
        block = block.sort_by([("lang", "ascending"), ("hash", "ascending")])
        bounds = np.searchsorted(
            block["lang"].to_numpy(), np.arange(len(self.languages) + 1)
        )
        hashes = block["hash"].to_numpy()
        weights = block["weight"].to_numpy()
        return [
            HashArray(hashes[start:stop], weights[start:stop])
            for start, stop in zip(bounds, bounds[1:])
        ]

    def _surprisal(self, block: Broadcast) -> Column:
        order = self.order

        def compute_surprisal(texts: pa.Array) -> pa.Array:
            symbol_counts = np.zeros(len(texts), np.int64)
            nats = np.zeros((len(texts), len(block.value)))
            for row_indices, ngrams, ngram_indices in _iter_ngram_occurrences(
                texts, order, STRETCH
            ):
                hashes, key_indices = np.unique(
                    _hash_ngrams(_lookup_keys(ngrams)), return_inverse=True
                )
                symbol_counts += np.bincount(row_indices, minlength=len(texts))
                for lang_idx, entries in enumerate(block.value):
                    log_probabilities = entries.get(hashes)[key_indices].sum(axis=0)
                    nats[:, lang_idx] -= np.bincount(
                        row_indices, log_probabilities[ngram_indices], len(texts)
                    )
            list_offsets = offsets(np.full(len(texts), len(block.value))).astype(
                np.int32
            )
            nats_lists = pa.ListArray.from_arrays(list_offsets, nats.ravel())
            return pa.StructArray.from_arrays(
                [symbol_counts, nats_lists], ["symbols", "nats"]
            )

        return make_arrow_udf(
            self.entries.sparkSession,
            compute_surprisal,
            "symbols bigint, nats array<double>",
        )(sanitized_text())


def count_ngrams(examples: DataFrame, order: int) -> DataFrame:
    """Return a materialized table with the ``count`` of each ``gram`` in the full texts, grouped by the other columns."""
    if order < 2:
        raise ValueError("the order must be at least 2")
    labels = examples.drop("text")
    schema = f"{labels.schema.toNullable().toDDL()}, gram binary, count bigint"
    partial_counts = map_batches(
        examples.withColumn("text", sanitized_text()),
        partial(_count_ngram_batches, order),
        schema,
    )
    return store(
        partial_counts.groupBy(*labels.columns, "gram").agg(
            F.sum("count").alias("count")
        )
    )


def estimate_models(counts: DataFrame, order: int) -> CharacterModels:
    """Estimate a model for each language from its n-gram counts. Rare n-grams are not pruned."""
    # Coalesce, since the session's shuffle partitions are sized for the corpus and the models are much smaller.
    num_partitions = counts.count() // _GRAMS_PER_TASK + 1
    discounted_df = store(
        _with_discounted_probabilities(
            store(_continuation_counts(counts, order).coalesce(num_partitions))
        ).coalesce(num_partitions)
    )
    lower_order_df = store(
        discounted_df.filter(F.col("size") < order).select(
            "lang", "gram", "size", "kept", "freed"
        )
    )
    ngrams = discounted_df.withColumn("fallback", F.lit(1 / (sys.maxunicode + 1)))
    for size in range(1, order):
        suffixes = lower_order_df.filter(F.col("size") == size).select(
            "lang", "gram", F.struct("kept", "freed")
        )
        ngrams = ngrams.withColumn(
            "ending", F.substring("gram", -size * _CHAR_BYTES, size * _CHAR_BYTES)
        )
        ngrams = lookup(
            ngrams,
            suffixes.toDF("lang", "ending", "below"),
            ["lang", "ending"],
            salt_by=["gram"],
        )
        interpolated = F.expr(
            f"IF(size > {size}, below.kept + below.freed * fallback, fallback)"
        )
        ngrams = ngrams.withColumn("fallback", interpolated).drop("below")

    def hash_keys(keys: pa.Array) -> pa.Array:
        return pa.array(
            _hash_ngrams(
                np.frombuffer(b"".join(keys.to_pylist()), "<u4").reshape(-1, order)
            )
        )

    wildcard = F.lit(_OPEN.encode("utf-32-le"))
    # The empty context applies to every character, so its entry also includes the uniform base probability.
    context_entry = F.concat("context", wildcard), F.expr(
        "IF(is_first, ln(freed * IF(size = 1, fallback, 1)), NULL)"
    )
    ngram_entry = F.col("gram"), F.expr("log1p(kept / freed / fallback)")
    entries = ngrams.select(
        "lang", F.stack(F.lit(2), *ngram_entry, *context_entry).alias("key", "weight")
    ).dropna()
    key_hash = make_arrow_udf(counts.sparkSession, hash_keys, "bigint")(
        F.lpad("key", order * _CHAR_BYTES, wildcard)
    )
    languages = lower_order_df.agg(F.sort_array(F.collect_set("lang"))).first()[0]
    return CharacterModels(
        order,
        tuple(languages),
        store(entries.select("lang", key_hash.alias("hash"), "weight")),
    )


def _continuation_counts(counts: DataFrame, order: int) -> DataFrame:
    """Return n-gram counts for every ``size``. Lower orders count the distinct (n+1)-grams that end in the n-gram."""
    highest_order_df = counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    suffixes = F.array(
        *(
            F.expr(f"substring(gram, {1 + offset * _CHAR_BYTES})")
            for offset in range(order - 1)
        )
    )
    distinct_suffixes = counts.select(
        "lang", F.explode(suffixes).alias("gram")
    ).distinct()
    lower_order_df = distinct_suffixes.groupBy(
        "lang", F.expr(f"substring(gram, {1 + _CHAR_BYTES}) AS gram")
    ).count()
    return highest_order_df.unionByName(lower_order_df).withColumn(
        "size", F.expr(f"length(gram) DIV {_CHAR_BYTES}")
    )


def _with_discounted_probabilities(ngrams: DataFrame) -> DataFrame:
    """Add each n-gram's ``context``, its discounted probability (``kept``) and the context's backoff weight (``freed``)."""
    n1, n2 = (F.count_if(F.col("count") == frequency) for frequency in (1, 2))
    # Ney's discount estimate, smoothed to stay strictly between 0 and 1 when few or no n-grams are rare.
    discounts = ngrams.groupBy("lang", "size").agg(
        ((n1 + 1) / (n1 + 2 * n2 + 2)).alias("discount")
    )
    # Each window partition is bounded by the alphabet size.
    context_window = Window.partitionBy("lang", "context")
    context_total = F.sum("count").over(context_window)
    probability_cols = {
        "kept": (F.col("count") - F.col("discount")) / context_total,
        "freed": F.col("discount") * F.count("*").over(context_window) / context_total,
        "is_first": F.col("gram") == F.min("gram").over(context_window),
    }
    with_context = ngrams.withColumn(
        "context", F.expr(f"substring(gram, 1, length(gram) - {_CHAR_BYTES})")
    )
    return (
        with_context.join(F.broadcast(discounts), ["lang", "size"])
        .withColumns(probability_cols)
        .drop("count", "discount")
    )


def _count_ngram_batches(order: int, batches: Batches) -> Batches:
    for batch in batches:
        labels = batch.drop_columns("text")
        rows_by_label = {}
        for row_idx, label in enumerate(zip(*labels.to_pydict().values())):
            rows_by_label.setdefault(label, []).append(row_idx)
        for row_indices in rows_by_label.values():
            for _, ngrams, ngram_indices in _iter_ngram_occurrences(
                batch["text"].take(row_indices), order, 2 * STRETCH
            ):
                ngram_bytes = pa.array(
                    ngrams.view(f"V{order * _CHAR_BYTES}").ravel().tolist(), pa.binary()
                )
                labeled_ngrams = labels.take(
                    np.full(len(ngrams), row_indices[0])
                ).append_column("gram", ngram_bytes)
                yield labeled_ngrams.append_column(
                    "count", pa.array(np.bincount(ngram_indices))
                )


def _iter_ngram_occurrences(
    texts: pa.Array, order: int, chunk_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each chunk, yield each symbol's row index, the distinct n-grams, and the index of the n-gram ending at each symbol."""
    for text_slice in slice_by_bytes(texts, chunk_size):
        buffer = TextBuffer(
            ["", *normalize_texts(texts[text_slice]).to_pylist()], gap=order - 1
        )
        for start in range(0, len(buffer) - order + 1, chunk_size):
            ngrams = sliding_window_view(
                buffer.codes(start, start + chunk_size + order - 1), order
            )
            positions = np.flatnonzero(
                ~(buffer.is_gap(ngrams[:, -1]) & buffer.is_gap(ngrams[:, -2]))
            )
            unique_hashes, ngram_indices = np.unique(
                _hash_ngrams(ngrams)[positions], return_inverse=True
            )
            unique_positions = np.empty(len(unique_hashes), np.int64)
            unique_positions[ngram_indices] = positions
            yield text_slice.start - 1 + buffer.text_at(
                start + order - 1 + positions
            ), ngrams[unique_positions], ngram_indices
    # Arrow's memory pool retains freed memory, and the Python worker is reused for other jobs that cannot use it.
    pa.default_memory_pool().release_unused()


def _lookup_keys(ngrams: np.ndarray) -> np.ndarray:
    """Return the entry keys needed to score each n-gram's last character: its suffixes and their contexts."""
    order = ngrams.shape[1]
    suffix_masks = np.triu(np.ones((order, order), bool))
    key_masks = np.concatenate(
        [suffix_masks, suffix_masks & (np.arange(order) < order - 1)]
    )
    return np.where(key_masks[:, None], ngrams, np.uint32(ord(_OPEN)))


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Compute a signed 64-bit hash of the code points along the last axis."""
    hashes = np.ones(ngrams.shape[:-1], np.uint64)
    for code_points in np.moveaxis(ngrams, -1, 0):
        hashes += code_points
        hashes *= _MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes.view(np.int64)
