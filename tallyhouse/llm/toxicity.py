"""Toxicity scoring with a linear classifier on character n-grams, scaled by naive Bayes log-count ratios.

Based on Wang and Manning, "Baselines and Bigrams" (2012). Each feature is an n-gram's count in a text, capped at
three, multiplied by the log ratio of its likelihood in toxic versus clean texts. Logistic regression then learns a
weight for each ratio. Character n-grams also match inflected and misspelt forms of a word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    STRETCH,
    TextBuffer,
    cap_occurrences,
    normalize_texts,
    ngram_buckets,
    offsets,
    slice_by_bytes,
)
from tallyhouse.llm.corpus import sanitized_text
from tallyhouse.llm.execution import (
    Batches,
    make_arrow_udf,
    map_batches,
    might_contain,
    store,
)
from tallyhouse.llm.logistic import fit_logistic, sigmoid

_BITS = 22
# Repeats add evidence, but counts are capped so that no single n-gram dominates the score of a long text.
_MAX_REPEATS = 3
# Critical value of the likelihood-ratio statistic, for a p-value of about 1e-5.
_SIGNIFICANT = 20
# Minimum effect size. With enough examples any difference is significant, so also require a 2x likelihood ratio.
_LEAST_RATIO = math.log(2)
# Additive smoothing: the pseudo-count per n-gram, split between the classes in proportion to their sizes.
_SMOOTHING = 2.0
_DRAWS = 1 << 48


@dataclass(frozen=True)
class NgramFeatures:
    """Hashed character n-gram features of lowercased text, with single spaces between and around words."""

    gram_lengths: tuple[int, ...]
    # The selected hash buckets, ordered by feature index. If None, every bucket is a feature.
    buckets: np.ndarray | None = None

    def of(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield slices of ``texts`` with the slice-relative row index and feature index of each counted occurrence."""
        max_length = max(self.gram_lengths)
        for chunk in slice_by_bytes(texts):
            buffer, pairs = TextBuffer(
                [f" {text} " for text in normalize_texts(texts[chunk]).to_pylist()],
                max_length,
            ), np.empty(0, np.int64)
            for start in range(0, len(buffer), 2 * STRETCH):
                codes = buffer.codes(start, start + 2 * STRETCH + max_length)
                new_pairs = [
                    self._pairs(buffer, start, codes, length)
                    for length in self.gram_lengths
                ]
                pairs = cap_occurrences(
                    _MAX_REPEATS, np.concatenate([pairs, *new_pairs])
                )
            yield chunk, pairs >> _BITS, pairs & ((1 << _BITS) - 1)

    def _pairs(
        self, buffer: TextBuffer, start: int, codes: np.ndarray, length: int
    ) -> np.ndarray:
        buckets = ngram_buckets(codes, length, _BITS)[: 2 * STRETCH]
        in_text = ~buffer.is_gap(codes)
        is_valid = in_text[: len(buckets)] & in_text[length - 1 :][: len(buckets)]
        if self.buckets is None:
            positions = np.flatnonzero(is_valid)
            return buffer.text_at(start + positions) << _BITS | buckets[positions]
        positions = np.flatnonzero(is_valid & self._is_feature.take(buckets))
        return buffer.text_at(start + positions) << _BITS | np.searchsorted(
            self.buckets, buckets[positions]
        )

    @cached_property
    def _is_feature(self) -> np.ndarray:
        mask = np.zeros(1 << _BITS, bool)
        mask[self.buckets] = True
        return mask


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier. Each counted occurrence of a feature adds its ratio times its weight to the log-odds."""

    features: NgramFeatures
    ratios: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, spark: SparkSession) -> Column:
        """Return the probability that ``text`` is toxic, using the full text. Null is scored as an empty string."""
        features = self.features
        coefficients = self.ratios * self.weights
        intercept = self.intercept

        def score(texts: pa.Array) -> pa.Array:
            log_odds = np.full(len(texts), intercept)
            for chunk, row_indices, feature_indices in features.of(texts):
                log_odds[chunk] += np.bincount(
                    row_indices, coefficients[feature_indices], chunk.stop - chunk.start
                )
            return pa.array(sigmoid(log_odds))

        return make_arrow_udf(spark, score, "double")(sanitized_text())


def join_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``text`` and ``toxic`` for the labelled documents, using the maximum label if an id has several."""
    doc_labels = store(
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    return (
        docs.select("doc_id", "text")
        .filter(might_contain(doc_labels, "doc_id"))
        .join(doc_labels, "doc_id")
        .drop("doc_id")
    )


def train(
    examples: DataFrame,
    *,
    gram_lengths: tuple[int, ...] = (3, 4, 5, 6),
    penalty: float = 2.0,
    max_fit_rows: int = 50_000,
    max_fit_values: int = 3_000_000,
) -> ToxicityModel:
    """Train a model on ``text`` and ``toxic`` (0 is clean; rows with a null label are ignored).

    Log-count ratios are computed over all examples. Feature selection keeps every n-gram that is significantly more
    likely, and at least twice as likely, in one class; only the four million hash buckets bound the feature count.
    Weights are fitted on at most ``max_fit_rows`` distinct examples, sampled by a hash of the text. The sample is
    reduced further if its expected number of feature occurrences exceeds ``max_fit_values``.

    If there are no examples, or no toxic ones, every text scores below 0.5.
    """
    is_toxic = (F.col("toxic").cast("int") != 0).alias("toxic")
    examples = store(
        examples.filter(F.isnotnull("toxic")).select(
            sanitized_text().alias("text"), is_toxic
        )
    )
    buckets, ratios = _log_count_ratios(examples, NgramFeatures(gram_lengths))
    features = NgramFeatures(gram_lengths, buckets)
    sample = _sample_training_data(examples, features, max_fit_rows, max_fit_values)
    feature_lists = sample["features"].combine_chunks()
    weights, intercept = fit_logistic(
        feature_lists.value_parent_indices().to_numpy(),
        feature_lists.flatten().to_numpy(),
        ratios,
        sample["toxic"].to_numpy().astype(float),
        penalty,
    )
    return ToxicityModel(features, ratios, weights, intercept)


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` (0 to 1) for every row, including duplicates and null ids, without a shuffle.

    Texts are never truncated, and null is scored as an empty string. Empty input produces empty output.
    """
    return docs.select("doc_id", model.score(docs.sparkSession).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below the threshold, preserving all columns."""
    return docs.filter(model.score(docs.sparkSession) < threshold)


def _log_count_ratios(
    examples: DataFrame, every_gram: NgramFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Return the discriminative hash buckets in ascending order, and their log-count ratios."""
    partial_counts = map_batches(
        examples,
        partial(_count_ngrams_by_label, every_gram),
        "bucket int, clean bigint, toxic bigint",
    )
    counts = store(
        partial_counts.groupBy("bucket").agg(
            F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
        )
    )
    total_clean, total_toxic = counts.agg(F.sum("clean"), F.sum("toxic")).first()
    if not total_clean or not total_toxic:
        return np.empty(0, np.uint32), np.empty(0)
    priors = {
        "clean": total_clean / (total_clean + total_toxic),
        "toxic": total_toxic / (total_clean + total_toxic),
    }
    total = F.col("clean") + F.col("toxic")
    statistic = 2 * sum(
        F.col(label) * F.log(F.greatest(label, F.lit(1)) / (total * priors[label]))
        for label in priors
    )
    rates = {label: F.col(label) / priors[label] + _SMOOTHING for label in priors}
    bucket_stats = counts.select(
        "bucket",
        statistic.alias("statistic"),
        F.log(rates["toxic"] / rates["clean"]).alias("ratio"),
    )
    is_discriminative = (F.col("statistic") >= _SIGNIFICANT) & (
        F.abs("ratio") >= _LEAST_RATIO
    )
    selected = (
        bucket_stats.filter(is_discriminative)
        .drop("statistic")
        .toArrow()
        .sort_by("bucket")
    )
    return selected["bucket"].to_numpy().astype(np.uint32), selected["ratio"].to_numpy()


def _count_ngrams_by_label(every_gram: NgramFeatures, batches: Batches) -> Batches:
    """Count the capped occurrences of each hash bucket in the clean and toxic texts of one partition."""
    counts = np.zeros(2 << _BITS, np.int32)
    for batch in batches:
        toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        for chunk, row_indices, buckets in every_gram.of(batch["text"]):
            np.add.at(counts, 2 * buckets + toxic[chunk][row_indices], np.int32(1))
    nonzero_buckets = np.flatnonzero(counts[0::2] | counts[1::2]).astype(np.int32)
    clean, toxic = counts.reshape(-1, 2)[nonzero_buckets].T.astype(np.int64)
    yield pa.record_batch({"bucket": nonzero_buckets, "clean": clean, "toxic": toxic})


def _sample_training_data(
    examples: DataFrame, features: NgramFeatures, max_rows: int, max_values: int
) -> pa.Table:
    def extract_features(texts: pa.Array) -> pa.Array:
        feature_lists = [
            pa.ListArray.from_arrays(
                offsets(
                    np.bincount(row_indices, minlength=chunk.stop - chunk.start)
                ).astype(np.int32),
                feature_indices.astype(np.int32),
            )
            for chunk, row_indices, feature_indices in features.of(texts)
        ]
        return pa.chunked_array(feature_lists, pa.list_(pa.int32())).combine_chunks()

    features_col = make_arrow_udf(
        examples.sparkSession, extract_features, "array<int>"
    )("text")
    featurized = store(
        examples.select(
            F.xxhash64("text").alias("draw"), "toxic", features_col.alias("features")
        ).distinct()
    )
    num_rows, num_values = featurized.agg(
        F.count("*"), F.sum(F.size("features"))
    ).first()
    fraction = min(1, max_rows / (num_rows or 1), max_values / (num_values or 1))
    return (
        featurized.filter(F.pmod("draw", _DRAWS) < fraction * _DRAWS)
        .orderBy("draw", "toxic")
        .limit(max_rows)
        .toArrow()
    )
