"""Identify a text's language by choosing the character model with the lowest per-character cross-entropy.

Cross-entropy alone gives no confidence score and does not detect unknown languages. Both are calibrated on a holdout
set, using models trained without it: temperature scaling converts likelihoods to probabilities, and a threshold per
length bucket limits how far a text's cross-entropy may exceed the baseline for its language.
The final models (see ``kneser_ney``) are then trained on all examples.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import sanitized_text
from tallyhouse.llm.execution import store
from tallyhouse.llm.kneser_ney import (
    BLOCK_ENTRIES,
    CharacterModels,
    count_ngrams,
    estimate_models,
)

UNDETERMINED = "und"

_TEMPERATURES = [2 ** (step / 2) for step in range(-2, 25)]
_NUM_SAMPLE_BUCKETS = 1 << 20
_ENTROPY_RATIO_STEPS = 100


@dataclass(frozen=True)
class Calibration:
    """Calibration parameters fitted on holdout texts in the known languages.

    ``usual`` is each language's baseline cross-entropy on its own texts. A text's entropy ratio is its cross-entropy
    divided by that baseline. ``limits`` holds the maximum accepted ratio per length bucket, since short texts vary more.
    """

    temperature: float
    usual: Mapping[str, float]
    limits: Mapping[int, float]


@dataclass(frozen=True)
class LanguageIdentifier:
    """Trained models with their calibration."""

    models: CharacterModels
    calibration: Calibration


def train(
    examples: DataFrame,
    *,
    order: int = 4,
    calibration_share: float = 0.1,
    rejection_rate: float = 0.005,
) -> LanguageIdentifier:
    """Train a language identifier on the full ``text`` and ``lang``, skipping rows with a null language or no letters.

    ``calibration_share`` of the rows are held out by text hash, so duplicates fall in the same split. Calibration aims
    to reject at most ``rejection_rate`` of such texts as outliers, and rejects none for a length bucket or language
    with too little holdout data. Rows are not deduplicated. With no examples, the identifier has no known languages.
    """
    is_holdout = (
        F.pmod(F.xxhash64("text"), _NUM_SAMPLE_BUCKETS)
        < calibration_share * _NUM_SAMPLE_BUCKETS
    )
    valid_df = examples.filter(F.isnotnull("lang") & _has_letter()).select(
        F.col("lang").cast("string"), "text"
    )
    counts = count_ngrams(valid_df.withColumn("set_aside", is_holdout), order)
    calibration = _calibrate(
        estimate_models(counts.filter("NOT set_aside"), order),
        valid_df.filter(is_holdout),
        rejection_rate,
    )
    return LanguageIdentifier(estimate_models(counts, order), calibration)


def identify_languages(
    docs: DataFrame,
    identifier: LanguageIdentifier,
    *,
    min_score: float = 0.5,
    block_entries: int = BLOCK_ENTRIES,
) -> DataFrame:
    """Return ``doc_id``, the most likely ``lang`` and its ``cross_entropy`` for every row, scoring the full text.

    ``score`` is the calibrated probability of that language among the known languages. A text is ``rejected`` if its
    score is below ``min_score`` or its entropy ratio exceeds the calibrated threshold. Ties are broken alphabetically.
    Null texts, texts with no letters, and all texts when no language is known are labeled ``und`` and rejected with
    score 0. Duplicate rows and rows with a null id are scored normally, and empty input gives empty output.
    """
    models = identifier.models
    calibration = identifier.calibration
    scored_df = models.cross_entropies(
        docs, F.struct("doc_id", _has_letter().alias("has_letter")), block_entries
    )
    scored_df = scored_df.withColumn(
        "cross_entropy", F.when(F.col("has_letter"), F.array_min("entropies"))
    )
    best_idx = F.array_position("entropies", F.col("cross_entropy")).cast("int") - 1
    prediction_cols = {
        "lang": F.coalesce(
            F.get(_language_array(models), best_idx), F.lit(UNDETERMINED)
        ),
        "score": F.coalesce(
            F.exp(_log_probability(F.lit(calibration.temperature))), F.lit(0.0)
        ),
    }
    max_ratio = _map_lookup(calibration.limits, _length_bucket())
    is_rejected = (
        F.isnull("cross_entropy")
        | (F.col("score") < min_score)
        | (_entropy_ratio(calibration.usual) > max_ratio)
    )
    return scored_df.withColumns(prediction_cols).select(
        "doc_id",
        "lang",
        "score",
        "cross_entropy",
        F.coalesce(is_rejected, F.lit(False)).alias("rejected"),
    )


def _calibrate(
    models: CharacterModels, holdout_df: DataFrame, rejection_rate: float
) -> Calibration:
    """Fit the calibration. Only aggregates are collected: one value per temperature, language and length bucket."""
    true_lang_entropy = F.get(
        "entropies",
        F.array_position(_language_array(models), F.col("lang")).cast("int") - 1,
    )
    scored_df = store(models.cross_entropies(holdout_df, F.struct("lang")))
    scored_df = scored_df.withColumn("cross_entropy", true_lang_entropy).dropna(
        subset="cross_entropy"
    )

    grid_df = scored_df.withColumn("temperature", F.explode(F.lit(_TEMPERATURES)))
    losses = dict(
        grid_df.groupBy("temperature")
        .agg(-F.sum(_log_probability(F.col("temperature"))))
        .collect()
    )
    # Regularize toward a temperature of 1 in case there are too few misclassifications to fit it.
    temperature = min(
        _TEMPERATURES,
        key=lambda candidate: losses.get(candidate, 0) + math.log(candidate) ** 2,
    )

    baselines = dict(
        scored_df.groupBy("lang")
        .agg(F.expr("round(sum(cross_entropy * symbols) / sum(symbols), 9)"))
        .collect()
    )
    ratio_bin = (
        F.ceil(_entropy_ratio(baselines) * _ENTROPY_RATIO_STEPS) / _ENTROPY_RATIO_STEPS
    )
    histogram = scored_df.groupBy(
        _length_bucket().alias("length_class"), ratio_bin.alias("misfit")
    ).count()
    bucket_window = Window.partitionBy("length_class")
    # Conformal quantile: the +1 accounts for a new text, which could have the highest ratio.
    coverage = F.sum("count").over(bucket_window.orderBy("misfit")) / (
        F.sum("count").over(bucket_window) + 1
    )
    candidate_limits = histogram.withColumn("covered", coverage).filter(
        F.col("covered") >= 1 - rejection_rate
    )
    return Calibration(
        temperature,
        baselines,
        dict(candidate_limits.groupBy("length_class").min("misfit").collect()),
    )


def _log_probability(temperature: Column) -> Column:
    """Return the log-probability of the language with the row's ``cross_entropy``, assuming a uniform prior."""

    def log_odds(entropy: Column, min_entropy: Column) -> Column:
        return (min_entropy - entropy) * F.col("symbols") / temperature

    def log_softmax(min_entropy: Column) -> Column:
        total_odds = F.aggregate(
            "entropies",
            F.lit(0.0),
            lambda acc, entropy: acc + F.exp(log_odds(entropy, min_entropy)),
        )
        return log_odds(F.col("cross_entropy"), min_entropy) - F.ln(total_odds)

    # Wrap the minimum entropy in a single-element array so it is computed once rather than once per language.
    return F.transform(F.array(F.array_min("entropies")), log_softmax)[0]


def _entropy_ratio(baselines: Mapping[str, float]) -> Column:
    return F.try_divide("cross_entropy", _map_lookup(baselines, F.col("lang")))


def _length_bucket() -> Column:
    """Bucket the text length by powers of four."""
    return F.length(F.conv(F.col("symbols").cast("string"), 10, 4))


def _map_lookup(mapping: Mapping, key: Column) -> Column:
    if not mapping:
        return F.lit(None).cast("double")
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values()))), key
    )


def _language_array(models: CharacterModels) -> Column:
    return F.lit(list(models.languages)).cast("array<string>")


def _has_letter() -> Column:
    return sanitized_text().rlike(r"\p{L}")
