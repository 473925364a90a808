"""Test the toxicity classifier's n-gram counts against brute force and its accuracy on held-out documents."""

from __future__ import annotations

import math
import os
from collections import Counter
from random import Random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import logistic, toxicity
from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.logistic import fit_logistic, sigmoid
from tallyhouse.llm.queries import toxicity_scores
from tallyhouse.operators.frames import constant_table
from tests.comparing import sort_rows, rows_of
from tests.llm.made_up import documents, edge_case_documents, random_text

# Synthetic word stems used as placeholders for insults.
TOXIC_STEMS = ("grzyx", "vjaqq")


def random_toxic_text(rng, n_words=40):
    return (
        f"{random_text(rng, n_words)} {rng.choice(TOXIC_STEMS)}{random_text(rng, 10)}"
    )


def reference_bucket_counts(text):
    """Count a text's character n-grams per hash bucket, capping each count at 3."""
    padded = f" {' '.join((text or '').lower().split())} "
    counts = Counter()
    for ngram in (
        padded[i : i + size]
        for size in (3, 4, 5, 6)
        for i in range(len(padded) - size + 1)
    ):
        hash_value = len(ngram)
        for char in ngram:
            hash_value = (hash_value ^ ord(char)) * 0x9E3779B1 % 2**32
        counts[hash_value >> 10] = min(counts[hash_value >> 10] + 1, 3)
    return counts


def reference_log_ratios(examples):
    class_counts, ratios = [Counter(), Counter()], {}
    for text, label in examples:
        if label is not None:
            class_counts[label].update(reference_bucket_counts(text))
    class_shares = [
        counts.total() / (class_counts[0].total() + class_counts[1].total())
        for counts in class_counts
    ]
    for bucket, total in (class_counts[0] + class_counts[1]).items():
        observed = [
            (counts[bucket], share) for counts, share in zip(class_counts, class_shares)
        ]
        if (
            2
            * sum(
                count * math.log(count / total / share)
                for count, share in observed
                if count
            )
            >= 20
        ):
            clean, label = (count / share + 2 for count, share in observed)
            ratios[bucket] = math.log(label / clean)
    return {
        bucket: ratio for bucket, ratio in ratios.items() if abs(ratio) >= math.log(2)
    }


@pytest.fixture(scope="module")
def examples():
    rng = Random(4)
    toxic_rows = [(random_toxic_text(rng), 1) for _ in range(40)]
    return (
        toxic_rows
        + [(random_text(rng, 50), 0) for _ in range(200)]
        + [(None, 0), ("", 0), (random_toxic_text(rng), None)]
    )


@pytest.fixture(scope="module")
def model(spark, examples):
    return toxicity.train(
        constant_table(spark, examples, "text string, toxic int").repartition(3),
        max_fit_rows=200,
    )


def test_ngram_counts_are_capped_at_three_per_text(monkeypatch):
    monkeypatch.setattr(toxicity, "STRETCH", 8)
    texts = ["abab ABAB\n abab ababab", "", "x", random_text(Random(0), 30)]
    padded = [f" {' '.join(text.lower().split())} " for text in texts]
    ngram_counts = [
        Counter(
            text[i : i + size] for size in (3, 5) for i in range(len(text) - size + 1)
        )
        for text in padded
    ]

    ((_, row_indices, _),) = toxicity.NgramFeatures((3, 5)).of(pa.array(texts))

    assert np.bincount(row_indices, minlength=4).tolist() == [
        sum(min(n, 3) for n in counts.values()) for counts in ngram_counts
    ]


def test_features_and_log_ratios_match_reference_over_all_examples(model, examples):
    assert dict(zip(model.features.buckets.tolist(), model.ratios)) == pytest.approx(
        reference_log_ratios(examples)
    )


def test_feature_count_is_not_capped(spark):
    rng = Random(6)
    rows = [
        ("".join(rng.choices(ascii_lowercase, k=3000)), label) for label in (0, 1)
    ] * 20

    model = toxicity.train(constant_table(spark, rows, "text string, toxic int"))

    assert (
        model.features.buckets.tolist() == sorted(reference_log_ratios(rows))
        and len(model.ratios) > 20_000
    )


def test_scores_match_python_reference(spark, model, examples):
    rng = Random(7)
    ratios = reference_log_ratios(examples)
    weights = dict(zip(sorted(ratios), model.weights, strict=True))
    texts = [
        None,
        "GRZYX " * 9,
        "vjaq",
        *(random_toxic_text(rng, 5) for _ in range(5)),
        random_text(rng, 99),
    ]
    weighted_sums = [
        sum(
            n * ratios[b] * weights[b]
            for b, n in reference_bucket_counts(t).items()
            if b in ratios
        )
        for t in texts
    ]

    scores = rows_of(
        toxicity.score_documents(documents(spark, enumerate(texts)), model)
    )

    assert [score for _, score in scores] == pytest.approx(
        [1 / (1 + math.exp(-model.intercept - x)) for x in weighted_sums]
    )


def test_drops_unseen_toxic_variants_and_keeps_edge_case_rows(spark, model):
    rng = Random(5)
    toxic_rows = [(doc_id, random_toxic_text(rng).upper()) for doc_id in range(20)] + [
        (20, random_toxic_text(rng, 100_000))
    ]
    docs_df = documents(spark, toxic_rows + edge_case_documents())

    filtered_df = toxicity.drop_toxic(docs_df, model)
    scores = dict(toxicity.score_documents(docs_df, model).collect())

    assert filtered_df.columns == docs_df.columns and rows_of(
        filtered_df, "doc_id", "text"
    ) == sort_rows(edge_case_documents())
    assert 0 < scores[9000] == scores[9001] == scores[9002] < 0.5


def test_join_labels_keeps_only_labelled_documents(spark, as_if_large):
    docs_df = documents(spark, [(1, "a"), (2, "b"), (3, "c"), (4, None), (None, "e")])
    labels_df = constant_table(
        spark,
        [(1, 0), (1, 1), (2, None), (4, 0), (None, 1), (9, 1)],
        "doc_id int, toxic int",
    )

    assert rows_of(toxicity.join_labels(docs_df, labels_df)) == [(None, 0), ("a", 1)]


@pytest.mark.parametrize("rows", [[], [("all is well", 0)]])
def test_model_trained_without_toxic_examples_drops_nothing(spark, rows):
    model = toxicity.train(constant_table(spark, rows, "text string, toxic int"))

    assert (
        toxicity.drop_toxic(documents(spark, [(1, "text"), (2, None)]), model).count()
        == 2
    )
    assert toxicity.score_documents(documents(spark, []), model).collect() == []


def test_fit_logistic_recovers_known_probabilities():
    labels = np.array([1] * 900 + [0] * 100 + [1] * 200 + [0] * 800, float)

    weights, intercept = fit_logistic(
        np.arange(1000), np.zeros(1000), np.array([2.0]), labels, penalty=1e-6
    )

    assert math.isclose(sigmoid(intercept), 0.2, abs_tol=0.01)
    assert math.isclose(sigmoid(intercept + 2 * weights[0]), 0.9, abs_tol=0.01)


def test_fit_logistic_warns_when_not_converged(monkeypatch, caplog):
    monkeypatch.setattr(logistic, "_ITERATIONS", 1)

    fit_logistic(
        np.arange(10),
        np.zeros(10),
        np.array([1.0]),
        np.repeat([1.0, 0.0], 10),
        penalty=0.1,
    )

    assert "still improving" in caplog.text


def test_held_out_recall_and_precision_exceed_thresholds(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")

    scores_df = (
        toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    outcomes = rows_of(scores_df, "toxic", "predicted")

    true_positives = outcomes.count((1, 1))
    assert true_positives / (true_positives + outcomes.count((1, 0))) > 0.9
    assert true_positives / (true_positives + outcomes.count((0, 1))) > 0.95
