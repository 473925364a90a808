"""Test language identification against recursive Kneser-Ney and on held-out texts. The toy languages are synthetic."""

from __future__ import annotations

import math
import sys
import zlib
from collections import Counter, defaultdict
from random import Random
from statistics import mean

import pytest

from tallyhouse.llm import kneser_ney
from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.language_id import identify_languages, train
from tallyhouse.llm.queries import predicted_languages
from tallyhouse.operators.frames import constant_table
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.made_up import documents, edge_case_documents

ORDER = 3
SYLLABLES = {
    "ka": ["ka", "lo", "mi", "ren", "tu", "é"],
    "ko": ["ka", "lo", "mi", "ran", "to"],
    "zh": list("漢字語文😀"),
}


def random_language_text(rng, syllables, num_words):
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def extract_ngrams(text):
    padded = "\n" * (ORDER - 1) + " ".join(text.lower().split()) + "\n"
    return [padded[i : i + ORDER] for i in range(len(padded) - ORDER + 1)]


class ReferenceModel:
    def __init__(self, texts):
        counts, self.after, self.discounts = (
            Counter(ngram for text in texts for ngram in extract_ngrams(text)),
            {},
            {},
        )
        for order in range(ORDER, 0, -1):
            n1, n2 = (list(counts.values()).count(freq) for freq in (1, 2))
            self.discounts[order] = (n1 + 1) / (n1 + 2 * n2 + 2)
            for ngram, count in counts.items():
                self.after.setdefault(ngram[:-1], Counter())[ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def probability(self, ngram):
        if not ngram:
            return 1 / (sys.maxunicode + 1)
        backoff_prob = self.probability(ngram[1:])
        next_counts = self.after.get(ngram[:-1])
        discount = self.discounts[len(ngram)]
        if not next_counts:
            return backoff_prob
        return (
            max(next_counts[ngram[-1]] - discount, 0)
            + discount * len(next_counts) * backoff_prob
        ) / next_counts.total()

    def cross_entropy(self, text):
        return -mean(
            math.log(self.probability(ngram)) for ngram in extract_ngrams(text)
        )


def make_examples_df(spark, rows):
    return constant_table(spark, rows, "lang string, text string").repartition(3)


@pytest.fixture(scope="module")
def examples():
    rng = Random(1)
    return [
        (lang, random_language_text(rng, syllables, num_words))
        for lang, syllables in SYLLABLES.items()
        for num_words in (1, 2, 25) * 100
    ]


@pytest.fixture(scope="module")
def identifier(spark, examples):
    invalid_examples = [(None, "no language"), ("ka", None), ("xx", "12 + 3")]
    return train(
        make_examples_df(spark, examples + invalid_examples),
        order=ORDER,
        calibration_share=0.4,
        rejection_rate=0.05,
    )


@pytest.fixture(scope="module")
def plain_models(examples):
    valid_examples = [
        (lang, text) for lang, text in examples if any(map(str.isalpha, text))
    ]
    return {
        lang: ReferenceModel([text for label, text in valid_examples if label == lang])
        for lang in SYLLABLES
    }


def test_reference_model_probabilities_sum_to_one(plain_models):
    model = plain_models["ka"]
    for context in ("\n\n", "ka", "xa", "xx"):
        unseen_mass = (sys.maxunicode + 1 - len(model.after[""])) * model.probability(
            context + "#"
        )

        assert math.isclose(
            sum(model.probability(context + char) for char in model.after[""])
            + unseen_mass,
            1,
        )


@pytest.mark.parametrize("block_entries", [1 << 20, 300])
def test_cross_entropies_match_reference_model(
    spark, monkeypatch, identifier, plain_models, block_entries
):
    monkeypatch.setattr(kneser_ney, "STRETCH", 50)
    rng = Random(2)
    texts = [
        random_language_text(rng, syllables, num_words)
        for syllables in SYLLABLES.values()
        for num_words in (1, 3, 200)
    ]
    texts += ["KALO\n\t mi ", "x", "unseen\x00 letters\x00", texts[0]]
    best_matches = [
        min((model.cross_entropy(text), lang) for lang, model in plain_models.items())
        for text in texts
    ]

    predictions_df = identify_languages(
        documents(spark, enumerate(texts)), identifier, block_entries=block_entries
    )

    expected = [(doc_id, *match) for doc_id, match in enumerate(best_matches)]
    assert_same_rows(
        predictions_df.select("doc_id", "cross_entropy", "lang").collect(), expected
    )


def test_scores_and_rejections_are_calibrated(spark, identifier):
    rng = Random(3)
    cases = [
        (lang, num_words) for lang in ("ka", "ko") for num_words in (1, 25)
    ] * 300 + [("foreign", 25)] * 50
    texts = [
        random_language_text(
            rng, SYLLABLES.get(lang, ["ka", "um", "ter", "il"]), num_words
        )
        for lang, num_words in cases
    ]

    outcomes = defaultdict(list)
    for row in identify_languages(
        documents(spark, enumerate(texts)), identifier
    ).collect():
        lang, num_words = cases[row.doc_id]
        outcomes[num_words if lang in SYLLABLES else lang].append(
            (row.lang == lang, row.score, row.rejected)
        )

    (short_accuracy, short_confidence, _), (long_accuracy, _, long_rejection_rate) = (
        map(mean, zip(*outcomes[num_words])) for num_words in (1, 25)
    )
    assert short_accuracy < 0.9 and abs(short_accuracy - short_confidence) < 0.06
    assert long_accuracy == 1 and 0 < long_rejection_rate < 0.1
    assert all(is_rejected for _, _, is_rejected in outcomes["foreign"])


def test_every_edge_case_row_gets_a_prediction(spark, identifier):
    rows = [*edge_case_documents(), (1, "12 + 3 = 😀")]

    predictions = identify_languages(documents(spark, rows), identifier).collect()

    undetermined = [row for row in predictions if row.lang == "und"]
    assert Counter(row.doc_id for row in predictions) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert Counter(row.doc_id for row in undetermined) == Counter(
        [None, 1, 9000, 9001, 9002]
    )
    assert {row[2:] for row in undetermined} == {(0, None, True)}
    assert all(
        1 / 3 <= row.score <= 1 and row.lang in SYLLABLES
        for row in predictions
        if row not in undetermined
    )


def test_documents_are_scored_once_without_shuffle(spark, identifier):
    plan = get_physical_plan(
        identify_languages(
            constant_table(spark, [(1, "ka")], "doc_id int, text string"), identifier
        )
    )

    assert "Exchange" not in plan and plan.count("surprisal(") == 1
    assert identify_languages(documents(spark, []), identifier).collect() == []


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], ("und", 0)), ([("b", "same"), ("a", "same")], ("a", 0.5))],
)
def test_handles_empty_training_set_and_tied_languages(spark, rows, expected):
    (row,) = identify_languages(
        documents(spark, [(1, "some")]), train(make_examples_df(spark, rows), order=2)
    ).collect()

    assert (row.lang, row.score) == expected


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    labels = {
        row.doc_id: row.lang
        for row in read_table(spark, sample_dir, "documents").collect()
    }

    predictions = predicted_languages(spark, sample_dir).collect()

    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in labels
    }
    assert (
        mean(row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out)
        > 0.97
    )
