"""Test I-Match fingerprints against term sets computed in pure Python."""

from __future__ import annotations

import math
from collections import Counter
from hashlib import sha256
from random import Random

import pytest
import regex
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import doc_key_exprs, read_table
from tallyhouse.llm.imatch import build_lexicon, compare_edits, fingerprint, likeness
from tallyhouse.llm.neighbours import document_ranges, with_next
from tallyhouse.llm.queries import document_fingerprints
from tallyhouse.operators.frames import constant_table
from tests.comparing import sort_rows, get_physical_plan, rows_of
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    documents,
    edge_case_documents,
    random_text,
)

IDF_RANGE = (0.5, 4.0)


def extract_terms(text):
    return set(regex.findall(r"[\p{L}\p{N}]+", (text or "").lower()))


def plain_likeness(one, other):
    match_ratios, term_totals = [], []
    for left_half, right_half in zip(one.split("+"), other.split("+")):
        pairs = [
            pair
            for pair in zip(left_half.split("-")[1:], right_half.split("-")[1:])
            if any(pair)
        ]
        counts = [
            [int(signature[:1] or "0", 16) for signature in pair] for pair in pairs
        ]
        matched_weight = sum(
            max(count) ** -2 for count, pair in zip(counts, pairs) if pair[0] == pair[1]
        )
        match_ratios.append(
            matched_weight / sum(max(count) ** -2 for count in counts) if pairs else 0
        )
        term_totals.append(sum(map(sum, counts)))
    weight = max(term_totals[1] - term_totals[0], 0) / max(sum(term_totals), 1)
    return (
        1 if one == other else (1 - weight) * match_ratios[0] + weight * match_ratios[1]
    )


@pytest.fixture(scope="module")
def rows():
    rng = Random(10)
    texts = [random_text(rng, 300) for _ in range(40)]
    reordered_texts = [
        ", ".join(sorted(text.upper().split() * 2)) + f" typo{i}"
        for i, text in enumerate(texts[:5])
    ]
    edited_texts = [text[: len(text) * 3 // 4] + random_text(rng, 75) for text in texts]
    return [
        *enumerate(texts + edited_texts + reordered_texts),
        *edge_case_documents(20_000),
    ]


@pytest.fixture(scope="module")
def lexicon(spark, rows):
    return build_lexicon(documents(spark, rows), idf_band=IDF_RANGE)


@pytest.fixture(scope="module")
def prints(spark, rows, lexicon):
    return fingerprint(documents(spark, rows), lexicon).collect()


def test_lexicon_contains_exactly_the_terms_in_idf_range(rows, lexicon):
    doc_freqs = Counter(term for _, text in rows for term in extract_terms(text))
    expected_terms = [
        term
        for term, count in doc_freqs.items()
        if IDF_RANGE[0] <= math.log(len(rows) / count) <= IDF_RANGE[1]
    ]

    assert rows_of(lexicon, "term") == [(term,) for term in sorted(expected_terms)]
    assert 0 < len(expected_terms) < len(doc_freqs)


def test_lexicon_is_stored_in_one_file_with_many_shuffle_partitions(
    spark, configure, rows, lexicon
):
    configure(
        {
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )

    stored_df = build_lexicon(documents(spark, rows), idf_band=IDF_RANGE)

    assert len(stored_df.inputFiles()) == 1 and rows_of(stored_df) == rows_of(lexicon)


def test_signatures_map_one_to_one_to_term_sets(spark, rows, lexicon, prints):
    lexicon_terms = dict(lexicon.collect()).keys()
    texts = dict(rows[:85])
    term_codes = dict(build_lexicon(documents(spark, rows), idf_band=(0, 99)).collect())
    bounds = [round((2**31 - 1) * 0.9**subset) for subset in range(49)]
    signature_pairs = set()
    for row in (row for row in prints if row.doc_id in texts):
        terms = extract_terms(texts[row.doc_id])
        for term_set, signatures in zip(
            [terms & lexicon_terms, terms - lexicon_terms],
            row.fingerprint.split("+"),
            strict=True,
        ):
            subsets = [
                frozenset(t for t in term_set if low < term_codes[t] <= high)
                for high, low in zip(bounds, bounds[1:])
            ]
            signature_pairs |= set(
                zip(
                    [("main", frozenset(term_set)), *subsets],
                    signatures.split("-"),
                    strict=True,
                )
            )

    assert (
        len(signature_pairs)
        == len(dict(signature_pairs))
        == len({signature for _, signature in signature_pairs})
    )


def test_out_of_lexicon_terms_do_not_change_lexicon_signatures(spark, lexicon):
    text = " ".join(term for (term,) in rows_of(lexicon, "term")[:6])
    texts = [
        " ".join([text, *(f"typo{i}" for i in range(num_typos))])
        for num_typos in (0, 1, 9, 10, 500)
    ]

    results = fingerprint(documents(spark, enumerate(texts)), lexicon).collect()

    assert [
        len(set(half)) for half in zip(*(row.fingerprint.split("+") for row in results))
    ] == [1, len(texts)]


def test_similarity_separates_edited_from_unrelated_texts(spark, prints):
    fp_by_id = {row.doc_id: row.fingerprint for row in prints}
    kinds = {"reordered": (80, 5), "edited": (40, 40), "other": (1, 39)}
    pairs = [
        (kind, fp_by_id[i], fp_by_id[i + offset])
        for kind, (offset, count) in kinds.items()
        for i in range(count)
    ]
    pairs += [
        ("blank", fp_by_id[9000], fp_by_id[9001]),
        ("no terms", fp_by_id[9001], fp_by_id[9003]),
        ("no terms", fp_by_id[0], fp_by_id[9000]),
    ]
    pairs_df = constant_table(spark, pairs, "kind string, one string, other string")

    results = pairs_df.select("kind", likeness("one", "other")).collect()

    scores = {
        kind: sorted(score for row_kind, score in results if row_kind == kind)
        for kind, _ in results
    }
    assert (
        scores["reordered"] == [1.0] * 5
        and scores["blank"] == [1.0]
        and scores["no terms"] == [0.0, 0.0]
    )
    assert scores["other"][-4] < 0.2 < scores["edited"][3] <= scores["edited"][-1] < 1


def test_near_duplicates_are_similar_when_cluster_is_a_third_of_corpus(spark):
    rng = Random(11)
    words = random_text(rng, 200).split()
    # Synthetic data: copies of one text with small and large edits, mixed with unrelated texts.
    texts_by_kind = {
        "same": [" ".join(words)] * 10 + [" ".join(words).upper(), " \n".join(words)],
        "one word": [
            " ".join([*words[:pos], random_text(rng, 1), *words[pos + 1 :]])
            for pos in range(20)
        ],
        "a quarter": [" ".join([*words[:150], random_text(rng, 50)]) for _ in range(8)],
        "other": [random_text(rng, 200) for _ in range(80)],
    }
    doc_kinds, texts = zip(
        *((kind, text) for kind, group in texts_by_kind.items() for text in group)
    )
    docs_df = documents(spark, enumerate(texts))
    fingerprints = rows_of(
        fingerprint(docs_df, build_lexicon(docs_df)), "doc_id", "fingerprint"
    )
    pairs = [(doc_kinds[doc_id], fingerprints[0][1], fp) for doc_id, fp in fingerprints]
    pairs_df = constant_table(spark, pairs, "kind string, one string, other string")

    results = pairs_df.select("kind", likeness("one", "other")).collect()

    assert [score for _, score in results] == pytest.approx(
        [plain_likeness(*pair[1:]) for pair in pairs]
    )
    scores = {
        kind: [score for row_kind, score in results if row_kind == kind]
        for kind in texts_by_kind
    }
    assert scores["same"] == [1.0] * 12 and min(scores["one word"]) > 0.8
    assert (
        max(scores["other"]) < 0.1
        and 0.3 < min(scores["a quarter"]) <= max(scores["a quarter"]) < 1
    )


def test_short_out_of_lexicon_texts_are_compared_by_terms(spark, lexicon):
    texts = [
        "red green blue cyan",
        "Cyan,  blue, GREEN red",
        "red green blue pink",
        "north south east west",
    ]
    fingerprints = rows_of(
        fingerprint(documents(spark, enumerate(texts)), lexicon),
        "doc_id",
        "fingerprint",
    )
    pairs_df = constant_table(
        spark,
        [(*row, fingerprints[0][1]) for row in fingerprints],
        "doc_id bigint, one string, other string",
    )

    results = rows_of(
        pairs_df.select("doc_id", likeness("one", "other").alias("likeness"))
    )

    _, reordered_score, edited_score, unrelated_score = (score for _, score in results)
    assert 0 == unrelated_score < edited_score < reordered_score == 1


def test_prepartitioned_input_is_not_reshuffled(spark, rows, lexicon, prints):
    fingerprints_df = fingerprint(
        documents(spark, rows).repartition(4, "doc_id"),
        lexicon,
        partitioned_by=["doc_id"],
    )

    assert get_physical_plan(fingerprints_df).count("Exchange hashpartitioning") == 1
    assert sort_rows(fingerprints_df.collect()) == sort_rows(prints)


def test_edge_case_rows_preserve_columns(rows, prints):
    assert sort_rows([row.doc_id] for row in prints) == sort_rows(
        [doc_id] for doc_id, _ in set(rows)
    )
    assert {row[1:-1] for row in prints} == {("kept",) * (len(CONFLICTING_COLUMNS) - 1)}


def test_lexicon_too_large_to_broadcast_produces_same_fingerprints(
    spark, as_if_large, rows, lexicon, prints
):
    assert sort_rows(
        fingerprint(documents(spark, rows), lexicon, max_broadcast_bytes=0).collect()
    ) == sort_rows(prints)


def test_empty_input_returns_no_fingerprints(spark):
    assert (
        fingerprint(documents(spark, []), build_lexicon(documents(spark, []))).collect()
        == []
    )


def test_edited_text_is_compared_with_its_original(spark, rows, lexicon, prints):
    docs_df = documents(spark, rows).select(
        "doc_id", *doc_key_exprs(), "text", F.left("text", F.lit(900)).alias("edited")
    )
    texts = [(doc_id, text or "") for doc_id, text in set(rows)]
    truncated_df = fingerprint(
        documents(spark, [(doc_id, text[:900]) for doc_id, text in texts]), lexicon
    )

    results = compare_edits(docs_df, lexicon).collect()

    digests = [
        (doc_id, len(text), sha256(text[:900].encode()).hexdigest())
        for doc_id, text in texts
    ]
    assert sort_rows(
        (row.doc_id, row.n_chars, row.edited_sha256) for row in results
    ) == sort_rows(digests)
    assert {(row.doc_id, row.fingerprint) for row in results} == {
        (row.doc_id, row.fingerprint) for row in prints
    }
    assert {(row.doc_id, row.edited_fingerprint) for row in results} == set(
        rows_of(truncated_df, "doc_id", "fingerprint")
    )
    for row in results:
        assert row.near_edited == pytest.approx(
            plain_likeness(row.fingerprint, row.edited_fingerprint)
        )


@pytest.mark.parametrize("column", ["doc_id", "part"])
def test_compare_edits_reuses_existing_partitioning(spark, rows, lexicon, column):
    docs_df = documents(spark, rows).select(
        "doc_id", *doc_key_exprs(), "text", F.left("text", F.lit(900)).alias("edited")
    )
    partitioned_df = docs_df.withColumn("part", F.col("doc_id") % 3).repartition(
        4, column
    )

    compared_df = compare_edits(partitioned_df, lexicon, partitioned_by=[column])

    plan = get_physical_plan(compared_df)
    assert (
        plan.count("Exchange hashpartitioning") == 1
        and f"hashpartitioning({column}#" in plan
    )
    assert sort_rows(compared_df.collect()) == sort_rows(
        compare_edits(docs_df, lexicon).collect()
    )


@pytest.mark.parametrize(
    "ids",
    [[], [5], [5, 5], [*range(-50, 900, 3), 7, 7, 2**62 + 1, None, None]],
    ids=len,
)
def test_with_next_pairs_consecutive_documents_and_wraps_around(spark, ids):
    docs_df = documents(spark, [(doc_id, "text") for doc_id in ids])
    sorted_ids = sorted(set(ids), key=lambda doc_id: (doc_id is None, doc_id))

    paired_df = with_next(
        docs_df.select("doc_id", *doc_key_exprs()), "doc_id", document_ranges(docs_df)
    )

    assert rows_of(paired_df, "doc_id", "next") == sort_rows(
        zip(sorted_ids, sorted_ids[1:] + sorted_ids[:1])
    )


def test_sample_documents_are_compared_with_next_document(spark, sample_dir):
    docs = rows_of(read_table(spark, sample_dir, "documents"), "doc_id", "text")

    ids, fingerprints, near_next = zip(
        *rows_of(document_fingerprints(spark, sample_dir))
    )

    assert list(ids) == [doc_id for doc_id, _ in docs]
    assert len({(text, fp) for (_, text), fp in zip(docs, fingerprints)}) == len(
        {text for _, text in docs}
    )
    assert list(near_next) == pytest.approx(
        list(map(plain_likeness, fingerprints, fingerprints[1:] + fingerprints[:1]))
    )
