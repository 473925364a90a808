"""Test BM25 ranking against brute-force scoring of every document for every item."""

from __future__ import annotations

import math
import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import lexical_search
from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.lexical_search import Bm25, rank_documents
from tallyhouse.llm.queries import ranked_documents
from tallyhouse.operators.frames import constant_table
from tests.comparing import sort_rows, rows_of
from tests.llm.made_up import documents, edge_case_documents, random_text


def extract_terms(text):
    return [
        term.encode().lower()
        for term in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    ]


def reference_ranking(docs, items, top_k, k1=20, b=50):
    bags = [
        (doc_id, bag) for doc_id, text in docs if (bag := Counter(extract_terms(text)))
    ]
    num_docs = len(bags)
    total_length = sum(bag.total() for _, bag in bags)
    doc_freqs = Counter(term for _, bag in bags for term in bag)
    ranking = []
    idf = {
        term: math.floor(1000 * math.log((2 * num_docs + 2) / (2 * freq + 1)))
        for term, freq in doc_freqs.items()
    }
    for item_id in {item_id for item_id, _ in items}:
        query_terms, scored_docs = {
            term
            for query_id, text in items
            if query_id == item_id
            for term in extract_terms(text)
        }, []
        for doc_id, bag in bags:
            length_norm = 100 - b + b * bag.total() * num_docs // total_length
            term_scores = (
                idf[term] * (10**9 * bag[term] // (1000 * bag[term] + k1 * length_norm))
                for term in query_terms & set(bag)
            )
            scored_docs.append((-sum(term_scores), doc_id is None, doc_id))
        top_hits = [
            (doc_id, -neg_score)
            for neg_score, _, doc_id in sorted(scored_docs)[:top_k]
            if neg_score
        ]
        ranking += [(item_id, rank, *hit) for rank, hit in enumerate(top_hits, start=1)]
    return sort_rows(ranking)


def make_items_df(spark, items):
    return constant_table(spark, items, "item_id bigint, text string").withColumn(
        "term", F.lit("clashing")
    )


@pytest.fixture(scope="module")
def corpus():
    """Return documents and items. A third of the documents alternate by ID between two bags of words with tied scores."""
    rng = Random(5)
    tied_docs = [
        (3 * i, f"{['Alpha', 'BETA'][i % 2]}, gamma filler{i}") for i in range(60)
    ]
    random_docs = [
        (3 * (i // 2) + 1 + i % 2, random_text(rng, rng.randint(1, 40)))
        for i in range(120)
    ]
    docs = [
        *tied_docs,
        (None, tied_docs[0][1]),
        (None, tied_docs[1][1]),
        *random_docs,
        *edge_case_documents(20_000),
    ]
    items = [
        *enumerate(random_text(rng, 6) for _ in range(6)),
        (6, "alpha-beta alpha"),
        (7, None),
        (8, "?!"),
    ]
    return docs, [
        *items,
        (9, "İSTANBUL ΟΔΟΣ 😀 one"),
        (9, "it's"),
        (None, "gamma"),
        (10, "nowhere"),
        items[0],
    ]


@pytest.mark.parametrize("top", [1, 7, 500])
def test_ranking_matches_brute_force(spark, corpus, top):
    docs, items = corpus

    ranked_df = rank_documents(
        documents(spark, docs), make_items_df(spark, items), top=top
    )

    assert rows_of(ranked_df) == reference_ranking(docs, items, top)


@pytest.mark.usefixtures("as_if_large")
def test_ranking_is_unaffected_by_block_size_and_hash_collisions(
    spark, monkeypatch, corpus
):
    monkeypatch.setattr(
        lexical_search, "_bag_hash", lambda bag: F.pmod(F.xxhash64(bag), 2)
    )
    docs, items = corpus

    ranked_df = rank_documents(
        documents(spark, docs),
        make_items_df(spark, items),
        top=7,
        bm25=Bm25(12, 75),
        block_bytes=500,
    )

    assert rows_of(ranked_df) == reference_ranking(docs, items, 7, k1=12, b=75)


def test_identical_bags_of_words_are_scored_once(spark, monkeypatch):
    docs = [(i, f"alpha filler{i}") for i in range(300)] + [
        (300, "alpha alpha"),
        (301, "beta"),
    ]
    row_counts = []
    original_map_batches = lexical_search.map_batches

    def map_batches_spy(df, function, schema):
        row_counts.append(df.count())
        return original_map_batches(df, function, schema)

    monkeypatch.setattr(lexical_search, "map_batches", map_batches_spy)
    ranked_df = rank_documents(
        documents(spark, docs), make_items_df(spark, [(1, "alpha")]), top=3
    )

    assert row_counts == [302, 2]
    assert rows_of(ranked_df, "rank", "doc_id") == [(1, 300), (2, 0), (3, 1)]


@pytest.mark.parametrize(
    ("docs", "items"),
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, None), (2, "")], [(1, "a")])],
)
def test_empty_input_returns_no_results(spark, docs, items):
    assert (
        rank_documents(documents(spark, docs), make_items_df(spark, items)).collect()
        == []
    )


def test_sample_benchmark_ranking_matches_reference(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()

    ranked_df = ranked_documents(spark, sample_dir)

    assert ranked_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert rows_of(ranked_df) == reference_ranking(
        docs, read_table(spark, sample_dir, "benchmark").collect(), 50
    )
