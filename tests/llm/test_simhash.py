"""Test SimHash fingerprints and near-duplicate groups against reference implementations."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from tallyhouse.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    near_duplicate_groups,
    simhash,
)
from tallyhouse.operators.frames import constant_table
from tests.comparing import sort_rows, rows_of
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    documents,
    edited,
    edge_case_documents,
    random_text,
)

MASK = (1 << 64) - 1


def reference_simhash(text, shingle_size=3):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(value >> bit & 1 for value in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def partition(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return components


def brute_force_clusters(fingerprints, max_distance):
    edges = (
        pair
        for pair in combinations(set(fingerprints), 2)
        if ((pair[0] ^ pair[1]) & MASK).bit_count() <= max_distance
    )
    return partition(fingerprints, edges)


@pytest.fixture(scope="module")
def corpus():
    rng = Random(1)
    texts = [random_text(rng, 400) for _ in range(20)]
    texts += [
        edited(rng, text, rng.randint(0, 3)) for text in texts[:8] for _ in range(5)
    ]
    rows = [
        *enumerate([*texts, texts[0].replace("k", "K").replace(" ", "\t\n")]),
        *edge_case_documents(),
    ]
    return rows, [reference_simhash(text) for _, text in rows]


@pytest.mark.parametrize("size", [1, 3, 5])
@pytest.mark.parametrize(
    "text", ["", " \x0b", "A", "a  B", "a b c", "a b a b a b", "É É \x1c É\x85 x y z"]
)
def test_fingerprint_matches_reference(text, size):
    assert simhash(text.encode(), size) & MASK == reference_simhash(text, size)


def test_groups_match_brute_force(spark, as_if_large, corpus):
    rows, fingerprints = corpus
    clusters = brute_force_clusters(fingerprints, 3)
    member_ids = [
        [
            doc_id
            for (doc_id, _), other_fp in zip(rows, fingerprints)
            if other_fp in clusters[fp]
        ]
        for fp in fingerprints
    ]
    expected = [
        (doc_id, fp, min(set(members) - {None}, default=None), len(members))
        for (doc_id, _), fp, members in zip(rows, fingerprints, member_ids)
    ]

    actual = rows_of(near_duplicate_groups(documents(spark, rows)))

    assert sort_rows(
        (doc_id, fp & MASK, min_id, size) for doc_id, fp, min_id, size, *_ in actual
    ) == sort_rows(expected)
    assert max(map(len, clusters.values())) > 2


@pytest.mark.parametrize("distance, bucket_size", [(3, 40), (6, 4096), (0, 1)])
def test_skewed_buckets_preserve_connected_components(spark, distance, bucket_size):
    rng = Random(distance)
    center = rng.getrandbits(64) | 1 << 63
    dense_cluster = {
        center ^ sum(1 << bit for bit in rng.sample(range(0, 64, 3), rng.randint(0, 9)))
        for _ in range(500)
    }
    chain = [rng.getrandbits(64) & ~((1 << 30) - 1)] * 10
    chain = [value | (1 << 3 * step) - 1 for step, value in enumerate(chain)]
    fingerprints = [
        value - (value >> 63 << 64)
        for value in (
            *dense_cluster,
            *chain,
            *(rng.getrandbits(64) for _ in range(100)),
        )
    ]
    fingerprints_df = constant_table(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )

    edges = find_near_duplicate_pairs(fingerprints_df, distance, bucket_size).collect()

    assert partition(fingerprints, edges) == brute_force_clusters(
        fingerprints, distance
    )


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark, corpus):
    rows, fingerprints = corpus
    clusters = brute_force_clusters(fingerprints, 3)
    fingerprint_by_row = dict(zip(rows, fingerprints))

    deduplicated = drop_near_duplicates(documents(spark, rows)).collect()

    assert Counter(
        clusters[fingerprint_by_row[row[:2]]] for row in deduplicated
    ) == Counter(set(clusters.values()))
    assert {0, 9000, 9005, None} <= {row.doc_id for row in deduplicated}
    assert {row[2:] for row in deduplicated} == {("kept",) * len(CONFLICTING_COLUMNS)}


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
