"""Test that packing produces valid, densely filled sequences from which the documents can be recovered."""

from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.bin_plan import plan_bins
from tallyhouse.llm.packing import tokenize_and_split, pack, assemble_sequences
from tallyhouse.operators.frames import constant_table
from tests.comparing import sort_rows
from tests.llm.made_up import documents, edge_case_documents, random_text


def assert_contiguous(placements, capacity):
    """Assert that (sequence, offset, length) placements are contiguous and within capacity. Return the sequence count."""
    next_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == next_offsets[sequence_id] <= capacity - length
        next_offsets[sequence_id] += length
    assert sorted(next_offsets) == list(range(len(next_offsets)))
    return len(next_offsets)


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 40)),
    st.integers(1, 30),
    st.integers(0, 60),
)
def test_plan_bins_produces_valid_packing(counts, groups, small_length):
    lengths = np.array(sorted(Counter(counts).elements(), reverse=True), np.int64)

    plan = plan_bins(counts, 60, groups, small_length)

    assert (
        assert_contiguous(
            zip(*plan.locate(np.arange(len(lengths)), lengths), lengths), 60
        )
        == plan.bins
    )


def test_bin_configurations_outperform_greedy_best_fit_on_adversarial_input():
    counts = {51: 600, 27: 600, 26: 600, 23: 1200}

    assert plan_bins(counts, 100, groups=5, small_length=100).bins == 1100
    assert plan_bins(counts, 100, groups=5, small_length=10).bins == 900


def test_plan_for_trillion_items_is_compact_and_near_optimal():
    lengths = np.minimum(
        np.random.default_rng(0).lognormal(6.4, 1, 100_000).astype(int) + 1, 2048
    )
    counts = {
        length: count * 10**7 for length, count in Counter(lengths.tolist()).items()
    }

    plan = plan_bins(counts, 2048, groups=512, small_length=682)

    assert len(plan.first_rank) < 20_000
    assert plan.bins < 1.001 * lengths.sum() * 10**7 / 2048


def test_packed_sequences_contain_every_document(
    spark, as_if_large, vocabulary, plain_ids
):
    rng = Random(9)
    rows = [
        (doc_id, random_text(rng, rng.randint(1, 70))) for doc_id in range(200)
    ] + edge_case_documents(4000)
    rows += [(200, "a " * 127), (201, "a " * 128)]
    tokenized_docs = [(doc_id, [*plain_ids(text), 0]) for doc_id, text in rows]

    packed_df = pack(
        tokenize_and_split(documents(spark, rows), vocabulary, end_id=0, capacity=128),
        capacity=128,
        groups=16,
    )
    pieces = packed_df.collect()
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )

    assert assert_contiguous(
        [(row.sequence_id, row.offset, row.length) for row in pieces], 128
    ) == len(sequences)
    assert len(sequences) < 1.03 * sum(len(ids) for _, ids in tokenized_docs) / 128
    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            np.frombuffer(
                sequences[row.sequence_id], "<u4", row.length, 4 * row.offset
            ),
        )
        for row in pieces
    ]
    expected = [
        (doc_id, i // 128, i, ids[i : i + 128])
        for doc_id, ids in tokenized_docs
        for i in range(0, len(ids), 128)
    ]
    assert sort_rows((*key, ids.tolist()) for *key, ids in actual) == sort_rows(
        expected
    )


@pytest.mark.parametrize("length", [0, 11, None])
def test_rejects_invalid_piece_lengths(spark, length):
    with pytest.raises(ValueError, match="no length"):
        pack(
            constant_table(
                spark, [(1, 0, length)], "doc_id bigint, piece int, length int"
            ),
            capacity=10,
        )


def test_empty_input_returns_no_pieces(spark, vocabulary):
    assert (
        pack(tokenize_and_split(documents(spark, []), vocabulary, end_id=0)).collect()
        == []
    )
