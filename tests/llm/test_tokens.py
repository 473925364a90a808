"""Test tokenization and token counting, compression and storage against one direct tokenizer call per text."""

from __future__ import annotations

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm import tokenizing
from tallyhouse.llm.queries import COUNTING_VOCABULARY, TRAINING_VOCABULARY
from tallyhouse.llm.rans import (
    CorruptBlockError,
    FrequencyTable,
    decode_block,
    encode_block,
)
from tallyhouse.llm.token_counts import count_tokens, count_tokens_chunked
from tallyhouse.llm.token_files import read_token_files, write_token_files
from tallyhouse.llm.tokenizing import Vocabulary
from tests.comparing import sort_rows, rows_of
from tests.llm.made_up import documents, edge_case_documents, random_text

EDGE_CASE_FRAGMENTS = (
    " ",
    "   ",
    "\n",
    "́",
    "e",
    "İ",
    "😀",
    "\U0001f9ff",
    "'s",
    "'",
    "<|endoftext|>",
    "</s>",
    "=====",
    "\x01",
    "▁",
)


def random_edge_case_text(rng, n_fragments):
    return "".join(
        rng.choice(
            [*EDGE_CASE_FRAGMENTS, random_text(rng, 2), "a" * rng.randint(1, 150)]
        )
        for _ in range(n_fragments)
    )


@settings(deadline=None)
@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        max_size=4,
    )
)
def test_cached_word_encoding_matches_full_text_encoding(vocabulary, plain_ids, texts):
    assert vocabulary.encoder().encode(
        pa.array(texts, pa.string())
    ).to_pylist() == list(map(plain_ids, texts))


def test_word_cache_eviction_preserves_token_ids(vocabulary, plain_ids, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 50)
    for seed in range(5):
        text = random_text(Random(seed), 200)
        assert vocabulary.encoder().encode(pa.array([text])).to_pylist() == [
            plain_ids(text)
        ]


@pytest.mark.parametrize("name", [COUNTING_VOCABULARY, "byte_bpe_50k.json"])
def test_by_word_rejects_whitespace_preserving_tokenizer(name):
    with pytest.raises(ValueError, match="independently"):
        Vocabulary.load(name, by_word=True)


@pytest.mark.parametrize(
    "name", [COUNTING_VOCABULARY, TRAINING_VOCABULARY, "byte_bpe_50k.json"]
)
@pytest.mark.parametrize("chunk, overlap", [(1, 1), (37, 3), (101, 40), (300, 64)])
def test_chunked_counts_match_full_text_counts(name, chunk, overlap):
    encoder = Vocabulary.load(name).encoder()
    rng = Random(chunk)
    texts = [
        "",
        "a" * 1001,
        " " * 777,
        "=" * 999 + "x",
        "ab" * 500,
        *(random_edge_case_text(rng, 120) for _ in range(12)),
    ]

    expected = encoder.encode(pa.array(texts)).value_lengths().to_pylist()

    assert [
        count_tokens_chunked(encoder, text, chunk, overlap) for text in texts
    ] == expected


def test_overlap_expands_only_on_chunk_boundary_mismatch(vocabulary, monkeypatch):
    encoder, chunk_lengths = vocabulary.encoder(), []
    original_spans = encoder.spans
    monkeypatch.setattr(
        encoder,
        "spans",
        lambda text: chunk_lengths.append(len(text)) or original_spans(text),
    )

    count_tokens_chunked(
        encoder,
        f"{random_text(Random(0), 2000)} {'a' * 900} {random_text(Random(1), 2000)}",
        500,
        80,
    )

    assert (
        chunk_lengths[1] == chunk_lengths[-2] == 580 and 580 < max(chunk_lengths) < 4000
    )


def test_every_row_is_counted(spark):
    vocabulary = Vocabulary.load(COUNTING_VOCABULARY)
    tokenizer = SentencePieceProcessor(model_proto=vocabulary.content)
    rows = edge_case_documents()
    expected = [
        (doc_id, len((text or "").encode()), len(tokenizer.encode(text or "")))
        for doc_id, text in rows
    ]

    assert rows_of(count_tokens(documents(spark, rows), vocabulary)) == sort_rows(
        expected
    )
    assert count_tokens(documents(spark, []), vocabulary).collect() == []


@given(
    st.lists(st.sampled_from([0, 1, 1, 1, 1, 7, 300, 70_000]), max_size=200),
    st.integers(1, 9),
    st.data(),
)
@settings(deadline=None)
def test_any_block_slice_round_trips(ids, lanes, data):
    ids = np.array(ids, np.uint32)
    freq_table = FrequencyTable.of_counts(np.bincount(ids, minlength=2) ** 6)
    start, stop = sorted(data.draw(st.tuples(*[st.integers(0, len(ids))] * 2)))

    block = encode_block(ids, freq_table, lanes, segment_steps=4)

    assert decode_block(block, freq_table).tolist() == ids.tolist()
    assert (
        decode_block(block, freq_table, start, stop).tolist()
        == ids[start:stop].tolist()
    )


def test_block_size_is_near_entropy_and_corruption_is_detected():
    ids = np.minimum(np.random.default_rng(0).zipf(1.2, 1_200_000), 40_000)
    counts = np.bincount(ids)
    freq_table = FrequencyTable.of_counts(counts)
    entropy_bytes = -np.log2(counts[ids] / len(ids)).sum() / 8

    block = encode_block(ids, freq_table)

    assert entropy_bytes < len(block) < 1.06 * entropy_bytes
    corrupted = block[:500_000] + bytes([block[500_000] ^ 1]) + block[500_001:]
    corrupted_with_valid_crc = corrupted[:-4] + zlib.crc32(corrupted[:-4]).to_bytes(
        4, "little"
    )
    for invalid_block in (corrupted, corrupted_with_valid_crc, block[:-9], b""):
        with pytest.raises(CorruptBlockError):
            decode_block(invalid_block, freq_table)
    with pytest.raises(CorruptBlockError, match="frequency table"):
        decode_block(block, FrequencyTable.of_counts(counts + 1))


def test_token_files_round_trip_all_documents_in_order(
    spark, as_if_large, tmp_path, vocabulary, plain_ids
):
    rng = Random(8)
    rows = [
        (doc_id, random_text(rng, rng.randint(1, 90))) for doc_id in range(-20, 100, 2)
    ] + edge_case_documents()

    write_token_files(
        documents(spark, rows),
        f"{tmp_path}/ids",
        vocabulary,
        end_id=2,
        block_tokens=500,
    )
    actual = read_token_files(spark, f"{tmp_path}/ids").orderBy("start").collect()

    stored_ids = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual
    ]
    assert sort_rows(stored_ids) == sort_rows(
        (doc_id, [*plain_ids(text), 2]) for doc_id, text in rows
    )
    assert [row.doc_id for row in actual] == sorted(
        doc_id for doc_id, _ in rows if doc_id is not None
    ) + [None, None]
    assert [row.start for row in actual] == np.cumsum(
        [0, *(row.n_tokens for row in actual)]
    )[:-1].tolist()
    subset = (
        read_token_files(spark, f"{tmp_path}/ids", range(10, 50, 4))
        .orderBy("start")
        .collect()
    )
    assert subset == [row for row in actual if row.doc_id in list(range(10, 50, 4))]


def test_empty_input_writes_readable_files(spark, tmp_path, vocabulary):
    write_token_files(documents(spark, []), f"{tmp_path}/ids", vocabulary, end_id=2)

    assert read_token_files(spark, f"{tmp_path}/ids").collect() == []
