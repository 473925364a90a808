"""Test the LLM queries against plain Python references. All rows, including their credentials, are synthetic."""

from __future__ import annotations

import re
import zlib
from hashlib import sha256
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm import queries
from tallyhouse.llm.__main__ import main
from tallyhouse.llm.tokenizing import Vocabulary
from tallyhouse.operators.frames import constant_table
from tests.comparing import rows_of
from tests.llm import test_line_dedup, test_simhash
from tests.llm.made_up import documents, edited, edge_case_documents, random_text
from tests.llm.test_packing import assert_contiguous

# Secret kind -> (regex, capture group holding the value, minimum length of that group).
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


@pytest.fixture(scope="module")
def rows():
    rng = Random(14)
    texts = [
        "\n".join(random_text(rng, 3) for _ in range(rng.randint(1, 12)))
        for _ in range(20)
    ]
    texts += [random_text(rng, rng.randint(50, 500)) for _ in range(40)]
    texts += [texts[0], edited(rng, texts[1], 1), texts[30].replace("k", "K")]
    texts += [
        f"😀 Api_Key = '{'0f' * 9}' AKIA{'MADEUP' * 3} token=short AKIA1",
        f"é {'abc123' * 3}",
    ]
    edge_cases = {
        doc_id: text for doc_id, text in edge_case_documents(4000) if doc_id is not None
    }
    return sorted([*enumerate(texts), *edge_cases.items()])


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, rows):
    path = tmp_path_factory.mktemp("texts")
    documents(spark, rows).withColumn("source", F.lit("web")).write.parquet(
        f"{path}/documents.parquet"
    )
    return str(path)


def checksum(token_ids):
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())


def test_simhash_groups(spark, folder, rows):
    fingerprints = {
        doc_id: test_simhash.reference_simhash(text) for doc_id, text in rows
    }
    clusters = test_simhash.brute_force_clusters(list(fingerprints.values()), 3)

    assert rows_of(
        queries.simhash_groups(spark, folder), "doc_id", "fingerprint", "component_id"
    ) == [
        (
            doc_id,
            f"{fp:016x}",
            min(
                other_id
                for other_id in fingerprints
                if fingerprints[other_id] in clusters[fp]
            ),
        )
        for doc_id, fp in fingerprints.items()
    ]


def test_secret_spans(spark, folder, rows):
    def expected_row(doc_id, text):
        spans = sorted(
            (match.start(), kind_index, f"{kind}:{match.start()}:{match.end()}")
            for kind_index, (kind, (pattern, group, min_length)) in enumerate(
                SECRET_PATTERNS.items()
            )
            for match in re.finditer(pattern, text or "", re.ASCII)
            if len(match[group]) >= min_length
        )
        counts = (
            sum(kind_index == i for _, kind_index, _ in spans)
            for i in range(len(SECRET_PATTERNS))
        )
        return (
            doc_id,
            *counts,
            sha256(",".join(label for *_, label in spans).encode()).hexdigest(),
        )

    actual = rows_of(
        queries.secret_spans(spark, folder),
        "doc_id",
        "n_assign",
        "n_access",
        "n_hex",
        "base_sha256",
    )

    assert actual == [expected_row(*row) for row in rows] and (1, 1, 1) in [
        row[1:4] for row in actual
    ]


def test_token_file_index(spark, folder, rows, plain_ids):
    encoded = [[*plain_ids(text), 2] for _, text in rows]
    offsets = accumulate(map(len, encoded), initial=0)

    assert rows_of(queries.token_file_index(spark, folder)) == [
        (doc_id, offset, len(ids), checksum(ids))
        for (doc_id, _), offset, ids in zip(rows, offsets, encoded)
    ]


def test_deduplicated_lines(spark, tmp_path, rows):
    short_docs = [
        (doc_id, text) for doc_id, text in rows if doc_id < 20 or doc_id in (60, 61)
    ]
    documents(spark, short_docs).write.parquet(f"{tmp_path}/documents.parquet")

    assert rows_of(
        queries.deduplicated_lines(spark, str(tmp_path))
    ) == test_line_dedup.brute_force_dedup(short_docs, 1)


def test_packed_pieces_use_no_more_sequences_than_best_fit_decreasing(
    spark, folder, rows, plain_ids
):
    encoded = [(doc_id, [*plain_ids(text), 0]) for doc_id, text in rows]
    chunks = [
        (doc_id, pos, ids[pos : pos + 2048])
        for doc_id, ids in encoded
        for pos in range(0, len(ids), 2048)
    ]
    capacities = []
    for length in sorted((len(ids) for *_, ids in chunks), reverse=True):
        capacities += [2048] * all(capacity < length for capacity in capacities)
        capacities[
            capacities.index(
                min(capacity for capacity in capacities if capacity >= length)
            )
        ] -= length

    packed = rows_of(queries.packed_pieces(spark, folder))

    assert [row[:5] for row in packed] == [
        (doc_id, pos // 2048, pos, len(ids), checksum(ids))
        for doc_id, pos, ids in chunks
    ]
    assert assert_contiguous([(*row[5:], row[3]) for row in packed], 2048) <= len(
        capacities
    )


def test_token_counts(spark, folder, rows):
    tokenizer = SentencePieceProcessor(
        model_proto=Vocabulary.load(queries.COUNTING_VOCABULARY).content
    )
    counts = [
        (doc_id, len((text or "").encode()), len(tokenizer.encode(text or "")))
        for doc_id, text in rows
    ]

    assert rows_of(queries.token_counts(spark, folder)) == [
        (*row, row[2] > 4096) for row in counts
    ]
    assert max(n_tokens for *_, n_tokens in counts) > 4096


def test_cli_runs_job(spark, tmp_path):
    turns_df = constant_table(
        spark,
        [(1, 0, "user", "Hi")],
        "conv_id bigint, turn bigint, role string, text string",
    )
    turns_df.write.parquet(f"{tmp_path}/conversations.parquet")

    main(["formatted_conversations", str(tmp_path), f"{tmp_path}/out"])

    assert (
        spark.read.parquet(f"{tmp_path}/out").first().text
        == "<s><|im_start|>user<|im_sep|>Hi<|im_end|></s>"
    )
