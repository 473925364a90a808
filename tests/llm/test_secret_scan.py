"""Test secret scanning against a Python regex reference. All credentials here are synthetic."""

from __future__ import annotations

import re
from hashlib import sha256
from random import Random

from pyspark.sql import functions as F

from tallyhouse.llm.queries import secret_spans
from tallyhouse.llm.secret_scan import scan_secrets
from tallyhouse.operators.frames import constant_table
from tests.comparing import sort_rows
from tests.llm.made_up import documents, edge_case_documents

PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}
FRAGMENTS = (
    "token=",
    "Secret: ",
    "API_KEY\" = '",
    "passwd",
    "toKen=",
    "AKIA",
    "Q7W2E9R4T6Y8U1",
    "0f3a9c1d",
    "7be24",
    "😀é ",
    "\n",
    "=",
    " ",
    "x",
)


def reference_spans(text):
    spans = [
        (match.start(), kind_index, f"{kind}:{match.start()}:{match.end()}")
        for kind_index, (kind, (pattern, group, min_length)) in enumerate(
            PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [label for _, _, label in sorted(spans)]


def test_spans_match_regex_reference(spark, as_if_large, tmp_path):
    rng = Random(6)
    texts = ["".join(rng.choices(FRAGMENTS, k=60)) for _ in range(80)]
    texts += ["token=secret: abcdefghijklmnop", "é 0123456789abcdef" * 5000]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (0, texts[1]),
        (None, texts[2]),
        *edge_case_documents(),
    ]
    documents(spark, rows).withColumn("source", F.lit("a")).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = []
    for doc_id, text in rows:
        spans = reference_spans(text)
        counts = [sum(span.startswith(kind) for span in spans) for kind in PATTERNS]
        expected.append(
            (doc_id, *counts, sha256(",".join(spans).encode()).hexdigest(), spans)
        )

    actual = secret_spans(spark, str(tmp_path)).collect()

    base_rows = [
        (
            *row[:5],
            [span for span in row.spans.split(",") if span.startswith(tuple(PATTERNS))],
        )
        for row in actual
    ]
    assert sort_rows(base_rows) == sort_rows(expected)
    assert all(row.spans.count("live:") == row.n_live for row in actual)
    assert all(
        any(row[column] for row in actual)
        for column in ("n_assign", "n_access", "n_hex", "n_live")
    )


def test_assignment_span_covers_name_and_value(spark, tmp_path):
    docs_df = documents(spark, [(1, "😀 Token = 'b6d767d2f8ed5d21'")])
    docs_df.withColumn("source", F.lit("a")).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    actual = secret_spans(spark, str(tmp_path)).first()

    assert actual.base_sha256 == sha256(b"assign:2:27,hex:11:27").hexdigest()
    assert actual.spans == "assign:2:27,hex:11:27,live:11:27"


def test_ownership_separates_examples_from_live_credentials(spark):
    copied = "9f86d081884c7d65"
    forked = "3c59dc048e885024"
    single_owner = "b6d767d2f8ed5d21"
    templated = "1ff1de774005f8da"
    opaque = "zQ8xW2vN5mK7jH3gF6dS9aP4oI1u"
    identifier = "AbstractHttp2ConnectionHandlerBuilder"
    occurrences = [
        *((copied, owner, "docs") for owner in ("a", "b", None)),
        *((forked, owner, "app") for owner in "ab"),
        *(
            (single_owner, "a", repository)
            for repository in ("app", "app", "site", None)
        ),
        *((templated, "ab"[i % 2], f"copy {i}") for i in range(10)),
        *((identifier, owner, "app") for owner in "abc"),
        (opaque, "c", "app"),
        ("password = your_password_1", "c", "app"),
    ]
    rows = [(doc_id, *occurrence) for doc_id, occurrence in enumerate(occurrences)]
    docs_df = constant_table(
        spark, rows, "doc_id bigint, text string, account string, project string"
    )

    actual = scan_secrets(docs_df, owner="account", repository="project").collect()

    verdicts = {
        occurrences[doc_id][0]: [
            (f.kind, f.verdict, f.n_owners, f.n_repositories) for f in findings
        ]
        for doc_id, findings in actual
    }
    assert verdicts == {
        copied: [("hex", "example", 3, 3)],
        forked: [("hex", "shared", 2, 2)],
        single_owner: [("hex", "live", 1, 3)],
        templated: [("hex", "example", 2, 10)],
        identifier: [],
        opaque: [("opaque", "live", 1, 1)],
        "password = your_password_1": [("assign", "placeholder", 1, 1)],
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        scan_secrets(documents(spark, []), owner="owner", repository="key").collect()
        == []
    )
