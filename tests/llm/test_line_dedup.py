"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

from __future__ import annotations

from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm.line_dedup import (
    dedup_lines,
    drop_repeated_lines,
    is_within_edit_distance,
)
from tests.comparing import sort_rows, rows_of
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    documents,
    edited,
    levenshtein,
    edge_case_documents,
    random_text,
)


def brute_force_dedup(rows, max_edits):
    seen, deduped_rows = set(), []
    for doc_id, text in sorted(rows):
        lines, retained_lines = text.split("\n"), []
        for line in lines:
            candidates = (
                other for other in seen if abs(len(other) - len(line)) <= max_edits
            )
            if not line.strip() or all(
                levenshtein(line, other) > max_edits for other in candidates
            ):
                retained_lines.append(line)
            seen |= {line} if line.strip() else set()
        deduped_rows.append(
            (doc_id, "\n".join(retained_lines), len(lines) - len(retained_lines))
        )
    return deduped_rows


@given(st.text("ab", max_size=7), st.text("ab", max_size=7), st.integers(0, 3))
def test_edit_distance_check_matches_levenshtein(left, right, max_edits):
    assert is_within_edit_distance(left, right, max_edits) == (
        levenshtein(left, right) <= max_edits
    )


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_dedup_lines_matches_brute_force(spark, as_if_large, max_edits):
    rng = Random(max_edits)
    base_lines = [random_text(rng, rng.randint(1, 3)) for _ in range(60)] + [
        "",
        "  ",
        "a",
        "ab",
        "ba",
        "aaaaaaaa",
        "😀é😀",
    ]
    lines = [
        edited(rng, rng.choice(base_lines), rng.randint(0, 3), "xa😀")
        for _ in range(400)
    ]
    rows = [(-doc_id, "\n".join(lines[doc_id::50])) for doc_id in range(50)]

    assert rows_of(
        dedup_lines(documents(spark, rows), max_edits=max_edits)
    ) == brute_force_dedup(rows, max_edits)


def test_preserves_edge_case_rows_and_drops_emptied_documents(spark):
    edge_cases = edge_case_documents()
    long_line = random_text(Random(3), 50_000)
    rows = [
        *edge_cases,
        (1, f"{long_line}\nfooter of 2023"),
        (
            2,
            f"a line of its own\n\n{long_line[:200_000]}{long_line[200_001:]}\nfooter of 2024",
        ),
        (3, "footer of 2023\n \nfooter of 202"),
        (None, "footer of 2023\nno id comes last"),
    ]
    docs_df = documents(spark, rows).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )

    deduped_df = drop_repeated_lines(docs_df)
    results = deduped_df.collect()

    expected = [
        *edge_cases,
        rows[-4],
        (2, "a line of its own\n"),
        (None, "no id comes last"),
    ]
    assert sort_rows(row[:2] for row in results) == sort_rows(expected)
    assert all(
        row.n_chars == (row.text and len(row.text)) or row.text == "" for row in results
    )
    assert deduped_df.dtypes == docs_df.dtypes and {row[2:-1] for row in results} == {
        ("kept",) * len(CONFLICTING_COLUMNS)
    }


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).collect() == []
