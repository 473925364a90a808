"""Synthetic documents for the text processing tests."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.frames import constant_table

Document = tuple[int | None, str | None]

# Column names that the jobs use internally.
CONFLICTING_COLUMNS = (
    "row",
    "rank",
    "digest",
    "score",
    "fingerprint",
    "component_id",
    "count",
    "line",
    "number",
    "length",
    "matches",
    "removed",
    "n_removed",
    "n_tokens",
    "start",
    "ids",
    "key",
    "term",
    "copy",
    "owner",
    "toxic",
    "dotted.name",
)

_SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sch",
    "ña",
    "é",
    "or",
    "ing",
    "be",
    "zu",
    "wa",
    "pet",
    "ü",
    "do",
)


def random_text(rng: Random, num_words: int) -> str:
    """Generate a single line of random pseudo-words."""
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def edited(rng: Random, text: str, num_edits: int, alphabet: str = "xyzß") -> str:
    """Apply random character insertions, deletions and substitutions to the text."""
    for _ in range(num_edits):
        position, (num_inserted, num_deleted) = rng.randint(0, len(text)), rng.choice(
            [(1, 0), (0, 1), (1, 1)]
        )
        text = (
            text[:position]
            + num_inserted * rng.choice(alphabet)
            + text[position + num_deleted :]
        )
    return text


def edge_case_documents(long_text_words: int = 60_000) -> list[Document]:
    """Return documents with nulls, blanks, a very long text, duplicate rows, a duplicate ID and unusual characters.

    IDs start at 9000.
    """
    rng = Random(7)
    duplicate_row = (9005, random_text(rng, 30))
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\n\r "),
        (9003, "One"),
        (9004, "\n".join(random_text(rng, long_text_words // 20) for _ in range(20))),
        duplicate_row,
        duplicate_row,
        (9006, random_text(rng, 25)),
        (9006, random_text(rng, 26)),
        (None, random_text(rng, 27)),
        (None, None),
        (9007, "İstanbul ΟΔΟΣ é ́x 漢字 😀\x00\x1c it's <|endoftext|> </s> \\ 'S"),
        ((1 << 62) + 1, random_text(rng, 28)),
    ]


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Create a three-partition DataFrame with extra columns whose names collide with the jobs' internal columns."""
    df = constant_table(spark, list(rows), "doc_id bigint, text string").repartition(3)
    return df.select("*", *(F.lit("kept").alias(name) for name in CONFLICTING_COLUMNS))


def levenshtein(pattern: str, text: str, *, anywhere: bool = False) -> int:
    """Compute edit distance over the full DP matrix. With ``anywhere``, match the closest substring of the text."""
    costs = [0] * (len(text) + 1) if anywhere else list(range(len(text) + 1))
    for pattern_char in pattern:
        prev_costs, costs = costs, [costs[0] + 1]
        for i, text_char in enumerate(text):
            costs.append(
                min(
                    prev_costs[i] + (pattern_char != text_char),
                    prev_costs[i + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return min(costs) if anywhere else costs[-1]
