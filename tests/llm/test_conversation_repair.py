"""Test conversation repair against a brute-force search over all edits. Conversations built here are synthetic."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import audit_paths, conversations
from tallyhouse.llm.audit_paths import AuditTrail
from tallyhouse.llm.conversation_repair import (
    EditCosts,
    repair_conversations,
    build_repair_report,
)
from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.queries import conversation_repairs
from tallyhouse.operators.frames import constant_table
from tests.comparing import sort_rows, rows_of
from tests.llm.plain_repair import report


def make_turns_df(spark, rows):
    turns_df = constant_table(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    ).repartition(3)
    return turns_df.withColumns(
        dict.fromkeys(
            ["segment", "rows", "copy", "cost", "conversation"], F.lit("clashing")
        )
    )


def reports(rows):
    return sort_rows(report(conv_id, rows) for conv_id in {row[0] for row in rows})


@pytest.fixture(scope="module")
def rows():
    rng = Random(3)
    roles = ["user", "assistant"] * 3 + ["system", "tool", "", None]
    texts = [
        None,
        "",
        " \t",
        "cut off",
        "é?\n",
        "yes! ",
        " ",
        *(f"Sentence {i}." for i in range(12)),
    ]
    lengths = {
        **{conv_id: rng.randint(1, 7) for conv_id in range(150)},
        200: 45,
        None: 11,
    }
    random_rows = [
        (
            conv_id,
            rng.choice([None, *range(-2, 2 * length)]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id, length in lengths.items()
        for _ in range(length)
    ]
    blank_start = [
        (201, turn, "user", "" if turn < 7 or turn > 8 else f"{turn}.")
        for turn in range(15)
    ]
    return [
        *random_rows,
        *random_rows[:30],
        *blank_start,
        (202, 0, "user", "long " * 200_000),
        *[(203, None, "user", "Hi.")] * 20,
    ]


@pytest.mark.parametrize(
    "modulus",
    [(1 << 61) - 1, 3, 1],
    ids=["sound hash", "many collisions", "only collisions"],
)
def test_audit_trails_compare_lexicographically(monkeypatch, modulus):
    monkeypatch.setattr(audit_paths, "_MODULUS", modulus)
    rng, trails = Random(1), [("", AuditTrail())]
    for _ in range(200):
        (ops, trail), suffix = rng.choice(trails[-8:]), "".join(
            rng.choices("DIK", k=rng.randint(1, 3))
        )
        trails.append((ops + suffix, trail.extended(suffix)))

    assert all(str(trail) == ops for ops, trail in trails)
    assert all(
        (left < right) == (left_ops < right_ops)
        for left_ops, left in trails
        for right_ops, right in trails
    )


def test_long_audit_trail_comparison_avoids_linear_scan():
    common_prefix = AuditTrail().extended("K" * 1000)
    left = common_prefix.extended("D" + "R" * 1000)
    right = common_prefix.extended("I" + "K" * 1000)
    # Break a node that a linear traversal would visit but the jump pointers skip.
    left.prefix(1900).ancestors.clear()

    assert left < right and not right < left


def test_repair_applies_edits(spark):
    messages = [
        ("assistant", "Hello."),
        ("user", "Why"),
        ("user", "Why"),
        ("tool", "42."),
        ("user", " "),
        ("user", "Oh!"),
    ]

    (row,) = repair_conversations(
        make_turns_df(spark, [(1, 2 * i, *turn) for i, turn in enumerate(messages)])
    ).collect()

    assert (row.gaps, row.blank, row.duplicate, row.truncated, row.illegal) == (
        5,
        1,
        1,
        1,
        4,
    )
    assert (row.cost, row.audit) == (13, "IKKDRDKI")
    assert [turn.role for turn in row.turns] == ["user", "assistant"] * 3
    assert [turn.text for turn in row.turns] == ["", "Hello.", "Why", "42.", "Oh!", ""]


def test_custom_edit_costs_change_repair(spark):
    turns_df = make_turns_df(spark, [(1, 0, "user", "Anyone?")])

    assert rows_of(
        repair_conversations(turns_df, EditCosts(insert=5)), "cost", "audit", "turns"
    ) == [(3, "D", [])]
    with pytest.raises(ValueError, match="inserting"):
        EditCosts(insert=0)


def test_edge_case_conversations_get_optimal_repair(spark, rows):
    assert rows_of(
        build_repair_report(repair_conversations(make_turns_df(spark, rows)))
    ) == reports(rows)


@pytest.mark.usefixtures("as_if_large")
def test_small_segments_produce_same_repairs(spark, monkeypatch, rows):
    monkeypatch.setattr(conversations, "_MAX_JOINED_BYTES", 100)

    repaired_df = repair_conversations(make_turns_df(spark, rows), segment_turns=3)

    assert rows_of(build_repair_report(repaired_df)) == reports(rows)
    assert (
        max(len(audit.replace("I", "")) for (audit,) in rows_of(repaired_df, "audit"))
        == 3
    )


def test_conversation_without_rows_is_reported_as_empty(spark):
    repaired_df = repair_conversations(make_turns_df(spark, []))
    expected_df = make_turns_df(spark, [(7, 0, "", ""), (None, 0, "", "")])

    assert repaired_df.collect() == []
    assert rows_of(build_repair_report(repaired_df, expected_df)) == [
        report(None, []),
        report(7, []),
    ]


def test_sample_conversations_match_reference(spark, sample_dir):
    input_rows = read_table(spark, sample_dir, "conversations").collect()

    assert rows_of(conversation_repairs(spark, sample_dir)) == reports(input_rows)
