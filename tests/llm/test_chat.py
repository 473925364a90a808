"""Tests for chat formatting, verified by parsing the formatted output. All conversations are synthetic."""

from __future__ import annotations

from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import chat, conversations
from tallyhouse.llm.chat import (
    PART_FIELDS,
    ChatTemplate,
    format_conversations,
    parse_turns,
    extract_loss_span_texts,
)
from tallyhouse.operators.frames import constant_table
from tests.comparing import (
    sort_rows,
    max_partition_fraction,
    get_physical_plan,
    rows_of,
)

PART_FIELDS_DDL = ", ".join(
    f"{name}: {sql_type}" for name, sql_type in PART_FIELDS.items()
)
TEMPLATE = ChatTemplate()


def part(part_type, **fields):
    return dict.fromkeys(PART_FIELDS) | {"type": part_type, **fields}


def make_turns_df(spark, rows):
    turns_df = constant_table(
        spark,
        rows,
        f"conv_id bigint, turn bigint, role string, parts array<struct<{PART_FIELDS_DDL}>>",
    )
    return turns_df.withColumns(
        dict.fromkeys(["start", "segment", "text", "turns"], F.lit("clashing"))
    )


def make_text_turns_df(spark, rows):
    return chat.with_text_part(
        constant_table(
            spark, rows, "conv_id bigint, turn bigint, role string, text string"
        )
    )


def parse_formatted(formatted_df):
    parsed_df = formatted_df.select(
        "conv_id",
        "segment",
        parse_turns("text"),
        extract_loss_span_texts("text", "loss_spans"),
    )
    return sort_rows(parsed_df.collect())


def test_attachments_become_ordered_placeholders(spark):
    question = [
        part("text", text="Sieh 😀"),
        part("image", uri="a.png", width=1025, height=512),
        part("audio", uri="b.wav", seconds=2.5),
        part("document", uri="c.pdf", pages=3),
    ]
    answer = [
        part("text", text="a <|image|>"),
        part("image"),
        part("audio", seconds=float("nan")),
        part("text", text="b"),
    ]

    formatted_df = format_conversations(
        make_turns_df(spark, [(1, 1, "assistant", answer), (1, 0, "user", question)])
    )
    (row,) = formatted_df.collect()

    assert row.text == (
        "<s><|im_start|>user<|im_sep|>Sieh 😀\n<|image|>\n<|audio|>\n<|document|><|im_end|>"
        "<|im_start|>assistant<|im_sep|>a <\\|image|>\n<|image|>\n<|audio|>\nb<|im_end|></s>"
    )
    assert [attachment[1:] for attachment in row.attachments] == [
        (0, "image", "a.png", 85 + 3 * 170),
        (0, "audio", "b.wav", 75),
        (0, "document", "c.pdf", 774),
        (1, "image", None, 255),
        (1, "audio", None, 25),
    ]
    assert all(
        row.text.startswith(f"<|{attachment.type}|>", attachment.start)
        for attachment in row.attachments
    )
    assert row.attachment_tokens == 1724
    assert [row.text[start:stop] for start, stop in row.loss_spans] == [
        "a <\\|image|>",
        "b",
    ]
    assert "Python" not in get_physical_plan(formatted_df)


def test_control_strings_in_text_round_trip(spark):
    rng = Random(11)
    fragments = [
        *TEMPLATE.controls,
        "<",
        "[",
        "\\",
        "/s>",
        "INST]",
        "|im_end|>",
        "<\\/s>",
        "[\\\\INST]",
        "$1",
        "\n",
        "😀",
    ]
    messages = [
        (role, "".join(rng.choices(fragments, k=rng.randint(0, 9))))
        for role in rng.choices(["user", "assistant", "</s><|im_sep|>"], k=400)
    ] + [("assistant", "<" + "\\" * 300_000 + "s> end")] * 10
    rows = [
        (i // 10, i % 10, role, [part("text", text=text)])
        for i, (role, text) in enumerate(messages)
    ]

    formatted_df = format_conversations(make_turns_df(spark, rows).repartition(3))

    dialogues = [messages[start : start + 10] for start in range(0, len(messages), 10)]
    assert parse_formatted(formatted_df) == [
        (conv_id, 0, turns, [text for role, text in turns if role == "assistant"])
        for conv_id, turns in enumerate(dialogues)
    ]
    assert {
        tuple(map(text.count, TEMPLATE.controls))
        for (text,) in rows_of(formatted_df, "text")
    } == {(1, 10, 10, 10, 1, 0, 0, 0, 0, 0, 0)}


def test_handles_nulls_ties_and_long_conversations(spark):
    def text_parts(text):
        return [part("text", text=text)]

    rows = [
        (1, 0, "user", text_parts("b")),
        (1, 0, "user", text_parts("a")),
        (1, 0, "user", text_parts("a")),
        (1, 1, None, None),
        (1, 2, "assistant", text_parts(None)),
        (1, 3, "assistant", [None, part("video", text="caption")]),
        (1, None, "user", []),
        (None, -1, "assistant", text_parts("c")),
    ]

    assert parse_formatted(
        format_conversations(make_turns_df(spark, rows), segment_turns=2)
    ) == [
        (None, 0, [("assistant", "c")], ["c"]),
        (1, 0, [("user", "a"), ("user", "a")], []),
        (1, 1, [("user", "b"), ("", "")], []),
        (1, 2, [("assistant", ""), ("assistant", "\ncaption")], ["", "", "caption"]),
        (1, 3, [("user", "")], []),
    ]


@pytest.mark.parametrize("segment_turns", [1, 3, 256])
def test_segments_concatenate_to_same_text_for_any_turn_numbering(spark, segment_turns):
    messages = [("system", "s"), ("user", "q"), ("assistant", "a"), ("user", "r")]
    numberings = [(0, 1, 2, 3), (254, 255, 256, 257), (-7, 1000, 2000, None)]
    rows = [
        (conv_id, turn, *message)
        for conv_id, turns in enumerate(numberings)
        for turn, message in zip(turns, messages)
    ]

    segments = rows_of(
        format_conversations(
            make_text_turns_df(spark, rows), segment_turns=segment_turns
        )
    )

    expected_text = (
        "<s>"
        + "".join(
            f"<|im_start|>{role}<|im_sep|>{text}<|im_end|>" for role, text in messages
        )
        + "</s>"
    )
    assert [
        "".join(segment[4] for segment in segments if segment[0] == conv_id)
        for conv_id in range(3)
    ] == [expected_text] * 3


@pytest.mark.parametrize(
    ("turn", "text"),
    [("NULL", "STRING(id)"), ("5", "'the same'")],
    ids=["no turn", "one row"],
)
def test_hot_turn_key_does_not_skew_partitions(
    spark, configure, as_if_large, turn, text
):
    configure({"spark.sql.shuffle.partitions": "16"})
    skewed_df = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, -1, id DIV 9) AS conv_id",
        f"BIGINT({turn}) AS turn",
        "'user' AS role",
        f"{text} AS text",
    )

    formatted_df = format_conversations(
        chat.with_text_part(skewed_df), segment_turns=64
    )

    assert tuple(formatted_df.agg(F.max("n_turns"), F.sum("n_turns")).first()) == (
        64,
        30_000,
    )
    assert (
        max_partition_fraction(formatted_df.select(F.explode(parse_turns("text"))))
        < 0.15
    )


@pytest.mark.parametrize(("max_bytes", "streamed"), [(1 << 20, []), (100, [None, 3])])
def test_only_oversized_conversations_are_hashed_in_python(
    spark, monkeypatch, max_bytes, streamed
):
    turn_counts = {None: 30, 1: 2, 2: 3, 3: 40}
    python_conv_ids = []
    original_map_batches = conversations.map_batches
    messages = [(["user", "assistant"][turn % 2], f"é</s>{turn}") for turn in range(40)]
    rows = [
        (conv_id, turn, *messages[turn])
        for conv_id, num_turns in turn_counts.items()
        for turn in range(num_turns)
    ]

    def spy_map_batches(segments, *args):
        python_conv_ids.extend(
            conv_id
            for (conv_id,) in rows_of(
                segments.select("conversation.conv_id").distinct()
            )
        )
        return original_map_batches(segments, *args)

    def expected_summary(conv_id, turns):
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for _, text in turns[1::2])
        num_chars = 7 + sum(len(role + text) + 33 for role, text in turns)
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        return conv_id, len(turns), digests[0], len(loss_text), digests[1], num_chars

    monkeypatch.setattr(conversations, "map_batches", spy_map_batches)
    monkeypatch.setattr(conversations, "_MAX_JOINED_BYTES", max_bytes)
    summary_df = chat.summarize_formatted(
        format_conversations(make_text_turns_df(spark, rows), segment_turns=2)
    )

    assert rows_of(summary_df) == [
        expected_summary(conv_id, messages[:num_turns])
        for conv_id, num_turns in turn_counts.items()
    ]
    assert python_conv_ids == streamed


def test_rejects_overlapping_control_strings():
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate(reserved=("<<SYS>>",))


def test_empty_input_returns_no_conversations(spark):
    assert format_conversations(make_turns_df(spark, [])).collect() == []
