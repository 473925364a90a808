"""Repair conversation structure with minimum-cost edits and record an audit trail.

A valid conversation is either empty or an optional system turn followed by user/assistant pairs. Roles are matched by
their first letter. The edits are keep (K), reassign the role to user or assistant (R), delete (D) and insert an empty
turn (I); the audit string lists these codes in order. Cost ties are broken by the lexicographically smallest audit.

Spark expressions detect the faults and apply the edits. The minimum-cost path search (see ``audit_paths``) receives
only each row's role initial and fault, never its text. Long conversations are solved per segment for every possible
entry state. The same search then merges segments with a bounded fan-in, so no task holds an entire long conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import cache
from string import ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.audit_paths import Transition, find_min_cost_paths
from tallyhouse.llm.conversations import (
    SEGMENT,
    SEGMENT_TURNS,
    assign_segments,
    with_conversation_key,
    aggregate_by_conversation,
)
from tallyhouse.llm.corpus import sanitized_text
from tallyhouse.llm.execution import make_arrow_udf, store
from tallyhouse.operators.frames import fill_defaults
from tallyhouse.operators.joins import lookup

FAULT_TYPES = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULT_TYPES, "illegal", "cost")

_START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT, _END = range(5)
# State machine: current state -> {allowed role initial: next state}.
_ROLE_TRANSITIONS = {
    _START: {"s": _AFTER_SYSTEM, "u": _AFTER_USER},
    _AFTER_SYSTEM: {"u": _AFTER_USER},
    _AFTER_USER: {"a": _AFTER_ASSISTANT},
    _AFTER_ASSISTANT: {"u": _AFTER_USER},
}
_VALID_ROLE_PAIRS = ("su", "ua", "au")
_WHITESPACE_CHARS = " \t\n\v\f\r"
_SENTENCE_TERMINATORS = (".", "!", "?")

_SEGMENT_KEYS = ["conversation", "segment"]
_PATHS_SQL_TYPE = "array<struct<entry: int, exit: int, cost: bigint, audit: string>>"
_PATHS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "entry": pa.int32(),
            "exit": pa.int32(),
            "cost": pa.int64(),
            "audit": pa.string(),
        }
    )
)


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit. Keeping a row is free, but a ``truncated`` row incurs a penalty unless it is deleted."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self):
        if min(astuple(self)) < 0 or not self.insert:
            raise ValueError(
                "no cost may be negative, and inserting must cost something"
            )


def repair_conversations(
    turns_df: DataFrame,
    costs: EditCosts = EditCosts(),
    *,
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Repair conversations given as rows of ``conv_id``, ``turn``, ``role`` and ``text``. Other columns are ignored.

    Returns one row per ``conv_id`` and ``segment`` of ``segment_turns`` input rows, with the repaired ``turns``
    (``role``, ``text``), the ``audit`` and ``cost`` of the edits, and counts of the problems in the input: ``gaps`` in
    the turn numbers, ``illegal`` pairs of adjacent roles, and rows per fault type. Once concatenated or summed per
    conversation, these values are independent of the segment size.

    Each row is assigned the first fault that applies: ``blank``, ``duplicate`` (same role and text as an earlier row)
    or ``truncated`` (does not end in ``.``, ``!`` or ``?``, ignoring trailing whitespace). Blank and duplicate rows are
    always deleted.

    Rows are ordered by turn (nulls first), then by role and text. Identical rows count as duplicates. Null roles and
    texts are treated as empty, texts are compared in full regardless of length, and rows with a null ``conv_id`` form
    one conversation. Empty input produces empty output.
    """
    sanitized_df = turns_df.select(
        "conv_id",
        F.col("turn").cast("bigint"),
        sanitized_text("role").alias("role"),
        sanitized_text().alias("text"),
    )
    segments_df = _with_faults(
        assign_segments(sanitized_df, ["turn", "role", "text"], segment_turns)
    )
    paths_df = with_conversation_key(
        store(segments_df.withColumn("routes", _segment_paths(segments_df, costs)))
    )
    multi_segment_df = paths_df.filter("segments > 1")
    last_row = F.element_at("rows", -1).withField("text", F.lit(""))
    previous_rows_df = store(
        multi_segment_df.select(
            "conversation",
            (F.col("segment") + 1).alias("segment"),
            last_row.alias("previous"),
        )
    )
    combined_df = lookup(multi_segment_df, previous_rows_df, _SEGMENT_KEYS).unionByName(
        paths_df.filter("segments = 1"), allowMissingColumns=True
    )
    return _with_best_path(combined_df, fan_in=max(segment_turns, 2)).select(
        *SEGMENT,
        *(count.cast("bigint").alias(name) for name, count in _fault_counts().items()),
        "route.cost",
        "route.audit",
        _repaired_turns().alias("turns"),
    )


def build_repair_report(
    repaired_df: DataFrame, expected_df: DataFrame | None = None
) -> DataFrame:
    """Return each conversation's counts, full ``audit`` and the SHA-256 of its repaired ``role:text`` lines.

    A ``conv_id`` found only in ``expected_df``, because all its rows were lost, is reported as an empty conversation.
    """
    lines = F.transform(
        "turns", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"])
    )
    text = F.concat(
        F.when(F.col("continues"), "\n").otherwise(""), F.array_join(lines, "\n")
    )
    segments_df = _with_continuation_flag(repaired_df).withColumn("repaired", text)
    report_df = aggregate_by_conversation(
        segments_df, sums=COUNT_COLUMNS, joined=["audit"], digests=["repaired"]
    )
    if expected_df is None:
        return report_df
    expected_keys_df = (
        with_conversation_key(expected_df.select("conv_id"))
        .select("conversation")
        .distinct()
    )
    joined_df = expected_keys_df.join(
        with_conversation_key(report_df).drop("conv_id"), "conversation", "full"
    )
    defaults = dict.fromkeys(COUNT_COLUMNS, 0) | {
        "audit": "",
        "repaired_sha256": F.sha2(F.lit(""), 256),
    }
    return fill_defaults(joined_df, defaults).select("conversation.conv_id", *defaults)


def _with_continuation_flag(repaired_df: DataFrame) -> DataFrame:
    """Add ``continues``, true when both this segment and an earlier one in the conversation contain turns."""
    multi_segment_df = with_conversation_key(repaired_df.filter("segments > 1"))
    has_turns = F.col("audit").rlike("[IKR]")
    first_segments_df = store(
        multi_segment_df.filter(has_turns)
        .groupBy("conversation")
        .agg(F.min("segment").alias("first_segment"))
    )
    joined_df = lookup(
        multi_segment_df, first_segments_df, ["conversation"], salt_by=["segment"]
    )
    combined_df = joined_df.unionByName(
        repaired_df.filter("segments = 1"), allowMissingColumns=True
    )
    return combined_df.withColumn(
        "continues", has_turns & (F.col("segment") > F.col("first_segment"))
    )


def _with_faults(turns_df: DataFrame) -> DataFrame:
    """Group turns into one sorted ``rows`` array per segment, labeling each row with its ``fault``."""
    dedup_key = F.struct("conv_id", "role", F.sha2("text", 256).alias("digest"))
    multi_segment_df = turns_df.filter("segments > 1").withColumn("said", dedup_key)
    ranges_df = multi_segment_df.groupBy("said").agg(
        F.min("segment").alias("first_segment"), F.max("segment").alias("last_segment")
    )
    cross_segment_dups_df = store(ranges_df.filter("first_segment < last_segment"))
    joined_df = lookup(
        multi_segment_df, cross_segment_dups_df, ["said"], salt_by=["segment"]
    ).drop("said")
    combined_df = joined_df.unionByName(
        turns_df.filter("segments = 1"), allowMissingColumns=True
    ).repartition(*SEGMENT)

    occurrence = F.row_number().over(
        Window.partitionBy(*SEGMENT, "role", "text").orderBy("turn")
    )
    last_char = F.right(F.rtrim("text", F.lit(_WHITESPACE_CHARS)), F.lit(1))
    fault = (
        F.when(last_char == "", "blank")
        .when(
            (F.col("copy") > 1) | (F.col("first_segment") < F.col("segment")),
            "duplicate",
        )
        .when(~last_char.isin(*_SENTENCE_TERMINATORS), "truncated")
    )
    row = F.struct("turn", "role", "text", "copy", fault.alias("fault"))
    return (
        combined_df.withColumn("copy", occurrence)
        .groupBy(*SEGMENT)
        .agg(F.sort_array(F.collect_list(row)).alias("rows"))
    )


def _fault_counts() -> dict[str, Column]:
    """Return expressions that count a segment's problems, including those at the boundary with the ``previous`` row."""
    rows = F.array_compact(F.array_prepend("rows", F.col("previous")))
    turn_numbers = F.array_distinct(F.array_compact(rows["turn"]))
    initials = _role_initials(rows)
    role_pairs = F.zip_with(
        initials,
        F.slice(initials, 2, F.size(rows)),
        lambda left, right: F.concat(left, right),
    )

    def count_fault(fault: str) -> Column:
        return F.size(F.filter("rows.fault", lambda row_fault: row_fault == fault))

    return {
        "gaps": F.coalesce(
            F.array_max(turn_numbers)
            - F.array_min(turn_numbers)
            + 1
            - F.size(turn_numbers),
            F.lit(0),
        ),
        **{fault: count_fault(fault) for fault in FAULT_TYPES},
        "illegal": F.size(
            F.filter(role_pairs, lambda pair: ~pair.isin(*_VALID_ROLE_PAIRS))
        ),
    }


def _role_initials(rows: Column) -> Column:
    return F.transform(rows["role"], lambda role: F.left(role, F.lit(1)))


def _segment_paths(segments_df: DataFrame, costs: EditCosts) -> Column:
    """Find a segment's minimum-cost path per (entry, exit) state pair. A single-segment conversation has only one."""

    def find_paths(
        initials: list[str], faults: list[str | None], is_first: bool, is_last: bool
    ) -> list[Transition]:
        steps = [
            _row_transitions(initial, fault, costs)
            for initial, fault in zip(initials, faults)
        ]
        return find_min_cost_paths(
            [[Transition(_START, _START, 0, "")]] * is_first
            + steps
            + [_final_transitions(costs)] * is_last
        )

    def find_paths_batch(
        initials: pa.Array, faults: pa.Array, is_first: pa.Array, is_last: pa.Array
    ) -> pa.Array:
        columns = (
            column.to_pylist() for column in (initials, faults, is_first, is_last)
        )
        return pa.array(list(map(find_paths, *columns)), _PATHS_ARROW_TYPE)

    udf_args = (
        _role_initials(F.col("rows")),
        "rows.fault",
        F.expr("segment = 0"),
        F.expr("segment = segments - 1"),
    )
    return make_arrow_udf(segments_df.sparkSession, find_paths_batch, _PATHS_SQL_TYPE)(
        *udf_args
    )


def _enumerate_insertions() -> Iterator[tuple[int, int, int]]:
    """Yield (entry state, insertion count, resulting state) for 0 to 2 insertions. A third would repeat a state."""
    for entry in _ROLE_TRANSITIONS:
        state = entry
        for num_inserted in range(3):
            yield entry, num_inserted, state
            state = _state_after_expected_role(state)


def _state_after_expected_role(state: int) -> int:
    return _AFTER_ASSISTANT if state == _AFTER_USER else _AFTER_USER


@cache
def _row_transitions(
    initial: str, fault: str | None, costs: EditCosts
) -> list[Transition]:
    """Return one row's minimum-cost transition per (entry, exit) state pair, including any insertions before it."""
    best = {}
    penalty = costs.truncated if fault == "truncated" else 0
    for entry, num_inserted, state in _enumerate_insertions():
        edits = [("D", state, costs.delete)]
        if fault in (None, "truncated"):
            edits.append(
                ("R", _state_after_expected_role(state), costs.rerole + penalty)
            )
            edits += [
                ("K", next_state, penalty)
                for allowed, next_state in _ROLE_TRANSITIONS[state].items()
                if allowed == initial
            ]
        for edit, next_state, cost in edits:
            transition = Transition(
                entry,
                next_state,
                num_inserted * costs.insert + cost,
                "I" * num_inserted + edit,
            )
            best[entry, next_state] = min(
                transition, best.get((entry, next_state), transition)
            )
    return list(best.values())


@cache
def _final_transitions(costs: EditCosts) -> list[Transition]:
    accepting = (
        (entry, num_inserted)
        for entry, num_inserted, state in _enumerate_insertions()
        if state in (_START, _AFTER_ASSISTANT)
    )
    return [
        Transition(entry, _END, num_inserted * costs.insert, "I" * num_inserted)
        for entry, num_inserted in accepting
    ]


def _with_best_path(segments_df: DataFrame, fan_in: int) -> DataFrame:
    """Add ``route``, the element of each segment's ``routes`` that lies on the conversation's minimum-cost path.

    Recursively merges up to ``fan_in`` adjacent segments into a parent, whose audits have one letter per child to
    identify the path chosen there. Paths are sorted by audit, so these letters break ties the same way as the edits.
    """
    multi_segment_df = segments_df.filter("segments > 1")
    single_segment_df = segments_df.filter("segments = 1").withColumn(
        "route", F.get("routes", 0)
    )
    if multi_segment_df.isEmpty():
        return single_segment_df

    def label_paths(paths: list[dict]) -> list[Transition]:
        return [
            Transition(**path, audit=letter)
            for path, letter in zip(paths, ascii_uppercase)
        ]

    def merge_paths(groups: pa.Array) -> pa.Array:
        return pa.array(
            [
                find_min_cost_paths(list(map(label_paths, group.as_py())))
                for group in groups
            ],
            _PATHS_ARROW_TYPE,
        )

    child_paths = F.struct(
        "segment",
        F.transform("routes", lambda path: path.dropFields("audit")).alias("routes"),
    )
    parents_df = multi_segment_df.groupBy(
        "conversation",
        F.expr(f"segment DIV {fan_in} AS segment"),
        F.expr(f"(segments + {fan_in - 1}) DIV {fan_in} AS segments"),
    ).agg(F.sort_array(F.collect_list(child_paths))["routes"].alias("routes"))
    merged_df = store(
        parents_df.withColumn(
            "routes",
            make_arrow_udf(segments_df.sparkSession, merge_paths, _PATHS_SQL_TYPE)(
                "routes"
            ),
        )
    )
    labels_df = _with_best_path(merged_df, fan_in).select(
        *_SEGMENT_KEYS, F.posexplode(F.split("route.audit", ""))
    )
    choices_df = labels_df.selectExpr(
        "conversation", f"segment * {fan_in} + pos AS segment", "col AS letter"
    )
    joined_df = lookup(multi_segment_df, store(choices_df), _SEGMENT_KEYS, "inner")
    return single_segment_df.unionByName(
        joined_df.withColumn(
            "route", F.get("routes", F.ascii("letter") - ord("A"))
        ).drop("letter")
    )


def _repaired_turns() -> Column:
    """Apply the edits in ``route`` to ``rows``, inferring missing roles from the distance to the segment's end."""

    def make_turn(role: Column, text: Column) -> Column:
        return F.struct(role.cast("string").alias("role"), text.alias("text"))

    def apply_edits(row: Column, edits: Column) -> Column:
        inserted = F.array_repeat(
            make_turn(F.lit(None), F.lit("")), F.length(F.rtrim(edits, F.lit("DKR")))
        )
        turn = make_turn(F.when(edits.endswith("K"), row["role"]), row["text"])
        return F.when(
            edits.endswith("K") | edits.endswith("R"), F.array_append(inserted, turn)
        ).otherwise(inserted)

    def fill_role(turn: Column, index_from_end: Column) -> Column:
        is_user = (index_from_end % 2 == 0) == (F.col("route.exit") == _AFTER_USER)
        return make_turn(
            F.coalesce(turn["role"], F.when(is_user, "user").otherwise("assistant")),
            turn["text"],
        )

    edits_by_row = F.regexp_extract_all("route.audit", F.lit("I*[DKR]|I+"), 0)
    return F.reverse(
        F.transform(
            F.reverse(F.flatten(F.zip_with("rows", edits_by_row, apply_edits))),
            fill_role,
        )
    )
