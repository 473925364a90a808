"""Pure-Python reference implementation of conversation repair, used as a test oracle."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import product

WHITESPACE = " \t\n\v\f\r"


def find_violations(messages: list[tuple[str, str]]) -> list[str | None]:
    """Return the first violation for each ``(role, text)`` message, or ``None`` if the message is valid."""
    violations, seen = [], set()
    for role, text in messages:
        checks = {
            "blank": not text.strip(WHITESPACE),
            "duplicate": (role, text) in seen,
            "truncated": not text.strip(WHITESPACE).endswith((".", "!", "?")),
        }
        violations.append(
            next(
                (violation for violation, is_violated in checks.items() if is_violated),
                None,
            )
        )
        seen.add((role, text))
    return violations


def generate_repair_candidates(
    turn: tuple[str, str] | None, violation: str | None
) -> Iterator[tuple[int, str, list]]:
    """Yield ``(cost, audit, turns)`` for up to two insertions of any role, followed by each edit of ``turn``, if any."""
    edits = [(0, "", [])] if turn is None else [(3, "D", [])]
    if turn is not None and violation in (None, "truncated"):
        edits.append((int(bool(violation)), "K", [turn]))
        edits += [
            (2 + bool(violation), "R", [(role, turn[1])])
            for role in ("user", "assistant")
        ]
    for num_insertions, (cost, op_code, turns) in product(range(3), edits):
        for roles in product(("user", "assistant"), repeat=num_insertions):
            yield 2 * num_insertions + cost, "I" * num_insertions + op_code, [
                (role, "") for role in roles
            ] + turns


def find_best_repair(
    messages: list[tuple[str, str]], *, exhaustive: bool
) -> tuple[int, str, list]:
    """Return ``(cost, audit, turns)`` for the minimum-cost repair.

    Unless ``exhaustive`` is set, each step keeps only the best candidate per initial of the last role.
    """
    repairs = [(0, "", [], "")]
    for turn, violation in [*zip(messages, find_violations(messages)), (None, None)]:
        repairs = [
            (cost + step_cost, audit + op_codes, turns + new_turns, extended_initials)
            for cost, audit, turns, role_initials in repairs
            for step_cost, op_codes, new_turns in generate_repair_candidates(
                turn, violation
            )
            if re.fullmatch(
                "s?(?:ua)*u?",
                extended_initials := role_initials
                + "".join(role[:1] or "?" for role, _ in new_turns),
            )
        ]
        if not exhaustive:
            repairs = list(
                {
                    repair[3][-1:]: repair for repair in sorted(repairs, reverse=True)
                }.values()
            )
    return min(repair for repair in repairs if re.fullmatch("(s?(ua)+)?", repair[3]))[
        :3
    ]


def report(conv_id: int | None, rows: Iterable[tuple]) -> tuple:
    """Build the repair report for ``conv_id`` from ``(conv_id, turn, role, text)`` rows of any conversations."""
    conv_rows = [
        (turn is not None, turn, role or "", text or "")
        for row_conv_id, turn, role, text in rows
        if row_conv_id == conv_id
    ]
    messages = [row[2:] for row in sorted(conv_rows)]
    turn_numbers = {turn for _, turn, _, _ in conv_rows} - {None}
    cost, audit, turns = find_best_repair(messages, exhaustive=len(messages) <= 3)
    return (
        conv_id,
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(find_violations(messages).count, ("blank", "duplicate", "truncated")),
        sum(
            prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
            for prev, curr in zip(messages, messages[1:])
        ),
        cost,
        audit,
        sha256(
            "\n".join(f"{role}:{text}" for role, text in turns).encode()
        ).hexdigest(),
    )
