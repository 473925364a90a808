"""Minimum-cost paths through a sequence of steps, with ties broken by the lexicographically smallest audit trail.

An audit trail records the letters of the transitions taken so far. Trails are persistent linked lists: each node points
to the trail it extends, so candidates share common prefixes and extending one copies nothing. Each node also stores its
ancestors 1, 2, 4, ... letters back (binary lifting) and a rolling hash of its letters. This finds the longest common
prefix of two tied trails in O(log n) jumps, whereas comparing them letter by letter would make the search quadratic.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

_BASE = 1_000_003
_MODULUS = (1 << 61) - 1


class Transition(NamedTuple):
    """A weighted transition from an entry state to an exit state, spanning one or more steps."""

    entry: int
    exit: int
    cost: int
    audit: str


class AuditTrail:
    """A persistent string, stored as its last letter and a link to its prefix. A node without a parent is empty."""

    __slots__ = ("ancestors", "hash", "length", "letter")

    def __init__(self, parent: AuditTrail | None = None, letter: str = ""):
        self.letter = letter
        self.length = 0
        self.hash = 0
        self.ancestors = []
        if parent is not None:
            self.length = parent.length + 1
            self.hash = (parent.hash * _BASE + ord(letter)) % _MODULUS
            self.ancestors.append(parent)
            for level in range(self.length.bit_length() - 1):
                self.ancestors.append(self.ancestors[level].ancestors[level])

    def __str__(self) -> str:
        letters, node = [], self
        while node.length:
            letters.append(node.letter)
            node = node.ancestors[0]
        return "".join(reversed(letters))

    def __lt__(self, other: AuditTrail) -> bool:
        """Compare two trails lexicographically. Both must share the same root node."""
        left = self.prefix(other.length)
        right = other.prefix(self.length)
        for level in reversed(range(len(left.ancestors))):
            if (
                level < len(left.ancestors)
                and left.ancestors[level].hash != right.ancestors[level].hash
            ):
                left = left.ancestors[level]
                right = right.ancestors[level]
        # Only a shared node proves the prefixes equal. Barring a hash collision, it is one or two nodes away.
        is_less = self.length < other.length
        while left is not right:
            if left.letter != right.letter:
                is_less = left.letter < right.letter
            left = left.ancestors[0]
            right = right.ancestors[0]
        return is_less

    def extended(self, letters: str) -> AuditTrail:
        """Return this trail with ``letters`` appended, leaving the original unchanged."""
        return reduce(AuditTrail, letters, self)

    def prefix(self, length: int) -> AuditTrail:
        """Return this trail truncated to at most ``length`` letters."""
        node = self
        while node.length > length:
            node = node.ancestors[(node.length - length).bit_length() - 1]
        return node


def find_min_cost_paths(steps: Sequence[Sequence[Transition]]) -> list[Transition]:
    """Return the minimum-cost path through all steps for each reachable pair of entry and exit states.

    Paths are sorted by entry state, then by audit trail. In every step but the last, the audit strings of transitions
    from the same state must be prefix-free. Otherwise later letters could invalidate an earlier tie-break.
    """
    paths = []
    for entry in sorted({transition.entry for transition in steps[0]}):
        best_by_state = {entry: (0, AuditTrail())}
        for transitions in steps:
            best_by_state = _advance_states(best_by_state, transitions)
        final_states = sorted(best_by_state.items(), key=lambda item: item[1][1])
        paths += [
            Transition(entry, state, cost, str(audit))
            for state, (cost, audit) in final_states
        ]
    return paths


def _advance_states(
    best_by_state: dict[int, tuple[int, AuditTrail]], transitions: Sequence[Transition]
) -> dict[int, tuple[int, AuditTrail]]:
    next_best_by_state = {}
    for cost, transition in sorted(
        (best_by_state[t.entry][0] + t.cost, t)
        for t in transitions
        if t.entry in best_by_state
    ):
        current_best = next_best_by_state.get(transition.exit)
        if current_best is None or cost == current_best[0]:
            audit = best_by_state[transition.entry][1].extended(transition.audit)
            if current_best is None or audit < current_best[1]:
                next_best_by_state[transition.exit] = cost, audit
    return next_best_by_state
