"""Bin packing by linear grouping, computed from a histogram of item lengths.

Based on Fernandez de la Vega and Lueker, "Bin packing can be solved within 1 + epsilon in linear time" (1981), with
the column generation of Gilmore and Gomory (1961):

1. Split the large items into groups of equal cardinality and round each item up to its group's maximum length.
2. Solve a linear program for the number of bins per configuration (a combination of rounded sizes that fits a bin).
3. Replace the rounded items with the actual ones, reclaiming the space added by rounding.
4. Place the remaining large items and the small items using best-fit decreasing.

Items are identified only by their rank in descending length order, and bins with identical contents are run-length
encoded. Plan size and planning time therefore depend on the capacity and the number of groups, not the item count.
"""

from __future__ import annotations

import logging
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.arrays import offsets

log = logging.getLogger(__name__)

_TOLERANCE = 1e-7
_MAX_PIVOTS_PER_SIZE = 40


@dataclass(frozen=True)
class BinPlan:
    """Placement rules that map item ranks to bins, stored as parallel arrays.

    Each rule assigns equal-length items, starting at ``first_rank``, to consecutive bins starting at ``first_bin``.
    Each bin receives ``per_bin`` items, beginning at ``offset``.
    """

    first_rank: np.ndarray
    first_bin: np.ndarray
    per_bin: np.ndarray
    offset: np.ndarray
    bins: int

    def locate(
        self, ranks: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each item's bin index and its offset within that bin."""
        rule_idx = np.searchsorted(self.first_rank, ranks, side="right") - 1
        bin_delta, slot_idx = np.divmod(
            ranks - self.first_rank[rule_idx], self.per_bin[rule_idx]
        )
        return (
            self.first_bin[rule_idx] + bin_delta,
            self.offset[rule_idx] + slot_idx * lengths,
        )


def plan_bins(
    counts: dict[int, int], capacity: int, groups: int, small_length: int
) -> BinPlan:
    """Build a packing plan for ``counts[length]`` items of each length. Items up to ``small_length`` count as small."""
    state = _PackingState(counts, capacity)
    # Skip items that fill a whole bin: they need no planning and would only waste groups.
    first_large = counts.get(capacity, 0)
    num_large = sum(
        count for length, count in counts.items() if small_length < length < capacity
    )
    group_starts = (
        {first_large + num_large * group // groups for group in range(groups)}
        if num_large
        else ()
    )
    # Merge groups that round up to the same size.
    start_by_size = {
        state.length_at(group_start)[0]: group_start
        for group_start in sorted(group_starts, reverse=True)
    }
    sizes = sorted(start_by_size, reverse=True)
    bounds = np.array(
        [*(start_by_size[size] for size in sizes), first_large + num_large]
    )
    next_ranks, ends = bounds[:-1].copy(), bounds[1:]
    for config, num_bins in _solve_cutting_stock(
        np.array(sizes, np.int64), ends - next_ranks, capacity
    ):
        used_groups = np.flatnonzero(config)
        num_bins = min(
            num_bins, *((ends - next_ranks)[used_groups] // config[used_groups])
        )
        slot_ranks = [
            next_ranks[group] + slot * num_bins
            for group in used_groups
            for slot in range(config[group])
        ]
        state.fill_alike([int(rank) for rank in slot_ranks], int(num_bins))
        next_ranks += config * num_bins
    for start, stop in [
        (0, first_large),
        *zip(next_ranks, ends),
        (first_large + num_large, sum(counts.values())),
    ]:
        state.best_fit(int(start), int(stop))
    return state.plan()


class _PackingState:
    """Mutable packing state. A run of bins with equal free space is ``(free space, first bin, number of bins)``."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self._capacity = capacity
        self._lengths = sorted(counts, reverse=True)
        self._ranks = offsets(
            np.array([counts[length] for length in self._lengths], np.int64)
        ).tolist()
        self._runs: list[tuple[int, int, int]] = []
        self._rules: list[tuple[int, int, int, int]] = []
        self._bins = 0

    def length_at(self, rank: int) -> tuple[int, int]:
        """Return the length of the item at ``rank`` and the number of items of that length from ``rank`` onward."""
        idx = bisect_right(self._ranks, rank)
        return self._lengths[idx - 1], self._ranks[idx] - rank

    def fill_alike(self, ranks: list[int], num_bins: int) -> None:
        """Open ``num_bins`` bins and fill the n-th with item ``rank + n`` for each rank in ``ranks``."""
        while num_bins:
            lengths, same_length_counts = zip(*map(self.length_at, ranks))
            run_length, used_space = min(num_bins, *same_length_counts), 0
            for rank, length in zip(ranks, lengths):
                self._rules.append((rank, self._bins, 1, used_space))
                used_space += length
            self._open(self._capacity - used_space, run_length)
            ranks, num_bins = [
                rank + run_length for rank in ranks
            ], num_bins - run_length

    def best_fit(self, rank: int, stop: int) -> None:
        """Place the items in ``[rank, stop)`` using best fit.

        Equal-length items are placed in bulk, since a bin remains the best fit until it has no space for another.
        """
        while rank < stop:
            length, same_length_count = self.length_at(rank)
            count = min(same_length_count, stop - rank)
            best_run_idx = bisect_left(self._runs, (length,))
            if best_run_idx == len(self._runs):
                self._open(self._capacity, -(-count // (self._capacity // length)))
            free_space, first_bin, num_bins = self._runs.pop(best_run_idx)
            per_bin = min(free_space // length, count)
            num_filled = min(num_bins, count // per_bin)
            self._rules.append((rank, first_bin, per_bin, self._capacity - free_space))
            self._keep(free_space - per_bin * length, first_bin, num_filled)
            self._keep(free_space, first_bin + num_filled, num_bins - num_filled)
            rank += per_bin * num_filled

    def plan(self) -> BinPlan:
        return BinPlan(
            *np.array(sorted(self._rules), np.int64).reshape(-1, 4).T, bins=self._bins
        )

    def _open(self, free_space: int, num_bins: int) -> None:
        self._keep(free_space, self._bins, num_bins)
        self._bins += num_bins

    def _keep(self, free_space: int, first_bin: int, num_bins: int) -> None:
        if free_space and num_bins:
            insort(self._runs, (free_space, first_bin, num_bins))


def _solve_cutting_stock(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Solve the cutting stock LP and yield each configuration (items per size) with its bin count, rounded down.

    Uses the revised simplex method to minimize the number of bins. Every iterate is feasible, so it is safe to stop
    before reaching the optimum.
    """
    if not len(sizes):
        return
    basis = np.diag(capacity // sizes)
    basis_inv = np.diag(1 / basis.diagonal())
    candidates = basis.astype(float)
    # Perturb the demands to avoid degeneracy: equal demands would tie at nearly every pivot.
    solution = basis_inv @ (
        demands * (1 + 1e-6 * np.random.default_rng(0).random(len(sizes)))
    )
    for _ in range(_MAX_PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = basis_inv.sum(axis=0)
        candidate_values = np.einsum("ij,j->i", candidates, dual_prices)
        if candidate_values.max() <= 1 + _TOLERANCE:
            candidates = _solve_pricing_knapsack(sizes, dual_prices, capacity)
            candidate_values = np.einsum("ij,j->i", candidates, dual_prices)
        if candidate_values.max() <= 1 + _TOLERANCE:
            break
        entering = candidates[np.argmax(candidate_values)]
        direction = (basis_inv[:, entering > 0] * entering[entering > 0]).sum(axis=1)
        eligible_rows = np.flatnonzero(direction > _TOLERANCE)
        leaving = eligible_rows[
            np.argmin(solution[eligible_rows] / direction[eligible_rows])
        ]
        pivot_row = basis_inv[leaving] / direction[leaving]
        step = solution[leaving] / direction[leaving]
        nonzero_rows = np.flatnonzero(np.abs(direction) > _TOLERANCE**2)
        basis_inv[nonzero_rows] -= np.outer(direction[nonzero_rows], pivot_row)
        solution -= step * direction
        basis[leaving], basis_inv[leaving], solution[leaving] = (
            entering,
            pivot_row,
            step,
        )
    else:
        log.warning(
            "The search for configurations stopped at its step limit; the packing may use a few more bins."
        )
    yield from (
        (config, int(count))
        for config, count in zip(basis, solution + 1e-3)
        if count >= 1
    )


def _solve_pricing_knapsack(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """For each size, return the highest-priced configuration that contains it (an unbounded knapsack problem)."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    # Vectorize in blocks: each DP entry depends only on capacities that are smaller by at least the minimum size.
    for start in range(sizes.min(), capacity - sizes.min() + 1, sizes.min()):
        capacities = np.arange(start, start + sizes.min())
        remaining = capacities[:, None] - sizes
        totals = np.where(
            remaining >= 0, best_value[np.maximum(remaining, 0)] + dual_prices, 0
        )
        best_value[capacities] = np.maximum(totals.max(axis=1), 0)
        last_item[capacities] = np.where(
            best_value[capacities] > 0, totals.argmax(axis=1), -1
        )
    configs = np.eye(len(sizes))
    free_space = capacity - sizes
    while len(unfinished := np.flatnonzero(last_item[free_space] >= 0)):
        added_items = last_item[free_space[unfinished]]
        configs[unfinished, added_items] += 1
        free_space[unfinished] -= sizes[added_items]
    return configs
