"""Find approximate matches of known passages in texts, using the q-gram lemma and banded alignment.

Based on Rasmussen, Stoye and Myers, "Efficient q-gram filters for finding all epsilon-matches over a given length"
(2006). A match of ``n`` characters with ``k`` edits preserves at least ``n + 1 - q (k + 1)`` q-grams, which lie on
``k + 1`` adjacent diagonals of the text-by-passage matrix. The diagonals are split into bands that overlap by ``k``,
so a single band contains all of these hits. A band is aligned only if it has that many hits within one passage window.

Identical windows are deduplicated: only the first is indexed and aligned, and its matches apply to all of them. A
repetitive passage, such as a table of zeros, therefore costs no more than its few distinct windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.arrays import (
    STRETCH,
    TextBuffer,
    slice_by_weight,
    ngram_buckets,
    offsets,
    concat_ranges,
)

_HITS_AT_ONCE = 1 << 20
_CELLS_AT_ONCE = 1 << 20
_LOW_HALF = (1 << 32) - 1
_WINDOW_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MatchRule:
    """Criteria for an approximate match. Texts are compared lowercased, with whitespace runs collapsed to one space.

    A text matches if it has a substring within the edit budget of any passage window. Windows are ``window`` characters
    long and start every ``stride`` characters, with one more at the end of the passage. Any shorter passage is a single
    window; below ``2 q`` characters it must match exactly. A stride above 1 needs fewer alignments but can miss an
    edited excerpt shorter than ``window + stride - 1`` characters.
    """

    window: int = 64
    stride: int = 1
    error_rate: float = 0.1
    q: int = 7

    def __post_init__(self):
        if not (
            0 < self.q <= self.window
            and self.stride > 0
            and 0 <= self.error_rate <= 0.25
        ):
            raise ValueError(
                "a rule needs 0 < q <= window, a stride, and an error rate of at most 0.25"
            )

    @property
    def reach(self) -> int:
        """The maximum length, in characters, of a substring that matches a window."""
        return self.window + self.budget(self.window)

    def gram_length(self, length: int) -> int:
        """Return the q-gram length for a window. A window shorter than ``q`` is treated as a single gram."""
        return min(self.q, length)

    def budget(self, length: int) -> int:
        """Return the edits allowed in a window by ``error_rate``, capped so that at least one q-gram is preserved."""
        return min(
            int(self.error_rate * length + 1e-9), length // self.gram_length(length) - 1
        )

    def shared_grams(self, length: int) -> int:
        """Return the minimum number of q-grams that a window shares with any match within the edit budget."""
        return length + 1 - self.gram_length(length) * (self.budget(length) + 1)

    def windows(self, length: int) -> np.ndarray:
        """Return one (start, stop) row for each window of a passage."""
        last_start = max(length - self.window, 0)
        starts = np.append(np.arange(0, last_start, self.stride), last_start)
        return np.column_stack([starts, np.minimum(starts + self.window, length)])


class PassageIndex:
    """A q-gram index over the distinct windows of normalized, non-empty passages."""

    def __init__(self, passages: list[str], rule: MatchRule):
        self._rule = rule
        self._max_edits = rule.budget(rule.window)
        self._band_step = 2 * self._max_edits + 2
        self._tape = buffer = TextBuffer(passages, gap=rule.window)
        self._codes = buffer.codes()

        windows = [
            rule.windows(len(text)) + start
            for text, start in zip(passages, buffer.starts)
        ]
        starts, stops = np.concatenate([np.empty((0, 2), np.int64), *windows]).T
        distinct, window_ids = np.unique(self._first_equal(starts), return_inverse=True)
        self._starts = starts[distinct]
        self._stops = stops[distinct]
        self._covered = merge_spans(
            np.stack([window_ids, starts, stops, np.zeros_like(starts)])
        )
        self._first_covered = np.searchsorted(
            self._covered[0], np.arange(len(distinct) + 1)
        )

        lengths = [min(len(text), rule.window) for text in passages]
        passage_ids = buffer.text_at(np.arange(len(buffer)))
        self._budgets = np.array(list(map(rule.budget, lengths)), np.int32)[
            passage_ids[self._starts]
        ]
        self._needed = np.array(list(map(rule.shared_grams, lengths)), np.int32)[
            passage_ids
        ]
        self._gram_length = np.array(list(map(rule.gram_length, lengths)), np.int32)[
            passage_ids
        ]
        self._least_needed = self._needed.min(initial=rule.window)
        self._gram_lengths = sorted(set(map(rule.gram_length, lengths))) or [rule.q]
        self._index_grams()

    def copies(self, texts: list[str]) -> np.ndarray:
        """Return a (text, passage, start, stop, min edits) row for each passage span matched by a normalized text."""
        spans = np.empty((4, 0), np.int64)
        for text_ids, windows, edits in self.matched_windows(texts):
            span_offsets = self._first_covered[windows]
            counts = self._first_covered[windows + 1] - span_offsets
            for chunk in slice_by_weight(counts, _HITS_AT_ONCE):
                new_spans = self._covered[
                    :, concat_ranges(span_offsets[chunk], counts[chunk])
                ]
                new_spans[0], new_spans[3] = np.repeat(
                    text_ids[chunk], counts[chunk]
                ), np.repeat(edits[chunk], counts[chunk])
                spans = merge_spans(np.hstack([spans, new_spans]))
        passage_ids = self._tape.text_at(spans[1])
        return np.column_stack(
            [
                spans[0],
                passage_ids,
                *(spans[1:3] - self._tape.starts[passage_ids]),
                spans[3],
            ]
        )

    def matched_windows(
        self, texts: list[str]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield bounded batches of (text ids, distinct window ids, edits) for alignments within the edit budget."""
        # The gap is wide enough that no alignment within the budget crosses it and no band has matches on both sides.
        buffer = TextBuffer(texts, gap=self._band_step + self._max_edits)
        max_match_len = self._rule.reach
        pending = [
            (start, min(start + 2 * STRETCH + max_match_len, len(buffer)))
            for start in range(0, len(buffer), 2 * STRETCH)
        ]
        while pending:
            start, stop = pending.pop()
            codes = buffer.codes(start, stop)
            positions, entries = np.hstack(
                [self._known_grams(codes, length) for length in self._gram_lengths]
            )
            posting_offsets = self._first_place.take(entries)
            counts = self._first_place.take(entries + 1) - posting_offsets
            if counts.sum() > _HITS_AT_ONCE and stop - start > 4 * max_match_len:
                pending += [
                    (start, (start + stop) // 2 + max_match_len),
                    ((start + stop) // 2, stop),
                ]
                continue
            regions = self._promising_regions(
                np.repeat(positions, counts),
                self._places[concat_ranges(posting_offsets, counts)],
            )
            batch_size = max(1, _CELLS_AT_ONCE // max_match_len)
            for batch in (
                regions[offset : offset + batch_size]
                for offset in range(0, len(regions), batch_size)
            ):
                windows, edits, midpoints = self._verified(
                    codes, batch >> 32, batch & _LOW_HALF
                )
                yield buffer.text_at(start + midpoints), windows, edits

    def window_text(self, window: int) -> str:
        """Return the text of a distinct window."""
        return "".join(
            map(chr, self._codes[self._starts[window] : self._stops[window]])
        )

    def _first_equal(self, starts: np.ndarray) -> np.ndarray:
        """Map each window to the first window with the same hash, or to itself on a hash collision.

        Short windows are padded by the gap between passages.
        """
        hashes = np.zeros(len(starts), np.uint64)
        canonical = np.arange(len(starts))
        for pos in range(self._rule.window):
            hashes = (hashes + self._codes[starts + pos]) * _WINDOW_MULTIPLIER
        _, first_indices, inverse = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        first = first_indices[inverse]
        duplicates = np.flatnonzero(first != canonical)
        for pos in range(self._rule.window):
            duplicates = duplicates[
                self._codes[starts[duplicates] + pos]
                == self._codes[starts[first[duplicates]] + pos]
            ]
        canonical[duplicates] = first[duplicates]
        return canonical

    def _index_grams(self) -> None:
        """Build an inverted index from hash bucket to the positions of the q-grams in the distinct windows."""
        self._bits = min(len(self._codes).bit_length() + 5, 23)
        positions = _union_ranges(
            self._starts, self._stops - self._gram_length[self._starts] + 1
        )
        buckets = np.zeros(len(positions), np.uint32)
        for length in self._gram_lengths:
            mask = self._gram_length[positions] == length
            buckets[mask] = ngram_buckets(self._codes, length, self._bits)[
                positions[mask]
            ]
        self._places = positions[np.argsort(buckets, kind="stable")]
        used_buckets, sizes = np.unique(buckets, return_counts=True)
        self._first_place = offsets(sizes)
        self._is_used, self._entry = np.zeros(1 << self._bits, bool), np.zeros(
            1 << self._bits, np.int32
        )
        self._is_used[used_buckets], self._entry[used_buckets] = True, np.arange(
            len(used_buckets)
        )

    def _known_grams(self, codes: np.ndarray, length: int) -> np.ndarray:
        """Return the text positions of q-grams that may be in the index, and their index entries."""
        buckets = ngram_buckets(codes, length, self._bits)
        positions = np.flatnonzero(self._is_used.take(buckets))
        return np.stack([positions, self._entry.take(buckets[positions])])

    def _promising_regions(
        self, text_positions: np.ndarray, passage_positions: np.ndarray
    ) -> np.ndarray:
        """Return candidate regions, encoded as ``band << 32 | window``, with enough hits for the q-gram lemma."""
        diagonals = text_positions - passage_positions + len(self._codes)
        bands = diagonals // self._band_step
        hits = bands << 32 | passage_positions
        overlaps_previous_band = diagonals - bands * self._band_step < self._max_edits
        hits = np.sort(np.concatenate([hits, hits[overlaps_previous_band] - (1 << 32)]))
        max_span = self._rule.window - self._rule.q
        shifted_hits = hits[self._least_needed - 1 :]
        first = np.flatnonzero(shifted_hits - hits[: len(shifted_hits)] <= max_span)
        last = first + self._needed[hits[first] & _LOW_HALF] - 1
        first = hits[first[last < len(hits)]]
        last = hits[last[last < len(hits)]]
        first, last = (
            first[last - first <= max_span],
            last[last - first <= max_span] & _LOW_HALF,
        )
        window_lo = np.searchsorted(self._stops, last + self._gram_length[last])
        window_hi = np.searchsorted(self._starts, first & _LOW_HALF, side="right")
        return _union_ranges(
            first & ~_LOW_HALF | window_lo, first & ~_LOW_HALF | window_hi
        )

    def _verified(
        self, codes: np.ndarray, bands: np.ndarray, windows: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run banded alignment and return the windows within budget, their edit distances and match midpoints."""
        width = self._band_step + self._max_edits
        lengths = self._stops[windows] - self._starts[windows]
        origins = self._starts[windows] + bands * self._band_step - len(self._codes)
        positions = origins + np.arange(lengths.max() + width)[:, None]
        text = np.where(
            (positions >= 0) & (positions < len(codes)),
            codes.take(positions, mode="clip"),
            np.uint32(_LOW_HALF),
        )
        passage = self._codes[self._starts[windows] + np.arange(lengths.max())[:, None]]
        # One row per diagonal and one column per region. A match may start on any diagonal at no cost.
        costs, final_costs = np.zeros(
            (2, width, len(windows)), np.min_scalar_type(self._rule.window + 1)
        )
        for i, characters in enumerate(passage):
            next_costs = costs + (text[i : i + width] != characters)
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            costs = next_costs
            for prev_diagonal, diagonal in zip(costs, costs[1:]):
                np.minimum(diagonal, prev_diagonal + 1, out=diagonal)
            np.copyto(final_costs, costs, where=lengths == i + 1)
        edits = final_costs.min(axis=0)
        midpoints = origins + final_costs.argmin(axis=0) + lengths // 2
        within_budget = edits <= self._budgets[windows]
        return windows[within_budget], edits[within_budget], midpoints[within_budget]


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans with the same key, keeping the minimum edit count.

    Each column of ``spans`` and of the result is (key, start, stop, edits).
    """
    keys, starts, stops, edits = spans[:, np.argsort(spans[0] << 32 | spans[1])]
    prev_max_stop = np.maximum.accumulate(np.append(-1, keys << 32 | stops))[:-1]
    first_idx = np.flatnonzero(keys << 32 | starts > prev_max_stop)
    return np.stack(
        [
            keys[first_idx],
            starts[first_idx],
            np.maximum.reduceat(stops, first_idx),
            np.minimum.reduceat(edits, first_idx),
        ]
    )


def _union_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return the distinct integers covered by the ranges. Both ``starts`` and ``stops`` must be sorted ascending."""
    starts = np.maximum(starts, np.append(0, stops)[:-1])
    return concat_ranges(starts, np.maximum(stops - starts, 0))
