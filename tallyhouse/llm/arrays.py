"""NumPy and Arrow helpers for executor-side code. They keep a task's working set small regardless of batch contents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Chunk size in characters. Arrays of this length fit in the CPU cache.
STRETCH = 1 << 18

_SEPARATOR = "\n"
_ROW_WEIGHT = 16
_GRAM_MULTIPLIER = np.uint32(0x9E3779B1)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each pair of start and length."""
    return np.arange(lengths.sum()) + np.repeat(starts - offsets(lengths)[:-1], lengths)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def cap_occurrences(max_count: int, values: np.ndarray) -> np.ndarray:
    """Sort the values in ascending order, keeping at most ``max_count`` occurrences of each."""
    values = np.sort(values)
    return np.concatenate(
        [
            values[:max_count],
            values[max_count:][values[max_count:] != values[:-max_count]],
        ]
    )


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices with a total weight of at most ``limit``. An oversized item gets its own slice."""
    prefix_sums, start = offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(prefix_sums, prefix_sums[start] + limit, side="right"))
            - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_by_bytes(texts: pa.Array, limit: int = STRETCH) -> Iterator[slice]:
    """Split a batch of non-null texts into slices of about ``limit`` bytes."""
    return slice_by_weight(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_WEIGHT, limit
    )


def ngram_buckets(code_points: np.ndarray, ngram_size: int, bits: int) -> np.ndarray:
    """Hash each n-gram of ``ngram_size`` code points into one of ``2 ** bits`` buckets."""
    num_ngrams = max(len(code_points) - ngram_size + 1, 0)
    hashes = np.full(num_ngrams, ngram_size, np.uint32)
    for offset in range(ngram_size):
        hashes ^= code_points[offset : offset + num_ngrams]
        hashes *= _GRAM_MULTIPLIER
    return hashes >> np.uint32(32 - bits)


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase and trim the texts, collapsing each run of whitespace to a single space."""
    words = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(texts)))
    return pc.binary_join(words, pa.scalar(" ", texts.type))


class TextBuffer:
    """Concatenated normalized texts, each followed by ``gap`` newlines. Normalized text never contains a newline."""

    def __init__(self, texts: list[str], gap: int):
        padding = _SEPARATOR * gap
        self._joined = padding.join([*texts, ""])
        self.starts = offsets(np.array([len(text) + gap for text in texts], np.int64))[
            :-1
        ]

    def __len__(self) -> int:
        return len(self._joined)

    def codes(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Return the code points in the range ``[start, stop)``."""
        return np.frombuffer(self._joined[start:stop].encode("utf-32-le"), "<u4")

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each position."""
        return np.searchsorted(self.starts, positions, side="right") - 1

    @staticmethod
    def is_gap(code_points: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the code points that are separators between texts."""
        return code_points == ord(_SEPARATOR)
