"""A static range asymmetric numeral system (rANS) codec for blocks of token ids.

Based on Duda, "Asymmetric numeral systems" (2013), and Giesen, "Interleaved entropy coders" (2014). Token ``i`` of a
block is assigned to lane ``i % lanes``. Each lane has a 64-bit state and all lanes share one stream of 32-bit words,
so each vectorized step encodes or decodes one token per lane.

Block layout (little-endian):

* a header: magic bytes, the frequency table's CRC-32, token count, lane count and tokens per segment;
* one checkpoint per segment: its word offset, the CRC-32 of its ids and the state of every lane;
* the word stream;
* the CRC-32 of all the above.

Given the frequency table, each block and each segment within it can be decoded independently.
"""

from __future__ import annotations

import struct
import zlib
from functools import cached_property

import numpy as np

from tallyhouse.llm.arrays import offsets

PRECISION_BITS = 20

_MAGIC = b"rAN1"
_HEADER = struct.Struct("<4sIQII")
_CHECKSUM = struct.Struct("<I")
_STATE_LOWER_BOUND = 1 << 31
_WORD_BITS = 32


class CorruptBlockError(ValueError):
    """A block is damaged, or was written with another frequency table."""


class FrequencyTable:
    """Quantized token id frequencies, stored as integers that sum to ``2 ** PRECISION_BITS``."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = np.asarray(frequencies, np.uint64)
        self.starts = offsets(self.frequencies)[:-1].astype(np.uint64)
        self.checksum = zlib.crc32(self.frequencies.astype("<u4"))

    @classmethod
    def of_counts(cls, counts: np.ndarray) -> FrequencyTable:
        """Build a table by normalizing raw counts, giving every observed id a nonzero frequency."""
        is_present = counts > 0
        remaining_slots = (1 << PRECISION_BITS) - int(is_present.sum())
        if remaining_slots < 0:
            raise ValueError(
                f"a table holds at most {1 << PRECISION_BITS} distinct ids"
            )
        frequencies = is_present + np.floor(
            counts / max(counts.sum(), 1) * remaining_slots
        ).astype(np.int64)
        frequencies[np.argmax(counts)] += (1 << PRECISION_BITS) - frequencies.sum()
        return cls(frequencies)

    @cached_property
    def id_of_slot(self) -> np.ndarray:
        """Lookup table mapping each of the ``2 ** PRECISION_BITS`` slots to its token id."""
        ids = np.arange(
            len(self.frequencies), dtype=np.min_scalar_type(len(self.frequencies))
        )
        return np.repeat(ids, self.frequencies.astype(np.int64))


def encode_block(
    ids: np.ndarray, table: FrequencyTable, lanes: int = 2048, segment_steps: int = 256
) -> bytes:
    """Compress token ids into a block. Short blocks use fewer lanes so that lane states do not dominate their size."""
    lanes = max(1, min(lanes, len(ids) // segment_steps))
    segment_size = lanes * segment_steps
    checkpoints = np.zeros(-(-len(ids) // segment_size), _checkpoint_dtype(lanes))
    states = np.full(lanes, _STATE_LOWER_BOUND, np.uint64)
    words = []
    word_count = 0
    # rANS is last-in, first-out, so encode in reverse order.
    for start in reversed(range(0, len(ids), lanes)):
        step_ids = ids[start : start + lanes].astype(np.intp)
        state = states[: len(step_ids)]
        frequency = table.frequencies[step_ids]
        if not frequency.all():
            raise ValueError("the frequency table lacks an id of this block")
        renorm_lanes = np.flatnonzero(state >= frequency << (63 - PRECISION_BITS))
        words.append(state[renorm_lanes].astype("<u4").tobytes())
        word_count += len(renorm_lanes)
        state[renorm_lanes] >>= _WORD_BITS
        quotient, remainder = np.divmod(state, frequency)
        state[:] = (quotient << PRECISION_BITS) + remainder + table.starts[step_ids]
        if start % segment_size == 0:
            checkpoints[start // segment_size] = (
                word_count,
                _checksum(ids[start : start + segment_size]),
                states,
            )
    checkpoints["word"] = word_count - checkpoints["word"]
    header = _HEADER.pack(_MAGIC, table.checksum, len(ids), lanes, segment_size)
    body = b"".join([header, checkpoints.tobytes(), *reversed(words)])
    return body + _CHECKSUM.pack(zlib.crc32(body))


def decode_block(
    block: bytes, table: FrequencyTable, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Return a block's token ids in ``[start, stop)``, decoding only the segments that contain them."""
    body = memoryview(block)[: -_CHECKSUM.size]
    if (
        len(body) < _HEADER.size
        or _CHECKSUM.pack(zlib.crc32(body)) != block[len(body) :]
    ):
        raise CorruptBlockError("the block does not match its checksum")
    magic, table_checksum, token_count, lanes, segment_size = _HEADER.unpack_from(body)
    if (magic, table_checksum) != (_MAGIC, table.checksum):
        raise CorruptBlockError("the block was not written with this frequency table")
    checkpoints = np.frombuffer(
        body, _checkpoint_dtype(lanes), -(-token_count // segment_size), _HEADER.size
    )
    words = np.frombuffer(body, "<u4", offset=_HEADER.size + checkpoints.nbytes)
    ids = np.empty(token_count, np.uint32)
    stop = token_count if stop is None else stop
    for offset in range(start - start % segment_size, stop, segment_size):
        _decode_segment(
            checkpoints[offset // segment_size],
            words,
            table,
            ids[offset : offset + segment_size],
        )
    return ids[start:stop]


def _decode_segment(
    checkpoint: np.void, words: np.ndarray, table: FrequencyTable, ids: np.ndarray
) -> None:
    states = checkpoint["states"].astype(np.uint64)
    word_offset = int(checkpoint["word"])
    for start in range(0, len(ids), len(states)):
        state = states[: len(ids) - start]
        slot = state & ((1 << PRECISION_BITS) - 1)
        ids[start : start + len(state)] = step_ids = table.id_of_slot[
            slot.view(np.int64)
        ].astype(np.intp)
        state[:] = (
            table.frequencies[step_ids] * (state >> PRECISION_BITS)
            + slot
            - table.starts[step_ids]
        )
        renorm_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
        state[renorm_lanes] = (
            state[renorm_lanes] << _WORD_BITS
            | words[word_offset : word_offset + len(renorm_lanes)]
        )
        word_offset += len(renorm_lanes)
    if _checksum(ids) != checkpoint["checksum"]:
        raise CorruptBlockError("the decoded ids do not match their checksum")


def _checkpoint_dtype(lanes: int) -> np.dtype:
    return np.dtype([("word", "<u4"), ("checksum", "<u4"), ("states", "<u8", (lanes,))])


def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))
