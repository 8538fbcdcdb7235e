"""Words of many texts at once, as numpy arrays.

A text column of an Arrow batch is one byte buffer.  The functions here cut
that buffer into words and give every word (and every run of consecutive
words) a 64-bit hash without making a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes of text hashed at a time: bounds the temporary arrays (about 40 bytes
# for each byte of text).  One longer text is still taken whole.
CHUNK_BYTES = 1 << 20

_BYTES = np.arange(256, dtype=np.uint8)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LOWERED = np.where(_UPPER, _BYTES + 32, _BYTES).astype(np.uint8)
_BLANK = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
_PLAIN = (((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122)) | _UPPER | (_BYTES >= 128))

# Byte tables: the byte that stands for each byte inside a word, 0 where the
# byte separates words.  (A zero byte in a text is a word byte of the first
# two tables and gets the unused UTF-8 byte 255.)
SPACED = np.where(_BLANK, 0, np.where(_BYTES == 0, 255, _BYTES)).astype(np.uint8)
SPACED_LOWER = np.where(_BLANK, 0, np.where(_BYTES == 0, 255, _LOWERED)).astype(np.uint8)
ALPHANUMERIC_LOWER = np.where(_PLAIN, _LOWERED, 0).astype(np.uint8)

_VALUES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64)
BYTE_STEP = 0xD6E8FEB86659FD93
WORD_STEPS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


@dataclass
class Words:
    """Words of consecutive texts.

    ``first`` is the first text's row in the batch; text ``k`` (counted from
    ``first``) has the words ``bounds[k]`` to ``bounds[k + 1]``.
    """

    first: int
    bounds: np.ndarray
    hashes: np.ndarray


class Powers:
    """Powers of an odd number modulo 2**64 and their inverses, grown on demand."""

    def __init__(self, step: int):
        self.step, self.inverse = step, pow(step, -1, 2**64)
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << (n - 1).bit_length()
            self.up, self.down = np.full(size, self.step, np.uint64), np.full(size, self.inverse, np.uint64)
            for powers in (self.up, self.down):
                powers[0] = 1
                np.cumprod(powers, out=powers)
        return self.up[:n], self.down[:n]


_POWERS: dict[int, Powers] = {}


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, step: int) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for every span.

    Equal runs of values give equal hashes wherever they stand, since the sum
    of value times power is divided by the power of its start.
    """
    up, down = _POWERS.setdefault(step, Powers(step)).get(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and its offsets; a null text is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    if pa.types.is_large_string(texts.type):
        texts = texts.cast(pa.string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    return (np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)), offsets


def words_of(texts: pa.Array, table: np.ndarray) -> Iterator[Words]:
    """Hash the words of all ``texts``, a bounded chunk of texts at a time."""
    if not len(texts):
        return
    data, offsets = text_buffer(texts)
    row = 0
    while row < len(texts):
        stop = int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1
        stop = min(max(stop, row + 1), len(texts))
        at = offsets[row:stop + 1] - offsets[row]
        codes = table[data[offsets[row]:offsets[stop]]]
        inside = np.zeros(len(codes) + 2, bool)
        inside[1:-1] = codes != 0
        # A word also ends where its text ends, blank or not.
        cut = np.zeros(len(codes) + 1, bool)
        cut[at] = True
        starts = np.flatnonzero(inside[1:] & (cut | ~inside[:-1]))
        ends = np.flatnonzero(inside[:-1] & (cut | ~inside[1:]))
        yield Words(row, np.searchsorted(starts, at), span_hashes(_VALUES[codes], starts, ends, BYTE_STEP))
        row = stop


def window_starts(bounds: np.ndarray, size: int) -> np.ndarray:
    """Positions where ``size`` consecutive words of one text begin."""
    counts = np.maximum(np.diff(bounds) - size + 1, 0)
    firsts = np.repeat(bounds[:-1] - (np.cumsum(counts) - counts), counts)
    return firsts + np.arange(counts.sum())


def row_chunks(offsets: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """First row and end of runs of rows with at most ``size`` bytes, or of one
    longer row; ``offsets`` are those of :func:`text_buffer`."""
    row = 0
    while row < len(offsets) - 1:
        stop = max(int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1, row + 1)
        yield row, stop
        row = stop
