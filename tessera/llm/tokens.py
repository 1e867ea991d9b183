"""Array helpers for tasks that read whole texts in Arrow batches.

All functions work on one batch at a time and on all its documents together, so a
task's memory is bounded by the batch plus the longest document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled together, few enough for their arrays to stay in a CPU's cache;
#: a longer document is handled alone.
CHUNK_BYTES = 1 << 18

#: The bytes that separate words: space and the controls 0x09 to 0x0D.
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

_ODD1, _ODD2, _ODD3 = (np.uint64(x) for x in (
    0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xFF51AFD7ED558CCD))
_SHIFT = np.uint64(32)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that sums and products of them hash well."""
    x = x ^ (x >> _SHIFT)
    x *= _ODD3
    x ^= x >> _SHIFT
    return x


def pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hash two arrays of mixed 64-bit values element by element; the order matters."""
    x = a * _ODD1
    x += b
    x ^= x >> _SHIFT
    x *= _ODD2
    return x


def text_chunks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, offsets) for runs of rows; null reads as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:][:len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1
        end = min(max(end, first + 1), len(column))
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lower-case A-Z and leave every other byte as it is."""
    return _LOWER[data]


def words(data: np.ndarray, offsets: np.ndarray, separates: np.ndarray = _IS_SPACE
          ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the words of each row: their start and end bytes, and each row's first word.

    ``separates`` tells for each of the 256 bytes whether it ends a word.
    """
    inside = ~separates[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    rows = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[rows] = inside[rows]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    ends[rows[1:] - 1] = inside[rows[1:] - 1]
    start = np.flatnonzero(starts)
    return start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets)


def word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, read eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.lib.stride_tricks.sliding_window_view(padded, 8)
    length = end - start
    value = mix(length.astype(np.uint64) + _ODD1)
    at, left, live = start, length, np.arange(len(start))
    while len(live):
        block = np.ascontiguousarray(eights[at]).view("<u8").ravel()
        short = np.maximum(8 - left, 0).astype(np.uint64) * np.uint64(8)
        value[live] = pair(value[live], mix(block << short))
        more = left > 8
        at, left, live = at[more] + 8, left[more] - 8, live[more]
    return mix(value)
