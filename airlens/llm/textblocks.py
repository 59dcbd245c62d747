"""Whole texts as NumPy byte blocks: words, hashes and spans without a Python loop per word.

An Arrow text column already holds all its texts as one byte buffer with
offsets. The functions here work on that buffer in blocks of half a megabyte, so
memory stays bounded by the block or by one very long text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_STEP = 0xD1342543DE82EF95  # odd, so that it has an inverse modulo 2**64
_LOW = 4096

ASCII_SPACES = bytes([0x20, *range(0x09, 0x0E)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SAME = np.arange(256, dtype=np.uint8)


def byte_class(members: bytes) -> np.ndarray:
    """A lookup table that is true for the given byte values."""
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


NOT_SPACE = ~byte_class(ASCII_SPACES)


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a text column into blocks ``(first row, end row, bytes, offsets)``.

    A null counts as an empty text. A block holds ``limit`` bytes at most, or a
    single longer text.
    """
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit of the result depends on every bit given."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_CODES = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _MULTIPLIER)


def _powers(base: int, count: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``count``, from two short tables."""
    low = np.ones(_LOW, dtype=np.uint64)
    low[1:] = np.uint64(base)
    low = np.cumprod(low, dtype=np.uint64)
    high = np.ones(count // _LOW + 1, dtype=np.uint64)
    high[1:] = np.uint64(pow(base, _LOW, 1 << 64))
    return (np.cumprod(high, dtype=np.uint64)[:, None] * low[None, :]).ravel()[:count]


_cached: dict[str, np.ndarray] = {}


def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the rolling step and of its inverse, kept for blocks of the usual size."""
    if count > BLOCK_BYTES + 1:
        return _powers(_STEP, count), _powers(pow(_STEP, -1, 1 << 64), count)
    if not _cached:
        _cached["up"] = _powers(_STEP, BLOCK_BYTES + 1)
        _cached["down"] = _powers(pow(_STEP, -1, 1 << 64), BLOCK_BYTES + 1)
    return _cached["up"][:count], _cached["down"][:count]


class RollingHash:
    """64-bit hashes of any spans of a byte block, from one running sum."""

    def __init__(self, data: np.ndarray, fold: np.ndarray = SAME):
        up, self._down = powers(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[fold][data] * up[:len(data)], out=self._sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        raw = (self._sums[ends] - self._sums[starts]) * self._down[starts]
        return mix(raw + (ends - starts).astype(np.uint64) * _MULTIPLIER)


def word_spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and where each text's words begin.

    ``inside`` says which byte values make up words. No word crosses two texts.
    """
    if not len(data):
        return (np.zeros(0, dtype=np.int64),) * 2 + (np.zeros(len(offsets), dtype=np.int64),)
    word = inside[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    starts, ends = word.copy(), word.copy()
    starts[1:] &= ~word[:-1] | edge[1:-1]
    ends[:-1] &= ~word[1:] | edge[1:-1]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive word hashes."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for i in range(size):
        total = total * np.uint64(_STEP) + words[i:i + count]
    return mix(total)


def output_batch(schema: pa.Schema, columns: list) -> pa.RecordBatch:
    """A record batch with the columns cast to the schema's types."""
    return pa.RecordBatch.from_arrays(
        [pa.array(values, type=field.type) if not isinstance(values, pa.Array) else values.cast(field.type)
         for values, field in zip(columns, schema)], schema=schema)
