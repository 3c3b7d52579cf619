"""Vectorised text helpers used inside Spark tasks.

Texts arrive as Arrow columns.  They are viewed as one byte array with row
offsets, so words, hashes of word or byte runs, and removals are computed for
many documents at once without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text bytes handled at once; bounds the memory of a task, not what it handles.
SLICE_BYTES = 1 << 18

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BASE = 0x9E3779B97F4A7C15 | 1
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the offsets of its rows; NULL is empty."""
    if isinstance(column, pa.ChunkedArray) and column.num_chunks == 1:
        column = column.chunk(0)  # combining copies the text even of a single chunk
    elif isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data else np.empty(0, np.uint8)
    return data, at - at[0]


def from_utf8(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column from bytes and row offsets."""
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(offsets) - 1,
        [None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
         pa.py_buffer(np.ascontiguousarray(data))]).cast(pa.binary())


def slices(table: pa.Table | pa.RecordBatch, text: str,
           limit: int = SLICE_BYTES) -> Iterator[pa.Table]:
    """Consecutive rows of ``table`` with about ``limit`` text bytes, one row at least."""
    if isinstance(table, pa.RecordBatch):
        table = pa.Table.from_batches([table])
    _, offsets = utf8(table.column(text))
    start = 0
    while start < table.num_rows:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
        yield table.slice(start, end - start)
        start = end


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the first word of every row (one more at the end).

    A word is a run of bytes other than ASCII white space; rows never share one.
    """
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    word = ~_SPACE[data]
    begin, last = word.copy(), word.copy()
    begin[1:] &= ~word[:-1] | edge[1:-1]
    last[:-1] &= ~word[1:] | edge[1:-1]
    starts = np.flatnonzero(begin)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of the hash base and of its inverse modulo 2**64."""
    if len(_powers[0]) <= n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n + 1, 2 * SLICE_BYTES), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers[0], _powers[1]


def run_hashes(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rabin-Karp hash of each run ``symbols[start:end]``, from one prefix sum.

    Equal runs hash alike wherever they stand.  Hashes are 64 bits wide.
    """
    up, down = _power_tables(len(symbols))
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum((symbols.astype(np.uint64) + np.uint64(1)) * up[:len(symbols)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def window_starts(first: np.ndarray, width: int) -> np.ndarray:
    """Every position with ``width`` symbols of its own row from there on."""
    n = int(first[-1])
    left = np.repeat(first[1:], np.diff(first)) - np.arange(n)
    return np.flatnonzero(left >= width)


def covered(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` positions, whether a run [start, end) covers it."""
    change = np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1)
    return np.cumsum(change)[:n] > 0


def row_sums(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many flags are set between each two consecutive offsets."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[first[1:]] - total[first[:-1]]


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all runs, one run after another."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)
