"""Word spans and hashes of many texts at once, as numpy arrays over their UTF-8 bytes.

Arrow hands a task its texts as one byte buffer with offsets.  The functions
here work on such buffers directly, so no per-word Python objects are made.
Words are maximal runs of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; temporaries take about ten times as much.
SLICE_BYTES = 1 << 20
PIECE_BYTES = 1 << 19

IS_WORD = np.ones(256, dtype=bool)
IS_WORD[[0x20, *range(0x09, 0x0E)]] = False

#: Maps A-Z to a-z and every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_CODE = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            table = np.full(n, base, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole rows of about ``limit`` bytes.

    Yields (first row, row after the last, bytes, offsets); null is the empty
    text.  A text above the limit is a run of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    if column.null_count:
        column = column.fill_null("" if not pa.types.is_binary(column.type) else b"")
    column = column.cast(pa.large_binary())
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    start = 0
    while start < n:
        end = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        end = min(n, max(end, start + 1))
        yield start, end, data[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[start]
        start = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each text where its words begin in that list."""
    n = len(data)
    if not n:
        empty = np.zeros(0, np.int64)
        return empty, empty, np.zeros(len(offsets), np.int64)
    inside = IS_WORD[data]
    cuts = offsets[(offsets > 0) & (offsets < n)]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    first[cuts] = inside[cuts]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    last[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans are in order and don't overlap."""
    out = np.empty(len(starts), np.uint64)
    a = 0
    while a < len(starts):
        b = max(a + 1, int(np.searchsorted(ends, starts[a] + PIECE_BYTES, side="right")))
        low = starts[a]
        piece = data[low : ends[b - 1]]
        up, down = _power_tables(max(len(piece) + 1, PIECE_BYTES + 1))
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_BYTE_CODE[piece] * up[: len(piece)], out=sums[1:])
        s, e = starts[a:b] - low, ends[a:b] - low
        out[a:b] = (sums[e] - sums[s]) * down[s]
        a = b
    return mix(out)


def run_hashes(words: np.ndarray, length: int, seed: int = 0x632BE59BD9B4E019) -> np.ndarray:
    """A hash of every run of ``length`` consecutive word hashes.

    Runs of powers of two are joined as the binary form of ``length`` asks.
    Runs that cross the end of a text are included; callers leave them out.
    """
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out, done, power, size, factor = None, 0, words, 1, seed | 1
    while True:
        if length & size:
            part = power[done : done + n]
            out = part.copy() if out is None else out + part * np.uint64(pow(seed | 1, done, 1 << 64))
            done += size
        if done == length:
            return mix(out)
        power = power[:-size] + power[size:] * np.uint64(factor)
        factor = factor * factor % (1 << 64)
        size *= 2


def run_starts(word_offsets: np.ndarray, length: int) -> np.ndarray:
    """For every word, whether ``length`` words of its own text begin there."""
    ends = np.repeat(word_offsets[1:], np.diff(word_offsets))
    return np.arange(word_offsets[0], word_offsets[-1]) + length <= ends


def spans_of(counts: np.ndarray) -> np.ndarray:
    """Offsets from lengths."""
    out = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=out[1:])
    return out


def prefix_hashes(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray | int], np.ndarray]:
    """A function that gives the hash of ``data[start : start + size]`` for arrays of starts and sizes."""
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODE[data] * up[: len(data)], out=sums[1:])
    return lambda start, size: (sums[start + size] - sums[start]) * down[start]
