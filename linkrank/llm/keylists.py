"""Sorted lists of 64-bit keys, as chunks of documents and ranges of keys exchange them.

A chunk sends each range the distinct keys it has there, as one compressed row.  A key
that every document holds thus costs one entry for each chunk, whatever its count.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

MESSAGE = "chunk long, part int, range long, data binary, more binary"


def squeeze(values: np.ndarray) -> bytes:
    """A list of unsigned numbers, compressed; of a sorted list, its differences.

    All lowest bytes come first, then all second ones and so on: high bytes are mostly
    zero and take next to no space on their own.
    """
    ranked = bool((values[1:] >= values[:-1]).all())
    steps = np.diff(values, prepend=values.dtype.type(0)) if ranked else values
    planes = steps.view(np.uint8).reshape(-1, values.dtype.itemsize).T.tobytes()
    return (2 * len(values) + ranked).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def expand(data: bytes, kind: type = np.uint64) -> np.ndarray:
    n, ranked = divmod(int.from_bytes(data[:8], "little"), 2)
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data[8:], n * size, codec="zstd"), np.uint8).reshape(size, n)
    values = planes.T.copy().view(kind).reshape(n)
    return np.cumsum(values, dtype=kind) if ranked else values


def distinct(ranked: np.ndarray) -> np.ndarray:
    """Where a new value begins in a sorted array."""
    return np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1])) if len(ranked) else np.zeros(0, np.int64)


def contains(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which values are in a sorted array; most are expected not to be."""
    if not len(known):
        return np.zeros(len(values), bool)
    table = np.zeros(1 << 22, bool)
    low = np.uint64(len(table) - 1)
    table[(known & low).astype(np.int64)] = True
    found = table[(values & low).astype(np.int64)]
    maybe = np.flatnonzero(found)
    at = np.minimum(np.searchsorted(known, values[maybe]), len(known) - 1)
    found[maybe] = known[at] == values[maybe]
    return found


def message_table(rows: list[tuple]) -> pa.Table:
    columns = list(zip(*rows)) or [[]] * 5
    types = [pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.binary()]
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["chunk", "part", "range", "data", "more"])


def key_ranges(values: np.ndarray, width: int, range_bits: int) -> list[tuple[int, int, int]]:
    """(range, first, end) of the ranges in a sorted array of ``width``-bit keys."""
    ranges = values >> np.uint64(width - range_bits) if range_bits else np.zeros(len(values), np.uint64)
    first = distinct(ranges)
    return list(zip(ranges[first].tolist(), first.tolist(), [*first[1:].tolist(), len(values)]))


def repeated_keys(group: pa.Table) -> pa.Table:
    """From the lists of one range, each chunk's keys that count two or more in all.

    ``more`` has a bit for each key that counts two or more in the chunk itself.
    """
    lists = [expand(x.as_py()) for x in group["data"]]
    twice = [np.unpackbits(np.frombuffer(x.as_py(), np.uint8), count=len(c)) for x, c in zip(group["more"], lists)]
    keys = np.sort(np.concatenate([*lists, *(c[t > 0] for c, t in zip(lists, twice))]))
    first = distinct(keys)
    repeated = keys[first][np.diff(np.append(first, len(keys))) > 1]
    out = []
    for chunk, part, r, own in zip(*(group[c].to_pylist() for c in ("chunk", "part", "range")), lists):
        if len(own := own[contains(repeated, own)]):
            out.append((chunk, part, r, squeeze(own), None))
    return message_table(out)
