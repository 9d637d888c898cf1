"""Vectorised hashes of byte strings, for the operators that run numpy in tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Odd multiplier of the polynomial hash and its inverse modulo 2**64.
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
# One fixed pseudorandom 64-bit value for each byte.
TABLE = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)

_POWERS = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _powers(kind: str, base: np.uint64, n: int) -> np.ndarray:
    if len(_POWERS[kind]) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        _POWERS[kind] = np.multiply.accumulate(steps)
    return _POWERS[kind][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter the bits of 64-bit hashes, so that low and high bits are both usable."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hashes`` takes the hash of any span in constant time."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers("up", BASE, len(values)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span [start, end); equal content gives equal hashes wherever it lies."""
    down = _powers("down", INVERSE, len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` bytes from each position that has as many."""
    n = len(data) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = prefix_sums(TABLE[data])
    return mix((sums[width:] - sums[:n]) * _powers("down", INVERSE, n))


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words: runs of bytes other than ASCII white space."""
    gap = np.ones(len(data) + 2, bool)
    gap[1:-1] = (data == 32) | ((data >= 9) & (data <= 13))
    turns = np.flatnonzero(gap[1:] != gap[:-1])
    return turns[::2], turns[1::2]


def shingles(data: np.ndarray, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words; a shorter text is one shingle."""
    starts, ends = word_bounds(data)
    if not len(starts):
        return np.zeros(0, np.uint64)
    hashes = span_hashes(prefix_sums(TABLE[data]), starts, ends)
    if len(hashes) <= words:
        return span_hashes(prefix_sums(hashes), np.array([0]), np.array([len(hashes)]))
    return np.unique(rolling_sums(hashes, words))


def rolling_sums(values: np.ndarray, width: int) -> np.ndarray:
    n = len(values) - width + 1
    sums = prefix_sums(values)
    return mix((sums[width:] - sums[:n]) * _powers("down", INVERSE, n))


def text_views(column: pa.Array) -> list[np.ndarray]:
    """Each text of an Arrow string or binary array as its UTF-8 bytes, without copying; NULL is empty."""
    column = column.cast(pa.large_binary())
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    if not column.null_count:
        return [data[a:b] for a, b in zip(ends[:-1], ends[1:])]
    valid = column.is_valid().to_pylist()
    return [data[a:b] if ok else data[:0] for a, b, ok in zip(ends[:-1], ends[1:], valid)]
