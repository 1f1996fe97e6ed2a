"""Whole columns of text as numpy arrays: bytes, words, word hashes.

A column's UTF-8 bytes lie end to end in one array, so a task handles
hundreds of documents with a few vector operations and without a Python loop
over words. Words are runs of bytes other than space and \\t \\n \\v \\f \\r.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18  # the arrays made for a block take about a hundred times as much

_random = np.random.default_rng(20240229)
#: A 64-bit value for each byte; words hash to a polynomial in them.
BYTE_VALUES = _random.integers(0, 1 << 64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes end to end, and where each row starts, with the total at the end. A null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    buffers = column.buffers()
    starts = np.frombuffer(buffers[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    data = np.frombuffer(buffers[2] or b"", np.uint8)[starts[0]:starts[-1]]
    return data, starts - starts[0]


def blocks(starts: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about `size` bytes each; one longer text is a range of its own."""
    row, n = 0, len(starts) - 1
    while row < n:
        end = int(np.searchsorted(starts, starts[row] + size, "right")) - 1
        end = min(max(end, row + 1), n)
        yield row, end
        row = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits; different values stay different."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class _Powers:
    """Powers of the hash base and of its inverse, made once for the longest block so far."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def to(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            n = max(n, BLOCK_BYTES + 1)
            cls.up, cls.down = (
                np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, base, np.uint64)]), dtype=np.uint64)
                for base in (_BASE, _BASE_INVERSE)
            )
        return cls.up, cls.down


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least `n` powers of the hash base, and of its inverse."""
    return _Powers.to(n)


@dataclass
class Words:
    """The words of a block of texts."""

    starts: np.ndarray  # of each word, in the block's bytes
    ends: np.ndarray
    first: np.ndarray  # of each text, its first word; one more at the end
    hashes: np.ndarray  # 64 bits for each word

    def texts(self) -> np.ndarray:
        """The text that each word lies in."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def words(data: np.ndarray, starts: np.ndarray, lower: bool = True) -> Words:
    """Split texts into words and hash each; `lower` folds A-Z only."""
    n = len(data)
    if lower:
        data = LOWER[data]
    edges = np.unique(starts[(starts > 0) & (starts < n)])
    inside = ~_SPACE[data]
    before = np.zeros(n, bool)
    before[1:] = inside[:-1]
    before[edges] = False
    begins = np.flatnonzero(inside & ~before)
    after = np.zeros(n, bool)
    after[:-1] = inside[1:]
    after[edges - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    up, down = powers(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * up[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[begins]) * down[begins])
    return Words(begins, ends, np.searchsorted(begins, starts), hashes)


def sum_by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of `values` from each `first` to the next; 0 for none."""
    total = np.concatenate([np.zeros(1), np.cumsum(values, dtype=np.float64)])
    return total[first[1:]] - total[first[:-1]]
