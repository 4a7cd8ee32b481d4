"""Vectorised word and n-gram hashes over whole Arrow text columns.

A batch of texts is one byte array with offsets.  Words are runs of bytes that
are not separators; the hash of a word, or of a run of words, is a polynomial
taken from prefix sums, so the cost per byte does not depend on the length of
the runs that are asked for.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text hashed at once; a longer text makes a block of its own.
BLOCK_BYTES = 1 << 20

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES
                ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a string column into (first row, bytes, row offsets); null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class RunHash:
    """Hashes of runs within a sequence of 64-bit values: equal runs, equal hashes."""

    def __init__(self, seed: int):
        base = int(np.random.default_rng(seed).integers(1 << 62)) * 8 + 5
        self.base, self.inverse = base % 2**64, pow(base, -1, 2**64)
        self.up = self.down = np.ones(1, np.uint64)

    def _powers(self, n: int) -> None:
        if len(self.up) < n:
            grown = max(n, 1 << 16)
            self.up, self.down = (np.cumprod(np.concatenate(
                [np.ones(1, np.uint64), np.full(grown - 1, b, np.uint64)]), dtype=np.uint64)
                for b in (self.base, self.inverse))

    def runs(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        self._powers(len(values) + 1)
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.up[:len(values)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self.down[starts]
                   + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """Words of a block: byte ranges, and the first word of each row (one more at the end)."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def windows(self, size: int) -> np.ndarray:
        """First words of all runs of ``size`` words that stay within one row."""
        last = np.repeat(self.first[1:], np.diff(self.first))
        at = np.arange(len(self.starts))
        return at[at + size <= last]


def split_words(data: np.ndarray, offsets: np.ndarray,
                separators: np.ndarray = WHITE_SPACE) -> Words:
    """Find the maximal runs of bytes that are not separators, row by row."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separators[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
    return Words(starts, ends, np.searchsorted(starts, offsets))


class WordHash:
    """Seeded hashes of words and of word runs; ``fold`` maps bytes that count as equal."""

    def __init__(self, seed: int, fold: np.ndarray | None = None):
        table = np.random.default_rng(seed).integers(1 << 63, size=256, dtype=np.uint64) * 2 + 1
        self.table = table if fold is None else np.where(fold > 0, table[fold], 0)
        self.letters, self.sequence = RunHash(seed + 1), RunHash(seed + 2)

    def words(self, data: np.ndarray, words: Words) -> np.ndarray:
        return self.letters.runs(self.table[data], words.starts, words.ends)

    def windows(self, hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
        return self.sequence.runs(hashes, starts, starts + size)
