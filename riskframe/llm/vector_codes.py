"""Compress vectors to short codes: the nearest codebook entry for each part of a vector.

Codebooks are trained by rounds of assigning parts and averaging them, on whole
numbers, so the result is exact and the same on every run.  Most parts keep
their entry from one round to the next, and distance bounds prove it: each part
remembers its closest entries with an ordered list of lower bounds, and one
outer bound for all other entries.  After a round the bounds give way by as much
as the entries moved.  Only where they no longer separate the assigned entry
from the others are distances computed again, on whole numbers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from riskframe.plans.strategy import materialize

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
# Share of parts that may need all distances before a shorter list of closest entries is too short.
MAX_FULL_SCANS = 0.02


def squared(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distance of each part to the entry in the same row."""
    apart = parts - entries
    return np.einsum("ij,ij->i", apart, apart)


def below(x: np.ndarray) -> np.ndarray:
    """Single-precision numbers that are not above ``x``."""
    return np.nextafter(x.astype(np.float32), np.float32(-np.inf))


def above(x: np.ndarray) -> np.ndarray:
    """Single-precision numbers that are not below ``x``."""
    return np.nextafter(x.astype(np.float32), np.float32(np.inf))


@dataclass
class Bounds:
    """What is known of one part position: row i describes the part of vector i.

    ``near`` lists the closest entries, the assigned one first.  ``upper`` is at
    least the distance to that one.  ``lower[:, j]`` is at most the distance to
    any entry after the first j + 1 of the list, listed or not: the last column
    is the outer bound.
    """

    near: np.ndarray
    upper: np.ndarray
    lower: np.ndarray

    @classmethod
    def measured(cls, parts: np.ndarray, book: np.ndarray, listed: int) -> Bounds:
        """Bounds from the distances to all entries; of equally close ones the first wins."""
        far = ((parts**2).sum(1)[:, None] + (book**2).sum(1)[None] - 2 * (parts @ book.T))
        order = np.argsort(far, 1, kind="stable")
        far = np.sqrt(np.take_along_axis(far, order, 1).astype(np.float64))
        rest = np.concatenate([far[:, 1:], np.full((len(far), 1), np.inf)], 1)
        return cls(order[:, :listed].astype(np.uint8), above(far[:, 0]), below(rest[:, :listed]))

    def shortened(self, listed: int) -> Bounds:
        return Bounds(self.near[:, :listed], self.upper, self.lower[:, :listed])

    def moved(self, moves: np.ndarray) -> Bounds:
        """The bounds after each entry moved by at most ``moves``."""
        upper = above(self.upper.astype(np.float64) + moves[self.near[:, 0]])
        own = self.lower.astype(np.float64)
        own[:, :-1] -= moves[self.near[:, 1:]]
        own[:, -1] -= moves.max()
        # A bound of the old list also covers what follows, so the smallest from the end holds.
        return Bounds(self.near, upper,
                      below(np.minimum.accumulate(own[:, ::-1], 1)[:, ::-1]))

    def settle(self, parts: np.ndarray, book: np.ndarray) -> np.ndarray:
        """Make the assignment exact; returns how many listed entries each row had to measure.

        A row whose outer bound fails measures all entries and counts one more
        than the list is long.
        """
        listed = self.near.shape[1]
        needed = np.zeros(len(parts), np.int64)
        rows = np.flatnonzero(self.upper >= self.lower[:, 0])
        self.upper[rows] = above(np.sqrt(
            squared(parts[rows], book[self.near[rows, 0]]).astype(np.float64)))
        needed[rows] = (self.upper[rows, None] >= self.lower[rows]).sum(1)
        for depth in range(1, listed):
            rows = np.flatnonzero(needed == depth)
            if len(rows):
                near = np.sort(self.near[rows, :depth + 1], 1)
                far = np.stack([squared(parts[rows], book[near[:, j]])
                                for j in range(depth + 1)], 1)
                order = np.argsort(far, 1, kind="stable")
                far = np.sqrt(np.take_along_axis(far, order, 1).astype(np.float64))
                self.near[rows, :depth + 1] = np.take_along_axis(near, order, 1)
                self.upper[rows] = above(far[:, 0])
                after = self.lower[rows, depth]
                self.lower[rows, :depth] = np.minimum(below(far[:, 1:]), after[:, None])
        rows = np.flatnonzero(needed == listed)
        if len(rows):
            fresh = Bounds.measured(parts[rows], book, listed)
            self.near[rows], self.upper[rows], self.lower[rows] = (
                fresh.near, fresh.upper, fresh.lower)
        return needed


def pack(matrix: np.ndarray) -> pa.Array:
    """A column of byte strings that holds the rows of ``matrix``."""
    matrix = np.ascontiguousarray(matrix)
    width = matrix.itemsize * math.prod(matrix.shape[1:])
    offsets = (np.arange(len(matrix) + 1) * width).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(matrix),
                                 [None, pa.py_buffer(offsets), pa.py_buffer(matrix)])


def unpack(column: pa.Array, dtype: type, *shape: int) -> np.ndarray:
    """The matrix that :func:`pack` stored, as a copy that can be changed."""
    rows = b"".join(column.to_pylist())
    return np.frombuffer(rows, dtype).reshape(len(column), *shape).copy()


def _round(books: np.ndarray, moves: np.ndarray | None, stored: int, listed: int):
    """Assign all parts; each task ends with a row of sums for the next codebooks.

    ``moves`` is how far the entries came since the stored bounds, or None where
    there are none yet.
    """
    count, entries, size = books.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((count, entries, size), np.int64)
        members = np.zeros((count, entries), np.int64)
        needs = np.zeros(entries + 2, np.int64)
        names = ["vec_id", "label", "parts", "near", "upper", "lower", "totals"]
        for batch in batches:
            n = batch.num_rows
            parts = unpack(batch.column(2), np.int32, count, size)
            if moves is not None:
                near = unpack(batch.column(3), np.uint8, count, stored)
                upper = unpack(batch.column(4), np.float32, count)
                lower = unpack(batch.column(5), np.float32, count, stored)
            known = []
            for p, book in enumerate(books):
                wide = parts[:, p].astype(np.int64)
                if moves is None:
                    bounds = Bounds.measured(wide, book, listed)
                else:
                    bounds = Bounds(near[:, p], upper[:, p], lower[:, p]).shortened(
                        listed).moved(moves[p])
                    needs += np.bincount(bounds.settle(wide, book), minlength=len(needs))
                known.append(bounds)
                assigned = bounds.near[:, 0]
                np.add.at(sums[p], assigned, wide)
                members[p] += np.bincount(assigned, minlength=entries)
            yield pa.record_batch(
                [batch.column(0), batch.column(1), batch.column(2),
                 *(pack(np.stack([getattr(b, name) for b in known], 1))
                   for name in ("near", "upper", "lower")), pa.nulls(n, pa.list_(pa.int64()))],
                names)
            types = [batch.schema.field(i).type for i in range(2)]
        if members.any():
            totals = np.concatenate([sums.ravel(), members.ravel(), needs])
            yield pa.record_batch(
                [*(pa.nulls(1, t) for t in types), *(pa.nulls(1, pa.binary()) for _ in range(4)),
                 pa.array([totals], pa.list_(pa.int64()))], names)
    return assign


def _codes(books: np.ndarray, listed: int):
    """The code and the summed squared distance of each vector."""
    count, _, size = books.shape

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = unpack(batch.column(2), np.int32, count, size).astype(np.int64)
            codes = unpack(batch.column(3), np.uint8, count, listed)[:, :, 0]
            error = sum(squared(parts[:, p], books[p][codes[:, p]]) for p in range(count))
            yield pa.record_batch([batch.column(0), batch.column(1), pack(codes),
                                   pa.array(error, pa.int64())],
                                  ["vec_id", "label", "code", "error"])
    return finish


def _whole_numbers(scale: int, count: int, size: int):
    """Scale and floor the components; the bound keeps squared distances within 64 bits."""
    bound = min(math.isqrt(2**60 // (size * count)), 2**31 - 1)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = batch.column(2).flatten().to_numpy(zero_copy_only=False)
            whole = np.clip(np.floor(flat * scale), -bound, bound).astype(np.int32)
            yield pa.record_batch(
                [batch.column(0), batch.column(1), pack(whole.reshape(-1, count * size))],
                ["vec_id", "label", "parts"])
    return convert


def compress_vectors(vectors: DataFrame, count: int = PARTS, entries: int = ENTRIES,
                     rounds: int = ROUNDS, scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, label, code, error) of every vector, and the codebooks by part, entry, position.

    Components become floor(scale * x).  ``code`` holds one byte for each of
    ``count`` equal parts, the index of its nearest entry (ties to the lower
    index), and ``error`` the squared distances summed over the parts.  The
    first entries are the vectors with the smallest vec_id (fewer than
    ``entries`` vectors give shorter codebooks); entries without parts stay.

    Vectors that are null or hold null or non-finite components take no part,
    nor do those of another length than the one with the smallest vec_id; that
    length must be a multiple of ``count``.  Components beyond what exact 64-bit
    distances allow (tens of thousands, for parts of 8) count as that bound.
    Other columns are ignored; no rows give no rows.

    The state of a round is cached, not stored: its lineage has no shuffle, so
    a lost executor costs a few rereads of its own share of the vectors.
    """
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label",
                          F.col("embedding").cast("array<double>").alias("vector")).where(
                              sound & (F.size("vector") > 0))
    first = rows.select("vec_id", "vector").orderBy("vec_id", "vector").limit(entries).collect()
    schema = StructType([rows.schema["vec_id"], rows.schema["label"]])
    with_codes = StructType([*schema, StructField("code", BinaryType()),
                             StructField("error", LongType())])
    if not first:
        return vectors.sparkSession.createDataFrame([], with_codes), np.zeros((count, 0, 0), np.int64)
    length = len(first[0]["vector"])
    if length % count:
        raise ValueError(f"vectors of length {length} can't be cut into {count} equal parts")
    size = length // count
    convert = _whole_numbers(scale, count, size)
    seeds = pa.array([r["vector"] for r in first if len(r["vector"]) == length],
                     pa.list_(pa.float64()))
    start = next(convert([pa.record_batch([seeds, seeds, seeds], ["vec_id", "label", "vector"])]))
    books = unpack(start.column(2), np.int32, count, size).astype(np.int64).transpose(1, 0, 2)

    with_parts = StructType([*schema, StructField("parts", BinaryType())])
    with_state = StructType([*with_parts, *(StructField(n, BinaryType()) for n in
                                            ("near", "upper", "lower")),
                             StructField("totals", ArrayType(LongType()))])
    state = rows.where(F.size("vector") == length).mapInArrow(convert, with_parts)
    moves, listed = None, max(1, books.shape[1] // 2)
    stored, cached = listed, None
    for turn in range(rounds + 1):
        state = state.mapInArrow(_round(books, moves, stored, listed), with_state).persist()
        totals = [int(r["n"]) for r in state.where("totals IS NOT NULL").select(
            F.posexplode("totals").alias("at", "x")).groupBy("at").agg(
                F.sum(F.col("x").cast("decimal(38,0)")).alias("n")).orderBy("at").collect()]
        if cached is not None:
            cached.unpersist()
        cached, stored = state, listed
        state = state.where("totals IS NULL")
        if turn == rounds:
            break
        sums = np.array(totals[:books.size], object).reshape(books.shape)
        members = np.array(totals[books.size:], object)[:books[:, :, 0].size].reshape(
            books.shape[:2])
        used = members > 0
        new = books.copy()
        new[used] = (sums[used] // members[used][:, None]).astype(np.int64)
        if (new == books).all():
            break
        moves = np.sqrt(((new - books).astype(np.float64) ** 2).sum(2)) * (1 + 1e-9)
        books = new
        needs = np.cumsum(totals[-(books.shape[1] + 2):][::-1])[::-1]
        if needs[0]:
            listed = next(b for b in range(1, listed + 1)
                          if b == listed or needs[b] <= MAX_FULL_SCANS * needs[0])
    codes = materialize(state.mapInArrow(_codes(books, stored), with_codes))
    cached.unpersist()
    return codes, books
