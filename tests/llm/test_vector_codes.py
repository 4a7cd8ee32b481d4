"""Vector codes against a plain version that measures every distance, on made-up vectors."""

import numpy as np
import pytest

from riskframe.llm import vector_codes


def plain_codes(vectors, count=8, entries=16, rounds=6):
    whole = np.floor(4096 * np.array(vectors, np.float64)).astype(np.int64)
    parts = whole.reshape(len(whole), count, -1)
    books = [[part.tolist() for part in parts[:entries, p]] for p in range(count)]

    def nearest(p):
        far = [[sum((int(x) - y) ** 2 for x, y in zip(v, entry, strict=True)) for entry in books[p]]
               for v in parts[:, p]]
        return [row.index(min(row)) for row in far], sum(np.array([min(r) for r in far])[:, None].T)

    for _ in range(rounds):
        for p in range(count):
            assigned, _far = nearest(p)
            for e in range(len(books[p])):
                members = parts[[i for i, a in enumerate(assigned) if a == e], p]
                if len(members):
                    books[p][e] = [int(s) // len(members) for s in members.sum(0)]
    final = [nearest(p) for p in range(count)]
    codes = [bytes(f[0][i] for f in final) for i in range(len(whole))]
    return codes, sum(f[1] for f in final), books


@pytest.mark.parametrize(("rows", "spread"), [(400, 0.1), (200, 0.0004), (9, 1.0)])
def test_codes_equal_the_plain_version(spark, rows, spread):
    random = np.random.default_rng(rows)
    vectors = (random.normal(0, spread, (rows, 16)) + random.integers(0, 5, (rows, 1)) * spread
               ).astype(np.float32)
    vectors[rows // 2:rows // 2 + 3] = vectors[0]
    table = spark.createDataFrame([(i, v.tolist(), "x", i % 3) for i, v in enumerate(vectors)],
                                  "vec_id int, embedding array<float>, code string, label int")
    got, books = vector_codes.compress_vectors(table.repartition(3))
    got = {r.vec_id: r for r in got.collect()}
    codes, errors, plain_books = plain_codes(vectors)
    assert books.tolist() == plain_books
    assert [bytes(got[i].code) for i in range(rows)] == codes
    assert [got[i].error for i in range(rows)] == errors.tolist()
    assert got[1].label == 1


def test_unsound_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    good = [[float(i), 0.5] * 4 for i in range(4)]
    rows = [*good, None, [], [1.0] * 7 + [None], [nan] * 8, [inf] * 8, [1.0] * 16, [1e30] * 8]
    table = spark.createDataFrame([(i, v, None) for i, v in enumerate(rows)],
                                  "vec_id long, embedding array<double>, label string")
    codes, books = vector_codes.compress_vectors(table)
    assert sorted(r.vec_id for r in codes.collect()) == [0, 1, 2, 3, 10]
    assert books.shape == (8, 5, 1)
    assert vector_codes.compress_vectors(table.limit(0))[0].count() == 0
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.compress_vectors(table.where("vec_id = 1"), count=3)


def test_bounds_save_distances():
    random = np.random.default_rng(3)
    parts = random.integers(-500, 500, (2000, 8)) + random.integers(0, 8, (2000, 1)) * 3000
    book = parts[:16].copy()
    known = vector_codes.Bounds.measured(parts, book, 6)
    new = book + random.integers(-9, 10, book.shape)
    known = known.moved(np.sqrt(((new - book) ** 2).sum(1)) * (1 + 1e-9))
    needed = known.settle(parts, new)
    exact = ((parts[:, None] - new[None]) ** 2).sum(2).argmin(1)
    assert (known.near[:, 0] == exact).all()
    assert (needed == 0).mean() > 0.5 and (needed == 6).mean() < 0.2
