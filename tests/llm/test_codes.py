"""Codes, errors and codebooks equal those of k-means that compares every part with every entry."""

import math

import numpy as np
import pytest

from veilwork.llm import codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def compress_plainly(rows, parts, entries, rounds):
    kept = [r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    kept.sort(key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    whole = [[math.floor(256 * float(np.float32(x))) for x in r[1]] for r in kept]
    length = len(whole[0]) // parts
    cut = [[v[p * length:(p + 1) * length] for p in range(parts)] for v in whole]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    near = lambda v: [min(range(len(books[p])), key=lambda e: (far(v[p], books[p][e]), e)) for p in range(parts)]
    for _ in range(rounds):
        owner = [near(v) for v in cut]
        for p in range(parts):
            own = [[v[p] for v, o in zip(cut, owner) if o[p] == e] for e in range(len(books[p]))]
            books[p] = [[sum(x) // len(points) for x in zip(*points)] if points else old for points, old in zip(own, books[p])]
    coded = [(r[0], r[2], bytes(near(v)), sum(far(v[p], books[p][e]) for p, e in enumerate(near(v)))) for r, v in zip(kept, cut)]
    return coded, books


def key(row):
    return tuple((x is None, x or 0) for x in row)


@pytest.mark.parametrize("spread", [0.01, 0.3])
def test_equal_to_plain_search(spark, spread):
    draw = np.random.default_rng(3)
    vector = lambda: (draw.integers(0, 3, 8) + draw.normal(0, spread, 8)).astype(np.float32).tolist()
    rows = [(int(i), vector(), int(i) % 4 or None, "x") for i in draw.permutation(700)]
    rows += [(2000 + i, [0.5] * 8, 1, "x") for i in range(400)] + rows[:20]  # many copies, and repeated rows
    rows += [(None, vector(), None, None), (3000, None, 1, "x"), (3001, [None] + [1.0] * 7, 1, "x"),
             (3002, [math.nan] * 8, 1, "x"), (3003, [-math.inf] * 8, 1, "x")]
    found, books = codes.compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), parts=4, entries=20)
    coded, plain = compress_plainly(rows, 4, 20, 2)
    assert books.tolist() == plain
    assert sorted(map(tuple, found.collect()), key=key) == sorted(coded, key=key)


def test_few_and_no_vectors(spark):
    found, books = codes.compress_vectors(spark.createDataFrame([(5, [1.0, 2.0], 1, "x")], SCHEMA), parts=2)
    assert [tuple(r) for r in found.collect()] == [(5, 1, b"\0\0", 0)] and books.tolist() == [[[256]], [[512]]]
    for none in ([], [(1, None, 1, "x")]):
        found, books = codes.compress_vectors(spark.createDataFrame(none, SCHEMA))
        assert found.columns == ["vec_id", "label", "code", "error"] and found.collect() == [] and books.size == 0


def test_balls_are_wholly_owned_where_points_lie_close():
    draw = np.random.default_rng(1)
    vectors = (draw.integers(0, 5, (3000, 1)) * 1000 + draw.integers(0, 9, (3000, 8))).astype(np.int64)
    trees = codes.plant(vectors, 2)
    books = np.repeat(np.arange(5)[None, :, None] * 1000, 2, 0).repeat(4, 2)
    balls, owner, points, _ = codes.nearest(trees, books)
    assert not len(points) and trees.size[balls].sum() == 6000 and set(owner.tolist()) == set(range(10))
