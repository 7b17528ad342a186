"""Compress vectors to a few bytes: one codebook entry for each part of a vector.

Codebooks are learned by exact k-means in whole numbers. Vectors are put into
blocks, and each part position of a block gets a tree of balls by the anchors
hierarchy: points gather around far-apart anchors, large anchors are divided
further, and anchors are joined upwards. Each ball caches the sum and number of
its points, and the trees are stored once for all rounds.

A round walks down the trees with lists of entries that may still be nearest.
An entry leaves a ball's list when no point of the ball can be nearest to it.
A ball with one entry left is wholly owned and adds its cached sums; only in
the remaining leaves are points compared one by one.

* Rows without a vector, or with a NULL, NaN or infinite component, are dropped.
* The vectors of a table have one length, which the number of parts divides;
  others, and components too large for 64-bit distances, raise an error.
* Equal distances go to the entry of lower index. Equal vectors get equal codes.
* Codebooks start from the vectors of smallest ``vec_id`` (ties by value, NULL
  last). With fewer vectors than entries, there are fewer entries.
* An empty table gives an empty table. Columns other than ``vec_id``,
  ``embedding`` and ``label`` are ignored, and texts don't occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilwork.llm.text import stored

#: Vectors in a block, and points that a leaf may hold.
BLOCK, LEAF = 8192, 96
#: Pairs of a point and an entry compared at once.
AT_ONCE = 1 << 19


class Trees(NamedTuple):
    """The trees of a block, one for each part position. Each ball is a range of ``points``."""

    points: np.ndarray  #: parts of all vectors, in the order of the trees
    vector: np.ndarray  #: the vector that each point belongs to
    first: np.ndarray  #: first point of each ball
    size: np.ndarray  #: points of each ball
    left: np.ndarray  #: one half of each ball; -1 for leaves
    right: np.ndarray  #: the other half
    sums: np.ndarray  #: the sum of each ball's points
    radius: np.ndarray  #: no point is further from the ball's mean
    roots: np.ndarray  #: the ball of all points, for each part position


TREE_COLUMNS = ("points array<bigint>, vector array<int>, first array<int>, size array<int>, left array<int>, "
                "right array<int>, sums array<bigint>, radius array<double>, roots array<int>")


def _anchors(points: np.ndarray) -> list[np.ndarray]:
    """Row numbers of ``points``, grouped around about the square root of their number of anchors."""
    pivots, owner = [0], np.zeros(len(points), int)
    gap = ((points - points[0]) ** 2).sum(1)
    while len(pivots) ** 2 < len(points) and gap.max() > 0:
        pivots.append(far := int(gap.argmax()))
        # Points nearer to their anchor than half the way to the new one stay.
        between = ((points[pivots] - points[far]) ** 2).sum(1)
        torn = np.flatnonzero(4 * gap > between[owner])
        new = ((points[torn] - points[far]) ** 2).sum(1)
        won = new < gap[torn]
        owner[torn[won]], gap[torn[won]] = len(pivots) - 1, new[won]
    return [np.flatnonzero(owner == k) for k in range(len(pivots))]


class _Grove:
    """Balls while trees grow; ``rows`` holds the points of leaves."""

    def __init__(self) -> None:
        self.sums, self.size, self.mean, self.radius, self.halves, self.rows = [], [], [], [], [], []

    def add(self, sums: np.ndarray, size: int, radius: float, halves: tuple[int, int], rows: np.ndarray | None) -> int:
        for kept, value in zip((self.sums, self.size, self.mean, self.radius, self.halves, self.rows),
                               (sums, size, sums / size, radius, halves, rows)):
            kept.append(value)
        return len(self.size) - 1

    def grow(self, points: np.ndarray, rows: np.ndarray) -> int:
        """The ball of ``rows`` of ``points``, with all balls below it."""
        own = points[rows]
        sums = own.sum(0)
        radius = float(np.sqrt(((own - sums / len(rows)) ** 2).sum(1).max()))
        if len(rows) <= LEAF or radius == 0:
            return self.add(sums, len(rows), radius, (-1, -1), rows)
        groups = _anchors(own.astype(float))
        if len(groups) == 1:
            return self.add(sums, len(rows), radius, (-1, -1), rows)
        return self._join([self.grow(points, rows[g]) for g in groups])

    def _join(self, balls: list[int]) -> int:
        """One ball over ``balls``: the two that fit into the smallest ball are joined until one is left."""
        mean, radius = np.array([self.mean[b] for b in balls]), np.array([self.radius[b] for b in balls])
        width = np.sqrt(((mean[:, None] - mean) ** 2).sum(2)) + radius[:, None] + radius
        np.fill_diagonal(width, np.inf)
        for _ in range(len(balls) - 1):
            i, j = divmod(int(width.argmin()), len(balls))
            a, b = balls[i], balls[j]
            sums, size = self.sums[a] + self.sums[b], self.size[a] + self.size[b]
            reach = max(float(np.sqrt(((sums / size - self.mean[c]) ** 2).sum())) + self.radius[c] for c in (a, b))
            balls[i] = self.add(sums, size, reach, (a, b), None)
            mean[i], radius[i], radius[j] = self.mean[balls[i]], reach, np.inf
            width[j] = width[:, j] = np.inf
            width[i] = width[:, i] = np.sqrt(((mean - mean[i]) ** 2).sum(1)) + radius + reach
            width[i, i] = np.inf
        return balls[i]


def plant(vectors: np.ndarray, parts: int) -> Trees:
    """The trees of a block of vectors of whole numbers."""
    cut = vectors.reshape(len(vectors), parts, -1)
    grove = _Grove()
    roots = [grove.grow(cut[:, p], np.arange(len(vectors))) for p in range(parts)]
    first, order, placed = np.zeros(len(grove.size), int), [], 0
    for part, root in enumerate(roots):
        below = [root]
        while below:
            ball = below.pop()
            first[ball] = placed
            if grove.rows[ball] is None:
                below += grove.halves[ball]
            else:
                order.append((part, grove.rows[ball]))
                placed += grove.size[ball]
    halves = np.array(grove.halves)
    return Trees(np.concatenate([cut[rows, part] for part, rows in order]), np.concatenate([rows for _, rows in order]),
                 first, np.array(grove.size), halves[:, 0], halves[:, 1], np.array(grove.sums), np.array(grove.radius),
                 np.array(roots))


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _first_lowest(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Where the lowest value of each group stands first."""
    at = np.flatnonzero(values == np.repeat(np.minimum.reduceat(values, starts), sizes))
    return at[np.searchsorted(at, starts)]


def nearest(trees: Trees, books: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Wholly owned balls with their entries, then all other points with theirs.

    ``books`` holds the entries of each part position; entries are numbered throughout.
    """
    parts, entries, length = books.shape
    flat = books.reshape(-1, length)
    # An entry equal to an earlier one is nearest to nothing.
    lists = [part * entries + np.sort(np.unique(books[part], axis=0, return_index=True)[1]) for part in range(parts)]
    balls, sizes, listed = trees.roots, np.array([len(c) for c in lists]), np.concatenate(lists)
    owned, points = [], []
    while len(balls):
        starts, group = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(balls)), sizes)
        mean = (trees.sums[balls] / trees.size[balls, None])[group]
        far = ((mean - flat[listed]) ** 2).sum(1)
        best = _first_lowest(far, starts, sizes)[group]
        # A point of the ball can be this much nearer to an entry than the ball's mean is, compared with the best entry.
        gain = 2 * trees.radius[balls][group] * np.sqrt(((flat[listed] - flat[listed[best]]) ** 2).sum(1))
        stays = far - far[best] <= gain + 1e-9 * (1 + far + gain)
        listed, sizes = listed[stays], np.bincount(group[stays], minlength=len(balls))
        starts = np.cumsum(sizes) - sizes
        one, leaf = sizes == 1, (sizes > 1) & (trees.left[balls] < 0)
        owned.append((balls[one], listed[starts[one]]))
        points += _compare(trees, flat, balls[leaf], starts[leaf], sizes[leaf], listed)
        inner = ~one & ~leaf
        listed = np.tile(listed[_ranges(starts[inner], sizes[inner])], 2)
        sizes, balls = np.tile(sizes[inner], 2), np.concatenate([trees.left[balls[inner]], trees.right[balls[inner]]])
    none = np.zeros(0, int)
    return *map(np.concatenate, zip(*owned)), *map(np.concatenate, zip((none, none), *points))


def _compare(trees: Trees, flat: np.ndarray, balls: np.ndarray, starts: np.ndarray, sizes: np.ndarray,
             listed: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The points of leaves with their nearest entries, by exact distances to all entries on the leaf's list."""
    at = _ranges(trees.first[balls], trees.size[balls])
    starts, sizes = np.repeat(starts, trees.size[balls]), np.repeat(sizes, trees.size[balls])
    portion = np.cumsum(sizes) // AT_ONCE
    for some in np.split(np.arange(len(at)), np.flatnonzero(np.diff(portion)) + 1) if len(at) else ():
        rivals = listed[_ranges(starts[some], sizes[some])]
        far = ((np.repeat(trees.points[at[some]], sizes[some], axis=0) - flat[rivals]) ** 2).sum(1)
        yield at[some], rivals[_first_lowest(far, np.cumsum(sizes[some]) - sizes[some], sizes[some])]


def _whole(embedding: pd.Series, parts: int, scale: int) -> np.ndarray:
    """Vectors as whole numbers: each component times ``scale``, rounded down."""
    lengths = set(map(len, embedding))
    if len(lengths) > 1 or min(lengths) % parts or not min(lengths):
        raise ValueError(f"vectors need one length that {parts} divides, not {sorted(lengths)[:5]}")
    scaled = np.floor(np.stack(embedding.to_numpy()).astype(float) * scale)
    if 4 * np.abs(scaled).max() ** 2 * scaled.shape[1] >= 2 ** 62:
        raise ValueError("vectors have components too large for 64-bit distances")
    return scaled.astype(np.int64)


def _read(row: pd.Series, length: int) -> Trees:
    kept = [np.asarray(row[name]) for name in Trees._fields]
    return Trees(*(k.reshape(-1, length) if n in ("points", "sums") else k for n, k in zip(Trees._fields, kept)))


def compress_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2,
                     scale: int = 256) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, label, code, error`` of each vector, and the codebooks by part, entry and place.

    ``code`` has one byte for each part, ``error`` is the squared distance
    between the scaled vector and what its code stands for. At most 256 entries.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    kept = vectors.select("vec_id", "label", "embedding").filter(F.col("embedding").isNotNull() & ~bad)
    seeds = kept.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).select("embedding").toPandas()
    types = {c: kept.schema[c].dataType.simpleString() for c in ("vec_id", "label")}
    if seeds.empty:
        return kept.selectExpr("vec_id", "label", "binary('') code", "0L error").limit(0), np.zeros((parts, 0, 0), np.int64)
    books = _whole(seeds["embedding"], parts, scale).reshape(len(seeds), parts, -1).transpose(1, 0, 2)
    length = books.shape[2]

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                block = batch.iloc[start:start + BLOCK]
                trees = plant(_whole(block["embedding"], parts, scale), parts)
                yield pd.DataFrame([[block["vec_id"].tolist(), block["label"].tolist(), *map(np.ravel, trees)]],
                                   columns=["vec_id", "label", *Trees._fields])

    # Ids and labels travel as text, because pandas would turn whole numbers beside NULL into fractions.
    named = kept.select(*[F.col(c).cast("string") for c in types], "embedding")
    trees = stored(named.mapInPandas(blocks, f"vec_id array<string>, label array<string>, {TREE_COLUMNS}"), "vector_trees")

    def totals(books: np.ndarray):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            found = np.zeros((books.shape[0] * books.shape[1], length + 1), np.int64)
            for batch in batches:
                for _, row in batch.iterrows():
                    tree = _read(row, length)
                    balls, owner, points, entry = nearest(tree, books)
                    np.add.at(found, owner, np.column_stack([tree.sums[balls], tree.size[balls]]))
                    np.add.at(found, entry, np.column_stack([tree.points[points], np.ones(len(points), np.int64)]))
            yield pd.DataFrame({"place": np.arange(found.size), "total": found.ravel()})
        return run

    for _ in range(rounds):
        sums = trees.select(*Trees._fields).mapInPandas(totals(books), "place int, total bigint")
        sums = sums.groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").toPandas()["total"]
        sums = sums.to_numpy(np.int64).reshape(*books.shape[:2], length + 1)
        used = sums[..., -1:] > 0
        books = np.where(used, sums[..., :-1] // np.where(used, sums[..., -1:], 1), books)

    def codes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, row in batch.iterrows():
                tree = _read(row, length)
                balls, owner, points, entry = nearest(tree, books)
                chosen = np.zeros(len(tree.points), int)
                chosen[_ranges(tree.first[balls], tree.size[balls])] = np.repeat(owner, tree.size[balls])
                chosen[points] = entry
                far = ((tree.points - books.reshape(-1, length)[chosen]) ** 2).sum(1)
                part, index = np.divmod(chosen, books.shape[1])
                code, error = np.zeros((len(row["vec_id"]), parts), np.uint8), np.zeros((len(row["vec_id"]), parts), np.int64)
                code[tree.vector, part], error[tree.vector, part] = index, far
                yield pd.DataFrame({"vec_id": row["vec_id"], "label": row["label"], "code": [c.tobytes() for c in code],
                                    "error": error.sum(1)})

    coded = trees.mapInPandas(codes, "vec_id string, label string, code binary, error bigint")
    return coded.select(*[F.col(c).cast(t) for c, t in types.items()], "code", "error"), books
