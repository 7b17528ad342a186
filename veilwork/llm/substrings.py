"""Remove long byte strings that occur more than once in a corpus."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilwork.llm.text import KEY, bind, growing, stored, with_key

#: Length of a repeated string in bytes, and how many grams it holds (a power of two); a gram is what is left of it.
LENGTH, GRAMS = 200, 128
#: Strings that start next to each other are decided together, in runs of fewer and fewer starts.
RUNS = (GRAMS, 32, 8, 1)
#: Texts are read in blocks of this many bytes, which bounds the memory of a task.
BLOCK = 1 << 15

_RANDOM = np.random.default_rng(20)
_BYTE = _RANDOM.integers(1, 1 << 63, 256, np.uint64)
_STEP = int(_RANDOM.integers(1, 1 << 62)) * 4 + 3


@lru_cache(1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    ups, downs = (np.full(BLOCK + 4 * LENGTH, x, np.uint64) for x in (_STEP, pow(_STEP, -1, 1 << 64)))
    ups[0] = downs[0] = 1
    return np.cumprod(ups, dtype=np.uint64), np.cumprod(downs, dtype=np.uint64)


@lru_cache(None)
def _scratch(name: str) -> np.ndarray:
    """An array that one step overwrites for block after block; fresh ones would take most of the time."""
    return np.empty(BLOCK + 8 * LENGTH, np.uint64)


def _mix(h: np.ndarray) -> np.ndarray:
    spare = _scratch("mix")[:len(h)]
    h ^= np.right_shift(h, np.uint64(32), out=spare)
    h *= np.uint64(0x9E3779B97F4A7C15)
    h ^= np.right_shift(h, np.uint64(29), out=spare)
    return h


class Hashed:
    """Hashes of any substring of a block of bytes, from one running sum. Only the latest block can be read."""

    def __init__(self, block: np.ndarray):
        self._up, down = _powers()
        terms = np.take(_BYTE, block, out=_scratch("terms")[:len(block)], mode="clip")
        terms *= down[:len(block)]
        self._sum = _scratch("sum")[:len(block) + 1]
        self._sum[0] = 0
        np.cumsum(terms, out=self._sum[1:])

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the strings from ``start`` to before ``end``."""
        return _mix((self._sum[end] - self._sum[start]) * self._up[start])

    def every(self, length: int) -> np.ndarray:
        """Hashes of all strings of ``length`` bytes."""
        h = np.subtract(self._sum[length:], self._sum[:-length], out=_scratch("every")[:len(self._sum) - length])
        h *= self._up[:len(h)]
        return _mix(h)


def _least(values: np.ndarray) -> np.ndarray:
    """The least of each GRAMS values in a row."""
    step, turn = 1, 0
    while step < GRAMS:
        values = np.minimum(values[:-step], values[step:], out=_scratch(f"least{turn}")[:len(values) - step])
        step, turn = step * 2, 1 - turn
    return values


def anchored_runs(text: bytes) -> dict[str, np.ndarray]:
    """The text's strings of LENGTH bytes, in runs that share an anchor.

    A string's anchor is the first of its grams with the least hash, so equal
    strings have equal anchors at equal places. A run has the anchor's hash
    (``core``), a hash of all its bytes (``hull``), the first place where a string
    with this anchor may start (``origin``, at times before the text), and its
    first and last start, counted from there (``low``, ``high``).
    """
    whole, found = np.frombuffer(text, np.uint8), []
    for start in range(0, len(whole) - LENGTH + 1, BLOCK):
        hashed = Hashed(whole[start:start + BLOCK + LENGTH - 1])
        grams = hashed.every(LENGTH - GRAMS + 1)
        ranked = np.bitwise_and(grams, np.uint64(0xFFFFFFFFFFFF0000), out=_scratch("ranked")[:len(grams)])
        ranked |= np.arange(len(grams), dtype=np.uint64)  # a block has fewer than 2**16 grams
        anchor = (_least(ranked) & np.uint64(0xFFFF)).astype(np.int64)
        turns = np.flatnonzero(np.diff(anchor))
        first, last = np.append(0, turns + 1), np.append(turns, len(anchor) - 1)
        at = anchor[first]
        origin = at - GRAMS + 1
        shape = ((first - origin) * GRAMS + last - origin).astype(np.uint64)
        hull = hashed.between(first, last + LENGTH) + shape * np.uint64(0xD6E8FEB86659FD93)
        found.append((grams[at].view(np.int64), hull.view(np.int64), origin + start, first - origin, last - origin))
    columns = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * 5
    return dict(zip(("core", "hull", "origin", "low", "high"), columns))


def _anchored_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), 500):
            some = batch.iloc[start:start + 500]
            found = [anchored_runs(t.encode()) for t in some["text"]]
            rows = {c: np.concatenate([x[c] for x in found]) for c in found[0]}
            yield pd.DataFrame({**rows, KEY: np.repeat(some[KEY].to_numpy(), [len(x["core"]) for x in found])})


def _shorter_runs(texts: DataFrame, runs: DataFrame, width: int) -> DataFrame:
    """``runs`` cut into runs of ``width`` starts, with new hashes.

    ``core`` is what all strings of a full run have in common, so strings of runs
    with different cores differ. ``hull`` is all that the run's strings cover.
    """
    by_text = runs.groupBy(KEY).agg(F.collect_list(F.struct("origin", "low", "high")).alias("runs"))
    covered = lambda raw: F.transform("runs", lambda r: F.struct(
        r.origin.alias("from"), r.low.alias("least"), r.high.alias("most"),
        F.substring(raw, r.origin + r.low + 1, r.high - r.low + LENGTH).alias("bytes")))
    pieces = texts.join(growing(by_text), KEY).select(KEY, F.inline(bind(F.col("text").cast("binary"), covered)))
    part = F.explode(F.sequence(F.expr(f"least div {width}"), F.expr(f"most div {width}"))).alias("part")
    pieces = pieces.select("*", part).withColumn("skip", (F.col("part") * width).cast("int"))
    low, high = F.greatest(F.col("least") - F.col("skip"), F.lit(0)), F.least(F.col("most") - F.col("skip"), F.lit(width - 1))
    pieces = pieces.withColumns({"low": low, "high": high, "before": F.col("skip") - F.col("least")})
    core = F.substring("bytes", F.col("before") + width, F.lit(LENGTH - width + 1))
    hull = F.substring("bytes", F.col("before") + F.col("low") + 1, F.col("high") - F.col("low") + LENGTH)
    return pieces.select(F.xxhash64(core).alias("core"), F.xxhash64("low", "high", hull).alias("hull"), KEY,
                         (F.col("from") + F.col("skip")).alias("origin"), "low", "high")


def _told_apart(runs: DataFrame, name: str) -> DataFrame:
    """``runs`` that may hold repeated strings: ``repeated`` if all are, ``open`` if shorter runs must tell.

    Runs of equal hulls repeat each other. If their core stands in other hulls
    too, one of them speaks for all in the comparison with those.
    """
    place = F.xxhash64(KEY, "origin")
    hulls = runs.groupBy("core", "hull").agg(F.count("*").alias("copies"), F.min(place).alias("speaker"))
    cores = runs.groupBy("core").agg((F.min("hull") != F.max("hull")).alias("mixed"), F.count("*").alias("all")).filter("all > 1")
    hulls = hulls.join(growing(cores.drop("all")), "core")
    told = runs.join(growing(hulls), ["core", "hull"]).select(
        KEY, "origin", "low", "high", (F.col("copies") > 1).alias("repeated"),
        (F.col("mixed") & (place == F.col("speaker"))).alias("open"))
    return stored(told.filter("repeated or open"), name)


def _cut(text: str, runs: list) -> dict:
    raw = text.encode()
    edge = np.zeros(len(raw) + 1, np.int64)
    if runs is not None and len(runs):
        first, last = np.array([(r["first"], r["last"]) for r in runs]).T
        np.add.at(edge, first, 1)
        np.add.at(edge, last + LENGTH, -1)
    gone = np.cumsum(edge[:-1]) > 0
    turns = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
    return {"kept": np.frombuffer(raw, np.uint8)[~gone].tobytes(), "starts": turns[::2].tolist(), "ends": turns[1::2].tolist()}


def cut_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` without bytes inside a string of LENGTH bytes that also starts anywhere else in the corpus.

    Adds ``kept`` (the bytes left) and ``starts`` and ``ends`` (the removed runs, in
    bytes of the text). Strings do not reach across documents; every copy goes.

    No suffixes are sorted. Each pass groups strings by more of their bytes and
    goes on only with what it can't decide. The first takes all strings around an
    anchor together, the gram of least hash, which equal strings share. Later ones
    take ever shorter runs of starts, down to single strings. A run whose bytes all
    stand elsewhere is repeated; one whose common bytes do not, is not. Groups are
    counted, never gathered.

    Two 64-bit hashes must agree. NULL and empty texts leave nothing; texts of any
    length are read in blocks; equal rows are copies of each other; an empty table
    gives an empty one. Columns of ``docs`` named like the added ones are replaced,
    others keep their values, but for names that begin with ``_``, which are reserved.
    """
    added = ("kept", "starts", "ends")
    keyed = with_key(docs.drop(*added)).withColumn("text", F.coalesce("text", F.lit("")))
    texts = keyed.select(KEY, "text").filter(F.octet_length("text") >= LENGTH)
    runs = texts.mapInPandas(_anchored_rows, f"core long, hull long, origin int, low int, high int, {KEY} long")
    shared = runs.groupBy("core").count().filter("count > 1").select("core")
    runs = stored(runs.join(growing(shared), "core", "left_semi"), "runs")
    told = [_told_apart(runs, "told_runs")]
    for width in RUNS[1:]:
        runs = stored(_shorter_runs(texts, told[-1].filter("open"), width), f"runs_of_{width}")
        told.append(_told_apart(runs, f"told_runs_of_{width}"))
    repeated = reduce(DataFrame.unionByName, [t.filter("repeated") for t in told]).groupBy(KEY).agg(F.collect_list(F.struct(
        (F.col("origin") + F.col("low")).alias("first"), (F.col("origin") + F.col("high")).alias("last"))).alias("_runs"))

    @F.pandas_udf("struct<kept:binary,starts:array<int>,ends:array<int>>")
    def left_over(text: pd.Series, runs: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_cut(*x) for x in zip(text, runs)], columns=list(added))

    out = keyed.join(growing(repeated), KEY, "left").withColumn("_cut", left_over("text", "_runs"))
    return out.select(*[c for c in docs.columns if c not in added], *[f"_cut.{c}" for c in added])
