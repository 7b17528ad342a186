"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilwork.llm.components import connected_components
from veilwork.llm.text import KEY, growing, stored, with_key

#: Words of a shingle and bits in which linked fingerprints may differ.
SHINGLE, MAX_BITS = 3, 3
#: Fingerprints that are compared in one place. Larger groups are split by more of their bits.
GROUP = 4096


def simhash(text: str | None, shingle: int = SHINGLE) -> int:
    """The 64-bit SimHash of one text, from XXH64 (seed 42) of its word shingles; 0 without words."""
    said = (text or "").encode("utf-8", "replace").lower().split()
    if not said:
        return 0
    joined = b" ".join(said)
    ends = list(accumulate(len(w) + 1 for w in said))
    starts = [0, *ends[:-1]]
    reach = min(shingle, len(said)) - 1
    digest = xxhash.xxh64_intdigest
    total, ones = len(said) - reach, np.zeros(64, np.int64)
    for at in range(0, total, 1 << 16):  # bounds the memory of very long texts
        to = min(total, at + (1 << 16))
        found = np.array([digest(joined[a:b - 1], 42) for a, b in zip(starts[at:to], ends[at + reach:to + reach])], "<u8")
        ones += np.unpackbits(found.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id, _key, fingerprint`` (a signed 64-bit number) of every document."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle) for t in texts], np.uint64).view(np.int64))

    return with_key(docs).select("doc_id", KEY, of("text").alias("fingerprint"))


def ring_masks(max_bits: int) -> list[int]:
    """Bit masks such that fingerprints within ``max_bits`` are equal under at least one of them.

    The 64 bits form a ring of 8 segments. If two fingerprints differ in k bits,
    then from some segment on, every chain of n segments differs in at most
    n * k / 8 bits. So the first segments of that chain are equal, as long as this
    is below 1, and of the next ones, as long as it is below 2, all but one are.
    """
    equal, nearly = -(-8 // max_bits) - 1, min(8, -(-16 // max_bits) - 1)
    segment = lambda i: 0xFF << (8 * (i % 8))
    return sorted({sum(segment(start + i) for i in range(nearly) if i != free)
                   for start in range(8) for free in range(equal, nearly)})


def split_masks(max_bits: int) -> list[int]:
    """Masks with the same promise that leave only 4 bits free for each differing bit, for groups beyond GROUP."""
    every = (1 << 64) - 1
    return [every ^ sum(0xF << (4 * i) for i in free) for free in combinations(range(16), max_bits)]


def _keys(masks: list[int]) -> Column:
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.explode(F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)]))


def _forest(values: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links within ``max_bits`` that join whatever is connected in ``values``, one fewer than its members."""
    left = np.unique(values.view(np.uint64))
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            here = queue.pop()
            near = np.bitwise_count(left ^ here) <= max_bits
            queue.extend(left[near])
            yield from zip([int(here.view(np.int64))] * near.sum(), left[near].view(np.int64).tolist())
            left = left[~near]


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges ``u, v`` between fingerprints that connect all those within ``max_bits`` of each other.

    ``prints`` has distinct fingerprints. Only those equal under a mask are
    compared. Groups of more than GROUP are keyed again with finer masks, under
    which at most 16 ** max_bits different fingerprints are equal.
    """
    if not 1 <= max_bits <= 3:
        raise ValueError("max_bits must be 1, 2 or 3")

    @F.pandas_udf("array<struct<u:long,v:long>>")
    def forest(groups: pd.Series) -> pd.Series:
        return groups.map(lambda g: [{"u": u, "v": v} for u, v in _forest(np.asarray(g, np.int64), max_bits)])

    def compared(keyed: DataFrame) -> DataFrame:
        groups = keyed.groupBy("key").agg(F.collect_list("fingerprint").alias("g")).filter(F.size("g") > 1)
        return groups.select(F.explode(forest("g")).alias("e")).select("e.u", "e.v")

    keyed = prints.select("fingerprint", _keys(ring_masks(max_bits)).alias("key"))
    shared = stored(keyed.groupBy("key").count().filter("count > 1"), "shared_keys")
    small = compared(keyed.join(shared.filter(F.col("count") <= GROUP), "key", "left_semi"))
    crowded = stored(keyed.join(shared.filter(F.col("count") > GROUP), "key", "left_semi").select("fingerprint").distinct(),
                     "crowded")
    large = compared(crowded.select("fingerprint", _keys(split_masks(max_bits)).alias("key")))
    return small.unionByName(large)


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, _key, fingerprint, component_id`` of every document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` that links lead to. Equal
    fingerprints are one node, so a group of copies of any size costs one.
    NULL, empty and blank texts have fingerprint 0 and are linked like any other;
    repeated rows are copies. A group without any ``doc_id`` has a NULL id.
    """
    prints = stored(fingerprints(docs, shingle), "simhash")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "simhash_nodes")
    groups = connected_components(link_fingerprints(nodes, max_bits))
    grouped = nodes.join(groups, nodes.fingerprint == groups.node, "left").withColumn(
        "component", F.coalesce("component", "fingerprint")).select("fingerprint", "component", "first")
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = stored(grouped.join(smallest, "component").select("fingerprint", "component_id", "component"), "simhash_groups")
    return prints.join(named, "fingerprint").select("doc_id", KEY, "fingerprint", "component_id", "component")


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each group of near_duplicates(): that with the smallest ``doc_id``."""
    found = near_duplicates(docs, shingle, max_bits)
    # A NULL doc_id comes last; equal rows share their key, so only one of them is kept below.
    order = F.struct(F.isnull("doc_id"), "doc_id", KEY)
    kept = found.groupBy("component").agg(F.min(order).alias("_first"), F.count("*").alias("_n"))
    kept = stored(kept.select(F.col(f"_first.{KEY}").alias(KEY)), "simhash_kept")
    repeated = stored(found.groupBy(KEY).count().filter("count > 1").select(KEY), "repeated_rows")
    mine = with_key(docs).join(growing(kept), KEY, "left_semi")
    once = mine.join(growing(repeated), KEY, "left_anti")
    return once.unionByName(mine.join(growing(repeated), KEY, "left_semi").dropDuplicates([KEY])).select(*docs.columns)
