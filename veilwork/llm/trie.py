"""The prefix trie of a set of conversations: which openings they share, and what sharing them saves.

Conversations are cut into shards by ranges of ``conv_id``. A shard keeps, for
each position and turn, a bitmap of the conversations that have this turn there.
Walking down from the root, the bitmap of a prefix intersected with those of the
next position gives the prefixes one turn longer, their sizes and the
conversations that end there. Nodes of all shards are then added up by a key of
their turns, and sums over subtrees are taken within shards: each node counts in
the shard of its smallest member only, which also holds all nodes above it.

* Turns are ordered by ``turn``, NULL first; turns equal in it by a hash of their
  role and text. A NULL role or text is empty. Repeated rows are turns of their own.
* Texts may have any length, as only their hashes and sizes are shuffled. The hashes
  of one conversation have to fit into a task.
* Rows without a ``conv_id`` are ignored, and so are other columns.
* Without conversations there are no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilwork.llm.text import growing, stored

#: A shard also ends with the conversation that reaches this number of turns.
TURNS = 1 << 18
#: Rows that a range of conversations has on average. Each range is a task, cut into shards.
RANGE = 1 << 20

NODES = ("shard bigint, place int, last int, above int, key binary, depth int, first_id bigint, members bigint, inner boolean, "
         "n_bytes bigint, ends string")


def _grow(ids: list[int], turns: list[list[bytes]], sizes: list[list[int]]) -> Iterator[tuple]:
    """The nodes of a shard from the root down, each followed by those below it.

    A node has its place in this order, the place of the node above it, its key,
    depth, smallest member, number of members, whether turns follow, the bytes of
    its last text and the members that end there.
    """
    having: dict[tuple[int, bytes], int] = {}
    ending: dict[int, int] = {}
    for i, said in enumerate(turns):
        ending[len(said)] = ending.get(len(said), 0) | 1 << i
        for turn in enumerate(said):
            having[turn] = having.get(turn, 0) | 1 << i
    place, open_nodes = 0, [(-1, b"", 0, (1 << len(ids)) - 1)]
    while open_nodes:
        above, key, depth, members = open_nodes.pop()
        first = (members & -members).bit_length() - 1
        ends = members & ending.get(depth, 0)
        rest = members ^ ends
        yield (place, above, key, depth, ids[first], members.bit_count(), rest > 0, sizes[first][depth - 1] if depth else 0,
               ",".join(str(ids[i]) for i in _bits(ends)))
        while rest:
            turn = turns[(rest & -rest).bit_length() - 1][depth]
            same = members & having[depth, turn]
            open_nodes.append((place, hashlib.blake2b(key + turn, digest_size=16).digest(), depth + 1, same))
            rest ^= same
        place += 1


def _bits(bitmap: int) -> Iterator[int]:
    while bitmap:
        lowest = bitmap & -bitmap
        yield lowest.bit_length() - 1
        bitmap ^= lowest


def _shards(batches: Iterator[pd.DataFrame], shard_size: int) -> Iterator[pd.DataFrame]:
    """Nodes of each shard, from turns ordered by conversation and position."""
    rows = (row for batch in batches for row in zip(*[batch[c].tolist() for c in ("conv_id", "said", "n_bytes")]))
    ids, turns, sizes, n_turns = [], [], [], 0

    def shard() -> pd.DataFrame:
        nodes = pd.DataFrame(_grow(ids, turns, sizes), columns=["place", "above", "key", "depth", "first_id", "members", "inner",
                                                                "n_bytes", "ends"])
        # The nodes below one are those that follow it until one is not deeper.
        last, path = np.zeros(len(nodes), int), []
        for place, depth in enumerate(nodes["depth"].tolist()):
            for closed in path[depth:]:
                last[closed] = place - 1
            path[depth:] = [place]
        last[path] = len(nodes) - 1
        return nodes.assign(shard=ids[0], last=last)[[c.split()[0] for c in NODES.split(", ")]]

    for conv_id, said in groupby(rows, key=lambda row: row[0]):
        own = [(turn, size) for _, turn, size in said if turn is not None]
        ids.append(conv_id)
        turns.append([t for t, _ in own])
        sizes.append([s for _, s in own])
        n_turns += len(own)
        if len(ids) >= shard_size or n_turns >= TURNS:
            yield shard()
            ids, turns, sizes, n_turns = [], [], [], 0
    if ids:
        yield shard()


def _subtrees(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What each shard adds to its nodes: children, leaves, savings and, with its smallest member, the node above."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        for name, piece in batch.groupby("shard", sort=False):
            if held and held[0]["shard"].iloc[0] != name:
                yield _added(pd.concat(held, ignore_index=True))
                held = []
            held.append(piece)
    if held:
        yield _added(pd.concat(held, ignore_index=True))


def _added(shard: pd.DataFrame) -> pd.DataFrame:
    own = (shard["first_id"] == shard["conv_id"]).to_numpy()
    above, last = shard["above"].to_numpy(), shard["last"].to_numpy()
    below = lambda value: (total := np.append(0, np.cumsum(np.where(own, value, 0))))[last + 1] - total[:-1]
    conv_id = shard["conv_id"].to_numpy()
    return pd.DataFrame({
        "key": shard["key"], "n_children": np.bincount(above[own & (above >= 0)], minlength=len(shard)),
        "n_leaves": below(~shard["has_children"].to_numpy(bool)),
        "saved": below((shard["n_convs"] - 1).to_numpy() * shard["n_bytes"].to_numpy()),
        "parent": np.where(own & (above >= 0), conv_id[above], None)})


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One digest for each key, from rows ordered by key and shard. Lists of members are read piece by piece."""
    key = digest = None
    for batch in batches:
        done = []
        for now, ends in zip(batch["key"], batch["ends"]):
            if now != key:
                if digest is not None:
                    done.append((key, digest.hexdigest()))
                key, digest = now, hashlib.sha256(ends.encode())
            else:
                digest.update(f",{ends}".encode())
        yield pd.DataFrame(done, columns=["key", "ends_sha256"])
    if digest is not None:
        yield pd.DataFrame([(key, digest.hexdigest())], columns=["key", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_size: int = 4096) -> DataFrame:
    """One row for each distinct opening of the conversations in ``turns`` (conv_id, turn, role, text).

    A node is named by its smallest member, ``conv_id``, and its ``depth`` in
    turns; depth 0 is the root. ``n_convs`` conversations begin with it,
    ``n_children`` nodes are one turn longer. In its subtree, itself included,
    ``n_leaves`` nodes have no longer ones, and ``saved_tokens`` is what storing
    each shared text once saves, in bytes of UTF-8. ``ends_sha256`` is the digest
    of the ids of those that end there, ascending and comma-joined.
    ``conversations`` (conv_id) may name conversations without turns. A shard has
    at most ``shard_size`` conversations, which doesn't change the result.
    """
    texts = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    said = F.unhex(F.concat(*[F.lpad(F.hex(F.xxhash64(F.lit(i), *texts)), 16, "0") for i in (0, 1)]))
    rows = turns.select("conv_id", "turn", said.alias("said"), F.octet_length(texts[1]).cast("long").alias("n_bytes"))
    if conversations is not None:
        silent = conversations.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit(None).cast("binary").alias("said"),
                                      F.lit(0).cast("long").alias("n_bytes"))
        rows = rows.unionByName(silent.distinct())
    rows = stored(rows.filter("conv_id is not null"), "turn_hashes")
    ranged = rows.repartitionByRange(rows.count() // RANGE + rows.sparkSession.sparkContext.defaultParallelism, "conv_id")
    ordered = ranged.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "said")
    nodes = stored(ordered.select("conv_id", "said", "n_bytes").mapInPandas(lambda rows: _shards(rows, shard_size), NODES), "trie_nodes")

    whole = nodes.groupBy("key").agg(F.min("first_id").alias("conv_id"), F.sum("members").alias("n_convs"),
                                     F.bool_or("inner").alias("has_children"), F.first("depth").cast("long").alias("depth"))
    whole = stored(whole, "trie_totals")
    within = nodes.drop("ends", "depth", "members", "inner").join(growing(whole.drop("depth")), "key")
    within = within.repartition("shard").sortWithinPartitions("shard", "place")
    added = within.mapInPandas(_subtrees, "key binary, n_children bigint, n_leaves bigint, saved bigint, parent bigint")
    added = added.groupBy("key").agg(*[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved")],
                                     F.max("parent").alias("parent_conv_id"))
    ended = nodes.filter("ends != ''").select("key", "shard", "ends").repartition("key").sortWithinPartitions("key", "shard")
    digests = ended.mapInPandas(_digests, "key binary, ends_sha256 string")
    return (whole.join(growing(added), "key").join(growing(digests), "key", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
