"""The trie equals one built turn by turn, however conversations fall into shards."""

import hashlib
import random

import pytest

from veilwork.llm import trie


def build_plainly(turns, ids):
    chats = {i: [] for i in ids}
    for conv_id, turn, role, text in sorted(turns, key=lambda t: (t[1] is not None, t[1] or 0)):
        chats[conv_id].append((role or "", text or ""))
    nodes = {}
    for conv_id in sorted(chats):
        for depth in range(len(chats[conv_id]) + 1):
            nodes.setdefault(tuple(chats[conv_id][:depth]), []).append(conv_id)
    children = {n: [c for c in nodes if len(c) == len(n) + 1 and c[:len(n)] == n] for n in nodes}
    below = {n: [b for b in nodes if b[:len(n)] == n] for n in nodes}
    ends = lambda n: ",".join(str(c) for c in nodes[n] if len(chats[c]) == len(n))
    return sorted((members[0], len(n), nodes[n[:-1]][0] if n else -1, len(members), len(children[n]),
                   sum(not children[b] for b in below[n]),
                   sum((len(nodes[b]) - 1) * len(b[-1][1].encode()) for b in below[n] if b),
                   hashlib.sha256(ends(n).encode()).hexdigest()) for n, members in nodes.items())


@pytest.mark.parametrize("shard_size", [4096, 3])
def test_equal_to_plain_trie(spark, shard_size):
    draw = random.Random(2)
    turns = [(c, t, draw.choice(["user", None]), draw.choice(["a", "é", None]))
             for c in range(120) for t in [None, *range(1, draw.randrange(1, 6))]]
    turns += [(c, t, "user", "a common opening") for c in range(200, 240) for t in range(7)]  # copies of one conversation
    said = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(5)
    ids = [*range(120), *range(200, 240), 500, 501]
    found = trie.prefix_trie(said, spark.createDataFrame([(i,) for i in ids], "conv_id long"), shard_size)
    found = sorted(tuple(-1 if x is None else x for x in row) for row in found.collect())
    assert found == build_plainly(turns, ids)


def test_ties_other_columns_and_no_rows(spark):
    schema = "conv_id long, turn long, role string, text string, key string, shard int"
    rows = [(1, 0, "user", "a", "k", 1), (1, 0, "user", "b", "k", 1), (2, 0, "user", "b", "k", 1), (2, 0, "user", "a", "k", 1),
            (None, 0, "user", "a", "k", 1)]
    found = trie.prefix_trie(spark.createDataFrame(rows, schema)).select("conv_id", "depth", "n_convs").collect()
    assert sorted(map(tuple, found)) == [(1, 0, 2), (1, 1, 2), (1, 2, 2)]
    assert trie.prefix_trie(spark.createDataFrame([], schema)).collect() == []
