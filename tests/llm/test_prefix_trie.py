"""The tree of conversation prefixes against a dictionary of all prefixes."""

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabforge.llm.prefix_trie import prefix_nodes, sort_sequences

SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force(rows, names=()):
    talks = {c: [] for c in names}
    for conv, turn, role, text in sorted(
            rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        talks.setdefault(conv, []).append((role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in sorted(talks.items()):
        ends[tuple(turns)].append(conv)
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    found = set()
    for node, inside in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n and m for m in members)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        found.add((inside[0], len(node), members[node[:-1]][0] if node else None, len(inside),
                   len(children), len(leaves), saved,
                   sha256(",".join(map(str, ends.get(node, []))).encode()).hexdigest()))
    return found


def made_up_turns(seed, n=90):
    rng = random.Random(seed)
    rows = []
    for conv in range(n):
        turns = [(rng.choice(["user", "assistant", None]), rng.choice(["a", "é", "long text", "", None]))
                 for _ in range(rng.choice([0, 1, 2, 3, 20]))]
        if conv % 3 == 0:  # a group that shares a long start, and copies
            turns = [("user", "x")] * 18 + turns[:conv % 4]
        rows += [(conv, i or None, *t) for i, t in enumerate(turns)]
    return rows


@pytest.mark.parametrize("partitions", [1, 7])
def test_nodes_equal_brute_force(spark, partitions):
    rows = made_up_turns(1)
    turns = spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit("own") for c in ("keys", "n")})
    names = spark.createDataFrame([(i,) for i in range(-3, 90)], "conv_id long")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = prefix_nodes(turns, names, shard_turns=10_000_000).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    want = brute_force(rows, range(-3, 90))
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_many_small_shards(spark):
    rows = made_up_turns(2, 60)
    got = prefix_nodes(spark.createDataFrame(rows, SCHEMA), shard_turns=15).collect()
    assert {tuple(r) for r in got} == brute_force(rows)


def test_odd_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_nodes(none).count() == 0
    only = prefix_nodes(none, spark.createDataFrame([(4,), (2,), (None,), (4,)], "conv_id long"))
    assert {tuple(r) for r in only.collect()} == brute_force([], [4, 2])
    rows = [(1, 0, "u", "a"), (1, 0, "u", "a"), (None, 0, "u", "a")]
    got = prefix_nodes(spark.createDataFrame(rows, SCHEMA))
    assert {tuple(r) for r in got.collect()} == brute_force(rows[:2])


def test_sequences_sort_like_tuples():
    rng = np.random.default_rng(1)
    talks = sorted({tuple(rng.integers(0, 2, rng.integers(0, 60))) for _ in range(300)}
                   | {(1,) * n for n in range(50)})
    mixed = [talks[i] for i in rng.permutation(len(talks))]
    order, shared = sort_sequences(np.concatenate([np.array(t, int) for t in mixed]),
                                   np.array([len(t) for t in mixed]))
    assert [mixed[i] for i in order] == talks
    for i in range(1, len(talks)):
        assert talks[i][:shared[i]] == talks[i - 1][:shared[i]]
        assert talks[i][:shared[i] + 1] != talks[i - 1][:shared[i] + 1]
