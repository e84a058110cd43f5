"""The trie of made-up conversations, against a table of all their openings."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from tallyho.llm import prefix_tries


def brute_force(convs):
    members = defaultdict(list)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    want = set()
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in below if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(map(str, sorted(c for c in ids if len(convs[c]) == len(node))))
        parent = min(members[node[:-1]]) if node else None
        want.add((min(ids), len(node), parent, len(ids), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return want


@pytest.mark.parametrize("shard_turns", [15, 500_000])
def test_against_all_openings(spark, shard_turns):
    # Made-up chat turns.
    pick = random.Random(12)
    turns = [("user", "hi"), ("assistant", "hi"), ("user", "ü" * 9), ("", ""), ("userh", "i")]
    convs = {k * 37: tuple(pick.choice(turns) for _ in range(pick.choice((0, 1, 1, 2, 3, 5)))) for k in range(150)}
    convs |= {9000 + k: tuple(turns[:3]) for k in range(60)} | {5: tuple(turns) * 8}
    rows = [(c, [{"role": r, "text": t} for r, t in v], "x", 1) for c, v in convs.items()]
    frame = spark.createDataFrame(rows, "conv_id bigint, turns array<struct<role string, text string>>, path string, n int")
    got = prefix_tries.prefix_nodes(frame, shard_turns).collect()
    want = brute_force(convs)
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_order_of_turns(spark):
    # Made-up chat turns with nulls, a tie and a repeated row.
    rows = [(1, 2, "b", "c"), (1, None, None, "first"), (1, 0, "a", None), (1, 2, "b", "a"), (1, 2, "b", "a"), (2, None, None, None)]
    got = prefix_tries.ordered_turns(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")).collect()
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in got} == {1: [("", "first"), ("a", ""), ("b", "a"), ("b", "a"), ("b", "c")], 2: [("", "")]}


def test_empty_table(spark):
    assert prefix_tries.prefix_nodes(spark.createDataFrame([], "conv_id bigint, turns array<struct<role string, text string>>")).collect() == []


def test_size_of_arrays_with_many_branches():
    # Every opening goes on with ten turns whose ids lie far apart.
    pick = np.random.default_rng(5)
    turns = np.concatenate([np.array([[k] * 10, np.sort(pick.choice(40_000, 10, replace=False))]).T.ravel() for k in range(4000)])
    sizes = np.full(len(turns) // 2, 2)
    trie, states, shared = prefix_tries.build_trie(turns, 2 * np.arange(len(sizes)), sizes)
    assert trie.end < 8 * len(turns)
    assert len(np.unique(states)) == 4000 + 40_000
    assert (shared == np.where(np.arange(len(sizes)) % 10, 1, 0)).all()
