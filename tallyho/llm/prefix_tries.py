"""A trie of conversations: which openings they share, and what sharing them would save.

Each distinct sequence of turns is handled once, with the number of conversations that have it.
Sequences are sorted and dealt to shards as ranges, so a shard holds the subtrees of neighbouring
prefixes, and an opening that a third of all conversations share is divided like any other. A shard
packs its trie into a double array over the digits of dense turn ids: the child of state ``s`` by
digit ``c`` is ``base[s] + c``, and ``check`` there names ``s``. As digits are small, the children of
a state lie close together, and the arrays stay in proportion to the turns. Walking all sequences
through it gives the nodes and their sums. Only nodes on the path along a shard's border have parts in other shards; these few
upper nodes are merged globally. How much of its first path a shard shares with the shard before
tells which nodes to count there, so sums over subtrees simply add up.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyho.llm.components import Steps
from tallyho.llm.words import mix
from tallyho.session import ship_package

#: Turns of distinct sequences in a shard, on average.
SHARD_TURNS = 500_000
#: Conversations, by id, whose ids travel as one text to the digest of their node.
_ID_BITS = 12
#: Bits of a turn id that one step through a double array takes.
_DIGIT_BITS = 8

_STEP = np.uint64(0xD1342543DE82EF95)
_SEEDS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))
_NODES = "a bigint, b bigint, parent_a bigint, parent_b bigint, depth bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string, shared boolean"


def ordered_turns(rows: DataFrame) -> DataFrame:
    """``conv_id, turns`` from rows of ``conv_id, turn, role, text``.

    Turns are ordered by ``turn``, null first, and ties by role and text. A null role or text
    becomes empty. A conversation is one array, so it must fit into a task.
    """
    text = {k: F.coalesce(F.col(k).cast("string"), F.lit("")).alias(k) for k in ("role", "text")}
    turns = F.array_sort(F.collect_list(F.struct(F.col("turn").isNotNull().alias("known"), F.coalesce("turn", F.lit(0)).alias("turn"), *text.values())))
    return rows.groupBy("conv_id").agg(turns.alias("turns")).select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


class DoubleArray:
    """A trie as two arrays; state 0 is the root, and ``check`` is -1 where a place is free."""

    def __init__(self):
        self.base, self.check = np.zeros(1024, np.int64), np.full(1024, -1, np.int64)
        self.check[0] = 0
        self.first_free = self.end = 1

    def _reach(self, size: int) -> None:
        self.end = max(self.end, size)
        if size > len(self.base):
            more = max(size, 2 * len(self.base)) - len(self.base)
            self.base = np.append(self.base, np.zeros(more, np.int64))
            self.check = np.append(self.check, np.full(more, -1, np.int64))

    def _free(self, n: int) -> np.ndarray:
        """The first ``n`` free places."""
        size = 2 * n + 64
        while True:
            self._reach(self.first_free + size)
            free = np.flatnonzero(self.check[self.first_free : self.first_free + size] < 0)
            if len(free) >= n:
                self.first_free += int(free[0])
                return free[:n] - free[0] + self.first_free
            size *= 2

    def add_children(self, parents: np.ndarray, turns: np.ndarray) -> None:
        """Make room for the children of states that have none yet; sorted by parent, then turn."""
        first = np.flatnonzero(np.append(True, np.diff(parents) != 0))
        many = np.diff(np.append(first, len(parents)))
        for at, n in zip(first[many > 1].tolist(), many[many > 1].tolist()):
            steps = turns[at : at + n] - turns[at]
            tried = self._free(16)
            self._reach(int(tried[-1] + steps[-1]) + 1)
            fits = (self.check[tried[:, None] + steps] < 0).all(axis=1)
            place = int(tried[fits.argmax()]) if fits.any() else self.end
            self._reach(place + int(steps[-1]) + 1)
            self.base[parents[at]] = place - turns[at]
            self.check[place + steps] = parents[at]
        alone = first[many == 1]
        if len(alone):
            places = self._free(len(alone))
            self.base[parents[alone]] = places - turns[alone]
            self.check[places] = parents[alone]

    def step(self, states: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The child of each state by a turn; -1 where there is none."""
        to = self.base[states] + turns
        inside = (to > 0) & (to < len(self.check))
        return np.where(inside & (self.check[np.where(inside, to, 0)] == states), to, -1)


def _dense(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Numbers from 0 for pairs of hashes, in their order."""
    order = np.lexsort((b, a))
    fresh = np.append(False, (np.diff(a[order]) != 0) | (np.diff(b[order]) != 0))[: len(order)]
    ids = np.empty(len(a), np.int64)
    ids[order] = np.cumsum(fresh)
    return ids


def build_trie(turns: np.ndarray, opens: np.ndarray, sizes: np.ndarray) -> tuple[DoubleArray, np.ndarray, np.ndarray]:
    """The trie of sorted distinct sequences, the state after each turn, and shared openings.

    Sequence ``k`` is ``turns[opens[k] : opens[k] + sizes[k]]``. The last array tells how many turns
    it shares with the sequence before it. A turn is as many steps as the largest has digits.
    """
    width = max(1, -(-int(turns.max(initial=0)).bit_length() // _DIGIT_BITS))
    digits = (turns[:, None] >> (_DIGIT_BITS * np.arange(width)[::-1])) & ((1 << _DIGIT_BITS) - 1)
    trie, states, shared = _build_steps(digits.ravel(), opens * width, sizes * width)
    return trie, states[width - 1 :: width], shared // width


def _build_steps(turns: np.ndarray, opens: np.ndarray, sizes: np.ndarray) -> tuple[DoubleArray, np.ndarray, np.ndarray]:
    """As ``build_trie``, with one step for each number."""
    trie, states, shared = DoubleArray(), np.zeros(len(turns), np.int64), np.zeros(len(sizes), np.int64)
    active, depth = np.flatnonzero(sizes > 0), 0
    while len(active):
        at = opens[active] + depth
        above = states[at - 1] if depth else np.zeros(len(active), np.int64)
        before = np.maximum(active - 1, 0)
        alike = (active > 0) & (shared[active] == depth) & (sizes[before] > depth)
        alike[alike] = turns[opens[before[alike]] + depth] == turns[at[alike]]
        shared[active[alike]] += 1
        trie.add_children(above[~alike], turns[at[~alike]])
        states[at] = trie.step(above, turns[at])
        depth += 1
        active = active[sizes[active] > depth]
    return trie, states, shared


def _node_sums(table: pa.Table) -> pa.Table:
    """The nodes of a shard with what its own sequences add to them."""
    paths = table["path"].combine_chunks()
    sizes = np.diff(paths.offsets.to_numpy())
    parts = paths.flatten()
    a, b, tokens = (parts.field(k).to_numpy(zero_copy_only=False) for k in range(3))
    turns = _dense(a, b)
    ends = np.cumsum(sizes)
    keys = [turns[e - n : e].astype(">u4").tobytes() for e, n in zip(ends.tolist(), sizes.tolist())]
    order = np.array(sorted(range(len(keys)), key=keys.__getitem__))
    sizes, n = sizes[order], len(order)
    opens = np.cumsum(sizes) - sizes
    taken = np.repeat((ends - np.diff(paths.offsets.to_numpy()))[order] - opens, sizes) + np.arange(sizes.sum())
    turns, a, b, tokens = turns[taken], a[taken], b[taken], tokens[taken]
    copies, convs = table["n"].to_numpy()[order], table["conv_id"].to_numpy()[order]
    trie, states, shared = build_trie(turns, opens, sizes)
    before, after = table["before"][0].as_py(), table["after"][0].as_py()
    if before is not None:
        shared[0] = before
    # One entry for every sequence and depth, the root included.
    starts = opens + np.arange(n)
    owner = np.repeat(np.arange(n), sizes + 1)
    depth = np.arange(len(owner)) - starts[owner]
    inner = depth > 0
    state, length = np.zeros(len(owner), np.int64), np.zeros(len(owner), np.int64)
    state[inner], length[inner] = states, tokens
    fresh = depth > shared[owner]
    saved = np.append(0, np.cumsum((copies[owner] - fresh) * length))
    saved = saved[(starts + sizes + 1)[owner]] - saved[:-1]
    follows = np.append(shared[1:], -1 if after is None else after)
    leaf = follows < sizes
    total = {k: np.zeros(trie.end, np.int64) for k in ("n_convs", "n_children", "n_leaves", "saved_tokens", "depth", "parent")}
    np.add.at(total["n_convs"], state, copies[owner])
    np.add.at(total["n_leaves"], state, leaf[owner].astype(np.int64))
    np.add.at(total["saved_tokens"], state, saved)
    up = np.flatnonzero(inner)
    np.add.at(total["n_children"], state[up - 1], fresh[up].astype(np.int64))
    total["depth"][state], total["parent"][state[up]] = depth, state[up - 1]
    smallest = np.full(trie.end, np.iinfo(np.int64).max)
    np.minimum.at(smallest, state, convs[owner])
    border = np.zeros(trie.end, bool)
    if before is not None:
        border[state[: min(before, int(sizes[0])) + 1]] = True
    if after is not None:
        border[state[starts[-1] : starts[-1] + min(after, int(sizes[-1])) + 1]] = True
    names = _prefix_hashes(state, depth, inner, (a, b), trie.end)
    digests = np.full(trie.end, None, object)
    digests[state[starts + sizes]] = np.array(table["ends_sha256"].to_pylist(), object)[order]
    node = np.unique(state)
    parent = total["parent"][node]
    top = node == 0
    columns = [
        *(v[node] for v in names), *(pa.array(v[parent], mask=top) for v in names), total["depth"][node], smallest[node], pa.array(smallest[parent], mask=top),
        *(total[k][node] for k in ("n_convs", "n_children", "n_leaves", "saved_tokens")), pa.array(digests[node], pa.string()), border[node],
    ]
    return pa.Table.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=[k.split()[0] for k in _NODES.split(", ")])


def _prefix_hashes(state, depth, inner, turn_hashes, size: int) -> list[np.ndarray]:
    """Two hashes of the turns that lead to each state, the same in every shard."""
    order = np.argsort(depth, kind="stable")
    cuts = np.flatnonzero(np.diff(depth[order])) + 1
    found = []
    for seed, hashes in zip(_SEEDS, turn_hashes):
        own, name = np.zeros(len(state), np.uint64), np.zeros(size, np.uint64)
        own[inner], name[0] = hashes.view(np.uint64), seed
        for at in np.split(order, cuts)[1:]:
            name[state[at]] = mix(name[state[at - 1]] * _STEP + own[at])
        found.append(name.view(np.int64))
    return found


def _digests(batches):
    """Number, smallest id and digest of all ids of each sequence, from texts of ids in order."""
    schema = pa.schema([("conv_id", pa.int64()), ("n", pa.int64()), ("ends_sha256", pa.string())])
    key, n, smallest, digest = None, 0, None, None
    for batch in batches:
        done = []
        for a, b, many, conv_id, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if (a, b) == key:
                digest.update(b",")
            else:
                if key:
                    done.append((smallest, n, digest.hexdigest()))
                key, n, smallest, digest = (a, b), 0, conv_id, hashlib.sha256()
            digest.update(ids.encode())
            n += many
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*done), schema)], schema=schema)
    if key:
        yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip((smallest, n, digest.hexdigest()), schema)], schema=schema)


def _distinct_sequences(convs: DataFrame, steps: Steps) -> DataFrame:
    """``conv_id, n, ends_sha256, path`` of each distinct sequence; ``path`` holds turns as hashes."""
    path = F.transform("turns", lambda t: F.struct(F.xxhash64(t["role"], t["text"]).alias("a"), F.xxhash64(F.lit("turn"), t["role"], t["text"]).alias("b"), F.char_length(t["text"]).cast("bigint").alias("size")))
    paths = convs.select(F.col("conv_id").cast("bigint").alias("conv_id"), path.alias("path"))
    paths = steps.store(paths.withColumns({"a": F.xxhash64("path"), "b": F.xxhash64(F.lit("path"), "path")}))
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    some = paths.groupBy("a", "b", F.shiftright("conv_id", _ID_BITS).alias("range")).agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("conv_id"), ids.alias("ids"))
    ordered = some.repartition("a", "b").sortWithinPartitions("a", "b", "range").select("a", "b", "n", "conv_id", "ids")
    return ordered.mapInArrow(_digests, "conv_id bigint, n bigint, ends_sha256 string").join(paths.select("conv_id", "path"), "conv_id")


def prefix_nodes(convs: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for each node of the trie of all conversations ``conv_id, turns``.

    ``conv_id`` must be unique; ``turns`` is an array of structs with ``role`` and ``text``, neither
    null (see ``ordered_turns``), and may be empty. A node is a distinct sequence of first turns; the
    root has none. Members are the conversations that start with it. Columns:

    * ``conv_id, depth``: the smallest member and the number of turns, which name the node,
    * ``parent_conv_id``: the smallest member of the node one turn up; null at the root,
    * ``n_convs, n_children, n_leaves``: members, nodes one turn further, childless nodes below,
    * ``saved_tokens``: code points not stored again if each node below, itself included, is kept once,
    * ``ends_sha256``: SHA-256 of the ids of members without further turns, ascending, comma-joined.

    An empty table has no nodes. Other columns are ignored.
    """
    spark = convs.sparkSession
    ship_package(spark)
    steps = Steps(spark, "tries")
    sequences = steps.store(_distinct_sequences(convs, steps))
    total = sequences.agg(F.sum(F.size("path"))).first()[0] or 0
    ranges = sequences.repartitionByRange(total // shard_turns + 1, "path").withColumn("shard", F.spark_partition_id())
    shards = steps.store(ranges)
    edges = steps.store(shards.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last")))
    # One small row for each shard; empty shards have none.
    lined_up = edges.select("shard", F.lag("shard").over(Window.orderBy("shard")).alias("previous"))
    last = edges.select(F.col("shard").alias("previous"), "last")
    differ = F.array_position(F.zip_with("first", "last", lambda x, y: x.eqNullSafe(y)), False)
    borders = steps.store(lined_up.join(edges.select("shard", "first"), "shard").join(last, "previous").select("shard", "previous", (differ - 1).alias("common")))
    rows = shards.join(F.broadcast(borders.select("shard", F.col("common").alias("before"))), "shard", "left")
    rows = rows.join(F.broadcast(borders.select(F.col("previous").alias("shard"), F.col("common").alias("after"))), "shard", "left")
    nodes = steps.store(rows.groupBy("shard").applyInArrow(_node_sums, _NODES))
    sums = [F.sum(k).alias(k) for k in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    upper = nodes.where("shared").groupBy("a", "b", "parent_a", "parent_b", "depth").agg(F.min("conv_id").alias("conv_id"), *sums, F.max("ends_sha256").alias("ends_sha256"))
    upper = steps.store(upper)
    every = nodes.where("not shared").drop("shared").unionByName(upper, allowMissingColumns=True)
    parents = upper.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("merged"))
    return every.join(parents, ["parent_a", "parent_b"], "left").select(
        "conv_id", "depth", F.coalesce("merged", "parent_conv_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
