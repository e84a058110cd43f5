"""Near-duplicate vectors by cosine, found with cover trees.

Equal vectors are gathered first. In a label of many vectors most have no partner at all; those that
may have one are found first, in groups that hold all their links, and only these go on.

The vectors of a label or group are dealt to the nearest of a few pivots of their
label; a vector near a border is also shown to the cells across it, so every close pair meets
in the cell of each member. A cell builds a cover tree, levels of centres with halving radii,
and walks it against itself: node pairs that are surely too far apart are dropped, those
surely close enough are counted whole, and only the others are compared vector by vector.

Where vectors lie so close together that borders are everywhere, fewer pivots are used. A cell
that is large even so is cut into blocks, and each pair of blocks is a task of its own.
"""

from __future__ import annotations

import hashlib
import zlib
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.llm.close_vectors import CellSearch, Groups, part_reach, parts_of, turned, visits
from tallyho.llm.components import Steps, components
from tallyho.session import ship_package
from tallyho.sources.tables import read_table

LEAST_COSINE = 0.98
#: Distinct vectors of a label above which those without a partner are left out first.
MANY_VECTORS = 20_000
#: Own vectors of a task that looks for partners, on average, and most that one may hold with its guests.
TASK_VECTORS, MOST_TASK_VECTORS = 300_000, 2_000_000
#: Vectors that show where to cut: of a label, and of all.
SAMPLE, WHOLE_SAMPLE = 2000, 50_000
#: Vectors of small groups that one task takes together, on average.
PILE_VECTORS = 2000
#: Vectors of a cell, on average, until the pivots reach their bound.
CELL_VECTORS = 1500
#: Most pivots over all labels; they are broadcast.
MOST_PIVOTS = 20_000
#: Bytes of vectors in a block, on average; a task holds two blocks at most.
BLOCK_BYTES = 16 << 20
#: Least distances between pivots of a label that are tried; the last leaves one pivot.
_APART = (0.0, 0.4, 0.8, 1.2, 3.0)
#: Vectors up to which a node is not split, and the fewest that its parts must hold on average.
LEAF, LEAST_PART = 256, 64
#: Cosines computed at once.
_PRODUCTS = 1 << 22
#: Room for rounding in bounds on distances.
_SLACK = 1e-7


@dataclass
class Node:
    """Vectors within ``radius`` of a centre."""

    centre: np.ndarray
    radius: float
    members: np.ndarray
    parts: list["Node"] = field(default_factory=list)


def cover_tree(vectors: np.ndarray, members: np.ndarray, radius: float = 2.0) -> Node:
    """Centres at half the radius cover a node's members; each member belongs to the first near one.

    Members that lie too far apart for that, as most vectors of many dimensions do, stay together:
    comparing them all at once is faster than walking a tree of single vectors.
    """
    centre = vectors[members[0]]
    node = Node(centre, float(np.sqrt(((vectors[members] - centre) ** 2).sum(axis=1).max())), members)
    while len(members) > LEAF and node.radius > 1e-6 and not node.parts:
        radius = min(radius, node.radius) / 2
        rest, groups = members, []
        while len(rest) and len(groups) * LEAST_PART <= len(members):
            near = ((vectors[rest] - vectors[rest[0]]) ** 2).sum(axis=1) <= radius**2
            groups.append(rest[near])
            rest = rest[~near]
        if len(rest):
            break
        if len(groups) > 1:
            node.parts = [cover_tree(vectors, g, radius) for g in groups]
    return node


def close_pairs(vectors: np.ndarray, least_cosine: float, blocks: list[np.ndarray]):
    """(members, members, same, close): pairs of one block with itself, or of two with each other.

    ``close`` tells which pairs are close, None that all are; every close pair is in one of them.
    With ``same`` the first side is part of the second, and pairs of a vector with itself are included.
    """
    reach = float(np.sqrt(2 - 2 * least_cosine))
    roots = [cover_tree(vectors, members) for members in blocks]
    work = [(roots[0], roots[-1])]
    while work:
        a, b = work.pop()
        gap = float(np.sqrt(((a.centre - b.centre) ** 2).sum()))
        if gap > a.radius + b.radius + reach + _SLACK:
            continue
        if gap + a.radius + b.radius < reach - _SLACK and (a is not b or 2 * a.radius < reach - _SLACK):
            yield a.members, b.members, a is b, None
        elif a is b and a.parts:
            work += [(p, q) for i, p in enumerate(a.parts) for q in a.parts[i:]]
        elif a.parts and (a.radius >= b.radius or not b.parts):
            work += [(p, b) for p in a.parts]
        elif b.parts:
            work += [(a, q) for q in b.parts]
        else:
            others = vectors[b.members].T
            for some in np.array_split(a.members, len(a.members) * len(b.members) // _PRODUCTS + 1):
                close = vectors[some] @ others >= least_cosine
                if close.any():
                    yield some, b.members, a is b, close


def _search(least_cosine: float):
    schema = pa.schema([("vec_id", pa.int64()), ("near", pa.int64()), ("to", pa.int64())])

    def search(table: pa.Table) -> pa.Table:
        ids, copies = table["vec_id"].to_numpy(), table["copies"].to_numpy()
        own, side = table["own"].to_numpy(), table["side"].to_numpy()
        blocks = [np.flatnonzero(side == k) for k in ((1, 2) if side.any() else (0,))]
        if not all(map(len, blocks)):
            return schema.empty_table()
        vectors = np.frombuffer(b"".join(table["unit"].to_pylist()), "<f8").reshape(len(ids), -1)
        near, groups = np.zeros(len(ids), np.int64), Groups(len(ids))
        for a, b, same, close in close_pairs(vectors, least_cosine, blocks):
            near[a] += copies[b].sum() if close is None else close @ copies[b]
            if not same:
                near[b] += copies[a].sum() if close is None else copies[a] @ close
            both = np.concatenate((a, b))
            if close is None:
                groups.link(both)
            elif (groups.label[both] != groups.label[both[0]]).any():
                for i in np.flatnonzero(close.sum(axis=1) > same):
                    groups.link(np.append(b[close[i]], a[i]))
        # One link to the least member keeps a group together.
        least = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(least, groups.label, ids)
        near, to = np.where(own, near, 0), least[groups.label]
        told = (near > 0) | (to != ids)
        return pa.Table.from_arrays([pa.array(ids[told]), pa.array(near[told]), pa.array(to[told])], schema=schema)

    def run(table: pa.Table) -> pa.Table:
        # Small groups share a task.
        table = table.sort_by("label")
        label = table["label"].combine_chunks()
        cuts = np.flatnonzero(pc.not_equal(label[1:], label[:-1]).to_numpy(zero_copy_only=False)) + 1
        return pa.concat_tables([search(table.slice(low, high - low)) for low, high in zip([0, *cuts], [*cuts, len(label)])])

    return run


def _reach(least_cosine: float) -> float:
    """How much farther than its nearest pivot a vector's links may have theirs."""
    return 2 * float(np.sqrt(2 - 2 * least_cosine)) + _SLACK


def choose_pivots(sample: np.ndarray, share: float, least_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Pivots out of a sample of a label's vectors, and the number of blocks for the cell of each.

    Of several distances between pivots, takes the one with the fewest pairs to compare, going by
    the cells in which the sample itself would be.
    """
    best = None
    for apart in _APART:
        rest, chosen = sample, []
        while apart and len(rest):
            chosen.append(rest[0])
            rest = rest[rest @ rest[0] < 1 - apart**2 / 2] if apart < 2 else rest[:0]
        pivots = np.stack(chosen) if apart else sample
        sizes = np.zeros(len(pivots))
        for at in range(0, len(sample), 256):
            gaps = np.sqrt(np.maximum(2 - 2 * sample[at : at + 256] @ pivots.T, 0))
            sizes += (gaps <= gaps.min(axis=1, keepdims=True) + _reach(least_cosine)).sum(axis=0)
        pairs = (sizes**2).sum()
        if best is None or pairs < best[0]:
            best = pairs, pivots, sizes
    _, pivots, sizes = best
    return pivots, np.ceil(sizes / share * sample.shape[1] * 8 / BLOCK_BYTES).astype(int).clip(1)


def _deal(pivots, piles: int, least_cosine: float):
    """Each vector to the cell of its nearest pivot, and as a guest to cells it may have links in.

    In a cell of several blocks it goes to every task that its block takes part in. ``side`` tells
    the two blocks of a task apart and is 0 for a block that meets itself. Groups too small for
    pivots are put on piles.
    """
    reach = _reach(least_cosine)

    def run(batches):
        for batch in batches:
            labels = batch.column(1).to_numpy(zero_copy_only=False)
            units = [np.frombuffer(u, "<f8") for u in batch.column(3).to_pylist()]
            rows, cells, own, tasks, sides = [], [], [], [], []
            for i, unit in enumerate(units):
                centres, blocks = pivots.value.get((labels[i], len(unit))) or (np.zeros((1, len(unit))), np.ones(1, int))
                gap = np.sqrt(((centres - unit) ** 2).sum(axis=1))
                at = np.flatnonzero(gap <= gap.min() + reach)
                nearest = gap.argmin()
                for cell in at.tolist():
                    n = int(blocks[cell])
                    block = zlib.crc32(unit) % n
                    rows += [i] * n
                    cells += [cell] * n
                    own += [cell == nearest] * n
                    tasks += [min(block, k) * n + max(block, k) for k in range(n)]
                    sides += [0 if k == block else 1 if block < k else 2 for k in range(n)]
            alone = [(label, len(unit)) in pivots.value for label, unit in zip(labels, units)]
            pile = [label if own_pile else str(zlib.crc32(label.encode()) % piles) for label, own_pile in zip(labels, alone)]
            taken = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*taken.columns, pa.array([len(units[i]) for i in rows], pa.int32()), pa.array(cells, pa.int32()), pa.array(own, pa.bool_()), pa.array(tasks, pa.int64()), pa.array(sides, pa.int32()), pa.array([pile[i] for i in rows], pa.string())], names=["vec_id", "label", "copies", "unit", "width", "cell", "own", "task", "side", "pile"])

    return run


def _directions(vectors: pa.Array):
    """``(rows, unit vectors)`` for each length; vectors that have no direction are left out."""
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    for width in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == width)
        v = vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
        top = np.abs(v).max(axis=1)
        usable = np.isfinite(top) & (top > 0)
        v = v[usable] / top[usable, None]
        yield rows[usable], v / np.sqrt((v * v).sum(axis=1, keepdims=True)) + 0.0


def _digests(batches):
    """A digest of each vector's direction in front of the row; null if it has none."""
    for batch in batches:
        digests = np.full(len(batch), None, object)
        for rows, units in _directions(batch.column("embedding")):
            digests[rows] = [hashlib.blake2b(u, digest_size=16).digest() for u in units]
        yield pa.RecordBatch.from_arrays([pa.array(digests, pa.binary()), *batch.columns], names=["digest", *batch.schema.names])


def _units(batches):
    """Unit vectors as bytes."""
    for batch in batches:
        for rows, units in _directions(batch.column("embedding")):
            taken = batch.select(["vec_id", "label", "copies"]).take(pa.array(rows))
            yield pa.RecordBatch.from_arrays([*taken.columns, pa.array([u.tobytes() for u in units], pa.binary())], names=["vec_id", "label", "copies", "unit"])


def _turned(batches):
    for batch in batches:
        for rows, units in _directions(batch.column("embedding")):
            yield pa.RecordBatch.from_arrays([batch.column("label").take(pa.array(rows)), pa.array([units.shape[1]] * len(rows), pa.int32()), pa.array([t.tobytes() for t in turned(units)], pa.binary())], names=["label", "width", "numbers"])


def _plan_cuts(sample: np.ndarray, n: int, width: int, reach: float) -> tuple[np.ndarray, int] | None:
    """Where to cut each number of a label's vectors, and how many cuts to make before the tasks.

    None if so many vectors lie in one place that a task would have to hold too many of them.
    """
    cuts = (np.median(sample, axis=0) / 32767).astype(np.float32)
    levels = int(np.ceil(np.log2(max(n / TASK_VECTORS, 1))))
    for part in parts_of(width):
        levels = min(levels, part.stop - part.start)
        cells = visits(sample[:, part], cuts[part], levels, part_reach(reach, width))[1]
        if np.bincount(cells).max() / len(sample) * n > MOST_TASK_VECTORS:
            return None
    return cuts, levels


def _deal_parts(plan, reach: float):
    """The parts of each vector to the cells they lie in or visit, packed by cell."""
    schema = pa.schema([("label", pa.string()), ("width", pa.int32()), ("part", pa.int32()), ("cell", pa.int64()), ("ids", pa.binary()), ("numbers", pa.binary()), ("left", pa.binary())])

    def run(batches):
        for batch in batches:
            ids, labels = batch.column("vec_id").to_numpy(zero_copy_only=False), batch.column("label").to_numpy(zero_copy_only=False)
            packs = []
            for rows, units in _directions(batch.column("embedding")):
                width, numbers = units.shape[1], turned(units)
                names, at = np.unique(labels[rows].astype(str), return_inverse=True)
                for k, label in enumerate(names.tolist()):
                    if (label, width) not in plan.value:
                        continue
                    cuts, levels = plan.value[label, width]
                    some = np.flatnonzero(at == k)
                    for p, part in enumerate(parts_of(width)):
                        row, cell, left = visits(numbers[some, part], cuts[part], levels, part_reach(reach, width))
                        order = np.argsort(cell, kind="stable")
                        for pack in np.split(order, np.flatnonzero(np.diff(cell[order])) + 1):
                            of = some[row[pack]]
                            packs.append({"label": label, "width": width, "part": p, "cell": int(cell[pack[0]]), "ids": ids[rows[of]].astype("<i8").tobytes(), "numbers": numbers[of, part].tobytes(), "left": left[pack].tobytes()})
            yield pa.RecordBatch.from_pylist(packs, schema=schema)

    return run


def _search_part(plan, reach: float):
    """Each vector of a cell that may have partners, with the least id of those linked to it."""

    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        label, width, p, _ = (k.as_py() for k in key)
        (cuts, levels), part = plan.value[label, width], parts_of(width)[p]
        ids, numbers, left = (np.frombuffer(b"".join(table[c].to_pylist()), t) for c, t in (("ids", "<i8"), ("numbers", "<i2"), ("left", "<f4")))
        groups = CellSearch(numbers.reshape(len(ids), -1), left, cuts[part], levels, part_reach(reach, width)).groups
        least = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(least, groups.label, ids)
        to = least[groups.label]
        return pa.table({"a": ids[to != ids], "b": to[to != ids]})

    return run


def _with_possible_partners(distinct: DataFrame, least_cosine: float, steps: Steps) -> DataFrame:
    """``vec_id, label, copies, embedding`` without most of the vectors that have no partner.

    The labels of large labels are replaced by smaller groups; no link leads out of a group.
    """
    spark, reach = distinct.sparkSession, float(np.sqrt(2 - 2 * least_cosine))
    distinct = distinct.withColumn("width", F.size("embedding"))
    large = {(r.label, r.width): r.n for r in distinct.groupBy("label", "width").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > MANY_VECTORS).collect()}
    samples: dict = {}
    if large:
        share = min(SAMPLE * len(large), WHOLE_SAMPLE) / sum(large.values())
        some = distinct.where(F.pmod(F.xxhash64("digest"), F.lit(1_000_003)) < F.lit(int(share * 1_000_003) + 1))
        for label, width, numbers in some.mapInArrow(_turned, "label string, width int, numbers binary").collect():
            samples.setdefault((label, width), []).append(np.frombuffer(numbers, "<i2"))
    plan = {k: _plan_cuts(np.stack(samples[k]), n, k[1], reach) for k, n in large.items() if k in samples}
    plan = {k: v for k, v in plan.items() if v}
    whole = distinct.withColumn("label", F.concat(F.lit("label "), "label"))
    if not plan:
        return whole.select("vec_id", "label", "copies", "embedding")
    shared = spark.sparkContext.broadcast(plan)
    parts = distinct.mapInArrow(_deal_parts(shared, reach), "label string, width int, part int, cell bigint, ids binary, numbers binary, left binary")
    links = parts.groupBy("label", "width", "part", "cell").applyInArrow(_search_part(shared, reach), "a bigint, b bigint")
    groups = components(links, steps).withColumnRenamed("id", "vec_id")
    thinned = F.broadcast(spark.createDataFrame(list(plan), "label string, width int"))
    grouped = distinct.join(thinned, ["label", "width"], "left_semi").join(groups, "vec_id").withColumn("label", F.concat(F.lit("group "), "component_id"))
    others = distinct.join(thinned, ["label", "width"], "left_anti").withColumn("label", F.concat(F.lit("label "), "label"))
    return grouped.select("vec_id", "label", "copies", "embedding").unionByName(others.select("vec_id", "label", "copies", "embedding"))


def near_duplicates(vectors: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """``vec_id, n_links, component_id`` for every row of ``vec_id`` (unique), ``label``, ``embedding``.

    Vectors link when their labels are equal and their cosine is at least ``least_cosine``.
    Null, empty and zero vectors, those with null or non-finite parts, and rows without a label
    link with nothing; vectors of different lengths never link. Other columns are ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    steps = Steps(spark, "vectors")
    kind = "array<float>" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "array<double>"
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("string").alias("label"), F.col("embedding").cast(kind).alias("embedding"))
    rows = rows.mapInArrow(_digests, f"digest binary, vec_id bigint, label string, embedding {kind}")
    usable = rows.where("label is not null and digest is not null")
    distinct = steps.store(usable.groupBy("label", "digest").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding")))
    chosen = steps.store(_with_possible_partners(distinct, least_cosine, steps).mapInArrow(_units, "vec_id bigint, label string, copies bigint, unit binary"))
    # Pivots only shape the cells; any choice gives the same links.
    n = chosen.count()
    share = min(1 / CELL_VECTORS, MOST_PIVOTS / max(n, 1))
    sample = chosen.where(F.pmod(F.xxhash64("unit"), F.lit(1_000_003)) < F.lit(int(share * 1_000_003))).limit(2 * MOST_PIVOTS).select("label", "unit").collect()
    pivots: dict = {}
    for label, unit in sample:
        pivots.setdefault((label, len(unit) // 8), []).append(np.frombuffer(unit, "<f8"))
    shared = spark.sparkContext.broadcast({k: choose_pivots(np.stack(v), share, least_cosine) for k, v in pivots.items()})
    cells = chosen.mapInArrow(_deal(shared, n // PILE_VECTORS + 1, least_cosine), "vec_id bigint, label string, copies bigint, unit binary, width int, cell int, own boolean, task bigint, side int, pile string")
    found = steps.store(cells.groupBy("pile", "width", "cell", "task").applyInArrow(_search(least_cosine), "vec_id bigint, near bigint, to bigint"))
    near = found.groupBy("vec_id").agg(F.sum("near").alias("near"))
    groups = components(found.select(F.col("vec_id").alias("a"), F.col("to").alias("b")), steps)
    classes = distinct.select("label", "digest", "vec_id", "copies").join(near, "vec_id", "left").join(groups.withColumnRenamed("id", "vec_id"), "vec_id", "left")
    classes = classes.select("label", "digest", (F.coalesce("near", "copies") - 1).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")).where("n_links > 0")
    linked = rows.select("vec_id", "label", "digest").join(classes, ["label", "digest"], "left")
    return linked.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per vector: links to near-duplicates, its group, and whether it is the one kept of it."""
    return near_duplicates(read_table(spark, sf_dir, "embeddings")).withColumn("kept", F.col("vec_id") == F.col("component_id"))
