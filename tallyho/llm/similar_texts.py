"""Groups of documents whose word shingles overlap, found by occurrence counts.

A document's partners must hold at least ``T`` of its shingles, three quarters of them at the
default similarity. All but its ``T - 1`` longest inverted lists therefore suffice to find them:
the short lists are merged, and the long ones are only probed, by binary search in the sorted
shingles of a candidate.

1. Shingles are dealt to buckets as packed numbers, which count how many of each document's
   occur elsewhere. A document with fewer than ``T`` such shingles has no partner; this settles
   nearly all texts. A shingle common within a batch is sent once for the batch.
2. Equal shingle sets are one set from here on.
3. Of each short list, the most typical set is compared with the others. Linked sets are
   joined to groups, and a list whose sets all belong to one group is done. Copies of one text so
   cost one comparison each instead of one per pair. As soon as the pairs left between groups are
   no more than some for each set, all of them are compared. Pairs are left out early
   where places in the lists or parity sketches prove that too few shingles can be shared.
"""

from __future__ import annotations

import functools
import hashlib
import operator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyho.llm.components import Steps, components
from tallyho.llm.memory import tidy_batches, tidy_group
from tallyho.llm.words import FOLDED, shingle_sets, words_of
from tallyho.session import ship_package
from tallyho.sources.tables import read_table

SHINGLE_WORDS = 5
#: Two sets link when 100 * intersection >= LEAST_PERCENT * union.
LEAST_PERCENT = 75
#: Text whose shingles one bucket holds.
BUCKET_BYTES = 16 << 20
#: Pairs per distinct set, over all lists, that are few enough to compare all.
FEW_PAIRS = 10
#: Ids of documents that may have partners are broadcast up to this number, about 100 MB in memory.
BROADCAST_IDS = 2_000_000
#: Columns of a parity sketch: bit ``k`` tells whether an odd number of shingles fall on ``k``.
#: Two sketches never differ in more bits than their sets differ in shingles.
SKETCH = ["odd_0", "odd_1", "odd_2", "odd_3"]

_NOBODY = np.iinfo(np.int64).min
_DEALT = pa.schema([("bucket", pa.int64()), ("doc_ids", pa.binary()), ("tokens", pa.binary()), ("n", pa.int64()), ("sizes", pa.binary()), ("shared", pa.binary())])
_COUNTED = pa.schema([("part", pa.int64()), ("counts", pa.binary())])


def _squeezed(values: np.ndarray) -> bytes:
    return pa.compress(values.tobytes(), "zstd", asbytes=True)


def _deal(buckets: int, width: int):
    """Shingles by bucket; those met twice in a batch are counted here and sent once, for nobody."""

    def run(batches):
        for batch in batches:
            ids, rows = batch.column(0).to_numpy(zero_copy_only=False), []
            for words in words_of(batch.column(1), FOLDED):
                sets = list(shingle_sets(words, width))
                sizes, own = np.array([len(s) for s in sets]), ids[words.row : words.row + len(sets)]
                tokens, doc = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
                order = np.argsort(tokens)
                tokens, doc = tokens[order], doc[order]
                first = np.flatnonzero(np.append(True, tokens[1:] != tokens[:-1])) if len(tokens) else np.zeros(0, int)
                many = np.diff(np.append(first, len(tokens)))
                shared = np.bincount(doc[np.repeat(many > 1, many)], minlength=len(sets))
                rows.append({"bucket": int(own[0]) % buckets, "doc_ids": own.astype("<i8").tobytes(), "sizes": sizes.astype("<i8").tobytes(), "shared": shared.astype("<i8").tobytes()})
                tokens, owner = tokens[first], np.where(many > 1, _NOBODY, own[doc[first]])
                bucket = (tokens % np.uint64(buckets)).astype(np.int64)
                order = np.lexsort((owner, bucket))
                tokens, owner, bucket = (tokens[order] >> np.uint64(32)).astype("<u4"), owner[order], bucket[order]
                cuts = np.flatnonzero(np.diff(bucket)) + 1
                for low, high in zip([0, *cuts], [*cuts, len(bucket)]):
                    if high > low:
                        rows.append({"bucket": int(bucket[low]), "doc_ids": _squeezed(owner[low:high]), "tokens": tokens[low:high].tobytes(), "n": int(high - low)})
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=_DEALT)

    return run


def _count(parts: int):
    """How many shingles of a bucket each document shares with another, packed by document part."""

    def run(table: pa.Table) -> pa.Table:
        out, tokens, owners = [], [], []
        for row in table.to_pylist():
            if row["tokens"] is None:
                out.append(np.stack([np.frombuffer(row[k], "<i8") for k in ("doc_ids", "sizes", "shared")], axis=1))
            else:
                tokens.append(np.frombuffer(row["tokens"], "<u4"))
                owners.append(np.frombuffer(pa.decompress(row["doc_ids"], 8 * row["n"], "zstd"), "<i8"))
        if tokens:
            tokens, owners = np.concatenate(tokens), np.concatenate(owners)
            order = np.argsort(tokens)
            tokens = tokens[order]
            equal = tokens[1:] == tokens[:-1]
            shared = np.append(equal, False) | np.append(False, equal)
            ids, n = np.unique(owners[order][shared], return_counts=True)
            out.append(np.stack([ids, np.zeros_like(ids), n], axis=1)[ids != _NOBODY])
        rows = np.concatenate(out) if out else np.zeros((0, 3), np.int64)
        part = rows[:, 0] % parts
        order = np.argsort(part, kind="stable")
        own, first = np.unique(part[order], return_index=True)
        packed = [x.astype("<i8").tobytes() for x in np.split(rows[order], first[1:])] if len(own) else []
        return pa.Table.from_arrays([pa.array(own, pa.int64()), pa.array(packed, pa.binary())], schema=_COUNTED)

    return run


def _add_up(table: pa.Table) -> pa.Table:
    """Sizes and shared shingles of the documents of one part, over all buckets."""
    rows = np.concatenate([np.frombuffer(c, "<i8") for c in table["counts"].to_pylist()]).reshape(-1, 3)
    rows = rows[np.argsort(rows[:, 0], kind="stable")]
    first = np.flatnonzero(np.append(True, np.diff(rows[:, 0]) != 0))
    sums = np.add.reduceat(rows[:, 1:], first, axis=0)
    return pa.Table.from_pydict({"doc_id": rows[first, 0], "n_shingles": sums[:, 0], "shared": sums[:, 1]})


def _sets(width: int):
    """Sorted shingles of each document, a digest and a parity sketch of them."""
    bits = np.uint64(64 * len(SKETCH))

    def run(batches):
        for batch in batches:
            for words in words_of(batch.column(1), FOLDED):
                tokens = [s.view(np.int64) for s in shingle_sets(words, width)]
                digests = [hashlib.blake2b(t.tobytes(), digest_size=16).digest() for t in tokens]
                odd = np.stack([np.bincount((t.view(np.uint64) % bits).astype(np.int64), minlength=int(bits)) & 1 for t in tokens])
                sketches = np.packbits(odd.astype(np.uint8), axis=1).view("<i8")
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(words.row, len(tokens)), pa.array([len(t) for t in tokens], pa.int64()), pa.array(digests, pa.binary()), pa.array(tokens, pa.list_(pa.int64())), *map(pa.array, sketches.T)],
                    names=["doc_id", "n", "digest", "tokens", *SKETCH],
                )

    return run


def _probe(percent: int):
    """Keep the pairs whose shingles overlap enough; the smaller set is searched in the larger."""

    def run(batches):
        for batch in batches:
            linked = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.asarray(v.values).view(np.uint64) for v in (x, y))
                x, y = (x, y) if len(x) <= len(y) else (y, x)
                both = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
                linked.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))

    return run


def _short_lists(sets: DataFrame, percent: int, steps: Steps) -> DataFrame:
    """Entries ``token, id, n, shared, place`` and sketch of each set in its shortest lists, shortest first."""
    entries = sets.select("id", F.explode("tokens").alias("token"))
    lists = entries.groupBy("token").agg(F.count(F.lit(1)).alias("length")).where("length > 1")
    entries = entries.join(lists, "token")
    own = Window.partitionBy("id")
    entries = entries.withColumn("shared", F.count(F.lit(1)).over(own)).withColumn("place", F.row_number().over(own.orderBy("length", "token")))
    entries = entries.drop("length").join(sets.select("id", "n", *SKETCH), "id")
    return steps.store(entries.where(F.col("place") <= F.col("shared") - F.ceil(F.col("n") * percent / 100) + 1))


def _possible(percent: int):
    """Whether sets ``x`` and ``y`` may link if this list is the first that holds both.

    Lists have one order for all sets, so every linked pair passes in the first list they share.
    """
    n = F.col("x.n") + F.col("y.n")
    left = F.least(F.col("x.shared") - F.col("x.place"), F.col("y.shared") - F.col("y.place")) + 1
    differ = functools.reduce(operator.add, [F.bit_count(F.col(f"x.{k}").bitwiseXOR(F.col(f"y.{k}"))) for k in SKETCH])
    return ((100 + percent) * left >= percent * n) & ((100 + percent) * differ <= (100 - percent) * n)


def _between_groups(entries: DataFrame, percent: int) -> DataFrame:
    """Entries of lists that still hold several groups, with an entry's share of the pairs left.

    The smaller the sizes that a set meets in its lists, the longer the lists it has to search;
    here these sizes are known, and most sets need fewer lists than before.
    """
    smallest = entries.groupBy("token").agg(F.min("n").alias("least"))
    met = F.min("least").over(Window.partitionBy("id"))
    entries = entries.join(smallest, "token").withColumn("needed", F.ceil((F.col("n") + met) * percent / (100 + percent)))
    entries = entries.where(F.col("place") <= F.col("shared") - F.col("needed") + 1).drop("least", "needed")
    groups = entries.groupBy("token", "group").agg(F.count(F.lit(1)).alias("k"))
    lists = groups.groupBy("token").agg(F.sum("k").alias("length"), F.sum(F.col("k") * F.col("k")).alias("within"))
    lists = lists.where("length * length > within").select("token", ((F.col("length") - F.col("within") / F.col("length")) / 2).alias("pairs"))
    return entries.join(lists, "token")


def _links(sets: DataFrame, percent: int, steps: Steps) -> DataFrame:
    """Links ``a, b`` that join all sets reachable from one another."""
    entries = _short_lists(sets, percent, steps).withColumn("group", F.col("id"))
    tokens = sets.select("id", "tokens")
    links = sets.select(F.col("id").alias("a"), F.col("id").alias("b")).limit(0)
    leaders, few, n_sets = 1, False, sets.count()
    while not few:
        entries = steps.store(_between_groups(entries, percent))
        rows, pairs = entries.agg(F.count(F.lit(1)), F.sum("pairs")).first()
        if not rows:
            break
        few = pairs <= FEW_PAIRS * n_sets
        entries = partners = entries.drop("pairs")
        if not few:
            typical = Window.partitionBy("token").orderBy((F.col("n") / F.col("shared")), "id")
            partners = steps.store(entries.withColumn("rank", F.row_number().over(typical)).where(F.col("rank") <= leaders).drop("rank"))
        x, y = entries.alias("x"), partners.alias("y")
        met = x.join(y, (F.col("x.token") == F.col("y.token")) & (F.col("x.group") < F.col("y.group") if few else F.col("x.group") != F.col("y.group")) & _possible(percent))
        pairs = steps.store(met.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct())
        paired = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        some = steps.store(tokens.join(steps.store(paired), "id", "left_semi"))
        for side in ("a", "b"):
            pairs = pairs.join(some.select(F.col("id").alias(side), F.col("tokens").alias(f"tokens_{side}")), side)
        found = steps.store(pairs.select("a", "b", "tokens_a", "tokens_b").mapInArrow(_probe(percent), "a bigint, b bigint"))
        links = links.unionByName(found)
        if not few:
            # These have met every set of their lists; more of them next time bounds the rounds.
            entries, leaders = entries.join(partners.select("token", "id"), ["token", "id"], "left_anti"), leaders * 4
            if not found.isEmpty():
                grouped = components(links, steps).select("id", F.col("component_id").alias("joined"))
                entries = entries.join(grouped, "id", "left").withColumn("group", F.coalesce("joined", "group")).drop("joined")
    return links


def similar_groups(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = LEAST_PERCENT, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``doc_id`` (unique) and ``text``.

    ``component_id`` is the smallest id reachable through links. Words are separated by ASCII
    white space, with A-Z read as a-z; fewer words than ``width`` make one shingle. A null, empty
    or blank text has no shingles and links with nothing. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    steps = Steps(spark, "similar-texts")
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = total // bucket_bytes + 1
    dealt = rows.mapInArrow(tidy_batches(_deal(parts, width)), "bucket bigint, doc_ids binary, tokens binary, n bigint, sizes binary, shared binary")
    counted = dealt.groupBy("bucket").applyInArrow(tidy_group(_count(parts)), "part bigint, counts binary")
    sizes = steps.store(counted.groupBy("part").applyInArrow(_add_up, "doc_id bigint, n_shingles bigint, shared bigint"))
    open_ids = sizes.where((F.col("n_shingles") > 0) & (100 * F.col("shared") >= percent * F.col("n_shingles"))).select("doc_id")
    if open_ids.count() <= BROADCAST_IDS:
        open_ids = F.broadcast(open_ids)  # else all texts are shuffled to find these few
    sets = steps.store(rows.join(open_ids, "doc_id", "left_semi").mapInArrow(tidy_batches(_sets(width)), "doc_id bigint, n bigint, digest binary, tokens array<bigint>, " + ", ".join(f"{k} bigint" for k in SKETCH)))
    classes = steps.store(sets.groupBy("digest").agg(F.min("doc_id").alias("id")))
    distinct = steps.store(sets.join(classes.select(F.col("id").alias("doc_id")), "doc_id", "left_semi").select(F.col("doc_id").alias("id"), "n", "tokens", *SKETCH))
    grouped = components(_links(distinct, percent, steps), steps)
    members = sets.select("doc_id", "digest").join(classes, "digest").join(grouped, "id", "left").select("doc_id", F.coalesce("component_id", "id").alias("component_id"))
    return sizes.join(members, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each_group(docs: DataFrame, **options) -> DataFrame:
    """The documents, all columns as they are, without those similar to one with a smaller id."""
    groups = similar_groups(docs, **options)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of similar texts that each document belongs to."""
    return similar_groups(read_table(spark, sf_dir, "documents"))
