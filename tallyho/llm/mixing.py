"""Mix sources to target sizes by hash thresholds.

Every document has a fixed hash slot. Sizes are summed by source and slot range; from these
histograms each source gets the threshold below which documents are taken once more. Only the
range that holds the threshold is split further, so no documents are sorted or collected, and
a source of any size costs one partial sum per task and range. Thresholds are nested: with a
larger target, the documents taken before are taken still.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyho.session import checkpoint_root
from tallyho.sources.tables import read_table

#: Weights of the sources in order of name, repeating.
WEIGHTS = (3, 1, 2)
#: Size of the mix as a share of all documents.
TOTAL_SHARE = 1.5
#: Most times that a source, and so a document, is taken.
MOST_REPEATS = 2
#: Each of the levels splits a range of slots in ``2**LEVEL_BITS``.
LEVELS, LEVEL_BITS = 4, 10


def size_in_words(text: Column | str = "text") -> Column:
    """Words between ASCII white space; 0 for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def hash_slot(doc_id: Column | str = "doc_id") -> Column:
    """A fixed slot for every document."""
    return F.shiftrightunsigned(F.xxhash64(doc_id), 64 - LEVELS * LEVEL_BITS)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, total_share: float = TOTAL_SHARE, most_repeats: float = MOST_REPEATS) -> DataFrame:
    """``source, source_size, target``: shares by weight, none above its cap, the excess shared anew.

    Sources whose cap is lowest for their weight fill up first, so the level to which all
    others rise follows from running sums over the sources.
    """
    one = F.lit(1)
    by_name = Window.partitionBy(one).orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight.cast("double"))
    sources = sources.withColumn("cap", F.col("source_size") * F.lit(float(most_repeats)))
    fill = Window.partitionBy(one).orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    others = fill.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy(one)) * F.lit(float(total_share))
    full = F.coalesce(F.sum("cap").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = (total - full) / F.sum("weight").over(others)
    leveled = sources.withColumn("level", F.when(level <= F.col("cap") / F.col("weight"), level))
    level = F.min_by("level", F.when(F.col("level").isNotNull(), F.col("cap") / F.col("weight"))).over(Window.partitionBy(one))
    return leveled.select("source", "source_size", F.least("cap", F.coalesce(level * F.col("weight"), "cap")).alias("target"))


def _stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Written and read again: computed once, and Spark knows its size when it joins it."""
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.parquet(f"{folder}/{name}")


def plan_mix(docs: DataFrame, **shares) -> DataFrame:
    """``source, source_size, target, copies, below`` for every source of ``docs``.

    Each document is taken ``copies`` times, and once more if its slot lies below ``below``.
    """
    spark = docs.sparkSession
    folder = f"{checkpoint_root(spark)}/mix-{uuid.uuid4().hex}"
    sizes = _stored(docs.select(F.col("source").cast("string").alias("source"), hash_slot().alias("slot"), size_in_words().alias("size")), folder, "sizes")
    targets = _stored(source_targets(sizes, **shares), folder, "targets")
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    need = F.col("target") - copies * F.col("source_size")
    bound = targets.select(F.col("source").alias("of"), copies.cast("int").alias("copies"), need.alias("need"), F.lit(0).cast("bigint").alias("low"), F.lit(0).cast("bigint").alias("last"))
    for level in range(LEVELS):
        shift = (LEVELS - 1 - level) * LEVEL_BITS
        inside = sizes.join(bound, F.col("source").eqNullSafe(F.col("of")) & (F.shiftright("slot", shift + LEVEL_BITS) == F.col("low")))
        ranges = inside.groupBy("of", "copies", "need", F.shiftright("slot", shift).alias("range")).agg(F.sum("size").alias("size"))
        before = F.sum("size").over(Window.partitionBy("of").orderBy("range")) - F.col("size")
        reached = ranges.withColumn("before", before).where(F.col("before") <= F.col("need"))
        last = F.max_by(F.struct((F.col("need") - F.col("before")).alias("need"), F.col("range").alias("low"), F.col("size").alias("last")), "range")
        bound = _stored(reached.groupBy("of", "copies").agg(last.alias("b")).select("of", "copies", "b.*"), folder, f"range-{level}")
    # The last range holds about one document: take it if that comes nearer to the target.
    below = F.col("low") + (F.col("last") <= 2 * F.col("need")).cast("bigint")
    # A source whose whole copies fill its target needs no more, not even of texts without words.
    filled = (F.col("copies") > 0) & (F.col("target") <= F.col("copies") * F.col("source_size"))
    below = F.when(filled, 0).otherwise(below)
    return targets.join(bound, F.col("source").eqNullSafe(F.col("of"))).select("source", "source_size", "target", "copies", below.alias("below"))


def _with_plan(docs: DataFrame, plan: DataFrame) -> tuple[DataFrame, Column]:
    """Documents beside the plan of their source, and how often each is taken."""
    plan = plan.select(F.struct("*").alias("_plan"))
    joined = docs.join(plan, docs["source"].cast("string").eqNullSafe(plan["_plan.source"]))
    return joined, F.col("_plan.copies") + (hash_slot(docs["doc_id"]) < F.col("_plan.below")).cast("int")


def mix(docs: DataFrame, **shares) -> DataFrame:
    """The documents of the mix, all columns as they are; one taken twice is there twice.

    Needs ``doc_id``, ``text`` and ``source``. A null source is a source of its own; documents
    without words follow their slot like all others; an empty table gives an empty mix.
    """
    joined, taken = _with_plan(docs, _settled(docs, shares))
    copies = joined.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), taken)))
    return copies.drop("_copy", "_plan")


def _settled(docs: DataFrame, shares: dict) -> DataFrame:
    return _stored(plan_mix(docs, **shares), f"{checkpoint_root(docs.sparkSession)}/mix-{uuid.uuid4().hex}", "plan")


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words the mix takes of it."""
    docs = read_table(spark, sf_dir, "documents")
    joined, taken = _with_plan(docs, _settled(docs, {}))
    return joined.select("doc_id", size_in_words().alias("size"), "_plan.source_size", "_plan.target", (taken * size_in_words()).alias("taken"))
