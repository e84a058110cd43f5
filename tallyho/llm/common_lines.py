"""Remove lines that many documents share, such as menus, notices and licence headers.

Lines are compared by a 128-bit hash of their key: the line without outer white space, with A-Z
read as a-z. Documents come in batches. The hashes of a batch, with the number of documents that
hold each, are a *run*: a table sorted by hash and dealt to buckets by it, so that runs are merged
side by side without another shuffle. Lines already known to be common are taken out of a batch
before it is stored (an anti join with the runs of common lines), and as soon as a level holds
``FAN_IN`` runs they are merged into one run of the next level. A batch so never touches the
texts before it, and every hash is rewritten only once for each level.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.llm.components import Steps
from tallyho.sources.tables import read_table

#: A line found in so many documents is removed from all of them.
LEAST_DOCUMENTS = 10
#: Runs of one level that are merged into a run of the next.
FAN_IN = 2
#: Batches that a whole table is read in.
BATCHES = 4
#: Lines of the corpus for each bucket of a run, until there are as many as shuffle partitions.
BUCKET_LINES = 500_000

_SPACE = " \t\n\x0b\f\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lines_of(text: Column | str) -> Column:
    """The lines of a text; a null or empty text has one empty line."""
    text = F.col(text) if isinstance(text, str) else text
    return F.split(F.coalesce(text.cast("string"), F.lit("")), "\n")


def line_key(line: Column) -> Column:
    """What makes two lines equal: the line without outer white space, A-Z as a-z."""
    inner = F.btrim(line, F.lit(_SPACE))
    plain = F.octet_length(inner) == F.char_length(inner)
    return F.when(plain, F.lower(inner)).otherwise(F.translate(inner, _UPPER, _UPPER.lower()))


def hashed_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, place, a, b``: place and hash of every line that is not blank."""
    lines = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.posexplode(lines_of("text")).alias("place", "line"))
    keys = lines.select("doc_id", "place", line_key(F.col("line")).alias("key")).where("key <> ''")
    return keys.select("doc_id", "place", F.xxhash64("key").alias("a"), F.xxhash64(F.lit("line"), "key").alias("b"))


class LineRuns:
    """Levelled runs of line hashes; hashes that reach ``least`` documents go to the common lines."""

    def __init__(self, steps: Steps, least: int = LEAST_DOCUMENTS, buckets: int = 1):
        self.steps, self.least, self.buckets = steps, least, buckets
        self.levels: list[list[DataFrame]] = []
        self.common: list[DataFrame] = []

    def add(self, lines: DataFrame) -> None:
        """Count the lines ``doc_id, a, b`` of a batch of documents not added before."""
        counts = lines.select("doc_id", "a", "b").distinct().groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
        for run in self.common:
            counts = counts.join(run, ["a", "b"], "left_anti")
        self._place(0, self._sorted_run(counts))

    def common_lines(self) -> DataFrame:
        """``a, b`` of every line that at least ``least`` of the documents added so far hold."""
        top, runs = len(self.levels), [run for level in self.levels for run in level]
        if runs:
            self.levels = []
            self._place(top, self._merge(runs))
        empty = self.steps.spark.createDataFrame([], "a bigint, b bigint")
        return functools.reduce(DataFrame.unionByName, self.common, empty)

    def _place(self, level: int, run: DataFrame) -> None:
        while level >= len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == FAN_IN:
            runs, self.levels[level] = self.levels[level], []
            self._place(level + 1, self._merge(runs))

    def _merge(self, runs: list[DataFrame]) -> DataFrame:
        merged = self._sorted_run(functools.reduce(DataFrame.unionByName, runs).groupBy("a", "b").agg(F.sum("n").alias("n")))
        self.common.append(self._sorted_run(merged.where(F.col("n") >= self.least).select("a", "b")))
        return merged.where(F.col("n") < self.least)

    def _sorted_run(self, df: DataFrame) -> DataFrame:
        return self.steps.store_sorted(df, ["a", "b"], self.buckets)


def without_common_lines(docs: DataFrame, least: int = LEAST_DOCUMENTS, batches: int = BATCHES) -> DataFrame:
    """``doc_id, n_lines, n_dropped, kept``: every text without the lines that ``least`` documents share.

    ``docs`` needs ``doc_id`` (unique) and ``text``; other columns are ignored. Lines end at ``\\n``
    and blank ones always stay. A null or empty text is one empty line. A line repeated within a
    document counts once. What stays is joined by ``\\n``, as it was written.
    """
    spark = docs.sparkSession
    steps = Steps(spark, "lines")
    batch = F.pmod(F.xxhash64("doc_id"), F.lit(batches)).cast("int")
    lines = steps.store(hashed_lines(docs).withColumn("batch", batch), "batch")
    buckets = min(int(spark.conf.get("spark.sql.shuffle.partitions")), lines.count() // BUCKET_LINES + 1)
    runs = LineRuns(steps, least, buckets)
    for k in range(batches):
        runs.add(lines.where(F.col("batch") == k))
    dropped = lines.join(runs.common_lines(), ["a", "b"], "left_semi").groupBy("doc_id").agg(F.collect_set("place").alias("dropped"))
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), lines_of("text").alias("lines")).join(dropped, "doc_id", "left")
    places = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
    kept = F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(F.transform(places, lambda k: F.get("lines", k)))
    n_dropped = F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped"))
    return texts.select("doc_id", F.size("lines").cast("bigint").alias("n_lines"), n_dropped.cast("bigint").alias("n_dropped"), F.array_join(kept, "\n").alias("kept"))


def documents_without_common_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its lines, how many are common, and a digest of the rest."""
    docs = read_table(spark, sf_dir, "documents")
    return without_common_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
