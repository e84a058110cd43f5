"""Connected components of links between rows."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.session import checkpoint_root


class Steps:
    """A folder of the shared store for the intermediate tables of one run."""

    def __init__(self, spark, name: str):
        self.spark, self.folder, self.n = spark, f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}", 0

    def store(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Written and read again, so that later steps start from files and not from lineage."""
        self.n += 1
        df.write.partitionBy(*partition_by).parquet(f"{self.folder}/{self.n}")
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/{self.n}")

    def store_sorted(self, df: DataFrame, keys: list[str], buckets: int) -> DataFrame:
        """As ``store``, sorted and dealt to buckets by ``keys``: such tables join without a shuffle."""
        self.n += 1
        name = f"run_{uuid.uuid4().hex}"
        dealt = df.repartition(buckets, *keys)
        dealt.write.bucketBy(buckets, *keys).sortBy(*keys).option("path", f"{self.folder}/{self.n}").saveAsTable(name)
        stored = self.spark.table(name)
        self.spark.sql(f"drop table {name}")  # the files stay, and what reads them knows their order
        return stored


def components(links: DataFrame, steps: Steps) -> DataFrame:
    """``id, component_id`` (the smallest id reachable) for every id in the links ``a, b``.

    Each round joins every id to its smallest neighbour, follows these choices once, and links
    only what they lead to; few rounds remain even for long chains. Nothing reaches the driver.
    """
    links = steps.store(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    found = None
    while not links.isEmpty():
        ends = links.select(F.explode(F.array(F.struct(F.col("a").alias("id"), F.col("b").alias("to")), F.struct(F.col("b").alias("id"), F.col("a").alias("to")))).alias("x")).select("x.*")
        choice = steps.store(ends.groupBy("id").agg(F.least("id", F.min("to")).alias("to")))
        further = choice.select(F.col("id").alias("to"), F.col("to").alias("end"))
        choice = steps.store(choice.join(further, "to").select("id", F.col("end").alias("to")))
        found = choice if found is None else steps.store(found.join(choice.select(F.col("id").alias("to"), F.col("to").alias("end")), "to", "left").select("id", F.coalesce("end", "to").alias("to")))
        for side in ("a", "b"):
            links = links.join(choice.select(F.col("id").alias(side), F.col("to").alias(f"to_{side}")), side)
        links = steps.store(links.where("to_a <> to_b").select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct())
    if found is None:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
    return found.select("id", F.col("to").alias("component_id"))
