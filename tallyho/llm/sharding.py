"""Place documents on shards through a permutation-filled lookup table.

Each shard prefers the slots of a prime-sized table in an order of its own. The shards take
turns to claim their next free slot until the table is full, so every shard holds almost
the same number of slots, and adding or removing one moves few of the others' documents. A
document's place is one look-up by its hash, whatever the number of shards or documents.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.sources.tables import read_table

#: Slots of the table; a prime far above the number of shards.
TABLE_SLOTS = 65537
SHARDS = 64


def fill_table(shards: list[str], slots: int = TABLE_SLOTS) -> list[int]:
    """The shard number that holds each slot."""
    if not 0 < len(shards) <= slots or len(set(shards)) < len(shards):
        raise ValueError("shards must have distinct names, at most one per slot")
    if slots < 2 or any(slots % k == 0 for k in range(2, int(slots**0.5) + 1)):
        raise ValueError("the number of slots must be prime")
    table, places, steps = [-1] * slots, [], []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        places.append(int.from_bytes(digest[:8], "big") % slots)
        steps.append(int.from_bytes(digest[8:16], "big") % (slots - 1) + 1)
    for turn in range(slots):
        shard = turn % len(shards)
        while table[places[shard]] >= 0:
            places[shard] = (places[shard] + steps[shard]) % slots
        table[places[shard]] = shard
    return table


def place(docs: DataFrame, shards: list[str], slots: int = TABLE_SLOTS, key: str = "doc_id") -> DataFrame:
    """Add ``shard_slot`` and ``shard`` (a name) to every row, all rows and other columns kept.

    The table has ``slots`` rows, so it is broadcast. Rows with equal keys share a shard; a null
    key has a place like any other. Columns of these two names are replaced.
    """
    held = F.posexplode(F.split(F.lit(",".join(map(str, fill_table(shards, slots)))), ",")).alias("shard_slot", "_shard")
    names = F.array(*map(F.lit, shards))
    table = docs.sparkSession.range(1).select(held).select("shard_slot", F.element_at(names, F.col("_shard").cast("int") + 1).alias("shard"))
    slot = F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")
    return docs.drop("shard").withColumn("shard_slot", slot).join(F.broadcast(table), "shard_slot")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard of every document."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id")
    return place(docs, [f"shard-{k:05d}" for k in range(SHARDS)]).select("doc_id", "shard_slot", "shard")
