"""A table of hourly team totals that stays right as deliveries of messages come in.

Two tables are kept below one folder. ``parts`` holds what each delivery adds to a team and window, in a
partition of its own for each day and delivery; ``totals`` holds the sums, by day. A delivery replaces its own
parts and then the totals of the days it touches, so late events cost only their own days, a repeated delivery
changes nothing, and one that was interrupted is simply applied again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.operators.events import HOUR_MS, window_start_column

PARTS_SCHEMA = "team string, window_start timestamp, score bigint, day date, delivery bigint"
TOTALS_SCHEMA = "team string, window_start timestamp, total_score bigint, deliveries bigint, last_batch bigint, day date"


def _replace(rows: DataFrame, path: str, *partitions: str) -> None:
    """Write ``rows``, replacing only the partitions that they belong to."""
    rows.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path)


def apply_delivery(events: DataFrame, delivery: int, folder: str, window_ms: int = HOUR_MS) -> None:
    """Bring the tables below ``folder`` up to date with the valid ``team, score, event_time`` of one delivery."""
    spark = events.sparkSession
    start = window_start_column(window_ms)
    added = events.groupBy("team", start.alias("window_start")).agg(F.sum(F.col("score").cast("bigint")).alias("score"))
    _replace(added.withColumns({"day": F.to_date("window_start"), "delivery": F.lit(int(delivery)).cast("bigint")}), f"{folder}/parts", "day", "delivery")
    parts = spark.read.schema(PARTS_SCHEMA).parquet(f"{folder}/parts")
    # One value for each day that the delivery touches; the other days are not read.
    days = [r.day for r in parts.where(F.col("delivery") == int(delivery)).select("day").distinct().collect()]
    totals = parts.where(F.col("day").isin(days)).groupBy("team", "window_start", "day").agg(
        F.sum("score").alias("total_score"), F.count_distinct("delivery").alias("deliveries"), F.max("delivery").alias("last_batch")
    )
    _replace(totals.select("team", "window_start", "total_score", "deliveries", "last_batch", "day"), f"{folder}/totals", "day")


def hourly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """``team, window_start, total_score, deliveries, last_batch`` as of the last delivery."""
    return spark.read.schema(TOTALS_SCHEMA).parquet(f"{folder}/totals").drop("day")
