"""Compare totals reported live with totals of the complete log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def score_corrections(live: DataFrame, batch: DataFrame) -> DataFrame:
    """``team, window_start, live_score, batch_score, correction`` for every team and window of either side.

    Both sides hold ``team, window_start, total_score``. A missing total is null and counts as 0
    in the correction, which is what to add to the live score.
    """
    keys = ["team", "window_start"]
    both = live.select(*keys, F.col("total_score").alias("live_score")).join(
        batch.select(*keys, F.col("total_score").alias("batch_score")), keys, "full"
    )
    zero = F.lit(0).cast("bigint")
    return both.withColumn("correction", F.coalesce("batch_score", zero) - F.coalesce("live_score", zero))
