"""How many new players come back on later days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyho.functions.scalars import LOS_ANGELES


def player_retention(events: DataFrame, zone: str = LOS_ANGELES) -> DataFrame:
    """``first_day, days_later, new_users, active_users, retention`` from ``user, event_time``.

    Days are calendar days in ``zone``. Events shrink to one row per user and day before they
    are shuffled, so a busy robot counts no more than anyone else.
    """
    day = F.to_date(F.from_utc_timestamp("event_time", zone))
    days = events.select("user", day.alias("day")).distinct()
    since = days.withColumn("first_day", F.min("day").over(Window.partitionBy("user")))
    active = since.groupBy("first_day", F.date_diff("day", "first_day").alias("days_later")).agg(F.count(F.lit(1)).alias("active_users"))
    new_users = F.max(F.when(F.col("days_later") == 0, F.col("active_users"))).over(Window.partitionBy("first_day"))
    return active.withColumn("new_users", new_users).select(
        "first_day", "days_later", "new_users", "active_users", (F.col("active_users") / F.col("new_users")).alias("retention")
    )
