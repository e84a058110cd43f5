"""Score totals, robot (spammer) detection and spammer-free team totals.

Every total is a 64-bit sum computed with partial (map-side) aggregation, so a
hot key such as one robot user costs one partial row per input partition, not
one huge shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from tallyho.functions.scalars import format_records, format_zoned_time, LOS_ANGELES
from tallyho.operators.events import HOUR_MS, window_start_column

SPAM_WEIGHT = 2.5


def sum_scores_by_key(events: DataFrame, key: str | list[str], score_col: str = "score") -> DataFrame:
    """Total score per key (``total_score bigint``); a zero total still gives a row."""
    keys = [key] if isinstance(key, str) else list(key)
    for k in keys:
        if k not in events.columns:
            raise ValueError(f"unknown key column {k!r}")
    return events.groupBy(*keys).agg(F.sum(F.col(score_col).cast("bigint")).alias("total_score"))


def user_score(events: DataFrame) -> DataFrame:
    """``user, total_score, text`` where text is ``user: U, total_score: N``."""
    totals = sum_scores_by_key(events, "user")
    return totals.withColumn("text", format_records({"user": "user", "total_score": "total_score"}))


def team_score(events: DataFrame) -> DataFrame:
    """``team, total_score`` over all events."""
    return sum_scores_by_key(events, "team")


def windowed_team_totals(events: DataFrame, window_ms: int = HOUR_MS, zone: str = LOS_ANGELES) -> DataFrame:
    """``team, window_start, window_label, total_score`` per tumbling window.

    Windows group by the instant; the wall-time label in ``zone`` is rendered
    after aggregation (once per group), so two autumn windows may share a label
    while staying separate rows.
    """
    totals = (
        events.select("team", "score", window_start_column(window_ms).alias("window_start"))
        .groupBy("team", "window_start")
        .agg(F.sum(F.col("score").cast("bigint")).alias("total_score"))
    )
    return totals.select("team", "window_start", format_zoned_time("window_start", zone).alias("window_label"), "total_score")


def spammy_users(events: DataFrame, weight: float = SPAM_WEIGHT, observation: Observation | None = None) -> DataFrame:
    """Users whose all-time total is strictly above ``weight`` x the mean user total.

    The mean is a scalar subquery over the per-user totals (spammers included);
    Spark evaluates it once and filters the totals in place, with no join. With an
    ``observation``, the rows returned are counted as ``flagged_users``.
    """
    totals = sum_scores_by_key(events, "user")
    mean_total = totals.select(F.avg(F.col("total_score").cast("double"))).scalar()
    flagged = totals.withColumn("mean_total", mean_total).where(F.col("total_score") > F.lit(float(weight)) * F.col("mean_total"))
    return flagged if observation is None else flagged.observe(observation, F.count(F.lit(1)).alias("flagged_users"))


def _user_window_totals(events: DataFrame, window_ms: int) -> DataFrame:
    return (
        events.select("user", "score", window_start_column(window_ms).alias("window_start"))
        .groupBy("window_start", "user")
        .agg(F.sum(F.col("score").cast("bigint")).alias("total_score"))
    )


def flag_spammers(user_totals: DataFrame, weight: float = SPAM_WEIGHT) -> DataFrame:
    """From ``window_start, user, total_score`` keep users above ``weight`` x their window's mean.

    The per-window means are one row per window (tiny next to the totals); AQE
    broadcasts them when they fit and shuffles otherwise.
    """
    means = user_totals.groupBy("window_start").agg(F.avg(F.col("total_score").cast("double")).alias("mean_total"))
    return (
        user_totals.join(means, "window_start")
        .where(F.col("total_score") > F.lit(float(weight)) * F.col("mean_total"))
        .select("window_start", "user", "total_score", "mean_total")
    )


def spammy_users_per_window(events: DataFrame, window_ms: int = HOUR_MS, weight: float = SPAM_WEIGHT) -> DataFrame:
    """``window_start, user, total_score, mean_total`` for users flagged in that window."""
    return flag_spammers(_user_window_totals(events, window_ms), weight)


def flagged_user_counts(events: DataFrame, window_ms: int = HOUR_MS, weight: float = SPAM_WEIGHT) -> DataFrame:
    """``window_start, users, mean_total, flagged_users`` for every window with an event."""
    return count_flagged(_user_window_totals(events, window_ms), weight)


def count_flagged(user_totals: DataFrame, weight: float = SPAM_WEIGHT) -> DataFrame:
    """``window_start, users, mean_total, flagged_users`` from ``window_start, user, total_score``."""
    means = user_totals.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("users"), F.avg(F.col("total_score").cast("double")).alias("mean_total")
    )
    is_flagged = F.col("total_score") > F.lit(float(weight)) * F.col("mean_total")
    return user_totals.join(means, "window_start").groupBy("window_start", "users", "mean_total").agg(F.count_if(is_flagged).alias("flagged_users"))


def league_table(team_totals: DataFrame) -> DataFrame:
    """``window_start, team, hour_score, season_score, place``: standings after every window.

    ``team_totals`` has one row per team and window (``team, window_start, total_score``). A team
    is listed from its first window on, with 0 in windows where it has no row. Equal teams share
    a place. The distinct windows travel as one array, a few bytes per hour of play.
    """
    windows = team_totals.select(F.sort_array(F.collect_set("window_start"))).scalar()
    first = team_totals.groupBy("team").agg(F.min("window_start").alias("first"))
    listed = first.withColumn("windows", windows).select("team", F.explode(F.filter("windows", lambda w: w >= F.col("first"))).alias("window_start"))
    so_far = Window.partitionBy("team").orderBy("window_start").rowsBetween(Window.unboundedPreceding, 0)
    scored = listed.join(team_totals, ["team", "window_start"], "left").select(
        "window_start", "team", F.coalesce("total_score", F.lit(0)).cast("bigint").alias("hour_score")
    )
    standing = Window.partitionBy("window_start").orderBy(F.col("season_score").desc())
    return scored.withColumn("season_score", F.sum("hour_score").over(so_far)).withColumn("place", F.rank().over(standing).cast("bigint"))


def events_without_spammers(events: DataFrame, window_ms: int = HOUR_MS, weight: float = SPAM_WEIGHT) -> DataFrame:
    """Events whose (window, user) is not flagged; a flag holds for its own window only."""
    windowed = events.withColumn("window_start", window_start_column(window_ms))
    flagged = spammy_users_per_window(events, window_ms, weight).select("window_start", "user")
    return windowed.join(flagged, ["window_start", "user"], "left_anti")


def clean_totals_from_partials(wut: DataFrame, weight: float = SPAM_WEIGHT) -> DataFrame:
    """Team totals from ``window_start, user, team, total_score`` partial sums,
    after dropping users flagged in their window.

    Every step reads one shuffle of the partial sums by (window, user): a
    user's window total is a window sum over that partitioning, and the
    window's mean user total is its score total divided by its distinct users
    (one small row per window). Flagged users' rows are then filtered out; no
    anti-join and no second pass over the events.
    """
    per_user = Window.partitionBy("window_start", "user")
    with_user = wut.withColumn("user_total", F.sum("total_score").over(per_user))
    means = with_user.groupBy("window_start").agg(
        (F.sum("total_score").cast("double") / F.countDistinct("user")).alias("mean_total")
    )
    return (
        with_user.join(means, "window_start")
        .where(F.col("user_total") <= F.lit(float(weight)) * F.col("mean_total"))
        .groupBy("team", "window_start")
        .agg(F.sum("total_score").alias("total_score"))
    )


def clean_team_totals(events: DataFrame, window_ms: int = HOUR_MS, weight: float = SPAM_WEIGHT) -> DataFrame:
    """``team, window_start, total_score`` after dropping flagged users' events.

    Events are first pre-aggregated to (window, user, team) partial sums. User
    totals, flags and the final team sums are all computed from that small
    table, so the raw events are shuffled once and never joined.
    """
    wut = (
        events.select("user", "team", "score", window_start_column(window_ms).alias("window_start"))
        .groupBy("window_start", "user", "team")
        .agg(F.sum(F.col("score").cast("bigint")).alias("total_score"))
    )
    return clean_totals_from_partials(wut, weight)
