"""Small hand-built inputs with known answers, including odd rows."""

import datetime as dt

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tallyho.operators import events as ev
from tallyho.operators import scores, sessions, text, thresholds
from tallyho.plans.game import hourly_team_score_frame

UTC = dt.timezone.utc


def lines_df(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "message_id bigint, value string")


def test_tokens_and_counts(spark):
    df = spark.createDataFrame([("  rain   over hills ",), ("rain",), ("",), ("hills, rain; fog",)], "value string")
    counts = {r.word: r["count"] for r in text.word_count(df).collect()}
    assert counts == {"rain": 3, "over": 1, "hills": 2, "fog": 1}
    words = [r.word for r in text.extract_words(spark.createDataFrame([("p", 1, "don't Été été a1b")], "path string, line_no bigint, value string")).orderBy("position").collect()]
    assert words == ["don", "t", "Été", "été", "a", "b"]


def test_line_metrics(spark):
    df = spark.createDataFrame([("rain over fog",), ("sea",), ("",), (" \t",), ("　",)], "value string")
    m = text.line_metrics(df).first()
    assert m.lines == 5 and m.empty_lines == 2
    assert (m.length_min, m.length_max) == (0, 13)


def test_regex_filter_is_whole_word_and_case_sensitive(spark):
    df = spark.createDataFrame([("stomachs may Flourish or flourish, a stomach will Flourish",)], "value string")
    counts = text.word_count(df)
    kept = {r.word: r["count"] for r in text.filter_keys_regex(counts).collect()}
    assert kept == {"Flourish": 2, "stomach": 1}
    c = text.word_filter_counters(counts).first()
    assert (c.matched, c.unmatched) == (2, 6)


GOOD = [
    "ada,Lynx,4,1767261900000,2026-01-01 02:05:00.000",
    "ben,Otter,9,1767261900000,2026-01-01 02:05:00.000",
    "ada,Lynx,-2,1767261900000,2026-01-01 02:05:00.000",
    "cid,Heron,20,1767261900000,2026-01-01 02:05:00.000",
    "ben,Otter,1,1767261900000,2026-01-01 02:05:00.000",
    "dee,Lynx,7,1767261900000,2026-01-01 02:05:00.000",
]
BAD = ["eve,Otter,5,later,noon", "no fields at all", "eve,Otter,five,1767261900000,noon"]


def test_user_scores_and_dropped_lines(spark):
    counts = Observation("c")
    events = ev.parse_game_events(lines_df(spark, GOOD + BAD), observation=counts)
    totals = {r.user: r.total_score for r in scores.user_score(events).collect()}
    assert totals == {"ada": 2, "ben": 10, "cid": 20, "dee": 7}
    assert counts.get == {"lines": 9, "valid": 6, "dropped": 3}


@pytest.mark.parametrize(
    "line,kept",
    [
        (",,+5,7", True),
        (" a\t,\tb ,  -3 ,\t1767261900000\r", True),
        ("a,b,1.5,7", False),
        ("a,b,2147483648,7", False),
        ("a,b,,7", False),
        ("a,b,5", False),
        ("a,b,٥,7", False),
        ("a,b,5,99999999999999999", False),
        ('"q",T,5,7,extra,fields', True),
    ],
)
def test_parse_edge_cases(spark, line, kept):
    rows = ev.parse_game_events(lines_df(spark, [line])).collect()
    assert bool(rows) == kept
    if line.startswith(",,"):
        assert (rows[0].user, rows[0].team, rows[0].score) == ("", "", 5)
    if line.startswith(" a"):
        assert (rows[0].user, rows[0].team, rows[0].score) == ("a", "b", -3)


LATER = [
    "ada,Lynx,8,1767272460000,2026-01-01 05:01:00.000",
    "fay,Heron,6,1767272460000,2026-01-01 05:01:00.000",
    "gil,Heron,31,1767272460000,2026-01-01 05:01:00.000",
    "ben,Otter,0,1767272460000,2026-01-01 05:01:00.000",
]


def test_hourly_windows_and_start_bound(spark):
    events = ev.parse_game_events(lines_df(spark, GOOD + LATER))
    totals = {(r.window_label, r.team): r.total_score for r in hourly_team_score_frame(events).collect()}
    early, late = "2026-01-01 02:00:00.000", "2026-01-01 05:00:00.000"
    assert totals == {
        (early, "Lynx"): 9, (early, "Otter"): 10, (early, "Heron"): 20,
        (late, "Lynx"): 8, (late, "Otter"): 0, (late, "Heron"): 37,
    }
    assert ev.filter_time_range(events, 1767272000000, None).count() == 4
    assert ev.filter_time_range(events, 1767261900000, 1767272460000).count() == 0


def test_spammers_over_all_events(spark):
    rows = [("zed", 90), ("a", 10), ("b", 12), ("c", 30), ("zed", 60), ("d", 20), ("b", -2), ("e", 5), ("f", 15)]
    df = spark.createDataFrame(rows, "user string, score int")
    flagged = {r.user: r.mean_total for r in scores.spammy_users(df).collect()}
    assert flagged == {"zed": pytest.approx(240 / 7)}


def test_spammers_are_per_window_and_span_teams(spark):
    t = dt.datetime(2026, 1, 1, 0, 10, tzinfo=UTC)
    rows = [("bot", "red", 50), ("bot", "blue", 50), ("a", "red", 1), ("b", "blue", 2), ("c", "blue", 3)]
    df = spark.createDataFrame([(u, tm, s, t) for u, tm, s in rows], "user string, team string, score int, event_time timestamp")
    totals = {r.team: r.total_score for r in scores.clean_team_totals(df).collect()}
    assert totals == {"red": 1, "blue": 5}


def test_session_lengths_and_window_means(spark):
    base = dt.datetime(2026, 1, 1, tzinfo=UTC)
    rows = [("a", 1500), ("b", 0), ("b", 300), ("c", 0), ("c", 200), ("c", 200)]
    df = spark.createDataFrame([(u, base + dt.timedelta(seconds=s)) for u, s in rows], "user string, event_time timestamp")
    got = sorted((r.user, r.duration_minutes, r.events) for r in sessions.user_sessions(df).collect())
    assert got == [("a", 5, 1), ("b", 5, 1), ("b", 5, 1), ("c", 8, 3)]
    means = sessions.mean_session_duration(sessions.user_sessions(df)).collect()
    assert len(means) == 1 and means[0].mean_duration == pytest.approx(5.75) and means[0].sessions == 4


def test_flagged_users_are_counted(spark):
    df = spark.createDataFrame([("bot", 90), ("bot", 10), ("a", 1), ("b", 2), ("c", 3)], "user string, score int")
    seen = Observation("flagged")
    assert [r.user for r in scores.spammy_users(df, observation=seen).collect()] == ["bot"]
    assert seen.get["flagged_users"] == 1


def test_sessions_stitch_across_slots(spark):
    base = dt.datetime(2026, 1, 1, tzinfo=UTC)
    # One user active every 4 minutes for 3 hours: a single session across many slots.
    df = spark.createDataFrame([("u", base + dt.timedelta(minutes=4 * i)) for i in range(46)], "user string, event_time timestamp")
    got = sessions.user_sessions(df).collect()
    assert len(got) == 1 and got[0].events == 46 and got[0].duration_minutes == 4 * 45 + 5


def _events(spark, rows):
    return spark.createDataFrame(
        [(team, i, s, 1000 * i) for i, (team, s) in enumerate(rows)], "team string, message_id bigint, score int, timestamp_ms bigint"
    )


def test_threshold_crossings(spark):
    def crossings(rows, **options):
        return sorted(tuple(r) for r in thresholds.threshold_crossings(_events(spark, rows), 40, **options).collect())

    # Totals 12, 39, 44, 74, 164: one jump may pass several multiples.
    assert crossings([("red", s) for s in (12, 27, 5, 30, 90)], bucket_ms=2000) == [("red", 1, 44), ("red", 2, 164)]
    mixed = [("green", 25), ("blue", 61), ("green", 10), ("blue", -30), ("green", 9), ("blue", 50)]
    assert crossings(mixed) == [("blue", 1, 61), ("blue", 2, 81), ("green", 1, 44)]
    # Totals -5, 39, 42, 32, 42: a total that falls back crosses again.
    assert crossings([("red", s) for s in (-5, 44, 3, -10, 10)], bucket_ms=1000) == [("red", 1, 42), ("red", 2, 42)]
    with pytest.raises(ValueError):
        thresholds.threshold_crossings(_events(spark, [("red", 1)]), 0)


def test_threshold_crossings_per_window(spark):
    """Totals restart every ten minutes; a level lost again can be passed again, two at once give one row."""
    minute = 60_000
    rows = [("otter", 20, 3), ("otter", 35, 4), ("heron", 60, 4), ("heron", -30, 8), ("heron", 25, 9), ("otter", 10, 12), ("otter", 45, 13), ("heron", 120, 21)]
    df = spark.createDataFrame(
        [(t, i, s, m * minute) for i, (t, s, m) in enumerate(rows)], "team string, message_id bigint, score int, timestamp_ms bigint"
    ).withColumn("window_start", F.floor(F.col("timestamp_ms") / (10 * minute)) * 10)
    got = thresholds.threshold_crossings(df, 50, keys=("window_start", "team"), bucket_ms=minute).collect()
    assert sorted(tuple(r) for r in got) == [(0, "heron", 1, 60), (0, "heron", 2, 55), (0, "otter", 1, 55), (10, "otter", 1, 55), (20, "heron", 1, 120)]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_labels_do_not_depend_on_session_zone(spark, zone):
    from tallyho.functions.scalars import format_utc_label, format_zoned_time

    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        hours = [1793509200000 + i * 3_600_000 for i in range(6)]
        df = spark.createDataFrame([(h,) for h in hours], "ms bigint").select(F.timestamp_millis("ms").alias("t"))
        got = [(r.la, r.utc) for r in df.select(format_zoned_time("t").alias("la"), format_utc_label("t").alias("utc")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert [g[0] for g in got] == [
        "2026-10-31 22:00:00.000", "2026-10-31 23:00:00.000", "2026-11-01 00:00:00.000",
        "2026-11-01 01:00:00.000", "2026-11-01 01:00:00.000", "2026-11-01 02:00:00.000",
    ]
    assert got[0][1] == "20261101T050000.000Z"
