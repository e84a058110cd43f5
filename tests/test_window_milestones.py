"""Live threshold crossings with totals that restart in every window."""

from datetime import datetime, timezone

from tallyho.streaming import jobs, sink

HOUR_MS = 3_600_000
START_MS = 500_000 * HOUR_MS


def _messages(spark, folder, rows):
    """Messages made up for the test, ``(id, minute published or None, team, score, ms after the start)``, as one file."""
    values = [
        (i, None if m is None else datetime(2026, 1, 1, 0, m, tzinfo=timezone.utc), f"ann,{team},{score},{START_MS + ms}", {"timestamp_ms": str(START_MS + ms)})
        for i, m, team, score, ms in rows
    ]
    schema = "message_id bigint, publish_time timestamp, value string, attributes map<string,string>"
    spark.createDataFrame(values, schema).coalesce(1).write.mode("append").parquet(folder)


def test_totals_go_on_in_arrival_order_in_one_part_for_each_core(spark, tmp_path):
    src, table, state = (f"{tmp_path}/{name}" for name in ("messages", "table", "state"))

    def drain():
        with sink.settings_for_query(spark, {"spark.sql.shuffle.partitions": "32"}):
            query = jobs.team_milestones_job(spark, src, table, state, 100, {"availableNow": True}, window_minutes=60)
            query.awaitTermination()
        return query

    # Message 4 has no publish time and comes last; message 2 is there twice, and both count.
    _messages(spark, src, [(4, None, "red", 100, 10), (3, 2, "red", -30, 10), (2, 1, "red", 60, 10), (2, 1, "red", 60, 10), (5, 1, "blue", 99, 10)])
    query = drain()
    _messages(spark, src, [(6, 3, "red", 250, 20), (7, 3, "blue", 1, 20), (8, 3, "red", 100, HOUR_MS)])
    drain()
    # The first window has ended by now.
    _messages(spark, src, [(9, 4, "red", 500, 30), (10, 4, "red", 100, HOUR_MS + 1)])
    drain()
    rows = sink.read_history(spark, table).selectExpr(f"unix_millis(window_start) - {START_MS}", "team", "crossing_no", "total_score").collect()
    assert sorted(tuple(r) for r in rows) == [
        (0, "blue", 1, 100), (0, "red", 1, 120), (0, "red", 2, 190), (0, "red", 3, 440), (HOUR_MS, "red", 1, 100), (HOUR_MS, "red", 2, 200),
    ]
    assert query.recentProgress[0].stateOperators[0].numShufflePartitions == spark.sparkContext.defaultParallelism
