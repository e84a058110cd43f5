"""Micro-batches that come again after a restart leave result tables as they were."""

from datetime import datetime, timedelta

from tallyho.sinks.tables import append_table
from tallyho.operators import auctions
from tallyho.streaming.milestones import milestone_appender
from tallyho.streaming.sink import batch_appender

EVENTS = "team string, score int, publish_time timestamp, message_id bigint"


def _rows(spark, path, *columns):
    return sorted(tuple(r) for r in spark.read.parquet(str(path)).select(*columns).collect())


def test_milestones_go_on_from_the_batch_before(spark, tmp_path):
    noon = datetime(2026, 3, 2, 12)
    scores = [[("red", 60), ("red", 50), ("blue", 30)], [("blue", 80), ("red", -20), ("red", 15), ("red", 230)], [("blue", 1), ("green", 100)]]
    batches, n = [], 0
    for batch in scores:
        batches.append(spark.createDataFrame([(t, s, noon + timedelta(seconds=40 * (n + i)), n + i) for i, (t, s) in enumerate(batch)], EVENTS))
        n += len(batch)
    write = milestone_appender(str(tmp_path / "table"), str(tmp_path / "standings"), 100)
    for batch_id in (0, 1, 1, 2, 2):
        write(batches[batch_id], batch_id)
    # red: 60, 110, 90, 105, 335; blue: 30, 110, 111.
    want = [("blue", 1, 110), ("green", 1, 100), ("red", 1, 110), ("red", 2, 105), ("red", 3, 335)]
    assert _rows(spark, tmp_path / "table", "team", "crossing_no", "total_score") == want


def test_repeated_batch_replaces_its_own_rows(spark, tmp_path):
    write = batch_appender(str(tmp_path / "table"))
    for batch_id in (0, 1, 1, 0):
        write(spark.createDataFrame([(f"user {batch_id}", 5)], "user string, total_score bigint"), batch_id)
    assert _rows(spark, tmp_path / "table", "batch_id", "user", "total_score") == [(0, "user 0", 5), (1, "user 1", 5)]


def test_auctions_join_their_calls_without_a_shuffle_when_stored_in_buckets(spark):
    lots = spark.range(20).selectExpr("id AS auction_id", "10 AS reserve_price")
    bids = spark.range(200).selectExpr("id % 20 AS auction_id", "id AS seq", "'b' AS buyer_id", "cast(id AS int) AS price", "1 AS time")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for table, rows in (("bucketed_lots", lots), ("bucketed_bids", bids), ("bucketed_bids", bids.selectExpr("auction_id", "seq + 200 AS seq", "buyer_id", "price", "time"))):
            append_table(spark, rows, table, buckets=(4, ["auction_id"]))
        calls = auctions.known_calls(spark.table("bucketed_lots"), spark.table("bucketed_bids"))
        assert calls.count() == 400
        plan = calls._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        for table in ("bucketed_lots", "bucketed_bids"):
            spark.sql(f"DROP TABLE IF EXISTS {table}")
