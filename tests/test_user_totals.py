"""Live user totals: how their running sums are kept."""

from datetime import datetime

from tallyho.streaming import jobs, sink


def test_sums_are_kept_in_one_part_for_each_core(spark, tmp_path):
    line = ("ann,red,3,1772445600000", {"timestamp_ms": "1772445600000"})  # a made-up message
    messages = spark.createDataFrame([(k, datetime(2026, 3, 2, 10), *line) for k in range(2)], "message_id bigint, publish_time timestamp, value string, attributes map<string,string>")
    messages.write.parquet(f"{tmp_path}/in")
    with sink.settings_for_query(spark, {"spark.sql.shuffle.partitions": "64"}):
        (query,) = jobs.leaderboard_job(spark, f"{tmp_path}/in", f"{tmp_path}/team", f"{tmp_path}/user", f"{tmp_path}/state", user_trigger={"availableNow": True}, outputs=("user",))
        query.awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "64"
    assert [(r.user, r.total_score) for r in sink.read_history(spark, f"{tmp_path}/user").collect()] == [("ann", 6)]
    assert query.recentProgress[0].stateOperators[0].numShufflePartitions == spark.sparkContext.defaultParallelism
