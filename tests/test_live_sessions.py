"""Live sessions: stitching of runs, and a late event that joins two sessions."""

import os
import random
from datetime import datetime, timezone

import numpy as np

from tallyho.streaming import jobs, sink
from tallyho.streaming.sessions import stitch


def test_stitched_runs_equal_one_pass_over_all_events():
    pick = random.Random(5)
    for _ in range(200):
        times, gap = sorted(pick.randrange(200) for _ in range(pick.randrange(40))), pick.randrange(1, 12)
        want = []
        for t in times:
            if want and t - want[-1][1] < gap:
                want[-1] = (want[-1][0], t, want[-1][2] + 1)
            else:
                want.append((t, t, 1))
        runs = [np.zeros(0, np.int64)] * 3
        pick.shuffle(times)
        while times:
            some, times = np.array(times[:7]), times[7:]
            runs = stitch(*(np.concatenate(p) for p in zip(runs, (some, some, np.ones(len(some), np.int64)))), gap)
        assert list(zip(*(r.tolist() for r in runs))) == want


def test_late_event_joins_two_sessions(spark, tmp_path):
    def ms(minute):
        return int(datetime(2026, 3, 2, 10, tzinfo=timezone.utc).timestamp() * 1000) + minute * 60_000

    # Made-up messages. "ann" has sessions at minutes 0 and 7 until the one of minute 4 arrives; minute 2 comes too late.
    deliveries = [[("ann", 0), ("ann", 7), ("bob", 8)], [("ann", 4), ("ann", 2), ("bob", 9)], [("cat", 600)]]
    for k, rows in enumerate(deliveries):
        table = spark.createDataFrame(
            [(k, f"{user},red,1,{ms(m)}", {"timestamp_ms": str(ms(m))}, datetime(2026, 3, 2, 12, k)) for user, m in rows],
            "message_id bigint, value string, attributes map<string,string>, publish_time timestamp",
        )
        table.coalesce(1).write.parquet(str(tmp_path / f"w{k}"))
        (part,) = (tmp_path / f"w{k}").glob("*.parquet")
        (tmp_path / "in").mkdir(exist_ok=True)
        os.link(part, tmp_path / "in" / f"{k}.parquet")
        os.utime(tmp_path / "in" / f"{k}.parquet", (1_600_000_000 + k,) * 2)
    (query,) = jobs.game_stats_job(
        spark, str(tmp_path / "in"), str(tmp_path / "stats"), str(tmp_path / "state"), trigger={"availableNow": True}, max_files_per_trigger=1, outputs=("sessions",)
    )
    query.awaitTermination()
    rows = sink.read_history(spark, str(tmp_path / "stats_sessions")).collect()
    # ann: minutes 0 to 12; bob: minutes 8 to 14.
    assert [(r.sessions, r.mean_duration) for r in rows] == [(2, 9.0)]
