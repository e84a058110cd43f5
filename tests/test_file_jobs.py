"""File-based job entry points: read text files, write text or tables, read back."""

import glob
import os

import pytest

from tallyho.plans import auctions, game, text
from tallyho.sinks.text import read_text_per_window


def _write(path, lines):
    with open(path, "w", encoding="utf-8") as f:
        for line in lines:
            f.write(line + "\n")


def test_word_count_job(spark, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    _write(src / "a.txt", ["hi there", "hi", "", "hi sue bob"])
    _write(src / "b.txt", ["hi sue", "bob hi", " \t"])
    out = str(tmp_path / "out")
    metrics = text.word_count_job(spark, str(src / "*.txt"), out, shards=2)
    assert metrics["lines"] == 7 and metrics["empty_lines"] == 2 and metrics["length_max"] == 10
    got = sorted(r.value for r in spark.read.text(out).collect())
    assert got == ["bob: 2", "hi: 5", "sue: 2", "there: 1"]
    assert len(glob.glob(out + "/part-*")) <= 2
    text.word_count_job(spark, str(src / "a.txt"), out, shards=2)
    assert sorted(r.value for r in spark.read.text(out).collect()) == ["bob: 1", "hi: 3", "sue: 1", "there: 1"]


def test_filtered_word_count_job_checks_expected_rows(spark, tmp_path):
    _write(tmp_path / "a.txt", ["Flourish Flourish stomach secret message here Flourish stomachs"])
    kept, counters = text.filtered_word_count_job(spark, str(tmp_path / "a.txt"), expected=[("Flourish", 3), ("stomach", 1)])
    assert counters == {"matched": 2, "unmatched": 4}
    with pytest.raises(AssertionError):
        text.filtered_word_count_job(spark, str(tmp_path / "a.txt"), expected=[("Flourish", 2)])


def test_windowed_word_count_job(spark, tmp_path):
    _write(tmp_path / "a.txt", [f"word{i % 7} alpha beta" for i in range(200)])
    out = str(tmp_path / "out")
    text.windowed_word_count_job(spark, str(tmp_path / "a.txt"), out, shards=2)
    back = read_text_per_window(spark, out).collect()
    total = sum(int(r.value.split(": ")[1]) for r in back if r.value.startswith("alpha: "))
    assert total == 200
    for d in glob.glob(out + "/window=*"):
        assert len(glob.glob(d + "/part-*")) <= 2
        assert ":" not in os.path.basename(d)


GAME = [
    "u1,red,5,1447955630000,x",
    "u2,blue,7,1447955630000,x",
    "u1,red,3,1447965690000,x",
    "broken line",
]


def test_user_score_job(spark, tmp_path):
    _write(tmp_path / "log.txt", GAME)
    out = str(tmp_path / "out")
    counts = game.user_score_job(spark, str(tmp_path / "log.txt"), out)
    assert counts == {"lines": 4, "valid": 3, "dropped": 1}
    assert sorted(r.value for r in spark.read.text(out).collect()) == ["user: u1, total_score: 8", "user: u2, total_score: 7"]


def test_hourly_team_score_job_writes_one_directory_per_window(spark, tmp_path):
    _write(tmp_path / "log.txt", GAME)
    out = str(tmp_path / "out")
    counts = game.hourly_team_score_job(spark, str(tmp_path / "log.txt"), out)
    assert counts["dropped"] == 1
    back = read_text_per_window(spark, out).collect()
    assert len({r.window_start for r in back}) == 2
    assert sorted(r.value for r in back)[0].startswith("team: blue, total_score: 7, window_start: 2015-11-19 09:00:00.000")


def test_settle_auctions_job(spark, tmp_path, sf_small):
    out = str(tmp_path / "settled")
    unknown = auctions.settle_auctions_job(
        spark, f"{sf_small}/auction_lots.parquet", f"{sf_small}/auction_bids.parquet", out
    )
    assert unknown["unknown_auction_calls"] >= 0
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{sf_small}/auction_lots.parquet").count()


@pytest.mark.parametrize("split_bytes", [100, 1 << 27])
def test_line_numbers_do_not_depend_on_splits(spark, tmp_path, split_bytes):
    for name, n in (("a", 60), ("b", 7)):
        (tmp_path / f"{name}.txt").write_text("".join(f"line {k + 1}\n" for k in range(n)))
    former = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        rows = text.numbered_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", former)
    assert len(rows) == 67 and all(r.value == f"line {r.line_no}" for r in rows)
