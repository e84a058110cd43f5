"""External program calls: results from the result file, and every failure mode."""

import os
import stat

import pytest

from tallyho.operators import external


def _program(tmp_path, name, body):
    path = tmp_path / name
    path.write_text(body)
    path.chmod(path.stat().st_mode | stat.S_IXUSR)
    return str(path)


@pytest.fixture()
def inputs(spark):
    # Made-up values for the test: shell characters, tabs, quotes, an empty value.
    rows = [("1", "a b  c"), ("2", ""), ("3", "x;$(rm -rf /)\t'q\""), ("4", "   ")]
    return spark.createDataFrame(rows, "key string, value string")


def test_lines_come_from_result_file(spark, tmp_path, inputs):
    prog = _program(tmp_path, "split.sh", '#!/bin/sh\necho "not a result"\nfor w in $2; do printf "%s\\n" "$w" >> "$1"; done\ntouch "$1"\n')
    got = sorted(tuple(r) for r in external.program_lines(inputs, prog).collect())
    assert ("1", 1, "a") in got and ("1", 3, "c") in got
    assert not [r for r in got if r[0] in ("2", "4")]


def test_chain_is_identity_with_appending_programs(spark, tmp_path, inputs):
    body = "#!/bin/sh\nprintf '%s\\n' \"$2\" >> \"$1\"\n"
    a, b = _program(tmp_path, "a.sh", body), _program(tmp_path, "b.sh", body)
    got = sorted(tuple(r) for r in external.program_chain(inputs, a, b).collect())
    assert got == sorted(tuple(r) for r in inputs.collect())


@pytest.mark.parametrize(
    "body,message",
    [
        ("#!/bin/sh\necho boom >&2\nexit 1\n", "exited with 1"),
        ("#!/bin/sh\necho nothing written\n", "no result file"),
        ("#!/bin/sh\nsleep 30\n", "timed out"),
    ],
)
def test_failures_fail_the_job(spark, tmp_path, inputs, body, message):
    prog = _program(tmp_path, f"fail{abs(hash(body))}.sh", body)
    with pytest.raises(Exception) as err:
        external.program_lines(inputs.limit(1), prog, timeout_s=2).collect()
    assert message in str(err.value)


def test_empty_result_file_gives_no_rows(spark, tmp_path, inputs):
    prog = _program(tmp_path, "empty.sh", '#!/bin/sh\n: > "$1"\n')
    assert external.program_lines(inputs, prog).count() == 0
    assert os.path.exists(prog)


def test_bytes_are_exact(spark, tmp_path, inputs):
    prog = _program(tmp_path, "echo.sh", "#!/bin/sh\nprintf '%s\\n' \"$2\" > \"$1\"\n")
    got = {r.key: bytes(r.result) for r in external.program_bytes(inputs, prog).collect()}
    assert got["3"] == "x;$(rm -rf /)\t'q\"\n".encode()
    assert got["2"] == b"\n"


def test_rows_of_one_partition_run_in_many_tasks(spark, tmp_path):
    prog = _program(tmp_path, "copy_value.sh", '#!/bin/sh\necho "$2" > "$1"\n')
    one = spark.range(64).selectExpr("string(id) AS key", "string(id) AS value").coalesce(1)
    for got in (external.program_lines(one, prog), external.program_bytes(one, prog)):
        rows = got.selectExpr("key", "spark_partition_id() AS task").collect()
        assert len({r.key for r in rows}) == 64
        assert len({r.task for r in rows}) >= spark.sparkContext.defaultParallelism


def test_a_call_ends_with_its_program(tmp_path, monkeypatch):
    prog = _program(tmp_path, "slow.sh", '#!/bin/sh\nsleep 0.2\necho "$2" > "$1"\n')
    pauses = []
    monkeypatch.setattr(external.subprocess.time, "sleep", pauses.append)
    assert external.call_program(prog, "a", 10) == b"a\n" and not pauses
