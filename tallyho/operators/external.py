"""Running external programs for every row, on the executors.

A program is called without a shell as ``program <result-file> <value>`` and
writes its result to that file (its output streams are only logs). The file's
lines, or its bytes, become the result. A non-zero exit, a missing result file
or a timeout fails the task with the first line of each log; the child is
killed on timeout. Programs are shipped to every worker once with
``SparkContext.addFile``; each call works in its own temporary folder, which is
removed afterwards.
"""

from __future__ import annotations

import os
import select
import shutil
import subprocess
import tempfile
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from tallyho.session import ship_package

DEFAULT_WAIT_SECONDS = 3600
#: Tasks for each core when calls have no limit, so that slow ones even out.
TASKS_PER_CORE = 4

_SHIPPED_PROGRAMS: dict[str, set[str]] = {}


class ExternalProgramError(RuntimeError):
    """A program call failed: non-zero exit, no result file or timeout."""


def ship_program(spark: SparkSession, path: str) -> str:
    """Distribute a program to every worker once; returns the name to look it up by."""
    app = spark.sparkContext.applicationId
    name = os.path.basename(path)
    shipped = _SHIPPED_PROGRAMS.setdefault(app, set())
    if path not in shipped:
        spark.sparkContext.addFile(path)
        shipped.add(path)
    return name


def _local_program(name: str) -> str:
    path = SparkFiles.get(name)
    if not os.access(path, os.X_OK):
        try:
            os.chmod(path, os.stat(path).st_mode | 0o111)
        except OSError:
            pass
    return path


def _first_line(path: str) -> str:
    try:
        with open(path, encoding="utf-8", errors="replace") as f:
            return f.readline().rstrip("\n")
    except OSError:
        return ""


def _run(command: list[str], out: BinaryIO, err: BinaryIO, timeout_s: float) -> int:
    """The exit code of a command, which is killed on timeout.

    Where the system tells when a process ends, this waits for it. ``Popen.wait`` with a timeout looks for it
    again and again, at growing intervals, which can take as long as a short call itself.
    """
    with subprocess.Popen(command, stdout=out, stderr=err) as proc:
        try:
            if hasattr(os, "pidfd_open"):
                ended = os.pidfd_open(proc.pid)
                try:
                    if not select.select([ended], [], [], timeout_s)[0]:
                        raise subprocess.TimeoutExpired(command, timeout_s)
                finally:
                    os.close(ended)
                return proc.wait()
            return proc.wait(timeout_s)
        except BaseException:
            proc.kill()
            raise


def call_program(program: str, value: str, timeout_s: float) -> bytes:
    """Run one call and return the bytes of its result file."""
    work = tempfile.mkdtemp(prefix="call-")
    try:
        result = os.path.join(work, "result")
        out_log, err_log = os.path.join(work, "stdout"), os.path.join(work, "stderr")
        with open(out_log, "wb") as out, open(err_log, "wb") as err:
            try:
                code = _run([program, result, value], out, err, timeout_s)
            except (OSError, ValueError) as exc:  # refused by the system, as for arguments that are too long
                raise ExternalProgramError(f"{program} could not be started: {exc}") from exc
            except subprocess.TimeoutExpired as exc:
                raise ExternalProgramError(
                    f"{program} timed out after {timeout_s}s; stdout: {_first_line(out_log)!r}; stderr: {_first_line(err_log)!r}"
                ) from exc
        if code != 0:
            raise ExternalProgramError(
                f"{program} exited with {code}; stdout: {_first_line(out_log)!r}; stderr: {_first_line(err_log)!r}"
            )
        if not os.path.exists(result):
            raise ExternalProgramError(
                f"{program} wrote no result file; stdout: {_first_line(out_log)!r}; stderr: {_first_line(err_log)!r}"
            )
        with open(result, "rb") as f:
            return f.read()
    finally:
        shutil.rmtree(work, ignore_errors=True)


def result_lines(data: bytes) -> list[str]:
    """Lines of a result file: split on ``\\n``; a final terminator adds no line."""
    if not data:
        return []
    text = data.decode("utf-8", errors="replace")
    lines = text.split("\n")
    if text.endswith("\n"):
        lines.pop()
    return lines


def _spread(df: DataFrame, concurrency: int | None) -> DataFrame:
    # At most ``concurrency`` calls run at once: one task per partition, one call at a time.
    # Without a limit all cores take part, even if the rows come from one small file.
    return df.repartition(int(concurrency or TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism))


def program_lines(
    df: DataFrame,
    program_path: str,
    key_col: str = "key",
    value_col: str = "value",
    timeout_s: float = DEFAULT_WAIT_SECONDS,
    concurrency: int | None = None,
) -> DataFrame:
    """``key, line_no, line``: one row per line of each call's result file."""
    spark = df.sparkSession
    ship_package(spark)
    name = ship_program(spark, program_path)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        program = _local_program(name)
        for pdf in batches:
            keys, nos, lines = [], [], []
            for key, value in zip(pdf[key_col], pdf[value_col]):
                for i, line in enumerate(result_lines(call_program(program, value, timeout_s)), start=1):
                    keys.append(key)
                    nos.append(i)
                    lines.append(line)
            if keys:
                yield pd.DataFrame({"key": keys, "line_no": pd.Series(nos, dtype="int32"), "line": lines})

    return _spread(df.select(key_col, value_col), concurrency).mapInPandas(run, "key string, line_no int, line string")


def program_bytes(
    df: DataFrame,
    program_path: str,
    key_col: str = "key",
    value_col: str = "value",
    timeout_s: float = DEFAULT_WAIT_SECONDS,
    concurrency: int | None = None,
) -> DataFrame:
    """``key, result``: each call's whole result file as one binary value."""
    spark = df.sparkSession
    ship_package(spark)
    name = ship_program(spark, program_path)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        program = _local_program(name)
        for pdf in batches:
            results = [call_program(program, value, timeout_s) for value in pdf[value_col]]
            yield pd.DataFrame({"key": pdf[key_col].to_numpy(), "result": results})

    return _spread(df.select(key_col, value_col), concurrency).mapInPandas(run, "key string, result binary")


def program_chain(
    df: DataFrame,
    first_program: str,
    second_program: str,
    timeout_s: float = DEFAULT_WAIT_SECONDS,
    concurrency: int | None = None,
) -> DataFrame:
    """``key, value``: values through the first program, each result line through the second."""
    first = program_lines(df, first_program, timeout_s=timeout_s, concurrency=concurrency).selectExpr("key", "line AS value")
    second = program_lines(first, second_program, timeout_s=timeout_s, concurrency=concurrency)
    return second.selectExpr("key", "line AS value")
