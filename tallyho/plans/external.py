"""External-program jobs with options, as a scheduled job would run them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyho.operators import external


def external_process_chain_job(
    spark: SparkSession,
    source_path: str,
    first_program: str,
    second_program: str,
    wait_time_s: float = external.DEFAULT_WAIT_SECONDS,
    concurrency: int | None = None,
) -> DataFrame:
    """Keyed values (Parquet ``key, value``) through two programs in turn."""
    return external.program_chain(spark.read.parquet(source_path), first_program, second_program, wait_time_s, concurrency)


def external_process_lines_job(
    spark: SparkSession,
    source_path: str,
    program: str,
    wait_time_s: float = external.DEFAULT_WAIT_SECONDS,
    concurrency: int | None = None,
) -> DataFrame:
    return external.program_lines(spark.read.parquet(source_path), program, timeout_s=wait_time_s, concurrency=concurrency)


def external_process_bytes_job(
    spark: SparkSession,
    source_path: str,
    program: str,
    wait_time_s: float = external.DEFAULT_WAIT_SECONDS,
    concurrency: int | None = None,
) -> DataFrame:
    return external.program_bytes(spark.read.parquet(source_path), program, timeout_s=wait_time_s, concurrency=concurrency)
