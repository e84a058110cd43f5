"""Loader and record-shaping jobs over the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyho.operators import incidents, records
from tallyho.sources import files
from tallyho.sources.tables import read_table, table_path


def read_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bid log's Parquet files, every stored row once, types as stored."""
    return files.read_parquet(spark, table_path(tables_dir, "auction_bids"))


def read_delimited_runtime_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``name;age`` columns from the lines of ``people_lines``."""
    return files.split_runtime_schema(read_table(spark, tables_dir, "people_lines"), "name;age")


def sql_over_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.sql_over_view(spark, read_delimited_runtime_schema(spark, tables_dir))


def nest_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.nest_columns(read_table(spark, tables_dir, "dimension_rows"))


def load_incidents_job(spark: SparkSession, input_path: str, clean_table: str, unusable_table: str) -> None:
    """Load incident CSV files: one typed row per report, and the lines that give none with the reason.

    Both tables are Parquet and replaced.
    """
    checked = incidents.checked_incidents(files.csv_lines(spark, input_path))
    incidents.clean_incidents(checked).write.mode("overwrite").parquet(clean_table)
    incidents.unusable_lines(checked).write.mode("overwrite").parquet(unusable_table)
