"""Record shaping: nested records and SQL over temporary views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def nest_columns(df: DataFrame, fields: Sequence[str] = ("m1", "m2", "m3"), name: str = "metric") -> DataFrame:
    """Pack flat columns into one struct column (never null itself)."""
    keep = [c for c in df.columns if c not in fields]
    return df.select(*keep, F.struct(*fields).alias(name))


def sql_over_view(spark: SparkSession, people: DataFrame, view: str = "people") -> DataFrame:
    """Register ``people`` as a temporary view, select names and render ``Name: <name>``."""
    people.createOrReplaceTempView(view)
    return spark.sql(f"SELECT concat('Name: ', name) AS text FROM {view}")
