"""User-function surfaces: a vectorized scalar UDF (DataFrame and SQL) and a
table function that yields zero or more rows per input row.

These exist so that user code that cannot be written with built-in functions
still runs partitioned on the executors, with Arrow batches instead of one
Python call per row wherever Spark allows it.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf, udtf
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tallyho.session import ship_package


@pandas_udf(StringType())
def format_count(word: pd.Series, count: pd.Series) -> pd.Series:
    """``word: count`` for a batch of rows (an example user function)."""
    return word.astype("string") + ": " + count.astype("int64").astype("string")


def udf_column(counts: DataFrame) -> DataFrame:
    """Apply the user function in DataFrame code: ``word, text``."""
    ship_package(counts.sparkSession)
    return counts.select("word", format_count("word", "count").alias("text"))


def udf_sql(spark: SparkSession, counts: DataFrame, view: str = "word_counts", name: str = "format_count") -> DataFrame:
    """Register the user function by name and call it from SQL over a view."""
    ship_package(spark)
    spark.udf.register(name, format_count)
    counts.createOrReplaceTempView(view)
    return spark.sql(f"SELECT word, {name}(word, `count`) AS text FROM {view}")


@udtf(returnType=StructType([StructField("position", IntegerType()), StructField("word", StringType())]), useArrow=True)
class SplitWords:
    """Yield ``(position, word)`` for each word of a line.

    The word pattern is compiled once per function instance (one-time setup on
    the worker), not once per row.
    """

    def __init__(self):
        import regex

        self.pattern = regex.compile(r"\p{L}+")

    def eval(self, line: str):
        if line is None:
            return
        for i, m in enumerate(self.pattern.finditer(line), start=1):
            yield i, m.group(0)


def udtf_flat_map(spark: SparkSession, lines: DataFrame, name: str = "split_words") -> DataFrame:
    """``path, line_no, position, word`` via the table function in a lateral join."""
    ship_package(spark)
    spark.udtf.register(name, SplitWords)
    return spark.sql(
        f"SELECT l.path, l.line_no, w.position, w.word FROM {{lines}} l, LATERAL {name}(l.value) w",
        lines=lines,
    )

