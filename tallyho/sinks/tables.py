"""Append-only result tables.

A target is either a catalog table name or a storage path (Parquet). Tables are
created on first use and only ever appended to; an append whose declared
fields differ in name or type from the existing table is refused before
anything is written. Streaming results append per micro-batch under a
``batch_id`` partition that a replayed batch overwrites, which makes the sink
idempotent under restarts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class SchemaMismatch(ValueError):
    """An append whose fields differ from the target table's."""


def _is_path(target: str) -> bool:
    return "/" in target or ":" in target


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a storage path exists (through the session's Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def existing_schema(spark: SparkSession, target: str) -> StructType | None:
    if _is_path(target):
        if not path_exists(spark, target):
            return None
        try:
            return spark.read.parquet(target).schema
        except AnalysisException as e:
            if e.getCondition() != "UNABLE_TO_INFER_SCHEMA":  # a folder without data yet
                raise
            return None
    if spark.catalog.tableExists(target):
        return spark.table(target).schema
    return None


def typed_fields(df: DataFrame, fields: Mapping[str, tuple[Column | str, str]]) -> DataFrame:
    """Project ``name -> (expression, type)`` in declared order."""
    cols = []
    for name, (expr, dtype) in fields.items():
        c = F.col(expr) if isinstance(expr, str) else expr
        cols.append(c.cast(dtype).alias(name))
    return df.select(*cols)


def _same_fields(a: StructType, b: StructType, ignore: tuple[str, ...] = ()) -> bool:
    def key(s):
        return [(f.name, f.dataType.simpleString()) for f in s.fields if f.name not in ignore]

    return key(a) == key(b)


def append_table(
    spark: SparkSession,
    rows: DataFrame,
    target: str,
    fields: Mapping[str, tuple[Column | str, str]] | None = None,
    buckets: tuple[int, Sequence[str]] | None = None,
) -> None:
    """Append ``rows`` (optionally projected to declared typed ``fields``) to ``target``.

    Creates the target if it is missing; raises :class:`SchemaMismatch` without
    writing when the fields differ from the existing table's. With ``buckets`` (a number and key
    columns) the rows of a key are stored together and sorted, so tables with the same buckets are
    joined by these keys without a shuffle. Only catalog tables can have buckets, the same at every append.
    """
    if buckets is not None and _is_path(target):
        raise ValueError("only a table of the catalog can have buckets")
    out = typed_fields(rows, fields) if fields is not None else rows
    current = existing_schema(spark, target)
    if current is not None and not _same_fields(current, out.schema):
        raise SchemaMismatch(f"append to {target} refused: {out.schema.simpleString()} != {current.simpleString()}")
    if buckets is not None:
        count, keys = buckets
        # Each task holds whole buckets and so writes one file for each.
        out.repartition(count, *keys).write.mode("append").bucketBy(count, *keys).sortBy(*keys).saveAsTable(target)
        return
    writer = out.write.mode("append")
    if _is_path(target):
        writer.parquet(target)
    else:
        writer.saveAsTable(target)


_CHECKED_TARGETS: dict[str, str] = {}


def append_batch(spark: SparkSession, rows: DataFrame, batch_id: int, target_path: str) -> None:
    """Append one micro-batch under ``batch_id=<id>``, replacing that batch if replayed.

    Only the batch's own partition is overwritten (dynamic partition
    overwrite), so earlier batches are never touched. The target's schema is
    checked once per process, not re-read on every batch.
    """
    out = rows.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
    shape = out.schema.simpleString()
    if _CHECKED_TARGETS.get(target_path) != shape:
        current = existing_schema(spark, target_path)
        if current is not None and not _same_fields(current, out.schema, ignore=("batch_id",)):
            raise SchemaMismatch(f"append to {target_path} refused: {shape} != {current.simpleString()}")
        _CHECKED_TARGETS[target_path] = shape
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(target_path)
    )


def latest_per_key(history: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The latest appended row per key of an append-only history table."""
    by = F.struct(*[F.col(c) for c in order])
    return history.groupBy(*keys).agg(F.max_by(F.struct(*history.columns), by).alias("r")).select("r.*")
