"""A recorded table read as a stream, in the order of one of its time columns.

The offset of the stream is a time: a micro-batch holds the rows after the last batch's latest
time, up to the latest one that the table has now. Nothing is copied or rewritten. Row groups
whose times lie outside a batch are skipped by their Parquet statistics, and every other row group
is a task of its own. A query restarted from its checkpoint goes on after the last time it has read,
with the rows that were added to the table since.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from tallyho.session import code_travels_whole

#: Before every time that a table may hold, and after all of them (2200-01-01).
BEGINNING_US, CLOSING_US = -(1 << 62), 7_258_118_400_000_000
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


@dataclass
class RowGroup(InputPartition):
    """A row group of a file, and the times (exclusive, inclusive) to take from it."""

    file: str
    number: int
    after_us: int
    until_us: int


def _micros(value: dt.datetime) -> int:
    value = value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    return (value - _EPOCH) // dt.timedelta(microseconds=1)


class RecordedReader(DataSourceStreamReader):
    """Row groups by the span of their times; the offset is ``{"until_us": ...}``."""

    def __init__(self, options: dict, schema: StructType):
        self.path, self.time = options["path"], options["timecolumn"]
        self.until_us = int(options["untilus"]) if "untilus" in options else None
        self.closed = options.get("closed") == "true"
        self.schema, self.columns = schema, schema.fieldNames()

    def _files(self):
        """Every Parquet file of the table, opened through the file system that its path names."""
        import pyarrow.fs as fs
        import pyarrow.parquet as pq

        store, root = fs.FileSystem.from_uri(self.path)
        found = store.get_file_info(root)
        names = [root] if found.is_file else sorted(f.path for f in store.get_file_info(fs.FileSelector(root, recursive=True)) if f.path.endswith(".parquet"))
        for name in names:
            yield name, pq.ParquetFile(name, filesystem=store, coerce_int96_timestamp_unit="us")

    def _spans(self):
        """(file, row group, first time, last time); a row group without statistics may hold any time."""
        for name, file in self._files():
            at = file.schema_arrow.get_field_index(self.time)
            place = next(i for i in range(file.metadata.num_columns) if file.metadata.schema.column(i).path == self.time) if at >= 0 else None
            for number in range(file.metadata.num_row_groups):
                stats = file.metadata.row_group(number).column(place).statistics
                if stats is None or not stats.has_min_max:
                    times = file.read_row_group(number, columns=[self.time]).column(0).drop_null().to_pylist()
                    if times:
                        yield name, number, _micros(min(times)), _micros(max(times))
                else:
                    yield name, number, _micros(stats.min), _micros(stats.max)

    def initialOffset(self) -> dict:
        return {"until_us": BEGINNING_US}

    def latestOffset(self) -> dict:
        if self.closed:
            return {"until_us": CLOSING_US}
        latest = max((last for *_, last in self._spans()), default=BEGINNING_US)
        return {"until_us": latest if self.until_us is None else min(latest, self.until_us)}

    def partitions(self, start: dict, end: dict) -> list[RowGroup]:
        after, until = start["until_us"], end["until_us"]
        closing = [RowGroup("", 0, after, until)] if after < CLOSING_US == until else []
        return [RowGroup(name, number, after, until) for name, number, first, last in self._spans() if last > after and first <= until] + closing

    def read(self, part: RowGroup) -> Iterator:
        import pyarrow as pa
        import pyarrow.compute as pc
        import pyarrow.fs as fs
        import pyarrow.parquet as pq
        from pyspark.sql.pandas.types import to_arrow_schema

        if not part.file:
            yield tuple(_EPOCH + dt.timedelta(microseconds=CLOSING_US) if c == self.time else None for c in self.columns)
            return
        store, _ = fs.FileSystem.from_uri(self.path)
        file = pq.ParquetFile(part.file, filesystem=store, coerce_int96_timestamp_unit="us")
        for batch in file.iter_batches(row_groups=[part.number], columns=self.columns):
            batch = batch.select(self.columns)
            times = pc.cast(pc.cast(batch.column(self.time), pa.timestamp("us")), pa.int64())
            inside = batch.filter(pc.and_(pc.greater(times, part.after_us), pc.less_equal(times, part.until_us)))
            yield inside.cast(to_arrow_schema(self.schema))


class RecordedTable(DataSource):
    @classmethod
    def name(cls) -> str:
        return "recorded_table"

    def schema(self) -> StructType:
        return StructType.fromJson(json.loads(self.options["schema"]))

    def streamReader(self, schema: StructType) -> RecordedReader:
        return RecordedReader(self.options, schema)


def read_recorded_stream(spark: SparkSession, path: str, time_column: str, until: dt.datetime | None = None, closed: bool = False) -> DataFrame:
    """Stream the Parquet table at ``path`` in the order of ``time_column``.

    Rows without a time are left out. With ``until``, the stream ends at that time for now; a later
    run with the same checkpoint and a later ``until`` goes on from there. A ``closed`` table gets no
    more rows: after the last one, the stream brings one that has only a time, far in the future, so that
    everything that waits for time to pass comes to its end. ``path`` is a local one
    or a URI that PyArrow can open on every worker (``hdfs://``, ``s3://``, ``gs://``, ``file://``).
    Rows added to the table later must have later times.
    """
    with code_travels_whole(__name__):
        spark.dataSource.register(RecordedTable)
    schema = spark.read.parquet(path).schema
    options = {"path": path, "timeColumn": time_column, "schema": schema.json()}
    if closed:
        options["closed"] = "true"
    elif until is not None:
        options["untilUs"] = str(_micros(until))
    return spark.readStream.format("recorded_table").options(**options).load()
