"""File and database readers with declared schemas.

Every reader takes a path or glob and a declared schema; nothing is inferred,
so a scan never makes an extra pass over the data and a bad file cannot change
column types.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, DoubleType, NumericType, StringType, StructField, StructType, VariantType

from tallyho.functions.scalars import java_trim

INCIDENT_FIELDS = [
    "incidentnum", "category", "description", "dayofweek", "date", "time",
    "ppdistrict", "resolution", "address", "X", "Y", "pdid",
]

# Incident report record: strings, except the X and Y coordinates.
INCIDENT_SCHEMA = StructType(
    [StructField(n, DoubleType() if n in ("X", "Y") else StringType()) for n in INCIDENT_FIELDS]
)

DECIMAL_NUMBER = r"^\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*$"

# Timestamps in text formats keep microseconds and an explicit offset.
TEXT_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One ``value`` row per line of the text files under a path or glob."""
    return spark.read.text(path)


def csv_lines(spark: SparkSession, path: str, schema: StructType = INCIDENT_SCHEMA) -> DataFrame:
    """``path, value`` of the lines of CSV files, without empty lines and repeated headers."""
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("path"), "value")
    return lines.where(~F.col("value").isin("", ",".join(schema.fieldNames())))


def csv_record(line: Column, schema: StructType, malformed: str | None = None) -> Column:
    """A CSV line as a struct of text fields.

    With ``malformed``, a field of that name holds the line if it has more or fewer
    fields than the schema, and null otherwise.
    """
    names = schema.fieldNames() + ([malformed] if malformed else [])
    options = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"} | ({"columnNameOfCorruptRecord": malformed} if malformed else {})
    return F.from_csv(line, ", ".join(f"`{n}` string" for n in names), options)


def typed_fields(record: Column, schema: StructType) -> list[Column]:
    """The text fields of a record cast to the schema's types; only decimal numbers are numbers."""
    out = []
    for f in schema.fields:
        text = record.getField(f.name)
        if isinstance(f.dataType, DoubleType):
            # A plain cast would also take NaN, Infinity and the suffixes of literals.
            text = F.when(text.rlike(DECIMAL_NUMBER), text.cast("double"))
        elif not isinstance(f.dataType, StringType):
            text = text.try_cast(f.dataType)
        out.append(text.alias(f.name))
    return out


def read_csv_typed(spark: SparkSession, path: str, schema: StructType = INCIDENT_SCHEMA) -> DataFrame:
    """CSV files into a declared record type.

    Quoted fields may hold commas and doubled quotes; fields are kept verbatim;
    an empty field is null, missing trailing fields are null and extra fields
    are dropped; a value that does not parse as its type is null. Empty lines
    and lines repeating the header are skipped.
    """
    records = csv_lines(spark, path, schema).select(csv_record(F.col("value"), schema).alias("record"))
    return records.select(typed_fields(F.col("record"), schema))


def read_json(
    spark: SparkSession, path: str, schema: StructType = INCIDENT_SCHEMA, observation: Observation | None = None
) -> DataFrame:
    """JSON-lines files with a declared schema of plain (not nested) types.

    Fields are taken by exact key; a missing key, JSON null or a value of the
    wrong type gives null while the rest of the record is kept. Blank lines give
    no row. Lines that are not one complete JSON object give no row and are
    counted (``bad_lines``) through the optional ``observation``.
    """
    lines = spark.read.text(path).where(java_trim(F.col("value")) != F.lit(""))
    # Within a list, anything after the object is an error or a second element.
    typeless = StructType([StructField(f.name, VariantType()) for f in schema.fields])
    listed = F.from_json(F.concat(F.lit("["), "value", F.lit("]")), ArrayType(typeless), {"allowNonNumericNumbers": "false"})
    lines = lines.select("value", listed.alias("listed"))
    is_object = java_trim(F.col("value")).startswith("{") & java_trim(F.col("value")).endswith("}") & F.coalesce(F.size("listed") == 1, F.lit(False))
    if observation is not None:
        lines = lines.observe(observation, F.count_if(~is_object).alias("bad_lines"))
    record = lines.where(is_object).select(F.get("listed", F.lit(0)).alias("r"))
    return record.select([_json_value(F.col("r").getField(f.name), f.dataType).alias(f.name) for f in schema.fields])


def _json_value(value: Column, data_type: DataType) -> Column:
    """A JSON value as ``data_type``; null where it was written as another type, such as a number in quotes."""
    found = F.schema_of_variant(value)
    if isinstance(data_type, NumericType):
        fits = ~found.isin("STRING", "BOOLEAN")
    else:
        fits = found == ("BOOLEAN" if isinstance(data_type, BooleanType) else "STRING")
    return F.when(fits, F.try_variant_get(value, "$", data_type.simpleString()))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Parquet files with their stored schema."""
    return spark.read.parquet(path)


def read_by_format(
    spark: SparkSession,
    path: str,
    fmt: str | None = None,
    schema: StructType | str | None = None,
    options: dict | None = None,
) -> DataFrame:
    """Load by a format name given at run time; the session default (Parquet) when none.

    Text formats (``csv``, ``json``) read with a header line and microsecond
    timestamps unless ``options`` say otherwise.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    opts = {}
    if fmt in ("csv", "json"):
        opts["timestampFormat"] = TEXT_TIMESTAMP_FORMAT
    if fmt == "csv":
        opts["header"] = "true"
    opts.update(options or {})
    reader = reader.options(**opts)
    if fmt is None:
        return reader.load(path)
    return reader.format(fmt).load(path)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower: int,
    upper: int,
    partitions: int = 8,
    properties: dict | None = None,
) -> DataFrame:
    """A database table read in ``partitions`` parallel ranges of a numeric column.

    The bounds only shape the ranges: rows outside them land in the first or
    last range, so every row is read exactly once.
    """
    return spark.read.jdbc(
        url, table, column=column, lowerBound=lower, upperBound=upper, numPartitions=partitions, properties=properties or {}
    )


def split_runtime_schema(lines: DataFrame, schema_text: str = "name;age", value_col: str = "value") -> DataFrame:
    """Split lines on every comma into string columns named by ``schema_text``.

    Column names come from ``schema_text`` split on ``;``. The first field is
    kept as is; later fields lose leading and trailing characters up to U+0020.
    A missing field is null; extra fields are ignored.
    """
    names = [n for n in schema_text.split(";")]
    parts = F.split(F.col(value_col), ",", -1)
    cols = []
    for i, name in enumerate(names):
        field = F.get(parts, i)
        cols.append((field if i == 0 else java_trim(field)).cast("string").alias(name))
    return lines.select(*cols)


def read_delimited_runtime_schema(spark: SparkSession, path: str, schema_text: str = "name;age") -> DataFrame:
    """Text files of comma-separated lines into columns named at run time."""
    return split_runtime_schema(spark.read.text(path), schema_text)
