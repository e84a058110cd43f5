"""Incident reports: a clean typed table from CSV lines, with unusable lines set aside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyho.sources.files import INCIDENT_SCHEMA, csv_record, typed_fields

_CALENDAR_DAY = r"^(\d{2})/(\d{2})/(\d{4})$"
_CLOCK_TIME = r"^([01][0-9]|2[0-3]):[0-5][0-9]$"


def _report_date(text: Column) -> Column:
    """The day written MM/DD/YYYY; null when there is no such day."""
    iso = F.regexp_replace(text, _CALENDAR_DAY, "$3-$1-$2")
    return F.when(text.rlike(_CALENDAR_DAY), iso.try_cast("date"))


def checked_incidents(lines: DataFrame) -> DataFrame:
    """Every line with its typed fields and, in ``reason``, why it is unusable (null when it is fine).

    A line is unusable if its double quotes do not pair up, it has not exactly twelve
    fields, or its date or time is not a real one. Fields lose outer spaces; emptied
    fields are null.
    """
    quotes = F.length("value") - F.length(F.replace(F.col("value"), F.lit('"'), F.lit("")))
    parsed = lines.withColumn("record", csv_record(F.col("value"), INCIDENT_SCHEMA, "other_fields"))
    trimmed = {
        f.name: F.nullif(F.btrim(c), F.lit("")) if f.name not in ("X", "Y") else c
        for f, c in zip(INCIDENT_SCHEMA.fields, typed_fields(F.col("record"), INCIDENT_SCHEMA))
    }
    fields = parsed.withColumns(trimmed)
    reason = (
        F.when(quotes % 2 == 1, "unpaired quote")
        .when(F.col("record.other_fields").isNotNull(), "not twelve fields")
        .when(_report_date(F.col("date")).isNull(), "no such date")
        .when(~F.coalesce(F.col("time").rlike(_CLOCK_TIME), F.lit(False)), "no such time")
    )
    return fields.withColumn("reason", reason).withColumn("date", _report_date(F.col("date"))).drop("record")


def clean_incidents(checked: DataFrame) -> DataFrame:
    """One typed row per report; lines equal in every field are one report."""
    return checked.where(F.col("reason").isNull()).select(*INCIDENT_SCHEMA.fieldNames()).distinct()


def tidy_records(records: DataFrame) -> DataFrame:
    """Typed records under the rules for CSV lines: texts without outer spaces, only real dates and times."""
    texts = {f.name: F.nullif(F.btrim(f.name), F.lit("")) for f in INCIDENT_SCHEMA.fields if f.name not in ("X", "Y")}
    tidy = records.withColumns(texts).withColumn("date", _report_date(F.col("date")))
    return tidy.where(F.col("date").isNotNull() & F.col("time").rlike(_CLOCK_TIME)).select(*INCIDENT_SCHEMA.fieldNames())


def incident_summary(reports: DataFrame) -> DataFrame:
    """``level, ppdistrict, category, reports, first_date, last_date`` of distinct reports, with all subtotals.

    A column that a level does not use is null; a null district or category is also a group of its own.
    """
    level = F.element_at(F.array(*map(F.lit, ("district_category", "district", "category", "all"))), F.grouping_id().cast("int") + 1)
    cube = reports.distinct().cube("ppdistrict", "category").agg(
        level.alias("level"), F.count(F.lit(1)).alias("reports"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    return cube.select("level", "ppdistrict", "category", "reports", "first_date", "last_date")


def unusable_lines(checked: DataFrame) -> DataFrame:
    """``path, text, reason`` of every line that gives no report."""
    return checked.where(F.col("reason").isNotNull()).select("path", F.col("value").alias("text"), "reason")
