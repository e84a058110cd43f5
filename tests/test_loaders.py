"""Loaders and record shaping: expected-result SQL on the tables, round trips through files."""

import csv
import json
import os
import tempfile

import pytest
from pyspark.sql import Observation

from tallyho.plans import loaders, loaders_sql
from tallyho.sources import files
from tests.helpers import assert_same_bag

CASES = [
    (loaders.read_parquet, loaders_sql.STORED_BIDS_SQL),
    (loaders.read_delimited_runtime_schema, loaders_sql.RUNTIME_SCHEMA_PEOPLE_SQL),
    (loaders.sql_over_view, loaders_sql.PEOPLE_NAME_TEXT_SQL),
    (loaders.nest_columns, loaders_sql.NESTED_METRICS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, data_root, job, sql, folder):
    tables = f"{data_root}/{folder}"
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} folder")
    assert_same_bag(job(spark, tables), tables, sql)


def _write(dirpath, name, lines):
    with open(os.path.join(dirpath, name), "w", encoding="utf-8", newline="") as f:
        for line in lines:
            f.write(line + "\n")


HEADER = ",".join(files.INCIDENT_FIELDS)


def test_csv_typed_rules(spark):
    d = tempfile.mkdtemp(prefix="csv-")
    rows = [
        HEADER,
        '000000001,THEFT,"Theft, minor",Monday,01/02/2025,10:00,NORTH,"ARREST, ""BOOKED""",1 Main St ,-101.5,33.25,0001',
        "",
        HEADER,
        "000000002,FRAUD,Fraud,Tuesday,01/03/2025,11:00,SOUTH,NONE,2 Main St,n/a,,0002",
        "000000003,ARSON",
        "000000004,A,B,C,D,E,F,G,H,1.0,2.0,P,extra,fields",
    ]
    _write(d, "a.csv", rows)
    got = sorted(files.read_csv_typed(spark, d + "/*.csv").collect(), key=lambda r: r.incidentnum)
    assert [r.incidentnum for r in got] == ["000000001", "000000002", "000000003", "000000004"]
    assert got[0].description == "Theft, minor" and got[0].resolution == 'ARREST, "BOOKED"'
    assert got[0].address == "1 Main St " and got[0].X == -101.5
    assert got[1].X is None and got[1].Y is None and got[1].pdid == "0002"
    assert got[2].category == "ARSON" and got[2].pdid is None
    assert got[3].pdid == "P"


def test_csv_matches_python_csv(spark, data_root):
    tables = f"{data_root}/sf0.01"
    lines = spark.read.parquet(f"{tables}/incident_csv_lines.parquet").orderBy("path", "line_no").collect()
    d = tempfile.mkdtemp(prefix="csv-")
    by_path = {}
    for r in lines:
        by_path.setdefault(r.path, []).append(r.value)
    for i, (p, vals) in enumerate(sorted(by_path.items())):
        _write(d, f"f{i}.csv", vals)
    want = []
    for vals in by_path.values():
        for v in vals:
            if v == "" or v == HEADER:
                continue
            f = next(csv.reader([v]))
            f = (f + [None] * 12)[:12]
            f = [None if x == "" else x for x in f]

            def num(x):
                try:
                    return float(x) if x is not None else None
                except ValueError:
                    return None

            f[9], f[10] = num(f[9]), num(f[10])
            want.append(tuple(f))
    got = [tuple(r) for r in files.read_csv_typed(spark, d + "/*.csv").collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, want))


def test_json_rules(spark):
    d = tempfile.mkdtemp(prefix="json-")
    _write(
        d,
        "a.json",
        [
            json.dumps({"incidentnum": "1", "X": -1.5, "Y": 2.0, "extra": {"k": 1}}),
            "",
            json.dumps({"incidentnum": "2", "X": "-1.5", "description": "café"}),
            '{"incidentnum": "3", "description": "café"}',
            '{"incidentnum": "4", "X": 1.0',
            json.dumps({"incidentnum": "5", "resolution": None}),
        ],
    )
    bad = Observation("json")
    got = {r.incidentnum: r for r in files.read_json(spark, d, observation=bad).collect()}
    assert set(got) == {"1", "2", "3", "5"}
    assert got["1"].X == -1.5 and got["2"].X is None
    assert got["2"].description == got["3"].description == "café"
    assert bad.get["bad_lines"] == 1


def test_json_wrong_types_and_incomplete_objects(spark):
    d = tempfile.mkdtemp(prefix="json-")
    # Deliberately malformed lines, made up for this test.
    _write(
        d,
        "a.json",
        [
            '{"incidentnum": 2, "category": "number as text", "X": true}',
            '{"incidentnum": "b", "category": {"k": 1}, "X": "NaN", "Y": 1.5e3}',
            '{"incidentnum": "c"} trailing',
            '{"incidentnum": "d"}{"incidentnum": "e"}',
            '{"incidentnum": "f"},{"incidentnum": "g"}',
            '{"incidentnum": "h", "X": NaN}',
            "[1]",
            "{}",
        ],
    )
    bad = Observation("malformed")
    got = files.read_json(spark, d, observation=bad).select("incidentnum", "category", "X", "Y").collect()
    assert [tuple(r) for r in got] == [(None, "number as text", None, None), ("b", None, None, 1500.0), (None, None, None, None)]
    assert bad.get["bad_lines"] == 5


def test_by_format_round_trip(spark, data_root, tmp_path):
    lots = spark.read.parquet(f"{data_root}/sf0.001/auction_lots.parquet")
    schema = lots.schema
    base = str(tmp_path)
    lots.write.parquet(base + "/p")
    lots.write.option("timestampFormat", files.TEXT_TIMESTAMP_FORMAT).json(base + "/j")
    lots.write.option("timestampFormat", files.TEXT_TIMESTAMP_FORMAT).option("header", "true").csv(base + "/c")
    want = sorted(lots.collect())
    assert sorted(files.read_by_format(spark, base + "/p").collect()) == want
    assert sorted(files.read_by_format(spark, base + "/p", "parquet").collect()) == want
    assert sorted(files.read_by_format(spark, base + "/j", "json", schema).select(*schema.names).collect()) == want
    assert sorted(files.read_by_format(spark, base + "/c", "csv", schema).collect()) == want


def test_load_incidents_sets_unusable_lines_aside(spark, tmp_path):
    # Made-up reports.
    good = 'a1,Theft,"bag, ""red""",Monday,02/29/2024,23:59,North,, 5 Low St ,1.5,,p1'
    lines = {
        ",".join(files.INCIDENT_SCHEMA.fieldNames()): None,
        "": None,
        good: "report",
        good.replace(" 5 Low St ", "5 Low St"): "report",
        good.replace("1.5", "n/a"): "report",
        "   ": "not twelve fields",
        good + ",": "not twelve fields",
        good[:-3]: "not twelve fields",
        good.replace('bag, ""red"""', 'bag""'): "unpaired quote",
        good.replace("2024", "2023"): "no such date",
        good.replace("02/29", "2/29"): "no such date",
        good.replace("23:59", "24:00"): "no such time",
        good.replace("23:59", ""): "no such time",
    }
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("\n".join(lines) + "\n")
    loaders.load_incidents_job(spark, str(tmp_path / "in"), str(tmp_path / "clean"), str(tmp_path / "bad"))
    clean = sorted(spark.read.parquet(str(tmp_path / "clean")).collect(), key=lambda r: r.X or 0)
    assert [(r.X, r.Y, r.description, r.address, r.resolution, str(r.date)) for r in clean] == [
        (x, None, 'bag, "red"', "5 Low St", None, "2024-02-29") for x in (None, 1.5)
    ]
    bad = {r.text: r.reason for r in spark.read.parquet(str(tmp_path / "bad")).collect()}
    assert bad == {k: v for k, v in lines.items() if v not in (None, "report")}


def test_incident_summary(spark):
    """Made-up reports: equal ones count once, and every level adds up to the same number."""
    from tallyho.operators import incidents

    base = ["1", "Theft", None, "Monday", "03/01/2024", "10:00", "North", None, None, 1.0, None, "7"]
    rows = [base, base, [" 1 ", *base[1:]], ["2", *base[1:6], " ", *base[7:]], ["3", None, *base[2:4], "02/30/2024", *base[5:]], [*base[:5], "24:00", *base[6:]], ["4", None, *base[2:]]]
    tidy = incidents.tidy_records(spark.createDataFrame([tuple(r) for r in rows], files.INCIDENT_SCHEMA))
    got = {(r.level, r.ppdistrict, r.category): r.reports for r in incidents.incident_summary(tidy).collect()}
    assert got == {
        ("district_category", "North", "Theft"): 1, ("district_category", None, "Theft"): 1, ("district_category", "North", None): 1,
        ("district", "North", None): 2, ("district", None, None): 1, ("category", None, "Theft"): 2, ("category", None, None): 1, ("all", None, None): 3,
    }
