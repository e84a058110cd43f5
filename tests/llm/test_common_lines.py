"""Common lines on small made-up documents, against brute force."""

import random
from collections import Counter

import pytest

from tallyho.llm import common_lines
from tallyho.llm.components import Steps

SCHEMA = "doc_id bigint, text string, place int, lines string, n bigint"


def _key(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\f\r"))


@pytest.fixture(scope="module")
def texts():
    """Made-up lines, common and rare, in odd white space and letter case."""
    pick = random.Random(13)
    common = ["All rights reserved", "Ärger Über", "HOME | ABOUT", " "]
    made = []
    for k in range(80):
        own = [f"line {pick.randrange(60)}" for _ in range(pick.randrange(6))]
        own += [pick.choice(("", "\t", "\x0b ")) + pick.choice((c, c.upper() if c.isascii() else c)) + pick.choice(("", "\r")) for c in common if pick.random() < 0.4]
        pick.shuffle(own)
        made.append("\n".join(own))
    return [*made, None, "", "\n", "\n\nall rights reserved\n", "nur einmal\n" * 50, "ärger über", "\xa0HOME | ABOUT"]


@pytest.mark.parametrize("batches", [1, 5])
def test_against_brute_force(spark, texts, batches):
    held = Counter(k for t in texts for k in {_key(line) for line in (t or "").split("\n")} if k)
    want = {}
    for i, t in enumerate(texts):
        lines = (t or "").split("\n")
        kept = [line for line in lines if held[_key(line)] < 10]
        want[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    docs = spark.createDataFrame([(i, t, 1, "x", 2) for i, t in enumerate(texts)], SCHEMA)
    got = common_lines.without_common_lines(docs, batches=batches).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept) for r in got} == want and len(got) == len(texts)
    assert sum(n for _, n, _ in want.values()) > 100


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert common_lines.without_common_lines(docs).collect() == []


def test_runs_merge_by_level_without_shuffles(spark):
    """Batches of made-up hashes: counts add up across levels, and known common lines are not stored again."""
    runs = common_lines.LineRuns(Steps(spark, "test-runs"), least=3, buckets=2)
    for k in range(7):
        runs.add(spark.createDataFrame([(k, 1, 1), (k, 1, 1), (k, 2, k % 4), (k, 3, k)], "doc_id bigint, a bigint, b bigint"))
    assert [len(level) for level in runs.levels] == [1, 1, 1]
    assert runs.levels[0][0].where("a = 1").isEmpty()
    plan = runs.levels[1][0].unionByName(runs.levels[2][0]).groupBy("a", "b").sum("n")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert sorted((r.a, r.b) for r in runs.common_lines().distinct().collect()) == [(1, 1)]
    for k in range(7, 14):
        runs.add(spark.createDataFrame([(k, 2, 0), (k, 3, 6)], "doc_id bigint, a bigint, b bigint"))
    assert sorted((r.a, r.b) for r in runs.common_lines().distinct().collect()) == [(1, 1), (2, 0), (3, 6)]
