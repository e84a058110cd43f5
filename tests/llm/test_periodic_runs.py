"""Periodic runs of small made-up texts, against a search at every lag."""

import random

import numpy as np
import pytest

from tallyho.llm import periodic_runs

SCHEMA = "doc_id bigint, text string, runs string, start int"


def brute_force(words, least=12):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end - start >= q and end + q - start >= least:
                found.setdefault((start, end + q), q)
            start = end + 1
    return sorted((s, e - s, q) for (s, e), q in found.items())


def _made_up(pick):
    """A text over few words, often built from repeated and nested parts."""
    letters = "abcdefgh"[: pick.choice((1, 2, 2, 3, 8))]
    part = [pick.choice(letters) for _ in range(pick.choice((1, 2, 3, 5, 9, 17, 40, 70)))]
    for _ in range(pick.randrange(4)):
        k = pick.randrange(len(part))
        part = part * pick.choice((1, 2, 3)) + part[:k] + [pick.choice(letters) for _ in range(pick.randrange(3))]
    return part[:400]


def test_against_every_lag(spark):
    pick = random.Random(11)
    texts = [_made_up(pick) for _ in range(900)]
    texts += [["a"] * 300, ["a"] * 150 + ["b"] + ["a"] * 150, list("ab" * 60 + "a" + "ba" * 60), ["x"] * 11, ["x"] * 12]
    rows = [*(" ".join(t) for t in texts), None, "", " \n ", "one"]
    got = periodic_runs.periodic_runs(spark.createDataFrame([(i, t, "r", 1) for i, t in enumerate(rows)], SCHEMA)).collect()
    assert len(got) == len(rows)
    for r in got:
        words = (rows[r.doc_id] or "").split()
        want = brute_force(words)
        assert (r.n_words, [tuple(x) for x in r.runs]) == (len(words), want)
        gone = {k for start, length, period in want for k in range(start + period, start + length)}
        assert r.collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)
    assert sum(len(r.runs) for r in got) > 2000


@pytest.mark.parametrize("period", [15, 16, 31, 500, 3001])
def test_long_periods(period):
    pick = np.random.default_rng(period)
    own, part = pick.integers(0, 2**63, 900, np.uint64), pick.integers(0, 2**63, period, np.uint64)
    x = np.concatenate((own, np.tile(part, 3)[: 2 * period + period // 3], own[::-1], [np.uint64(7)]))
    assert periodic_runs.find_runs(x, np.array([len(x) - 1])).tolist() == [[900, 900 + 2 * period + period // 3, period]]


def test_empty_table(spark):
    assert periodic_runs.periodic_runs(spark.createDataFrame([], SCHEMA)).collect() == []
