"""Find and collapse stretches of text that repeat themselves with a fixed period.

A *run* of period ``q`` is a stretch of words in which words ``q`` apart are equal, at least two
periods long and as long as possible. The runs of all texts of a batch are found together:

* Periods below ``2 * LEAST_WINDOW`` are found by comparing the words with themselves at each lag.
* For longer ones, windows of 8, 16, 32... words are taken, and of these the ones whose smallest
  word hash lies at an edge. Which windows that are depends on their words alone, and one of them
  starts in every stretch as long as the window. A run with a period of two to four windows
  therefore holds an equal pair of them exactly one period apart, from which it is extended.
* Windows that themselves repeat a period of at most a quarter of their length would meet in too
  many pairs. They lie in runs that shorter windows have found, and a longer run around them
  crosses an end of such a run, so every lag is tried there instead.

This finds every run. The work grows with ``n log n`` for ``n`` words, also for a text that is one
word over and over.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.llm.words import EXACT, Words, mix, words_of
from tallyho.session import ship_package

#: Words of the shortest run that counts.
LEAST_WORDS = 12
#: Words of the smallest window.
LEAST_WINDOW = 8

_STEP = np.uint64(0xD1342543DE82EF95)
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _at_lag(x: np.ndarray, lag: int, least: int) -> np.ndarray:
    """Rows (start, end, lag) of the stretches of ``least`` words and two lags that repeat at ``lag``."""
    same = np.flatnonzero(x[:-lag] == x[lag:])
    first = np.flatnonzero(np.append(True, np.diff(same) > 1)) if len(same) else same
    long = np.diff(np.append(first, len(same)))
    used = long + lag >= max(least, 2 * lag)
    start = same[first[used]]
    return np.stack([start, start + long[used] + lag, np.full(len(start), lag)], axis=1)


def _first_difference(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading values of two arrays agree."""
    n, at, size = min(len(a), len(b)), 0, 64
    while at < n:
        differ = a[at : min(n, at + size)] != b[at : min(n, at + size)]
        if differ.any():
            return at + int(differ.argmax())
        at, size = at + size, 2 * size
    return n


def _extended(x: np.ndarray, at: np.ndarray, lag: np.ndarray) -> np.ndarray:
    """The runs, as (start, end, lag), around words ``at`` that are repeated ``lag`` words later."""
    found, last, reached = [], 0, 0
    for k in np.lexsort((at, lag)):
        i, q = int(at[k]), int(lag[k])
        if q == last and i < reached:
            continue
        after = _first_difference(x[i:], x[i + q :])
        before = _first_difference(x[:i][::-1], x[: i + q][::-1])
        last, reached = q, i + after
        if before + after >= q:
            found.append((i - before, i + after + q, q))
    return np.array(found, np.int64).reshape(-1, 3)


def _window_pairs(windows: np.ndarray, at: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(place, lag) of equal windows that start two to four widths apart."""
    at = at[np.argsort(windows[at], kind="stable")]
    keys, places, lags = windows[at], [], []
    step, near = 0, np.arange(len(at))
    while len(near):
        step += 1
        near = near[near + step < len(at)]
        gap = at[near + step] - at[near]
        reached = (keys[near + step] == keys[near]) & (gap < 4 * width)
        near, gap = near[reached], gap[reached]
        places.append(at[near[gap >= 2 * width]])
        lags.append(gap[gap >= 2 * width])
    return (np.concatenate(places), np.concatenate(lags)) if places else (at, at)


def _beside_runs(x: np.ndarray, windows: np.ndarray, runs: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(place, lag) of equal words beside the ends of runs, at every lag of two to four widths."""
    ends = np.unique(np.concatenate((runs[:, 0] - 1, runs[:, 1])))
    ends, places, lags = ends[ends >= 0], [], []
    last = len(windows) - 1
    for at in np.split(ends, range(64, len(ends), 64)):
        at, lag = (v.ravel() for v in np.meshgrid(at, np.arange(2 * width, 4 * width), indexing="ij"))
        inside = at + lag < len(x)
        at, lag = at[inside], lag[inside]
        # The run goes on for a window or more to one side at least.
        right, left = at + lag <= last, (at >= width - 1) & (at + lag - width + 1 <= last)
        right[right] = windows[at[right]] == windows[(at + lag)[right]]
        left[left] = windows[at[left] - width + 1] == windows[(at + lag)[left] - width + 1]
        places.append(at[right | left])
        lags.append(lag[right | left])
    return np.concatenate(places), np.concatenate(lags)


def find_runs(x: np.ndarray, bounds: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """Rows (start, end, period) of every run of at least ``least`` words, ordered by start and period.

    ``x`` holds a hash for each word; text ``k`` ends before ``bounds[k]``, where a value stands that
    occurs nowhere else, so no run crosses it.
    """
    runs = [_at_lag(x, q, min(least, LEAST_WINDOW)) for q in range(1, min(2 * LEAST_WINDOW, len(x)))]
    sizes = np.diff(np.append(-1, bounds)) - 1
    place, windows, least_hash, width = np.arange(len(x)), x, x, 1
    while True:
        # Only texts that can hold a run of this size go on.
        long = sizes >= 4 * max(width, LEAST_WINDOW)
        if not long.any():
            break
        if not long.all():
            kept = np.repeat(long, sizes + 1)
            x, place, sizes = x[kept], place[kept], sizes[long]
            windows, least_hash = (v[kept[: len(v)]][: len(x) - width + 1] for v in (windows, least_hash))
        if width >= LEAST_WINDOW:
            known = np.concatenate(runs)
            known = known[(known[:, 2] <= width // 4) & (known[:, 1] - known[:, 0] >= width)]
            start = np.searchsorted(place, known[:, 0])
            here = start < len(place)
            here[here] = place[start[here]] == known[here, 0]
            known = np.stack([start, start + known[:, 1] - known[:, 0]], axis=1)[here]
            depth = np.zeros(len(x) + 1, np.int32)
            np.add.at(depth, known[:, 0], 1)
            np.add.at(depth, known[:, 1] - width + 1, -1)
            edge = (x[: len(windows)] == least_hash) | (x[width - 1 : width - 1 + len(windows)] == least_hash)
            at, lag = _window_pairs(windows, np.flatnonzero(edge & (np.cumsum(depth)[: len(windows)] == 0)), width)
            if len(known):
                more_at, more_lag = _beside_runs(x, windows, known, width)
                at, lag = np.append(at, more_at), np.append(lag, more_lag)
            found = _extended(x, at, lag)
            found[:, 1] += place[found[:, 0]] - found[:, 0]
            found[:, 0] = place[found[:, 0]]
            runs.append(found)
        windows = mix(windows[:-width] * _STEP + windows[width:])
        least_hash = np.minimum(least_hash[:-width], least_hash[width:])
        width *= 2
    runs = np.concatenate(runs) if runs else np.zeros((0, 3), np.int64)
    runs = runs[runs[:, 1] - runs[:, 0] >= np.maximum(least, 2 * runs[:, 2])]
    # A run also repeats at multiples of its period.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.append(True, (np.diff(runs[:, :2], axis=0) != 0).any(axis=1))[: len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _runs_by_text(words: Words, least: int) -> list[np.ndarray]:
    """The runs of each row, numbered from its first word."""
    n = words.rows()
    bounds = words.first[1:] + np.arange(n)
    x = np.empty(len(words.hashes) + n, np.uint64)
    x[np.arange(len(words.hashes)) + np.repeat(np.arange(n), words.counts())] = words.hashes
    x[bounds] = mix(np.arange(1, n + 1, dtype=np.uint64) << np.uint64(40))
    runs = find_runs(x, bounds, least)
    text = np.searchsorted(bounds, runs[:, 0])
    runs[:, :2] -= (words.first[:-1] + np.arange(n))[text][:, None]
    return np.split(runs, np.searchsorted(text, np.arange(1, n)))


def _collapsed(text: bytes, runs: np.ndarray) -> bytes:
    """The words of a text without those that repeat the first period of a run, joined by one space."""
    words = text.split()
    if len(runs):
        depth = np.zeros(len(words) + 1, np.int64)
        np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
        np.add.at(depth, runs[:, 1], -1)
        words = [words[k] for k in np.flatnonzero(np.cumsum(depth)[:-1] == 0)]
    return b" ".join(words)


def periodic_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` for every row of ``doc_id`` and ``text``.

    ``runs`` is an array of ``(start, length, period)`` in words, ordered by start and period; each has
    its smallest period. ``collapsed`` keeps only the first period of every run. Words are separated
    by ASCII white space and compared as written. A null, empty or blank text has no words and no
    runs; rows that share a ``doc_id`` are separate texts; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def run(batches):
        for batch in batches:
            for words in words_of(batch.column(1), EXACT):
                found, sizes = _runs_by_text(words, least), words.counts()
                flat = np.concatenate(found)
                fields = [pa.array(v) for v in (flat[:, 0], flat[:, 1] - flat[:, 0], flat[:, 2])]
                offsets = np.append(0, np.cumsum([len(r) for r in found])).astype(np.int32)
                runs = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(fields, fields=list(_RUNS.value_type)))
                texts = batch.column(1).slice(words.row, len(found))
                kept = [_collapsed((t.as_py() or "").encode(), r).decode() for t, r in zip(texts, found)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(words.row, len(found)), pa.array(sizes, pa.int64()), runs, pa.array(kept, pa.string())],
                    names=["doc_id", "n_words", "runs", "collapsed"],
                )

    return rows.mapInArrow(run, "doc_id bigint, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")


def run_digests(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """Per document: the number of its runs, the longest one, and digests of all runs and of what stays.

    Of equally long runs the first counts, then the one with the shorter period. Without a run,
    ``start``, ``length``, ``period`` and ``exponent_milli`` are null.
    """
    found = periodic_runs(docs, least)
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"])), "")
    rows = found.select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), longest.alias("top"), F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    length = -F.col("top.shorter")
    return rows.select("doc_id", "n_runs", "top.start", length.alias("length"), "top.period", F.expr("-1000 * top.shorter div top.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
