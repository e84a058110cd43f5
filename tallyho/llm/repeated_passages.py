"""Remove passages that repeat across documents, whatever their place.

A window is ``width`` consecutive words. Neighbouring windows that share a minimiser (their
smallest word pair by hash) travel together as one packed string to the bucket of that
minimiser, so each word is sent about three times instead of ``width`` times, and equal
windows always meet. A bucket sorts its windows and finds the smallest document that holds
each; later documents lose the words that such a window covers. Copies that meet within one
batch are settled there, so a passage found everywhere sends one string per batch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.llm.words import EXACT, OTHER_STEP, mix, text_bytes, window_hashes, words_of
from tallyho.session import ship_package
from tallyho.sources.tables import read_table

WINDOW_WORDS = 13
#: Text whose windows one bucket holds.
BUCKET_BYTES = 12 << 20

_PACKED = pa.schema([("bucket", pa.int64()), ("doc_ids", pa.binary()), ("places", pa.binary()), ("sizes", pa.binary()), ("n_bytes", pa.int64()), ("strings", pa.binary())])
_COVERED = pa.schema([("part", pa.int64()), ("ranges", pa.binary())])


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:]) if reach < len(values) else values[:0]
        reach *= 2
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest and rest < len(values) else values[: len(values) - rest if rest else None]


def _gather(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The bytes of many slices, one after another."""
    size = end - start
    return data[np.repeat(start - (np.cumsum(size) - size), size) + np.arange(size.sum())]


def _merged(doc_ids: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Rows (document, start, end) in order, overlapping ranges of equal length joined."""
    order = np.lexsort((start, doc_ids))
    doc_ids, start, end = doc_ids[order], start[order], end[order]
    if not len(doc_ids):
        return np.zeros((0, 3), "<i8")
    same = np.diff(doc_ids) == 0
    first = np.flatnonzero(np.append(True, ~same | (start[1:] > end[:-1])))
    return np.stack([doc_ids[first], start[first], np.maximum.reduceat(end, first)], axis=1).astype("<i8")


def _pack(buckets: int, width: int):
    """Packed strings by bucket; ranges already settled within a batch have no strings."""

    def rows(batch):
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for words in words_of(batch.column(1), EXACT):
            n = len(words.hashes) - width + 1
            if n <= 0:
                continue
            doc = np.repeat(np.arange(words.rows()), words.counts())
            inside = doc[:n] == doc[width - 1 :]
            least = _sliding_minimum(window_hashes(words.hashes, 2), width - 1)
            fresh = np.append(True, (np.diff(least) != 0) | (np.diff(doc[:n]) != 0) | (np.diff(inside.astype(np.int8)) != 0))
            first = np.flatnonzero(fresh)
            last = np.append(first[1:], n) - 1
            whole = mix(np.add.reduceat(window_hashes(words.hashes, width), first) + (last - first).astype(np.uint64))
            used = inside[first]
            first, last, whole = first[used], last[used], whole[used]
            if not len(first):
                continue
            owner, place = ids[words.row + doc[first]], first - words.first[doc[first]]
            _, same = np.unique(whole, return_inverse=True)
            smallest = np.full(same.max() + 1, np.iinfo(np.int64).max)
            np.minimum.at(smallest, same, owner)
            later = owner > smallest[same]
            if later.any():
                ranges = _merged(owner[later], place[later], place[later] + (last - first)[later] + width)
                yield {"bucket": int(ranges[0, 0]) % buckets, "places": ranges.tobytes(), "n_bytes": 0}
            keep = np.flatnonzero(~later)
            bucket = (mix(least[first[keep]]) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            keep, bucket = keep[order], bucket[order]
            for own in np.split(keep, np.flatnonzero(np.diff(bucket)) + 1):
                start, end = words.start[first[own]], words.end[last[own] + width - 1]
                data = _gather(words.data, start, end).tobytes()
                yield {
                    "bucket": int(mix(least[first[own[:1]]])[0] % np.uint64(buckets)),
                    "doc_ids": owner[own].astype("<i8").tobytes(),
                    "places": place[own].astype("<i8").tobytes(),
                    "sizes": (end - start).astype("<i8").tobytes(),
                    "n_bytes": len(data),
                    "strings": pa.compress(data, "zstd", asbytes=True),
                }

    def run(batches):
        for batch in batches:
            held = []
            for row in rows(batch):
                held.append(row)
                if len(held) == 512:
                    yield pa.RecordBatch.from_pylist(held, schema=_PACKED)
                    held = []
            if held:
                yield pa.RecordBatch.from_pylist(held, schema=_PACKED)

    return run


def _settle(width: int, parts: int):
    """Word ranges of a bucket's windows that an earlier document holds as well, by document part."""

    def run(table: pa.Table) -> pa.Table:
        settled, doc_ids, places, keys, checks = [], [], [], [], []
        for row in table.to_pylist():
            if not row["n_bytes"]:
                settled.append(np.frombuffer(row["places"], "<i8").reshape(-1, 3))
                continue
            owners = np.frombuffer(row["doc_ids"], "<i8")
            bounds = np.append(0, np.cumsum(np.frombuffer(row["sizes"], "<i8")))
            strings = pa.LargeStringArray.from_buffers(len(owners), pa.py_buffer(bounds.tobytes()), pa.decompress(row["strings"], row["n_bytes"], "zstd"))
            first = np.frombuffer(row["places"], "<i8")
            for words in words_of(strings, EXACT):
                many = words.counts() - width + 1
                at = np.repeat(words.first[:-1] - (np.cumsum(many) - many), many) + np.arange(many.sum())
                own = np.repeat(np.arange(words.row, words.row + words.rows()), many)
                keys.append(window_hashes(words.hashes, width)[at])
                checks.append(window_hashes(words.hashes, width, step=OTHER_STEP)[at])
                doc_ids.append(owners[own])
                places.append(first[own] + at - words.first[own - words.row])
        if keys:
            doc_ids, places, keys, checks = map(np.concatenate, (doc_ids, places, keys, checks))
            order = np.lexsort((doc_ids, checks, keys))
            doc_ids, places, keys, checks = doc_ids[order], places[order], keys[order], checks[order]
            fresh = np.append(True, (np.diff(keys) != 0) | (np.diff(checks) != 0))
            smallest = doc_ids[fresh][np.cumsum(fresh) - 1]
            later = doc_ids > smallest
            settled.append(_merged(doc_ids[later], places[later], places[later] + width))
        ranges = np.concatenate(settled)
        part = ranges[:, 0] % parts
        order = np.argsort(part, kind="stable")
        own, first = np.unique(part[order], return_index=True)
        packed = [x.tobytes() for x in np.split(ranges[order], first[1:])] if len(own) else []
        return pa.Table.from_arrays([pa.array(own, pa.int64()), pa.array(packed, pa.binary())], schema=_COVERED)

    return run


def _collect(table: pa.Table) -> pa.Table:
    """One row of packed (start, end) pairs for each document of a part."""
    ranges = np.concatenate([np.frombuffer(r, "<i8") for r in table["ranges"].to_pylist()]).reshape(-1, 3)
    ranges = ranges[np.argsort(ranges[:, 0], kind="stable")]
    first = np.flatnonzero(np.append(True, np.diff(ranges[:, 0]) != 0))
    spans = [x.tobytes() for x in np.split(ranges[:, 1:], first[1:])]
    return pa.Table.from_pydict({"doc_id": pa.array(ranges[first, 0], pa.int64()), "spans": pa.array(spans, pa.binary())})


def repeated_ranges(docs: DataFrame, width: int = WINDOW_WORDS, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``doc_id, spans``: word ranges also found in a document with a smaller id, one row for each such document.

    ``spans`` packs (start, end) pairs of 64-bit integers; they may overlap.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = total // bucket_bytes + 1
    packed = rows.mapInArrow(_pack(parts, width), "bucket bigint, doc_ids binary, places binary, sizes binary, n_bytes bigint, strings binary")
    settled = packed.groupBy("bucket").applyInArrow(_settle(width, parts), "part bigint, ranges binary")
    return settled.groupBy("part").applyInArrow(_collect, "doc_id bigint, spans binary")


def without_repeats(docs: DataFrame, width: int = WINDOW_WORDS, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``doc_id, n_words, n_removed, kept``: every text without the words it repeats.

    ``docs`` needs ``doc_id`` (unique) and ``text``; other columns are ignored. Windows are judged
    on the input. Kept words are joined by one space. A null or empty text has no words, and
    a text of fewer than ``width`` words keeps all. Repeats within one document stay.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    spans = repeated_ranges(rows, width, bucket_bytes)
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])

    def run(batches):
        for batch in batches:
            data, bounds = text_bytes(batch.column(1))
            sizes, removed, kept = [], [], []
            for i, ranges in enumerate(batch.column(2)):
                words = data[bounds[i] : bounds[i + 1]].tobytes().split()
                sizes.append(len(words))
                if ranges.is_valid:
                    pairs = np.frombuffer(ranges.as_py(), "<i8").reshape(-1, 2)
                    depth = np.zeros(len(words) + 1, np.int64)
                    np.add.at(depth, pairs[:, 0], 1)
                    np.add.at(depth, pairs[:, 1], -1)
                    words = [words[k] for k in np.flatnonzero(np.cumsum(depth)[:-1] == 0)]
                removed.append(sizes[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], schema=schema)

    return rows.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(run, "doc_id bigint, n_words bigint, n_removed bigint, kept string")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its words, how many repeat an earlier document, and a digest of the rest."""
    return without_repeats(read_table(spark, sf_dir, "documents")).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
