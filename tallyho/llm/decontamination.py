"""Benchmark decontamination with suffix arrays of the training text.

Every batch of documents is a shard. Its suffix array lists, in sorted order, the word
positions from which a benchmark passage could start (those whose first words begin some
passage), and each suffix of the benchmark is looked up in it by binary search. Hits that
follow one another in document and item are one verbatim match, so the longest match and
its place fall out of the same pass. Documents are read once and never shuffled; the
benchmark is handed out in blocks of bounded size.

Words are runs of letters, digits and non-ASCII characters, with A-Z read as a-z. A window
is ``width`` consecutive words of one item; an item of fewer words is one window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.llm.words import ALPHANUMERIC, Words, words_of
from tallyho.session import ship_package
from tallyho.sources.tables import read_table

WINDOW_WORDS = 10
#: Text of the benchmark that one pass over the documents compares with.
BLOCK_BYTES = 32 << 20

_MATCHES = "doc_id bigint, n_words bigint, hit_spans array<struct<start:bigint,end:bigint>>, items array<string>, longest_match bigint, longest_item string, longest_start bigint"


def _keys(hashes: np.ndarray, at: np.ndarray, last: np.ndarray, width: int) -> np.ndarray:
    """Fixed-width sort keys: the words from each position on, none beyond ``last``."""
    out = np.zeros((len(at), width), ">u8")
    for k in range(width):
        out[:, k] = np.where(at + k < last, hashes[np.minimum(at + k, len(hashes) - 1)], 0)
    return out.view(f"S{8 * width}").ravel()


class PassageIndex:
    """Every window of a block of benchmark items, ready to look up in a shard."""

    def __init__(self, item_ids: list, texts: list, width: int):
        self.width = width
        self.item_ids = [str(x) for x in item_ids]
        keys, items, places, lengths, heads = [], [], [], [], []
        for words in words_of(pa.array(texts, pa.string()), ALPHANUMERIC):
            for i, (low, high) in enumerate(zip(words.first[:-1], words.first[1:])):
                if high == low:
                    continue
                size = min(width, high - low)
                at = np.arange(low, high - size + 1)
                keys.append(_keys(words.hashes, at, at + size, width))
                items.append(np.full(len(at), words.row + i))
                places.append(at - low)
                lengths.append(np.full(len(at), size))
                heads.append(words.hashes[at])
        empty = np.zeros(0, np.int64)
        self.keys = np.concatenate(keys) if keys else np.zeros(0, f"S{8 * width}")
        self.items, self.places, self.lengths = (np.concatenate(x) if x else empty for x in (items, places, lengths))
        self.heads = np.zeros(1 << 22, bool)
        # The second word sharpens the choice of positions wherever every window has one.
        self.pairs = bool(len(self.lengths)) and int(self.lengths.min()) > 1
        for head, key in zip(heads, keys):
            second = key.view(">u8").reshape(-1, width)[:, min(1, width - 1)].astype(np.uint64)
            self.heads[self._slot(head, second)] = True
        order = np.zeros((len(self.keys), width), ">u8")
        if len(self.keys):
            order[:] = self.keys.view(">u8").reshape(-1, width)
            order[np.arange(width)[None, :] >= self.lengths[:, None]] = np.iinfo(np.uint64).max
        self.upper = order.view(f"S{8 * width}").ravel()

    def _slot(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        mixed = first ^ (second << np.uint64(1)) if self.pairs else first
        return (mixed >> np.uint64(40)) & np.uint64((1 << 22) - 1)

    def look_up(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """(position, window) of every occurrence of a window in the rows of a shard."""
        none = np.zeros(0, np.int64)
        if not len(self.keys) or not len(words.hashes):
            return none, none
        following = np.append(words.hashes[1:], np.uint64(0))
        at = np.flatnonzero(self.heads[self._slot(words.hashes, following)])
        last = words.first[np.searchsorted(words.first, at, "right")]
        keys = _keys(words.hashes, at, last, self.width)
        order = np.argsort(keys, kind="stable")
        suffixes, at = keys[order], at[order]
        low, high = np.searchsorted(suffixes, self.keys, "left"), np.searchsorted(suffixes, self.upper, "right")
        found = np.flatnonzero(high > low)
        many = (high - low)[found]
        window = np.repeat(found, many)
        offset = np.arange(len(window)) - np.repeat(np.cumsum(many) - many, many)
        return at[low[window] + offset], window


def _spans(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or touching spans sorted by start."""
    reach = np.maximum.accumulate(end)
    fresh = np.append(True, start[1:] > reach[:-1])
    return start[fresh], reach[np.append(np.flatnonzero(fresh)[1:] - 1, len(end) - 1)]


def match_rows(column: pa.Array, index: PassageIndex) -> Iterator[tuple]:
    """(row, words, spans, items, longest match, its item, its start) of each row."""
    for words in words_of(column, ALPHANUMERIC):
        at, window = index.look_up(words)
        row = np.searchsorted(words.first, at, "right") - 1
        order = np.lexsort((at, row))
        at, window, row = at[order], window[order], row[order]
        bounds = np.searchsorted(row, np.arange(words.rows() + 1))
        for i, n in enumerate(words.counts().tolist()):
            low, high = bounds[i], bounds[i + 1]
            if low == high:
                yield words.row + i, n, [], [], 0, None, None
                continue
            start, own = at[low:high] - words.first[i], window[low:high]
            first, last = _spans(start, start + index.lengths[own])
            items = index.items[own]
            # Windows on one diagonal (document place less item place) continue each other.
            line = np.lexsort((start, start - index.places[own], items))
            s, d, t = start[line], (start - index.places[own])[line], items[line]
            opens = np.append(True, (np.diff(t) != 0) | (np.diff(d) != 0) | (np.diff(s) != 1))
            begins = np.flatnonzero(opens)
            length = np.diff(np.append(begins, len(s))) - 1 + index.lengths[own][line][begins]
            best = int(np.argmax(length))
            names = sorted({index.item_ids[k] for k in np.unique(items)})
            yield words.row + i, n, list(zip(first.tolist(), last.tolist())), names, int(length[best]), index.item_ids[t[begins[best]]], int(s[begins[best]])


def _blocks(benchmark: DataFrame, width: int, block_bytes: int) -> Iterator[PassageIndex]:
    """The benchmark as indexes of about ``block_bytes`` of text each."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-total // block_bytes) or 1
    for k in range(n):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k) if n > 1 else items
        rows = part.collect()
        yield PassageIndex([r.item_id for r in rows], [r.text for r in rows], width)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Where each document repeats a benchmark passage word for word.

    ``docs`` needs ``doc_id`` and ``text``; ``benchmark`` needs ``item_id`` and ``text``; other
    columns are ignored. Returns one row per document: ``n_words``, ``hit_spans`` (disjoint
    word ranges inside any window), ``items`` (sorted ids of the items met, as strings), and
    the longest verbatim match with its item and first word. Null and empty texts have no
    words and no match; an empty benchmark matches nothing; repeated items each count.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("hit_spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("items", pa.list_(pa.string())), ("longest_match", pa.int64()), ("longest_item", pa.string()), ("longest_start", pa.int64())])

    def matcher(shared):
        def run(batches):
            for batch in batches:
                rows = list(match_rows(batch.column(1), shared.value))
                columns = [batch.column(0), *([r[k] for r in rows] for k in range(1, 7))]
                columns[2] = [[{"start": s, "end": e} for s, e in spans] for spans in columns[2]]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) if isinstance(c, list) else c for c, f in zip(columns, schema)], schema=schema)

        return run

    parts = [texts.mapInArrow(matcher(spark.sparkContext.broadcast(index)), _MATCHES) for index in _blocks(benchmark, width, block_bytes)]
    if len(parts) == 1:
        return parts[0]
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    best = F.max_by(F.struct("longest_match", "longest_item", "longest_start"), F.struct("longest_match", "longest_item"))
    merged = every.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list("hit_spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        best.alias("best"),
    )
    return merged.select("doc_id", "n_words", _merge_spans("spans").alias("hit_spans"), "items", "best.*")


def _merge_spans(column: str):
    """Join overlapping spans of a sorted array."""
    return F.expr(
        f"""aggregate({column}, cast(array() as array<struct<start:bigint,end:bigint>>), (done, s) ->
        if(size(done) > 0 and element_at(done, -1).end >= s.start,
           concat(slice(done, 1, size(done) - 1), array(named_struct('start', element_at(done, -1).start, 'end', greatest(element_at(done, -1).end, s.end)))),
           concat(done, array(s))))"""
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The documents, all columns as they are, that repeat no benchmark passage."""
    ship_package(docs.sparkSession)
    kept = docs
    for index in _blocks(benchmark, width, block_bytes):
        kept = kept.mapInArrow(_clean_rows(docs.sparkSession.sparkContext.broadcast(index), docs.columns.index("text")), docs.schema)
    return kept


def _clean_rows(shared, text_at: int):
    def run(batches):
        for batch in batches:
            clean = np.ones(len(batch), bool)
            for words in words_of(batch.column(text_at), ALPHANUMERIC):
                at, _ = shared.value.look_up(words)
                clean[words.row + np.searchsorted(words.first, at, "right") - 1] = False
            yield batch.filter(pa.array(clean))

    return run


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, and the items they come from."""
    found = benchmark_matches(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    hits = F.aggregate("hit_spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_words",
        hits.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hit_spans") > 0).alias("contaminated"),
        "longest_match",
        "longest_item",
        "longest_start",
    )
