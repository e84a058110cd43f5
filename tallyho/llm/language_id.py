"""Language identification as a mixture of languages per document.

A model holds, for every language, how likely each byte trigram of a word is. A document's
words are drawn from a mixture of languages whose proportions are estimated by expectation
maximisation. The set of languages is chosen by penalised likelihood: another language
enters only if it explains the words better than its cost of ``log(words)`` over two.

Trigrams are counted over all labelled documents in one aggregation; the model is a table of
at most languages x ``BINS`` numbers, whatever the size of the corpus.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.llm.memory import tidy_batches
from tallyho.llm.words import text_bytes
from tallyho.session import ship_package
from tallyho.sources.tables import read_table

#: Slots that trigrams are hashed to.
BINS = 1 << 15
ROUNDS = 8
#: Largest effect of one word, so that one odd name does not prove a language.
WORD_EVIDENCE = 12.0
UNDETERMINED = "und"

_PIECE = 1 << 19
_FOLD = np.zeros(256, np.uint32)
_FOLD[97:123] = np.arange(97, 123)
_FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)
_ASCII_LETTER = re.compile(rb"[A-Za-z]")


@dataclass
class LanguageModel:
    """``scores[k]`` holds the log-likelihood of every trigram slot in ``languages[k]``."""

    languages: list[str]
    scores: np.ndarray


def _pieces(column: pa.Array):
    """(first row, bytes, bounds) of some rows at a time."""
    data, bounds = text_bytes(column)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + _PIECE, "right")) - 1)
        yield row, data[bounds[row] : bounds[stop]], bounds[row : stop + 1] - bounds[row]
        row = stop


def _trigrams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place, slot) of the trigram around every letter; words and rows do not touch."""
    letters = np.zeros(len(data) + 2, np.uint32)
    letters[1:-1] = _FOLD[data]
    own, before, after = letters[1:-1], letters[:-2].copy(), letters[2:].copy()
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    before[edges], after[edges - 1] = 0, 0
    at = np.flatnonzero(own)
    code = (before[at] << np.uint32(16)) | (own[at] << np.uint32(8)) | after[at]
    return at, (code * np.uint32(2654435761)) >> np.uint32(32 - 15)


def train(labelled: DataFrame) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows in which either is null teach nothing."""
    ship_package(labelled.sparkSession)

    def count(batches):
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            for row, data, bounds in _pieces(batch.column(1)):
                at, slot = _trigrams(data, bounds)
                own = langs[row : row + len(bounds) - 1]
                of = np.searchsorted(bounds, at, "right") - 1
                for lang in set(own):
                    here = np.bincount(slot[(own == lang)[of]], minlength=BINS)
                    counts[lang] = counts.get(lang, 0) + here
        for lang, n in counts.items():
            slots = np.flatnonzero(n)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(slots), pa.string()), "slot": pa.array(slots, pa.int32()), "n": pa.array(n[slots], pa.int64())})

    rows = labelled.select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text")).dropna()
    table = rows.mapInArrow(tidy_batches(count), "lang string, slot int, n bigint").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(table["lang"].unique())
    n = np.full((len(languages), BINS), 0.5)
    n[np.searchsorted(languages, table["lang"]) if languages else [], table["slot"].astype(int)] += table["n"]
    return LanguageModel(languages, np.log(n / n.sum(axis=1, keepdims=True)).astype(np.float32))


def _fit(words: np.ndarray, first: np.ndarray, share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Proportions of languages per document, from ``share`` on, and the log-likelihood."""
    many = np.diff(np.append(first, len(words)))
    for _ in range(ROUNDS):
        part = words * np.repeat(share, many, axis=0)
        part /= part.sum(axis=1, keepdims=True)
        share = np.add.reduceat(part, first, axis=0) / many[:, None]
    total = (words * np.repeat(share, many, axis=0)).sum(axis=1)
    return share, np.add.reduceat(np.log(total), first)


def _mixtures(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The share of every language in every document, from the likelihoods of its words.

    Languages are added as long as any document is explained better in spite of their cost.
    """
    docs, n = len(first), words.shape[1]
    many = np.diff(np.append(first, len(words)))
    share, _ = _fit(words, first, np.full((docs, n), 1 / n))
    alone = np.add.reduceat(np.log(words), first, axis=0)
    most, chosen = alone.max(axis=1), np.eye(n)[alone.argmax(axis=1)]
    rank = (-share).argsort(axis=1).argsort(axis=1)
    for size in range(2, n + 1):
        start = np.where(rank < size, share + 1e-3, 0)
        mixed, likelihood = _fit(words, first, start / start.sum(axis=1, keepdims=True))
        likelihood = likelihood - 0.5 * (size - 1) * np.log(many) - (size - 1)
        better = likelihood > most
        if not better.any():
            break
        most, chosen[better] = np.where(better, likelihood, most), mixed[better]
    return chosen


def _has_letter(text: bytes) -> bool:
    return bool(_ASCII_LETTER.search(text)) or any(map(str.isalpha, text.decode()))


def predict_column(column: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """The main language of every text of a column, and the share of each language of the model."""
    langs, shares = np.full(len(column), UNDETERMINED, object), np.zeros((len(column), len(model.languages)))
    if not model.languages:
        return langs, shares
    for row, data, bounds in _pieces(column):
        at, slot = _trigrams(data, bounds)
        if not len(at):
            continue
        of = np.searchsorted(bounds, at, "right") - 1
        opens = np.flatnonzero(np.append(True, (np.diff(at) > 1) | (np.diff(of) > 0)))
        words = np.stack([np.add.reduceat(s[slot], opens) for s in model.scores], axis=1).astype(np.float64)
        words = np.exp(np.maximum(words - words.max(axis=1, keepdims=True), -WORD_EVIDENCE))
        docs, first = np.unique(of[opens], return_index=True)
        mixed = _mixtures(words, first)
        for i, k, share in zip(docs.tolist(), mixed.argmax(axis=1).tolist(), mixed):
            if _has_letter(data[bounds[i] : bounds[i + 1]].tobytes()):
                langs[row + i], shares[row + i] = model.languages[k], share
    return langs, shares


def identify(docs: DataFrame, model: LanguageModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``languages`` to the ``keep`` columns of every document.

    Only ``text`` is looked at. ``languages`` maps each language of the document to its share of the
    words; the largest is the prediction, and its share the score. A null text, a text without a
    letter, or an empty model gives ``und`` with score 0 and no languages.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(*keep, F.col("text").cast("string").alias("text"))

    def run(batches):
        for batch in batches:
            langs, shares = predict_column(batch.column(len(keep)), shared.value)
            row, lang = np.nonzero(shares > 0)
            offsets = np.searchsorted(row, np.arange(len(langs) + 1)).astype(np.int32)
            mixed = pa.MapArray.from_arrays(offsets, pa.array(np.array([*shared.value.languages, ""], object)[lang], pa.string()), pa.array(shares[row, lang]))
            score = np.minimum(1.0, shares.max(axis=1, initial=0.0))
            columns = [*batch.columns[: len(keep)], pa.array(langs, pa.string()), pa.array(score, pa.float64()), mixed]
            yield pa.RecordBatch.from_arrays(columns, names=[*keep, "lang_pred", "score", "languages"])

    added = {"lang_pred": F.lit(""), "score": F.lit(0.0), "languages": F.lit(None).cast("map<string,double>")}
    return rows.mapInArrow(tidy_batches(run), rows.drop("text").withColumns(added).schema)


def with_known_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents, all columns as they are, whose language can be told.

    Null texts and texts without a letter go. If nothing could be learned, all others stay.
    """
    ship_package(docs.sparkSession)
    shared, text_at = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index("text")

    def run(batches):
        for batch in batches:
            if shared.value.languages:
                known = predict_column(batch.column(text_at), shared.value)[0] != UNDETERMINED
            else:
                known = [_has_letter((t.as_py() or "").encode()) for t in batch.column(text_at)]
            yield batch.filter(pa.array(known, pa.bool_()))

    return docs.mapInArrow(tidy_batches(run), docs.schema)


def held_out():
    """A fixed quarter of the documents, chosen by id, that training never sees."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Learn languages from three quarters of the labelled documents and predict all of them."""
    docs = read_table(spark, sf_dir, "documents")
    model = train(docs.where(~held_out()))
    return identify(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
