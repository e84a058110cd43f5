"""Token ids of a corpus in bit-packed files.

Format: a folder of Parquet files whose rows are blocks of whole documents, in ascending
``doc_id`` order. A block holds

* ``part``, ``block``: its place; blocks in this order are the corpus in order,
* ``first``: ids before the block within its part,
* ``doc_ids``: the documents in it; ``ends``: where the ids of each end within the block,
* ``width``: bits per id, the fewest that hold every id of the vocabulary,
* ``packed``: the ids, ``width`` bits each, lowest bit first.

Every id lies at a fixed bit place, so a reader unpacks any range with NumPy alone. Spark
writes the files, so tasks may be repeated and any storage it can reach will do.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyho.llm.memory import tidy_batches
from tallyho.llm.words import slice_hashes, text_bytes
from tallyho.session import checkpoint_root, ship_package
from tallyho.sources.tables import read_table

#: Ids from which on a block is closed; a longer document is a block of its own.
BLOCK_IDS = 1 << 20
#: Pieces of text whose ids a worker remembers before it lets go of those met only once.
REMEMBERED_PIECES = 1_000_000
#: Text that is cut into pieces at once.
CHUNK_BYTES = 4 << 20

_BLOCKS = "part int, block bigint, first bigint, doc_ids array<bigint>, ends array<bigint>, width int, packed binary"


def bits_for(vocabulary: int) -> int:
    """The fewest bits that hold every id below ``vocabulary``."""
    return max(1, (vocabulary - 1).bit_length())


def pack_ids(ids: np.ndarray, width: int) -> bytes:
    """``width`` bits of every id, lowest first."""
    if width in (8, 16, 32):
        return ids.astype(f"<u{width // 8}").tobytes()
    bits = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(bits[:, :width], bitorder="little").tobytes()


def unpack_ids(packed: bytes, width: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a block, without touching the others."""
    if width in (8, 16, 32):
        return np.frombuffer(packed, f"<u{width // 8}", stop - start, start * width // 8).astype("<u4")
    low = start * width // 8
    data = np.frombuffer(packed, np.uint8)[low : -(-stop * width // 8)]
    bits = np.unpackbits(data, bitorder="little")[start * width - low * 8 :][: (stop - start) * width].reshape(-1, width)
    return np.packbits(np.pad(bits, ((0, 0), (0, 32 - width))), axis=1, bitorder="little").view("<u4").ravel()


def _bytes_in(*ranges: tuple[int, int]) -> np.ndarray:
    found = np.zeros(256, bool)
    for low, high in ranges:
        found[low : high + 1] = True
    return found


_ALPHANUMERIC = _bytes_in((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A))
_PUNCTUATION = _bytes_in((0x21, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E))
_WHITE = _bytes_in((0x09, 0x0D), (0x1C, 0x20))
#: First bytes of characters beyond ASCII of which some are white space.
_MAYBE_WHITE = _bytes_in((0xC2, 0xC2), (0xE1, 0xE3))


def piece_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where texts may be cut and encoded piece by piece, with the start of every text.

    Byte-level splitting never joins a visible character with the white space after it, nor a letter
    or digit with the punctuation after it. So cuts are made before a single space or a line end after
    a visible character, and before punctuation after an ASCII letter or digit.
    """
    if not len(data):
        return bounds[:0]
    padded = np.concatenate((np.zeros(3, np.uint8), data, np.zeros(1, np.uint8)))
    before, after = padded[2:-2], padded[4:]
    cut = _PUNCTUATION[data] & _ALPHANUMERIC[before]
    at = np.flatnonzero((data == 0x20) | (data == 0x0A))
    white = _WHITE[before[at]] | (before[at] >= 0x80) & (_MAYBE_WHITE[padded[1:][at]] | _MAYBE_WHITE[padded[at]])
    white |= (data[at] == 0x20) & (_WHITE[after[at]] | _MAYBE_WHITE[after[at]])
    cut[at[~white]] = True
    cut[bounds[:-1][np.diff(bounds) > 0]] = True
    return np.flatnonzero(cut)


class PieceEncoder:
    """A byte-level tokenizer that encodes each distinct piece of text once.

    Texts are cut, hashed and put together from the ids of their pieces for a whole column at a
    time; only pieces not met before reach the tokenizer. Texts with one of its added tokens, such as
    an end-of-text mark, are left to the tokenizer whole.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        added = [re.escape(t.content.encode()) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._added = re.compile(b"|".join(added)) if added else None
        self._forget(np.zeros(0, bool))

    def _forget(self, kept: np.ndarray) -> None:
        """Remember only the ``kept`` pieces."""
        if not len(kept):
            self.hashes, self.sizes, self.uses, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, "<u4")
        else:
            self.ids = self.ids[np.repeat(kept, self.sizes)]
            self.hashes, self.sizes, self.uses = self.hashes[kept], self.sizes[kept], np.zeros(int(kept.sum()), np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.known = dict(zip(self.hashes.tolist(), range(len(self.hashes))))

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        self.known.update(zip(hashes.tolist(), range(len(self.hashes), len(self.hashes) + len(hashes))))
        self.starts = np.append(self.starts, len(self.ids) + np.cumsum(sizes) - sizes)
        self.ids = np.append(self.ids, np.fromiter(itertools.chain.from_iterable(found), "<u4", int(sizes.sum())))
        self.hashes, self.sizes, self.uses = np.append(self.hashes, hashes), np.append(self.sizes, sizes), np.append(self.uses, np.zeros(len(sizes), np.int64))

    def encode(self, column: pa.Array) -> Iterator[np.ndarray]:
        """For every text of a column, the ids that the tokenizer itself gives for it; none for a null."""
        data, bounds = text_bytes(column)
        row = 0
        while row < len(column):
            stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + CHUNK_BYTES, "right")) - 1)
            yield from self._encode(data[bounds[row] : bounds[stop]], bounds[row : stop + 1] - bounds[row])
            row = stop

    def _encode(self, data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
        start = piece_starts(data, bounds)
        end = np.append(start[1:], len(data))[: len(start)]
        hashes, first, piece = np.unique(slice_hashes(data, start, end), return_index=True, return_inverse=True)
        if len(self.hashes) + len(hashes) > REMEMBERED_PIECES:
            self._forget(self.uses > 1 if (self.uses > 1).sum() < REMEMBERED_PIECES // 2 else np.zeros(0, bool))
        own = np.fromiter(map(self.known.get, hashes.tolist(), itertools.repeat(-1)), np.int64, len(hashes))
        if len(new := np.flatnonzero(own < 0)):
            raw, own[new] = data.tobytes(), np.arange(len(self.hashes), len(self.hashes) + len(new))
            self._learn(hashes[new], [raw[a:b].decode() for a, b in zip(start[first[new]].tolist(), end[first[new]].tolist())])
        self.uses[own] += 1
        used = own[piece]
        size = self.sizes[used]
        ends = np.append(0, np.cumsum(size))
        ids = self.ids[np.repeat(self.starts[used] - ends[:-1], size) + np.arange(ends[-1])]
        texts = np.split(ids, ends[np.searchsorted(start, bounds[1:-1])])
        if self._added:
            raw = data.tobytes()
            for k in {int(np.searchsorted(bounds, m.start(), "right")) - 1 for m in self._added.finditer(raw)}:
                texts[k] = np.array(self.tokenizer.encode(raw[bounds[k] : bounds[k + 1]].decode(), add_special_tokens=False).ids, "<u4")
        return texts


@functools.lru_cache(maxsize=1)
def _encoder(path: str) -> PieceEncoder:
    """The encoder of this Python worker, kept for its later tasks."""
    return PieceEncoder(path)


def _write_blocks(tokenizer_path: str, end_id: int, block_ids: int):
    names = ("part", "block", "first", "doc_ids", "ends", "width", "packed")
    schema = pa.schema(list(zip(names, (pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int32(), pa.binary()))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, encoder = TaskContext.get().partitionId(), _encoder(tokenizer_path)
        width = bits_for(max(encoder.tokenizer.get_vocab_size(), end_id + 1))
        block = first = held = 0
        doc_ids, ends, packed = [], [], []

        def close():
            row = (part, block, first, doc_ids, ends, width, pack_ids(np.concatenate(packed), width))
            return pa.RecordBatch.from_pylist([dict(zip(names, row))], schema=schema)

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
                ids = np.append(ids, np.uint32(end_id))
                held += len(ids)
                doc_ids.append(doc_id)
                ends.append(held)
                packed.append(ids)
                if held >= block_ids:
                    yield close()
                    block, first, held, doc_ids, ends, packed = block + 1, first + held, 0, [], [], []
        if doc_ids:
            yield close()

    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, block_ids: int = BLOCK_IDS) -> None:
    """Encode every text, with ``end_id`` after it, into bit-packed files under a new folder.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null or empty text has
    the end id alone. Rows that share a ``doc_id`` stay separate entries. The strings of special
    tokens in a text get the ids of these tokens. ``tokenizer_path`` must be readable on every worker.
    """
    ship_package(docs.sparkSession)
    ordered = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(tidy_batches(_write_blocks(tokenizer_path, end_id, block_ids)), _BLOCKS).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id, start, n_tokens, ids`` (little-endian 32-bit integers)."""
    return _read_documents(spark, path, "ids binary", pa.field("ids", pa.binary()), lambda ids: ids.tobytes())


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id, start, n_tokens, ids_crc32``, from the stored ids."""
    return _read_documents(spark, path, "ids_crc32 bigint", pa.field("ids_crc32", pa.int64()), lambda ids: zlib.crc32(ids.tobytes()))


def _read_documents(spark: SparkSession, path: str, ddl: str, field: pa.Field, value) -> DataFrame:
    ship_package(spark)
    blocks = spark.read.schema(_BLOCKS).parquet(path)
    # One row per part, however many documents there are.
    sizes = blocks.groupBy("part").agg(F.sum(F.element_at("ends", -1)).alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    placed = blocks.join(F.broadcast(offsets), "part").select((F.col("before") + F.col("first")).alias("first"), "doc_ids", "ends", "width", "packed")
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), field])

    def run(batches):
        for batch in batches:
            for first, doc_ids, ends, width, packed in zip(*batch.columns):
                first, width, packed, ends = first.as_py(), width.as_py(), packed.as_py(), np.array(ends.as_py())
                starts = np.append(0, ends[:-1])
                values = [value(unpack_ids(packed, width, s, e)) for s, e in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays([doc_ids.values, pa.array(first + starts), pa.array(ends - starts), pa.array(values, field.type)], schema=schema)

    return placed.mapInArrow(run, f"doc_id bigint, start bigint, n_tokens bigint, {ddl}")


END_ID = 2


def encode_corpus(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Write the token files of ``docs`` to the shared folder and describe them from what was stored."""
    spark = docs.sparkSession
    path = f"{checkpoint_root(spark)}/token-files-{uuid.uuid4().hex}"
    write_token_files(docs, path, tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), END_ID)
    return token_checksums(spark, path)


def token_file_checksums(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode all documents and report each one's place, length and checksum in the files."""
    return encode_corpus(read_table(spark, sf_dir, "documents"))
