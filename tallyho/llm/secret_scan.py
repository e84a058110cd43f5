"""Secrets in texts, also behind layers of encoding.

Every text is the first entry of a worklist. Each entry is scanned; then its URL escapes,
Unicode escapes and base64 runs (broken into lines or not, compressed any number of times or
not) are decoded into further entries until nothing new appears. An entry seen before is not
opened again, which ends cycles. Each layer remembers where in the original text its characters
come from, so a secret found deep inside is reported at the characters that carry it. Large
compressed layers are read in pieces as they unpack, cut where no secret or encoded run can be.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.session import ship_package
from tallyho.sources.tables import read_table

KINDS = ("assign", "access", "hex")
#: Bytes of unpacked data looked at together; a piece grows while it has no place to cut.
PIECE = 4 << 20

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_URL = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_UNICODE = re.compile(r"(?:\\u[0-9A-Fa-f]{4})+")
_BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")
#: A further line of a base64 run.
_NEXT_LINE = re.compile(r"[\x20\t]*\r?\n[\x20\t]*([A-Za-z0-9+/_-]+={0,2})")
#: UTF-16 of characters below 256; the shortest secret has 12 characters.
_WIDE = re.compile(rb"(?:[^\0]\0){4,}")
#: First bytes of gzip and zlib data.
_PACKED = re.compile(rb"\x1f\x8b|x[\x01\x5e\x9c\xda]")
_LEGIBLE = re.compile(rb"[\x20-\x7e]{12}")
#: Maps bytes that are in no secret and no encoded run to a comma.
_APART = bytes(120 if chr(b) in "+/_.=:\"'%\\-\0\t\n\r " or (b < 128 and chr(b).isalnum()) else 44 for b in range(256))

Span = tuple[int, int, int]


def plain_spans(text: str) -> list[Span]:
    """(start, kind, end) of the secrets that stand in a text as they are."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    return found + [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]


class Layer:
    """A decoded text and, for each character, the original characters it comes from."""

    def __init__(self, text: str, start: np.ndarray | None = None, end: np.ndarray | None = None):
        self.text, self.start, self.end = text, start, end

    def origin(self, low: int, high: int) -> tuple[int, int]:
        return (low, high) if self.start is None else (int(self.start[low]), int(self.end[high - 1]))

    def decoded(self, text: str, start: np.ndarray, end: np.ndarray) -> "Layer":
        """A further layer whose characters come from ``start`` to ``end`` of this one."""
        return Layer(text, start, end) if self.start is None else Layer(text, self.start[start], self.end[end - 1])


class PackedLayer(Layer):
    """Text out of compressed data: all of it comes from the same original characters."""

    def __init__(self, text: str, low: int, high: int):
        super().__init__(text)
        self.place = low, high

    def origin(self, low: int, high: int) -> tuple[int, int]:
        return self.place

    def decoded(self, text: str, start: np.ndarray, end: np.ndarray) -> Layer:
        return PackedLayer(text, *self.place)


def _char_places(data: bytes) -> np.ndarray:
    """First byte of every character of UTF-8 text, and the length."""
    return np.append(np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80), len(data))


def _unescaped(layer: Layer, pattern: re.Pattern, width: int, decode) -> Layer | None:
    """The whole text with its escapes replaced; runs that do not decode stay."""
    text, parts, starts, ends, at = layer.text, [], [], [], 0
    for m in pattern.finditer(text):
        made = decode(m[0])
        if made is None:
            continue
        units, value = made
        parts += [text[at : m.start()], value]
        same = np.arange(at, m.start())
        starts += [same, m.start() + width * units[:-1]]
        ends += [same + 1, m.start() + width * units[1:]]
        at = m.end()
    if not parts:
        return None
    rest = np.arange(at, len(text))
    return layer.decoded("".join([*parts, text[at:]]), np.concatenate([*starts, rest]), np.concatenate([*ends, rest + 1]))


def _from_url(run: str):
    data = bytes.fromhex(run.replace("%", ""))
    try:
        return _char_places(data), data.decode()
    except UnicodeDecodeError:
        return None


def _from_unicode(run: str):
    data = bytes.fromhex(run.replace("\\u", ""))
    try:
        value = data.decode("utf-16-be")
    except UnicodeDecodeError:
        return None
    return np.cumsum([0, *(1 + (ord(c) > 0xFFFF) for c in value)]), value


def _is_packed(data: bytes) -> bool:
    """Whether gzip or zlib data starts here."""
    if data[:2] != b"\x1f\x8b" and not (data[:1] == b"x" and int.from_bytes(data[:2], "big") % 31 == 0):
        return False
    try:
        zlib.decompressobj(47).decompress(data[: 1 << 16], 1 << 16)
    except zlib.error:
        return False
    return True


def _members(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Content of all members of gzip or zlib data, up to the first damage."""
    reader, fresh = zlib.decompressobj(47), True
    for data in chunks:
        full = False
        while data or full:
            if fresh and not (data := data.lstrip(b"\0")):
                break
            try:
                content = reader.decompress(data, PIECE)
            except zlib.error:
                return
            yield content
            data, full, fresh = reader.unconsumed_tail, len(content) == PIECE, reader.eof
            if fresh:
                data, full, reader = reader.unused_data, False, zlib.decompressobj(47)


def _pieces(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """The same bytes in pieces of at least ``PIECE``, but for the last."""
    held, size = [], 0
    for chunk in chunks:
        held.append(chunk)
        size += len(chunk)
        if size >= PIECE:
            yield b"".join(held)
            held, size = [], 0
    if size:
        yield b"".join(held)


def _unpacked(data: bytes) -> Iterator[str]:
    """Text of compressed data, however often it was compressed."""
    pieces, opened = iter([data]), set()
    while _is_packed(first := next(pieces, b"")):
        digest = hashlib.blake2b(first).digest()
        if digest in opened:
            return
        opened.add(digest)
        pieces = _pieces(_members(chain([first], pieces)))
        ahead = list(islice(pieces, 2))
        pieces = chain(ahead, pieces) if len(ahead) > 1 else iter(ahead)
    held: list[bytes] = []
    for piece in chain([first], pieces):
        cut = max(piece.translate(_APART).rfind(b","), piece.rfind(b"\0\0") + 1) if len(piece) >= PIECE else 0
        if cut > 0:
            yield _narrow(b"".join([*held, piece[:cut]]))
            held, piece = [], piece[cut:]
        held.append(piece)
    yield _narrow(b"".join(held))


def _narrow(data: bytes) -> str:
    """One character per byte, and per pair of bytes in UTF-16; all that is searched for is ASCII."""
    return (_WIDE.sub(lambda m: m[0][::2], data) if b"\0" in data else data).decode("latin-1")


def _bytes_of(run: str) -> bytes | None:
    run = run.rstrip("=").replace("-", "+").replace("_", "/")
    if len(run) % 4 == 1:
        return None
    try:
        return base64.b64decode(run + "=" * (-len(run) % 4))
    except binascii.Error:
        return None


def _base64_runs(text: str) -> Iterator[tuple[bytes, np.ndarray]]:
    """Decoded runs, and the places of their characters in the text.

    Characters such as ``/`` and ``_`` may belong to a run or to a word right before it, so each run
    is also read without its first one, two and three characters.

    Lines of equal length, and one more that is not longer, are one run. A last line that turns
    text into something else is a word that follows the run.
    """
    at = 0
    while m := _BASE64.search(text, at):
        lines, width = [m.span()], m.end() - m.start()
        while width % 4 == 0 and text[lines[-1][1] - 1] != "=" and lines[-1][1] - lines[-1][0] == width:
            further = _NEXT_LINE.match(text, lines[-1][1])
            if not further or further.end(1) - further.start(1) > width:
                break
            lines.append(further.span(1))
        data = _bytes_of("".join([text[a:b] for a, b in lines]))
        if len(lines) > 1:
            before = _bytes_of("".join([text[a:b] for a, b in lines[:-1]]))
            if data is None or (_is_text(before) and not _is_text(data)):
                data = before
                lines.pop()
        at = lines[-1][1]
        run, places = "".join([text[a:b] for a, b in lines]).rstrip("="), np.concatenate([np.arange(a, b) for a, b in lines])
        for skipped in range(4):
            if data := _bytes_of(run[skipped : len(run) - ((len(run) - skipped) % 4 == 1)]):
                yield data, places[skipped:]


def _is_text(data: bytes) -> bool:
    """Whether at most one character in ten is a control character."""
    try:
        text = data.replace(b"\0", b"").decode()
    except UnicodeDecodeError:
        return False
    return 10 * sum(c < " " and c not in "\t\n\r" or "\x7f" <= c < "\xa0" for c in text) <= len(text)


def _packed_starts(data: bytes) -> Iterator[int]:
    """Where compressed data may start in a decoded run; a word before it takes whole groups of three bytes."""
    for m in _PACKED.finditer(data):
        if m.start() % 3 == 0 and _is_packed(data[m.start() : m.start() + (1 << 16)]):
            yield m.start()


def _from_base64(layer: Layer) -> Iterator[Layer]:
    for data, places in _base64_runs(layer.text):
        starts = [0] if _is_packed(data) else _packed_starts(data)
        for at in starts:
            low, high = layer.origin(int(places[at // 3 * 4]), int(places[-1]) + 1)
            yield from (PackedLayer(text, low, high) for text in _unpacked(data[at:]) if text)
        if starts == [0]:
            continue
        kept = np.arange(len(data))
        if b"\0" in data:
            dropped = [np.arange(m.start() + 1, m.end(), 2) for m in _WIDE.finditer(data)]
            kept = np.delete(kept, np.concatenate(dropped)) if dropped else kept
        text = _narrow(data)
        if _LEGIBLE.search(text.encode("latin-1")):
            last = np.minimum(kept // 3 * 4 + 3, len(places) - 1)
            yield layer.decoded(text, places[kept // 3 * 4], places[last] + 1)


def all_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Secrets that stand in the text itself, and those of all its layers, in order."""
    base = sorted(plain_spans(text))
    found, seen, work = set(base), {_mark(text)}, [_further(Layer(text))]
    while work:
        new = next(work[-1], None)
        if new is None:
            work.pop()
            continue
        mark = _mark(new.text)
        if mark in seen or (mark, new.origin(0, 1)) in seen:
            continue
        seen.add((mark, new.origin(0, 1)))
        work.append(_further(new))
        for low, kind, high in plain_spans(new.text):
            start, end = new.origin(low, high)
            found.add((start, kind, end))
    return base, sorted(found)


def _mark(text: str) -> str | bytes:
    """Stands for a text among those seen, without holding a long one."""
    return text if len(text) < 1000 else hashlib.blake2b(text.encode("utf-8", "surrogatepass")).digest()


def _further(layer: Layer) -> Iterator[Layer]:
    """Layers right below one, each made when it is asked for."""
    yield from _from_base64(layer)
    if "%" in layer.text and (new := _unescaped(layer, _URL, 3, _from_url)):
        yield new
    if "\\u" in layer.text and (new := _unescaped(layer, _UNICODE, 6, _from_unicode)):
        yield new


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in spans)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of every document as ``kind:start:end``, in order of place.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``,
    ``plain`` (secrets that stand in the text itself) and ``spans`` (those behind encodings as
    well). Places count characters and exclude the end. A null or empty text has none; repeated
    rows are each reported.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def run(batches):
        for batch in batches:
            found = [all_spans(text.as_py() or "") for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([_listed(b) for b, _ in found], pa.string()), pa.array([_listed(s) for _, s in found], pa.string())], names=["doc_id", "plain", "spans"])

    return rows.mapInArrow(run, "doc_id bigint, plain string, spans string")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: secrets by kind, a digest of the plain ones, and the places of all."""
    found = find_secrets(read_table(spark, sf_dir, "documents"))
    counts = [F.regexp_count("plain", F.lit(f"{kind}:")).cast("bigint").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2("plain", 256).alias("base_sha256"), "spans")
