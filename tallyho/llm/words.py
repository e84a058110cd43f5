"""Word and shingle hashing over whole Arrow string columns.

A word is a maximal run of bytes that a :class:`Alphabet` accepts. Words are found and
hashed for many texts at once with NumPy, straight from the Arrow buffers, so a task holds
one piece of text of about ``PIECE_BYTES`` (or one document, if longer) as numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20

_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD1342543DE82EF95)
OTHER_STEP = np.uint64(0xC2B2AE3D27D4EB4F)
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for at least ``n`` places."""
    size = max(PIECE_BYTES, 1 << max(n - 1, 1).bit_length())
    if size not in _POWERS:
        _POWERS.clear()
        inverse = pow(_BASE, -1, 1 << 64)
        pair = []
        for factor in (_BASE, inverse):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            pair.append(np.cumprod(steps, dtype=np.uint64))
        _POWERS[size] = tuple(pair)
    return _POWERS[size]


class Alphabet:
    """Which bytes belong to words, and which letters count as equal."""

    def __init__(self, separators: bytes, fold_case: bool):
        self.fold = np.arange(256, dtype=np.uint8)
        if fold_case:
            self.fold[65:91] += 32
        kept = np.ones(256, bool)
        kept[list(separators)] = False
        self.inside = kept[self.fold]
        values = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
        self.values = np.where(self.inside, values[self.fold], np.uint64(0))


_SPACES = bytes([0x20, *range(0x09, 0x0E)])
#: Words between white space, as written.
EXACT = Alphabet(_SPACES, fold_case=False)
#: Words between white space, with A-Z read as a-z.
FOLDED = Alphabet(_SPACES, fold_case=True)
#: Runs of ASCII letters and digits and of all non-ASCII characters, with A-Z read as a-z.
ALPHANUMERIC = Alphabet(bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]), fold_case=True)


@dataclass
class Words:
    """The words of consecutive rows: ``first[i]:first[i + 1]`` are those of row ``row + i``."""

    row: int
    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def rows(self) -> int:
        return len(self.first) - 1

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the bounds of each row; a null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int64)[column.offset : column.offset + len(column) + 1]
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), bounds


def _hash_piece(data: np.ndarray, breaks: np.ndarray, alphabet: Alphabet) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    inside = alphabet.inside[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    breaks = breaks[(breaks > 0) & (breaks < len(data))]
    opens[breaks] = inside[breaks]
    closes[breaks - 1] = inside[breaks - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    power, inverse = _powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(alphabet.values[data] * power[: len(data)], out=sums[1:])
    hashes = (sums[end] - sums[start]) * inverse[start]
    return start, end, mix(hashes + (end - start).astype(np.uint64) * _STEP)


_ALL_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)


def slice_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of the bytes of every slice; slices follow one another without gaps."""
    hashes, at = np.empty(len(start), np.uint64), 0
    while at < len(start):  # some bytes at a time, whole slices only
        to = max(at + 1, int(np.searchsorted(start, start[at] + PIECE_BYTES)))
        low, high = int(start[at]), int(end[to - 1])
        power, inverse = _powers(high - low)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_ALL_BYTES[data[low:high]] * power[: high - low], out=sums[1:])
        opens, closes = start[at:to] - low, end[at:to] - low
        hashes[at:to] = mix((sums[closes] - sums[opens]) * inverse[opens] + (closes - opens).astype(np.uint64) * _STEP)
        at = to
    return hashes


def words_of(column: pa.Array, alphabet: Alphabet) -> Iterator[Words]:
    """Hash the words of every row of a string column, some rows at a time."""
    data, bounds = text_bytes(column)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + PIECE_BYTES, "right")) - 1)
        own, own_bounds = data[bounds[row] : bounds[stop]], bounds[row : stop + 1] - bounds[row]
        parts, at = [], 0
        while at < len(own):  # a long document is hashed in pieces that end between words
            to = at + 2 * PIECE_BYTES
            while to < len(own) and not (gap := np.flatnonzero(~alphabet.inside[own[to : to + PIECE_BYTES]])).size:
                to += PIECE_BYTES
            to = min(len(own), to + int(gap[0])) if to < len(own) else len(own)
            start, end, hashes = _hash_piece(own[at:to], own_bounds - at, alphabet)
            parts.append((start + at, end + at, hashes))
            at = to
        start, end, hashes = (np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))
        yield Words(row, own, start, end, hashes, np.searchsorted(start, own_bounds))
        row = stop


def window_hashes(hashes: np.ndarray, width: int, seed: int = 0, step: np.uint64 = _STEP) -> np.ndarray:
    """A hash of every ``width`` consecutive words, whether or not they cross rows.

    Only another odd ``step`` gives hashes that tell apart windows whose first ones are equal.
    """
    n = max(0, len(hashes) - width + 1)
    total = np.full(n, seed, np.uint64)
    for k in range(width):
        total = total * step + hashes[k : k + n]
    return mix(total)


def shingle_sets(words: Words, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each row; fewer words than ``width`` make one shingle."""
    whole = window_hashes(words.hashes, width)
    for low, high in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if high - low >= width:
            yield np.unique(whole[low : high - width + 1])
        elif high > low:
            yield window_hashes(words.hashes[low:high], high - low, seed=high - low)
        else:
            yield np.zeros(0, np.uint64)
