"""Live winner and price of every auction after each bid call of a bid stream.

Calls may arrive out of ``seq`` order and copies may arrive late, yet the result is defined by ``seq``
order. An auction's calls are kept in blocks, each with the book as it stood before its first call. New
calls are put into their blocks, and calls are replayed from there on only until the book is again the
one that a later block has saved. Work so follows the new calls and not the length of the log. A row is
emitted for every replayed call; the sink keeps a history, so the latest row per ``(auction_id, seq)``
is the answer.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tallyho.operators.auctions import Book
from tallyho.session import code_travels_whole, ship_package

RUNNING_WINNER_SCHEMA = "auction_id bigint, seq bigint, winner string, price int"
#: Calls of a block; one that has grown to twice as many is split.
BLOCK_CALLS = 64

_FIRST = -(1 << 63)
#: A block as it is stored, without calls and with an empty book.
_NO_CALLS = "[[], []]"

Call = tuple[int, "str | None", "int | None", int]


class Blocks:
    """The blocks of one auction's calls; ``starts[k]`` is the least ``seq`` that block ``k`` may hold.

    ``load`` and ``save`` reach a block by its start: its calls in order, and the book before them as
    ``(buyer, price, entered)``.
    """

    def __init__(self, reserve: int, starts: list[int], load, save):
        self.reserve, self.starts, self.load, self.save = reserve, starts, load, save

    def add(self, calls: list[Call]) -> list[tuple[int, str | None, int | None]]:
        """Take new calls, copies included; returns ``(seq, winner, price)`` of every replayed call."""
        fresh: dict[int, dict[int, Call]] = defaultdict(dict)
        for call in calls:
            fresh[self.starts[bisect_right(self.starts, call[0]) - 1]].setdefault(call[0], call)
        results, book, at = [], None, 0
        while at < len(self.starts):
            start = self.starts[at]
            if start not in fresh and book is None:
                later = [s for s in fresh if s > start]
                if not later:
                    break
                at = self.starts.index(min(later))
                continue
            held, standing = self.load(start)
            known = {c[0] for c in held}
            new = [c for s, c in fresh.pop(start, {}).items() if s not in known]
            if book is not None:
                if sorted(standing) == (now := sorted((b, *v) for b, v in book.held.items())):
                    book = None  # from here on all is as it was
                else:
                    standing = now
            if book is None and not new:
                at += 1
                continue
            first_new = min((c[0] for c in new), default=_FIRST) if book is None else _FIRST
            held = sorted(held + new, key=lambda c: c[0])
            pieces = [held[i : i + BLOCK_CALLS] for i in range(0, len(held), BLOCK_CALLS)] if len(held) >= 2 * BLOCK_CALLS else [held]
            book = Book(self.reserve, standing)
            for k, piece in enumerate(pieces):
                self.save(piece[0][0] if k else start, piece, [(b, *v) for b, v in book.held.items()])
                for call in piece:
                    book.take(*call)
                    if call[0] >= first_new:
                        results.append((call[0], *book.winner()))
            self.starts[at + 1 : at + 1] = [piece[0][0] for piece in pieces[1:]]
            at += len(pieces)
        return results


class _RunningWinner(StatefulProcessor):
    """Keeps an auction's latest block apart from earlier ones and their starts.

    Calls that arrive in order so need one read and one write of state, however long the auction is.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.auction = handle.getValueState("auction", "reserve int, last bigint, latest string")
        self.earlier_starts = handle.getValueState("earlier_starts", "starts array<bigint>")
        self.earlier = handle.getMapState("earlier", "start bigint", "block string")

    def _load(self, start: int) -> tuple[list[Call], list[tuple[str, int, int]]]:
        block = self.latest if start == self.last else self.earlier.getValue((start,))[0]
        calls, standing = json.loads(block)
        return list(map(tuple, calls)), list(map(tuple, standing))

    def _save(self, start: int, calls: list[Call], standing: list[tuple[str, int, int]]) -> None:
        block = json.dumps((calls, standing))
        if start < self.last:
            self.earlier.updateValue((start,), (block,))
            return
        if start > self.last:  # split off the latest block, whose first part was saved just before
            self.earlier.updateValue((self.last,), (self.latest,))
        self.last, self.latest = start, block

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        calls = []
        for _, seq, buyer, price, time, reserve in rows:
            calls.append((seq, buyer, price, time))
        reserve, last, latest = self.auction.get() or (reserve, _FIRST, _NO_CALLS)
        self.last, self.latest = last, latest
        late = any(call[0] < last for call in calls)
        starts = [*self._earlier_starts(), last] if late else [last]
        blocks = Blocks(reserve, list(starts), self._load, self._save)
        results = blocks.add(calls)
        if self.latest != latest:
            self.auction.update((reserve, self.last, self.latest))
        if len(blocks.starts) > len(starts):
            before = [] if late else self._earlier_starts()
            self.earlier_starts.update(([*before, *blocks.starts[:-1]],))
        for seq, winner, price in results:
            yield Row(auction_id=key[0], seq=seq, winner=winner, price=price)

    def _earlier_starts(self) -> list[int]:
        known = self.earlier_starts.get()
        return known[0] if known else []

    def close(self) -> None:
        pass


def running_winners(calls: DataFrame, lots: DataFrame) -> DataFrame:
    """Stream of ``auction_id, seq, winner, price`` rows (latest per key wins).

    Calls naming no auction of ``lots`` are dropped by a stream-static join. Needs the RocksDB state store.
    """
    ship_package(calls.sparkSession)
    known = calls.join(lots.select("auction_id", "reserve_price"), "auction_id").select(
        "auction_id", "seq", "buyer_id", "price", "time", "reserve_price"
    )
    with code_travels_whole(__name__), code_travels_whole("tallyho.operators.auctions"):
        return known.groupBy("auction_id").transformWithState(
            _RunningWinner(), outputStructType=RUNNING_WINNER_SCHEMA, outputMode="append", timeMode="None"
        )
