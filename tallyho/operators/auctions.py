"""Ascending auctions settled from a bid log, for many auctions at once.

Each auction takes its calls in ``seq`` order. The book maps buyers to standing
prices and M is the largest. The first matching rule decides a call:

1. null buyer or price: rejected;
2. empty book: accepted as a plain bid if ``price >= reserve`` (even a
   withdrawal call), else rejected;
3. ``price < M``: rejected (withdrawal calls too);
4. ``time == -1``: withdrawn, the buyer and all their bids leave the book, or
   ignored when the buyer holds nothing;
5. otherwise accepted, setting the buyer's standing price.

Without withdrawal calls a rejected bid never raises the bar, so a call is
accepted exactly when ``price >= greatest(reserve, max price of earlier valid
calls)``: a running maximum, evaluated natively. An auction's calls are cut into
ranges of ``seq``, and each range starts from the maximum of the ranges before it, so
no task sorts a whole auction. Only auctions that hold a
withdrawal call, where the maximum can fall, are replayed call by call: their
calls are sorted by ``(auction_id, seq)`` inside each partition and folded as
they stream through ``mapInPandas``, holding one auction's book at a time.
Settlement is second-price: the winner holds the
highest standing price (ties go to the earliest entry) and pays the best price
of any other buyer, their own price when alone, or the reserve with no buyer.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Observation, Window, WindowSpec
from pyspark.sql import functions as F

from tallyho.session import ship_package

OUTCOME_SCHEMA = (
    "auction_id bigint, seq bigint, buyer_id string, price int, time int, "
    "outcome string, max_before int, max_after int"
)

#: Width of the ``seq`` ranges that an auction's calls are cut into.
RANGE_CALLS = 50_000


def _calls_of_lots(lots: DataFrame, bids: DataFrame, observation: Observation | None) -> DataFrame:
    joined = bids.join(lots.select("auction_id", "reserve_price"), "auction_id", "left")
    if observation is not None:
        joined = joined.observe(observation, F.count_if(F.col("reserve_price").isNull()).alias("unknown_auction_calls"))
    return joined.where(F.col("reserve_price").isNotNull())


def known_calls(lots: DataFrame, bids: DataFrame, observation: Observation | None = None) -> DataFrame:
    """One row per distinct ``(auction_id, seq)`` call of an auction in ``lots``.

    With an ``observation``, calls naming no known auction are counted as ``unknown_auction_calls``.
    """
    return _calls_of_lots(lots, bids, observation).dropDuplicates(["auction_id", "seq"])


class Book:
    """Standing bids of one auction while its calls are taken in order.

    The heap may hold bids that were raised or withdrawn since; they are dropped when they come
    to the top. So the best bids are at hand after any call, also when the leader leaves.
    """

    def __init__(self, reserve: int, standing: Iterable[tuple[str, int, int]] = ()):
        self.reserve = reserve
        self.held = {buyer: (price, entered) for buyer, price, entered in standing}
        self._best = [(-price, entered, buyer) for buyer, (price, entered) in self.held.items()]
        heapq.heapify(self._best)

    def _top(self) -> tuple[int, int, str] | None:
        while self._best and self.held.get(self._best[0][2]) != (-self._best[0][0], self._best[0][1]):
            heapq.heappop(self._best)
        return self._best[0] if self._best else None

    def maximum(self) -> int | None:
        top = self._top()
        return None if top is None else -top[0]

    def winner(self) -> tuple[str | None, int | None]:
        """The highest buyer, the earlier one of equals, and the best price of any other buyer or their own."""
        top = self._top()
        if top is None:
            return None, None
        heapq.heappop(self._best)
        second = self._top()
        heapq.heappush(self._best, top)
        return top[2], -(second or top)[0]

    def take(self, seq: int, buyer: str | None, price: int | None, time: int) -> str:
        """Apply a call and return its outcome."""
        if buyer is None or price is None or price < (self.maximum() if self.held else self.reserve):
            return "rejected"
        if self.held and time == -1:
            return "withdrawn" if self.held.pop(buyer, None) else "ignored"
        bid = price, self.held.get(buyer, (0, seq))[1]
        if self.held.get(buyer) != bid:
            self.held[buyer] = bid
            heapq.heappush(self._best, (-price, bid[1], buyer))
        return "accepted"


def calls_in(pdf: pd.DataFrame, *columns: str) -> Iterator[tuple]:
    """Rows as plain Python values, with ``None`` for every kind of missing value."""
    return zip(*(pdf[c].astype(object).where(pdf[c].notna(), None) for c in columns))


def _replay_sorted(batches):
    """Apply the book rules to calls sorted by ``(auction_id, seq)``.

    The calls stream through in Arrow batches; only the current auction's book
    (its standing buyers) is held, and it carries over batch borders.
    """
    current, book = None, Book(0)
    for pdf in batches:
        outcomes, before, after = [], [], []
        for auction, seq, buyer, price, time, reserve in calls_in(pdf, "auction_id", "seq", "buyer_id", "price", "time", "reserve_price"):
            if auction != current:
                current, book = auction, Book(int(reserve))
            before.append(book.maximum())
            outcomes.append(book.take(seq, buyer, None if price is None else int(price), time))
            after.append(book.maximum())
        yield pd.DataFrame(
            {
                "auction_id": pdf["auction_id"],
                "seq": pdf["seq"],
                "buyer_id": pdf["buyer_id"],
                "price": pdf["price"].astype("Int32"),
                "time": pdf["time"].astype("Int32"),
                "outcome": outcomes,
                "max_before": pd.array(before, dtype="Int32"),
                "max_after": pd.array(after, dtype="Int32"),
            }
        )


def call_outcomes(lots: DataFrame, bids: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Outcome of every known call: ``auction_id, seq, buyer_id, price, time, outcome,
    max_before, max_after`` (the two maxima are filled for replayed auctions).

    What a range of calls starts from is summed up before the calls are shuffled; copies of a call do
    not change it. Calls then go to their ranges, and those of auctions with a withdrawal on to the replay.
    """
    ship_package(bids.sparkSession)
    calls = _calls_of_lots(lots, bids, observation).withColumn("seq_range", F.floor(F.col("seq") / F.lit(RANGE_CALLS)))
    key = ["auction_id", "seq_range"]
    valid = F.col("buyer_id").isNotNull() & F.col("price").isNotNull()
    highest, withdraws = F.max(F.when(valid, F.col("price"))), F.max(F.col("time") == -1)
    ranges = calls.groupBy(*key, "reserve_price").agg(highest.alias("highest"), F.coalesce(withdraws, F.lit(False)).alias("withdraws"))
    auction = Window.partitionBy("auction_id")
    earlier = auction.orderBy("seq_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select(
        *key,
        F.greatest("reserve_price", F.max("highest").over(earlier)).alias("first_bar"),
        F.max("withdraws").over(auction).alias("_replay"),
    )
    marked = calls.repartition(*key).join(starts, key)
    prior = Window.partitionBy(*key).orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    bar = F.greatest("first_bar", F.max(F.when(valid, F.col("price"))).over(prior))
    simple = marked.where(~F.col("_replay")).dropDuplicates([*key, "seq"]).select(
        "auction_id", "seq", "buyer_id", "price", "time",
        F.when(valid & (F.col("price") >= bar), "accepted").otherwise("rejected").alias("outcome"),
        F.lit(None).cast("int").alias("max_before"),
        F.lit(None).cast("int").alias("max_after"),
    )
    replayed = (
        marked.where(F.col("_replay"))
        .select("auction_id", "seq", "buyer_id", "price", "time", "reserve_price")
        .repartition("auction_id")
        .dropDuplicates(["auction_id", "seq"])
        .sortWithinPartitions("auction_id", "seq")
        .mapInPandas(_replay_sorted, OUTCOME_SCHEMA)
    )
    return simple.unionByName(replayed)


def withdrawal_effects(outcomes: DataFrame) -> DataFrame:
    """Withdrawal calls with the highest standing price just before and after."""
    return outcomes.where(F.col("time") == -1).select(
        "auction_id", "seq", "buyer_id", "outcome", "max_before", "max_after"
    )


def buyer_books(outcomes: DataFrame) -> DataFrame:
    """Every buyer's part in an auction: ``auction_id, buyer_id, calls, held_bids`` and, for
    a standing bid, ``price, entered_seq, last_seq`` (null for buyers who hold nothing).

    A buyer's current stay is made of their accepted calls after their last
    withdrawal; the standing price is the last (also the highest) of them. Calls
    without a buyer form one row with a null ``buyer_id``.
    """
    per_buyer = Window.partitionBy("auction_id", "buyer_id")
    last_out = F.max(F.when(F.col("outcome") == "withdrawn", F.col("seq"))).over(per_buyer)
    held = (F.col("outcome") == "accepted") & (F.col("_left_at").isNull() | (F.col("seq") > F.col("_left_at")))
    return outcomes.withColumn("_left_at", last_out).groupBy("auction_id", "buyer_id").agg(
        F.max(F.when(held, F.col("price"))).alias("price"),
        F.min(F.when(held, F.col("seq"))).alias("entered_seq"),
        F.max(F.when(held, F.col("seq"))).alias("last_seq"),
        F.count_if(held).alias("held_bids"),
        F.count(F.lit(1)).alias("calls"),
    )


def standing_bids(books: DataFrame) -> DataFrame:
    """Final book: ``auction_id, buyer_id, price, entered_seq, last_seq`` of the buyers who hold a bid."""
    return books.where(F.col("held_bids") > 0).select("auction_id", "buyer_id", "price", "entered_seq", "last_seq")


def _best_first() -> WindowSpec:
    """Buyers of an auction by standing price, ties by entry; those who hold nothing come last."""
    return Window.partitionBy("auction_id").orderBy(F.col("price").desc_nulls_last(), F.col("entered_seq").asc_nulls_last())


def settle(lots: DataFrame, books: DataFrame) -> DataFrame:
    """``auction_id, reserve_price, winner, winning_price, buyers, accepted_bids, calls`` for every lot.

    Buyers are ranked inside each auction (already partitioned by
    ``auction_id``); one aggregate then reads the top two and the book size.
    """
    ranked = books.withColumn("rn", F.row_number().over(_best_first()))
    top = ranked.groupBy("auction_id").agg(
        F.max(F.when((F.col("rn") == 1) & F.col("price").isNotNull(), F.col("buyer_id"))).alias("winner"),
        F.max(F.when(F.col("rn") == 1, F.col("price"))).alias("first_price"),
        F.max(F.when(F.col("rn") == 2, F.col("price"))).alias("second_price"),
        F.count("price").alias("buyers"),
        F.sum("held_bids").alias("accepted_bids"),
        F.sum("calls").alias("calls"),
    )
    return lots.select("auction_id", "reserve_price").join(top, "auction_id", "left").select(
        "auction_id",
        "reserve_price",
        "winner",
        F.coalesce("second_price", "first_price", "reserve_price").cast("int").alias("winning_price"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("buyers", "accepted_bids", "calls")],
    )


def simulate_reserves(lots: DataFrame, bids: DataFrame, reserves: Sequence[int]) -> DataFrame:
    """``reserve_price, auctions, sold, revenue, median_price`` if all lots had had each of these reserves.

    Calls are shuffled and sorted once; each is put into one book per reserve as it streams by.
    The median is a price that occurs: the smallest that half of the sold auctions do not exceed.
    """
    ship_package(lots.sparkSession)
    reserves = list(dict.fromkeys(map(int, reserves)))

    def fold(batches):
        current, books = None, []
        for pdf in batches:
            sold = []
            for auction, seq, buyer, price, time in calls_in(pdf, "auction_id", "seq", "buyer_id", "price", "time"):
                if auction != current:
                    sold += [(b.reserve, b.winner()[1]) for b in books if b.held]
                    current, books = auction, [Book(r) for r in reserves]
                for book in books:
                    book.take(seq, buyer, None if price is None else int(price), time)
            yield pd.DataFrame(sold, columns=["reserve_price", "price"])
        yield pd.DataFrame([(b.reserve, b.winner()[1]) for b in books if b.held], columns=["reserve_price", "price"])

    calls = known_calls(lots, bids).select("auction_id", "seq", "buyer_id", "price", "time")
    prices = calls.repartition("auction_id").sortWithinPartitions("auction_id", "seq").mapInPandas(fold, "reserve_price int, price int")
    sums = prices.groupBy("reserve_price").agg(
        F.count(F.lit(1)).alias("sold"), F.sum("price").alias("revenue"), F.expr("percentile_disc(0.5) within group (order by price)").cast("int").alias("median_price")
    )
    every = lots.agg(F.count(F.lit(1)).alias("auctions")).select(F.explode(F.array(*map(F.lit, reserves))).alias("reserve_price"), "auctions")
    none = {c: F.coalesce(c, F.lit(0)).cast("bigint") for c in ("sold", "revenue")}
    return every.join(sums, "reserve_price", "left").withColumns(none).select("reserve_price", "auctions", "sold", "revenue", "median_price")


def buyer_statements(books: DataFrame) -> DataFrame:
    """``buyer_id, auctions, standing, won, amount_due``: auctions joined, still held, won, and what they cost.

    The next buyer in an auction's ranking sets the winner's price, so one pass over the
    ranked buyers settles every auction before buyers are summed up.
    """
    order = _best_first()
    ranked = books.where(F.col("buyer_id").isNotNull()).withColumns(
        {"rn": F.row_number().over(order), "next_price": F.lead("price").over(order)}
    )
    wins = (F.col("rn") == 1) & F.col("price").isNotNull()
    due = F.when(wins, F.coalesce("next_price", "price")).otherwise(F.lit(0)).cast("bigint")
    return ranked.groupBy("buyer_id").agg(
        F.count(F.lit(1)).alias("auctions"),
        F.count("price").alias("standing"),
        F.count_if(wins).alias("won"),
        F.sum(due).alias("amount_due"),
    )
