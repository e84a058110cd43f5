"""Auction jobs against a sequential model, on the data folders and on random logs."""

import os
import random
from collections import defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyho.operators import auctions as au
from tallyho.plans import auctions as plans
from tallyho.sources.tables import read_table
from tests import auction_model as model


def _model_over(lots_rows, bid_rows):
    reserves = {a: r for a, r in lots_rows}
    calls = defaultdict(dict)
    for a, seq, buyer, price, time in bid_rows:
        if a in reserves:
            calls[a][seq] = (seq, buyer, price, time)
    outcomes, standing, settled = {}, {}, {}
    for a, r in reserves.items():
        cl = list(calls[a].values())
        out, book, entered, last, held = model.replay(r, cl)
        by_seq = {c[0]: c for c in cl}
        for seq, (o, mb, ma) in out.items():
            _, buyer, price, time = by_seq[seq]
            outcomes[(a, seq)] = (buyer, price, o, mb, ma, time)
        for b, p in book.items():
            standing[(a, b)] = (p, entered[b], last[b])
        w, price = model.settle(r, book, entered)
        settled[a] = (r, w, price, len(book), sum(held.values()))
    return outcomes, standing, settled


def _run(spark, lots_rows, bid_rows):
    lots = spark.createDataFrame([(a, r, None) for a, r in lots_rows], "auction_id bigint, reserve_price int, opened_at timestamp")
    bids = spark.createDataFrame(bid_rows, "auction_id bigint, seq bigint, buyer_id string, price int, time int")
    outcomes = au.call_outcomes(lots, bids).cache()
    books = au.buyer_books(outcomes)
    got_out = {(r.auction_id, r.seq): r for r in outcomes.collect()}
    got_standing = {(r.auction_id, r.buyer_id): (r.price, r.entered_seq, r.last_seq) for r in au.standing_bids(books).collect()}
    got_settle = {
        r.auction_id: (r.reserve_price, r.winner, r.winning_price, r.buyers, r.accepted_bids)
        for r in au.settle(lots, books).collect()
    }
    outcomes.unpersist()
    return got_out, got_standing, got_settle


def _check(spark, lots_rows, bid_rows):
    want_out, want_standing, want_settle = _model_over(lots_rows, bid_rows)
    got_out, got_standing, got_settle = _run(spark, lots_rows, bid_rows)
    assert set(got_out) == set(want_out)
    for k, (buyer, price, o, mb, ma, time) in want_out.items():
        r = got_out[k]
        assert r.outcome == o, (k, r, o)
        if time == -1:
            assert (r.max_before, r.max_after) == (mb, ma), (k, r, mb, ma)
    assert got_standing == want_standing
    assert got_settle == want_settle


def test_known_cases(spark):
    lots = [(1, 30), (2, 30), (3, 30), (4, 30), (5, 30), (6, 30), (7, 30)]
    bids = [
        (1, 4, "solo", 61, 9),
        (2, 1, "p", 35, 1), (2, 2, "q", 42, 1), (2, 3, "r", 57, 2), (2, 4, "q", 88, 2),
        (3, 1, "a", 10, 1), (3, 2, "b", 30, 1),
        (4, 1, "a", 40, 1), (4, 2, "b", 90, 1), (4, 3, "b", 90, -1), (4, 4, "c", 50, 1),
        (5, 1, "a", 40, 1), (5, 2, "b", 90, 1), (5, 3, "a", 40, -1),
        (6, 1, "a", 50, 1), (6, 2, "b", 50, 1),
    ]
    _, _, settled = _run(spark, lots, bids)
    assert settled[1][1:] == ("solo", 61, 1, 1)
    assert settled[2][1:3] == ("q", 57) and settled[2][3] == 3
    assert settled[3][1:3] == ("b", 30)
    assert settled[4][1:3] == ("c", 40)
    assert settled[5][1:3] == ("b", 40)
    assert settled[6][1:3] == ("a", 50)
    assert settled[7][1:] == (None, 30, 0, 0)
    _check(spark, lots, bids)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables_match_model(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} folder")
    lots = [(r.auction_id, r.reserve_price) for r in spark.read.parquet(f"{tables}/auction_lots.parquet").collect()]
    bids = [tuple(r) for r in spark.read.parquet(f"{tables}/auction_bids.parquet").select("auction_id", "seq", "buyer_id", "price", "time").collect()]
    _check(spark, lots, bids)
    assert plans.settle_auctions(spark, tables).count() == len(lots)


call = st.tuples(
    st.sampled_from(["a", "b", "c", None]),
    st.one_of(st.none(), st.integers(0, 60)),
    st.sampled_from([1, 1, 1, -1, 0]),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(call, max_size=12), min_size=1, max_size=6), st.integers(0, 40))
def test_random_logs_match_model(spark, logs, reserve):
    lots = [(i, reserve) for i in range(len(logs))]
    bids = []
    seq = 0
    for a, calls in enumerate(logs):
        for buyer, price, time in calls:
            seq += 1
            bids.append((a, seq, buyer, price, time))
            if seq % 7 == 0:
                bids.append((a, seq, buyer, price, time))
    bids.append((999, 10_000, "z", 50, 1))
    _check(spark, lots, bids)


def _statements(lots_rows, bid_rows):
    """Auctions joined, standing, won and the amount due per buyer, from the sequential model."""
    _, standing, settled = _model_over(lots_rows, bid_rows)
    known = {a for a, _ in lots_rows}
    want = defaultdict(lambda: [0, 0, 0, 0])
    for _, buyer in {(a, buyer) for a, _, buyer, _, _ in bid_rows if a in known and buyer is not None}:
        want[buyer][0] += 1
    for _, buyer in standing:
        want[buyer][1] += 1
    for _, winner, price, _, _ in settled.values():
        if winner is not None:
            want[winner][2] += 1
            want[winner][3] += price
    return {k: tuple(v) for k, v in want.items()}


def _tables(spark, folder, lots, bids):
    return (
        [(r.auction_id, r.reserve_price) for r in spark.read.parquet(f"{folder}/{lots}.parquet").collect()],
        [(r.auction_id, r.seq, r.buyer_id, r.price, r.time) for r in spark.read.parquet(f"{folder}/{bids}.parquet").collect()],
    )


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_buyer_statements(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} folder")
    got = {r.buyer_id: tuple(r)[1:] for r in plans.buyer_statements(spark, tables).collect()}
    assert got == _statements(*_tables(spark, tables, "auction_lots", "auction_bids"))


def test_surge_settlement_counts_every_call(spark, sf_mid):
    lots, bids = _tables(spark, sf_mid, "surge_lots", "surge_bids")
    _, _, want = _model_over(lots, bids)
    calls = defaultdict(set)
    for auction, seq, *_ in bids:
        calls[auction].add(seq)
    got = {r.auction_id: tuple(r)[1:] for r in plans.settle_surge(spark, sf_mid).collect()}
    assert got == {a: (*v, len(calls[a])) for a, v in want.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reserve_simulation_settles_as_the_model(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    lots = [r.auction_id for r in read_table(spark, tables, "auction_lots").collect()]
    calls = {a: {} for a in lots}
    for r in read_table(spark, tables, "auction_bids").collect():
        if r.auction_id in calls:
            calls[r.auction_id][r.seq] = (r.seq, r.buyer_id, r.price, r.time)
    for r in plans.reserve_price_simulation(spark, tables).collect():
        books = [model.replay(r.reserve_price, list(c.values()))[1:3] for c in calls.values()]
        prices = sorted(model.settle(r.reserve_price, book, entered)[1] for book, entered in books if book)
        median = prices[(len(prices) - 1) // 2] if prices else None
        assert (r.auctions, r.sold, r.revenue, r.median_price) == (len(lots), len(prices), sum(prices), median)


def test_running_maximum_over_ranges_of_calls(spark, monkeypatch):
    monkeypatch.setattr(au, "RANGE_CALLS", 4)
    pick = random.Random(11)
    bids = [
        (a, s, pick.choice(("a", "b", "c", None)), pick.choice((None, *range(15, 30 + s))), -1 if a == 3 and pick.random() < 0.2 else s)
        for a in (1, 2, 3)
        for s in range(40)
        if a != 2 or s % 9
    ]
    _check(spark, [(1, 20), (2, 0), (3, 25)], bids)
