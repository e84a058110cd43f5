"""Live auction winners after calls in any order, against the sequential model."""

import random

import pytest
from pyspark.sql import Row

from tallyho.streaming import auctions, jobs, sink
from tests import auction_model


@pytest.mark.parametrize("seed", range(8))
def test_calls_in_any_order(seed, monkeypatch):
    monkeypatch.setattr(auctions, "BLOCK_CALLS", 5)
    pick = random.Random(seed)
    for _ in range(40):
        calls = [(s, pick.choice("abcde") if pick.random() < 0.95 else None, pick.choice((None, *range(8, 40))), -1 if pick.random() < 0.15 else s) for s in range(pick.randrange(1, 90))]
        calls = [(s, b, p and p + s // 3, t) for s, b, p, t in calls]
        arriving = sorted(calls + pick.sample(calls, len(calls) // 5), key=lambda c: c[0] + pick.choice((0, 0, 0, 3, 50)))
        stored, table = {}, {}
        blocks = auctions.Blocks(10, [auctions._FIRST], lambda s: stored.get(s, ([], [])), lambda s, c, b: stored.__setitem__(s, (c, b)))
        while arriving:
            n = pick.randrange(1, 12)
            table.update((seq, result) for seq, *result in blocks.add(arriving[:n]))
            arriving = arriving[n:]
        for k, call in enumerate(calls):
            _, book, entered, _, _ = auction_model.replay(10, calls[: k + 1])
            winner, price = auction_model.settle(10, book, entered)
            assert table[call[0]] == [winner, price if book else None]


def test_new_calls_do_not_replay_the_log():
    stored, loads = {}, []
    blocks = auctions.Blocks(0, [auctions._FIRST], lambda s: loads.append(s) or stored.get(s, ([], [])), lambda s, c, b: stored.__setitem__(s, (c, b)))
    for k in range(0, 6000, 60):
        blocks.add([(s, f"buyer {s % 9}", s, s) for s in range(k, k + 60)])
    loads.clear()
    assert len(blocks.add([(6000, "late", 7000, 1)])) == 1 and len(loads) == 1
    # A call without effect changes no later book, so only the rest of its block is replayed.
    loads.clear()
    assert len(blocks.add([(5, "copy", 1, 1), (3000, "copy", 1, 1)])) == 0 and len(loads) == 2


class _State:
    """One auction's state variables in memory; ``uses`` counts reads and writes."""

    def __init__(self):
        self.values, self.uses = {}, 0

    def getValueState(self, name, schema):
        return _Variable(self, name)

    def getMapState(self, name, key_schema, schema):
        return _Variable(self, name)


class _Variable:
    def __init__(self, state, name):
        self.state, self.name = state, name

    def getValue(self, key=None):
        self.state.uses += 1
        return self.state.values.get((self.name, key))

    def updateValue(self, key, value):
        self.state.uses += 1
        self.state.values[self.name, key] = value

    def get(self):
        return self.getValue()

    def update(self, value):
        self.updateValue(None, value)


def _winners(state, calls, reserve=10):
    processor = auctions._RunningWinner()
    processor.init(state)
    rows = (Row(auction_id=1, seq=s, buyer_id=b, price=p, time=t, reserve_price=reserve) for s, b, p, t in calls)
    return {r.seq: (r.winner, r.price) for r in processor.handleInputRows((1,), rows, None)}


def test_calls_in_order_need_one_read_and_one_write_of_state():
    state = _State()
    assert _winners(state, [(1, "ann", 12, 1), (2, None, 50, 2)]) == {1: ("ann", 12), 2: ("ann", 12)}
    assert state.uses == 2
    assert _winners(state, [(3, 'b"ö\n', 20, 3), (4, "cy", None, 4)]) == {3: ('b"ö\n', 12), 4: ('b"ö\n', 12)}
    assert state.uses == 4
    # Copies change nothing, so nothing is written.
    assert _winners(state, [(1, "ann", 12, 1), (3, 'b"ö\n', 20, 3)]) == {}
    assert state.uses == 5


@pytest.mark.parametrize("seed", range(8))
def test_stored_blocks_are_split_and_take_late_calls(seed, monkeypatch):
    monkeypatch.setattr(auctions, "BLOCK_CALLS", 4)
    pick = random.Random(seed)
    calls = [(s, pick.choice(("ann", "bob", "cy", None)), pick.choice((None, *range(8 + s // 3, 30 + s // 3))), -1 if pick.random() < 0.15 else s) for s in range(120)]
    arriving = sorted(calls + pick.sample(calls, 20), key=lambda c: c[0] + pick.choice((0, 0, 3, 60)))
    state, table = _State(), {}
    while arriving:
        n = pick.randrange(1, 25)
        table.update(_winners(state, arriving[:n]))
        arriving = arriving[n:]
    for k, call in enumerate(calls):
        _, book, entered, _, _ = auction_model.replay(10, calls[: k + 1])
        winner, price = auction_model.settle(10, book, entered)
        assert table[call[0]] == (winner, price if book else None)


def test_books_are_kept_in_one_part_for_each_core(spark, tmp_path):
    spark.createDataFrame([(1, 10), (2, 10)], "auction_id bigint, reserve_price int").write.parquet(f"{tmp_path}/lots")
    calls = [(1, 1, "ann", 12, 1), (1, 2, None, None, 2), (1, 3, "bob", 20, 3), (2, 1, "ann", 5, 1), (3, 1, "ann", 50, 1)]
    spark.createDataFrame(calls, "auction_id bigint, seq bigint, buyer_id string, price int, time int").write.parquet(f"{tmp_path}/calls")
    with sink.settings_for_query(spark, {"spark.sql.shuffle.partitions": "32"}):
        query = jobs.auction_running_winner_job(spark, f"{tmp_path}/calls", f"{tmp_path}/lots", f"{tmp_path}/table", f"{tmp_path}/state", {"availableNow": True})
        query.awaitTermination()
    got = sorted(tuple(r) for r in sink.read_history(spark, f"{tmp_path}/table").select("auction_id", "seq", "winner", "price").collect())
    assert got == [(1, 1, "ann", 12), (1, 2, "ann", 12), (1, 3, "bob", 12), (2, 1, None, None)]
    assert query.recentProgress[0].stateOperators[0].numShufflePartitions == spark.sparkContext.defaultParallelism
