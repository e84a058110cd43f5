"""Auction jobs over the ``auction_lots`` and ``auction_bids`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession

from tallyho.operators import auctions as au
from tallyho.sources.tables import read_table


def _outcomes(spark: SparkSession, tables_dir: str, lots: str = "auction_lots", bids: str = "auction_bids") -> tuple[DataFrame, DataFrame]:
    lot_rows = read_table(spark, tables_dir, lots)
    return lot_rows, au.call_outcomes(lot_rows, read_table(spark, tables_dir, bids))


def auction_accept_bids(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, outcomes = _outcomes(spark, tables_dir)
    return outcomes.select("auction_id", "seq", "buyer_id", "price", "outcome")


def auction_withdrawals(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, outcomes = _outcomes(spark, tables_dir)
    return au.withdrawal_effects(outcomes)


def auction_standing_bids(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, outcomes = _outcomes(spark, tables_dir)
    return au.standing_bids(au.buyer_books(outcomes))


def settle_auctions(spark: SparkSession, tables_dir: str) -> DataFrame:
    lots, outcomes = _outcomes(spark, tables_dir)
    return au.settle(lots, au.buyer_books(outcomes)).drop("calls")


def settle_surge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settle a sale with one runaway auction; ``calls`` shows how much of the log each auction takes."""
    lots, outcomes = _outcomes(spark, tables_dir, "surge_lots", "surge_bids")
    return au.settle(lots, au.buyer_books(outcomes))


def buyer_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every buyer joined, still holds, won and owes once all auctions are settled."""
    _, outcomes = _outcomes(spark, tables_dir)
    return au.buyer_statements(au.buyer_books(outcomes))


#: Reserve prices to try on past auctions.
CANDIDATE_RESERVES = (0, 10, 30, 100, 300, 1000)


def reserve_price_simulation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What past auctions would have sold and earned under other reserve prices."""
    lots, bids = (read_table(spark, tables_dir, t) for t in ("auction_lots", "auction_bids"))
    return au.simulate_reserves(lots, bids, CANDIDATE_RESERVES)


def settle_auctions_job(spark: SparkSession, lots_path: str, bids_path: str, output_table: str) -> dict:
    """Settle every auction and write the settlement table (Parquet, replaced).

    Returns ``unknown_auction_calls``: bid rows naming no auction of the lots.
    """
    lots = spark.read.parquet(lots_path)
    bids = spark.read.parquet(bids_path)
    unknown = Observation("auction_calls")
    outcomes = au.call_outcomes(lots, bids, unknown)
    au.settle(lots, au.buyer_books(outcomes)).drop("calls").write.mode("overwrite").parquet(output_table)
    return dict(unknown.get)
