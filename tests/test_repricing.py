"""Late quotes by hand.  All trades and quotes are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tradelens.operators import enrich, repricing

DAY = dt.datetime(2025, 7, 21, tzinfo=dt.timezone.utc)
QUOTES = "timestamp timestamp, ccypair string, bids array<double>, asks array<double>, quoteId string, name string"
TRADES = "txn_number string, trade_datetime string, buy_sell string, from_ccy string, to_ccy string"


def _quote(second, pair, bid, name, day=0):
    price = [bid - 0.1, bid]
    return DAY + dt.timedelta(days=day, seconds=second), pair, price, [p + 0.2 for p in price], "q", name


def test_only_trades_near_late_quotes_are_priced_again(spark, tmp_path):
    trades = spark.createDataFrame([
        ("near", "21/07/25 00:01:00", "buy", "EUR", "USD"),
        ("twice", "21/07/25 00:01:00", "sell", "eur", "usd"), ("twice", "21/07/25 00:01:00", "sell", "eur", "usd"),
        ("at the quote", "21/07/25 00:00:50", "buy", "EUR", "USD"),  # its window ends before the late quote
        ("same price", "21/07/25 00:01:05", "buy", "GBP", "USD"),
        ("new route", "22/07/25 00:00:10", "buy", "EUR", "GBP"),  # reached from the day before
        ("far", "23/07/25 00:01:00", "buy", "EUR", "USD"),
        ("no time", "soon", "buy", "EUR", "USD"), ("no pair", "21/07/25 00:01:00", "buy", None, "USD")], TRADES)
    first = [_quote(40, "EURUSD", 1.1, "a"), _quote(50, "GBPUSD", 1.3, "a"), _quote(5, "GBPUSD", 1.3, "a", day=1), _quote(50, "EURUSD", 1.5, "a", day=2)]
    late = [_quote(50, "EURUSD", 1.2, "b"), _quote(50, "GBPUSD", 1.3, "b"), _quote(86_395, "EURUSD", 1.2, "b")]
    before, after = spark.createDataFrame(first, QUOTES), spark.createDataFrame(first + late, QUOTES)

    store = f"{tmp_path}/trades"
    enriched = enrich.enrich_trades(trades, before)
    # A stored value that no full run would give shows that untouched rows are not priced again.
    repricing.store_enriched(enriched.withColumn("bid_max", F.when(F.col("txn_number") == "far", 9.0).otherwise(F.col("bid_max"))), store)
    changed = repricing.reprice(spark, store, after, spark.createDataFrame(late, QUOTES), f"{tmp_path}/repriced")
    assert sorted((r.txn_number, r.old_bid_max, r.bid_max, r.old_cross_used, r.cross_used) for r in changed.collect() if r.txn_number != "new route") == [
        ("near", 1.1, 1.2, None, None), ("twice", 1.1, 1.2, None, None), ("twice", 1.1, 1.2, None, None)]
    routed = changed.where("txn_number = 'new route'").first()
    assert (routed.old_cross_used, routed.cross_used) == (None, "EURUSD / GBPUSD") and routed.bid_min is not None

    full = {tuple(r) for r in enrich.enrich_trades(trades, after).where("txn_number <> 'far'").collect()}
    now = repricing.read_enriched(spark, store)
    assert {tuple(r) for r in now.where("txn_number <> 'far'").collect()} == full and now.count() == trades.count()
    assert now.where("txn_number = 'far'").first().bid_max == 9.0

    nothing = spark.createDataFrame([], QUOTES)
    assert repricing.reprice(spark, store, after, nothing, f"{tmp_path}/none").count() == 0
    assert repricing.read_enriched(spark, store).count() == trades.count()
