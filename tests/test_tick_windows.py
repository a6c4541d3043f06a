"""Quotes on the edges of the lookback window, on made-up trades and quotes."""

from __future__ import annotations

import datetime as dt

from tradelens.operators import enrich

AT = dt.datetime(2025, 7, 21, 10, 0, 0, tzinfo=dt.timezone.utc)


def test_windows_begin_with_their_first_moment_and_end_before_the_trade(spark):
    seconds = [-31, -30.5, -30, -2.5, -1.5, -0.000001, 0]
    quotes = spark.createDataFrame(
        [(AT + dt.timedelta(seconds=s), "EURUSD", f"Q{s}", "v", [0.0, 1.0], [0.0]) for s in seconds] + [(AT, None, "Q", "v", [0.0], [0.0])],
        "timestamp timestamp, ccypair string, quoteId string, name string, bids array<double>, asks array<double>")
    trades = spark.createDataFrame([("21/07/25 10:00:00", "eur", "USD")] * 2, "trade_datetime string, from_ccy string, to_ccy string")
    for lookback, want in ((30, seconds[2:6]), (30.5, seconds[1:6]), (2, seconds[4:6]), (1.5, seconds[4:6]), (0.5, seconds[5:6])):
        found = enrich.lookback_ticks(trades, quotes, lookback).orderBy("position").collect()
        assert [(r.position, r.quote_id, r.bid, r.ask) for r in found] == [(i, f"Q{s}", 1.0, None) for i, s in enumerate(want)], lookback
