"""The merged market and suspect quotes, worked out by hand on small made-up quotes."""

from __future__ import annotations

import datetime as dt

import pytest

from tradelens.operators import market

UTC = dt.timezone.utc
QUOTE = "timestamp timestamp, ccypair string, quoteId string, name string, bids array<double>, asks array<double>"
START = dt.datetime(2025, 7, 21, 10, 0, 20, tzinfo=UTC)


def _quote(second, venue, bid, ask, quote_id="Q1", pair="EURUSD"):
    return (START + dt.timedelta(seconds=second), pair, quote_id, venue, [0.0, bid], [0.0, ask])


def test_a_venue_stands_with_its_latest_quote_for_the_lookback(spark):
    rows = [
        _quote(0, "a", 1.0, 1.3), _quote(0, "a", 1.1, 1.3, "Q2"),  # the later id counts
        _quote(5, "b", 1.4, 1.5),  # bids more than a asks
        _quote(30, "b", 1.0, 1.2),  # a is exactly 30 s old
        _quote(30.000001, "b", 1.0, 1.2),  # a is too old
        _quote(40, "b", 0.0, 1.2),  # no price, though b had one
        _quote(41, "c", 7.0, 8.0, pair="GBPUSD"),
    ]
    quotes = spark.createDataFrame(rows, QUOTE)
    want = [(1.1, 1.3, 1, False), (1.4, 1.3, 2, True), (1.1, 1.2, 2, False), (1.0, 1.2, 1, False), (None, None, 0, False), (7.0, 8.0, 1, False)]
    for given in (quotes, quotes.union(quotes)):
        found = market.best_market(given).orderBy("ccypair", "timestamp").collect()
        assert [tuple(r)[2:] for r in found] == want


def test_suspects_and_the_trades_they_reach(spark):
    quotes = spark.createDataFrame([
        _quote(0, "a", 1.0, 1.0), _quote(1, "a", 1.0, 1.0), _quote(2, "b", 2.0, 2.0), _quote(2, "b", 2.0, 2.0), _quote(3, "a", 1.0, 1.0),
        _quote(90, "a", 9.0, 9.0),  # alone in its minute
    ], QUOTE)
    trades = spark.createDataFrame([
        ("21/07/25 10:00:22", "EURUSD", None),  # at the quote's own time: not after it
        ("21/07/25 10:00:23", "EURUSD", None), ("21/07/25 10:00:52", None, "1/USDJPY / EURUSD"),
        ("21/07/25 10:00:52", None, "EURUSD / EURUSD"), ("21/07/25 10:00:53", "EURUSD", None),
        ("21/07/25 10:00:30", "USDEUR", None), ("21/07/25 10:00:30", None, None), (None, "EURUSD", None),
    ], "trade_datetime string, ccypair_used string, cross_used string")
    found = [tuple(r)[2:] for r in market.suspect_quotes(quotes, trades).collect()]
    assert found == [("Q1", "b", 2.0, 1.0, pytest.approx(1.0), 3)] * 2
    assert market.suspect_quotes(quotes.limit(0), trades.limit(0)).count() == 0


def test_venues_of_each_moment_are_not_shuffled(spark):
    quotes = spark.createDataFrame([_quote(0, "a", 1.0, 1.3)], QUOTE)
    plan = market.best_market(quotes)._jdf.queryExecution().executedPlan().toString()
    made = plan.split("Join")[0]  # the steps after quotes have met the moments at which they stand
    assert "Generate explode" in made and "Exchange" not in made
