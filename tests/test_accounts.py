"""Positions, execution losses and keyword hits, worked out by hand on small made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tradelens.operators import accounts, screening
from tradelens.operators.trades import quarantine_trades
from tradelens.plans import fx
from tradelens.sources.snapshots import newest

UTC = dt.timezone.utc
CLOSE = dt.datetime(2025, 7, 22, tzinfo=UTC)
TRADE = ("trade_datetime string, buy_sell string, from_ccy string, to_ccy string, from_amt string, to_amt string, "
         "exchange_rate string, txn_number string, account string")
QUOTE = "timestamp timestamp, ccypair string, quoteId string, name string, bids array<double>, asks array<double>"


def _quote(second, pair, bid, ask, quote_id="Q1"):
    return (dt.datetime(2025, 7, 21, 23, 59, second, tzinfo=UTC), pair, quote_id, "V", [0.0, bid], [0.0, ask])


def test_positions_net_both_sides_and_value_them_at_the_last_quote(spark):
    first = ("21/07/25 10:00:00", "Buy", "EUR", "usd", "100.005", "110.00", "1.1", "T1", "A")
    trades = spark.createDataFrame([
        first, first,  # a repeated row counts once
        ("21/07/25 11:00:00", " sell", "EUR", "JPY", "40", "6000", "150", "T2", "A"),
        ("22/07/25 00:00:00", "Buy", "EUR", "USD", "7", "7", "1", "T3", "A"),  # at the close: too late
        ("21/07/25 12:00:00", "Hold", "EUR", "USD", "7", "7", "1", "T4", "A"),
        ("21/07/25 12:00:00", "Buy", "CHF", "CHF", "5", "5", "1", "T5", "B"),
        ("21/07/25 12:00:00", "Buy", "GBP", "USD", "9" * 25, "1", "1", "T6", "C"),
    ], TRADE)
    quotes = spark.createDataFrame([
        _quote(1, "EURUSD", 1.0, 1.0), _quote(2, "EURUSD", 1.0, 1.5, "Q1"), _quote(2, "EURUSD", 1.0, 3.0, "Q2"),
        _quote(3, "EURUSD", 0.0, 9.0),  # not valid
        _quote(4, "USDEUR", 5.0, 5.0),  # the direct pair comes first
        _quote(1, "USDJPY", 100.0, 300.0), _quote(1, "gbpusd", 2.0, 2.0),
    ], QUOTE)
    got = {(r.account, r.currency): tuple(r)[2:] for r in accounts.account_positions(trades, quotes, CLOSE).collect()}
    assert got == {
        ("A", "EUR"): (Decimal("60.01"), 2.0, pytest.approx(120.02)),
        ("A", "USD"): (Decimal("-110.00"), 1.0, -110.0),
        ("A", "JPY"): (Decimal("6000.00"), 0.005, pytest.approx(30.0)),
        ("B", "CHF"): (Decimal("0.00"), None, None),
        ("C", "GBP"): (None, None, None),
        ("C", "USD"): (Decimal("-1.00"), 1.0, -1.0),
    }


def test_losses_count_only_what_is_worse_than_the_range(spark):
    rows = spark.createDataFrame([
        ("A", "Buy", "usd", "100", "125", 1.0, 1.2),  # 125 paid, 120 at worst
        ("A", "buy ", "USD", "100", "119", 1.0, 1.2),
        ("A", "Sell", "USD", "100", "98.5", 1.0, 1.2),  # 98.5 received, 100 at worst
        ("A", "Sell", "USD", "1,000", "1", 1.0, 1.2),
        ("A", "Hold", "USD", "100", "1", 1.0, 1.2),
        ("B", "Sell", "JPY", "100", "100", 1.0, 1.2),
        ("C", "Buy", "JPY", "100", "999", None, None),
    ], "account string, buy_sell string, to_ccy string, from_amt string, to_amt string, bid_min double, ask_max double")
    got = sorted(tuple(r) for r in accounts.execution_losses(rows).collect())
    assert got == [("A", "USD", 3, 2, 6.5, 5.0), ("B", "JPY", 1, 0, 0.0, 0.0)]


def test_keyword_hits_overlap_and_tell_whole_words(spark):
    pages = spark.createDataFrame([
        ("a", 1, "Adrenal RENALé renal."), ("a", 2, None), ("b", 1, ""), ("c", 1, "x\U0001F600anana")],
        "doc_id string, page int, text string")
    found = screening.keyword_hits(pages, ["renal", "ana", "anan", "Renal"], around=2).collect()
    assert sorted(tuple(r) for r in found) == [
        ("a", 1, "renal", 3, "adrenal r", False),
        ("a", 1, "renal", 9, "l renalé ", False),
        ("a", 1, "renal", 16, "é renal.", True),
        ("c", 1, "ana", 3, "x\U0001F600anana", False),
        ("c", 1, "ana", 5, "ananana"[2:], False),
        ("c", 1, "anan", 3, "x\U0001F600anana", False),
    ]
    assert screening.keyword_hits(pages, []).count() == 0


def test_repeated_trades_change_nothing(spark, odd_dir):
    for job in (fx.account_positions, fx.execution_losses):
        rows = job(spark, odd_dir).collect()
        assert rows and len({(r.account, r.currency) for r in rows}) == len(rows)


def test_quarantine_replaces_the_version_before(spark, tmp_path):
    bad = ("31/02/25 10:00:00", "Hold", "EUR", "USD", "1", "1", "1", "T1", "A")
    good = ("21/07/25 10:00:00", "Buy", "EUR", "USD", "1", "1", "1", "T2", "A")
    path = str(tmp_path / "quarantine")
    for rows, count in (([bad, bad, good], 2), ([bad], 1), ([good], 0)):
        kept = quarantine_trades(spark.createDataFrame(rows, TRADE), path)
        assert [r.problems for r in kept.collect()] == [["bad_time", "bad_side"]] * count
        assert spark.read.parquet(newest(spark, path)).count() == count
