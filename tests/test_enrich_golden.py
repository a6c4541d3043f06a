"""Hand-worked enrichment cases: window bounds, reverse and cross routes,
position pairing, invalid ticks, missing legs, sides and bad times.

Each case gets its own trade minute so that windows do not overlap.  Ticks
are given at level 1; levels 0 and 2 hold other values that must not be
used.  All numbers are exact in binary.
"""

from __future__ import annotations

import datetime as dt

import pytest

from tradelens.operators import enrich

BASE = dt.datetime(2025, 7, 21, 1, 0, 0, tzinfo=dt.timezone.utc)

# case: (side, from, to, {pair: [(seconds before trade, bid, ask), ...]}, expected)
# expected: (bid_max, bid_min, ask_max, ask_min, ccypair_used, reciprocal, cross_used, used_bid)
CASES = {
    "window_bounds": ("Buy", "EUR", "USD", {"EURUSD": [(-31, 8, 16), (-30, 1, 2), (-1, 2, 4), (0, 8, 16)]},
                      (2, 1, 4, 2, "EURUSD", False, None, False)),
    "reverse": ("Buy", "USD", "EUR", {"EURUSD": [(-30, 1, 2), (-1, 2, 4)]},
                (0.5, 0.25, 1, 0.5, "EURUSD", True, None, True)),
    "invalid_direct_blocks_reverse": ("Sell", "EUR", "USD", {"EURUSD": [(-5, 0, 2)], "USDEUR": [(-5, 1, 2)]},
                                      (None, None, None, None, "EURUSD", False, None, True)),
    "no_quotes": ("Sell", "EUR", "USD", {}, (None, None, None, None, "USDEUR", True, None, False)),
    "route_1": ("Buy", "EUR", "JPY", {"EURUSD": [(-5, 2, 4)], "USDJPY": [(-5, 8, 16)]},
                (16, 16, 64, 64, None, None, "EURUSD * USDJPY", None)),
    "route_2": ("Buy", "EUR", "GBP", {"EURUSD": [(-5, 2, 4)], "GBPUSD": [(-5, 8, 16)]},
                (0.125, 0.125, 0.5, 0.5, None, None, "EURUSD / GBPUSD", None)),
    "route_3": ("Buy", "CAD", "JPY", {"USDCAD": [(-5, 2, 4)], "USDJPY": [(-5, 8, 16)]},
                (2, 2, 8, 8, None, None, "1/USDCAD * USDJPY", None)),
    "route_4": ("Buy", "JPY", "EUR", {"USDJPY": [(-5, 2, 4)], "EURUSD": [(-5, 8, 16)]},
                (0.015625, 0.015625, 0.0625, 0.0625, None, None, "1/USDJPY / EURUSD", None)),
    "position_not_time": ("Buy", "EUR", "JPY", {"EURUSD": [(-9, 1, 2), (-5, 2, 4)], "USDJPY": [(-5, 8, 16)]},
                          (8, 8, 32, 32, None, None, "EURUSD * USDJPY", None)),
    "invalid_tick_keeps_place": ("Buy", "EUR", "JPY", {"EURUSD": [(-9, 0, 2), (-5, 2, 4)], "USDJPY": [(-5, 8, 16)]},
                                 (None, None, None, None, None, None, "EURUSD * USDJPY", None)),
    "missing_leg": ("Buy", "EUR", "JPY", {"EURUSD": [(-5, 2, 4)]},
                    (None, None, None, None, None, None, None, None)),
    "unknown_side_lowercase": ("Hold", "eur", "usd", {"EURUSD": [(-5, 2, 4)]},
                               (2, 2, 4, 4, "EURUSD", False, None, None)),
}


@pytest.fixture(scope="module")
def enriched(spark):
    trades, quotes = [], []
    for i, (name, (side, x, y, ticks, _)) in enumerate(sorted(CASES.items())):
        t = BASE + dt.timedelta(minutes=10 * i)
        trades.append((name, t.strftime("%d/%m/%y %H:%M:%S"), side, x, y))
        for pair, rows in ticks.items():
            for k, (sec, bid, ask) in enumerate(rows):
                ts = t + dt.timedelta(seconds=sec)
                quotes.append((ts, ts.date(), [100.0 + k, float(bid), 200.0], [300.0 + k, float(ask), 400.0],
                               [1.0, 5.0, 10.0], pair, f"Q{10000 + k}", "venue"))
    trades.append(("bad_time", "31/02/25 01:00:00", "Buy", "EUR", "USD"))
    t_df = spark.createDataFrame(trades, "source_file string, trade_datetime string, buy_sell string, "
                                         "from_ccy string, to_ccy string")
    q_df = spark.createDataFrame(quotes, "timestamp timestamp, date date, bids array<double>, asks array<double>, "
                                         "qtys array<double>, ccypair string, quoteId string, name string")
    rows = enrich.enrich_trades(t_df, q_df).collect()
    return {r.source_file: r for r in rows}


@pytest.mark.parametrize("name", sorted(CASES))
def test_case(enriched, name):
    r = enriched[name]
    got = (r.bid_max, r.bid_min, r.ask_max, r.ask_min, r.ccypair_used, r.reciprocal, r.cross_used, r.used_bid)
    assert got == CASES[name][4]


def test_bad_time(enriched):
    r = enriched["bad_time"]
    assert (r.bid_max, r.ccypair_used, r.reciprocal, r.cross_used, r.used_bid) == (None, None, False, None, None)


def test_every_row_survives(enriched):
    assert len(enriched) == len(CASES) + 1
