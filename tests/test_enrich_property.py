"""Enrichment against a brute-force version written with plain Python
loops, on small random trades and quotes (including zero and missing
prices, repeated ticks and currencies without quotes)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tradelens.operators import enrich

BASE = dt.datetime(2025, 7, 21, 1, 0, 0, tzinfo=dt.timezone.utc)
CCYS = ["USD", "EUR", "JPY", "GBP"]
PAIRS = ["EURUSD", "USDJPY", "GBPUSD", "USDEUR", "JPYUSD", "EURJPY"]

price = st.sampled_from([0.0, 0.5, 1.0, 1.25, 2.0, 4.0, -1.0])
tick = st.tuples(st.integers(0, 70), st.sampled_from(PAIRS), price, price, st.integers(1, 3))
trade = st.tuples(st.integers(0, 70), st.sampled_from(["Buy", "Sell", "hold"]), st.sampled_from(CCYS),
                  st.sampled_from(CCYS))


def _valid(*xs):
    return all(x is not None and x != 0 for x in xs)


def brute_force(trades, ticks, lookback=30):
    """Expected (bid_max, bid_min, ask_max, ask_min, ccypair_used, reciprocal, cross_used, used_bid) per trade."""
    out = []
    for sec, side, x, y in trades:
        def window(pair):
            rows = [(s, q, b, a) for s, pr, b, a, q in ticks if pr == pair and sec - lookback <= s < sec]
            return sorted(rows)

        if "USD" in (x, y):
            direct = window(x + y)
            rec = not direct
            rows = window(y + x) if rec else direct
            vals = [((1 / a, 1 / b) if rec else (b, a)) for _, _, b, a in rows if _valid(b, a)]
            used = {"buy": rec, "sell": not rec}.get(side.lower())
            bids, asks = [v[0] for v in vals], [v[1] for v in vals]
            out.append((max(bids, default=None), min(bids, default=None), max(asks, default=None),
                        min(asks, default=None), (y + x) if rec else (x + y), rec, None, used))
            continue
        routes = [(x + "USD", "USD" + y, "", " * "), (x + "USD", y + "USD", "", " / "),
                  ("USD" + x, "USD" + y, "1/", " * "), ("USD" + x, y + "USD", "1/", " / ")]
        chosen = None
        for no, (l1, l2, pre, op) in enumerate(routes, start=1):
            w1, w2 = window(l1), window(l2)
            if w1 and w2:
                chosen = (no, w1, w2, pre + l1 + op + l2)
                break
        if chosen is None:
            out.append((None,) * 8)
            continue
        no, w1, w2, label = chosen
        bids, asks = [], []
        for (_, _, b1, a1), (_, _, b2, a2) in zip(w1, w2):
            if not _valid(b1, a1, b2, a2):
                continue
            bid = {1: b1 * b2, 2: b1 / a2, 3: (1 / a1) * b2, 4: (1 / a1) / a2}[no]
            ask = {1: a1 * a2, 2: a1 / b2, 3: (1 / b1) * a2, 4: (1 / b1) / b2}[no]
            bids.append(bid)
            asks.append(ask)
        out.append((max(bids, default=None), min(bids, default=None), max(asks, default=None),
                    min(asks, default=None), None, None, label, None))
    return out


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(trade, min_size=1, max_size=12), st.lists(tick, max_size=40))
def test_matches_brute_force(spark, trades, ticks):
    rows = [(f"t{i}", (BASE + dt.timedelta(seconds=s)).strftime("%d/%m/%y %H:%M:%S"), side, x, y)
            for i, (s, side, x, y) in enumerate(trades)]
    # Equal times tie-break on quote id, so each tick gets its own id.
    quotes = [(BASE + dt.timedelta(seconds=s), (BASE + dt.timedelta(seconds=s)).date(), [9.0, b, 9.0],
               [9.0, a, 9.0], [1.0, 1.0, 1.0], pair, f"Q{10000 + k}", "v")
              for k, (s, pair, b, a, _) in enumerate(ticks)]
    t_df = spark.createDataFrame(rows, "source_file string, trade_datetime string, buy_sell string, "
                                       "from_ccy string, to_ccy string")
    q_df = spark.createDataFrame(quotes or [(BASE, BASE.date(), [], [], [], "NONE", "Q0", "v")],
                                 "timestamp timestamp, date date, bids array<double>, asks array<double>, "
                                 "qtys array<double>, ccypair string, quoteId string, name string")
    got = {r.source_file: (r.bid_max, r.bid_min, r.ask_max, r.ask_min, r.ccypair_used, r.reciprocal,
                           r.cross_used, r.used_bid)
           for r in enrich.enrich_trades(t_df, q_df).collect()}
    ticks_by_id = [(s, pair, b, a, f"Q{10000 + k}") for k, (s, pair, b, a, _) in enumerate(ticks)]
    want = brute_force(trades, ticks_by_id)
    assert [got[f"t{i}"] for i in range(len(trades))] == want
