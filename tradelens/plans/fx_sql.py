"""Reference SQL (DuckDB) for the FX jobs, over views named after the tables.

Written independently of the Spark plans: every key is joined to all six
candidate roles with an inequality join, ticks are numbered per role, and
cross legs are aligned with a self-join on position.  Tests run these
against the Spark jobs.
"""

from __future__ import annotations

from tradelens.functions.text import WHITESPACE
from tradelens.functions.times import TRADE_TIME_PATTERN

_WS = " || ".join(f"chr({ord(c)})" for c in WHITESPACE)


def _strip(expr: str) -> str:
    return f"trim({expr}, {_WS})"


def _valid(*cols: str) -> str:
    return " AND ".join(f"{c} IS NOT NULL AND {c} <> 0 AND NOT isnan({c})" for c in cols)


def _time(col: str) -> str:
    """SQL for a d/M/yy H:m:s text as a UTC TIMESTAMP, or NULL."""
    p = TRADE_TIME_PATTERN

    def g(i: int) -> str:
        return f"CAST(NULLIF(regexp_extract({col}, '{p}', {i}), '') AS INTEGER)"

    yy = g(3)
    year = f"(CASE WHEN {yy} < 69 THEN 2000 + {yy} ELSE 1900 + {yy} END)"
    day = f"try_cast(printf('%04d-%02d-%02d', {year}, {g(2)}, {g(1)}) AS DATE)"
    return (
        f"(CASE WHEN regexp_full_match(coalesce({col}, ''), '{p}') "
        f"AND {g(4)} < 24 AND {g(5)} < 60 AND {g(6)} < 60 "
        f"THEN {day} + to_hours({g(4)}) + to_minutes({g(5)}) + to_seconds({g(6)}) END)"
    )


TRADE_COLS = (
    "source_file, trade_datetime, buy_sell, from_ccy, to_ccy, from_amt, to_amt, "
    "exchange_rate, txn_number, account"
)


def _base(lookback: int, level: int) -> str:
    """CTEs shared by the FX reference queries."""
    idx = level + 1  # DuckDB lists are 1-based
    span = lookback * 1_000_000
    return f"""
tr AS (
  SELECT *, {_time('trade_datetime')} AS t, upper(from_ccy) AS x, upper(to_ccy) AS y FROM fx_trades
),
k AS (SELECT DISTINCT t, x, y FROM tr WHERE t IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL),
q AS (
  SELECT ccypair, "timestamp" AS qt, epoch_us("timestamp") AS qus, quoteId, name,
         bids[{idx}] AS b, asks[{idx}] AS a
  FROM fx_quotes
),
roles AS (
  SELECT k.t, k.x, k.y, r.role, (k.x = 'USD' OR k.y = 'USD') AS usd,
         CASE r.role WHEN 'xy' THEN k.x || k.y WHEN 'yx' THEN k.y || k.x
                     WHEN 'xp' THEN k.x || 'USD' WHEN 'px' THEN 'USD' || k.x
                     WHEN 'yp' THEN k.y || 'USD' ELSE 'USD' || k.y END AS pair
  FROM k, (VALUES ('xy'), ('yx'), ('xp'), ('px'), ('yp'), ('py')) r(role)
),
win AS (
  SELECT roles.t, roles.x, roles.y, roles.role, q.qt, q.quoteId, q.name, q.b, q.a,
         row_number() OVER (PARTITION BY roles.t, roles.x, roles.y, roles.role
                            ORDER BY q.qt, q.quoteId, q.name, q.b NULLS FIRST, q.a NULLS FIRST) - 1 AS pos
  FROM roles JOIN q
    ON q.ccypair = roles.pair AND q.qus >= epoch_us(roles.t) - {span} AND q.qus < epoch_us(roles.t)
),
cnt AS (
  SELECT k.t, k.x, k.y, (k.x = 'USD' OR k.y = 'USD') AS usd,
         count(w.role) FILTER (WHERE w.role = 'xy') AS n_xy,
         count(w.role) FILTER (WHERE w.role = 'yx') AS n_yx,
         count(w.role) FILTER (WHERE w.role = 'xp') AS n_xp,
         count(w.role) FILTER (WHERE w.role = 'px') AS n_px,
         count(w.role) FILTER (WHERE w.role = 'yp') AS n_yp,
         count(w.role) FILTER (WHERE w.role = 'py') AS n_py
  FROM k LEFT JOIN win w ON w.t = k.t AND w.x = k.x AND w.y = k.y
  GROUP BY k.t, k.x, k.y
),
ch AS (
  SELECT *,
    CASE WHEN usd THEN NULL
         WHEN n_xp > 0 AND n_py > 0 THEN 1 WHEN n_xp > 0 AND n_yp > 0 THEN 2
         WHEN n_px > 0 AND n_py > 0 THEN 3 WHEN n_px > 0 AND n_yp > 0 THEN 4 END AS route
  FROM cnt
),
uv AS (
  SELECT w.t, w.x, w.y, w.pos,
    CASE WHEN {_valid('w.b', 'w.a')} THEN CASE WHEN ch.n_xy > 0 THEN w.b ELSE 1.0::DOUBLE / w.a END END AS bb,
    CASE WHEN {_valid('w.b', 'w.a')} THEN CASE WHEN ch.n_xy > 0 THEN w.a ELSE 1.0::DOUBLE / w.b END END AS aa
  FROM ch JOIN win w ON w.t = ch.t AND w.x = ch.x AND w.y = ch.y
  WHERE ch.usd AND w.role = CASE WHEN ch.n_xy > 0 THEN 'xy' ELSE 'yx' END
),
usd AS (
  SELECT ch.t, ch.x, ch.y,
    CASE WHEN ch.n_xy > 0 THEN ch.x || ch.y ELSE ch.y || ch.x END AS ccypair_used,
    NOT (ch.n_xy > 0) AS reciprocal,
    max(uv.bb) AS bid_max, min(uv.bb) AS bid_min, max(uv.aa) AS ask_max, min(uv.aa) AS ask_min,
    count(uv.pos) AS found, count(uv.bb) AS valid_n
  FROM ch LEFT JOIN uv ON uv.t = ch.t AND uv.x = ch.x AND uv.y = ch.y
  WHERE ch.usd
  GROUP BY ch.t, ch.x, ch.y, ch.n_xy
),
legs AS (
  SELECT t, x, y, route,
    CASE WHEN route IN (1, 2) THEN 'xp' ELSE 'px' END AS r1,
    CASE WHEN route IN (1, 3) THEN 'py' ELSE 'yp' END AS r2,
    CASE route WHEN 1 THEN x || 'USD * USD' || y WHEN 2 THEN x || 'USD / ' || y || 'USD'
               WHEN 3 THEN '1/USD' || x || ' * USD' || y ELSE '1/USD' || x || ' / ' || y || 'USD' END AS cross_used,
    CASE WHEN route IN (1, 2) THEN n_xp ELSE n_px END AS leg1_rows,
    CASE WHEN route IN (1, 3) THEN n_py ELSE n_yp END AS leg2_rows
  FROM ch WHERE route IS NOT NULL
),
pairs AS (
  SELECT legs.t, legs.x, legs.y, legs.route, legs.cross_used, w1.pos,
         w1.qt AS leg1_time, w2.qt AS leg2_time, w1.b AS b1, w1.a AS a1, w2.b AS b2, w2.a AS a2,
         ({_valid('w1.b', 'w1.a', 'w2.b', 'w2.a')}) AS ok
  FROM legs
  JOIN win w1 ON w1.t = legs.t AND w1.x = legs.x AND w1.y = legs.y AND w1.role = legs.r1
  JOIN win w2 ON w2.t = legs.t AND w2.x = legs.x AND w2.y = legs.y AND w2.role = legs.r2 AND w2.pos = w1.pos
),
rates AS (
  SELECT *,
    CASE WHEN ok THEN CASE route WHEN 1 THEN b1 * b2 WHEN 2 THEN b1 / a2
                                 WHEN 3 THEN (1.0::DOUBLE / a1) * b2 ELSE (1.0::DOUBLE / a1) / a2 END END AS cb,
    CASE WHEN ok THEN CASE route WHEN 1 THEN a1 * a2 WHEN 2 THEN a1 / b2
                                 WHEN 3 THEN (1.0::DOUBLE / b1) * a2 ELSE (1.0::DOUBLE / b1) / b2 END END AS ca
  FROM pairs
),
crs AS (
  SELECT legs.t, legs.x, legs.y, legs.route, legs.cross_used,
    max(rates.cb) AS bid_max, min(rates.cb) AS bid_min, max(rates.ca) AS ask_max, min(rates.ca) AS ask_min,
    count(rates.pos) AS found, count(rates.cb) AS valid_n
  FROM legs LEFT JOIN rates ON rates.t = legs.t AND rates.x = legs.x AND rates.y = legs.y
  GROUP BY legs.t, legs.x, legs.y, legs.route, legs.cross_used
),
res AS (
  SELECT t, x, y, ccypair_used, reciprocal, NULL::VARCHAR AS cross_used, NULL::INTEGER AS route,
         bid_max, bid_min, ask_max, ask_min, found, valid_n FROM usd
  UNION ALL
  SELECT t, x, y, NULL, NULL, cross_used, route, bid_max, bid_min, ask_max, ask_min, found, valid_n FROM crs
),
enriched AS (
  SELECT tr.*, r.bid_max, r.bid_min, r.ask_max, r.ask_min, r.ccypair_used,
    CASE WHEN tr.t IS NULL OR tr.x IS NULL OR tr.y IS NULL THEN false ELSE r.reciprocal END AS reciprocal_out,
    r.cross_used,
    CASE WHEN r.ccypair_used IS NOT NULL THEN
      CASE lower({_strip('tr.buy_sell')}) WHEN 'buy' THEN r.reciprocal WHEN 'sell' THEN NOT r.reciprocal END
    END AS used_bid,
    r.found, r.route,
    (tr.t IS NULL OR tr.x IS NULL OR tr.y IS NULL) AS bad,
    (tr.x = 'USD' OR tr.y = 'USD') AS usd_trade
  FROM tr LEFT JOIN res r ON r.t = tr.t AND r.x = tr.x AND r.y = tr.y
)"""


def _enrich_select(lookback: int, level: int) -> str:
    return f"""WITH {_base(lookback, level)}
SELECT {TRADE_COLS}, bid_max, bid_min, ask_max, ask_min, ccypair_used,
       reciprocal_out AS reciprocal, cross_used, used_bid
FROM enriched"""


# Every trade with its quote range and route flags (30 s, level 1).
ENRICH_TRADES_SQL = _enrich_select(30, 1)

# The same with a 60 s lookback on the top level.
ENRICH_TRADES_CUSTOM_SQL = _enrich_select(60, 0)

# Quote range per distinct USD trade key.
USD_RATE_RANGE_SQL = f"""WITH {_base(30, 1)}
SELECT t AS trade_time, x AS from_ccy, y AS to_ccy, ccypair_used, reciprocal,
       bid_max, bid_min, ask_max, ask_min
FROM usd"""

# Route choice per distinct cross trade key.
RESOLVE_CROSS_ROUTE_SQL = f"""WITH {_base(30, 1)}
SELECT ch.t AS trade_time, ch.x AS from_ccy, ch.y AS to_ccy, ch.route, legs.cross_used,
       legs.leg1_rows, legs.leg2_rows
FROM ch LEFT JOIN legs ON legs.t = ch.t AND legs.x = ch.x AND legs.y = ch.y
WHERE NOT ch.usd"""

# Cross rate range per routed cross trade key.
CROSS_RATE_RANGE_SQL = f"""WITH {_base(30, 1)}
SELECT t AS trade_time, x AS from_ccy, y AS to_ccy, cross_used, bid_max, bid_min, ask_max, ask_min
FROM crs"""

# Aligned leg ticks with their cross rates.
CROSS_TICK_RATES_SQL = f"""WITH {_base(30, 1)}
SELECT t AS trade_time, x AS from_ccy, y AS to_ccy, CAST(pos AS INTEGER) AS position, leg1_time, leg2_time,
       b1, a1, b2, a2, ok AS valid, cb AS cross_bid, ca AS cross_ask
FROM rates"""

# Every quote of each distinct candidate pair in each key's window.
LOOKBACK_TICKS_SQL = f"""WITH {_base(30, 1)},
cp AS (
  SELECT DISTINCT t, x, y, pair FROM roles
  WHERE (usd AND role IN ('xy', 'yx')) OR (NOT usd AND role IN ('xp', 'px', 'yp', 'py'))
)
SELECT cp.t AS trade_time, cp.x AS from_ccy, cp.y AS to_ccy, cp.pair AS ccypair,
       CAST(row_number() OVER (PARTITION BY cp.t, cp.x, cp.y, cp.pair
                               ORDER BY q.qt, q.quoteId, q.name, q.b NULLS FIRST, q.a NULLS FIRST) - 1 AS INTEGER)
         AS position,
       q.qt AS quote_time, q.quoteId AS quote_id, q.name AS venue, q.b AS bid, q.a AS ask
FROM cp JOIN q ON q.ccypair = cp.pair AND q.qus >= epoch_us(cp.t) - 30000000 AND q.qus < epoch_us(cp.t)"""

# Ticks found and usable per distinct trade key.
COVERAGE_COUNTS_SQL = f"""WITH {_base(30, 1)}
SELECT k.t AS trade_time, k.x AS from_ccy, k.y AS to_ccy,
       CASE WHEN k.x = 'USD' OR k.y = 'USD' THEN 'usd' ELSE 'cross' END AS kind,
       coalesce(res.found, 0) AS ticks_found, coalesce(res.valid_n, 0) AS ticks_valid
FROM k LEFT JOIN res ON res.t = k.t AND res.x = k.x AND res.y = k.y"""

# Trades and priced trades per outcome.
ENRICHMENT_SUMMARY_SQL = f"""WITH {_base(30, 1)},
o AS (
  SELECT CASE WHEN bad THEN 'bad_input'
              WHEN usd_trade AND NOT reciprocal_out THEN 'usd_direct'
              WHEN usd_trade AND found > 0 THEN 'usd_reverse'
              WHEN usd_trade THEN 'usd_none'
              WHEN route IS NOT NULL THEN 'cross_route_' || route
              ELSE 'cross_none' END AS outcome,
         bid_min IS NOT NULL AS priced
  FROM enriched
),
labels(outcome) AS (VALUES ('bad_input'), ('usd_direct'), ('usd_reverse'), ('usd_none'), ('cross_route_1'),
                           ('cross_route_2'), ('cross_route_3'), ('cross_route_4'), ('cross_none'))
SELECT labels.outcome, count(o.outcome) AS trades, count(o.outcome) FILTER (WHERE o.priced) AS priced
FROM labels LEFT JOIN o ON o.outcome = labels.outcome
GROUP BY labels.outcome"""

# Unpriced trades with a reason.
UNPRICED_TRADES_SQL = f"""WITH {_base(30, 1)}
SELECT {TRADE_COLS},
  CASE WHEN bad THEN 'bad_input'
       WHEN usd_trade AND coalesce(found, 0) = 0 THEN 'no_quotes'
       WHEN NOT usd_trade AND route IS NULL THEN 'no_route'
       ELSE 'invalid_ticks' END AS reason
FROM enriched WHERE bid_min IS NULL"""

# Priced trades placed against the market range.
TRADE_RATE_CHECK_SQL = f"""WITH {_base(30, 1)}
SELECT {TRADE_COLS}, bid_min, ask_max, CAST(exchange_rate AS DOUBLE) AS rate,
  CASE WHEN CAST(exchange_rate AS DOUBLE) < bid_min THEN 'below'
       WHEN CAST(exchange_rate AS DOUBLE) > ask_max THEN 'above' ELSE 'inside' END AS position
FROM enriched
WHERE bid_min IS NOT NULL AND regexp_full_match(coalesce(exchange_rate, ''), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)')"""

# Coverage per statement file.
TRADE_FILE_SUMMARY_SQL = f"""WITH {_base(30, 1)}
SELECT source_file, count(*) AS trades,
       count(*) FILTER (WHERE bad) AS bad_input,
       count(*) FILTER (WHERE ccypair_used IS NOT NULL AND NOT reciprocal_out) AS direct,
       count(*) FILTER (WHERE ccypair_used IS NOT NULL AND reciprocal_out) AS reverse,
       count(*) FILTER (WHERE cross_used IS NOT NULL) AS "cross",
       count(*) FILTER (WHERE bid_min IS NOT NULL) AS priced
FROM enriched GROUP BY source_file"""

# Distinct trade time texts and their timestamps.
PARSE_TRADE_TIMES_SQL = f"""SELECT trade_datetime, {_time('trade_datetime')} AS trade_time
FROM (SELECT DISTINCT trade_datetime FROM fx_trades)"""

_PLAIN = "'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)'"

# Recomputed counter amounts.
COUNTER_AMOUNT_SQL = f"""WITH d AS (
  SELECT DISTINCT buy_sell, from_amt, to_amt, exchange_rate FROM fx_trades
  WHERE lower({_strip('buy_sell')}) IN ('buy', 'sell')
    AND regexp_full_match(coalesce(from_amt, ''), {_PLAIN})
    AND regexp_full_match(coalesce(to_amt, ''), {_PLAIN})
    AND regexp_full_match(coalesce(exchange_rate, ''), {_PLAIN})
), e AS (
  SELECT *, lower({_strip('buy_sell')}) = 'buy' AS is_buy,
    CAST(round(CASE WHEN lower({_strip('buy_sell')}) = 'buy'
                    THEN CAST(from_amt AS DECIMAL(19,6)) * CAST(exchange_rate AS DECIMAL(19,6))
                    ELSE CAST(to_amt AS DECIMAL(19,6)) * CAST(exchange_rate AS DECIMAL(19,6)) END, 2)
         AS DECIMAL(20,2)) AS expected
  FROM d
)
SELECT buy_sell, from_amt, to_amt, exchange_rate, expected,
       expected = CAST(CASE WHEN is_buy THEN to_amt ELSE from_amt END AS DECIMAL(19,6)) AS agrees
FROM e"""

# Trades with problems and their ordered reasons.
TRADE_VALIDATION_SQL = f"""WITH p AS (
  SELECT *, list_filter([
      CASE WHEN {_time('trade_datetime')} IS NULL THEN 'bad_time' END,
      CASE WHEN coalesce(lower({_strip('buy_sell')}) IN ('buy', 'sell'), false) THEN NULL ELSE 'bad_side' END,
      CASE WHEN coalesce(regexp_full_match(upper(from_ccy), '[A-Z]{{3}}')
                         AND regexp_full_match(upper(to_ccy), '[A-Z]{{3}}'), false) THEN NULL ELSE 'bad_currency' END,
      CASE WHEN regexp_full_match(coalesce(from_amt, ''), {_PLAIN})
            AND regexp_full_match(coalesce(to_amt, ''), {_PLAIN})
            AND regexp_full_match(coalesce(exchange_rate, ''), {_PLAIN}) THEN NULL ELSE 'bad_amount' END
    ], lambda v: v IS NOT NULL) AS problems
  FROM fx_trades
)
SELECT * FROM p WHERE len(problems) > 0"""

_VALID_L1 = _valid("asks[2]", "bids[2]")

# Level-1 ticks with validity and reciprocal prices.
LEVEL_TICKS_SQL = f"""SELECT "timestamp", ccypair, quoteId, name, bids[2] AS bid, asks[2] AS ask,
       coalesce({_valid('bids[2]', 'asks[2]')}, false) AS valid,
       CASE WHEN {_valid('bids[2]', 'asks[2]')} THEN 1.0::DOUBLE / asks[2] END AS inv_bid,
       CASE WHEN {_valid('bids[2]', 'asks[2]')} THEN 1.0::DOUBLE / bids[2] END AS inv_ask
FROM fx_quotes"""

# Data quality per pair and day.
LEVEL_TICK_QUALITY_SQL = f"""WITH g AS (
  SELECT ccypair, date, count(*) AS quotes FROM fx_quotes GROUP BY ALL
), dd AS (
  SELECT ccypair, date, count(*) AS n_distinct
  FROM (SELECT DISTINCT "timestamp", date, bids, asks, qtys, ccypair, quoteId, name FROM fx_quotes)
  GROUP BY ALL
), f AS (
  SELECT ccypair, date,
    count(*) FILTER (WHERE len(bids) < 2 OR len(asks) < 2) AS short_book,
    count(*) FILTER (WHERE NOT coalesce({_valid('bids[2]', 'asks[2]')}, false)) AS invalid_tick
  FROM fx_quotes GROUP BY ALL
)
SELECT g.ccypair, g.date, g.quotes, g.quotes - dd.n_distinct AS repeated, f.short_book, f.invalid_tick
FROM g JOIN dd USING (ccypair, date) JOIN f USING (ccypair, date)"""

# EURUSD quotes in [00:05, 00:25) on 2025-07-21 UTC, oldest first.
QUOTES_IN_RANGE_SQL = """SELECT CAST(row_number() OVER (ORDER BY "timestamp", quoteId, name, bids, asks) - 1 AS INTEGER)
         AS seq, "timestamp", bids, asks
FROM fx_quotes
WHERE ccypair = 'EURUSD'
  AND epoch_us("timestamp") >= epoch_us(TIMESTAMP '2025-07-21 00:05:00')
  AND epoch_us("timestamp") < epoch_us(TIMESTAMP '2025-07-21 00:25:00')"""

# Full USDJPY history, newest first.
QUOTE_HISTORY_SQL = """SELECT CAST(row_number() OVER (ORDER BY "timestamp" DESC, quoteId, name, bids, asks, qtys, date)
         AS INTEGER) AS rank, "timestamp", date, bids, asks, qtys, ccypair, quoteId, name
FROM fx_quotes WHERE ccypair = 'USDJPY'"""


def _fixed(col: str, places: int) -> str:
    plain = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
    return (
        f"coalesce(CASE WHEN regexp_full_match({col}, '{plain}') "
        f"THEN CAST(CAST(round(CAST({col} AS DECIMAL(38,10)), {places}) AS DECIMAL(38,{places})) AS VARCHAR) "
        f"ELSE {col} END, '')"
    )


# Statement trades laid out as paged report lines (30 lines a page).
TRADE_REPORT_SQL = f"""WITH body AS (
  SELECT source_file AS doc_id, txn_number,
    [coalesce(trade_datetime, ''), coalesce(buy_sell, ''), coalesce(from_ccy, ''), coalesce(to_ccy, ''),
     {_fixed('from_amt', 2)}, {_fixed('to_amt', 2)}, {_fixed('exchange_rate', 4)},
     coalesce(txn_number, ''), coalesce(account, '')] AS cells
  FROM fx_trades
), lines AS (
  SELECT doc_id, cells, row_number() OVER (PARTITION BY doc_id ORDER BY txn_number NULLS FIRST, cells) AS k FROM body
  UNION ALL
  SELECT DISTINCT source_file, ['TradeDateTime', 'Buy/Sell', 'From CCY', 'To CCY', 'From Amt', 'To Amt',
                               'Exchange Rate', 'Txn Number', 'Account'], 0 FROM fx_trades
)
SELECT doc_id, CAST(k // 30 + 1 AS INTEGER) AS page, 1 AS table_no, CAST(k % 30 + 1 AS INTEGER) AS row_no, cells
FROM lines"""


# One-minute bars of usable level-1 prices.
QUOTE_BARS_SQL = f"""WITH t AS (
  SELECT ccypair, date_trunc('minute', "timestamp") AS minute, "timestamp" AS ts, quoteId, name, bids[2] AS b, asks[2] AS a
  FROM fx_quotes WHERE {_valid('bids[2]', 'asks[2]')}
), r AS (
  SELECT *, row_number() OVER (PARTITION BY ccypair, minute ORDER BY ts, quoteId, name, b, a) AS i,
         count(*) OVER (PARTITION BY ccypair, minute) AS n
  FROM t
)
SELECT ccypair, minute, max(b) FILTER (i = 1) AS bid_open, max(b) AS bid_high, min(b) AS bid_low, max(b) FILTER (i = n) AS bid_close,
       max(a) FILTER (i = 1) AS ask_open, max(a) AS ask_high, min(a) AS ask_low, max(a) FILTER (i = n) AS ask_close, n AS ticks
FROM r GROUP BY ccypair, minute, n"""

# Neighbouring quotes of a pair over 30 s apart, with the trades priced from 30 s after the first on.
QUOTE_GAPS_SQL = f"""WITH q AS (SELECT DISTINCT ccypair, "timestamp" AS ts FROM fx_quotes),
g AS (SELECT ccypair, ts AS last_quote, lead(ts) OVER (PARTITION BY ccypair ORDER BY ts) AS next_quote FROM q),
tr AS (SELECT {_time('trade_datetime')} AS t, upper(from_ccy) AS x, upper(to_ccy) AS y FROM fx_trades),
c AS (
  SELECT t, unnest(list_distinct(CASE WHEN x = 'USD' OR y = 'USD' THEN [x || y, y || x]
                                      ELSE [x || 'USD', 'USD' || x, y || 'USD', 'USD' || y] END)) AS pair
  FROM tr WHERE t IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL
)
SELECT g.ccypair, last_quote, next_quote, (epoch_us(next_quote) - epoch_us(last_quote)) / 1e6 AS silent_seconds, count(c.t) AS trades
FROM g LEFT JOIN c ON c.pair = g.ccypair AND epoch_us(c.t) > epoch_us(last_quote) + 30000000 AND epoch_us(c.t) <= epoch_us(next_quote)
WHERE epoch_us(next_quote) - epoch_us(last_quote) > 30000000
GROUP BY g.ccypair, last_quote, next_quote"""

# Best bid and ask over every venue's latest quote of the last 30 s.
BEST_MARKET_SQL = f"""WITH q AS (
  SELECT ccypair, "timestamp" AS ts, name, bids[2] AS b, asks[2] AS a FROM fx_quotes
  QUALIFY row_number() OVER (PARTITION BY ccypair, "timestamp", name ORDER BY quoteId DESC, b DESC NULLS LAST, a DESC NULLS LAST) = 1
), v AS (
  SELECT m.ccypair, m.ts, q.b, q.a
  FROM (SELECT DISTINCT ccypair, ts FROM q) m
  JOIN q ON q.ccypair = m.ccypair AND epoch_us(q.ts) BETWEEN epoch_us(m.ts) - 30000000 AND epoch_us(m.ts)
  QUALIFY row_number() OVER (PARTITION BY m.ccypair, m.ts, q.name ORDER BY q.ts DESC) = 1
), best AS (
  SELECT ccypair, ts, max(b) FILTER ({_valid('b', 'a')}) AS best_bid, min(a) FILTER ({_valid('b', 'a')}) AS best_ask,
         CAST(count(*) FILTER ({_valid('b', 'a')}) AS INTEGER) AS venues
  FROM v GROUP BY ccypair, ts
)
SELECT ccypair, ts AS "timestamp", best_bid, best_ask, venues, coalesce(best_bid > best_ask, false) AS crossed FROM best"""

# Quotes over 0.1% off the median of their pair and minute, with the trades priced from the pair in the next 30 s.
SUSPECT_QUOTES_SQL = f"""WITH e AS ({ENRICH_TRADES_SQL}),
u AS (SELECT {_time('trade_datetime')} AS t, ccypair_used AS pair, cross_used FROM e),
p AS (
  SELECT "timestamp", ccypair, quoteId, name, (bids[2] + asks[2]) / 2 AS price, date_trunc('minute', "timestamp") AS minute
  FROM fx_quotes WHERE {_valid('bids[2]', 'asks[2]')}
), m AS (SELECT ccypair, minute, median(price) AS market FROM p GROUP BY ccypair, minute)
SELECT p."timestamp", ccypair, quoteId, name, price, market, price / market - 1 AS deviation,
  (SELECT count(*) FROM u WHERE epoch_us(t) > epoch_us(p."timestamp") AND epoch_us(t) <= epoch_us(p."timestamp") + 30000000
     AND (pair = p.ccypair OR contains(cross_used, p.ccypair))) AS trades
FROM p JOIN m USING (ccypair, minute) WHERE abs(price / market - 1) > 0.001"""
