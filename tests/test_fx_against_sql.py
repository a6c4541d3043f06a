"""Each FX job against its independently written DuckDB query, on the small
tables and on the table copy with nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same
from tradelens.plans import fx, fx_sql

TRADES_AND_QUOTES = ["fx_trades", "fx_quotes"]

CASES = {
    "quote_bars": (fx.quote_bars, fx_sql.QUOTE_BARS_SQL, ["fx_quotes"]),
    "best_market": (fx.best_market, fx_sql.BEST_MARKET_SQL, ["fx_quotes"]),
    "suspect_quotes": (fx.suspect_quotes, fx_sql.SUSPECT_QUOTES_SQL, TRADES_AND_QUOTES),
    "quote_gaps": (fx.quote_gaps, fx_sql.QUOTE_GAPS_SQL, TRADES_AND_QUOTES),
    "enrich_trades": (fx.enrich_trades, fx_sql.ENRICH_TRADES_SQL, TRADES_AND_QUOTES),
    "enrich_trades_custom": (fx.enrich_trades_custom, fx_sql.ENRICH_TRADES_CUSTOM_SQL, TRADES_AND_QUOTES),
    "usd_rate_range": (fx.usd_rate_range, fx_sql.USD_RATE_RANGE_SQL, TRADES_AND_QUOTES),
    "resolve_cross_route": (fx.resolve_cross_route, fx_sql.RESOLVE_CROSS_ROUTE_SQL, TRADES_AND_QUOTES),
    "cross_rate_range": (fx.cross_rate_range, fx_sql.CROSS_RATE_RANGE_SQL, TRADES_AND_QUOTES),
    "cross_tick_rates": (fx.cross_tick_rates, fx_sql.CROSS_TICK_RATES_SQL, TRADES_AND_QUOTES),
    "lookback_ticks": (fx.lookback_ticks, fx_sql.LOOKBACK_TICKS_SQL, TRADES_AND_QUOTES),
    "coverage_counts": (fx.coverage_counts, fx_sql.COVERAGE_COUNTS_SQL, TRADES_AND_QUOTES),
    "enrichment_summary": (fx.enrichment_summary, fx_sql.ENRICHMENT_SUMMARY_SQL, TRADES_AND_QUOTES),
    "unpriced_trades": (fx.unpriced_trades, fx_sql.UNPRICED_TRADES_SQL, TRADES_AND_QUOTES),
    "trade_rate_check": (fx.trade_rate_check, fx_sql.TRADE_RATE_CHECK_SQL, TRADES_AND_QUOTES),
    "trade_file_summary": (fx.trade_file_summary, fx_sql.TRADE_FILE_SUMMARY_SQL, TRADES_AND_QUOTES),
    "parse_trade_times": (fx.parse_trade_times, fx_sql.PARSE_TRADE_TIMES_SQL, ["fx_trades"]),
    "counter_amount": (fx.counter_amount, fx_sql.COUNTER_AMOUNT_SQL, ["fx_trades"]),
    "trade_validation": (fx.trade_validation, fx_sql.TRADE_VALIDATION_SQL, ["fx_trades"]),
    "level_ticks": (fx.level_ticks, fx_sql.LEVEL_TICKS_SQL, ["fx_quotes"]),
    "level_tick_quality": (fx.level_tick_quality, fx_sql.LEVEL_TICK_QUALITY_SQL, ["fx_quotes"]),
    "quotes_in_range": (fx.quotes_in_range, fx_sql.QUOTES_IN_RANGE_SQL, ["fx_quotes"]),
    "quote_history": (fx.quote_history, fx_sql.QUOTE_HISTORY_SQL, ["fx_quotes"]),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_tables(spark, sf_small, name):
    job, sql, tables = CASES[name]
    assert_same(job(spark, sf_small), sql, sf_small, tables)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_rows(spark, odd_dir, name):
    job, sql, tables = CASES[name]
    assert_same(job(spark, odd_dir), sql, odd_dir, tables)
