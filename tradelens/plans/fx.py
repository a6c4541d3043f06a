"""FX jobs over a folder of tables (fx_trades, fx_quotes, statement_cells).

Each job takes (spark, folder) and returns its result DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tradelens.functions.times import parse_trade_time
from tradelens.operators import accounts, enrich, market, quotes as quote_ops, trades as trade_ops
from tradelens.session import new_run_dir
from tradelens.sources.tables import read_table

# Lookup parameters of the standard enrichment.
LOOKBACK_SECONDS = 30
BOOK_LEVEL = 1
PIVOT = "USD"
CLOSE = dt.datetime(2025, 7, 22, tzinfo=dt.timezone.utc)


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    trades = trade_ops.normalize_columns(read_table(spark, folder, "fx_trades"))
    return trades, read_table(spark, folder, "fx_quotes")


def enrich_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Every statement trade with its 30 s level-1 quote range and route flags."""
    trades, quotes = _inputs(spark, folder)
    return enrich.enrich_trades(trades, quotes, LOOKBACK_SECONDS, BOOK_LEVEL, PIVOT)


def enrich_trades_custom(spark: SparkSession, folder: str) -> DataFrame:
    """The same enrichment with a 60 s lookback on the top book level."""
    trades, quotes = _inputs(spark, folder)
    return enrich.enrich_trades(trades, quotes, lookback=60, level=0, pivot=PIVOT)


def usd_rate_range(spark: SparkSession, folder: str) -> DataFrame:
    """Quote range per distinct USD trade time and pair (direct, else inverted reverse)."""
    trades, quotes = _inputs(spark, folder)
    return enrich.usd_rate_range(trades, quotes, LOOKBACK_SECONDS, BOOK_LEVEL, PIVOT)


def resolve_cross_route(spark: SparkSession, folder: str) -> DataFrame:
    """The USD route chosen for each distinct non-USD trade."""
    trades, quotes = _inputs(spark, folder)
    return enrich.resolve_cross_route(trades, quotes, LOOKBACK_SECONDS, BOOK_LEVEL, PIVOT)


def cross_rate_range(spark: SparkSession, folder: str) -> DataFrame:
    """Cross bid and ask range per routed non-USD trade."""
    trades, quotes = _inputs(spark, folder)
    return enrich.cross_rate_range(trades, quotes, LOOKBACK_SECONDS, BOOK_LEVEL, PIVOT)


def cross_tick_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Audit trail: each aligned pair of leg ticks with its cross rate."""
    trades, quotes = _inputs(spark, folder)
    return enrich.cross_tick_rates(trades, quotes, LOOKBACK_SECONDS, BOOK_LEVEL, PIVOT)


def lookback_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Every quote of every candidate pair in each distinct trade's window."""
    trades, quotes = _inputs(spark, folder)
    return enrich.lookback_ticks(trades, quotes, LOOKBACK_SECONDS, BOOK_LEVEL, PIVOT)


def coverage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Ticks found and usable per distinct trade."""
    trades, quotes = _inputs(spark, folder)
    return enrich.coverage_counts(trades, quotes, LOOKBACK_SECONDS, BOOK_LEVEL, PIVOT)


def enrichment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Trades and priced trades per enrichment outcome."""
    trades, quotes = _inputs(spark, folder)
    return enrich.enrichment_summary(trades, quotes, LOOKBACK_SECONDS, BOOK_LEVEL, PIVOT)


def unpriced_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Trades without a price and why."""
    trades, quotes = _inputs(spark, folder)
    return enrich.unpriced_trades(trades, quotes, LOOKBACK_SECONDS, BOOK_LEVEL, PIVOT)


def trade_rate_check(spark: SparkSession, folder: str) -> DataFrame:
    """Stated rate of each priced trade against the market range before it."""
    return enrich.trade_rate_check(enrich_trades(spark, folder))


def trade_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Pricing coverage per statement file."""
    return enrich.trade_file_summary(enrich_trades(spark, folder))


def parse_trade_times(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct statement time text and its timestamp (null if invalid)."""
    trades = read_table(spark, folder, "fx_trades")
    texts = trades.select("trade_datetime").distinct()
    return texts.select("trade_datetime", parse_trade_time("trade_datetime").alias("trade_time"))


def counter_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Recomputed counter amounts and whether the statement agrees."""
    return trade_ops.counter_amount(read_table(spark, folder, "fx_trades"))


def trade_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Statement trades that cannot be enriched or priced as given, set aside with their reasons."""
    return trade_ops.quarantine_trades(read_table(spark, folder, "fx_trades"), new_run_dir(spark, "quarantine"))


def trade_report(spark: SparkSession, folder: str) -> DataFrame:
    """Statement trades laid out as paged report rows, one report per file."""
    return trade_ops.trade_report(read_table(spark, folder, "fx_trades"), rows_per_page=30)


def account_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's net position per currency at the day's close, in USD at the last quote."""
    return accounts.account_positions(*_inputs(spark, folder), CLOSE, BOOK_LEVEL)


def execution_losses(spark: SparkSession, folder: str) -> DataFrame:
    """What each account lost against the worst price quoted in the 30 s before its trades."""
    trades, quotes = _inputs(spark, folder)
    return accounts.execution_losses(enrich.enrich_trades(trades.distinct(), quotes, LOOKBACK_SECONDS, BOOK_LEVEL, PIVOT))


# Quote-store jobs.

def level_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Level-1 tick of every quote with validity and reciprocal prices."""
    return quote_ops.level_ticks(read_table(spark, folder, "fx_quotes"), level=BOOK_LEVEL)


def level_tick_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated rows, short books and unusable level-1 prices per pair and day."""
    return quote_ops.level_tick_quality(read_table(spark, folder, "fx_quotes"), level=BOOK_LEVEL)


def quotes_in_range(spark: SparkSession, folder: str) -> DataFrame:
    """EURUSD quotes from 00:05 to 00:25 UTC on 2025-07-21, oldest first."""
    utc = dt.timezone.utc
    return quote_ops.quotes_in_range(
        read_table(spark, folder, "fx_quotes"), "EURUSD",
        dt.datetime(2025, 7, 21, 0, 5, tzinfo=utc), dt.datetime(2025, 7, 21, 0, 25, tzinfo=utc),
    )


def quote_history(spark: SparkSession, folder: str) -> DataFrame:
    """Full USDJPY history, newest first."""
    return quote_ops.quote_history(read_table(spark, folder, "fx_quotes"), "USDJPY")


def quote_bars(spark: SparkSession, folder: str) -> DataFrame:
    """One-minute price bars per currency pair, for charts."""
    return quote_ops.quote_bars(read_table(spark, folder, "fx_quotes"), BOOK_LEVEL)


def quote_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Silent stretches of the quote feed, with the trades that looked for a price there."""
    return quote_ops.quote_gaps(*_inputs(spark, folder), LOOKBACK_SECONDS, PIVOT)


def best_market(spark: SparkSession, folder: str) -> DataFrame:
    """The best bid and ask over all venues at every quoted moment, and whether they cross."""
    return market.best_market(read_table(spark, folder, "fx_quotes"), LOOKBACK_SECONDS, BOOK_LEVEL)


def suspect_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Quotes over 0.1% off their pair's market in the same minute, with the trades they may have priced."""
    quotes = read_table(spark, folder, "fx_quotes")
    return market.suspect_quotes(quotes, enrich_trades(spark, folder), 0.001, LOOKBACK_SECONDS, BOOK_LEVEL)
