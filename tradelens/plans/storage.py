"""Storage jobs: the month-partitioned quote store and trade CSV files.

Each job writes below a fresh folder of the cluster's shared folder (see
``tradelens.session.shared_dir``) and returns what was stored, read back.
Reference SQL for each sits at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelens.operators import quotes as quote_ops
from tradelens.operators import trades as trade_ops
from tradelens.operators.trades import TRADE_FIELDS
from tradelens.session import new_run_dir
from tradelens.sources.tables import read_table


def ingest_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Create the quote store from the fx_quotes batch and read it back."""
    store = new_run_dir(spark, "quote_store")
    quote_ops.write_quotes(read_table(spark, folder, "fx_quotes"), store, mode="overwrite")
    return quote_ops.read_quotes(spark, store)


def write_trades_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write fx_trades as CSV (header, no index, replacing earlier output)
    and return the files read back as text."""
    out = new_run_dir(spark, "trades_csv")
    trade_ops.write_trades_csv(read_table(spark, folder, "fx_trades"), out)
    return trade_ops.read_written_csv(spark, out)


# Reference SQL (DuckDB) over views named after the tables.

# The quote store read back: every row unchanged, filed under its date's month.
INGEST_QUOTES_SQL = """SELECT "timestamp", date, bids, asks, qtys, ccypair, quoteId, name,
  CAST(year(date) * 100 + month(date) AS INTEGER) AS yyyymm
FROM fx_quotes"""

# Trades written as CSV and read back as text: null comes back as ''.
WRITE_TRADES_CSV_SQL = "SELECT " + ", ".join(
    f"coalesce({c}, '') AS {c}" for c in ["source_file", *TRADE_FIELDS]
) + " FROM fx_trades"
