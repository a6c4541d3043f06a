"""A stored table of enriched trades, kept up to date when quotes arrive late.

Late quotes touch the trades whose lookback window holds one of them for a pair that could price the
trade.  Only these are priced again, and only their days get a new version; all other rows keep
what is stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.operators import enrich
from tradelens.operators.trades import trade_keys, with_trade_key
from tradelens.sources import snapshots

DAY = "trade_day"

# What a change keeps of the earlier state: the ranges and the route.
OLD_COLUMNS = ["bid_max", "bid_min", "ask_max", "ask_min", "ccypair_used", "cross_used"]


def _day(time: Column | str) -> Column:
    """The name of a trade's part of the table; trades without a valid time have one, too."""
    return F.coalesce(F.date_format(time, "'day' yyyy-MM-dd"), F.lit("no day"))


def store_enriched(enriched: DataFrame, store: str) -> None:
    """Add enriched trades, of days that are not stored yet, to the table in ``store``."""
    rows = with_trade_key(enriched).select(*enriched.columns, _day("_t").alias(DAY))
    snapshots.publish_parts(rows, store, DAY)


def read_enriched(spark: SparkSession, store: str) -> DataFrame:
    """The stored trades as they stand now."""
    return snapshots.read_parts(spark, store, DAY).drop(DAY)


def touched_keys(keys: DataFrame, late: DataFrame, lookback: float = 30, pivot: str = "USD") -> DataFrame:
    """The trade keys that have a late quote of a candidate pair in their window."""
    # Trade times and lookback are whole seconds, so a second is in a window or out as a whole.
    seconds = late.select("ccypair", F.unix_seconds(F.date_trunc("second", "timestamp")).alias("sec")).distinct()
    return enrich.seconds_in_windows(keys, seconds, lookback, pivot).select(*enrich.KEY).distinct()


def _match(keys: DataFrame) -> list[Column]:
    return [F.col(mine) == keys[key] for mine, key in zip(("_t", "_x", "_y"), enrich.KEY)]


def reprice(spark: SparkSession, store: str, quotes: DataFrame, late: DataFrame, out: str, lookback: float = 30,
            level: int = 1, pivot: str = "USD") -> DataFrame:
    """Bring the enriched trades in ``store`` up to date and return those that changed.

    ``quotes`` are all quotes there are now, ``late`` those that arrived since the table was last brought up to date.
    The changed trades have their columns in the new state, and the ranges and route of the old state as ``old_*``.

    The repriced trades are written to the new folder ``out`` first; the table changes in one step after that.
    A run that stops in between leaves the table as it was and can be repeated with another folder.
    """
    stored = snapshots.read_parts(spark, store, DAY)
    columns = [c for c in stored.columns if c != DAY]
    base = [c for c in columns if c not in enrich.ENRICH_COLUMNS]
    # Only days that late quotes can reach are read.
    days = late.select(F.explode(F.array(*(_day(F.col("timestamp") + F.make_dt_interval(secs=F.lit(s))) for s in (0, lookback)))).alias(DAY)).distinct()
    near = with_trade_key(stored.join(F.broadcast(days), DAY, "left_semi"))
    touched = touched_keys(trade_keys(near), late, lookback, pivot)
    again = near.join(touched, _match(touched), "left_semi").select(*base, *[F.col(c).alias(f"old_{c}") for c in enrich.ENRICH_COLUMNS])
    enrich.enrich_trades(again, quotes, lookback, level, pivot).write.parquet(out)
    priced = spark.read.parquet(out)

    keyed = with_trade_key(priced)
    keys, new_days = trade_keys(keyed), keyed.select(_day("_t").alias(DAY)).distinct()
    kept = with_trade_key(stored.join(F.broadcast(new_days), DAY, "left_semi")).join(keys, _match(keys), "left_anti")
    merged = kept.select(*columns, DAY).unionByName(keyed.select(*columns, _day("_t").alias(DAY)))
    snapshots.publish_parts(merged, store, DAY)

    same = [F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in enrich.ENRICH_COLUMNS]
    return priced.where(F.array_contains(F.array(*same), False)).select(*columns, *[f"old_{c}" for c in OLD_COLUMNS])
