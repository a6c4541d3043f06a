"""Quote-store operators: one book level as a tick, range and history
lookups, and a data-quality profile per pair and day."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradelens.functions.times import parse_trade_time
from tradelens.operators.ordering import global_index
from tradelens.sources import snapshots

QUOTE_COLUMNS = ["timestamp", "date", "bids", "asks", "qtys", "ccypair", "quoteId", "name"]


def usable(*prices: Column) -> Column:
    """True when every price is non-null, non-zero and not NaN (negatives allowed)."""
    cond = F.lit(True)
    for p in prices:
        cond = cond & p.isNotNull() & (p != 0) & ~F.isnan(p)
    return F.coalesce(cond, F.lit(False))


def book_level(arr: Column | str, level: int = 1) -> Column:
    """Element ``level`` (zero-based) of a book array; null if short or missing."""
    c = F.col(arr) if isinstance(arr, str) else arr
    return F.get(c, level)


def invert(price: Column) -> Column:
    """1 / price, null instead of a division error."""
    return F.try_divide(F.lit(1.0), price)


def level_ticks(quotes: DataFrame, level: int = 1) -> DataFrame:
    """One tick per quote row: the level's bid and ask, validity and the
    reciprocal quote (inv_bid = 1/ask, inv_ask = 1/bid) for valid ticks."""
    bid = book_level("bids", level)
    ask = book_level("asks", level)
    return (
        quotes.select("timestamp", "ccypair", "quoteId", "name", bid.alias("bid"), ask.alias("ask"))
        .withColumn("valid", usable(F.col("bid"), F.col("ask")))
        .withColumn("inv_bid", F.when(F.col("valid"), invert(F.col("ask"))))
        .withColumn("inv_ask", F.when(F.col("valid"), invert(F.col("bid"))))
    )


def _ts(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime) and value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast("timestamp")


def month_key(col: Column | str) -> Column:
    """year * 100 + month of a date or timestamp column."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.year(c) * 100 + F.month(c)).cast("int")


def range_rows(quotes: DataFrame, pair: str, start, end) -> DataFrame:
    """The rows of ``pair`` with ``start <= timestamp < end`` (unordered):
    literal predicates that reach the Parquet scan.  Months of a quote store
    are no help: they follow the supplied date, which may differ from the time's."""
    s, e = _ts(start), _ts(end)
    rows = quotes.where((F.col("ccypair") == pair) & (F.col("timestamp") >= s) & (F.col("timestamp") < e))
    return rows.select("timestamp", "bids", "asks", "quoteId", "name")


def quotes_in_range(quotes: DataFrame, pair: str, start, end) -> DataFrame:
    """Time, bids and asks of ``pair`` with ``start <= timestamp < end``,
    numbered oldest first (``seq`` from 0).

    The pair and time predicates are plain literals, so they reach the
    Parquet scan.
    """
    rows = range_rows(quotes, pair, start, end)
    out = global_index(rows, ["timestamp", "quoteId", "name", "bids", "asks"], "seq")
    return out.select(F.col("seq").cast("int").alias("seq"), "timestamp", "bids", "asks")


def quote_history(quotes: DataFrame, pair: str) -> DataFrame:
    """Every stored column of ``pair``, newest first, ranked from 1."""
    rows = quotes.where(F.col("ccypair") == pair).select(*QUOTE_COLUMNS)
    order = [F.desc("timestamp"), F.asc("quoteId"), F.asc("name"), F.asc("bids"), F.asc("asks"),
             F.asc("qtys"), F.asc("date")]
    out = global_index(rows, order, "rank", start=1)
    return out.select(F.col("rank").cast("int").alias("rank"), *QUOTE_COLUMNS)


def level_tick_quality(quotes: DataFrame, level: int = 1) -> DataFrame:
    """Per (ccypair, date): rows, repeated rows, short books and unusable
    level prices.  Repeats are counted with a partial-aggregated distinct."""
    bid = book_level("bids", level)
    ask = book_level("asks", level)
    short = (F.coalesce(F.size("bids"), F.lit(0)) < level + 1) | (F.coalesce(F.size("asks"), F.lit(0)) < level + 1)
    per_row = quotes.select(
        *QUOTE_COLUMNS,
        short.alias("_short"),
        (~usable(bid, ask)).alias("_invalid"),
    )
    # Count each distinct row once with its multiplicity: rows - distinct.
    distinct_rows = (
        per_row.groupBy(*QUOTE_COLUMNS, "_short", "_invalid")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return distinct_rows.groupBy("ccypair", "date").agg(
        F.sum("_n").alias("quotes"),
        (F.sum("_n") - F.count(F.lit(1))).alias("repeated"),
        F.sum(F.when(F.col("_short"), F.col("_n")).otherwise(0)).alias("short_book"),
        F.sum(F.when(F.col("_invalid"), F.col("_n")).otherwise(0)).alias("invalid_tick"),
    )


# The stored quote schema, in column order.
QUOTE_SCHEMA = (
    "timestamp timestamp, date date, bids array<double>, asks array<double>, qtys array<double>, "
    "ccypair string, quoteId string, name string"
)


def _write_months(mode: str):
    """A writer of quotes in folders ``yyyymm=<year*100+month of date>``.

    Within each file, quotes are sorted by ccypair then timestamp, so Parquet row-group statistics skip most of
    a month for a one-pair, short-range lookup.  Range partitioning on (yyyymm, ccypair, timestamp) spreads a hot
    pair over many tasks, each writing few month folders.
    """
    def write(quotes: DataFrame, folder: str) -> None:
        keyed = quotes.select(*QUOTE_COLUMNS, month_key("date").alias("yyyymm"))
        keyed.repartitionByRange("yyyymm", "ccypair", "timestamp").sortWithinPartitions("yyyymm", "ccypair", "timestamp").write.mode(
            mode).partitionBy("yyyymm").parquet(folder)

    return write


def write_quotes(quotes: DataFrame, path: str, mode: str = "append") -> None:
    """Create (``mode='overwrite'``) or bulk-append the quote store below ``path``.

    Rows are stored unchanged, repeats included, by month of their date.  A new store takes the place of the one before
    once it is complete, so a failed run changes nothing.  ``quotes`` may come from the store that they replace.
    """
    if mode == "overwrite":
        snapshots.publish(quotes, path, _write_months("error"))
    elif mode == "append":
        _write_months("append")(quotes, snapshots.newest(quotes.sparkSession, path))
    else:
        raise ValueError("mode must be 'append' or 'overwrite'")


def _stored(spark: SparkSession, folder: str, *files: str) -> DataFrame:
    return spark.read.schema(QUOTE_SCHEMA + ", yyyymm int").option("basePath", folder).parquet(*(files or [folder]))


def read_quotes(spark: SparkSession, path: str) -> DataFrame:
    """The quote store with its declared schema plus ``yyyymm``; filters on
    ``yyyymm`` prune month folders, filters on pair and time reach the scan."""
    return _stored(spark, snapshots.newest(spark, path))


def _file_name(file: Column) -> Column:
    """A stored file's name below the store: its month folder and its own name."""
    return F.substring_index(file, "/", -2)


def list_quote_times(spark: SparkSession, path: str) -> None:
    """Note the first and last quote time of every stored file that has none noted yet.

    Run it after writing.  Months follow the supplied date, which may differ from the time, so they can't tell which
    files a time range needs.  Only the times of new files are read.
    """
    folder = snapshots.newest(spark, path)
    files = set(_names(_stored(spark, folder).inputFiles())) - {row["file"] for row in _quote_times(spark, folder).select("file").collect()}
    if files:
        _stored(spark, folder, *[f"{folder}/{name}" for name in sorted(files)]).groupBy(_file_name(F.col("_metadata.file_path")).alias("file")).agg(
            F.min("timestamp").alias("first"), F.max("timestamp").alias("last")).write.mode("append").parquet(f"{folder}_times")


def _names(files: list[str]) -> list[str]:
    return ["/".join(file.split("/")[-2:]) for file in files]


def _quote_times(spark: SparkSession, folder: str) -> DataFrame:
    schema = "file string, first timestamp, last timestamp"
    try:
        return spark.read.schema(schema).parquet(f"{folder}_times")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)  # nothing noted yet


def read_quotes_between(spark: SparkSession, path: str, start, end) -> DataFrame:
    """Stored quotes with ``start <= timestamp < end``, as ``read_quotes`` returns them.

    Files whose noted times lie outside are not opened; files without a note are.  The driver handles file names only,
    as many as Spark lists for any read of the store.
    """
    folder, s, e = snapshots.newest(spark, path), _ts(start), _ts(end)
    outside = {row["file"] for row in _quote_times(spark, folder).where((F.col("last") < s) | (F.col("first") >= e)).select("file").collect()}
    files = [f"{folder}/{name}" for name in _names(_stored(spark, folder).inputFiles()) if name not in outside]
    rows = _stored(spark, folder, *files) if files else _stored(spark, folder).limit(0)
    return rows.where((F.col("timestamp") >= s) & (F.col("timestamp") < e))


def load_quotes(spark: SparkSession, source: str | None, format: str = "parquet", **options: str) -> DataFrame:
    """Quotes from elsewhere: a table of the catalog (``format='table'``), or anything that Spark reads by format and
    options, such as a database.  Columns are taken by name and cast to the types of the quote store."""
    rows = spark.table(source) if format == "table" else spark.read.format(format).options(**options).load(source)
    return rows.select(*QUOTE_COLUMNS).to(StructType.fromDDL(QUOTE_SCHEMA)).select(*QUOTE_COLUMNS)


def quote_bars(quotes: DataFrame, level: int = 1) -> DataFrame:
    """One-minute bars per pair over the usable prices of one book level:
    open, high, low and close of bid and ask, and the number of ticks.

    Minutes without a usable price are absent.  Every column is a partial
    aggregate, so a busy pair sends one row per minute and task to the shuffle.
    """
    bid, ask = book_level("bids", level), book_level("asks", level)
    ticks = quotes.select("ccypair", F.date_trunc("minute", "timestamp").alias("minute"), bid.alias("bid"), ask.alias("ask"),
                          F.struct("timestamp", "quoteId", "name", bid.alias("bid"), ask.alias("ask")).alias("tick"))
    bars = ticks.where(usable(F.col("bid"), F.col("ask"))).groupBy("ccypair", "minute").agg(
        F.min("tick").alias("first"), F.max("tick").alias("last"), F.count(F.lit(1)).alias("ticks"),
        *[f(side).alias(f"{side}_{name}") for side in ("bid", "ask") for name, f in (("high", F.max), ("low", F.min))],
    )
    prices = [column for side in ("bid", "ask") for column in (
        F.col(f"first.{side}").alias(f"{side}_open"), f"{side}_high", f"{side}_low", F.col(f"last.{side}").alias(f"{side}_close"))]
    return bars.select("ccypair", "minute", *prices, "ticks")


def quote_gaps(trades: DataFrame, quotes: DataFrame, lookback: int = 30, pivot: str = "USD") -> DataFrame:
    """Stretches of more than ``lookback`` seconds without a quote of a pair, and how
    many trades looked for one of its prices there in vain.

    Two quotes in the same slot of ``lookback`` seconds are never that far apart, so only the
    first and last quote of each slot are compared: their number depends on the time
    covered, not on the number of quotes.
    """
    width = lookback * 1_000_000
    slots = quotes.groupBy("ccypair", F.floor(F.unix_micros("timestamp") / width).alias("slot")).agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    silent = F.unix_micros("next_quote") - F.unix_micros("last_quote")
    gaps = slots.select(
        "ccypair", F.col("last").alias("last_quote"),
        F.lead("first").over(Window.partitionBy("ccypair").orderBy("slot")).alias("next_quote"),
    ).where(silent > width)

    x, y, p = F.col("x"), F.col("y"), F.lit(pivot)
    pairs = F.when((x == p) | (y == p), F.array(F.concat(x, y), F.concat(y, x))).otherwise(
        F.array(F.concat(x, p), F.concat(p, x), F.concat(y, p), F.concat(p, y)))
    lookups = trades.groupBy(parse_trade_time("trade_datetime").alias("t"), F.upper("from_ccy").alias("x"), F.upper("to_ccy").alias("y")).agg(
        F.count(F.lit(1)).alias("n")
    ).where("t IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL").select(
        "t", "n", F.date_trunc("hour", "t").alias("hour"), F.explode(F.array_distinct(pairs)).alias("ccypair"))
    # Gaps and trades meet by pair and hour; the exact times decide.
    hours = F.explode(F.sequence(F.date_trunc("hour", "last_quote"), F.date_trunc("hour", "next_quote"), F.expr("INTERVAL 1 HOUR")))
    g, k = gaps.withColumn("hour", hours).alias("g"), lookups.alias("k")
    inside = (F.unix_micros("k.t") > F.unix_micros("g.last_quote") + width) & (F.col("k.t") <= F.col("g.next_quote"))
    met = g.join(k, (F.col("g.ccypair") == F.col("k.ccypair")) & (F.col("g.hour") == F.col("k.hour")) & inside, "left")
    return met.groupBy("g.ccypair", "g.last_quote", "g.next_quote").agg(F.coalesce(F.sum("k.n"), F.lit(0)).alias("trades")).select(
        "ccypair", "last_quote", "next_quote", (silent / 1_000_000).alias("silent_seconds"), "trades")
