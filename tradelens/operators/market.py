"""The market as all venues together quote it: the best prices of every moment, and quotes far off the rest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.times import parse_trade_time
from tradelens.operators.quotes import level_ticks


def _slot(time: Column | str, lookback: int) -> Column:
    """The number of the stretch of ``lookback`` seconds that a time lies in."""
    return F.floor(F.unix_micros(time) / (lookback * 1_000_000))


def best_market(quotes: DataFrame, lookback: int = 30, level: int = 1) -> DataFrame:
    """The highest bid and lowest ask over all venues, at every moment at which a pair was quoted.

    A venue stands with its latest quote of the pair, for at most ``lookback`` seconds.  Of several quotes at one
    moment, the last by quote id, bid and ask counts.  A venue whose latest quote has no usable price has none, even
    if the quote before had one.  ``crossed`` tells that some venue bids more than another one asks.

    A moment sees only quotes of its own slot of ``lookback`` seconds and the last ones of the slot before, so each
    slot of a pair is worked out by itself and a busy pair spreads over many tasks.
    """
    ticks = level_ticks(quotes, level).withColumn("slot", _slot("timestamp", lookback))
    latest = ticks.groupBy("ccypair", "slot", "name", "timestamp").agg(
        F.max(F.struct("quoteId", "bid", "ask", "valid")).alias("quote"))
    stated = latest.select("ccypair", "slot", "name", "timestamp", "quote.bid", "quote.ask", "quote.valid", F.lit(0).alias("carried"))
    last = stated.groupBy("ccypair", "slot", "name").agg(F.max_by(F.struct("timestamp", "bid", "ask", "valid"), "timestamp").alias("last"))
    stated = stated.union(last.select("ccypair", F.col("slot") + 1, "name", "last.*", F.lit(1)))

    # A quote stands from its moment to the venue's next one.  Moments are numbered from 1 in their slot; a quote carried
    # over stands from the first one, until it is too old.
    moments = ticks.groupBy("ccypair", "slot").agg(F.sort_array(F.collect_set("timestamp")).alias("moments"))
    in_slot = Window.partitionBy("ccypair", "slot").orderBy(F.when(F.col("carried") == 0, F.col("timestamp")).asc_nulls_first())
    of_venue = Window.partitionBy("ccypair", "slot", "name").orderBy("timestamp")
    placed = stated.withColumn("start", F.greatest(F.lit(1), F.dense_rank().over(in_slot) - F.first("carried").over(in_slot)))
    placed = placed.withColumn("end", F.lead("start").over(of_venue)).withColumnRenamed("timestamp", "since")
    stands = F.slice("moments", F.col("start"), F.coalesce("end", F.size("moments") + 1) - F.col("start"))
    found = placed.join(moments, ["ccypair", "slot"]).select("ccypair", "slot", "since", "bid", "ask", "valid", F.explode(stands).alias("timestamp"))
    # Rows of a slot are together already, so the venues of each moment are not shuffled.
    priced = F.col("valid") & (F.unix_micros("timestamp") - F.unix_micros("since") <= lookback * 1_000_000)
    return found.groupBy("ccypair", "slot", "timestamp").agg(
        F.max(F.when(priced, F.col("bid"))).alias("best_bid"),
        F.min(F.when(priced, F.col("ask"))).alias("best_ask"),
        F.count_if(priced).cast("int").alias("venues"),
    ).drop("slot").withColumn("crossed", F.coalesce(F.col("best_bid") > F.col("best_ask"), F.lit(False)))


def pairs_used(enriched: DataFrame) -> DataFrame:
    """How many trades (``n``) were priced at each ``trade_time`` from each ``ccypair``; both legs of a cross count."""
    legs = F.split(F.regexp_replace("cross_used", "^1/", ""), " [*/] ")
    pairs = F.coalesce(F.when(F.col("ccypair_used").isNotNull(), F.array("ccypair_used")), F.array_distinct(legs))
    return enriched.select(parse_trade_time("trade_datetime").alias("trade_time"), F.explode(pairs).alias("ccypair")).groupBy(
        "ccypair", "trade_time").agg(F.count(F.lit(1)).alias("n"))


def suspect_quotes(quotes: DataFrame, enriched: DataFrame, limit: float = 0.001, lookback: int = 30, level: int = 1) -> DataFrame:
    """Quotes whose middle price is more than ``limit`` off the median of their pair and minute.

    ``enriched`` is the result of ``enrich_trades``; ``trades`` counts those priced from the quote's pair within
    ``lookback`` seconds after it, whose range the quote may have set.  Repeated quotes keep their rows and count in the
    median.  Quotes without a usable price take no part.
    """
    ticks = level_ticks(quotes, level).where("valid").select(
        "timestamp", "ccypair", "quoteId", "name", ((F.col("bid") + F.col("ask")) / 2).alias("price"),
        F.date_trunc("minute", "timestamp").alias("minute"))
    market = ticks.groupBy("ccypair", "minute").agg(F.median("price").alias("market"))
    off = F.try_divide("price", "market") - 1
    suspects = ticks.join(market, ["ccypair", "minute"]).withColumn("deviation", off).where(F.abs("deviation") > limit)

    # A quote reaches trades of its own slot and the next; the exact times decide.
    slot = _slot("timestamp", lookback)
    reach = suspects.select("ccypair", "timestamp").distinct().withColumn("slot", F.explode(F.array(slot, slot + 1)))
    used = pairs_used(enriched).withColumn("slot", _slot("trade_time", lookback))
    after = F.unix_micros("trade_time") - F.unix_micros("timestamp")
    trades = reach.join(used, ["ccypair", "slot"]).where((after > 0) & (after <= lookback * 1_000_000)).groupBy(
        "ccypair", "timestamp").agg(F.sum("n").alias("trades"))
    return suspects.join(trades, ["ccypair", "timestamp"], "left").select(
        "timestamp", "ccypair", "quoteId", "name", "price", "market", "deviation", F.coalesce("trades", F.lit(0)).alias("trades"))
