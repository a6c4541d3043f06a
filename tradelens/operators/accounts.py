"""What trades leave an account with: its position per currency, and what it lost against the market."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions.text import is_plain_decimal, plain_decimal_to_double
from tradelens.functions.times import parse_trade_time
from tradelens.operators.quotes import level_ticks
from tradelens.operators.trades import clean_trades, side


def usd_rates(quotes: DataFrame, close: dt.datetime, level: int = 1) -> DataFrame:
    """The value of one unit of each ``currency`` in USD (``usd_rate``): the middle of its last valid
    tick before ``close``.  A pair that ends in USD comes before the inverse of one that starts with it.

    One row per currency; the last tick of a pair is a partial aggregate.
    """
    ticks = level_ticks(quotes, level).where(F.col("valid") & (F.col("timestamp") < F.lit(close)))
    last = ticks.groupBy("ccypair").agg(F.max(F.struct("timestamp", "quoteId", "name", "bid", "ask")).alias("tick"))
    middle = (F.col("tick.bid") + F.col("tick.ask")) / 2
    pair = F.col("ccypair")
    direct = pair.endswith("USD")
    rates = last.where(pair.rlike(r"^([A-Z]{3}USD|USD[A-Z]{3})\z")).select(
        F.when(direct, 0).otherwise(1).alias("choice"),
        F.when(direct, F.left(pair, F.lit(3))).otherwise(F.right(pair, F.lit(3))).alias("currency"),
        F.when(direct, middle).otherwise(F.try_divide(F.lit(1.0), middle)).alias("rate"))
    return rates.groupBy("currency").agg(F.min_by("rate", "choice").alias("usd_rate"))


def account_positions(trades: DataFrame, quotes: DataFrame, close: dt.datetime, level: int = 1) -> DataFrame:
    """Net position per account and currency of all sound trades before ``close``, valued in USD.

    A buy adds ``from_amt`` of ``from_ccy`` and pays ``to_amt`` of ``to_ccy``; a sell does the opposite.
    Repeated rows count once.  Amounts are added exactly, to 18 decimals; one with more than 20 digits before
    the point leaves its position null.  Without a quote, rate and value are null.
    """
    sound = clean_trades(trades.distinct()).where(parse_trade_time("trade_datetime") < F.lit(close))
    is_buy = side("buy_sell") == "buy"
    legs = sound.select("account", F.inline(F.array(*[
        F.struct(F.upper(f"{leg}_ccy").alias("currency"), F.col(f"{leg}_amt").alias("amount"), gains.alias("gains"))
        for leg, gains in (("from", is_buy), ("to", ~is_buy))])))
    amount = F.col("amount").try_cast("decimal(38,18)")
    signed = F.when(F.col("gains"), amount).otherwise(-amount)
    sums = legs.groupBy("account", "currency").agg(
        F.when(F.count(signed) == F.count(F.lit(1)), F.try_sum(signed)).alias("total"))
    rate = F.when(F.col("currency") == "USD", F.lit(1.0)).otherwise(F.col("usd_rate"))
    position = F.round("total", 2).cast("decimal(38,2)")
    return sums.join(usd_rates(quotes, close, level), "currency", "left").select(
        "account", "currency", position.alias("position"), rate.alias("usd_rate"), (position.cast("double") * rate).alias("usd_value"))


def execution_losses(enriched: DataFrame) -> DataFrame:
    """What each account lost, per currency paid or received, against the worst price quoted before its trades.

    ``enriched`` is the result of ``enrich_trades`` over distinct trades.  A buy loses what it paid above the highest
    ask, a sell what it received below the lowest bid; a better price counts as no loss.  Trades without a price range,
    a side or plain amounts are left out, and accounts that lost nothing stay.
    """
    given, paid = plain_decimal_to_double("from_amt"), plain_decimal_to_double("to_amt")
    is_side = side("buy_sell")
    priced = enriched.where(is_side.isin("buy", "sell") & is_plain_decimal("from_amt") & is_plain_decimal("to_amt")
                            & F.col("ask_max").isNotNull() & F.col("bid_min").isNotNull())
    lost = F.when(is_side == "buy", paid - given * F.col("ask_max")).otherwise(given * F.col("bid_min") - paid)
    return priced.select("account", F.upper("to_ccy").alias("currency"), F.greatest(lost, F.lit(0.0)).alias("lost")).groupBy(
        "account", "currency").agg(F.count(F.lit(1)).alias("trades"), F.count_if(F.col("lost") > 0).alias("losing"),
                                   F.sum("lost").alias("loss"), F.max("lost").alias("largest_loss"))
