"""Trade enrichment: the quote range seen in the lookback window before each
trade, from the direct pair, the inverted reverse pair, or a cross through
the pivot currency.

Plan (all built-in expressions, no Python on executors):

1. Distinct trade keys (trade_time, from_ccy, to_ccy); prices depend on
   nothing else.
2. Quotes are counted and ranged per second.  Each key meets the seconds in its
   window by an equi-join on (ccypair, bucket of time), which spreads a hot pair
   over its many buckets; this decides the pair or route and prices pivot trades.
3. Cross trades pair the single ticks of two legs.  The ticks of a block of time
   are gathered in one row, which each key of that block reads in place.
4. So keys and quotes are shuffled, but never the ticks of each key's window,
   which grow with the product of both.
5. The per-key results join back to the trades; AQE broadcasts them when
   their runtime size allows and splits skewed trade partitions otherwise.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.operators.quotes import book_level, invert, usable
from tradelens.operators.trades import has_key, side, trade_keys, with_trade_key

KEY = ["trade_time", "from_ccy", "to_ccy"]

# Enrichment columns added to every trade, in output order.
ENRICH_COLUMNS = [
    "bid_max", "bid_min", "ask_max", "ask_min",
    "ccypair_used", "reciprocal", "cross_used", "used_bid",
]

# Cross routes through the pivot, in priority order:
# route: (leg 1, leg 2, label prefix, operator).  Leg names: xp = X+pivot,
# px = pivot+X, yp = Y+pivot, py = pivot+Y.  Labels read e.g.
# 'EURUSD * USDJPY', 'EURUSD / GBPUSD', '1/USDCAD * USDJPY', '1/USDJPY / EURUSD'.
ROUTES = {
    1: ("xp", "py", "", " * "),
    2: ("xp", "yp", "", " / "),
    3: ("px", "py", "1/", " * "),
    4: ("px", "yp", "1/", " / "),
}

_US = 1_000_000


def _legs(pivot: str) -> dict[str, Column]:
    x, y, p = F.col("from_ccy"), F.col("to_ccy"), F.lit(pivot)
    return {
        "xy": F.concat(x, y), "yx": F.concat(y, x),
        "xp": F.concat(x, p), "px": F.concat(p, x),
        "yp": F.concat(y, p), "py": F.concat(p, y),
    }


def is_pivot_trade(pivot: str = "USD") -> Column:
    return (F.col("from_ccy") == pivot) | (F.col("to_ccy") == pivot)


def _case(branches: list[tuple[Column, Column]]) -> Column:
    """CASE WHEN over (condition, value) pairs, null when none holds."""
    expr = None
    for cond, value in branches:
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def _floor_div(c: Column, width: int) -> Column:
    return ((c - F.pmod(c, F.lit(width))) / F.lit(width)).cast("long")


def quotes_near(keys: DataFrame, quotes: DataFrame, lookback: float) -> DataFrame:
    """The quotes between the first trade's window and the last trade.  The limits are
    constants, so a scan of years of quotes skips all files and row groups outside."""
    first, last = keys.agg(F.min(F.unix_micros("trade_time")), F.max(F.unix_micros("trade_time"))).first()
    if first is None:
        return quotes.where(F.lit(False))
    since = F.timestamp_micros(F.lit(first - int(round(lookback * _US))))
    return quotes.where((F.col("timestamp") >= since) & (F.col("timestamp") < F.timestamp_micros(F.lit(last))))


def tick_blocks(quotes: DataFrame, span: int, level: int = 1, by: tuple[str, ...] = ("ccypair", "block")) -> DataFrame:
    """Each pair's ticks around every ``span`` seconds: ``ccypair``, ``block`` and ``seconds``.

    A window of ``span`` seconds that ends in a block starts in it or in the one before, so
    ``seconds`` has one entry for each second of both: its ticks (``quote_time``, ``quote_id``,
    ``venue``, ``bid``, ``ask``) in this order.  Each quote stands in two blocks, however many
    trades look at it.

    Quotes are shuffled once, by the columns ``by``; whatever is grouped or joined by these
    afterwards needs no further shuffle.
    """
    def second(time: str) -> Column:
        return _floor_div(F.unix_micros(time), _US)

    block = _floor_div(second("timestamp"), span)
    ticks = quotes.where(F.col("ccypair").isNotNull()).select(
        "ccypair", F.col("timestamp").alias("quote_time"), F.col("quoteId").alias("quote_id"), F.col("name").alias("venue"),
        book_level("bids", level).alias("bid"), book_level("asks", level).alias("ask"), F.explode(F.array(block, block + 1)).alias("block"))
    by_second = ticks.repartition(*by).groupBy("ccypair", "block", second("quote_time").alias("sec")).agg(
        F.sort_array(F.collect_list(F.struct("quote_time", "quote_id", "venue", "bid", "ask"))).alias("ticks"))
    filled = by_second.groupBy("ccypair", "block").agg(
        F.map_from_entries(F.collect_list(F.struct((F.col("sec") - (F.col("block") - 1) * span).cast("int"), "ticks"))).alias("filled"))
    none = F.slice(F.map_values("filled")[0], 1, 0)
    return filled.select("ccypair", "block", F.transform(
        F.sequence(F.lit(0), F.lit(2 * span - 1)), lambda at: F.coalesce(F.try_element_at("filled", at), none)).alias("seconds"))


def _block(t_s: Column, span: int) -> Column:
    """The block in which the window before a time ends."""
    return _floor_div(t_s - 1, span)


def _window(seconds: Column, t_s: Column, span: int) -> Column:
    """The ticks of a block in the ``span`` seconds before a time, in order."""
    first = t_s - span - (_block(t_s, span) - 1) * span
    return F.flatten(F.slice(seconds, (first + 1).cast("int"), F.lit(span)))


def lookback_ticks(trades: DataFrame, quotes: DataFrame, lookback: float = 30, level: int = 1,
                   pivot: str = "USD") -> DataFrame:
    """Every quote of every candidate pair with ``t - lookback <= timestamp < t``, for auditing lookups.

    Output: the distinct trade key, ``ccypair``, ``position`` (from 0 by quote_time, quote_id, venue,
    bid, ask), the quote and the level's ``bid`` and ``ask`` (null if the book is short; zero and NaN
    kept).  Quotes at exactly ``t`` are out; nothing older is carried forward.

    The result has a row for each trade key and quote in its window.  Only keys and quotes are
    shuffled; the rows are made where they meet.
    """
    span = math.ceil(lookback)
    keys = trade_keys(with_trade_key(trades))
    quotes = quotes_near(keys, quotes, lookback)
    legs = _legs(pivot)
    pairs = F.when(is_pivot_trade(pivot), F.array(legs["xy"], legs["yx"])).otherwise(
        F.array(legs["xp"], legs["px"], legs["yp"], legs["py"])
    )
    t_s = F.unix_seconds("trade_time")
    cand = keys.select(*KEY, F.explode(F.array_distinct(pairs)).alias("ccypair"), _block(t_s, span).alias("block"))
    ticks = _window(F.col("seconds"), t_s, span)
    if span != lookback:  # the first second counts in part
        since = F.timestamp_micros(F.unix_micros("trade_time") - int(round(lookback * _US)))
        ticks = F.filter(ticks, lambda tick: tick["quote_time"] >= since)
    found = cand.join(tick_blocks(quotes, span, level), ["ccypair", "block"])
    return found.select(*KEY, "ccypair", F.posexplode(ticks).alias("position", "tick")).select(*KEY, "ccypair", "position", "tick.*")


# Candidate roles of a key: the direct and reverse pair for pivot trades,
# the four pivot legs for cross trades.
PIVOT_ROLES = ["xy", "yx"]
CROSS_ROLES = ["xp", "px", "yp", "py"]


def _whole_seconds(lookback: float) -> int:
    if float(lookback) != int(lookback) or lookback <= 0:
        raise ValueError("lookback must be a positive whole number of seconds")
    return int(lookback)


def second_quotes(quotes: DataFrame, level: int = 1) -> DataFrame:
    """Quotes pre-aggregated per (ccypair, second): rows, usable rows, and
    the extremes of the usable level prices, direct and inverted.

    Trade times are whole seconds, so a lookback window of whole seconds
    holds whole quote seconds; counting and ranging per second first makes
    the later join independent of the tick rate.  The aggregate is partial
    per task, so a hot pair costs one row per second, not one per tick.
    """
    bid, ask = book_level("bids", level), book_level("asks", level)
    q_us = F.unix_micros(F.col("timestamp"))
    ticks = quotes.select(
        "ccypair", _floor_div(q_us, _US).alias("sec"), bid.alias("bid"), ask.alias("ask"),
    ).withColumn("valid", usable(F.col("bid"), F.col("ask")))
    ok = F.col("valid")
    return ticks.groupBy("ccypair", "sec").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(ok).alias("usable"),
        F.max(F.when(ok, F.col("bid"))).alias("bid_max"),
        F.min(F.when(ok, F.col("bid"))).alias("bid_min"),
        F.max(F.when(ok, F.col("ask"))).alias("ask_max"),
        F.min(F.when(ok, F.col("ask"))).alias("ask_min"),
        F.max(F.when(ok, invert(F.col("ask")))).alias("inv_bid_max"),
        F.min(F.when(ok, invert(F.col("ask")))).alias("inv_bid_min"),
        F.max(F.when(ok, invert(F.col("bid")))).alias("inv_ask_max"),
        F.min(F.when(ok, invert(F.col("bid")))).alias("inv_ask_min"),
    )


def _roles(pivot: str) -> Column:
    """Array of (role, pair) structs for each key, by trade kind."""
    legs = _legs(pivot)

    def of(names: list[str]) -> Column:
        return F.array(*[F.struct(F.lit(r).alias("role"), legs[r].alias("pair")) for r in names])

    return F.when(is_pivot_trade(pivot), of(PIVOT_ROLES)).otherwise(of(CROSS_ROLES))


def seconds_in_windows(keys: DataFrame, seconds: DataFrame, lookback: float = 30, pivot: str = "USD") -> DataFrame:
    """Each key with the rows of ``seconds`` (``ccypair``, ``sec``, ...) that lie in its window, by ``role``
    of the pair.

    Keys explode into their roles and the one or two ``lookback``-wide
    buckets of seconds their window touches; the others take the
    bucket of their second.  An equi-join on (pair, bucket) with the exact
    window as a residual meets each second once per role.
    """
    span = _whole_seconds(lookback)
    t_s = F.unix_seconds(F.col("trade_time"))
    cand = (
        keys.select(*KEY, t_s.alias("_t_s"), F.inline(_roles(pivot)))
        .withColumn("_bucket", F.explode(F.sequence(
            _floor_div(F.col("_t_s") - span, span), _floor_div(F.col("_t_s") - 1, span))))
    )
    secs = seconds.withColumn("_bucket", _floor_div(F.col("sec"), span))
    return cand.join(secs.withColumnRenamed("ccypair", "pair"), ["pair", "_bucket"]).where(
        (F.col("sec") >= F.col("_t_s") - span) & (F.col("sec") < F.col("_t_s"))
    )


def window_stats(keys: DataFrame, quotes: DataFrame, lookback: float = 30, level: int = 1,
                 pivot: str = "USD") -> DataFrame:
    """Per key: row and usable counts of every candidate role's window, and
    the (inverted) price extremes of the direct and reverse pair.
    """
    joined = seconds_in_windows(keys, second_quotes(quotes, level), lookback, pivot)

    def of(role: str, c: Column) -> Column:
        return F.when(F.col("role") == role, c)

    aggs = []
    for r in PIVOT_ROLES + CROSS_ROLES:
        aggs.append(F.coalesce(F.sum(of(r, F.col("rows"))), F.lit(0)).cast("long").alias(f"n_{r}"))
    for r in PIVOT_ROLES:
        aggs.append(F.coalesce(F.sum(of(r, F.col("usable"))), F.lit(0)).cast("long").alias(f"v_{r}"))
    for name, prefix in (("xy", ""), ("yx", "inv_")):
        aggs += [
            F.max(of(name, F.col(f"{prefix}bid_max"))).alias(f"{name}_bid_max"),
            F.min(of(name, F.col(f"{prefix}bid_min"))).alias(f"{name}_bid_min"),
            F.max(of(name, F.col(f"{prefix}ask_max"))).alias(f"{name}_ask_max"),
            F.min(of(name, F.col(f"{prefix}ask_min"))).alias(f"{name}_ask_min"),
        ]
    return joined.groupBy(*KEY).agg(*aggs)


def choose_lookup(keys: DataFrame, stats: DataFrame, pivot: str = "USD") -> DataFrame:
    """Every key with its lookup: 'direct' if the direct pair's window has
    rows, else 'reverse' (even when empty) for pivot trades; 'cross' with
    the first route whose two legs both have rows, or none, for the rest.
    USD lookups carry their ranges and counts already."""
    j = keys.join(stats, KEY, "left")
    n = {r: F.coalesce(F.col(f"n_{r}"), F.lit(0)) for r in PIVOT_ROLES + CROSS_ROLES}
    pivot_trade = is_pivot_trade(pivot)
    route = (
        F.when(pivot_trade, F.lit(None))
        .when((n["xp"] > 0) & (n["py"] > 0), 1)
        .when((n["xp"] > 0) & (n["yp"] > 0), 2)
        .when((n["px"] > 0) & (n["py"] > 0), 3)
        .when((n["px"] > 0) & (n["yp"] > 0), 4)
        .cast("int")
    )
    direct = n["xy"] > 0
    lookup = F.when(pivot_trade, F.when(direct, "direct").otherwise("reverse")).when(route.isNotNull(), "cross")
    legs = _legs(pivot)
    r = F.col("route")
    leg1 = _case([(r == no, legs[spec[0]]) for no, spec in ROUTES.items()])
    leg2 = _case([(r == no, legs[spec[1]]) for no, spec in ROUTES.items()])
    counted = {k: F.col(f"_n_{k}") for k in n}
    rows1 = _case([(r == no, counted[spec[0]]) for no, spec in ROUTES.items()])
    rows2 = _case([(r == no, counted[spec[1]]) for no, spec in ROUTES.items()])

    def pick(field: str) -> Column:
        return F.when(pivot_trade, F.when(direct, F.col(f"xy_{field}")).otherwise(F.col(f"yx_{field}")))

    with_route = j.select(*KEY, route.alias("route"), lookup.alias("lookup"),
                          *[n[k].alias(f"_n_{k}") for k in n], F.col("v_xy"), F.col("v_yx"),
                          *[pick(f).alias(f) for f in ("bid_max", "bid_min", "ask_max", "ask_min")])
    lk = F.col("lookup")
    found = F.when(lk == "direct", F.col("_n_xy")).when(lk == "reverse", F.col("_n_yx"))
    usable_n = F.when(lk == "direct", F.coalesce("v_xy", F.lit(0))).when(lk == "reverse", F.coalesce("v_yx", F.lit(0)))
    return with_route.select(
        *KEY, "lookup", "route", cross_label(pivot).alias("cross_used"),
        F.when(lk == "direct", legs["xy"]).when(lk == "reverse", legs["yx"]).alias("ccypair_used"),
        F.when(pivot_trade, lk == "reverse").alias("reciprocal"),
        leg1.alias("leg1"), rows1.cast("long").alias("leg1_rows"),
        leg2.alias("leg2"), rows2.cast("long").alias("leg2_rows"),
        found.cast("long").alias("ticks_found"), usable_n.cast("long").alias("ticks_valid"),
        "bid_max", "bid_min", "ask_max", "ask_min",
    )


def cross_slots(routed: DataFrame, quotes: DataFrame, lookback: float = 30, level: int = 1) -> DataFrame:
    """Position-aligned tick pairs of each routed cross key's two legs.

    Each leg's window ticks are numbered from 0 by (time, quote id, venue, bid, ask); the
    i-th ticks of both legs form slot i, for i below the shorter leg's count.  The ticks of
    all pairs in a block of time stand in one row, so both legs are at hand where a key meets
    its block, and only keys and quotes are shuffled.  Output: key, route, ``position``, both
    legs' times and prices, ``valid`` and the cross ``rate_bid`` / ``rate_ask``.
    """
    span = _whole_seconds(lookback)
    t_s = F.unix_seconds("trade_time")
    cand = routed.where(F.col("lookup") == "cross").select(
        *KEY, "route", "leg1", "leg2", F.least("leg1_rows", "leg2_rows").cast("int").alias("_n"), _block(t_s, span).alias("block"))
    # Names of quotes and venues have done their part in the order.
    short = F.transform("seconds", lambda ticks: F.transform(ticks, lambda tick: F.struct(tick["quote_time"], tick["bid"], tick["ask"])))
    market = tick_blocks(quotes, span, level, by=("block",)).select("ccypair", "block", short.alias("seconds")).groupBy("block").agg(
        F.map_from_entries(F.collect_list(F.struct("ccypair", "seconds"))).alias("market"))
    legs = [F.slice(_window(F.try_element_at("market", F.col(leg)), t_s, span), F.lit(1), F.col("_n")).alias(leg) for leg in ("leg1", "leg2")]
    g = cand.join(market, "block").select(*KEY, "route", F.posexplode(F.arrays_zip(*legs)).alias("position", "slot")).select(
        *KEY, "route", "position",
        *[F.col(f"slot.{leg}.{field}").alias(name) for field, names in (("quote_time", ("leg1_time", "leg2_time")), ("bid", ("b1", "b2")), ("ask", ("a1", "a2")))
          for leg, name in zip(("leg1", "leg2"), names)])
    b1, a1, b2, a2 = (F.col(c) for c in ("b1", "a1", "b2", "a2"))
    r = F.col("route")
    valid = usable(b1, a1, b2, a2)
    # Cross formulas evaluated left to right in double, as written:
    # 1: b1*b2, a1*a2; 2: b1/a2, a1/b2; 3: (1/a1)*b2, (1/b1)*a2; 4: (1/a1)/a2, (1/b1)/b2.
    bid = (F.when(r == 1, b1 * b2).when(r == 2, F.try_divide(b1, a2))
           .when(r == 3, invert(a1) * b2).when(r == 4, F.try_divide(invert(a1), a2)))
    ask = (F.when(r == 1, a1 * a2).when(r == 2, F.try_divide(a1, b2))
           .when(r == 3, invert(b1) * a2).when(r == 4, F.try_divide(invert(b1), b2)))
    return g.select("*", valid.alias("valid"), F.when(valid, bid).alias("rate_bid"),
                    F.when(valid, ask).alias("rate_ask"))


def cross_ranges(slots: DataFrame) -> DataFrame:
    """Per routed cross key: usable slots and the extremes of their rates."""
    return slots.groupBy(*KEY).agg(
        F.count_if(F.col("valid")).alias("_valid_slots"),
        F.max("rate_bid").alias("_bid_max"), F.min("rate_bid").alias("_bid_min"),
        F.max("rate_ask").alias("_ask_max"), F.min("rate_ask").alias("_ask_min"),
    )


def _shared(per_key: DataFrame) -> DataFrame:
    """The per-key choice feeds two branches (the result and the cross tick
    join), which Catalyst prunes differently, so their shuffles cannot be
    reused.  With a shared checkpoint folder it is written once there (one
    row per distinct trade key); otherwise each branch computes it."""
    if per_key.sparkSession.sparkContext.getCheckpointDir():
        return per_key.checkpoint(eager=True)
    return per_key


def per_key_rates(trades: DataFrame, quotes: DataFrame, lookback: float = 30, level: int = 1,
                  pivot: str = "USD") -> DataFrame:
    """Lookup choice, counts and rates for every distinct trade key."""
    keys = trade_keys(with_trade_key(trades))
    quotes = quotes_near(keys, quotes, lookback)
    chosen = _shared(choose_lookup(keys, window_stats(keys, quotes, lookback, level, pivot), pivot))
    ranges = cross_ranges(cross_slots(chosen, quotes, lookback, level))
    j = chosen.join(ranges, KEY, "left")
    is_cross = F.col("lookup") == "cross"

    def take(name: str) -> Column:
        return F.when(is_cross, F.col(f"_{name}")).otherwise(F.col(name)).alias(name)

    return j.select(
        *KEY, "lookup", "route", "cross_used", "ccypair_used", "reciprocal",
        "leg1", "leg1_rows", "leg2", "leg2_rows",
        F.when(is_cross, F.least("leg1_rows", "leg2_rows")).otherwise(F.coalesce("ticks_found", F.lit(0)))
        .cast("long").alias("ticks_found"),
        F.when(is_cross, F.coalesce("_valid_slots", F.lit(0))).otherwise(F.coalesce("ticks_valid", F.lit(0)))
        .cast("long").alias("ticks_valid"),
        take("bid_max"), take("bid_min"), take("ask_max"), take("ask_min"),
    )


def cross_label(pivot: str = "USD") -> Column:
    """'EURUSD * USDJPY'-style label of the chosen cross route."""
    legs = _legs(pivot)
    r = F.col("route")
    return _case([
        (r == no, F.concat(F.lit(prefix), legs[l1], F.lit(op), legs[l2]))
        for no, (l1, l2, prefix, op) in ROUTES.items()
    ])


def _salted_key_for_bad_rows(cols: list[str]) -> Column:
    # Rows without a key never match; give them distinct join values so
    # they do not all hash to one partition.
    return F.concat(F.lit("\u0000"), F.xxhash64(*cols).cast("string"))


def enrich_trades(trades: DataFrame, quotes: DataFrame, lookback: float = 30, level: int = 1,
                  pivot: str = "USD") -> DataFrame:
    """Every trade row with bid_max, bid_min, ask_max, ask_min, ccypair_used,
    reciprocal, cross_used and used_bid added.

    ``trades`` needs trade_datetime, buy_sell, from_ccy and to_ccy (other
    columns pass through in order).  ``quotes`` needs timestamp, bids, asks,
    ccypair, quoteId and name.
    """
    return attach_rates(trades, per_key_rates(trades, quotes, lookback, level, pivot), pivot)


def attach_rates(trades: DataFrame, per_key: DataFrame, pivot: str = "USD",
                 carry: tuple[str, ...] = ()) -> DataFrame:
    """Join per-key rates back to the trade rows and derive the flags.

    ``carry`` names extra per-key columns (e.g. ``lookup``, ``ticks_found``)
    to keep next to the eight enrichment columns.
    """
    cols = list(trades.columns)
    keyed = with_trade_key(trades)
    good = has_key()
    keyed = keyed.select(
        *cols,
        F.col("_t").alias("_jt"),
        F.when(good, F.col("_x")).otherwise(_salted_key_for_bad_rows(cols)).alias("_jx"),
        F.col("_y").alias("_jy"),
        good.alias("_good"),
    )
    wanted = ["lookup", "cross_used", "ccypair_used", "reciprocal", "bid_max", "bid_min", "ask_max", "ask_min"]
    pk = per_key.select(
        F.col("trade_time").alias("_jt"), F.col("from_ccy").alias("_jx"), F.col("to_ccy").alias("_jy"),
        *dict.fromkeys(wanted + list(carry)),
    )
    j = keyed.join(pk, ["_jt", "_jx", "_jy"], "left")
    s = side("buy_sell")
    rec = F.col("reciprocal")
    used_bid = F.when(F.col("lookup").isin("direct", "reverse"), F.when(s == "buy", rec).when(s == "sell", ~rec))
    return j.select(
        *cols,
        "bid_max", "bid_min", "ask_max", "ask_min",
        "ccypair_used",
        F.when(F.col("_good"), rec).otherwise(F.lit(False)).alias("reciprocal"),
        "cross_used",
        used_bid.alias("used_bid"),
        *[F.col(c).alias(f"_{c}") for c in carry],
        F.col("_good"),
    ).drop(*([] if carry else ["_good"]))


def _lookups(trades: DataFrame, quotes: DataFrame, lookback: float, level: int, pivot: str, wanted: Column) -> DataFrame:
    """The lookup of each distinct key that is wanted, without pricing crosses."""
    keys = trade_keys(with_trade_key(trades)).where(wanted)
    quotes = quotes_near(keys, quotes, lookback)
    return choose_lookup(keys, window_stats(keys, quotes, lookback, level, pivot), pivot)


def usd_rate_range(trades: DataFrame, quotes: DataFrame, lookback: float = 30, level: int = 1,
                   pivot: str = "USD") -> DataFrame:
    """Per distinct pivot-trade key: the pair used, whether it was inverted,
    and the range of its valid ticks."""
    return _lookups(trades, quotes, lookback, level, pivot, is_pivot_trade(pivot)).select(
        *KEY, "ccypair_used", "reciprocal", "bid_max", "bid_min", "ask_max", "ask_min"
    )


def resolve_cross_route(trades: DataFrame, quotes: DataFrame, lookback: float = 30, level: int = 1,
                        pivot: str = "USD") -> DataFrame:
    """Per distinct cross-trade key: the first route with rows on both legs."""
    return _lookups(trades, quotes, lookback, level, pivot, ~is_pivot_trade(pivot)).select(*KEY, "route", "cross_used", "leg1_rows", "leg2_rows")


def cross_rate_range(trades: DataFrame, quotes: DataFrame, lookback: float = 30, level: int = 1,
                     pivot: str = "USD") -> DataFrame:
    """Per routed cross-trade key: extremes of the per-pair cross rates."""
    pk = per_key_rates(trades, quotes, lookback, level, pivot)
    return pk.where(F.col("lookup") == "cross").select(
        *KEY, "cross_used", "bid_max", "bid_min", "ask_max", "ask_min"
    )


def cross_tick_rates(trades: DataFrame, quotes: DataFrame, lookback: float = 30, level: int = 1,
                     pivot: str = "USD") -> DataFrame:
    """Every position-aligned pair of leg ticks of each routed cross key."""
    keys = trade_keys(with_trade_key(trades)).where(~is_pivot_trade(pivot))
    quotes = quotes_near(keys, quotes, lookback)
    chosen = choose_lookup(keys, window_stats(keys, quotes, lookback, level, pivot), pivot)
    slots = cross_slots(chosen, quotes, lookback, level)
    return slots.select(
        *KEY, "position", "leg1_time", "leg2_time", "b1", "a1", "b2", "a2", "valid",
        F.col("rate_bid").alias("cross_bid"), F.col("rate_ask").alias("cross_ask"),
    )


def coverage_counts(trades: DataFrame, quotes: DataFrame, lookback: float = 30, level: int = 1,
                    pivot: str = "USD") -> DataFrame:
    """Per distinct trade key: ticks the chosen lookup found and how many were usable."""
    pk = per_key_rates(trades, quotes, lookback, level, pivot)
    return pk.select(
        *KEY,
        F.when(is_pivot_trade(pivot), F.lit("usd")).otherwise(F.lit("cross")).alias("kind"),
        "ticks_found", "ticks_valid",
    )


# Outcome labels of an enrichment run, in report order.
OUTCOMES = [
    "bad_input", "usd_direct", "usd_reverse", "usd_none",
    "cross_route_1", "cross_route_2", "cross_route_3", "cross_route_4", "cross_none",
]


def enrichment_summary(trades: DataFrame, quotes: DataFrame, lookback: float = 30, level: int = 1,
                       pivot: str = "USD") -> DataFrame:
    """Trades and priced trades per outcome, all outcomes present.

    Trades are first counted per key (partially aggregated), so only one row
    per distinct key meets the per-key rates.
    """
    keyed = with_trade_key(trades)
    counts = keyed.groupBy(
        F.col("_t").alias("trade_time"), F.col("_x").alias("from_ccy"), F.col("_y").alias("to_ccy")
    ).agg(F.count(F.lit(1)).alias("_n"))
    pk = per_key_rates(trades, quotes, lookback, level, pivot)
    full = F.col("trade_time").isNotNull() & F.col("from_ccy").isNotNull() & F.col("to_ccy").isNotNull()
    bad = counts.where(~full).select(F.lit("bad_input").alias("outcome"), "_n", F.lit(False).alias("_priced"))
    good = counts.where(full).join(pk, KEY, "left").select(
        outcome().alias("outcome"), "_n", F.col("bid_min").isNotNull().alias("_priced")
    )
    per = bad.unionByName(good).groupBy("outcome").agg(
        F.sum("_n").alias("trades"), F.sum(F.when(F.col("_priced"), F.col("_n")).otherwise(0)).alias("priced")
    )
    # All outcomes, made in place as a nine-row table.
    labels = per.sparkSession.range(1).select(F.explode(F.array(*[F.lit(o) for o in OUTCOMES])).alias("outcome"))
    return labels.join(per, "outcome", "left").select(
        "outcome",
        F.coalesce("trades", F.lit(0)).cast("long").alias("trades"),
        F.coalesce("priced", F.lit(0)).cast("long").alias("priced"),
    )


def unpriced_trades(trades: DataFrame, quotes: DataFrame, lookback: float = 30, level: int = 1,
                    pivot: str = "USD") -> DataFrame:
    """Trade rows that got no price, with the reason."""
    cols = list(trades.columns)
    pk = per_key_rates(trades, quotes, lookback, level, pivot)
    e = attach_rates(trades, pk, pivot, carry=("lookup", "ticks_found"))
    reason = (
        F.when(~F.col("_good"), "bad_input")
        .when((F.col("_lookup") == "reverse") & (F.col("_ticks_found") == 0), "no_quotes")
        .when(F.col("_lookup").isNull(), "no_route")
        .otherwise("invalid_ticks")
    )
    return e.where(F.col("bid_min").isNull()).select(*cols, reason.alias("reason"))


def trade_rate_check(enriched: DataFrame) -> DataFrame:
    """Place each priced trade's stated rate below, inside or above the
    market range found before it."""
    from tradelens.functions.text import plain_decimal_to_double

    rate = plain_decimal_to_double("exchange_rate")
    base = [c for c in enriched.columns if c not in ENRICH_COLUMNS]
    rows = enriched.where(F.col("bid_min").isNotNull() & rate.isNotNull())
    pos = (
        F.when(F.col("rate") < F.col("bid_min"), "below")
        .when(F.col("rate") > F.col("ask_max"), "above")
        .otherwise("inside")
    )
    return rows.select(*base, "bid_min", "ask_max", rate.alias("rate")).withColumn("position", pos)


def trade_file_summary(enriched: DataFrame) -> DataFrame:
    """Per statement file: trades, bad input, lookups by kind and priced rows."""
    from tradelens.functions.times import parse_trade_time

    bad_input = (
        parse_trade_time("trade_datetime").isNull() | F.col("from_ccy").isNull() | F.col("to_ccy").isNull()
    )
    return enriched.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("trades"),
        F.count_if(bad_input).alias("bad_input"),
        F.count_if(F.col("ccypair_used").isNotNull() & ~F.col("reciprocal")).alias("direct"),
        F.count_if(F.col("ccypair_used").isNotNull() & F.col("reciprocal")).alias("reverse"),
        F.count_if(F.col("cross_used").isNotNull()).alias("cross"),
        F.count_if(F.col("bid_min").isNotNull()).alias("priced"),
    )


def outcome() -> Column:
    """Outcome label of an enriched per-key row (see enrichment_summary)."""
    lk = F.col("lookup")
    return (
        F.when(lk == "direct", "usd_direct")
        .when((lk == "reverse") & (F.col("ticks_found") > 0), "usd_reverse")
        .when(lk == "reverse", "usd_none")
        .when(lk == "cross", F.concat(F.lit("cross_route_"), F.col("route").cast("string")))
        .otherwise("cross_none")
    )
