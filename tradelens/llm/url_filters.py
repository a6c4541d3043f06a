"""Dated URL block lists, applied as they stood when a page was fetched.

A list arrives as dated entries that add or remove a rule.  They become intervals in
which the rule held, and every capture is joined to the intervals of its own address
that cover its fetch time.  Everything is a built-in expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rule_intervals(entries: DataFrame) -> DataFrame:
    """``rule``, ``since`` and ``until`` (exclusive; null while the rule holds) from entries
    with ``rule``, ``action`` (``add`` or ``remove``) and ``listed_at``.

    Rules are lower case.  Of entries with the same rule and time, a removal counts last.
    Entries without rule or time, or with another action, are ignored.
    """
    known = entries.select(F.lower(F.trim("rule")).alias("rule"), "action", F.col("listed_at").alias("since")).where(
        "rule IS NOT NULL AND since IS NOT NULL AND action IN ('add', 'remove')")
    at_once = known.groupBy("rule", "since").agg(F.max("action").alias("action"))
    # A rule has as many rows as there were list releases that changed it.
    later = F.lead("since").over(Window.partitionBy("rule").orderBy("since"))
    return at_once.withColumn("until", later).where("action = 'add'").select("rule", "since", "until")


def url_rules(url: Column, depths: list[int]) -> Column:
    """All rules that can match a URL: its host, each parent domain, and the host with the first
    segments of its path, as many as each of ``depths`` says, in lower case.  Scheme, user, port, query and fragment do not count;
    a text that is no URL with a host has no rules."""
    address = F.lower(F.trim(url))
    host = F.regexp_extract(address, r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1)
    path = F.regexp_extract(address, r"^[a-z][a-z0-9+.-]*://[^/?#]*([^?#]*)", 1)
    names = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(names) - 1)),
                          lambda i: F.array_join(F.slice(names, i, F.size(names)), "."))
    parts = F.array_remove(F.split(path, "/"), "")
    reached = F.filter(F.array(*[F.lit(d) for d in depths]).cast("array<int>"), lambda d: d <= F.size(parts))
    paths = F.transform(reached, lambda d: F.concat_ws("/", host, F.array_join(F.slice(parts, 1, d), "/")))
    return F.when(F.length(host) > 0, F.concat(domains, paths)).otherwise(F.array().cast("array<string>"))


def filter_captures(captures: DataFrame, entries: DataFrame, id_col: str = "page_id", url_col: str = "url",
                    time_col: str = "fetched_at") -> DataFrame:
    """Judge every capture by the rules that held when it was fetched.

    Returns one row per capture: the id, the URL, ``fetched_at``, ``blocked``, ``rule`` (the
    longest that held; of equally long ones the first by name) and ``listed_since``.  A capture
    without URL or time matches no rule.  Other columns are ignored.
    """
    rows = captures.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(time_col).alias("fetched_at"))
    # The answer depends on URL and time alone, so repeated captures are looked up once.
    asked = rows.where("url IS NOT NULL AND fetched_at IS NOT NULL").select("url", "fetched_at").distinct()
    intervals = rule_intervals(entries)
    # One number for each depth of path in the list, however many rules have it.
    depth = F.size(F.split("rule", "/")) - 1
    depths = sorted(row["depth"] for row in intervals.select(depth.alias("depth")).where("depth > 0").distinct().collect())
    rules = asked.select("url", "fetched_at", F.explode(url_rules(F.col("url"), depths)).alias("rule"))
    held = rules.join(intervals, "rule").where("since <= fetched_at AND (until IS NULL OR fetched_at < until)")
    best = held.groupBy("url", "fetched_at").agg(
        F.min(F.struct((-F.length("rule")).alias("order"), "rule", "since")).alias("best"))
    return rows.join(best, ["url", "fetched_at"], "left").select(
        F.col("id").alias(id_col), F.col("url").alias(url_col), F.col("fetched_at").alias(time_col),
        F.col("best").isNotNull().alias("blocked"), F.col("best.rule").alias("rule"), F.col("best.since").alias("listed_since"))
