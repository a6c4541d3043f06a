"""Plan checks: the enrichment runs as joins and aggregates in the JVM
(no nested-loop or cartesian join, no Python UDF), lookups reach the
Parquet scan, and the quote store prunes month folders."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tradelens.operators import enrich
from tradelens.operators import quotes as quote_ops
from tradelens.plans import fx, statements


def _plan(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_enrichment_plans_no_nested_loop_and_no_python(spark, sf_small):
    for job in (fx.enrich_trades, fx.cross_tick_rates, fx.lookback_ticks, statements.statement_run):
        plan = _plan(job(spark, sf_small))
        for banned in ("NestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
            assert banned not in plan, (job.__name__, banned)


def test_ticks_of_windows_are_not_shuffled(spark, sf_small):
    for job in (fx.lookback_ticks, fx.cross_tick_rates):
        made = _plan(job(spark, sf_small)).split("Join")[0]  # the steps after keys have met their ticks
        assert "Generate posexplode" in made and "Exchange" not in made and "Sort" not in made, job.__name__


def test_quotes_are_shuffled_once_to_gather_their_ticks(spark, sf_small):
    quotes = spark.read.parquet(os.path.join(sf_small, "fx_quotes.parquet"))
    by_pair = enrich.tick_blocks(quotes, 30)
    by_time = enrich.tick_blocks(quotes, 30, by=("block",)).groupBy("block").agg(F.collect_list("ccypair"))
    for blocks in (by_pair, by_time):
        assert _plan(blocks).count("Exchange") == 1


def test_pair_and_time_filters_reach_the_scan(spark, sf_small):
    quotes = spark.read.parquet(os.path.join(sf_small, "fx_quotes.parquet"))
    utc = dt.timezone.utc
    df = quote_ops.range_rows(quotes, "EURUSD", dt.datetime(2025, 7, 21, 0, 5, tzinfo=utc),
                              dt.datetime(2025, 7, 21, 0, 25, tzinfo=utc))
    plan = _plan(df)
    assert "EqualTo(ccypair,EURUSD)" in plan
    assert "GreaterThanOrEqual(timestamp" in plan and "LessThan(timestamp" in plan
    assert "ReadSchema: struct<timestamp:timestamp,bids:array<double>,asks:array<double>,ccypair:string" in plan


def test_store_prunes_months_and_reads_few_columns(spark, sf_small, scratch):
    store = os.path.join(scratch, "plan-store")
    quotes = spark.read.parquet(os.path.join(sf_small, "fx_quotes.parquet"))
    quote_ops.write_quotes(quotes, store, mode="overwrite")
    back = quote_ops.read_quotes(spark, store).where((F.col("yyyymm") == 202507) & (F.col("ccypair") == "USDJPY"))
    plan = _plan(back.select("timestamp", "bids"))
    assert "PartitionFilters: [isnotnull(yyyymm" in plan and "= 202507" in plan
    assert "ReadSchema: struct<timestamp:timestamp,bids:array<double>,ccypair:string>" in plan


def test_store_append_replace_and_file_order(spark, sf_small, tmp_path):
    quotes = spark.read.parquet(os.path.join(sf_small, "fx_quotes.parquet"))
    store = str(tmp_path / "store")
    quote_ops.write_quotes(quotes, store, mode="overwrite")
    quote_ops.write_quotes(quotes, store, mode="append")
    assert quote_ops.read_quotes(spark, store).count() == 2 * quotes.count()
    quote_ops.write_quotes(quotes, store, mode="overwrite")
    back = quote_ops.read_quotes(spark, store)
    as_json = F.to_json(F.struct(*quote_ops.QUOTE_COLUMNS))
    assert sorted(r[0] for r in back.select(as_json).collect()) == sorted(r[0] for r in quotes.select(as_json).collect())
    # Within every file, rows are sorted by pair, then time.
    for f in [r.f for r in back.select(F.input_file_name().alias("f")).distinct().collect()]:
        keys = [(r.ccypair, r.timestamp) for r in spark.read.parquet(f).select("ccypair", "timestamp").collect()]
        assert keys == sorted(keys)
