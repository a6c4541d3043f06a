"""Streaming jobs replay a micro-batch after a crash between writing its
rows and committing it, and still hold every input row exactly once."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from tradelens.operators import enrich, trades as trade_ops, users as user_ops
from tradelens.streaming import jobs


def _bag(df):
    return Counter(r[0] for r in df.select(F.to_json(F.struct(*df.columns))).collect())


def _forget_last_commit(checkpoint: str) -> None:
    """Act as if the job stopped after its last write but before the commit."""
    commits = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def test_enrichment_stream_replay(spark, sf_small, tmp_path):
    trades = trade_ops.normalize_columns(spark.read.parquet(os.path.join(sf_small, "fx_trades.parquet")))
    quotes = spark.read.parquet(os.path.join(sf_small, "fx_quotes.parquet"))
    inbox, out, ckpt = (str(tmp_path / n) for n in ("inbox", "out", "ckpt"))
    halves = trades.randomSplit([0.5, 0.5], seed=7)
    halves[0].write.parquet(inbox)

    def run():
        stream = spark.readStream.schema(trades.schema).parquet(inbox)
        jobs.enrich_trade_stream(stream, quotes, out, ckpt).awaitTermination()

    run()
    halves[1].write.mode("append").parquet(inbox)
    run()
    _forget_last_commit(ckpt)
    run()
    got = jobs.read_enriched(spark, out, trades.columns + enrich.ENRICH_COLUMNS)
    assert _bag(got) == _bag(enrich.enrich_trades(trades, quotes))


def test_user_stream_replay(spark, sf_small, tmp_path):
    import datetime as dt

    requests = spark.read.parquet(os.path.join(sf_small, "user_requests.parquet"))
    register = spark.read.parquet(os.path.join(sf_small, "app_users.parquet"))
    now = dt.datetime(2025, 8, 1, tzinfo=dt.timezone.utc)
    inbox, out, ckpt = (str(tmp_path / n) for n in ("inbox", "out", "ckpt"))
    split = requests.agg(F.percentile_approx("request_no", 0.5)).first()[0]
    requests.where(F.col("request_no") <= split).write.parquet(inbox)

    def run():
        stream = spark.readStream.schema(requests.schema).parquet(inbox)
        jobs.insert_user_stream(stream, register, out, ckpt, now).awaitTermination()

    run()
    requests.where(F.col("request_no") > split).write.mode("append").parquet(inbox)
    run()
    _forget_last_commit(ckpt)
    run()
    got = jobs.read_register(spark, register, out)
    assert _bag(got) == _bag(user_ops.insert_users(register, requests, now))
