"""The quote store: replaced as a whole, and searched by time without opening every file."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tradelens.operators import quotes as quote_ops

UTC = dt.timezone.utc
DAY = dt.datetime(2025, 7, 21, tzinfo=UTC)


def _quotes(spark, *hours, date=DAY.date()):
    rows = [(DAY + dt.timedelta(hours=h), date, [1.0, 1.1], [1.2, 1.3], [1.0, 1.0], "EURUSD", f"Q{h}", "v") for h in hours]
    return spark.createDataFrame(rows, quote_ops.QUOTE_SCHEMA).coalesce(1)


def _ids(df):
    return sorted(r.quoteId for r in df.collect())


def test_a_failed_replacement_keeps_the_store(spark, tmp_path):
    store = str(tmp_path / "quote store")
    quote_ops.write_quotes(_quotes(spark, 1, 2), store, "overwrite")
    broken = _quotes(spark, 3).withColumn("name", F.raise_error(F.lit("made-up failure")).cast("string"))
    with pytest.raises(Exception, match="made-up failure"):
        quote_ops.write_quotes(broken, store, "overwrite")
    assert _ids(quote_ops.read_quotes(spark, store)) == ["Q1", "Q2"]
    # A store may be replaced by a part of itself.
    quote_ops.write_quotes(quote_ops.read_quotes(spark, store).where("quoteId = 'Q2'"), store, "overwrite")
    assert _ids(quote_ops.read_quotes(spark, store)) == ["Q2"]
    with pytest.raises(ValueError):
        quote_ops.write_quotes(broken, store, "replace")


def test_a_time_range_opens_only_files_that_reach_into_it(spark, tmp_path):
    store = str(tmp_path / "quote store")
    quote_ops.write_quotes(_quotes(spark, 1, 2), store, "overwrite")
    quote_ops.write_quotes(_quotes(spark, 5, 6), store)
    quote_ops.write_quotes(_quotes(spark, 2, date=dt.date(2031, 1, 1)), store)  # filed under a wrong date

    def between(start, end):
        found = quote_ops.read_quotes_between(spark, store, DAY + dt.timedelta(hours=start), DAY + dt.timedelta(hours=end))
        return _ids(found), len(found.inputFiles())

    assert between(2, 5)[0] == ["Q2", "Q2"]  # nothing noted yet: all files are opened
    every_file = len(quote_ops.read_quotes(spark, store).inputFiles())
    for _ in range(2):  # a second run finds nothing new
        quote_ops.list_quote_times(spark, store)
    found, opened = between(2, 5)
    assert found == ["Q2", "Q2"] and opened < every_file
    assert between(8, 9)[0] == []
    quote_ops.write_quotes(_quotes(spark, 8), store)  # not noted yet, and found all the same
    assert between(8, 9) == (["Q8"], 1)


def test_quotes_from_a_view_and_from_json(spark, tmp_path):
    quotes = _quotes(spark, 1).withColumn("extra", F.lit(1))
    quotes.createOrReplaceTempView("venue_quotes")
    assert quote_ops.load_quotes(spark, "venue_quotes", "table").collect() == quotes.drop("extra").collect()
    quotes.write.json(str(tmp_path / "json"))
    read = quote_ops.load_quotes(spark, str(tmp_path / "json"), "json", multiLine="false", **{"inferTimestamp": "true"})
    assert read.columns == quote_ops.QUOTE_COLUMNS
