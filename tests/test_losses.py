"""Rows and cells that must not get lost between sources, operators and files."""

from __future__ import annotations

import datetime as dt


from tradelens.operators import enrich, tables, trades
from tradelens.operators import documents as doc_ops
from tradelens.streaming import jobs

QUOTES = "timestamp timestamp, date date, bids array<double>, asks array<double>, qtys array<double>, ccypair string, quoteId string, name string"


def _trade(account: str, delivery: int, file: str = "s1"):
    return (file, "21/07/25 10:00:00", "Buy", "EUR", "USD", account, delivery)


TRADES = "source_file string, trade_datetime string, buy_sell string, from_ccy string, to_ccy string, account string, delivery_id int"


def test_latest_delivery_keeps_all_its_files_and_batches(spark, tmp_path):
    # Made-up deliveries: a draft and a final version at once, the final one in two
    # files, and its last rows in a later micro-batch.
    quotes = spark.createDataFrame([], QUOTES)
    inbox, out, checkpoint = (str(tmp_path / name) for name in ("inbox", "out", "checkpoint"))

    def deliver(*rows):
        spark.createDataFrame(rows, TRADES).coalesce(1).write.mode("append").parquet(inbox)

    def run():
        stream = spark.readStream.schema(TRADES).parquet(inbox)
        jobs.enrich_delivery_stream(stream, quotes, out, checkpoint).awaitTermination()

    deliver(_trade("draft", 1), _trade("draft", 1))
    deliver(_trade("a", 2))
    deliver(_trade("b", 2), _trade("other", 1, "s2"))
    run()
    deliver(_trade("c", 2))
    run()
    found = jobs.read_current(spark, out, ["source_file", "account"]).collect()
    assert sorted(map(tuple, found)) == [("s1", "a"), ("s1", "b"), ("s1", "c"), ("s2", "other")]


def test_csv_columns_are_matched_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("From CCY,To CCY\nEUR,USD\n")
    (tmp_path / "b.csv").write_text("To CCY,From CCY,Fee\nJPY,GBP,1\n")
    found = trades.read_trades_csv(spark, str(tmp_path)).select("from_ccy", "to_ccy", "fee").collect()
    assert sorted(map(tuple, found), key=str) == [("EUR", "USD", None), ("GBP", "JPY", "1")]


def test_two_names_for_one_column():
    assert trades.canonical_names(["TradeDateTime", " trade_datetime ", "Note", "note"]) == [
        "trade_datetime", "trade_datetime_2", "note", "note_2"]


def test_cells_after_the_ninth_are_written(spark, tmp_path):
    table = spark.createDataFrame([("x", ["fee", "a,b"])], "account string, extra array<string>")
    tables.write_trade_table(table, str(tmp_path / "out"))
    assert trades.read_written_csv(spark, str(tmp_path / "out")).first()["extra"] == 'fee,"a,b"'


def test_counter_amount_rounds_once(spark):
    row = spark.createDataFrame([("Buy", "1.00", "0.00", "0.0049999999")], "buy_sell string, from_amt string, to_amt string, exchange_rate string")
    assert str(trades.counter_amount(row).first()["expected"]) == "0.00"


def test_document_without_bytes_is_an_error_of_every_decoder(spark):
    docs = spark.createDataFrame([("a", None)], "doc_id string, content binary")
    found = doc_ops.extract_pages(docs, [("utf8", doc_ops.utf8_pages), ("latin1", doc_ops.latin1_pages)]).collect()
    assert [(r.backend, r.page, r.error) for r in found] == [("utf8", None, "ValueError: no content"), ("latin1", None, "ValueError: no content")]


def test_quote_scan_is_limited_to_the_trades(spark, tmp_path):
    at = dt.datetime(2025, 7, 21, 10, 0, tzinfo=dt.timezone.utc)
    spark.createDataFrame([(at, at.date(), [1.0, 1.1], [1.0, 1.2], [1.0, 1.0], "EURUSD", "Q1", "v")], QUOTES).write.parquet(str(tmp_path / "q"))
    some = spark.createDataFrame([_trade("a", 1)], TRADES)
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")  # else the plan shows the start only
    plan = enrich.usd_rate_range(some, spark.read.parquet(str(tmp_path / "q")))._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(timestamp,2025-07-21" in plan and "LessThan(timestamp,2025-07-21" in plan


def test_text_is_lowered_once_for_all_keywords(spark):
    from tradelens.operators import screening

    texts = spark.createDataFrame([("a.pdf", "Blood and URINE"), ("b.pdf", "none")], "doc_id string, text string")
    found = screening.screen_documents(texts)
    assert [(r.doc_id, r.keywords) for r in found.collect()] == [("a.pdf", ["urine", "blood"])]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("lower(") == 1
