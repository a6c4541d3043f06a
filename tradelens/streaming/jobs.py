"""Streaming versions of the batch jobs, built on Structured Streaming.

Each job reads a streaming DataFrame (any file or message source the user
sets up), runs the batch operator on every micro-batch with
``foreachBatch`` and writes the batch's rows to a table partitioned by
``batch_id`` with dynamic partition overwrite.  That makes every write
idempotent: after a stop, Spark replays the uncommitted micro-batch with
the same id and the same input, and the replay replaces exactly the rows
the failed attempt may have left.  Spark's commit protocol stages files
until a write commits, so readers never see a partial batch.  Progress is
kept in the query's checkpoint folder, which must be shared by the cluster.

The ``read_*`` functions return the current state of an output table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradelens.operators import enrich, screening, tables, users
from tradelens.operators import documents as doc_ops
from tradelens.operators.quotes import QUOTE_COLUMNS, month_key
from tradelens.operators.trades import TRADE_FIELDS

BATCH = "batch_id"


def _write_batch(df: DataFrame, batch_id: int, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Replace the rows of micro-batch ``batch_id`` under ``path``."""
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH, *partition_by)
        .parquet(path)
    )


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool,
           processing_time: str | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except Exception as exc:  # nothing written yet
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise


# Enriched trades ------------------------------------------------------------

def enrich_trade_stream(trades: DataFrame, quotes: DataFrame, out: str, checkpoint: str,
                        lookback: float = 30, level: int = 1, pivot: str = "USD",
                        available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Enrich trades as they arrive and append them to the table at ``out``.

    ``quotes`` is a table whose windows before each arriving trade are
    complete; each micro-batch is enriched against it as a batch job.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(enrich.enrich_trades(batch, quotes, lookback, level, pivot), batch_id, out)

    return _start(trades, handle, checkpoint, available_now, processing_time)


def read_enriched(spark: SparkSession, out: str, columns: list[str]) -> DataFrame:
    """The enriched trade table written by ``enrich_trade_stream``."""
    return spark.read.parquet(out).select(*columns)


# Re-delivered statement files -----------------------------------------------

def enrich_delivery_stream(deliveries: DataFrame, quotes: DataFrame, out: str, checkpoint: str,
                           lookback: float = 30, level: int = 1, pivot: str = "USD",
                           available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Keep an enriched trade table current as statement files arrive.

    ``deliveries`` is a stream of trade rows with a ``delivery_id`` that grows
    from one delivery to the next.  A delivery may come in several files and
    micro-batches.  A statement (``source_file``) delivered again replaces all
    rows of its earlier deliveries: ``read_current`` shows the latest only.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(enrich.enrich_trades(batch, quotes, lookback, level, pivot), batch_id, f"{out}/rows")

    return _start(deliveries, handle, checkpoint, available_now, processing_time)


def processed_deliveries(spark: SparkSession, out: str) -> DataFrame:
    """The trades that each delivery brought for each statement."""
    return spark.read.parquet(f"{out}/rows").groupBy("source_file", "delivery_id").agg(F.count(F.lit(1)).alias("trades"))


def read_current(spark: SparkSession, out: str, columns: list[str]) -> DataFrame:
    """Per statement, the enriched rows of its latest delivery."""
    latest = processed_deliveries(spark, out).groupBy("source_file").agg(F.max("delivery_id").alias("delivery_id"))
    return spark.read.parquet(f"{out}/rows").join(latest, ["source_file", "delivery_id"], "left_semi").select(*columns)


# Quote store ------------------------------------------------------------------

def ingest_quote_stream(quotes: DataFrame, store: str, checkpoint: str,
                        available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Load quote snapshots into the month-partitioned store as they arrive.

    Each micro-batch lands in ``store/batch_id=<n>/yyyymm=<month>/``, files
    sorted by ccypair then timestamp; nothing is dropped for lateness.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.select(*QUOTE_COLUMNS, month_key("date").alias("yyyymm"))
        ordered = keyed.repartitionByRange("yyyymm", "ccypair", "timestamp").sortWithinPartitions(
            "yyyymm", "ccypair", "timestamp"
        )
        _write_batch(ordered, batch_id, store, ("yyyymm",))

    return _start(quotes, handle, checkpoint, available_now, processing_time)


def read_streamed_quotes(spark: SparkSession, store: str) -> DataFrame:
    """The streamed quote store: the eight quote columns plus ``yyyymm``."""
    return spark.read.parquet(store).select(*QUOTE_COLUMNS, F.col("yyyymm").cast("int"))


# Statement tables -------------------------------------------------------------

HEADER_SCHEMA = (
    "_hpos struct<doc_id:string,page:int,table_no:int,row_no:int>, _hnorm array<string>"
)


def statement_trade_stream(cells: DataFrame, out: str, checkpoint: str,
                           available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Turn extracted statement rows into trade rows as documents arrive.

    Documents arrive whole and in doc_id order.  The header (first
    non-blank row of the stream) is kept as one-row state in
    ``out/header``, written before the micro-batch that found it, so a
    replay uses the same header.
    """
    spark = cells.sparkSession
    header_path = f"{out}/header"

    def handle(batch: DataFrame, batch_id: int) -> None:
        known = _read_or_empty(spark, header_path, HEADER_SCHEMA)
        if known.isEmpty():
            found = tables.header_row(batch.select(*tables.POSITION, "cells"))
            if not found.isEmpty():
                found.coalesce(1).write.mode("overwrite").parquet(header_path)
            known = _read_or_empty(spark, header_path, HEADER_SCHEMA)
        trades = tables.statements_to_trades(batch, extra=True, header=known)
        _write_batch(trades, batch_id, f"{out}/trades")

    return _start(cells, handle, checkpoint, available_now, processing_time)


def read_statement_trades(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/trades").select(*tables.POSITION, *TRADE_FIELDS, "extra")


# Document screening -----------------------------------------------------------

def screen_document_stream(files: DataFrame, pages: DataFrame, out: str, checkpoint: str,
                           backend: str = "beta", keywords: list[str] = screening.MEDICAL_KEYWORDS,
                           available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Screen newly arrived documents and append their match-log lines.

    ``pages`` (page text per extractor) holds a document's rows by the
    time it arrives; only the arriving documents' pages are read.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.select("doc_id")
        their_pages = pages.join(arrived, "doc_id", "left_semi")
        texts = doc_ops.document_text(arrived, their_pages, backend)
        _write_batch(screening.screen_documents(texts, keywords), batch_id, out)

    return _start(files, handle, checkpoint, available_now, processing_time)


def read_match_log(spark: SparkSession, out: str) -> DataFrame:
    log = _read_or_empty(spark, out, "doc_id string, keywords array<string>, line string")
    return log.select("doc_id", "keywords", "line")


# User register ----------------------------------------------------------------

USER_SCHEMA = "id long, full_name string, email string, created_at timestamp, batch_id long"

def insert_user_stream(requests: DataFrame, register: DataFrame, out: str, checkpoint: str,
                       now: dt.datetime, available_now: bool = True,
                       processing_time: str | None = None) -> StreamingQuery:
    """Apply sign-up requests to the register as they arrive (in request_no
    order).  Accepted users of micro-batch n go to ``out/added`` under
    ``batch_id=n``; each batch is checked against the starting register plus
    the users added by earlier batches, so a replay decides the same way.
    New ids are the starting register's highest id + request_no."""
    spark = requests.sparkSession
    added_path = f"{out}/added"

    def handle(batch: DataFrame, batch_id: int) -> None:
        earlier = _read_or_empty(spark, added_path, USER_SCHEMA).where(F.col(BATCH) < batch_id)
        current = register.select(*users.USER_COLUMNS).unionByName(earlier.select(*users.USER_COLUMNS))
        _write_batch(users.new_user_rows(batch, current, register, now), batch_id, added_path)

    return _start(requests, handle, checkpoint, available_now, processing_time)


def read_register(spark: SparkSession, register: DataFrame, out: str) -> DataFrame:
    """The starting register plus every user added by the stream."""
    added = _read_or_empty(spark, f"{out}/added", USER_SCHEMA).select(*users.USER_COLUMNS)
    return register.select(*users.USER_COLUMNS).unionByName(added)
