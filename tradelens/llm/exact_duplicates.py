"""Exact deduplication of a growing corpus with durable keyed state.

A stream of text digests updates one state entry for each distinct text.  It holds
the digest, the id of the document that stays, the place of its content and the
number of copies.  The state lives on disk (RocksDB, saved to the checkpoint folder)
and never expires, so a copy is found however long after the original it arrives.
Where a digest was seen before, the texts themselves are compared.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradelens.session import new_run_dir

STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Each partition's store would reserve several MB of disk, even for a few texts.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # All stores of an executor share this much memory; the rest of the state stays on disk.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
}


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def digests(docs: DataFrame, id_col: str, text_col: str, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """The id, text digest and source file of each row; a null text counts as empty."""
    return docs.select(F.col(id_col).cast("long").alias("id"), digest(F.coalesce(text_col, F.lit(""))).alias("digest"),
                       F.input_file_name().alias("file"))


def track_texts(arriving: DataFrame, checkpoint: str) -> StreamingQuery:
    """Add a stream of ``digests`` rows to the state kept in ``checkpoint``.

    Handles everything that has arrived, then stops; started again with the same
    checkpoint, it goes on from there.
    """
    spark = arriving.sparkSession
    texts = arriving.groupBy("digest").agg(F.max(F.struct("id", "file")).alias("stays"), F.count("*").alias("copies"))
    before = {name: spark.conf.get(name, None) for name in STATE_CONF}
    for name, value in STATE_CONF.items():
        spark.conf.set(name, value)
    try:
        return texts.writeStream.outputMode("update").format("noop").option("checkpointLocation", checkpoint).trigger(
            availableNow=True).start()
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def tracked_texts(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The state: ``digest``, ``keep_id``, ``keep_file`` and ``copies`` of each text."""
    state = spark.read.format("statestore").load(checkpoint)
    stays, copies = (F.col("value")[name] for name in state.schema["value"].dataType.names)
    return state.select(F.col("key")["digest"].alias("digest"), stays["id"].alias("keep_id"),
                        stays["file"].alias("keep_file"), copies.alias("copies"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Find equal texts and keep the row with the largest id of each.

    Returns one row per input row: the id, ``keep_id`` (the id of the row that stays),
    ``keep_file`` (where its content was read), ``group_size``, ``kept`` and ``digest``.

    A null text is equal to an empty one.  Null ids count as the smallest.  Of rows that
    repeat both id and text, one is kept.  Other columns are ignored.
    """
    spark = docs.sparkSession
    run = new_run_dir(spark, "exact_duplicates")
    digests(docs, id_col, text_col, digest).write.parquet(f"{run}/digests")
    rows = spark.read.parquet(f"{run}/digests")
    track_texts(spark.readStream.schema(rows.schema).parquet(f"{run}/digests"), f"{run}/state").awaitTermination()
    texts = tracked_texts(spark, f"{run}/state")

    clashes = _clashes(docs, texts, id_col, text_col, digest).checkpoint()
    lost = clashes.groupBy("digest").agg(F.count("*").alias("lost"))
    others = clashes.groupBy("digest", "other").agg(F.max("id").alias("other_id"), F.count("*").alias("other_size"))
    clashing = clashes.select("id", "digest", "other").distinct().join(others, ["digest", "other"])

    found = rows.select("id", "digest").join(texts, "digest").join(lost, "digest", "left")
    same = (found["digest"] == clashing["digest"]) & found["id"].eqNullSafe(clashing["id"])
    found = found.join(clashing, same, "left").select(
        found["id"], found["digest"], "keep_file", F.when(F.col("other").isNull(), F.col("keep_id")).otherwise(F.col("other_id")).alias("keep_id"),
        F.coalesce("other_size", F.col("copies") - F.coalesce("lost", F.lit(0))).alias("group_size"))
    # Ids hardly ever repeat, so these windows hold a row each.
    first = F.row_number().over(Window.partitionBy("id", "digest").orderBy("id")) == 1
    return found.withColumn("first", first).select(
        F.col("id").alias(id_col), "keep_id", "keep_file", "group_size",
        (F.col("id").eqNullSafe(F.col("keep_id")) & F.col("first")).alias("kept"), "digest")


def _clashes(docs: DataFrame, texts: DataFrame, id_col: str, text_col: str, digest: Callable[[Column], Column]) -> DataFrame:
    """Rows with the digest of another text: all rows whose digest repeats are compared
    with the text that stays, byte by byte."""
    content = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    content = content.withColumn("digest", digest(F.col("text")))
    repeated = texts.where("copies > 1").select("digest", "keep_id")
    copies = content.join(repeated, "digest")
    originals = copies.where(F.col("id").eqNullSafe(F.col("keep_id"))).groupBy("digest").agg(F.min("text").alias("original"))
    return copies.join(originals, "digest").where(F.col("text") != F.col("original")).select(
        "id", "digest", F.sha2("text", 512).alias("other"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows that ``exact_duplicates`` keeps, with all their columns."""
    def name(row_id: Column, digest: Column) -> Column:
        return F.concat_ws(" ", row_id.cast("string"), digest)

    found = exact_duplicates(docs, id_col, text_col).groupBy(name(F.col(id_col), F.col("digest")).alias("_name")).agg(
        F.max("kept").alias("_stays"), F.count("*").alias("_rows"))
    gone = found.where("NOT _stays OR _rows > 1").checkpoint()
    named = name(docs[id_col].cast("long"), sha256(F.coalesce(docs[text_col], F.lit(""))))
    kept = docs.join(gone, named == gone["_name"], "left_anti")
    repeated = gone.where("_stays")
    if repeated.isEmpty():
        return kept
    # Rows that repeat both id and text: any one of them stays.
    rows = docs.select(named.alias("name"), F.struct(*docs.columns).alias("row")).join(repeated, F.col("name") == repeated["_name"], "left_semi")
    return kept.union(rows.dropDuplicates(["name"]).select("row.*"))
