"""The inbox run: from newly arrived files to page dumps, a match log and the tables of matching files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.operators import inbox, layout, screening, tables
from tradelens.session import new_run_dir
from tradelens.sources.named_files import file_stems, write_named_files
from tradelens.sources.tables import read_table

SCREENED_BACKEND = "beta"


def process_inbox(files: DataFrame, out: str, match_log: str, kind: inbox.FileFormat = inbox.LAYOUT_FILES,
                  keywords: list[str] = screening.MEDICAL_KEYWORDS) -> DataFrame:
    """Process newly arrived files (``doc_id``, binary ``content``) and report on each.

    Below the new folder ``out``, each file gets ``pages/<stem>.txt`` and ``pages/<stem>_pages.json``, and each
    borderless table of a file with keywords ``tables/<stem>_table_<n>.csv``.  Files with keywords are added to
    ``match_log``.  The stem includes the file's folder, so equal names stay apart.

    Returns ``doc_id``, ``backend`` (of the best extraction), ``pages`` (its page count), ``title``, ``keywords``,
    ``tables`` (their number) and ``error``.  An unreadable file gets a row with its error and empty dumps.
    """
    spark = files.sparkSession
    # Opened files are stored: each is decoded once, although three results read it.
    inbox.open_files(files, kind).write.parquet(f"{out}/opened")
    opened = spark.read.parquet(f"{out}/opened")

    best = opened.select("doc_id", inbox.best_reading().alias("best"))
    text, pages = inbox.dumps(F.col("best"))
    named = best.join(file_stems(opened), "doc_id")
    write_named_files(named.select(F.inline(F.array(
        F.struct(F.concat("stem", F.lit(".txt")).alias("file"), text.alias("value")),
        F.struct(F.concat("stem", F.lit("_pages.json")).alias("file"), pages.alias("value"))))), f"{out}/pages")

    screened = inbox.reading_of(SCREENED_BACKEND)
    texts = opened.select("doc_id", F.array_join(F.transform(screened["pages"], lambda p: F.coalesce(p, F.lit(""))), "\n").alias("text"))
    found = screening.match_keywords(texts, keywords)
    screening.write_match_log(screening.match_lines(found), match_log)

    matching = found.where(F.size("keywords") > 0).select("doc_id")
    words = opened.join(matching, "doc_id", "left_semi").select("doc_id", F.inline("words"))
    layout.whitespace_tables(words).write.parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    write_named_files(tables.table_files(rows), f"{out}/tables", "line_no")
    counts = rows.groupBy("doc_id").agg(F.countDistinct("page", "table_no").cast("int").alias("tables"))

    held = opened.select("doc_id", inbox.best_reading().alias("best"), screened["error"].alias("error"))
    return held.join(found, "doc_id").join(counts, "doc_id", "left").select(
        "doc_id", F.col("best.backend").alias("backend"), F.when(F.col("best").isNull(), 0).otherwise(F.size("best.pages")).alias("pages"),
        F.try_element_at("best.metadata", F.lit("title")).alias("title"), "keywords",
        F.coalesce("tables", F.lit(0)).alias("tables"), "error")


def inbox_run(spark: SparkSession, folder: str) -> DataFrame:
    """Process the newly arrived files; dumps, tables and the match log go to the session's shared folder."""
    out = new_run_dir(spark, "inbox")
    return process_inbox(read_table(spark, folder, "file_contents"), out, f"{out}/match_log")
