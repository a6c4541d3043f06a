"""Statement and report jobs over a folder of tables (statement_cells,
layout_words, layout_boxes, fx_quotes, doc_files, doc_pages).

Each job takes (spark, folder) and returns its DataFrame; the ``run_*``
functions also write their result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelens.operators import enrich, layout, tables
from tradelens.operators.trades import write_trades_csv
from tradelens.plans import documents as document_jobs
from tradelens.plans.fx import BOOK_LEVEL, LOOKBACK_SECONDS, PIVOT
from tradelens.session import new_run_dir
from tradelens.sources import snapshots
from tradelens.sources.tables import read_table


def _cells(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "statement_cells")


def concat_tables(spark: SparkSession, folder: str) -> DataFrame:
    """All extracted table rows in file, page, table and row order, with blank rows marked."""
    return tables.concat_tables(_cells(spark, folder))


def promote_header(spark: SparkSession, folder: str) -> DataFrame:
    """Extracted rows with the single header marked and its later copies dropped."""
    return tables.promote_header(_cells(spark, folder))


def statements_to_trades(spark: SparkSession, folder: str) -> DataFrame:
    """One trade table from the rows extracted from many statements."""
    return tables.statements_to_trades(_cells(spark, folder))


def export_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Every extracted table as CSV lines, named after the document stem and table number."""
    return tables.export_lines(_cells(spark, folder))


def statement_trades_enriched(cells: DataFrame, quotes: DataFrame) -> DataFrame:
    """Trades from statement tables, each with the eight enrichment columns."""
    trades = tables.statements_to_trades(cells, extra=False)
    return enrich.enrich_trades(trades, quotes, LOOKBACK_SECONDS, BOOK_LEVEL, PIVOT)


def statement_run(spark: SparkSession, folder: str) -> DataFrame:
    """Statement tables become trades enriched with their quote ranges, in one plan."""
    return statement_trades_enriched(_cells(spark, folder), read_table(spark, folder, "fx_quotes"))


def run_statements(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Extract and enrich the trades, and publish them as CSV below ``out`` in one Spark
    application.  A run that fails leaves the previous result in place; ``snapshots.newest``
    names the folder of the last complete one."""
    result = statement_run(spark, folder)
    snapshots.publish(result, out, write_trades_csv)
    return result


def ruled_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Bordered report tables rebuilt from words and ruled cell boxes."""
    return layout.ruled_tables(read_table(spark, folder, "layout_words"), read_table(spark, folder, "layout_boxes"))


def whitespace_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Borderless tables rebuilt from word alignment with the default tolerances."""
    return layout.whitespace_tables(read_table(spark, folder, "layout_words"))


def reports_to_trades(spark: SparkSession, folder: str) -> DataFrame:
    """One trade table from ruled report pages, under the single header."""
    return tables.statements_to_trades(ruled_tables(spark, folder), extra=False)


def tables_of_matches(spark: SparkSession, folder: str) -> DataFrame:
    """CSV lines of the borderless tables of documents that passed keyword screening."""
    matches = document_jobs.screen_documents(spark, folder).select("doc_id")
    words = read_table(spark, folder, "layout_words").join(matches, "doc_id", "left_semi")
    return tables.export_lines(layout.whitespace_tables(words))


def run_documents(docs: DataFrame, decoder, out: str) -> dict[str, DataFrame]:
    """Statement documents (``doc_id``, binary ``content``) become one trade table: decode
    words and boxes, rebuild the ruled tables, promote the single header and name the columns.

    The decoded layout is written to ``out``, so that each document is decoded once.  Returns
    the ``trades`` and the ``unreadable`` documents with the reason.
    """
    layout.extract_layout(docs, decoder).write.parquet(out)
    decoded = docs.sparkSession.read.parquet(out)
    rows = layout.ruled_tables(layout.layout_words(decoded), layout.layout_boxes(decoded))
    return {"trades": tables.statements_to_trades(rows), "unreadable": layout.layout_errors(decoded)}


def documents_to_trades(spark: SparkSession, folder: str) -> DataFrame:
    """One trade table from newly arrived statement files."""
    return run_documents(read_table(spark, folder, "file_contents"), layout.layout_file, new_run_dir(spark, "layouts"))["trades"]
