"""Statement tables: rows extracted from many documents become one ordered
table with a single header, trade rows, or one CSV per table.

Extracted rows are ``(doc_id, page, table_no, row_no, cells)``: one row of
one table, cells as text.  Their order is the order of those four columns.
Nothing here numbers the whole corpus in one task: the header is a global
``min_by`` (partially aggregated per partition, one row at the end) and row
positions come from ``global_index``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.functions.text import is_blank, norm_cell, stem
from tradelens.operators.ordering import global_index
from tradelens.operators.trades import TRADE_FIELDS
from tradelens.sources.named_files import file_stems, write_named_files

POSITION = ["doc_id", "page", "table_no", "row_no"]


def is_blank_row(cells: Column | str = "cells") -> Column:
    """True when every cell is null or white space (an empty list too)."""
    c = F.col(cells) if isinstance(cells, str) else cells
    return F.coalesce(F.forall(c, lambda x: is_blank(x)), F.lit(True))


def normalized_cells(cells: Column | str = "cells") -> Column:
    """Cells as compared with the header: trimmed, lowercased, null as ''."""
    c = F.col(cells) if isinstance(cells, str) else cells
    return F.transform(c, lambda x: norm_cell(x))


def concat_tables(rows: DataFrame) -> DataFrame:
    """All rows in (doc_id, page, table_no, row_no) order with ``seq`` from
    0 and a ``blank`` flag; cells unchanged."""
    ordered = global_index(rows.select(*POSITION, "cells"), POSITION, "seq")
    return ordered.select(
        F.col("seq").cast("long").alias("seq"), *POSITION, "cells", is_blank_row().alias("blank")
    )


def header_row(rows: DataFrame) -> DataFrame:
    """One row: the first non-blank row's position (``_hpos``) and its
    normalised cells (``_hnorm``).  Empty when every row is blank."""
    pos = F.struct(*POSITION)
    return (
        rows.where(~is_blank_row())
        .agg(
            F.min(pos).alias("_hpos"),
            F.min_by(normalized_cells(), pos).alias("_hnorm"),
        )
        .where(F.col("_hpos").isNotNull())
    )


def with_header_flags(rows: DataFrame, header: DataFrame | None = None) -> DataFrame:
    """Add ``is_header`` (the first non-blank row) and ``is_copy`` (a later
    row equal to it after trimming and lowercasing each cell).

    ``header`` is a ``header_row`` result found earlier (e.g. kept as the
    state of a stream); by default it is found in ``rows``.  The header is
    a one-row scalar subquery: its size does not grow with the rows, and no
    join or shuffle is needed to compare against it.
    """
    h = header_row(rows) if header is None else header
    found = h.select(F.struct("_hpos", "_hnorm")).scalar()
    hpos, hnorm = found["_hpos"], found["_hnorm"]
    pos = F.struct(*POSITION)
    is_header = F.coalesce(pos == hpos, F.lit(False))
    is_copy = F.coalesce((pos > hpos) & (normalized_cells() == hnorm), F.lit(False))
    return rows.select("*", is_header.alias("is_header"), is_copy.alias("is_copy"))


def promote_header(rows: DataFrame) -> DataFrame:
    """Every row except later copies of the header, with ``is_header``.
    Blank rows, data rows and other headers are kept unchanged."""
    flagged = with_header_flags(rows.select(*POSITION, "cells"))
    return flagged.where(~F.col("is_copy")).select(*POSITION, "cells", "is_header")


def name_trade_cells(rows: DataFrame, extra: bool = True) -> DataFrame:
    """Cells 0-8 as the nine trade columns (null when the row is shorter),
    untrimmed; with ``extra``, later cells in order as ``extra``."""
    cols = [F.get(F.col("cells"), i).alias(name) for i, name in enumerate(TRADE_FIELDS)]
    n = len(TRADE_FIELDS)
    more = F.when(F.size("cells") > n, F.slice("cells", n + 1, F.size("cells") - n)).otherwise(
        F.array().cast("array<string>")
    )
    return rows.select(*POSITION, *cols, *([more.alias("extra")] if extra else []))


def statements_to_trades(rows: DataFrame, extra: bool = True, header: DataFrame | None = None) -> DataFrame:
    """One trade row per remaining data row: blank rows, the header and its
    later copies dropped; a different header stays as data."""
    flagged = with_header_flags(rows.select(*POSITION, "cells"), header)
    data = flagged.where(~is_blank_row() & ~F.col("is_header") & ~F.col("is_copy"))
    return name_trade_cells(data, extra)


def csv_line(cells: Column | str = "cells", sep: str = ",") -> Column:
    """Cells joined by ``sep``; a cell with the separator, a quote, CR or LF
    is quoted with '"' and its quotes doubled; null is empty."""
    c = F.col(cells) if isinstance(cells, str) else cells
    special = "[" + sep + "\"\r\n]"

    def one(x: Column) -> Column:
        v = F.coalesce(x, F.lit(""))
        quoted = F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.when(v.rlike(special), quoted).otherwise(v)

    return F.array_join(F.transform(c, one), sep)


def _numbered_lines(rows: DataFrame) -> DataFrame:
    """One CSV line per row (``doc_id``, ``n``, ``line_no``, ``line``): ``n`` numbers a document's tables from 1 in
    page, table_no order, ``line_no`` a table's rows from 1 by row_no.

    Both numberings are counted over range partitions, so a document with
    very many tables, or a very long table, is numbered by many tasks.
    """
    tables = rows.select("doc_id", "page", "table_no").distinct()
    numbered = global_index(tables, ["page", "table_no"], "n", start=1, partition_by=["doc_id"])
    lines = global_index(rows.select(*POSITION, csv_line().alias("line")), ["row_no"], "line_no", start=1,
                         partition_by=["doc_id", "page", "table_no"])
    return lines.join(numbered, ["doc_id", "page", "table_no"]).select(
        "doc_id", "n", F.col("line_no").cast("int").alias("line_no"), "line")


def _table_name(of: Column | str) -> Column:
    return F.concat(of, F.lit("_table_"), F.col("n").cast("string"))


def export_lines(rows: DataFrame) -> DataFrame:
    """The lines of every table as CSV, with ``table_name`` = document stem + '_table_' + the table's number."""
    return _numbered_lines(rows).select(_table_name(stem("doc_id")).alias("table_name"), "line_no", "line")


def table_files(rows: DataFrame) -> DataFrame:
    """The lines of every table (``value``) with the name of its CSV file (``file``), which no other table has."""
    lines = _numbered_lines(rows)
    return lines.join(file_stems(rows), "doc_id").select(
        F.concat(_table_name("stem"), F.lit(".csv")).alias("file"), "line_no", F.concat("line", F.lit("\n")).alias("value"))


def write_tables(rows: DataFrame, path: str) -> None:
    """Write each table to a CSV file of its own, ``<stem>_table_<n>.csv`` below the new folder ``path``."""
    write_named_files(table_files(rows), path, "line_no")


def write_trade_table(trades: DataFrame, path: str) -> None:
    """Write a trade table as CSV with one header line, replacing ``path``.
    Cells after the ninth become one field, ``extra``, in CSV form."""
    from tradelens.operators.trades import write_trades_csv

    write_trades_csv(trades.withColumn("extra", csv_line("extra")) if "extra" in trades.columns else trades, path)
