"""Statement-table jobs against independently written DuckDB queries, plus
hand-made cases for the header rule, blank rows and CSV quoting."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tradelens.operators import tables
from tradelens.plans import fx, fx_sql, statements, statements_sql, storage

CELLS = ["statement_cells"]
LAYOUT = ["layout_words", "layout_boxes"]

CASES = {
    "concat_tables": (statements.concat_tables, statements_sql.CONCAT_TABLES_SQL, CELLS),
    "promote_header": (statements.promote_header, statements_sql.PROMOTE_HEADER_SQL, CELLS),
    "statements_to_trades": (statements.statements_to_trades, statements_sql.STATEMENTS_TO_TRADES_SQL, CELLS),
    "export_tables": (statements.export_tables, statements_sql.EXPORT_TABLES_SQL, CELLS),
    "statement_run": (statements.statement_run, statements_sql.STATEMENT_RUN_SQL, CELLS + ["fx_quotes"]),
    "ruled_tables": (statements.ruled_tables, statements_sql.RULED_TABLES_SQL, LAYOUT),
    "reports_to_trades": (statements.reports_to_trades, statements_sql.REPORTS_TO_TRADES_SQL, LAYOUT),
    "trade_report": (fx.trade_report, fx_sql.TRADE_REPORT_SQL, ["fx_trades"]),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_against_sql(spark, sf_small, odd_dir, name, which):
    folder = sf_small if which == "small" else odd_dir
    job, sql, inputs = CASES[name]
    assert_same(job(spark, folder), sql, folder, inputs)


SCHEMA = "doc_id string, page int, table_no int, row_no int, cells array<string>"


def test_header_rule_by_hand(spark):
    rows = [
        ("a.pdf", 1, 1, 1, [" ", None]),                       # blank, before the header
        ("a.pdf", 1, 1, 2, ["Time", "Side"]),                  # the header
        ("a.pdf", 1, 1, 3, ["1", "Buy"]),
        ("a.pdf", 1, 1, 4, ["1", "Buy"]),                      # repeated data row stays
        ("b.pdf", 1, 1, 1, ["  TIME ", "side"]),           # copy after strip/lower: dropped
        ("b.pdf", 1, 1, 2, ["Time", "Side", "Fee"]),           # another header stays as data
        ("b.pdf", 1, 1, 3, []),                                # empty row is blank
        ("b.pdf", 1, 1, 4, ["2", "Sell", "x", "y"]),           # extra cells beyond the ninth? no: short rows
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    promoted = {(r.doc_id, r.row_no): r.is_header for r in tables.promote_header(df).collect()}
    assert promoted[("a.pdf", 2)] is True
    assert ("b.pdf", 1) not in promoted
    assert len(promoted) == 7
    trades = tables.statements_to_trades(df).orderBy("doc_id", "row_no").collect()
    assert [(t.doc_id, t.row_no) for t in trades] == [("a.pdf", 3), ("a.pdf", 4), ("b.pdf", 2), ("b.pdf", 4)]
    assert trades[0].buy_sell == "Buy" and trades[0].from_ccy is None and trades[0].extra == []


def test_extra_cells_and_concat_order(spark):
    long_row = [str(i) for i in range(11)]
    # The page-1 row comes first, so it is the header even though it is listed second.
    df = spark.createDataFrame([("z.pdf", 2, 1, 1, long_row), ("z.pdf", 1, 1, 2, ["h"])], SCHEMA)
    t = tables.statements_to_trades(df).collect()
    assert len(t) == 1 and t[0].account == "8" and t[0].extra == ["9", "10"]
    seq = [(r.seq, r.page) for r in tables.concat_tables(df).orderBy("seq").collect()]
    assert seq == [(0, 1), (1, 2)]


def test_csv_line_quoting(spark):
    df = spark.createDataFrame([(["a,b", 'say "hi"', None, "line\nbreak", " pad "],)], "cells array<string>")
    line = df.select(tables.csv_line().alias("l")).first().l
    assert line == '"a,b","say ""hi""",,"line\nbreak", pad '


def test_written_tables_one_folder_each(spark, scratch, sf_small):
    import os

    lines = statements.export_tables(spark, sf_small)
    out = os.path.join(scratch, "tables-export")
    tables.write_tables(spark.read.parquet(f"{sf_small}/statement_cells.parquet"), out)
    want = {}
    for r in sorted(lines.collect()):
        want[f"{r.table_name}.csv"] = want.get(f"{r.table_name}.csv", "") + r.line + "\n"
    found = {}
    for top, _, names in os.walk(out):
        for name in names:
            with open(os.path.join(top, name), encoding="utf-8", newline="") as file:
                found[name] = file.read()
    assert found == want


STORAGE = {
    "ingest_quotes": (storage.ingest_quotes, storage.INGEST_QUOTES_SQL, ["fx_quotes"]),
    "write_trades_csv": (storage.write_trades_csv, storage.WRITE_TRADES_CSV_SQL, ["fx_trades"]),
}


@pytest.mark.parametrize("name", sorted(STORAGE))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_storage_round_trips_against_sql(spark, sf_small, odd_dir, name, which):
    folder = sf_small if which == "small" else odd_dir
    job, sql, inputs = STORAGE[name]
    assert_same(job(spark, folder), sql, folder, inputs)


def test_statement_run_writes_and_replaces(spark, sf_small, tmp_path):
    from tradelens.operators.trades import read_written_csv
    from tradelens.sources import snapshots

    out = str(tmp_path / "enriched")
    first = statements.run_statements(spark, sf_small, out)
    statements.run_statements(spark, sf_small, out)
    back = read_written_csv(spark, snapshots.newest(spark, out))
    assert back.columns == first.columns
    assert back.count() == first.count()
    expected = first.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in first.columns])
    # Doubles and booleans come back in Spark's own spelling, which is the same on both sides.
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in expected.collect())


def test_a_failed_run_keeps_the_published_result(spark, tmp_path):
    import pytest

    from tradelens.sources import snapshots

    out = str(tmp_path / "published")
    snapshots.publish(spark.range(3), out)
    with pytest.raises(Exception):
        snapshots.publish(spark.range(9).select(F.raise_error(F.lit("made-up failure")).alias("id")), out)
    assert spark.read.parquet(snapshots.newest(spark, out)).count() == 3
    snapshots.publish(spark.range(5), out)
    assert spark.read.parquet(snapshots.newest(spark, out)).count() == 5
