"""Layout tables by hand: words placed on made-up pages with and without
ruled boxes, including words on a shared box edge, overlapping boxes,
missing boxes, stacked tables and duplicate words."""

from __future__ import annotations

import pyarrow as pa

from tradelens.operators import layout

WORDS = "doc_id string, page int, x0 double, x1 double, top double, bottom double, text string"
BOXES = "doc_id string, page int, x0 double, x1 double, top double, bottom double"


def _word(x0, x1, top, text, doc="r.pdf", page=1, h=4.0):
    return (doc, page, float(x0), float(x1), float(top), float(top) + h, text)


def _box(x0, x1, top, bottom, doc="r.pdf", page=1):
    return (doc, page, float(x0), float(x1), float(top), float(bottom))


def test_ruled_tables_by_hand(spark):
    boxes = [
        # table 1: two rows, two columns; the second row lacks its right box
        _box(0, 30, 10, 18), _box(30, 60, 10, 18),
        _box(0, 30, 18, 26),
        # a smaller box inside the first cell (its own column, x0 = 2) wins
        # for words whose centre it holds
        _box(2, 10, 10, 18),
        # table 2 starts after a gap
        _box(0, 30, 40, 48), _box(30, 60, 40, 48),
    ]
    words = [
        _word(12, 20, 12, "alpha"),       # centre (16, 14): big cell only
        _word(3, 7, 12, "tiny"),          # centre (5, 14): the small box wins
        _word(32, 40, 12, "b"), _word(42, 50, 11.5, "c"),   # same cell, ordered by top then x0
        _word(2, 10, 20, "row2"),
        _word(28, 32, 42, "edge"),        # centre x = 30: on the shared edge, the left box wins on x0
        _word(2, 6, 42, "dup"), _word(2, 6, 42, "dup"),     # duplicate words both count
        _word(70, 80, 12, "outside"),     # in no box: ignored
    ]
    out = layout.ruled_tables(spark.createDataFrame(words, WORDS), spark.createDataFrame(boxes, BOXES))
    rows = {(r.table_no, r.row_no): r.cells for r in out.collect()}
    assert rows == {
        (1, 1): ["alpha", "tiny", "c b"],
        (1, 2): ["row2", "", ""],
        (2, 1): ["dup dup edge", ""],
    }


def test_whitespace_tables_by_hand(spark):
    words = [
        _word(10, 30, 10, "Title"),
        _word(10, 20, 40, "Date"), _word(40, 50, 40, "Side"),
        _word(10, 20, 48.3, "21/07/25"), _word(21, 29, 48.6, "10:00"), _word(40, 45, 48, "Buy"),
        _word(10, 20, 56, "22/07/25"), _word(40, 46, 56.2, "Sell"),
    ]
    out = layout.whitespace_tables(spark.createDataFrame(words, WORDS))
    rows = {(r.table_no, r.row_no): r.cells for r in out.collect()}
    assert rows == {
        (1, 1): ["Title"],
        (2, 1): ["Date", "Side"],
        (2, 2): ["21/07/25 10:00", "Buy"],
        (2, 3): ["22/07/25", "Sell"],
    }


def test_trades_of_documents_with_a_decoder(spark, sf_small, tmp_path):
    import json
    import os

    from pyspark.sql import functions as F

    from tradelens.plans import statements

    # Made-up document bodies: each report's words and boxes as JSON, plus one
    # corrupt file.
    words = spark.read.parquet(os.path.join(sf_small, "layout_words.parquet"))
    boxes = spark.read.parquet(os.path.join(sf_small, "layout_boxes.parquet"))
    w = words.groupBy("doc_id").agg(F.collect_list(F.array(
        F.col("page").cast("double"), "x0", "x1", "top", "bottom")).alias("wp"), F.collect_list("text").alias("wt"))
    b = boxes.groupBy("doc_id").agg(F.collect_list(F.array(
        F.col("page").cast("double"), "x0", "x1", "top", "bottom")).alias("bp"))
    bodies = w.join(b, "doc_id", "left").select(
        "doc_id", F.to_json(F.struct("wp", "wt", "bp")).cast("binary").alias("content"))
    corrupt = spark.createDataFrame([("/inbox/broken.pdf", bytearray(b"\x00not json"))], "doc_id string, content binary")

    def decoder(content: bytes):
        body = json.loads(content.decode("utf-8"))
        ws = [(int(p[0]), p[1], p[2], p[3], p[4], t) for p, t in zip(body["wp"], body["wt"])]
        bs = [(int(p[0]), p[1], p[2], p[3], p[4]) for p in (body.get("bp") or [])]
        return ws, bs

    got = statements.run_documents(bodies.unionByName(corrupt), decoder, str(tmp_path / "layouts"))
    want = statements.reports_to_trades(spark, sf_small)
    assert sorted(got["trades"].drop("extra").collect()) == sorted(want.collect())
    assert [r.doc_id for r in got["unreadable"].collect()] == ["/inbox/broken.pdf"]


def test_layout_files_become_trades(spark, tmp_path):
    import json

    from tradelens.operators import layout
    from tradelens.plans import statements

    # Made-up statement: a header and one row of two ruled cells, and damaged copies of it.
    words = [{"text": t, "x0": x, "x1": x + 5, "top": y, "bottom": y + 3} for t, x, y in
             [("Time", 1, 1), ("Side", 21, 1), ("Noon", 1, 9), ("Buy", 21, 9)]]
    boxes = [{"x0": x, "x1": x + 20, "top": y, "bottom": y + 8} for x in (0, 20) for y in (0, 8)]
    body = json.dumps({"metadata": None, "pages": [{"text": None, "words": words, "boxes": boxes}, {"text": "", "words": None}]}).encode()
    docs = spark.createDataFrame(
        [("a", body), ("cut", body[:-5]), ("null", None), ("empty", b""), ("bytes", b"\xff" + body)], "doc_id string, content binary")
    got = statements.run_documents(docs, layout.layout_file, str(tmp_path / "layouts"))
    assert [(r.doc_id, r.row_no, r.trade_datetime, r.buy_sell, r.account) for r in got["trades"].collect()] == [("a", 2, "Noon", "Buy", None)]
    assert {r.doc_id for r in got["unreadable"].collect()} == {"cut", "null", "empty", "bytes"}


def test_a_wide_word_does_not_merge_columns(spark):
    rows = [("Name", "Value", "Unit"), ("a", "1", "kg"), ("b", "", ""), ("c", "3", "m")]
    words = [_word(10 + 30 * c, 22 + 30 * c, 10 + 8 * r, text) for r, row in enumerate(rows) for c, text in enumerate(row) if text]
    words.append(_word(10, 65, 42, "a-very-long-remark"))
    words.append(_word(130, 140, 18, "seldom"))  # a column with one entry
    found = layout.whitespace_tables(spark.createDataFrame(words, WORDS)).collect()
    assert [r.cells for r in sorted(found)] == [
        ["Name", "Value", "Unit", ""], ["a", "1", "kg", "seldom"], ["b", "", "", ""], ["c", "3", "m", ""], ["a-very-long-remark", "", "", ""]]


def test_a_layout_without_numbers_is_an_error_row(spark):
    # A made-up decoder: some files have a word without a position.
    def decoder(content: bytes):
        return [(1, None if content == b"bad" else 1, 2, 3, 4, "w")], []

    docs = spark.createDataFrame([("a", bytearray(b"bad")), ("b", bytearray(b"ok"))], "doc_id string, content binary")
    decoded = layout.extract_layout(docs, decoder)
    assert [r.doc_id for r in layout.layout_errors(decoded).collect()] == ["a"]
    assert [r.doc_id for r in layout.layout_words(decoded).collect()] == ["b"]


def test_decoding_hands_on_a_bounded_number_of_rows(monkeypatch):
    class Docs:  # gives the decoding step itself, to be run on made-up files
        def select(self, *_):
            return self

        def mapInArrow(self, step, _):
            return step

    monkeypatch.setattr(layout, "LAYOUT_ROWS_AT_ONCE", 4)
    files = pa.record_batch({"doc_id": ["a", "b", "c"], "content": pa.array([b"3", b"x", b"7"], pa.binary())})
    step = layout.extract_layout(Docs(), lambda content: ([(1, 0, 1, 0, 1, f"w{i}") for i in range(int(content))], []))
    found = list(step(iter([files])))
    assert [batch.num_rows for batch in found] == [4, 4, 3]
    assert [(r["doc_id"], r["text"]) for batch in found for r in batch.to_pylist()] == [
        *[("a", f"w{i}") for i in range(3)], ("b", None), *[("c", f"w{i}") for i in range(7)]]


def test_ruled_tables_copy_no_layout_to_every_executor(spark):
    # Few bytes on disk, as layout compresses well, but many rows.
    words = spark.createDataFrame([_word(12, 20, 12, "alpha")], WORDS)
    boxes = spark.createDataFrame([_box(0, 30, 10, 18)], BOXES)
    tables = layout.ruled_tables(words, boxes)
    assert [r.cells for r in tables.collect()] == [["alpha"]]
    assert "Broadcast" not in tables._jdf.queryExecution().executedPlan().toString()
