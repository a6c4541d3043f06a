"""Tables rebuilt from page layout: positioned words (``doc_id, page, x0,
x1, top, bottom, text``) and, for ruled tables, the cell boxes drawn on the
page (``doc_id, page, x0, x1, top, bottom``).  Positions are in mm from the
page's top left; nothing is clipped to a page size.

Output rows have the extracted-table shape
``(doc_id, page, table_no, row_no, cells)``.

Every window and aggregate is keyed by page (or by a table or cell within
a page), so work spreads over pages and no task sees more than one page's
layout.  Words meet boxes through an equi-join on a coarse grid cell, with
exact containment as a residual, so a word is compared with a handful of
nearby boxes rather than every box of its page.

Layout rows repeat their document's name, so they are far larger in memory than
when compressed.  Spark goes by the compressed size when it decides to copy one side
of a join to every executor, so the joins of ruled tables ask for sorted sides.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PAGE = ["doc_id", "page"]

# Side of the grid cells that words and boxes are bucketed on, in mm.
GRID_MM = 20.0

# Two box rows belong to one table when one's top is within this distance
# of the previous row's bottom, in mm.
TOUCH_MM = 0.01


def _cell_of(v: Column, grid: float) -> Column:
    return F.floor(v / F.lit(grid)).cast("long")


def _dense_cells(by_column: str, ncols: str) -> Column:
    """Cells 1..ncols from a map of column number to text; '' where absent."""
    return F.transform(
        F.sequence(F.lit(1), F.col(ncols)),
        lambda i: F.coalesce(F.try_element_at(F.col(by_column), i), F.lit("")),
    )


def assign_words(words: DataFrame, boxes: DataFrame, grid: float = GRID_MM) -> DataFrame:
    """Each word with the box holding its centre (edges inclusive); when
    several do, the smallest (then the top-most, left-most).  Words in no
    box are dropped.  Output: page key, the box's ``top`` and ``x0`` as
    ``box_top``, ``box_x0``, and the word's ``w_top``, ``w_x0``, ``text``."""
    cx = (F.col("x0") + F.col("x1")) / 2
    cy = (F.col("top") + F.col("bottom")) / 2
    w = words.select(
        *PAGE, F.col("x0").alias("w_x0"), F.col("top").alias("w_top"), "text",
        cx.alias("cx"), cy.alias("cy"),
        F.monotonically_increasing_id().alias("_wid"),
    ).select("*", _cell_of(F.col("cx"), grid).alias("gx"), _cell_of(F.col("cy"), grid).alias("gy"))
    b = boxes.select(*PAGE, "x0", "x1", "top", "bottom").distinct()
    b = b.select(
        "*",
        F.explode(F.sequence(_cell_of(F.col("x0"), grid), _cell_of(F.col("x1"), grid))).alias("gx"),
    ).select(
        "*",
        F.explode(F.sequence(_cell_of(F.col("top"), grid), _cell_of(F.col("bottom"), grid))).alias("gy"),
    )
    inside = (
        (F.col("cx") >= F.col("x0")) & (F.col("cx") <= F.col("x1"))
        & (F.col("cy") >= F.col("top")) & (F.col("cy") <= F.col("bottom"))
    )
    cand = w.join(b.hint("merge"), [*PAGE, "gx", "gy"]).where(inside)
    area = (F.col("x1") - F.col("x0")) * (F.col("bottom") - F.col("top"))
    best = cand.groupBy(*PAGE, "_wid", "w_x0", "w_top", "text").agg(
        F.min_by(F.struct("top", "x0"), F.struct(area, F.col("top"), F.col("x0"))).alias("_box")
    )
    return best.select(*PAGE, F.col("_box.top").alias("box_top"), F.col("_box.x0").alias("box_x0"),
                       "w_top", "w_x0", "text")


def box_grid(boxes: DataFrame, touch: float = TOUCH_MM) -> DataFrame:
    """Every distinct (page, box top, box x0) with its ``table_no``,
    ``row_no``, column ``col_no`` and the table's column count ``ncols``.

    Rows are the distinct box tops of a page; a row starts a new table
    unless its top is within ``touch`` of the previous row's bottom.
    """
    rows = boxes.groupBy(*PAGE, "top").agg(F.max("bottom").alias("bottom"))
    by_top = Window.partitionBy(*PAGE).orderBy("top")
    prev_bottom = F.lag("bottom").over(by_top)
    starts = rows.select(
        *PAGE, "top",
        F.when(prev_bottom.isNull() | (F.abs(F.col("top") - prev_bottom) > touch), 1).otherwise(0).alias("_new"),
    )
    tables = starts.select(*PAGE, "top", F.sum("_new").over(by_top.rowsBetween(Window.unboundedPreceding, 0))
                           .cast("int").alias("table_no"))
    numbered = tables.select(
        *PAGE, "top", "table_no",
        F.row_number().over(Window.partitionBy(*PAGE, "table_no").orderBy("top")).cast("int").alias("row_no"),
    )
    xs = boxes.select(*PAGE, "top", "x0").distinct().join(numbered.hint("merge"), [*PAGE, "top"])
    per_table = Window.partitionBy(*PAGE, "table_no")
    col_no = F.dense_rank().over(per_table.orderBy("x0")).cast("int")
    return xs.select(*PAGE, "top", "x0", "table_no", "row_no", col_no.alias("col_no")).select(
        "*", F.max("col_no").over(per_table).alias("ncols")
    )


def ruled_tables(words: DataFrame, boxes: DataFrame, grid: float = GRID_MM, touch: float = TOUCH_MM) -> DataFrame:
    """Bordered tables of every page that has boxes, one row per box row.

    A cell is the words of its column's box in that row, ordered by top
    then x0 and joined by one space; '' for an empty or missing box.
    """
    placed = assign_words(words, boxes, grid)
    texts = placed.groupBy(*PAGE, F.col("box_top").alias("top"), F.col("box_x0").alias("x0")).agg(
        F.array_join(
            F.transform(F.sort_array(F.collect_list(F.struct("w_top", "w_x0", "text"))), lambda s: s["text"]), " "
        ).alias("text")
    )
    grid_cells = box_grid(boxes, touch).join(texts.hint("merge"), [*PAGE, "top", "x0"], "left")
    per_row = grid_cells.groupBy(*PAGE, "table_no", "row_no", "ncols").agg(
        F.map_from_entries(F.collect_list(F.struct("col_no", F.coalesce("text", F.lit(""))))).alias("_m")
    )
    cells = _dense_cells("_m", "ncols")
    return per_row.select(*PAGE, "table_no", "row_no", cells.alias("cells"))


# Default tolerances of whitespace_tables, in mm: words whose vertical
# centres are within ROW_TOL of the previous word's share a row; a column
# ends where the next word starts more than COL_GAP right of the column's
# right edge; a gap of more than TABLE_GAP between rows starts a new table.
ROW_TOL = 2.0
COL_GAP = 1.5
TABLE_GAP = 12.0


def whitespace_tables(words: DataFrame, row_tol: float = ROW_TOL, col_gap: float = COL_GAP,
                      table_gap: float = TABLE_GAP) -> DataFrame:
    """Borderless tables from word alignment alone (gaps and islands).

    Rows: words sorted by vertical centre; a new row starts where the
    centre moves down more than ``row_tol``.  Tables: a new table starts
    where consecutive rows are more than ``table_gap`` apart.  Columns, per
    table: words sorted by x0; a new column starts where a word begins more
    than ``col_gap`` right of every earlier word's x1.  Words that reach over
    a gap of the other rows (see ``_reaching``) don't count for this and go to
    the column in which they start.  A cell is the words
    of one row and column in x0 order, joined by one space; '' when empty.
    """
    cy = (F.col("top") + F.col("bottom")) / 2
    w = words.select(*PAGE, "x0", "x1", "text", cy.alias("cy"))
    by_y = Window.partitionBy(*PAGE).orderBy("cy", "x0")
    running = Window.unboundedPreceding
    rows = w.select(
        "*", F.when(F.lag("cy").over(by_y).isNull() | (F.col("cy") - F.lag("cy").over(by_y) > row_tol), 1)
        .otherwise(0).alias("_new_row"),
    ).select("*", F.sum("_new_row").over(by_y.rowsBetween(running, 0)).alias("_row"))
    row_y = rows.groupBy(*PAGE, "_row").agg(F.min("cy").alias("_y0"), F.max("cy").alias("_y1"))
    by_row = Window.partitionBy(*PAGE).orderBy("_row")
    tabled = row_y.select(
        "*", F.when(F.lag("_y1").over(by_row).isNull() | (F.col("_y0") - F.lag("_y1").over(by_row) > table_gap), 1)
        .otherwise(0).alias("_new_table"),
    ).select(*PAGE, "_row", F.sum("_new_table").over(by_row.rowsBetween(running, 0)).cast("int").alias("table_no"))
    placed = _reaching(rows.join(tabled, [*PAGE, "_row"]), col_gap)
    per_table = Window.partitionBy(*PAGE, "table_no")
    by_x = per_table.orderBy("x0", "_wide", "x1", "cy")
    reach = F.max(F.when(~F.col("_wide"), F.col("x1"))).over(by_x.rowsBetween(running, -1))
    starts = ~F.col("_wide") & (reach.isNull() | (F.col("x0") > reach + col_gap))
    cols = placed.select("*", starts.cast("int").alias("_new_col")).select(
        "*", F.greatest(F.sum("_new_col").over(by_x.rowsBetween(running, 0)), F.lit(1)).cast("int").alias("col_no"))
    cols = cols.select("*", F.max("col_no").over(per_table).alias("ncols"),
                       F.dense_rank().over(per_table.orderBy("_row")).cast("int").alias("row_no"))
    texts = cols.groupBy(*PAGE, "table_no", "row_no", "ncols", "col_no").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("x0", "text"))), lambda s: s["text"]), " ")
        .alias("text")
    )
    per_row = texts.groupBy(*PAGE, "table_no", "row_no", "ncols").agg(
        F.map_from_entries(F.collect_list(F.struct("col_no", "text"))).alias("_m")
    )
    cells = _dense_cells("_m", "ncols")
    return per_row.select(*PAGE, "table_no", "row_no", cells.alias("cells"))


def _reaching(words: DataFrame, col_gap: float) -> DataFrame:
    """Mark the words that reach over a gap between columns (``_wide``).

    A sweep over the width of a table counts how many of its rows have text at each place.  Where more than
    one row in ten does (and at least two do), there is a column for sure; a word that touches two of these is wide.
    """
    table = [*PAGE, "table_no"]
    by_x = Window.partitionBy(*table, "_row").orderBy("x0", "x1")
    reach = F.max("x1").over(by_x.rowsBetween(Window.unboundedPreceding, -1))
    # Words with only a space between them are one stretch of text, so that each row counts once.
    apart = words.select(*table, "_row", "x0", "x1", F.coalesce(F.col("x0") > reach + col_gap, F.lit(True)).cast("int").alias("_apart"))
    stretches = apart.select("*", F.sum("_apart").over(by_x.rowsBetween(Window.unboundedPreceding, 0)).alias("_stretch")).groupBy(
        *table, "_row", "_stretch").agg(F.min("x0").alias("x0"), F.max("x1").alias("x1"))
    edges = stretches.select(*table, "_row", F.inline(F.array(
        F.struct(F.col("x0").alias("x"), F.lit(1).alias("_more")), F.struct((F.col("x1") + col_gap).alias("x"), F.lit(-1).alias("_more")))))
    rows = words.groupBy(*table).agg(F.countDistinct("_row").alias("_rows"))
    sweep = Window.partitionBy(*table).orderBy("x")
    counted = edges.groupBy(*table, "x").agg(F.sum("_more").alias("_more")).select(*table, "x", F.sum("_more").over(sweep).alias("_here"))
    sure = counted.join(rows, table).select(*table, "x", (F.col("_here") > F.greatest(F.lit(1), F.col("_rows") / 10)).alias("_sure"))
    turns = sure.select("*", F.lag("_sure", 1, False).over(sweep).alias("_before")).where("_sure != _before")
    columns = turns.select("*", F.lead("x").over(sweep).alias("_until")).where("_sure").groupBy(*table).agg(
        F.collect_list(F.struct("x", "_until")).alias("_columns"))
    touched = F.filter("_columns", lambda c: (c["x"] < F.col("x1")) & (c["_until"] - col_gap > F.col("x0")))
    return words.join(columns, table, "left").select(
        *[words[c] for c in words.columns], F.coalesce(F.size(touched) > 1, F.lit(False)).alias("_wide"))


WORD_SCHEMA = "doc_id string, page int, x0 double, x1 double, top double, bottom double, text string"
BOX_SCHEMA = "doc_id string, page int, x0 double, x1 double, top double, bottom double"
LAYOUT_ROWS_AT_ONCE = 10_000  # words and boxes that a decoding task gathers
_LAYOUT_SCHEMA = (
    "doc_id string, kind string, page int, x0 double, x1 double, top double, bottom double, text string, "
    "error string"
)


def extract_layout(docs: DataFrame, decoder) -> DataFrame:
    """Decode each document's bytes into positioned words and ruled boxes.

    ``docs`` has ``doc_id`` and ``content`` (binary, e.g. from
    ``scan_documents``).  ``decoder(content)`` returns ``(words, boxes)``:
    words as ``(page, x0, x1, top, bottom, text)`` and boxes as
    ``(page, x0, x1, top, bottom)``.  Output rows carry ``kind`` 'word' or
    'box'; a document the decoder rejects gives one 'error' row and the
    others go on.  Decoding runs in Python over Arrow batches, and hands on
    a bounded number of rows at a time, however many documents a batch has.
    """
    import pyarrow as pa

    schema = pa.schema([("doc_id", pa.string()), ("kind", pa.string()), ("page", pa.int32()), ("x0", pa.float64()), ("x1", pa.float64()),
                        ("top", pa.float64()), ("bottom", pa.float64()), ("text", pa.string()), ("error", pa.string())])

    def rows_of(doc_id, content):
        try:
            words, boxes = decoder(content if content is not None else b"")
            rows = [(doc_id, "word", int(p), float(a), float(b), float(t), float(u), str(x), None)
                    for p, a, b, t, u, x in words]
            rows += [(doc_id, "box", int(p), float(a), float(b), float(t), float(u), None, None)
                     for p, a, b, t, u in boxes]
            return rows
        except Exception as exc:  # a failing document becomes an error row
            return [(doc_id, "error", None, None, None, None, None, None, f"{type(exc).__name__}: {exc}")]

    def decode(batches):
        for batch in batches:
            out = []
            for doc_id, content in zip(batch.column("doc_id"), batch.column("content")):
                out += rows_of(doc_id.as_py(), content.as_py())
                while len(out) >= LAYOUT_ROWS_AT_ONCE:
                    yield packed(out[:LAYOUT_ROWS_AT_ONCE])
                    del out[:LAYOUT_ROWS_AT_ONCE]
            if out:
                yield packed(out)

    def packed(rows):
        return pa.record_batch([pa.array(values, field.type, from_pandas=True) for values, field in zip(zip(*rows), schema)], schema=schema)

    return docs.select("doc_id", "content").mapInArrow(decode, _LAYOUT_SCHEMA)


def layout_words(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("kind") == "word").select("doc_id", "page", "x0", "x1", "top", "bottom", "text")


def layout_boxes(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("kind") == "box").select("doc_id", "page", "x0", "x1", "top", "bottom")


def layout_errors(decoded: DataFrame) -> DataFrame:
    """The documents that could not be decoded, with the reason."""
    return decoded.where(F.col("kind") == "error").select("doc_id", "error")


def layout_file(content: bytes) -> tuple[list[tuple], list[tuple]]:
    """Decoder for layout files: one UTF-8 JSON object whose ``pages`` list words and boxes."""
    pages = list(enumerate(json.loads(content.decode("utf-8"))["pages"], start=1))
    edges = ("x0", "x1", "top", "bottom")
    words = [(n, *(w[e] for e in edges), w["text"]) for n, page in pages for w in page.get("words") or []]
    boxes = [(n, *(b[e] for e in edges)) for n, page in pages for b in page.get("boxes") or []]
    return words, boxes
