"""Reference SQL (DuckDB) for the statement-table jobs, over views named
after the tables.  Written as plain window and list SQL, independently of
the Spark plans; tests run these against the Spark jobs."""

from __future__ import annotations

from tradelens.functions.text import WHITESPACE
from tradelens.operators.trades import TRADE_FIELDS

_WS = " || ".join(f"chr({ord(c)})" for c in WHITESPACE)

_BLANK = f"NOT coalesce(list_bool_or(list_transform(cells, lambda c: coalesce(trim(c, {_WS}), '') <> '')), false)"
_NORM = f"list_transform(cells, lambda c: lower(trim(coalesce(c, ''), {_WS})))"

def _flagged(source: str) -> str:
    """CTEs ``hdr`` (the first non-blank row) and ``flagged`` (every row of
    ``source`` with blank, is_header and is_copy)."""
    return f"""hdr AS (
  SELECT doc_id AS hd, page AS hp, table_no AS ht, row_no AS hr, {_NORM} AS hnorm
  FROM {source} WHERE NOT ({_BLANK})
  ORDER BY doc_id, page, table_no, row_no LIMIT 1
),
flagged AS (
  SELECT s.*, {_BLANK} AS blank,
    coalesce(s.doc_id = h.hd AND s.page = h.hp AND s.table_no = h.ht AND s.row_no = h.hr, false) AS is_header,
    coalesce((s.doc_id, s.page, s.table_no, s.row_no) > (h.hd, h.hp, h.ht, h.hr)
             AND list_transform(s.cells, lambda c: lower(trim(coalesce(c, ''), {_WS}))) = h.hnorm, false) AS is_copy
  FROM {source} s LEFT JOIN hdr h ON true
)"""


_FLAGGED = _flagged("statement_cells")

# Rows in order with their position and blank flag.
CONCAT_TABLES_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY doc_id, page, table_no, row_no) - 1 AS BIGINT) AS seq,
  doc_id, page, table_no, row_no, cells, {_BLANK} AS blank
FROM statement_cells"""

# Rows without later copies of the header.
PROMOTE_HEADER_SQL = f"""WITH {_FLAGGED}
SELECT doc_id, page, table_no, row_no, cells, is_header FROM flagged WHERE NOT is_copy"""

_NAMED = ", ".join(f"cells[{i + 1}] AS {name}" for i, name in enumerate(TRADE_FIELDS))

# Trade rows under the single header.
STATEMENTS_TO_TRADES_SQL = f"""WITH {_FLAGGED}
SELECT doc_id, page, table_no, row_no, {_NAMED},
  CASE WHEN len(cells) > 9 THEN cells[10:] ELSE []::VARCHAR[] END AS extra
FROM flagged WHERE NOT blank AND NOT is_header AND NOT is_copy"""

_QUOTED = (
    "list_transform(cells, lambda c: CASE WHEN regexp_matches(coalesce(c, ''), '[,\"\\r\\n]') "
    "THEN '\"' || replace(c, '\"', '\"\"') || '\"' ELSE coalesce(c, '') END)"
)

# One CSV line per table row.
EXPORT_TABLES_SQL = f"""WITH t AS (
  SELECT DISTINCT doc_id, page, table_no FROM statement_cells
), named AS (
  SELECT doc_id, page, table_no,
    regexp_replace(regexp_extract(doc_id, '[^/]*$'), '(.)\\.[^.]*$', '\\1') || '_table_' ||
      CAST(dense_rank() OVER (PARTITION BY doc_id ORDER BY page, table_no) AS VARCHAR) AS table_name
  FROM t
)
SELECT n.table_name,
  CAST(row_number() OVER (PARTITION BY s.doc_id, s.page, s.table_no ORDER BY s.row_no) AS INTEGER) AS line_no,
  array_to_string({_QUOTED.replace('cells', 's.cells')}, ',') AS line
FROM statement_cells s JOIN named n USING (doc_id, page, table_no)"""


# Bordered tables from words and boxes: each word in the smallest box
# holding its centre; rows are distinct box tops, tables split where a row
# does not touch the previous one; columns are distinct box x0 per table.
_RULED = """b AS (SELECT DISTINCT doc_id, page, x0, x1, top, bottom FROM layout_boxes),
w AS (SELECT row_number() OVER () AS wid, *, (x0 + x1) / 2 AS cx, (top + bottom) / 2 AS cy FROM layout_words),
cand AS (
  SELECT w.wid, w.doc_id, w.page, w.top AS wtop, w.x0 AS wx0, w.text, b.top AS btop, b.x0 AS bx0,
    row_number() OVER (PARTITION BY w.wid ORDER BY (b.x1 - b.x0) * (b.bottom - b.top), b.top, b.x0) AS rk
  FROM w JOIN b ON w.doc_id = b.doc_id AND w.page = b.page
    AND w.cx >= b.x0 AND w.cx <= b.x1 AND w.cy >= b.top AND w.cy <= b.bottom
),
cell AS (
  SELECT doc_id, page, btop AS top, bx0 AS x0, string_agg(text, ' ' ORDER BY wtop, wx0, text) AS text
  FROM cand WHERE rk = 1 GROUP BY doc_id, page, btop, bx0
),
brows AS (SELECT doc_id, page, top, max(bottom) AS bottom FROM b GROUP BY doc_id, page, top),
starts AS (
  SELECT doc_id, page, top,
    CASE WHEN lag(bottom) OVER (PARTITION BY doc_id, page ORDER BY top) IS NULL
           OR abs(top - lag(bottom) OVER (PARTITION BY doc_id, page ORDER BY top)) > 0.01 THEN 1 ELSE 0 END AS nw
  FROM brows
),
tabled AS (
  SELECT doc_id, page, top,
    CAST(sum(nw) OVER (PARTITION BY doc_id, page ORDER BY top ROWS UNBOUNDED PRECEDING) AS INTEGER) AS table_no
  FROM starts
),
numbered AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY doc_id, page, table_no ORDER BY top) AS INTEGER) AS row_no
  FROM tabled
),
tcols AS (SELECT DISTINCT b.doc_id, b.page, n.table_no, b.x0 FROM b JOIN numbered n USING (doc_id, page, top)),
ruled AS (
  SELECT n.doc_id, n.page, n.table_no, n.row_no, list(coalesce(cell.text, '') ORDER BY tcols.x0) AS cells
  FROM numbered n JOIN tcols USING (doc_id, page, table_no)
  LEFT JOIN cell ON cell.doc_id = n.doc_id AND cell.page = n.page AND cell.top = n.top AND cell.x0 = tcols.x0
  GROUP BY n.doc_id, n.page, n.table_no, n.row_no
)"""

RULED_TABLES_SQL = f"""WITH {_RULED} SELECT doc_id, page, table_no, row_no, cells FROM ruled"""

# Trade rows of ruled report pages under the single header.
REPORTS_TO_TRADES_SQL = f"""WITH {_RULED}, {_flagged("ruled")}
SELECT doc_id, page, table_no, row_no, {_NAMED}
FROM flagged WHERE NOT blank AND NOT is_header AND NOT is_copy"""


def _statement_run() -> str:
    from tradelens.plans.fx_sql import _base

    base = _base(30, 1)
    assert base.count("FROM fx_trades") == 1
    trades = f"""st AS (
  SELECT doc_id, page, table_no, row_no, {_NAMED}
  FROM flagged WHERE NOT blank AND NOT is_header AND NOT is_copy
)"""
    cols = ", ".join(["doc_id", "page", "table_no", "row_no", *TRADE_FIELDS])
    return f"""WITH {_FLAGGED}, {trades}, {base.replace("FROM fx_trades", "FROM st")}
SELECT {cols}, bid_max, bid_min, ask_max, ask_min, ccypair_used, reciprocal_out AS reciprocal, cross_used, used_bid
FROM enriched"""


# Statement trades enriched with their quote ranges.
STATEMENT_RUN_SQL = _statement_run()
