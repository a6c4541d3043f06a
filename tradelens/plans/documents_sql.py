"""Reference SQL (DuckDB) for the document jobs, over views named after the
tables.  Tests compare these with the Spark jobs."""

from __future__ import annotations

from tradelens.functions.text import WHITESPACE
from tradelens.operators.screening import MEDICAL_KEYWORDS

_WS = " || ".join(f"chr({ord(c)})" for c in WHITESPACE)
_KW = ", ".join(f"('{k}', {i})" for i, k in enumerate(MEDICAL_KEYWORDS, start=1))

# Inbox '*.pdf' files at any depth below /inbox/docs.
SCAN_DOCUMENTS_SQL = """SELECT doc_id, size_bytes FROM doc_files
WHERE starts_with(doc_id, '/inbox/docs/') AND regexp_matches(split_part(doc_id, '/', -1), '^.*\\.pdf$')"""

# Form-feed pages of the whole text.
SPLIT_PAGES_SQL = """SELECT doc_id, CAST(generate_subscripts(string_split(full_text, chr(12)), 1) AS INTEGER) AS page,
       unnest(string_split(full_text, chr(12))) AS text
FROM doc_files WHERE full_text IS NOT NULL"""

_CANDIDATES = f"""pages AS (
  SELECT doc_id, backend, priority, page, coalesce(text, '') AS text, error FROM doc_pages
  UNION ALL
  SELECT doc_id, 'whole', 3, CAST(generate_subscripts(string_split(full_text, chr(12)), 1) AS INTEGER),
         unnest(string_split(full_text, chr(12))), NULL
  FROM doc_files WHERE full_text IS NOT NULL
  UNION ALL
  SELECT doc_id, 'whole', 3, NULL, NULL, coalesce(full_text_error, 'no text') FROM doc_files WHERE full_text IS NULL
),
grid AS (
  SELECT f.doc_id, b.backend, b.priority
  FROM doc_files f, (VALUES ('alpha', 1), ('beta', 2), ('whole', 3)) b(backend, priority)
),
st AS (
  SELECT g.doc_id, g.backend, g.priority,
         coalesce(bool_or(p.error IS NOT NULL), false) AS failed,
         max(p.error) AS err,
         count(p.doc_id) FILTER (WHERE p.error IS NULL) AS n_pages,
         count(p.doc_id) FILTER (WHERE p.error IS NULL AND trim(p.text, {_WS}) <> '') AS n_nonblank,
         coalesce(sum(length(p.text)) FILTER (WHERE p.error IS NULL), 0) AS n_chars
  FROM grid g LEFT JOIN pages p ON p.doc_id = g.doc_id AND p.backend = g.backend
  GROUP BY g.doc_id, g.backend, g.priority
),
piv AS (
  SELECT doc_id,
    bool_or(failed) FILTER (WHERE backend = 'alpha') AS af, max(n_pages) FILTER (WHERE backend = 'alpha') AS ap,
    max(n_nonblank) FILTER (WHERE backend = 'alpha') AS an,
    bool_or(failed) FILTER (WHERE backend = 'beta') AS bf, max(n_pages) FILTER (WHERE backend = 'beta') AS bp,
    max(n_nonblank) FILTER (WHERE backend = 'beta') AS bn,
    bool_or(failed) FILTER (WHERE backend = 'whole') AS wf, max(n_pages) FILTER (WHERE backend = 'whole') AS wp,
    max(n_nonblank) FILTER (WHERE backend = 'whole') AS wn
  FROM st GROUP BY doc_id
),
h1 AS (
  SELECT *, CASE WHEN NOT af AND an > 0 THEN 'alpha' END AS h1b,
            CASE WHEN NOT af AND an > 0 THEN ap ELSE 0 END AS h1n
  FROM piv
),
h2 AS (
  SELECT *, CASE WHEN NOT bf AND bn > h1n THEN 'beta' ELSE h1b END AS h2b,
            CASE WHEN NOT bf AND bn > h1n THEN bp ELSE h1n END AS h2n
  FROM h1
),
won AS (
  SELECT doc_id, backend FROM (
    SELECT doc_id, CASE WHEN NOT wf AND wn > h2n THEN 'whole' ELSE h2b END AS backend FROM h2
  ) WHERE backend IS NOT NULL
),
best AS (
  SELECT p.doc_id, p.backend, CAST(row_number() OVER (PARTITION BY p.doc_id ORDER BY p.page) AS INTEGER) AS page, p.text
  FROM pages p JOIN won w ON w.doc_id = p.doc_id AND w.backend = p.backend
  WHERE p.error IS NULL
)"""

# Pages of each document's winning extractor.
BEST_EXTRACTION_SQL = f"""WITH {_CANDIDATES}
SELECT doc_id, backend, page, text FROM best"""

# Counts per document and extractor.
EXTRACTOR_STATS_SQL = f"""WITH {_CANDIDATES}
SELECT st.doc_id, st.backend, st.failed, CASE WHEN st.failed THEN st.err END AS error,
       CAST(CASE WHEN st.failed THEN 0 ELSE st.n_pages END AS INTEGER) AS pages,
       CAST(CASE WHEN st.failed THEN 0 ELSE st.n_nonblank END AS INTEGER) AS nonblank,
       CAST(CASE WHEN st.failed THEN 0 ELSE st.n_chars END AS BIGINT) AS chars,
       won.backend IS NOT NULL AS won
FROM st LEFT JOIN won ON won.doc_id = st.doc_id AND won.backend = st.backend"""

_META = """CASE WHEN coalesce(title, author, creator, producer, subject) IS NOT NULL
       THEN MAP {'title': title, 'author': author, 'creator': creator, 'producer': producer, 'subject': subject}
       ELSE MAP {}::MAP(VARCHAR, VARCHAR) END"""

# Metadata map per document.
DOCUMENT_METADATA_SQL = f"""SELECT doc_id, {_META} AS metadata,
       CASE WHEN coalesce(title, author, creator, producer, subject) IS NOT NULL THEN 'alpha' END AS source
FROM doc_files"""

_TEXT = """txt AS (
  SELECT f.doc_id,
    CASE WHEN bool_or(p.error IS NOT NULL) THEN ''
         ELSE coalesce(string_agg(coalesce(p.text, ''), chr(10) ORDER BY p.page) FILTER (WHERE p.doc_id IS NOT NULL), '')
    END AS text
  FROM doc_files f LEFT JOIN doc_pages p ON p.doc_id = f.doc_id AND p.backend = 'beta'
  GROUP BY f.doc_id
)"""

# Whole 'beta' text per document.
DOCUMENT_TEXT_SQL = f"""WITH {_TEXT} SELECT doc_id, text FROM txt"""

_MATCH = f"""{_TEXT},
kw(k, pos) AS (VALUES {_KW}),
m AS (
  SELECT txt.doc_id, txt.text,
    coalesce(list(kw.k ORDER BY kw.pos) FILTER (WHERE contains(lower(txt.text), kw.k)), []) AS keywords
  FROM txt, kw GROUP BY txt.doc_id, txt.text
)"""

# Keywords per document.
MATCH_KEYWORDS_SQL = f"""WITH {_MATCH} SELECT doc_id, keywords FROM m"""

# Matching '.pdf' documents and their log lines.
SCREEN_DOCUMENTS_SQL = f"""WITH {_MATCH}
SELECT doc_id, keywords, doc_id || chr(9) || array_to_string(keywords, ', ') AS line
FROM m WHERE ends_with(doc_id, '.pdf') AND text <> '' AND len(keywords) > 0"""

# Documents per keyword.
KEYWORD_DOCUMENT_COUNTS_SQL = f"""WITH {_MATCH}
SELECT kw.k AS keyword, CAST(kw.pos AS INTEGER) AS position,
       (SELECT count(*) FROM m WHERE list_contains(m.keywords, kw.k)) AS documents
FROM kw"""

# Page texts of the 'beta' extractor under numbered page lines.
PAGE_TEXT_LISTING_SQL = """SELECT doc_id, string_agg('--- Page ' || n || ' ---' || chr(10)
       || coalesce(nullif(text, ''), '[No text found]') || chr(10), '' ORDER BY n) AS listing
FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY page NULLS FIRST) AS n,
         count(error) OVER (PARTITION BY doc_id) AS errors
  FROM doc_pages WHERE backend = 'beta'
) WHERE errors = 0 GROUP BY doc_id"""
