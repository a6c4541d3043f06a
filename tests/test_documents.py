"""Document jobs against reference SQL, plus hand-made cases of the
extraction fold, metadata and keyword rules."""

from __future__ import annotations

import json

import pytest
from tradelens.operators import documents as doc_ops
from tradelens.operators import screening

FILES_PAGES = ["doc_files", "doc_pages"]


def _pages(spark, rows):
    return spark.createDataFrame(rows, doc_ops.PAGE_SCHEMA)


def test_fold_prefers_earlier_unless_more_nonblank(spark):
    # Made-up extractions: alpha ['a', '', ''] keeps its place against
    # beta ['a', 'b', 'c'] because 3 is not more than 3.
    files = spark.createDataFrame([("d1", "x\fy\fz", None)], "doc_id string, full_text string, full_text_error string")
    pages = _pages(spark, [
        ("d1", "alpha", 1, 1, "a", None), ("d1", "alpha", 1, 2, "", None), ("d1", "alpha", 1, 3, " ", None),
        ("d1", "beta", 2, 1, "a", None), ("d1", "beta", 2, 2, "b", None), ("d1", "beta", 2, 3, "c", None),
    ])
    cands = doc_ops.candidate_pages(files, pages)
    won = doc_ops.winners(doc_ops.extractor_stats(files, cands)).collect()
    assert [(r.doc_id, r.backend) for r in won] == [("d1", "alpha")]


def test_failed_and_blank_candidates(spark):
    # Made-up extractions: alpha failed, beta blank, whole text has words.
    files = spark.createDataFrame(
        [("d1", "\fword\f", None), ("d2", None, "unreadable")],
        "doc_id string, full_text string, full_text_error string",
    )
    pages = _pages(spark, [
        ("d1", "alpha", 1, None, None, "no metadata"),
        ("d1", "beta", 2, 1, "  ", None),
        ("d2", "beta", 2, 1, "", None),
    ])
    cands = doc_ops.candidate_pages(files, pages)
    stats = doc_ops.extractor_stats(files, cands)
    won = {r.doc_id: r.backend for r in doc_ops.winners(stats).collect()}
    assert won == {"d1": "whole"}
    best = doc_ops.best_extraction(cands, doc_ops.winners(stats)).orderBy("page").collect()
    assert [(r.page, r.text) for r in best] == [(1, ""), (2, "word"), (3, "")]
    st = {(r.doc_id, r.backend): r for r in stats.collect()}
    assert st[("d1", "alpha")].failed and st[("d1", "alpha")].pages == 0
    assert st[("d2", "whole")].failed and st[("d2", "whole")].error == "unreadable"
    assert st[("d2", "alpha")].pages == 0 and not st[("d2", "alpha")].failed


def test_keywords_are_substrings_in_list_order(spark):
    # Made-up document texts.
    texts = spark.createDataFrame(
        [("a.pdf", "ADRENAL glands; Patient\nblood"), ("b.pdf", "full body\ncheckup"), ("c.PDF", "urine")],
        "doc_id string, text string",
    )
    got = {r.doc_id: r.keywords for r in screening.match_keywords(texts).collect()}
    assert got["a.pdf"] == ["blood", "patient", "renal"]
    assert got["b.pdf"] == []
    screened = {r.doc_id: r.line for r in screening.screen_documents(texts).collect()}
    assert screened == {"a.pdf": "a.pdf\tblood, patient, renal"}


def test_page_dumps_format(spark):
    # Made-up document with metadata and two pages.
    files = spark.createDataFrame(
        [("/x/Report.v2.pdf", "T", None, None, None, None)],
        "doc_id string, title string, author string, creator string, producer string, subject string",
    )
    best = spark.createDataFrame(
        [("/x/Report.v2.pdf", "alpha", 1, " héllo \n"), ("/x/Report.v2.pdf", "alpha", 2, "")],
        "doc_id string, backend string, page int, text string",
    )
    row = doc_ops.page_dumps(files, best).collect()[0]
    assert row.name == "Report.v2"
    assert row.txt == "--- Page 1 ---\nhéllo\n\n--- Page 2 ---\n\n\n"
    body = json.loads(row.json)
    assert body["metadata"] == {"title": "T", "author": None, "creator": None, "producer": None, "subject": None}
    assert body["pages"] == [{"page": 1, "text": " héllo \n"}, {"page": 2, "text": ""}]
    assert "héllo" in row.json


def test_extract_pages_keeps_going(spark):
    # Made-up document bytes: one valid UTF-8 text, one invalid.
    docs = spark.createDataFrame(
        [("good", bytearray("p1\fp2".encode())), ("bad", bytearray(b"\xff\xfe\xfa"))],
        "doc_id string, content binary",
    )
    out = doc_ops.extract_pages(docs, [("utf8", doc_ops.utf8_pages), ("latin1", doc_ops.latin1_pages)]).collect()
    rows = {(r.doc_id, r.backend, r.page): (r.text, r.error) for r in out}
    assert rows[("good", "utf8", 1)] == ("p1", None)
    assert rows[("good", "utf8", 2)] == ("p2", None)
    assert rows[("bad", "utf8", None)][1].startswith("UnicodeDecodeError")
    assert rows[("bad", "latin1", 1)][0] == "\xff\xfe\xfa"
