"""The inbox run by hand.  All files are made up for the tests."""

from __future__ import annotations

import json
import os

import pytest

from tradelens.operators import inbox
from tradelens.plans.inbox import process_inbox


def _files_below(folder: str) -> dict[str, str]:
    found = {}
    for top, _, names in os.walk(folder):
        for name in names:
            with open(os.path.join(top, name), encoding="utf-8", newline="") as file:
                found[os.path.relpath(os.path.join(top, name), folder)] = file.read()
    return found


def _word(text, x0, top):
    return {"text": text, "x0": x0, "x1": x0 + 10, "top": top, "bottom": top + 4}


def _page(text, words=()):
    return {"text": text, "words": list(words), "boxes": []}


def _content(pages, metadata=None) -> bytes:
    return json.dumps({"metadata": metadata, "pages": pages}).encode()


@pytest.fixture(scope="module")
def arrived(spark):
    table = [_word("Test", 10, 20), _word("Result", 40, 20), _word("Glucose", 10, 28), _word('5,5 "ok"', 40, 28)]
    far = [_word("End", 10, 80)]
    no_edge = {"text": "x", "x0": None, "x1": 1, "top": 1, "bottom": 2}
    files = {
        "/in/a/r.layout": _content([_page(" Glucose é\n", table + far), _page(None)], {"title": "T", "author": None}),
        "/in/b/r.layout": _content([_page("one\ftwo"), _page("three")]),
        "/in/b/r.LAYOUT": _content([_page("blood", [no_edge])], {}),
        "/in/b/cut.layout": _content([_page("renal")])[:-9],
        "/in/b/none.layout": None,
        "/in/b/empty.layout": _content([]),
    }
    return spark.createDataFrame([(k, bytearray(v) if v is not None else None) for k, v in files.items()], "doc_id string, content binary")


def test_inbox_run_reports_and_writes_every_file(spark, arrived, tmp_path):
    out, log = f"{tmp_path}/run", f"{tmp_path}/log"
    found = {r.doc_id: tuple(r)[1:] for r in process_inbox(arrived, out, log).collect()}
    assert {k: v[:5] for k, v in found.items()} == {
        "/in/a/r.layout": ("alpha", 2, "T", ["glucose"], 2),
        # The whole text has a page more with text than the two pages that beta found.
        "/in/b/r.layout": ("whole", 4, None, [], 0),
        "/in/b/r.LAYOUT": ("alpha", 1, None, ["blood"], 0),
        "/in/b/cut.layout": (None, 0, None, [], 0),
        "/in/b/none.layout": (None, 0, None, [], 0),
        "/in/b/empty.layout": (None, 0, None, [], 0),
    }
    assert {k for k, v in found.items() if v[5]} == {"/in/b/cut.layout", "/in/b/none.layout"}

    pages = _files_below(f"{out}/pages")
    assert len(pages) == 12 and sum(name.startswith("in/b/r") for name in pages) == 4
    assert pages["in/a/r.txt"] == "--- Page 1 ---\nGlucose é\n\n--- Page 2 ---\n\n\n"
    assert json.loads(pages["in/a/r_pages.json"]) == {
        "metadata": {"title": "T", "author": None, "creator": None, "producer": None, "subject": None},
        "pages": [{"page": 1, "text": " Glucose é\n"}, {"page": 2, "text": ""}]}
    assert (pages["in/b/cut.txt"], json.loads(pages["in/b/cut_pages.json"])) == ("", {"metadata": {}, "pages": []})
    assert _files_below(f"{out}/tables") == {
        "in/a/r_table_1.csv": 'Test,Result\nGlucose,"5,5 ""ok"""\n', "in/a/r_table_2.csv": "End\n"}

    process_inbox(arrived, f"{tmp_path}/again", log)
    lines = [r.value for r in spark.read.text(log).collect()]
    assert sorted(lines) == sorted(["/in/a/r.layout\tglucose", "/in/b/r.LAYOUT\tblood"] * 2)


def test_each_file_is_opened_once(spark, arrived, tmp_path):
    def opened(content: bytes) -> dict:
        with open(tmp_path / "opened", "a", encoding="utf-8") as log:
            log.write("x")
        return inbox.LAYOUT_FILES.open(content)

    kind = inbox.FileFormat(opened, inbox.LAYOUT_FILES.extractors, inbox.LAYOUT_FILES.layout)
    process_inbox(arrived, f"{tmp_path}/run", f"{tmp_path}/log", kind)
    assert (tmp_path / "opened").read_text() == "x" * 5
