"""Newly arrived files: each is opened once, and everything read from it stays in one row.

A row holds what every extractor made of the file (pages, metadata or an error) and the words and
boxes of its layout.  Choosing the best extraction, screening for keywords and laying out page dumps
are then expressions over that row, without a shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.functions.text import is_blank, strip
from tradelens.operators.documents import FORM_FEED, METADATA_FIELDS

Metadata = dict[str, str | None]
Box = tuple[int, float, float, float, float]
Word = tuple[int, float, float, float, float, str]

FILES_AT_ONCE = 16

_EDGES = [(edge, pa.float64()) for edge in ("x0", "x1", "top", "bottom")]
_WORDS = pa.list_(pa.struct([("page", pa.int32()), *_EDGES, ("text", pa.string())]))
_BOXES = pa.list_(pa.struct([("page", pa.int32()), *_EDGES]))
_READINGS = pa.list_(pa.struct([
    ("backend", pa.string()), ("pages", pa.list_(pa.string())), ("metadata", pa.map_(pa.string(), pa.string())), ("error", pa.string())]))
_POSITION = "page: int, x0: double, x1: double, top: double, bottom: double"
OPENED_SCHEMA = (
    "doc_id string, readings array<struct<backend: string, pages: array<string>, metadata: map<string, string>, error: string>>, "
    f"words array<struct<{_POSITION}, text: string>>, boxes array<struct<{_POSITION}>>, layout_error string")


@dataclass(frozen=True)
class FileFormat:
    """How to read one kind of file.  ``open`` turns bytes into an object that all other functions share.
    ``extractors`` give page texts and metadata (empty if they know none), in order of preference."""

    open: Callable[[bytes], Any]
    extractors: tuple[tuple[str, Callable[[Any], tuple[list[str | None], Metadata]]], ...]
    layout: Callable[[Any], tuple[list[Word], list[Box]]]


def _reason(exc: Exception) -> str:
    return f"{type(exc).__name__}: {exc}"


def _read(content: bytes | None, kind: FileFormat) -> tuple[list[dict], list[dict], list[dict], str | None]:
    try:
        if content is None:
            raise ValueError("no content")
        opened = kind.open(content)
    except Exception as exc:  # a file that can't be opened is reported and doesn't stop the others
        failed = [{"backend": name, "pages": [], "metadata": [], "error": _reason(exc)} for name, _ in kind.extractors]
        return failed, [], [], _reason(exc)
    readings = []
    for name, extract in kind.extractors:
        try:
            pages, metadata = extract(opened)
            found = {"pages": [None if p is None else str(p) for p in pages], "metadata": [(k, None if v is None else str(v)) for k, v in metadata.items()]}
            readings.append({"backend": name, "error": None} | found)
        except Exception as exc:
            readings.append({"backend": name, "pages": [], "metadata": [], "error": _reason(exc)})
    try:
        words, boxes = kind.layout(opened)
        words = [dict(zip(("page", "x0", "x1", "top", "bottom", "text"), (int(p), *map(float, edges), str(t)))) for p, *edges, t in words]
        boxes = [dict(zip(("page", "x0", "x1", "top", "bottom"), (int(p), *map(float, edges)))) for p, *edges in boxes]
        return readings, words, boxes, None
    except Exception as exc:
        return readings, [], [], _reason(exc)


def open_files(files: DataFrame, kind: FileFormat) -> DataFrame:
    """Read every file (``doc_id``, binary ``content``) once: its ``readings`` by extractor, ``words`` and
    ``boxes``, and ``layout_error``.  A file that can't be read gives a row with errors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, FILES_AT_ONCE):
                part = batch.slice(start, FILES_AT_ONCE)
                read = zip(*(_read(content.as_py(), kind) for content in part.column("content")))
                columns = map(pa.array, read, (_READINGS, _WORDS, _BOXES, pa.string()))
                yield pa.record_batch([part.column("doc_id"), *columns], names=["doc_id", "readings", "words", "boxes", "layout_error"])
    return files.select("doc_id", "content").mapInArrow(run, OPENED_SCHEMA)


def reading_of(backend: str) -> Column:
    """What one extractor made of the file."""
    return F.get(F.filter("readings", lambda r: r["backend"] == backend), F.lit(0))


def best_reading() -> Column:
    """The reading that holds in the end, or null.  In order, one that didn't fail takes over when it has
    more pages with text than the one that holds has pages."""
    def takes_over(holds: Column, reading: Column) -> Column:
        with_text = F.size(F.filter(reading["pages"], lambda p: ~is_blank(p)))
        return reading["error"].isNull() & (with_text > F.size(F.coalesce(holds["pages"], F.array().cast("array<string>"))))

    nothing = F.get("readings", F.lit(-1))
    return F.aggregate("readings", nothing, lambda holds, r: F.when(takes_over(holds, r), r).otherwise(holds))


def dumps(best: Column) -> tuple[Column, Column]:
    """A reading as plain text, page by page, and as a JSON object of metadata and pages."""
    pages = F.transform(F.coalesce(best["pages"], F.array().cast("array<string>")), lambda p: F.coalesce(p, F.lit("")))
    text = F.array_join(F.transform(pages, lambda p, i: F.concat(
        F.lit("--- Page "), (i + 1).cast("string"), F.lit(" ---\n"), strip(p), F.lit("\n\n"))), "")
    numbered = F.transform(pages, lambda p, i: F.struct((i + 1).alias("page"), p.alias("text")))
    metadata = F.coalesce(best["metadata"], F.create_map().cast("map<string, string>"))
    return text, F.to_json(F.struct(metadata.alias("metadata"), numbered.alias("pages")), {"ignoreNullFields": "false"})


def _texts(opened: dict) -> list[str]:
    return [page.get("text") or "" for page in opened["pages"]]


def _with_metadata(opened: dict) -> tuple[list[str], Metadata]:
    if opened.get("metadata") is None:
        raise ValueError("no metadata")
    known = {field: opened["metadata"].get(field) for field in METADATA_FIELDS}
    return _texts(opened), known if any(v is not None for v in known.values()) else {}


def _as_one_text(opened: dict) -> tuple[list[str], Metadata]:
    # The whole text ends each page with a form feed; those inside a page divide it.
    return "".join(text + FORM_FEED for text in _texts(opened)).split(FORM_FEED), {}


def _layout(opened: dict) -> tuple[list[Word], list[Box]]:
    pages = list(enumerate(opened["pages"], start=1))
    edges = ("x0", "x1", "top", "bottom")
    words = [(n, *(w[e] for e in edges), w["text"]) for n, page in pages for w in page.get("words") or []]
    return words, [(n, *(b[e] for e in edges)) for n, page in pages for b in page.get("boxes") or []]


# Layout files: one UTF-8 JSON object with metadata, and pages of text, words and boxes.  The first
# extractor reads metadata, too, and fails without any.
LAYOUT_FILES = FileFormat(
    open=lambda content: json.loads(content.decode("utf-8")),
    extractors=(("alpha", _with_metadata), ("beta", lambda opened: (_texts(opened), {})), ("whole", _as_one_text)),
    layout=_layout)
