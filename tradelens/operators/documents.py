"""Document operators: page text from several extractors, the ordered
best-extraction rule, metadata, whole text and page dumps.

Page rows are ``(doc_id, backend, priority, page, text, error)``: one row
per page, or one row with an ``error`` (and null page) when that extractor
failed on the document.  Everything below is grouping and joining on
``doc_id``; a group is one document's pages, never the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.functions.text import is_blank, stem, strip
from tradelens.operators.ordering import global_index
from tradelens.sources.named_files import file_stems, write_named_files

FORM_FEED = "\f"

# Metadata fields of a document, in output order.
METADATA_FIELDS = ["title", "author", "creator", "producer", "subject"]

# The extractor that supplies metadata.
METADATA_BACKEND = "alpha"

# Name given to pages split from a document's whole text.
WHOLE_TEXT_BACKEND = "whole"

# Rank of the whole-text pages among extractors: after the stored ones.
WHOLE_TEXT_PRIORITY = 3

# The extractors compared per document, as (name, priority), in fold order.
EXTRACTORS = [("alpha", 1), ("beta", 2), (WHOLE_TEXT_BACKEND, WHOLE_TEXT_PRIORITY)]

# Shown in a listing for a page without text.
NO_TEXT = "[No text found]"

PAGE_SCHEMA = "doc_id string, backend string, priority int, page int, text string, error string"


def split_pages(docs: DataFrame, text_col: str = "full_text") -> DataFrame:
    """One row per form-feed-separated piece of each document's text,
    empty and trailing pieces kept; ``page`` from 1.  Null text gives no rows."""
    pieces = F.split(F.col(text_col), FORM_FEED, -1)
    return docs.where(F.col(text_col).isNotNull()).select(
        "doc_id", F.posexplode(pieces).alias("_pos", "text")
    ).select("doc_id", (F.col("_pos") + 1).cast("int").alias("page"), "text")


def whole_text_pages(docs: DataFrame, priority: int = 3, backend: str = WHOLE_TEXT_BACKEND) -> DataFrame:
    """A document's whole text as one more extractor's page rows: its
    form-feed pieces, or one error row when the text is missing."""
    ok = split_pages(docs).select(
        "doc_id", F.lit(backend).alias("backend"), F.lit(priority).alias("priority"),
        "page", "text", F.lit(None).cast("string").alias("error"),
    )
    err_msg = F.coalesce(F.col("full_text_error"), F.lit("no text")) if "full_text_error" in docs.columns \
        else F.lit("no text")
    failed = docs.where(F.col("full_text").isNull()).select(
        "doc_id", F.lit(backend).alias("backend"), F.lit(priority).alias("priority"),
        F.lit(None).cast("int").alias("page"), F.lit(None).cast("string").alias("text"),
        err_msg.alias("error"),
    )
    return ok.unionByName(failed)


def candidate_pages(doc_files: DataFrame, doc_pages: DataFrame,
                    whole_priority: int = WHOLE_TEXT_PRIORITY) -> DataFrame:
    """All extractors' page rows: the stored extractors plus the whole text,
    which ranks after them."""
    stored = doc_pages.select(
        "doc_id", "backend", F.col("priority").cast("int").alias("priority"), "page", "text", "error"
    )
    return stored.unionByName(whole_text_pages(doc_files, priority=whole_priority))


def extractor_stats(doc_files: DataFrame, candidates: DataFrame,
                    extractors: list[tuple[str, int]] = EXTRACTORS) -> DataFrame:
    """Per document and extractor: failure, pages, non-blank pages and
    characters.  Every document gets a row for each of ``extractors``
    ((name, priority) pairs)."""
    per = candidates.groupBy("doc_id", "backend", "priority").agg(
        F.max(F.col("error").isNotNull()).alias("failed"),
        F.max("error").alias("error"),
        F.count(F.when(F.col("error").isNull(), F.lit(1))).alias("pages"),
        F.count(F.when(F.col("error").isNull() & ~is_blank("text"), F.lit(1))).alias("nonblank"),
        F.sum(F.when(F.col("error").isNull(), F.length(F.coalesce("text", F.lit(""))))).alias("chars"),
    )
    failed = F.coalesce(F.col("failed"), F.lit(False))
    # One row per document and configured extractor, made in place.
    listed = F.array(*[F.struct(F.lit(n).alias("backend"), F.lit(p).cast("int").alias("priority"))
                       for n, p in extractors])
    grid = doc_files.select("doc_id", F.inline(listed))
    return grid.join(per, ["doc_id", "backend", "priority"], "left").select(
        "doc_id", "backend", "priority", failed.alias("failed"),
        F.when(failed, F.col("error")).alias("error"),
        F.when(failed, 0).otherwise(F.coalesce("pages", F.lit(0))).cast("int").alias("pages"),
        F.when(failed, 0).otherwise(F.coalesce("nonblank", F.lit(0))).cast("int").alias("nonblank"),
        F.when(failed, 0).otherwise(F.coalesce("chars", F.lit(0))).cast("long").alias("chars"),
    )


def winners(stats: DataFrame) -> DataFrame:
    """The winning extractor per document (documents with no winner absent).

    Extractors are folded in priority order with a holder that starts with
    0 pages: a candidate that did not fail replaces the holder when its
    count of non-blank pages exceeds the holder's count of all pages.
    """
    cands = stats.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("priority", "backend", "failed", "pages", "nonblank"))).alias("c")
    )
    start = F.struct(F.lit(None).cast("string").alias("backend"), F.lit(0).alias("pages"))

    def step(holder: Column, cand: Column) -> Column:
        takes = ~cand["failed"] & (cand["nonblank"] > holder["pages"])
        return F.when(takes, F.struct(cand["backend"].alias("backend"), cand["pages"].alias("pages"))).otherwise(holder)

    held = F.aggregate("c", start, step)
    return cands.select("doc_id", held["backend"].alias("backend")).where(F.col("backend").isNotNull())


def best_extraction(candidates: DataFrame, won: DataFrame) -> DataFrame:
    """The winner's pages: ``page`` from 1 in page order, null text as ''."""
    pages = candidates.where(F.col("error").isNull()).join(won, ["doc_id", "backend"], "left_semi")
    numbered = global_index(pages.select("doc_id", "backend", "page", "text"), ["page"], "_n", start=1,
                            partition_by=["doc_id"])
    return numbered.select(
        "doc_id", "backend",
        F.col("_n").cast("int").alias("page"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def with_winner_flag(stats: DataFrame, won: DataFrame) -> DataFrame:
    flagged = won.select("doc_id", "backend", F.lit(True).alias("_won"))
    return stats.join(flagged, ["doc_id", "backend"], "left").withColumn(
        "won", F.coalesce("_won", F.lit(False))
    ).drop("_won")


def metadata_map(doc_files: DataFrame) -> Column:
    """The five metadata fields as a map when any is set, else an empty map."""
    any_set = F.lit(False)
    for f in METADATA_FIELDS:
        any_set = any_set | F.col(f).isNotNull()
    full = F.create_map(*[x for f in METADATA_FIELDS for x in (F.lit(f), F.col(f))])
    empty = F.create_map().cast("map<string,string>")
    return F.when(any_set, full).otherwise(empty)


def document_metadata(doc_files: DataFrame) -> DataFrame:
    """Per document: the metadata map and which extractor supplied it."""
    m = metadata_map(doc_files)
    return doc_files.select(
        "doc_id", m.alias("metadata"),
        F.when(F.size(m) > 0, F.lit(METADATA_BACKEND)).alias("source"),
    )


def document_text(doc_files: DataFrame, doc_pages: DataFrame, backend: str = "beta") -> DataFrame:
    """Whole text of each document from one extractor: pages in order
    joined by '\\n', null pages as ''; '' when it failed or has no pages."""
    rows = doc_pages.where(F.col("backend") == backend)
    per = rows.groupBy("doc_id").agg(
        F.max(F.col("error").isNotNull()).alias("_failed"),
        F.sort_array(
            F.collect_list(F.when(F.col("error").isNull(), F.struct("page", F.coalesce("text", F.lit("")).alias("t"))))
        ).alias("_pages"),
    )
    text = F.when(F.col("_failed"), F.lit("")).otherwise(F.array_join(F.col("_pages.t"), "\n"))
    return doc_files.select("doc_id").join(per, "doc_id", "left").select(
        "doc_id", F.coalesce(text, F.lit("")).alias("text")
    )


def page_text_listing(doc_pages: DataFrame, backend: str) -> DataFrame:
    """Each document's text as one extractor read it, page by page under a
    '--- Page N ---' line, unchanged; a page without text says so.  Documents
    on which the extractor failed are absent."""
    per = doc_pages.where(F.col("backend") == backend).groupBy("doc_id").agg(
        F.count("error").alias("_errors"), F.sort_array(F.collect_list(F.struct("page", "text"))).alias("_pages"))
    blocks = F.transform("_pages", lambda p, i: F.concat(
        F.lit("--- Page "), (i + 1).cast("string"), F.lit(" ---\n"),
        F.coalesce(F.nullif(p["text"], F.lit("")), F.lit(NO_TEXT)), F.lit("\n")))
    return per.where("_errors = 0").select("doc_id", F.array_join(blocks, "").alias("listing"))


def page_dumps(doc_files: DataFrame, best_pages: DataFrame) -> DataFrame:
    """Per document: ``name`` (file stem), ``txt`` (a '--- Page N ---' block
    of stripped text per page) and ``json`` ({metadata, pages}); a document
    without a winner gets '' and empty pages."""
    per = best_pages.groupBy("doc_id").agg(
        F.first("backend").alias("_backend"),
        F.sort_array(F.collect_list(F.struct("page", "text"))).alias("_pages"),
    )
    joined = doc_files.join(per, "doc_id", "left")
    blocks = F.transform(
        F.col("_pages"),
        lambda p: F.concat(F.lit("--- Page "), p["page"].cast("string"), F.lit(" ---\n"), strip(p["text"]), F.lit("\n\n")),
    )
    txt = F.coalesce(F.array_join(blocks, ""), F.lit(""))
    meta = F.when(F.col("_backend") == METADATA_BACKEND, metadata_map(doc_files)).otherwise(
        F.create_map().cast("map<string,string>")
    )
    pages = F.coalesce(F.col("_pages"), F.array().cast("array<struct<page:int,text:string>>"))
    body = F.struct(meta.alias("metadata"), pages.alias("pages"))
    return joined.select(
        "doc_id",
        stem("doc_id").alias("name"),
        txt.alias("txt"),
        F.to_json(body, {"ignoreNullFields": "false"}).alias("json"),
    )


def write_page_dumps(dumps: DataFrame, path: str) -> None:
    """Write ``<stem>.txt`` and ``<stem>_pages.json`` for every document below the new folder ``path``."""
    named = dumps.join(file_stems(dumps), "doc_id")
    write_named_files(named.select(F.inline(F.array(
        F.struct(F.concat("stem", F.lit(".txt")).alias("file"), F.col("txt").alias("value")),
        F.struct(F.concat("stem", F.lit("_pages.json")).alias("file"), F.col("json").alias("value"))))), path)


def extract_pages(docs: DataFrame, decoders: list[tuple[str, Callable[[bytes], Iterable[str]]]]) -> DataFrame:
    """Decode each document's bytes with every decoder, in order.

    ``docs`` has ``doc_id`` and ``content`` (binary), e.g. from
    ``scan_documents``.  A decoder maps bytes to page texts.  Output: one row
    per document, decoder and page (``priority`` = decoder's place from 1),
    or one row with ``error`` when that decoder raised; other decoders and
    documents go on.  Decoding runs in Python over Arrow batches.
    """
    import pandas as pd

    names = [n for n, _ in decoders]

    def decode(batches):
        for pdf in batches:
            out = {k: [] for k in ("doc_id", "backend", "priority", "page", "text", "error")}
            for doc_id, content in zip(pdf["doc_id"], pdf["content"]):
                for prio, (name, fn) in enumerate(decoders, start=1):
                    try:
                        if content is None:
                            raise ValueError("no content")
                        texts = list(fn(bytes(content)))
                    except Exception as exc:  # a failing decoder becomes an error row
                        texts, err = None, f"{type(exc).__name__}: {exc}"
                    if texts is None:
                        rows = [(None, None, err)]
                    else:
                        rows = [(i, t, None) for i, t in enumerate(texts, start=1)]
                    for page, text, error in rows:
                        out["doc_id"].append(doc_id)
                        out["backend"].append(name)
                        out["priority"].append(prio)
                        out["page"].append(page)
                        out["text"].append(text)
                        out["error"].append(error)
            yield pd.DataFrame(out).astype({"page": "Int32", "priority": "int32"})

    assert names, "at least one decoder is needed"
    return docs.select("doc_id", "content").mapInPandas(decode, PAGE_SCHEMA)


def utf8_pages(content: bytes) -> list[str]:
    """Decoder for plain-text documents: UTF-8, pages split at form feeds."""
    return content.decode("utf-8").split(FORM_FEED)


def latin1_pages(content: bytes) -> list[str]:
    """Decoder for single-byte text documents, pages split at form feeds."""
    return content.decode("latin-1").split(FORM_FEED)


def pdf_text_pages(content: bytes) -> list[str]:
    """Decoder for PDF files via pypdf, when that library is installed."""
    try:
        from pypdf import PdfReader
    except ImportError as exc:
        raise RuntimeError("reading PDF files needs the pypdf package") from exc
    import io

    reader = PdfReader(io.BytesIO(content))
    return [(p.extract_text() or "") for p in reader.pages]
