"""Keyword screening of document text: which listed keywords occur, the
documents that match, the match log, and keyword coverage over a corpus."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Medical screening terms, in report order.
MEDICAL_KEYWORDS = [
    "urine", "clinical", "diagnosis", "biochemistry", "blood", "hematology",
    "full body checkup", "treatment", "symptom", "patient", "pathology",
    "osteomalacia", "malabsorption", "renal", "kidney", "hepatic", "glucose",
    "creatinine",
]


def _distinct_in_order(words: list[str]) -> list[str]:
    return list(dict.fromkeys(words))


def match_keywords(texts: DataFrame, keywords: list[str] = MEDICAL_KEYWORDS) -> DataFrame:
    """Per document, the keywords that occur as substrings of its lowercased
    text, each once, in list order (empty when none).

    ``texts`` has ``doc_id`` and ``text``.  The text is lowercased once and
    every keyword is a JVM substring test; no Python runs per row.
    """
    kws = F.array(*[F.lit(k.lower()) for k in _distinct_in_order(keywords)])
    low = F.array(F.lower(F.coalesce(F.col("text"), F.lit(""))))
    # As an element of an array, the lower-case text is computed before the keywords are tried.
    found = F.transform(low, lambda text: F.filter(kws, lambda k: text.contains(k)))
    # Exploding the one list keeps later filters from computing it again.
    return texts.select("doc_id", F.explode(found).alias("keywords"))


def screen_documents(texts: DataFrame, keywords: list[str] = MEDICAL_KEYWORDS,
                     suffix: str = ".pdf") -> DataFrame:
    """Documents named ``*suffix`` (case-sensitive) with non-empty text and at
    least one keyword, with their keywords and the match-log line
    ``doc_id<TAB>kw1, kw2``."""
    docs = texts.where(F.col("doc_id").endswith(suffix) & (F.coalesce(F.length("text"), F.lit(0)) > 0))
    return match_lines(match_keywords(docs, keywords))


def match_lines(found: DataFrame) -> DataFrame:
    """The documents with keywords, and the log line of each."""
    return found.where(F.size("keywords") > 0).select(
        "doc_id", "keywords",
        F.concat(F.col("doc_id"), F.lit("\t"), F.array_join("keywords", ", ")).alias("line"),
    )


def write_match_log(matches: DataFrame, path: str) -> None:
    """Append each match's log line to the text log at ``path``."""
    matches.select("line").write.mode("append").text(path)


def keyword_document_counts(matches: DataFrame, keywords: list[str] = MEDICAL_KEYWORDS) -> DataFrame:
    """Per listed keyword: its 1-based place and the number of documents
    whose keyword list contains it (zero included).  Counting is a partial
    aggregate, so a keyword found in most documents is no hot spot."""
    kws = _distinct_in_order([k.lower() for k in keywords])
    counts = matches.select(F.explode("keywords").alias("keyword")).groupBy("keyword").agg(
        F.count(F.lit(1)).alias("documents")
    )
    # One row per listed keyword, made in place: the small, bounded side.
    listed = matches.sparkSession.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(k).alias("keyword"), F.lit(i).alias("position")) for i, k in enumerate(kws, start=1)
    ])))
    return counts.join(F.broadcast(listed), "keyword", "right").select(
        "keyword", "position", F.coalesce("documents", F.lit(0)).cast("long").alias("documents")
    )


HITS_AT_ONCE = 10_000  # hits that one task gathers before it hands them on


def _in_word(char: str) -> bool:
    """Whether a character is a letter or digit of any script ('' is neither)."""
    return bool(char) and (unicodedata.category(char)[0] == "L" or unicodedata.category(char) == "Nd")


def keyword_hits(pages: DataFrame, keywords: list[str] = MEDICAL_KEYWORDS, around: int = 40) -> DataFrame:
    """Every place where a keyword begins in the lowercased text of a page, overlapping ones included.

    ``pages`` has ``doc_id``, ``page`` and ``text``.  Returns these two, ``keyword``, ``position`` (in characters,
    from 1), ``excerpt`` (the keyword with up to ``around`` characters on both sides) and ``whole_word`` (whether no letter
    or digit touches it).  Null texts have no hits.

    One automaton finds all keywords in a single pass, so thousands of them take little longer than a few.
    """
    wanted = _distinct_in_order([k.lower() for k in keywords if k])
    schema = "doc_id string, page int, keyword string, position int, excerpt string, whole_word boolean"
    names = ["doc_id", "page", "keyword", "position", "excerpt", "whole_word"]
    types = [pa.string(), pa.int32(), pa.string(), pa.int32(), pa.string(), pa.bool_()]

    def packed(hits: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*hits), types)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for word in wanted:
            automaton.add_word(word, word)
        automaton.make_automaton()
        hits: list[tuple] = []
        for batch in batches:
            for doc_id, page, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
                for last, word in automaton.iter(text):
                    start, end = last + 1 - len(word), last + 1
                    alone = not _in_word(text[start - 1:start]) and not _in_word(text[end:end + 1])
                    hits.append((doc_id, page, word, start + 1, text[max(0, start - around):end + around], alone))
                    if len(hits) >= HITS_AT_ONCE:
                        yield packed(hits)
                        hits = []
        if hits:
            yield packed(hits)

    rows = pages.where("text IS NOT NULL").select("doc_id", F.col("page").cast("int"), F.lower("text").alias("text"))
    return rows.mapInArrow(run, schema) if wanted else pages.sparkSession.createDataFrame([], schema)
