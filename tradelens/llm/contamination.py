"""Passages of benchmark items in documents, found by one Aho-Corasick automaton."""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.kept import release

WINDOW = 10
BLOCK_CHARS = 1_000_000  # benchmark text in one automaton, which takes about 480 bytes for each character: half a gigabyte

# Letters, digits and everything beyond ASCII make words; A-Z count as a-z.
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
_RESULT = "id long, n_words long, n_hit long, items array<string>, spans array<struct<start:int,end:int>>"
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_PLACES = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))


def normalise(text: str | None) -> str:
    """The words of a text with one space around each, one character for each byte."""
    words = (text or "").encode().translate(_PLAIN).split()
    return f" {b' '.join(words).decode('latin-1')} " if words else ""


def windows(text: str | None, width: int) -> Iterator[str]:
    """The runs of ``width`` words of an item; a shorter item is one run."""
    words = normalise(text).strip(" ").split(" ") if normalise(text) else []
    for i in range(max(1, len(words) - width + 1) if words else 0):
        yield f" {' '.join(words[i:i + width])} "


def build_automaton(items: list[tuple[str, str | None]], width: int) -> tuple[ahocorasick.Automaton, list[set[str]]]:
    """An automaton over the distinct windows of all items, and the items that hold each window."""
    owners: dict[str, set[str]] = {}
    for item, text in items:
        for window in windows(text, width):
            owners.setdefault(window, set()).add(item)
    automaton = ahocorasick.Automaton()
    for number, window in enumerate(owners):
        automaton.add_word(window, (len(window), window.count(" ") - 1, number))
    if owners:
        automaton.make_automaton()
    return automaton, list(owners.values())


def _find(plain: str, automaton: ahocorasick.Automaton) -> tuple[list[dict[str, int]], set[int]]:
    """The hit stretches of a text, in word numbers, and the windows that occur in it."""
    places: list[dict[str, int]] = []
    seen, at, word = set(), 0, 0
    for end, (chars, words, window) in automaton.iter(plain) if len(automaton) else ():
        start = end - chars + 1
        # Windows of different lengths may end together, so starts can step back.
        word += plain.count(" ", at, start) if start >= at else -plain.count(" ", start, at)
        at, last = start, word + words - 1
        seen.add(window)
        if places and places[-1]["first"] <= word <= places[-1]["last"] + 1:
            places[-1]["last"] = max(places[-1]["last"], last)
        else:
            places.append({"first": word, "last": last})
    return places, seen


def _scan(items: list[tuple[str, str | None]], width: int):
    """Add the places and items found to each row's lists.  They are kept apart, so a passage that
    many items share takes no more room where it is repeated."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        automaton, owners = build_automaton(items, width)
        for batch in batches:
            places, found = [], []
            for text, places_before, items_before in zip(batch.column("text"), batch.column("places"), batch.column("items")):
                own, seen = _find(normalise(text.as_py()), automaton)
                places.append(places_before.as_py() + own)
                found.append(sorted(set(items_before.as_py()).union(*[owners[window] for window in seen])))
            yield pa.record_batch({"id": batch.column("id"), "text": batch.column("text"),
                                   "places": pa.array(places, _PLACES), "items": pa.array(found, pa.list_(pa.string()))})
    return run


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count words and map the hit ones back to the original text."""
    for batch in batches:
        sizes, n_hit, spans = [], [], []
        for text, hits in zip(batch.column("text"), batch.column("places")):
            text, hits = text.as_py() or "", hits.as_py()
            sizes.append(max(0, normalise(text).count(" ") - 1))
            edges = np.zeros(sizes[-1] + 1 if hits else 0, dtype=np.int64)
            for h in hits:
                edges[h["first"]] += 1
                edges[h["last"] + 1] -= 1
            hit = np.cumsum(edges) > 0
            n_hit.append(int(hit.sum()))
            own: list[dict[str, int]] = []
            for i, m in enumerate(_WORD.finditer(text) if hits else ()):
                if hit[i]:
                    if i and hit[i - 1]:
                        own[-1]["end"] = m.end()
                    else:
                        own.append({"start": m.start(), "end": m.end()})
            spans.append(own)
        yield pa.record_batch({
            "id": batch.column("id"), "n_words": pa.array(sizes, pa.int64()), "n_hit": pa.array(n_hit, pa.int64()),
            "items": batch.column("items"), "spans": pa.array(spans, _SPANS)})


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW, id_col: str = "doc_id",
                        text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                        block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Find where documents repeat ``width`` consecutive words of a benchmark item.

    Returns one row per document: the id, ``n_words``, ``n_hit`` (words inside such a
    passage), ``items`` (ids as sorted strings) and ``spans`` (the passages' start and end
    in the original text, in characters).  An item of fewer words counts as a whole.

    The automaton's size is bounded: a benchmark of more than ``block_chars`` characters is
    cut into blocks of about that size, and the documents are scanned once for each.  A null
    text has no words, an item without words occurs nowhere, items without id are ignored.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text")).where("item IS NOT NULL")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = total // block_chars + 1
    scanned = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                          F.expr("CAST(array() AS array<struct<first:int,last:int>>)").alias("places"),
                          F.expr("CAST(array() AS array<string>)").alias("items"))
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect()
        scan = _scan([tuple(row) for row in own], width)
        if block < blocks - 1:
            scanned = scanned.mapInArrow(scan, scanned.schema).checkpoint()  # so that a worker holds one automaton
    return scanned.mapInArrow(lambda batches: _summarise(scan(batches)), _RESULT).withColumnRenamed("id", id_col)
