"""Licence wordings in documents, found through a positional index of their rarest words.

A wording can only stand where its key phrase does.  The index holds, for each wording, the two
words of its key phrase that the fewest documents contain, with their positions in the phrase.
A document's places of both words, each less the word's position, meet exactly where
the phrase can start.  There the phrase is verified, and the rest of the wording is compared by
relative position.  Everything is a built-in expression, and no document leaves its row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.llm.license_texts import PASSAGES, PHRASES

# Between words: ASCII characters other than letters and digits.
_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    """The words in lower case.  Only A-Z matter: no other letter's lower case makes or
    breaks a word, and the wordings hold no letter that one turns into."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), _GAP), "")


def _plain(wording: str) -> list[str]:
    return re.findall("[a-z0-9]+", wording.lower())


def document_frequencies(docs: DataFrame, words: list[str], text_col: str = "text") -> dict[str, int]:
    """The number of documents that contain each of a few given words."""
    given = F.split(F.lit(" ".join(words)), " ")
    found = docs.select(F.explode(F.array_intersect(given, _words(F.col(text_col)))).alias("word"))
    counts = {row["word"]: row["count"] for row in found.groupBy("word").count().collect()}  # a row for each given word
    return {w: counts.get(w, 0) for w in words}


def _indexed(label: str, wording: str, key_phrase: str, is_phrase: bool, frequency: dict[str, int]) -> tuple[Column, set[str]]:
    """A wording as an entry of the index, and the words it is found by."""
    words, key = _plain(wording), _plain(key_phrase)
    key_at = next(i for i in range(len(words)) if words[i:i + len(key)] == key)
    once = sorted((w for w in key if key.count(w) == 1), key=lambda w: (frequency[w], w))
    rare, second = once[0], once[min(1, len(once) - 1)]
    entry = F.struct(
        F.lit(label).alias("label"), F.lit(is_phrase).alias("is_phrase"),
        F.split(F.lit(" ".join(words)), " ").alias("words"), F.split(F.lit(" ".join(key)), " ").alias("key"), F.lit(key_at).alias("key_at"),
        F.lit(rare).alias("rare"), F.lit(key.index(rare)).alias("rare_at"),
        F.lit(second).alias("second"), F.lit(key.index(second)).alias("second_at"))
    return entry, {rare, second}


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", enough: float = 0.8,
                  phrases: dict[str, str] = PHRASES, passages: list[tuple[str, str, str]] = PASSAGES) -> DataFrame:
    """Find licence phrases and passages of licences in every document.

    Returns one row per document: the id, ``n_words``, ``starts`` (the word numbers, from
    0, at which one of ``phrases`` stands), ``phrase_labels``, ``labels`` (those and the
    labels of passages) and ``score``, the largest share of a passage's words that stand where
    the passage has them, if its key phrase does; 1 where a phrase stands.  A passage gives its
    label from a share of ``enough``.

    Every key phrase needs a word that it holds only once.  A null text has no words.  Labels are sorted and
    distinct.  Other columns are ignored.
    """
    wordings = [(label, phrase, phrase, True) for phrase, label in phrases.items()] + [(*passage, False) for passage in passages]
    frequency = document_frequencies(docs, sorted({w for _, _, key, _ in wordings for w in _plain(key)}), text_col)
    entries, looked_up = zip(*[_indexed(*wording, frequency) for wording in wordings])
    index = F.array(*entries)

    # The places of the words that the index is asked for.
    placed = docs.select(F.col(id_col).alias("id"), _words(F.col(text_col)).alias("words"))
    hit = F.transform("words", lambda w, i: F.when(w.isin(sorted(set().union(*looked_up))), F.struct(w.alias("word"), i.alias("at"))))
    placed = placed.select("id", "words", F.size("words").cast("long").alias("n_words"), F.filter(hit, lambda x: x.isNotNull()).alias("hits"))
    placed = placed.select("*", F.array_distinct(F.transform("hits", lambda h: h["word"])).alias("present"))

    def phrase_starts(entry: Column) -> Column:
        """Where the places of both rare words agree on the start of the key phrase, and the phrase stands."""
        def starts(word: str) -> Column:
            own = F.filter("hits", lambda h: (h["word"] == entry[word]) & (h["at"] >= entry[f"{word}_at"]))
            return F.transform(own, lambda h: h["at"] - entry[f"{word}_at"])

        return F.filter(F.array_intersect(starts("rare"), starts("second")),
                        lambda s: F.slice("words", s + 1, F.size(entry["key"])) == entry["key"])

    def share(entry: Column, start: Column) -> Column:
        """The share of a passage's words in place, given where its key phrase starts."""
        first = start - entry["key_at"]  # may lie before the text: those words are missing
        there = F.slice("words", F.greatest(first, F.lit(0)) + 1, F.size(entry["words"]) + F.least(first, F.lit(0)))
        wanted = F.slice(entry["words"], F.lit(1) - F.least(first, F.lit(0)), F.size(entry["words"]))
        return F.size(F.filter(F.zip_with(there, wanted, lambda a, b: a == b), lambda same: same)) / F.size(entry["words"])

    possible = F.filter(index, lambda e: F.array_contains("present", e["rare"]) & F.array_contains("present", e["second"]))
    found = placed.select("id", "n_words", "words", F.transform(possible, lambda e: F.struct(
        e.alias("entry"), phrase_starts(e).alias("starts"))).alias("found"))
    found = found.select("id", "n_words", F.transform(F.filter("found", lambda f: F.size(f["starts"]) > 0), lambda f: F.struct(
        f["entry"]["label"].alias("label"), f["entry"]["is_phrase"].alias("is_phrase"), f["starts"].alias("starts"),
        F.array_max(F.transform(f["starts"], lambda s: share(f["entry"], s))).alias("share"))).alias("found"))

    def labels(kept) -> Column:
        return F.array_sort(F.array_distinct(F.transform(F.filter("found", kept), lambda f: f["label"])))

    return found.select(
        F.col("id").alias(id_col), "n_words",
        F.array_sort(F.flatten(F.transform(F.filter("found", lambda f: f["is_phrase"]), lambda f: f["starts"]))).alias("starts"),
        labels(lambda f: f["is_phrase"]).alias("phrase_labels"), labels(lambda f: f["share"] >= enough).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda f: f["share"])), F.lit(0.0)).alias("score"))
