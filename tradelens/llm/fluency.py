"""Text quality by an interpolated, modified Kneser-Ney model of words.

The model is counted on trusted text and gives every document a perplexity; each
language has its own limit, a quantile of its trusted documents.

A word is judged by the one before it.  Words and pairs of words are kept by their hash in
a table that grows with the trusted text and stays distributed: documents are joined to it.
For that, the log-probability of a text is written as a sum over its words and pairs, in
which those that the table lacks count nothing.
"""

from __future__ import annotations

import functools
import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.llm import members
from tradelens.llm.settings import STORED_STEPS, session_settings
from tradelens.llm.texts import mix, powers
from tradelens.session import new_run_dir

_U = np.uint64
EDGE = 1  # stands for a text's start and end
STEPS = 8  # documents are joined in so many steps, each of which frees its disk for the next
SPACE, JOINED, SINGLE = 0, 1, 2
# Scripts written without spaces: each character counts as a word.
UNSPACED = [(0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x2E80, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF)]


@functools.cache
def _kinds() -> np.ndarray:
    """How each character forms words: letters, marks and digits join, others stand alone."""
    kinds = {"L": JOINED, "M": JOINED, "N": JOINED, "Z": SPACE, "C": SPACE}
    found = np.array([kinds.get(unicodedata.category(chr(c))[0], SINGLE) for c in range(0x110000)], np.uint8)
    for first, last in UNSPACED:
        part = found[first:last + 1]
        part[part == JOINED] = SINGLE
    return found


def _words(text: str) -> np.ndarray:
    """One hash for each word and each other visible character, with case."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = np.concatenate([[SPACE], _kinds()[codes], [SPACE]])
    own, joined = kinds[1:-1] == SINGLE, kinds == JOINED
    starts = np.flatnonzero(own | (joined[1:-1] & ~joined[:-2]))
    ends = np.flatnonzero(own | (joined[1:-1] & ~joined[2:])) + 1
    sums = np.zeros(len(codes) + 1, _U)
    np.cumsum((codes.astype(_U) + _U(1)) * powers(len(codes)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(len(codes) + 1, inverse=True)[starts])


def _pairs(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word, the next one, and the hash of both.  The edge comes before the first word
    and after the last; a text without words has no pairs."""
    words = _words(text) if text else np.zeros(0, _U)
    before = np.concatenate([[_U(EDGE)], words]) if len(words) else words
    after = np.roll(before, -1)
    return before, after, mix(before * _U(0xD6E8FEB86659FD93) + after)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words (with a null ``before``) and pairs of each batch: uses, and texts that have them."""
    for batch in batches:
        words, pairs = [np.zeros((2, 0), _U)], [np.zeros((4, 0), _U)]
        for text in batch.column("text").to_pylist():
            before, after, both = _pairs(text)
            kinds, uses = np.unique(before, return_counts=True)
            words.append(np.stack([kinds, uses.astype(_U)]))
            grams, first, uses = np.unique(both, return_index=True, return_counts=True)
            pairs.append(np.stack([grams, uses.astype(_U), before[first], after[first]]))
        for kind in (np.concatenate(words, 1), np.concatenate(pairs, 1)):
            grams, first, place, texts = np.unique(kind[0], return_index=True, return_inverse=True, return_counts=True)
            uses = np.bincount(place, kind[1], len(grams)).astype(np.int64)
            ends = [pa.array(row[first].view(np.int64)) for row in kind[2:]] or [pa.nulls(len(grams), pa.int64())] * 2
            yield pa.record_batch({"gram": pa.array(grams.view(np.int64)), "before": ends[0], "after": ends[1],
                                   "n": pa.array(uses), "texts": pa.array(texts)})


def _ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words and pairs of each text, with their uses."""
    for batch in batches:
        for row, text in zip(batch.column("row").to_pylist(), batch.column("text").to_pylist()):
            before, _, both = _pairs(text)
            if len(before):
                grams, uses = np.unique(np.concatenate([before, both]), return_counts=True)
                yield pa.record_batch({"row": pa.array(np.full(len(grams), row)), "size": pa.array(np.full(len(grams), len(before), np.int32)),
                                       "gram": pa.array(grams.view(np.int64)), "n": pa.array(uses.astype(np.int32))})


@dataclass
class FluencyModel:
    """``grams`` has ``gram``, ``value`` (what each use adds to a text's log-probability) and
    ``shared`` (whether several trusted texts have it); ``unknown`` is the log-probability of a
    word that no trusted text has."""

    grams: DataFrame
    unknown: float


def _less(counts: DataFrame, n: str) -> Column:
    """What is taken from counts of 1, 2 and more, by how many counts are 1 to 4."""
    a, b, c, d = (max(1, x) for x in counts.agg(*[F.count_if(F.col(n) == k) for k in (1, 2, 3, 4)]).first())
    share = a / (a + 2 * b)
    raw = (1 - 2 * share * b / a, 2 - 3 * share * c / b, 3 - 4 * share * d / c)
    one, two, more = (min(max(value, 0.1), k + 0.9) for k, value in enumerate(raw))
    return F.when(F.col(n) == 1, one).when(F.col(n) == 2, two).otherwise(more)


def train(trusted: DataFrame, text_col: str = "text") -> FluencyModel:
    """Count all words and pairs of the trusted texts and smooth them.

    A word's own probability counts the different words before it, not its uses.  Pairs give
    part of their probability to single words, and these to one unknown word and all others
    alike.
    """
    spark = trusted.sparkSession
    out = new_run_dir(spark, "fluency")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        with session_settings(spark, STORED_STEPS):
            rows.write.parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    counts = stored(trusted.select(F.col(text_col).alias("text")).mapInArrow(
        _count, "gram long, before long, after long, n long, texts long").groupBy("gram").agg(
        F.min("before").alias("before"), F.min("after").alias("after"), F.sum("n").alias("n"), F.sum("texts").alias("texts")), "counts")
    pairs = counts.where("before IS NOT NULL")
    pairs = pairs.withColumn("less", _less(pairs, "n"))
    none = F.lit(0)
    words = stored(
        counts.where("before IS NULL").select("gram", "n", "texts", none.cast("double").alias("freed"), none.alias("kinds"))
        .union(pairs.select("before", none, none, "less", none)).union(pairs.select("after", none, none, none, F.lit(1)))
        .groupBy("gram").agg(*[F.sum(c).alias(c) for c in ("n", "texts", "freed", "kinds")]), "words")
    less = _less(words, "kinds")
    size, total, freed = words.agg(F.count("*"), F.sum("kinds"), F.sum(less)).first()
    if not size:
        return FluencyModel(words.select("gram", F.lit(0.0).alias("value"), F.lit(False).alias("shared")), 0.0)
    unknown = freed / total / (size + 1)
    words = words.withColumn("alone", (F.col("kinds") - less) / total + unknown)
    known = pairs.join(words.select(F.col("gram").alias("before"), "freed"), "before").join(
        words.select(F.col("gram").alias("after"), "alone"), "after")
    shared = (F.col("texts") > 1).alias("shared")
    grams = words.select("gram", F.log(F.col("alone") / unknown * F.col("freed") / F.col("n")).alias("value"), shared).union(
        known.select("gram", F.log1p((F.col("n") - F.col("less")) / (F.col("freed") * F.col("alone"))), shared))
    return FluencyModel(stored(grams, "grams"), math.log(unknown))


def perplexities(rows: DataFrame, model: FluencyModel) -> DataFrame:
    """``perplexity`` and ``by_others`` for each ``row`` (a number) with a ``text`` that has
    words.  The second leaves out what only one trusted text has, so that a trusted text is
    judged by the others.  Rows with the same number must have the same text."""
    found = rows.select("row", "text").mapInArrow(_ask, "row long, size int, gram long, n int").join(model.grams, "gram")
    added = F.col("n") * F.col("value")
    # Every text has the edge once, which counts the rows of one number.
    sums = found.groupBy("row").agg(F.sum(added).alias("all"), F.sum(F.when(F.col("shared"), added).otherwise(0.0)).alias("others"),
                                    (F.max("size") * F.sum(F.when(F.col("gram") == EDGE, F.col("n")))).alias("size"))
    return sums.select("row", *[F.exp(-F.col(c) / F.col("size") - model.unknown).alias(name)
                                for c, name in (("all", "perplexity"), ("others", "by_others"))])


def rate_documents(docs: DataFrame, trusted_ids: DataFrame, quantile: float = 0.995, id_col: str = "doc_id",
                   text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Rate every document by a model of the trusted ones.

    ``trusted_ids`` has a column named ``id_col``.  Returns one row per document: the id,
    ``lang``, ``perplexity`` (of a trusted document, under the others), ``most`` (the
    ``quantile`` of the trusted documents in its language, or of all where it has none) and
    ``kept``.

    A text without words has no perplexity and is not kept.  Without trusted text, there is no
    perplexity and everything else is kept.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = rows.withColumn("row", F.xxhash64("id", "text"))
    trusted = trusted_ids.select(F.col(id_col).cast("long").alias("id")).where("id IS NOT NULL").distinct()
    # Only texts that may be trusted are shuffled.  The ids grow with the corpus, so they are never broadcast.
    likely = members.chosen(rows.select("id", "text", members.bit_of("id").alias("bit")), "bit",
                            members.bitmap_of(trusted.select(members.bit_of("id"))), True)
    model = train(likely.join(trusted.hint("merge"), "id", "left_semi"))
    out = new_run_dir(docs.sparkSession, "perplexities")
    with session_settings(docs.sparkSession, STORED_STEPS):
        for step in range(STEPS):
            part = rows.where(F.pmod("row", F.lit(STEPS)) == step)
            perplexities(part, model).write.mode("append").parquet(out)
    rated = docs.sparkSession.read.parquet(out)
    scores = rows.select("id", "lang", "row", F.coalesce(F.col("text").rlike(r"\S"), F.lit(False)).alias("filled")).join(
        rated, "row", "left").join(trusted.withColumn("trusted", F.lit(True)), "id", "left").select(
        "id", "lang", "filled", "trusted", F.when(F.col("trusted"), F.col("by_others")).otherwise(F.col("perplexity")).alias("perplexity")).checkpoint()
    known = scores.where("trusted AND perplexity IS NOT NULL")
    limit = F.percentile_approx("perplexity", quantile, 10_000)
    by_language = known.where("lang IS NOT NULL").groupBy("lang").agg(limit.alias("own"))
    overall = known.agg(limit.alias("overall"))
    found = scores.join(by_language, "lang", "left").join(F.broadcast(overall), how="cross")  # one row
    most = F.coalesce("own", "overall", F.lit(float("inf")))
    kept = F.when(F.col("overall").isNull(), F.col("filled")).otherwise(F.coalesce(F.col("perplexity") <= most, F.lit(False)))
    return found.select(F.col("id").alias(id_col), "lang", "perplexity", most.alias("most"), kept.alias("kept"))
