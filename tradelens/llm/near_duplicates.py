"""Groups of documents whose word shingles are nearly the same.

An exact similarity join with adaptive, multi-match prefixes.  Two sets with a
Jaccard similarity of at least ``near / whole`` share so many shingles that, in
one common order of all shingles, the first few of both sets (their prefixes)
must meet.  A longer prefix must meet more often: with ``level`` more shingles,
``level`` matches are needed.  Each set picks the level with the least estimated
cost of reading and verifying candidates.

The order is rarest first, so what makes a document its own fills its prefix:

1. Every text becomes a shingle set; equal sets are one class from then on.
2. A part of the shingle space is counted over all classes.  A class with more
   shingles of its own than a near copy may have links to nothing.
3. The others, few in most corpora, get exact counts and prefixes.
4. Every prefix shingle first pairs its smallest set with the others.  Sets that
   these links connect need no more pairs, so a large group of near copies costs
   its size, not its square.  The remaining pairs follow.
5. Links are verified on whole sets and closed to components.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.llm.components import connected_components
from tradelens.llm.batches import slices
from tradelens.llm.members import bit_of, bitmap_of, holds
from tradelens.llm.texts import shingles

LEVELS = 4  # prefix levels that a set can choose from
VERIFY_COST = 20.0  # of one candidate, in shingle matches
SIGNATURE_BITS = 256


def _digest(found: np.ndarray) -> bytes:
    return hashlib.blake2b(found.tobytes(), digest_size=16).digest()


def _long_lists(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.zeros(len(parts) + 1, dtype=np.int32)
    np.cumsum([len(p) for p in parts], out=offsets[1:])
    values = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def _signature(found: np.ndarray) -> np.ndarray:
    """Whether the set has an odd number of shingles in each of 256 bins."""
    odd = np.bincount((found >> np.uint64(40)).astype(np.int64) % SIGNATURE_BITS, minlength=SIGNATURE_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def _summaries(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [shingles((text.as_py() or "").encode(), width) for text in batch.column("text")]
            yield pa.record_batch({"id": batch.column("id"), "n": pa.array([len(s) for s in sets], pa.int64()),
                                   "digest": pa.array([_digest(s) for s in sets], pa.binary())})
    return run


def _counted(width: int, counted_in: int):
    """The shingles to count over all documents, each with the key of its class."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [shingles((text.as_py() or "").encode(), width) for text in batch.column("text")]
            keys = np.array([int.from_bytes(_digest(s)[:8], signed=True) for s in sets], dtype=np.int64)
            parts = [s[s % np.uint64(counted_in) == 0] for s in sets]
            yield pa.record_batch({"key": np.repeat(keys, [len(p) for p in parts]),
                                   "shingle": np.concatenate([np.zeros(0, np.uint64), *parts]).view(np.int64)})
    return run


def _sets(width: int, bitmap: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            batch = batch.filter(pa.array(holds(bitmap, batch.column("bit").to_numpy())))
            sets = [shingles((text.as_py() or "").encode(), width) for text in batch.column("text")]
            yield pa.record_batch({"id": batch.column("id"), "digest": pa.array([_digest(s) for s in sets], pa.binary()),
                                   "signature": _long_lists([_signature(s) for s in sets]), "shingles": _long_lists(sets)})
    return run


def _ceil_share(n: Column, share: int, whole: int) -> Column:
    """ceil(n * share / whole) in whole numbers."""
    return F.floor((n * share + (whole - 1)) / whole).cast("long")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3,
                          near: int = 9, whole: int = 10, counted_in: int = 4) -> DataFrame:
    """Group documents that are connected by links between near copies.

    A document's set holds its distinct runs of ``width`` words (white space
    separates words, A-Z count as a-z); a shorter text is one run.  Documents link
    when ``whole`` * intersection >= ``near`` * union.  One shingle in ``counted_in`` is counted
    over all documents: a matter of cost alone, which should be well above 1 - near / whole.

    Returns one row per input row: the id, ``n_shingles``, and ``component_id``, the
    smallest id that links lead to, the document's own included.  Documents without
    words (or with a null text) have no shingles and link to nothing.  Rows with a
    null id keep their row, link to nothing and have a null ``component_id``.  Rows
    that repeat an id count as one document with several texts.  Other columns are
    ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = texts.mapInArrow(_summaries(width), "id long, n long, digest binary").checkpoint()
    classes = rows.where(F.col("n") > 0).groupBy("digest", "n").agg(F.min("id").alias("first_id")).where(
        F.col("first_id").isNotNull())

    found = connected_components(_links(texts, classes, width, near, whole, counted_in))
    members = classes.select("digest", "first_id", _key().alias("node")).join(found, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    grouped = members.join(smallest, "component").select("digest", "component_id")
    own = rows.select("id", F.col("n").alias("n_shingles"), "digest").join(grouped, "digest", "left")
    return own.select(
        F.col("id").alias(id_col), "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"),
    )


def _key() -> Column:
    """A short name for a class of equal sets: the start of its digest."""
    return F.conv(F.hex(F.substring("digest", 1, 8)), 16, -10).cast("long")


def _links(texts: DataFrame, classes: DataFrame, width: int, near: int, whole: int, counted_in: int) -> DataFrame:
    """Verified links (a, b) that connect all classes of a component."""
    # A near copy lacks at most this many shingles of the other set.
    spare = F.col("n") - _ceil_share(F.col("n"), near, whole)

    # Own shingles: those counted in one class only.  Minima and maxima are combined
    # before the shuffle, so a shingle in a third of all documents is one row a task.
    seen = texts.select("text").mapInArrow(_counted(width, counted_in), "key long, shingle long")
    owned = seen.groupBy("shingle").agg(F.min("key").alias("key"), F.max("key").alias("other")).where(
        F.col("key") == F.col("other")).groupBy("key").count()
    open_classes = classes.withColumn("key", _key()).join(owned, "key", "left").where(
        F.coalesce("count", F.lit(0)) <= spare).select("digest", "n", "first_id").checkpoint()

    bitmap = bitmap_of(open_classes.select(bit_of("first_id")))
    sets = texts.select("id", "text", bit_of("id").alias("bit")).mapInArrow(
        _sets(width, bitmap), "id long, digest binary, signature array<long>, shingles array<long>")
    sets = sets.join(open_classes.select("digest", "n", F.col("first_id").alias("id")), ["digest", "id"]).dropDuplicates(
        ["digest"]).select(_key().alias("id"), "n", "signature", "shingles").checkpoint()

    prefixes = _prefixes(sets, spare, near, whole).checkpoint()
    by_hub = _verified(_hub_pairs(prefixes, near, whole), sets, near, whole).checkpoint()
    hubs = connected_components(by_hub).select(F.col("node").alias("id"), F.col("component").alias("hub"))
    rest = _verified(_other_pairs(prefixes, hubs, near, whole), sets, near, whole)
    return by_hub.union(rest)


def _prefixes(sets: DataFrame, spare: Column, near: int, whole: int) -> DataFrame:
    """One row for each prefix shingle that several sets have.

    ``position`` counts from 1 in the set's order, rarest first.  ``level`` is the
    one that the set looks up others with; ``listed`` is the level from which a
    larger set finds it under this shingle.
    """
    shingle = sets.select("id", F.explode("shingles").alias("shingle"))
    counts = shingle.groupBy("shingle").agg(F.count("*").alias("sets")).where(F.col("sets") > 1)
    # Shingles of one set only come first in its order and meet nothing: their number is enough.
    shared = shingle.join(counts, "shingle").groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("sets", "shingle"))).alias("shared"))
    n = F.col("n")
    own = n - F.size("shared")

    def cost(level: int) -> Column:
        read = F.aggregate(
            F.slice("shared", 1, F.greatest(F.lit(0), spare + level - own).cast("int")), F.lit(0.0), lambda s, x: s + x["sets"])
        return F.struct((read + read * VERIFY_COST / level).alias("cost"), F.lit(level).alias("level"))

    # A set of m shingles can meet in m places at most, so small sets stay at level 1.
    levels = [F.when(n - spare >= level, cost(level)) for level in range(1, LEVELS + 1)]
    # The larger of two linked sets is looked up by the smaller one's shorter prefix.
    listed_spare = n - _ceil_share(n, 2 * near, near + whole)
    placed = sets.drop("shingles").join(shared, "id").withColumn("level", F.least(*levels)["level"]).select(
        "id", "n", "signature", "level", own.alias("own"), spare.alias("spare"), listed_spare.alias("listed_spare"),
        F.posexplode(F.slice("shared", 1, F.greatest(F.lit(0), spare + LEVELS - own).cast("int"))).alias("at", "s"))
    position = F.col("own") + F.col("at") + 1
    return placed.select(
        F.col("s.shingle").alias("shingle"), "id", "n", "signature", "level",
        (position <= F.col("spare") + F.col("level")).alias("looks_up"),
        F.greatest(F.lit(1), position - F.col("listed_spare")).alias("listed"))


def _close(left: str, right: str, near: int, whole: int) -> Column:
    """A cheap test that all links pass: sizes are near, and so are signatures.
    Bins that differ in parity differ in at least one shingle."""
    a, b = F.col(f"{left}.n"), F.col(f"{right}.n")
    differ = sum((F.bit_count(F.col(f"{left}.signature")[i].bitwiseXOR(F.col(f"{right}.signature")[i]))
                  for i in range(SIGNATURE_BITS // 64)), F.lit(0))
    return (b * whole >= a * near) & (a * whole >= b * near) & (differ * (whole + near) <= (a + b) * (whole - near))


def _hub_pairs(prefixes: DataFrame, near: int, whole: int) -> DataFrame:
    """Each set with the smallest one listed under each of its prefix shingles."""
    hubs = prefixes.where(F.col("listed") <= 1).groupBy("shingle").agg(
        F.min(F.struct("n", "id", "signature")).alias("hub")).select("shingle", "hub.*")
    return prefixes.alias("l").join(hubs.alias("r"), "shingle").where(
        (F.col("l.id") != F.col("r.id")) & _close("l", "r", near, whole)
    ).select(F.col("l.id").alias("a"), F.col("r.id").alias("b")).distinct()


def _other_pairs(prefixes: DataFrame, hubs: DataFrame, near: int, whole: int) -> DataFrame:
    """Candidates among sets that are not connected yet."""
    labelled = prefixes.join(hubs, "id", "left").withColumn("hub", F.coalesce("hub", "id"))
    # A shingle whose sets are all joined already needs no pairs.
    mixed = labelled.groupBy("shingle").agg(F.min("hub").alias("low"), F.max("hub").alias("high")).where(
        F.col("low") < F.col("high")).select("shingle")
    labelled = labelled.join(mixed, "shingle")
    larger = (F.col("l.n") > F.col("r.n")) | ((F.col("l.n") == F.col("r.n")) & (F.col("l.id") > F.col("r.id")))
    met = labelled.where("looks_up").alias("l").join(labelled.alias("r"), "shingle").where(
        larger & (F.col("l.hub") != F.col("r.hub")) & (F.col("r.listed") <= F.col("l.level")) & _close("l", "r", near, whole))
    return met.groupBy(F.col("l.id").alias("a"), F.col("r.id").alias("b")).agg(
        F.count("*").alias("met"), F.first("l.level").alias("level")).where(F.col("met") >= F.col("level")).select("a", "b")


def _verified(pairs: DataFrame, sets: DataFrame, near: int, whole: int) -> DataFrame:
    """The pairs whose whole sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
    common = F.size(F.array_intersect("x", "y"))
    return pairs.join(left, "a").join(right, "b").where(
        common * whole >= (F.size("x") + F.size("y") - common) * near).select("a", "b")
