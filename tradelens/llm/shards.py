"""Assignment of documents to weighted shards by rendezvous hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_TASK = 100_000  # rows that one task numbers at most, on average
LEAST_PARTS = 16


def _scores(key: Column, weights: list[float], first: int = 0) -> Column:
    """(score, shard) of each shard for a key; the least score wins.  A score is an
    exponential variable with the shard's weight as its rate, so a shard wins in
    proportion to its weight, and adding one changes no other score."""
    def score(shard: Column, weight: Column) -> Column:
        uniform = (F.pmod(F.xxhash64(key, shard), F.lit(1 << 52)) + 0.5) / float(1 << 52)
        return F.struct((-F.log(uniform) / weight).alias("score"), shard.alias("shard"))

    numbers = F.array(*[F.lit(first + i) for i in range(len(weights))])
    return F.zip_with(numbers, F.array(*[F.lit(float(w)) for w in weights]), score)


def assign_shards(docs: DataFrame, weights: list[float], added_weight: float = 1.0, id_col: str = "doc_id",
                  text_col: str = "text", row_bytes: int = 16) -> DataFrame:
    """Put every row into one of ``len(weights)`` shards by its id alone.

    Returns the id, ``size`` (UTF-8 bytes of the text plus ``row_bytes``),
    ``text_crc32``, ``shard`` (from 0), ``slot`` (the row's place in its shard, without
    gaps from 0) and ``grown_shard``, the shard that the row would have if one more
    shard of ``added_weight`` joined: its present one or the new one.

    A null text has no bytes.  Rows that repeat an id share its shard, as do all rows
    with a null id.  Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    best = F.array_min(_scores(F.col("id"), weights))
    rows = docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + row_bytes).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    rows = rows.withColumn("best", best).withColumn("added", _scores(F.col("id"), [added_weight], len(weights))[0])
    placed = rows.select(
        "id", "size", "text_crc32", F.col("best.shard").alias("shard"), F.least("best", "added")["shard"].alias("grown_shard"))
    return _number(placed, len(weights)).select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", "slot", "grown_shard")


def _number(placed: DataFrame, shards: int) -> DataFrame:
    """Add ``slot``.  Each shard is cut into parts that tasks number on their own; the
    sizes of the parts before then give each part its first slot."""
    parts = max(LEAST_PARTS, placed.count() // (shards * ROWS_PER_TASK) + 1)
    # The checksum spreads rows that share an id, too.
    placed = placed.withColumn("part", F.pmod(F.xxhash64("id", "text_crc32"), F.lit(parts)).cast("int"))
    counts = placed.groupBy("shard", "part").count()
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "part").orderBy("id", "text_crc32", "size")
    numbered = placed.withColumn("place", F.row_number().over(within) - 1)
    return numbered.join(starts, ["shard", "part"]).withColumn("slot", F.col("start") + F.col("place"))
