"""Row numbering over range partitions equals a plain row_number, also for
a group holding most rows, for ties and for many partitions."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from tradelens.operators.ordering import global_index


def test_grouped_numbering_matches_row_number(spark):
    # Group 'hot' holds 90% of the rows; numbering must still be 1..n per group.
    df = spark.range(0, 20000, numPartitions=16).select(
        F.when(F.col("id") % 10 == 0, F.concat(F.lit("g"), (F.col("id") % 7).cast("string")))
        .otherwise(F.lit("hot")).alias("grp"),
        (F.col("id") * 7919 % 10007).alias("k"),
        "id",
    )
    got = global_index(df, ["k", "id"], "n", start=1, partition_by=["grp"])
    want = df.select(F.row_number().over(Window.partitionBy("grp").orderBy("k", "id")).alias("n"), *df.columns)
    assert sorted(got.collect()) == sorted(want.collect())


def test_global_numbering_is_a_permutation(spark):
    df = spark.range(0, 5000, numPartitions=8).select((F.col("id") % 13).alias("k"), "id")
    got = global_index(df, ["k"], "seq")
    rows = got.collect()
    assert sorted(r.seq for r in rows) == list(range(5000))
    by_seq = [r.k for r in sorted(rows, key=lambda r: r.seq)]
    assert by_seq == sorted(by_seq)


def test_numbering_of_wide_rows_over_many_partitions(spark):
    # Enough wide rows to fill several partitions, which a second sort would cut elsewhere.
    df = spark.range(0, 400_000, numPartitions=16).select(
        F.xxhash64("id").alias("k"), (F.col("id") % 3).alias("grp"), F.repeat(F.sha2(F.col("id").cast("string"), 256), 4).alias("wide"))
    got = global_index(df, ["k"], "n").agg(F.min("n"), F.max("n"), F.countDistinct("n")).first()
    assert tuple(got) == (0, 399_999, 400_000)
    grouped = global_index(df, ["k"], "n", partition_by=["grp"]).groupBy("grp").agg(
        (F.max("n") + 1 == F.countDistinct("n")).alias("ok"), F.min("n").alias("first"))
    assert all(r.ok and r.first == 0 for r in grouped.collect())
