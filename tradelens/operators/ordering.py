"""Numbering rows in a global order without funnelling them through one task.

A window with no PARTITION BY moves every row into a single partition, and a
window per group moves a hot group into one task.  Here Spark range-partitions
and sorts the rows on (group, order) and writes them once, each with its
partition and its place in it.  Rows are then numbered as
offset-of-partition-within-group + place.  A group that spans many partitions is
numbered by many tasks.

Both passes must see the same partitions, and Spark may cut them differently when
it sorts again, so the sorted rows always come from the written table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.session import new_run_dir


def global_index(df: DataFrame, order: list[Column | str], name: str, start: int = 0,
                 partition_by: list[str] | None = None) -> DataFrame:
    """Add ``name``: the 0- or 1-based position of each row in ``order``,
    counted from ``start`` within each group of ``partition_by`` (or over
    all rows).  Returns the index as the first column, then ``df``'s columns.

    The sorted rows are kept in the session's shared folder (see
    ``tradelens.session.shared_dir``) for as long as the result may be read.
    """
    groups = list(partition_by or [])
    path = new_run_dir(df.sparkSession, "ordered_rows")
    df.orderBy(*groups, *order).select(
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mono"),
        *df.columns,
    ).write.parquet(path)
    with_ids = df.sparkSession.read.parquet(path)
    # One row per (partition, group): bounded by partitions x groups, not rows.
    counts = with_ids.groupBy("_pid", *groups).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first")
    )
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_pid", *groups, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    if not groups:
        # Only one row per partition: a tiny table to broadcast.
        return with_ids.join(F.broadcast(offsets), "_pid").select(
            (F.col("_offset") + F.col("_mono") - F.col("_first") + F.lit(start)).alias(name), *df.columns
        )
    left, right = with_ids.alias("_l"), offsets.alias("_r")
    cond = F.col("_l._pid") == F.col("_r._pid")
    for g in groups:
        cond = cond & F.col(f"_l.{g}").eqNullSafe(F.col(f"_r.{g}"))
    return left.join(right, cond).select(
        (F.col("_r._offset") + F.col("_l._mono") - F.col("_r._first") + F.lit(start)).alias(name),
        *[F.col(f"_l.{c}").alias(c) for c in df.columns],
    )
