"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of a graph with the smallest node that they reach.

    ``links`` has long columns ``a`` and ``b``; direction, repeats and loops do
    not matter.  Returns ``node`` and ``component`` for each node with a link to
    another one.  Every step links a node's larger, then its smaller neighbours
    to the smallest one near it, until each component is a star around its
    smallest node.  Links, not groups, are the unit of work, so no task gathers a
    component; the steps grow with the logarithm of the longest path.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    edges = edges.where(F.col("u") != F.col("v")).distinct().checkpoint()
    before = None
    while True:
        summary = edges.agg(F.count("*").alias("n"), F.sum(F.hash("u", "v").cast("decimal(38,0)")).alias("h")).first()
        if summary == before or summary["n"] == 0:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v")).distinct()
        before = summary
        both = edges.union(edges.select("v", "u"))
        nearest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(nearest, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where(F.col("u") != F.col("v")).distinct()
        nearest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(nearest, "u").select(F.explode(F.array(
            F.struct(F.col("v").alias("u"), F.col("m").alias("v")), F.struct("u", F.col("m").alias("v")))).alias("e"))
        edges = small.select("e.*").where(F.col("u") != F.col("v")).distinct().checkpoint()
