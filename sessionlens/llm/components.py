"""Connected components of a graph given as edges, by alternating star operations.

Each round first links every node's larger neighbours to its smallest one, then
the smaller ones, until every component is a star around its smallest node. The
rounds grow with the logarithm of the graph's size. A node's neighbours are
only aggregated and joined, never gathered, and every round is written to the
shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.storage import cut_lineage


def _star(pairs: DataFrame) -> DataFrame:
    """Link the neighbours ``v`` of each ``u`` to the smallest of them and ``u``."""
    least = pairs.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    return pairs.join(least, "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges ``(a, b)``; the root is its component's smallest node.

    Edges from a node to itself and edges with a null end are ignored.
    """
    links = cut_lineage(edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                        .distinct())
    state = None
    while True:
        both = links.union(links.select("v", "u"))
        larger = _star(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        stars = _star(larger)
        links = cut_lineage(stars.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                            .union(stars.select("u", F.col("m").alias("v"))).distinct())
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if now == state:
            break
        state = now
    return links.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        links.select("v", "v").distinct())
