"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurekit.llm.tables import materialize


def _lowest(edges: DataFrame) -> DataFrame:
    """For each ``u``, the lowest of itself and its neighbours."""
    return edges.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges(a, b)``; a component is named by its lowest node.

    Alternates the large-star and small-star steps of Kiveris et al.: each links
    nodes to the lowest node they know of, until all edges form stars. Paths
    shrink geometrically, and no step holds a node's neighbours in one task.
    """
    known = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    known = materialize(known, "edges")
    state = None
    while True:
        # Large star: all higher neighbours of a node move to the lowest node it knows.
        both = known.union(known.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.join(_lowest(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        # Small star: a node and its lower neighbours move to the lowest of them.
        large = large.where("u <> v").distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        moved = large.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        known = materialize(moved.union(lowest.select("u", F.col("m").alias("v"))).distinct(), "edges")
        row = known.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if row == state:
            break
        state = row
    stars = known.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.union(known.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
