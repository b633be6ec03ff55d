"""Connected components of a distributed edge list.

Alternates two steps until the edges stop changing: every node points its larger
neighbours at its least neighbour, then every node points its smaller neighbours
and itself there. Each step is a grouped minimum and a join, so neither a
component nor a node's neighbours are ever gathered in one place. The result of
each round is written to the shared checkpoint folder, which cuts the lineage, and
deleted after the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from penscore.sources.stores import Scratch


def _point_at_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """links: (node, other). Point the neighbours of each node at the least of them."""
    least = links.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
    out = links.join(least, "node")
    if larger_only:
        return out.where("other > node").select(F.col("other").alias("a"), F.col("least").alias("b")).where("a <> b")
    own = least.select(F.col("node").alias("a"), F.col("least").alias("b"))
    return out.select(F.col("other").alias("a"), F.col("least").alias("b")).union(own).where("a <> b")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (id, component) for every node of the edges (a, b); component is its least node.

    Self links and repeated links change nothing. Rows with a null end are left out.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    scratch, written, state = Scratch(edges.sparkSession), None, None
    while True:
        edges = scratch.keep(edges, "component_edges")
        if written is not None:
            scratch.drop(written)
        written = edges
        row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(row) == state or not row[0]:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component"))
            ).distinct()
        state = tuple(row)
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).union(
            edges.select(F.col("b").alias("node"), F.col("a").alias("other"))
        )
        stars = _point_at_least(both, larger_only=True).distinct()
        down = stars.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
        edges = _point_at_least(down, larger_only=False).distinct()
