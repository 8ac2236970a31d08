"""Connected components of a graph given as an edge table.

Alternates two contractions until the graph is a set of stars: every node's
larger neighbours, then every node's smaller neighbours, are linked to the
smallest node of the neighbourhood. Each contraction is one grouping and one
join. A node with very many neighbours is aggregated partially, and its join
partition can be split by adaptive execution. Every pass is written to the
shared checkpoint folder, so a lost executor costs one pass at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marigold.llm.tables import stored
from marigold.session import new_workspace


def link_larger(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    around = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    nearest = around.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("m"))
    return edges.join(nearest, "b").select("a", F.least("b", "m").alias("b")).distinct()


def link_smaller(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of these."""
    nearest = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(nearest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return nearest.select("a", F.col("m").alias("b")).unionAll(moved).distinct()


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """(node, component) for every node with a link; ``component`` is the
    smallest node it can reach, itself included.

    ``edges`` has columns a and b in either order. Links of a node with itself
    or with null are ignored."""
    work = new_workspace(edges.sparkSession, "components")
    ordered = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = stored(ordered.distinct(), f"{work}/0")
    state = F.struct(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")))
    before, step = None, 0
    while before != (now := links.agg(state).first()[0]):
        before, step = now, step + 1
        links = stored(link_smaller(link_larger(links)), f"{work}/{step}")
    members = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    centres = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return members.unionAll(centres)
