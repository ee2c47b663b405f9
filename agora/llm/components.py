"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.operators.iterate import cut_lineage


def components(edges: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every node of the edges (``a``, ``b``): root is its smallest reachable node.

    Each round every node takes the smallest root among its neighbours, then the root of
    that root, so long chains shorten by half. Only the number of changed nodes reaches
    the driver. Roots are checkpointed, which also lets Spark split a node with very many
    neighbours over several tasks. Self-links, repeated links and links with null are fine.
    """
    edges = edges.where("a <> b")
    links = cut_lineage(edges.select(F.col("a").alias("node"), F.col("b").alias("to"))
                        .union(edges.select("b", "a")).distinct())
    roots = cut_lineage(links.groupBy("node").agg(F.min("to").alias("root"))
                        .select("node", F.least("node", "root").alias("root")))
    while True:
        known = roots.select(F.col("node").alias("to"), F.col("root").alias("near"))
        best = links.join(known, "to").groupBy("node").agg(F.min("near").alias("near"))
        nearer = cut_lineage(roots.join(best, "node").select("node", "root", F.least("root", "near").alias("next")))
        jump = nearer.select(F.col("node").alias("next"), F.col("next").alias("far"))
        moved = cut_lineage(nearer.join(jump, "next", "left")
                            .select("node", "root", F.coalesce("far", "next").alias("next")))
        roots = moved.select("node", F.col("next").alias("root"))
        if not moved.where("root <> next").limit(1).count():
            return roots
