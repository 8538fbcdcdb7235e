"""Connected components of an undirected graph held as DataFrames.

Alternates two steps on the edge list until it no longer changes.  The large
star step points every larger neighbour of a node at the node's smallest
neighbour; the small star step does the same for the node and its smaller
neighbours.  Each pair of steps shortens paths geometrically, so the number of
rounds grows with the logarithm of the longest chain, and what remains is one
star per component around its smallest node.  Minima are pre-aggregated
before the shuffle, and every round is written to the shared checkpoint
folder, so a lost executor costs one round at most.  No join broadcasts a side,
so the driver's memory does not grow with the graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylvan.session import by_shuffle, cut_lineage


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``nodes`` has a column ``id`` and ``edges`` columns ``src, dst`` (of the
    same orderable type; structs compare field by field).  Returns
    ``id, component``.  Only nodes with an edge take part in the rounds;
    every other node is a component of its own.
    """
    links = cut_lineage(edges.where(F.col("src") != F.col("dst"))
                        .select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("root"))
                        .distinct())
    before, now = None, _state(links)
    while now != before and now[0]:
        links = cut_lineage(_small_star(_large_star(links)))
        before, now = now, _state(links)
    return (nodes.select("id").join(by_shuffle(links.withColumnRenamed("node", "id")), "id", "left")
            .select("id", F.coalesce("root", "id").alias("component")))


def _state(links: DataFrame) -> tuple[int, int | None]:
    """The number of links and a sum that changes with any of them."""
    row = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
    return row[0], row[1]


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
    smallest = both.groupBy("node").agg(F.min(F.least("node", "root")).alias("smallest"))
    return (both.join(by_shuffle(smallest), "node").where(F.col("root") > F.col("node"))
            .select(F.col("root").alias("node"), F.col("smallest").alias("root")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("node").agg(F.min("root").alias("smallest"))
    moved = (links.join(by_shuffle(smallest), "node").where(F.col("root") != F.col("smallest"))
             .select(F.col("root").alias("node"), F.col("smallest").alias("root")))
    return moved.unionByName(smallest.withColumnRenamed("smallest", "root")).distinct()
