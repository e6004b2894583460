"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundflow.llm.text import saved


def _stars(edges: DataFrame) -> DataFrame:
    """Tie the neighbours of each node to the smallest of them, ``edges`` being (node, other) in one or both directions."""
    least = edges.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    return edges.join(least, "node")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node that an edge names.

    ``edges`` has the columns ``a`` and ``b``.  Large stars and small stars
    alternate: neighbours above a node, then those below it, are tied to its
    smallest neighbour, until only stars around the smallest nodes are left.
    That takes a number of rounds that grows with the logarithm of the graph.
    Minima are partial aggregates and the joins back to them can be split, so
    a node with very many edges doesn't gather in one task.  An edge from a
    node to itself makes a component of one; no edges give no rows.
    """
    named = saved(edges.select("a", "b").filter("a IS NOT NULL AND b IS NOT NULL"), "edges")
    pairs = saved(named.filter("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
                  .distinct(), "stars")
    before = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = (_stars(both).filter("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
                 .distinct())
        below = _stars(large)
        small = (below.filter("other <> least").select(F.col("other").alias("node"), F.col("least").alias("other"))
                 .unionByName(below.select("node", F.col("least").alias("other"))).distinct())
        pairs = saved(small, "stars")
        now = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    every = named.select(F.col("a").alias("node")).unionByName(named.select(F.col("b").alias("node"))).distinct()
    stars = pairs.select("node", F.col("other").alias("component"))
    return every.join(stars, "node", "left").withColumn("component", F.coalesce("component", "node"))
