"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: node, root.

    `links` has the columns a and b.  Each round hangs every node's larger neighbours on its
    smallest neighbour, then its smaller ones, until all links lead straight to a root.  That
    takes a number of rounds logarithmic in the size of the components; a node's neighbours
    are only ever aggregated, never gathered.
    """
    edges = written(_downward(links), "links")
    before = None
    while True:
        edges = written(_small_star(_large_star(edges)), "links")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state


def _downward(links: DataFrame) -> DataFrame:
    """Distinct links from the larger node a to the smaller node b."""
    return (
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Links each node's larger neighbours to the smallest of the node and its neighbours."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    larger = edges.select(F.col("b").alias("a"), F.col("a").alias("larger"))
    return _downward(larger.join(least, "a").select(F.col("larger").alias("a"), F.col("least").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return _downward(moved.unionByName(least.select("a", F.col("least").alias("b"))))
