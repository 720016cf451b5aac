"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.session import ensure_checkpoint_dir


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the edges ``a, b`` (integers); a component is named by its smallest node.

    Alternates two star operations until nothing changes: each node sends its larger
    neighbours, then its smaller ones, to the smallest node it sees. Rounds grow with
    the logarithm of the graph's size, every round is checkpointed, and minima are
    aggregated before they are shuffled, so that a node may have any number of edges.
    """
    ensure_checkpoint_dir(edges.sparkSession)

    def hang(directed: DataFrame) -> DataFrame:
        """Link every neighbour ``b`` of ``a`` to the smallest of them all."""
        smallest = directed.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        return directed.join(smallest, "a").select("a", "b", "least")

    current = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct().checkpoint()
    before = None
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = hang(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        hung = hang(larger)
        smaller = (hung.select(F.col("b").alias("a"), F.col("least").alias("b"))
                   .unionByName(hung.select("a", F.col("least").alias("b"))).filter("a <> b").distinct())
        current = smaller.checkpoint()
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    stars = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
