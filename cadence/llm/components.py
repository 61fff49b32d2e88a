"""Connected components of a link table that never leaves the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); the component is its smallest node.

    Each round points a node's larger neighbours, then its smaller ones, at the smallest node it knows; rounds
    end when every node points at its component, after about the logarithm of the longest chain.  Nodes with very
    many links are never gathered: minima are aggregated before the shuffle, and the join that hands them out can
    be split.  Links with a null or to itself are ignored.
    """
    pairs = checkpointed(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("to"))
        larger = both.filter("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("to").alias("b")).distinct()
        # Now every link leads from a larger to a smaller node.
        smallest = larger.groupBy("a").agg(F.min("b").alias("to"))
        smaller = larger.join(smallest, "a").select(F.col("b").alias("a"), F.col("to").alias("b")).filter("a <> b")
        latest = checkpointed(smaller.unionByName(smallest.select("a", F.col("to").alias("b"))).distinct())
        # Finished when every node has one link and no link leads to a node that has one itself.
        roots = latest.select(F.col("b").alias("a")).distinct()
        unfinished = latest.join(roots, "a", "left_semi").limit(1).count() or latest.groupBy("a").count().filter("count > 1").limit(1).count()
        if not unfinished:
            break
        pairs = latest
    return latest.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        latest.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
