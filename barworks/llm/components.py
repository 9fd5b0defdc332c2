"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barworks.llm.storage import store


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has long columns ``a`` and ``b``.  Returns ``node`` and
    ``component``.  Every pass hangs the nodes around each node onto the
    smallest of them, first the larger ones and then the smaller ones, which
    turns any component into a star within a few passes.  Both steps only
    group by node, so a node with very many links is reduced before the
    shuffle.
    """
    edges = store(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.where("a <> b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        joined = larger.join(least, "a")
        smaller = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionAll(joined.select("a", F.col("m").alias("b")))
        edges = store(smaller.where("a <> b").distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
