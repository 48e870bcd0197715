"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id that links reach) of every id in ``links`` (a, b).

    In each round, all neighbours of an id are linked to the smallest of them instead, first the larger
    ones, then the smaller ones. The rounds end when every id is linked to its component's smallest alone;
    their number grows with the logarithm of the longest chain. Work is spread by edges, not by component.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        edges = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        joined = edges.join(least, "a")
        nearer = joined.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(nearer.union(least.select("a", F.col("least").alias("b"))).distinct(), "links")
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before or not now[0]:
            break
        before = now
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
