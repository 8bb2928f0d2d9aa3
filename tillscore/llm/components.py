"""Connected components of a graph that lives in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscore.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach, from links (a, b) in either direction.

    Every step hangs each node's neighbours below the smallest one it knows, first the
    larger neighbours and then the smaller ones, until nothing moves.  Chains shorten by
    half or more each time.  Returns id and component; nulls and self-links are ignored.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    before = None
    while True:
        for larger in (True, False):
            ends = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
            lowest = ends.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
            moved = ends.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"), F.col("a").alias("u"))
            if larger:
                moved = moved.where("a > u").select("a", "b")
            else:
                moved = moved.select("a", "b").unionByName(lowest.select("a", F.col("low").alias("b")))
            edges = moved.where("a > b").distinct()
        edges = stored(edges)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        before = now
