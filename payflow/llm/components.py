"""Connected components of a large, sparse graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payflow.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """(id, component_id) for every id in `links` (a, b); the component's smallest id names it.

    Links contract to stars around smaller ids: each round joins every node's neighbours to the smallest
    of them, first the larger neighbours, then the smaller. The number of rounds grows with the logarithm
    of the longest chain. Every exchange is a plain aggregate or join, so busy nodes are combined before
    the shuffle or split by adaptive joins. Self-links count as nodes; repeated links and nulls are harmless.
    """
    clean = links.where("a is not null and b is not null").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    nodes = stored(clean, "links")
    edges, before = nodes.where("a > b"), None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b")
        edges = stored(smaller.union(least.select("a", F.col("m").alias("b"))).distinct(), "stars")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first()
        if now == before:
            break
        before = now
    ids = nodes.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    return ids.join(edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")), "id", "left").select(
        "id", F.coalesce("component_id", "id").alias("component_id"))
