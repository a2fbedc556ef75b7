"""Connected components of document links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.llm.corpus import settle


def _lowest(links: DataFrame) -> DataFrame:
    """For each u of (u, v) rows the lowest of u and its v."""
    return links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))


def components(links: DataFrame) -> DataFrame:
    """Map every node of (a, b) links to the smallest node that it reaches: (id, component).

    Alternates two steps until nothing moves: every node hands its larger neighbours, then
    itself and its smaller ones, to the smallest of them.  Both only aggregate and join by
    node, and the number of links never grows.  Each round is written to shared storage.
    """
    ordered = lambda rows: rows.where("u <> v").distinct()
    links = settle(ordered(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))), "links")
    told = None
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = ordered(both.join(_lowest(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")))
        small = large.join(_lowest(large), "u")
        links = settle(ordered(small.select(F.col("v").alias("u"), F.col("m").alias("v"))
                               .union(small.select("u", F.col("m").alias("v")))), "links")
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v") % 1_000_000_007)).first()
        if state == told:
            return links.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
                links.select("v", "v").distinct())
        told = state
