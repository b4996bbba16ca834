"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeaudit.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)`` except those that
    are the smallest of their component; ``component`` is that smallest node.

    Alternates two steps until nothing changes: each node's larger neighbours,
    then each node's smaller neighbours, are linked to the smallest of them.
    Only minima are gathered for a node, never its list of neighbours.
    """
    stars = cut_lineage(_downwards(links.where("a != b")))
    before = None
    while (now := _digest(stars)) != before:
        before = now
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = (both.where("b > a").join(lowest, "a")
                  .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = (larger.join(lowest, "a").where("b != low")
                   .select(F.col("b").alias("a"), F.col("low").alias("b")))
        stars = cut_lineage(smaller.unionByName(lowest.withColumnRenamed("low", "b")).distinct())
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _downwards(links: DataFrame) -> DataFrame:
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
