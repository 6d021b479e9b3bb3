"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillflow.session import materialize


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.hash("a", "b").cast("long")),
                           F.sum(F.pmod(F.xxhash64("a", "b"), F.lit(2**31)))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links(a, b)``; root is the smallest node reachable.

    Each round links every node to the smallest of its neighbours, first from the side of
    the larger and then of the smaller nodes, until nothing changes (a number of rounds
    that grows with the logarithm of the longest chain). The links stay in Spark tables in
    the shared checkpoint folder; only a checksum reaches the driver. Self-links and
    repeated links are harmless; no links give no rows.
    """
    def lowest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))

    links = materialize(
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while (now := _state(links)) != before:
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.where("b > a").join(lowest(both), "a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        down = large.where("a > b")
        small = (down.join(lowest(down), "a").where("b > low")
                 .select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(lowest(down).select("a", F.col("low").alias("b")))
                 .distinct())
        links = materialize(small, "links")
    return (links.select(F.col("a").alias("node"), F.col("b").alias("root"))
            .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()))
