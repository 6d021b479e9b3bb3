"""Spreading through shared places, in rounds that feed those reached back in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillflow.session import materialize

ALWAYS = -(1 << 62)


def trace(presence: DataFrame, who: str, source: str) -> DataFrame:
    """``who, time, place, carriers`` of everyone whom something from ``source`` could have reached.

    ``presence(who, place, time)`` has no repeated rows. Someone is reached at the first time at
    which a carrier is in the same place, and is a carrier at all later times. ``place`` is the
    smallest such place at that time, and ``carriers`` are those there.

    A round looks at the people who were reached earlier than known so far. It marks the places and
    times where they now carry and that nobody marked before, so that every place and time is
    marked once in all rounds. The rounds end when nobody is reached earlier.
    """
    spark = presence.sparkSession
    here = materialize(presence.select(F.col(who).alias("who"), "place", "time"), "presence")
    reached = materialize(spark.createDataFrame([(source, ALWAYS)], "who string, since long"), "reached")
    newly, marked = reached, None
    while True:
        carried = here.join(newly, "who").where("time > since").select("place", "time").distinct()
        if marked is not None:
            carried = carried.join(marked, ["place", "time"], "left_anti")
        carried = materialize(carried, "marked")
        marked = carried if marked is None else materialize(marked.unionByName(carried), "marked")
        met = here.join(carried, ["place", "time"]).groupBy("who").agg(F.min("time").alias("found"))
        newly = materialize(met.join(reached, "who", "left").where("since is null or found < since")
                            .select("who", F.col("found").alias("since")), "reached")
        if newly.isEmpty():
            break
        reached = materialize(reached.unionByName(newly).groupBy("who").agg(F.min("since").alias("since")), "reached")

    carriers = here.join(reached, "who").where("time > since").groupBy("place", "time").agg(F.count(F.lit(1)).alias("carriers"))
    found = here.join(reached, "who").where("time = since").join(carriers, ["place", "time"])
    return (found.groupBy("who", "time").agg(F.min(F.struct("place", "carriers")).alias("first"))
            .select(F.col("who").alias(who), "time", "first.place", "first.carriers"))
