"""Joining streams in one operator."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillflow.operators.windows import window_col


def cogroup_windows(left: DataFrame, right: DataFrame, keys: Sequence[str], ts: str, size_s: int,
                    aggs: Mapping[str, Callable[[Column, Column], Column]], delay: str | None = None) -> DataFrame:
    """Both streams' rows per key and time window, grouped together: keys, ``w_start`` and ``aggs``.

    The streams have the same columns. Each aggregate gets two conditions that tell whose a row
    is, so that the state holds a buffer per side, and windows with one side only come out too.
    With ``delay``, windows leave the state once the watermark has passed them, and later rows
    are dropped. Without it every late row corrects its window.
    """
    both = left.withColumn("_left", F.lit(True)).unionByName(right.withColumn("_left", F.lit(False)))
    if delay:
        both = both.withWatermark(ts, delay)
    sides = F.col("_left"), ~F.col("_left")
    grouped = both.groupBy(*keys, window_col(ts, size_s).alias("_w")).agg(*[agg(*sides).alias(n) for n, agg in aggs.items()])
    return grouped.select(*keys, F.col("_w.start").alias("w_start"), *aggs)
