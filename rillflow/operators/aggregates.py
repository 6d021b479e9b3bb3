"""Grouped aggregates (one row per group). All use map-side partial aggregation, so a hot
group costs one partial row per input partition before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillflow.functions.numeric import truncating_avg


def word_count(df: DataFrame, word: str = "word", frequency: str = "frequency",
               out: str = "frequency") -> DataFrame:
    """Total frequency per word as BIGINT."""
    return df.groupBy(word).agg(F.sum(F.col(frequency).cast("bigint")).alias(out))


def group_having(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column],
                 predicate: Column) -> DataFrame:
    """Grouped aggregate followed by a filter on the aggregate."""
    return df.groupBy(*keys).agg(*aggs).where(predicate)


def group_sum(df: DataFrame, keys: Sequence[str], value: str, out: str) -> DataFrame:
    """Sum of non-null ``value`` per group as BIGINT (null when every value is null)."""
    return df.groupBy(*keys).agg(F.sum(F.col(value).cast("bigint")).alias(out))


def group_count(df: DataFrame, keys: Sequence[str], column: str, out: str) -> DataFrame:
    """Count of non-null ``column`` per group."""
    return df.groupBy(*keys).agg(F.count(column).alias(out))


def group_int_avg(df: DataFrame, keys: Sequence[str], value: str, out: str) -> DataFrame:
    """Mean that keeps the integer type, truncated toward zero; null with no values."""
    agg = df.groupBy(*keys).agg(F.sum(F.col(value).cast("bigint")).alias("_s"),
                                F.count(value).alias("_n"))
    return agg.select(*keys, truncating_avg("_s", "_n").alias(out))


def approx_distinct(df: DataFrame, keys: Sequence[str], column: str, out: str,
                    lg_k: int = 14) -> DataFrame:
    """Estimated distinct non-null values per group from HyperLogLog sketches.

    Sketches (Apache DataSketches HLL, ``2**lg_k`` buckets) merge map-side, so the
    shuffle carries one compact sketch per group and task whatever the data size. Small
    groups stay in the sketch's exact list mode, so their counts do not suffer bucket
    collisions; large ones have a relative standard error of about ``1.04 / 2**(lg_k/2)``
    (0.8 % at the default).
    """
    return df.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k)).alias(out))
