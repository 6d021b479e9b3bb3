"""Stream-style joins over tables: unbounded equi-join, interval join, window join and
window co-group.

The interval join adds a time slice to the equi-join key: each right row sits in one
slice and each left row looks only at the (at most two) slices its interval touches, so a
key with many rows is spread over its slices instead of landing in one task, and no pair
is produced twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillflow.operators.windows import window_col


def equi_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
              how: str = "inner") -> DataFrame:
    """Join on equal keys with no time bound; null keys never match, duplicates multiply.

    Spark picks the strategy: a broadcast when a side is measured small at run time,
    otherwise a sort-merge join with adaptive skew splitting.
    """
    return left.join(right, left[left_key] == right[right_key], how)


def _micros(seconds: float) -> int:
    return int(round(seconds * 1_000_000))


def interval_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                  left_ts: str, right_ts: str, lower_s: float, upper_s: float,
                  slice_s: float | None = None) -> DataFrame:
    """Pairs with equal keys and ``left_ts + lower <= right_ts <= left_ts + upper``.

    Both bounds are inclusive. ``slice_s`` (default: the interval length, at least 1 s)
    sets the time slice added to the join key.
    """
    width = _micros(slice_s or max(upper_s - lower_s, 1.0))
    lo, hi = _micros(lower_s), _micros(upper_s)
    r = right.withColumn("_slice", F.floor(F.unix_micros(F.col(right_ts)) / width))
    lts = F.unix_micros(F.col(left_ts))
    l_ = left.withColumn("_slice", F.explode(F.sequence(
        F.floor((lts + lo) / width), F.floor((lts + hi) / width))))
    cond = [l_[left_key] == r[right_key], l_["_slice"] == r["_slice"],
            r[right_ts] >= l_[left_ts] + F.make_dt_interval(
                F.lit(0), F.lit(0), F.lit(0), F.lit(lower_s)),
            r[right_ts] <= l_[left_ts] + F.make_dt_interval(
                F.lit(0), F.lit(0), F.lit(0), F.lit(upper_s))]
    return l_.join(r, cond, "inner").drop(l_["_slice"]).drop(r["_slice"])


def window_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                left_ts: str, right_ts: str, size_s: float) -> DataFrame:
    """All pairs with equal keys whose times fall in the same tumbling window."""
    l_ = left.withColumn("w_start", window_col(left_ts, size_s).start)
    r = right.withColumn("_rw", window_col(right_ts, size_s).start)
    return l_.join(r, (l_[left_key] == r[right_key]) & (l_["w_start"] == r["_rw"]),
                   "inner").drop("_rw")


def window_cogroup(left: DataFrame, right: DataFrame, key: str, left_ts: str,
                   right_ts: str, size_s: float, left_aggs: Sequence[Column],
                   right_aggs: Sequence[Column]) -> DataFrame:
    """Both sides' rows per key and tumbling window, either side possibly empty.

    Each side is aggregated on its own (partial aggregation), then the two summaries meet
    in a full outer join on (key, window): no pair of rows is ever materialised.
    Null keys are left out.
    """
    ls = left.where(F.col(key).isNotNull()).groupBy(
        F.col(key).alias("_k"), window_col(left_ts, size_s).start.alias("_ws")).agg(*left_aggs)
    rs = right.where(F.col(key).isNotNull()).groupBy(
        F.col(key).alias("_k"), window_col(right_ts, size_s).start.alias("_ws")).agg(*right_aggs)
    return ls.join(rs, ["_k", "_ws"], "full_outer") \
        .withColumnRenamed("_k", key).withColumnRenamed("_ws", "w_start")


def window_cogroup_apply(left: DataFrame, right: DataFrame, key: str, left_ts: str,
                         right_ts: str, size_s: float, fn, schema) -> DataFrame:
    """Hand both sides' rows for each key and tumbling window to ``fn(key, left, right)``
    (pandas frames, either possibly empty); ``key`` is ``(key, w_start)``.

    Use when the function needs the rows themselves; when it needs only per-side
    summaries, ``window_cogroup`` avoids moving rows into Python.
    """
    lw = left.withColumn("w_start", window_col(left_ts, size_s).start)
    rw = right.withColumn("w_start", window_col(right_ts, size_s).start)
    return lw.groupBy(key, "w_start").cogroup(rw.groupBy(key, "w_start")) \
        .applyInPandas(fn, schema)
