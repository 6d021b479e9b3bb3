"""Dwell time of keyed location reports.

A *visit* is a run of consecutive reports of one key from one area; a report is *new*
when it is the key's first or its area differs from the previous report's. From the
marked reports follow the time in the current visit, the time per area over all visits,
the visit number per area, the number of area switches and one row per visit.

Order within a key is ``(ts, tiebreak)``. Every step is a ``scan.running`` pass, so the
busiest key is processed in time slices (``bucket``) rather than in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillflow.operators.scan import id_bucket, last_row, running


def _ms_between(later: Column, earlier: Column) -> Column:
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / 1000).cast("bigint")


def mark_visits(df: DataFrame, key: str, area: str, ts: str, tiebreak: str,
                bucket: Column | None = None) -> DataFrame:
    """Add ``is_new``, ``prev_ts``, ``visit_start``, ``visit_idx`` (the key's visit count
    so far, from 1) and ``dwell_ms`` (time since the visit began, truncated to ms)."""
    order = [ts, tiebreak]
    slices = None
    if bucket is not None:
        df, slices = df.withColumn("_slice", bucket), "_slice"
    prev = running(df, [key], order,
                   {"_prev": last_row(order, F.col(area).alias("a"), F.col(ts).alias("t"))},
                   slices, inclusive=False)
    prev = prev.withColumns({
        "is_new": F.col("_prev").isNull() | (F.col("_prev.a") != F.col(area)),
        "prev_ts": F.col("_prev.t"),
    }).drop("_prev")
    marked = running(prev, [key], order, {
        "_start": last_row(order, F.col(ts).alias("t"), when=F.col("is_new")),
        "visit_idx": ("sum", F.col("is_new").cast("bigint")),
    }, slices, reuse_input=slices is not None)
    marked = marked.withColumn("visit_start", F.col("_start.t")).drop("_start")
    if slices:
        marked = marked.drop(slices)
    return marked.withColumn("dwell_ms", _ms_between(F.col(ts), F.col("visit_start")))


def per_area(marked: DataFrame, key: str, area: str, ts: str, tiebreak: str,
             bucket: Column | None = None, visit_no: bool = False, total: bool = False,
             compounded: bool = False) -> DataFrame:
    """Running values per (key, area) over marked reports.

    ``visit_no``: visits to this area so far. ``total``: ``total_ms``, the time in this
    area over all visits (the gap across a move counts for neither area). ``compounded``:
    ``compounded_ms``, the running sum of ``dwell_ms``, which overcounts by design.
    """
    aggs = {}
    if visit_no:
        aggs["visit_no"] = ("sum", F.col("is_new").cast("bigint"))
    if total:
        step = F.when(F.col("is_new"), F.lit(0)).otherwise(
            F.unix_micros(F.col(ts)) - F.unix_micros(F.col("prev_ts")))
        aggs["_total_us"] = ("sum", step)
    if compounded:
        aggs["compounded_ms"] = ("sum", F.col("dwell_ms"))
    res = running(marked, [key, area], [ts, tiebreak], aggs, bucket,
                  reuse_input=bucket is not None)
    if total:
        res = res.withColumn("total_ms", F.floor(F.col("_total_us") / 1000).cast("bigint")) \
            .drop("_total_us")
    return res


def visit_table(marked: DataFrame, key: str, area: str, ts: str,
                visit_slice: int = 4096) -> DataFrame:
    """One row per visit: key, area, ``visit_start``, ``visit_end``, ``n_reports``,
    ``dwell_ms`` and ``visit_no`` (which visit to this area it is, from 1)."""
    visits = marked.groupBy(key, "visit_idx").agg(
        F.first(area).alias(area), F.min(ts).alias("visit_start"),
        F.max(ts).alias("visit_end"), F.count(F.lit(1)).alias("n_reports"))
    visits = visits.withColumn("dwell_ms", _ms_between(F.col("visit_end"),
                                                       F.col("visit_start")))
    return running(visits, [key, area], ["visit_idx"], {"visit_no": ("count", F.lit(1))},
                   id_bucket("visit_idx", visit_slice))
