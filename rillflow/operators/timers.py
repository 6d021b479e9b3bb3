"""Keyed timers replayed over stored events: confirmation timeouts and scheduled emits.

Event-time timers fire when the watermark (largest event time seen over all keys) reaches
them. Over a stored table both the watermark and each key's first row are scans over
arrival order (``scan.running``), so neither the busiest key nor the global watermark
runs in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillflow.operators.scan import first_row, running


def confirmation_timeout(df: DataFrame, key: str, ts: str, order: str, within: int,
                         order_bucket: Column | None = None) -> DataFrame:
    """Per key: the first-arriving row's time and whether another row confirmed it.

    The first row sets a timer at ``first_ts + within``; it fires once the watermark
    (largest ``ts`` so far over all keys, zero delay) reaches it. A later row of the key
    confirms when it arrives before the timer fired and ``ts - first_ts <= within``.
    Returns ``key, first_ts, confirmed`` (1 or 0); every key gets a row.
    """
    wm = running(df, [], [order], {"_wm_before": ("max", F.col(ts))}, order_bucket,
                 inclusive=False)
    firsts = running(wm, [key], [order], {"_first": first_row([order], ts)}, order_bucket,
                     reuse_input=order_bucket is not None)
    first_ts = F.col("_first")[ts]
    confirms = ((F.col(order) != F.col("_first._o0"))
                & (F.col("_wm_before") < first_ts + F.lit(within))
                & (F.col(ts) - first_ts <= F.lit(within)))
    marked = firsts.withColumns({"_first_ts": first_ts, "_confirms": confirms.cast("int")})
    return marked.groupBy(key).agg(F.min("_first_ts").alias("first_ts"),
                                   F.max("_confirms").alias("confirmed"))


def scheduled_emit(df: DataFrame, key: str, ts: str, due: str, order: str,
                   payload: list[str], time_bucket: Column | None = None) -> DataFrame:
    """Pass every row through, and for each distinct (key, due) timer emit the key's row
    with the largest ``order`` among its rows with ``ts <= due``.

    Timers are merged into the rows as markers sorted after the rows of equal time, and a
    running maximum over the rows picks what each marker emits. Returns ``order``,
    ``key``, ``payload``, ``ts``, ``kind_out`` ('pass' or 'fired') and ``fire_ms``.
    ``time_bucket`` must be a slice of the ``ts`` column.
    """
    rows = df.select(order, key, ts, *payload, F.lit(0).alias("_timer"))
    timers = df.where(F.col(due).isNotNull()).select(
        F.lit(None).cast("bigint").alias(order), key, F.col(due).alias(ts),
        *[F.lit(None).cast(df.schema[p].dataType).alias(p) for p in payload],
        F.lit(1).alias("_timer")).distinct()
    merged = rows.unionByName(timers)
    pick = F.when(F.col("_timer") == 0, F.struct(
        F.col(order).alias("_id"), *[F.col(p) for p in payload], F.col(ts).alias("_ts")))
    scanned = running(merged, [key], [ts, "_timer", order], {"_pick": ("max", pick)},
                      time_bucket)
    fired = scanned.where((F.col("_timer") == 1) & F.col("_pick").isNotNull()).select(
        F.col("_pick._id").alias(order), key,
        *[F.col("_pick")[p].alias(p) for p in payload], F.col("_pick._ts").alias(ts),
        F.lit("fired").alias("kind_out"), F.col(ts).alias("fire_ms"))
    passed = df.select(order, key, *payload, ts, F.lit("pass").alias("kind_out"),
                       F.lit(None).cast(df.schema[ts].dataType).alias("fire_ms"))
    return passed.unionByName(fired)
