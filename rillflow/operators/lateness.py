"""Event-time watermarks and late data, replayed exactly over stored arrival order.

On a live stream Spark's ``withWatermark`` moves between micro-batches, which is looser.
Over a stored table the watermark seen by each row is a prefix maximum over arrival order
across all keys; ``scan.running`` computes it in parallel slices of arrival order and
carries each slice's maximum forward through a table with one row per slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillflow.operators.scan import running
from rillflow.operators.windows import window_col


def watermark(df: DataFrame, ts: str, order: Sequence[str], delay_s: float,
              out: str = "wm", inclusive: bool = True,
              bucket: Column | None = None, before_us: int | None = None) -> DataFrame:
    """Largest ``ts`` over all rows up to this one in arrival ``order`` (only earlier rows
    when not ``inclusive``), minus ``delay_s``; null before any row. ``before_us`` is the
    largest time, in microseconds, of rows that came before those of ``df``."""
    res = running(df, [], order, {"_max": ("max", F.col(ts))}, bucket, inclusive=inclusive)
    delay = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(float(delay_s)))
    highest = F.col("_max") if before_us is None else F.greatest("_max", F.timestamp_micros(F.lit(before_us)))
    return res.withColumn(out, highest - delay).drop("_max")


def lateness_labels(df: DataFrame, ts: str, order: Sequence[str], size_s: float,
                    delay_s: float, lateness_s: float = 0.0, tick_us: int = 1,
                    bucket: Column | None = None, before_us: int | None = None) -> DataFrame:
    """Label each row against its tumbling window and the watermark of earlier rows.

    With ``e`` = window end minus one clock tick (``tick_us``) and ``wm`` the watermark
    before the row: ``on_time`` when ``wm`` is null or ``e > wm``; ``refire`` when
    ``e <= wm < e + lateness``; else ``dropped``. Adds ``w_start``, ``w_end``, ``wm``
    and ``label``.
    """
    res = watermark(df, ts, order, delay_s, out="wm", inclusive=False, bucket=bucket, before_us=before_us)
    res = res.withColumn("_w", window_col(ts, size_s)).withColumns(
        {"w_start": F.col("_w.start"), "w_end": F.col("_w.end")}).drop("_w")
    e = F.col("w_end") - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0),
                                            F.lit(tick_us / 1_000_000))
    late = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(float(lateness_s)))
    label = (F.when(F.col("wm").isNull() | (e > F.col("wm")), F.lit("on_time"))
             .when(F.col("wm") < e + late, F.lit("refire"))
             .otherwise(F.lit("dropped")))
    return res.withColumn("label", label)
