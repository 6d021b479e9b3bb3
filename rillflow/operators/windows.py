"""Time and count windows.

Tumbling and sliding windows are epoch-aligned ``[start, end)`` slices computed with
``window()``; aggregations over them use partial aggregation. Sessions and count windows
are ordered per key and use ``scan.running``, so a hot key is split into slices.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillflow.functions.numeric import truncating_div
from rillflow.operators.scan import last_row, running


def _dur(seconds: float) -> str:
    if float(seconds).is_integer():
        return f"{int(seconds)} seconds"
    return f"{int(round(seconds * 1_000_000))} microseconds"


def window_col(ts: str | Column, size_s: float, slide_s: float | None = None) -> Column:
    """The ``struct<start, end>`` windows of ``ts`` (one per row unless sliding)."""
    col = F.col(ts) if isinstance(ts, str) else ts
    if slide_s is None or slide_s == size_s:
        return F.window(col, _dur(size_s))
    return F.window(col, _dur(size_s), _dur(slide_s))


def window_agg(df: DataFrame, keys: Sequence[str], ts: str | Column, size_s: float,
               aggs: Sequence[Column], slide_s: float | None = None,
               start: str | None = "w_start", end: str | None = None) -> DataFrame:
    """Aggregate per key and time window, exposing the window start and/or end."""
    grouped = df.groupBy(*keys, window_col(ts, size_s, slide_s).alias("_w")).agg(*aggs)
    cols = list(keys)
    if start:
        cols.append(F.col("_w.start").alias(start))
    if end:
        cols.append(F.col("_w.end").alias(end))
    return grouped.select(*cols, *[c for c in grouped.columns if c not in keys and c != "_w"])


def sessions(df: DataFrame, keys: Sequence[str], ts: str, gap: Column,
             tiebreak: str, bucket: Column | None = None,
             start: str = "s_start", end: str = "s_end", count: str = "n") -> DataFrame:
    """Sessions per key: each row spans ``[ts, ts + gap)`` and spans that overlap or touch
    merge. ``gap`` is an interval column, so each row may set its own gap.

    A row opens a session when its time is after every earlier span end of the key;
    numbering sessions is a running sum of those openings. ``bucket`` must be a slice of
    ``ts`` (for example ``scan.time_bucket(ts, 300)``).
    """
    order = [ts, tiebreak]
    spans = df.withColumn("_end", F.col(ts) + gap)
    marked = running(spans, keys, order, {"_reach": ("max", F.col("_end"))}, bucket,
                     inclusive=False)
    marked = marked.withColumn(
        "_open", (F.col("_reach").isNull() | (F.col(ts) > F.col("_reach"))).cast("bigint"))
    numbered = running(marked, keys, order, {"_sid": ("sum", F.col("_open"))}, bucket,
                       reuse_input=bucket is not None)
    return numbered.groupBy(*keys, "_sid").agg(
        F.min(ts).alias(start), F.max("_end").alias(end), F.count(F.lit(1)).alias(count)
    ).drop("_sid")


def count_trigger(df: DataFrame, keys: Sequence[str], order: Sequence[str], n: int,
                  value: str, payload: str, bucket: Column | None = None) -> DataFrame:
    """Global window per key firing on every ``n``-th row without purging.

    Each firing reports the key's whole history so far: ``fire_no``, ``rows_so_far``,
    ``value_sum`` (BIGINT sum of non-null ``value``) and the firing row's ``payload``.
    """
    res = running(df, keys, order, {"rows_so_far": ("count", F.lit(1)),
                                    "value_sum": ("sum", F.col(value).cast("bigint"))},
                  bucket)
    fired = res.where(F.col("rows_so_far") % n == 0)
    return fired.select(*keys, (F.col("rows_so_far") / n).cast("bigint").alias("fire_no"),
                        "rows_so_far", "value_sum", F.col(payload).alias("last_" + payload))


def count_window_avg(df: DataFrame, keys: Sequence[str], order: Sequence[str], n: int,
                     value: str, payload: str, bucket: Column | None = None) -> DataFrame:
    """Integer mean of each ``n`` consecutive rows of a key (rows 1..n, n+1..2n, ...); an
    unfinished last group emits nothing."""
    res = running(df, keys, order, {"_rn": ("count", F.lit(1))}, bucket)
    res = res.withColumn("group_no", F.floor((F.col("_rn") - 1) / n).cast("bigint") + 1)
    grouped = res.groupBy(*keys, "group_no").agg(
        F.count(F.lit(1)).alias("_c"), F.sum(F.col(value).cast("bigint")).alias("_s"),
        F.max(F.struct(*[F.col(o) for o in order], F.col(payload).alias("_p"))).alias("_last"))
    return grouped.where(F.col("_c") == n).select(
        *keys, "group_no", truncating_div("_s", F.lit(n)).cast("int").alias("avg_value"),
        F.col("_last._p").alias("last_" + payload))


def window_collect(df: DataFrame, keys: Sequence[str], ts: str, size_s: float,
                   order: Sequence[str], fields: Mapping[str, str]) -> DataFrame:
    """Per key and tumbling window, arrays of ``fields`` listed in ``order``.

    ``fields`` maps output array name to input column.
    """
    item = F.struct(*[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)],
                    *[F.col(c).alias(n) for n, c in fields.items()])
    grouped = df.groupBy(*keys, window_col(ts, size_s).alias("_w")).agg(
        F.sort_array(F.collect_list(item)).alias("_items"))
    return grouped.select(*keys, F.col("_w.start").alias("w_start"),
                          *[F.col("_items")[n].alias(n) for n in fields])


def window_reduce(df: DataFrame, keys: Sequence[str], ts: str, size_s: float,
                  order: Sequence[str], value: str, text: str, sep: str) -> DataFrame:
    """Per key and tumbling window: BIGINT sum of ``value`` and ``text`` joined by ``sep``
    in ``order``."""
    item = F.struct(*[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)],
                    F.col(text).alias("_t"))
    grouped = df.groupBy(*keys, window_col(ts, size_s).alias("_w")).agg(
        F.sum(F.col(value).cast("bigint")).alias("value_sum"),
        F.sort_array(F.collect_list(item)).alias("_items"))
    return grouped.select(*keys, F.col("_w.start").alias("w_start"), "value_sum",
                          F.array_join(F.col("_items._t"), sep).alias("text_path"))


def window_apply(df: DataFrame, keys: Sequence[str], ts: str, size_s: float,
                 fn: Callable[[tuple, Mapping[str, np.ndarray]], Mapping],
                 schema: T.StructType | str,
                 columns: Sequence[str] | None = None) -> DataFrame:
    """Hand each (key, tumbling window) and all its rows to a user function.

    ``fn(key, rows)`` receives ``(*keys, w_start, w_end)`` and the window's rows (the
    ``columns``, default all) as a mapping of column name to numpy array, and returns one
    output row as a mapping of ``schema`` fields.

    Rows are hash-partitioned by (key, window) and sorted, and each task streams its
    Arrow batches once, cutting them into windows with numpy: no per-window task or
    serialization overhead, and memory bounded by one batch plus one window.
    """
    columns = list(columns or [c for c in df.columns if c not in keys and c != ts])
    group_cols = list(keys) + ["w_start", "w_end"]
    with_w = df.withColumn("_w", window_col(ts, size_s)).select(
        *keys, F.col("_w.start").alias("w_start"), F.col("_w.end").alias("w_end"), *columns)
    ordered = with_w.repartition(*keys, "w_start").sortWithinPartitions(*keys, "w_start")
    out_schema = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    names = [f.name for f in out_schema.fields]

    def run_groups(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        arrays = {c: pdf[c].to_numpy() for c in columns}
        grouped = pdf.groupby(group_cols, sort=False, dropna=False)
        for key, idx in grouped.indices.items():
            key = key if isinstance(key, tuple) else (key,)
            out.append(fn(key, {c: a[idx] for c, a in arrays.items()}))
        return pd.DataFrame.from_records(out, columns=names)

    def per_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry = None
        for pdf in batches:
            if carry is not None:
                pdf = pd.concat([carry, pdf], ignore_index=True)
            codes = pdf.groupby(group_cols, sort=False, dropna=False).ngroup().to_numpy()
            tail = codes == codes[-1]
            carry = pdf[tail]
            if (~tail).any():
                yield run_groups(pdf[~tail])
        if carry is not None and len(carry):
            yield run_groups(carry)

    return ordered.mapInPandas(per_task, out_schema)


def prev_value(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
               out: str, bucket: Column | None = None) -> DataFrame:
    """The previous row's ``value`` within the key (null on the first row)."""
    res = running(df, keys, order, {"_prev": last_row(order, value)}, bucket,
                  inclusive=False)
    return res.withColumn(out, F.col("_prev")[value]).drop("_prev")
