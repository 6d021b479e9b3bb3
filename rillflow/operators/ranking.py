"""Top-N and ordered limits.

``top_n`` is ``row_number() <= n`` over a key, which Spark plans as a partial
``WindowGroupLimit`` before the shuffle: each map task ships at most ``n`` rows per key,
so a hot key never moves in full. ``order_limit`` plans as ``TakeOrderedAndProject``
(per-partition top n, then one merge of n rows per partition).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillflow.operators.scan import running


def top_n(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
          rank: str | None = "rank_num") -> DataFrame:
    """The first ``n`` rows per key in ``order`` (give a unique tie-breaker last)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    out = df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n)
    if rank:
        return out.withColumnRenamed("_rank", rank)
    return out.drop("_rank")


def rank_all(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
             rank: str = "rank_num", bucket: Column | None = None) -> DataFrame:
    """Number every row within its key, 1, 2, 3... with no gaps and no cut-off.

    With ``bucket`` (a column that never decreases along ``order``, such as the leading
    sort value), the numbering is a sliced running count, so a key with many rows is
    numbered in parallel slices.
    """
    if bucket is None:
        w = Window.partitionBy(*keys).orderBy(*order)
        return df.withColumn(rank, F.row_number().over(w))
    counted = running(df, keys, order, {rank: ("count", F.lit(1))}, bucket)
    return counted.withColumn(rank, F.col(rank).cast("int"))


def order_limit(df: DataFrame, order: Sequence[Column], n: int,
                position: str = "pos") -> DataFrame:
    """The first ``n`` rows overall in ``order``, numbered from 1."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(position, F.row_number().over(Window.orderBy(*order)))
