"""Tables kept up to date by a stream whose rows may arrive late and in any order.

Many results depend on the order of a key's rows: visits, sessions, patterns, running values.
A late row then changes what was found for the rows after it. ``maintain`` stores every
micro-batch and derives the keys anew that it touches, from all their rows; ``read_view``
shows each key as its newest micro-batch left it. What is derived is an ordinary DataFrame
operator, so that the stream gives what a batch job over the same rows gives.

Every folder belongs to one micro-batch and is replaced when the batch is replayed after a
stop, so that nothing is lost or repeated. A key's earlier results stay on disk: a stream of
many small batches over long-lived keys writes more than one of few large batches.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillflow.streaming.sinks import trigger, write_batch_folder


def _same(keys: Sequence[str]) -> Column:
    """The keys equal those of the other side, which carry a ``_`` in front; nulls are equal."""
    return reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])


def _renamed(keys: Sequence[str]) -> list[Column]:
    return [F.col(k).alias(f"_{k}") for k in keys]


def maintain(stream: DataFrame, keys: Sequence[str],
             views: Mapping[str, Callable[[DataFrame], DataFrame]], work: str,
             available_now: bool = True, every: str | None = None) -> StreamingQuery:
    """Keep ``views`` of the stream's rows under ``work``.

    Each view is a function from all rows of some keys to its rows for these keys, which
    must hold the key columns.
    """
    history = f"{work}/history"

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_folder(batch, history, batch_id)
        spark = batch.sparkSession
        rows = spark.read.parquet(history).where(F.col("batch_id") <= batch_id)
        if batch_id:
            touched = rows.where(F.col("batch_id") == batch_id).select(*_renamed(keys)).distinct()
            rows = rows.join(touched, _same(keys), "left_semi")
        for name, derive in views.items():
            write_batch_folder(derive(rows.drop("batch_id")), f"{work}/{name}", batch_id)

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", f"{work}/checkpoint")
    return trigger(writer, available_now, every).start()


def read_view(spark: SparkSession, work: str, keys: Sequence[str], name: str) -> DataFrame:
    """The rows of view ``name`` as the newest micro-batch of each key left them."""
    newest = spark.read.parquet(f"{work}/history").groupBy(*_renamed(keys)).agg(
        F.max("batch_id").alias("_newest"))
    rows = spark.read.parquet(f"{work}/{name}")
    current = rows.join(newest, _same(keys) & (F.col("batch_id") == F.col("_newest")), "left_semi")
    return current.drop("batch_id")
