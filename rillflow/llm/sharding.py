"""Dealing rows into shards by jump consistent hashing.

A row's shard follows from its key and the number of shards alone, without a table of ring
places. With one more shard, one row in so many moves, and only into the new shard. Rows are
numbered within their shard in two passes, so that a shard may be far larger than a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillflow.session import materialize

STEP = np.uint64(2862933555777941757)  # multiplier of the published generator


def jump_shards(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, from 0, of each unsigned 64-bit key."""
    state = keys.astype(np.uint64)
    shard, ahead = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    todo = np.arange(len(keys))
    while len(todo):
        shard[todo] = ahead[todo]
        state[todo] = state[todo] * STEP + np.uint64(1)
        jump = 2.0**31 / ((state[todo] >> np.uint64(33)) + np.uint64(1)).astype(float)
        ahead[todo] = ((shard[todo] + 1) * jump).astype(np.int64)
        todo = todo[ahead[todo] < shards]
    return shard


def assign_shards(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot, grown_shard`` for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus 1. ``slot`` numbers a shard's rows from 0 without
    gaps, in the order in which they are read. ``grown_shard`` is the shard among one more.

    Null texts count as empty. Rows without an id go by their text, so that they don't all
    meet in one shard. Repeated rows share a shard and have slots of their own. An empty table
    gives no rows, and other columns are not read.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, filled = TaskContext.get().partitionId(), np.zeros(shards, np.int64)
        for batch in batches:
            *columns, keys = batch.columns
            keys = keys.to_numpy(zero_copy_only=False).view(np.uint64)
            shard = jump_shards(keys, shards)
            counts = np.bincount(shard, minlength=shards)
            place = np.empty(len(shard), np.int64)
            place[np.argsort(shard, kind="stable")] = np.arange(len(shard)) - np.repeat(np.cumsum(counts) - counts, counts)
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(shard, pa.int32()), pa.array(jump_shards(keys, shards + 1), pa.int32()),
                 pa.array(filled[shard] + place), pa.array(np.full(len(shard), part, np.int32))],
                ["doc_id", "size", "text_crc32", "shard", "grown_shard", "place", "part"])
            filled += counts

    doc_id, text = F.col(id_col).cast("long"), F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(doc_id.alias("doc_id"), (F.octet_length(text) + F.lit(1).cast("long")).alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"),
                       F.when(doc_id.isNull(), F.xxhash64(text)).otherwise(F.xxhash64(doc_id)).alias("key"))
    rows = materialize(rows.mapInArrow(
        dealt, "doc_id long, size long, text_crc32 long, shard int, grown_shard int, place long, part int"), "shards")
    # One row per partition of the input and shard, which every task can hold.
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (rows.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("rows"))
             .select("shard", "part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start")))
    return rows.join(F.broadcast(parts), ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("place")).alias("slot"), "grown_shard")


def write_shards(docs: DataFrame, path: str, shards: int = 16, id_col: str = "doc_id") -> None:
    """Write all rows and columns of ``docs`` to a folder ``shard=N`` per shard below ``path``.

    Rows without an id go by all their columns. Each folder gets as many files as its size asks
    for. A column of ``docs`` that is called ``shard`` is an error, and so is an existing ``path``.
    """
    if "shard" in (name.lower() for name in docs.columns):
        raise ValueError("the rows already have a column called shard")

    @F.pandas_udf("int")
    def shard_of(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_shards(keys.to_numpy(np.int64).view(np.uint64), shards))

    doc_id = F.col(id_col).cast("long")
    key = F.when(doc_id.isNull(), F.xxhash64(*docs.columns)).otherwise(F.xxhash64(doc_id))
    docs.withColumn("shard", shard_of(key)).hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
