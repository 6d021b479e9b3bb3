"""Keyed tables that a stream updates and that don't grow with the changes ever made.

Changes are merged in levels, like the carries of a binary counter: a micro-batch takes in all
full levels below the first empty one and fills that. So a row is written again only a
logarithmic number of times, there are few levels to read, and each holds a key once.

A micro-batch writes no level that it or a reader of the state before it needs. A replay after
a stop therefore gives the same table, and a table can be read while a stream updates it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillflow.streaming.sinks import trigger

#: Gives one row per key from the rows of some levels. Merging in parts must change nothing.
Merge = Callable[[DataFrame], DataFrame]


def newest(keys: Sequence[str], order: Sequence[str]) -> Merge:
    """Keeps each key's row that is last in ``order``. Null keys are keys of their own."""
    def merge(rows: DataFrame) -> DataFrame:
        rest = [c for c in rows.columns if c not in keys]
        # The order comes first, then all other columns, so that equal changes give one result.
        last = F.max(F.struct(*order, *[c for c in rest if c not in order])).alias("_last")
        return rows.groupBy(*keys).agg(last).select(*keys, *[F.col(f"_last.{c}") for c in rest])

    return merge


def added(keys: Sequence[str]) -> Merge:
    """Adds up all other columns, if there are any."""
    def merge(rows: DataFrame) -> DataFrame:
        sums = [F.sum(c).alias(c) for c in rows.columns if c not in keys]
        return rows.groupBy(*keys).agg(*sums) if sums else rows.select(*keys).distinct()

    return merge


def _level(root: str, number: int) -> str:
    return f"{root}/level={number}"


def merge_batch(changes: DataFrame, root: str, batch_id: int, merge: Merge) -> None:
    """Take the changes of micro-batch ``batch_id``, counted from 0, into the table at ``root``."""
    level = (~batch_id & (batch_id + 1)).bit_length() - 1  # full levels below the first empty one
    held = [changes.sparkSession.read.schema(changes.schema).parquet(_level(root, i)) for i in range(level)]
    merge(reduce(DataFrame.unionByName, held, changes)).write.mode("overwrite").parquet(_level(root, level))


def maintain_table(stream: DataFrame, work: str, merge: Merge, prepare: Merge = lambda rows: rows,
                   output_mode: str = "append", available_now: bool = True, every: str | None = None) -> StreamingQuery:
    """Keep the table of ``merge`` over all rows of a stream under ``work``. ``prepare`` turns a
    micro-batch into changes first."""
    def write(batch: DataFrame, batch_id: int) -> None:
        merge_batch(prepare(batch), f"{work}/table", batch_id, merge)

    writer = stream.writeStream.foreachBatch(write).outputMode(output_mode).option("checkpointLocation", f"{work}/checkpoint")
    return trigger(writer, available_now, every).start()


def upsert_table(stream: DataFrame, work: str, keys: Sequence[str], seq: Column | None = None,
                 available_now: bool = True, every: str | None = None) -> StreamingQuery:
    """Keep the last change of each key under ``work``, by ``seq`` or by micro-batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        changes = batch.withColumn("_change_seq", F.lit(batch_id).cast("long") if seq is None else seq)
        merge_batch(changes, f"{work}/table", batch_id, newest(keys, ["_change_seq"]))

    writer = stream.writeStream.foreachBatch(write).outputMode("update").option("checkpointLocation", f"{work}/checkpoint")
    return trigger(writer, available_now, every).start()


def table_after(spark: SparkSession, root: str, batches: int, merge: Merge, schema: str) -> DataFrame:
    """The table at ``root`` as the first ``batches`` micro-batches left it."""
    levels = [_level(root, i) for i in range(batches.bit_length()) if batches >> i & 1]
    if not levels:
        return spark.createDataFrame([], schema)
    return merge(spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*levels))


def read_levels(spark: SparkSession, work: str, merge: Merge, schema: str) -> DataFrame:
    """The table under ``work`` after its newest finished micro-batch; empty before the first."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{work}/checkpoint/commits")
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    done = [f.getPath().getName() for f in files.listStatus(path)] if files.exists(path) else []
    batches = max((int(name) + 1 for name in done if name.isdigit()), default=0)
    return table_after(spark, f"{work}/table", batches, merge, schema)


def read_upsert_table(spark: SparkSession, work: str, keys: Sequence[str], schema: str, deleted: str | None = None) -> DataFrame:
    """The table of ``upsert_table``, with the columns of ``schema`` and without deleted keys."""
    table = read_levels(spark, work, newest(keys, ["_change_seq"]), f"{schema}, _change_seq long").drop("_change_seq")
    return table if deleted is None else table.where(~F.coalesce(F.col(deleted), F.lit(False))).drop(deleted)
