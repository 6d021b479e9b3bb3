"""Stream sinks with exactly-once results.

- ``append_files``: Spark's file sink; its commit log makes output exactly-once.
- ``per_batch``: ``foreachBatch`` where every micro-batch writes its own folder
  ``batch_id=N`` in overwrite mode, so a batch replayed after a failure replaces, never
  duplicates, its output. Several outputs (main and quarantine, two topics) are written
  from one cached batch.
- ``topic_sink``: broker-shaped output (``key, value, topic``) to Kafka or to files.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillflow.operators.changelog import apply_retractions
from rillflow.operators.windows import window_col


def trigger(writer, available_now: bool, every: str | None):
    """Set when micro-batches start: every so often, until the waiting input is done, or at once."""
    if every:
        return writer.trigger(processingTime=every)
    if available_now:
        return writer.trigger(availableNow=True)
    return writer


def append_files(stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                 partition_by: Sequence[str] = (), available_now: bool = True,
                 every: str | None = None) -> StreamingQuery:
    """Append every row exactly once to files under ``path``."""
    writer = stream.writeStream.format(fmt).option("path", path) \
        .option("checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return trigger(writer, available_now, every).start()


def write_batch_folder(batch: DataFrame, root: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch to ``root/batch_id=N``, replacing an earlier attempt."""
    batch.write.mode("overwrite").format(fmt).save(f"{root}/batch_id={batch_id}")


def per_batch(stream: DataFrame, outputs: Mapping[str, Callable[[DataFrame], DataFrame]],
              roots: Mapping[str, str], checkpoint: str, output_mode: str = "append",
              available_now: bool = True, every: str | None = None) -> StreamingQuery:
    """Write each micro-batch to several outputs, each derived from the cached batch.

    ``outputs`` maps an output name to a function of the batch; ``roots`` maps the same
    names to folders. The batch is computed once and written once per output.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        cached = batch.persist()
        try:
            for name, derive in outputs.items():
                write_batch_folder(derive(cached), roots[name], batch_id)
        finally:
            cached.unpersist()

    writer = stream.writeStream.foreachBatch(write).outputMode(output_mode) \
        .option("checkpointLocation", checkpoint)
    return trigger(writer, available_now, every).start()


def read_batches(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """All batch folders under ``root`` as one table (with its ``batch_id`` column)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(root)


def topic_sink(stream: DataFrame, topic: str, checkpoint: str, value: Column,
               key: Column | None = None, path: str | None = None,
               kafka_servers: str | None = None, extra: Sequence[str] = (),
               available_now: bool = True) -> StreamingQuery:
    """Publish ``value`` (and ``key``) to ``topic``.

    With ``kafka_servers`` the Kafka sink is used (at-least-once: a replayed batch may be
    sent again). Otherwise records go to files under ``path`` with the broker columns and
    the ``extra`` columns, exactly once.
    """
    cols = [F.lit(topic).alias("topic"),
            (key.cast("binary") if key is not None else F.lit(None).cast("binary")).alias("key"),
            value.cast("binary").alias("value")]
    if kafka_servers:
        writer = stream.select(*cols).writeStream.format("kafka") \
            .option("kafka.bootstrap.servers", kafka_servers) \
            .option("checkpointLocation", checkpoint)
        return trigger(writer, available_now, None).start()
    return append_files(stream.select(*cols, *extra), path, checkpoint, available_now=available_now)


def write_window_batches(df: DataFrame, ts: str, size_s: float, path: str,
                         column: str = "batch_start") -> None:
    """Write rows grouped into tumbling windows of ``ts``: each window with rows becomes
    one folder ``column=<start>`` written as a unit; empty windows write nothing, and the
    folders of other windows stay as they are."""
    out = df.withColumn(column, window_col(ts, size_s).start)
    out.repartition(column).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy(column).parquet(path)


def retract_changes(stream: DataFrame, root: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Record adds and retractions per micro-batch (replay-safe folders)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_folder(batch, root, batch_id)

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return trigger(writer, available_now, None).start()


def read_retracted(spark: SparkSession, root: str, row: Sequence[str],
                   order: Sequence[str], is_add: str = "is_add"):
    """The table the recorded changes describe, and the rejected retractions."""
    return apply_retractions(spark.read.parquet(root).drop("batch_id"), row, order, is_add)
