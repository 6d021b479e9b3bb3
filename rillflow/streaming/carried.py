"""Streams that carry a table of state from one micro-batch to the next.

The state is what later rows may still change: open windows, the newest row of each key, the
best few rows. A step turns a micro-batch and the state before it into results and the new
state, all with DataFrame operations, so that a busy key is spread over tasks like in a batch
job. What a step no longer needs it leaves out, and so the state stays small.

Results and state of a micro-batch lie in folders of their own that a replay replaces. Steps
follow the order of arrival within a micro-batch and between them, so that the result doesn't
depend on where the input is cut.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rillflow.streaming.sinks import trigger, write_batch_folder

Step = Callable[[DataFrame, DataFrame], DataFrame]


def carry(stream: DataFrame, work: str, step: Step, parts: Mapping[str, Callable[[DataFrame], DataFrame]],
          state_schema: str, available_now: bool = True, every: str | None = None) -> StreamingQuery:
    """Run ``step(batch, state)`` on every micro-batch, and write each of ``parts`` of its result
    below ``work``. Part ``state`` is the state for the next micro-batch, at first empty."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = (spark.read.schema(state_schema).parquet(f"{work}/state/batch_id={batch_id - 1}") if batch_id
                  else spark.createDataFrame([], state_schema))
        result = step(batch, before).persist()
        try:
            for name, part in parts.items():
                write_batch_folder(part(result), f"{work}/{name}", batch_id)
        finally:
            result.unpersist()

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", f"{work}/checkpoint")
    return trigger(writer, available_now, every).start()


def carried_rows(spark: SparkSession, work: str, name: str, schema: str) -> DataFrame:
    """What all micro-batches wrote to part ``name``."""
    return spark.read.schema(schema).parquet(f"{work}/{name}").select(*T.StructType.fromDDL(schema).names)


def carried_state(spark: SparkSession, work: str, schema: str) -> DataFrame:
    """The state after the newest micro-batch."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{work}/state")
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    folders = [f.getPath().getName() for f in files.listStatus(path)] if files.exists(path) else []
    batches = [int(name.split("=")[1]) for name in folders if name.startswith("batch_id=")]
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{work}/state/batch_id={max(batches)}")
