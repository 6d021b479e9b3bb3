"""Feeding stored records to a stream in spans of time, one micro-batch each.

A stream's watermark moves only between micro-batches, so what it drops as late depends on
where they are cut. Here the cuts follow a time column and not the files, so that a replay of
stored records gives the same result every time, however they are stored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillflow.streaming.pipelines import only_batches_with_data, run


def run_by_span(records: DataFrame, ts: str, size_s: int, work: str, start: Callable[[str, bool], StreamingQuery],
                closing: DataFrame | None = None, prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> int:
    """Run a streaming query over ``records``, one micro-batch per span of ``size_s`` seconds of
    ``ts``, aligned to the epoch and in order of time. Returns the number of spans.

    ``start(inbox, available_now)`` starts a query over the folder in which the spans appear, one
    after the other in folders of their own, with the same checkpoint each time. Spans without
    records form no micro-batch. ``prepare`` works on the records of a span before they appear.
    ``closing`` holds records that end the input: after them the watermark moves on once more
    without further input.

    A run that stopped goes on with the same ``work`` folder, and the checkpoint knows which spans
    are done. Spans appear whole, by renaming; where the store renames file by file, a span
    may be read in parts.
    """
    spark, size, inbox = records.sparkSession, size_s * 1_000_000, f"{work}/spans"
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(inbox).getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(path(inbox))
    spans = [r[0] for r in records.select(F.floor(F.unix_micros(ts) / size).alias("span")).distinct().orderBy("span").collect()]

    def publish(rows: DataFrame, name: str) -> None:
        if not files.exists(path(f"{inbox}/{name}")):
            rows.write.mode("overwrite").parquet(f"{work}/next-span")
            files.rename(path(f"{work}/next-span"), path(f"{inbox}/{name}"))

    with only_batches_with_data(spark):
        query = start(inbox, False)
        try:
            query.processAllAvailable()
            for span in spans:
                low, high = (F.timestamp_micros(F.lit(at * size)) for at in (span, span + 1))
                publish(prepare(records.where((F.col(ts) >= low) & (F.col(ts) < high))), str(span))
                query.processAllAvailable()
        finally:
            query.stop()
    if closing is not None:
        publish(closing, "closing")
        run(start(inbox, True))
    return len(spans)
