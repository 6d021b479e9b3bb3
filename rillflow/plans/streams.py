"""Streaming jobs over the message-stream tables, run to completion on what is stored.

Each job reads its tables as streams, runs with an available-now trigger under a fresh
work folder below the session's checkpoint root, and returns what its sink holds. Running
again with the same ``run_id`` resumes from the checkpoint and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.session import job_dir, use_rocksdb_state
from rillflow.sources import topics
from rillflow.sources.tables import read_table
from rillflow.streaming import levels, pipelines, sinks, stateful
from rillflow.streaming.sources import file_stream, table_stream

FAR_FUTURE_MS = 253_000_000_000_000  # in the year 9987


def _messages(spark, data_dir, max_files=None):
    use_rocksdb_state(spark)
    return table_stream(spark, data_dir, "topic_messages", max_files)


def signal_topic_ingest_stream(spark: SparkSession, data_dir: str,
                               run_id: str | None = None) -> DataFrame:
    """Ingest the cell-signals topic into its typed table; malformed records are
    quarantined (``work/quarantine``)."""
    work = job_dir(spark, "signal_topic_ingest", run_id)
    pipelines.run(pipelines.decode_to_table(
        _messages(spark, data_dir), work, topics.SIGNALS_TOPIC, topics.decode_signals,
        ["msg_partition", "msg_offset", "imsi", "lac", "cell", "msg_ts"]))
    return sinks.read_batches(spark, f"{work}/table").drop("batch_id")


def word_increment_exactly_once_stream(spark: SparkSession, data_dir: str,
                                       run_id: str | None = None) -> DataFrame:
    """Word events with frequency + 1, written back exactly once."""
    work = job_dir(spark, "word_increment_exactly_once", run_id)
    pipelines.run(pipelines.increment_words(_messages(spark, data_dir), work))
    return sinks.read_batches(spark, f"{work}/out").drop("batch_id")


def signal_filter_to_topic_stream(spark: SparkSession, data_dir: str,
                                  run_id: str | None = None) -> DataFrame:
    """Cell signals outside area '5' published to the sink topic."""
    work = job_dir(spark, "signal_filter_to_topic", run_id)
    pipelines.run(pipelines.signals_to_topic(_messages(spark, data_dir), work))
    out = sinks.read_batches(spark, f"{work}/topic")
    return out.select("msg_partition", "msg_offset", "imsi", "lac", "cell",
                      F.col("value").cast("string").alias("out_value"))


def signal_fan_out_two_topics_stream(spark: SparkSession, data_dir: str,
                                     run_id: str | None = None) -> DataFrame:
    """The filtered cell signals delivered once to each of two sinks."""
    work = job_dir(spark, "signal_fan_out_two_topics", run_id)
    names = ["sink_a", "sink_b"]
    pipelines.run(pipelines.fan_out_signals(_messages(spark, data_dir), work, names))
    parts = [sinks.read_batches(spark, f"{work}/{n}").withColumn("sink", F.lit(n))
             for n in names]
    out = parts[0].unionByName(parts[1])
    return out.select("sink", "msg_partition", "msg_offset", "imsi", "lac", "cell",
                      "out_value")


def word_count_stream_upsert(spark: SparkSession, data_dir: str,
                             run_id: str | None = None) -> DataFrame:
    """Streaming word totals kept as an upserted keyed table."""
    work = job_dir(spark, "word_count_stream_upsert", run_id)
    pipelines.run(pipelines.word_count_upserts(_messages(spark, data_dir), work))
    return levels.read_upsert_table(spark, work, ["word"], "word string, frequency long, n long")


def visit_count_upsert_table_stream(spark: SparkSession, data_dir: str,
                                    run_id: str | None = None) -> DataFrame:
    """Per-user visit URL counts kept as an upserted keyed table."""
    work = job_dir(spark, "visit_count_upsert_table", run_id)
    visits = table_stream(spark, data_dir, "page_visits")
    pipelines.run(pipelines.visit_count_upserts(visits, work))
    return levels.read_upsert_table(spark, work, ["user_name"], "user_name string, cnt long, last_seq long")


def streaming_category_avg_top3(spark: SparkSession, data_dir: str,
                                run_id: str | None = None) -> DataFrame:
    """Streaming top 3 shops per category by integer average, as the final upserted
    ranking table."""
    work = job_dir(spark, "streaming_category_avg_top3", run_id)
    use_rocksdb_state(spark)
    orders = table_stream(spark, data_dir, "shop_orders")
    pipelines.run(pipelines.ranking_upserts(orders, work))
    return levels.read_upsert_table(spark, work, ["category", "rank_num"],
                                    "category string, rank_num int, shop_id int, avg_amount long")


def declared_readings_insert_select(spark: SparkSession, data_dir: str,
                                    run_id: str | None = None) -> DataFrame:
    """Rows with k above 5 copied continuously from the declared readings table into the
    declared sink table, read back from the sink."""
    work = job_dir(spark, "declared_readings_insert_select", run_id)
    pipelines.run(pipelines.insert_select(spark, _messages(spark, data_dir), work))
    return spark.table(pipelines.sink_table(work))


def visit_location_interval_join_stream(spark: SparkSession, data_dir: str,
                                        run_id: str | None = None) -> DataFrame:
    """Visits paired with location reports within ±5 s by a stream-stream join, read back
    from its sink. The join waits for rows as late as the tables' times allow, so that pairs
    are found in whatever order the rows arrive."""
    work = job_dir(spark, "visit_location_interval_join", run_id)
    visits = table_stream(spark, data_dir, "page_visits")
    locations = table_stream(spark, data_dir, "user_locations")
    span = read_table(spark, data_dir, "page_visits", ["ts"]).unionByName(
        read_table(spark, data_dir, "user_locations", ["ts"])).agg(
        F.coalesce(F.unix_seconds(F.max("ts")) - F.unix_seconds(F.min("ts")), F.lit(0))).first()[0]
    use_rocksdb_state(spark)
    pipelines.run(pipelines.interval_join_pairs(visits, locations, work, delay=f"{span + 60} seconds"))
    return spark.read.parquet(f"{work}/pairs").drop("topic", "key", "value")


def keyed_user_process(spark: SparkSession, data_dir: str,
                       run_id: str | None = None, max_files: int | None = None) -> DataFrame:
    """Per-order logic with value state and an event-time timer over the order events:
    the first event arms a 2 s timer, a later event within 2 s confirms the order, and the
    timer gives the outcome once.

    The watermark waits for events as late as the table's times allow, so that none is dropped.
    A closing event from the far future ends the input: the watermark passes all timers, and they
    fire. It comes with the stored events where these are one micro-batch, and after the last of
    them with ``max_files``. Events that are stored after that are too late for this run's folder."""
    work = job_dir(spark, "keyed_user_process", run_id)
    use_rocksdb_state(spark)
    stored = read_table(spark, data_dir, "order_events", ["order_ref", "event_id", "ts_ms"])
    span, rows = stored.agg(F.coalesce(F.max("ts_ms") - F.min("ts_ms"), F.lit(0)), F.count(F.lit(1))).first()
    end = spark.createDataFrame([(None, None, FAR_FUTURE_MS)], stored.schema)
    (end.limit(0) if max_files else end).write.mode("append").parquet(f"{work}/end")
    events = table_stream(spark, data_dir, "order_events", max_files).select(stored.columns)
    out = stateful.order_activation_stream(events.unionByName(file_stream(spark, f"{work}/end", stored.schema)),
                                           stateful.group_count(spark, work, rows), 2000,
                                           delay=f"{span + 60_000} milliseconds")

    def run() -> None:
        pipelines.run(sinks.append_files(out, f"{work}/out", f"{work}/checkpoint"))

    run()
    if max_files:
        end.write.mode("append").parquet(f"{work}/end")
        run()
    return spark.read.schema(stateful.TIMEOUT_SCHEMA).parquet(f"{work}/out")


# Reference SQL (DuckDB dialect) for the final ranking table of the streaming job.
STREAMING_CATEGORY_AVG_TOP3_SQL = """
WITH a AS (
  SELECT category, shop_id,
    CASE WHEN count(amount) > 0 THEN CAST(trunc(sum(amount) / count(amount)) AS BIGINT) END
      AS avg_amount
  FROM shop_orders GROUP BY category, shop_id),
r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY avg_amount DESC, shop_id)
        AS rank_num FROM a WHERE avg_amount IS NOT NULL)
SELECT category, CAST(rank_num AS INTEGER) AS rank_num, shop_id, avg_amount
FROM r WHERE rank_num <= 3"""
