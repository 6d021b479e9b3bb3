"""End-to-end streaming jobs: read, decode, transform and deliver with exactly-once
results across stops and restarts.

Each job takes its inputs as streaming DataFrames and a work folder (on shared storage)
holding its checkpoint and outputs; ``run`` starts it and waits until the available
input is processed. Restarting with the same work folder resumes from the checkpoint.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillflow.sources import topics
from rillflow.streaming import levels, sinks
from rillflow.streaming.sources import dedupe_records


def run(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for a query started with an available-now trigger to finish."""
    if timeout_s is None:
        query.awaitTermination()
    else:
        query.awaitTermination(timeout_s)
        if query.isActive:
            query.stop()
            raise TimeoutError(f"stream {query.name or query.id} did not finish")
    if query.exception() is not None:
        raise query.exception()


@contextmanager
def only_batches_with_data(spark: SparkSession) -> Iterator[None]:
    """Queries started inside get no micro-batches without input. Timers on the processing
    clock ask for another one without end, so that an available-now run would never finish."""
    setting = "spark.sql.streaming.noDataMicroBatches.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def decode_to_table(messages: DataFrame, work: str, topic: str,
                    decode: Callable[[DataFrame], DataFrame], columns: list[str],
                    horizon: str | None = None, every: str | None = None) -> StreamingQuery:
    """Ingest one topic into a typed table with a quarantine.

    Copies are dropped, valid records go to ``work/table`` with ``columns``, every other
    record goes with its raw bytes to ``work/quarantine``; both are written once per
    micro-batch, so a replayed batch neither loses nor repeats a record.
    """
    recs = dedupe_records(messages.where(F.col("topic") == topic), horizon)
    decoded = decode(recs)
    return sinks.per_batch(decoded, {
        "table": lambda b: b.where(F.col("valid")).select(*columns),
        "quarantine": lambda b: topics.split_valid(b)[1],
    }, {"table": f"{work}/table", "quarantine": f"{work}/quarantine"},
        f"{work}/checkpoint", every=every)


def increment_words(messages: DataFrame, work: str, horizon: str | None = None,
                    every: str | None = None) -> StreamingQuery:
    """Read word events, add 1 to each frequency and write the re-encoded messages.

    Offsets live in the checkpoint and each micro-batch's output folder is replaced, not
    appended, on replay: output and offsets advance together.
    """
    recs = dedupe_records(messages.where(F.col("topic") == topics.WORDS_TOPIC), horizon)
    decoded = topics.decode_words(recs)

    def incremented(batch: DataFrame) -> DataFrame:
        good = batch.where(F.col("valid"))
        inc = good.withColumn("frequency", F.col("frequency") + 1)
        return inc.select("msg_partition", "msg_offset", "word", "frequency", "ts_ms",
                          F.concat_ws(",", "word", F.col("frequency").cast("string"),
                                      F.col("ts_ms").cast("string")).alias("out_value"))

    return sinks.per_batch(decoded, {
        "out": incremented,
        "quarantine": lambda b: topics.split_valid(b)[1],
    }, {"out": f"{work}/out", "quarantine": f"{work}/quarantine"}, f"{work}/checkpoint",
        every=every)


def fan_out_signals(messages: DataFrame, work: str, sinks_: list[str], lac: str = "5",
                    horizon: str | None = None) -> StreamingQuery:
    """Filter decoded cell signals once per batch and deliver them to several sinks."""
    recs = dedupe_records(messages.where(F.col("topic") == topics.SIGNALS_TOPIC), horizon)
    kept = topics.decode_signals(recs).where(F.col("valid") & (F.col("lac") != lac)).select(
        "msg_partition", "msg_offset", "imsi", "lac", "cell",
        F.concat_ws(",", "imsi", "lac", "cell").alias("out_value"))
    outputs = {s: (lambda b: b) for s in sinks_}
    return sinks.per_batch(kept, outputs, {s: f"{work}/{s}" for s in sinks_},
                           f"{work}/checkpoint")


def signals_to_topic(messages: DataFrame, work: str, lac: str = "5",
                     horizon: str | None = None) -> StreamingQuery:
    """Decoded cell signals outside area ``lac`` published pipe-separated with a carriage
    return; malformed values go to the quarantine in the same micro-batch."""
    recs = dedupe_records(messages.where(F.col("topic") == topics.SIGNALS_TOPIC), horizon)
    decoded = topics.decode_signals(recs)
    value = F.concat(F.concat_ws("|", "imsi", "lac", "cell"), F.lit("\r"))

    def published(batch: DataFrame) -> DataFrame:
        kept = batch.where(F.col("valid") & (F.col("lac") != lac))
        return kept.select(F.lit("signals-out").alias("topic"),
                           F.col("imsi").cast("binary").alias("key"),
                           value.cast("binary").alias("value"),
                           "msg_partition", "msg_offset", "imsi", "lac", "cell")

    return sinks.per_batch(decoded, {
        "topic": published, "quarantine": lambda b: topics.split_valid(b)[1],
    }, {"topic": f"{work}/topic", "quarantine": f"{work}/quarantine"}, f"{work}/checkpoint")


def word_count_upserts(messages: DataFrame, work: str, horizon: str | None = None
                       ) -> StreamingQuery:
    """Running word totals in update mode, upserted into a keyed table per batch."""
    recs = dedupe_records(messages.where(F.col("topic") == topics.WORDS_TOPIC), horizon)
    good = topics.decode_words(recs).where(F.col("valid"))
    counts = good.groupBy("word").agg(F.sum(F.col("frequency").cast("bigint")).alias("frequency"),
                                      F.count(F.lit(1)).alias("n"))
    return levels.upsert_table(counts, work, ["word"])


def visit_count_upserts(visits: DataFrame, work: str) -> StreamingQuery:
    """Per-user visit URL counts and last visit id, upserted into a keyed table."""
    counts = visits.groupBy("user_name").agg(F.count("url").alias("cnt"),
                                             F.max("visit_id").alias("last_seq"))
    return levels.upsert_table(counts, work, ["user_name"])


def ranking_upserts(orders: DataFrame, work: str, n: int = 3) -> StreamingQuery:
    """The ``n`` shops of each category with the highest integer average amount, upserted by
    (category, rank_num).

    The stream keeps a sum and a count per shop. Each micro-batch ranks the categories anew in
    which a shop changed, from the totals of all their shops, so that a shop can fall out of
    the ranking and come back."""
    totals = orders.groupBy("category", "shop_id").agg(
        F.sum(F.col("amount").cast("bigint")).alias("total"), F.count("amount").alias("cnt"))

    shop, newest = ["category", "shop_id"], levels.newest
    stored = f"category string, shop_id {orders.schema['shop_id'].dataType.simpleString()}, total long, cnt long, _change_seq long"

    def write(batch: DataFrame, batch_id: int) -> None:
        order = F.lit(batch_id).cast("bigint").alias("_change_seq")
        changed = batch.select("*", order).persist()
        levels.merge_batch(changed, f"{work}/totals", batch_id, newest(shop, ["_change_seq"]))
        shops = levels.table_after(batch.sparkSession, f"{work}/totals", batch_id + 1, newest(shop, ["_change_seq"]), stored)
        best = Window.partitionBy("category").orderBy(F.desc("avg_amount"), F.asc_nulls_last("shop_id"))
        touched = changed.select(F.col("category").alias("changed")).distinct()
        ranked = (shops.join(touched, F.col("category").eqNullSafe(F.col("changed")), "left_semi")
                  .where("cnt > 0").withColumn("avg_amount", F.expr("total div cnt"))
                  .withColumn("rank_num", F.row_number().over(best)).where(F.col("rank_num") <= n))
        levels.merge_batch(ranked.select("category", "rank_num", "shop_id", "avg_amount", order), f"{work}/table", batch_id,
                           newest(["category", "rank_num"], ["_change_seq"]))
        changed.unpersist()

    return totals.writeStream.foreachBatch(write).outputMode("update") \
        .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start()


def sink_table(work: str) -> str:
    """Name of the sink table of the run that keeps its files under ``work``."""
    return f"readings_sink_{hashlib.sha256(work.encode()).hexdigest()[:16]}"


def insert_select(spark: SparkSession, source: DataFrame, work: str, min_k: int = 5,
                  horizon: str | None = None) -> StreamingQuery:
    """Declared tables and a continuous INSERT ... SELECT between them.

    The decoded readings stream is declared as view ``readings_source``; the sink is
    declared with DDL as table ``sink_table(work)`` stored under ``work``; the query copies
    rows with k above ``min_k`` into it with an exactly-once append.
    """
    recs = dedupe_records(source.where(F.col("topic") == topics.READINGS_TOPIC), horizon)
    topics.decode_readings(recs).where(F.col("valid")).select(
        "msg_partition", "msg_offset", "k", "v", "row_time").createOrReplaceTempView(
        "readings_source")
    spark.sql(f"""CREATE TABLE IF NOT EXISTS {sink_table(work)} (msg_partition INT, msg_offset BIGINT, k INT,
                  v INT, row_time TIMESTAMP) USING parquet LOCATION '{work}/sink'""")
    rows = spark.sql(f"SELECT * FROM readings_source WHERE k > {int(min_k)}")
    return rows.writeStream.option("checkpointLocation", f"{work}/checkpoint") \
        .trigger(availableNow=True).toTable(sink_table(work))


def interval_join_pairs(visits: DataFrame, locations: DataFrame, work: str,
                        bound_s: int = 5, delay: str | None = None,
                        kafka_servers: str | None = None) -> StreamingQuery:
    """Stream-stream interval join of visits and location reports of the same user
    within ±``bound_s``. With ``delay`` both sides carry watermarks, so that join state is
    evicted once no row that is at most so late can match; later rows find no partner.
    Without it every row is kept and no pair is lost. Pairs are published once each as messages
    keyed by user, to ``work/pairs`` or, with ``kafka_servers``, to Kafka."""
    # A time slice joins the key, as in the batch interval join, so a busy user's join
    # state is split by slice; each visit looks at the slices its interval touches.
    width = 2 * bound_s * 1_000_000
    if delay:
        visits, locations = visits.withWatermark("ts", delay), locations.withWatermark("ts", delay)
    v = visits.withColumn("_slice", F.explode(F.sequence(
        F.floor((F.unix_micros("ts") - bound_s * 1_000_000) / width),
        F.floor((F.unix_micros("ts") + bound_s * 1_000_000) / width)))).alias("v")
    loc = locations.withColumn(
        "_slice", F.floor(F.unix_micros("ts") / width)).alias("l")
    cond = F.expr(f"""v.user_name = l.user_name AND v._slice = l._slice AND
        l.ts BETWEEN v.ts - INTERVAL {bound_s} SECONDS AND v.ts + INTERVAL {bound_s} SECONDS""")
    pairs = v.join(loc, cond, "inner").select(
        F.col("v.visit_id").alias("visit_id"), F.col("l.loc_id").alias("loc_id"),
        F.col("v.user_name").alias("user_name"), F.col("v.url").alias("url"),
        F.col("l.location").alias("location"), F.col("v.ts").alias("visit_ts"),
        F.col("l.ts").alias("loc_ts"))
    return sinks.topic_sink(pairs, "visit-locations", f"{work}/checkpoint", F.to_json(F.struct(*pairs.columns)),
                            F.col("user_name"), f"{work}/pairs", kafka_servers, pairs.columns)


def readings_window_sums(messages: DataFrame, work: str, size_s: int = 5,
                         delay_s: int = 5) -> StreamingQuery:
    """Sensor readings summed per k and tumbling event-time window on a live stream.

    Rows are decoded (malformed ones quarantined per micro-batch), the watermark trails
    the largest event time by ``delay_s``, and each window is published once, as
    ``k,start,sum``, when the watermark passes its end. Spark advances the watermark
    between micro-batches, so lateness is judged per batch rather than per row.
    """
    # One watermark, on event time, serves both the copy filter and the windows: copies
    # repeat the event time, so they meet within the same delay.
    decoded = topics.decode_readings(messages.where(F.col("topic") == topics.READINGS_TOPIC))
    sums = decoded.where(F.col("valid")).withWatermark("row_time", f"{delay_s} seconds") \
        .dropDuplicatesWithinWatermark(["topic", "msg_partition", "msg_offset"]) \
        .groupBy("k", F.window("row_time", f"{size_s} seconds").alias("w")) \
        .agg(F.sum(F.col("v").cast("bigint")).alias("s"))

    def publish(batch: DataFrame) -> DataFrame:
        return batch.select(
            F.lit("readings-sums").alias("topic"), F.col("k").cast("string").cast("binary")
            .alias("key"),
            F.concat_ws(",", F.col("k").cast("string"),
                        F.date_format("w.start", "yyyy-MM-dd HH:mm:ss"),
                        F.col("s").cast("string")).cast("binary").alias("value"),
            "k", F.col("w.start").alias("w_start"), "s")

    return sinks.per_batch(sums, {"topic": publish}, {"topic": f"{work}/topic"},
                           f"{work}/checkpoint")


def reading_sums_by_window(messages: DataFrame, work: str, size_s: int = 5, delay_s: int = 5,
                           available_now: bool = True) -> StreamingQuery:
    """Readings summed and counted per k and event-time window, appended to ``work/sums`` once
    the watermark has passed the window. It moves between micro-batches, and a reading is
    dropped when the watermark of the micro-batch before its own had passed its window.
    ``messages`` holds each record once (see ``sources.dedupe_records``)."""
    records = messages.where(F.col("topic") == topics.READINGS_TOPIC)
    sums = (topics.decode_readings(records).where("valid").withWatermark("row_time", f"{delay_s} seconds")
            .groupBy("k", F.window("row_time", f"{size_s} seconds").alias("w"))
            .agg(F.sum(F.col("v").cast("bigint")).alias("s"), F.count(F.lit(1)).alias("n")))
    return sinks.append_files(sums.select("k", F.col("w.start").alias("w_start"), "s", "n"), f"{work}/sums",
                              f"{work}/checkpoint", available_now=available_now)


def readings_quarantine_stream(messages: DataFrame, work: str,
                               horizon: str | None = None) -> StreamingQuery:
    """Malformed sensor-readings records with their offsets and raw bytes."""
    recs = dedupe_records(messages.where(F.col("topic") == topics.READINGS_TOPIC), horizon)
    return sinks.per_batch(topics.decode_readings(recs),
                           {"quarantine": lambda b: topics.split_valid(b)[1]},
                           {"quarantine": f"{work}/quarantine"}, f"{work}/checkpoint")
