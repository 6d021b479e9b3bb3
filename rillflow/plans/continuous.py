"""Streaming jobs that keep open windows, counts and clocks between micro-batches.

Each job reads its tables as streams in order of arrival, runs until the waiting input is
processed and returns the final rows. With the same ``run_id`` it goes on where it stopped.
``max_files`` sets how many files make a micro-batch; the result doesn't depend on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.operators import contacts
from rillflow.plans.topics import READINGS_ROWS_SQL, _records_sql
from rillflow.session import job_dir, use_rocksdb_state
from rillflow.sources import topics
from rillflow.sources.tables import read_table
from rillflow.streaming import carried, joins, levels, pipelines, steps
from rillflow.streaming.sources import dedupe_records, table_stream, topic_stream
from rillflow.streaming.spans import run_by_span


def readings_stream_window_sums(spark: SparkSession, data_dir: str, run_id: str | None = None,
                                span_s: int = 6 * 3600) -> DataFrame:
    """5-second sums of readings as a stream gives them whose micro-batches are spans of producer
    time. The watermark moves only between them, so fewer readings are dropped than with one
    that follows every reading."""
    work = job_dir(spark, "readings_stream_window_sums", run_id)
    use_rocksdb_state(spark)
    records = read_table(spark, data_dir, "topic_messages").where(F.col("topic") == topics.READINGS_TOPIC)
    # A reading from the far future moves the watermark past all windows but its own.
    end = spark.createDataFrame([(topics.READINGS_TOPIC, -1, -1, None, b"0,0,9999-01-01 00:00:00", None)], topics.MESSAGE_SCHEMA)
    # Copies of a record have its time, so they meet in its span.
    run_by_span(records, "msg_ts", span_s, work, lambda inbox, available_now: pipelines.reading_sums_by_window(
        topic_stream(spark, inbox, [topics.READINGS_TOPIC], options={"recursiveFileLookup": "true"}), work,
        available_now=available_now), closing=end, prepare=lambda rows: rows.dropDuplicates(topics.RECORD_ID))
    return spark.read.schema("k int, w_start timestamp, s long, n long").parquet(f"{work}/sums")


FIRINGS = "key string, w_start timestamp, fire_no long, late_id long, n long, total long"
FIRING_STATE = f"{FIRINGS}, waiting boolean, high_us long"


def subscriber_window_firings_stream(spark: SparkSession, data_dir: str, run_id: str | None = None,
                                     max_files: int | None = None) -> DataFrame:
    """Every result of a subscriber's 30-second windows: the first one when the watermark passes,
    then one for each report that is late by no more than 10 s."""
    work = job_dir(spark, "subscriber_window_firings_stream", run_id)
    reports = table_stream(spark, data_dir, "cell_reports", max_files).where("imsi is not null").select(
        F.col("imsi").alias("key"), F.col("report_id").alias("row_id"), F.col("event_ts").alias("ts"),
        F.col("ingest_ts").alias("arrival"), F.col("signal_dbm").cast("long").alias("value"))
    pipelines.run(carried.carry(reports, work, lambda rows, state: steps.late_firings(rows, state, 30, 10, 10),
                                steps.parts(firings="fired", state="kept"), FIRING_STATE))
    # At the end of the input the windows that still wait fire as they are.
    waiting = carried.carried_state(spark, work, FIRING_STATE).where("waiting").withColumn("fire_no", F.col("fire_no") + 1)
    fired = carried.carried_rows(spark, work, "firings", FIRINGS).unionByName(waiting.drop("waiting", "high_us"))
    return fired.select(F.col("key").alias("imsi"), "w_start", "fire_no", F.col("late_id").alias("late_report_id"), "n",
                        F.col("total").alias("dbm_sum"))


CHANGES = "seq long, value int, pos_in int, out_seq long"


def smallest_orders_changes_stream(spark: SparkSession, data_dir: str, run_id: str | None = None,
                                   max_files: int | None = None, n: int = 3) -> DataFrame:
    """Every order that was ever among the ``n`` smallest, and the order that pushed it off."""
    work = job_dir(spark, "smallest_orders_changes_stream", run_id)
    orders = table_stream(spark, data_dir, "shop_orders", max_files).select(
        F.col("order_no").alias("seq"), F.col("amount").alias("value"))
    pipelines.run(carried.carry(orders, work, lambda rows, state: steps.smallest_changes(rows, state, n),
                                steps.parts(left="out_seq is not null", state="out_seq is null"), CHANGES))
    changes = carried.carried_rows(spark, work, "left", CHANGES).unionByName(carried.carried_state(spark, work, CHANGES))
    return changes.select(F.col("seq").alias("order_no"), F.col("value").alias("amount"), "pos_in",
                          F.col("out_seq").alias("out_order_no"))


GROUPS = "key string, group_no long, opened_us long, closed_us long, closed_by string, row_ids array<long>"


def area_upload_batches_stream(spark: SparkSession, data_dir: str, run_id: str | None = None,
                               max_files: int | None = None, n: int = 3, wait_s: int = 5) -> DataFrame:
    """Each area's reports in batches of ``n``, or of fewer when ``wait_s`` have passed since the first."""
    work = job_dir(spark, "area_upload_batches_stream", run_id)
    reports = table_stream(spark, data_dir, "cell_reports", max_files).select(
        F.col("lac").alias("key"), F.col("report_id").alias("row_id"), F.col("ingest_ts").alias("arrival"))
    pipelines.run(carried.carry(reports, work, lambda rows, state: steps.count_or_time_groups(rows, state, n, wait_s),
                                steps.parts(closed="closed_us is not null", state="closed_us is null"), GROUPS))
    # The clock runs on after the input and closes what is open.
    last = carried.carried_state(spark, work, GROUPS).where("opened_us is not null").withColumns(
        {"closed_us": F.col("opened_us") + wait_s * 1_000_000, "closed_by": F.lit("time")})
    closed = carried.carried_rows(spark, work, "closed", GROUPS).unionByName(last)
    return closed.select(F.col("key").alias("lac"), F.col("group_no").alias("batch_no"),
                         F.timestamp_micros("opened_us").alias("opened_ts"), F.timestamp_micros("closed_us").alias("closed_ts"),
                         "closed_by", F.col("row_ids").alias("report_ids"))


SILENCES = "key string, last_at timestamp, last_id long, resumed_at timestamp"
SILENCE_STATE = f"{SILENCES}, alerted boolean"


def silent_areas_stream(spark: SparkSession, data_dir: str, run_id: str | None = None,
                        max_files: int | None = None, limit_s: int = 15 * 60) -> DataFrame:
    """Times longer than ``limit_s`` in which an area sent no report. Part ``alerts`` of the run's
    folder has each of them from when the clock passes the limit, before the area reports again."""
    work = job_dir(spark, "silent_areas_stream", run_id)
    reports = table_stream(spark, data_dir, "cell_reports", max_files).select(
        F.trim("lac").alias("key"), F.col("report_id").alias("row_id"), F.col("ingest_ts").alias("arrival"))
    pipelines.run(carried.carry(reports, work, lambda rows, state: steps.silences(rows, state, limit_s),
                                steps.parts(ended="resumed_at is not null", alerts="raised", state="kept"), SILENCE_STATE))
    # After the input every area is silent.
    found = carried.carried_rows(spark, work, "ended", SILENCES).unionByName(
        carried.carried_state(spark, work, SILENCE_STATE).drop("alerted"))
    limit = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(float(limit_s)))
    return found.select(F.col("key").alias("area"), F.col("last_at").alias("last_ts"), F.col("last_id").alias("last_report_id"),
                        (F.col("last_at") + limit).alias("alert_ts"), F.col("resumed_at").alias("resumed_ts"))


POSITION = "imsi string, event_ts timestamp, report_id long, lac string, cell string"


def _positions(keep_s: int) -> levels.Merge:
    """Each subscriber's newest report, unless it is more than ``keep_s`` older than the newest of all."""
    newest = levels.newest(["imsi"], ["event_ts", "report_id"])

    def merge(reports: DataFrame) -> DataFrame:
        last = reports.agg(F.max(F.unix_micros("event_ts"))).first()[0]
        return newest(reports.where(F.unix_micros("event_ts") >= F.lit(last) - keep_s * 1_000_000))

    return merge


def subscriber_position_table(spark: SparkSession, data_dir: str, run_id: str | None = None,
                              max_files: int | None = None, keep_s: int = 24 * 3600) -> DataFrame:
    """Where each subscriber was last seen, without those not heard from for ``keep_s``."""
    work, merge = job_dir(spark, "subscriber_position_table", run_id), _positions(keep_s)
    reports = table_stream(spark, data_dir, "cell_reports", max_files).where("imsi is not null").select(
        "imsi", "event_ts", "report_id", "lac", "cell")
    pipelines.run(levels.maintain_table(reports, work, merge))
    return levels.read_levels(spark, work, merge, POSITION).select("imsi", "report_id", "lac", "cell", "event_ts")


HOURS = "symbol string, w_start timestamp, n_topic long, n_ticks long, topic_last {0}, ticks_last {0}".format(
    "struct<rowtime: timestamp, part: int, at: long, price: long>")


def price_feeds_compare_stream(spark: SparkSession, data_dir: str, run_id: str | None = None,
                               max_files: int | None = None) -> DataFrame:
    """Prices of the ticker topic beside those of the ticks, per symbol and hour. Both feeds are
    grouped by one operator that keeps each side's count and last price, so that hours with
    a single side come out too, and late prices correct their hour."""
    work = job_dir(spark, "price_feeds_compare_stream", run_id)
    use_rocksdb_state(spark)
    records = dedupe_records(table_stream(spark, data_dir, "topic_messages", max_files).where(F.col("topic") == topics.TICKER_TOPIC))
    published = topics.decode_ticker(records).where("valid").select(
        "symbol", "rowtime", F.col("msg_partition").alias("part"), F.col("msg_offset").alias("at"), "price")
    ticks = table_stream(spark, data_dir, "ticks", max_files).select(
        "symbol", "rowtime", F.lit(0).alias("part"), F.col("tick_id").alias("at"), "price")
    price = F.struct("rowtime", "part", "at", "price")
    hours = joins.cogroup_windows(published, ticks, ["symbol"], "rowtime", 3600, {
        "n_topic": lambda left, _: F.count(F.when(left, 1)), "n_ticks": lambda _, right: F.count(F.when(right, 1)),
        "topic_last": lambda left, _: F.max(F.when(left & F.col("price").isNotNull(), price)),
        "ticks_last": lambda _, right: F.max(F.when(right & F.col("price").isNotNull(), price))})
    pipelines.run(levels.upsert_table(hours, work, ["symbol", "w_start"]))
    table = levels.read_upsert_table(spark, work, ["symbol", "w_start"], HOURS)
    return table.select("symbol", "w_start", "n_topic", "n_ticks", F.col("topic_last.price").alias("topic_last"),
                        F.col("ticks_last.price").alias("ticks_last"))


TRAFFIC = "city string, w_start timestamp, user_name string, visits long"


def city_traffic_stream(spark: SparkSession, data_dir: str, run_id: str | None = None, max_files: int | None = None,
                        salts: int = 8) -> DataFrame:
    """Visits and visitors per city and hour. Visits and profiles wait for each other without a
    time limit; a busy visitor's visits are spread over ``salts`` tasks."""
    work = job_dir(spark, "city_traffic_stream", run_id)
    use_rocksdb_state(spark)
    visits = table_stream(spark, data_dir, "page_visits", max_files).select(
        "user_name", F.window("ts", "1 hour").start.alias("w_start"), F.pmod("visit_id", F.lit(salts)).cast("int").alias("salt"))
    profiles = table_stream(spark, data_dir, "user_profiles", max_files).select(
        F.col("name").alias("user_name"), "city", F.explode(F.array(*map(F.lit, range(salts)))).alias("salt"))
    keys = ["city", "w_start", "user_name"]
    pipelines.run(levels.maintain_table(
        visits.join(profiles, ["user_name", "salt"]), work, levels.added(keys),
        lambda placed: placed.groupBy(*keys).agg(F.count(F.lit(1)).alias("visits"))))
    traffic = levels.read_levels(spark, work, levels.added(keys), TRAFFIC)
    return traffic.groupBy("city", "w_start").agg(F.sum("visits").alias("visits"), F.count(F.lit(1)).alias("visitors"))


PRESENCE = "imsi string, lac string, w_start timestamp"


def contact_tracing_stream(spark: SparkSession, data_dir: str, run_id: str | None = None, max_files: int | None = None,
                           source: str = "001020000000001") -> DataFrame:
    """Whom a contagion from ``source`` could have reached through shared areas, and when. The stream
    keeps who was where; the rounds start anew from it, so that late reports count as well."""
    work, presence = job_dir(spark, "contact_tracing_stream", run_id), ["imsi", "lac", "w_start"]
    reports = table_stream(spark, data_dir, "cell_reports", max_files).where(
        "imsi is not null and event_ts >= ingest_ts - interval 1 day").select(
        "imsi", "lac", F.window("event_ts", "5 minutes").start.alias("w_start"))
    pipelines.run(levels.maintain_table(reports, work, levels.added(presence)))
    met = levels.read_levels(spark, work, levels.added(presence), PRESENCE)
    reached = contacts.trace(met.select("imsi", F.col("lac").alias("place"), F.unix_micros("w_start").alias("time")), "imsi", source)
    return reached.select("imsi", F.timestamp_micros("time").alias("reached_ts"), F.col("place").alias("lac"), "carriers")


# Reference SQL (DuckDB dialect) stating what the jobs above return.

READINGS_STREAM_WINDOW_SUMS_SQL = READINGS_ROWS_SQL + """,
spans AS (
  SELECT span, row_number() OVER (ORDER BY span) AS b
  FROM (SELECT DISTINCT epoch_us(msg_ts) // 21600000000 AS span FROM topic_messages WHERE topic = 'sensor-readings')),
r AS (SELECT readings.*, b FROM readings JOIN spans ON epoch_us(msg_ts) // 21600000000 = span),
highest AS (SELECT b, max(row_time) AS m FROM spans LEFT JOIN r USING (b) GROUP BY b),
passed AS (SELECT b, max(m) OVER (ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) - INTERVAL 5 SECOND AS wm
           FROM highest),
w AS (SELECT *, time_bucket(INTERVAL 5 SECOND, row_time) AS w_start FROM r JOIN passed USING (b))
SELECT k, w_start, CAST(sum(v) AS BIGINT) AS s, count(*) AS n
FROM w WHERE wm IS NULL OR w_start + INTERVAL 5 SECOND > wm GROUP BY k, w_start"""

SUBSCRIBER_WINDOW_FIRINGS_SQL = """
WITH r AS (
  SELECT imsi, report_id, ingest_ts, signal_dbm, time_bucket(INTERVAL 30 SECOND, event_ts) AS w_start,
    max(event_ts) OVER (ORDER BY ingest_ts, report_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
      - INTERVAL 10 SECOND AS wm
  FROM cell_reports WHERE imsi IS NOT NULL),
e AS (SELECT *, w_start + INTERVAL 30 SECOND - INTERVAL 1 MICROSECOND AS e FROM r),
f AS (
  SELECT imsi, w_start, NULL AS late_report_id, NULL AS came, count(*) AS n, sum(signal_dbm) AS dbm
  FROM e WHERE wm IS NULL OR e > wm GROUP BY imsi, w_start
  UNION ALL
  SELECT imsi, w_start, report_id, ingest_ts, 1, signal_dbm FROM e WHERE e <= wm AND wm < e + INTERVAL 10 SECOND)
SELECT imsi, w_start, row_number() OVER w AS fire_no, late_report_id, CAST(sum(n) OVER w AS BIGINT) AS n,
  CAST(sum(dbm) OVER w AS BIGINT) AS dbm_sum
FROM f WINDOW w AS (PARTITION BY imsi, w_start ORDER BY came NULLS FIRST, late_report_id)"""

SMALLEST_ORDERS_CHANGES_SQL = """
WITH o AS (SELECT order_no, amount FROM shop_orders WHERE amount IS NOT NULL),
entered AS (
  SELECT order_no, amount, (SELECT count(*) FROM o e WHERE e.order_no < o.order_no AND e.amount <= o.amount) AS smaller
  FROM o),
listed AS (SELECT order_no, amount, CAST(smaller + 1 AS INTEGER) AS pos_in FROM entered WHERE smaller < 3)
SELECT order_no, amount, pos_in,
  (SELECT list(x.order_no ORDER BY x.order_no)[3 - l.pos_in + 1] FROM listed x
   WHERE x.order_no > l.order_no AND x.amount < l.amount) AS out_order_no
FROM listed l"""

SILENT_AREAS_SQL = """
WITH r AS (
  SELECT trim(lac) AS area, report_id, ingest_ts, lead(ingest_ts) OVER (PARTITION BY trim(lac) ORDER BY ingest_ts, report_id) AS next
  FROM cell_reports)
SELECT area, ingest_ts AS last_ts, report_id AS last_report_id, ingest_ts + INTERVAL 15 MINUTE AS alert_ts, next AS resumed_ts
FROM r WHERE next IS NULL OR next > ingest_ts + INTERVAL 15 MINUTE"""

SUBSCRIBER_POSITION_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY imsi ORDER BY event_ts DESC, report_id DESC) AS rn
           FROM cell_reports WHERE imsi IS NOT NULL)
SELECT imsi, report_id, lac, cell, event_ts FROM r
WHERE rn = 1 AND event_ts >= (SELECT max(event_ts) FROM r) - INTERVAL 24 HOUR"""

PRICE_FEEDS_COMPARE_SQL = "WITH " + _records_sql("ticker") + """,
dec AS (
  SELECT msg_partition, msg_offset, p[1] AS symbol,
    CASE WHEN regexp_full_match(p[3], '-?[0-9]+') THEN try_cast(p[3] AS BIGINT) END AS price,
    CASE WHEN regexp_full_match(p[4], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(p[4], '%Y-%m-%d %H:%M:%S') END AS rowtime
  FROM parts WHERE len(p) = 4),
b AS (
  SELECT symbol, time_bucket(INTERVAL 1 HOUR, rowtime) AS w_start, 1 AS side, price, (rowtime, msg_partition, msg_offset) AS o
  FROM dec WHERE price IS NOT NULL AND rowtime IS NOT NULL
  UNION ALL
  SELECT symbol, time_bucket(INTERVAL 1 HOUR, rowtime), 2, price, (rowtime, 0, tick_id) FROM ticks)
SELECT symbol, w_start, count(*) FILTER (WHERE side = 1) AS n_topic, count(*) FILTER (WHERE side = 2) AS n_ticks,
  arg_max(price, o) FILTER (WHERE side = 1 AND price IS NOT NULL) AS topic_last,
  arg_max(price, o) FILTER (WHERE side = 2 AND price IS NOT NULL) AS ticks_last
FROM b GROUP BY symbol, w_start"""

CITY_TRAFFIC_SQL = """
SELECT city, time_bucket(INTERVAL 1 HOUR, ts) AS w_start, count(*) AS visits, count(DISTINCT user_name) AS visitors
FROM page_visits JOIN user_profiles ON name = user_name GROUP BY city, w_start"""

CONTACT_TRACING_SQL = """
WITH RECURSIVE met AS (
  SELECT DISTINCT imsi, lac, time_bucket(INTERVAL 5 MINUTE, event_ts) AS w FROM cell_reports
  WHERE imsi IS NOT NULL AND event_ts >= ingest_ts - INTERVAL 1 DAY),
windows AS (SELECT w, row_number() OVER (ORDER BY w) AS i FROM (SELECT DISTINCT w FROM met)),
here AS (SELECT met.*, i FROM met JOIN windows USING (w)),
step AS (
  SELECT 0::BIGINT AS i, ['001020000000001'] AS carriers, []::VARCHAR[] AS found
  UNION ALL
  SELECT step.i + 1, list_concat(carriers, new), new
  FROM step, LATERAL (
    SELECT coalesce(list(DISTINCT h.imsi), []) AS new FROM here h
    WHERE h.i = step.i + 1 AND NOT list_contains(step.carriers, h.imsi)
      AND h.lac IN (SELECT c.lac FROM here c WHERE c.i = step.i + 1 AND list_contains(step.carriers, c.imsi))) n
  WHERE step.i < (SELECT max(i) FROM windows)),
reached AS (SELECT unnest(found) AS imsi, i FROM step),
every AS (SELECT imsi, i FROM reached UNION ALL SELECT '001020000000001', 0),
cells AS (SELECT lac, h.i, count(DISTINCT h.imsi) AS carriers FROM here h JOIN every e ON e.imsi = h.imsi AND e.i < h.i GROUP BY ALL)
SELECT r.imsi, any_value(h.w) AS reached_ts, min(h.lac) AS lac, arg_min(c.carriers, h.lac) AS carriers
FROM reached r JOIN here h ON h.imsi = r.imsi AND h.i = r.i JOIN cells c ON c.lac = h.lac AND c.i = h.i GROUP BY r.imsi"""
