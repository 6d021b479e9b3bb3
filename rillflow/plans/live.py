"""Streaming jobs whose results follow the order of events and not that of their arrival.

Each job reads its table as a stream, runs until the waiting input is processed and returns
the final rows. With the same ``run_id`` it goes on where it stopped. ``max_files`` sets how
many files make a micro-batch; the result doesn't depend on it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.operators import changelog, dwell, windows
from rillflow.operators.scan import running, sized_slices
from rillflow.plans import trades
from rillflow.session import job_dir, use_rocksdb_state
from rillflow.sources import topics
from rillflow.sources.tables import read_table
from rillflow.streaming import pipelines, sinks, stateful, views
from rillflow.streaming.sources import dedupe_records, table_stream

# Rows per slice of an ordered scan (on average).
SLICE_ROWS = 1_000_000


def _view(stream: DataFrame, keys: Sequence[str], derive: Callable[[DataFrame], DataFrame],
          job: str, run_id: str | None) -> DataFrame:
    work = job_dir(stream.sparkSession, job, run_id)
    pipelines.run(views.maintain(stream, keys, {"rows": derive}, work))
    return views.read_view(stream.sparkSession, work, keys, "rows")


def _records(spark, data_dir, topic, max_files):
    use_rocksdb_state(spark)
    messages = table_stream(spark, data_dir, "topic_messages", max_files)
    return dedupe_records(messages.where(F.col("topic") == topic))


def _reports(spark, data_dir, max_files):
    reports = table_stream(spark, data_dir, "cell_reports", max_files)
    return reports.where(F.col("imsi").isNotNull()).select("report_id", "imsi", "lac", "event_ts")


def stay_times(reports: DataFrame) -> DataFrame:
    """Per report: time in the area now and in total, visits to the area and moves so far."""
    slices = sized_slices(reports, "event_ts", SLICE_ROWS)
    marked = dwell.mark_visits(reports, "imsi", "lac", "event_ts", "report_id", slices)
    stays = dwell.per_area(marked, "imsi", "lac", "event_ts", "report_id", slices,
                           visit_no=True, total=True)
    return stays.select("report_id", "imsi", "lac", "dwell_ms", "total_ms", "visit_no",
                        (F.col("visit_idx") - 1).alias("switches"))


def subscriber_stay_stream(spark: SparkSession, data_dir: str, run_id: str | None = None,
                           max_files: int | None = None) -> DataFrame:
    """Stay times of every location report; a late report corrects those after it."""
    return _view(_reports(spark, data_dir, max_files), ["imsi"], stay_times,
                 "subscriber_stay_stream", run_id)


def subscriber_sessions_stream(spark: SparkSession, data_dir: str, run_id: str | None = None,
                               max_files: int | None = None, gap_s: int = 5) -> DataFrame:
    """Sessions of subscribers' reports; a late report may extend or join them."""
    gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(float(gap_s)))

    def sessions(reports: DataFrame) -> DataFrame:
        return windows.sessions(reports, ["imsi"], "event_ts", gap, "report_id",
                                sized_slices(reports, "event_ts", SLICE_ROWS))

    return _view(_reports(spark, data_dir, max_files), ["imsi"], sessions,
                 "subscriber_sessions_stream", run_id)


def running_statistics(orders: DataFrame) -> DataFrame:
    """Per order, total, mean and extremes of the buyer's amounts so far."""
    amount, number = F.col("amount"), F.col("order_no")
    has_amount = amount.isNotNull()
    stats = running(orders, ["user_id"], ["order_no"], {
        "run_sum": ("sum", amount.cast("bigint")),
        "_count": ("count", amount),
        "_min": ("min", F.when(has_amount, F.struct(amount, number.alias("at")))),
        "_max": ("max", F.when(has_amount, F.struct(amount, (-number).alias("at")))),
    }, sized_slices(orders, "order_no", SLICE_ROWS, "int"))
    return stats.select("order_no", "user_id", "run_sum",
                        F.when(F.col("_count") > 0, F.col("run_sum") / F.col("_count")).alias("run_avg"),
                        F.col("_min.amount").alias("run_min"), F.col("_max.amount").alias("run_max"),
                        F.col("_min.at").alias("min_order_no"), (-F.col("_max.at")).alias("max_order_no"))


def buyer_running_stats_stream(spark: SparkSession, data_dir: str, run_id: str | None = None,
                               max_files: int | None = None) -> DataFrame:
    """Running statistics of every buyer after each order."""
    orders = table_stream(spark, data_dir, "shop_orders", max_files).select("order_no", "user_id", "amount")
    return _view(orders, ["user_id"], running_statistics, "buyer_running_stats_stream", run_id)


def account_alerts_stream(spark: SparkSession, data_dir: str, run_id: str | None = None,
                          max_files: int | None = None) -> DataFrame:
    """Each low-volume event of an account with the first high-volume event after it."""
    events = table_stream(spark, data_dir, "trade_events", max_files).select("seq_no", "id", "type", "volume")
    return _view(events, ["id"], trades.low_then_high, "account_alerts_stream", run_id)


def ticker_pattern_stream(spark: SparkSession, data_dir: str, run_id: str | None = None,
                          max_files: int | None = None) -> DataFrame:
    """Prices below 10 directly followed by one above 100, per symbol of the ticker topic."""
    records = _records(spark, data_dir, topics.TICKER_TOPIC, max_files)
    ticks = topics.decode_ticker(records).where("valid").select(
        "symbol", "price", "rowtime", "msg_partition", "msg_offset")
    return _view(ticks, ["symbol"], trades.ticker_alerts, "ticker_pattern_stream", run_id)


def visit_count_changes_stream(spark: SparkSession, data_dir: str, run_id: str | None = None,
                               max_files: int | None = None) -> DataFrame:
    """Adds and retractions of every user's visit count. View ``counts`` of the run's folder
    holds the table that they describe."""
    keys = ["user_name"]

    def changes(visits: DataFrame) -> DataFrame:
        return changelog.retract_changelog(visits, keys, "visit_id", "url",
                                           sized_slices(visits, "visit_id", SLICE_ROWS, "int"))

    def counts(visits: DataFrame) -> DataFrame:
        return changelog.applied_retractions(changes(visits), ["user_name", "cnt"], ["seq", "pos"])

    visits = table_stream(spark, data_dir, "page_visits", max_files).select("visit_id", "user_name", "url")
    work = job_dir(spark, "visit_count_changes_stream", run_id)
    pipelines.run(views.maintain(visits, keys, {"changes": changes, "counts": counts}, work))
    return views.read_view(spark, work, keys, "changes")


def signal_batches_stream(spark: SparkSession, data_dir: str, run_id: str | None = None,
                          max_files: int | None = None, size_s: int = 5) -> DataFrame:
    """Cell signals outside area '0' as keyed messages, one row per window of producer time.
    A window is written whole; a record that comes later writes its window anew."""
    signals = topics.decode_signals(_records(spark, data_dir, topics.SIGNALS_TOPIC, max_files))
    kept = signals.where(F.col("valid") & (F.col("lac") != "0")).select(
        windows.window_col("msg_ts", size_s).start.alias("batch_start"), "msg_partition", "msg_offset",
        F.when(F.col("imsi") != "", F.col("imsi")).alias("out_key"),
        F.concat_ws(",", "imsi", "lac", "cell").alias("out_value"))

    def collected(rows: DataFrame) -> DataFrame:
        message = F.struct("msg_partition", "msg_offset", "out_key", "out_value")
        batches = rows.groupBy("batch_start").agg(F.sort_array(F.collect_list(message)).alias("m"))
        return batches.select("batch_start", F.size("m").cast("bigint").alias("n"),
                              F.col("m.out_key").alias("out_keys"), F.col("m.out_value").alias("out_values"))

    return _view(kept, ["batch_start"], collected, "signal_batches_stream", run_id)


def reminder_timers_stream(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Order events passed on, and an order's latest event again when a reminder falls due on
    the processing clock. Reminders that are not yet due wait in the checkpoint for a later run."""
    work = job_dir(spark, "reminder_timers_stream", run_id)
    use_rocksdb_state(spark)
    events = table_stream(spark, data_dir, "order_events")
    groups = stateful.group_count(spark, work, read_table(spark, data_dir, "order_events").count())
    with pipelines.only_batches_with_data(spark):
        query = sinks.append_files(stateful.reminders(events, groups), f"{work}/out", f"{work}/checkpoint")
    pipelines.run(query)
    return spark.read.parquet(f"{work}/out")


# Reference SQL (DuckDB dialect) stating what the jobs above return.

SUBSCRIBER_STAY_SQL = """
WITH p AS (
  SELECT *, lag(lac) OVER w AS prev_lac, lag(event_ts) OVER w AS prev_ts, row_number() OVER w AS rn
  FROM cell_reports WHERE imsi IS NOT NULL
  WINDOW w AS (PARTITION BY imsi ORDER BY event_ts, report_id)),
n AS (SELECT *, CASE WHEN rn = 1 OR lac <> prev_lac THEN 1 ELSE 0 END AS is_new FROM p),
v AS (SELECT *, sum(is_new) OVER (PARTITION BY imsi ORDER BY event_ts, report_id) AS visit FROM n)
SELECT report_id, imsi, lac,
  (epoch_us(event_ts) - epoch_us(min(event_ts) OVER (PARTITION BY imsi, visit))) // 1000 AS dwell_ms,
  CAST(sum(CASE WHEN is_new = 1 THEN 0 ELSE epoch_us(event_ts) - epoch_us(prev_ts) END) OVER a AS BIGINT) // 1000
    AS total_ms,
  CAST(sum(is_new) OVER a AS BIGINT) AS visit_no, CAST(visit - 1 AS BIGINT) AS switches
FROM v WINDOW a AS (PARTITION BY imsi, lac ORDER BY event_ts, report_id)"""

BUYER_RUNNING_STATS_SQL = """
SELECT order_no, user_id, CAST(sum(amount) OVER w AS BIGINT) AS run_sum, avg(amount) OVER w AS run_avg,
  min(amount) OVER w AS run_min, max(amount) OVER w AS run_max,
  arg_min(order_no, CASE WHEN amount IS NOT NULL THEN (amount, order_no) END) OVER w AS min_order_no,
  arg_max(order_no, CASE WHEN amount IS NOT NULL THEN (amount, -order_no) END) OVER w AS max_order_no
FROM shop_orders WINDOW w AS (PARTITION BY user_id ORDER BY order_no)"""

REMINDER_TIMERS_SQL = """
WITH t AS (SELECT DISTINCT order_ref, due_ms FROM order_events WHERE due_ms IS NOT NULL),
latest AS (SELECT order_ref, max(event_id) AS event_id FROM order_events GROUP BY order_ref)
SELECT event_id, order_ref, kind, ts_ms, 'pass' AS kind_out, CAST(NULL AS BIGINT) AS fire_ms FROM order_events
UNION ALL
SELECT e.event_id, e.order_ref, e.kind, e.ts_ms, 'fired', t.due_ms
FROM t JOIN latest l ON l.order_ref IS NOT DISTINCT FROM t.order_ref JOIN order_events e ON e.event_id = l.event_id"""
