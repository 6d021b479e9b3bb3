"""Jobs over order lifecycle events (``order_events``): timers and time formatting.

Arrival order is ``event_id``; the time axis is ``ts_ms`` (epoch milliseconds).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.functions.time import format_millis
from rillflow.operators import timers
from rillflow.operators.scan import sized_slices
from rillflow.sources.tables import read_table

# Events per slice of an ordered scan (on average).
SLICE_ROWS = 1_000_000


def _events(spark, data_dir, *columns):
    return read_table(spark, data_dir, "order_events", list(columns) if columns else None)


def order_activation_timeout(spark: SparkSession, data_dir: str,
                             within_ms: int = 2000) -> DataFrame:
    """Per order, its first event time and whether another event confirmed it in time."""
    df = _events(spark, data_dir, "event_id", "order_ref", "ts_ms")
    res = timers.confirmation_timeout(df, "order_ref", "ts_ms", "event_id", within_ms,
                                      sized_slices(df, "event_id", SLICE_ROWS, "int"))
    return res.select("order_ref", F.col("first_ts").alias("first_ts_ms"),
                      F.col("confirmed").cast("int"))


def scheduled_reminder_emit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event passed through, plus the order's latest event at each due time."""
    df = _events(spark, data_dir, "event_id", "order_ref", "kind", "ts_ms", "due_ms")
    res = timers.scheduled_emit(df, "order_ref", "ts_ms", "due_ms", "event_id", ["kind"],
                                sized_slices(df, "ts_ms", SLICE_ROWS, "int"))
    return res.select("event_id", "order_ref", "kind", "ts_ms", "kind_out", "fire_ms")


def order_time_format(spark: SparkSession, data_dir: str, zone: str = "UTC") -> DataFrame:
    """Event and due times as 'yyyy-MM-dd HH:mm:ss' text in ``zone``."""
    df = _events(spark, data_dir, "event_id", "ts_ms", "due_ms")
    return df.select("event_id", format_millis("ts_ms", zone).alias("ts_text"),
                     format_millis("due_ms", zone).alias("due_text"))


# Reference SQL (DuckDB dialect) stating what the jobs above return.

ORDER_ACTIVATION_TIMEOUT_SQL = """
WITH w AS (
  SELECT event_id, order_ref, ts_ms,
    max(ts_ms) OVER (ORDER BY event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
      AS wm_before,
    first_value(ts_ms) OVER (PARTITION BY order_ref ORDER BY event_id) AS first_ts,
    row_number() OVER (PARTITION BY order_ref ORDER BY event_id) AS rn
  FROM order_events)
SELECT order_ref, min(first_ts) AS first_ts_ms,
  CAST(max(CASE WHEN rn > 1 AND wm_before < first_ts + 2000 AND ts_ms - first_ts <= 2000
           THEN 1 ELSE 0 END) AS INTEGER) AS confirmed
FROM w GROUP BY order_ref"""

SCHEDULED_REMINDER_EMIT_SQL = """
WITH t AS (SELECT DISTINCT order_ref, due_ms FROM order_events WHERE due_ms IS NOT NULL),
f AS (
  SELECT t.order_ref, t.due_ms, max(e.event_id) AS event_id
  FROM t JOIN order_events e ON e.order_ref = t.order_ref AND e.ts_ms <= t.due_ms
  GROUP BY t.order_ref, t.due_ms)
SELECT event_id, order_ref, kind, ts_ms, 'pass' AS kind_out, CAST(NULL AS BIGINT) AS fire_ms
FROM order_events
UNION ALL
SELECT e.event_id, e.order_ref, e.kind, e.ts_ms, 'fired', f.due_ms
FROM f JOIN order_events e ON e.event_id = f.event_id"""

ORDER_TIME_FORMAT_SQL = """
SELECT event_id, strftime(make_timestamp(ts_ms * 1000), '%Y-%m-%d %H:%M:%S') AS ts_text,
  strftime(make_timestamp(due_ms * 1000), '%Y-%m-%d %H:%M:%S') AS due_text
FROM order_events"""
