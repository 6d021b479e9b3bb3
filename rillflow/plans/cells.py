"""Jobs over subscriber location reports (``cell_reports``).

Arrival order is ``(ingest_ts, report_id)``; event order within a subscriber is
``(event_ts, report_id)``. Every ordered job scans in time slices sized from the data
(about ``SLICE_ROWS`` reports each) so the probe SIM, which sends a large share of all
reports, is spread over many tasks whatever the data size.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.operators import aggregates, dwell, lateness, windows
from rillflow.operators.scan import sized_slices
from rillflow.operators.transforms import key_by
from rillflow.operators.udf import aggregate_with_accumulator
from rillflow.sources.tables import read_table

TABLE = "cell_reports"
# Reports per time slice of an ordered scan (on average).
SLICE_ROWS = 1_000_000
ARRIVAL = ["ingest_ts", "report_id"]


def _reports(spark: SparkSession, data_dir: str, *columns: str,
             with_imsi: bool = True) -> DataFrame:
    df = read_table(spark, data_dir, TABLE, list(columns))
    return df.where(F.col("imsi").isNotNull()) if with_imsi else df


def _event_slices(df):
    return sized_slices(df, "event_ts", SLICE_ROWS)


def _arrival_slices(df):
    return sized_slices(df, "ingest_ts", SLICE_ROWS)


def _per_area_slices(spark, data_dir):
    return _event_slices(_reports(spark, data_dir, "imsi", "event_ts"))


def _marked(spark, data_dir):
    df = _reports(spark, data_dir, "report_id", "imsi", "lac", "event_ts")
    return dwell.mark_visits(df, "imsi", "lac", "event_ts", "report_id", _event_slices(df))


def dwell_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report, time since the subscriber's current visit to this area began."""
    return _marked(spark, data_dir).select("report_id", "imsi", "lac", "dwell_ms")


def dwell_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report, the subscriber's time in this area over all its visits so far."""
    res = dwell.per_area(_marked(spark, data_dir), "imsi", "lac", "event_ts", "report_id",
                         _per_area_slices(spark, data_dir), total=True)
    return res.select("report_id", "imsi", "lac", "total_ms")


def visit_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report, the current dwell time and which visit to this area this is."""
    res = dwell.per_area(_marked(spark, data_dir), "imsi", "lac", "event_ts", "report_id",
                         _per_area_slices(spark, data_dir), visit_no=True)
    return res.select("report_id", "imsi", "lac", "dwell_ms", "visit_no")


def area_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report, the number of area changes of the subscriber so far."""
    return _marked(spark, data_dir).select(
        "report_id", "imsi", (F.col("visit_idx") - 1).alias("switches"))


def dwell_compounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report, the running sum of current dwell times per subscriber and area."""
    res = dwell.per_area(_marked(spark, data_dir), "imsi", "lac", "event_ts", "report_id",
                         _per_area_slices(spark, data_dir), compounded=True)
    return res.select("report_id", "imsi", "lac", "compounded_ms")


def subscriber_area_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per subscriber visit to an area with bounds, report count and length."""
    visits = dwell.visit_table(_marked(spark, data_dir), "imsi", "lac", "event_ts")
    return visits.select("imsi", "visit_start", "visit_end", "lac", "visit_no",
                         "n_reports", "dwell_ms")


def area_hour_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area and hour, the subscribers who were there, their visits and the time they spent.

    A visit counts in every hour that it touches. Reports dated more than a day before their
    arrival come from phones whose clock was reset, and are left out."""
    df = _reports(spark, data_dir, "report_id", "imsi", "lac", "event_ts", "ingest_ts")
    df = df.where(F.expr("event_ts >= ingest_ts - INTERVAL 24 HOURS")).drop("ingest_ts")
    marked = dwell.mark_visits(df, "imsi", "lac", "event_ts", "report_id", _event_slices(df))
    visits = marked.groupBy("imsi", "lac", "visit_idx").agg(
        F.unix_micros(F.min("event_ts")).alias("first_us"), F.unix_micros(F.max("event_ts")).alias("last_us"))
    hour = 3_600_000_000
    hours = visits.withColumn("hour", F.explode(F.sequence(
        F.floor(F.col("first_us") / hour), F.floor(F.col("last_us") / hour))))
    start = F.col("hour") * hour
    stayed = F.least("last_us", start + hour) - F.greatest("first_us", start)
    return hours.groupBy("lac", F.timestamp_micros(start).alias("w_start")).agg(
        F.count_distinct("imsi").alias("subscribers"), F.count(F.lit(1)).alias("visits"),
        F.floor(F.sum(stayed) / 1000).cast("bigint").alias("presence_ms"))


def report_lateness_hourly(spark: SparkSession, data_dir: str,
                           delays_s: tuple[int, ...] = (0, 5, 10, 20)) -> DataFrame:
    """Per hour of arrival, how late reports are and how many are later than each delay."""
    df = read_table(spark, data_dir, TABLE, ["report_id", "event_ts", "ingest_ts"])
    seen = lateness.watermark(df, "event_ts", ARRIVAL, 0, inclusive=False, bucket=_arrival_slices(df))
    behind = F.unix_micros("wm") - F.unix_micros("event_ts")
    late = seen.withColumn("late_us", F.greatest(F.coalesce(behind, F.lit(0)), F.lit(0)))
    return late.groupBy(windows.window_col("ingest_ts", 3600).start.alias("w_start")).agg(
        F.count(F.lit(1)).alias("reports"),
        *[F.count_if(F.col("late_us") > s * 1_000_000).alias(f"behind_{s}s") for s in delays_s],
        F.floor(F.max("late_us") / 1000).cast("bigint").alias("max_late_ms"))


def approx_subscribers_per_lac_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct subscribers per area and hour of event time (HyperLogLog++)."""
    df = _reports(spark, data_dir, "imsi", "lac", "event_ts")
    hourly = df.withColumn("w_start", windows.window_col("event_ts", 3600).start)
    return aggregates.approx_distinct(hourly, ["lac", "w_start"], "imsi", "subscribers")


def report_watermark(spark: SparkSession, data_dir: str, delay_s: float = 5) -> DataFrame:
    """Per report, the event-time watermark after it arrives (all subscribers)."""
    df = read_table(spark, data_dir, TABLE, ["report_id", "event_ts", "ingest_ts"])
    res = lateness.watermark(df, "event_ts", ARRIVAL, delay_s, bucket=_arrival_slices(df))
    return res.select("report_id", "wm")


def late_report_labels(spark: SparkSession, data_dir: str, size_s: float = 60,
                       delay_s: float = 10, lateness_s: float = 0,
                       with_imsi: bool = False) -> DataFrame:
    """Every report labelled on_time, refire or dropped against its window."""
    df = _reports(spark, data_dir, "report_id", "imsi", "lac", "event_ts", "ingest_ts",
                  with_imsi=with_imsi)
    return lateness.lateness_labels(df, "event_ts", ARRIVAL, size_s, delay_s, lateness_s,
                                    tick_us=1, bucket=_arrival_slices(df))


def lac_minute_count_drop_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports per area and minute of event time, without reports whose window had
    closed when they arrived (those are ``lac_minute_dropped_reports``)."""
    labelled = late_report_labels(spark, data_dir, 60, 10)
    return labelled.where(F.col("label") == "on_time").groupBy("lac", "w_start") \
        .agg(F.count(F.lit(1)).alias("n"))


def lac_minute_dropped_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side output of ``lac_minute_count_drop_late``: the late reports it dropped."""
    labelled = late_report_labels(spark, data_dir, 60, 10)
    return labelled.where(F.col("label") != "on_time").select(
        "report_id", "imsi", "lac", "event_ts", "ingest_ts", "w_start", "wm")


def imsi_allowed_lateness_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each report for a 30 s window, 10 s delay and 10 s allowed lateness."""
    labelled = late_report_labels(spark, data_dir, 30, 10, 10, with_imsi=True)
    return labelled.select("report_id", "imsi", "w_start", "label")


def imsi_cell_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of non-null cell values per subscriber (null imsi is one key)."""
    df = read_table(spark, data_dir, TABLE, ["imsi", "cell"])
    return aggregates.group_count(df, ["imsi"], "cell", "cnt")


def imsi_every_third_report(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Per subscriber, a firing on every n-th report covering its whole history."""
    df = _reports(spark, data_dir, "report_id", "imsi", "signal_dbm", "ingest_ts")
    fired = windows.count_trigger(df, ["imsi"], ARRIVAL, n, "signal_dbm", "report_id",
                                  _arrival_slices(df))
    return fired.select("imsi", "fire_no", "rows_so_far",
                        F.col("value_sum").alias("dbm_sum"), "last_report_id")


def imsi_pairwise_signal_avg(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Integer mean signal of each two consecutive reports of a subscriber."""
    df = _reports(spark, data_dir, "report_id", "imsi", "signal_dbm", "ingest_ts") \
        .where(F.col("signal_dbm").isNotNull())
    res = windows.count_window_avg(df, ["imsi"], ARRIVAL, n, "signal_dbm", "report_id",
                                   _arrival_slices(df))
    return res.select("imsi", "group_no", F.col("avg_value").alias("avg_dbm"),
                      "last_report_id")


# Session gap per radio type, in seconds: 5G reports close a session fastest.
RADIO_GAP_S = {"5G": 2, "3G": 10, "2G": 10}
DEFAULT_GAP_S = 5


def imsi_sessions_fixed_gap(spark: SparkSession, data_dir: str, gap_s: int = 5) -> DataFrame:
    """Per subscriber, event-time sessions with a fixed gap."""
    df = _reports(spark, data_dir, "report_id", "imsi", "event_ts")
    gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(gap_s))
    return windows.sessions(df, ["imsi"], "event_ts", gap, "report_id", _event_slices(df)) \
        .select("imsi", "s_start", "s_end", "n")


def imsi_sessions_dynamic_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subscriber sessions where each report sets its gap from its radio type."""
    df = _reports(spark, data_dir, "report_id", "imsi", "event_ts", "radio")
    seconds = F.lit(DEFAULT_GAP_S)
    for radio, gap_s in RADIO_GAP_S.items():
        seconds = F.when(F.col("radio") == radio, F.lit(gap_s)).otherwise(seconds)
    gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)
    return windows.sessions(df, ["imsi"], "event_ts", gap, "report_id", _event_slices(df)) \
        .select("imsi", "s_start", "s_end", "n")


def _signal_partial(rows: pd.DataFrame) -> pd.DataFrame:
    g = rows.groupby("imsi", dropna=False, sort=False)["signal_dbm"]
    return pd.DataFrame({"total": g.sum(min_count=0), "cnt": g.count()}).reset_index()


def _signal_merge(accs: pd.DataFrame) -> pd.DataFrame:
    return accs.groupby("imsi", dropna=False, sort=False)[["total", "cnt"]].sum().reset_index()


def _signal_result(merged: pd.DataFrame) -> pd.DataFrame:
    mean = (merged["total"] / merged["cnt"]).where(merged["cnt"] > 0)
    return pd.DataFrame({"imsi": merged["imsi"], "n": merged["cnt"], "mean_dbm": mean})


def imsi_signal_mean_udaf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean signal per subscriber through a user aggregate with a (sum, count)
    accumulator whose partial results merge by adding."""
    df = read_table(spark, data_dir, TABLE, ["imsi", "signal_dbm"])
    return aggregate_with_accumulator(
        df, ["imsi"], _signal_partial, _signal_merge, _signal_result,
        acc_schema="total bigint, cnt bigint", result_schema="n bigint, mean_dbm double")


def imsi_window_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subscriber and 30 s event-time window, its reports in arrival order."""
    df = _reports(spark, data_dir, "report_id", "imsi", "lac", "event_ts", "ingest_ts")
    return windows.window_collect(df, ["imsi"], "event_ts", 30, ARRIVAL,
                                  {"report_ids": "report_id", "lacs": "lac"})


def imsi_window_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subscriber and 10 s window: signal sum and the area codes joined by '-'."""
    df = _reports(spark, data_dir, "report_id", "imsi", "lac", "signal_dbm", "event_ts",
                  "ingest_ts")
    res = windows.window_reduce(df, ["imsi"], "event_ts", 10, ARRIVAL, "signal_dbm", "lac",
                                "-")
    return res.select("imsi", "w_start", F.col("value_sum").alias("dbm_sum"),
                      F.col("text_path").alias("lac_path"))


def lac_arrival_time_window(spark: SparkSession, data_dir: str,
                            size_s: float = 5) -> DataFrame:
    """Report count and signal sum per area and window of arrival time."""
    df = read_table(spark, data_dir, TABLE, ["lac", "signal_dbm", "ingest_ts"])
    return windows.window_agg(df, ["lac"], "ingest_ts", size_s, [
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("signal_dbm").cast("bigint")).alias("dbm_sum")])


def summarize_area_window(key: tuple, rows: dict) -> dict:
    """Window function of ``lac_window_apply``: sum the signal and report the key and
    window as ``lac|start|n``."""
    lac, w_start, w_end = key
    dbm = [v for v in rows["signal_dbm"] if v is not None and v == v]
    n = len(rows["signal_dbm"])
    start = pd.Timestamp(w_start)
    start = start.tz_convert("UTC") if start.tzinfo else start
    return {"lac": lac, "w_start": w_start, "w_end": w_end, "n": n,
            "dbm_sum": int(sum(dbm)) if dbm else None,
            "summary": f"{lac}|{start.strftime('%Y-%m-%d %H:%M:%S')}|{n}"}


def lac_window_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user function over each area, 5 s arrival-time window and all its rows."""
    df = read_table(spark, data_dir, TABLE, ["lac", "signal_dbm", "ingest_ts"])
    return windows.window_apply(
        df, ["lac"], "ingest_ts", 5, summarize_area_window,
        "lac string, w_start timestamp, w_end timestamp, n bigint, dbm_sum bigint, "
        "summary string", columns=["signal_dbm"])


def reports_key_by_imsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report unchanged, hash-partitioned so a subscriber's reports share a
    partition."""
    df = read_table(spark, data_dir, TABLE, ["report_id", "imsi", "lac", "cell", "event_ts"])
    return key_by(df, ["imsi"])


# Reference SQL (DuckDB dialect, tables as views under their names) stating what the jobs
# above return; the tests compare each job with it.

_VISIT_MARKS = """
WITH r AS (
  SELECT report_id, imsi, lac, event_ts,
         lag(lac) OVER (PARTITION BY imsi ORDER BY event_ts, report_id) AS prev_lac,
         lag(event_ts) OVER (PARTITION BY imsi ORDER BY event_ts, report_id) AS prev_ts
  FROM cell_reports WHERE imsi IS NOT NULL),
m AS (SELECT *, (prev_lac IS NULL OR prev_lac <> lac) AS is_new FROM r),
s AS (
  SELECT *,
    max(CASE WHEN is_new THEN event_ts END) OVER (PARTITION BY imsi ORDER BY event_ts,
        report_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit_start,
    sum(CAST(is_new AS BIGINT)) OVER (PARTITION BY imsi ORDER BY event_ts, report_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit_idx
  FROM m),
d AS (SELECT *, (epoch_us(event_ts) - epoch_us(visit_start)) // 1000 AS dwell_ms FROM s)
"""

DWELL_CURRENT_SQL = _VISIT_MARKS + "SELECT report_id, imsi, lac, dwell_ms FROM d"

DWELL_TOTAL_SQL = _VISIT_MARKS + """
SELECT report_id, imsi, lac,
  sum(CASE WHEN is_new THEN 0 ELSE epoch_us(event_ts) - epoch_us(prev_ts) END)
    OVER (PARTITION BY imsi, lac ORDER BY event_ts, report_id
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) // 1000 AS total_ms
FROM d"""

VISIT_NUMBER_SQL = _VISIT_MARKS + """
SELECT report_id, imsi, lac, dwell_ms,
  sum(CAST(is_new AS BIGINT)) OVER (PARTITION BY imsi, lac ORDER BY event_ts, report_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit_no
FROM d"""

AREA_SWITCHES_SQL = _VISIT_MARKS + "SELECT report_id, imsi, visit_idx - 1 AS switches FROM d"

DWELL_COMPOUNDED_SQL = _VISIT_MARKS + """
SELECT report_id, imsi, lac,
  sum(dwell_ms) OVER (PARTITION BY imsi, lac ORDER BY event_ts, report_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS compounded_ms
FROM d"""

SUBSCRIBER_AREA_VISITS_SQL = _VISIT_MARKS + """,
v AS (SELECT imsi, visit_idx, any_value(lac) AS lac, min(event_ts) AS visit_start,
             max(event_ts) AS visit_end, count(*) AS n_reports
      FROM d GROUP BY imsi, visit_idx)
SELECT imsi, visit_start, visit_end, lac,
       row_number() OVER (PARTITION BY imsi, lac ORDER BY visit_idx) AS visit_no,
       n_reports, (epoch_us(visit_end) - epoch_us(visit_start)) // 1000 AS dwell_ms
FROM v"""

REPORT_WATERMARK_SQL = """
SELECT report_id,
  max(event_ts) OVER (ORDER BY ingest_ts, report_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - INTERVAL 5 SECOND AS wm
FROM cell_reports"""

_WM_BEFORE = """
  max(event_ts) OVER (ORDER BY ingest_ts, report_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL {delay} SECOND AS wm"""

LAC_MINUTE_COUNT_DROP_LATE_SQL = """
WITH r AS (
  SELECT lac, make_timestamp((epoch_us(event_ts) // 60000000) * 60000000) AS w_start,
""" + _WM_BEFORE.format(delay=10) + """
  FROM cell_reports)
SELECT lac, w_start, count(*) AS n FROM r
WHERE wm IS NULL OR w_start + INTERVAL 60 SECOND - INTERVAL 1 MICROSECOND > wm
GROUP BY lac, w_start"""

IMSI_ALLOWED_LATENESS_LABELS_SQL = """
WITH r AS (
  SELECT report_id, imsi,
    make_timestamp((epoch_us(event_ts) // 30000000) * 30000000) AS w_start,
""" + _WM_BEFORE.format(delay=10) + """
  FROM cell_reports WHERE imsi IS NOT NULL),
e AS (SELECT *, w_start + INTERVAL 30 SECOND - INTERVAL 1 MICROSECOND AS e FROM r)
SELECT report_id, imsi, w_start,
  CASE WHEN wm IS NULL OR e > wm THEN 'on_time'
       WHEN wm < e + INTERVAL 10 SECOND THEN 'refire' ELSE 'dropped' END AS label
FROM e"""

IMSI_CELL_COUNT_SQL = "SELECT imsi, count(cell) AS cnt FROM cell_reports GROUP BY imsi"

IMSI_EVERY_THIRD_REPORT_SQL = """
WITH r AS (
  SELECT imsi, report_id,
    row_number() OVER (PARTITION BY imsi ORDER BY ingest_ts, report_id) AS rn,
    sum(signal_dbm) OVER (PARTITION BY imsi ORDER BY ingest_ts, report_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS dbm_sum
  FROM cell_reports WHERE imsi IS NOT NULL)
SELECT imsi, rn // 3 AS fire_no, rn AS rows_so_far, CAST(dbm_sum AS BIGINT) AS dbm_sum,
       report_id AS last_report_id
FROM r WHERE rn % 3 = 0"""

IMSI_PAIRWISE_SIGNAL_AVG_SQL = """
WITH r AS (
  SELECT imsi, report_id, signal_dbm, ingest_ts,
    row_number() OVER (PARTITION BY imsi ORDER BY ingest_ts, report_id) AS rn
  FROM cell_reports WHERE imsi IS NOT NULL AND signal_dbm IS NOT NULL)
SELECT imsi, (rn - 1) // 2 + 1 AS group_no, CAST(trunc(sum(signal_dbm) / 2) AS INTEGER)
       AS avg_dbm, arg_max(report_id, rn) AS last_report_id
FROM r GROUP BY imsi, (rn - 1) // 2 + 1 HAVING count(*) = 2"""

_SESSIONS = """
WITH r AS (
  SELECT imsi, report_id, event_ts, event_ts + to_microseconds({gap_us}) AS span_end,
    max(event_ts + to_microseconds({gap_us})) OVER (PARTITION BY imsi
        ORDER BY event_ts, report_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM cell_reports WHERE imsi IS NOT NULL),
s AS (
  SELECT *, sum(CASE WHEN reach IS NULL OR event_ts > reach THEN 1 ELSE 0 END)
    OVER (PARTITION BY imsi ORDER BY event_ts, report_id
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM r)
SELECT imsi, min(event_ts) AS s_start, max(span_end) AS s_end, count(*) AS n
FROM s GROUP BY imsi, sid"""

IMSI_SESSIONS_FIXED_GAP_SQL = _SESSIONS.format(gap_us="5000000")

IMSI_SESSIONS_DYNAMIC_GAP_SQL = _SESSIONS.format(
    gap_us="CASE WHEN radio = '5G' THEN 2000000 WHEN radio IN ('3G', '2G') THEN 10000000 "
           "ELSE 5000000 END")

IMSI_SIGNAL_MEAN_UDAF_SQL = """
SELECT imsi, count(signal_dbm) AS n, avg(signal_dbm) AS mean_dbm
FROM cell_reports GROUP BY imsi"""

IMSI_WINDOW_COLLECT_SQL = """
SELECT imsi, make_timestamp((epoch_us(event_ts) // 30000000) * 30000000) AS w_start,
  list(report_id ORDER BY ingest_ts, report_id) AS report_ids,
  list(lac ORDER BY ingest_ts, report_id) AS lacs
FROM cell_reports WHERE imsi IS NOT NULL GROUP BY 1, 2"""

IMSI_WINDOW_REDUCE_SQL = """
SELECT imsi, make_timestamp((epoch_us(event_ts) // 10000000) * 10000000) AS w_start,
  CAST(sum(signal_dbm) AS BIGINT) AS dbm_sum,
  string_agg(lac, '-' ORDER BY ingest_ts, report_id) AS lac_path
FROM cell_reports WHERE imsi IS NOT NULL GROUP BY 1, 2"""

LAC_ARRIVAL_TIME_WINDOW_SQL = """
SELECT lac, make_timestamp((epoch_us(ingest_ts) // 5000000) * 5000000) AS w_start,
  count(*) AS n, CAST(sum(signal_dbm) AS BIGINT) AS dbm_sum
FROM cell_reports GROUP BY 1, 2"""

LAC_WINDOW_APPLY_SQL = """
WITH g AS (
  SELECT lac, make_timestamp((epoch_us(ingest_ts) // 5000000) * 5000000) AS w_start,
    count(*) AS n, CAST(sum(signal_dbm) AS BIGINT) AS dbm_sum
  FROM cell_reports GROUP BY 1, 2)
SELECT lac, w_start, w_start + INTERVAL 5 SECOND AS w_end, n, dbm_sum,
  lac || '|' || strftime(w_start, '%Y-%m-%d %H:%M:%S') || '|' || CAST(n AS VARCHAR)
    AS summary
FROM g"""

REPORTS_KEY_BY_IMSI_SQL = "SELECT report_id, imsi, lac, cell, event_ts FROM cell_reports"

AREA_HOUR_PRESENCE_SQL = """
WITH p AS (
  SELECT *, lag(lac) OVER (PARTITION BY imsi ORDER BY event_ts, report_id) AS prev_lac
  FROM cell_reports WHERE imsi IS NOT NULL AND event_ts >= ingest_ts - INTERVAL 24 HOURS),
n AS (
  SELECT *, sum(CASE WHEN prev_lac IS NULL OR lac <> prev_lac THEN 1 ELSE 0 END)
    OVER (PARTITION BY imsi ORDER BY event_ts, report_id) AS visit FROM p),
v AS (SELECT imsi, lac, epoch_us(min(event_ts)) AS a, epoch_us(max(event_ts)) AS b
      FROM n GROUP BY imsi, lac, visit),
h AS (SELECT *, unnest(range(a // 3600000000, b // 3600000000 + 1)) AS h FROM v)
SELECT lac, make_timestamp(h * 3600000000) AS w_start, count(DISTINCT imsi) AS subscribers,
  count(*) AS visits,
  CAST(sum(least(b, (h + 1) * 3600000000) - greatest(a, h * 3600000000)) AS BIGINT) // 1000 AS presence_ms
FROM h GROUP BY lac, h"""

REPORT_LATENESS_HOURLY_SQL = """
WITH s AS (
  SELECT ingest_ts, epoch_us(event_ts) AS t, max(epoch_us(event_ts)) OVER (
    ORDER BY ingest_ts, report_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM cell_reports),
l AS (SELECT ingest_ts, greatest(coalesce(seen - t, 0), 0) AS late FROM s)
SELECT time_bucket(INTERVAL 1 HOUR, ingest_ts) AS w_start, count(*) AS reports,
  count(*) FILTER (late > 0) AS behind_0s, count(*) FILTER (late > 5000000) AS behind_5s,
  count(*) FILTER (late > 10000000) AS behind_10s, count(*) FILTER (late > 20000000) AS behind_20s,
  max(late) // 1000 AS max_late_ms
FROM l GROUP BY 1"""
