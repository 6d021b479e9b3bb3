"""Streams that keep windows, counts and clocks: hand-written results, and the same rows in every cut."""

import datetime as dt
import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import diff, duckdb_result, normalized_rows
from rillflow.operators import contacts
from rillflow.plans import continuous
from rillflow.plans.catalog import JOBS
from rillflow.session import job_dir
from rillflow.sources.topics import MESSAGE_SCHEMA
from rillflow.streaming import levels

ARRIVAL = {"cell_reports": ["ingest_ts", "report_id"], "shop_orders": ["order_no"]}
IN_ORDER = ["subscriber_window_firings_stream", "smallest_orders_changes_stream", "area_upload_batches_stream",
            "silent_areas_stream"]
ANY_ORDER = ["subscriber_position_table", "price_feeds_compare_stream", "city_traffic_stream", "contact_tracing_stream"]


def _add_part(spark, source, target, table, part, in_order, parts=4):
    rows = spark.read.parquet(f"{source}/{table}.parquet")
    cut = (F.ntile(parts).over(Window.orderBy(*ARRIVAL[table])) - 1 if in_order
           else F.pmod(F.xxhash64(*rows.columns), F.lit(parts)))
    rows.withColumn("_part", cut).where(F.col("_part") == part).drop("_part").coalesce(1) \
        .write.mode("append").parquet(f"{target}/{table}.parquet")
    time.sleep(0.01)


@pytest.mark.parametrize("name", IN_ORDER + ANY_ORDER)
def test_cuts_and_a_stop_change_nothing(spark, data_root, scratch, name):
    source, job, run_id = f"{data_root}/odd", JOBS[name], scratch.split("/")[-1]
    for part in range(4):
        for table in job.tables:
            _add_part(spark, source, scratch, table, part, name in IN_ORDER)
        if part != 1:  # two parts wait for the second run
            got = job.run(spark, scratch, run_id=run_id, max_files=1).toPandas()
    again = job.run(spark, scratch, run_id=run_id, max_files=1).toPandas()
    ref = duckdb_result(source, job.tables, job.sql) if job.sql else job.run(spark, source).toPandas()
    b = normalized_rows(ref, ref.columns)
    for found in (got, again):
        a = normalized_rows(found, ref.columns)
        assert a == b, diff(a, b)


def _at(seconds):
    return dt.datetime(2026, 3, 2) + dt.timedelta(seconds=seconds)


def _report(spark, path, rows):
    """Made-up reports: id, subscriber, area, seconds of the event and of its arrival, signal."""
    table = spark.createDataFrame([(i, s, a, _at(e), _at(g), d) for i, s, a, e, g, d in rows],
                                  "report_id long, imsi string, lac string, event_ts timestamp, ingest_ts timestamp, signal_dbm int")
    table.coalesce(1).write.mode("append").parquet(f"{path}/cell_reports.parquet")
    time.sleep(0.01)


def test_windows_fire_again_for_late_rows_and_are_cleared(spark, scratch):
    _report(spark, scratch, [(1, "a", "x", 5, 100, -10), (2, "a", "x", 20, 101, None), (3, "b", "x", 30, 102, -7)])
    _report(spark, scratch, [(4, "b", "x", 41, 103, -1)])  # the watermark passes the first window
    _report(spark, scratch, [(5, "a", "x", 6, 104, -3), (6, "a", "x", 49, 105, None)])  # late, allowed
    _report(spark, scratch, [(7, "b", "x", 55, 106, -9), (8, "a", "x", 7, 107, -5)])  # too late
    run_id = scratch.split("/")[-1]
    rows = continuous.subscriber_window_firings_stream(spark, scratch, run_id, max_files=1).collect()
    assert sorted((r.imsi, r.w_start, r.fire_no, r.late_report_id, r.n, r.dbm_sum) for r in rows) == [
        ("a", _at(0), 1, None, 2, -10), ("a", _at(0), 2, 5, 3, -13), ("a", _at(30), 1, None, 1, None),
        ("b", _at(30), 1, None, 3, -17)]
    work = job_dir(spark, "subscriber_window_firings_stream", run_id)
    state = continuous.carried.carried_state(spark, work, continuous.FIRING_STATE)
    assert sorted(r.key for r in state.where("w_start is not null").collect()) == ["a", "b"]  # only the open windows
    written = {r.batch_id: r.n for r in spark.read.parquet(f"{work}/firings").groupBy("batch_id").agg(F.count("*").alias("n")).collect()}
    assert written == {1: 1, 2: 1}


def test_groups_close_by_count_or_clock(spark, scratch):
    _report(spark, scratch, [(1, "a", "x", 0, 0, 0), (2, "a", "x", 0, 1, 0), (3, "a", "y", 0, 1, 0), (4, "a", "x", 0, 4.999, 0)])
    _report(spark, scratch, [(5, "a", "x", 0, 5, 0), (6, "a", "y", 0, 5.999, 0), (7, "a", "y", 0, 6, 0), (8, "a", "x", 0, 10, 0)])
    rows = continuous.area_upload_batches_stream(spark, scratch, max_files=1).collect()
    assert sorted((r.lac, r.batch_no, r.opened_ts, r.closed_ts, r.closed_by, r.report_ids) for r in rows) == [
        ("x", 1, _at(0), _at(4.999), "count", [1, 2, 4]), ("x", 2, _at(5), _at(10), "time", [5]),
        ("x", 3, _at(10), _at(15), "time", [8]), ("y", 1, _at(1), _at(6), "time", [3, 6]), ("y", 2, _at(6), _at(11), "time", [7])]


def test_alerts_come_without_input_of_the_silent_area(spark, scratch):
    _report(spark, scratch, [(1, "a", "x", 0, 0, 0), (2, "a", "y", 0, 900, 0)])
    _report(spark, scratch, [(3, "a", "y", 0, 901, 0)])
    _report(spark, scratch, [(4, "a", " x", 0, 2000, 0)])
    run_id = scratch.split("/")[-1]
    rows = continuous.silent_areas_stream(spark, scratch, run_id, max_files=1).collect()
    assert sorted((r.area, r.last_report_id, r.alert_ts, r.resumed_ts) for r in rows if r.resumed_ts) == [("x", 1, _at(900), _at(2000))]
    assert sorted(r.last_report_id for r in rows if not r.resumed_ts) == [3, 4]
    alerts = spark.read.parquet(f"{job_dir(spark, 'silent_areas_stream', run_id)}/alerts")
    assert sorted((r.batch_id, r.last_id) for r in alerts.collect()) == [(1, 1), (2, 3)]


def test_watermark_moves_between_spans_only(spark, scratch):
    """Made-up readings: a reading is dropped one micro-batch after the watermark has passed its window."""
    hour = 3600
    rows = [(0, 0, "1,5,{}", 10), (0, 1, "junk", 11), (0, 2, "1,7,{}", 100),  # watermark 95 from the next span on
            (1, 3, "1,1,{}", 12), (1, 3, "1,1,{}", 12),  # delivered twice, kept: the span before had no watermark
            (2, 4, "1,2,{}", 13), (2, 5, "2,3,{}", 99)]  # the first one is too late now
    messages = spark.createDataFrame(
        [("sensor-readings", 0, at, None, text.format(_at(event)).encode(), _at(6 * hour * span + at)) for span, at, text, event in rows],
        MESSAGE_SCHEMA)
    messages.write.parquet(f"{scratch}/topic_messages.parquet")
    run_id = scratch.split("/")[-1]
    for _ in range(2):  # the second run finds nothing new
        found = continuous.readings_stream_window_sums(spark, scratch, run_id).collect()
        assert sorted(tuple(r) for r in found) == [(1, _at(10), 6, 2), (1, _at(100), 7, 1), (2, _at(95), 3, 1)]


def test_levels_hold_each_key_once_and_few_files(spark, scratch):
    merge = levels.newest(["k"], ["seq"])
    for batch in range(13):
        changes = spark.createDataFrame([(k, 100 * batch + k) for k in range(batch % 5, 40)], "k long, seq long")
        for _ in range(1 + (batch == 7)):  # one micro-batch is replayed
            levels.merge_batch(merge(changes), f"{scratch}/table", batch, merge)
    stored = spark.read.parquet(f"{scratch}/table")
    assert stored.select("level").distinct().count() == 4
    assert stored.count() <= 4 * 40
    spark.createDataFrame([("x",)], "a string").write.text(f"{scratch}/checkpoint/commits/12")
    table = levels.read_levels(spark, scratch, merge, "k long, seq long")
    assert {r.k: r.seq for r in table.collect()} == {k: 100 * max(b for b in range(13) if b % 5 <= k) + k for k in range(40)}


def test_contacts_pass_on_only_later(spark):
    met = [("s", "p", 1), ("a", "p", 1), ("b", "p", 0), ("a", "q", 1), ("c", "q", 1), ("a", "q", 3), ("c", "q", 3),
           ("c", "r", 2), ("d", "r", 2), ("c", "r", 5), ("d", "r", 5), ("s", "r", 5), ("e", "z", 9)]
    rows = contacts.trace(spark.createDataFrame(met, "who string, place string, time long"), "who", "s").collect()
    assert sorted(map(tuple, rows)) == [("a", 1, "p", 1), ("c", 3, "q", 1), ("d", 5, "r", 2)]
