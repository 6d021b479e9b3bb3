"""Streaming jobs give the batch result when rows arrive late, in many files and with a stop between."""

import time

import pytest
from pyspark.sql import functions as F

from compare import diff, duckdb_result, normalized_rows
from rillflow.plans import live, streams, visits
from rillflow.plans.catalog import JOBS
from rillflow.session import job_dir
from rillflow.streaming import views

FOLLOW_EVENT_ORDER = ["subscriber_stay_stream", "subscriber_sessions_stream", "buyer_running_stats_stream",
                      "account_alerts_stream", "ticker_pattern_stream", "visit_count_changes_stream",
                      "signal_batches_stream"]


def _add_part(spark, source, target, table, part, parts=3):
    """A part of the table with rows of all times, as one more file of the folder ``target``."""
    rows = spark.read.parquet(f"{source}/{table}.parquet")
    rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(parts)) == part).coalesce(1) \
        .write.mode("append").parquet(f"{target}/{table}.parquet")
    time.sleep(0.01)


@pytest.mark.parametrize("name", FOLLOW_EVENT_ORDER)
def test_late_rows_and_a_stop_change_nothing(spark, data_root, scratch, name):
    source, job = f"{data_root}/odd", JOBS[name]
    (table,) = job.tables
    for part in (0, 1):
        _add_part(spark, source, scratch, table, part)
    job.run(spark, scratch, run_id=scratch.split("/")[-1], max_files=1)
    _add_part(spark, source, scratch, table, 2)
    for _ in range(2):  # the second run finds nothing new
        got = job.run(spark, scratch, run_id=scratch.split("/")[-1], max_files=1).toPandas()
    ref = duckdb_result(source, job.tables, job.sql)
    a, b = normalized_rows(got, ref.columns), normalized_rows(ref, ref.columns)
    assert a == b, diff(a, b)
    work = job_dir(spark, name, scratch.split("/")[-1])
    assert spark.read.parquet(f"{work}/history").select("batch_id").distinct().count() == 3


def test_counts_described_by_streamed_changes(spark, data_root, scratch):
    run_id = scratch.split("/")[-1]
    live.visit_count_changes_stream(spark, f"{data_root}/odd", run_id)
    counts = views.read_view(spark, job_dir(spark, "visit_count_changes_stream", run_id), ["user_name"], "counts")
    expected = visits.visit_count_upsert_table(spark, f"{data_root}/odd").select("user_name", "cnt")
    assert sorted(map(tuple, counts.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


def test_changes_keep_their_order_in_small_slices(spark, data_root, monkeypatch):
    monkeypatch.setattr(visits, "SLICE_ROWS", 300)
    last = {}
    for row in visits.visit_count_retract_changelog(spark, f"{data_root}/sf0.01").collect():
        assert (row.seq, row.pos) > last.get(row.user_name, (-1, 0))
        last[row.user_name] = row.seq, row.pos


def test_every_order_gets_one_outcome(spark, data_root, scratch):
    for part in range(3):
        _add_part(spark, f"{data_root}/sf0.01", scratch, "order_events", part)
    outcomes = streams.keyed_user_process(spark, scratch, max_files=1)
    events = spark.read.parquet(f"{scratch}/order_events.parquet").groupBy("order_ref").count()
    assert sorted((r.order_ref, r.events) for r in outcomes.collect()) == sorted(map(tuple, events.collect()))


def test_stored_orders_take_two_micro_batches(spark, data_root, scratch):
    # One for the events, one for the timers: each starts every task and state store anew.
    run_id = scratch.split("/")[-1]
    first = sorted(map(tuple, streams.keyed_user_process(spark, f"{data_root}/sf0.01", run_id).collect()))
    commits = f"{job_dir(spark, 'keyed_user_process', run_id)}/checkpoint/commits"
    assert spark.read.format("binaryFile").load(commits).count() == 2
    assert sorted(map(tuple, streams.keyed_user_process(spark, f"{data_root}/sf0.01", run_id).collect())) == first
