"""Plan shapes that matter at scale: pushdown, pruning, partial top-n, sliced scans,
no Python where built-ins do the work."""

import pytest

from rillflow.plans import cells, orders, topics, trades, visits
from rillflow.plans.catalog import JOBS

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "FlatMapCoGroupsInPandas", "PythonUDF", "TransformWithStateInPandas")
PYTHON_JOBS = {"buyer_unit_balance", "imsi_signal_mean_udaf", "lac_window_apply", "user_row_function_with_setup",
               "streaming_category_avg_top3", "keyed_user_process"}
STREAM_JOBS = {"signal_topic_ingest", "word_increment_exactly_once", "signal_filter_to_topic",
               "signal_fan_out_two_topics", "word_count_stream_upsert",
               "visit_count_upsert_table", "declared_readings_insert_select",
               "visit_location_interval_join", "streaming_category_avg_top3",
               "keyed_user_process"}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(set(JOBS) - PYTHON_JOBS - STREAM_JOBS))
def test_builtin_jobs_stay_in_the_jvm(spark, data_root, name):
    plan = _plan(JOBS[name].run(spark, f"{data_root}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_topic_filter_and_columns_reach_the_scan(spark, data_root):
    plan = _plan(topics.signal_filter_to_topic(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,cell-signals)]" in plan
    plan = _plan(cells.imsi_cell_count(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<imsi:string,cell:string>" in plan


def test_top_n_limits_rows_before_the_shuffle(spark, data_root):
    plan = _plan(orders.category_top3_orders(spark, f"{data_root}/sf0.001"))
    assert plan.count("WindowGroupLimit") >= 2, plan


def test_ordered_scans_are_sliced(spark, data_root, monkeypatch):
    for module in (cells, trades, visits):
        monkeypatch.setattr(module, "SLICE_ROWS", 200)
    for df in (cells.dwell_current(spark, f"{data_root}/sf0.001"),
               trades.trade_low_high_alerts(spark, f"{data_root}/sf0.001"),
               visits.visit_count_retract_changelog(spark, f"{data_root}/sf0.001")):
        plan = _plan(df)
        sliced = "_rf_b" in plan or "_slice" in plan
        assert sliced and "SinglePartition" not in plan.split("_rf_cb")[0], plan


def test_small_inputs_use_one_window(spark, data_root):
    plan = _plan(cells.dwell_current(spark, f"{data_root}/sf0.001"))
    assert plan.count("Exchange") == 1, plan


def test_interval_join_uses_time_slices(spark, data_root):
    plan = _plan(visits.visit_location_interval_join(spark, f"{data_root}/sf0.001"))
    assert "_slice" in plan and "CartesianProduct" not in plan
