"""Every job with reference SQL returns exactly what DuckDB returns for that SQL."""

import pytest

from compare import diff, duckdb_result, normalized_rows
from rillflow.plans.catalog import JOBS

WITH_SQL = sorted(n for n, j in JOBS.items() if j.sql is not None)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_job_matches_reference_sql(spark, data_root, scale, name):
    job = JOBS[name]
    data = f"{data_root}/{scale}"
    got = job.run(spark, data).toPandas()
    ref = duckdb_result(data, job.tables, job.sql)
    assert list(got.columns) == list(ref.columns)
    a = normalized_rows(got, got.columns)
    b = normalized_rows(ref, got.columns)
    assert a == b, diff(a, b)


SLICED = ["dwell_current", "dwell_total", "visit_number", "area_switches", "dwell_compounded",
          "subscriber_area_visits", "report_watermark", "lac_minute_count_drop_late",
          "imsi_allowed_lateness_labels", "imsi_every_third_report", "imsi_pairwise_signal_avg",
          "imsi_sessions_fixed_gap", "imsi_sessions_dynamic_gap", "buyer_rolling_sum",
          "buyer_rolling_min", "buyer_rolling_max", "buyer_rolling_min_by",
          "buyer_rolling_max_by", "buyer_rolling_avg", "category_rolling_reduce",
          "category_shop_rank_all", "visit_count_retract_changelog",
          "visit_count_upsert_changelog", "retract_table_from_changelog",
          "trade_low_high_alerts", "trade_low_high_within_10s",
          "trade_low_then_high_per_account", "tick_dip_spike_matches",
          "ticker_price_pattern_alerts", "order_activation_timeout", "scheduled_reminder_emit",
          "readings_window_sum_to_topic", "readings_window_sum_allowed_lateness",
          "readings_unkeyed_minute_sum", "area_hour_presence", "report_lateness_hourly",
          "visit_last_known_location", "subscriber_stay_stream", "buyer_running_stats_stream",
          "buyer_unit_balance", "area_flow_daily"]


@pytest.mark.parametrize("name", SLICED)
def test_job_with_small_slices_matches_reference_sql(spark, data_root, monkeypatch, name):
    from rillflow.plans import cells, live, order_events, orders, reports, topics, trades, visits
    for module in (cells, live, order_events, orders, reports, topics, trades, visits):
        monkeypatch.setattr(module, "SLICE_ROWS", 300)
    job = JOBS[name]
    data = f"{data_root}/sf0.01"
    got = job.run(spark, data).toPandas()
    ref = duckdb_result(data, job.tables, job.sql)
    a = normalized_rows(got, got.columns)
    b = normalized_rows(ref, got.columns)
    assert a == b, diff(a, b)
