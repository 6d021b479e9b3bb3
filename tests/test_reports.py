"""Summaries over small tables whose results are worked out by hand. All rows are made up."""

import datetime as dt

import pytest

from rillflow.plans import reports


@pytest.fixture
def table(spark, scratch):
    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
        return scratch
    return write


def _at(text):
    return dt.datetime.fromisoformat(f"2024-03-{text}+00:00")


def test_moves_between_areas(spark, table):
    rows = [(1, "a", "7", _at("01 10:00:00"), _at("01 10:00:01")), (2, "a", " 7 ", _at("01 11:00:00"), _at("01 11:00:01")),
            (3, "a", "8", _at("02 00:00:01"), _at("02 00:00:02")), (4, "a", "7", _at("02 00:00:03"), _at("02 00:00:04")),
            (5, "a", "8", _at("02 00:00:04"), _at("02 00:00:04")), (6, "b", "7", _at("02 01:00:00"), _at("02 01:00:00")),
            (7, "b", "8", _at("02 02:00:00"), _at("02 02:00:00")), (8, "b", "9", _at("01 00:00:00"), _at("02 02:00:00")),
            (9, None, "9", _at("02 03:00:00"), _at("02 03:00:00"))]
    data = table("cell_reports", rows, "report_id long, imsi string, lac string, event_ts timestamp, ingest_ts timestamp")
    day = dt.date(2024, 3, 2)
    assert sorted(map(tuple, reports.area_flow_daily(spark, data).collect())) == [
        (day, "7", "8", 3, 2, 1000), (day, "8", "7", 1, 1, 2000)]


def test_a_cart_counts_only_after_the_view_and_before_the_checkout(spark, table):
    a, b = "./prod?id=1", "./prod?id=2"
    rows = [(1, "u", f"{a}#./cart#{b}#./checkout", _at("01 10:00:00")), (2, "v", f"./cart#{a}#{a}", _at("01 10:00:00")),
            (3, "v", "./checkout#./cart", _at("01 10:00:01")), (4, "w", f"./checkout#{b}", _at("01 10:00:00")),
            (5, None, a, _at("01 10:00:00")), (6, "w", None, _at("01 10:00:00"))]
    data = table("page_visits", rows, "visit_id long, user_name string, url string, ts timestamp")
    assert sorted(map(tuple, reports.product_checkout_funnel(spark, data).collect())) == [(a, 3, 2, 2, 1), (b, 2, 2, 0, 0)]


def test_candles_fill_quiet_hours(spark, table):
    rows = [(1, "s", 5, _at("01 10:59:59")), (2, "s", 9, _at("01 10:00:00")), (3, "s", 7, _at("01 10:00:00")),
            (4, "s", 4, _at("01 13:00:00")), (5, "s", None, _at("01 15:00:00"))]
    data = table("ticks", rows, "tick_id long, symbol string, price long, rowtime timestamp")
    found = [tuple(r)[2:] for r in reports.symbol_hour_candles(spark, data).orderBy("w_start").collect()]
    assert found == [(9, 9, 5, 5, 3), (5, 5, 5, 5, 0), (5, 5, 5, 5, 0), (4, 4, 4, 4, 1)]


def test_topic_health(spark, table):
    values = {"sensor-readings": [b'1,-2,"2024-01-01 00:00:00"', b"1,+2,2024-01-01 00:00:00", b"1,2,2024-02-30 00:00:00"],
              "word-events": [b"a,1,2,x", b",1,99999999999", b"a,99999999999,1", b"a,+1,2"],
              "cell-signals": [b",,", b"a,b", b"\xff,b,c", None], "ticker": [b"a,b,1,2024-01-01 00:00:00", b"a,b, 1,2024-01-01 00:00:00"],
              "other": [b"", b"\xff"]}
    rows = [(t, 0, i, v, _at("01 10:30:00")) for t, found in values.items() for i, v in enumerate(found)]
    data = table("topic_messages", rows + rows[:1] * 2,
                 "topic string, msg_partition int, msg_offset long, msg_value binary, msg_ts timestamp")
    found = {r.topic: tuple(r)[2:] for r in reports.topic_health_hourly(spark, data).collect()}
    assert found == {"sensor-readings": (3, 2, 0, 2), "word-events": (4, 0, 0, 2), "cell-signals": (4, 0, 1, 2),
                     "ticker": (2, 0, 0, 1), "other": (2, 0, 0, 1)}
