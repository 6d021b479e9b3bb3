"""Lookup enrichment, message encoding, co-group functions, once-per-task setup, side
outputs and quarantines."""

import itertools
import time

import pandas as pd
from pyspark.sql import functions as F

from rillflow.operators import joins
from rillflow.operators.enrich import async_lookup
from rillflow.plans import cells, trades, visits
from rillflow.sources.tables import read_table
from rillflow.sources.topics import csv_encode, keyed_messages


def test_async_lookup_keeps_every_row(spark):
    def slow_lookup(key):
        # A made-up service: 'boom' fails, 'slow' never answers in time.
        if key == "boom":
            raise RuntimeError("lookup failed")
        if key == "slow":
            time.sleep(3)
        return None if key is None else key.upper()

    keys = ["a", "boom", "slow", None, "b"] * 4
    df = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "id long, k string")
    out = async_lookup(df.repartition(2), "k", slow_lookup, "v", capacity=3, timeout_s=0.5)
    got = {r.id: r.v for r in out.collect()}
    assert len(got) == len(keys)
    for i, k in enumerate(keys):
        expected = {"boom": "null", "slow": "null", None: None}.get(k, (k or "").upper())
        assert got[i] == expected


def test_no_more_lookups_run_than_allowed(spark, scratch):
    def slow_lookup(key):
        # A made-up service that notes when each call starts and ends; some never answer in time.
        with open(f"{scratch}/calls", "a") as calls:
            calls.write("+")
        time.sleep(0.4 if key % 3 else 0.02)
        with open(f"{scratch}/calls", "a") as calls:
            calls.write("-")
        return str(key)

    rows = async_lookup(spark.range(24).coalesce(1), "id", slow_lookup, "v", capacity=4, timeout_s=0.2).collect()
    running = list(itertools.accumulate(1 if c == "+" else -1 for c in open(f"{scratch}/calls").read()))
    assert max(running) <= 4 and len(rows) == 24
    assert all(r.v == ("null" if r.id % 3 else str(r.id)) or r.v == "null" for r in rows)


def test_csv_encoding_and_keyed_messages(spark):
    df = spark.createDataFrame([("a", 1, 'say "hi"'), ("b", None, "x,y")],
                               "k string, n int, t string")
    rows = df.select(csv_encode(["k", "n", "t"], "|", '"', "\r").alias("m")).collect()
    assert sorted(r.m for r in rows) == ['"a"|"1"|"say ""hi"""\r', '"b"|""|"x,y"\r']
    msgs = keyed_messages(df, "k")
    assert sorted((r.key, r.value) for r in msgs.collect()) == [("a", 'a,1,say "hi"'),
                                                                ("b", "b,,x,y")]


def test_window_cogroup_function_matches_summary(spark, data_root):
    def _pairs(key, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        name, w_start = key
        return pd.DataFrame({"user_name": [name], "w_start": [w_start],
                             "n_pairs": [len(left) * len(right)]})

    data = f"{data_root}/sf0.001"
    v = read_table(spark, data, "page_visits", ["visit_id", "user_name", "ts"]) \
        .where("user_name IS NOT NULL")
    loc = read_table(spark, data, "user_locations", ["loc_id", "user_name", "ts"])
    applied = joins.window_cogroup_apply(v, loc, "user_name", "ts", "ts", 10, _pairs,
                                         "user_name string, w_start timestamp, n_pairs long")
    summary = visits.visit_location_window_cogroup(spark, data)
    a = sorted((r.user_name, r.w_start, r.n_pairs) for r in applied.collect())
    b = sorted((r.user_name, r.w_start, r.n_pairs) for r in summary.collect())
    assert a == b


def test_setup_runs_once_per_task(spark, data_root):
    df = visits.user_row_function_with_setup(spark, f"{data_root}/sf0.01")
    tokens = df.select("setup_token").distinct().count()
    parts = read_table(spark, f"{data_root}/sf0.01", "page_visits").rdd.getNumPartitions()
    assert 1 <= tokens <= parts
    assert df.count() == read_table(spark, f"{data_root}/sf0.01", "page_visits").count()
    kinds = {r.page_kind for r in df.select("page_kind").distinct().collect()}
    assert {"home", "product"} <= kinds


def test_dropped_reports_side_output(spark, data_root):
    data = f"{data_root}/odd"
    kept = cells.lac_minute_count_drop_late(spark, data).agg(F.sum("n")).first()[0]
    dropped = cells.lac_minute_dropped_reports(spark, data).count()
    assert kept + dropped == read_table(spark, data, "cell_reports").count()
    assert dropped > 0


def test_trade_date_quarantine(spark, data_root):
    data = f"{data_root}/odd"
    parsed = trades.trade_date_parse(spark, data)
    bad = trades.trade_date_quarantine(spark, data)
    assert bad.count() == parsed.where(~F.col("parsed")).count() > 0
    sample = spark.createDataFrame([("2026-03-02 7:05:09",), ("2026-03-02 17:05:09",),
                                    ("2026-02-30 10:00:00",), ("x2026-03-02 10:00:00",),
                                    ("2026-3-02 10:00:00",), (None,)], "date string")
    from rillflow.functions.time import parse_millis
    got = [r.ms for r in sample.select(parse_millis("date").alias("ms")).collect()]
    assert got[0] == 1772435109000 and got[1] == 1772471109000
    assert got[2:] == [None, None, None, None]


def test_approx_distinct_within_five_percent(spark, data_root):
    from rillflow.operators.aggregates import approx_distinct
    for scale in ("sf0.01", "odd"):
        data = f"{data_root}/{scale}"
        got = {(r.lac, r.w_start): r.subscribers
               for r in cells.approx_subscribers_per_lac_hour(spark, data).collect()}
        exact = read_table(spark, data, "cell_reports").where("imsi IS NOT NULL") \
            .withColumn("w_start", F.window("event_ts", "1 hour").start) \
            .groupBy("lac", "w_start").agg(F.countDistinct("imsi").alias("n"))
        ref = {(r.lac, r.w_start): r.n for r in exact.collect()}
        assert got.keys() == ref.keys()
        assert all(abs(got[k] - ref[k]) <= 0.05 * ref[k] for k in ref)
    big = spark.range(300_000).select((F.col("id") % 3).alias("g"),
                                      (F.col("id") % 150_001).alias("v"))
    est = {r.g: r.n for r in approx_distinct(big, ["g"], "v", "n").collect()}
    true = {r.g: r.n for r in big.groupBy("g").agg(F.countDistinct("v").alias("n")).collect()}
    assert all(abs(est[g] - true[g]) <= 0.05 * true[g] for g in true)


def test_user_reduce_treats_null_integer_keys_as_one_key(spark):
    from rillflow.operators.rolling import rolling_reduce
    rows = spark.createDataFrame([(None, 1, 1), (None, 2, 2), (None, 3, 3), (7, 4, 4)], "k int, o int, v int")
    out = rolling_reduce(rows, ["k"], ["o"], lambda acc, r: {"total": acc["total"] + r["v"]},
                         lambda r: {"total": r["v"]}, "total int")
    assert sorted(r.total for r in out.collect()) == [1, 3, 4, 6]
