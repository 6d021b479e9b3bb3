"""Patterns, sessions and lateness labels against plain loops over random small inputs,
with nulls, ties and slices small enough that every key spans several of them."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rillflow.operators import lateness, patterns, windows
from rillflow.operators.scan import id_bucket, time_bucket

EPOCH = dt.datetime(2026, 3, 2)
values = st.one_of(st.none(), st.sampled_from([1, 5, 9, 10, 50, 100, 101, 150]))
events = st.lists(st.tuples(st.sampled_from(["a", "b"]), values), max_size=30)


def _is_low(v):
    return v is not None and v < 10


def _is_high(v):
    return v is not None and v > 100


@settings(max_examples=10, deadline=None)
@given(rows=events, width=st.integers(1, 5), keyed=st.booleans())
def test_patterns_match_loops(spark, rows, width, keyed):
    data = [(i, k if keyed else "all", v) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, k string, v long")
    low, high = F.col("v") < 10, F.col("v") > 100
    b = id_bucket("seq", width)
    keys = ["k"] if keyed else []
    got_next = sorted((r.seq, r.nxt.seq) for r in patterns.next_match(
        df, keys, ["seq"], low, high, ["seq"], bucket=b).collect())
    got_follow = sorted((r.seq, r.nxt.seq) for r in patterns.followed_by(
        df, ["k"], ["seq"], low, high, ["seq"], b).collect())
    got_runs = sorted((r.b_seq, r.a_count, r.last_a.v) for r in patterns.one_or_more(
        df, ["k"], ["seq"], low, high, ["v"], {"b_seq": F.col("seq")}, b).collect())
    exp_next, exp_follow, exp_runs = [], [], []
    for key in {k for _, k, _ in data}:
        mine = [(i, v) for i, k, v in data if k == key]
        for pos, (i, v) in enumerate(mine):
            if _is_low(v) and pos + 1 < len(mine) and _is_high(mine[pos + 1][1]):
                exp_next.append((i, mine[pos + 1][0]))
            if _is_low(v):
                later = [j for j, w in mine[pos + 1:] if _is_high(w)]
                if later:
                    exp_follow.append((i, later[0]))
            if _is_high(v):
                run = []
                for j, w in reversed(mine[:pos]):
                    if not _is_low(w):
                        break
                    run.append((j, w))
                if run:
                    exp_runs.append((i, len(run), run[0][1]))
    assert got_next == sorted(exp_next)
    assert got_follow == sorted(exp_follow)
    assert got_runs == sorted(exp_runs)


@settings(max_examples=10, deadline=None)
@given(times=st.lists(st.integers(0, 60), max_size=25), gaps=st.lists(st.integers(1, 6),
       min_size=25, max_size=25), width=st.integers(1, 4))
def test_sessions_match_loop(spark, times, gaps, width):
    data = [(i, EPOCH + dt.timedelta(seconds=t), gaps[i]) for i, t in enumerate(times)]
    df = spark.createDataFrame(data, "id long, ts timestamp, gap int")
    gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.col("gap"))
    got = sorted((r.s_start, r.s_end, r.n) for r in windows.sessions(
        df.withColumn("k", F.lit("x")), ["k"], "ts", gap, "id", time_bucket("ts", width))
        .collect()) if data else []
    expected = []
    for _, ts, g in sorted(data, key=lambda r: (r[1], r[0])):
        end = ts + dt.timedelta(seconds=g)
        if expected and ts <= expected[-1][1]:
            s, e, n = expected[-1]
            expected[-1] = (s, max(e, end), n + 1)
        else:
            expected.append((ts, end, 1))
    assert got == sorted(expected)


@settings(max_examples=10, deadline=None)
@given(times=st.lists(st.integers(0, 200), max_size=25), delay=st.integers(0, 20),
       late=st.integers(0, 20), width=st.integers(1, 5))
def test_lateness_labels_match_loop(spark, times, delay, late, width):
    data = [(i, EPOCH + dt.timedelta(seconds=t)) for i, t in enumerate(times)]
    if not data:
        return
    df = spark.createDataFrame(data, "seq long, ts timestamp")
    got = {r.seq: r.label for r in lateness.lateness_labels(
        df, "ts", ["seq"], 30, delay, late, tick_us=1000, bucket=id_bucket("seq", width))
        .collect()}
    seen = None
    for seq, ts in data:
        start = EPOCH + dt.timedelta(seconds=(ts - EPOCH).seconds // 30 * 30)
        e = start + dt.timedelta(seconds=30) - dt.timedelta(milliseconds=1)
        wm = None if seen is None else seen - dt.timedelta(seconds=delay)
        if wm is None or e > wm:
            label = "on_time"
        elif wm < e + dt.timedelta(seconds=late):
            label = "refire"
        else:
            label = "dropped"
        assert got[seq] == label, (seq, ts, wm)
        seen = ts if seen is None else max(seen, ts)
