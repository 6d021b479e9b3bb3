"""Operators on small hand-built inputs with known results, including odd rows."""

import datetime as dt

from pyspark.sql import functions as F

from rillflow.operators import changelog, joins, lateness, patterns, ranking, rolling, timers, \
    transforms, windows
from rillflow.operators.aggregates import group_having, group_int_avg, word_count
from rillflow.operators.dwell import mark_visits, per_area, visit_table
from rillflow.operators.scan import id_bucket, running
from rillflow.plans.topics import readings_window_sums


def _ts(df, col="ts_ms", out="ts"):
    return df.withColumn(out, F.timestamp_millis(F.col(col)))


def test_tumbling_sum_with_watermark(spark):
    rows = [(1, 1, 2, "2020-04-01 18:00:30"), (2, 1, 3, "2020-04-01 18:00:31"),
            (3, 1, 9, "2020-04-01 18:10:31")]
    df = spark.createDataFrame(rows, "msg_offset long, k int, v int, t string") \
        .withColumn("row_time", F.to_timestamp("t"))
    lab = lateness.lateness_labels(df, "row_time", ["msg_offset"], 5, 5, tick_us=1000)
    got = sorted(tuple(r) for r in readings_window_sums(lab).select("k", "s", "msg_value")
                 .collect())
    assert got == [(1, 5, "1,2020-04-01 18:00:30,5"), (1, 9, "1,2020-04-01 18:10:30,9")]


def test_interval_join_bounds_inclusive(spark):
    base = 1584063030000  # 2020-03-13 01:30:30 UTC
    clicks = _ts(spark.createDataFrame(
        [("Mary", "./home", base), ("Liz", "./opt", base + 8000), ("Bob", "./cart", base + 10000),
         ("Ann", "./in", base), ("Ann", "./out", base + 20000), (None, "./x", base)],
        "name string, url string, ts_ms long"))
    locs = _ts(spark.createDataFrame(
        [("Mary", "A", base - 2000), ("Liz", "C", base + 12000), ("Bob", "B", base + 14000),
         ("Ann", "D", base + 5000), ("Ann", "E", base + 25001), (None, "Z", base)],
        "lname string, location string, ts_ms long"), out="lts")
    pairs = joins.interval_join(clicks, locs, "name", "lname", "ts", "lts", -5, 5)
    got = sorted((r.name, r.url, r.location) for r in pairs.collect())
    assert got == [("Ann", "./in", "D"), ("Bob", "./cart", "B"), ("Liz", "./opt", "C"),
                   ("Mary", "./home", "A")]


def test_rolling_fixture(spark):
    vals = [8, 2, 9, 4, 17, 5, 17]
    df = spark.createDataFrame([("k", i + 1, v) for i, v in enumerate(vals)],
                               "key string, seq long, v int")
    b = id_bucket("seq", 2)
    s = rolling.rolling_sum(df, ["key"], "v", ["seq"], bucket=b)
    mn = rolling.rolling_min(s, ["key"], "v", ["seq"], bucket=b)
    mx = rolling.rolling_max(mn, ["key"], "v", ["seq"], bucket=b)
    mb = rolling.rolling_min_by(mx, ["key"], "v", ["seq"], ["seq"], "minby", bucket=b)
    f = rolling.rolling_max_by(mb, ["key"], "v", "seq", ["seq"], "maxf", "first", bucket=b)
    last = rolling.rolling_max_by(f, ["key"], "v", "seq", ["seq"], "maxl", "last", bucket=b)
    rows = sorted(last.collect(), key=lambda r: r.seq)
    assert [r.run_sum for r in rows] == [8, 10, 19, 23, 40, 45, 62]
    assert [r.run_min for r in rows] == [8, 2, 2, 2, 2, 2, 2]
    assert [r.run_max for r in rows] == [8, 8, 9, 9, 17, 17, 17]
    assert [r.minby.seq for r in rows] == [1, 2, 2, 2, 2, 2, 2]
    assert [r.maxf.seq for r in rows] == [1, 1, 3, 3, 5, 5, 5]
    assert [r.maxl.seq for r in rows] == [1, 1, 3, 3, 5, 5, 7]


def test_rolling_nulls_and_avg(spark):
    df = spark.createDataFrame([("a", 1, None), ("a", 2, 6), ("a", 3, 3), ("a", 4, 12),
                                ("b", 5, None)], "key string, seq long, v int")
    res = rolling.rolling_avg(df, ["key"], "v", ["seq"], bucket=id_bucket("seq", 2))
    got = {r.seq: r.run_avg for r in res.collect()}
    assert got == {1: None, 2: 6.0, 3: 4.5, 4: 7.0, 5: None}


def _late_fixture(spark):
    secs = [21, 57, 74, 50, 52, 101, 33, 83, 90, 124]
    return spark.createDataFrame([(i, "k", 1573441860000 + s * 1000) for i, s in enumerate(secs)],
                                 "seq long, key string, ts_ms long").transform(_ts)


def test_late_data_labels(spark):
    df = _late_fixture(spark)
    no_late = lateness.lateness_labels(df, "ts", ["seq"], 30, 10, 0, tick_us=1000,
                                       bucket=id_bucket("seq", 3))
    labels = [r.label for r in sorted(no_late.collect(), key=lambda r: r.seq)]
    assert labels == ["on_time", "on_time", "on_time", "dropped", "dropped", "on_time",
                      "dropped", "dropped", "on_time", "on_time"]
    late = lateness.lateness_labels(df, "ts", ["seq"], 30, 10, 10, tick_us=1000)
    labels = [r.label for r in sorted(late.collect(), key=lambda r: r.seq)]
    assert labels == ["on_time", "on_time", "on_time", "refire", "refire", "on_time",
                      "dropped", "refire", "on_time", "on_time"]


def test_unkeyed_window_drops_closed_windows(spark):
    rows = [(1, 0), (9, 10), (2, 70), (4, 50), (3, 20), (90, 51), (3, 600), (4, 360), (5, -600)]
    df = spark.createDataFrame([(i, v, 1559292600000 + s * 1000) for i, (v, s) in enumerate(rows)],
                               "seq long, v long, ts_ms long").transform(_ts)
    lab = lateness.lateness_labels(df, "ts", ["seq"], 60, 20, tick_us=1000)
    sums = lab.where("label = 'on_time'").groupBy("w_start").agg(F.sum("v").alias("s"))
    got = sorted(r.s for r in sums.collect())
    assert got == [2, 3, 107]


def test_sessions_and_count_windows(spark):
    times = [0, 1, 4, 5, 11, 15]
    df = spark.createDataFrame(
        [("k", v + 1, 1582336800000 + t * 1000) for v, t in enumerate(times)],
        "key string, v int, ts_ms long").transform(_ts)
    gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(5))
    fixed = windows.sessions(df, ["key"], "ts", gap, "v", id_bucket("v", 2))
    got = sorted((r.n, (r.s_end - r.s_start).total_seconds()) for r in fixed.collect())
    assert got == [(2, 9.0), (4, 10.0)]
    dyn_gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.col("v"))
    dyn = windows.sessions(df, ["key"], "ts", dyn_gap, "v")
    base = dt.datetime(2020, 2, 22, 2, 0, 0)
    got = sorted(((r.s_start - base).seconds, (r.s_end - base).seconds, r.n) for r in dyn.collect())
    assert got == [(0, 3, 2), (4, 9, 2), (11, 21, 2)]
    fired = windows.count_trigger(df, ["key"], ["v"], 3, "v", "v")
    assert sorted(r.value_sum for r in fired.collect()) == [6, 21]
    pairs = windows.count_window_avg(df, ["key"], ["v"], 2, "v", "v")
    assert sorted(r.avg_value for r in pairs.collect()) == [1, 3, 5]
    odd = spark.createDataFrame([("k", 1), ("k", 2), ("k", 3)], "key string, v int")
    assert windows.count_window_avg(odd, ["key"], ["v"], 2, "v", "v").count() == 1


def test_retract_and_upsert_changelogs(spark):
    names = ["Mary", "Bob", "Mary", "Liz", "Bob"]
    df = spark.createDataFrame([(i + 1, n, "./x") for i, n in enumerate(names)],
                               "seq long, user string, url string")
    ch = changelog.retract_changelog(df, ["user"], "seq", "url", id_bucket("seq", 2))
    got = [("+" if r.is_add else "-") + f"{r.user} {r.cnt}"
           for r in ch.orderBy("seq", "pos").collect()]
    assert got == ["+Mary 1", "+Bob 1", "-Mary 1", "+Mary 2", "+Liz 1", "-Bob 1", "+Bob 2"]
    table, rejected = changelog.apply_retractions(ch, ["user", "cnt"], ["seq", "pos"])
    assert sorted(tuple(r) for r in table.collect()) == [("Bob", 2), ("Liz", 1), ("Mary", 2)]
    assert rejected.count() == 0
    bogus = spark.createDataFrame([("Ann", 1, False, 1, 1), ("Ann", 1, True, 2, 1)],
                                  "user string, cnt long, is_add boolean, seq long, pos int")
    table, rejected = changelog.apply_retractions(bogus, ["user", "cnt"], ["seq", "pos"])
    assert [tuple(r) for r in table.collect()] == [("Ann", 1)]
    assert rejected.count() == 1
    names = ["Mary", "Bob", "Mary", "Liz", "Liz", "Mary"]
    df = spark.createDataFrame([(i + 1, n, "./x") for i, n in enumerate(names)],
                               "seq long, user string, url string")
    up = changelog.upsert_changelog(df, ["user"], "seq", "url")
    assert [r.cnt for r in up.orderBy("seq").collect()] == [1, 1, 2, 1, 2, 3]
    counts = df.groupBy("user").agg(F.count("url").alias("cnt"))
    low = ranking.order_limit(counts, [F.col("cnt"), F.col("user")], 2)
    assert [(r.user, r.cnt) for r in low.orderBy("pos").collect()] == [("Bob", 1), ("Liz", 2)]


def test_upserts_with_deletes(spark):
    ch = spark.createDataFrame([("a", 1, 1, False), ("a", 2, 2, False), ("b", 1, 3, False),
                                ("b", None, 4, True), (None, 5, 5, False)],
                               "k string, cnt long, seq long, d boolean")
    table = changelog.apply_upserts(ch.union(ch), ["k"], "seq", "d", ["cnt"])
    assert sorted((tuple(r) for r in table.collect()), key=str) == \
        sorted([("a", 2, 2), (None, 5, 5)], key=str)


def test_lateral_split_and_join(spark):
    urls = ["./home#./opt", "./cart#./tmp#./var", "./prod?id=1", "./home", "./prod?id=3",
            "#", "", None, "./a#"]
    df = spark.createDataFrame(list(enumerate(urls)), "id long, url string")
    toks = transforms.lateral_split(df, "url", "#", ["id"])
    lens = [len(r.token) for r in toks.orderBy("id", "token_no").collect()]
    assert lens == [6, 5, 6, 5, 5, 11, 6, 11, 0, 3]
    outer = transforms.lateral_split(df, "url", "#", ["id"], outer=True)
    assert outer.where("token IS NULL").count() == 2
    clicks = spark.createDataFrame([(n,) for n in ["Mary", "Mary", "Bob", "Bob", "Liz", "Tom"]],
                                   "user string")
    users = spark.createDataFrame([(n,) for n in ["Mary", "Mary", "Bob", "Bob", "Liz", None]],
                                  "name string")
    assert joins.equi_join(clicks, users, "user", "name").count() == 9


def test_shop_rankings(spark):
    df = spark.createDataFrame([("book", 1, 150), ("book", 3, 110), ("book", 1, 120),
                                ("fruit", 5, 22)], "category string, shop int, v int")
    top = ranking.top_n(df, ["category"], [F.col("v").desc(), F.col("shop")], 3)
    got = sorted((r.category, r.v, r.rank_num) for r in top.collect())
    assert got == [("book", 110, 3), ("book", 120, 2), ("book", 150, 1), ("fruit", 22, 1)]
    totals = top.groupBy("category", "shop").agg(F.sum("v").alias("t"))
    assert sorted(tuple(r) for r in totals.collect()) == [("book", 1, 270), ("book", 3, 110),
                                                          ("fruit", 5, 22)]
    sales = [("book", 1, 100), ("book", 3, 110), ("book", 4, 120), ("book", 1, 200),
             ("book", 1, 200), ("book", 2, 300), ("book", 2, 400), ("book", 4, 500),
             ("book", 1, 400), ("fruit", 5, 100), ("neg", 7, -3), ("neg", 7, -4),
             ("one", 8, 1), ("one", 8, 2), ("none", 9, None)]
    avg = group_int_avg(spark.createDataFrame(sales, "category string, shop int, v int"),
                        ["category", "shop"], "v", "a")
    avgs = {(r.category, r.shop): r.a for r in avg.collect()}
    assert avgs[("neg", 7)] == -3 and avgs[("one", 8)] == 1 and avgs[("none", 9)] is None
    top = ranking.top_n(avg.where("a IS NOT NULL"), ["category"],
                        [F.col("a").desc(), F.col("shop")], 3)
    got = sorted((r.category, r.shop, r.a) for r in top.where("category IN ('book', 'fruit')")
                 .collect())
    assert got == [("book", 1, 225), ("book", 2, 350), ("book", 4, 310), ("fruit", 5, 100)]
    l1 = spark.createDataFrame([("book", 1, 150), ("book", 3, 110), ("book", 1, 120),
                                ("fruit", 5, 100)], "category string, shop int, v int")
    low = ranking.order_limit(l1, [F.col("v")], 3)
    assert [r.v for r in low.orderBy("pos").collect()] == [100, 110, 120]


def test_dwell_fixture(spark):
    reports = [("A", 0), ("A", 2), ("A", 5), ("B", 6), ("B", 10), ("A", 11), ("A", 14)]
    df = spark.createDataFrame(
        [(i, "k", a, 1_000_000 + s * 1000) for i, (a, s) in enumerate(reports)],
        "id long, key string, area string, ts_ms long").transform(_ts)
    marked = mark_visits(df, "key", "area", "ts", "id", id_bucket("id", 2))
    res = per_area(marked, "key", "area", "ts", "id", id_bucket("id", 3), visit_no=True,
                   total=True, compounded=True)
    rows = sorted(res.collect(), key=lambda r: r.id)
    assert [r.dwell_ms for r in rows] == [0, 2000, 5000, 0, 4000, 0, 3000]
    assert [r.total_ms for r in rows] == [0, 2000, 5000, 0, 4000, 5000, 8000]
    assert [r.visit_no for r in rows] == [1, 1, 1, 1, 1, 2, 2]
    assert [r.visit_idx - 1 for r in rows] == [0, 0, 0, 1, 1, 2, 2]
    assert [r.compounded_ms for r in rows] == [0, 2000, 7000, 0, 4000, 7000, 10000]
    visits = visit_table(marked, "key", "area", "ts")
    got = sorted((r.area, r.visit_no, r.n_reports, r.dwell_ms) for r in visits.collect())
    assert got == [("A", 1, 3, 5000), ("A", 2, 2, 3000), ("B", 1, 2, 4000)]


def _pattern_rows(spark):
    vols = [5, 7, 200, 3, 50, 150, 2, 120]
    secs = [0, 1, 2, 3, 4, 5, 6, 16]
    df = spark.createDataFrame([(i + 1, "acct", "VALID", float(v), 1_700_000_000_000 + s * 1000)
                                for i, (v, s) in enumerate(zip(vols, secs))],
                               "seq long, id string, type string, volume double, ts_ms long")
    return df.transform(_ts)


def test_patterns_fixture(spark):
    df = _pattern_rows(spark)
    low = F.col("volume") < 10
    high = F.col("volume") > 100
    c1 = patterns.next_match(df, [], ["seq"], low, high, ["seq"], bucket=id_bucket("seq", 3))
    assert sorted((r.seq, r.nxt.seq) for r in c1.collect()) == [(2, 3), (7, 8)]
    c2 = patterns.followed_by(df, ["id"], ["seq"], low, high, ["seq"], id_bucket("seq", 2))
    assert sorted((r.seq, r.nxt.seq) for r in c2.collect()) == [(1, 3), (2, 3), (4, 6), (7, 8)]
    within = (F.unix_millis(F.col("nxt.ts")) - F.unix_millis(F.col("ts"))) < 10000
    c3 = patterns.next_match(df, [], ["ts", "seq"], low, high, ["seq", "ts"], within=within)
    assert [(r.seq, r.nxt.seq) for r in c3.collect()] == [(2, 3)]
    ticks = df.withColumn("price", F.col("volume").cast("bigint"))
    c4 = patterns.one_or_more(ticks, ["id"], ["seq"], F.col("price") < 10,
                              F.col("price") > 100, ["price"], {"b": F.col("price")},
                              id_bucket("seq", 3))
    assert sorted((r.last_a.price, r.b) for r in c4.collect()) == [(2, 120), (7, 200)]


def test_timers(spark):
    base = 1584378000000
    df = spark.createDataFrame([(1, "1", base + 10000), (2, "2", base + 9000),
                                (3, "1", base + 12000)], "eid long, ref string, ts long")
    res = timers.confirmation_timeout(df, "ref", "ts", "eid", 2000, id_bucket("eid", 2))
    assert sorted((r.ref, r.first_ts - base, r.confirmed) for r in res.collect()) == \
        [("1", 10000, 1), ("2", 9000, 0)]
    rows = spark.createDataFrame([(1, "k", "a", 1000, 6000), (2, "k", "b", 2000, 12000)],
                                 "eid long, ref string, kind string, ts long, due long")
    out = timers.scheduled_emit(rows, "ref", "ts", "due", "eid", ["kind"])
    got = sorted((r.kind_out, r.eid, r.fire_ms) for r in out.collect())
    assert got == [("fired", 2, 6000), ("fired", 2, 12000), ("pass", 1, None), ("pass", 2, None)]


def test_small_cases(spark):
    df = spark.createDataFrame([("foo", 1, 1), ("foo", 2, 2), ("bar", 3, 3), ("baz", 4, 4),
                                ("bar", 5, 4), ("baz", 6, 5)], "key string, seq long, v int")
    summed = running(df, ["key"], ["seq"], {"acc": ("sum", F.col("v"))}, id_bucket("seq", 2))
    assert [r.acc for r in summed.orderBy("seq").collect()] == [1, 3, 3, 4, 7, 9]
    reduced = rolling.rolling_reduce(
        df, ["key"], ["seq"], fn=lambda acc, row: {**acc, "seq": row["seq"],
                                                  "acc": acc["acc"] + row["v"]},
        seed=lambda row: {"key": row["key"], "seq": row["seq"], "acc": row["v"]},
        schema="key string, seq long, acc long")
    assert [r.acc for r in reduced.orderBy("seq").collect()] == [1, 3, 3, 4, 7, 9]
    words = spark.createDataFrame([("Hello", 1), ("Ciao", 1), ("Hello", 1)],
                                  "word string, frequency long")
    assert sorted(tuple(r) for r in word_count(words).collect()) == [("Ciao", 1), ("Hello", 2)]
    kept = group_having(words, ["word"], [F.sum("frequency").alias("f")], F.col("f") == 2)
    assert [tuple(r) for r in kept.collect()] == [("Hello", 2)]
    line = spark.createDataFrame([("1, 2, 3, 4, 5",)], "line string")
    toks = transforms.flat_map_split(line, "line", ",")
    got = sorted(int(r.token) + 1 for r in toks.collect() if int(r.token) + 1 > 3)
    assert got == [4, 5, 6]
    nums = spark.createDataFrame([(i,) for i in range(1, 6)], "v int")
    outs = transforms.side_output(nums, {
        "main": (None, {"v": F.col("v")}),
        "side": (F.col("v") % 2 == 0, {"s": F.concat(F.lit("sideout-"), F.col("v"))})})
    assert outs["main"].count() == 5
    assert sorted(r.s for r in outs["side"].collect()) == ["sideout-2", "sideout-4"]


def test_iterate_loop_and_countdown_agree(spark):
    df = spark.createDataFrame([(1, 36), (2, 10), (3, 31), (4, -8)], "id long, x int")
    looped = transforms.iterate(df, lambda d: d.withColumn("x", F.col("x") - 5),
                                F.col("x") > 25, max_rounds=20, checkpoint_every=2)
    a = sorted((r.id, r["round"], r.x, r.kind) for r in looped.collect())
    closed = df.select("id", F.inline(transforms.countdown(F.col("x"), 5, 25)))
    b = sorted((r.id, r["round"], r.value, r.kind) for r in closed.collect())
    assert a == b
    assert [t for t in a if t[0] == 1] == [(1, 1, 31, "feedback"), (1, 2, 26, "feedback"),
                                          (1, 3, 21, "output")]
    assert [t for t in a if t[0] == 2] == [(2, 1, 5, "output")]
