"""Sinks, stateless transforms and the two-input connect job."""

import datetime as dt

from pyspark.sql import functions as F

from rillflow.operators import transforms, windows
from rillflow.operators.scan import id_bucket
from rillflow.plans import visits
from rillflow.sources.tables import read_table
from rillflow.streaming import pipelines, sinks
from rillflow.streaming.sources import file_stream


def test_topic_sink_to_files(spark, scratch):
    rows = spark.createDataFrame([("k1", "a,b"), (None, "c")], "key string, v string")
    rows.write.parquet(f"{scratch}/in/p0")
    stream = file_stream(spark, f"{scratch}/in/*", rows.schema)
    q = sinks.topic_sink(stream, "out-topic", f"{scratch}/ck", value=F.col("v"),
                         key=F.col("key"), path=f"{scratch}/topic", extra=["v"])
    pipelines.run(q)
    got = sorted(((r.topic, r.key and r.key.decode(), r.value.decode())
                  for r in spark.read.parquet(f"{scratch}/topic").collect()), key=str)
    assert got == sorted([("out-topic", None, "c"), ("out-topic", "k1", "a,b")], key=str)


def test_window_batches_written_as_units(spark, scratch):
    base = dt.datetime(2026, 3, 2)
    rows = [(i, base + dt.timedelta(seconds=s)) for i, s in enumerate([0, 1, 4, 12, 13, 30])]
    df = spark.createDataFrame(rows, "id long, ts timestamp")
    sinks.write_window_batches(df, "ts", 5, f"{scratch}/batches")
    back = spark.read.parquet(f"{scratch}/batches")
    sizes = sorted(r["count"] for r in back.groupBy("batch_start").count().collect())
    assert sizes == [1, 2, 3]


def test_stateless_transforms(spark):
    df = spark.createDataFrame([(1, "./home#x", "Ann "), (2, None, None), (3, "abc", "Bo")],
                               "id long, url string, name string")
    assert [r.id for r in transforms.filter_like(df, "url", "%#%").collect()] == [1]
    assert transforms.filter_like(df, "url", "a_c").count() == 1
    proj = transforms.project(df, {"visit": "id", "upper": F.upper("name")})
    assert proj.columns == ["visit", "upper"]
    mapped = transforms.map_rows(df, {"id": F.col("id") + 1, "tag": F.lit("x")})
    assert sorted(r.id for r in mapped.collect()) == [2, 3, 4]
    merged = transforms.union_all(df, df, df)
    assert merged.count() == 9
    keyed = transforms.key_by(df, ["name"], 3)
    assert keyed.rdd.getNumPartitions() == 3


def test_previous_value(spark):
    df = spark.createDataFrame([("a", 1, 10), ("a", 2, 20), ("b", 3, 30), ("a", 4, 40)],
                               "k string, seq long, v int")
    out = windows.prev_value(df, ["k"], ["seq"], "v", "prev", id_bucket("seq", 2))
    assert {r.seq: r.prev for r in out.collect()} == {1: None, 2: 10, 3: None, 4: 20}


def test_connect_sides(spark, data_root):
    data = f"{data_root}/odd"
    out = visits.visit_location_connect(spark, data)
    left = out.where("side = 'left'")
    assert left.where("piece_no <> 1 OR r IS NULL").count() == 0
    bad = left.where("(length(piece) = 0 AND r <> 0) OR "
                     "(length(piece) > 0 AND (r < 0 OR r >= char_length(piece)))")
    assert bad.count() == 0
    v = read_table(spark, data, "page_visits")
    assert left.count() == v.where("url IS NOT NULL AND NOT contains(url, '#')").count()
    again = visits.visit_location_connect(spark, data).where("side = 'left'")
    assert sorted(map(tuple, again.collect()), key=str) == \
        sorted(map(tuple, left.collect()), key=str)
    right = out.where("side = 'right'")
    locs = read_table(spark, data, "user_locations")
    pieces = locs.select(F.size(F.split("user_name", r"\.", -1)).alias("n")) \
        .agg(F.sum("n")).first()[0]
    assert right.count() == pieces and right.where("r IS NOT NULL").count() == 0
