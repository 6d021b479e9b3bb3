"""Streams: several micro-batches, stop and restart, replay-safe sinks, stateful rankings."""

import os
import time

from pyspark.sql import functions as F

from rillflow.operators.changelog import apply_retractions, retract_changelog
from rillflow.plans import topics as topic_jobs
from rillflow.plans.trades import register_ticker
from rillflow.sources import topics
from rillflow.sources.tables import read_table
from rillflow.streaming import levels, pipelines, sinks
from rillflow.streaming.sources import file_stream, table_stream
from rillflow.session import use_rocksdb_state


def _stage_messages(spark, data_root, folder, parts):
    """Split the smallest topic dump into ``parts`` consecutive spans of arrival, as a feed
    stopped and resumed would deliver them (copies stay next to their originals)."""
    msgs = read_table(spark, f"{data_root}/sf0.001", "topic_messages")
    lo, hi = msgs.select(F.min("msg_ts"), F.max("msg_ts")).first()
    step = (hi - lo) / parts
    chunks = []
    for i in range(parts):
        start, end = lo + step * i, lo + step * (i + 1)
        cond = (F.col("msg_ts") >= start) & ((F.col("msg_ts") < end) if i < parts - 1
                                              else F.lit(True))
        chunks.append(msgs.where(cond))
    return msgs, chunks


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_ingest_resumes_without_loss_or_repeats(spark, data_root, scratch):
    msgs, chunks = _stage_messages(spark, data_root, scratch, 4)
    src, work = f"{scratch}/in", f"{scratch}/work"
    cols = ["msg_partition", "msg_offset", "imsi", "lac", "cell", "msg_ts"]
    for i, chunk in enumerate(chunks[:2]):
        chunk.write.parquet(f"{src}/part{i}")
    first = file_stream(spark, f"{src}/*", topics.MESSAGE_SCHEMA, max_files_per_trigger=1)
    pipelines.run(pipelines.decode_to_table(first, work, topics.SIGNALS_TOPIC,
                                            topics.decode_signals, cols))
    for i, chunk in enumerate(chunks[2:], start=2):
        chunk.write.parquet(f"{src}/part{i}")
    again = file_stream(spark, f"{src}/*", topics.MESSAGE_SCHEMA, max_files_per_trigger=1)
    pipelines.run(pipelines.decode_to_table(again, work, topics.SIGNALS_TOPIC,
                                            topics.decode_signals, cols))
    table = sinks.read_batches(spark, f"{work}/table")
    assert table.select("batch_id").distinct().count() >= 2
    expected = topics.signals(msgs)
    assert _rows(table, cols) == _rows(expected, cols)
    quarantine = sinks.read_batches(spark, f"{work}/quarantine")
    bad = topics.split_valid(topics.decode_signals(
        topics.topic_records(msgs, topics.SIGNALS_TOPIC)))[1]
    assert _rows(quarantine, ["msg_partition", "msg_offset"]) == \
        _rows(bad, ["msg_partition", "msg_offset"])


def test_word_increments_exactly_once_across_restart(spark, data_root, scratch):
    msgs, chunks = _stage_messages(spark, data_root, scratch, 3)
    src, work = f"{scratch}/in", f"{scratch}/work"
    chunks[0].write.parquet(f"{src}/part0")
    pipelines.run(pipelines.increment_words(
        file_stream(spark, f"{src}/*", topics.MESSAGE_SCHEMA, 1), work))
    chunks[1].write.parquet(f"{src}/part1")
    chunks[2].write.parquet(f"{src}/part2")
    pipelines.run(pipelines.increment_words(
        file_stream(spark, f"{src}/*", topics.MESSAGE_SCHEMA, 1), work))
    pipelines.run(pipelines.increment_words(
        file_stream(spark, f"{src}/*", topics.MESSAGE_SCHEMA, 1), work))
    out = sinks.read_batches(spark, f"{work}/out")
    cols = ["msg_partition", "msg_offset", "word", "frequency", "ts_ms", "out_value"]
    expected = topic_jobs.incremented_words(topics.words(msgs))
    assert _rows(out, cols) == _rows(expected, cols)


def test_retract_sink_folds_to_counts(spark, data_root, scratch):
    visits = read_table(spark, f"{data_root}/sf0.001", "page_visits")
    changes = retract_changelog(visits, ["user_name"], "visit_id", "url")
    root = f"{scratch}/retract"
    changes.write.parquet(f"{scratch}/staged")
    stream = file_stream(spark, f"{scratch}/staged", changes.schema)
    pipelines.run(sinks.retract_changes(stream, root, f"{scratch}/ckpt"))
    table, rejected = sinks.read_retracted(spark, root, ["user_name", "cnt"], ["seq", "pos"])
    expected = visits.groupBy("user_name").agg(F.count("url").alias("cnt"))
    assert sorted(map(tuple, table.collect()), key=str) == \
        sorted(map(tuple, expected.collect()), key=str)
    assert rejected.count() == 0
    batch_table, _ = apply_retractions(changes, ["user_name", "cnt"], ["seq", "pos"])
    assert batch_table.count() == table.count()


def test_streaming_ranking_lets_evicted_shops_return(spark, scratch):
    use_rocksdb_state(spark)
    # Three batches: shop 4 leads, falls out of the top 2, then returns.
    batches = [[("book", 1, 100), ("book", 2, 90), ("book", 4, 500)],
               [("book", 4, -400), ("book", 3, 95)],
               [("book", 4, 900), ("fruit", 5, None)]]
    src = f"{scratch}/orders"
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, "category string, shop_id int, amount int") \
            .coalesce(1).write.parquet(f"{src}/b{i}")
        time.sleep(0.01)
    schema = "category string, shop_id int, amount int"
    stream = file_stream(spark, f"{src}/*", spark.createDataFrame([], schema).schema, 1)
    work = f"{scratch}/rank"
    pipelines.run(pipelines.ranking_upserts(stream, work, 2))
    table = levels.read_upsert_table(spark, work, ["category", "rank_num"],
                                     "category string, rank_num int, shop_id int, avg_amount long")
    got = sorted((r.category, r.rank_num, r.shop_id, r.avg_amount) for r in table.collect())
    assert got == [("book", 1, 4, 333), ("book", 2, 1, 100)]


def test_named_table_on_a_stream(spark, data_root, scratch):
    stream = table_stream(spark, f"{data_root}/sf0.001", "topic_messages")
    good = topics.split_valid(topics.decode_ticker(stream.where(
        F.col("topic") == topics.TICKER_TOPIC)))[0]
    view = register_ticker(good, "ticker_stream")
    assert view.isStreaming
    q = view.writeStream.format("parquet").option("path", f"{scratch}/out") \
        .option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start()
    pipelines.run(q)
    got = spark.read.parquet(f"{scratch}/out")
    assert set(got.columns) >= {"sym", "tax_code", "px", "rowtime"}
    batch = topics.ticker(read_table(spark, f"{data_root}/sf0.001", "topic_messages"))
    assert got.dropDuplicates(["msg_partition", "msg_offset"]).count() == batch.count()
    assert os.path.isdir(f"{scratch}/out")


def test_tumbling_sum_as_a_stream(spark, scratch):
    # The stated example: three readings, 5 s windows, 5 s watermark delay, one per batch.
    values = [b'1,2,"2020-04-01 18:00:30"', b'1,3,"2020-04-01 18:00:31"',
              b'1,9,"2020-04-01 18:10:31"', b"1,oops,bad"]
    src = f"{scratch}/in"
    for i, value in enumerate(values):
        spark.createDataFrame(
            [("sensor-readings", 0, i, None, bytearray(value), None)],
            topics.MESSAGE_SCHEMA).withColumn("msg_ts", F.current_timestamp()) \
            .write.parquet(f"{src}/b{i}")
    stream = file_stream(spark, f"{src}/*", topics.MESSAGE_SCHEMA, 1)
    work = f"{scratch}/work"
    pipelines.run(pipelines.readings_window_sums(stream, work))
    out = sinks.read_batches(spark, f"{work}/topic")
    assert [r.value.decode() for r in out.collect()] == ["1,2020-04-01 18:00:30,5"]
    pipelines.run(pipelines.readings_quarantine_stream(
        file_stream(spark, f"{src}/*", topics.MESSAGE_SCHEMA, 1), f"{scratch}/q"))
    assert sinks.read_batches(spark, f"{scratch}/q/quarantine").count() == 1


def test_word_count_upserts_across_batches_and_restart(spark, data_root, scratch):
    msgs, chunks = _stage_messages(spark, data_root, scratch, 3)
    src, work = f"{scratch}/in", f"{scratch}/work"
    chunks[0].write.parquet(f"{src}/part0")
    pipelines.run(pipelines.word_count_upserts(
        file_stream(spark, f"{src}/*", topics.MESSAGE_SCHEMA, 1), work))
    chunks[1].write.parquet(f"{src}/part1")
    chunks[2].write.parquet(f"{src}/part2")
    pipelines.run(pipelines.word_count_upserts(
        file_stream(spark, f"{src}/*", topics.MESSAGE_SCHEMA, 1), work))
    table = levels.read_upsert_table(spark, work, ["word"], "word string, frequency long, n long")
    expected = topic_jobs.word_counts(spark, f"{data_root}/sf0.001")
    assert _rows(table, ["word", "frequency", "n"]) == _rows(expected, ["word", "frequency", "n"])


def _shuffled(df, folder, parts=3):
    """``df`` in several files, each with rows of all times: most rows come late."""
    for i in range(parts):
        df.where(F.pmod(F.xxhash64(*df.columns), F.lit(parts)) == i).coalesce(1).write.parquet(f"{folder}/part{i}")
        time.sleep(0.01)


def test_no_record_is_lost_when_times_arrive_out_of_order(spark, data_root, scratch):
    msgs = read_table(spark, f"{data_root}/sf0.001", "topic_messages")
    _shuffled(msgs, f"{scratch}/in")
    cols = ["msg_partition", "msg_offset", "imsi", "lac", "cell"]

    def source():
        return file_stream(spark, f"{scratch}/in/*", topics.MESSAGE_SCHEMA, 1)

    pipelines.run(pipelines.decode_to_table(source(), f"{scratch}/a", topics.SIGNALS_TOPIC, topics.decode_signals, cols))
    signals = topics.signals(msgs)
    assert _rows(sinks.read_batches(spark, f"{scratch}/a/table"), cols) == _rows(signals, cols)
    pipelines.run(pipelines.fan_out_signals(source(), f"{scratch}/b", ["one", "two"]))
    pipelines.run(pipelines.signals_to_topic(source(), f"{scratch}/c"))
    kept = _rows(signals.where("lac <> '5'"), cols)
    for out in ("b/one", "b/two", "c/topic"):
        assert _rows(sinks.read_batches(spark, f"{scratch}/{out}"), cols) == kept
    pipelines.run(pipelines.insert_select(spark, source(), f"{scratch}/d"))
    copied = spark.table(pipelines.sink_table(f"{scratch}/d"))
    assert _rows(copied, ["msg_partition", "msg_offset"]) == _rows(
        topics.readings(msgs).where("k > 5"), ["msg_partition", "msg_offset"])


def test_no_pair_is_lost_when_times_arrive_out_of_order(spark, data_root, scratch):
    tables = [read_table(spark, f"{data_root}/sf0.001", n) for n in ("page_visits", "user_locations")]
    for i, table in enumerate(tables):
        _shuffled(table, f"{scratch}/{i}")
    streams = [file_stream(spark, f"{scratch}/{i}/*", t.schema, 1) for i, t in enumerate(tables)]
    pipelines.run(pipelines.interval_join_pairs(*streams, f"{scratch}/work"))
    visits, locations = tables[0].alias("v"), tables[1].alias("l")
    expected = visits.join(locations, F.expr("""v.user_name = l.user_name AND
        l.ts BETWEEN v.ts - INTERVAL 5 SECONDS AND v.ts + INTERVAL 5 SECONDS"""))
    assert _rows(spark.read.parquet(f"{scratch}/work/pairs"), ["visit_id", "loc_id"]) == _rows(
        expected, ["visit_id", "loc_id"])


def test_upserts_follow_their_order_and_not_their_delivery(spark, scratch):
    for row in [("a", 5, 5, False), ("a", 2, 2, False), ("b", 3, 3, True), ("b", 1, 1, False)]:
        spark.createDataFrame([row], "k string, v long, seq long, gone boolean").write.mode("append").parquet(f"{scratch}/in")
        time.sleep(0.01)
    schema = spark.read.parquet(f"{scratch}/in").schema
    pipelines.run(levels.upsert_table(file_stream(spark, f"{scratch}/in", schema, 1), f"{scratch}/work", ["k"], F.col("seq")))
    table = levels.read_upsert_table(spark, f"{scratch}/work", ["k"], "k string, v long, gone boolean", deleted="gone")
    assert [(r.k, r.v) for r in table.collect()] == [("a", 5)]


def test_window_batches_of_an_earlier_run_stay(spark, scratch):
    rows = spark.createDataFrame([(1, "2026-03-02 00:00:01"), (2, "2026-03-02 00:01:01")], "x int, t string")
    rows = rows.select("x", F.to_timestamp("t").alias("ts"))
    for x in (1, 2, 2):
        sinks.write_window_batches(rows.where(F.col("x") == x), "ts", 60, f"{scratch}/windows")
    assert sorted(r.x for r in spark.read.parquet(f"{scratch}/windows").collect()) == [1, 2]
