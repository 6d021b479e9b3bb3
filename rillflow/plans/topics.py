"""Jobs over the broker topic dump (``topic_messages``): decoding, windowed sums with
watermarks, filters, word counts and message encoding.

Arrival order of a topic is ``(msg_ts, msg_partition, msg_offset)``. Watermark replays
scan in slices of producer time sized from the data (``SLICE_ROWS``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.functions.text import split_keep_empty, trim_spaces
from rillflow.operators import aggregates, lateness, windows
from rillflow.operators.scan import sized_slices
from rillflow.sources import topics
from rillflow.sources.tables import read_table

# Records per slice of producer time in watermark replays (on average).
SLICE_ROWS = 1_000_000
ARRIVAL = ["msg_ts", "msg_partition", "msg_offset"]
SECOND_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _messages(spark, data_dir):
    return read_table(spark, data_dir, "topic_messages")


def _labelled_readings(spark, data_dir, size_s, delay_s, lateness_s=0.0):
    rows = topics.readings(_messages(spark, data_dir))
    slices = sized_slices(rows, "msg_ts", SLICE_ROWS)
    return lateness.lateness_labels(rows, "row_time", ARRIVAL, size_s, delay_s, lateness_s,
                                    tick_us=1000, bucket=slices)


def readings_window_sums(labelled: DataFrame) -> DataFrame:
    """Sum of v per k and window over the rows kept on time, with the CSV message."""
    kept = labelled.where(F.col("label") == "on_time")
    sums = kept.groupBy("k", "w_start").agg(F.sum(F.col("v").cast("bigint")).alias("s"))
    return sums.withColumn("msg_value", F.concat_ws(
        ",", F.col("k").cast("string"), F.date_format("w_start", SECOND_FORMAT),
        F.col("s").cast("string")))


def readings_window_sum_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sums of v per k and 5 s event-time window (5 s delay, late rows dropped), with the
    CSV message published for each."""
    return readings_window_sums(_labelled_readings(spark, data_dir, 5, 5))


def readings_window_sum_allowed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final per-k 30 s window sums with 10 s delay and 10 s allowed lateness, and how many
    times each window fired."""
    labelled = _labelled_readings(spark, data_dir, 30, 10, 10)
    counted = labelled.where(F.col("label") != "dropped")
    return counted.groupBy("k", "w_start").agg(
        F.sum(F.col("v").cast("bigint")).alias("s"),
        (F.count_if(F.col("label") == "refire") + 1).cast("bigint").alias("fires"))


def readings_unkeyed_minute_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unkeyed sum of v per 60 s window with 20 s delay; late rows of closed windows are
    dropped."""
    labelled = _labelled_readings(spark, data_dir, 60, 20)
    kept = labelled.where(F.col("label") == "on_time")
    return kept.groupBy("w_start", "w_end").agg(
        F.sum(F.col("v").cast("bigint")).alias("total"), F.count(F.lit(1)).alias("n"))


def readings_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor-readings records that do not decode, with their record id and raw bytes."""
    decoded = topics.decode_readings(topics.topic_records(_messages(spark, data_dir),
                                                          topics.READINGS_TOPIC))
    return topics.split_valid(decoded)[1]


def signal_topic_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell-signals records that do not decode, with their record id and raw bytes."""
    records = topics.topic_records(_messages(spark, data_dir), topics.SIGNALS_TOPIC)
    return topics.split_valid(topics.decode_signals(records))[1].select(
        "msg_partition", "msg_offset", "msg_value")


def declared_readings_rows(spark: SparkSession, data_dir: str, min_k: int = 5) -> DataFrame:
    """Decoded readings with k above ``min_k``: the rows the declared sink receives."""
    rows = topics.readings(_messages(spark, data_dir))
    return rows.where(F.col("k") > min_k).select("msg_partition", "msg_offset", "k", "v",
                                                 "row_time")


def word_frequency_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total frequency per word over the accepted word events."""
    return aggregates.word_count(topics.words(_messages(spark, data_dir)))


def word_frequency_having(spark: SparkSession, data_dir: str, target: int = 2) -> DataFrame:
    """Words whose total frequency equals ``target``."""
    return word_frequency_sum(spark, data_dir).where(F.col("frequency") == target)


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word, the total frequency and the number of accepted records."""
    return topics.words(_messages(spark, data_dir)).groupBy("word").agg(
        F.sum(F.col("frequency").cast("bigint")).alias("frequency"),
        F.count(F.lit(1)).alias("n"))


def incremented_words(words: DataFrame) -> DataFrame:
    """Accepted word events with frequency + 1 and the re-encoded message."""
    inc = words.withColumn("frequency", F.col("frequency") + 1)
    return inc.select("msg_partition", "msg_offset", "word", "frequency", "ts_ms",
                      F.concat_ws(",", "word", F.col("frequency").cast("string"),
                                  F.col("ts_ms").cast("string")).alias("out_value"))


def word_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted word event with 1 added to its frequency, ready to write back."""
    return incremented_words(topics.words(_messages(spark, data_dir)))


def signals_not_in_area(signals: DataFrame, lac: str = "5") -> DataFrame:
    """Decoded cell signals whose lac is not exactly ``lac``."""
    return signals.where(F.col("lac") != lac)


def pipe_encoded(signals: DataFrame) -> DataFrame:
    """Rows encoded as ``imsi|lac|cell`` with a carriage return, unquoted."""
    return signals.withColumn("out_value", F.concat(
        F.concat_ws("|", "imsi", "lac", "cell"), F.lit("\r")))


def signal_filter_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded cell signals outside area '5', encoded for the sink topic."""
    kept = signals_not_in_area(topics.signals(_messages(spark, data_dir)))
    return pipe_encoded(kept).select("msg_partition", "msg_offset", "imsi", "lac", "cell",
                                     "out_value")


# SQL job: decoded cell signals whose imsi matches a LIKE pattern.
SIGNAL_LIKE_QUERY = """
SELECT msg_partition, msg_offset, imsi, lac, cell
FROM cell_signals
WHERE imsi LIKE '{pattern}'
"""


def signal_like_filter_query(spark: SparkSession, data_dir: str,
                             pattern: str = "%0000001%") -> DataFrame:
    """SQL over the decoded cell-signals topic keeping imsi LIKE ``pattern``."""
    topics.signals(_messages(spark, data_dir)).createOrReplaceTempView("cell_signals")
    return spark.sql(SIGNAL_LIKE_QUERY.format(pattern=pattern.replace("'", "''")))


def fan_out(rows: DataFrame, sinks: list[str]) -> DataFrame:
    """One copy of every row per sink, tagged with the sink name."""
    return rows.withColumn("sink", F.explode(F.array(*[F.lit(s) for s in sinks])))


def signal_fan_out_two_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The filtered cell signals delivered to two sinks."""
    kept = signals_not_in_area(topics.signals(_messages(spark, data_dir)))
    kept = kept.withColumn("out_value", F.concat_ws(",", "imsi", "lac", "cell"))
    return fan_out(kept, ["sink_a", "sink_b"]).select(
        "sink", "msg_partition", "msg_offset", "imsi", "lac", "cell", "out_value")


def keyed_batches(signals: DataFrame, size_s: float = 5) -> DataFrame:
    """Rows grouped into batches of producer time, keyed by imsi for the sink."""
    return signals.select(
        windows.window_col("msg_ts", size_s).start.alias("batch_start"),
        "msg_partition", "msg_offset",
        F.when(F.col("imsi") != "", F.col("imsi")).alias("out_key"),
        F.concat_ws(",", "imsi", "lac", "cell").alias("out_value"))


def keyed_signal_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell signals outside area '0' in 5 s batches of producer time, keyed by imsi."""
    kept = signals_not_in_area(topics.signals(_messages(spark, data_dir)), "0")
    return keyed_batches(kept)


def signal_cell_sliding_count(spark: SparkSession, data_dir: str, size_s: float = 10,
                              slide_s: float = 10) -> DataFrame:
    """Cell-signal records per (lac, cell) and sliding window of arrival time."""
    rows = topics.signals(_messages(spark, data_dir))
    return windows.window_agg(rows, ["lac", "cell"], "msg_ts", size_s,
                              [F.count(F.lit(1)).alias("cnt")], slide_s=slide_s,
                              start=None, end="w_end")


def signal_topic_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed cell-signals table: one row per valid record, copies stored once."""
    return topics.signals(_messages(spark, data_dir)).select(
        "msg_partition", "msg_offset", "imsi", "lac", "cell", "msg_ts")


def message_field_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per trimmed comma-separated field of each readable cell-signals message."""
    recs = topics.topic_records(_messages(spark, data_dir), topics.SIGNALS_TOPIC) \
        .withColumn("_text", topics.message_text()).where(F.col("_text").isNotNull())
    toks = recs.select("msg_partition", "msg_offset",
                       F.posexplode(split_keep_empty("_text", ",")).alias("_pos", "_tok"))
    return toks.select("msg_partition", "msg_offset",
                       (F.col("_pos") + 1).cast("int").alias("field_no"),
                       trim_spaces("_tok").alias("token"))


def reading_fields_increment_filter(spark: SparkSession, data_dir: str,
                                    above: int = 3) -> DataFrame:
    """Integer fields of readings messages plus 1, kept when above ``above``."""
    recs = topics.topic_records(_messages(spark, data_dir), topics.READINGS_TOPIC) \
        .withColumn("_text", topics.message_text()).where(F.col("_text").isNotNull())
    toks = recs.select("msg_partition", "msg_offset",
                       F.posexplode(split_keep_empty("_text", ",")).alias("_pos", "_tok"))
    tok = trim_spaces("_tok")
    num = F.when(tok.rlike(topics.SIGNED_DIGITS), tok.try_cast("int"))
    x = num.cast("bigint") + 1
    out = toks.select("msg_partition", "msg_offset",
                      (F.col("_pos") + 1).cast("int").alias("field_no"), x.alias("_x"))
    return out.where((F.col("_x") > above) & (F.col("_x") <= 2147483647)).select(
        "msg_partition", "msg_offset", "field_no", F.col("_x").cast("int").alias("x"))


# Reference SQL (DuckDB dialect) stating what the jobs above return. Each starts from the
# topic's records with copies once and the value decoded as UTF-8 text.

def _records_sql(topic: str) -> str:
    return f"""
rec AS (SELECT DISTINCT topic, msg_partition, msg_offset, msg_ts, msg_value
        FROM topic_messages WHERE topic = '{topic}'),
txt AS (SELECT msg_partition, msg_offset, msg_ts, try(decode(msg_value)) AS txt FROM rec),
parts AS (SELECT *, string_split(txt, ',') AS p FROM txt WHERE txt IS NOT NULL)"""


READINGS_ROWS_SQL = "WITH " + _records_sql("sensor-readings") + """,
dec AS (
  SELECT msg_partition, msg_offset, msg_ts, len(p) AS n,
    CASE WHEN regexp_full_match(p[1], '-?[0-9]+') THEN try_cast(p[1] AS INTEGER) END AS k,
    CASE WHEN regexp_full_match(p[2], '-?[0-9]+') THEN try_cast(p[2] AS INTEGER) END AS v,
    CASE WHEN regexp_full_match(p[3], '"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"')
           OR regexp_full_match(p[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(replace(p[3], '"', ''), '%Y-%m-%d %H:%M:%S') END AS row_time
  FROM parts),
readings AS (SELECT * EXCLUDE (n) FROM dec
             WHERE n = 3 AND k IS NOT NULL AND v IS NOT NULL AND row_time IS NOT NULL)"""


def _labelled_sql(size_us: int, delay_s: int) -> str:
    return READINGS_ROWS_SQL + f""",
lab AS (
  SELECT *, make_timestamp((epoch_us(row_time) // {size_us}) * {size_us}) AS w_start,
    max(row_time) OVER (ORDER BY msg_ts, msg_partition, msg_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL {delay_s} SECOND AS wm
  FROM readings),
e AS (SELECT *, w_start + INTERVAL {size_us} MICROSECOND - INTERVAL 1 MILLISECOND AS e
      FROM lab)"""


READINGS_WINDOW_SUM_TO_TOPIC_SQL = _labelled_sql(5_000_000, 5) + """
SELECT k, w_start, CAST(sum(v) AS BIGINT) AS s,
  CAST(k AS VARCHAR) || ',' || strftime(w_start, '%Y-%m-%d %H:%M:%S') || ','
    || CAST(CAST(sum(v) AS BIGINT) AS VARCHAR) AS msg_value
FROM e WHERE wm IS NULL OR e > wm GROUP BY k, w_start"""

READINGS_WINDOW_SUM_ALLOWED_LATENESS_SQL = _labelled_sql(30_000_000, 10) + """
SELECT k, w_start, CAST(sum(v) AS BIGINT) AS s,
  1 + count(*) FILTER (WHERE wm IS NOT NULL AND e <= wm) AS fires
FROM e WHERE wm IS NULL OR e > wm OR wm < e + INTERVAL 10 SECOND GROUP BY k, w_start"""

READINGS_UNKEYED_MINUTE_SUM_SQL = _labelled_sql(60_000_000, 20) + """
SELECT w_start, w_start + INTERVAL 60 SECOND AS w_end, CAST(sum(v) AS BIGINT) AS total,
  count(*) AS n
FROM e WHERE wm IS NULL OR e > wm GROUP BY w_start"""

DECLARED_READINGS_INSERT_SELECT_SQL = READINGS_ROWS_SQL + """
SELECT msg_partition, msg_offset, k, v, row_time FROM readings WHERE k > 5"""

WORDS_ROWS_SQL = "WITH " + _records_sql("word-events") + """,
dec AS (
  SELECT msg_partition, msg_offset, msg_ts, len(p) AS n, p[1] AS word,
    CASE WHEN regexp_full_match(p[2], '[+-]?[0-9]+') THEN try_cast(p[2] AS INTEGER) END
      AS frequency,
    CASE WHEN regexp_full_match(p[3], '[+-]?[0-9]+') THEN try_cast(p[3] AS BIGINT) END
      AS ts_ms
  FROM parts),
words AS (SELECT * EXCLUDE (n) FROM dec
          WHERE n >= 3 AND frequency IS NOT NULL AND ts_ms IS NOT NULL)"""

WORD_FREQUENCY_SUM_SQL = WORDS_ROWS_SQL + """
SELECT word, CAST(sum(frequency) AS BIGINT) AS frequency FROM words GROUP BY word"""

WORD_FREQUENCY_HAVING_SQL = WORDS_ROWS_SQL + """
SELECT word, CAST(sum(frequency) AS BIGINT) AS frequency FROM words GROUP BY word
HAVING sum(frequency) = 2"""

WORD_COUNT_STREAM_UPSERT_SQL = WORDS_ROWS_SQL + """
SELECT word, CAST(sum(frequency) AS BIGINT) AS frequency, count(*) AS n
FROM words GROUP BY word"""

WORD_INCREMENT_EXACTLY_ONCE_SQL = WORDS_ROWS_SQL + """
SELECT msg_partition, msg_offset, word, frequency + 1 AS frequency, ts_ms,
  word || ',' || CAST(frequency + 1 AS VARCHAR) || ',' || CAST(ts_ms AS VARCHAR) AS out_value
FROM words"""

SIGNALS_ROWS_SQL = "WITH " + _records_sql("cell-signals") + """,
signals AS (SELECT msg_partition, msg_offset, msg_ts, p[1] AS imsi, p[2] AS lac,
                   p[3] AS cell FROM parts WHERE len(p) = 3)"""

SIGNAL_FILTER_TO_TOPIC_SQL = SIGNALS_ROWS_SQL + """
SELECT msg_partition, msg_offset, imsi, lac, cell,
  imsi || '|' || lac || '|' || cell || chr(13) AS out_value
FROM signals WHERE lac <> '5'"""

SIGNAL_LIKE_FILTER_QUERY_SQL = SIGNALS_ROWS_SQL + """
SELECT msg_partition, msg_offset, imsi, lac, cell FROM signals WHERE imsi LIKE '%0000001%'"""

SIGNAL_FAN_OUT_TWO_TOPICS_SQL = SIGNALS_ROWS_SQL + """
SELECT s.sink, msg_partition, msg_offset, imsi, lac, cell,
  imsi || ',' || lac || ',' || cell AS out_value
FROM signals, (VALUES ('sink_a'), ('sink_b')) s(sink) WHERE lac <> '5'"""

KEYED_SIGNAL_BATCHES_SQL = SIGNALS_ROWS_SQL + """
SELECT make_timestamp((epoch_us(msg_ts) // 5000000) * 5000000) AS batch_start,
  msg_partition, msg_offset, nullif(imsi, '') AS out_key,
  imsi || ',' || lac || ',' || cell AS out_value
FROM signals WHERE lac <> '0'"""

SIGNAL_CELL_SLIDING_COUNT_SQL = SIGNALS_ROWS_SQL + """
SELECT lac, cell, make_timestamp((epoch_us(msg_ts) // 10000000) * 10000000 + 10000000)
  AS w_end, count(*) AS cnt
FROM signals GROUP BY 1, 2, 3"""

SIGNAL_TOPIC_INGEST_SQL = SIGNALS_ROWS_SQL + """
SELECT msg_partition, msg_offset, imsi, lac, cell, msg_ts FROM signals"""

SIGNAL_BATCHES_SQL = SIGNALS_ROWS_SQL + """
SELECT time_bucket(INTERVAL 5 SECONDS, msg_ts) AS batch_start, count(*) AS n,
  list(nullif(imsi, '') ORDER BY msg_partition, msg_offset) AS out_keys,
  list(imsi || ',' || lac || ',' || cell ORDER BY msg_partition, msg_offset) AS out_values
FROM signals WHERE lac <> '0' GROUP BY 1"""

MESSAGE_FIELD_TOKENS_SQL = "WITH " + _records_sql("cell-signals") + """
SELECT msg_partition, msg_offset, CAST(generate_subscripts(p, 1) AS INTEGER) AS field_no,
  trim(unnest(p), ' ') AS token
FROM parts"""

READING_FIELDS_INCREMENT_FILTER_SQL = "WITH " + _records_sql("sensor-readings") + """,
f AS (SELECT msg_partition, msg_offset, CAST(generate_subscripts(p, 1) AS INTEGER)
        AS field_no, trim(unnest(p), ' ') AS tok FROM parts),
n AS (SELECT *, CASE WHEN regexp_full_match(tok, '-?[0-9]+') THEN try_cast(tok AS INTEGER)
                END AS val FROM f)
SELECT msg_partition, msg_offset, field_no, CAST(val + 1 AS INTEGER) AS x
FROM n WHERE val IS NOT NULL AND CAST(val AS BIGINT) + 1 > 3"""
