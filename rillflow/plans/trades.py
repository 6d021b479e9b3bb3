"""Pattern alerts over account trade events and price ticks.

*Low* is a valid event (type exactly 'VALID') with volume below 10 and *high* one with
volume above 100. Unkeyed patterns scan all accounts in slices of arrival order or event
time, so no single task sees the whole stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.functions.time import LOOSE_DATE_FORMAT, LOOSE_DATE_SHAPE, parse_local, \
    parse_millis
from rillflow.operators import patterns
from rillflow.operators.scan import sized_slices
from rillflow.sources import topics
from rillflow.sources.tables import read_table

# Events per slice of an ordered scan (on average).
SLICE_ROWS = 1_000_000
LOW_VOLUME = 10
HIGH_VOLUME = 100


def _trades(spark, data_dir):
    return read_table(spark, data_dir, "trade_events", ["seq_no", "id", "type", "volume",
                                                        "date"])


def _low():
    return (F.col("type") == "VALID") & (F.col("volume") < LOW_VOLUME)


def _high():
    return (F.col("type") == "VALID") & (F.col("volume") > HIGH_VOLUME)


def trade_low_high_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unkeyed: a low event immediately followed, in arrival order, by a high one."""
    df = _trades(spark, data_dir)
    m = patterns.next_match(df, [], ["seq_no"], _low(), _high(), ["seq_no", "id", "volume"],
                            bucket=sized_slices(df, "seq_no", SLICE_ROWS, "int"))
    return m.select(F.col("seq_no").alias("start_seq"), F.col("nxt.seq_no").alias("end_seq"),
                    F.col("id").alias("start_id"), F.col("nxt.id").alias("end_id"),
                    F.col("volume").alias("start_volume"),
                    F.col("nxt.volume").alias("end_volume"))


def trade_low_high_within_10s(spark: SparkSession, data_dir: str,
                              within_s: float = 10) -> DataFrame:
    """Unkeyed, in event-time order: a low event immediately followed by a high one less
    than 10 s later."""
    df = _trades(spark, data_dir).withColumn(
        "event_time", parse_local("date", LOOSE_DATE_FORMAT, LOOSE_DATE_SHAPE)) \
        .where(F.col("event_time").isNotNull())
    bound = F.unix_micros(F.col("nxt.event_time")) - F.unix_micros(F.col("event_time")) \
        < F.lit(int(within_s * 1_000_000))
    m = patterns.next_match(df, [], ["event_time", "seq_no"], _low(), _high(),
                            ["seq_no", "event_time"], within=bound,
                            bucket=sized_slices(df, "event_time", SLICE_ROWS))
    return m.select(F.col("seq_no").alias("start_seq"), F.col("nxt.seq_no").alias("end_seq"),
                    F.col("event_time").alias("start_time"),
                    F.col("nxt.event_time").alias("end_time"))


def low_then_high(df: DataFrame) -> DataFrame:
    """Each low event of an account with the first later high event."""
    m = patterns.followed_by(df, ["id"], ["seq_no"], _low(), _high(), ["seq_no", "volume"],
                             bucket=sized_slices(df, "seq_no", SLICE_ROWS, "int"))
    return m.select("id", F.col("seq_no").alias("low_seq"), F.col("nxt.seq_no").alias("high_seq"),
                    F.col("volume").alias("low_volume"),
                    F.col("nxt.volume").alias("high_volume"))


def trade_low_then_high_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, each low event with the first later high event."""
    return low_then_high(_trades(spark, data_dir))


def parsed_trade_dates(spark: SparkSession, data_dir: str, zone: str = "UTC") -> DataFrame:
    """Every trade event with its date text parsed to epoch milliseconds in ``zone``."""
    df = _trades(spark, data_dir)
    ts_ms = parse_millis("date", zone)
    return df.select("seq_no", "date", ts_ms.alias("ts_ms"),
                     ts_ms.isNotNull().alias("parsed"))


def trade_date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade date text parsed to epoch milliseconds, with a flag for what did not parse
    (``trade_date_quarantine`` holds those rows)."""
    return parsed_trade_dates(spark, data_dir)


def trade_date_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade events whose date text is null or does not parse."""
    return parsed_trade_dates(spark, data_dir).where(~F.col("parsed")) \
        .select("seq_no", "date")


def _dip_spikes(df: DataFrame, order: list[str], then_payload: dict) -> DataFrame:
    price = F.col("price")
    return patterns.one_or_more(df, ["symbol"], order, price < 10, price > 100, ["price"],
                                then_payload, bucket=sized_slices(df, "rowtime", SLICE_ROWS))


def tick_dip_spike_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol in event-time order: runs of prices below 10 directly followed by one
    above 100."""
    df = read_table(spark, data_dir, "ticks", ["tick_id", "symbol", "price", "rowtime"])
    m = _dip_spikes(df, ["rowtime", "tick_id"],
                    {"last_price": F.col("price"), "b_tick_id": F.col("tick_id")})
    return m.select("symbol", F.col("last_a.price").alias("first_price"), "last_price",
                    "a_count", "b_tick_id")


def ticker_alerts(df: DataFrame) -> DataFrame:
    """The dip-and-spike pattern over decoded ticker records."""
    m = _dip_spikes(df, ["rowtime", "msg_partition", "msg_offset"],
                    {"last_price": F.col("price"), "b_partition": F.col("msg_partition"),
                     "b_offset": F.col("msg_offset")})
    return m.select("symbol", F.col("last_a.price").alias("first_price"), "last_price",
                    "a_count", "b_partition", "b_offset")


def ticker_price_pattern_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dip-and-spike pattern over the decoded ticker topic."""
    return ticker_alerts(topics.ticker(read_table(spark, data_dir, "topic_messages"))).drop("a_count")


def ticker_table_scan(spark: SparkSession, data_dir: str, name: str = "ticker") -> DataFrame:
    """Expose the decoded ticker topic as a named table with renamed fields and read it
    back. The same code registers a streaming DataFrame as a streaming view."""
    df = topics.ticker(read_table(spark, data_dir, "topic_messages"))
    return register_ticker(df, name)


def register_ticker(ticker_rows: DataFrame, name: str = "ticker") -> DataFrame:
    """Register decoded ticker rows as table ``name`` (sym, tax_code, px, rowtime)."""
    ticker_rows.select("msg_partition", "msg_offset", F.col("symbol").alias("sym"),
                       F.col("tax").alias("tax_code"), F.col("price").alias("px"),
                       "rowtime").createOrReplaceTempView(name)
    return ticker_rows.sparkSession.table(name)


# Reference SQL (DuckDB dialect) stating what the jobs above return.

TRADE_LOW_HIGH_ALERTS_SQL = """
WITH n AS (
  SELECT seq_no, id, type, volume,
    lead(seq_no) OVER w AS n_seq, lead(id) OVER w AS n_id, lead(type) OVER w AS n_type,
    lead(volume) OVER w AS n_volume
  FROM trade_events WINDOW w AS (ORDER BY seq_no))
SELECT seq_no AS start_seq, n_seq AS end_seq, id AS start_id, n_id AS end_id,
       volume AS start_volume, n_volume AS end_volume
FROM n WHERE type = 'VALID' AND volume < 10 AND n_type = 'VALID' AND n_volume > 100"""

TRADE_LOW_HIGH_WITHIN_10S_SQL = """
WITH p AS (
  SELECT seq_no, type, volume,
    try_strptime(date, '%Y-%m-%d %H:%M:%S') AS t0, date
  FROM trade_events
  WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}')),
q AS (SELECT * , t0 AS event_time FROM p WHERE t0 IS NOT NULL),
n AS (
  SELECT seq_no, type, volume, event_time,
    lead(seq_no) OVER w AS n_seq, lead(type) OVER w AS n_type,
    lead(volume) OVER w AS n_volume, lead(event_time) OVER w AS n_time
  FROM q WINDOW w AS (ORDER BY event_time, seq_no))
SELECT seq_no AS start_seq, n_seq AS end_seq, event_time AS start_time, n_time AS end_time
FROM n WHERE type = 'VALID' AND volume < 10 AND n_type = 'VALID' AND n_volume > 100
  AND epoch_us(n_time) - epoch_us(event_time) < 10000000"""

TRADE_LOW_THEN_HIGH_PER_ACCOUNT_SQL = """
WITH h AS (
  SELECT id, seq_no, volume,
    min(CASE WHEN type = 'VALID' AND volume > 100 THEN {'s': seq_no, 'v': volume} END)
      OVER (PARTITION BY id ORDER BY seq_no
            ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS nxt,
    type
  FROM trade_events)
SELECT id, seq_no AS low_seq, nxt.s AS high_seq, volume AS low_volume, nxt.v AS high_volume
FROM h WHERE type = 'VALID' AND volume < 10 AND nxt IS NOT NULL"""

TRADE_DATE_PARSE_SQL = """
WITH p AS (
  SELECT seq_no, date,
    CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(date, '%Y-%m-%d %H:%M:%S') END AS t
  FROM trade_events)
SELECT seq_no, date, epoch_ms(t) AS ts_ms, t IS NOT NULL AS parsed FROM p"""

TICK_DIP_SPIKE_MATCHES_SQL = """
WITH r AS (
  SELECT tick_id, symbol, price, rowtime,
    sum(CASE WHEN price < 10 THEN 0 ELSE 1 END) OVER (PARTITION BY symbol
        ORDER BY rowtime, tick_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rid
  FROM ticks),
a AS (SELECT symbol, rid, count(*) AS a_count, arg_max(price, (rowtime, tick_id)) AS last_a
      FROM r WHERE price < 10 GROUP BY symbol, rid)
SELECT r.symbol, a.last_a AS first_price, r.price AS last_price, a.a_count,
       r.tick_id AS b_tick_id
FROM r JOIN a ON r.symbol = a.symbol AND a.rid = r.rid - 1
WHERE r.price > 100"""

_TICKER_ROWS_SQL = """
WITH rec AS (SELECT DISTINCT topic, msg_partition, msg_offset, msg_ts, msg_value
             FROM topic_messages WHERE topic = 'ticker'),
txt AS (SELECT msg_partition, msg_offset, try(decode(msg_value)) AS txt FROM rec),
parts AS (SELECT *, string_split(txt, ',') AS p FROM txt WHERE txt IS NOT NULL),
dec AS (
  SELECT msg_partition, msg_offset, len(p) AS n, p[1] AS symbol, p[2] AS tax,
    CASE WHEN regexp_full_match(p[3], '-?[0-9]+') THEN try_cast(p[3] AS BIGINT) END AS price,
    CASE WHEN regexp_full_match(p[4], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(p[4], '%Y-%m-%d %H:%M:%S') END AS rowtime
  FROM parts),
ticker AS (SELECT * EXCLUDE (n) FROM dec
           WHERE n = 4 AND price IS NOT NULL AND rowtime IS NOT NULL)"""

TICKER_TABLE_SCAN_SQL = _TICKER_ROWS_SQL + """
SELECT msg_partition, msg_offset, symbol AS sym, tax AS tax_code, price AS px, rowtime
FROM ticker"""

TICKER_PATTERN_SQL = _TICKER_ROWS_SQL + """,
r AS (
  SELECT *, sum(CASE WHEN price < 10 THEN 0 ELSE 1 END) OVER (PARTITION BY symbol
        ORDER BY rowtime, msg_partition, msg_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rid
  FROM ticker),
a AS (SELECT symbol, rid,
        arg_max(price, (rowtime, msg_partition, msg_offset)) AS last_a, count(*) AS n
      FROM r WHERE price < 10 GROUP BY symbol, rid)
SELECT r.symbol, a.last_a AS first_price, r.price AS last_price, a.n AS a_count,
       r.msg_partition AS b_partition, r.msg_offset AS b_offset
FROM r JOIN a ON r.symbol = a.symbol AND a.rid = r.rid - 1
WHERE r.price > 100"""

TICKER_PRICE_PATTERN_ALERTS_SQL = f"SELECT * EXCLUDE (a_count) FROM ({TICKER_PATTERN_SQL})"
