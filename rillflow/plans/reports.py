"""Summaries for planning, shops, charts and operations: movements between areas, the way
from product pages to the checkout, price candles, and the health of topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.operators.scan import last_row, running, sized_slices
from rillflow.sources import topics
from rillflow.sources.tables import read_table

# Reports per time slice of an ordered scan (on average).
SLICE_ROWS = 1_000_000


def area_flow_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movements of subscribers between areas per UTC day: an origin-destination matrix.

    A move is a report from another area than the subscriber's report before it. Reports
    dated more than a day before their arrival come from reset clocks and don't count.
    """
    reports = (read_table(spark, data_dir, "cell_reports", ["report_id", "imsi", "lac", "event_ts", "ingest_ts"])
               .where(F.col("imsi").isNotNull() & (F.col("event_ts") >= F.col("ingest_ts") - F.expr("INTERVAL 1 DAY")))
               .select("imsi", "event_ts", "report_id", F.trim("lac").alias("area")))
    order = ["event_ts", "report_id"]
    moves = (running(reports, ["imsi"], order, {"before": last_row(order, "area", "event_ts")},
                     bucket=sized_slices(reports, "event_ts", SLICE_ROWS), inclusive=False)
             .where(F.col("before.area") != F.col("area"))
             .select(F.to_date("event_ts").alias("day"), F.col("before.area").alias("from_area"),
                     F.col("area").alias("to_area"), "imsi",
                     F.floor((F.unix_micros("event_ts") - F.unix_micros("before.event_ts")) / 1000).alias("ms")))
    flow = ["day", "from_area", "to_area"]
    return (moves.groupBy(*flow, "imsi").agg(F.count("*").alias("moves"), F.min("ms").alias("ms"))
            .groupBy(*flow).agg(F.sum("moves").alias("moves"), F.count("*").alias("subscribers"),
                                F.min("ms").alias("fastest_ms")))


def product_checkout_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product page, its views, and how many of its viewers went on to the cart and then
    to the checkout, whatever lay between.

    A viewer checked out if a cart that they opened after the product has a checkout after
    it. So per user the last cart before the last checkout decides, and no user's visits
    need to be sorted.
    """
    place = F.struct("ts", "visit_id", "pos").alias("place")
    opened = (read_table(spark, data_dir, "page_visits", ["visit_id", "user_name", "url", "ts"])
              .where(F.col("user_name").isNotNull() & F.col("url").isNotNull())
              .select("user_name", "ts", "visit_id", F.posexplode(F.split("url", "#", -1)).alias("pos", "path"))
              .select("user_name", "path", place))
    last_checkout = (opened.where(F.col("path") == "./checkout").groupBy("user_name")
                     .agg(F.max("place").alias("checkout")))
    carts = (opened.where(F.col("path") == "./cart").join(last_checkout, "user_name", "left").groupBy("user_name")
             .agg(F.max("place").alias("cart"),
                  F.max(F.when(F.col("place") < F.col("checkout"), F.col("place"))).alias("paid_cart")))
    viewers = (opened.where(F.col("path").startswith("./prod?id=")).groupBy("user_name", "path")
               .agg(F.count("*").alias("views"), F.min("place").alias("first")))
    return (viewers.join(carts, "user_name", "left").groupBy(F.col("path").alias("product"))
            .agg(F.sum("views").alias("views"), F.count("*").alias("viewers"),
                 F.count_if(F.col("cart") > F.col("first")).alias("carted"),
                 F.count_if(F.col("paid_cart") > F.col("first")).alias("checked_out")))


def symbol_hour_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening, highest, lowest and closing price per symbol and hour, from the symbol's first
    hour with a price to its last. Hours without one repeat the close before them."""
    hour = 3600
    at = F.struct("rowtime", "tick_id")
    hours = (read_table(spark, data_dir, "ticks", ["tick_id", "symbol", "price", "rowtime"])
             .where(F.col("price").isNotNull())
             .groupBy("symbol", F.floor(F.unix_seconds("rowtime") / hour).alias("h"))
             .agg(F.min_by("price", at).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
                  F.max_by("price", at).alias("close"), F.count("*").alias("n")))
    following = F.expr("lead(h, 1, h + 1) OVER (PARTITION BY symbol ORDER BY h)")
    filled = hours.withColumn("end", following).select("*", F.explode(F.sequence("h", F.col("end") - 1)).alias("now"))
    traded = F.col("now") == F.col("h")
    return filled.select(
        "symbol", F.timestamp_seconds(F.col("now") * hour).alias("w_start"),
        *[F.when(traded, F.col(c)).otherwise(F.col("close")).alias(c) for c in ("open", "high", "low")],
        "close", F.when(traded, F.col("n")).otherwise(0).alias("n"))


def topic_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and hour, the records, the copies delivered again, and the records without a
    value or with one that can't be decoded. Only flags are shuffled, not the values."""
    messages = read_table(spark, data_dir, "topic_messages",
                          ["topic", "msg_partition", "msg_offset", "msg_value", "msg_ts"])
    records = (messages.select(*topics.RECORD_ID, F.date_trunc("hour", "msg_ts").alias("w_start"),
                               F.col("msg_value").isNull().alias("empty"), topics.decodable().alias("decodable"))
               .groupBy(*topics.RECORD_ID)
               .agg(F.min("w_start").alias("w_start"), F.count("*").alias("n"), F.bool_and("empty").alias("empty"),
                    F.bool_or("decodable").alias("decodable")))
    return records.groupBy("topic", "w_start").agg(
        F.count("*").alias("records"), F.sum(F.col("n") - 1).alias("redelivered"),
        F.count_if("empty").alias("no_value"), F.count_if(~F.col("empty") & ~F.col("decodable")).alias("undecodable"))


AREA_FLOW_DAILY_SQL = """
WITH r AS (
  SELECT imsi, event_ts, trim(lac) AS area,
    lag(trim(lac)) OVER w AS from_area, lag(event_ts) OVER w AS before
  FROM cell_reports WHERE imsi IS NOT NULL AND event_ts >= ingest_ts - INTERVAL 1 DAY
  WINDOW w AS (PARTITION BY imsi ORDER BY event_ts, report_id))
SELECT CAST(event_ts AS DATE) AS day, from_area, area AS to_area, count(*) AS moves,
  count(DISTINCT imsi) AS subscribers, min((epoch_us(event_ts) - epoch_us(before)) // 1000) AS fastest_ms
FROM r WHERE from_area <> area GROUP BY ALL"""

PRODUCT_CHECKOUT_FUNNEL_SQL = """
WITH s AS (
  SELECT user_name, ts, visit_id, string_split(url, '#') AS paths FROM page_visits
  WHERE user_name IS NOT NULL AND url IS NOT NULL),
e AS (
  SELECT user_name, ts, visit_id, unnest(paths) AS path, generate_subscripts(paths, 1) AS pos FROM s),
o AS (
  SELECT user_name, path, row_number() OVER (PARTITION BY user_name ORDER BY ts, visit_id, pos) AS place FROM e),
v AS (
  SELECT user_name, path, count(*) AS views, min(place) AS first FROM o
  WHERE starts_with(path, './prod?id=') GROUP BY ALL),
c AS (
  SELECT v.user_name, v.path, v.views, min(o.place) AS cart
  FROM v LEFT JOIN o ON o.user_name = v.user_name AND o.path = './cart' AND o.place > v.first GROUP BY ALL),
k AS (
  SELECT c.user_name, c.path, c.views, c.cart, min(o.place) AS checkout
  FROM c LEFT JOIN o ON o.user_name = c.user_name AND o.path = './checkout' AND o.place > c.cart GROUP BY ALL)
SELECT path AS product, CAST(sum(views) AS BIGINT) AS views, count(*) AS viewers, count(cart) AS carted,
  count(checkout) AS checked_out
FROM k GROUP BY path"""

SYMBOL_HOUR_CANDLES_SQL = """
WITH t AS (SELECT *, epoch_us(rowtime) // 3600000000 AS h FROM ticks WHERE price IS NOT NULL),
a AS (
  SELECT symbol, h, first(price ORDER BY rowtime, tick_id) AS open, max(price) AS high, min(price) AS low,
    last(price ORDER BY rowtime, tick_id) AS close, count(*) AS n
  FROM t GROUP BY symbol, h),
g AS (SELECT symbol, unnest(range(min(h), max(h) + 1)) AS h FROM a GROUP BY symbol)
SELECT g.symbol, make_timestamp(g.h * 3600000000) AS w_start,
  CASE WHEN a.h = g.h THEN open ELSE close END AS open, CASE WHEN a.h = g.h THEN high ELSE close END AS high,
  CASE WHEN a.h = g.h THEN low ELSE close END AS low, close, CASE WHEN a.h = g.h THEN n ELSE 0 END AS n
FROM g ASOF JOIN a ON g.symbol = a.symbol AND g.h >= a.h"""
