"""Broker messages: copies, text, decoding to typed rows, and quarantine.

A topic dump holds one row per delivered record: ``topic, msg_partition, msg_offset,
msg_key, msg_value, msg_ts``. A record is identified by ``(topic, msg_partition,
msg_offset)``; a redelivered copy is an identical row and counts once.

Each decoder returns every record of its topic with the typed fields plus a boolean
``valid``; ``split_valid`` then separates the table rows from the quarantine. Decoding is
pure column work (``split``, regular expressions, ``try_cast``), so it runs inside
whole-stage code generation and behaves the same on a bounded read and on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_ID = ["topic", "msg_partition", "msg_offset"]

MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("msg_value", T.BinaryType()),
    T.StructField("msg_ts", T.TimestampType()),
])

# Topic names of the message-stream workload.
READINGS_TOPIC = "sensor-readings"
WORDS_TOPIC = "word-events"
SIGNALS_TOPIC = "cell-signals"
TICKER_TOPIC = "ticker"

# A decimal integer with an optional minus sign and no blanks.
SIGNED_DIGITS = r"^-?[0-9]+\z"
# Java's Integer.parseInt / Long.parseLong accept one leading sign of either kind.
JAVA_DIGITS = r"^[+-]?[0-9]+\z"
# A 'yyyy-MM-dd HH:mm:ss' timestamp, optionally wrapped in double quotes.
QUOTED_SECOND_TS = r'^"?([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})"?\z'
PLAIN_SECOND_TS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
SECOND_TS_FORMAT = "yyyy-MM-dd HH:mm:ss"


def topic_records(messages: DataFrame, topic: str) -> DataFrame:
    """Records of one topic with redelivered copies counted once.

    The topic filter is pushed to the scan. Copies are identical rows, so keeping any one
    of them is exact; the de-duplication shuffles on the record id, which is unique apart
    from copies and therefore never skewed.
    """
    return messages.where(F.col("topic") == F.lit(topic)).dropDuplicates(RECORD_ID)


def message_text(value: Column | str = "msg_value") -> Column:
    """The value as text, or null when it is null or not valid UTF-8."""
    text = (F.col(value) if isinstance(value, str) else value).cast("string")
    return F.when(F.is_valid_utf8(text), text)


def _int_field(field: Column, pattern: str, type_name: str) -> Column:
    return F.when(field.rlike(pattern), field.try_cast(type_name))


def _strict_second_ts(field: Column, quoted: bool) -> Column:
    if quoted:
        inner = F.when(
            field.rlike(r'^"[^"]*"$') | ~field.contains('"'),
            F.regexp_extract(field, QUOTED_SECOND_TS, 1),
        )
    else:
        inner = F.when(field.rlike(PLAIN_SECOND_TS), field)
    inner = F.when(inner != "", inner)
    return F.try_to_timestamp(inner, F.lit(SECOND_TS_FORMAT))


def decode_readings(records: DataFrame) -> DataFrame:
    """``k,v,"yyyy-MM-dd HH:mm:ss"``: exactly three fields, k and v INT, quotes optional."""
    text = message_text()
    parts = F.split(text, ",", -1)
    out = records.withColumns({
        "_n": F.size(parts),
        "k": _int_field(F.get(parts, F.lit(0)), SIGNED_DIGITS, "int"),
        "v": _int_field(F.get(parts, F.lit(1)), SIGNED_DIGITS, "int"),
        "row_time": _strict_second_ts(F.get(parts, F.lit(2)), quoted=True),
    })
    valid = (F.col("_n") == 3) & F.col("k").isNotNull() & F.col("v").isNotNull() \
        & F.col("row_time").isNotNull()
    return _finish(out, valid, ["k", "v", "row_time"])


def decode_words(records: DataFrame) -> DataFrame:
    """``word,frequency,epoch_ms`` decoded by position; fields after the third are ignored."""
    text = message_text()
    parts = F.split(text, ",", -1)
    out = records.withColumns({
        "_n": F.when(text.isNotNull(), F.size(parts)),
        "word": F.get(parts, F.lit(0)),
        "frequency": _int_field(F.get(parts, F.lit(1)), JAVA_DIGITS, "int"),
        "ts_ms": _int_field(F.get(parts, F.lit(2)), JAVA_DIGITS, "bigint"),
    })
    valid = (F.col("_n") >= 3) & F.col("frequency").isNotNull() & F.col("ts_ms").isNotNull()
    return _finish(out, valid, ["word", "frequency", "ts_ms"])


def decode_signals(records: DataFrame) -> DataFrame:
    """``imsi,lac,cell``: exactly three fields, kept as text without trimming."""
    text = message_text()
    parts = F.split(text, ",", -1)
    out = records.withColumns({
        "_n": F.when(text.isNotNull(), F.size(parts)),
        "imsi": F.get(parts, F.lit(0)),
        "lac": F.get(parts, F.lit(1)),
        "cell": F.get(parts, F.lit(2)),
    })
    return _finish(out, F.col("_n") == 3, ["imsi", "lac", "cell"])


def decode_ticker(records: DataFrame) -> DataFrame:
    """``symbol,tax,price,yyyy-MM-dd HH:mm:ss``: exactly four fields, price BIGINT."""
    text = message_text()
    parts = F.split(text, ",", -1)
    out = records.withColumns({
        "_n": F.when(text.isNotNull(), F.size(parts)),
        "symbol": F.get(parts, F.lit(0)),
        "tax": F.get(parts, F.lit(1)),
        "price": _int_field(F.get(parts, F.lit(2)), SIGNED_DIGITS, "bigint"),
        "rowtime": _strict_second_ts(F.get(parts, F.lit(3)), quoted=False),
    })
    valid = (F.col("_n") == 4) & F.col("price").isNotNull() & F.col("rowtime").isNotNull()
    return _finish(out, valid, ["symbol", "tax", "price", "rowtime"])


def decodable() -> Column:
    """Whether a record's value is text with the fields of its topic; in other topics, whether
    it is text. Numbers have no plus sign here, which the word decoder lets through."""
    text = message_text()
    parts = F.split(text, ",", -1)

    def number(place: int, type_name: str) -> Column:
        return _int_field(F.get(parts, F.lit(place)), SIGNED_DIGITS, type_name).isNotNull()

    def time(place: int, quoted: bool) -> Column:
        return _strict_second_ts(F.get(parts, F.lit(place)), quoted).isNotNull()

    topic, fields = F.col("topic"), F.size(parts)
    fits = (F.when(text.isNull(), False)
            .when(topic == READINGS_TOPIC, (fields == 3) & number(0, "int") & number(1, "int") & time(2, True))
            .when(topic == WORDS_TOPIC, (fields >= 3) & number(1, "int") & number(2, "bigint"))
            .when(topic == SIGNALS_TOPIC, fields == 3)
            .when(topic == TICKER_TOPIC, (fields == 4) & number(2, "bigint") & time(3, False))
            .otherwise(True))
    return F.coalesce(fits, F.lit(False))


def _finish(out: DataFrame, valid: Column, fields: list[str]) -> DataFrame:
    valid = F.coalesce(valid, F.lit(False))
    out = out.withColumn("valid", valid)
    # Typed fields are only meaningful on valid rows; blank them elsewhere.
    out = out.withColumns({f: F.when(F.col("valid"), F.col(f)) for f in fields})
    return out.drop("_n")


def split_valid(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantine rows with their record id and raw bytes)."""
    good = decoded.where(F.col("valid")).drop("valid")
    bad = decoded.where(~F.col("valid")).select(
        "topic", "msg_partition", "msg_offset", "msg_key", "msg_value", "msg_ts")
    return good, bad


def readings(messages: DataFrame) -> DataFrame:
    """Valid sensor readings: record id, producer time and ``k, v, row_time``."""
    good, _ = split_valid(decode_readings(topic_records(messages, READINGS_TOPIC)))
    return good.select("msg_partition", "msg_offset", "msg_ts", "k", "v", "row_time")


def words(messages: DataFrame) -> DataFrame:
    """Accepted word events: record id and ``word, frequency, ts_ms``."""
    good, _ = split_valid(decode_words(topic_records(messages, WORDS_TOPIC)))
    return good.select("msg_partition", "msg_offset", "msg_ts", "word", "frequency", "ts_ms")


def signals(messages: DataFrame) -> DataFrame:
    """Valid cell signals: record id, producer time and ``imsi, lac, cell``."""
    good, _ = split_valid(decode_signals(topic_records(messages, SIGNALS_TOPIC)))
    return good.select("msg_partition", "msg_offset", "msg_ts", "imsi", "lac", "cell")


def ticker(messages: DataFrame) -> DataFrame:
    """Valid ticker rows: record id and ``symbol, tax, price, rowtime``."""
    good, _ = split_valid(decode_ticker(topic_records(messages, TICKER_TOPIC)))
    return good.select("msg_partition", "msg_offset", "msg_ts", "symbol", "tax", "price",
                       "rowtime")


def csv_encode(columns: list, sep: str = ",", quote: str | None = None,
               terminator: str = "") -> Column:
    """Encode fields as one message text: ``sep``-separated, each field optionally wrapped
    in ``quote`` (an inner quote is doubled), ending with ``terminator``. Nulls become
    empty fields."""
    fields = []
    for c in columns:
        text = F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(""))
        if quote:
            text = F.concat(F.lit(quote), F.replace(text, F.lit(quote), F.lit(quote * 2)),
                            F.lit(quote))
        fields.append(text)
    return F.concat(F.concat_ws(sep, *fields), F.lit(terminator))


def keyed_messages(df: DataFrame, key: str, columns: list[str] | None = None,
                   sep: str = ",") -> DataFrame:
    """Broker-shaped rows: ``key`` is the key field as text, ``value`` the whole row."""
    cols = columns or df.columns
    return df.select(F.col(key).cast("string").alias("key"),
                     csv_encode(cols, sep).alias("value"))
