"""Time formatting and parsing for epoch milliseconds and text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Hours of one or two digits, as a JVM 'H' pattern reads them.
LOOSE_HOUR_FORMAT = "yyyy-MM-dd H:mm:ss"
LOOSE_HOUR_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}$"
# Month, day and hour of one or two digits.
LOOSE_DATE_FORMAT = "yyyy-M-d H:mm:ss"
LOOSE_DATE_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_millis(millis: Column | str, zone: str = "UTC",
                  fmt: str = SECOND_FORMAT) -> Column:
    """Epoch milliseconds as local time text in ``zone``; sub-second digits are dropped."""
    ts = F.timestamp_millis(_col(millis))
    return F.date_format(F.from_utc_timestamp(ts, zone), fmt)


def parse_local(text: Column | str, fmt: str, shape: str) -> Column:
    """Local time text to a timestamp (UTC wall clock), null unless it fits ``shape``."""
    t = _col(text)
    return F.try_to_timestamp(F.when(t.rlike(shape), t), F.lit(fmt))


def parse_millis(text: Column | str, zone: str = "UTC", fmt: str = LOOSE_HOUR_FORMAT,
                 shape: str = LOOSE_HOUR_SHAPE) -> Column:
    """Local time text in ``zone`` to epoch milliseconds; null when it does not parse."""
    local = parse_local(text, fmt, shape)
    return F.unix_millis(F.to_utc_timestamp(local, zone))
