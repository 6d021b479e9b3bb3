"""Integer arithmetic with JVM semantics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def truncating_div(numerator: Column | str, denominator: Column | str) -> Column:
    """Integer quotient truncated toward zero (Java's ``/``); null on a zero divisor.

    Spark's ``div`` on integral operands truncates toward zero.
    """
    den = _col(denominator)
    return F.when(den != 0, F.call_function("div", _col(numerator).cast("bigint"),
                                            den.cast("bigint")))


def truncating_avg(total: Column | str, count: Column | str) -> Column:
    """Mean that keeps the integer type: ``total div count``, null when count is 0."""
    return F.when(_col(count) > 0, truncating_div(total, count))


def java_mod(a: Column | str, b: Column | str) -> Column:
    """Remainder with the sign of the dividend (Java's ``%``); null on a zero divisor."""
    return F.when(_col(b) != 0, _col(a) % _col(b))
