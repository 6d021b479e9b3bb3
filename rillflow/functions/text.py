"""Text column expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_keep_empty(column: Column | str, sep: str) -> Column:
    """All tokens of ``column`` split on the literal ``sep``, empty ones included."""
    return F.split(_col(column), re.escape(sep), -1)


def split_drop_trailing(column: Column | str, sep: str) -> Column:
    """Tokens as a JVM ``String.split`` gives them: trailing empty tokens are dropped.

    ``''`` gives one empty token, a text of separators only gives none, inner empty
    tokens stay and a null text gives null.
    """
    text = _col(column)
    stripped = F.regexp_replace(text, f"(?:{re.escape(sep)})+$", "")
    return F.when(text == "", F.array(F.lit(""))) \
        .when(stripped == "", F.array().cast("array<string>")) \
        .otherwise(F.split(stripped, re.escape(sep), -1))


def trim_spaces(column: Column | str) -> Column:
    """Remove spaces at both ends (other blanks stay)."""
    return F.btrim(_col(column), F.lit(" "))


def code_points(column: Column | str) -> Column:
    """Length in Unicode code points."""
    return F.char_length(_col(column))


def before_first(column: Column | str, sep: str) -> Column:
    """Text before the first ``sep``; the whole text when there is none."""
    return F.substring_index(_col(column), sep, 1)
