"""Small expressions shared by many jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space when trimming: Java's Unicode white space class plus the
# four information separators that Python's str.strip() also removes.
WS_CLASS = r"[\s\x{1C}-\x{1F}]"
_TRIM_RE = rf"(?U)^{WS_CLASS}+|{WS_CLASS}+$"


def ntz(value: str | datetime) -> Column:
    """A TIMESTAMP_NTZ literal, independent of the session time zone."""
    if isinstance(value, datetime):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")


def trim_ws(c: Column) -> Column:
    """Trim all surrounding white space (Spark's ``trim`` removes spaces only)."""
    return F.regexp_replace(c, _TRIM_RE, "")


def is_blank(c: Column) -> Column:
    return trim_ws(c) == F.lit("")


def all_digits(c: Column) -> Column:
    """True when the text is one or more ASCII digits (an id written as text)."""
    return F.coalesce(c.rlike(r"^[0-9]+\z"), F.lit(False))


def id_from_text(c: Column) -> Column:
    """The bigint named by an all-digit text, else NULL (overflow gives NULL too)."""
    return F.when(all_digits(c), c.try_cast("bigint"))


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("SECOND", start, end)
