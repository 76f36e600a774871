"""Date-like text columns and watermark literals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from syncsmith.functions.common import trim_ws

DEFAULT_WATERMARK = "1900-01-01 00:00:00"


def is_date_like(name: str) -> bool:
    """Column names that usually hold a date: 'date', 'timestamp' or a trailing '_at'."""
    n = name.lower()
    if "timestamp_hex" in n:
        return False
    return "date" in n or "timestamp" in n or n.endswith("_at")


def placeholder_date(c: Column) -> Column:
    """True for text that cannot be a real date: blank, a 0000-00-00 prefix, or a
    'yyyy-mm-dd' prefix that is no calendar date of years 0001-9999. NULL gives NULL."""
    s = trim_ws(c)
    head = F.substring(s, 1, 10)
    shaped = (F.length(s) >= 10) & (F.substring(s, 5, 1) == "-") & (F.substring(s, 8, 1) == "-")
    real = (
        head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
        & (F.substring(head, 1, 4) != "0000")
        & F.try_to_date(head, "yyyy-MM-dd").isNotNull()
    )
    return (s == "") | s.startswith("0000-00-00") | (shaped & ~F.coalesce(real, F.lit(False)))


def sanitize_date(c: Column) -> Column:
    """NULL for placeholder or impossible dates, otherwise the value untouched (untrimmed)."""
    return F.when(F.coalesce(placeholder_date(c), F.lit(False)), F.lit(None).cast("string")).otherwise(c)


# ISO-8601 date, optional time after any one separator, optional fraction and offset.
_ISO_RE = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"(?:.([0-9]{2})(?::([0-9]{2})(?::([0-9]{2})(?:[.,]([0-9]+))?)?)?)?"
    r"(Z|[+-][0-9]{2}(?::?[0-9]{2})?)?$"
)


def watermark_literal(c: Column) -> Column:
    """Render watermark text as 'yyyy-MM-dd HH:mm:ss.SSS' in UTC.

    NULL or blank gives '1900-01-01 00:00:00'; a parseable ISO date or date-time (optional
    offset or Z) is converted to UTC with the fraction cut to milliseconds; other text comes back
    trimmed.
    """
    s = trim_ws(c)

    def part(i: int) -> Column:
        return F.regexp_extract(s, _ISO_RE, i)

    def num(i: int, default: str = "0") -> Column:
        p = part(i)
        return F.when(p == "", F.lit(default)).otherwise(p).cast("int")

    frac = F.rpad(F.substring(part(7), 1, 6), 6, "0")
    micros = num(6).cast("long") * 1000000 + frac.cast("long")
    seconds = (micros.cast("decimal(14,0)") / F.lit(1000000)).cast("decimal(8,6)")
    local = F.try_make_timestamp_ntz(num(1), num(2), num(3), num(4), num(5), seconds)
    off = part(8)
    sign = F.when(off.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    off_digits = F.regexp_replace(off, r"[^0-9]", "")
    off_minutes = F.when((off == "") | (off == "Z"), F.lit(0)).otherwise(
        sign
        * (
            F.substring(off_digits, 1, 2).cast("int") * 60
            + F.coalesce(F.nullif(F.substring(off_digits, 3, 2), F.lit("")).cast("int"), F.lit(0))
        )
    )
    utc = F.timestamp_add("MINUTE", -off_minutes, local)
    parsed = F.when(s.rlike(_ISO_RE), F.date_format(utc, "yyyy-MM-dd HH:mm:ss.SSS"))
    return (
        F.when(c.isNull() | (s == ""), F.lit(DEFAULT_WATERMARK))
        .when(parsed.isNotNull(), parsed)
        .otherwise(s)
    )
