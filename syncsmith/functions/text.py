"""Text cleansing, masking and excerpt helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from syncsmith.functions.common import trim_ws

REDACTED = "***REDACTED***"


def strip_nul(c: Column) -> Column:
    """Delete every U+0000; nothing else changes."""
    return F.replace(c, F.lit("\x00"), F.lit(""))


def decode_utf8(c: Column) -> Column:
    """Bytes to text, each maximal invalid UTF-8 sequence replaced by U+FFFD."""
    return F.make_valid_utf8(c.cast("string"))


def truncate_chars(c: Column, limit: int) -> Column:
    """Keep the first ``limit`` code points of longer strings."""
    return F.when(F.length(c) > limit, F.substring(c, 1, limit)).otherwise(c)


def mask_secret(c: Column) -> Column:
    """'(empty)' for NULL or '', all '*' up to 6 characters, else first 3 + '...' + last 2."""
    n = F.length(c)
    return (
        F.when(c.isNull() | (n == 0), F.lit("(empty)"))
        .when(n <= 6, F.repeat(F.lit("*"), n))
        .otherwise(F.concat(F.left(c, F.lit(3)), F.lit("..."), F.right(c, F.lit(2))))
    )


def preview(c: Column, n: int = 8) -> Column:
    """First ``n`` characters then '...'; NULL reads as ''."""
    return F.concat(F.substring(F.coalesce(c, F.lit("")), 1, n), F.lit("..."))


def redact(text: Column, secrets: Column) -> Column:
    """Replace each non-empty secret of an array column, literally and in list order."""
    return F.aggregate(
        F.coalesce(secrets, F.array().cast("array<string>")),
        text,
        lambda acc, s: F.when(s.isNull() | (s == ""), acc).otherwise(
            F.replace(acc, s, F.lit(REDACTED))
        ),
    )


def _lines(c: Column) -> Column:
    return F.split(trim_ws(c), r"\r\n|\r|\n")


def tail_excerpt(c: Column, n: int = 4) -> tuple[Column, Column]:
    """(line_count, excerpt) of the last ``n`` non-blank lines of a trimmed text, each trimmed."""
    kept = F.filter(_lines(c), lambda ln: trim_ws(ln) != "")
    size = F.size(kept)
    start = F.greatest(size - (n - 1), F.lit(1))
    last = F.slice(kept, start, F.lit(n))
    excerpt = F.when(size == 0, F.lit("")).otherwise(
        F.array_join(F.transform(last, trim_ws), "\n")
    )
    return size.cast("int"), excerpt


def head_excerpt(c: Column, n: int = 3) -> tuple[Column, Column]:
    """(line_count, excerpt) of the first ``n`` lines of a trimmed text, as they are."""
    lines = _lines(c)
    return F.size(lines).cast("int"), F.array_join(F.slice(lines, 1, n), "\n")
