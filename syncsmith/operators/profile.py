"""Data-quality measurements of raw extracts and feeds, each one pass over a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from syncsmith.functions.common import seconds_between
from syncsmith.functions.dates import is_date_like, placeholder_date


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: rows, nulls, empties, values holding U+0000, placeholder dates and
    invalid UTF-8 bytes. All measures of all columns are one aggregate (one scan, one row), then
    unpivoted."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(df.schema.fields):
        c = _q(f.name)
        is_str = isinstance(f.dataType, T.StringType)
        is_bin = isinstance(f.dataType, T.BinaryType)
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        aggs.append((F.count_if(c == "") if is_str else F.lit(0).cast("bigint")).alias(f"e{i}"))
        if is_str or is_bin:
            aggs.append(F.count_if(F.contains(c.cast("string"), F.lit("\x00"))).alias(f"z{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"z{i}"))
        if is_str and is_date_like(f.name):
            aggs.append(F.count_if(F.coalesce(placeholder_date(c), F.lit(False))).alias(f"d{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"d{i}"))
        if is_bin:
            aggs.append(F.count_if(~F.is_valid_utf8(c.cast("string"))).alias(f"u{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"u{i}"))
    wide = df.agg(*aggs)
    per_col = F.array(*[
        F.struct(
            F.lit(f.name).alias("column_name"), F.col(f"n{i}").cast("bigint").alias("nulls"),
            F.col(f"e{i}").cast("bigint").alias("empties"), F.col(f"z{i}").cast("bigint").alias("with_nul"),
            F.col(f"d{i}").cast("bigint").alias("bad_dates"), F.col(f"u{i}").cast("bigint").alias("bad_utf8"),
        )
        for i, f in enumerate(df.schema.fields)
    ])
    return wide.select(F.col("__rows").alias("rows"), F.inline(per_col)).select(
        F.lit(table_name).alias("table_name"), "column_name", "rows", "nulls", "empties", "with_nul",
        "bad_dates", "bad_utf8",
    )


def extract_cursor_floor(df: DataFrame) -> DataFrame:
    """Per (idAgency, extracted_at): the largest cursor (updated_at) of strictly earlier extracts
    of the same agency, i.e. the watermark a cursor-based load holds when that extract arrives.

    Rows are first reduced to one per extract, so the running maximum is a window over extracts,
    not rows: an agency holding a third of all rows still has only one row per extract here.
    """
    per = df.groupBy("idAgency", "extracted_at").agg(F.max("updated_at").alias("__extract_max"))
    w = Window.partitionBy("idAgency").orderBy("extracted_at").rowsBetween(Window.unboundedPreceding, -1)
    return per.withColumn("cursor_floor", F.max("__extract_max").over(w)).drop("__extract_max")


def late_rows(df: DataFrame, table_name: str) -> DataFrame:
    """Per agency: rows, rows a cursor would skip (late), rows without a cursor, largest lag."""
    floors = extract_cursor_floor(df)
    j = df.select("idAgency", "extracted_at", "updated_at").join(floors, ["idAgency", "extracted_at"])
    late = F.col("updated_at").isNotNull() & (F.col("updated_at") <= F.col("cursor_floor"))
    return j.groupBy("idAgency").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_rows"),
        F.count_if(F.col("updated_at").isNull()).alias("null_cursor_rows"),
        F.max(F.when(late, seconds_between(F.col("updated_at"), F.col("cursor_floor")))).cast("bigint").alias("max_lag_seconds"),
    ).select(F.lit(table_name).alias("table_name"), "idAgency", "rows", "late_rows", "null_cursor_rows", "max_lag_seconds")


def redelivery(df: DataFrame, identity: str, table_name: str) -> DataFrame:
    """rows, distinct identities, redelivered copies and identities whose copies differ.

    Whole rows are grouped once (NULL equal to NULL) with their copy count, then per identity:
    two partial aggregations, no join.
    """
    versions = df.groupBy(*[_q(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("__copies"))
    per_id = versions.groupBy(_q(identity)).agg(
        F.sum("__copies").alias("__rows"), F.count(F.lit(1)).alias("__versions")
    )
    r = per_id.agg(
        F.sum("__rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("__versions") > 1).alias("conflicting"),
    )
    return r.select(
        F.lit(table_name).alias("table_name"), F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        "distinct_rows", (F.coalesce("rows", F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("redelivered"),
        "conflicting",
    )
