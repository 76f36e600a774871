"""Run-log and request-log analytics.

Both logs are rolled up per token before anything joins them, so counts never multiply and a hot
token is reduced map-side (partial aggregation) before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from syncsmith.functions.common import ntz
from syncsmith.functions.text import head_excerpt, preview, tail_excerpt


def hour_before(as_of: str | datetime) -> Column:
    return F.timestamp_add("HOUR", F.lit(-1), ntz(as_of))


def request_rollup(activity: DataFrame, as_of: str | datetime) -> DataFrame:
    err = F.col("status_code") >= 400
    return activity.groupBy("token").agg(
        F.max("created_at").alias("last_seen"),
        F.count(F.lit(1)).alias("requests_total"),
        F.count_if(err).alias("http_errors_total"),
        F.count_if(err & (F.col("created_at") >= hour_before(as_of))).alias("http_errors_1h"),
    )


def execution_rollup(events: DataFrame, as_of: str | datetime) -> DataFrame:
    """Per token run totals; ``events`` must already hold one row per id."""
    err = F.col("event_type") == "error"
    return events.groupBy("token").agg(
        F.count(F.lit(1)).alias("executions_total"),
        F.count_if(err).alias("exec_errors_total"),
        F.count_if(err & (F.col("is_acknowledged") == 0)).alias("exec_errors_pending"),
        F.count_if(err & (F.col("created_at") >= hour_before(as_of))).alias("exec_errors_1h"),
        F.max("created_at").alias("last_execution"),
    )


def client_health(
    companies: DataFrame, groups: DataFrame, requests: DataFrame, runs: DataFrame
) -> DataFrame:
    """One row per company whose group exists, with both rollups matched on its company token."""
    c = companies.alias("c")
    g = groups.alias("g")
    j = (
        c.join(g, F.col("c.group_id") == F.col("g.id"))
        .join(requests.alias("r"), F.col("r.token") == F.col("c.company_token"), "left")
        .join(runs.alias("x"), F.col("x.token") == F.col("c.company_token"), "left")
    )

    def n(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name.split(".")[-1])

    return j.select(
        F.col("g.name").alias("group_name"), F.col("c.name").alias("company_name"),
        F.col("c.id").alias("company_id"), preview(F.col("c.company_token")).alias("token_preview"),
        F.col("c.is_enabled").alias("company_enabled"), F.col("g.is_enabled").alias("group_enabled"),
        F.col("r.last_seen"), n("r.requests_total"), n("r.http_errors_total"), n("r.http_errors_1h"),
        n("x.executions_total"), n("x.exec_errors_total"), n("x.exec_errors_pending"),
        n("x.exec_errors_1h"), F.col("x.last_execution"),
    )


def health_status(health: DataFrame) -> DataFrame:
    """Console status ('activo', 'grupo-off', 'rs-off') and last activity."""
    status = (
        F.when(F.col("company_enabled") & F.col("group_enabled"), "activo")
        .when(~F.col("group_enabled"), "grupo-off")
        .otherwise("rs-off")
    )
    return health.withColumn("status", status).withColumn(
        "last_activity", F.coalesce(F.col("last_execution"), F.col("last_seen"))
    )


def top_newest(df: DataFrame, limit: int) -> DataFrame:
    """The ``limit`` newest rows by created_at then id, ranked from 1.

    Planned as a per-partition top-k merged once (``TakeOrderedAndProject``); the rank window
    runs over at most ``limit`` rows.
    """
    if not 1 <= limit <= 2000:
        raise ValueError("limit must be between 1 and 2000")
    order = [F.col("created_at").desc(), F.col("id").desc()]
    top = df.orderBy(*order).limit(limit)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def recent_events(events: DataFrame, event_type: str | None = "error", only_pending: bool = True, limit: int = 50) -> DataFrame:
    """Newest distinct run events; a type other than 'ok' or 'error' applies no type filter."""
    rows = events
    if event_type in ("ok", "error"):
        rows = rows.where(F.col("event_type") == event_type)
    if only_pending:
        rows = rows.where(F.col("is_acknowledged") == 0)
    top = top_newest(rows, limit)
    return top.select(
        "rank", "id", "created_at", preview(F.col("token")).alias("token_preview"), "company_name",
        "task_name", "event_type", "detail",
    )


def recent_activity(activity: DataFrame, only_errors: bool = True, limit: int = 40) -> DataFrame:
    rows = activity.where(F.col("status_code") >= 400) if only_errors else activity
    top = top_newest(rows, limit)
    who = F.when(F.col("company_name") == "", preview(F.col("token"))).otherwise(F.col("company_name"))
    klass = (
        F.when(F.col("status_code").between(500, 599), "server")
        .when(F.col("status_code").between(400, 499), "client")
        .otherwise("other")
    )
    return top.select(
        "rank", "id", "created_at", who.alias("who"), "endpoint", "status_code", klass.alias("error_class")
    )


def run_error_excerpts(events: DataFrame) -> DataFrame:
    n, text = tail_excerpt(F.col("detail"), 4)
    return events.where(F.col("event_type") == "error").select(
        F.lit("event").alias("source"), "id", n.alias("line_count"), text.alias("excerpt")
    )


def request_error_excerpts(activity: DataFrame) -> DataFrame:
    n, text = head_excerpt(F.col("error_detail"), 3)
    return activity.where(F.col("error_detail").isNotNull()).select(
        F.lit("request").alias("source"), "id", n.alias("line_count"), text.alias("excerpt")
    )


def exact_percentiles(
    df: DataFrame, group_cols: Sequence[str], value: str, quantiles: dict[str, float]
) -> DataFrame:
    """Nearest-rank percentiles (smallest value with at least q of the values at or below it).

    Values are first counted per (group, value) - a histogram whose size is bounded by the number
    of distinct values, not rows - so a hot group never sorts its raw rows in one task.
    """
    hist = df.where(F.col(value).isNotNull()).groupBy(*group_cols, value).agg(F.count(F.lit(1)).alias("__n"))
    w_all = Window.partitionBy(*group_cols)
    w_cum = w_all.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("__cum", F.sum("__n").over(w_cum)).withColumn("__tot", F.sum("__n").over(w_all))
    aggs = [
        F.min(F.when(F.col("__cum") >= F.ceil(F.col("__tot") * F.lit(q)), F.col(value))).alias(name)
        for name, q in quantiles.items()
    ]
    return hist.groupBy(*group_cols).agg(*aggs)
