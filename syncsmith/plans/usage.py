"""Distinct clients over longer periods, from stored daily summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from syncsmith.session import new_run_dir
from syncsmith.sources.tables import read_table
from syncsmith.sources.warehouse import publish

SKETCH_BITS = 12  # relative standard error of a count: 1.04 / sqrt(2 ** bits), so 1.6 %


def daily_clients(activity: DataFrame) -> DataFrame:
    """(token, day, requests, clients) with a sketch of each day's client addresses, which can be merged with others."""
    return activity.groupBy("token", F.to_date("created_at").alias("day")).agg(
        F.count("*").alias("requests"), F.hll_sketch_agg("client_ip", SKETCH_BITS).alias("clients")
    )


def clients_over(summaries: DataFrame, days: int) -> tuple:
    """Requests and distinct clients of the ``days`` calendar days that end with each row's day, as columns."""
    period = Window.partitionBy("token").orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)
    return F.sum("requests").over(period), F.hll_sketch_estimate(F.hll_union_agg("clients").over(period))


def rolling_distinct_clients(spark: SparkSession, root: str) -> DataFrame:
    """Per company token and day, requests and approximate distinct clients of the last 7 and 30 days.

    The log is read once, for the daily summaries; everything else comes from these. A token has one short row a day.
    """
    companies = read_table(spark, root, "company").select(F.col("company_token").alias("token")).distinct()
    daily = daily_clients(read_table(spark, root, "activity_log")).join(companies, "token", "left_semi")
    summaries = publish(daily, f"{new_run_dir(spark, 'clients')}/daily")
    (week, week_clients), (month, month_clients) = clients_over(summaries, 7), clients_over(summaries, 30)
    return summaries.select(
        "token", "day", week.alias("requests_7d"), month.alias("requests_30d"), week_clients.alias("clients_7d"), month_clients.alias("clients_30d")
    )


# The same with exact counts (DuckDB), used by the tests.

EXACT_ROLLING_CLIENTS_SQL = """
WITH a AS (SELECT token, created_at::DATE AS day, client_ip FROM activity_log WHERE token IN (SELECT company_token FROM company)),
d AS (SELECT DISTINCT token, day FROM a)
SELECT d.token, d.day, count(*) FILTER (WHERE a.day > d.day - 7) AS requests_7d, count(*) AS requests_30d,
       count(DISTINCT a.client_ip) FILTER (WHERE a.day > d.day - 7) AS clients_7d, count(DISTINCT a.client_ip) AS clients_30d
FROM d JOIN a ON a.token = d.token AND a.day BETWEEN d.day - 29 AND d.day GROUP BY ALL
"""
