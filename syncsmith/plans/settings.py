"""The task settings that a loader had when it ran."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from syncsmith.operators.merge import dedupe_last_wins
from syncsmith.plans.tenancy import distinct_events
from syncsmith.sources.tables import read_table

SETTINGS = ["schedule_seconds", "load_table", "extract_sql", "upsert_keys", "active"]


def lists_in_force(snapshots: DataFrame, until) -> DataFrame:
    """(token, day, snapshot_id, taken_at, replaced_at): on which days which fetched task list was the newest.

    A list counts until the next one of its token is fetched, the last one until ``until``; of lists fetched at
    the same time, the one with the largest id counts.
    """
    lists = snapshots.groupBy("token", "taken_at").agg(F.max("snapshot_id").alias("snapshot_id"))
    following = F.lead("taken_at").over(Window.partitionBy("token").orderBy("taken_at"))
    lists = lists.withColumn("replaced_at", following)
    last_day = F.greatest(F.to_date("taken_at"), F.to_date(F.coalesce("replaced_at", F.lit(until))))
    return lists.withColumn("day", F.explode(F.sequence(F.to_date("taken_at"), last_day)))


def settings_at_run(spark: SparkSession, root: str) -> DataFrame:
    """Each run event with the settings of its task in the last task list that its token had fetched before.

    ``listed`` tells whether that list has the task; it is NULL when nothing had been fetched yet. Runs meet lists by
    token and day, so a busy token's runs are spread over many tasks and never sorted together.
    """
    events = distinct_events(spark, root).select(F.col("id").alias("event_id"), "token", "config_id", "created_at", F.to_date("created_at").alias("day"))
    snapshots = read_table(spark, root, "config_snapshots")
    newest = events.agg(F.max("created_at")).first()[0]
    lists = lists_in_force(snapshots, newest).alias("l")
    met = (
        (events["token"] == F.col("l.token")) & (events["day"] == F.col("l.day")) & (F.col("l.taken_at") <= events["created_at"])
        & (F.col("l.replaced_at").isNull() | (events["created_at"] < F.col("l.replaced_at")))
    )
    runs = events.join(lists, met, "left").select("event_id", events["token"], "config_id", "snapshot_id", "taken_at")
    tasks = dedupe_last_wins(snapshots, ["token", "taken_at", "snapshot_id", "id"], ()).withColumnRenamed("id", "config_id").withColumn("held", F.lit(True))
    found = runs.join(tasks, ["token", "taken_at", "snapshot_id", "config_id"], "left")
    listed = F.when(F.col("snapshot_id").isNotNull(), F.coalesce("held", F.lit(False)))
    return found.select("event_id", "snapshot_id", "taken_at", listed.alias("listed"), *SETTINGS)


# Reference SQL (DuckDB) stating what the job above returns, used by the tests.

SETTINGS_AT_RUN_SQL = """
WITH e AS (SELECT DISTINCT id, token, config_id, created_at FROM client_events),
s AS (SELECT DISTINCT * FROM config_snapshots),
l AS (SELECT e.id, s.snapshot_id, s.taken_at FROM e JOIN (SELECT DISTINCT token, taken_at, snapshot_id FROM s) s
      ON s.token = e.token AND s.taken_at <= e.created_at
      QUALIFY row_number() OVER (PARTITION BY e.id ORDER BY s.taken_at DESC, s.snapshot_id DESC) = 1)
SELECT e.id AS event_id, l.snapshot_id, l.taken_at, CASE WHEN l.snapshot_id IS NOT NULL THEN s.id IS NOT NULL END AS listed,
       s.schedule_seconds, s.load_table, s.extract_sql, s.upsert_keys, s.active
FROM e LEFT JOIN l ON l.id = e.id
LEFT JOIN s ON s.token = e.token AND s.taken_at = l.taken_at AND s.snapshot_id = l.snapshot_id AND s.id = e.config_id
"""
