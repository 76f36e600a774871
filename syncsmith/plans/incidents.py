"""Incidents: spells in which a task kept failing, and outages: spells in which several tasks of a company did."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from syncsmith.functions.common import all_digits, id_from_text
from syncsmith.sources.tables import read_table


def incidents(runs: DataFrame) -> DataFrame:
    """One row per unbroken series of errors of a task, from its distinct runs (task_id, id, created_at, event_type).

    A series and the success that ends it share the number of successes before them, so one window and one
    aggregation on the same key find them all.
    """
    ok = F.col("event_type") == "ok"
    order = Window.partitionBy("task_id").orderBy("created_at", "id").rowsBetween(Window.unboundedPreceding, -1)
    series = runs.withColumn("series", F.coalesce(F.count_if(ok).over(order), F.lit(0)))
    error = F.when(~ok, F.struct("created_at", "id"))
    found = series.groupBy("task_id", "series").agg(
        F.min(error).alias("first"), F.max(error).alias("last"), F.count_if(~ok).alias("errors"),
        F.min(F.when(ok, F.col("created_at"))).alias("recovered_at"),
    )
    return found.where("errors > 0").select(
        "task_id", F.col("first.id").alias("first_event_id"), F.col("first.created_at").alias("started_at"),
        F.col("last.created_at").alias("last_error_at"), "errors", "recovered_at",
    )


def failure_incidents(spark: SparkSession, root: str) -> DataFrame:
    """When each task began to fail, how often it did, and when it recovered."""
    events = read_table(spark, root, "client_events").where(F.col("event_type").isin("ok", "error") & all_digits(F.col("config_id")))
    runs = events.select(id_from_text(F.col("config_id")).alias("task_id"), "id", "created_at", "event_type").dropDuplicates(["id"])
    tasks = read_table(spark, root, "agency_task").select(F.col("id").alias("task_id"))
    return incidents(runs.join(tasks, "task_id", "left_semi"))


def outages(spells: DataFrame) -> DataFrame:
    """Periods in which at least two tasks of a company were failing, from (company_id, task_id, started_at, recovered_at).

    Starts and recoveries are changes of a running number of failing tasks, so incidents are never paired with each
    other. A task that fails again within an outage counts once: its last recovery came after the outage began.
    """
    task = Window.partitionBy("company_id", "task_id").orderBy("started_at")
    spells = spells.where("recovered_at is null or recovered_at > started_at").withColumn("last_recovery", F.lag("recovered_at").over(task))
    starts = spells.select("company_id", F.col("started_at").alias("at"), F.lit(1).alias("change"), "last_recovery")
    ends = spells.where("recovered_at is not null").select("company_id", "recovered_at", F.lit(-1), F.lit(None))
    until = Window.partitionBy("company_id").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    moment = Window.partitionBy("company_id", "at")
    level = starts.union(ends).withColumn("failing", F.sum("change").over(until))
    level = level.withColumn("before", F.col("failing") - F.sum("change").over(moment))
    begins, goes_on = F.expr("before < 2 and failing >= 2"), F.col("failing") >= 2
    level = level.withColumn("began", F.max(F.when(begins, F.col("at"))).over(until)).where("before >= 2 or failing >= 2")
    joins = goes_on & (F.col("change") == 1) & (F.col("at") > F.col("began")) & F.expr("last_recovery is null or last_recovery <= began")
    return level.groupBy("company_id", F.col("began").alias("started_at")).agg(
        F.min(F.when(~goes_on, F.col("at"))).alias("ended_at"),
        (F.max(F.when(begins, F.col("failing"))) + F.count_if(joins)).alias("tasks"),
        F.max("failing").alias("peak_tasks"),
    )


def shared_outages(spark: SparkSession, root: str) -> DataFrame:
    """When several tasks of one company were failing at once, which points to its source and not to a task."""
    agencies = read_table(spark, root, "agency").select(F.col("id").alias("agency_id"), "company_id")
    tasks = read_table(spark, root, "agency_task").select(F.col("id").alias("task_id"), "agency_id").join(agencies, "agency_id")
    found = outages(failure_incidents(spark, root).join(tasks, "task_id"))
    return found.join(tasks.groupBy("company_id").agg(F.count("*").alias("company_tasks")), "company_id")


# Reference SQL (DuckDB), used by the tests.
FAILURE_INCIDENTS_SQL = """
WITH runs AS (
  SELECT DISTINCT ON (e.id) t.id AS task_id, e.id, e.created_at, e.event_type = 'ok' AS ok
  FROM client_events e JOIN agency_task t ON t.id = TRY_CAST(e.config_id AS BIGINT)
  WHERE e.event_type IN ('ok', 'error') AND regexp_full_match(e.config_id, '[0-9]+')),
marked AS (
  SELECT *, lag(ok, 1, true) OVER w AS after_ok,
         min(CASE WHEN ok THEN created_at END) OVER (PARTITION BY task_id ORDER BY created_at, id
                                                     ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_ok
  FROM runs WINDOW w AS (PARTITION BY task_id ORDER BY created_at, id)),
errors AS (
  SELECT *, sum(after_ok::INT) OVER (PARTITION BY task_id ORDER BY created_at, id) AS spell FROM marked WHERE NOT ok)
SELECT task_id, arg_min(id, (created_at, id)) AS first_event_id, min(created_at) AS started_at, max(created_at) AS last_error_at,
       count(*) AS errors, min(next_ok) AS recovered_at
FROM errors GROUP BY task_id, spell
"""
SHARED_OUTAGES_SQL = f"""
WITH tasks AS (SELECT t.id AS task_id, a.company_id FROM agency_task t JOIN agency a ON a.id = t.agency_id),
spells AS (
  SELECT company_id, task_id, started_at, coalesce(recovered_at, TIMESTAMP 'infinity') AS recovered_at
  FROM ({FAILURE_INCIDENTS_SQL}) JOIN tasks USING (task_id) WHERE recovered_at IS NULL OR recovered_at > started_at),
moments AS (SELECT company_id, started_at AS moment FROM spells UNION SELECT company_id, recovered_at FROM spells),
levels AS (
  SELECT m.company_id, m.moment, count(s.task_id) AS failing
  FROM moments m LEFT JOIN spells s ON s.company_id = m.company_id AND s.started_at <= m.moment AND s.recovered_at > m.moment GROUP BY ALL),
edges AS (
  SELECT * FROM levels
  QUALIFY (failing >= 2) <> coalesce(lag(failing) OVER (PARTITION BY company_id ORDER BY moment) >= 2, false)),
found AS (
  SELECT company_id, moment AS started_at, failing, lead(moment) OVER (PARTITION BY company_id ORDER BY moment) AS ended_at FROM edges)
SELECT f.company_id, f.started_at, nullif(f.ended_at, TIMESTAMP 'infinity') AS ended_at,
       (SELECT count(DISTINCT task_id) FROM spells s
        WHERE s.company_id = f.company_id AND s.started_at < f.ended_at AND s.recovered_at > f.started_at) AS tasks,
       (SELECT max(l.failing) FROM levels l WHERE l.company_id = f.company_id AND l.moment >= f.started_at AND l.moment < f.ended_at) AS peak_tasks,
       (SELECT count(*) FROM tasks t WHERE t.company_id = f.company_id) AS company_tasks
FROM found f WHERE f.failing >= 2
"""
