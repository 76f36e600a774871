"""Jobs that spot sources and tasks that have gone quiet."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from syncsmith.functions.common import id_from_text, ntz
from syncsmith.sources.tables import EXTRACTS, read_table

AS_OF = datetime(2026, 6, 1)


def source_freshness(spark: SparkSession, root: str, as_of: datetime = AS_OF) -> DataFrame:
    """Per agency, the age of its newest extracted row and of its newest cursor value.

    Each extract is reduced to one row per agency before it is moved. Agencies without rows have NULL ages.
    """
    newest = None
    for name in EXTRACTS:
        rows = read_table(spark, root, name).where(F.col("extracted_at") <= ntz(as_of))
        part = rows.groupBy(F.col("idAgency").cast("bigint").alias("agency_id")).agg(F.max("extracted_at").alias("e"), F.max("updated_at").alias("c"))
        newest = part if newest is None else newest.unionByName(part)
    newest = newest.groupBy("agency_id").agg(F.max("e").alias("newest_extracted_at"), F.max("c").alias("newest_cursor"))
    age = lambda c: F.timestamp_diff("SECOND", F.col(c), ntz(as_of)).cast("bigint")
    agencies = read_table(spark, root, "agency").select(F.col("id").alias("agency_id"))
    return agencies.join(newest, "agency_id", "left").select(
        "agency_id", "newest_extracted_at", age("newest_extracted_at").alias("extract_age_seconds"),
        "newest_cursor", age("newest_cursor").alias("cursor_age_seconds"),
    )


def task_run_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Intervals between consecutive runs of a task that are longer than its schedule, with their number and the longest."""
    tasks = read_table(spark, root, "agency_task").select(F.col("id").alias("task_id"), F.coalesce("schedule_seconds", F.lit(3600)).alias("schedule_seconds"))
    runs = read_table(spark, root, "client_events").select(id_from_text(F.col("config_id")).alias("task_id"), "created_at").distinct()
    following = F.lead("created_at").over(Window.partitionBy("task_id").orderBy("created_at"))
    gaps = runs.join(tasks, "task_id").withColumn("gap_end", following).where(
        F.col("gap_end") > F.col("created_at") + F.make_dt_interval(secs=F.col("schedule_seconds").cast("decimal(18,6)"))
    )
    gaps = gaps.withColumn("gap_seconds", F.timestamp_diff("SECOND", F.col("created_at"), F.col("gap_end")).cast("bigint"))
    task = Window.partitionBy("task_id")
    return gaps.select(
        "task_id", F.col("created_at").alias("gap_start"), "gap_end", "gap_seconds", "schedule_seconds",
        F.count("*").over(task).alias("task_gaps"), F.max("gap_seconds").over(task).alias("task_longest_seconds"),
    )


SOURCE_FRESHNESS_SQL = """
with r as (
  select idAgency, extracted_at, updated_at from dms_customers union all
  select idAgency, extracted_at, updated_at from dms_services union all
  select idAgency, extracted_at, updated_at from dms_invoices),
n as (select idAgency, max(extracted_at) e, max(updated_at) c from r where extracted_at <= timestamp '2026-06-01' group by 1)
select a.id as agency_id, e as newest_extracted_at, datesub('second', e, timestamp '2026-06-01') as extract_age_seconds,
  c as newest_cursor, datesub('second', c, timestamp '2026-06-01') as cursor_age_seconds
from agency a left join n on n.idAgency = a.id
"""

TASK_RUN_GAPS_SQL = """
with runs as (
  select distinct t.id as task_id, e.created_at, coalesce(t.schedule_seconds, 3600) as schedule_seconds
  from client_events e join agency_task t on regexp_full_match(e.config_id, '[0-9]+') and try_cast(e.config_id as bigint) = t.id),
g as (select *, lead(created_at) over (partition by task_id order by created_at) as gap_end from runs),
w as (select *, datesub('second', created_at, gap_end) as gap_seconds from g
  where gap_end - created_at > to_seconds(schedule_seconds))
select task_id, created_at as gap_start, gap_end, gap_seconds, schedule_seconds,
  count(*) over (partition by task_id) as task_gaps, max(gap_seconds) over (partition by task_id) as task_longest_seconds
from w
"""
