"""Streaming jobs over a folder of tables, run to completion (available-now trigger).

Each job reads its table as a file stream, processes everything present, and returns the table
it wrote, read back. Running the same job again with the same output folder resumes from its
checkpoint and adds only what arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncsmith.operators.conform import SERVICES
from syncsmith.operators.tenancy import task_companies
from syncsmith.plans.loads import SERVICE_COLUMNS, catalog_keys
from syncsmith.plans.tenancy import ACTIVITY_COLUMNS, RUN_LOG_COLUMNS, directory
from syncsmith.session import new_run_dir
from syncsmith.sources.tables import read_stream, read_table, stream_source_path
from syncsmith.streaming import jobs


def _stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_stream(spark, stream_source_path(root, name), name)


def stream_upsert(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The warehouse services table kept current by merging each arriving extract slice."""
    out_dir = out_dir or new_run_dir(spark, "stream-upsert")
    jobs.stream_upsert(
        spark, _stream(spark, root, "dms_services"), SERVICES, catalog_keys(spark, root, "services"),
        f"{out_dir}/services", f"{out_dir}/_checkpoint", SERVICE_COLUMNS,
    )
    return jobs.latest_version(spark, f"{out_dir}/services").select(*SERVICE_COLUMNS)


def stream_run_health(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Per-token run totals kept current as run events stream in."""
    out_dir = out_dir or new_run_dir(spark, "stream-run-health")
    jobs.stream_run_health(spark, _stream(spark, root, "client_events"), f"{out_dir}/health", f"{out_dir}/_checkpoint")
    return jobs.latest_version(spark, f"{out_dir}/health")


def stream_error_level(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Each token's number of run errors within the last hour, at every time it changes."""
    out_dir = out_dir or new_run_dir(spark, "stream-error-level")
    jobs.stream_error_changes(spark, _stream(spark, root, "client_events"), f"{out_dir}/changes", f"{out_dir}/_checkpoint")
    return jobs.error_levels(spark.read.schema("token string, changed_at timestamp_ntz, change int").parquet(f"{out_dir}/changes"))


def stream_request_rollup(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Per-token request totals kept current as requests stream in."""
    out_dir = out_dir or new_run_dir(spark, "stream-requests")
    jobs.stream_request_rollup(spark, _stream(spark, root, "activity_log"), f"{out_dir}/rollup", f"{out_dir}/_checkpoint")
    return jobs.latest_version(spark, f"{out_dir}/rollup")


def stream_error_feed(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Each arriving run error, once, with an excerpt, in the alert table."""
    out_dir = out_dir or new_run_dir(spark, "stream-alerts")
    jobs.stream_error_feed(spark, _stream(spark, root, "client_events"), f"{out_dir}/alerts", f"{out_dir}/_checkpoint")
    return spark.read.parquet(f"{out_dir}/alerts")


def stream_activity_enrich(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The request stream enriched with current tenant names, in day folders."""
    out_dir = out_dir or new_run_dir(spark, "stream-activity")
    jobs.stream_activity_enrich(
        spark, _stream(spark, root, "activity_log"), directory(spark, root), f"{out_dir}/activity", f"{out_dir}/_checkpoint"
    )
    return spark.read.parquet(f"{out_dir}/activity").select(*ACTIVITY_COLUMNS)


def stream_event_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Run events ingested continuously: once per id, attributed, unknown tokens quarantined."""
    out_dir = out_dir or new_run_dir(spark, "stream-ingest")
    owners = task_companies(
        read_table(spark, root, "agency_task"), read_table(spark, root, "agency"), read_table(spark, root, "company")
    )
    jobs.stream_event_ingest(
        spark, _stream(spark, root, "client_events"), directory(spark, root), owners, out_dir, f"{out_dir}/_checkpoint"
    )
    return spark.read.parquet(f"{out_dir}/events").select(*RUN_LOG_COLUMNS)


# Reference SQL (DuckDB) stating what the jobs above return after the whole table has arrived.

STREAM_ERROR_LEVEL_SQL = """
WITH e AS (SELECT DISTINCT id, token, created_at FROM client_events WHERE event_type = 'error'),
m AS (SELECT token, t, sum(n) AS n FROM (SELECT token, created_at AS t, 1 AS n FROM e
      UNION ALL SELECT token, created_at + INTERVAL 1 HOUR + INTERVAL 1 MICROSECOND, -1 FROM e) GROUP BY ALL HAVING sum(n) <> 0)
SELECT token, t AS changed_at, (sum(n) OVER (PARTITION BY token ORDER BY t))::BIGINT AS errors_1h FROM m
"""
STREAM_RUN_HEALTH_SQL = """
SELECT token, count(*) AS executions_total, count(*) FILTER (WHERE event_type = 'error') AS exec_errors_total,
       max(created_at) AS last_execution
FROM (SELECT * FROM client_events QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at) = 1) GROUP BY token
"""
STREAM_REQUEST_ROLLUP_SQL = """
SELECT token, count(*) AS requests_total, count(*) FILTER (WHERE status_code >= 400) AS http_errors_total,
       max(created_at) AS last_seen
FROM activity_log GROUP BY token
"""
STREAM_ERROR_FEED_SQL = """
WITH ev AS (
  SELECT id, created_at, token, task_name,
         list_filter(string_split_regex(regexp_replace(detail, '^\\s+|\\s+$', '', 'g'), '\\r\\n|\\r|\\n'),
                     lambda l: regexp_replace(l, '^\\s+|\\s+$', '', 'g') <> '') AS ls
  FROM (SELECT * FROM client_events QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at) = 1)
  WHERE event_type = 'error')
SELECT id, created_at, substr(token, 1, 8) || '...' AS token_preview, task_name, len(ls)::INTEGER AS line_count,
       array_to_string(list_transform(ls[greatest(len(ls) - 3, 1):], lambda l: regexp_replace(l, '^\\s+|\\s+$', '', 'g')), chr(10)) AS excerpt
FROM ev
"""
