"""Health and triage reports over the run log (client_events) and request log (activity_log)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncsmith.functions.common import all_digits, id_from_text, ntz, seconds_between
from syncsmith.functions.text import mask_secret, preview, redact
from syncsmith.operators import monitor
from syncsmith.plans.tenancy import directory, distinct_events
from syncsmith.sources.tables import read_table

AS_OF = "2026-06-01 00:00:00"


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def run_facts(spark: SparkSession, root: str) -> DataFrame:
    """The run-event columns the rollups need, one row per id.

    Redelivered copies are identical, so a distinct over these columns is the same as keeping
    one row per id, and it plans as a hash aggregate combined map-side (no sort, no text bodies).
    """
    return _t(spark, root, "client_events").select("id", "created_at", "token", "event_type", "is_acknowledged").distinct()


def request_rollup(spark: SparkSession, root: str, as_of: str | datetime = AS_OF) -> DataFrame:
    """Per token: last seen, requests, HTTP errors overall and in the hour before ``as_of``."""
    r = monitor.request_rollup(_t(spark, root, "activity_log"), as_of)
    return r.select("token", "last_seen", "requests_total", "http_errors_total", "http_errors_1h")


def execution_rollup(spark: SparkSession, root: str, as_of: str | datetime = AS_OF) -> DataFrame:
    """Per token: runs, errors, pending errors, errors in the last hour, last run."""
    return monitor.execution_rollup(run_facts(spark, root), as_of)


def client_health(spark: SparkSession, root: str, as_of: str | datetime = AS_OF) -> DataFrame:
    """One health row per company, idle and disabled ones included."""
    return monitor.client_health(
        _t(spark, root, "company"), _t(spark, root, "client_group"),
        monitor.request_rollup(_t(spark, root, "activity_log"), as_of),
        monitor.execution_rollup(run_facts(spark, root), as_of),
    )


HEALTH_COLUMNS = [
    "group_name", "company_name", "company_id", "token_preview", "company_enabled", "group_enabled",
    "status", "last_seen", "requests_total", "http_errors_total", "http_errors_1h", "executions_total",
    "exec_errors_total", "exec_errors_pending", "exec_errors_1h", "last_execution", "last_activity",
]


def health_dashboard(spark: SparkSession, root: str, as_of: str | datetime = AS_OF) -> DataFrame:
    """The console's health report: client_health plus status and last activity."""
    return monitor.health_status(client_health(spark, root, as_of)).select(*HEALTH_COLUMNS)


def recent_events(spark: SparkSession, root: str) -> DataFrame:
    """The 50 newest pending errors, as the console shows them."""
    return monitor.recent_events(distinct_events(spark, root, "event_type = 'error' and is_acknowledged = 0"), "error", True, 50)


def recent_activity(spark: SparkSession, root: str) -> DataFrame:
    """The 40 newest failed requests, as the console shows them."""
    return monitor.recent_activity(_t(spark, root, "activity_log"), True, 40)


def error_details(events: DataFrame, requested_ids: DataFrame) -> DataFrame:
    """Full text of the run errors among the requested ids (no newest-N cap)."""
    ids = requested_ids.select(F.col("id").cast("bigint").alias("id")).distinct()
    return events.where(F.col("event_type") == "error").join(ids, "id", "left_semi").select(
        "id", "created_at", "token", "config_id", "task_name", "detail"
    )


def error_excerpts(spark: SparkSession, root: str) -> DataFrame:
    """Last 4 lines of each run error and first 3 lines of each request error."""
    return monitor.run_error_excerpts(distinct_events(spark, root, "event_type = 'error'")).unionByName(
        monitor.request_error_excerpts(_t(spark, root, "activity_log"))
    )


def pending_error_backlog(spark: SparkSession, root: str, as_of: str | datetime = AS_OF) -> DataFrame:
    """Per company: pending errors on its company token and the age of the oldest."""
    ev = run_facts(spark, root).where((F.col("event_type") == "error") & (F.col("is_acknowledged") == 0))
    co = _t(spark, root, "company").select(F.col("id").alias("company_id"), F.col("company_token").alias("token"))
    agg = ev.join(co, "token").groupBy("company_id").agg(
        F.count(F.lit(1)).alias("pending"), F.min("created_at").alias("oldest_pending")
    )
    return agg.withColumn("age_hours", F.timestamp_diff("HOUR", F.col("oldest_pending"), ntz(as_of)).cast("bigint"))


def task_attempts(events: DataFrame, tasks: DataFrame) -> DataFrame:
    """Run events naming an existing task by an all-digit config_id, with task_id added."""
    named = events.where(all_digits(F.col("config_id"))).withColumn("task_id", id_from_text(F.col("config_id")))
    return named.join(tasks.select(F.col("id").alias("task_id")), "task_id", "left_semi")


def overdue_tasks(spark: SparkSession, root: str, as_of: str | datetime = AS_OF) -> DataFrame:
    """Active tasks never attempted, or whose interval has passed since the last attempt."""
    tasks = _t(spark, root, "agency_task")
    last = task_attempts(_t(spark, root, "client_events"), tasks).groupBy("task_id").agg(
        F.max("created_at").alias("last_attempt")
    )
    t = tasks.where(F.col("is_active")).select(
        F.col("id").alias("task_id"), F.coalesce(F.col("schedule_seconds"), F.lit(3600)).alias("interval_seconds")
    )
    j = t.join(last, "task_id", "left")
    elapsed = seconds_between(F.col("last_attempt"), ntz(as_of))
    return j.where(F.col("last_attempt").isNull() | (elapsed >= F.col("interval_seconds"))).select(
        "task_id", "last_attempt", F.col("interval_seconds").cast("int"),
        (elapsed - F.col("interval_seconds")).cast("bigint").alias("overdue_seconds"),
    )


def task_error_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per task with runs: runs, errors, error rate, last error, last success, rows loaded."""
    runs = task_attempts(distinct_events(spark, root), _t(spark, root, "agency_task"))
    err = F.col("event_type") == "error"
    ok = F.col("event_type") == "ok"
    agg = runs.groupBy("task_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(err).alias("errors"),
        F.max(F.when(err, F.col("created_at"))).alias("last_error_at"),
        F.max(F.when(ok, F.col("created_at"))).alias("last_ok_at"),
        F.sum(F.when(ok, F.col("rows_loaded"))).alias("rows_loaded"),
    )
    return agg.select(
        "task_id", "runs", "errors", (F.col("errors") / F.col("runs")).cast("double").alias("error_rate"),
        "last_error_at", "last_ok_at", F.col("rows_loaded").cast("bigint"),
    )


def daily_load_volume(spark: SparkSession, root: str) -> DataFrame:
    """Per company and day: successful runs and rows loaded (company or agency tokens)."""
    d = directory(spark, root).where(F.col("token_kind").isin("company", "agency")).select("token", "company_id")
    ok = distinct_events(spark, root).where(F.col("event_type") == "ok")
    return ok.join(d, "token").groupBy("company_id", F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("ok_runs"), F.sum("rows_loaded").cast("bigint").alias("rows_loaded")
    )


def endpoint_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per endpoint and day: volume, errors and response-time summary with exact percentiles."""
    a = _t(spark, root, "activity_log").withColumn("day", F.to_date("created_at"))
    base = a.groupBy("endpoint", "day").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status_code") >= 400).alias("errors"),
        F.count("response_ms").alias("timed"),
        F.avg("response_ms").cast("double").alias("avg_ms"),
        F.max("response_ms").alias("max_ms"),
    )
    pct = monitor.exact_percentiles(a, ["endpoint", "day"], "response_ms", {"p50_ms": 0.5, "p99_ms": 0.99})
    return base.join(pct, ["endpoint", "day"], "left").select(
        "endpoint", "day", "requests", "errors", "timed", "avg_ms", "max_ms",
        F.col("p50_ms").cast("int"), F.col("p99_ms").cast("int"),
    )


def slow_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requests slower than their endpoint's exact 99th percentile."""
    a = _t(spark, root, "activity_log")
    p99 = monitor.exact_percentiles(a, ["endpoint"], "response_ms", {"p99_ms": 0.99})
    return a.join(p99, "endpoint").where(F.col("response_ms") > F.col("p99_ms")).select(
        "id", "endpoint", "token", "response_ms", F.col("p99_ms").cast("int")
    )


def approx_latency_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Per endpoint approximate p50/p95/p99 (rank error about 1/accuracy of the count)."""
    a = _t(spark, root, "activity_log").where(F.col("response_ms").isNotNull())
    q = F.percentile_approx("response_ms", [0.5, 0.95, 0.99], accuracy)
    agg = a.groupBy("endpoint").agg(F.count(F.lit(1)).alias("timed"), q.alias("q"))
    return agg.select(
        "endpoint", "timed", F.col("q")[0].cast("int").alias("p50_ms"),
        F.col("q")[1].cast("int").alias("p95_ms"), F.col("q")[2].cast("int").alias("p99_ms"),
    )


def approx_distinct_clients(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Per company token and day: requests and approximate distinct client addresses (HLL++)."""
    a = _t(spark, root, "activity_log").join(
        _t(spark, root, "company").select(F.col("company_token").alias("token")), "token", "left_semi"
    )
    return a.groupBy("token", F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.approx_count_distinct("client_ip", rsd).alias("distinct_ips"),
    )


def approx_heavy_tokens(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Per day, tokens sending at least ``share`` of the day's requests.

    Counts are exact: per (day, token) counting is combined map-side, so the shuffle carries one
    row per token per task however skewed the traffic, and exact counts never overcount.
    """
    a = _t(spark, root, "activity_log").withColumn("day", F.to_date("created_at"))
    per = a.groupBy("day", "token").agg(F.count(F.lit(1)).alias("est_requests"))
    totals = a.groupBy("day").agg(F.count(F.lit(1)).alias("__day_rows"))
    return per.join(totals, "day").where(F.col("est_requests") >= F.col("__day_rows") * F.lit(share)).select(
        "token", "day", "est_requests"
    )


def mask_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Company tokens and source passwords as masks and previews."""
    return _t(spark, root, "company").select(
        "id", mask_secret(F.col("company_token")).alias("token_mask"),
        preview(F.col("company_token")).alias("token_preview"),
        mask_secret(F.col("source_password")).alias("password_mask"),
    )


def redact_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Run-event texts with the secrets of the token's company hidden."""
    d = directory(spark, root).where(F.col("token_kind").isin("company", "agency")).select("token", "company_id")
    co = _t(spark, root, "company").select(
        F.col("id").alias("company_id"), F.array("source_password", "company_token").alias("secrets")
    )
    ev = distinct_events(spark, root).join(d, "token", "left").join(co, "company_id", "left")
    return ev.select("id", redact(F.col("detail"), F.col("secrets")).alias("detail"))


def acknowledge_all(events: DataFrame) -> DataFrame:
    """Every pending 'error' (exact case) flagged acknowledged; other rows unchanged."""
    pending = (F.col("event_type") == "error") & (F.col("is_acknowledged") == 0)
    return events.withColumn(
        "is_acknowledged", F.when(pending, F.lit(1)).otherwise(F.col("is_acknowledged")).cast("int")
    )


def acknowledge_ids(events: DataFrame, requested_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Flag the requested events (any type): (new event table, report per requested id)."""
    ids = requested_ids.select(F.col("id").cast("bigint").alias("id")).distinct()
    flagged = events.join(ids.withColumn("__req", F.lit(True)), "id", "left").withColumn(
        "is_acknowledged",
        F.when(F.col("__req"), F.lit(1)).otherwise(F.col("is_acknowledged")).cast("int"),
    ).drop("__req")
    before = events.dropDuplicates(["id"]).select("id", F.col("is_acknowledged").alias("was_acknowledged"))
    report = ids.join(before, "id", "left").select(
        "id", F.col("was_acknowledged").isNotNull().alias("found"), "was_acknowledged",
        F.when(F.col("was_acknowledged").isNotNull(), F.lit(1)).cast("int").alias("is_acknowledged"),
    )
    return flagged, report


def acknowledge_all_errors(spark: SparkSession, root: str) -> DataFrame:
    """Flag every pending error, rewrite the run-event table, and count what changed."""
    from syncsmith.session import new_run_dir
    from syncsmith.sources.warehouse import publish

    events = _t(spark, root, "client_events")
    pending = (F.col("event_type") == "error") & (F.col("is_acknowledged") == 0)
    changed = events.where(pending).select("id").distinct()
    table = publish(acknowledge_all(events), f"{new_run_dir(spark, 'run-events')}/client_events")
    still = table.where(F.col("is_acknowledged") == 0).select("id").distinct()
    both = changed.select(F.lit(True).alias("__changed")).unionByName(
        still.select(F.lit(False).alias("__changed"))
    )
    return both.agg(
        F.count_if(F.col("__changed")).alias("changed"),
        F.count_if(~F.col("__changed")).alias("still_pending"),
    )


# Reference SQL (DuckDB) stating what the jobs above return, used by the tests.

_EVENTS_SQL = "(SELECT * FROM client_events QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at) = 1)"
_HOUR_SQL = "TIMESTAMP '2026-06-01 00:00:00' - INTERVAL 1 HOUR"

REQUEST_ROLLUP_SQL = f"""
SELECT token, max(created_at) AS last_seen, count(*) AS requests_total,
       count(*) FILTER (WHERE status_code >= 400) AS http_errors_total,
       count(*) FILTER (WHERE status_code >= 400 AND created_at >= {_HOUR_SQL}) AS http_errors_1h
FROM activity_log GROUP BY token
"""
EXECUTION_ROLLUP_SQL = f"""
SELECT token, count(*) AS executions_total,
       count(*) FILTER (WHERE event_type = 'error') AS exec_errors_total,
       count(*) FILTER (WHERE event_type = 'error' AND is_acknowledged = 0) AS exec_errors_pending,
       count(*) FILTER (WHERE event_type = 'error' AND created_at >= {_HOUR_SQL}) AS exec_errors_1h,
       max(created_at) AS last_execution
FROM {_EVENTS_SQL} GROUP BY token
"""
CLIENT_HEALTH_SQL = f"""
SELECT g.name AS group_name, c.name AS company_name, c.id AS company_id,
       substr(c.company_token, 1, 8) || '...' AS token_preview,
       c.is_enabled AS company_enabled, g.is_enabled AS group_enabled, r.last_seen,
       coalesce(r.requests_total, 0) AS requests_total, coalesce(r.http_errors_total, 0) AS http_errors_total,
       coalesce(r.http_errors_1h, 0) AS http_errors_1h, coalesce(x.executions_total, 0) AS executions_total,
       coalesce(x.exec_errors_total, 0) AS exec_errors_total, coalesce(x.exec_errors_pending, 0) AS exec_errors_pending,
       coalesce(x.exec_errors_1h, 0) AS exec_errors_1h, x.last_execution
FROM company c JOIN client_group g ON c.group_id = g.id
LEFT JOIN ({REQUEST_ROLLUP_SQL}) r ON r.token = c.company_token
LEFT JOIN ({EXECUTION_ROLLUP_SQL}) x ON x.token = c.company_token
"""
HEALTH_DASHBOARD_SQL = f"""
SELECT group_name, company_name, company_id, token_preview, company_enabled, group_enabled,
       CASE WHEN company_enabled AND group_enabled THEN 'activo' WHEN NOT group_enabled THEN 'grupo-off' ELSE 'rs-off' END AS status,
       last_seen, requests_total, http_errors_total, http_errors_1h, executions_total, exec_errors_total,
       exec_errors_pending, exec_errors_1h, last_execution, coalesce(last_execution, last_seen) AS last_activity
FROM ({CLIENT_HEALTH_SQL})
"""
RECENT_EVENTS_SQL = f"""
SELECT (row_number() OVER (ORDER BY created_at DESC, id DESC))::INTEGER AS rank, id, created_at,
       substr(token, 1, 8) || '...' AS token_preview, company_name, task_name, event_type, detail
FROM {_EVENTS_SQL} WHERE event_type = 'error' AND is_acknowledged = 0
ORDER BY created_at DESC, id DESC LIMIT 50
"""
RECENT_ACTIVITY_SQL = """
SELECT (row_number() OVER (ORDER BY created_at DESC, id DESC))::INTEGER AS rank, id, created_at,
       CASE WHEN company_name = '' THEN substr(token, 1, 8) || '...' ELSE company_name END AS who,
       endpoint, status_code,
       CASE WHEN status_code BETWEEN 500 AND 599 THEN 'server' WHEN status_code BETWEEN 400 AND 499 THEN 'client' ELSE 'other' END AS error_class
FROM activity_log WHERE status_code >= 400 ORDER BY created_at DESC, id DESC LIMIT 40
"""
PENDING_ERROR_BACKLOG_SQL = f"""
SELECT c.id AS company_id, count(*) AS pending, min(e.created_at) AS oldest_pending,
       date_sub('hour', min(e.created_at), TIMESTAMP '2026-06-01 00:00:00') AS age_hours
FROM {_EVENTS_SQL} e JOIN company c ON e.token = c.company_token
WHERE e.event_type = 'error' AND e.is_acknowledged = 0 GROUP BY c.id
"""
OVERDUE_TASKS_SQL = """
WITH last AS (
  SELECT TRY_CAST(config_id AS BIGINT) AS task_id, max(created_at) AS last_attempt FROM client_events
  WHERE regexp_full_match(config_id, '[0-9]+') GROUP BY 1),
t AS (SELECT id AS task_id, coalesce(schedule_seconds, 3600) AS interval_seconds FROM agency_task WHERE is_active)
SELECT t.task_id, l.last_attempt, t.interval_seconds::INTEGER AS interval_seconds,
       date_sub('second', l.last_attempt, TIMESTAMP '2026-06-01 00:00:00') - t.interval_seconds AS overdue_seconds
FROM t LEFT JOIN last l ON l.task_id = t.task_id
WHERE l.last_attempt IS NULL OR date_sub('second', l.last_attempt, TIMESTAMP '2026-06-01 00:00:00') >= t.interval_seconds
"""
TASK_ERROR_RATES_SQL = f"""
SELECT t.id AS task_id, count(*) AS runs, count(*) FILTER (WHERE e.event_type = 'error') AS errors,
       (count(*) FILTER (WHERE e.event_type = 'error'))::DOUBLE / count(*) AS error_rate,
       max(e.created_at) FILTER (WHERE e.event_type = 'error') AS last_error_at,
       max(e.created_at) FILTER (WHERE e.event_type = 'ok') AS last_ok_at,
       (sum(e.rows_loaded) FILTER (WHERE e.event_type = 'ok'))::BIGINT AS rows_loaded
FROM {_EVENTS_SQL} e JOIN agency_task t ON regexp_full_match(e.config_id, '[0-9]+') AND TRY_CAST(e.config_id AS BIGINT) = t.id
GROUP BY t.id
"""
DAILY_LOAD_VOLUME_SQL = f"""
WITH tok AS (
  SELECT token, company_id FROM (
    SELECT *, row_number() OVER (PARTITION BY token ORDER BY r) AS rn FROM (
      SELECT group_token AS token, NULL::BIGINT AS company_id, 1 AS r FROM client_group
      UNION ALL SELECT agency_token, company_id, 2 FROM agency
      UNION ALL SELECT company_token, id, 3 FROM company) WHERE token IS NOT NULL AND token <> '')
  WHERE rn = 1 AND r > 1)
SELECT tok.company_id, CAST(e.created_at AS DATE) AS day, count(*) AS ok_runs, sum(e.rows_loaded)::BIGINT AS rows_loaded
FROM {_EVENTS_SQL} e JOIN tok ON e.token = tok.token WHERE e.event_type = 'ok' GROUP BY 1, 2
"""
ENDPOINT_LATENCY_SQL = """
WITH base AS (SELECT endpoint, CAST(created_at AS DATE) AS day, status_code, response_ms FROM activity_log),
s AS (SELECT endpoint, day, list_sort(list(response_ms) FILTER (WHERE response_ms IS NOT NULL)) AS vals,
             count(*) AS requests, count(*) FILTER (WHERE status_code >= 400) AS errors,
             count(response_ms) AS timed, avg(response_ms)::DOUBLE AS avg_ms, max(response_ms) AS max_ms
      FROM base GROUP BY 1, 2)
SELECT endpoint, day, requests, errors, timed, avg_ms, max_ms,
       CASE WHEN timed > 0 THEN vals[CAST(ceil(0.5 * timed) AS BIGINT)] END::INTEGER AS p50_ms,
       CASE WHEN timed > 0 THEN vals[CAST(ceil(0.99 * timed) AS BIGINT)] END::INTEGER AS p99_ms
FROM s
"""
SLOW_REQUESTS_SQL = """
WITH p AS (SELECT endpoint, list_sort(list(response_ms) FILTER (WHERE response_ms IS NOT NULL)) AS vals,
                  count(response_ms) AS timed FROM activity_log GROUP BY endpoint),
q AS (SELECT endpoint, vals[CAST(ceil(0.99 * timed) AS BIGINT)] AS p99 FROM p WHERE timed > 0)
SELECT a.id, a.endpoint, a.token, a.response_ms, q.p99::INTEGER AS p99_ms
FROM activity_log a JOIN q ON a.endpoint = q.endpoint WHERE a.response_ms > q.p99
"""
ERROR_EXCERPTS_SQL = f"""
WITH ev AS (
  SELECT id, list_filter(string_split_regex(regexp_replace(detail, '^\\s+|\\s+$', '', 'g'), '\\r\\n|\\r|\\n'),
                         lambda l: regexp_replace(l, '^\\s+|\\s+$', '', 'g') <> '') AS ls
  FROM {_EVENTS_SQL} WHERE event_type = 'error'),
rq AS (
  SELECT id, string_split_regex(regexp_replace(error_detail, '^\\s+|\\s+$', '', 'g'), '\\r\\n|\\r|\\n') AS ls
  FROM activity_log WHERE error_detail IS NOT NULL)
SELECT 'event' AS source, id, len(ls)::INTEGER AS line_count,
       array_to_string(list_transform(ls[greatest(len(ls) - 3, 1):], lambda l: regexp_replace(l, '^\\s+|\\s+$', '', 'g')), chr(10)) AS excerpt
FROM ev
UNION ALL
SELECT 'request', id, len(ls)::INTEGER, array_to_string(ls[1:3], chr(10)) FROM rq
"""
MASK_TOKENS_SQL = """
SELECT id,
  CASE WHEN company_token IS NULL OR length(company_token) = 0 THEN '(empty)'
       WHEN length(company_token) <= 6 THEN repeat('*', length(company_token))
       ELSE left(company_token, 3) || '...' || right(company_token, 2) END AS token_mask,
  substr(coalesce(company_token, ''), 1, 8) || '...' AS token_preview,
  CASE WHEN source_password IS NULL OR length(source_password) = 0 THEN '(empty)'
       WHEN length(source_password) <= 6 THEN repeat('*', length(source_password))
       ELSE left(source_password, 3) || '...' || right(source_password, 2) END AS password_mask
FROM company
"""
ACKNOWLEDGE_ALL_ERRORS_SQL = """
SELECT count(DISTINCT id) FILTER (WHERE event_type = 'error' AND is_acknowledged = 0) AS changed,
       count(DISTINCT id) FILTER (WHERE is_acknowledged = 0 AND event_type <> 'error') AS still_pending
FROM client_events
"""
APPROX_HEAVY_TOKENS_SQL = """
WITH per AS (SELECT CAST(created_at AS DATE) AS day, token, count(*) AS n FROM activity_log GROUP BY 1, 2),
tot AS (SELECT CAST(created_at AS DATE) AS day, count(*) AS n FROM activity_log GROUP BY 1)
SELECT per.token, per.day, per.n AS est_requests FROM per JOIN tot USING (day) WHERE per.n >= tot.n * 0.01
"""
REDACT_SECRETS_SQL = f"""
WITH tok AS (
  SELECT token, company_id FROM (
    SELECT *, row_number() OVER (PARTITION BY token ORDER BY r) AS rn FROM (
      SELECT group_token AS token, NULL::BIGINT AS company_id, 1 AS r FROM client_group
      UNION ALL SELECT agency_token, company_id, 2 FROM agency
      UNION ALL SELECT company_token, id, 3 FROM company) WHERE token IS NOT NULL AND token <> '')
  WHERE rn = 1 AND r > 1),
step AS (
  SELECT e.id, c.company_token AS tok,
         CASE WHEN c.source_password IS NULL OR c.source_password = '' THEN e.detail
              ELSE replace(e.detail, c.source_password, '***REDACTED***') END AS d1
  FROM {_EVENTS_SQL} e LEFT JOIN tok ON e.token = tok.token LEFT JOIN company c ON c.id = tok.company_id)
SELECT id, CASE WHEN tok IS NULL OR tok = '' THEN d1 ELSE replace(d1, tok, '***REDACTED***') END AS detail FROM step
"""


PAYLOAD_SCHEMA = "event_type string, config_id string, task_name string, detail string, rows_loaded bigint"


def record_run_events(payloads: DataFrame) -> DataFrame:
    """Shape reported run payloads (``id`` plus JSON text ``payload``) into run-log rows.

    Missing keys take their defaults: event_type 'error', strings '', rows_loaded 0. Only 'ok'
    starts acknowledged; any other type, known or not, starts pending.
    """
    p = payloads.select("id", F.from_json(F.col("payload"), PAYLOAD_SCHEMA).alias("p"))
    event_type = F.coalesce(F.col("p.event_type"), F.lit("error"))
    return p.select(
        "id", event_type.alias("event_type"),
        F.coalesce(F.col("p.config_id"), F.lit("")).alias("config_id"),
        F.coalesce(F.col("p.task_name"), F.lit("")).alias("task_name"),
        F.coalesce(F.col("p.detail"), F.lit("")).alias("detail"),
        F.coalesce(F.col("p.rows_loaded"), F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.when(event_type == "ok", 1).otherwise(0).cast("int").alias("is_acknowledged"),
    )
