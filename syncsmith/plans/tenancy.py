"""Tenant jobs: task lists per token, token status, request enrichment, run-event attribution,
task ownership, inventories and dangling references."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncsmith.functions.common import all_digits, id_from_text
from syncsmith.operators.tenancy import (
    TASK_COLUMNS,
    attribute,
    enrich_requests,
    ownership,
    source_type,
    task_companies,
    task_listing,
    token_directory,
    token_status,
)
from syncsmith.session import new_run_dir
from syncsmith.sources.tables import EXTRACTS, read_table
from syncsmith.sources.warehouse import publish, read_if_exists


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def directory(spark: SparkSession, root: str) -> DataFrame:
    """All known tokens, written out and read back: so Spark sees how small the table is and sends it to the log's
    tasks instead of dealing out the log by token."""
    tokens = token_directory(_t(spark, root, "client_group"), _t(spark, root, "company"), _t(spark, root, "agency"))
    return publish(tokens, new_run_dir(spark, "directory"))


def listing(spark: SparkSession, root: str, runnable_only: bool = True) -> DataFrame:
    return task_listing(
        _t(spark, root, "agency_task"), _t(spark, root, "agency"), _t(spark, root, "object_catalog"),
        _t(spark, root, "company"), _t(spark, root, "client_group"), runnable_only,
    )


def distinct_events(spark: SparkSession, root: str, condition: str = "true") -> DataFrame:
    """Run events that meet a condition, without redelivered copies.

    Copies share their id and every value, so rows are filtered first and only the rest is compared.
    """
    return _t(spark, root, "client_events").where(condition).dropDuplicates(["id"])


def company_tasks(spark: SparkSession, root: str) -> DataFrame:
    """Per company token, the runnable tasks of its agencies flagged to run on that token."""
    rows = listing(spark, root).where(F.col("run_on_company_token"))
    return rows.withColumn("token", F.col("company_token")).select(*TASK_COLUMNS)


def agency_tasks(spark: SparkSession, root: str) -> DataFrame:
    """Per agency token, its runnable tasks."""
    rows = listing(spark, root).where(F.col("agency_token").isNotNull())
    return rows.withColumn("token", F.col("agency_token")).select(*TASK_COLUMNS)


def group_tasks(spark: SparkSession, root: str) -> DataFrame:
    """Per group token, the runnable tasks of all its companies with each company's source."""
    rows = listing(spark, root)
    return rows.select(
        "group_token", "group_id", "company_id", *TASK_COLUMNS[1:],
        source_type(F.col("source_type")).alias("source_type"),
        F.coalesce(F.col("source_host"), F.lit("")).alias("source_host"),
        "source_port",
        F.coalesce(F.col("source_database"), F.lit("")).alias("source_database"),
    )


def group_settings(spark: SparkSession, root: str) -> DataFrame:
    """Per group, loader settings from its listed tasks: any company verbose, smallest non-zero
    refresh interval (60 when none), and the number of listed tasks."""
    rows = listing(spark, root)
    agg = rows.groupBy("group_id").agg(
        F.bool_or("verbose_logging").alias("verbose"),
        F.min(F.nullif(F.col("refresh_seconds"), F.lit(0))).alias("refresh"),
        F.count(F.lit(1)).alias("listed_tasks"),
    )
    g = _t(spark, root, "client_group").select(F.col("id").alias("group_id"))
    return g.join(agg, "group_id", "left").select(
        "group_id",
        F.coalesce(F.col("verbose"), F.lit(False)).alias("verbose"),
        F.coalesce(F.col("refresh"), F.lit(60)).cast("int").alias("refresh_seconds"),
        F.coalesce(F.col("listed_tasks"), F.lit(0)).cast("bigint").alias("listed_tasks"),
    )


def task_descriptors(spark: SparkSession, root: str) -> DataFrame:
    """Every task with an existing tenant chain, flattened for display, regardless of flags."""
    rows = listing(spark, root, runnable_only=False)
    return rows.select(
        "task_id",
        F.col("upsert_keys").alias("keys"),
        F.nullif(F.col("create_table_sql"), F.lit("")).alias("create_table_sql"),
        F.nullif(F.col("create_constraint_sql"), F.lit("")).alias("create_constraint_sql"),
        F.col("name").alias("label"),
        F.substring_index(F.col("name"), " | ", -1).alias("short_label"),
    )


def tenant_status(spark: SparkSession, root: str) -> DataFrame:
    """Every token of the request log with its kind, chain and first failing check."""
    tokens = _t(spark, root, "activity_log").select("token").distinct()
    return token_status(tokens, directory(spark, root))


def enrich_activity(spark: SparkSession, root: str) -> DataFrame:
    """Requests with the current tenant names next to the names stored at request time."""
    e = enrich_requests(_t(spark, root, "activity_log"), directory(spark, root))
    return e.select(
        "id", "resolved_company_name", "resolved_group_name",
        F.col("company_name").alias("stored_company_name"),
        F.col("group_name").alias("stored_group_name"),
    )


ACTIVITY_COLUMNS = [
    "id", "created_at", "token", "company_name", "group_name", "method", "endpoint", "status_code",
    "response_ms", "client_ip",
]


def enriched_activity_rows(activity: DataFrame, dir_df: DataFrame) -> DataFrame:
    e = enrich_requests(activity, dir_df)
    return e.select(
        "id", "created_at", "token",
        F.col("resolved_company_name").alias("company_name"),
        F.col("resolved_group_name").alias("group_name"),
        "method", "endpoint", "status_code", "response_ms", "client_ip",
    )


def write_by_day(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write request rows into day folders; sorting within tasks keeps one open file per task."""
    out = df.withColumn("day", F.to_date("created_at"))
    out.sortWithinPartitions("day").write.mode(mode).partitionBy("day").parquet(path)


def ingest_activity(spark: SparkSession, root: str) -> DataFrame:
    """Append the request log with names resolved from the token, in day folders."""
    path = f"{new_run_dir(spark, 'request-log')}/activity"
    write_by_day(enriched_activity_rows(_t(spark, root, "activity_log"), directory(spark, root)), path)
    return spark.read.parquet(path).select(*ACTIVITY_COLUMNS)


def attributed_events(spark: SparkSession, root: str) -> DataFrame:
    owners = task_companies(_t(spark, root, "agency_task"), _t(spark, root, "agency"), _t(spark, root, "company"))
    return attribute(distinct_events(spark, root), directory(spark, root), owners)


def attribute_events(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct run event with its tenant named; unknown tokens set apart in quarantine."""
    out = new_run_dir(spark, "attribution")
    a = attributed_events(spark, root)
    a.where(~F.col("accepted")).select("id", "token").write.parquet(f"{out}/quarantine")
    return a.select(
        "id", "token_kind", "accepted",
        F.col("resolved_group_name").alias("group_name"),
        F.col("resolved_company_name").alias("company_name"),
    )


RUN_LOG_COLUMNS = [
    "id", "created_at", "token", "token_kind", "group_name", "company_name", "config_id",
    "event_type", "rows_loaded", "is_acknowledged",
]


def shape_run_log(attributed: DataFrame) -> DataFrame:
    return attributed.where(F.col("accepted")).select(
        "id", "created_at", "token", "token_kind",
        F.col("resolved_group_name").alias("group_name"),
        F.col("resolved_company_name").alias("company_name"),
        "config_id", "event_type", "rows_loaded",
        F.when(F.col("event_type") == "ok", 1).otherwise(0).cast("int").alias("is_acknowledged"),
    )


def ingest_run_events(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Append attributed run events to the run log, skipping ids it already holds; unknown
    tokens go to a quarantine table."""
    store = store or new_run_dir(spark, "run-log")
    a = attributed_events(spark, root)
    fresh = shape_run_log(a)
    unknown = a.where(~F.col("accepted")).select("id", "token")
    if (held := read_if_exists(spark, f"{store}/events")) is not None:
        fresh = fresh.join(held.select("id"), "id", "left_anti")
    if (held := read_if_exists(spark, f"{store}/quarantine")) is not None:
        unknown = unknown.join(held.select("id"), "id", "left_anti")
    fresh.write.mode("append").parquet(f"{store}/events")
    unknown.write.mode("append").parquet(f"{store}/quarantine")
    return spark.read.parquet(f"{store}/events").select(*RUN_LOG_COLUMNS)


def task_ownership(spark: SparkSession, root: str) -> DataFrame:
    """Events naming a task: is the task inside the token's scope?"""
    owners = task_companies(_t(spark, root, "agency_task"), _t(spark, root, "agency"), _t(spark, root, "company"))
    owners = publish(owners, new_run_dir(spark, "task-owners"))
    return ownership(distinct_events(spark, root), directory(spark, root), owners)


def tenant_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per group: companies, agencies and tasks, and how many of each are enabled or active.

    Each level is counted before it is joined upward, so counts never multiply.
    """
    tasks = _t(spark, root, "agency_task").groupBy("agency_id").agg(
        F.count(F.lit(1)).alias("t_n"), F.count_if(F.col("is_active")).alias("t_on")
    )
    ag = _t(spark, root, "agency").join(tasks, F.col("id") == F.col("agency_id"), "left")
    per_company = ag.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("a_n"), F.count_if(F.col("is_enabled")).alias("a_on"),
        F.sum(F.coalesce("t_n", F.lit(0))).alias("t_n"), F.sum(F.coalesce("t_on", F.lit(0))).alias("t_on"),
    )
    co = _t(spark, root, "company").join(per_company, F.col("id") == F.col("company_id"), "left")
    per_group = co.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("c_n"), F.count_if(F.col("is_enabled")).alias("c_on"),
        F.sum(F.coalesce("a_n", F.lit(0))).alias("a_n"), F.sum(F.coalesce("a_on", F.lit(0))).alias("a_on"),
        F.sum(F.coalesce("t_n", F.lit(0))).alias("t_n"), F.sum(F.coalesce("t_on", F.lit(0))).alias("t_on"),
    )
    g = _t(spark, root, "client_group").select(F.col("id").alias("group_id"))
    j = g.join(per_group, "group_id", "left")

    def n(c: str, alias: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(alias)

    return j.select(
        "group_id", n("c_n", "companies"), n("c_on", "companies_enabled"), n("a_n", "agencies"),
        n("a_on", "agencies_enabled"), n("t_n", "tasks"), n("t_on", "tasks_active"),
    )


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """Counts of rows pointing at agencies or tasks that do not exist."""
    agencies = _t(spark, root, "agency").select(F.col("id").alias("ref"))
    tasks = _t(spark, root, "agency_task")
    parts = []
    for name in EXTRACTS:
        bad = _t(spark, root, name).join(agencies, F.col("idAgency").cast("bigint") == F.col("ref"), "left_anti")
        parts.append(bad.agg(F.count(F.lit(1)).alias("bad_rows")).select(F.lit(f"{name}_agency").alias("check_name"), "bad_rows"))
    bad_tasks = tasks.join(agencies, F.col("agency_id") == F.col("ref"), "left_anti")
    parts.append(bad_tasks.agg(F.count(F.lit(1)).alias("bad_rows")).select(F.lit("task_agency").alias("check_name"), "bad_rows"))
    ev = distinct_events(spark, root).select("id", "config_id")
    numeric = ev.where(all_digits(F.col("config_id"))).withColumn("task_id", id_from_text(F.col("config_id")))
    missing = numeric.join(tasks.select(F.col("id").alias("task_id")), "task_id", "left_anti")
    parts.append(missing.agg(F.count(F.lit(1)).alias("bad_rows")).select(F.lit("event_task_missing").alias("check_name"), "bad_rows"))
    odd = ev.where((F.col("config_id") != "") & ~all_digits(F.col("config_id")))
    parts.append(odd.agg(F.count(F.lit(1)).alias("bad_rows")).select(F.lit("event_config_not_numeric").alias("check_name"), "bad_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB) stating what the jobs above return, used by the tests.

TOKEN_DIRECTORY_SQL = """
SELECT token, token_kind, group_id, company_id, agency_id, group_name, company_name,
       group_enabled, company_enabled, agency_enabled
FROM (
  SELECT *, row_number() OVER (PARTITION BY token ORDER BY kind_rank) AS rn FROM (
    SELECT group_token AS token, 'group' AS token_kind, 1 AS kind_rank, id AS group_id,
           NULL::BIGINT AS company_id, NULL::BIGINT AS agency_id, name AS group_name,
           NULL::VARCHAR AS company_name, is_enabled AS group_enabled,
           NULL::BOOLEAN AS company_enabled, NULL::BOOLEAN AS agency_enabled
    FROM client_group
    UNION ALL
    SELECT a.agency_token, 'agency', 2, c.group_id, a.company_id, a.id, g.name, c.name,
           g.is_enabled, c.is_enabled, a.is_enabled
    FROM agency a LEFT JOIN company c ON a.company_id = c.id LEFT JOIN client_group g ON c.group_id = g.id
    UNION ALL
    SELECT c.company_token, 'company', 3, c.group_id, c.id, NULL, g.name, c.name,
           g.is_enabled, c.is_enabled, NULL
    FROM company c LEFT JOIN client_group g ON c.group_id = g.id
  ) WHERE token IS NOT NULL AND token <> ''
) WHERE rn = 1
"""

_TASK_LIST_SQL = """
SELECT t.id AS task_id, g.name || ' | ' || c.name || ' | ' || a.name AS name,
       o.destination_table AS load_table,
       CASE WHEN o.upsert_keys IS NULL THEN []::VARCHAR[] ELSE
         list_filter(list_transform(string_split(o.upsert_keys, ','), lambda x: trim(x, E' \\t\\n\\r\\x0b\\x0c')), lambda x: x <> '') END AS upsert_keys,
       nullif(o.create_table_sql, '') AS query_tabla_destino,
       nullif(o.constraint_name, '') AS constraint_nombre,
       nullif(o.create_constraint_sql, '') AS query_constraint,
       t.extract_sql, t.schedule_seconds, t.last_run_at, t.run_on_company_token,
       a.agency_token, c.company_token, g.group_token, g.id AS group_id, c.id AS company_id,
       c.verbose_logging, c.refresh_seconds, c.source_type, c.source_host, c.source_port,
       c.source_database
FROM agency_task t JOIN agency a ON t.agency_id = a.id JOIN company c ON a.company_id = c.id
JOIN client_group g ON c.group_id = g.id JOIN object_catalog o ON t.object_catalog_id = o.id
WHERE t.is_active AND a.is_enabled AND o.is_enabled AND c.is_enabled AND g.is_enabled
"""

_TASK_COLS_SQL = ("task_id, name, load_table, upsert_keys, query_tabla_destino, constraint_nombre, "
                  "query_constraint, extract_sql, schedule_seconds, last_run_at, run_on_company_token")

COMPANY_TASKS_SQL = f"SELECT company_token AS token, {_TASK_COLS_SQL} FROM ({_TASK_LIST_SQL}) WHERE run_on_company_token"
AGENCY_TASKS_SQL = f"SELECT agency_token AS token, {_TASK_COLS_SQL} FROM ({_TASK_LIST_SQL}) WHERE agency_token IS NOT NULL"
GROUP_TASKS_SQL = f"""
SELECT group_token, group_id, company_id, {_TASK_COLS_SQL},
       CASE WHEN source_type IS NULL OR source_type = '' THEN 'sqlserver' ELSE lower(source_type) END AS source_type,
       coalesce(source_host, '') AS source_host, source_port, coalesce(source_database, '') AS source_database
FROM ({_TASK_LIST_SQL})
"""
GROUP_SETTINGS_SQL = f"""
SELECT g.id AS group_id, coalesce(s.verbose, false) AS verbose,
       coalesce(s.refresh, 60)::INTEGER AS refresh_seconds, coalesce(s.n, 0)::BIGINT AS listed_tasks
FROM client_group g LEFT JOIN (
  SELECT group_id, bool_or(verbose_logging) AS verbose, min(nullif(refresh_seconds, 0)) AS refresh, count(*) AS n
  FROM ({_TASK_LIST_SQL}) GROUP BY group_id) s ON s.group_id = g.id
"""
TASK_DESCRIPTORS_SQL = """
SELECT t.id AS task_id,
       CASE WHEN o.upsert_keys IS NULL THEN []::VARCHAR[] ELSE
         list_filter(list_transform(string_split(o.upsert_keys, ','), lambda x: trim(x, E' \\t\\n\\r\\x0b\\x0c')), lambda x: x <> '') END AS keys,
       nullif(o.create_table_sql, '') AS create_table_sql,
       nullif(o.create_constraint_sql, '') AS create_constraint_sql,
       g.name || ' | ' || c.name || ' | ' || a.name AS label, a.name AS short_label
FROM agency_task t JOIN agency a ON t.agency_id = a.id JOIN company c ON a.company_id = c.id
JOIN client_group g ON c.group_id = g.id LEFT JOIN object_catalog o ON t.object_catalog_id = o.id
"""
TENANT_STATUS_SQL = f"""
WITH dir AS ({TOKEN_DIRECTORY_SQL}), tok AS (SELECT DISTINCT token FROM activity_log)
SELECT tok.token, CASE WHEN tok.token <> '' THEN d.token_kind END AS token_kind,
       d.group_id, d.company_id, d.agency_id,
       CASE WHEN tok.token = '' THEN 'missing'
            WHEN d.token_kind IS NULL THEN 'unknown'
            WHEN NOT coalesce(d.group_enabled, false) THEN 'group_disabled'
            WHEN d.token_kind <> 'group' AND NOT coalesce(d.company_enabled, false) THEN 'company_disabled'
            WHEN d.token_kind = 'agency' AND NOT coalesce(d.agency_enabled, false) THEN 'agency_disabled'
            ELSE 'ok' END AS status
FROM tok LEFT JOIN dir d ON tok.token = d.token
"""
_RESOLVED_NAMES_SQL = """
CASE WHEN d.token_kind IS NULL THEN '' WHEN d.token_kind = 'group' THEN '' ELSE coalesce(d.company_name, '') END AS resolved_company_name,
CASE WHEN d.token_kind IS NULL THEN '' ELSE coalesce(d.group_name, '') END AS resolved_group_name
"""
ENRICH_ACTIVITY_SQL = f"""
WITH dir AS ({TOKEN_DIRECTORY_SQL})
SELECT r.id, {_RESOLVED_NAMES_SQL}, r.company_name AS stored_company_name, r.group_name AS stored_group_name
FROM activity_log r LEFT JOIN dir d ON r.token = d.token
"""
INGEST_ACTIVITY_SQL = f"""
WITH dir AS ({TOKEN_DIRECTORY_SQL}), e AS (
  SELECT r.*, {_RESOLVED_NAMES_SQL} FROM activity_log r LEFT JOIN dir d ON r.token = d.token)
SELECT id, created_at, token, resolved_company_name AS company_name, resolved_group_name AS group_name,
       method, endpoint, status_code, response_ms, client_ip FROM e
"""
_ATTRIBUTED_SQL = f"""
WITH dir AS ({TOKEN_DIRECTORY_SQL}),
ev AS (SELECT * FROM client_events QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at) = 1),
own AS (SELECT t.id AS task_id, c.group_id, c.name AS task_company_name
        FROM agency_task t JOIN agency a ON t.agency_id = a.id JOIN company c ON a.company_id = c.id),
att AS (
  SELECT ev.*, d.token_kind, d.token_kind IS NOT NULL AS accepted,
    CASE WHEN d.token_kind IS NULL THEN NULL ELSE coalesce(d.group_name, '') END AS r_group,
    CASE WHEN d.token_kind IS NULL THEN NULL
         WHEN d.token_kind = 'group' THEN CASE WHEN own.group_id = d.group_id THEN own.task_company_name ELSE '' END
         ELSE coalesce(d.company_name, '') END AS r_company
  FROM ev LEFT JOIN dir d ON ev.token = d.token
  LEFT JOIN own ON regexp_full_match(ev.config_id, '[0-9]+') AND TRY_CAST(ev.config_id AS BIGINT) = own.task_id)
"""
ATTRIBUTE_EVENTS_SQL = _ATTRIBUTED_SQL + "SELECT id, token_kind, accepted, r_group AS group_name, r_company AS company_name FROM att"
INGEST_RUN_EVENTS_SQL = _ATTRIBUTED_SQL + """
SELECT id, created_at, token, token_kind, r_group AS group_name, r_company AS company_name, config_id,
       event_type, rows_loaded, CASE WHEN event_type = 'ok' THEN 1 ELSE 0 END AS is_acknowledged
FROM att WHERE accepted
"""
TASK_OWNERSHIP_SQL = f"""
WITH dir AS ({TOKEN_DIRECTORY_SQL}),
ev AS (SELECT DISTINCT id, token, config_id FROM client_events WHERE regexp_full_match(config_id, '[0-9]+')),
own AS (SELECT t.id AS task_id, t.agency_id, a.company_id, c.group_id
        FROM agency_task t JOIN agency a ON t.agency_id = a.id JOIN company c ON a.company_id = c.id)
SELECT ev.id, TRY_CAST(ev.config_id AS BIGINT) AS task_id,
       coalesce(CASE d.token_kind WHEN 'agency' THEN own.agency_id = d.agency_id
                                  WHEN 'company' THEN own.company_id = d.company_id
                                  WHEN 'group' THEN own.group_id = d.group_id END, false) AS owned
FROM ev LEFT JOIN dir d ON ev.token = d.token LEFT JOIN own ON TRY_CAST(ev.config_id AS BIGINT) = own.task_id
"""
TENANT_INVENTORY_SQL = """
SELECT g.id AS group_id,
  (SELECT count(*) FROM company c WHERE c.group_id = g.id) AS companies,
  (SELECT count(*) FROM company c WHERE c.group_id = g.id AND c.is_enabled) AS companies_enabled,
  (SELECT count(*) FROM agency a JOIN company c ON a.company_id = c.id WHERE c.group_id = g.id) AS agencies,
  (SELECT count(*) FROM agency a JOIN company c ON a.company_id = c.id WHERE c.group_id = g.id AND a.is_enabled) AS agencies_enabled,
  (SELECT count(*) FROM agency_task t JOIN agency a ON t.agency_id = a.id JOIN company c ON a.company_id = c.id WHERE c.group_id = g.id) AS tasks,
  (SELECT count(*) FROM agency_task t JOIN agency a ON t.agency_id = a.id JOIN company c ON a.company_id = c.id WHERE c.group_id = g.id AND t.is_active) AS tasks_active
FROM client_group g
"""
ORPHAN_REFERENCES_SQL = """
SELECT 'dms_customers_agency' AS check_name, count(*) AS bad_rows FROM dms_customers WHERE idAgency NOT IN (SELECT id FROM agency)
UNION ALL SELECT 'dms_services_agency', count(*) FROM dms_services WHERE idAgency NOT IN (SELECT id FROM agency)
UNION ALL SELECT 'dms_invoices_agency', count(*) FROM dms_invoices WHERE idAgency NOT IN (SELECT id FROM agency)
UNION ALL SELECT 'task_agency', count(*) FROM agency_task WHERE agency_id NOT IN (SELECT id FROM agency)
UNION ALL SELECT 'event_task_missing', count(DISTINCT id) FROM client_events
  WHERE regexp_full_match(config_id, '[0-9]+') AND TRY_CAST(config_id AS BIGINT) NOT IN (SELECT id FROM agency_task)
UNION ALL SELECT 'event_config_not_numeric', count(DISTINCT id) FROM client_events
  WHERE config_id <> '' AND NOT regexp_full_match(config_id, '[0-9]+')
"""


def decrypt_columns(spark: SparkSession, root: str, key: str | None = None, strict: bool = False) -> DataFrame:
    """Stored connection secrets of companies and groups, decrypted with the caller's key.

    The key comes from the argument or the session setting ``syncsmith.secret_key``. Each secret
    gets a status; with ``strict`` any secret that cannot be decrypted fails the query.
    """
    from syncsmith.functions.secrets import decrypt_secrets, require_decrypted

    key = key or spark.conf.get("syncsmith.secret_key", None)
    parts = []
    for table, column in (("company", "source_password"), ("client_group", "warehouse_password")):
        d = decrypt_secrets(_t(spark, root, table).select("id", column), column, key)
        if strict:
            d = require_decrypted(d, column)
        parts.append(d.select(
            F.lit(table).alias("table_name"), "id", F.lit(column).alias("column_name"),
            F.col(f"{column}_status").alias("status"), F.col(f"{column}_value").alias("value"),
        ))
    return parts[0].unionByName(parts[1])
