"""Full loads of the three extracts into warehouse tables.

A load is one lazy chain - conform, cleanse, keep the last version per key, merge - ended by one
write. The catalog supplies the key list; only that small metadata row is read on the driver.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from syncsmith.functions.common import trim_ws
from syncsmith.operators.conform import CUSTOMERS, INVOICES, SERVICES, LoadSpec, conform
from syncsmith.operators.merge import dedupe_last_wins, merge_with_ids
from syncsmith.operators.schema import declared_table, run_catalog_ddl
from syncsmith.plans.cycles import run_tasks
from syncsmith.plans.date_rule_sql import placeholder_date_sql
from syncsmith.session import new_run_dir
from syncsmith.sources.tables import read_table
from syncsmith.sources.versions import TableVersions
from syncsmith.sources.warehouse import append_events, publish, run_events, single_event

EXTRACT_OF = {"customers": "dms_customers", "services": "dms_services", "invoices": "dms_invoices"}
SPEC_OF = {"customers": CUSTOMERS, "services": SERVICES, "invoices": INVOICES}


def catalog_keys(spark: SparkSession, root: str, table: str) -> str | None:
    """The catalog's key text for a destination table (one metadata row)."""
    cat = read_table(spark, root, "object_catalog")
    row = (
        cat.where(F.lower(trim_ws(F.col("destination_table"))) == table.lower())
        .orderBy("id")
        .select("upsert_keys")
        .first()
    )
    return None if row is None else row["upsert_keys"]


def empty_target(spark: SparkSession, batch: DataFrame, id_col: str = "id") -> DataFrame:
    """An empty warehouse table shaped like the batch, led by a generated id."""
    fields = [T.StructField(id_col, T.LongType(), False)] + [
        f for f in batch.schema.fields if f.name.lower() != id_col.lower()
    ]
    return spark.createDataFrame([], T.StructType(fields))


def prepare_batch(extract: DataFrame, spec: LoadSpec, key_text: str | None) -> tuple[DataFrame, list[str]]:
    """Conform and cleanse an extract, then keep the last row per key."""
    batch, keys = conform(extract, spec, key_text)
    return dedupe_last_wins(batch, keys, spec.order_by), keys


def full_load(spark: SparkSession, root: str, table: str, out_dir: str | None = None) -> DataFrame:
    """Load one extract into an empty warehouse table and record the outcome as a run event."""
    out_dir = out_dir or new_run_dir(spark, f"load-{table}")
    events = f"{out_dir}/run_events"
    try:
        spec = SPEC_OF[table]
        batch, keys = prepare_batch(read_table(spark, root, EXTRACT_OF[table]), spec, catalog_keys(spark, root, table))
        merged = merge_with_ids(empty_target(spark, batch), batch, keys)
        result = publish(merged, f"{out_dir}/{table}")
        single_event(spark, events, table, "ok", result.count(), detail=f"{table} loaded")
        return result
    except Exception as exc:
        single_event(spark, events, table, "error", 0, detail=str(exc))
        raise


def sync_customers(spark: SparkSession, root: str) -> DataFrame:
    """Full load of the customers extract into the warehouse customers table."""
    return full_load(spark, root, "customers")


def sync_services(spark: SparkSession, root: str) -> DataFrame:
    """Full load of the service-order extract into the warehouse services table."""
    return full_load(spark, root, "services")


def sync_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Full load of the invoice extract into the warehouse invoices table."""
    return full_load(spark, root, "invoices")


SERVICE_COLUMNS = [
    "order_id", "idAgency", "ndClientDMS", "vin", "plate", "service_to_perform", "kms", "opened_at",
    "promise_date", "closed_date", "remarks", "labor_total", "updated_at", "extracted_at", "seq",
]
INVOICE_COLUMNS = [
    "invoice_id", "idAgency", "ndClientDMS", "client_bussines_name", "invoice_number", "invoice_date",
    "currency", "total", "updated_at", "extracted_at", "seq",
]
WATERMARK_FLOOR = "1900-01-01 00:00:00"


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def changed_rows(extract: DataFrame, tasks: DataFrame) -> DataFrame:
    """Rows of each task's agency changed after the task's watermark (NULL means 1900-01-01),
    with task_id added. NULL cursors are never taken. The watermark predicate is per task, so it
    is a join condition; a single watermark pushes down to the scan as a plain filter."""
    t = tasks.select(
        F.col("id").alias("task_id"), F.col("agency_id").alias("__agency"),
        F.coalesce(F.col("last_run_at"), F.lit(WATERMARK_FLOOR).cast("timestamp_ntz")).alias("__wm"),
    )
    j = extract.join(t, (F.col("idAgency").cast("bigint") == F.col("__agency")) & (F.col("updated_at") > F.col("__wm")))
    return j.select("task_id", *extract.columns)


def incremental_extract(spark: SparkSession, root: str) -> DataFrame:
    """Customer rows changed after each customers task's watermark, one copy per task."""
    tasks = _t(spark, root, "agency_task").where(F.col("object_catalog_id") == 1)
    return changed_rows(_t(spark, root, "dms_customers"), tasks)


def catalog_entry(spark: SparkSession, root: str, object_id: int):
    """One destination's row of the object catalog."""
    return _t(spark, root, "object_catalog").where(F.col("id") == object_id).first()


def task_events(report: DataFrame) -> DataFrame:
    """One run event per task of a report."""
    return report.select(
        "destination_table", F.col("task_id").cast("string").alias("config_id"),
        F.concat(F.col("destination_table"), F.lit(" #"), F.col("task_id").cast("string")).alias("task_name"),
        "event_type", "detail", "rows_loaded",
    )


def _run_object(spark: SparkSession, root: str, object_id: int, out_dir: str, incremental: bool, declared: T.StructType = T.StructType()) -> DataFrame:
    """Run all active tasks of one destination and keep their report; see ``cycles.run_tasks``."""
    entry = catalog_entry(spark, root, object_id)
    tasks = _t(spark, root, "agency_task").where(F.col("is_active") & (F.col("object_catalog_id") == object_id))
    tasks = tasks.select(F.col("id").alias("task_id"), "agency_id", "last_run_at")
    versions = TableVersions(spark, f"{out_dir}/{entry.destination_table}", declared)
    report = run_tasks(spark, _t(spark, root, EXTRACT_OF[entry.destination_table]), tasks, entry, versions, incremental)
    return publish(report.withColumn("destination_table", F.lit(entry.destination_table)), f"{out_dir}/task_state/{entry.destination_table}")


def watermark_sync_cycle(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One scheduler cycle for customers: extract each active task's changes, merge them into
    the warehouse table, then advance the task watermarks and record one event per task."""
    out_dir = out_dir or new_run_dir(spark, "cycle-customers")
    report = _run_object(spark, root, 1, out_dir, incremental=True)
    append_events(spark, f"{out_dir}/run_events", run_events(spark, task_events(report)))
    return report.select("task_id", "agency_id", "rows_extracted", "rows_loaded", "new_watermark")


def advanced_watermarks(tasks: DataFrame, events: DataFrame) -> DataFrame:
    """Per task: the latest successful run later than the watermark moves it; failures do not."""
    from syncsmith.functions.common import all_digits, id_from_text

    ok = events.where((F.col("event_type") == "ok") & all_digits(F.col("config_id"))).select(
        id_from_text(F.col("config_id")).alias("task_id"), "created_at"
    )
    t = tasks.select(F.col("id").alias("task_id"), "last_run_at")
    later = ok.join(t, "task_id").where(F.col("last_run_at").isNull() | (F.col("created_at") > F.col("last_run_at")))
    latest = later.groupBy("task_id").agg(F.max("created_at").alias("__new"))
    j = t.join(latest, "task_id", "left")
    new = F.coalesce(F.col("__new"), F.col("last_run_at"))
    return j.select(
        "task_id", "last_run_at", new.alias("new_last_run_at"),
        (~new.eqNullSafe(F.col("last_run_at"))).alias("advanced"),
    )


def advance_watermarks(spark: SparkSession, root: str) -> DataFrame:
    """Every task's watermark after its runs, written to the task state table."""
    state = advanced_watermarks(_t(spark, root, "agency_task"), _t(spark, root, "client_events"))
    return publish(state, f"{new_run_dir(spark, 'task-state')}/watermarks")


def conformed(spark: SparkSession, root: str, table: str, key_text: str | None) -> tuple[DataFrame, list[str]]:
    return conform(_t(spark, root, EXTRACT_OF[table]), SPEC_OF[table], key_text)


def append_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Service rows loaded through the keyless 'parts_sales' entry: every row is appended to ``target``, by default a
    new table. Loading the same extract twice doubles every row."""
    batch, keys = conformed(spark, root, "services", catalog_keys(spark, root, "parts_sales"))
    if keys:
        raise ValueError(f"append_load expects a keyless catalog entry, got keys {keys}")
    path = target or f"{new_run_dir(spark, 'append')}/parts_sales"
    batch.select(*SERVICE_COLUMNS).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def group_fan_in_sync(spark: SparkSession, root: str) -> DataFrame:
    """Each group's services table loaded from all its companies' agencies, last version wins.

    Groups are a column of one table written in one folder per group (one warehouse each), so
    all groups load in a single job instead of one job per group.
    """
    batch, keys = conformed(spark, root, "services", catalog_keys(spark, root, "services"))
    owner = _t(spark, root, "agency").select(F.col("id").alias("__agency"), F.col("company_id").alias("__company")).join(
        _t(spark, root, "company").select(F.col("id").alias("__company"), "group_id"), "__company"
    ).join(_t(spark, root, "client_group").select(F.col("id").alias("group_id")), "group_id")
    rows = batch.join(owner, F.col("idAgency").cast("bigint") == F.col("__agency")).select("group_id", *SERVICE_COLUMNS)
    reduced = dedupe_last_wins(rows, ["group_id", *keys], ("seq",))
    path = f"{new_run_dir(spark, 'fan-in')}/services"
    reduced.write.partitionBy("group_id").parquet(path)
    return spark.read.parquet(path).select(F.col("group_id").cast("bigint").alias("group_id"), *SERVICE_COLUMNS)


def multi_source_fan_in(spark: SparkSession, root: str) -> DataFrame:
    """Per company, invoice rows from all its agencies ranked by task order: the highest-ranked
    source wins on a shared key, then the latest row."""
    batch, keys = conformed(spark, root, "invoices", catalog_keys(spark, root, "invoices"))
    rank = _t(spark, root, "agency_task").where(F.col("object_catalog_id") == 3).groupBy(
        F.col("agency_id").alias("__agency")
    ).agg(F.max("id").alias("source_rank"))
    owner = rank.join(_t(spark, root, "agency").select(F.col("id").alias("__agency"), "company_id"), "__agency")
    rows = batch.join(owner, F.col("idAgency").cast("bigint") == F.col("__agency")).select(
        "company_id", "source_rank", *INVOICE_COLUMNS
    )
    return dedupe_last_wins(rows, ["company_id", *keys], ("source_rank", "seq"))


def sync_table(spark: SparkSession, root: str, out_dir: str | None = None, ddl_runner=None) -> DataFrame:
    """Run every active task on customers, services and invoices as a full load of its agency's
    rows and report each task's outcome.

    The catalog's DDL runs first, by default on this session's catalog, and a new table begins with the columns it
    declares. Tasks of one destination load together (the key includes the agency, so they never touch each
    other's rows); a task that fails reports 'error' and the others go on. Task state and events are kept.
    """
    out_dir = out_dir or new_run_dir(spark, "sync")
    log = run_catalog_ddl(spark, _t(spark, root, "object_catalog"), f"{out_dir}/ddl_log", ddl_runner)
    aborted = {r.object_id: r.message for r in log.where("outcome = 'abort'").collect()}

    def run(object_id: int) -> DataFrame:
        entry = catalog_entry(spark, root, object_id)
        if object_id in aborted:
            tasks = _t(spark, root, "agency_task").where(F.col("is_active") & (F.col("object_catalog_id") == object_id))
            none = F.lit(0).cast("long")
            return tasks.select(
                F.col("id").alias("task_id"), F.lit(entry.destination_table).alias("destination_table"), none.alias("rows_extracted"),
                none.alias("rows_loaded"), F.lit("error").alias("event_type"), F.lit(aborted[object_id]).alias("detail"),
            )
        ddl = entry.create_table_sql or ""
        declared = declared_table(ddl)[1] if ddl.strip() and ddl_runner is None else T.StructType()
        report = _run_object(spark, root, object_id, out_dir, incremental=False, declared=declared)
        return report.select("task_id", "destination_table", "rows_extracted", "rows_loaded", "event_type", "detail")

    with ThreadPoolExecutor(3) as pool:  # the destinations have nothing in common
        reports = list(pool.map(run, (1, 2, 3)))
    report = reduce(DataFrame.unionByName, reports)
    append_events(spark, f"{out_dir}/run_events", run_events(spark, task_events(report)))
    return report.drop("detail")


# Reference SQL (DuckDB) stating what the jobs above return, used by the tests.


INCREMENTAL_EXTRACT_SQL = """
SELECT t.id AS task_id, c.* FROM dms_customers c
JOIN agency_task t ON t.agency_id = c.idAgency AND t.object_catalog_id = 1
WHERE c.updated_at > coalesce(t.last_run_at, TIMESTAMP '1900-01-01 00:00:00')
"""
WATERMARK_SYNC_CYCLE_SQL = """
WITH t AS (SELECT * FROM agency_task WHERE is_active AND object_catalog_id = 1),
x AS (SELECT t.id AS task_id, c.* FROM t JOIN dms_customers c
      ON c.idAgency = t.agency_id AND c.updated_at > coalesce(t.last_run_at, TIMESTAMP '1900-01-01 00:00:00'))
SELECT t.id AS task_id, t.agency_id, count(x.seq) AS rows_extracted,
       (count(DISTINCT x.ndClientDMS) + coalesce(max(CASE WHEN x.seq IS NOT NULL AND x.ndClientDMS IS NULL THEN 1 ELSE 0 END), 0))::BIGINT AS rows_loaded,
       coalesce(max(x.updated_at), t.last_run_at) AS new_watermark
FROM t LEFT JOIN x ON x.task_id = t.id GROUP BY t.id, t.agency_id, t.last_run_at
"""
ADVANCE_WATERMARKS_SQL = """
WITH ok AS (SELECT DISTINCT id, TRY_CAST(config_id AS BIGINT) AS task_id, created_at FROM client_events
            WHERE event_type = 'ok' AND regexp_full_match(config_id, '[0-9]+'))
SELECT t.id AS task_id, t.last_run_at,
       coalesce(max(ok.created_at) FILTER (WHERE t.last_run_at IS NULL OR ok.created_at > t.last_run_at), t.last_run_at) AS new_last_run_at,
       coalesce(max(ok.created_at) FILTER (WHERE t.last_run_at IS NULL OR ok.created_at > t.last_run_at), t.last_run_at)
         IS DISTINCT FROM t.last_run_at AS advanced
FROM agency_task t LEFT JOIN ok ON ok.task_id = t.id GROUP BY t.id, t.last_run_at
"""
MULTI_SOURCE_FAN_IN_SQL = """
WITH r AS (SELECT agency_id, max(id) AS source_rank FROM agency_task WHERE object_catalog_id = 3 GROUP BY agency_id),
x AS (
  SELECT a.company_id, r.source_rank, i.invoice_id, i.idAgency, replace(i.ndClientDMS, chr(0), '') AS ndClientDMS,
         replace(coalesce(i.client_busines_name, i.client_business_name), chr(0), '') AS client_bussines_name,
         replace(i.invoice_number, chr(0), '') AS invoice_number,
         replace(CASE WHEN {bad} THEN NULL ELSE i.invoice_date END, chr(0), '') AS invoice_date,
         replace(i.currency, chr(0), '') AS currency, i.total, i.updated_at, i.extracted_at, i.seq
  FROM dms_invoices i JOIN r ON r.agency_id = i.idAgency JOIN agency a ON a.id = i.idAgency)
SELECT * FROM x QUALIFY row_number() OVER (PARTITION BY company_id, idAgency, invoice_id ORDER BY source_rank DESC, seq DESC) = 1
""".replace("{bad}", placeholder_date_sql("i.invoice_date"))
SYNC_TABLE_SQL = """
WITH t AS (SELECT * FROM agency_task WHERE is_active AND object_catalog_id IN (1, 2, 3)),
c AS (SELECT idAgency, count(*) AS n, count(DISTINCT ndClientDMS) + max(CASE WHEN ndClientDMS IS NULL THEN 1 ELSE 0 END) AS k FROM dms_customers GROUP BY 1),
s AS (SELECT idAgency, count(*) AS n, count(DISTINCT order_id) AS k FROM dms_services GROUP BY 1),
i AS (SELECT idAgency, count(*) AS n, count(DISTINCT invoice_id) AS k FROM dms_invoices GROUP BY 1)
SELECT t.id AS task_id,
       CASE t.object_catalog_id WHEN 1 THEN 'customers' WHEN 2 THEN 'services' ELSE 'invoices' END AS destination_table,
       coalesce(CASE t.object_catalog_id WHEN 1 THEN c.n WHEN 2 THEN s.n ELSE i.n END, 0) AS rows_extracted,
       coalesce(CASE t.object_catalog_id WHEN 1 THEN c.k WHEN 2 THEN s.k ELSE i.k END, 0)::BIGINT AS rows_loaded,
       'ok' AS event_type
FROM t LEFT JOIN c ON c.idAgency = t.agency_id LEFT JOIN s ON s.idAgency = t.agency_id LEFT JOIN i ON i.idAgency = t.agency_id
"""
