"""Column-level conforming jobs and data-quality reports over the raw extracts and feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from syncsmith.functions.dates import is_date_like, sanitize_date, watermark_literal
from syncsmith.functions.keys import split_key_list
from syncsmith.functions.text import decode_utf8, truncate_chars
from syncsmith.functions.text import strip_nul as drop_nul
from syncsmith.operators import conform as cf
from syncsmith.operators import profile
from syncsmith.operators.diff import snapshot_diff as diff_snapshots
from syncsmith.operators.merge import dedupe_last_wins as keep_last
from syncsmith.session import new_run_dir
from syncsmith.sources.tables import EXTRACTS, read_table
from syncsmith.sources.warehouse import publish
from syncsmith.plans.date_rule_sql import placeholder_date_sql, sanitized_date_sql

SNAPSHOT_FIELDS = [
    "schedule_seconds", "extract_sql", "load_table", "upsert_keys", "query_tabla_destino",
    "constraint_nombre", "query_constraint", "active",
]
CUSTOMER_KEYS = ["idAgency", "ndClientDMS"]


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def canonicalize_columns(spark: SparkSession, root: str) -> DataFrame:
    """Source and canonical name of every column of the service and invoice extracts."""
    rows = []
    for name, spec in (("dms_services", cf.SERVICES), ("dms_invoices", cf.INVOICES)):
        cols = _t(spark, root, name).columns
        for i, (src, canon) in enumerate(((c, cf.canonical_name(c, spec.synonyms)) for c in cols), start=1):
            rows.append((name, i, src, canon))
    return spark.createDataFrame(rows, "table_name string, position int, source_name string, canonical_name string")


def coalesce_duplicate_columns(spark: SparkSession, root: str) -> DataFrame:
    """Service rows with synonym columns collapsed to the rightmost non-null value."""
    df = cf.coalesce_duplicate_columns(cf.canonicalize_columns(_t(spark, root, "dms_services"), cf.SERVICES.synonyms))
    return df.select("seq", "service_to_perform", "kms")


def sanitize_dates(spark: SparkSession, root: str) -> DataFrame:
    """Every date-like text value of the three extracts, before and after the placeholder rule."""
    out = None
    for name in EXTRACTS:
        df = _t(spark, root, name)
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and is_date_like(f.name)]
        pairs = F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("original"), sanitize_date(F.col(c)).alias("cleaned"))
            for c in cols
        ])
        part = df.select(F.lit(name).alias("table_name"), "seq", F.inline(pairs))
        out = part if out is None else out.unionByName(part)
    return out


def decode_binary(spark: SparkSession, root: str) -> DataFrame:
    """Service remarks decoded from UTF-8 bytes."""
    return _t(spark, root, "dms_services").select("seq", decode_utf8(F.col("remarks")).alias("remarks"))


def truncate_strings(spark: SparkSession, root: str, limits: dict[str, int] | None = None) -> DataFrame:
    """Customer names and e-mails cut to their character limits."""
    limits = {k.lower(): v for k, v in (limits if limits is not None else {"name": 120, "email": 80}).items()}
    df = _t(spark, root, "dms_customers")

    def cut(c: str):
        return (truncate_chars(F.col(c), limits[c.lower()]) if c.lower() in limits else F.col(c)).alias(c)

    return df.select("seq", cut("name"), cut("email"))


def strip_nul(spark: SparkSession, root: str) -> DataFrame:
    """Customer rows with U+0000 removed from every text value."""
    df = _t(spark, root, "dms_customers")
    return df.select(*[
        strip_nul_col(f) for f in df.schema.fields
    ])


def strip_nul_col(f: T.StructField):
    c = F.col(f"`{f.name}`")
    return (drop_nul(c) if isinstance(f.dataType, T.StringType) else c).alias(f.name)


def _conformed_columns(spark: SparkSession, root: str) -> DataFrame:
    """(destination, columns) for the three extracts as their loads see them, after renaming."""
    rows = []
    for dest, extract in (("customers", "dms_customers"), ("services", "dms_services"), ("invoices", "dms_invoices")):
        spec = cf.spec_for(dest)
        cols = [cf.canonical_name(c, spec.synonyms) for c in _t(spark, root, extract).columns]
        rows.append((dest, cols, list(spec.fallback_keys), list(spec.drop_when_keyed)))
    return spark.createDataFrame(
        rows, "dest string, cols array<string>, fallback array<string>, drop_keyed array<string>"
    )


def _resolve(items, cols):
    """Key names matched to columns exactly, else ignoring case; unknown and repeats dropped."""
    matched = F.transform(
        items,
        lambda x: F.when(F.array_contains(cols, x), x).otherwise(
            F.try_element_at(F.filter(cols, lambda c: F.lower(c) == F.lower(x)), F.lit(1))
        ),
    )
    return F.array_distinct(F.filter(matched, lambda x: x.isNotNull()))


def natural_key_projection(spark: SparkSession, root: str) -> DataFrame:
    """Per catalog object: keys resolved against its extract's columns and columns to drop."""
    cat = _t(spark, root, "object_catalog")
    meta = _conformed_columns(spark, root)
    j = cat.join(meta, F.lower(F.trim(F.col("destination_table"))) == F.col("dest"), "left")
    cols = F.coalesce(F.col("cols"), F.array().cast("array<string>"))
    first = _resolve(split_key_list(F.col("upsert_keys")), cols)
    fallback = _resolve(F.coalesce(F.col("fallback"), F.array().cast("array<string>")), cols)
    keys = F.when(F.size(first) > 0, first).otherwise(fallback)
    lower_keys = F.transform(keys, F.lower)
    fb = F.coalesce(F.col("fallback"), F.array().cast("array<string>"))
    keyed = (F.size(fb) > 0) & F.forall(fb, lambda k: F.array_contains(lower_keys, F.lower(k)))
    drop_lower = F.transform(F.coalesce(F.col("drop_keyed"), F.array().cast("array<string>")), F.lower)
    dropped = F.when(keyed, F.filter(cols, lambda c: F.array_contains(drop_lower, F.lower(c)))).otherwise(
        F.array().cast("array<string>")
    )
    j = j.withColumn("__keys", keys).withColumn("__dropped", dropped)
    return j.select(
        F.col("id").alias("object_id"), "destination_table",
        F.filter("__keys", lambda k: ~F.array_contains(F.col("__dropped"), k)).alias("keys"),
        F.col("__dropped").alias("dropped_columns"),
    )


POSTGRES_TYPES = {
    "boolean": "BOOLEAN", "tinyint": "TEXT", "smallint": "TEXT", "int": "TEXT", "bigint": "TEXT",
    "float": "TEXT", "double": "TEXT", "timestamp": "TIMESTAMP", "timestamp_ntz": "TIMESTAMP",
    "date": "DATE", "string": "TEXT", "binary": "TEXT",
}
MYSQL_TYPES = {
    "boolean": "TINYINT(1)", "tinyint": "INT", "smallint": "INT", "int": "INT", "bigint": "INT",
    "float": "DOUBLE", "double": "DOUBLE", "timestamp": "DATETIME", "timestamp_ntz": "DATETIME",
    "date": "DATE", "string": "TEXT", "binary": "TEXT",
}


def warehouse_type(spark_type: T.DataType, profile_name: str = "postgres") -> str:
    name = spark_type.simpleString()
    if profile_name == "spark":
        return name
    if isinstance(spark_type, T.DecimalType):
        return "DECIMAL(18,4)"
    table = POSTGRES_TYPES if profile_name == "postgres" else MYSQL_TYPES
    return table.get(name, "TEXT")


def column_types(batch: DataFrame, table_name: str, profile_name: str = "postgres") -> DataFrame:
    """Warehouse type of each batch column; a column with no non-null value is TEXT.

    One aggregate counts non-null values of all columns at once; the mapping itself is per
    column metadata.
    """
    fields = batch.schema.fields
    counts = batch.agg(*[F.count(F.col(f"`{f.name}`")).alias(f"c{i}") for i, f in enumerate(fields)])
    entries = F.array(*[
        F.struct(
            F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("spark_type"),
            F.when(F.col(f"c{i}") == 0, F.lit("TEXT")).otherwise(F.lit(warehouse_type(f.dataType, profile_name))).alias("warehouse_type"),
        )
        for i, f in enumerate(fields)
    ])
    return counts.select(F.lit(table_name).alias("table_name"), F.inline(entries))


def warehouse_types(spark: SparkSession, root: str) -> DataFrame:
    """PostgreSQL column types of the conformed columns of the three extracts."""
    out = None
    for dest, extract in (("customers", "dms_customers"), ("services", "dms_services"), ("invoices", "dms_invoices")):
        spec = cf.spec_for(dest)
        batch = cf.cleanse(cf.coalesce_duplicate_columns(cf.canonicalize_columns(_t(spark, root, extract), spec.synonyms)), spec)
        part = column_types(batch, extract)
        out = part if out is None else out.unionByName(part)
    return out


def normalize_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Each task's watermark rendered as a source-dialect literal (UTC, milliseconds)."""
    t = _t(spark, root, "agency_task")
    iso = F.date_format(F.col("last_run_at"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return t.select(F.col("id").alias("task_id"), watermark_literal(iso).alias("literal"))


def load_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per agency: rows extracted, duplicate versions dropped and rows loaded by a customers load."""
    df = _t(spark, root, "dms_customers")
    per_key = df.groupBy("idAgency", "ndClientDMS").agg(F.count(F.lit(1)).alias("__n"))
    agg = per_key.groupBy("idAgency").agg(
        F.sum("__n").cast("bigint").alias("rows_extracted"), F.count(F.lit(1)).alias("rows_loaded")
    )
    return agg.select(
        "idAgency", "rows_extracted", (F.col("rows_extracted") - F.col("rows_loaded")).alias("duplicates_dropped"),
        "rows_loaded",
    )


def dedupe_last_wins(spark: SparkSession, root: str) -> DataFrame:
    """The last customer row per natural key, whole and uncleansed."""
    return keep_last(_t(spark, root, "dms_customers"), CUSTOMER_KEYS, ("seq",))


def data_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per extract column: nulls, empties, U+0000, placeholder dates and invalid UTF-8; written out."""
    out = None
    for name in EXTRACTS:
        part = profile.column_profile(_t(spark, root, name), name)
        out = part if out is None else out.unionByName(part)
    return publish(out, f"{new_run_dir(spark, 'profile')}/data_quality_profile")


def late_row_report(spark: SparkSession, root: str) -> DataFrame:
    """Per table and agency: rows a cursor-based load would skip as late."""
    out = None
    for name in EXTRACTS:
        part = profile.late_rows(_t(spark, root, name), name)
        out = part if out is None else out.unionByName(part)
    return out


def incremental_drift(spark: SparkSession, root: str) -> DataFrame:
    """Customer keys whose last version differs between cursor-based loads and a full load.

    A cursor load takes an extract's rows newer than the agency's watermark, and the watermark
    after an extract is the largest cursor seen so far, so the watermark an extract meets is the
    running maximum over earlier extracts - no sequential replay is needed.
    """
    df = _t(spark, root, "dms_customers")
    floors = profile.extract_cursor_floor(df)
    taken = df.join(floors, ["idAgency", "extracted_at"]).where(
        F.col("updated_at").isNotNull() & (F.col("cursor_floor").isNull() | (F.col("updated_at") > F.col("cursor_floor")))
    )
    cursor = taken.groupBy("idAgency", "ndClientDMS").agg(
        F.max(F.struct("extracted_at", "seq")).getField("seq").alias("cursor_seq")
    )
    full = df.groupBy("idAgency", "ndClientDMS").agg(F.max("seq").alias("full_seq"))
    c, f = cursor.alias("c"), full.alias("f")
    j = c.join(
        f, F.col("c.idAgency").eqNullSafe(F.col("f.idAgency")) & F.col("c.ndClientDMS").eqNullSafe(F.col("f.ndClientDMS")),
        "full_outer",
    )
    return j.where(~F.col("c.cursor_seq").eqNullSafe(F.col("f.full_seq"))).select(
        F.coalesce(F.col("f.idAgency"), F.col("c.idAgency")).alias("idAgency"),
        F.when(F.col("f.full_seq").isNotNull(), F.col("f.ndClientDMS")).otherwise(F.col("c.ndClientDMS")).alias("ndClientDMS"),
        F.col("c.cursor_seq"), F.col("f.full_seq"),
    )


def redelivery_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per feed: rows, distinct deliveries, redelivered copies and conflicting copies."""
    out = profile.redelivery(_t(spark, root, "client_events"), "id", "client_events")
    for name in EXTRACTS:
        out = out.unionByName(profile.redelivery(_t(spark, root, name), "seq", name))
    return out


def snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    return diff_snapshots(_t(spark, root, "config_snapshots"), "token", "snapshot_id", "taken_at", "id", SNAPSHOT_FIELDS)


def snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Tasks added, removed and fields changed between consecutive task lists of each token."""
    return snapshot_changes(spark, root).select(
        "token", "snapshot_id", F.col("id").alias("task_id"), "change", "field", "old_value", "new_value"
    )


def config_change_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per token and kind of change: how often, on how many tasks, first and last seen."""
    d = snapshot_changes(spark, root).withColumn(
        "kind", F.when(F.col("change") == "changed", F.col("field")).otherwise(F.col("change"))
    )
    return d.groupBy("token", "kind").agg(
        F.count(F.lit(1)).alias("changes"), F.count_distinct("id").alias("tasks"),
        F.min("taken_at").alias("first_at"), F.max("taken_at").alias("last_at"),
    )


def key_violations(batch: DataFrame, keys: list[str]) -> DataFrame:
    """Keys held by more than one distinct row (exact repeats count once), NULL equal to NULL."""
    return batch.distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)


def declared_target(spark: SparkSession, root: str) -> DataFrame:
    """Run each catalog object's declared DDL, log outcomes, and report the service keys the
    declared unique constraint would reject."""
    from syncsmith.operators.schema import run_catalog_ddl

    out = new_run_dir(spark, "declared")
    cat = _t(spark, root, "object_catalog")
    run_catalog_ddl(spark, cat, f"{out}/ddl_log")
    report = key_violations(_t(spark, root, "dms_services"), ["idAgency", "order_id"])
    return publish(report, f"{out}/services_key_violations").select("idAgency", "order_id", "n_rows")


def auto_create_target(spark: SparkSession, root: str) -> DataFrame:
    """Create the invoices table from the conformed batch when missing; describe its columns."""
    from syncsmith.operators.schema import create_table_from_batch, describe_table

    spec = cf.INVOICES
    from syncsmith.plans.loads import catalog_keys

    batch, keys = cf.conform(_t(spark, root, "dms_invoices"), spec, catalog_keys(spark, root, "invoices"))
    table = create_table_from_batch(spark, batch, "invoices", keys, new_run_dir(spark, "auto-create"))
    return describe_table(spark, table, keys)


# Reference SQL (DuckDB) stating what the jobs above return, used by the tests.


COALESCE_DUPLICATE_COLUMNS_SQL = """
SELECT seq, coalesce(service_to_perform, servicer_to_performe) AS service_to_perform, coalesce(kms, km) AS kms
FROM dms_services
"""
SANITIZE_DATES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, seq, '{c}' AS column_name, {c} AS original, {sanitized_date_sql(c)} AS cleaned FROM {t}"
    for t, c in (
        ("dms_customers", "birth_date"), ("dms_services", "promise_date"),
        ("dms_services", "closed_date"), ("dms_invoices", "invoice_date"),
    )
)
TRUNCATE_STRINGS_SQL = """
SELECT seq, CASE WHEN length(name) > 120 THEN substr(name, 1, 120) ELSE name END AS name,
       CASE WHEN length(email) > 80 THEN substr(email, 1, 80) ELSE email END AS email
FROM dms_customers
"""
STRIP_NUL_SQL = """
SELECT id, idAgency, replace(ndClientDMS, chr(0), '') AS ndClientDMS, replace(name, chr(0), '') AS name,
       replace(birth_date, chr(0), '') AS birth_date, replace(email, chr(0), '') AS email,
       replace(phone, chr(0), '') AS phone, updated_at, extracted_at, seq
FROM dms_customers
"""
NORMALIZE_TIMESTAMPS_SQL = """
SELECT id AS task_id,
       CASE WHEN last_run_at IS NULL THEN '1900-01-01 00:00:00'
            ELSE strftime(last_run_at, '%Y-%m-%d %H:%M:%S') || '.' ||
                 lpad(CAST((epoch_us(last_run_at) % 1000000) // 1000 AS VARCHAR), 3, '0') END AS literal
FROM agency_task
"""
LOAD_METRICS_SQL = """
SELECT idAgency, count(*) AS rows_extracted,
       count(*) - (count(DISTINCT ndClientDMS) + max(CASE WHEN ndClientDMS IS NULL THEN 1 ELSE 0 END)) AS duplicates_dropped,
       count(DISTINCT ndClientDMS) + max(CASE WHEN ndClientDMS IS NULL THEN 1 ELSE 0 END) AS rows_loaded
FROM dms_customers GROUP BY idAgency
"""
DEDUPE_LAST_WINS_SQL = """
SELECT * FROM dms_customers QUALIFY row_number() OVER (PARTITION BY idAgency, ndClientDMS ORDER BY seq DESC) = 1
"""


def _floors_sql(t: str) -> str:
    return f"""(SELECT idAgency, extracted_at,
        max(m) OVER (PARTITION BY idAgency ORDER BY extracted_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS floor
      FROM (SELECT idAgency, extracted_at, max(updated_at) AS m FROM {t} GROUP BY 1, 2))"""


LATE_ROW_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, r.idAgency, count(*) AS rows,
       count(*) FILTER (WHERE r.updated_at <= f.floor) AS late_rows,
       count(*) FILTER (WHERE r.updated_at IS NULL) AS null_cursor_rows,
       max(date_sub('second', r.updated_at, f.floor)) FILTER (WHERE r.updated_at <= f.floor) AS max_lag_seconds
FROM {t} r JOIN {_floors_sql(t)} f ON r.idAgency = f.idAgency AND r.extracted_at = f.extracted_at
GROUP BY r.idAgency"""
    for t in ("dms_customers", "dms_services", "dms_invoices")
)
INCREMENTAL_DRIFT_SQL = f"""
WITH c AS (
  SELECT r.idAgency, r.ndClientDMS, arg_max(r.seq, (r.extracted_at, r.seq)) AS cursor_seq
  FROM dms_customers r JOIN {_floors_sql('dms_customers')} f ON r.idAgency = f.idAgency AND r.extracted_at = f.extracted_at
  WHERE r.updated_at IS NOT NULL AND (f.floor IS NULL OR r.updated_at > f.floor) GROUP BY 1, 2),
f AS (SELECT idAgency, ndClientDMS, max(seq) AS full_seq FROM dms_customers GROUP BY 1, 2)
SELECT coalesce(f.idAgency, c.idAgency) AS idAgency,
       CASE WHEN f.full_seq IS NOT NULL THEN f.ndClientDMS ELSE c.ndClientDMS END AS ndClientDMS,
       c.cursor_seq, f.full_seq
FROM c FULL JOIN f ON c.idAgency IS NOT DISTINCT FROM f.idAgency AND c.ndClientDMS IS NOT DISTINCT FROM f.ndClientDMS
WHERE c.cursor_seq IS DISTINCT FROM f.full_seq
"""
REDELIVERY_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, count(DISTINCT {k}) AS distinct_rows,
       (SELECT count(*) FROM {t}) - count(DISTINCT {k}) AS redelivered,
       (SELECT count(*) FROM (SELECT {k} FROM (SELECT DISTINCT * FROM {t}) GROUP BY {k} HAVING count(*) > 1)) AS conflicting
FROM {t}"""
    for t, k in (("client_events", "id"), ("dms_customers", "seq"), ("dms_services", "seq"), ("dms_invoices", "seq"))
)
_SNAPSHOT_PAIRS_SQL = """
WITH s AS (SELECT * FROM config_snapshots QUALIFY row_number() OVER (PARTITION BY snapshot_id, id ORDER BY taken_at) = 1),
h AS (SELECT DISTINCT token, snapshot_id, taken_at FROM s),
p AS (SELECT * FROM (SELECT token, snapshot_id, taken_at,
        lag(snapshot_id) OVER (PARTITION BY token ORDER BY taken_at, snapshot_id) AS prev FROM h) WHERE prev IS NOT NULL),
n AS (SELECT p.token, p.snapshot_id, p.taken_at, s.* EXCLUDE (token, snapshot_id, taken_at) FROM p JOIN s ON s.token = p.token AND s.snapshot_id = p.snapshot_id),
o AS (SELECT p.token, p.snapshot_id, p.taken_at, s.* EXCLUDE (token, snapshot_id, taken_at) FROM p JOIN s ON s.token = p.token AND s.snapshot_id = p.prev),
j AS (SELECT coalesce(n.token, o.token) AS token, coalesce(n.snapshot_id, o.snapshot_id) AS snapshot_id,
             coalesce(n.taken_at, o.taken_at) AS taken_at, coalesce(n.id, o.id) AS task_id,
             n.id IS NOT NULL AS in_n, o.id IS NOT NULL AS in_o,
             o.schedule_seconds::VARCHAR AS o_schedule_seconds, n.schedule_seconds::VARCHAR AS n_schedule_seconds,
             o.extract_sql AS o_extract_sql, n.extract_sql AS n_extract_sql,
             o.load_table AS o_load_table, n.load_table AS n_load_table,
             to_json(o.upsert_keys)::VARCHAR AS o_upsert_keys, to_json(n.upsert_keys)::VARCHAR AS n_upsert_keys,
             o.query_tabla_destino AS o_query_tabla_destino, n.query_tabla_destino AS n_query_tabla_destino,
             o.constraint_nombre AS o_constraint_nombre, n.constraint_nombre AS n_constraint_nombre,
             o.query_constraint AS o_query_constraint, n.query_constraint AS n_query_constraint,
             o.active::VARCHAR AS o_active, n.active::VARCHAR AS n_active
      FROM n FULL JOIN o ON n.token = o.token AND n.snapshot_id = o.snapshot_id AND n.id = o.id),
d AS (
  SELECT token, snapshot_id, taken_at, task_id, 'added' AS change, NULL::VARCHAR AS field, NULL::VARCHAR AS old_value, NULL::VARCHAR AS new_value FROM j WHERE NOT in_o
  UNION ALL SELECT token, snapshot_id, taken_at, task_id, 'removed', NULL, NULL, NULL FROM j WHERE NOT in_n
""" + "".join(
    f"  UNION ALL SELECT token, snapshot_id, taken_at, task_id, 'changed', '{f}', o_{f}, n_{f} FROM j "
    f"WHERE in_n AND in_o AND o_{f} IS DISTINCT FROM n_{f}\n"
    for f in SNAPSHOT_FIELDS
) + ")\n"
SNAPSHOT_DIFF_SQL = _SNAPSHOT_PAIRS_SQL + "SELECT token, snapshot_id, task_id, change, field, old_value, new_value FROM d"
CONFIG_CHANGE_SUMMARY_SQL = _SNAPSHOT_PAIRS_SQL + """
SELECT token, CASE WHEN change = 'changed' THEN field ELSE change END AS kind, count(*) AS changes,
       count(DISTINCT task_id) AS tasks, min(taken_at) AS first_at, max(taken_at) AS last_at
FROM d GROUP BY 1, 2
"""
DECLARED_TARGET_SQL = """
SELECT idAgency, order_id, count(*) AS n_rows FROM (SELECT DISTINCT * FROM dms_services)
GROUP BY idAgency, order_id HAVING count(*) > 1
"""
