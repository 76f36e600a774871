"""Declared schemas of the control tables, logs and raw extracts, and readers for them.

A table keeps every column of its file. Declared columns get their declared type, and one that the file lacks
is an error, so a drifted file fails loudly instead of losing values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    "client_group": (
        "id bigint, name string, is_enabled boolean, group_token string, warehouse_host string, "
        "warehouse_port int, warehouse_database string, warehouse_username string, "
        "warehouse_password string"
    ),
    "object_catalog": (
        "id bigint, destination_table string, upsert_keys string, create_table_sql string, "
        "constraint_name string, create_constraint_sql string, is_enabled boolean"
    ),
    "company": (
        "id bigint, group_id bigint, name string, company_token string, is_enabled boolean, "
        "verbose_logging boolean, refresh_seconds int, source_type string, source_dsn string, "
        "source_host string, source_port int, source_database string, source_username string, "
        "source_password string"
    ),
    "agency": "id bigint, company_id bigint, name string, is_enabled boolean, agency_token string",
    "agency_task": (
        "id bigint, agency_id bigint, object_catalog_id bigint, extract_sql string, "
        "schedule_seconds int, is_active boolean, run_on_company_token boolean, "
        "last_run_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "client_events": (
        "id bigint, created_at timestamp_ntz, token string, group_name string, company_name string, "
        "config_id string, task_name string, event_type string, detail string, rows_loaded bigint, "
        "is_acknowledged int"
    ),
    "activity_log": (
        "id bigint, created_at timestamp_ntz, token string, company_name string, group_name string, "
        "method string, endpoint string, status_code int, response_ms int, error_detail string, "
        "client_ip string"
    ),
    "config_snapshots": (
        "snapshot_id bigint, taken_at timestamp_ntz, token string, id string, name string, "
        "schedule_seconds int, extract_sql string, load_table string, upsert_keys array<string>, "
        "query_tabla_destino string, constraint_nombre string, query_constraint string, "
        "active boolean"
    ),
    "dms_customers": (
        "id bigint, idAgency int, ndClientDMS string, name string, birth_date string, email string, "
        "phone string, updated_at timestamp_ntz, extracted_at timestamp_ntz, seq bigint"
    ),
    "dms_services": (
        "order_id bigint, idAgency int, ndClientDMS string, vin string, plate string, "
        "servicer_to_performe string, service_to_perform string, km int, kms int, "
        "opened_at timestamp_ntz, promise_date string, closed_date string, remarks binary, "
        "labor_total decimal(18,4), updated_at timestamp_ntz, extracted_at timestamp_ntz, seq bigint"
    ),
    "dms_invoices": (
        "invoice_id bigint, idAgency int, ndClientDMS string, client_business_name string, "
        "client_busines_name string, invoice_number string, invoice_date string, currency string, "
        "total decimal(20,6), updated_at timestamp_ntz, extracted_at timestamp_ntz, seq bigint"
    ),
}

# Spellings of one source column; a file needs only one of each group.
SPELLINGS = (
    {"servicer_to_performe", "service_to_perform"},
    {"km", "kms"},
    {"client_business_name", "client_busines_name"},
)

EXTRACTS = ("dms_customers", "dms_services", "dms_invoices")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a folder: all its columns, declared ones with their declared type."""
    return _typed(spark.read.parquet(table_path(root, name)), name)


def _typed(table: DataFrame, name: str) -> DataFrame:
    declared = {f.name.lower(): f.dataType for f in StructType.fromDDL(SCHEMAS[name])} if name in SCHEMAS else {}
    present = {c.lower() for c in table.columns}
    missing = [c for c in declared if not present & next((group for group in SPELLINGS if c in group), {c})]
    if missing:
        raise ValueError(f"{name} lacks the columns {', '.join(missing)}")
    typed = ((f, declared.get(f.name.lower(), f.dataType)) for f in table.schema)
    return table.select(*(F.col(f"`{f.name}`") if f.dataType == kind else F.col(f"`{f.name}`").cast(kind).alias(f.name) for f, kind in typed))


def stream_source_path(root: str, name: str) -> str:
    """Path for a file stream over one table.

    A file stream source wants a folder or a glob; the glob below matches the table whether it is
    a single parquet file or a folder of part files.
    """
    return f"{root.rstrip('/')}/{name}.parque[t]"


def read_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Open a table as a stream of newly arriving files: all columns that its files have at the start.

    A column that comes later is taken up when the query is started anew.
    """
    there = spark.read.option("mergeSchema", "true").parquet(path).schema
    reader = spark.readStream.schema(there)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _typed(reader.parquet(path), name)
