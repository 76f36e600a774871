"""Rows that cursor-based loads left missing or outdated in the warehouse, and their repair."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncsmith.operators.conform import conform
from syncsmith.operators.merge import dedupe_last_wins, key_condition
from syncsmith.operators.profile import extract_cursor_floor
from syncsmith.plans.loads import EXTRACT_OF, SPEC_OF, catalog_keys
from syncsmith.session import new_run_dir
from syncsmith.sources.tables import read_table
from syncsmith.sources.versions import TableVersions
from syncsmith.sources.warehouse import append_events, publish, run_events


def cursor_loaded(extract: DataFrame, keys: list[str]) -> DataFrame:
    """The rows that loads by cursor leave: each took what was newer than all cursor values that its agency had sent before."""
    floors = extract_cursor_floor(extract).hint("merge")  # grows with the extract: too large to be broadcast
    taken = extract.join(floors, ["idAgency", "extracted_at"]).where("updated_at > cursor_floor or (cursor_floor is null and updated_at is not null)")
    return dedupe_last_wins(taken.select(*extract.columns), keys, ("extracted_at", "seq"))


def repair(table: TableVersions, extract: DataFrame, keys: list[str], folder: str) -> DataFrame:
    """Bring a stored table up to its source's last rows and count, per agency, what it lacked.

    Only rows with a missing key or another version are merged; all others, and the ids of outdated ones, stay.
    """
    stored = table.rows().select(*keys, F.col("seq").alias("stored_seq"), F.lit(True).alias("there")).hint("merge")
    last = dedupe_last_wins(extract, keys).alias("s").join(stored.alias("t"), key_condition("s", "t", keys), "left")
    state = F.when(F.col("there").isNull(), "missing").when(~F.col("stored_seq").eqNullSafe(F.col("s.seq")), "outdated")
    compared = publish(last.select("s.*", state.alias("_state")), f"{folder}/compared")
    wrong = compared.where("_state is not null").drop("_state")
    if not wrong.isEmpty():
        table.merge(wrong, keys)
    return compared.groupBy("idAgency").agg(
        F.count("*").alias("keys"), F.count_if(F.col("_state") == "missing").alias("missing"),
        F.count_if(F.col("_state") == "outdated").alias("outdated"),
    )


def warehouse_repair(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Repair the customers, services and invoices tables that loads by cursor wrote, and report what they lacked."""
    out_dir = out_dir or new_run_dir(spark, "repair")

    def run(name: str) -> DataFrame:
        source = EXTRACT_OF[name]
        extract, keys = conform(read_table(spark, root, source), SPEC_OF[name], catalog_keys(spark, root, name))
        table = TableVersions(spark, f"{out_dir}/{name}")
        table.merge(cursor_loaded(extract, keys), keys)
        report = repair(table, extract, keys, f"{out_dir}/{name}/repair")
        return publish(report.select(F.lit(source).alias("table_name"), "*"), f"{out_dir}/{name}/report")

    with ThreadPoolExecutor(3) as pool:  # the tables have nothing in common
        report = reduce(DataFrame.unionByName, pool.map(run, EXTRACT_OF))
    done = report.groupBy("table_name").agg(F.sum(F.col("missing") + F.col("outdated")).alias("rows_loaded"))
    append_events(spark, f"{out_dir}/run_events", run_events(spark, done.select(
        F.regexp_replace("table_name", "^dms_", "").alias("destination_table"), F.lit("").alias("config_id"),
        F.concat(F.lit("repair "), F.col("table_name")).alias("task_name"), F.lit("ok").alias("event_type"), F.lit("").alias("detail"), "rows_loaded",
    )))
    return report


def _repair_sql(source: str, key: str) -> str:
    return f"""
SELECT '{source}' AS table_name, f.idAgency, count(*) AS keys, count(*) FILTER (c.seq IS NULL) AS missing,
       count(*) FILTER (c.seq <> f.seq) AS outdated
FROM (SELECT idAgency, {key} AS k, max(seq) AS seq FROM {source} GROUP BY ALL) f
LEFT JOIN (
  SELECT r.idAgency, r.{key} AS k, arg_max(r.seq, (r.extracted_at, r.seq)) AS seq FROM {source} r
  WHERE r.updated_at > coalesce((SELECT max(e.updated_at) FROM {source} e WHERE e.idAgency = r.idAgency AND e.extracted_at < r.extracted_at),
                                TIMESTAMP '-infinity')
  GROUP BY ALL) c ON c.idAgency = f.idAgency AND c.k IS NOT DISTINCT FROM f.k
GROUP BY f.idAgency"""


# Reference SQL (DuckDB), used by the tests.
WAREHOUSE_REPAIR_SQL = "\nUNION ALL".join(
    _repair_sql(source, key) for source, key in (("dms_customers", "ndClientDMS"), ("dms_services", "order_id"), ("dms_invoices", "invoice_id"))
)
