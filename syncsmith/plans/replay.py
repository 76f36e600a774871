"""Extracts as a sequence of incremental loads, applied in one pass.

A load is the group of rows sharing ``extracted_at``. The last row per key and load, with the time until which it
was valid, makes a history table; what the warehouse table held after any load is a filter on it. So many thousand
loads cost one shuffle of the extract instead of one rewritten table each.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from syncsmith.operators.conform import LoadSpec, conform
from syncsmith.operators.merge import dedupe_last_wins, key_condition, number_rows
from syncsmith.plans.loads import EXTRACT_OF, SPEC_OF, catalog_keys
from syncsmith.session import new_run_dir
from syncsmith.sources.tables import read_table
from syncsmith.sources.warehouse import publish, read_if_exists, run_events

STATE_SCHEMA = "attempt string, finished_at timestamp, max_id bigint"
SENT = ("updated_at", "extracted_at", "seq")  # when a row was sent, not what it says


def numbered_keys(batch: DataFrame, keys: Sequence[str], known: DataFrame | None = None) -> DataFrame:
    """``keys``, ``id`` and ``first_at`` of every key: ids count up in the order in which keys first appear.

    Keys in ``known``, an earlier result, keep their row, and new ids are larger than all of its ids.
    """
    first = batch.groupBy(*keys).agg(F.min("extracted_at").alias("first_at"))
    if known is None:
        return number_rows(first, "id", 0, ["first_at", *keys])
    base = known.agg(F.coalesce(F.max("id"), F.lit(0)).alias("id")).first()["id"]
    fresh = first.alias("b").join(known.alias("t"), key_condition("b", "t", keys), "left_anti")
    return known.unionByName(number_rows(fresh, "id", base, ["first_at", *keys]))


def versions(batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The last row per key and load, with ``valid_from`` and ``valid_to``, NULL for a key's newest version."""
    last = dedupe_last_wins(batch, [*keys, "extracted_at"])
    order = Window.partitionBy(*keys).orderBy("extracted_at")
    return last.withColumn("valid_from", F.col("extracted_at")).withColumn("valid_to", F.lead("extracted_at").over(order))


def table_at(history: DataFrame, at=None) -> DataFrame:
    """The table as the loads up to the time ``at`` left it; by default as the last one did."""
    valid = F.col("valid_to").isNull()
    if at is not None:
        valid = (F.col("valid_from") <= F.lit(at)) & (valid | (F.col("valid_to") > F.lit(at)))
    return history.where(valid).drop("valid_from", "valid_to")


def extend_history(spark: SparkSession, extract: DataFrame, spec: LoadSpec, key_text: str | None, out_dir: str) -> DataFrame:
    """Add the extract's loads to the history in ``out_dir`` and return it, led by a generated ``id`` per key.

    Each attempt writes to a folder of its own and counts once the state names it, so a stopped run leaves nothing
    behind that a later one would read. Loads already in the history are skipped; ids never change. One run event
    is kept per load.
    """
    batch, keys = conform(extract, spec, key_text)
    state = read_if_exists(spark, f"{out_dir}/_state", STATE_SCHEMA)
    last = None if state is None else state.orderBy(F.desc("finished_at")).first()
    known = None
    if last is not None:
        before = f"{out_dir}/{last['attempt']}"
        known, events = spark.read.parquet(f"{before}/keys"), spark.read.parquet(f"{before}/run_events")
        batch = batch.join(events.select(F.col("extracted_at")), "extracted_at", "left_anti").select(*batch.columns)
        stored = spark.read.parquet(f"{before}/history").drop("id", "valid_from", "valid_to")
        all_rows = stored.unionByName(batch, allowMissingColumns=True)
    else:
        all_rows = batch
    attempt = f"attempt-{uuid.uuid4().hex[:12]}"
    path = f"{out_dir}/{attempt}"
    ids = publish(numbered_keys(batch, keys, known), f"{path}/keys")
    found = versions(all_rows, keys).alias("v").join(ids.alias("k"), key_condition("v", "k", keys))
    history = publish(found.select("k.id", "v.*"), f"{path}/history")
    loads = history.groupBy("extracted_at").agg(F.count(F.lit(1)).alias("rows_loaded"))
    done = run_events(spark, loads.select(
        F.lit(spec.table).alias("destination_table"), F.lit("").alias("config_id"), F.col("extracted_at").cast("string").alias("task_name"),
        F.lit("ok").alias("event_type"), F.lit("").alias("detail"), "rows_loaded",
    ))
    publish(done.withColumn("extracted_at", F.col("task_name").cast("timestamp_ntz")), f"{path}/run_events")
    top = ids.agg(F.max("id").alias("max_id"))
    top.select(F.lit(attempt).alias("attempt"), F.current_timestamp().alias("finished_at"), "max_id").write.mode("append").parquet(f"{out_dir}/_state")
    return history


def _history(spark: SparkSession, root: str, table: str, out_dir: str | None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, f"history-{table}")
    return extend_history(spark, read_table(spark, root, EXTRACT_OF[table]), SPEC_OF[table], catalog_keys(spark, root, table), out_dir)


def hourly_incremental_sync(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The customers table after all extracts were loaded one by one; ``out_dir`` continues an earlier run."""
    return table_at(_history(spark, root, "customers", out_dir))


def customer_history(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every version that a customer had in the warehouse, and when it was valid."""
    return _history(spark, root, "customers", out_dir).select(
        "idAgency", "ndClientDMS", "valid_from", "valid_to", "name", "birth_date", "email", "phone", "updated_at", "seq"
    )


def surrogate_keys(spark: SparkSession, root: str, known: DataFrame | None = None) -> DataFrame:
    """Each service order's generated id and the day it was first loaded."""
    batch, keys = conform(read_table(spark, root, EXTRACT_OF["services"]), SPEC_OF["services"], catalog_keys(spark, root, "services"))
    return numbered_keys(batch, keys, known).select("idAgency", "order_id", "id", F.to_date("first_at").alias("first_day"))


def change_counts(batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per agency and load: keys inserted, keys with a changed value, and keys sent again unchanged."""
    last = dedupe_last_wins(batch, [*keys, "extracted_at"])
    values = F.struct(*[c for c in last.columns if c not in SENT])
    order = Window.partitionBy(*keys).orderBy("extracted_at")
    last = last.select("idAgency", "extracted_at", values.alias("now"), F.lag(values).over(order).alias("before"))
    count = lambda condition: F.count_if(condition).alias
    return last.groupBy("idAgency", "extracted_at").agg(
        count(F.col("before").isNull())("rows_inserted"),
        count(F.col("before").isNotNull() & (F.col("before") != F.col("now")))("rows_changed"),
        count(F.col("before") == F.col("now"))("rows_unchanged"),
    )


def merge_change_counts(spark: SparkSession, root: str) -> DataFrame:
    """What each load of each extract changed, to tell real changes from rows sent again."""
    out = None
    for table, extract in EXTRACT_OF.items():
        batch, keys = conform(read_table(spark, root, extract), SPEC_OF[table], catalog_keys(spark, root, table))
        counts = change_counts(batch, keys).select(F.lit(extract).alias("table_name"), "*")
        out = counts if out is None else out.unionByName(counts)
    return out
