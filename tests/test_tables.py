"""Reading tables whose columns differ from the declared ones, and jobs that run again on what they stored."""

import os

import pytest
from pyspark.sql import functions as F

from syncsmith.operators.conform import SERVICES, canonicalize_columns, coalesce_duplicate_columns
from syncsmith.plans import loads, quality, tenancy
from syncsmith.sources.tables import read_table

CONTROL = ["client_group", "company", "agency", "agency_task", "activity_log"]


def changed(spark, sf, tmp_path, name, change):
    change(spark.read.parquet(f"{sf}/{name}.parquet")).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_further_columns_keep_their_values(spark, sf, tmp_path):
    root = changed(spark, sf, tmp_path, "dms_services", lambda df: df.withColumnRenamed("service_to_perform", "servicer_to_performm").withColumn("new", F.lit(7)))
    table = read_table(spark, root, "dms_services")
    assert table.where("new = 7").count() == table.count()
    merged = coalesce_duplicate_columns(canonicalize_columns(table, SERVICES.synonyms))
    before = quality.coalesce_duplicate_columns(spark, sf)
    assert merged.select("seq", "service_to_perform", "kms").exceptAll(before).isEmpty()


def test_reported_names_are_those_of_the_file(spark, sf, tmp_path):
    changed(spark, sf, tmp_path, "dms_invoices", lambda df: df)
    root = changed(spark, sf, tmp_path, "dms_services", lambda df: df.withColumnRenamed("km", "KM").withColumn("new", F.lit(7)))
    names = {r.source_name: r.canonical_name for r in quality.canonicalize_columns(spark, root).collect()}
    assert names["KM"] == "kms" and names["new"] == "new"


def test_missing_column_is_an_error(spark, sf, tmp_path):
    root = changed(spark, sf, tmp_path, "dms_services", lambda df: df.drop("vin", "km"))
    with pytest.raises(ValueError, match="lacks the columns vin$"):
        read_table(spark, root, "dms_services")


def test_unknown_tokens_are_quarantined_once(spark, sf, tmp_path):
    """Every third event gets a token made up for the test."""
    for name in CONTROL:
        os.symlink(f"{sf}/{name}.parquet", tmp_path / f"{name}.parquet")
    unknown = F.when(F.col("id") % 3 == 0, "made-up").otherwise(F.col("token"))
    root = changed(spark, sf, tmp_path, "client_events", lambda df: df.withColumn("token", unknown))
    first = tenancy.ingest_run_events(spark, root, f"{tmp_path}/log").count()
    assert tenancy.ingest_run_events(spark, root, f"{tmp_path}/log").count() == first > 0
    held = spark.read.parquet(f"{tmp_path}/log/quarantine")
    assert held.count() == held.select("id").distinct().count() > 0


def test_token_directory_is_broadcast_and_filters_come_first(spark, sf):
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan(tenancy.enrich_activity(spark, sf))
    events = plan(tenancy.distinct_events(spark, sf, "event_type = 'error'"))
    assert events.index("Aggregate") < events.index("Filter")


def test_groups_are_bigint(spark, sf):
    assert dict(loads.group_fan_in_sync(spark, sf).dtypes)["group_id"] == "bigint"
