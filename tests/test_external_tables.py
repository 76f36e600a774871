"""Upserts into other databases, and the types of tables that loads create."""

import duckdb
import pytest
from pyspark.sql import types as T

from oracle import assert_matches
from syncsmith.plans import learning, loads, quality

COLUMNS, KEYS = ["a", "b", "v"], ["a", "b"]


def test_warehouse_types(spark, sf):
    found = {(r.table_name, r.column_name): (r.spark_type, r.warehouse_type) for r in quality.warehouse_types(spark, sf).collect()}
    assert found["dms_invoices", "total"] == ("decimal(20,6)", "DECIMAL(18,4)")
    assert found["dms_services", "remarks"] == ("string", "TEXT")
    assert found["dms_customers", "updated_at"] == ("timestamp_ntz", "TIMESTAMP")
    assert found["dms_services", "kms"] == ("int", "TEXT") and ("dms_services", "km") not in found
    assert quality.warehouse_type(T.DecimalType(20, 6), "spark") == "decimal(20,6)"
    empty = spark.createDataFrame([(None, True)], "at timestamp, flag boolean")
    assert [r.warehouse_type for r in quality.column_types(empty, "t").collect()] == ["TEXT", "BOOLEAN"]


def test_created_target_has_the_columns_of_the_batch(spark, sf):
    rows = sorted(quality.auto_create_target(spark, sf).collect())
    loaded = loads.sync_invoices(spark, sf)
    assert [r.column_name for r in rows] == loaded.columns and rows[0].data_type == "bigint"
    assert {r.column_name for r in rows if r.is_key} == {"idAgency", "invoice_id"}
    assert len({r.position for r in rows}) == len(rows)


def test_full_invoice_load(spark, sf):
    out = loads.sync_invoices(spark, sf)
    assert out.select("id").distinct().count() == out.where("id is not null").count() == out.count()
    assert_matches(
        out.select("idAgency", "invoice_id", "client_bussines_name", "total", "seq"),
        "SELECT idAgency, invoice_id, replace(coalesce(client_busines_name, client_business_name), chr(0), '') AS client_bussines_name, total, seq "
        "FROM dms_invoices QUALIFY row_number() OVER (PARTITION BY idAgency, invoice_id ORDER BY seq DESC) = 1", sf,
    )


@pytest.mark.parametrize("table", ["dms_customers", "dms_services", "dms_invoices"])
def test_quality_profile(spark, sf, table):
    source = spark.read.parquet(f"{sf}/{table}.parquet")
    found = {r.column_name: r for r in quality.data_quality_profile(spark, sf).where(f"table_name = '{table}'").collect()}
    assert set(found) == set(source.columns)
    rows = source.toPandas()
    for name, kind in source.dtypes:
        values = [v for v in rows[name] if isinstance(v, (str, bytes, bytearray))]
        texts = [v for v in values if isinstance(v, str)]
        assert found[name].rows == len(rows) and found[name].nulls == rows[name].isna().sum()
        assert found[name].empties == texts.count("")
        assert found[name].with_nul == sum(("\0" if isinstance(v, str) else b"\0") in v for v in values)
        broken = [v for v in values if kind == "binary" and "�" in bytes(v).decode("utf-8", "replace") and "�".encode() not in v]
        assert found[name].bad_utf8 == len(broken)


def test_next_run_has_the_features_that_runs_are_trained_on(spark):
    """The runs are made up for the test: one an hour, the last two failed."""
    kinds = ["error", "ok", "ok", "ok", "error", "error"]
    rows = [(1, k, f"2026-01-01 0{k}:00:00", kind, "mysql") for k, kind in enumerate(kinds)] + [(2, 9, "2026-01-01 00:00:00", "ok", None)]
    runs = spark.createDataFrame(rows, "task_id long, id long, created_at string, event_type string, source_type string")
    runs = runs.withColumn("created_at", runs.created_at.cast("timestamp_ntz"))
    found = {r.task_id: r for r in learning.run_features(runs.unionByName(learning.next_runs(runs))).where("label is null").collect()}
    one, two = found[1], found[2]
    assert (one.runs, one.errors, one.last_event_type, one.prev_failed, one.fail_rate_5, one.fail_rate_all) == (6, 3, "error", 1.0, 0.4, 0.5)
    assert (one.hours_since_prev, one.is_mysql, two.hours_since_prev, two.runs, two.is_sqlserver) == (1.0, 1.0, 0.0, 1, 1.0)
