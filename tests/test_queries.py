"""Jobs over the small tables compared with reference SQL, and laws for jobs without one."""

import base64
import hashlib
import hmac
import os
import struct

import pytest
from pyspark.sql import functions as F

from oracle import assert_matches, duck_rows
from syncsmith.functions.keys import parse_key_text, resolve_keys
from syncsmith.plans import learning, loads, monitoring, quality, replay, streams, tenancy

CASES = [
    (tenancy.company_tasks, tenancy.COMPANY_TASKS_SQL),
    (tenancy.agency_tasks, tenancy.AGENCY_TASKS_SQL),
    (tenancy.group_tasks, tenancy.GROUP_TASKS_SQL),
    (tenancy.group_settings, tenancy.GROUP_SETTINGS_SQL),
    (tenancy.task_descriptors, tenancy.TASK_DESCRIPTORS_SQL),
    (tenancy.tenant_status, tenancy.TENANT_STATUS_SQL),
    (tenancy.enrich_activity, tenancy.ENRICH_ACTIVITY_SQL),
    (tenancy.ingest_activity, tenancy.INGEST_ACTIVITY_SQL),
    (tenancy.attribute_events, tenancy.ATTRIBUTE_EVENTS_SQL),
    (tenancy.ingest_run_events, tenancy.INGEST_RUN_EVENTS_SQL),
    (tenancy.task_ownership, tenancy.TASK_OWNERSHIP_SQL),
    (tenancy.tenant_inventory, tenancy.TENANT_INVENTORY_SQL),
    (tenancy.orphan_references, tenancy.ORPHAN_REFERENCES_SQL),
    (monitoring.request_rollup, monitoring.REQUEST_ROLLUP_SQL),
    (monitoring.execution_rollup, monitoring.EXECUTION_ROLLUP_SQL),
    (monitoring.client_health, monitoring.CLIENT_HEALTH_SQL),
    (monitoring.health_dashboard, monitoring.HEALTH_DASHBOARD_SQL),
    (monitoring.recent_events, monitoring.RECENT_EVENTS_SQL),
    (monitoring.recent_activity, monitoring.RECENT_ACTIVITY_SQL),
    (monitoring.error_excerpts, monitoring.ERROR_EXCERPTS_SQL),
    (monitoring.pending_error_backlog, monitoring.PENDING_ERROR_BACKLOG_SQL),
    (monitoring.overdue_tasks, monitoring.OVERDUE_TASKS_SQL),
    (monitoring.task_error_rates, monitoring.TASK_ERROR_RATES_SQL),
    (monitoring.daily_load_volume, monitoring.DAILY_LOAD_VOLUME_SQL),
    (monitoring.endpoint_latency, monitoring.ENDPOINT_LATENCY_SQL),
    (monitoring.slow_requests, monitoring.SLOW_REQUESTS_SQL),
    (monitoring.approx_heavy_tokens, monitoring.APPROX_HEAVY_TOKENS_SQL),
    (monitoring.mask_tokens, monitoring.MASK_TOKENS_SQL),
    (monitoring.redact_secrets, monitoring.REDACT_SECRETS_SQL),
    (monitoring.acknowledge_all_errors, monitoring.ACKNOWLEDGE_ALL_ERRORS_SQL),
    (quality.coalesce_duplicate_columns, quality.COALESCE_DUPLICATE_COLUMNS_SQL),
    (quality.sanitize_dates, quality.SANITIZE_DATES_SQL),
    (quality.truncate_strings, quality.TRUNCATE_STRINGS_SQL),
    (quality.strip_nul, quality.STRIP_NUL_SQL),
    (quality.normalize_timestamps, quality.NORMALIZE_TIMESTAMPS_SQL),
    (quality.load_metrics, quality.LOAD_METRICS_SQL),
    (quality.dedupe_last_wins, quality.DEDUPE_LAST_WINS_SQL),
    (quality.late_row_report, quality.LATE_ROW_REPORT_SQL),
    (quality.incremental_drift, quality.INCREMENTAL_DRIFT_SQL),
    (quality.redelivery_audit, quality.REDELIVERY_AUDIT_SQL),
    (quality.snapshot_diff, quality.SNAPSHOT_DIFF_SQL),
    (quality.config_change_summary, quality.CONFIG_CHANGE_SUMMARY_SQL),
    (quality.declared_target, quality.DECLARED_TARGET_SQL),
    (loads.incremental_extract, loads.INCREMENTAL_EXTRACT_SQL),
    (loads.watermark_sync_cycle, loads.WATERMARK_SYNC_CYCLE_SQL),
    (loads.advance_watermarks, loads.ADVANCE_WATERMARKS_SQL),
    (loads.multi_source_fan_in, loads.MULTI_SOURCE_FAN_IN_SQL),
    (loads.sync_table, loads.SYNC_TABLE_SQL),
    (streams.stream_run_health, streams.STREAM_RUN_HEALTH_SQL),
    (streams.stream_request_rollup, streams.STREAM_REQUEST_ROLLUP_SQL),
    (streams.stream_error_feed, streams.STREAM_ERROR_FEED_SQL),
    (streams.stream_activity_enrich, tenancy.INGEST_ACTIVITY_SQL),
    (streams.stream_event_ingest, tenancy.INGEST_RUN_EVENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf, job, sql):
    assert_matches(job(spark, sf), sql, sf)


@pytest.mark.parametrize("job,sql", CASES[:8], ids=[c[0].__name__ for c in CASES[:8]])
def test_job_on_odd_tables(spark, data_dir, job, sql):
    odd = f"{data_dir}/../odd" if not os.path.isdir(f"{data_dir}/odd") else f"{data_dir}/odd"
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    assert_matches(job(spark, odd), sql, odd)


def _cleansed_customers_sql():
    from syncsmith.plans.date_rule_sql import sanitized_date_sql

    return (
        "SELECT idAgency, ndClientDMS, replace(name, chr(0), '') AS name, "
        f"replace({sanitized_date_sql('birth_date')}, chr(0), '') AS birth_date, replace(email, chr(0), '') AS email, "
        "replace(phone, chr(0), '') AS phone, updated_at, extracted_at, seq FROM dms_customers "
        "QUALIFY row_number() OVER (PARTITION BY idAgency, ndClientDMS ORDER BY seq DESC) = 1"
    )


def test_full_customer_load(spark, sf):
    out = loads.sync_customers(spark, sf)
    assert_matches(out.drop("id"), _cleansed_customers_sql(), sf)
    assert out.where("id IS NULL").count() == 0
    assert out.select("id").distinct().count() == out.count()


def test_hourly_replay_equals_full_load(spark, sf):
    replayed = replay.hourly_incremental_sync(spark, sf)
    assert_matches(replayed.drop("id"), _cleansed_customers_sql(), sf)
    assert replayed.select("id").distinct().count() == replayed.count()


def test_services_load_decodes_and_collapses(spark, sf):
    out = loads.sync_services(spark, sf)
    raw = spark.read.parquet(f"{sf}/dms_services.parquet")
    assert out.count() == raw.select("idAgency", "order_id").distinct().count()
    assert out.columns[:8] == ["id", "order_id", "idAgency", "ndClientDMS", "vin", "plate", "service_to_perform", "kms"]
    want = {
        r.seq: (bytes(r.remarks).decode("utf-8", errors="replace").replace("\x00", "") if r.remarks is not None else None)
        for r in raw.select("seq", "remarks").collect()
    }
    assert all(want[r.seq] == r.remarks for r in out.select("seq", "remarks").collect())


def test_append_load_doubles_on_repeat(spark, sf, tmp_path):
    n = spark.read.parquet(f"{sf}/dms_services.parquet").count()
    assert loads.append_load(spark, sf, f"{tmp_path}/parts").count() == n
    assert loads.append_load(spark, sf, f"{tmp_path}/parts").count() == 2 * n


def test_natural_keys_match_driver_rule(spark, sf):
    out = {r.destination_table: (r["keys"], r.dropped_columns) for r in quality.natural_key_projection(spark, sf).collect()}
    cat = spark.read.parquet(f"{sf}/object_catalog.parquet").collect()
    cust_cols = spark.read.parquet(f"{sf}/dms_customers.parquet").columns
    for row in cat:
        if row.destination_table == "customers":
            keys = resolve_keys(cust_cols, parse_key_text(row.upsert_keys)) or ["idAgency", "ndClientDMS"]
            assert out["customers"] == ([k for k in keys if k != "id"], ["id"])
    assert out["invoices"][0] == ["idAgency", "invoice_id"]
    assert out["parts_sales"] == ([], [])


def test_approximate_quantiles_within_rank_tolerance(spark, sf):
    approx = {r.endpoint: r for r in monitoring.approx_latency_quantiles(spark, sf).collect()}
    _, rows = duck_rows(
        "SELECT endpoint, list_sort(list(response_ms)) FROM activity_log WHERE response_ms IS NOT NULL GROUP BY 1", sf
    )
    for endpoint, vals in rows:
        n = len(vals)
        for q, got in ((0.5, approx[endpoint].p50_ms), (0.95, approx[endpoint].p95_ms), (0.99, approx[endpoint].p99_ms)):
            exact_rank = -(-int(q * n * 1000000) // 1000000)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n)


def test_approximate_distinct_clients(spark, sf):
    got = {(r.token, r.day): r.distinct_ips for r in monitoring.approx_distinct_clients(spark, sf).collect()}
    _, rows = duck_rows(
        "SELECT a.token, CAST(a.created_at AS DATE), count(DISTINCT a.client_ip) FROM activity_log a "
        "JOIN company c ON a.token = c.company_token GROUP BY 1, 2", sf
    )
    close = sum(1 for t, d, n in rows if (n == 0 and got[(t, d)] == 0) or (n > 0 and abs(got[(t, d)] - n) <= 0.05 * n))
    assert len(got) == len(rows) and close >= 0.95 * len(rows)


def _fernet_token(spark, key: bytes, plaintext: str) -> str:
    """A real Fernet token built for the test (AES from Spark, HMAC from Python)."""
    iv = bytes(range(16))
    ct = spark.range(1).select(
        F.aes_encrypt(F.lit(plaintext), F.lit(key[16:]), F.lit("CBC"), F.lit("PKCS"), F.lit(iv))
    ).first()[0]
    body = b"\x80" + struct.pack(">Q", 1700000000) + bytes(ct)
    mac = hmac.new(key[:16], body, hashlib.sha256).digest()
    return base64.urlsafe_b64encode(body + mac).decode()


def test_learned_reports_run(spark, sf):
    f = learning.failure_forecast(spark, sf)
    assert f.count() > 0 and f.where("fail_probability < 0 OR fail_probability > 1").count() == 0
    c = learning.error_clustering(spark, sf, families=4)
    assert c.count() == spark.read.parquet(f"{sf}/client_events.parquet").where("event_type = 'error'").select("id").distinct().count()


def test_error_of_rare_words_has_its_own_family(spark, monkeypatch):
    """The error texts are made up for the test."""
    texts = ["login timeout on server 12"] * 9 + ["disk full on volume 7"] * 9 + ["zebra quagga on okapi"]
    rows = [(k, "error", "t", "task", text) for k, text in enumerate(texts)]
    events = spark.createDataFrame(rows, "id long, event_type string, token string, task_name string, detail string")
    monkeypatch.setattr(learning, "distinct_events", lambda *_: events)
    found = {r.id: (r.family_size, r.top_words) for r in learning.error_clustering(spark, "", families=3).collect()}
    assert found[18] == (1, "okapi quagga zebra") and found[0] == (9, "login server timeout") and len(found) == len(texts)
