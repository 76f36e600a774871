"""Streaming jobs fed in slices, stopped and restarted, compared with the batch result."""

import tempfile
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from syncsmith.operators.conform import SERVICES, LoadSpec
from syncsmith.operators.monitor import execution_rollup
from syncsmith.plans.loads import SERVICE_COLUMNS, catalog_keys
from syncsmith.sources.tables import read_stream, read_table
from syncsmith.streaming import jobs


def _slice(spark, sf, name, n, i):
    """Rows of one of ``n`` slices of a table (by seq), offered to the stream one at a time."""
    df = read_table(spark, sf, name)
    return df.where(F.col("seq") % n == i)


def test_stream_upsert_restarts_without_loss_or_double_merge(spark, sf):
    feed = tempfile.mkdtemp(prefix="stream-feed-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    keys = catalog_keys(spark, sf, "services")
    for i in range(3):
        _slice(spark, sf, "dms_services", 3, i).write.parquet(f"{feed}/part{i}")
        stream = read_stream(spark, f"{feed}/*", "dms_services", max_files_per_trigger=1)
        jobs.stream_upsert(spark, stream, SERVICES, keys, f"{out}/services", f"{out}/_ck", SERVICE_COLUMNS)
    table = jobs.latest_version(spark, f"{out}/services")
    from syncsmith.plans.loads import sync_services

    batch = sync_services(spark, sf).drop("id")
    assert sorted(map(tuple, table.select(*SERVICE_COLUMNS).collect()), key=str) == sorted(
        map(tuple, batch.select(*SERVICE_COLUMNS).collect()), key=str
    )


def _visits(spark, rows):
    return spark.createDataFrame(rows, "idAgency int, order_id long, seq long, note string")


def test_a_small_batch_leaves_other_buckets_alone(spark, tmp_path):
    """Made-up orders; the second slice concerns one of them."""
    spec, out = LoadSpec("orders"), f"{tmp_path}/orders"

    def load(rows, name):
        _visits(spark, rows).write.parquet(f"{tmp_path}/feed/{name}")
        stream = spark.readStream.schema("idAgency int, order_id long, seq long, note string").parquet(f"{tmp_path}/feed/*")
        jobs.stream_upsert(spark, stream, spec, "idAgency,order_id", out, f"{tmp_path}/ck", buckets=8)
        return jobs._latest_parts(spark, out)

    first = load([(1, k, k, "first") for k in range(100)] + [(1, None, 1, "no key"), (1, 5, 900, "last")], "a")
    second = load([(1, 7, 200, "second"), (1, 5, 800, "late")], "b")
    assert len(first) == 8 and 1 <= sum(first[b] != second[b] for b in first) <= 2
    notes = {r.order_id: r.note for r in jobs.latest_version(spark, out).collect()}
    assert len(notes) == 101 and (notes[7], notes[5], notes[8], notes[None]) == ("second", "last", "first", "no key")


@pytest.mark.parametrize("delay", [None, "40 days"])
def test_error_levels_match_the_rollup_at_any_time(spark, sf, tmp_path, delay):
    """Events come in two slices, the later half first, with copies in both and a restart between."""
    events = read_table(spark, sf, "client_events")
    for name, part in (("a", events.where("id % 2 = 0 or id % 10 = 1")), ("b", events.where("id % 2 = 1"))):
        part.write.parquet(f"{tmp_path}/feed/{name}")
        stream = read_stream(spark, f"{tmp_path}/feed/*", "client_events")
        jobs.stream_error_changes(spark, stream, f"{tmp_path}/changes", f"{tmp_path}/ck", delay=delay)
    levels = jobs.error_levels(spark.read.parquet(f"{tmp_path}/changes")).collect()
    assert {r.token for r in levels} and all(r.errors_1h >= 0 for r in levels)
    errors = events.where("event_type = 'error'").dropDuplicates(["id"]).select("created_at").orderBy("created_at").collect()
    for at in (errors[k].created_at for k in (0, len(errors) // 2, -1)):
        for moment in (at, at + timedelta(hours=1), at + timedelta(hours=1, microseconds=1)):
            batch = execution_rollup(events.dropDuplicates(["id"]).where(F.col("created_at") <= F.lit(moment)), moment)
            expected = {r.token: r.exec_errors_1h for r in batch.collect() if r.exec_errors_1h}
            newest = {r.token: r.errors_1h for r in sorted(levels, key=lambda r: r.changed_at) if r.changed_at <= moment}
            assert {t: n for t, n in newest.items() if n} == expected


def test_streams_keep_columns_that_are_not_declared(spark, sf, tmp_path):
    table = read_table(spark, sf, "client_events").limit(5)
    table.withColumn("added", F.lit("x")).withColumn("id", F.col("id").cast("int")).write.parquet(f"{tmp_path}/new/a")
    stream = read_stream(spark, f"{tmp_path}/new/*", "client_events")
    assert stream.columns == [*table.columns, "added"] and stream.schema["id"].dataType.simpleString() == "bigint"
    table.drop("detail").write.parquet(f"{tmp_path}/old/a")
    with pytest.raises(ValueError, match="lacks the columns detail"):
        read_stream(spark, f"{tmp_path}/old/*", "client_events")
