"""Histories of loads compared with merging the loads one by one."""

import pytest
from pyspark.sql import functions as F

from syncsmith.operators.conform import conform
from syncsmith.plans import replay
from syncsmith.plans.loads import EXTRACT_OF, SPEC_OF, catalog_keys
from syncsmith.sources.tables import read_table


def one_by_one(spark, root, table):
    """Merge the loads in order: (load, table after it, counts per agency) for each."""
    batch, keys = conform(read_table(spark, root, EXTRACT_OF[table]), SPEC_OF[table], catalog_keys(spark, root, table))
    rows = sorted((r.asDict() for r in batch.collect()), key=lambda r: (r["extracted_at"], r["seq"]))
    loads = {}
    for row in rows:
        loads.setdefault(row["extracted_at"], {})[tuple(row[k] for k in keys)] = row
    held, counts = {}, {}
    for at, load in loads.items():
        for key, row in load.items():
            old, new = ({k: v for k, v in (r or {}).items() if k not in replay.SENT} for r in (held.get(key), row))
            kind = 0 if key not in held else 1 if old != new else 2
            counts.setdefault((row["idAgency"], at), [0, 0, 0])[kind] += 1
        held.update(load)
        yield at, dict(held), counts


def contents(df):
    return {(r.idAgency, r.ndClientDMS): r.asDict() for r in df.drop("id").collect()}


def test_history_holds_the_table_after_each_load(spark, sf, tmp_path):
    replay.hourly_incremental_sync(spark, sf, str(tmp_path / "h"))
    attempt = spark.read.parquet(str(tmp_path / "h/_state")).first().attempt
    history = spark.read.parquet(str(tmp_path / "h" / attempt / "history")).cache()
    steps = [(at, held) for at, held, _ in one_by_one(spark, sf, "customers")]
    for at, held in (steps[0], steps[len(steps) // 2], steps[-1]):
        assert contents(replay.table_at(history, at)) == held
    assert spark.read.parquet(str(tmp_path / "h" / attempt / "run_events")).count() == len(steps)


def test_stopped_run_resumes_and_ids_stay(spark, sf, tmp_path):
    extract, out = read_table(spark, sf, "dms_customers"), str(tmp_path / "h")
    half = extract.where("extracted_at < timestamp_ntz '2026-05-16 00:00:00'")
    args = (SPEC_OF["customers"], catalog_keys(spark, sf, "customers"), out)
    ids = lambda df: {(r.idAgency, r.ndClientDMS): r.id for r in df.select("idAgency", "ndClientDMS", "id").distinct().collect()}
    first = ids(replay.extend_history(spark, half, *args))
    half.write.parquet(f"{out}/attempt-stopped/history")  # what a run that was stopped leaves
    whole = replay.extend_history(spark, extract, *args)
    second = ids(whole)
    assert first.items() <= second.items() and len(set(second.values())) == len(second)
    assert min(second[k] for k in second.keys() - first.keys()) > max(first.values())
    again = replay.extend_history(spark, extract, *args)
    assert sorted(map(str, again.collect())) == sorted(map(str, whole.collect()))
    *_, (_, held, _) = one_by_one(spark, sf, "customers")
    assert contents(replay.table_at(again)) == held


def test_surrogate_keys_count_up_by_day(spark, sf):
    rows = replay.surrogate_keys(spark, sf).orderBy("id").collect()
    assert [r.first_day for r in rows] == sorted(r.first_day for r in rows) and len({r.id for r in rows}) == len(rows)
    raw = read_table(spark, sf, "dms_services").groupBy("idAgency", "order_id").agg(F.to_date(F.min("extracted_at")).alias("day"))
    assert {(r.idAgency, r.order_id, r.first_day) for r in rows} == {tuple(r) for r in raw.collect()}


@pytest.mark.parametrize("table", list(EXTRACT_OF))
def test_change_counts(spark, sf, table):
    *_, (_, _, counts) = one_by_one(spark, sf, table)
    got = replay.merge_change_counts(spark, sf).where(F.col("table_name") == EXTRACT_OF[table]).collect()
    assert {(r.idAgency, r.extracted_at): [r.rows_inserted, r.rows_changed, r.rows_unchanged] for r in got} == counts
