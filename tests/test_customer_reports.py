"""Reports across companies: people, revenue, shared outages, and the repair of warehouse tables."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from oracle import assert_matches
from syncsmith.operators.conform import conform
from syncsmith.plans import identities, incidents, repair, revenue
from syncsmith.plans.loads import EXTRACT_OF, sync_customers
from syncsmith.sources.tables import SCHEMAS

CASES = [
    (identities.customer_identities, identities.CUSTOMER_IDENTITIES_SQL),
    (revenue.monthly_revenue, revenue.MONTHLY_REVENUE_SQL),
    (incidents.shared_outages, incidents.SHARED_OUTAGES_SQL),
    (repair.warehouse_repair, repair.WAREHOUSE_REPAIR_SQL),
]


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_dir, size, job, sql):
    assert_matches(job(spark, f"{data_dir}/{size}"), sql, f"{data_dir}/{size}")


def test_people_are_joined_by_chains_within_their_group(spark):
    """The contacts are made up for the test."""
    chain = [(1, k, f"mail{k // 2}", f"phone{(k + 1) // 2}") for k in range(10, 60)]
    rows = chain + [(2, 100, "mail5", None), (2, 101, None, None), (2, 102, None, None), (2, 103, "mail5", "x"), (None, 104, "mail5", None)]
    df = spark.createDataFrame(random.Random(1).sample(rows, len(rows)), "scope int, seq long, email string, phone string")
    found = {r.seq: (r.person_id, r.person_records) for r in identities.identities(df, "scope", "seq", ["email", "phone"]).collect()}
    assert found == {k: (10, 50) for _, k, _, _ in chain} | {100: (100, 2), 103: (100, 2), 101: (101, 1), 102: (102, 1), 104: (104, 1)}
    assert identities.identities(df.limit(0), "scope", "seq", ["email", "phone"]).collect() == []


def test_written_dates(spark):
    texts = {
        "2026-03-09": "2026-03-09", " 2026-3-9 10:00": "2026-03-09", "9/3/2026\tx\ny": "2026-03-09", "31/02/2026": None,
        "2026-13-01": None, "0000-01-01": None, "1/1/0000": None, "26-01-01": None, "2026-01-01T10:00": None, "": None, None: None,
    }
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", revenue.written_date(F.col("t")).cast("string").alias("d"))
    assert {r.t: r.d for r in df.collect()} == texts


def test_outages_match_a_count_at_every_moment(spark):
    """The incidents are made up for the test, with many equal times."""
    rng, start, rows = random.Random(2), datetime(2026, 1, 1), []
    for company in range(6):
        for task in range(4):
            at = 0
            for _ in range(rng.randint(0, 5)):
                begin = at + rng.randint(0, 4)
                at = begin + rng.randint(0, 5)
                rows.append((company, company * 10 + task, begin, at))
            if rng.random() < 0.3:
                rows.append((company, company * 10 + task, at + 1, None))
    hour = lambda n: None if n is None else start + timedelta(hours=n)
    df = spark.createDataFrame([(c, t, hour(a), hour(b)) for c, t, a, b in rows], "company_id long, task_id long, started_at timestamp_ntz, recovered_at timestamp_ntz")
    want = set()
    for company in range(6):
        failing = [{t for c, t, a, b in rows if c == company and a <= n and (b is None or b > n)} for n in range(80)]
        spell = None
        for n, tasks in enumerate([*failing, None]):
            if tasks is not None and len(tasks) >= 2:
                spell = spell or (n, [])
                spell[1].append(tasks)
            elif spell:
                want.add((company, hour(spell[0]), tasks if tasks is None else hour(n), len(set().union(*spell[1])), max(map(len, spell[1]))))
                spell = None
    assert len(want) > 5
    assert {tuple(r) for r in incidents.outages(df).collect()} == want


def test_repair_broadcasts_no_table(spark, tmp_path):
    """Every table in a repair grows with its source, so none may be held whole in memory. The rows are made up for the test."""
    day = lambda n: datetime(2026, 1, n)
    # Key 2 comes late and is missed; so is the second version of key 1.
    rows = [(1, 1, day(2), day(2)), (2, 2, day(1), day(3)), (1, 3, day(2), day(3)), (3, 4, day(4), day(4))]
    versions = spark.createDataFrame(rows, "key long, seq long, updated_at timestamp_ntz, extracted_at timestamp_ntz").withColumn("idAgency", F.lit(7))
    entries = []
    for number, (name, key) in enumerate({"customers": "ndClientDMS", "services": "order_id", "invoices": "invoice_id"}.items(), 1):
        source = versions.withColumnRenamed("key", key)
        columns = StructType.fromDDL(SCHEMAS[EXTRACT_OF[name]])
        source.select(*((F.col(f.name) if f.name in source.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in columns)).write.parquet(
            f"{tmp_path}/{EXTRACT_OF[name]}.parquet"
        )
        entries.append((number, name, f"idAgency,{key}", None, None, None, True))
    spark.createDataFrame(entries, SCHEMAS["object_catalog"]).write.parquet(f"{tmp_path}/object_catalog.parquet")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1")
    try:
        found = {tuple(r) for r in repair.warehouse_repair(spark, str(tmp_path), f"{tmp_path}/out").collect()}
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert found == {(source, 7, 3, 1, 1) for source in EXTRACT_OF.values()}
