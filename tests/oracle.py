"""Compare a DataFrame with a DuckDB query over the same parquet tables."""

import math
from decimal import Decimal

import duckdb

TABLES = [
    "client_group", "object_catalog", "company", "agency", "agency_task", "client_events",
    "activity_log", "config_snapshots", "dms_customers", "dms_services", "dms_invoices",
]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _order(row):
    return tuple((x is None, str(x)) for x in row)


def duck_rows(sql, root):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def assert_matches(df, sql, root):
    cols, rows = duck_rows(sql, root)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_order)
    want = sorted((tuple(_norm(x) for x in r) for r in rows), key=_order)
    assert got == want
