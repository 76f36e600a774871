"""Secrets that stand in clear in the logs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncsmith.functions.common import is_blank
from syncsmith.functions.secrets import PREFIX
from syncsmith.operators.search import find_strings
from syncsmith.session import new_run_dir
from syncsmith.sources.tables import read_table
from syncsmith.sources.warehouse import publish

SECRETS = {
    "company": ("company_token", "source_password"),
    "client_group": ("group_token", "warehouse_password"),
    "agency": ("agency_token",),
}


def stored_secrets(spark: SparkSession, root: str) -> DataFrame:
    """(owner_kind, owner_id, secret_kind, string) of every secret that is stored in clear."""
    parts = [
        read_table(spark, root, table).select(
            F.lit(table.removeprefix("client_")).alias("owner_kind"), F.col("id").alias("owner_id"), F.lit(column).alias("secret_kind"), F.col(column).alias("string")
        )
        for table, columns in SECRETS.items() for column in columns
    ]
    return reduce(DataFrame.unionByName, parts).where(~is_blank(F.col("string")) & ~F.col("string").startswith(PREFIX))


def secret_exposure_audit(spark: SparkSession, root: str) -> DataFrame:
    """Which stored passwords and tokens occur in run or request log texts, in how many and when.

    Every text is searched for the secrets of all tenants. The report, which is also written, names owners and kinds of
    secrets but no secret.
    """
    logs = [("client_events", "detail"), ("activity_log", "error_detail")]
    texts = [
        read_table(spark, root, log).where(F.col(text) != "").select(F.struct(F.lit(log).alias("log"), "id", "created_at").alias("id"), F.col(text).alias("text"))
        for log, text in logs
    ]
    secrets = stored_secrets(spark, root)
    found = find_strings(texts[0].unionByName(texts[1]), secrets)
    report = secrets.join(found, "string").groupBy("owner_kind", "owner_id", "secret_kind").agg(
        F.count("*").alias("texts"), F.min("id.created_at").alias("first_at"), F.max("id.created_at").alias("last_at")
    )
    return publish(report, f"{new_run_dir(spark, 'exposure')}/secrets")


# Reference SQL (DuckDB) stating what the job above returns, used by the tests.

SECRET_EXPOSURE_AUDIT_SQL = """
WITH s AS (
  SELECT 'company' AS owner_kind, id AS owner_id, 'company_token' AS secret_kind, company_token AS s FROM company
  UNION ALL SELECT 'company', id, 'source_password', source_password FROM company
  UNION ALL SELECT 'group', id, 'group_token', group_token FROM client_group
  UNION ALL SELECT 'group', id, 'warehouse_password', warehouse_password FROM client_group
  UNION ALL SELECT 'agency', id, 'agency_token', agency_token FROM agency),
t AS (SELECT DISTINCT id, created_at, detail AS text, 1 AS log FROM client_events
      UNION ALL SELECT id, created_at, error_detail, 2 FROM activity_log WHERE error_detail IS NOT NULL)
SELECT owner_kind, owner_id, secret_kind, count(*) AS texts, min(created_at) AS first_at, max(created_at) AS last_at
FROM s JOIN t ON contains(t.text, s.s) WHERE trim(s.s) <> '' AND NOT starts_with(s.s, 'ENC:') GROUP BY ALL
"""
