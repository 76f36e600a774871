"""The same person among the customer records of a group's agencies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncsmith.functions.common import trim_ws
from syncsmith.operators.components import connected_components
from syncsmith.operators.conform import CUSTOMERS
from syncsmith.plans.loads import catalog_keys, prepare_batch
from syncsmith.session import new_run_dir
from syncsmith.sources.tables import read_table
from syncsmith.sources.warehouse import publish


def identities(records: DataFrame, scope: str, record: str, values: list[str]) -> DataFrame:
    """Add ``person_id`` and ``person_records`` to records that are one person if they share a value, directly or by a chain.

    ``record`` is a distinct number per row; NULL values match nothing, and records of different ``scope`` never match.
    A value is represented by its smallest record, and a record only links the representatives of its own values. So a
    value that a third of all records share gives few links, and no group of records is ever brought together.
    """
    for value in values:
        first = records.where(F.col(value).isNotNull()).groupBy(scope, value).agg(F.min(record).alias(f"_{value}"))
        records = records.join(first, [scope, value], "left")
    firsts = [F.col(f"_{value}") for value in values]
    folder = new_run_dir(records.sparkSession, "identities")
    records = publish(records.withColumn("_first", F.coalesce(*firsts, record)), f"{folder}/records")
    links = records.select(F.col("_first").alias("a"), F.explode(F.array(*firsts)).alias("b")).where("a <> b")
    joined = connected_components(links)
    smallest = joined.groupBy("root").agg(F.min("node").alias("_person"))
    people = joined.join(smallest, "root").select(F.col("node").alias("_first"), "_person")
    named = publish(
        records.join(people, "_first", "left").withColumn("person_id", F.coalesce("_person", "_first")).drop("_first", "_person", *(f"_{v}" for v in values)),
        f"{folder}/named",
    )
    return named.join(named.groupBy("person_id").agg(F.count("*").alias("person_records")), "person_id")


def customer_identities(spark: SparkSession, root: str) -> DataFrame:
    """Customers of each group with the person they are: records with the same email or phone belong together."""
    customers, _ = prepare_batch(read_table(spark, root, "dms_customers"), CUSTOMERS, catalog_keys(spark, root, "customers"))
    agencies = read_table(spark, root, "agency").select(F.col("id").alias("_agency"), "company_id")
    companies = read_table(spark, root, "company").select(F.col("id").alias("company_id"), "group_id")
    owned = customers.join(agencies.join(companies, "company_id"), F.col("idAgency").cast("long") == F.col("_agency"))
    records = owned.select(
        "group_id", "idAgency", "ndClientDMS", "seq", F.nullif(F.lower(trim_ws(F.col("email"))), F.lit("")).alias("email"),
        F.nullif(F.regexp_replace("phone", "[^0-9]", ""), F.lit("")).alias("phone"),
    )
    found = identities(records, "group_id", "seq", ["email", "phone"])
    return found.select("group_id", "idAgency", "ndClientDMS", "seq", "person_id", "person_records")


# Reference SQL (DuckDB), used by the tests: the smallest record that can be reached from each one.
CUSTOMER_IDENTITIES_SQL = r"""
WITH RECURSIVE r AS (
  SELECT c.group_id, d.idAgency, d.ndClientDMS, d.seq,
         nullif(lower(regexp_replace(replace(d.email, chr(0), ''), '^\s+|\s+$', '', 'g')), '') AS email,
         nullif(regexp_replace(d.phone, '[^0-9]', '', 'g'), '') AS phone
  FROM (SELECT * FROM dms_customers QUALIFY row_number() OVER (PARTITION BY idAgency, ndClientDMS ORDER BY seq DESC) = 1) d
  JOIN agency a ON a.id = d.idAgency JOIN company c ON c.id = a.company_id),
links AS (
  SELECT x.seq AS a, y.seq AS b FROM r x JOIN r y ON x.group_id = y.group_id AND x.email = y.email
  UNION SELECT x.seq, y.seq FROM r x JOIN r y ON x.group_id = y.group_id AND x.phone = y.phone),
reached AS (SELECT seq AS a, seq AS b FROM r UNION SELECT reached.a, links.b FROM reached JOIN links ON links.a = reached.b),
people AS (SELECT a AS seq, min(b) AS person_id, count(*) AS person_records FROM reached GROUP BY a)
SELECT group_id, idAgency, ndClientDMS, seq, person_id, person_records FROM r JOIN people USING (seq)
"""
