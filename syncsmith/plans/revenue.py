"""Invoiced revenue of companies and their groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from syncsmith.functions.common import WS_CLASS, trim_ws
from syncsmith.operators.conform import INVOICES
from syncsmith.plans.loads import catalog_keys, prepare_batch
from syncsmith.sources.tables import read_table

AMOUNT = "decimal(38,6)"
YEAR_FIRST = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"
DAY_FIRST = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"


def written_date(c: Column) -> Column:
    """The date that a text begins with, as year-month-day or day/month/year; NULL where it is none."""
    day = F.regexp_replace(trim_ws(c), rf"(?Us){WS_CLASS}.*", "")
    iso = F.when(day.rlike(DAY_FIRST), F.regexp_replace(day, DAY_FIRST, "$3-$2-$1")).when(day.rlike(YEAR_FIRST), day)
    return F.when(~iso.startswith("0000"), F.try_to_date(iso, "yyyy-M-d"))


def revenue(invoices: DataFrame) -> DataFrame:
    """Totals per group, company, month and currency, beside the group's total of that month and currency.

    Only sums leave the tasks that read the invoices, so the largest company costs no more than others.
    """
    total = F.coalesce(F.col("total"), F.lit(0)).cast(AMOUNT)
    sums = invoices.groupBy("group_id", "company_id", "month", "currency").agg(
        F.count("*").alias("invoices"), F.sum(total).cast(AMOUNT).alias("total"),
        F.sum(F.least(total, F.lit(0).cast(AMOUNT))).cast(AMOUNT).alias("credits"),
    )
    group = Window.partitionBy("group_id", "month", "currency")
    return sums.withColumn("group_total", F.sum("total").over(group).cast(AMOUNT))


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Each company's revenue per month and currency. Invoices of unknown agencies or without a readable date count under NULL."""
    invoices, _ = prepare_batch(read_table(spark, root, "dms_invoices"), INVOICES, catalog_keys(spark, root, "invoices"))
    agencies = read_table(spark, root, "agency").select(F.col("id").alias("_agency"), "company_id")
    companies = read_table(spark, root, "company").select(F.col("id").alias("company_id"), "group_id")
    owners = agencies.join(companies, "company_id", "left")
    return revenue(invoices.join(owners, F.col("idAgency").cast("long") == F.col("_agency"), "left").select(
        "group_id", "company_id", F.trunc(written_date(F.col("invoice_date")), "month").alias("month"),
        F.nullif(F.upper(trim_ws(F.col("currency"))), F.lit("")).alias("currency"), "total",
    ))


# Reference SQL (DuckDB), used by the tests.
MONTHLY_REVENUE_SQL = r"""
WITH i AS (
  SELECT *, regexp_extract(replace(invoice_date, chr(0), ''), '^\s*(\S*)', 1) AS d FROM dms_invoices
  QUALIFY row_number() OVER (PARTITION BY idAgency, invoice_id ORDER BY seq DESC) = 1),
dated AS (
  SELECT *, CASE WHEN regexp_full_match(d, '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(d, '%Y-%m-%d')
                 WHEN regexp_full_match(d, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(d, '%d/%m/%Y') END AS day FROM i),
sums AS (
  SELECT c.group_id, a.company_id, CAST(date_trunc('month', CASE WHEN year(day) > 0 THEN day END) AS DATE) AS month,
         nullif(upper(trim(replace(currency, chr(0), ''))), '') AS currency, count(*) AS invoices,
         sum(coalesce(total, 0))::DECIMAL(38,6) AS total, sum(least(coalesce(total, 0), 0))::DECIMAL(38,6) AS credits
  FROM dated LEFT JOIN agency a ON a.id = idAgency LEFT JOIN company c ON c.id = a.company_id GROUP BY ALL)
SELECT *, sum(total) OVER (PARTITION BY group_id, month, currency)::DECIMAL(38,6) AS group_total FROM sums
"""
