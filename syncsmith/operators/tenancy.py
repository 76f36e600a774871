"""Tenants and tokens: who a token names, what it may run, and whose events are whose.

A token is resolved as one kind only, tried as a group token, then an agency token, then a
company token. The directory of tokens is built once from the tenant tables and joined to logs
with a plain equi-join: tenant tables are small next to the logs, so the optimizer's size check
(and adaptive execution at run time) turns it into a broadcast when it fits and keeps a shuffle
join when it does not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from syncsmith.functions.common import id_from_text
from syncsmith.functions.keys import split_key_list

KIND_RANK = {"group": 1, "agency": 2, "company": 3}


def company_chain(companies: DataFrame, groups: DataFrame) -> DataFrame:
    """Companies with their group (left join: a missing group leaves NULLs)."""
    g = groups.select(
        F.col("id").alias("g_id"), F.col("name").alias("group_name"),
        F.col("is_enabled").alias("group_enabled"), "group_token",
    )
    c = companies.select(
        F.col("id").alias("company_id"), "group_id", F.col("name").alias("company_name"),
        F.col("is_enabled").alias("company_enabled"), "company_token",
    )
    return c.join(g, c.group_id == g.g_id, "left").drop("g_id")


def agency_chain(agencies: DataFrame, companies: DataFrame, groups: DataFrame) -> DataFrame:
    a = agencies.select(
        F.col("id").alias("agency_id"), F.col("company_id").alias("a_company_id"),
        F.col("name").alias("agency_name"), F.col("is_enabled").alias("agency_enabled"),
        "agency_token",
    )
    cc = company_chain(companies, groups)
    return a.join(cc, a.a_company_id == cc.company_id, "left").drop("company_id").withColumnRenamed(
        "a_company_id", "company_id"
    )


def token_directory(groups: DataFrame, companies: DataFrame, agencies: DataFrame) -> DataFrame:
    """One row per known token: token, token_kind, group/company/agency ids, names and flags."""
    cols = [
        "token", "token_kind", "group_id", "company_id", "agency_id", "group_name", "company_name",
        "agency_name", "group_enabled", "company_enabled", "agency_enabled",
    ]
    g = groups.select(
        F.col("group_token").alias("token"), F.lit("group").alias("token_kind"),
        F.col("id").alias("group_id"), F.lit(None).cast("bigint").alias("company_id"),
        F.lit(None).cast("bigint").alias("agency_id"), F.col("name").alias("group_name"),
        F.lit(None).cast("string").alias("company_name"), F.lit(None).cast("string").alias("agency_name"),
        F.col("is_enabled").alias("group_enabled"), F.lit(None).cast("boolean").alias("company_enabled"),
        F.lit(None).cast("boolean").alias("agency_enabled"),
    )
    a = agency_chain(agencies, companies, groups).select(
        F.col("agency_token").alias("token"), F.lit("agency").alias("token_kind"), *cols[2:]
    )
    c = company_chain(companies, groups).select(
        F.col("company_token").alias("token"), F.lit("company").alias("token_kind"), "group_id",
        "company_id", F.lit(None).cast("bigint").alias("agency_id"), "group_name", "company_name",
        F.lit(None).cast("string").alias("agency_name"), "group_enabled", "company_enabled",
        F.lit(None).cast("boolean").alias("agency_enabled"),
    )
    allk = g.unionByName(a).unionByName(c).where(F.col("token").isNotNull() & (F.col("token") != ""))
    rank = F.when(F.col("token_kind") == "group", 1).when(F.col("token_kind") == "agency", 2).otherwise(3)
    w = Window.partitionBy("token").orderBy(rank)
    return allk.withColumn("__r", F.row_number().over(w)).where("__r = 1").drop("__r")


def resolved_names(d_prefix: str = "d") -> tuple:
    """(company_name, group_name) of a resolved token: a group token names no company."""
    kind = F.col(f"{d_prefix}.token_kind")
    company = F.when(kind == "group", F.lit("")).otherwise(F.coalesce(F.col(f"{d_prefix}.company_name"), F.lit("")))
    group = F.coalesce(F.col(f"{d_prefix}.group_name"), F.lit(""))
    return (
        F.when(kind.isNull(), F.lit("")).otherwise(company),
        F.when(kind.isNull(), F.lit("")).otherwise(group),
    )


def enrich_requests(activity: DataFrame, directory: DataFrame) -> DataFrame:
    """Request rows with resolved_company_name / resolved_group_name added."""
    d = directory.select("token", "token_kind", "company_name", "group_name").alias("d")
    j = activity.alias("r").join(d, F.col("r.token") == F.col("d.token"), "left")
    company, group = resolved_names("d")
    return j.select("r.*", company.alias("resolved_company_name"), group.alias("resolved_group_name"))


def token_status(tokens: DataFrame, directory: DataFrame) -> DataFrame:
    """Classify distinct tokens: kind, resolved chain and the first failing check."""
    d = directory.alias("d")
    j = tokens.alias("t").join(d, F.col("t.token") == F.col("d.token"), "left")
    kind = F.col("d.token_kind")
    g_on = F.coalesce(F.col("d.group_enabled"), F.lit(False))
    c_on = F.coalesce(F.col("d.company_enabled"), F.lit(False))
    a_on = F.coalesce(F.col("d.agency_enabled"), F.lit(False))
    status = (
        F.when(F.col("t.token") == "", "missing")
        .when(kind.isNull(), "unknown")
        .when(~g_on, "group_disabled")
        .when((kind != "group") & ~c_on, "company_disabled")
        .when((kind == "agency") & ~a_on, "agency_disabled")
        .otherwise("ok")
    )
    return j.select(
        F.col("t.token").alias("token"),
        F.when(F.col("t.token") != "", kind).alias("token_kind"),
        F.col("d.group_id"), F.col("d.company_id"), F.col("d.agency_id"), status.alias("status"),
    )


def task_companies(tasks: DataFrame, agencies: DataFrame, companies: DataFrame) -> DataFrame:
    """task_id -> agency, company and group of the task."""
    t = tasks.select(F.col("id").alias("task_id"), "agency_id")
    a = agencies.select(F.col("id").alias("a_id"), F.col("company_id"))
    c = companies.select(F.col("id").alias("c_id"), "group_id", F.col("name").alias("task_company_name"))
    return (
        t.join(a, t.agency_id == a.a_id).join(c, F.col("company_id") == c.c_id)
        .select("task_id", "agency_id", "company_id", "group_id", "task_company_name")
    )


def attribute(events: DataFrame, directory: DataFrame, task_owner: DataFrame) -> DataFrame:
    """Distinct run events with token_kind, accepted, group_name and company_name.

    A group token takes the company of the task named by an all-digit config_id when that task
    belongs to a company of the group; otherwise its company is ''. Unknown tokens are not
    accepted and get NULL names.
    """
    d = directory.select("token", "token_kind", "group_id", "group_name", "company_name").alias("d")
    e = events.withColumn("__task", id_from_text(F.col("config_id"))).alias("e")
    j = e.join(d, F.col("e.token") == F.col("d.token"), "left")
    o = task_owner.select(
        F.col("task_id").alias("o_task"), F.col("group_id").alias("o_group"), "task_company_name"
    ).alias("o")
    j = j.join(o, F.col("e.__task") == F.col("o.o_task"), "left")
    kind = F.col("d.token_kind")
    group_company = F.when(
        F.col("o.o_group").isNotNull() & (F.col("o.o_group") == F.col("d.group_id")),
        F.col("o.task_company_name"),
    ).otherwise(F.lit(""))
    company = (
        F.when(kind.isNull(), F.lit(None).cast("string"))
        .when(kind == "group", group_company)
        .otherwise(F.coalesce(F.col("d.company_name"), F.lit("")))
    )
    group = F.when(kind.isNull(), F.lit(None).cast("string")).otherwise(
        F.coalesce(F.col("d.group_name"), F.lit(""))
    )
    return j.select(
        "e.*", kind.alias("token_kind"), kind.isNotNull().alias("accepted"),
        group.alias("resolved_group_name"), company.alias("resolved_company_name"),
    ).drop("__task")


def ownership(events: DataFrame, directory: DataFrame, task_owner: DataFrame) -> DataFrame:
    """Events with an all-digit config_id: is the named task inside the token's scope?"""
    e = events.where(F.col("config_id").rlike(r"^[0-9]+\z")).select(
        "id", "token", id_from_text(F.col("config_id")).alias("task_id")
    ).alias("e")
    d = directory.select("token", "token_kind", "group_id", "company_id", "agency_id").alias("d")
    o = task_owner.alias("o")
    j = e.join(d, F.col("e.token") == F.col("d.token"), "left").join(
        o, F.col("e.task_id") == F.col("o.task_id"), "left"
    )
    kind = F.col("d.token_kind")
    owned = (
        F.when(kind == "agency", F.col("o.agency_id") == F.col("d.agency_id"))
        .when(kind == "company", F.col("o.company_id") == F.col("d.company_id"))
        .when(kind == "group", F.col("o.group_id") == F.col("d.group_id"))
    )
    return j.select(F.col("e.id"), F.col("e.task_id"), F.coalesce(owned, F.lit(False)).alias("owned"))


def task_listing(
    tasks: DataFrame, agencies: DataFrame, catalog: DataFrame, companies: DataFrame, groups: DataFrame,
    runnable_only: bool = True,
) -> DataFrame:
    """Tasks flattened with their tenant chain and catalog entry, shaped as a loader receives them.

    With ``runnable_only`` the task must be active and its agency, object, company and group
    enabled.
    """
    t = tasks.alias("t")
    a = agencies.alias("a")
    c = companies.alias("c")
    g = groups.alias("g")
    o = catalog.alias("o")
    j = (
        t.join(a, F.col("t.agency_id") == F.col("a.id"))
        .join(c, F.col("a.company_id") == F.col("c.id"))
        .join(g, F.col("c.group_id") == F.col("g.id"))
        .join(o, F.col("t.object_catalog_id") == F.col("o.id"), "inner" if runnable_only else "left")
    )
    if runnable_only:
        j = j.where(
            F.col("t.is_active") & F.col("a.is_enabled") & F.col("o.is_enabled")
            & F.col("c.is_enabled") & F.col("g.is_enabled")
        )
    return j.select(
        F.col("t.id").alias("task_id"),
        F.concat_ws(" | ", F.col("g.name"), F.col("c.name"), F.col("a.name")).alias("name"),
        F.col("o.destination_table").alias("load_table"),
        split_key_list(F.col("o.upsert_keys")).alias("upsert_keys"),
        F.nullif(F.col("o.create_table_sql"), F.lit("")).alias("query_tabla_destino"),
        F.nullif(F.col("o.constraint_name"), F.lit("")).alias("constraint_nombre"),
        F.nullif(F.col("o.create_constraint_sql"), F.lit("")).alias("query_constraint"),
        F.col("t.extract_sql"), F.col("t.schedule_seconds"), F.col("t.last_run_at"),
        F.col("t.run_on_company_token"),
        F.col("a.agency_token"), F.col("c.company_token"), F.col("g.group_token"),
        F.col("g.id").alias("group_id"), F.col("c.id").alias("company_id"),
        F.col("c.verbose_logging"), F.col("c.refresh_seconds"),
        F.col("c.source_type"), F.col("c.source_host"), F.col("c.source_port"),
        F.col("c.source_database"),
        F.col("o.create_table_sql").alias("create_table_sql"),
        F.col("o.create_constraint_sql").alias("create_constraint_sql"),
        F.col("g.name").alias("group_name"), F.col("c.name").alias("company_name"),
        F.col("a.name").alias("agency_name"),
    )


TASK_COLUMNS = [
    "token", "task_id", "name", "load_table", "upsert_keys", "query_tabla_destino",
    "constraint_nombre", "query_constraint", "extract_sql", "schedule_seconds", "last_run_at",
    "run_on_company_token",
]


def source_type(c) -> F.Column:
    """Source dialect: lower-cased, SQL Server when NULL or empty."""
    return F.when(c.isNull() | (c == ""), F.lit("sqlserver")).otherwise(F.lower(c))
