"""Resolve "not modified" captures of a web crawl to the stored response that they confirm."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PERIODS = 128
NOT_UPDATED = ["connection", "content-encoding", "content-length", "content-range", "content-type", "transfer-encoding"]


def canonical_url(url: Column) -> Column:
    """Scheme and host in lower case, no default port, fragment or utm_ parameters, parameters in order."""
    part = lambda group: F.regexp_extract(url, r"^\s*([A-Za-z][\w+.-]*)://([^/?#\s]*)([^?#]*)(?:\?([^#]*))?", group)
    host = F.regexp_replace(F.lower(part(2)), r"(?<=.)(:80|:443|:)$", "")
    query = F.array_sort(F.filter(F.split(part(4), "&"), lambda p: ~p.rlike("^(utm_[^=]*(=|$)|$)")))
    path = F.when(F.trim(part(3)) == "", "/").otherwise(F.trim(part(3)))
    whole = F.concat(F.lower(part(1)), F.lit("://"), host, path, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.concat_ws("&", query))).otherwise(""))
    return F.when(part(1) == "", F.trim(url)).otherwise(whole)


def _lower_keys(headers: Column) -> Column:
    """Headers with names in lower case; of a repeated name the last entry counts."""
    entries = F.coalesce(F.map_entries(headers), F.array().cast("array<struct<key: string, value: string>>"))
    return F.aggregate(
        entries, F.create_map().cast("map<string, string>"),
        lambda so_far, e: F.map_concat(F.map_filter(so_far, lambda k, _: k != F.lower(e.key)), F.create_map(F.lower(e.key), e.value)),
    )


def _latest_before(captures: DataFrame) -> DataFrame:
    """For each (url, at) the id of the latest full response before ``at``: (url, at, source_id).

    Captures of one instant are reduced to one row first. A URL's instants are searched in periods that hold
    about equal numbers of captures; what a period inherits follows from one row per URL and period. So a URL with
    a large share of all captures is spread over many tasks.
    """
    bounds = captures.select(F.percentile_approx("at", [k / PERIODS for k in range(1, PERIODS)], 10 * PERIODS)).first()[0] or []
    period = F.size(F.filter(F.array(*(F.lit(b).cast("long") for b in sorted(set(bounds)))), lambda b: b < F.col("at"))) if bounds else F.lit(0)
    instants = captures.groupBy("url", "at").agg(F.max(F.when(F.col("full"), F.col("id"))).alias("id")).withColumn("period", period)
    latest = F.max(F.when(F.col("id").isNotNull(), F.struct("at", "id")))
    within = Window.partitionBy("url", "period").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("url").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    inherited = instants.groupBy("url", "period").agg(latest.alias("latest")).select("url", "period", F.max("latest").over(earlier).alias("before"))
    found = instants.select("url", "period", "at", latest.over(within).alias("own")).join(inherited, ["url", "period"])
    return found.select("url", "at", F.coalesce("own", "before")["id"].alias("source_id"))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Give every revisit (status 304) the content of the response that it confirms.

    ``captures`` has (capture_id long, url string, fetched_at timestamp, status int, headers map<string, string>,
    payload string); other columns are not read. Per canonical URL the latest full response (status 200) that was fetched
    earlier is taken, of several at one instant that with the highest id. It counts if an entity tag in both
    agrees (weakly) or, where one lacks it, the time of last change.

    Returns (capture_id, url, fetched_at, outcome, source_id, headers, payload) per revisit. ``outcome`` is
    ``resolved``; ``changed``, when validators differ; ``unverified``, when there is no validator in common; or
    ``missing``, without earlier response, URL or time. Only resolved rows have a source_id, payload and merged headers: those of the
    response, updated by the revisit's except for the ones that describe the payload. Repeated rows stay.
    """
    rows = captures.select(
        F.col("capture_id").alias("id"), F.col("url").alias("raw_url"), canonical_url(F.col("url")).alias("url"), "fetched_at",
        F.expr("unix_micros(cast(fetched_at as timestamp))").alias("at"), "status", _lower_keys(F.col("headers")).alias("headers"), "payload",
    )
    timed = rows.where("url is not null and at is not null and status in (200, 304)")
    places = _latest_before(timed.select("id", "url", "at", (F.col("status") == 200).alias("full")))
    revisits = rows.where("status = 304").drop("payload", "status").join(places, ["url", "at"], "left")
    sources = rows.where("status = 200 and id is not null").select(F.col("id").alias("source_id"), F.col("headers").alias("stored"), "payload").dropDuplicates(["source_id"])
    tag = lambda h: F.regexp_replace(F.try_element_at(h, F.lit("etag")), "^W/", "")
    date = lambda h: F.try_element_at(h, F.lit("last-modified"))
    same = F.coalesce(tag(F.col("headers")) == tag(F.col("stored")), date(F.col("headers")) == date(F.col("stored")))
    outcome = F.when(F.col("stored").isNull(), "missing").when(same, "resolved").when(~same, "changed").otherwise("unverified")
    update = F.map_filter("headers", lambda k, _: ~k.isin(NOT_UPDATED))
    merged = F.map_concat(F.map_filter("stored", lambda k, _: ~F.map_contains_key(update, k)), update)
    joined = revisits.join(sources, "source_id", "left").withColumn("outcome", outcome)
    when = lambda value: F.when(F.col("outcome") == "resolved", value)
    return joined.select(
        F.col("id").alias("capture_id"), F.col("raw_url").alias("url"), "fetched_at", "outcome",
        when(F.col("source_id")).alias("source_id"), when(merged).alias("headers"), when(F.col("payload")).alias("payload"),
    )
