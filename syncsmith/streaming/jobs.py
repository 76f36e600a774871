"""Streaming loads and rollups over file sources.

Every job keeps its progress in a checkpoint folder, so a restarted query resumes where it
stopped. Sinks are idempotent per micro-batch: ``foreachBatch`` outputs are named by batch id
and overwritten on replay, and plain appends go through Spark's file sink, which commits each
batch exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from syncsmith.functions.text import preview, tail_excerpt
from syncsmith.operators.conform import LoadSpec, conform
from syncsmith.operators.merge import dedupe_last_wins
from syncsmith.operators.monitor import execution_rollup, request_rollup
from syncsmith.sources.warehouse import read_if_exists

VERSIONS_SCHEMA = "batch_id bigint, bucket int, path string"
BUCKETS = 32


def _run(query_builder, checkpoint: str, available_now: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    q = writer.start()
    if available_now:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    return q


def first_deliveries(events: DataFrame, delay: str | None = None) -> DataFrame:
    """Events without redelivered copies.

    Every id seen stays in the query's state, which so grows with the stream (use the RocksDB state store). With
    ``delay``, such as "2 days", an id is forgotten once events are that much newer; a copy later than that counts again.
    """
    if delay is None:
        return events.dropDuplicates(["id"])
    timed = events.withColumn("_event_time", F.col("created_at").cast("timestamp")).withWatermark("_event_time", delay)
    return timed.dropDuplicatesWithinWatermark(["id"]).drop("_event_time")


def _latest_parts(spark: SparkSession, table_dir: str, before: int | None = None) -> dict[int, str]:
    """The newest folder of each bucket of a batch-versioned table (optionally older than batch ``before``)."""
    log = read_if_exists(spark, f"{table_dir}/_versions", VERSIONS_SCHEMA)
    if log is None:
        return {}
    log = log if before is None else log.where(F.col("batch_id") < before)
    return {r.bucket: r.path for r in log.groupBy("bucket").agg(F.max_by("path", "batch_id").alias("path")).collect()}


def latest_version(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """A batch-versioned table as its newest batch left it."""
    parts = _latest_parts(spark, table_dir)
    return spark.read.parquet(*parts.values()) if parts else None


def _record(spark: SparkSession, table_dir: str, batch_id: int, paths: dict[int, str]) -> None:
    rows = [(batch_id, bucket, path) for bucket, path in paths.items()]
    spark.createDataFrame(rows, VERSIONS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{table_dir}/_versions")


def stream_upsert(
    spark: SparkSession, stream: DataFrame, spec: LoadSpec, key_text: str | None, table_dir: str,
    checkpoint: str, columns: Sequence[str] | None = None, available_now: bool = True, buckets: int = BUCKETS,
):
    """Keep a warehouse table current from a stream of extract slices.

    The table lies in ``buckets`` by the hash of its key, which must stay the same for its life. Each micro-batch is
    conformed, and only the buckets that it has rows for are read, merged and written anew. The last row by
    ``spec.order_by`` wins across batches too, so the table does not depend on how rows fall into batches. A
    replayed batch reads the same earlier versions and overwrites its own output, so it changes nothing.
    """

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        s, folder = batch.sparkSession, f"{table_dir}/v={batch_id:010d}"
        rows, keys = conform(batch, spec, key_text)
        number = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int").alias("_bucket")
        rows = (rows.select(*columns) if columns else rows).select("*", number)
        touched = [r[0] for r in rows.select("_bucket").distinct().collect()]
        if not touched:
            return
        held = [path for bucket, path in _latest_parts(s, table_dir, before=batch_id).items() if bucket in touched]
        both = s.read.parquet(*held).select("*", number).unionByName(rows, allowMissingColumns=True) if held else rows
        merged = dedupe_last_wins(both.repartition(len(touched), "_bucket"), ["_bucket", *keys], spec.order_by)
        merged.write.mode("overwrite").partitionBy("_bucket").parquet(folder)
        _record(s, table_dir, batch_id, {b: f"{folder}/_bucket={b}" for b in touched})

    return _run(stream.writeStream.foreachBatch(merge_batch), checkpoint, available_now)


def _complete_to_versions(table_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        path = f"{table_dir}/v={batch_id:010d}"
        batch.write.mode("overwrite").parquet(path)
        _record(batch.sparkSession, table_dir, batch_id, {0: path})

    return write


def stream_run_health(spark: SparkSession, events: DataFrame, table_dir: str, checkpoint: str, available_now: bool = True, delay: str | None = None):
    """Per-token run totals, error totals and last run, kept in checkpointed state.

    Redelivered ids are dropped (see ``first_deliveries`` for ``delay``). Totals are re-emitted whole each batch
    (one row per token) into a batch-versioned table.
    """
    distinct = first_deliveries(events, delay)
    rollup = execution_rollup(distinct, "2000-01-01 00:00:00").select(
        "token", "executions_total", "exec_errors_total", "last_execution"
    )
    return _run(rollup.writeStream.outputMode("complete").foreachBatch(_complete_to_versions(table_dir)), checkpoint, available_now)


def stream_request_rollup(spark: SparkSession, requests: DataFrame, table_dir: str, checkpoint: str, available_now: bool = True):
    """Per-token request totals, error totals and last time seen, in checkpointed state."""
    rollup = request_rollup(requests, "2000-01-01 00:00:00").select(
        "token", "requests_total", "http_errors_total", "last_seen"
    )
    return _run(rollup.writeStream.outputMode("complete").foreachBatch(_complete_to_versions(table_dir)), checkpoint, available_now)


def stream_error_changes(
    spark: SparkSession, events: DataFrame, out_path: str, checkpoint: str, available_now: bool = True, delay: str | None = None
):
    """What each run error changes: one more error for its token from now on, and one less from just over an hour later.

    Each change is appended once, so the level at any time follows from the changes up to then, whatever order
    the events came in, and falls without new events. See ``error_levels``.
    """
    errors = first_deliveries(events, delay).where("event_type = 'error'")
    change = lambda at, n: F.struct(at.alias("changed_at"), F.lit(n).alias("change"))
    ends = F.col("created_at") + F.expr("INTERVAL '01:00:00.000001' HOUR TO SECOND")
    changes = errors.select("token", F.inline(F.array(change(F.col("created_at"), 1), change(ends, -1))))
    return _run(changes.writeStream.format("parquet").option("path", out_path).outputMode("append"), checkpoint, available_now)


def error_levels(changes: DataFrame) -> DataFrame:
    """(token, changed_at, errors_1h): each token's errors of the last hour whenever their number changes.

    Changes are added up day by day, so a busy token is not sorted in one task.
    """
    day, before = F.to_date("changed_at").alias("day"), Window.partitionBy("token").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    moves = changes.groupBy("token", "changed_at").agg(F.sum("change").alias("change")).where("change <> 0").select("*", day)
    days = changes.groupBy("token", day).agg(F.sum("change").alias("change"))
    days = days.select("token", "day", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("held"))
    so_far = F.sum("change").over(Window.partitionBy("token", "day").orderBy("changed_at"))
    return moves.join(days, ["token", "day"]).select("token", "changed_at", (F.col("held") + so_far).alias("errors_1h"))


def stream_error_feed(spark: SparkSession, events: DataFrame, out_path: str, checkpoint: str, available_now: bool = True):
    """Each newly arrived run error, once, with a short excerpt, appended to an alert table."""
    n, text = tail_excerpt(F.col("detail"), 4)
    alerts = events.dropDuplicates(["id"]).where(F.col("event_type") == "error").select(
        "id", "created_at", preview(F.col("token")).alias("token_preview"), "task_name",
        n.alias("line_count"), text.alias("excerpt"),
    )
    return _run(alerts.writeStream.format("parquet").option("path", out_path).outputMode("append"), checkpoint, available_now)


def stream_activity_enrich(
    spark: SparkSession, requests: DataFrame, directory: DataFrame, out_path: str, checkpoint: str,
    available_now: bool = True,
):
    """The request stream with current tenant names, written into day folders exactly once."""
    from syncsmith.plans.tenancy import enriched_activity_rows

    rows = enriched_activity_rows(requests, directory).withColumn("day", F.to_date("created_at"))
    writer = rows.writeStream.format("parquet").option("path", out_path).partitionBy("day").outputMode("append")
    return _run(writer, checkpoint, available_now)


def stream_event_ingest(
    spark: SparkSession, events: DataFrame, directory: DataFrame, task_owner: DataFrame, out_dir: str,
    checkpoint: str, available_now: bool = True,
):
    """Attributed run events appended once per id; unknown tokens to a quarantine table.

    Seen ids live in the query's de-duplication state, so copies arriving in later batches or
    after a restart are dropped. Each batch writes its own folder in both tables (overwritten on
    replay).
    """
    from syncsmith.operators.tenancy import attribute
    from syncsmith.plans.tenancy import shape_run_log

    distinct = events.dropDuplicates(["id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        a = attribute(batch, directory, task_owner).persist()
        shape_run_log(a).write.mode("overwrite").parquet(f"{out_dir}/events/batch={batch_id:010d}")
        a.where(~F.col("accepted")).select("id", "token").write.mode("overwrite").parquet(
            f"{out_dir}/quarantine/batch={batch_id:010d}"
        )
        a.unpersist()

    return _run(distinct.writeStream.foreachBatch(write), checkpoint, available_now)
