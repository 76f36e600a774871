"""Publishing warehouse tables, run events and job state as parquet folders.

Parquet folders have no transactions, so every published version goes to a new folder and the
job's state table, appended last, says which version is current. A reader never sees a folder
that is still being written, and a job never overwrites the folder it reads.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncsmith.functions.common import ntz

RUN_EVENT_SCHEMA = (
    "created_at timestamp_ntz, destination_table string, config_id string, task_name string, "
    "event_type string, detail string, rows_loaded bigint, is_acknowledged int"
)


def publish(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder (never an existing one) and return it read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def read_if_exists(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """A stored table, or None where nothing has been stored yet; any other failure is raised."""
    context = spark.sparkContext
    place = context._jvm.org.apache.hadoop.fs.Path(path)
    if not place.getFileSystem(context._jsc.hadoopConfiguration()).exists(place):
        return None
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(path)


def run_events(
    spark: SparkSession,
    rows: DataFrame,
    at: datetime | None = None,
) -> DataFrame:
    """Shape load outcomes into run-event rows.

    ``rows`` carries destination_table, config_id, task_name, event_type, detail, rows_loaded;
    only 'ok' starts acknowledged.
    """
    at = at or datetime.now()
    return rows.select(
        ntz(at).alias("created_at"),
        F.col("destination_table").cast("string"),
        F.col("config_id").cast("string"),
        F.col("task_name").cast("string"),
        F.col("event_type").cast("string"),
        F.col("detail").cast("string"),
        F.col("rows_loaded").cast("bigint"),
        F.when(F.col("event_type") == "ok", 1).otherwise(0).cast("int").alias("is_acknowledged"),
    )


def append_events(spark: SparkSession, path: str, events: DataFrame) -> None:
    events.write.mode("append").parquet(path)


def single_event(
    spark: SparkSession,
    path: str,
    destination_table: str,
    event_type: str,
    rows_loaded: int,
    detail: str = "",
    config_id: str = "",
    task_name: str = "",
) -> None:
    """Append one run event for a load outcome known on the driver."""
    row = spark.createDataFrame(
        [(destination_table, config_id, task_name or destination_table, event_type, detail, rows_loaded)],
        "destination_table string, config_id string, task_name string, event_type string, "
        "detail string, rows_loaded bigint",
    )
    append_events(spark, path, run_events(spark, row))
