"""Intermediate tables and plain files in the shared folder of the session."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import DataFrame

from syncsmith.session import new_run_dir


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a table of this run and read it back.

    Cuts the lineage, so that a lost executor costs a reread and not a recomputation, and gives the
    optimizer the true size of the table.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path within it of a folder given as URI or absolute path."""
    return fs.FileSystem.from_uri(uri)
