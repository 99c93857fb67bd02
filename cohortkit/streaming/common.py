"""Shared pieces of the streaming jobs: table streams, run folders and availableNow runs."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortkit.sources.tables import read_table, table_path


def stream_table(spark: SparkSession, source: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over table ``name`` of folder ``source``, with the table's own schema.

    A table stored as one Parquet file is streamed from its folder with a file
    name filter; a table stored as a folder is streamed directly, each new
    file arriving as new rows.
    """
    schema = read_table(spark, source, name).schema
    path = table_path(source, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session (``spark.checkpoint.dir``)."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return folder


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run's output and checkpoint, under the shared checkpoint folder."""
    return os.path.join(shared_folder(spark), f"{job}-{uuid.uuid4().hex}")


def dated(checkpoint: str, dt: str) -> str:
    """The part of a checkpoint folder that belongs to one batch date.

    Totals depend on the date, so another date starts from its own empty state
    and reads the source again.
    """
    return os.path.join(checkpoint, f"dt={dt}")


def run_to_completion(query: StreamingQuery) -> None:
    """Waits for an availableNow query to drain its input, re-raising any failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
