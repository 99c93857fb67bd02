"""Streaming label value counts: distinct members per profile label value, kept current as rows arrive.

Profile rows of the batch date are unpivoted to (label, value, member) rows,
deduplicated in the state store (a member counted once is never counted
again) and counted per value. Each micro-batch writes the complete, small
counts table over the previous one; the checkpoint holds the progress and the
state, so a restart resumes without counting anyone twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortkit.config import DEFAULT_BATCH_DATE
from cohortkit.operators.labels import LABEL_NAME, LABEL_VALUE, label_members
from cohortkit.plans.label_index import PROFILE_LABELS, PROFILE_TABLE
from cohortkit.streaming.common import dated, new_run_folder, run_to_completion, stream_table


def label_value_counts_stream(profile: DataFrame, dt: str) -> DataFrame:
    narrow = label_members(profile.where(F.col("dt") == dt), "id_code", [], PROFILE_LABELS)
    return (
        narrow.dropDuplicates([LABEL_NAME, LABEL_VALUE, "id_code"])
        .groupBy(LABEL_NAME, LABEL_VALUE)
        .agg(F.count(F.lit(1)).cast("long").alias("members"))
    )


def start(spark: SparkSession, source: str, out_path: str, checkpoint: str, dt: str = DEFAULT_BATCH_DATE,
          available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Starts the stream; each micro-batch replaces the counts table at ``out_path``."""
    counts = label_value_counts_stream(stream_table(spark, source, PROFILE_TABLE, max_files_per_trigger), dt)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", dated(checkpoint, dt))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def streaming_label_value_counts(spark: SparkSession, tables: str, dt: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """Runs the stream over every profile row available now and returns the final counts."""
    folder = new_run_folder(spark, "label-counts")
    run_to_completion(start(spark, tables, os.path.join(folder, "counts"), os.path.join(folder, "checkpoint"), dt))
    return spark.read.parquet(os.path.join(folder, "counts")).select(LABEL_NAME, LABEL_VALUE, "members")
