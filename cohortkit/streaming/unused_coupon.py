"""Streaming unused-coupon tag: the tag's member rows kept current as coupon holdings arrive.

Qualifying holdings of the batch date are deduplicated on (coupon, member) in
the state store and appended to a Parquet table through the file sink, whose
log together with the checkpoint makes the output exactly-once across
restarts: a re-delivered row, or a row replayed after a crash, adds nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortkit.config import DEFAULT_BATCH_DATE, DEFAULT_BATCH_HOUR
from cohortkit.functions.columns import digits, hour_cutoff
from cohortkit.streaming.common import new_run_folder, run_to_completion, stream_table


def unused_coupon_rows(holdings: DataFrame, dt: str, hour: str) -> DataFrame:
    """Deduplicated ``(label_name, label_value, id_code)`` rows of qualifying holdings (batch or stream)."""
    cutoff = F.lit(hour_cutoff(dt, hour)).cast("timestamp_ntz")
    expiry = F.try_to_timestamp(F.col("coupon_end_time"), F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz")
    ok = (F.col("dt") == dt) & (F.col("used_status") == 0) & (F.col("is_delete") == 0) & (expiry >= cutoff) & F.col("id_code").isNotNull()
    return (
        holdings.where(F.coalesce(ok, F.lit(False)))
        .select(F.lit("unused_coupon").alias("label_name"), digits("coupon_id").alias("label_value"), F.col("id_code").cast("long").alias("id_code"))
        .dropDuplicates(["label_value", "id_code"])
    )


def start(spark: SparkSession, source: str, out_path: str, checkpoint: str, dt: str = DEFAULT_BATCH_DATE,
          hour: str = DEFAULT_BATCH_HOUR, available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Starts the stream; rerunning with the same ``checkpoint`` resumes where it stopped."""
    rows = unused_coupon_rows(stream_table(spark, source, "coupon_holdings", max_files_per_trigger), dt, hour)
    writer = rows.writeStream.format("parquet").option("path", out_path).option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.queryName(f"unused_coupon_{os.path.basename(out_path)}").start()


def streaming_unused_coupon_tag(spark: SparkSession, tables: str, dt: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """Runs the stream over every holding available now and returns the tag rows it wrote."""
    folder = new_run_folder(spark, "unused-coupon")
    run_to_completion(start(spark, tables, os.path.join(folder, "tag"), os.path.join(folder, "checkpoint"), dt))
    return spark.read.parquet(os.path.join(folder, "tag")).select("label_name", "label_value", "id_code")
