"""Streaming seller gross: running one-year gross shipment money per seller, late entries included.

Ledger rows of every load date are filtered to counted entries (settled
level, non-zero, not returned, created inside the period), deduplicated on the
entry id and summed per seller. The period is fixed by the batch date and
shorter than the watermark on the creation time, so no late entry is dropped
and the state holds one period's entries. Each micro-batch replaces the small
per-seller table; the checkpoint makes restarts with the same date resume
without counting an entry twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortkit.config import DEFAULT_BATCH_DATE
from cohortkit.plans.settlement import period_of
from cohortkit.streaming.common import dated, new_run_folder, run_to_completion, stream_table

WATERMARK = "400 days"


def seller_gross_stream(ledger: DataFrame, start_date: str, end_date: str) -> DataFrame:
    created = F.try_to_timestamp(F.col("created_at"), F.lit("yyyy-MM-dd HH:mm:ss"))
    counted = (
        ledger.withColumn("created_ts", created)
        .where(
            (F.col("abm_level") == 5) & (F.col("money_out") != 0)
            & (F.col("return_id").isNull() | (F.col("return_id") == 0))
            & F.to_date("created_ts").between(F.lit(start_date).cast("date"), F.lit(end_date).cast("date"))
        )
        .select("id", "id_code", "money_out", "created_ts")
    )
    return (
        counted.withWatermark("created_ts", WATERMARK)
        .dropDuplicates(["id", "created_ts"])
        .groupBy("id_code")
        .agg(F.sum("money_out").cast("decimal(24,2)").alias("gross"), F.count(F.lit(1)).cast("long").alias("entries"))
    )


def start(spark: SparkSession, source: str, out_path: str, checkpoint: str, dt: str = DEFAULT_BATCH_DATE,
          available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Starts the stream; each micro-batch replaces the per-seller table at ``out_path``."""
    start_date, end_date = period_of(dt)
    gross = seller_gross_stream(stream_table(spark, source, "settlement_ledger", max_files_per_trigger), start_date, end_date)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    writer = gross.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", dated(checkpoint, dt))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def streaming_seller_gross(spark: SparkSession, tables: str, dt: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """Runs the stream over every ledger row available now and returns the per-seller totals."""
    folder = new_run_folder(spark, "seller-gross")
    run_to_completion(start(spark, tables, os.path.join(folder, "gross"), os.path.join(folder, "checkpoint"), dt))
    return spark.read.parquet(os.path.join(folder, "gross")).select("id_code", "gross", "entries")
