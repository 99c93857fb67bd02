"""Label value dictionary: append newly seen coupon and activity ids, never update or delete.

New values are a left anti join of the values seen in the sources against the
stored ones (exact text comparison), so a second run right after the first
finds nothing to add.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.config import DEFAULT_BATCH_DATE
from cohortkit.functions.columns import digits
from cohortkit.sources.jdbc import JdbcTarget, jdbc_append, jdbc_scan
from cohortkit.sources.tables import read_table, snapshot_scan

# Dictionary parameters kept in step with the tags.
PARAM_COUPON = 128
PARAM_OPEN_CHANCE_ACTIVITY = 130
PARAM_ACTIVITY = 290
PARAMS = [PARAM_COUPON, PARAM_OPEN_CHANCE_ACTIVITY, PARAM_ACTIVITY]


def default_run_ms(dt: str) -> int:
    """Run time of the daily sync when none is given: 01:00 UTC on the batch date, in epoch milliseconds."""
    t = _dt.datetime.fromisoformat(f"{dt}T01:00:00").replace(tzinfo=_dt.timezone.utc)
    return int(t.timestamp() * 1000)


def source_values(coupons: DataFrame, lottery: DataFrame) -> DataFrame:
    """Distinct ``(param_id, param_value)`` seen in the sources, values as decimal digits."""
    coupon = coupons.select(F.lit(PARAM_COUPON).alias("param_id"), digits("coupon_id").alias("param_value"))
    open_chance = lottery.where(
        (F.col("record_type") == "chance") & (F.col("status") == 0) & (F.col("deleted") == 0)
    ).select(F.lit(PARAM_OPEN_CHANCE_ACTIVITY).alias("param_id"), digits("activity_id").alias("param_value"))
    activity = lottery.select(F.lit(PARAM_ACTIVITY).alias("param_id"), digits("activity_id").alias("param_value"))
    return coupon.unionByName(open_chance).unionByName(activity).where(F.col("param_value").isNotNull()).distinct()


def new_values(sources: DataFrame, known: DataFrame, run_ms: int) -> DataFrame:
    """Source values not yet stored, stamped with the run time."""
    stored = known.select(F.col("param_id").cast("int").alias("param_id"), "param_value")
    return sources.join(stored, ["param_id", "param_value"], "left_anti").select(
        F.col("param_id").cast("int").alias("param_id"), "param_value",
        F.lit(run_ms).cast("long").alias("create_time"), F.lit(run_ms).cast("long").alias("update_time"),
    )


def _sources(spark: SparkSession, tables: str | None, dt: str) -> DataFrame:
    coupons = snapshot_scan(spark, tables, "coupon_holdings", dt).select("coupon_id")
    lottery = snapshot_scan(spark, tables, "lottery_log", dt).select("record_type", "status", "deleted", "activity_id")
    return source_values(coupons, lottery)


def sync_value_dictionary(spark: SparkSession, tables: str, dt: str = DEFAULT_BATCH_DATE, run_ms: int | None = None) -> DataFrame:
    """Rows the sync appends: values of the batch's sources missing from the stored dictionary."""
    known = read_table(spark, tables, "value_dictionary")
    return new_values(_sources(spark, tables, dt), known, run_ms if run_ms is not None else default_run_ms(dt))


def dictionary_new_value_counts(spark: SparkSession, tables: str, dt: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """Per parameter: values a sync would add and distinct values already stored; nothing is written."""
    known = read_table(spark, tables, "value_dictionary")
    new = new_values(_sources(spark, tables, dt), known, 0).groupBy("param_id").agg(F.count(F.lit(1)).alias("new_values"))
    stored = known.groupBy(F.col("param_id").cast("int").alias("param_id")).agg(F.countDistinct("param_value").alias("known_values"))
    params = spark.createDataFrame([(p,) for p in PARAMS], "param_id INT")
    zero = F.lit(0).cast("long")
    return params.join(new, "param_id", "left").join(stored, "param_id", "left").select(
        "param_id", F.coalesce("new_values", zero).alias("new_values"), F.coalesce("known_values", zero).alias("known_values")
    )


def run_sync(spark: SparkSession, tables: str | None, dt: str, target: JdbcTarget, table: str, run_ms: int) -> int:
    """Appends the new values to the dictionary table in the database; returns how many were added."""
    known = jdbc_scan(spark, target, table).select("param_id", "param_value")
    rows = new_values(_sources(spark, tables, dt), known, run_ms).cache()
    try:
        added = rows.count()
        if added:
            jdbc_append(rows, target, table, batch_size=200, writers=1)
        return added
    finally:
        rows.unpersist()


SYNC_VALUE_DICTIONARY_SQL = """
WITH s AS (
    SELECT DISTINCT 128 AS param_id, CAST(coupon_id AS VARCHAR) AS param_value FROM coupon_holdings WHERE dt = '2025-06-30'
    UNION
    SELECT DISTINCT 130, CAST(activity_id AS VARCHAR) FROM lottery_log
    WHERE dt = '2025-06-30' AND record_type = 'chance' AND status = 0 AND deleted = 0
    UNION
    SELECT DISTINCT 290, CAST(activity_id AS VARCHAR) FROM lottery_log WHERE dt = '2025-06-30'
)
SELECT param_id, param_value, 1751245200000 AS create_time, 1751245200000 AS update_time
FROM s WHERE (param_id, param_value) NOT IN (SELECT (param_id, param_value) FROM value_dictionary)
"""

DICTIONARY_NEW_VALUE_COUNTS_SQL = f"""
WITH n AS ({SYNC_VALUE_DICTIONARY_SQL}), p AS (SELECT unnest([128, 130, 290]) AS param_id)
SELECT p.param_id,
       (SELECT count(*) FROM n WHERE n.param_id = p.param_id) AS new_values,
       (SELECT count(DISTINCT param_value) FROM value_dictionary v WHERE v.param_id = p.param_id) AS known_values
FROM p
"""
