"""Label-index jobs: profile snapshots to exact member sets per label value.

``publish_*`` builds serving rows (Base64 encoded sets stamped with a version
``parted``) for one of six grains, ``persist_*`` builds the warehouse rows of
the same index stamped with update strategy and source table, and
``exchange_label_index`` republishes stored warehouse rows under a new version
without decoding them. ``run_*`` functions add the reads, audits and writes
around them. ``label_value_counts*`` answer "how many members hold each value"
from the same set tables without encoding anything.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.config import DEFAULT_BATCH_DATE
from cohortkit.functions.columns import strategy_partition, version_stamp
from cohortkit.functions.setcodec import base64_text, encode_sets
from cohortkit.operators.labels import (
    GRAINS,
    LABEL_NAME,
    LABEL_VALUE,
    grain_projection,
    label_index_by_dims,
    label_index_by_grains,
    label_null_audit,
)
from cohortkit.operators.sets import bitmap_cardinality
from cohortkit.sources.jdbc import JdbcTarget, jdbc_append
from cohortkit.sources.sinks import partition_overwrite, read_partitioned
from cohortkit.sources.tables import partition_scan, snapshot_scan

log = logging.getLogger(__name__)

PROFILE_TABLE = "member_profile"
# Profile labels indexed at the user grain.
PROFILE_LABELS = [
    "user_level", "v_value", "user_created_date", "is_co_account", "inviter_is_co_account",
    "bl_cust_is_co_account", "user_country", "user_province", "user_city", "is_fill_invite_code",
    "user_life_cycle", "v_score", "brand_provider_level",
]
PRODUCT_TABLE = "member_product_profile"
# Purchase labels indexed per product, brand, category and look-back cycle.
PRODUCT_LABELS = ["order_cnt_band", "spend_band", "is_repurchase"]
# Input dimension columns of each grain, in the order of the grain's output dimensions.
GRAIN_INPUT_DIMS: dict[str, list[str]] = {
    "user": [],
    "user&category": ["cate_name"],
    "user&brand": ["brand_id"],
    "user&cycle": ["cycle"],
    "user&brand&cycle": ["brand_id", "cycle"],
    "user&product": ["product_name"],
}


def index_sets(df: DataFrame, dims: Sequence[str], labels: Sequence[str], grain: str, id_col: str = "id_code") -> DataFrame:
    """Set table keyed by the grain's output dimensions, ``label_name`` and ``label_value``.

    Input dimensions bind to the grain's output names by position.
    """
    out_dims = GRAINS[grain]
    if len(out_dims) != len(dims):
        raise ValueError(f"grain {grain!r} takes {len(out_dims)} dimensions, got {len(dims)}")
    sets = label_index_by_dims(df, id_col, dims, labels)
    for src, dst in zip(dims, out_dims):
        sets = sets.withColumnRenamed(src, dst)
    return sets


def serving_rows(sets: DataFrame, grain: str, parted: str) -> DataFrame:
    """Serving-layout label rows: dimensions, value, id, name, Base64 set and version."""
    keys = [*GRAINS[grain], LABEL_NAME, LABEL_VALUE]
    enc = encode_sets(sets, keys)
    rows = enc.select(
        *GRAINS[grain], LABEL_VALUE, F.col(LABEL_NAME).alias("label_id"), LABEL_NAME,
        base64_text("serving").alias("id_codes"), F.lit(parted).alias("parted"),
    )
    return grain_projection(rows, grain, "serving")


def warehouse_rows(sets: DataFrame, grain: str, dt_out: str, strategy: str, source_table: str) -> DataFrame:
    """Warehouse-layout label rows stamped with output ``dt``, update strategy and source table."""
    keys = [*GRAINS[grain], LABEL_NAME, LABEL_VALUE]
    enc = encode_sets(sets, keys)
    rows = enc.select(
        *GRAINS[grain], LABEL_VALUE, F.col(LABEL_NAME).alias("label_id"), LABEL_NAME,
        base64_text("serving").alias("rbm_base64_string"), F.lit(dt_out).alias("dt"),
        F.lit(strategy).alias("update_strategy"), F.lit(source_table).alias("source"),
    )
    return grain_projection(rows, grain, "warehouse")


def snapshot_index_sets(spark: SparkSession, source: str | None, table: str, labels: Sequence[str], dt: str, grain: str) -> DataFrame:
    """Set table of one snapshot of ``table`` at ``grain``."""
    dims = GRAIN_INPUT_DIMS[grain]
    snap = snapshot_scan(spark, source, table, dt).select("id_code", *dims, *labels)
    return index_sets(snap, dims, labels, grain)


def build_serving_index(spark, source, table, labels, dt, grain, parted=None) -> DataFrame:
    """Serving rows of one snapshot; ``parted`` defaults to the last hour of the batch day."""
    return serving_rows(snapshot_index_sets(spark, source, table, labels, dt, grain), grain, parted or f"{dt}-23")


def build_warehouse_index(spark, source, table, labels, dt, grain, strategy) -> DataFrame:
    """Warehouse rows of one snapshot; the output ``dt`` follows the update strategy."""
    sets = snapshot_index_sets(spark, source, table, labels, dt, grain)
    return warehouse_rows(sets, grain, strategy_partition(dt, strategy), strategy, table)


# --- queries over a folder of tables ------------------------------------------


def publish_label_index(spark: SparkSession, tables: str, dt: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """User-grain serving rows of the member profile: one encoded member set per label value."""
    return build_serving_index(spark, tables, PROFILE_TABLE, PROFILE_LABELS, dt, "user")


def publish_label_index_category(spark: SparkSession, tables: str, dt: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """Serving rows per purchased category (grain user&category)."""
    return build_serving_index(spark, tables, PRODUCT_TABLE, PRODUCT_LABELS, dt, "user&category")


def publish_label_index_brand(spark: SparkSession, tables: str, dt: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """Serving rows per brand (grain user&brand)."""
    return build_serving_index(spark, tables, PRODUCT_TABLE, PRODUCT_LABELS, dt, "user&brand")


def publish_label_index_cycle(spark: SparkSession, tables: str, dt: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """Serving rows per look-back cycle (grain user&cycle)."""
    return build_serving_index(spark, tables, PRODUCT_TABLE, PRODUCT_LABELS, dt, "user&cycle")


def publish_label_index_brand_cycle(spark: SparkSession, tables: str, dt: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """Serving rows per brand and cycle (grain user&brand&cycle)."""
    return build_serving_index(spark, tables, PRODUCT_TABLE, PRODUCT_LABELS, dt, "user&brand&cycle")


def publish_label_index_product(spark: SparkSession, tables: str, dt: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """Serving rows per product (grain user&product)."""
    return build_serving_index(spark, tables, PRODUCT_TABLE, PRODUCT_LABELS, dt, "user&product")


def publish_purchase_indexes(spark: SparkSession, tables: str | None, dt: str = DEFAULT_BATCH_DATE, parted: str | None = None) -> DataFrame:
    """Serving rows of all five purchase grains from one scan of the product profile, told apart by ``grain``.

    Dimensions that a grain doesn't have are NULL. :func:`purchase_index` gives the rows of one grain.
    """
    grains = {grain: dims for grain, dims in GRAIN_INPUT_DIMS.items() if dims}
    snap = snapshot_scan(spark, tables, PRODUCT_TABLE, dt)
    sets = label_index_by_grains(snap, "id_code", grains, PRODUCT_LABELS)
    encoded = encode_sets(sets, ["grain", "dims", LABEL_NAME, LABEL_VALUE])

    def dimension(name: str) -> Column:
        at = F.lit(None).cast("int")
        for grain in grains:
            if name in GRAINS[grain]:
                at = F.when(F.col("grain") == grain, GRAINS[grain].index(name)).otherwise(at)
        return F.get("dims", at).alias(name)

    names = dict.fromkeys(name for grain in grains for name in GRAINS[grain])
    return encoded.select(
        "grain", *map(dimension, names), LABEL_VALUE, F.col(LABEL_NAME).alias("label_id"), LABEL_NAME,
        base64_text("serving").alias("id_codes"), F.lit(parted or f"{dt}-23").alias("parted"),
    )


def purchase_index(rows: DataFrame, grain: str) -> DataFrame:
    """The rows of one grain of :func:`publish_purchase_indexes`, in the layout of its serving table."""
    return grain_projection(rows.where(F.col("grain") == grain), grain, "serving")


def persist_label_index(spark: SparkSession, tables: str, dt: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """User-grain warehouse rows, daily strategy (stored under the next day)."""
    return build_warehouse_index(spark, tables, PROFILE_TABLE, PROFILE_LABELS, dt, "user", "day")


def persist_label_index_product(spark: SparkSession, tables: str, dt: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """User&product warehouse rows, hourly strategy (stored under the batch day)."""
    return build_warehouse_index(spark, tables, PRODUCT_TABLE, PRODUCT_LABELS, dt, "user&product", "hour")


def label_value_counts(spark: SparkSession, tables: str, dt: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """Distinct members per value of every profile label in one snapshot."""
    sets = snapshot_index_sets(spark, tables, PROFILE_TABLE, PROFILE_LABELS, dt, "user")
    return bitmap_cardinality(sets, [LABEL_NAME, LABEL_VALUE]).select(LABEL_NAME, LABEL_VALUE, "members")


def label_value_counts_by_dims(spark: SparkSession, tables: str, dt: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """Distinct members per purchase-label value within each brand and look-back cycle."""
    sets = snapshot_index_sets(spark, tables, PRODUCT_TABLE, PRODUCT_LABELS, dt, "user&brand&cycle")
    return bitmap_cardinality(sets, ["brand", "period", LABEL_NAME, LABEL_VALUE]).select(
        "brand", "period", LABEL_NAME, LABEL_VALUE, "members"
    )


def exchange_label_index(stored: DataFrame, grain: str, spec: Mapping[str, object] | None, run_ts: str) -> DataFrame:
    """Stored warehouse rows to serving rows under the version of ``run_ts``; sets are copied, not decoded."""
    kept = partition_scan(stored, spec)
    rows = kept.select(
        *GRAINS[grain], LABEL_VALUE, "label_id", LABEL_NAME,
        F.col("rbm_base64_string").alias("id_codes"), F.lit(version_stamp(run_ts)).alias("parted"),
    )
    return grain_projection(rows, grain, "serving")


# --- jobs with side effects ---------------------------------------------------


def run_publish(
    spark: SparkSession, source: str | None, table: str, labels: Sequence[str], dt: str, grain: str,
    target: JdbcTarget, out_table: str, parted: str | None = None, batch_size: int = 2000, writers: int = 20,
) -> dict[str, int]:
    """Builds serving rows, reports their NULL counts and appends them to ``out_table``.

    The rows are written once and the audit reads the written result back
    from the same cached plan, so the index is computed a single time.
    """
    rows = build_serving_index(spark, source, table, labels, dt, grain, parted).persist()
    try:
        audit = label_null_audit(rows, ["label_value", "label_id", "label_name", "id_codes"]).first().asDict()
        log.info("label index %s/%s null counts: %s", table, grain, audit)
        jdbc_append(rows, target, out_table, batch_size=batch_size, writers=writers)
        return audit
    finally:
        rows.unpersist()


def run_publish_purchase_indexes(
    spark: SparkSession, source: str | None, dt: str, target: JdbcTarget, out_tables: Mapping[str, str],
    parted: str | None = None, batch_size: int = 2000, writers: int = 20,
) -> None:
    """Appends the index of each purchase grain in ``out_tables`` to its table; all come from one computation."""
    rows = publish_purchase_indexes(spark, source, dt, parted).persist()
    try:
        for grain, table in out_tables.items():
            jdbc_append(purchase_index(rows, grain), target, table, batch_size=batch_size, writers=writers)
    finally:
        rows.unpersist()


def run_persist(
    spark: SparkSession, source: str | None, table: str, labels: Sequence[str], dt: str, grain: str,
    strategy: str, warehouse_path: str,
) -> None:
    """Writes the warehouse rows, replacing only their ``(dt, update_strategy, source)`` partition."""
    rows = build_warehouse_index(spark, source, table, labels, dt, grain, strategy)
    partition_overwrite(rows, warehouse_path, ["dt", "update_strategy", "source"])


def read_stored_index(spark: SparkSession, warehouse_path: str, spec: Mapping[str, object] | None = None) -> DataFrame:
    """Stored warehouse rows of one grain, read with the partition filters of ``spec`` (pruned at listing)."""
    stored = read_partitioned(spark, warehouse_path, ["dt", "update_strategy", "source"])
    return partition_scan(stored, spec)


def run_exchange(
    stored: DataFrame, grain: str, spec: Mapping[str, object] | None, run_ts: str,
    target: JdbcTarget, out_table: str, batch_size: int = 2_000_000, writers: int = 40,
) -> None:
    """Republishes stored rows to the serving table under the run's version."""
    jdbc_append(exchange_label_index(stored, grain, spec, run_ts), target, out_table, batch_size=batch_size, writers=writers)
