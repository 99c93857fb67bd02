"""Lookalike audiences: profiled members whose labels resemble a seed audience's members.

The caller names the seeds; without a choice the largest current audience is
extended. For each seed audience and each profile label value, the weight is the log
lift of the value among the seed over the whole profile (with add-one
smoothing). A member's score is the sum of the weights of the values it holds.
Members outside the seed whose score reaches the seed's own lower quartile
are the lookalikes.

Overlaps are counted on set tables (a join on ``word``), the weights table is
one row per (seed, label value), scores are one aggregation over the narrow
label rows, and the quartile is ``percentile_approx`` per seed: no global sort
and no per-seed single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.config import DEFAULT_BATCH_DATE
from cohortkit.operators.labels import LABEL_NAME, LABEL_VALUE, label_members
from cohortkit.operators.sets import BITS, WORD, bit_of, bitmap_collect, word_of
from cohortkit.plans.audiences import current_audience_sets
from cohortkit.plans.label_index import PROFILE_LABELS, PROFILE_TABLE
from cohortkit.sources.tables import snapshot_scan

KEYS = [LABEL_NAME, LABEL_VALUE]


def value_weights(seeds: DataFrame, label_sets: DataFrame, universe_size: DataFrame) -> DataFrame:
    """``(group_id, label_name, label_value, weight)``: smoothed log lift of each value in each seed."""
    seed_size = seeds.groupBy("group_id").agg(F.sum(F.bit_count(BITS)).alias("seed_n"))
    value_size = label_sets.groupBy(*KEYS).agg(F.sum(F.bit_count(BITS)).alias("value_n"))
    shared = (
        seeds.join(label_sets.withColumnRenamed(BITS, "_v"), WORD)
        .groupBy("group_id", *KEYS)
        .agg(F.sum(F.bit_count(F.col(BITS).bitwiseAND(F.col("_v")))).alias("both_n"))
    )
    lift = (
        (F.col("both_n") + 1) / (F.col("seed_n") + 2)
    ) / ((F.col("value_n") + 1) / (F.col("universe_n") + 2))
    return (
        shared.join(seed_size, "group_id").join(value_size, KEYS).crossJoin(F.broadcast(universe_size))
        .select("group_id", *KEYS, F.log(lift).alias("weight"))
    )


def lookalike_scores(spark: SparkSession, tables: str | None, dt: str, seeds: DataFrame) -> DataFrame:
    """``(group_id, id_code, score, in_seed)`` for every profiled member and seed audience with a shared value."""
    profile = snapshot_scan(spark, tables, PROFILE_TABLE, dt).select("id_code", *PROFILE_LABELS)
    narrow = label_members(profile, "id_code", [], PROFILE_LABELS).distinct()
    label_sets = bitmap_collect(narrow, KEYS, "id_code")
    universe = bitmap_collect(profile.select("id_code"), [], "id_code")
    # One row: the number of profiled members, attached to every weight.
    universe_size = universe.agg(F.sum(F.bit_count(BITS)).alias("universe_n"))
    weights = value_weights(seeds, label_sets, universe_size)
    scores = narrow.join(weights, KEYS).groupBy("group_id", "id_code").agg(F.sum("weight").alias("score"))
    member_rows = scores.select("group_id", "id_code", "score", word_of("id_code").alias(WORD), bit_of("id_code").alias("_bit"))
    return member_rows.join(seeds.withColumnRenamed(BITS, "_seed"), ["group_id", WORD], "left").select(
        "group_id", "id_code", "score",
        F.coalesce(F.col("_seed").bitwiseAND(F.col("_bit")) != 0, F.lit(False)).alias("in_seed"),
    )


def largest_audience(sets: DataFrame) -> DataFrame:
    """``group_id`` of the audience with the most members, the smaller id of equal ones."""
    sizes = sets.groupBy("group_id").agg(F.sum(F.bit_count(BITS)).alias("members"))
    return sizes.orderBy(F.desc("members"), "group_id").limit(1).select("group_id")


def lookalike_audience(
    spark: SparkSession, tables: str, dt: str = DEFAULT_BATCH_DATE, quantile: float = 0.25, seeds: Sequence[str] | None = None
) -> DataFrame:
    """Profiled non-members scoring at least the ``quantile`` score of a seed's own members.

    ``seeds`` are group ids of current audiences; by default the largest one is extended.
    """
    sets = current_audience_sets(spark, tables, dt)
    if seeds is None:
        sets = sets.join(F.broadcast(largest_audience(sets)), "group_id", "left_semi")
    else:
        sets = sets.where(F.col("group_id").isin(list(seeds)))
    scored = lookalike_scores(spark, tables, dt, sets)
    cut = scored.where(F.col("in_seed")).groupBy("group_id").agg(F.percentile_approx("score", quantile).alias("threshold"))
    return (
        scored.where(~F.col("in_seed"))
        .join(cut, "group_id")
        .where(F.col("score") >= F.col("threshold"))
        .select(F.col("group_id").alias("seed_group_id"), "id_code", "score")
    )
