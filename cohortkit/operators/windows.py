"""Ranking operators: a global top-n flag, ranks within groups and the newest version per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def top_n_flag(df: DataFrame, id_col: str, measure: str, n: int, flag: str = "flag") -> DataFrame:
    """Adds ``flag`` = 1 for the ``n`` rows with the largest ``measure`` (ties by ``id_col`` ascending), else 0.

    The first ``n`` keys come from a per-partition top-n merged once
    (``TakeOrderedAndProject``), not from a single-partition window; they are
    joined back by key.
    """
    top = (
        df.orderBy(F.col(measure).desc_nulls_last(), F.col(id_col).asc())
        .limit(n)
        .select(F.col(id_col), F.lit(1).alias("_top"))
    )
    return df.join(top, id_col, "left").withColumn(flag, F.coalesce(F.col("_top"), F.lit(0))).drop("_top")


def rank_within(df: DataFrame, partition: Sequence[str], order: Sequence[Column], name: str = "rank_no") -> DataFrame:
    """1-based ``row_number`` within each partition group, by ``order``."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key group by ``order`` (for example newest ``create_time`` first)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def ordered_preview(df: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """The first ``n`` rows in ``keys`` order, for reports and checks."""
    return df.orderBy(*keys).limit(n)
