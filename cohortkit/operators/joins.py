"""Enriching rows from a dimension table, and joins that spread popular keys over many tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dimension_left_join(df: DataFrame, dim: DataFrame, keys: list[str], dt: str | None = None) -> DataFrame:
    """Enriches ``df`` from one snapshot of ``dim``; the snapshot test sits on the dimension side, so
    rows without a match stay (as with the test in the join condition)."""
    side = dim.where(F.col("dt") == dt).drop("dt") if dt is not None else dim
    return df.join(side, keys, "left")


def popular_keys(rows: DataFrame, on: Sequence[str], shares: int = 64) -> DataFrame:
    """``(on…, parts)`` for each key that more than one in ``shares`` rows hold; there are fewer than ``shares`` of them.

    ``parts`` is the number of parts that leaves no more than such a share in each.
    """
    counts = rows.groupBy(*on).agg(F.count(F.lit(1)).alias("held"))
    total = rows.agg(F.count(F.lit(1)).alias("held")).scalar()
    return counts.where(F.col("held") * shares > total).select(*on, F.ceil(F.col("held") * shares / total).cast("int").alias("parts"))


def spread_join(rows: DataFrame, lookup: DataFrame, on: Sequence[str], by: str, popular: DataFrame, tasks: int | None = None) -> DataFrame:
    """``rows`` joined with ``lookup`` on ``on``, the rows of ``popular`` keys dealt to several tasks by ``by``.

    ``popular`` comes from :func:`popular_keys`, for ``on`` or some of its
    columns. The lookup rows of a popular key are repeated once for each part.
    ``tasks`` sets the number of tasks where few rows on both sides give many
    joined ones, which adaptive execution would fold into one task.
    """
    keys = [c for c in popular.columns if c != "parts"]
    popular = F.broadcast(popular)
    dealt = rows.join(popular, keys, "left").withColumn("part", F.coalesce(F.pmod(F.xxhash64(by), "parts"), F.lit(0).cast("long")))
    if tasks:
        dealt = dealt.repartition(tasks, *on, "part")
    last = F.coalesce(F.col("parts"), F.lit(1)).cast("long") - 1
    repeated = lookup.join(popular, keys, "left").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    return dealt.drop("parts").join(repeated.drop("parts"), [*on, "part"]).drop("part")
