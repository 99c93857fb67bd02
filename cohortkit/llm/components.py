"""Connected components of links held in a table, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.common import join_groups, saved


def star(links: DataFrame, large: bool) -> DataFrame:
    """Ties each node's neighbours to the smallest of them: the larger neighbours, or the smaller ones and itself."""
    turned = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    links = links.union(turned) if large else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = links.groupBy("a").agg(F.min("b").alias("least"), F.count(F.lit(1)).alias("copies"))
    tied = join_groups(links, least, "a")
    if large:
        out = tied.where("b > a").select(F.col("b").alias("a"), F.least("least", "a").alias("b"))
    else:
        out = tied.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least"))
    return out.distinct()


def components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) of all nodes but the smallest of each component, which names it.

    ``links`` has long columns ``a`` and ``b``. Rounds go on until nothing
    changes; their number grows with the logarithm of the longest path.
    """
    links = saved(links.where("a <> b").distinct(), "links")
    state = None
    while True:
        links = saved(star(saved(star(links, True), "links"), False), "links")
        sums = links.agg(F.count(F.lit(1)), F.sum(F.hash("a", "b").cast("long")), F.bit_xor(F.xxhash64("a", "b"))).first()
        if sums == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = sums
