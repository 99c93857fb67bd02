"""Exact member sets as rows.

A *set table* has the set's key columns plus ``word`` (LONG) and ``bits`` (LONG):
the row stands for the members ``word * 64 + i`` for every bit ``i`` set in
``bits``. It is unique on ``(keys, word)`` and never holds ``bits = 0``; an empty
set has no rows. Union is ``bit_or`` per word, intersection and difference are
joins on ``(keys, word)`` with bit arithmetic, and the size is the sum of
``bit_count``. Everything stays in codegen'd JVM expressions, partial
aggregation compresses up to 64 members into one shuffled row, and a huge set
spreads over many words (and so over many tasks) instead of one buffer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


WORD = "word"
BITS = "bits"


def word_of(id_col: str | Column) -> Column:
    """Word index of a member id (floor division by 64)."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.shiftright(c.cast("long"), 6)


def bit_of(id_col: str | Column) -> Column:
    """One-bit mask of a member id inside its word."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.call_function("shiftleft", F.lit(1).cast("long"), c.cast("long").bitwiseAND(F.lit(63)).cast("int"))


def bitmap_init(df: DataFrame, id_col: str = "id_code") -> DataFrame:
    """Adds the one-member set of ``id_col`` to every row; a NULL id gives NULL word and bits."""
    return df.withColumn(WORD, word_of(id_col)).withColumn(BITS, bit_of(id_col))


def bitmap_merge(sets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Union of the sets of each key group (also to a coarser key). NULL words are skipped.

    Plans as a partial hash aggregate before the shuffle, then a final one.
    """
    return (
        sets.where(F.col(WORD).isNotNull())
        .groupBy(*keys, WORD)
        .agg(F.bit_or(BITS).alias(BITS))
        .where(F.col(BITS) != 0)
    )


def bitmap_collect(df: DataFrame, keys: Sequence[str], id_col: str = "id_code") -> DataFrame:
    """The set of ``id_col`` per key group (or one global set with ``keys=[]``); NULL ids are skipped."""
    rows = df.where(F.col(id_col).isNotNull()).select(
        *keys, word_of(id_col).alias(WORD), bit_of(id_col).alias(BITS)
    )
    return bitmap_merge(rows, keys)


def bitmap_cardinality(sets: DataFrame, keys: Sequence[str], name: str = "members") -> DataFrame:
    """Exact size of every non-empty set."""
    return sets.groupBy(*keys).agg(F.sum(F.bit_count(BITS)).cast("long").alias(name))


def set_stats(sets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Size, least and greatest member of every non-empty set."""
    return sets.groupBy(*keys).agg(
        F.sum(F.bit_count(BITS)).cast("long").alias("members"),
        F.min(F.col(WORD) * 64 + _lowest_set_bit()).alias("min_id"),
        F.max(F.col(WORD) * 64 + _highest_set_bit()).alias("max_id"),
    )


def _lowest_set_bit() -> Column:
    """Index of the lowest set bit of ``bits`` (bits != 0)."""
    return F.expr("array_min(filter(sequence(0, 63), i -> (shiftright(bits, i) & 1) = 1))").cast("long")


def _highest_set_bit() -> Column:
    """Index of the highest set bit of ``bits`` (bits != 0)."""
    return F.expr("array_max(filter(sequence(0, 63), i -> (shiftright(bits, i) & 1) = 1))").cast("long")


def bitmap_and(a: DataFrame, b: DataFrame, on: Sequence[str]) -> DataFrame:
    """Intersection of the sets of ``a`` and ``b`` matched on ``on``; a missing set is empty."""
    x, y = a.alias("x"), b.alias("y")
    cond = F.col(f"x.{WORD}") == F.col(f"y.{WORD}")
    for k in on:
        cond = cond & F.col(f"x.{k}").eqNullSafe(F.col(f"y.{k}"))
    return (
        x.join(y, cond, "inner")
        .select(*[F.col(f"x.{k}").alias(k) for k in on], F.col(f"x.{WORD}").alias(WORD),
                F.col(f"x.{BITS}").bitwiseAND(F.col(f"y.{BITS}")).alias(BITS))
        .where(F.col(BITS) != 0)
    )


def bitmap_andnot(a: DataFrame, b: DataFrame, on: Sequence[str]) -> DataFrame:
    """Members of ``a``'s sets that are not in the matching set of ``b``."""
    x, y = a.alias("x"), b.alias("y")
    cond = F.col(f"x.{WORD}") == F.col(f"y.{WORD}")
    for k in on:
        cond = cond & F.col(f"x.{k}").eqNullSafe(F.col(f"y.{k}"))
    return (
        x.join(y, cond, "left")
        .select(*[F.col(f"x.{k}").alias(k) for k in on], F.col(f"x.{WORD}").alias(WORD),
                F.col(f"x.{BITS}").bitwiseAND(F.bitwise_not(F.coalesce(F.col(f"y.{BITS}"), F.lit(0).cast("long")))).alias(BITS))
        .where(F.col(BITS) != 0)
    )


def bitmap_explode(sets: DataFrame, id_col: str = "id_code") -> DataFrame:
    """One row per member of every set, keys kept."""
    keep = [c for c in sets.columns if c not in (WORD, BITS)]
    bit = F.explode(F.expr("filter(sequence(0, 63), i -> (shiftright(bits, i) & 1) = 1)")).alias("_bit")
    return sets.select(*keep, WORD, bit).select(*keep, (F.col(WORD) * 64 + F.col("_bit")).alias(id_col))


def bitmap_andnot_all(sets: DataFrame, other: DataFrame) -> DataFrame:
    """Every set of ``sets`` minus the one keyless set ``other`` (``word``, ``bits``), joined on the word."""
    keys = [c for c in sets.columns if c not in (WORD, BITS)]
    o = other.select(WORD, F.col(BITS).alias("_other"))
    return (
        sets.join(o, WORD, "left")
        .select(*keys, WORD, F.col(BITS).bitwiseAND(F.bitwise_not(F.coalesce(F.col("_other"), F.lit(0).cast("long")))).alias(BITS))
        .where(F.col(BITS) != 0)
    )
