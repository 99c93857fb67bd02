"""Label index: for every (dimensions, label, value), the exact set of members holding it.

The wide profile is unpivoted to narrow ``(id, dims…, label_name, label_value)``
rows in one scan (an ``Expand`` that emits one row per label), NULL values and
NULL dimensions are dropped, and the members are folded into a set table with
``bit_or`` per ``(dims, label, value, word)``. Partial aggregation runs before
the shuffle, so repeated rows and popular values cost one row per 64 members.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.sets import BITS, WORD, bit_of, bitmap_merge, word_of

LABEL_NAME = "label_name"
LABEL_VALUE = "label_value"

# Output grains: the dimension columns that lead each row, bound to the input
# dimensions by position.
GRAINS: dict[str, list[str]] = {
    "user": [],
    "user&category": ["preference"],
    "user&brand": ["brand"],
    "user&cycle": ["period"],
    "user&brand&cycle": ["brand", "period"],
    "user&product": ["product"],
}
SERVING_TAIL = ["label_value", "label_id", "label_name", "id_codes", "parted"]
WAREHOUSE_TAIL = ["label_value", "label_id", "label_name", "rbm_base64_string", "dt", "update_strategy", "source"]


def label_projection(df: DataFrame, id_col: str, dims: Sequence[str], labels: Sequence[str]) -> DataFrame:
    """Dimensions and labels as strings, the member id as a long."""
    return df.select(
        F.col(id_col).cast("long").alias(id_col),
        *[F.col(d).cast("string").alias(d) for d in dims],
        *[F.col(c).cast("string").alias(c) for c in labels],
    )


def label_members(df: DataFrame, id_col: str, dims: Sequence[str], labels: Sequence[str]) -> DataFrame:
    """Narrow ``(id, dims…, label_name, label_value)`` rows; NULL values and dimensions are dropped."""
    narrow = label_projection(df, id_col, dims, labels).unpivot(
        [id_col, *dims], list(labels), LABEL_NAME, LABEL_VALUE
    )
    cond = F.col(LABEL_VALUE).isNotNull() & F.col(id_col).isNotNull()
    for d in dims:
        cond = cond & F.col(d).isNotNull()
    return narrow.where(cond)


def label_index(df: DataFrame, id_col: str, labels: Sequence[str]) -> DataFrame:
    """Set table of every value of every label: keys ``label_name, label_value``."""
    return label_index_by_dims(df, id_col, [], labels)


def label_index_by_dims(df: DataFrame, id_col: str, dims: Sequence[str], labels: Sequence[str]) -> DataFrame:
    """Set table keyed by ``dims…, label_name, label_value`` (each label grouped with all dimensions)."""
    narrow = label_members(df, id_col, dims, labels)
    rows = narrow.select(*dims, LABEL_NAME, LABEL_VALUE, word_of(id_col).alias(WORD), bit_of(id_col).alias(BITS))
    return bitmap_merge(rows, [*dims, LABEL_NAME, LABEL_VALUE])


def label_index_by_grains(df: DataFrame, id_col: str, grains: Mapping[str, Sequence[str]], labels: Sequence[str]) -> DataFrame:
    """Set tables of several grains from one scan: keys ``grain, dims, label_name, label_value``.

    ``grains`` names the input dimensions of each grain; the array ``dims`` holds
    their values in that order. There is one grouping set for each grain. A row
    without a value for some dimension still counts for the grains that don't use it.

    Every row becomes one for each label and grain, and the first aggregation keeps
    its groups in memory. So the rows are dealt over all shuffle partitions before,
    members of one word together, instead of following the size of the files.
    """
    used = list(dict.fromkeys(d for dims in grains.values() for d in dims))
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    wide = label_projection(df, id_col, used, labels).where(F.col(id_col).isNotNull()).repartition(parts, word_of(id_col))
    narrow = wide.unpivot([id_col, *used], list(labels), LABEL_NAME, LABEL_VALUE)
    rows = narrow.where(F.col(LABEL_VALUE).isNotNull()).select(
        *used, LABEL_NAME, LABEL_VALUE, word_of(id_col).alias(WORD), bit_of(id_col).alias(BITS)
    )
    tail = [LABEL_NAME, LABEL_VALUE, WORD]
    grouped = rows.groupingSets([[*dims, *tail] for dims in grains.values()], *used, *tail).agg(
        F.bit_or(BITS).alias(BITS), F.array(*[F.grouping(d) == 0 for d in used]).cast("array<boolean>").alias("grouped")
    )
    known = F.lit(None).cast("struct<grain:string,dims:array<string>>")
    for grain, dims in grains.items():
        values = F.array(*dims).cast("array<string>")
        here = F.col("grouped") == F.array(*[F.lit(d in dims) for d in used]).cast("array<boolean>")
        known = F.when(here, F.struct(F.lit(grain).alias("grain"), values.alias("dims"))).otherwise(known)
    out = grouped.select(known.alias("known"), LABEL_NAME, LABEL_VALUE, WORD, BITS)
    return out.where(~F.exists("known.dims", lambda d: d.isNull())).select("known.*", LABEL_NAME, LABEL_VALUE, WORD, BITS)


def grain_projection(index: DataFrame, grain: str, layout: str = "serving") -> DataFrame:
    """Names and orders the columns of label rows for ``grain`` in the ``serving`` or ``warehouse`` layout.

    ``index`` must already hold the grain's dimension columns under their
    output names plus the tail columns of the layout.
    """
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}; expected one of {sorted(GRAINS)}")
    tail = SERVING_TAIL if layout == "serving" else WAREHOUSE_TAIL
    return index.select(*[F.col(c).cast("string").alias(c) for c in [*GRAINS[grain], *tail]])


def label_null_audit(index: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row: the number of NULLs in each of the first four output columns (or ``columns``)."""
    cols = list(columns) if columns else index.columns[:4]
    return index.agg(*[F.count_if(F.col(c).isNull()).alias(f"{c}_nulls") for c in cols])
