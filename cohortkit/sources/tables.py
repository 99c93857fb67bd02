"""Reading warehouse tables: whole tables, one snapshot date, or a partition spec.

A *source* is either a folder that holds one Parquet dataset per table
(``<folder>/<name>.parquet`` or ``<folder>/<name>/``) or ``None`` for tables
registered in the session catalog. Every reader returns a lazy DataFrame, so the
``dt`` filters below reach the Parquet scan as pushed filters (or as partition
pruning when the table is partitioned by ``dt``) and only the selected columns
are read.
"""

from __future__ import annotations

import datetime as _dt
import os
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(source: str, name: str) -> str:
    """Location of table ``name`` inside folder ``source``."""
    candidate = os.path.join(source, f"{name}.parquet")
    if "://" in source or os.path.exists(candidate):
        return candidate
    return os.path.join(source, name)


def read_table(spark: SparkSession, source: str | None, name: str, refresh: bool = False) -> DataFrame:
    """The whole table ``name`` from a folder of Parquet tables or from the catalog.

    ``refresh`` drops cached file listings first, so files written since the
    last read are seen (the warehouse is appended to by other jobs).
    """
    if source is None:
        if refresh:
            spark.catalog.refreshTable(name)
        return spark.table(name)
    path = table_path(source, name)
    if refresh:
        spark.catalog.refreshByPath(path)
    return spark.read.parquet(path)


def shift_date(date: str, days: int) -> str:
    """``yyyy-MM-dd`` string moved by ``days`` days."""
    return (_dt.date.fromisoformat(date) + _dt.timedelta(days=days)).isoformat()


def snapshot_scan(
    spark: SparkSession,
    source: str | None,
    name: str,
    dt: str,
    lag_days: int = 0,
    refresh: bool = True,
) -> DataFrame:
    """Rows of one load date ``dt`` (moved back by ``lag_days``), after a metadata refresh.

    The date is a literal, so Catalyst prunes partitions or pushes the filter
    into the Parquet reader.
    """
    day = shift_date(dt, -lag_days) if lag_days else dt
    return read_table(spark, source, name, refresh=refresh).where(F.col("dt") == F.lit(day))


def date_range_scan(spark: SparkSession, source: str | None, name: str, start: str, end: str) -> DataFrame:
    """Rows whose load date lies in ``[start, end]``, both ends included."""
    return read_table(spark, source, name).where(F.col("dt").between(F.lit(start), F.lit(end)))


def spec_predicate(spec: Mapping[str, object] | None) -> Column:
    """AND of ``column = value`` tests; an empty or missing spec keeps every row."""
    cond = F.lit(True)
    for key, value in (spec or {}).items():
        cond = cond & (F.col(key) == F.lit(value))
    return cond


def partition_scan(df: DataFrame, spec: Mapping[str, object] | None) -> DataFrame:
    """Rows matching every key = value pair of ``spec``; no pairs means all rows."""
    return df.where(spec_predicate(spec)) if spec else df
