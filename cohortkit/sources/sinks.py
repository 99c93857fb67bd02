"""Writing results: partitioned warehouse tables and whole-table replacement.

Partition overwrite is always *dynamic* (set per write, since the session
default is static): only the partitions present in the written DataFrame are
replaced, so a rerun of one batch leaves every other batch intact. When a
rerun must drop partitions it no longer produces (for example a tier that
vanished), pass ``replace_whole`` with the static keys to replace that whole
slice.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# A task that meets more partitions than this sorts the rest of its rows.
OPEN_FILES = 16


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Sets ``settings`` for the moment and puts back what was there."""
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def is_table(target: str) -> bool:
    """Whether ``target`` names a catalog table rather than a folder."""
    return "/" not in target


def make_table(df: DataFrame, table: str, by: Sequence[str] = ()) -> bool:
    """Creates ``table`` with the rows of ``df`` if the catalog lacks it, and says whether it did.

    A session whose catalog doesn't outlive it forgets its tables, not their
    files. Such files are put back under the table's name instead, and nothing is
    written.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(table):
        return False
    try:
        df.write.format("parquet").partitionBy(*by).saveAsTable(table)
        return True
    except PySparkException as error:
        if error.getCondition() != "LOCATION_ALREADY_EXISTS":
            raise
        location = error.getMessageParameters()["location"].strip("'")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    partitions = f"PARTITIONED BY ({', '.join(by)})" if by else ""
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet {partitions} LOCATION '{location}'")
    if by:
        spark.catalog.recoverPartitions(table)
    return False


def write_table(
    df: DataFrame, table: str, by: Sequence[str], replace_whole: Mapping[str, object] | None = None
) -> list[dict[str, str]]:
    """Writes ``df`` to a catalog table partitioned by ``by``, replacing only the partitions that it has.

    The table is made when it is missing. ``replace_whole`` works as in
    :func:`partition_overwrite`; its stale partitions are dropped once the new
    ones are in place, so a failed run leaves the table as it was. Returns the
    partitions written, values as text.
    """
    spark = df.sparkSession
    seen = Observation()
    df = df.observe(seen, F.collect_set(F.struct(*(F.col(c).cast("string") for c in by))).alias("partitions"))
    # With a file open for each partition, rows are written as they come: they needn't be sorted by partition, on disk if there are many.
    with session_settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": OPEN_FILES}):
        if not make_table(df, table, by):
            columns = spark.table(table).columns
            # Inserting into a table ignores the writer's own option, so the session's is set for the moment.
            with session_settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
                df.select(columns).write.insertInto(table, overwrite=True)
    written = [dict(zip(by, row)) for row in seen.get["partitions"]]
    if replace_whole:
        spec = ", ".join(f"{k} = '{v}'" for k, v in replace_whole.items())
        for row in spark.sql(f"SHOW PARTITIONS {table} PARTITION ({spec})").collect():
            old = {k: unquote(v) for k, v in (part.split("=", 1) for part in row.partition.split("/"))}
            if old not in written:
                values = ", ".join(f"{k} = '{v}'" for k, v in old.items())
                spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({values})")
    return written


def partition_overwrite(
    df: DataFrame,
    path: str,
    by: Sequence[str],
    replace_whole: Mapping[str, str] | None = None,
    fmt: str = "parquet",
) -> None:
    """Writes ``df`` to ``path``, a folder or the name of a catalog table, partitioned by ``by``, replacing only the written partitions.

    ``replace_whole`` (for example ``{"dt": "2025-06-30"}``) names a leading
    static partition that is replaced in full: every sub-partition under it
    that this write does not produce disappears as well.
    """
    by = list(by)
    if is_table(path):
        write_table(df, path, by, replace_whole)
        return
    if replace_whole:
        static = list(replace_whole)
        if by[: len(static)] != static:
            raise ValueError("static partition keys must lead the partition columns")
        sub = os.path.join(path, *[f"{k}={v}" for k, v in replace_whole.items()])
        rest = by[len(static):]
        writer = df.drop(*static).write.mode("overwrite").format(fmt)
        if rest:
            writer = writer.partitionBy(*rest)
        writer.save(sub)
        return
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .format(fmt)
        .partitionBy(*by)
        .save(path)
    )


def table_overwrite(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replaces the whole table at ``path``, a folder or the name of a catalog table."""
    if is_table(path):
        if not make_table(df, path):
            df.select(df.sparkSession.table(path).columns).write.insertInto(path, overwrite=True)
        return
    df.write.mode("overwrite").format(fmt).save(path)


def read_partitioned(
    spark: SparkSession, path: str, partition_columns: Sequence[str] = (), schema: T.StructType | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Reads a table written by :func:`partition_overwrite`, partition values as written.

    Partition columns named in ``partition_columns`` come back as strings
    (``hour=00`` would otherwise be inferred as the integer 0 and
    ``dt=2025-06-30`` as a date); a full ``schema`` may be given instead.
    """
    reader = spark.read.format(fmt).option("basePath", path)
    if schema is None and partition_columns:
        inferred = reader.load(path).schema
        schema = T.StructType([
            T.StructField(f.name, T.StringType(), True) if f.name in partition_columns else f for f in inferred.fields
        ])
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
