"""Database sources and sinks over JDBC.

Reads push their filters into the database; wide reads split a numeric key
range over parallel connections. Appends are batched, use one connection per
writer partition and no transaction isolation, so they are at-least-once: a
rerun appends the same rows again, and readers deduplicate by version (the
serving tables are keyed by ``parted``).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class JdbcTarget:
    """Connection to one database; credentials travel in ``properties``."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict)

    def options(self, **extra: object) -> dict[str, str]:
        opts = {"url": self.url, **{k: str(v) for k, v in self.properties.items()}}
        opts.update({k: str(v) for k, v in extra.items() if v is not None})
        return opts


def jdbc_scan(spark: SparkSession, target: JdbcTarget, table: str, predicate: str | None = None) -> DataFrame:
    """Reads ``table``; ``predicate`` (SQL text) is pushed down to the database."""
    df = spark.read.format("jdbc").options(**target.options(dbtable=table)).load()
    return df.where(predicate) if predicate else df


RANGE_KEY = "range_key"


def range_scan_queries(table: str, key: str, slices: int) -> tuple[str, str]:
    """SQL for the borders query and for the keyed table of :func:`jdbc_range_scan`.

    The key is cast to BIGINT inside the database, so keys stored as digit
    strings split numerically rather than as text.
    """
    keys = f"SELECT CAST({key} AS BIGINT) AS {RANGE_KEY} FROM {table}"
    tiles = f"SELECT {RANGE_KEY}, NTILE({slices}) OVER (ORDER BY {RANGE_KEY}) AS slice FROM ({keys}) k WHERE {RANGE_KEY} IS NOT NULL"
    borders = f"(SELECT MIN({RANGE_KEY}) AS border FROM ({tiles}) t GROUP BY slice) b"
    keyed = f"(SELECT *, CAST({key} AS BIGINT) AS {RANGE_KEY} FROM {table}) r"
    return borders, keyed


def range_predicates(borders: Iterable[int]) -> list[str]:
    """Conditions that together hold for every row once: the key lies between two neighbouring borders, or is NULL."""
    inner = sorted(set(borders))[1:]
    if not inner:
        return ["1 = 1"]
    between = [f"{RANGE_KEY} >= {a} AND {RANGE_KEY} < {b}" for a, b in zip(inner, inner[1:])]
    return [f"{RANGE_KEY} < {inner[0]} OR {RANGE_KEY} IS NULL", *between, f"{RANGE_KEY} >= {inner[-1]}"]


def jdbc_range_scan(
    spark: SparkSession,
    target: JdbcTarget,
    table: str,
    key: str,
    slices: int = 40,
    predicate: str | None = None,
) -> DataFrame:
    """Reads ``table`` over up to ``slices`` parallel connections split on the numeric value of ``key``.

    The database cuts its keys into slices of equal row counts and returns one
    border for each, so gaps and crowded ranges don't make some connections read
    more than others; only the rows of one repeated key stay together. Every row is
    read whatever its key, and ``predicate`` filters separately. ``table`` may be
    a subquery in parentheses with an alias, so engine-specific clauses reach the
    database.
    """
    borders_sql, keyed_sql = range_scan_queries(table, key, slices)
    borders = [int(r.border) for r in jdbc_scan(spark, target, borders_sql).collect()]
    df = spark.read.jdbc(target.url, keyed_sql, predicates=range_predicates(borders), properties=target.options()).drop(RANGE_KEY)
    return df.where(predicate) if predicate else df


def jdbc_append(
    df: DataFrame,
    target: JdbcTarget,
    table: str,
    batch_size: int = 2000,
    writers: int | None = None,
    create_column_types: str | None = None,
) -> None:
    """Appends ``df`` to ``table`` in batches of ``batch_size`` rows over at most ``writers`` connections."""
    opts = target.options(dbtable=table, batchsize=batch_size, isolationLevel="NONE",
                          numPartitions=writers, createTableColumnTypes=create_column_types)
    if writers:
        df = df.repartition(writers)  # else the plan before the write also runs in so few tasks
    df.write.format("jdbc").options(**opts).mode("append").save()
