"""Bounded-memory summaries computed in one pass over a table.

``heavy_hitters`` keeps at most ``k`` counters per task (a mergeable
Misra-Gries summary), shuffles only those counters, and merges them by key.
Each merged count underestimates the true count by at most ``rows / k``, so
every key holding more than that share is found, whatever the table's size.
"""

from __future__ import annotations

import sys

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Task code of this module is shipped to Python workers by value, so executors
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _summarise(k: int, column: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = np.zeros(0, dtype=np.int64)
        counts = np.zeros(0, dtype=np.int64)
        total = 0
        for batch in batches:
            col = batch.column(column)
            total += len(col)
            values = col.drop_null().to_numpy(zero_copy_only=False).astype(np.int64)
            if len(values) == 0:
                continue
            keys = np.concatenate([keys, values])
            counts = np.concatenate([counts, np.ones(len(values), dtype=np.int64)])
            keys, inverse = np.unique(keys, return_inverse=True)
            counts = np.bincount(inverse, weights=counts).astype(np.int64)
            if len(keys) > k:
                cut = np.partition(counts, len(counts) - k - 1)[len(counts) - k - 1]
                counts = counts - cut
                keep = counts > 0
                keys, counts = keys[keep], counts[keep]
        marker = np.append(np.zeros(len(keys), dtype=bool), True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(keys, 0), pa.int64(), mask=marker), pa.array(np.append(counts, 0), pa.int64()),
             pa.array(np.append(np.zeros(len(keys), dtype=np.int64), total), pa.int64())],
            names=["key", "count", "rows"],
        )

    return run


def heavy_hitters(df: DataFrame, column: str, k: int = 2000) -> DataFrame:
    """``(key, estimate, rows)`` for every key kept by some task's summary; ``rows`` is the table's row count.

    ``estimate <= true count <= estimate + rows / k``.
    """
    schema = T.StructType([T.StructField("key", T.LongType()), T.StructField("count", T.LongType()), T.StructField("rows", T.LongType())])
    partial = df.select(F.col(column).cast("long").alias(column)).mapInArrow(_summarise(k, column), schema)
    merged = partial.groupBy("key").agg(F.sum("count").alias("estimate"), F.sum("rows").alias("_rows"))
    total = merged.agg(F.sum(F.when(F.col("estimate") >= 0, F.col("_rows"))).alias("rows"))
    # total is one row (the table's row count, carried by the NULL-key rows), attached to every key.
    # One condition over all columns keeps both uses of the summary alike, so it is made once.
    counted = F.when(F.isnotnull("key") & (F.col("_rows") >= 0), F.col("estimate")).otherwise(0) > 0
    return merged.where(counted).drop("_rows").crossJoin(F.broadcast(total))
