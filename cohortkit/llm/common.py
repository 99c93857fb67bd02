"""Pieces that several corpus jobs share: reading documents, intermediate tables, key filters, byte access."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.sources.tables import read_table

SLICE_BYTES = 1 << 18


def documents(spark: SparkSession, source: str | None) -> DataFrame:
    """The ``documents`` table: ``doc_id``, ``text`` and further columns."""
    return read_table(spark, source, "documents")


def shared_folder(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``; a temporary one is set where a local session has none."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local") or "cluster" in spark.sparkContext.master:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="corpus-"))
    return spark.sparkContext.getCheckpointDir()


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back: computed once, safe from lost executors."""
    path = f"{shared_folder(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def saved_by(df: DataFrame, key: str, name: str) -> DataFrame:
    """As ``saved``, in one hash bucket of ``key`` for each shuffle partition: joins on it don't shuffle the table again.

    Buckets need an entry in the catalog, which is taken out again at once; the files stay.
    """
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    entry = f"{name}_{uuid.uuid4().hex}"
    rows = df.repartition(buckets, key).write.bucketBy(buckets, key)
    rows.option("path", f"{shared_folder(spark).rstrip('/')}/{entry}").saveAsTable(entry, format="parquet")
    table = spark.table(entry)
    spark.sql(f"DROP TABLE {entry}")
    return table


def may_contain(keys: DataFrame, key: str, value: Column, bits: int = 1 << 22) -> Column:
    """False where ``value`` is surely not among ``keys[key]``; a filter to put before a join on that key.

    The keys are hashed into ``bits`` bits, whatever their number, so what the
    tasks receive has a fixed size (512 KB by default). More keys only let more
    rows through to the join that follows.
    """
    words = bits // 64

    def slot(c: Column) -> Column:
        return F.pmod(F.xxhash64(c), F.lit(bits))

    at = slot(F.col(key))
    marks = keys.select(
        F.shiftright(at, 6).alias("word"), F.expr("1L").alias("one"), F.pmod(at, F.lit(64)).cast("int").alias("bit")
    ).select("word", F.expr("shiftleft(one, bit)").alias("bits"))
    empty = keys.sparkSession.range(words).select(F.col("id").alias("word"), F.expr("0L").alias("bits"))
    packed = (
        marks.union(empty)
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
        .agg(F.transform(F.array_sort(F.collect_list(F.struct("word", "bits"))), lambda x: x["bits"]).alias("bits"))
    )
    here = slot(value)
    word = F.get(packed.scalar(), F.shiftright(here, 6).cast("int"))
    return F.getbit(word, F.pmod(here, F.lit(64)).cast("int")) == 1


def join_groups(rows: DataFrame, groups: DataFrame, key: str | list[str], copies: str = "copies", shares: int = 1000) -> DataFrame:
    """``rows`` left-joined with ``groups``, which has one row for each ``key`` and says how many rows share it.

    At most ``shares`` keys hold more than that share of all rows, so their
    groups are safe to broadcast; no key of the other join is large.
    """
    total = rows.agg(F.count(F.lit(1)).alias("rows")).scalar()
    large = F.col(copies) * shares > total
    hot = F.broadcast(groups.where(large))
    others = rows.join(hot, key, "left_anti").join(groups.where(~large), key, "left")
    return rows.join(hot, key).unionByName(others)


def without(docs: DataFrame, dropped: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` whose ``key`` is not in ``dropped``; only rows that may be dropped are shuffled."""
    maybe = F.coalesce(may_contain(dropped, key, F.col(key)), F.lit(False))
    return docs.where(~maybe).union(docs.where(maybe).join(dropped.select(key), key, "left_anti").select(docs.columns))


def text_slices(
    batches: Iterator[pa.RecordBatch], key: str = "doc_id", text: str = "text", size: int = SLICE_BYTES
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Keys, UTF-8 bytes and byte offsets of consecutive rows that together hold about ``size`` bytes.

    A longer text comes alone and whole. Small slices keep the arrays made from
    them in the processor's cache.
    """
    for batch in batches:
        column = batch.column(text).cast(pa.large_binary())
        if not len(column):
            continue
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        data = column.buffers()[2]
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        start = 0
        while start < len(column):
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
            yield batch.column(key)[start:end], data[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[start]
            start = end


class ByteHash:
    """64-bit hashes of any stretch of a byte array, each from two prefix sums."""

    def __init__(self, seed: int, fold_case: bool = False):
        rng = np.random.default_rng(seed)
        self._values = rng.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        if fold_case:
            self._values[65:91] = self._values[97:123]
        self._base = int(rng.integers(1 << 62, 1 << 63)) * 2 + 1
        self._powers = self._inverses = np.ones(1, np.uint64)

    def _table(self, base: int, n: int) -> np.ndarray:
        table = np.full(n, base % 2**64, np.uint64)
        table[0] = 1
        return np.cumprod(table, dtype=np.uint64)

    def load(self, data: np.ndarray) -> None:
        """Sets the array that ``stretch`` refers to."""
        if len(data) >= len(self._powers):
            size = max(2 * len(data), 2 * SLICE_BYTES)
            self._powers = self._table(self._base, size)
            self._inverses = self._table(pow(self._base, -1, 2**64), size)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self._values[data] * self._powers[: len(data)], out=self._sums[1:])

    def stretch(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        """Hashes of ``[start, end)`` for every pair of positions."""
        return mixed((self._sums[end] - self._sums[start]) * self._inverses[: len(self._sums)][start])


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads the information of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))
