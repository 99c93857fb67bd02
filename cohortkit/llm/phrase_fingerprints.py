"""Document fingerprints: the dictionary phrases of a Lempel-Ziv parse, sketched by their smallest hashes.

Texts that compress well together share phrases. Each text is parsed into the
phrases that an LZ78 compressor would add to its dictionary; the smallest hashes
of the phrase set are the fingerprint, and two fingerprints estimate how many
phrases the texts share.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.common import documents, mixed

SYMBOL = re.compile(rb"[^\x20\x09-\x0D]{1,8}")
HASHES = 64
COMPARED = (
    "doc_id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def phrases(text: bytes) -> set[int]:
    """Hashes of the LZ78 phrases of a text, whose symbols are words and pieces of longer ones."""
    found: set[int] = set()
    phrase = 0
    for symbol in SYMBOL.findall(text):
        phrase = crc32(symbol, phrase)
        if phrase not in found:
            found.add(phrase)
            phrase = 0
    return found


def sketch(text: str, hashes: int = HASHES) -> np.ndarray:
    """The smallest phrase hashes in order; all of them where the text has fewer."""
    found = phrases(text.encode("utf-8", "replace"))
    values = mixed(np.fromiter(found, np.uint64, len(found))) >> np.uint64(32)
    if len(values) > hashes:
        values = np.partition(values, hashes)[:hashes]
    return np.unique(values)


def likeness(a: np.ndarray, b: np.ndarray, hashes: int = HASHES) -> float:
    """Estimated share of common phrases among all phrases of two texts; texts without any are alike."""
    both = np.union1d(a, b)[:hashes]
    if not len(both):
        return 1.0
    return len(np.intersect1d(np.intersect1d(a, b, True), both, True)) / len(both)


def hexadecimal(values: np.ndarray) -> str:
    return values.astype(">u4").tobytes().hex()


def fingerprints(docs: DataFrame, hashes: int = HASHES) -> DataFrame:
    """Fingerprint of every row's text: hexadecimal, equal for equal texts, empty without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [hexadecimal(sketch(t.as_py(), hashes)) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values, pa.string())], ["doc_id", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(run, "doc_id long, fingerprint string")


def compare_neighbours(docs: DataFrame) -> DataFrame:
    """Compares each text with an edited copy and with the next document, by descending ``doc_id``.

    The edited copy has its last third replaced by the start of the next
    document's text; after the last comes the first. Documents are dealt out in
    ranges of ids, one for each shuffle partition, and the first of each range
    also goes to the range before.

    A missing text is empty. Missing ids come last. Rows that share an id follow
    each other by text; a single document is its own next.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = [i / parts for i in range(1, parts)] or [0.5]
    bounds = docs.agg(F.percentile_approx("doc_id", cuts, 10 * parts)).first()[0] or []
    bounds = np.array(sorted(set(bounds)), np.int64)

    @F.pandas_udf("int")
    def place(ids: pd.Series) -> pd.Series:
        """Number of the id's range, 0 for the largest; missing ids are in the last."""
        known = ids.notna().to_numpy()
        found = len(bounds) - np.searchsorted(bounds, ids.fillna(0).astype("int64"), "left")
        return pd.Series(np.where(known, found, len(bounds)))

    key = F.col("doc_id").cast("long").alias("doc_id")
    heads = docs.select(key).select(place("doc_id").alias("place"), "doc_id").groupBy("place").agg(F.max("doc_id").alias("head"))
    heads = {r.place: r.head for r in heads.collect()}
    order = sorted(heads)
    before = {heads[p]: order[i - 1] for i, p in enumerate(order)}

    rows = docs.select(key, F.coalesce("text", F.lit("")).alias("text"))
    own = rows.select(place("doc_id").alias("place"), F.lit(0).alias("beyond"), "doc_id", "text")
    heads_only = F.col("doc_id").isin([k for k in before if k is not None])
    first = rows.where(heads_only | F.isnull("doc_id") if None in before else heads_only)
    targets = F.create_map(*[F.lit(x) for k, p in before.items() for x in (-1 if k is None else k, p)]) if before else F.lit(None)
    target = F.element_at(targets, F.coalesce("doc_id", F.lit(-1))) if before else F.lit(0)
    beyond = first.select(target.cast("int").alias("place"), F.lit(1).alias("beyond"), "doc_id", "text")
    dealt = own.union(beyond).repartitionById(len(bounds) + 1, F.col("place"))
    dealt = dealt.sortWithinPartitions("place", "beyond", F.desc_nulls_last("doc_id"), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            out = []
            for place_, beyond_, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                found = sketch(text)
                if last and last[0] == place_ and not last[1]:
                    out.append(compared(*last[2:], text, found))
                last = (place_, beyond_, doc_id, text, found)
            yield pa.RecordBatch.from_pylist(out, SCHEMA)

    return dealt.mapInArrow(run, COMPARED)


SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("n_chars", pa.int64())]
    + [(n, pa.string()) for n in ("edited", "fingerprint", "edited_fingerprint")]
    + [(n, pa.float64()) for n in ("near_edited", "near_next")]
)


def compared(doc_id: int | None, text: str, found: np.ndarray, following: str, next_found: np.ndarray) -> dict:
    third = len(text) // 3
    edited = text[: len(text) - third] + following[:third]
    edited_found = sketch(edited)
    return {
        "doc_id": doc_id,
        "n_chars": len(text),
        "edited": edited,
        "fingerprint": hexadecimal(found),
        "edited_fingerprint": hexadecimal(edited_found),
        "near_edited": likeness(found, edited_found),
        "near_next": likeness(found, next_found),
    }


def document_fingerprints(spark: SparkSession, source: str | None) -> DataFrame:
    """Fingerprints of all ``documents`` and their edited copies, with a digest of the edited text."""
    found = compare_neighbours(documents(spark, source))
    return found.withColumn("edited", F.sha2(F.col("edited").cast("binary"), 256)).withColumnRenamed("edited", "edited_sha256")
