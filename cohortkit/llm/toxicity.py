"""Toxicity by compression distance: which of two zstandard dictionaries shortens a passage more.

Labelled texts give two dictionaries. The toxic one holds the shortest character
sequences that are common in toxic texts and rare in ordinary ones; the ordinary
one holds their parts as far as ordinary text has them too. Short windows of a
text are compressed with both. An ordinary window comes out equally long; one
that the toxic dictionary makes shorter counts against the text. How many such
windows among how many make a text toxic is calibrated on labelled texts that the
dictionaries were not made from, as long texts have some by chance.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cohortkit.llm.common import documents, saved
from cohortkit.sources.tables import read_table

SHORTEST, LONGEST = 6, 10
WINDOW, STRIDE = 56, 40
#: Starts every window and ends both dictionaries, so that even short windows are stored compressed.
OPENING = bytes(range(128, 176))
EDGES = b".,;:!?|*&%$#\"'()"
DICTIONARY_BYTES = 1 << 16
COUNTS = ("one", "two", "windows")
SEQUENCES_HELD = 100_000
#: Log-odds of a toxic text where labels say nothing: about one in twenty.
PRIOR = -3.0


@dataclass(frozen=True)
class Model:
    """Both dictionaries, and the weights of a constant and the logarithms of the window counts."""

    toxic: bytes
    ordinary: bytes
    weights: tuple[float, float, float, float]


def sequences(text: bytes) -> set[bytes]:
    """Character sequences within the words of a text, spaces standing for word borders."""
    found = set()
    for word in set(text.lower().split()):
        word = b" " + word.strip(EDGES) + b" "
        for n in range(SHORTEST, LONGEST + 1):
            found.update(word[i : i + n] for i in range(len(word) - n + 1))
    return found


def count_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and ordinary texts each sequence occurs, for a few texts at a time."""
    counts = Counter(), Counter()

    def table() -> pa.RecordBatch:
        keys = list(counts[0].keys() | counts[1].keys())
        columns = [pa.array(keys, pa.binary()), *(pa.array([c[k] for k in keys], pa.int64()) for c in (counts[1], counts[0]))]
        for c in counts:
            c.clear()
        return pa.RecordBatch.from_arrays(columns, ["sequence", "toxic", "ordinary"])

    for batch in batches:
        for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist()):
            counts[toxic].update(sequences(text.as_py()))
            if len(counts[0]) + len(counts[1]) > SEQUENCES_HELD:
                yield table()
    yield table()


class Windows:
    """Counts windows that the toxic dictionary makes at least one and at least two bytes shorter, and all windows."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        import zstandard as z

        settings = z.ZstdCompressionParameters(
            min_match=SHORTEST, strategy=z.STRATEGY_LAZY2, search_log=5, hash_log=14, chain_log=14, window_log=17,
            target_length=64, write_content_size=False, write_dict_id=False,
        )
        dictionaries = (
            z.ZstdCompressionDict(text + OPENING, dict_type=z.DICT_TYPE_RAWCONTENT) for text in (toxic, ordinary)
        )
        self._toxic, self._ordinary = (
            z.ZstdCompressor(compression_params=settings, dict_data=d).compress for d in dictionaries
        )

    def count(self, text: bytes) -> tuple[int, int, int]:
        text = text.lower()
        one = two = 0
        starts = range(0, max(1, len(text) - WINDOW + STRIDE), STRIDE)
        for i in starts:
            window = OPENING + text[i : i + WINDOW]
            gain = len(self._ordinary(window)) - len(self._toxic(window))
            one += gain >= 1
            two += gain >= 2
        return one, two, len(starts)


def window_counts(docs: DataFrame, toxic: bytes, ordinary: bytes) -> DataFrame:
    """Each row of ``docs`` as the struct ``row``, with the window counts of its text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows(toxic, ordinary)
        for batch in batches:
            row = batch.column("row")
            texts = row.field("text").cast(pa.binary())
            counts = [windows.count(t.as_py() or b"") for t in texts]
            columns = zip(*counts) if counts else [[]] * len(COUNTS)
            yield pa.RecordBatch.from_arrays([row, *(pa.array(c, pa.int64()) for c in columns)], ["row", *COUNTS])

    rows = docs.select(F.struct("*").alias("row"))
    schema = StructType([*rows.schema.fields, *(StructField(c, LongType()) for c in COUNTS)])
    return rows.mapInArrow(run, schema)


def fit(counts: np.ndarray, labels: np.ndarray) -> tuple[float, float, float, float]:
    """Logistic regression by Newton's method with a light pull towards the prior."""
    x = np.c_[np.ones(len(counts)), np.log1p(counts)]
    prior, pull = np.array([PRIOR, 0, 0, 0]), np.diag([1.0, 0.5, 0.5, 0.5])
    weights = np.zeros(4)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (labels - p) - pull @ (weights - prior)
        weights = weights + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + pull, slope)
    return tuple(weights.tolist())


def learn(docs: DataFrame, labels: DataFrame, sample: int = 3000, least: int = 4, share: float = 0.1) -> Model:
    """Dictionaries and calibration from labelled texts.

    Of toxic texts at most ``sample`` are used, of ordinary ones twice as many,
    picked by a hash of their id; a third of them calibrate. Sequences count as
    toxic that ``least`` or more toxic texts have and ordinary texts no more than
    ``share`` as often. Labels without an id or a value are left out.
    """
    spark = docs.sparkSession
    order = F.xxhash64("doc_id")
    labels = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    picked = labels.where("toxic = 1").orderBy(order).limit(sample).union(labels.where("toxic = 0").orderBy(order).limit(2 * sample))
    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    texts = docs.select(F.col("doc_id").cast("long"), text).join(F.broadcast(picked), "doc_id")
    texts = saved(texts.withColumn("calibrates", F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(3)) == 0), "labelled")

    counted = texts.where("not calibrates").select("text", "toxic").mapInArrow(count_sequences, "sequence binary, toxic long, ordinary long")
    counted = counted.groupBy("sequence").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
    marked = counted.where((F.col("toxic") >= least) & (F.col("ordinary") <= share * F.col("toxic")))
    marked = marked.orderBy(F.desc("toxic"), "sequence").limit(DICTIONARY_BYTES // LONGEST).collect()
    known = {bytes(r.sequence): r.toxic for r in marked}
    shortest = [
        s for s in known
        if not any(s[i : i + n] in known for n in range(SHORTEST, len(s)) for i in range(len(s) - n + 1))
    ]
    shortest.sort(key=lambda s: (known[s], s))
    parts = sorted({p for s in shortest if len(s) > SHORTEST for p in (s[1:], s[:-1])}, key=lambda p: (len(p), p))
    ordinary = b"\0".join(parts)
    toxic = b"\0".join([*shortest, ordinary])

    rows = window_counts(texts.where("calibrates"), toxic, ordinary).select(*COUNTS, "row.toxic").collect()
    counts = np.array([r[:3] for r in rows], float).reshape(-1, 3)
    return Model(toxic, ordinary, fit(counts, np.array([r.toxic for r in rows], float)))


def scored_rows(docs: DataFrame, model: Model) -> DataFrame:
    """Each row of ``docs`` as the struct ``row``, with the probability that its text is toxic as ``score``."""
    constant, *weights = model.weights
    odds = sum((w * F.log1p(c) for w, c in zip(weights, COUNTS)), F.lit(constant))
    return window_counts(docs, model.toxic, model.ordinary).select("row", (1 / (1 + F.exp(-odds))).alias("score"))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Probability that each row's text is toxic. Missing texts are empty, a missing id stays missing."""
    scored = scored_rows(docs.select(F.col("doc_id").cast("long"), "text"), model)
    return scored.select("row.doc_id", "score")


def held_out(doc_id: Column) -> Column:
    """The quarter of documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def model_of(spark: SparkSession, source: str | None, docs: DataFrame) -> Model:
    """What the labels of ``docs`` teach, without the quarter held out."""
    labels = read_table(spark, source, "labels")
    return learn(docs, labels.where(~held_out(F.col("doc_id"))))


def document_toxicity(spark: SparkSession, source: str | None, threshold: float = 0.3) -> DataFrame:
    """Toxicity scores of all ``documents``; from ``threshold`` on they count as toxic."""
    docs = documents(spark, source)
    return score(docs, model_of(spark, source, docs)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
