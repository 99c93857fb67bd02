"""A training corpus from raw documents: clean, deduplicate, mix and pack, one written table after another."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.common import documents, saved, shared_folder, without
from cohortkit.llm.exact_copies import drop_copies
from cohortkit.llm.near_copies import near_copies
from cohortkit.llm.packing import default_tokenizer, pack
from cohortkit.llm.source_mix import weighted_mix
from cohortkit.llm.toxicity import model_of, scored_rows

TOXIC = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rows whose text isn't toxic. Labels come from the corpus."""
    return scored_rows(docs, model_of(spark, sf_dir, docs)).where(F.col("score") < TOXIC).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with equal text."""
    return drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group connected by a similarity of 0.8 in five-word shingles."""
    return without(docs, saved(near_copies(docs).where("not kept"), "near"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rows as often as the source weights ask for; those that the mix takes less than half of are left out."""
    rows = docs.select("doc_id", "text", "source", F.struct("*").alias("row"))
    taken = weighted_mix(rows, carried=["row"]).where("size > 0")
    times = taken.select("row", F.round(F.col("taken") / F.col("size")).cast("int").alias("times")).where("times > 0")
    return times.select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences for training."""
    return pack(docs, default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``, each to what the one before wrote."""
    docs = documents(spark, sf_dir)
    folder = f"{shared_folder(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        out = stage(spark, docs, sf_dir)
        out.write.parquet(f"{folder}/{name}")
        docs = spark.read.schema(out.schema).parquet(f"{folder}/{name}")
    return docs
