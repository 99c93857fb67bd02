"""Exact deduplication as a stream: keyed state on disk that never expires, full texts compared on hits.

Arriving documents are reduced to the digest of their text with white space
normalised. A streaming aggregation keeps, per digest, the smallest document id,
the file that holds it and the number of copies in a RocksDB state store, so
later arrivals find every earlier text. Digests that were hit more than once
then have their full texts compared.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.common import documents, join_groups, may_contain, saved, shared_folder

#: State on disk. An executor may hold many small stores, so they share their memory and preallocate no files.
STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200",
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "8",
}


def normalised(text: Column) -> Column:
    """The text with every run of white space as one space; a missing text is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def digest(text: Column) -> Column:
    return F.unhex(F.sha2(normalised(text).cast("binary"), 256))


def groups_in_stream(arrivals: DataFrame) -> DataFrame:
    """Per digest of a stream of (digest, doc_id, file): copies so far, and the one that stays with its file."""
    return arrivals.groupBy("digest").agg(
        F.min(F.struct(F.isnull("doc_id").alias("missing"), "doc_id", "file")).alias("first"),
        F.count(F.lit(1)).alias("copies"),
    )


def update_groups(spark: SparkSession, feed: str, folder: str) -> DataFrame:
    """Streams what is new in ``feed`` into the groups kept in ``folder`` and returns all groups.

    A later call with the same folders takes only files added since, against
    the state of all earlier ones.
    """
    session = spark.newSession()
    partitions = "spark.sql.shuffle.partitions"
    for name, value in {**STATE, partitions: spark.conf.get(partitions)}.items():
        session.conf.set(name, value)
    arrivals = session.readStream.schema(session.read.parquet(feed).schema).parquet(feed)

    def write(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{folder}/groups/batch={batch}")

    query = (
        groups_in_stream(arrivals)
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{folder}/state")
        .trigger(availableNow=True)
        .foreachBatch(write)
        .start()
    )
    query.awaitTermination()
    changes = spark.read.parquet(f"{folder}/groups")
    return changes.groupBy("digest").agg(F.min("first").alias("first"), F.max("copies").alias("copies"))


def confirmed(groups: DataFrame, docs: DataFrame) -> DataFrame:
    """Groups of two and more copies, after comparing the full texts of each."""
    groups = groups.where("copies > 1")
    texts = docs.select(digest(F.col("text")).alias("digest"), normalised(F.col("text")).alias("normal"))
    same = (
        texts.where(may_contain(groups, "digest", F.col("digest")))
        .groupBy("digest")
        .agg((F.min("normal") == F.max("normal")).alias("same"))
    )
    checked = F.when(F.col("same"), F.col("copies")).otherwise(
        F.raise_error(F.concat(F.lit("different texts share the digest "), F.hex("digest"))).cast("long")
    )
    return groups.join(same, "digest").select("digest", "first", checked.alias("copies"))


def find_copies(docs: DataFrame) -> DataFrame:
    """Every document with the id that stays of its group, the group's size and the digest of its text.

    Of documents with equal normalised texts the smallest ``doc_id`` stays; a
    missing id only where no copy has one. A missing text equals an empty one.
    Rows that repeat an id and its text count as copies and are reported alike.
    """
    spark = docs.sparkSession
    feed = f"{shared_folder(spark).rstrip('/')}/arrivals-{uuid.uuid4().hex}"
    docs.select("doc_id", digest(F.col("text")).alias("digest"), F.input_file_name().alias("file")).write.parquet(feed)
    arrivals = spark.read.parquet(feed)
    groups = saved(confirmed(update_groups(spark, feed, f"{feed}-groups"), docs), "copies")
    rows = join_groups(arrivals, groups, "digest")
    keep = F.when(F.isnull("copies"), F.col("doc_id")).otherwise(F.col("first.doc_id"))
    return rows.select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """One row of every group of equal texts, with all its columns: the one with the smallest ``doc_id``.

    Repeated rows leave one as well.
    """
    spark = docs.sparkSession
    feed = f"{shared_folder(spark).rstrip('/')}/arrivals-{uuid.uuid4().hex}"
    docs.select("doc_id", digest(F.col("text")).alias("digest"), F.input_file_name().alias("file")).write.parquet(feed)
    groups = saved(confirmed(update_groups(spark, feed, f"{feed}-groups"), docs), "copies")
    repeated = may_contain(groups, "digest", digest(F.col("text")))
    # Columns such as maps have no order, so only the id decides.
    first = F.min_by(F.struct(*docs.columns), F.struct(F.isnull("doc_id"), "doc_id"))
    singles = docs.where(~repeated)
    return singles.union(docs.where(repeated).groupBy(digest(F.col("text")).alias("digest_of_text")).agg(first.alias("first")).select("first.*"))


def document_copies(spark: SparkSession, source: str | None) -> DataFrame:
    """Exact copies among all ``documents``."""
    return find_copies(documents(spark, source))
