"""The stages one after another on a small corpus."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline


def write_tables(spark, folder, docs):
    docs.write.parquet(os.path.join(folder, "documents.parquet"))
    labels = spark.createDataFrame([(0, 1), (7, 0), (14, 0)], "doc_id long, toxic int")
    labels.write.parquet(os.path.join(folder, "labels.parquet"))
    return spark.read.parquet(os.path.join(folder, "documents.parquet"))


def test_stages(spark, odd_docs, scratch_dir):
    docs = write_tables(spark, scratch_dir, odd_docs.withColumn("tags", F.create_map(F.lit("size"), "size")))
    texts = {r.text for r in docs.collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, scratch_dir)
        assert out.columns == docs.columns
        rows = out.collect()
        assert 0 < len(rows) and {r.text for r in rows} <= texts
        docs = spark.createDataFrame(rows, out.schema)
    assert corpus_pipeline.run(spark, scratch_dir).count() > 0


def test_no_documents(spark, no_docs, scratch_dir):
    write_tables(spark, scratch_dir, no_docs)
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0


def test_rows_without_an_id(spark, scratch_dir):
    # Invented prose; the toxic texts hold an invented insult.
    rows = [(i if i % 3 else None, f"plain words number {i} " * 9 + "blorkhead " * (i % 5 == 0), "ab"[i % 2]) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs.write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i, *_ in rows if i], "doc_id long, toxic int")
    labels.write.parquet(os.path.join(scratch_dir, "labels.parquet"))
    clean = corpus_pipeline.drop_toxic(spark, docs, scratch_dir).collect()
    assert sorted(r.text for r in clean) == sorted(t for _, t, _ in rows if "blorkhead" not in t)

    mixed = corpus_pipeline.mix_sources(spark, docs, scratch_dir).collect()
    words = sum(len(t.split()) for _, t, _ in rows)
    assert abs(sum(len(r.text.split()) for r in mixed) - 1.5 * words) < 0.01 * words
    assert any(r.doc_id is None for r in mixed)
