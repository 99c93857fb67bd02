"""Toxicity scores on held-out texts."""

from __future__ import annotations

import random

from cohortkit.llm import toxicity


def made_up(rng, toxic):
    """Prose of invented words; toxic texts hold some of a few invented insults."""
    words = ["".join(rng.choice(("an", "er", "tio", "ing", "es")) for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(5, 200))]
    for _ in range(rng.randint(1, 4) if toxic else 0):
        words[rng.randrange(len(words))] = rng.choice(("blorkhead", "snivelwort", "gruntface"))
    return " ".join(words)


def test_held_out_accuracy(spark):
    rng = random.Random(8)
    rows = [(i, made_up(rng, i % 5 == 0), "x", int(i % 5 == 0)) for i in range(900)]
    table = spark.createDataFrame(rows, "doc_id long, text string, score string, toxic int")
    model = toxicity.learn(table.drop("toxic"), table.where("doc_id < 600").select("doc_id", "toxic"))
    got = {r.doc_id: r.score for r in toxicity.score(table, model).where("doc_id >= 600").collect()}
    assert all(0 <= s <= 1 for s in got.values())
    right = sum((s >= 0.3) == (i % 5 == 0) for i, s in got.items())
    assert right >= 0.97 * len(got)


def test_one_insult_weighs_less_in_a_long_text(spark):
    rng = random.Random(4)
    rows = [(i, made_up(rng, i % 5 == 0), int(i % 5 == 0)) for i in range(900)]
    # Invented long texts that quote a single invented insult and count as ordinary.
    long = [" ".join([*(made_up(rng, False) for _ in range(30)), rng.choice(("blorkhead", "snivelwort", "gruntface"))]) for _ in range(40)]
    rows += [(1000 + i, text, 0) for i, text in enumerate(long)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn(table.drop("toxic"), table.where("doc_id < 1020").select("doc_id", "toxic"))
    got = {r.doc_id: r.score for r in toxicity.score(table, model).collect()}
    assert max(got[i] for i in range(1020, 1040)) < 0.3
    assert sum(got[i] >= 0.3 for i in range(0, 900, 5)) >= 170


def test_odd_and_empty_tables(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(0, 1), (7, 0), (None, 1), (14, None)], "doc_id long, toxic int")
    model = toxicity.learn(odd_docs, labels)
    assert toxicity.score(odd_docs, model).where("score between 0 and 1").count() == odd_docs.count()
    assert toxicity.score(no_docs, toxicity.learn(no_docs, labels.limit(0))).count() == 0
