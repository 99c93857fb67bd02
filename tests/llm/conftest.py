"""Small corpora that the tests of this folder share. All texts, keys and credentials are made up."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, digest string, size int, lead long"


@pytest.fixture(scope="session")
def corpus(spark):
    """Rows with copies, near copies, nulls, empty and long texts, a repeated row and columns with clashing names."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefghé") for _ in range(rng.randint(2, 9))) for _ in range(300)]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 120))) for _ in range(60)]
    rows = []
    for i in range(240):
        text = rng.choice(texts).split(" ")
        for _ in range(rng.choice((0, 0, 1, 3, 12))):
            text[rng.randrange(len(text))] = rng.choice(words)
        rows.append((i * 7, (rng.choice((" ", "\n", " \t"))).join(text), rng.choice(("a", "b", "é", "", None))))
    rows += [(3000, None, "a"), (3001, "", "b"), (3002, " \n\t", None), (3003, "word", "a"), (3004, "WORD ", "a")]
    rows += [(3005, " ".join(rng.choice(words) for _ in range(30_000)), "b"), (3006, "x" * 70_000, "b")]
    return [(i, t, s, "en", None, "d", 1, 2) for i, t, s in rows]


@pytest.fixture(scope="session")
def docs(spark, corpus):
    return spark.createDataFrame(corpus, SCHEMA).repartition(4)


@pytest.fixture(scope="session")
def odd_docs(spark, corpus):
    """The corpus with a repeated row and rows without an id."""
    extra = [corpus[0], (None, *corpus[0][1:]), (None, None, None, None, None, None, None, None)]
    return spark.createDataFrame([*corpus, *extra], SCHEMA).repartition(4)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
