"""Near copies against all pairs of full shingle sets."""

from __future__ import annotations

import random
import re

from cohortkit.llm import near_copies
from cohortkit.llm.components import components


def shingle_set(text, size=4):
    text = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if not words:
        return set()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))}


def smallest_reachable(ids, links):
    label = {i: i for i in ids}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        label[b] = a
    return {i: root(i) for i in ids}


def all_pairs(rows):
    sets = {i: shingle_set(t) for i, t in rows}
    ids = sorted(sets)
    links = [
        (a, b)
        for k, a in enumerate(ids)
        for b in ids[:k]
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    label = smallest_reachable(ids, links)
    return {i: (len(sets[i]), label[i], label[i] == i) for i in ids}


def test_against_all_pairs(docs, corpus):
    got = {r.doc_id: tuple(r)[1:] for r in near_copies.near_copies(docs, words=4).collect()}
    assert got == all_pairs([r[:2] for r in corpus])


def test_negative_ids(spark, corpus):
    rows = [(i - 1000 if i % 2 else -(2**62) - i, text) for i, text, *_ in corpus]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r.doc_id: tuple(r)[1:] for r in near_copies.near_copies(docs, words=4).collect()}
    assert got == all_pairs(rows)


def test_large_group_in_blocks(spark):
    rng = random.Random(9)
    base = [f"w{rng.randint(0, 5000)}" for _ in range(120)]
    rows = []
    for i in range(700):
        words = list(base)
        for _ in range(rng.randint(0, 9)):
            words[rng.randrange(len(words))] = f"v{rng.randint(0, 10**6)}"
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: tuple(r)[1:] for r in near_copies.near_copies(docs, words=4).collect()}
    assert got == all_pairs(rows)


def test_odd_and_empty_tables(odd_docs, no_docs):
    rows = near_copies.near_copies(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert all(r.kept and r.component_id is None for r in rows if r.doc_id is None)
    assert near_copies.near_copies(no_docs).count() == 0


def test_components(spark):
    rng = random.Random(6)
    links = [(rng.randint(0, 900), rng.randint(0, 900)) for _ in range(500)] + [(i, i + 1) for i in range(2000, 2300)]
    want = smallest_reachable({i for link in links for i in link}, links)
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: c for i, c in want.items() if i != c}
