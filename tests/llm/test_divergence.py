"""Distances between sources against a plain computation over all terms."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from cohortkit.llm import divergence


def plain(rows, least, most):
    counts, spread = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        words = ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in words]
        counts[lang or "", source or ""].update(words)
        spread[lang or ""].update(set(words))
    out = set()
    for lang in {g for g, _ in counts}:
        kept = [t for t, n in spread[lang].items() if n >= least]
        sources = {s: counts[lang, s] for g, s in counts if g == lang}
        whole = sum((Counter(c) for c in sources.values()), Counter())

        def shares(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (c[t] + 2) // (total + 2 * len(kept)) for t in kept}

        p = {s: shares(c) for s, c in sources.items()}
        q = shares(whole)
        for s in sources:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // (p[s][t] + p[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(-((p[s][t] - q[t]) ** 2 // (p[s][t] + q[t])), t.encode()) for t in kept if sources[s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:most])):
                out.update((lang, s, part, item.decode(), -value, i) for i, (value, item) in enumerate(found, 1))
    return out


def test_against_plain_computation(spark, odd_docs, no_docs):
    rows = [(r.lang, r.source, r.text) for r in odd_docs.collect()]
    # Ties at the last rank, a language without kept terms, words with other letters, and a source without words.
    rows += [("de", "a", f"Straße ÄB ab tie{chr(97 + i)} x9y") for i in range(20)] * 10
    rows += [("de", "b", "straße ab ab"), ("de", "c", None), ("de", "", "123"), ("xx", "a", "once"), ("xx", "b", "")]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, lang string, source string, text string")
    for least, most in ((10, 10), (2, 3)):
        assert {tuple(r) for r in divergence.source_divergence(docs, least, most).collect()} == plain(rows, least, most)
    assert divergence.source_divergence(no_docs).count() == 0


def test_long_texts_are_cut_between_words(monkeypatch):
    monkeypatch.setattr(divergence, "CHUNK", 5)
    for text in (b"ab cde fghijklm n op  qrs", b"abcdefghijkl", b"", b"      "):
        assert b"".join(divergence.chunks(text)) == text
        assert [w for c in divergence.chunks(text) for w in c.split()] == text.split()
