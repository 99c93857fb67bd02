"""Copies, repeated passages, mixes and URL rules against plain versions of the same work."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from cohortkit.llm import exact_copies, repeated_passages, source_mix, url_rules


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_exact_copies(docs, corpus):
    groups = defaultdict(list)
    for doc_id, text, *_ in corpus:
        groups[normal(text)].append(doc_id)
    want = {
        i: (min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for i in ids
    }
    got = {r.doc_id: tuple(r)[1:] for r in exact_copies.find_copies(docs).collect()}
    assert got == want
    kept = exact_copies.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(min(ids) for ids in groups.values())


def test_repeated_rows_leave_one(odd_docs, corpus):
    kept = exact_copies.drop_copies(odd_docs).collect()
    assert len(kept) == len({normal(r[1]) for r in corpus})
    assert all(r.doc_id is not None for r in kept)


def test_later_arrivals_meet_earlier_ones(spark, scratch_dir):
    feed, folder = f"{scratch_dir}/feed", f"{scratch_dir}/state"
    row = "struct<digest:binary,doc_id:long,file:string>"
    schema = row[7:-1].replace(":", " ")
    spark.createDataFrame([(b"a", 5, "f"), (b"b", 6, "f")], schema).write.parquet(feed)
    assert exact_copies.update_groups(spark, feed, folder).where("copies > 1").count() == 0
    spark.createDataFrame([(b"a", 2, "g"), (b"c", 7, "g")], schema).write.mode("append").parquet(feed)
    (group,) = exact_copies.update_groups(spark, feed, folder).where("copies > 1").collect()
    assert (group["first"].doc_id, group["first"].file, group.copies) == (2, "g", 2)


def test_different_texts_with_one_digest_stop_the_job(spark, docs, corpus):
    texts = docs.where("doc_id in (3003, 3005)")
    row = (bytes(32), (False, 1, ""), 2)
    groups = spark.createDataFrame([row], "digest binary, first struct<missing:boolean,doc_id:long,file:string>, copies long")
    real = exact_copies.digest
    exact_copies.digest = lambda text: exact_copies.F.lit(bytes(32))
    try:
        with pytest.raises(Exception, match="different texts"):
            exact_copies.confirmed(groups, texts).collect()
    finally:
        exact_copies.digest = real


def plain_removal(rows):
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 99):
            if data[p : p + 100] in seen:
                gone[p : p + 100] = b"\1" * 100
            seen.add(data[p : p + 100])
        spans = [(m.start(), m.end()) for m in re.finditer(b"\1+", bytes(gone))]
        out[doc_id] = (bytes(c for c, g in zip(data, gone) if not g), spans)
    return out


def test_repeated_passages(spark):
    rng = random.Random(3)
    blocks = ["".join(rng.choice("abcd é") for _ in range(rng.randint(50, 900))) for _ in range(12)]
    rows = [
        (i * 3, "".join(rng.choice(blocks)[rng.randint(0, 200) :][: rng.randint(0, 700)] for _ in range(rng.randint(0, 4))))
        for i in range(300)
    ]
    rows += [(5000, None), (5001, ""), (5002, "a" * 700), (5003, "a" * 350), (5004, "ab" * 300), (5005, "a" * 99)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r.doc_id: (bytes(r.kept), [tuple(s) for s in r.removed]) for r in repeated_passages.remove_repeats(docs).collect()}
    assert got == plain_removal(rows)


def test_a_line_common_to_all_documents_spans_buckets(spark):
    rng = random.Random(4)
    line = "".join(rng.choice("abcdefgh ") for _ in range(180))
    ends = ["".join(rng.choice("xyz") for _ in range(n)) for n in (0, 1, 3, 8, 20, 60, 90)]
    rows = [(i, f"{i:05}{rng.choice(ends)}{line}{rng.choice(ends)}{i * 7919:06}" * rng.choice((1, 1, 2))) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        found = repeated_passages.remove_repeats(docs).collect()
    finally:
        spark.conf.unset(coalesce)
    assert {r.doc_id: (bytes(r.kept), [tuple(s) for s in r.removed]) for r in found} == plain_removal(rows)


def test_passages_of_odd_rows(odd_docs, no_docs):
    assert repeated_passages.remove_repeats(no_docs).count() == 0
    rows = repeated_passages.remove_repeats(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert all(not r.removed for r in rows if r.doc_id is None or r.doc_id == 0)


def test_mix_meets_targets(docs, corpus):
    rows = source_mix.weighted_mix(docs).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, source_mix.weighted_mix(docs).collect()))
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, *_ in corpus}
    assert {r.doc_id: r["size"] for r in rows} == size
    source = {i: s for i, _, s, *_ in corpus}
    taken, target = defaultdict(int), {}
    for r in rows:
        assert 0 <= r.taken <= 2 * r["size"]
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))


def test_overlapping_sources(spark):
    rows = [(i, "w " * 10, ["a", "b"] if i < 10 else ["a"] if i < 15 else ["b", None]) for i in range(20)]
    sized = source_mix.sized_documents(spark.createDataFrame(rows, "doc_id long, text string, sources array<string>"))
    picked = {r.doc_id: r.taken for r in source_mix.select_words(sized, {"a": 50, "b": 150}).collect()}
    assert sum(picked.values()) == 200 and max(picked.values()) == 10
    repeated = {r.doc_id: r.taken for r in source_mix.select_words(sized, {"a": 0, "b": 250, None: 20}).collect()}
    assert sum(repeated.values()) == 270 and all(repeated[i] == 0 for i in range(10, 15)) and max(repeated.values()) == 20


def plain_targets(sizes, share=Fraction(3, 2), limit=2):
    """Targets by repeated sharing in exact fractions; sources by name, the missing one last."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, free = {}, set(names)
    while free:
        left = share * sum(sizes.values()) - sum(target[s] for s in names if s not in free)
        target |= {s: left * weight[s] / sum(weight[o] for o in free) for s in free}
        over = {s for s in free if target[s] > limit * sizes[s]}
        target |= {s: Fraction(limit * sizes[s]) for s in over}
        if not over:
            break
        free -= over
    return target


def test_targets_against_plain_sharing(spark):
    rng = random.Random(8)
    sizes = {f"{rng.choice('aé𝄞Z')}{i}": int(rng.paretovariate(0.7) * 10) for i in range(500)} | {None: 40, "": 0, "hot": 90_000}
    rows = source_mix.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"), 1.5, 2.0).collect()
    want = plain_targets(sizes)
    assert len(rows) == len(want)
    assert all(r.target == pytest.approx(float(want[r.source]), rel=1e-9) for r in rows)


def test_mix_of_very_many_sources(spark):
    # Half of all documents share a source, each of the others has its own.
    docs = spark.range(400_000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 5).cast("int")).alias("text"),
        F.when(F.col("id") % 2 == 0, "hot").otherwise(F.concat(F.lit("s"), "id")).alias("source"),
    )
    rows = source_mix.weighted_mix(docs)
    by_source = rows.groupBy("source_size", "target", F.when(F.col("doc_id") % 2 == 0, -1).otherwise(F.col("doc_id")).alias("s")).agg(
        F.sum("taken").alias("taken"), F.count(F.lit(1)).alias("n"), F.max(F.col("taken") - 2 * F.col("size")).alias("over")
    )
    got = by_source.agg(F.count(F.lit(1)), F.sum("n"), F.max(F.abs(F.col("taken") - F.col("target"))), F.max("over"), F.sum("target")).first()
    assert got[:2] == (200_001, 400_000) and got[2] <= 1 and got[3] <= 0 and got[4] == pytest.approx(1.5 * 800_000)


def test_mix_of_odd_rows(odd_docs, no_docs):
    assert source_mix.weighted_mix(odd_docs).count() == odd_docs.count()
    assert source_mix.weighted_mix(no_docs).count() == 0


def plain_verdict(url, rules):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_url_rules(spark):
    rng = random.Random(4)
    hosts = ["com", "example.com", "WWW.example.com", "a.www.example.com", "badexample.com", "x.net", "net", "É.net", ".com", "a..com", ""]
    paths = ["", "/", "/en", "/en/", "/en/a/b//c", "/es/x", "/fr/", "?q=/en/", "#/en/", "/EN/", "//en/"]
    urls = [rng.choice(("http://", "", "ftp://")) + rng.choice(hosts) + rng.choice(paths) + rng.choice(("", "?a=b://c", "#x")) for _ in range(600)]
    urls += [None, "", "://", "http://example.com/" + "en/" * 3000]
    rules = [*url_rules.EDITION_RULES, ("x.net", "/es/x/y/", "allow"), ("a.www.example.com", "/en/a/b//", "block")]
    pages = spark.createDataFrame([(i, u, "r") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    got = {r.page_id: tuple(r)[1:] for r in url_rules.judge_urls(pages, table).collect()}
    assert got == {i: plain_verdict(u, rules) for i, u in enumerate(urls)}
    assert url_rules.judge_urls(pages.limit(0), table).count() == 0
    assert {r.verdict for r in url_rules.judge_urls(pages, table.limit(0)).collect()} == {"allow"}
