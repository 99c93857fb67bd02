"""How the word use of a source differs from that of the other sources in its language.

Words are counted by language and source. A word's share in a group is smoothed
and held as an integer, and so is the distance between two shares, so results
don't depend on the order of the work. The distance of a word depends only on its
two counts: it is computed once for each pair of counts, and the words themselves
are only looked up for the pairs of counts that rank high enough to be reported.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.llm.common import documents, saved

#: Letters beyond ASCII belong to words as they are; A-Z are lower-cased, all other ASCII separates words.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
CHUNK = 1 << 22
WORDS_HELD = 500_000
SCALE = 1_000_000_000
#: The sources of a language are compared in so many parts.
PARTS = 64


def chunks(text: bytes) -> Iterator[bytes]:
    """A text in pieces of bounded size that don't cut words."""
    start = 0
    while len(text) - start > CHUNK:
        end = text.find(b" ", start + CHUNK)
        if end < 0:
            break
        yield text[start:end]
        start = end
    yield text[start:]


def count_terms(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, its occurrences ``n`` and the number of documents that have it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        occurrences: dict[tuple, Counter] = {}
        spread: dict[tuple, Counter] = {}

        def tables() -> Iterator[pa.RecordBatch]:
            for (lang, source), counts in occurrences.items():
                terms, within = list(counts), spread[lang, source]
                columns = [
                    pa.array([lang] * len(terms), pa.string()),
                    pa.array([source] * len(terms), pa.string()),
                    pa.array(terms, pa.binary()),
                    pa.array(counts.values(), pa.int64()),
                    pa.array([within[t] for t in terms], pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "documents"])
            occurrences.clear()
            spread.clear()

        held = 0
        for batch in batches:
            for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), batch.column("text")):
                counts = occurrences.setdefault((lang, source), Counter())
                before, seen = len(counts), set()
                for chunk in chunks(text.as_py().translate(FOLD)):
                    words = chunk.split()
                    counts.update(words)
                    seen.update(words)
                spread.setdefault((lang, source), Counter()).update(seen)
                held += len(counts) - before
                if held > WORDS_HELD:
                    yield from tables()
                    held = 0
        yield from tables()

    texts = docs.select("lang", "source", F.col("text").cast("binary").alias("text"))
    counted = texts.mapInArrow(run, "lang string, source string, term binary, n long, documents long")
    counted = counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    return counted.withColumn("term", F.col("term").cast("string"))


def share(n: Column, total: Column, terms: Column) -> Column:
    """1 + floor(SCALE * (n + 2) / (total + 2 * terms)), in decimals so that large counts don't overflow."""
    whole = "decimal(28,0)"
    return F.lit(1) + F.call_function("div", (n + 2).cast(whole) * F.lit(SCALE).cast("decimal(10,0)"), F.greatest(total + 2 * terms, F.lit(1)).cast(whole))


def distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def distinctive_terms(kept: DataFrame, sizes: DataFrame, most: int) -> DataFrame:
    """Of each group, the ``most`` terms that stand out most from the language as a whole."""
    group = ["lang", "source"]
    cells = kept.groupBy(*group, "n", "lang_n").agg(F.count(F.lit(1)).alias("terms"))
    cells = cells.join(sizes, group)
    p, q = share(F.col("n"), F.col("total"), F.col("vocabulary")), share(F.col("lang_n"), F.col("lang_total"), F.col("vocabulary"))
    cells = cells.select(*group, "n", "lang_n", "terms", p.alias("p"), q.alias("q")).where("p > q")
    cells = cells.withColumn("value", distance(F.col("p"), F.col("q")))
    # No value beyond the first `most` can be reported, as each has a term at least.
    values = cells.groupBy(*group, "value").agg(F.sum("terms").alias("terms"))
    down = Window.partitionBy(*group).orderBy(F.desc("value"))
    values = values.withColumn("place", F.row_number().over(down)).where(F.col("place") <= most)
    above = F.coalesce(F.sum("terms").over(down.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    values = values.select(*group, "value", above.alias("above")).where(F.col("above") < most)
    wanted = cells.join(values, [*group, "value"]).select(*group, "n", "lang_n", "value", "above")
    named = kept.join(wanted, [*group, "n", "lang_n"])
    tied = Window.partitionBy(*group, "value").orderBy("term")
    named = named.withColumn("place", F.row_number().over(tied)).where(F.col("place") <= most)
    rank = F.col("above") + F.col("place")
    return named.where(rank <= most).select(*group, F.lit("term").alias("part"), F.col("term").alias("item"), "value", rank.cast("int").alias("rank"))


def source_distances(kept: DataFrame, sizes: DataFrame) -> DataFrame:
    """The distance between any two sources of a language, summed over all its terms.

    First every source is compared with the others as if those had none of its
    terms, which needs only its counts and how many terms have them. The terms
    that two sources share then correct the sum.
    """
    group = ["lang", "source"]
    none = share(F.lit(0), F.col("total"), F.col("vocabulary")).alias("none")
    sized = sizes.select(*group, "total", "vocabulary", none)
    shares = kept.join(sized, group).select(*group, "term", "none", share(F.col("n"), F.col("total"), F.col("vocabulary")).alias("p"))

    cells = shares.groupBy(*group, "none", "p").agg(F.count(F.lit(1)).alias("terms"))
    # A source's own cell for terms it lacks stands for the whole vocabulary and is counted from one side only.
    cells = cells.union(sized.select(*group, "none", F.lit(None).cast("long").alias("p"), F.col("vocabulary").alias("terms")))
    cells = cells.withColumn("part", F.pmod(F.xxhash64("source", "p"), F.lit(PARTS)))
    others = sized.select("lang", F.col("source").alias("other"), F.col("none").alias("other_none"))
    others = others.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long"))))
    apart = cells.join(others, ["lang", "part"]).where("source != other and (p is not null or source < other)")
    base = distance(F.col("none"), F.col("other_none"))
    gap = F.when(F.col("p").isNull(), base).otherwise(distance(F.col("p"), F.col("other_none")) - base)
    low, high = F.least("source", "other").alias("low"), F.greatest("source", "other").alias("high")
    apart = apart.select("lang", low, high, (gap * F.col("terms")).alias("value"))

    left = shares.select("lang", "term", F.col("source").alias("low"), "p", "none")
    right = shares.select("lang", "term", F.col("source").alias("high"), F.col("p").alias("q"), F.col("none").alias("no_q"))
    both = left.join(right, ["lang", "term"]).where("low < high")
    p, q, no_p, no_q = map(F.col, ("p", "q", "none", "no_q"))
    correction = distance(p, q) - distance(p, no_q) - distance(no_p, q) + distance(no_p, no_q)
    both = both.select("lang", "low", "high", correction.alias("value"))

    sums = apart.union(both).groupBy("lang", "low", "high").agg(F.sum("value").alias("value"))
    sides = F.explode(F.array(F.struct(F.col("low").alias("source"), F.col("high").alias("item")), F.struct(F.col("high").alias("source"), F.col("low").alias("item"))))
    pairs = sums.select("lang", sides.alias("side"), "value").select("lang", "side.source", "side.item", "value")
    order = Window.partitionBy(*group).orderBy(F.desc("value"), "item")
    return pairs.select(*group, F.lit("pair").alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def source_divergence(docs: DataFrame, least: int = 10, most: int = 10) -> DataFrame:
    """Distances between the sources of each language, and the terms that mark each source.

    A language keeps the terms that ``least`` or more of its documents have. Part
    ``pair`` ranks all other sources by distance, part ``term`` gives up to
    ``most`` terms that the source uses more than its language does. Missing
    texts, languages and sources count as empty ones; a repeated row is counted
    again. A source without words is still compared; in a language without kept
    terms all distances are 0.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = saved(count_terms(docs), "terms")
    vocabulary = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("documents"))
    vocabulary = vocabulary.where(F.col("documents") >= least).drop("documents")
    kept = saved(counts.join(vocabulary, ["lang", "term"]).select("lang", "source", "term", "n", "lang_n"), "kept")
    langs = kept.groupBy("lang", "term").agg(F.first("lang_n").alias("n")).groupBy("lang")
    langs = langs.agg(F.count(F.lit(1)).alias("vocabulary"), F.sum("n").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct()
    sizes = groups.join(totals, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0)
    return source_distances(kept, sizes).union(distinctive_terms(kept, sizes, most))


def document_source_divergence(spark: SparkSession, source: str | None) -> DataFrame:
    """Source distances and distinctive terms of ``documents``."""
    return source_divergence(documents(spark, source))
