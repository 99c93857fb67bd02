"""Mixing sources to target weights: a min-cost flow from documents to the quotas of overlapping sources.

Documents are added up by the combination of sources that they belong to. A
flow routes each combination's words to its sources' quotas; repeating a
document costs more with every pass. Combinations without a common source don't
influence each other, so each connected group of them is routed on its own, in
the tasks. The documents that each combination contributes are then picked in a
seeded order.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.llm.common import documents, join_groups, saved
from cohortkit.llm.components import components

WEIGHTS = (5, 2, 1)
FLOW = pa.schema([("sources", pa.list_(pa.string())), ("words", pa.int64()), ("copies", pa.int64()), ("flow", pa.int64())])


def numbered(rows: DataFrame, *order) -> DataFrame:
    """``rows`` with ``position``, from 0 in the given order; sorted in ranges, not in one task."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    # The id holds the number of the range above bit 33 and the place within it below.
    ranges = saved(ranges.withColumn("at", F.monotonically_increasing_id()), "ranges").withColumn("range", F.shiftright("at", 33))
    ahead = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy("range").agg(F.count(F.lit(1)).alias("held"))
    starts = sizes.select("range", F.coalesce(F.sum("held").over(ahead), F.lit(0)).alias("first"))
    within = F.col("at") - F.shiftleft("range", 33)
    return ranges.join(F.broadcast(starts), "range").select(*rows.columns, (F.col("first") + within).alias("position"))


def source_targets(sizes: DataFrame, share: float, limit: float, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """``(source, source_size, target)``: ``share`` times all words, shared by the weights that sources get in the order of their names.

    ``sizes`` has one row ``(source, source_size)`` for each source, however many
    there are; a missing source comes last. No target exceeds ``limit`` times its
    source's size; what is cut off is shared among the others by weight.
    """
    place = F.pmod("position", F.lit(len(weights))).cast("int")
    weight = F.get(F.array(*map(F.lit, weights)), place).cast("double")
    named = numbered(sizes, F.col("source").asc_nulls_last())
    rows = saved(named.select("source", "source_size", weight.alias("weight"), (F.col("source_size") * limit).alias("most")), "sources")
    total, unit = share * (rows.agg(F.sum("source_size")).first()[0] or 0), 0.0
    while True:
        # Every target is the smaller of its limit and weight times unit. Sources at their limit stay there as the unit grows.
        full = F.col("most") <= F.col("weight") * unit
        cut, open_ = rows.agg(F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))).first()
        larger = (total - (cut or 0.0)) / open_ if open_ else unit
        if larger <= unit * (1 + 1e-12):
            break
        unit = larger
    return rows.select("source", "source_size", F.least("most", F.col("weight") * unit).alias("target"))


def route(capacities: Mapping[tuple, int], quotas: Mapping[str | None, int], passes: int) -> dict[tuple, int]:
    """Words to take of each combination of sources, by successive cheapest paths.

    A combination offers its words once per pass; pass ``k`` costs ``k`` squared,
    so no document is repeated while others are unused.
    """
    arcs: list[list[int]] = []  # to, room, cost; the reverse arc is at index ^ 1
    leaving: dict[object, list[int]] = {}

    def add(a: object, b: object, room: int, cost: int) -> None:
        for start, end, free, price in ((a, b, room, cost), (b, a, 0, -cost)):
            leaving.setdefault(start, []).append(len(arcs))
            arcs.append([end, free, price])

    for sources, words in capacities.items():
        for k in range(passes):
            add("documents", ("from", sources), words, k * k)
        for source in set(sources):
            add(("from", sources), ("to", source), words * passes, 0)
    for source, words in quotas.items():
        add(("to", source), "mix", words, 0)
    while True:
        cost, reached, queue = {"documents": 0}, {}, deque(["documents"])
        while queue:
            a = queue.popleft()
            for i in leaving.get(a, ()):
                b, room, price = arcs[i]
                if room and cost[a] + price < cost.get(b, float("inf")):
                    cost[b], reached[b] = cost[a] + price, i
                    queue.append(b)
        if "mix" not in cost:
            break
        path, b = [], "mix"
        while b != "documents":
            path.append(reached[b])
            b = arcs[reached[b] ^ 1][0]
        flow = min(arcs[i][1] for i in path)
        for i in path:
            arcs[i][1] -= flow
            arcs[i ^ 1][1] += flow
    taken = dict.fromkeys(capacities, 0)
    for i in leaving.get("documents", ()):
        taken[arcs[i][0][1]] += arcs[i ^ 1][1]
    return taken


def sized_documents(docs: DataFrame, seed: int = 0, carried: Sequence[str] = ()) -> DataFrame:
    """Each row's combination of sources (``sources``, else its ``source``), size in words and seeded order.

    The columns ``carried`` are kept beside them.
    """
    none = F.array().cast("array<string>")
    sources = F.coalesce(F.array_sort(F.array_distinct("sources")), none) if "sources" in docs.columns else F.array("source")
    return docs.select(
        "doc_id",
        sources.alias("sources"),
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("order"),
        *carried,
    )


def linked_patterns(totals: DataFrame) -> DataFrame:
    """``totals`` with ``component``: the same for combinations of sources that are connected by common ones."""
    key = F.xxhash64("sources")
    shared = totals.where(F.size("sources") > 1).select(key.alias("a"), F.explode("sources").alias("source"))
    if shared.isEmpty():
        return totals.withColumn("component", key)
    # A source stands for itself as a combination of one, so those that hold it meet there.
    found = components(shared.select("a", F.xxhash64(F.array("source")).alias("b")))
    rows = totals.withColumn("node", key).join(found, "node", "left")
    return rows.withColumn("component", F.coalesce("component", "node")).drop("node")


def routed(totals: DataFrame, quotas: DataFrame, passes: int, patterns: int) -> DataFrame:
    """``totals`` with ``flow``, the words to take of each combination of sources."""
    wanted = quotas.select(F.array("source").alias("sources"), "quota")
    both = linked_patterns(
        totals.join(wanted, "sources", "full").select("sources", "words", "documents", "quota")
    ).repartition("component").sortWithinPartitions("component")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        out = []
        for _, group in groupby(rows, lambda row: row["component"]):
            capacities, copies, quota = {}, {}, {}
            for row in group:
                sources = tuple(row["sources"])
                if row["quota"] is not None:
                    quota[sources[0]] = row["quota"]
                if row["words"] is not None:
                    capacities[sources], copies[sources] = row["words"], row["documents"]
                    if len(capacities) > patterns:
                        raise ValueError(f"more than {patterns} connected combinations of sources")
            flow = route(capacities, quota, passes)
            out += [{"sources": list(k), "words": words, "copies": copies[k], "flow": flow[k]} for k, words in capacities.items()]
            if len(out) >= 10_000:
                yield from pa.Table.from_pylist(out, FLOW).to_batches()
                out = []
        yield from pa.Table.from_pylist(out, FLOW).to_batches()

    return both.mapInArrow(run, "sources array<string>, words long, copies long, flow long")


def select_words(
    sized: DataFrame, quotas: DataFrame | Mapping[str | None, int], passes: int = 2, patterns: int = 100_000,
    about: DataFrame | None = None,
) -> DataFrame:
    """``sized`` rows with ``taken``: how many of their words the mix takes, repeats counted.

    ``quotas`` gives the words wanted of each source, as ``(source, quota)`` rows or
    a mapping. Whole documents are taken in seeded order; the one at the edge of
    a quota gives only what is missing. Any number of sources can be mixed.
    ``patterns`` bounds how many combinations of sources may be connected by
    common ones, as their flow is found in one task. ``about`` may add columns for
    each combination of sources (``sources``).

    A missing source is a source of its own. Empty documents give no words.
    """
    if isinstance(quotas, Mapping):
        quotas = sized.sparkSession.createDataFrame(list(quotas.items()), "source string, quota long")
    totals = sized.groupBy("sources").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("documents"))
    words = F.greatest("words", F.lit(1))
    plan = saved(routed(totals, quotas, passes, patterns), "flow").select(
        "sources", "copies", F.expr("flow div greatest(words, 1)").alias("whole"), F.pmod("flow", words).alias("part"),
        F.ceil(F.sqrt("copies")).alias("buckets"),
    )
    added = [] if about is None else [c for c in about.columns if c != "sources"]
    if about is not None:
        plan = plan.join(about, "sources", "left")
    # The last pass ends inside one bucket of the seeded order; only its rows need to be lined up.
    # There are as many buckets as rows in each, so neither line grows with more than the root of a source's documents.
    bucket = F.pmod("order", "buckets").alias("bucket")
    held = join_groups(sized.select("sources", "order", "size"), plan.select("sources", "copies", "buckets"), "sources")
    ahead = Window.partitionBy("sources").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    edges = (
        held.groupBy("sources", bucket)
        .agg(F.sum("size").alias("words"))
        .withColumn("before", F.coalesce(F.sum("words").over(ahead), F.lit(0)))
        .join(plan.select("sources", "part"), "sources")
        .where("before <= part and part < before + words")
        .select("sources", F.col("bucket").alias("edge"), (F.col("part") - F.col("before")).alias("missing"))
    )
    plan = saved(plan.join(edges, "sources", "left"), "plan")
    rows = join_groups(sized, plan, "sources").withColumn("bucket", bucket)
    full = rows.where("edge is null or bucket <> edge").withColumn(
        "extra", F.when(F.col("bucket") < F.col("edge"), F.col("size")).otherwise(0)
    )
    line = Window.partitionBy("sources").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    edge = rows.where("bucket = edge").withColumn(
        "extra",
        F.greatest(F.lit(0), F.least("size", F.col("missing") - F.coalesce(F.sum("size").over(line), F.lit(0)))),
    )
    taken = (F.col("whole") * F.col("size") + F.col("extra")).alias("taken")
    return full.select(*sized.columns, *added, taken).union(edge.select(*sized.columns, *added, taken))


def weighted_mix(
    docs: DataFrame, share: float = 1.5, limit: float = 2.0, seed: int = 0, carried: Sequence[str] = ()
) -> DataFrame:
    """Words taken of every document when its sources weigh 5, 2, 1, 5, ... in the order of their names.

    The mix has ``share`` times the words there are; no source gives more than
    ``limit`` times its own. A missing source comes last. Each row counts as a
    document, repeated ones too. The columns ``carried`` of each row are kept.
    """
    sized = saved(sized_documents(docs.select("doc_id", "text", "source", *carried), seed, carried), "sized")
    totals = sized.groupBy(F.col("sources")[0].alias("source")).agg(F.sum("size").alias("source_size"))
    targets = saved(source_targets(totals, share, limit), "targets")
    quotas = targets.select("source", F.round("target").cast("long").alias("quota"))
    about = targets.select(F.array("source").alias("sources"), "source_size", "target")
    picked = select_words(sized, quotas, passes=int(limit), about=about)
    return picked.select("doc_id", "size", "source_size", "target", "taken", *carried)


def mixed_documents(spark: SparkSession, source: str | None) -> DataFrame:
    """Mixes all ``documents`` to the standard source weights."""
    return weighted_mix(documents(spark, source))
