"""MinHash near-deduplication with a multi-index join over signatures.

A signature is ``VALUES`` minimum hashes of a document's word shingles, 16 bits
each. It is split into chunks of four values. Two signatures that differ in at
most ``2 * chunks - 1`` values have, by the pigeonhole principle, a chunk with
one difference or none, so each chunk is indexed under the keys that leave one of
its values out: every pair within that distance meets under some key.

What meets is compared by signature and gathered into loose clusters. Within
these the full shingle sets decide which documents are linked, block against
block in large clusters, and connected documents form a component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.common import ByteHash, documents, join_groups, may_contain, mixed, saved, text_slices
from cohortkit.llm.components import components

VALUES, CHUNK = 32, 4
#: Signatures further apart are not near copies; at a similarity of 0.8 one pair in a million is.
APART = 19
RUN, BLOCK = 4096, 250
STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(data: np.ndarray, offsets: np.ndarray, hashes: ByteHash, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of several texts, each text's in order, and how many each text has."""
    white = np.zeros(256, bool)
    white[[9, 10, 11, 12, 13, 32]] = True
    inside = np.r_[False, ~white[data], False]
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | border))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | border))
    hashes.load(data)
    words = hashes.stretch(starts, ends)
    text = np.searchsorted(offsets, starts, "right") - 1
    counts = np.bincount(text, minlength=len(offsets) - 1)
    first = np.cumsum(counts) - counts

    def joined(at: np.ndarray, n: int) -> np.ndarray:
        out = np.zeros(len(at), np.uint64)
        for k in range(n):
            out = mixed(out * STEP + words[at + k])
        return out

    left = first[text] + counts[text] - np.arange(len(words))
    full = np.flatnonzero(left >= size)
    found, owner = [joined(full, size)], [text[full]]
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        found.append(joined(first[short], n))
        owner.append(short)
    found, owner = np.concatenate(found), np.concatenate(owner)
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.r_[True, (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])][: len(found)]
    return found[new], np.bincount(owner[new], minlength=len(offsets) - 1)


def signatures(sets: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``VALUES`` minimum hashes of each set that has members, 16 bits of each."""
    rng = np.random.default_rng(11)
    starts = (np.cumsum(counts) - counts)[counts > 0]
    out = np.zeros((len(starts), VALUES), np.uint16)
    for k, factor in enumerate(rng.integers(1 << 62, 1 << 63, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)):
        if len(starts):
            out[:, k] = mixed(np.minimum.reduceat(mixed(sets ^ factor), starts)).astype(np.uint16)
    return out


def sign(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Size, digest and signature of each text's shingle set."""
        hashes = ByteHash(3, fold_case=True)
        for ids, data, offsets in text_slices(batches):
            sets, counts = shingles(data, offsets, hashes, size)
            some = counts > 0
            starts = (np.cumsum(counts) - counts)[some]
            digests = np.zeros((len(counts), 2), np.uint64)
            if len(starts):
                digests[some, 0] = np.add.reduceat(mixed(sets), starts)
                digests[some, 1] = np.add.reduceat(mixed(sets ^ STEP), starts)
            values = np.zeros((len(counts), VALUES), np.uint16)
            values[some] = signatures(sets, counts)
            columns = [ids, pa.array(counts), pa.array([d.tobytes() for d in digests]), pa.array([v.tobytes() for v in values])]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "digest", "signature"])

    return run


def index_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each signature under the keys of its chunks with one value left out."""
    chunks = VALUES // CHUNK
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16).reshape(-1, chunks, CHUNK)
        keys = np.zeros((len(values), chunks, CHUNK), np.uint64)
        for out in range(CHUNK):
            for k in range(CHUNK):
                if k != out:
                    keys[:, :, out] = (keys[:, :, out] << np.uint64(16)) | values[:, :, k]
        which = np.arange(chunks * CHUNK, dtype=np.uint64).reshape(chunks, CHUNK)
        keys = mixed(keys * np.uint64(chunks * CHUNK) + which).view(np.int64).reshape(-1)
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(np.repeat(ids, chunks * CHUNK))], ["key", "doc_id"])


def shared_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by key: those that share it with a neighbour, and those at the borders."""
    held = None
    at_border = True
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([*([held] if held else []), batch]).combine_chunks().to_batches()[0]
        key = rows.column("key").to_numpy()
        same = np.r_[at_border, key[1:] == key[:-1]]
        keep = same | np.r_[same[1:], False]
        # The last row waits for its successor, and stays when it already has a partner.
        yield rows.slice(0, len(key) - 1).filter(pa.array(keep[:-1]))
        held, at_border = rows.slice(len(key) - 1), bool(keep[-1])
    if held:
        yield held


def cluster_labels(linked: np.ndarray) -> np.ndarray:
    """Smallest index that each row of a symmetric link matrix is connected with."""
    labels = np.arange(len(linked))
    while True:
        least = np.where(linked, labels, len(labels)).min(1)
        least = np.minimum(least, labels)
        least = least[least]
        if (least == labels).all():
            return labels
        labels = least


def close_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From signatures sorted by key: links that gather those within ``APART`` of each other under a key.

    Keys with more than ``RUN`` documents, and those at the borders of a task,
    link all of theirs through the key itself; full sets are compared later.
    """

    def links(key: int, ids: np.ndarray, values: np.ndarray, border: bool) -> tuple[np.ndarray, np.ndarray]:
        if border or len(ids) > RUN:
            return ids, np.full(len(ids), -(key & (1 << 62) - 1) - 1)
        apart = np.zeros((len(ids), len(ids)), np.uint8)
        for column in values.T:
            apart += column[:, None] != column
        labels = cluster_labels(apart < APART)
        other = labels != np.arange(len(ids))
        return ids[other], ids[labels[other]]

    waiting: pa.Table | None = None
    first = None
    last = False
    source = iter(batches)
    while not last:
        batch = next(source, None)
        last = batch is None
        if not last:
            if not batch.num_rows:
                continue
            waiting = pa.concat_tables([*([waiting] if waiting else []), pa.Table.from_batches([batch])])
        if waiting is None:
            return
        key = waiting.column("key").to_numpy()
        first = key[0] if first is None else first
        whole = len(key) if last else int(np.searchsorted(key, key[-1]))
        if not whole:
            continue
        ids = waiting.column("doc_id").to_numpy()
        values = np.frombuffer(b"".join(waiting.column("signature").to_pylist()), np.uint16).reshape(-1, VALUES)
        cuts = np.r_[0, np.flatnonzero(key[1:whole] != key[: whole - 1]) + 1, whole]
        found = [
            links(int(key[a]), ids[a:b], values[a:b], key[a] == first or (last and b == whole))
            for a, b in zip(cuts[:-1], cuts[1:])
            if b - a > 1 or key[a] == first or (last and b == whole)
        ]
        if found:
            a, b = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
        waiting = waiting.slice(whole)


def full_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The whole shingle set of each text."""
        hashes = ByteHash(3, fold_case=True)
        for ids, data, offsets in text_slices(batches):
            sets, counts = shingles(data, offsets, hashes, size)
            parts = [p.tobytes() for p in np.split(sets, np.cumsum(counts)[:-1])]
            yield pa.RecordBatch.from_arrays([ids, pa.array(parts, pa.binary())], ["doc_id", "shingles"])

    return run


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses[column] > 1
    row, column = row[shared], (np.cumsum(uses > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    out = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (start, start + width))
        members = np.zeros((len(sets), width), np.float32)
        members[row[a:b], column[a:b] - start] = 1
        out += members @ members.T
    return out


def confirm(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """From sets sorted by cluster and pair of blocks: which are connected by links within the pair."""

        def links(ids: list[int], sets: list[bytes]) -> list[tuple[int, int]]:
            arrays = [np.frombuffer(s, np.uint64) for s in sets]
            common = overlaps(arrays).astype(np.int64)
            sizes = np.array([len(a) for a in arrays])
            labels = cluster_labels(100 * common >= percent * (sizes[:, None] + sizes - common))
            return [(ids[i], ids[k]) for i, k in enumerate(labels.tolist()) if i != k]

        now, ids, sets = None, [], []
        for batch in batches:
            found = []
            for *place, doc_id, values in zip(*(batch.column(c).to_pylist() for c in ("cluster", "low", "high", "doc_id", "shingles"))):
                if place != now:
                    if len(ids) > 1:
                        found += links(ids, sets)
                    now, ids, sets = place, [], []
                ids.append(doc_id)
                sets.append(values)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["a", "b"])
        if len(ids) > 1 and (found := links(ids, sets)):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["a", "b"])

    return run


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Each document's shingle count and the smallest ``doc_id`` that it is connected with.

    Documents are linked when the Jaccard similarity of their sets of ``words``-word
    shingles is ``percent`` or more; shorter texts are one shingle. Letters A-Z
    count as lower case. Texts without words, missing ones and documents without
    an id are linked with nothing. Rows that repeat an id and its text are
    reported alike.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    schema = "doc_id long, n_shingles long, digest binary, signature binary"
    signed = saved(rows.mapInArrow(sign(words), schema), "signed")

    usable = signed.where("doc_id is not null and n_shingles > 0")
    first = F.min(F.struct("doc_id", "signature")).alias("first")
    equal = saved(usable.groupBy("digest").agg(first, F.count(F.lit(1)).alias("copies")), "equal")
    distinct = equal.select("first.*")

    keys = distinct.mapInArrow(index_keys, "key long, doc_id long")
    order = ["key", "doc_id"]
    keys = saved(keys.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(shared_keys, "key long, doc_id long"), "keys")
    met = keys.join(distinct, "doc_id").repartitionByRange(*order).sortWithinPartitions(*order)
    loose = components(met.select("key", "doc_id", "signature").mapInArrow(close_signatures, "a long, b long"))

    members = loose.select(F.col("node").alias("doc_id"), F.col("component").alias("cluster")).union(
        loose.select(F.col("component").alias("doc_id"), F.col("component").alias("cluster")).distinct()
    )
    # Nodes that stand for keys are members too; having no text, they drop out where the sets are joined.
    members = saved(members, "members")
    sizes = members.groupBy("cluster").agg(F.count(F.lit(1)).alias("copies"))
    members = join_groups(members, sizes, "cluster").where("copies > 1")
    sets = rows.where(may_contain(members, "doc_id", F.col("doc_id"))).mapInArrow(full_sets(words), "doc_id long, shingles binary")
    sets = saved(sets.dropDuplicates(["doc_id"]).join(members, "doc_id"), "sets")
    blocks = F.ceil(F.col("copies") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    pairs = sets.select("*", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other")).select(
        "cluster", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "doc_id", "shingles"
    )
    place = ["cluster", "low", "high"]
    links = pairs.repartition(*place).sortWithinPartitions(*place).mapInArrow(confirm(percent), "a long, b long")
    linked = components(links).withColumnRenamed("node", "doc_id")

    groups = equal.select("digest", "copies", F.col("first.doc_id").alias("doc_id")).join(linked, "doc_id", "left")
    groups = groups.where("copies > 1 or component is not null").select(
        "digest", "copies", F.coalesce("component", "doc_id").alias("component")
    )
    known = signed.where("doc_id is not null").select("doc_id", "n_shingles", "digest")
    out = join_groups(known, groups, "digest").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    out = out.union(signed.where("doc_id is null").select("doc_id", "n_shingles", "doc_id"))
    return out.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def document_near_copies(spark: SparkSession, source: str | None) -> DataFrame:
    """Near copies among all ``documents`` by their 4-word shingles."""
    return near_copies(documents(spark, source), words=4)
