"""Removing passages that occur earlier in the corpus, by sorting sampled suffixes in range partitions.

A passage is any stretch of ``LENGTH`` bytes. Sorting the suffixes of all bytes
would multiply the corpus a hundredfold, so suffixes are sampled by content:
among the starts within each passage the one whose leading token (``TOKEN``
bytes) hashes lowest is taken, so equal passages always have equal samples.

1. The samples, each standing for the passages around it, are range-partitioned
   by leading token between sampled splitters and sorted. Where a sample and all
   its passages are equal to an earlier one, they repeat it.
2. Samples that share a leading token but differ around it meet again with their
   text. Each bucket sorts the suffixes by successive 8-byte keys, going on only
   with those still equal, and finds the passages that repeat an earlier one.
3. Leading tokens that lie across a border between buckets have their passages
   compared over all buckets, in blocks of neighbours that overlap in most of
   their bytes: only blocks whose overlap occurs again are taken apart.

Splitters include the document, so a passage that a third of all documents
share is still dealt to many buckets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.llm.common import ByteHash, documents, may_contain, mixed, saved, saved_by, text_slices

LENGTH = 100
TOKEN = 37
STARTS = LENGTH - TOKEN + 1  # a power of two
BLOCK = 8
PLACE = (1 << 31) - 1
#: A ``shape`` is a number of successive passages, plus ``LENGTH`` times the offset of what all of them contain.
SAMPLES = "lead long, around long, doc_id long, start int, shape int"
MARKS = "doc_id long, start int, shape int, lead long"
AROUND = "lead long, doc_id long, start int, shape int, around binary"
CHECKED = "doc_id long, start int, shape int, block binary"


def table(schema: str, columns: list[np.ndarray | pa.Array]) -> pa.RecordBatch:
    types = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    arrays = [c if isinstance(c, pa.Array) else pa.array(c, types[t]) for c, (_, t) in zip(columns, fields)]
    return pa.RecordBatch.from_arrays(arrays, [n for n, _ in fields])


def sample(data: np.ndarray, offsets: np.ndarray, tokens: ByteHash, around: ByteHash) -> tuple[np.ndarray, ...]:
    """(lead, around, document, start, shape): samples and the passages from ``start`` that each stands for."""
    size = len(data)
    none = (np.zeros(0, np.int64),) * 5
    if size < LENGTH:
        return none
    tokens.load(data)
    around.load(data)
    hashed = tokens.stretch(slice(0, size - TOKEN + 1), slice(TOKEN, size + 1))
    lowest = (hashed & ~np.uint64(PLACE)) | np.arange(len(hashed), dtype=np.uint64)
    step = 1
    while step < STARTS:
        lowest = np.minimum(lowest[:-step], lowest[step:])
        step *= 2
    chosen = (lowest & np.uint64(PLACE)).astype(np.int64)
    inside = np.zeros(size + 1, np.int32)
    long_enough = offsets[1:] - offsets[:-1] >= LENGTH
    np.add.at(inside, offsets[:-1][long_enough], 1)
    np.add.at(inside, offsets[1:][long_enough] - LENGTH + 1, -1)
    at = np.flatnonzero(np.cumsum(inside)[: len(chosen)])
    if not len(at):
        return none
    chosen = chosen[at]
    first = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]])
    last = np.r_[first[1:], len(at)] - 1
    start, end, chosen = at[first], at[last], chosen[first]
    shape = (chosen - start) * LENGTH + end - start + 1
    text = mixed(around.stretch(start, end + LENGTH) + shape.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    document = np.searchsorted(offsets, start, "right") - 1
    return hashed[chosen].view(np.int64), text.view(np.int64), document, start - offsets[document], shape


def sample_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tokens, around = ByteHash(1), ByteHash(2)
    for ids, data, offsets in text_slices(batches):
        lead, text, document, start, shape = sample(data, offsets, tokens, around)
        yield table(SAMPLES, [lead, text, ids.to_numpy(zero_copy_only=False)[document], start, shape])


def mark_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From sorted samples: those equal to an earlier one (no lead), and the first of each kind that may differ in part.

    The first and last leading token of a bucket may go on in the next bucket,
    so their samples are passed on in any case.
    """
    before = np.zeros((5, 0), np.int64)  # the row before
    held = np.zeros((5, 0), np.int64)  # lead, doc_id, start, shape, whether to pass it on
    edge = True
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
        both = np.concatenate([before, rows], axis=1)
        skip = before.shape[1]
        same = np.zeros((5, both.shape[1]), bool)
        same[:, 1:] = both[:, 1:] == both[:, :-1]
        same, before = same[:, skip:], rows[:, -1:]
        known = same[0] & same[1]
        again = known & ~(same[2] & same[3])
        lead, _, doc_id, start, shape = rows
        if again.any():
            nothing = pa.nulls(int(again.sum()), pa.int64())
            yield table(MARKS, [doc_id[again], start[again], shape[again], nothing])
        first = ~known
        new = np.stack([lead, doc_id, start, shape, same[0]])[:, first]
        held = np.concatenate([held, new], axis=1)
        if edge and held.shape[1]:
            run = held[0] == held[0, 0]
            held[4, run] = 1
            edge = bool(run.all())
        follows = np.r_[held[0, 1:] == held[0, :-1], False]
        out = held[:, :-1][:, (held[4].astype(bool) | follows)[:-1]]
        held = held[:, -1:]
        if out.shape[1]:
            yield table(MARKS, [out[1], out[2], out[3], out[0]])
    if held.shape[1]:
        yield table(MARKS, [held[1], held[2], held[3], held[0]])


def marked_rows(batch: pa.RecordBatch, name: str) -> tuple[np.ndarray, dict[str, np.ndarray], np.ndarray]:
    """Offsets of each row's list of marks, its fields as flat arrays, and which have a lead."""
    lists = batch.column(name)
    flat = lists.flatten()
    lengths = np.array([0 if v is None else v for v in pa.compute.list_value_length(lists).to_pylist()], np.int64)
    fields = {f: flat.field(f).to_numpy(zero_copy_only=False).astype(np.int64) for f in ("start", "shape")}
    return np.r_[0, np.cumsum(lengths)], fields, flat


def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text around each sample that may repeat another in part."""
    for batch in batches:
        ends, fields, flat = marked_rows(batch, "marks")
        leads = flat.field("lead")
        open_ = np.asarray(leads.is_valid())
        out: list[tuple] = []
        for i, (doc_id, text) in enumerate(zip(batch.column("doc_id").to_pylist(), batch.column("text"))):
            rows = np.flatnonzero(open_[ends[i] : ends[i + 1]]) + ends[i]
            if len(rows):
                data = text.as_py()
                places = zip(leads.take(pa.array(rows)).to_pylist(), fields["start"][rows].tolist(), fields["shape"][rows].tolist())
                for lead, start, shape in places:
                    out.append((lead, doc_id, start, shape, data[start : start + shape % LENGTH + LENGTH - 1]))
        if out:
            yield table(AROUND, list(zip(*out)))


def equal_passages(group: np.ndarray, data: np.ndarray, offsets: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Multikey sort of the passages at the first ``counts`` bytes of each text, within equal ``group``.

    Returns each passage's text and step in it, and the number of the first
    passage that is equal to it (its own where there is none before).
    """
    row = np.repeat(np.arange(len(counts)), counts)
    step = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = offsets[row] + step
    keys = np.r_[data, np.zeros(8, np.uint8)].astype(np.uint64)
    for width in (1, 2, 4):
        keys = (keys[:-width] << np.uint64(8 * width)) | keys[width:]
    part, left = group[row], np.arange(len(row))
    for byte in (*range(0, LENGTH - 8, 8), LENGTH - 8):
        key = keys[at[left] + byte]
        order = np.lexsort((key, part[left]))
        left, key = left[order], key[order]
        own = part[left]
        run = np.cumsum(np.r_[False, (own[1:] != own[:-1]) | (key[1:] != key[:-1])][: len(left)])
        shared = np.bincount(run, minlength=1)[run] > 1
        left, run = left[shared], run[shared]
        part[left] = run
        if not len(left):
            break
    first = np.arange(len(row))
    if len(left):
        heads = np.r_[True, run[1:] != run[:-1]]
        first[left] = left[heads][np.cumsum(heads) - 1]
    return row, step, first


def sort_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From texts sorted by lead: passages that repeat an earlier one, and at a bucket's borders the first of each.

    The latter come with their text, up to ``BLOCK`` neighbours in a row. Blocks
    are counted from the leading token, so equal passages lie in equal ones.
    """

    def runs(passages: np.ndarray, *same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where successive ``passages`` begin that agree in ``same``, and how many they are."""
        joins = passages[1:] & passages[:-1]
        for values in same:
            joins &= values[1:] == values[:-1]
        heads = np.flatnonzero(passages & ~np.r_[False, joins])
        return heads, np.diff(np.r_[np.cumsum(passages)[heads] - 1, passages.sum()])

    def check(rows: pa.Table, border: np.ndarray) -> pa.RecordBatch:
        lead, doc_id, start, shape = (rows.column(c).to_numpy() for c in ("lead", "doc_id", "start", "shape"))
        texts = rows.column("around").combine_chunks().cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
        group = np.cumsum(np.r_[False, lead[1:] != lead[:-1]])
        row, step, first = equal_passages(group, data, offsets - offsets[0], (shape % LENGTH).astype(np.int64))
        place = start[row] + step
        again = (first != np.arange(len(first))) & ((doc_id[row] != doc_id[row[first]]) | (place != place[first]))
        open_ = border[row] & (first == np.arange(len(first)))
        heads, lengths = runs(again, row)
        before_lead = shape[row] // LENGTH - step
        blocks, sizes = runs(open_, row, before_lead // BLOCK)
        at = (offsets[row] - offsets[0] + step)[blocks]
        texts = [data[a:b].tobytes() for a, b in zip(at.tolist(), (at + sizes + LENGTH - 1).tolist())]
        out = np.r_[heads, blocks]
        shapes = np.r_[lengths, before_lead[blocks] % BLOCK * LENGTH + sizes]
        return table(CHECKED, [doc_id[row][out], place[out], shapes, [None] * len(heads) + texts])

    waiting, at_start = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        waiting = pa.concat_tables([*([waiting] if waiting else []), pa.Table.from_batches([batch])])
        lead = waiting.column("lead").to_numpy()
        at_start = lead[0] if at_start is None else at_start
        whole = int(np.searchsorted(lead, lead[-1]))
        if whole:
            yield check(waiting.slice(0, whole), lead[:whole] == at_start)
            waiting = waiting.slice(whole)
    if waiting:
        yield check(waiting, np.ones(waiting.num_rows, bool))


def remove_marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without their marked passages, and the spans that went."""
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        marks = [marked_rows(batch, name) for name in ("marks", "checked")]
        certain = ~np.asarray(marks[0][2].field("lead").is_valid())
        kept, removed = [], []
        for i, value in enumerate(batch.column("text")):
            text = value.as_py()
            change = np.zeros(len(text) + 1, np.int32)
            for (ends, fields, _), use in zip(marks, (certain, None)):
                rows = slice(ends[i], ends[i + 1])
                start, count = fields["start"][rows], fields["shape"][rows] % LENGTH
                if use is not None:
                    start, count = start[use[rows]], count[use[rows]]
                np.add.at(change, np.minimum(start, len(text)), 1)
                np.add.at(change, np.minimum(start + count + LENGTH - 1, len(text)), -1)
            gone = np.r_[False, np.cumsum(change)[:-1] > 0, False]
            borders = np.flatnonzero(gone[1:] != gone[:-1]).reshape(-1, 2).tolist()
            removed.append([{"start": a, "end": b} for a, b in borders])
            kept.append(np.frombuffer(text, np.uint8)[~gone[1:-1]].tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("n_bytes"), pa.array(kept, pa.binary()), pa.array(removed, span)],
            ["doc_id", "n_bytes", "kept", "removed"],
        )


def repeats_in_blocks(blocks: DataFrame) -> DataFrame:
    """Passages in ``blocks`` that equal an earlier one in another block.

    Equal passages lie in blocks that share what all their passages contain, so
    other blocks are left out before the rest is taken apart.
    """
    overlap = F.substring("block", F.expr(f"shape div {LENGTH} + 1"), F.lit(LENGTH - BLOCK + 1))
    blocks = blocks.withColumn("overlap", F.xxhash64(overlap))
    again = blocks.groupBy("overlap").count().where("count > 1")
    steps = F.explode(F.sequence(F.lit(0), F.col("shape") % LENGTH - 1)).alias("step")
    passages = blocks.where(may_contain(again, "overlap", F.col("overlap"))).select("doc_id", "start", "block", steps)
    passages = passages.select(
        "doc_id",
        (F.col("start") + F.col("step")).alias("start"),
        F.substring("block", F.col("step") + 1, F.lit(LENGTH)).alias("passage"),
    )
    place = Window.partitionBy("passage").orderBy("doc_id", "start")
    later = passages.withColumn("rank", F.dense_rank().over(place)).where("rank > 1")
    return later.select("doc_id", "start", F.lit(1).alias("shape"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Each document's size, the bytes that stay and the spans removed because they occur earlier.

    Earlier means in a document with a smaller ``doc_id`` or sooner in the same
    one. All passages are judged on the texts as given. Missing and empty texts
    and texts under ``LENGTH`` bytes stay whole, and so do documents without an
    id, which no other is compared with. Rows that repeat an id and its text are
    one document and get the same result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    samples = texts.where("doc_id is not null").mapInArrow(sample_documents, SAMPLES)
    order = ["lead", "around", "doc_id", "start"]
    marks = samples.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(mark_samples, MARKS)
    marks = marks.groupBy("doc_id").agg(F.collect_list(F.struct("start", "shape", "lead")).alias("marks"))
    marks = saved_by(marks, "doc_id", "marks")
    repeats = F.col("doc_id").isNotNull() & may_contain(marks, "doc_id", F.col("doc_id"))
    affected = saved_by(texts.where(repeats).join(marks, "doc_id", "left"), "doc_id", "affected")

    order = ["lead", "doc_id", "start"]
    around = affected.where("marks is not null").mapInArrow(cut_out, AROUND)
    checked = saved(
        around.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(sort_passages, CHECKED), "checked"
    )
    found = checked.where("block is null").select("doc_id", "start", "shape")
    found = found.union(repeats_in_blocks(checked.where("block is not null")))
    found = found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "shape")).alias("checked"))

    size = F.octet_length("text").cast("long").alias("n_bytes")
    schema = "doc_id long, n_bytes long, kept binary, removed array<struct<start:int,end:int>>"
    changed = affected.join(found, "doc_id", "left").select("doc_id", size, "text", "marks", "checked")
    whole = texts.where(~repeats).select(
        "doc_id", size, F.col("text").alias("kept"), F.array().cast("array<struct<start:int,end:int>>").alias("removed")
    )
    return changed.mapInArrow(remove_marked, schema).union(whole)


def documents_without_repeats(spark: SparkSession, source: str | None) -> DataFrame:
    """Bytes and spans removed from each of ``documents``, with a digest of what stays."""
    return remove_repeats(documents(spark, source)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
