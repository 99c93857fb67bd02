"""Byte-level BPE: encoding texts by the ranks of a vocabulary, and decoding the ids.

A text is split into words by a pattern, and each word is encoded on its own, so
equal words have equal ids. The words that make up most of a corpus are encoded
once each, by a fold over their bytes that merges the neighbours of lowest rank
until no merge is left. Tasks look these words up, and encode the rare ones
where they meet them.
"""

from __future__ import annotations

import base64
import json
import os
from array import array
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.common import documents, saved

#: The split pattern of the vocabulary; white space is spelled out as libraries differ on it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^" + SPACE + r"\p{L}\p{N}]+"
    r"|[" + SPACE + r"]+(?![^" + SPACE + r"])|[" + SPACE + r"]+"
)
BUCKETS = 1 << 16
NO_RANK = 1 << 30
#: A word is frequent if it makes up more than this share of all words, so there are at most so many.
FREQUENT = 1 << 17
#: Longer words are left to the tasks, as folding takes time with the square of the length.
FOLDED_BYTES = 32
#: Texts beyond this length are split word by word, not into a list.
LONG_TEXT = 1 << 22
REMEMBERED = 200_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks by token bytes from a file with one Base64 token and its rank on each line."""
    with open(path, "rb") as fh:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, fh)}


def rank_map(ranks: dict[bytes, int]) -> Column:
    """The ranks as a literal, dealt into small maps because Spark searches a map from its start."""
    buckets: list[dict[str, int]] = [{} for _ in range(BUCKETS)]
    for token, rank in ranks.items():
        key = token.decode("latin-1")
        buckets[crc32(key.encode()) % BUCKETS][key] = rank
    return F.from_json(F.lit(json.dumps(buckets, ensure_ascii=False)), "array<map<string,int>>")


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def folded(word: Column, ranks: Column) -> Column:
    """Token ids of ``word``: its bytes, with the two neighbours of lowest rank merged until none has a rank."""

    def encode(table: Column) -> Column:
        def rank(part: Column) -> Column:
            return F.get(table, F.pmod(F.crc32(part), F.lit(BUCKETS)).cast("int"))[part]

        def merge(parts: Column, _: Column) -> Column:
            pairs = F.transform(
                F.slice(parts, F.lit(2), F.size(parts)),
                lambda part, i: F.struct(F.coalesce(rank(F.concat(F.get(parts, i), part)), F.lit(NO_RANK)).alias("rank"), i.alias("at")),
            )
            return let(
                F.array_min(pairs),
                lambda best: F.when(F.coalesce(best["rank"], F.lit(NO_RANK)) == NO_RANK, parts).otherwise(
                    F.concat(
                        F.slice(parts, F.lit(1), best["at"]),
                        F.array(F.concat(F.get(parts, best["at"]), F.get(parts, best["at"] + 1))),
                        F.slice(parts, best["at"] + 3, F.size(parts)),
                    )
                ),
            )

        merges = F.sequence(F.lit(2), F.greatest(F.octet_length(word), F.lit(2)))
        return F.transform(F.aggregate(merges, F.split(F.decode(word, "ISO-8859-1"), ""), merge), rank)

    return let(ranks, encode)


def word_encoder(ranks: dict[bytes, int]) -> Callable[[str], list[int]]:
    """Encodes single words by the tokenizer library, which takes them whole."""
    import tiktoken

    return tiktoken.Encoding("words", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}).encode_ordinary


def words_of(text: str, pattern) -> Iterable[str]:
    return pattern.findall(text) if len(text) < LONG_TEXT else (m[0] for m in pattern.finditer(text))


def count_words(docs: DataFrame, pattern: str = PATTERN) -> DataFrame:
    """How often each word occurs in ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        split, counts = regex.compile(pattern), Counter()

        def table() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column("text"):
                counts.update(words_of(text.as_py(), split))
                if len(counts) > REMEMBERED:
                    yield table()
                    counts.clear()
        yield table()

    texts = docs.where("text is not null").select("text")
    return texts.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(docs: DataFrame, ranks: dict[bytes, int], pattern: str = PATTERN, most: int = FREQUENT) -> dict[str, list[int]]:
    """Token ids of the words that each make up more than one in ``most`` of all words."""
    counts = saved(count_words(docs, pattern), "words")
    share = F.col("n") * most > counts.agg(F.sum("n")).scalar()
    words = counts.where(share & (F.octet_length("word") <= FOLDED_BYTES)).select("word", F.col("word").cast("binary").alias("bytes"))
    spread = words.repartition(docs.sparkSession.sparkContext.defaultParallelism, "word")
    return {r.word: r.ids for r in spread.select("word", folded(F.col("bytes"), rank_map(ranks)).alias("ids")).collect()}


def lists(parts: list[bytes]) -> pa.Array:
    """Lists of 32-bit integers from their bytes."""
    offsets = np.cumsum([0, *(len(p) // 4 for p in parts)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(parts), "<i4")))


def encode(docs: DataFrame, ranks: dict[bytes, int], pattern: str = PATTERN) -> DataFrame:
    """``doc_id`` and the token ids of each row's text, special tokens being ordinary text.

    ``ranks`` holds every single byte. A missing or empty text has no ids. A
    repeated row is encoded again, a missing ``doc_id`` stays missing.
    """
    context = docs.sparkSession.sparkContext
    shared = context.broadcast((ranks, {w: np.array(ids, "<i4").tobytes() for w, ids in frequent_words(docs, ranks, pattern).items()}))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        split, (ranks, frequent) = regex.compile(pattern), shared.value
        encoded = word_encoder(ranks)

        class Rare(dict):
            def __missing__(self, word: str) -> bytes:
                ids = frequent.get(word) or array("i", encoded(word)).tobytes()
                if len(word) <= FOLDED_BYTES:
                    self[word] = ids
                return ids

        known = Rare()
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                ids = []
                for text in part.column("text"):
                    ids.append(b"".join(map(known.__getitem__, words_of(text.as_py(), split))))
                    if len(known) > REMEMBERED:
                        known.clear()
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists(ids)], ["doc_id", "ids"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, "doc_id long, ids array<int>")


def decode(tokens: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Each row of ``tokens`` (``doc_id``, ``ids``) with the bytes that its ids stand for as ``decoded``."""
    shared = tokens.sparkSession.sparkContext.broadcast({rank: token for token, rank in ranks.items()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece = shared.value.__getitem__
        for batch in batches:
            ids = batch.column("ids")
            decoded = pa.array((b"".join(map(piece, row.values.to_numpy().tolist())) for row in ids), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, decoded], ["doc_id", "ids", "decoded"])

    return tokens.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded binary")


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_tokens(spark: SparkSession, source: str | None, ranks_path: Callable[[], str] = default_ranks) -> DataFrame:
    """Number and checksum of the token ids of all ``documents``, and a checksum of the text decoded from them."""
    ranks = read_ranks(ranks_path())
    tokens = decode(encode(documents(spark, source), ranks), ranks)
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
