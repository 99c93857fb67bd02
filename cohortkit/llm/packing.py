"""Harmonic packing: documents in reciprocal-capacity classes fill training sequences of fixed length.

Documents between a (k+1)-th and a k-th of a sequence form class k. Each of its
sequences takes k of them whole, whatever their order, so tasks fill sequences
independently of each other: no shuffle, no shared state. The room left is
filled from a small reserve of documents, the only ones that are cut, besides
those longer than a sequence.
"""

from __future__ import annotations

import os
import unicodedata
from collections import defaultdict, deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.common import documents

PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, `offset` long"
)
CACHED_WORDS = 300_000
#: Pieces in a batch of results; at full length they take 16 MB.
BATCH = 1000


class WordTokenizer(dict):
    """Token ids of a text as little-endian 32-bit integers, remembering the words it has seen.

    For tokenizers that lower-case, drop white space and never join words, so a
    text's ids are those of its words in turn.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self._whole = Tokenizer.from_str(definition)
        self._letters = Tokenizer(self._whole.model)
        self._letters.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        vocabulary = self._whole.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        # Byte-level alphabets show printable bytes as themselves and number the others from 256.
        shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
        hidden = iter(range(256, 512))
        self._alphabet = {b: b if b in shown else next(hidden) for b in range(256)}

    def __missing__(self, word: bytes) -> bytes:
        ids = self._whole.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids
        self[word] = np.array(ids, "<u4").tobytes()
        return self[word]

    def _learn(self, words: set[bytes]) -> None:
        """Adds words of letters, with or without a full stop or comma behind, in one call of the tokenizer."""
        found, forms = [], []
        for word in words:
            text = word.decode("utf-8", "replace")
            stem = text[:-1] if text[-1] in ".," else text
            if not stem.isascii():
                stem = "".join(c.lower() for c in unicodedata.normalize("NFC", stem))
            if stem.isalpha():
                found.append(word)
                forms.append(stem.lower() if stem.isascii() else stem.encode().decode("latin-1").translate(self._alphabet))
        (encoded,) = self._letters.encode_batch_fast([" ".join(forms)], add_special_tokens=False)
        ids = np.array(encoded.ids, "<u4")
        data, start = ids.tobytes(), 0
        for word, end in zip(found, (4 * (np.flatnonzero(self._ends_word[ids]) + 1)).tolist()):
            self[word] = data[start:end] + (self[word[-1:]] if word[-1] in b".," else b"")
            start = end

    def encode(self, text: bytes) -> bytes:
        words = text.split()
        unknown = {w for w in words if w not in self}
        if unknown:
            if len(self) > CACHED_WORDS:
                self.clear()
            self._learn(unknown)
        return b"".join(map(self.__getitem__, words))


_TOKENIZERS: dict[int, WordTokenizer] = {}


def word_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of this worker process, kept between tasks; each task clears the words it has seen."""
    key = hash(definition)
    if key not in _TOKENIZERS:
        _TOKENIZERS[key] = WordTokenizer(definition)
    return _TOKENIZERS[key]


@dataclass(frozen=True)
class Piece:
    """Successive token ids of a document, 4 bytes each, from its ``start``-th on."""

    doc_id: int | None
    start: int
    ids: bytes
    doc_tokens: int

    def __len__(self) -> int:
        return len(self.ids) // 4

    def part(self, start: int, end: int | None = None) -> Piece:
        return replace(self, start=self.start + start, ids=self.ids[4 * start : None if end is None else 4 * end])


def take(pieces: deque[Piece], size: int) -> list[Piece]:
    """Removes ``size`` tokens from the front of ``pieces``, cutting the last one where needed."""
    taken = []
    while size:
        piece = pieces.popleft()
        if len(piece) > size:
            pieces.appendleft(piece.part(size))
            piece = piece.part(0, size)
        taken.append(piece)
        size -= len(piece)
    return taken


def fill(documents: Iterator[Piece], capacity: int) -> Iterator[list[Piece]]:
    """Sequences of exactly ``capacity`` tokens; what is left in the end goes to ones of a power of two each."""
    classes: dict[int, list[Piece]] = defaultdict(list)
    reserve: deque[Piece] = deque()
    reserved = 0
    for document in documents:
        whole = len(document) - len(document) % capacity
        for start in range(0, whole, capacity):
            yield [document.part(start, start + capacity)]
        rest = document.part(whole)
        if not len(rest):
            continue
        if reserved < capacity:
            reserve.append(rest)
            reserved += len(rest)
            continue
        count = capacity // len(rest)
        classes[count].append(rest)
        if len(classes[count]) == count:
            members = classes.pop(count)
            room = capacity - sum(map(len, members))
            reserved -= room
            yield members + take(reserve, room)
    for members in classes.values():
        reserve.extend(members)
    left, size = sum(map(len, reserve)), capacity
    while left:
        while size > left:
            size //= 2
        yield take(reserve, size)
        left -= size


def pack(
    docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 2, shifts: int = 33
) -> DataFrame:
    """Pieces of all documents with their token ids and their places in sequences of ``capacity`` tokens.

    ``tokenizer`` is the path of a tokenizer definition, read where this is
    called. ``capacity`` is a power of two. The last sequences of a task may be
    shorter than ``capacity``, then they are again a power of two long, so no
    sequence needs padding.

    A missing or empty text is the single end token. Rows are packed one by
    one: a repeated row is packed again, a missing ``doc_id`` stays missing.
    """
    if capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    with open(tokenizer, encoding="utf-8") as fh:
        definition = docs.sparkSession.sparkContext.broadcast(fh.read())
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(definition.value)
        words.clear()
        encode = words.encode
        ready: list[tuple] = []

        def tokenized() -> Iterator[Piece]:
            for batch in batches:
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                    ids = encode(text.as_py()) + end
                    yield Piece(doc_id, 0, ids, len(ids) // 4)

        def table() -> pa.RecordBatch:
            names = ("doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")
            types = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
            out = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*ready), types)], names)
            ready.clear()
            return out

        for sequence, pieces in enumerate(fill(tokenized(), capacity), TaskContext.get().partitionId() << shifts):
            offset = 0
            for p in pieces:
                ready.append((p.doc_id, p.start, len(p), p.ids, p.doc_tokens, sequence, offset))
                offset += len(p)
            if len(ready) >= BATCH:
                yield table()
        words.clear()
        if ready:
            yield table()

    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    return docs.select(F.col("doc_id").cast("long"), text).mapInArrow(run, PIECES)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, source: str | None, tokenizer: Callable[[], str] = default_tokenizer) -> DataFrame:
    """Places of all pieces of ``documents`` in sequences of 4,096 tokens, with a checksum of their ids."""
    pieces = pack(documents(spark, source), tokenizer())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
