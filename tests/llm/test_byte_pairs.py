"""Byte-level BPE against the tokenizer library that the vocabulary is made for."""

from __future__ import annotations

import hashlib
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortkit.llm import byte_pairs

LIBRARY_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    path = byte_pairs.default_ranks()
    if not os.path.isfile(path):
        pytest.skip("no vocabulary file")
    return byte_pairs.read_ranks(path)


@pytest.fixture(scope="module")
def library(ranks):
    tiktoken = pytest.importorskip("tiktoken")
    return tiktoken.Encoding("own", pat_str=LIBRARY_PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def encode(ranks, library):
    return byte_pairs.word_encoder(ranks)


@settings(max_examples=500, deadline=None)
@given(text=st.text(alphabet="aàbtheTHE's 're\t\n\r\x0b\x1c\x1f\x85\xa0 　​0129½٣.,!<|>中文字ß🙂́", max_size=40))
def test_words_are_encoded_on_their_own(encode, library, text):
    import regex

    words = regex.findall(byte_pairs.PATTERN, text)
    assert "".join(words) == text
    assert [i for w in words for i in encode(w)] == library.encode_ordinary(text)


def test_folded_words(spark, ranks, library):
    words = [" the", "'s", "é", " Übermäßig", "🙂🙂", "antidisestablishment", " xqzjvkw", "\n\n  ", "...", "a", "aaaaaaaaaaa"]
    table = spark.createDataFrame([(w,) for w in words], "word string")
    rows = table.select("word", byte_pairs.folded(F.col("word").cast("binary"), byte_pairs.rank_map(ranks)).alias("ids")).collect()
    assert {r.word: r.ids for r in rows} == {w: library.encode_ordinary(w) for w in words}


def test_documents_round_trip(odd_docs, no_docs, ranks, library):
    rows = odd_docs.select("doc_id", "text").collect()
    want = sorted(((r.doc_id, library.encode_ordinary(r.text or ""), (r.text or "").encode()) for r in rows), key=repr)
    decoded = byte_pairs.decode(byte_pairs.encode(odd_docs, ranks), ranks)
    assert sorted(((r.doc_id, r.ids, bytes(r.decoded)) for r in decoded.collect()), key=repr) == want
    assert byte_pairs.decode(byte_pairs.encode(no_docs, ranks), ranks).count() == 0


def test_document_tokens(spark, docs, corpus, library, scratch_dir):
    docs.write.parquet(f"{scratch_dir}/documents.parquet")

    def sha(data):
        return hashlib.sha256(data).hexdigest()

    want = set()
    for doc_id, text, *_ in corpus:
        ids = library.encode_ordinary(text or "")
        want.add((doc_id, len(ids), sha(" ".join(map(str, ids)).encode()), sha((text or "").encode())))
    assert {tuple(r) for r in byte_pairs.document_tokens(spark, scratch_dir).collect()} == want
