"""Secret scans: credential patterns, and strings in sensitive places that a primed compressor can't shorten.

The patterns find assigned credentials, access key ids and long hexadecimal
keys. Beside them, strings that follow a sensitive word are measured: a
zstandard dictionary of identifiers and the text around a string stand for what
is already known, and a string that adds nearly its own length in compressed
bytes is random, so it is reported as well.
"""

from __future__ import annotations

import builtins
import keyword
import re
import sys
from collections.abc import Iterator
from pydoc_data.topics import topics

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.common import documents

KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ASSIGN_WORDS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: What precedes a credential; then at most 40 characters and the string itself.
SENSITIVE = re.compile(
    r"(?:passw|secret|token|api.?key|credential|bearer|authorization|private|signature|session|cookie|access.?key)", re.ASCII | re.IGNORECASE
)
SENSITIVE_WORDS = (*ASSIGN_WORDS, "credential", "bearer", "authorization", "private", "signature", "session", "cookie", "access")
SHORTEST, REACH, AROUND = 16, 40, 200
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_.=-]{{{SHORTEST},}}")
SPANS = "doc_id long, spans array<struct<kind:string,start:int,end:int>>"


def known_identifiers() -> bytes:
    """A dictionary trained on the language's names and on words of its manual, joined as in names and as in prose.

    It holds letter frequencies too, so a name made of unknown words still gets
    shorter, while random strings don't.
    """
    import zstandard

    names = [*keyword.kwlist, *dir(builtins), *sorted(sys.stdlib_module_names)]
    words = re.findall(r"[A-Za-z]{3,}", " ".join(topics.values()))
    samples = [
        joint.join(parts[i : i + 6]).encode()
        for parts, joint in ((words, "_"), (words, " "), (names, "\n"))
        for i in range(0, len(parts), 6)
    ]
    trained = zstandard.train_dictionary(1 << 14, samples, k=200, d=8, level=3).as_bytes()
    return trained + "\n".join(["", *names]).encode()


class Novelty:
    """Compressed bytes that a string adds to the text around it."""

    def __init__(self, identifiers: bytes, level: int = 3):
        import zstandard

        # Known text before every string, as zstandard stores very short ones uncompressed.
        self._opening = identifiers[-64:]
        primed = zstandard.ZstdCompressionDict(identifiers, dict_type=zstandard.DICT_TYPE_AUTO)
        self._compress = zstandard.ZstdCompressor(
            level=level, dict_data=primed, write_content_size=False, write_checksum=False, write_dict_id=False
        ).compress

    def added(self, text: str, start: int, end: int) -> int:
        around = self._opening + (text[max(0, start - AROUND) : start] + text[end : end + AROUND]).encode("utf-8", "replace")
        own = text[start:end].encode("utf-8", "replace")
        return len(self._compress(around + own)) - len(self._compress(around))


def pattern_spans(text: str, lower: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every pattern match, kinds numbered as in ``KINDS``."""
    found = []
    if any(word in lower for word in ASSIGN_WORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    return found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)]


def novel_spans(
    text: str, lower: str, known: list[tuple[int, int, int]], novelty: Novelty, share: float
) -> list[tuple[int, int, int]]:
    """Strings after sensitive words that add ``share`` of their length or more."""
    if not any(word in lower for word in SENSITIVE_WORDS):
        return []
    found, past, measured = [], 0, set()
    for word in SENSITIVE.finditer(text):
        at, reach = max(past, word.end()), word.end() + REACH
        # A string that starts within reach has its first characters before the end of this search.
        while near := CANDIDATE.search(text, at, reach + SHORTEST):
            start, end = CANDIDATE.match(text, near.start()).span()
            at = end
            if start in measured or any(s < end and start < e for s, _, e in known):
                continue
            measured.add(start)
            if novelty.added(text, start, end) >= share * (end - start):
                found.append((start, 3, end))
                past = end
    return found


def find_secrets(docs: DataFrame, identifiers: bytes | None = None, share: float = 0.7) -> DataFrame:
    """Per document, the spans of secrets in code points, ends exclusive, by start and then kind.

    ``identifiers`` primes the compressor; strings that it explains are not
    novel. Missing and empty texts have no spans. Repeated rows are scanned
    each, and a missing ``doc_id`` stays missing.
    """
    names = known_identifiers() if identifiers is None else identifiers

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        novelty = Novelty(names)
        for batch in batches:
            rows = []
            for value in batch.column("text"):
                text = value.as_py()
                lower = text.lower()
                known = pattern_spans(text, lower)
                spans = sorted(known + novel_spans(text, lower, known, novelty, share))
                rows.append([{"kind": KINDS[k], "start": s, "end": e} for s, k, e in spans])
            kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, kinds)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, SPANS)


def document_secrets(spark: SparkSession, source: str | None) -> DataFrame:
    """Counts, spans and a digest of the pattern spans of secrets in all ``documents``."""
    found = find_secrets(documents(spark, source))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    patterns = F.filter("spans", lambda s: s["kind"] != "novel")
    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(joined(patterns).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
        count("novel"),
    )
