"""License scans: texts compared with licence notices, headers and full texts by the Dice coefficient of word pairs.

Windows as long as each template slide over the whole text, so a licence is found
within a line as well as across lines. Running sums of the pairs that a template
has rule out nearly all windows; only the others are compared exactly.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from importlib.resources import files
from itertools import repeat
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.common import SLICE_BYTES, documents

#: Customary notices by which a text names its licence.
NOTICES = {
    "MIT": "Released under the MIT License.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-NC-ND-4.0": "Licensed under CC BY-NC-ND 4.0.",
}
GNU_HEADER = """{0} is free software{1} you can redistribute it and/or modify it under the terms of the GNU {2} as
published by the Free Software Foundation, either version {3} of the License, or (at your option) any later version.
{0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {2} for more details."""
CC_NOTICE = "This work is licensed under a Creative Commons {} 4.0 International License."
#: Standard headers of source files, and other wordings of notices.
HEADERS = {
    "MIT": ["Licensed under the MIT License."],
    "Apache-2.0": [
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
        required by applicable law or agreed to in writing, software distributed under the License is distributed on an
        "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
        specific language governing permissions and limitations under the License."""
    ],
    "GPL-2.0": [GNU_HEADER.format("This program", ";", "General Public License", "2")],
    "GPL-3.0": [GNU_HEADER.format("This program", ":", "General Public License", "3")],
    "LGPL-2.1": [
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        GNU_HEADER.format("This library", ";", "Lesser General Public License", "2.1"),
    ],
    "LGPL-3.0": [GNU_HEADER.format("This library", ":", "Lesser General Public License", "3")],
    "AGPL-3.0": [GNU_HEADER.format("This program", ":", "Affero General Public License", "3")],
    "MPL-2.0": [
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""
    ],
    "CC-BY-4.0": [CC_NOTICE.format("Attribution")],
    "CC-BY-SA-4.0": [CC_NOTICE.format("Attribution-ShareAlike")],
    "CC-BY-NC-4.0": [CC_NOTICE.format("Attribution-NonCommercial")],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0.", CC_NOTICE.format("Attribution-NoDerivatives")],
    "CC-BY-NC-SA-4.0": ["Licensed under CC BY-NC-SA 4.0.", CC_NOTICE.format("Attribution-NonCommercial-ShareAlike")],
    "CC-BY-NC-ND-4.0": [CC_NOTICE.format("Attribution-NonCommercial-NoDerivatives")],
}
WORD = re.compile(r"[a-z0-9]+")
FOUND = "doc_id long, licence string, dice double, start int, end int"


def normalised(text: str) -> str:
    """The text in lower case with ``licence`` spelt ``license``, each character in its place."""
    lower = text.lower()
    if len(lower) != len(text):
        lower = "".join(c.lower()[0] for c in text)
    return lower.replace("licence", "license")


def word_pairs(text: str) -> Counter:
    """Word bigrams of the normalised text: lower case, letters and digits, ``licence`` spelt ``license``."""
    words = WORD.findall(normalised(text))
    return Counter(zip(["", *words], [*words, ""]))


def dice(a: Counter, b: Counter) -> float:
    return 2 * (a & b).total() / (a.total() + b.total())


def standard_templates() -> list[tuple[str, str]]:
    """Every licence's name with its notices, SPDX tag, source file header and full text."""
    full = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in files(__package__).joinpath("licence_texts").iterdir()}
    tags = [(name, f"SPDX-License-Identifier: {name}") for name in sorted({*full, *NOTICES, *HEADERS})]
    headers = [(name, text) for name, texts in HEADERS.items() for text in texts]
    return [*NOTICES.items(), *headers, *tags, *sorted(full.items())]


class Notices:
    """Templates with their word pairs; texts whose size rules a template out are never compared with it."""

    def __init__(self, templates: Mapping[str, str] | Sequence[tuple[str, str]], least: float):
        templates = templates.items() if isinstance(templates, Mapping) else templates
        self._pairs = [(name, word_pairs(text)) for name, text in templates]
        self._least = least
        sizes = [p.total() for _, p in self._pairs]
        self._few, self._many = min(sizes) * least / (2 - least), max(sizes) * (2 - least) / least

    def best(self, text: str) -> tuple[float, str] | None:
        pairs = word_pairs(text)
        size = pairs.total()
        if not self._few <= size <= self._many:
            return None
        ratio = self._least / (2 - self._least)
        near = [(dice(pairs, p), name) for name, p in self._pairs if ratio <= size / p.total() <= 1 / ratio]
        return max((x for x in near if x[0] >= self._least), default=None)


class Scanner(Notices):
    """Finds templates anywhere in texts."""

    def __init__(self, templates: Mapping[str, str] | Sequence[tuple[str, str]], least: float):
        super().__init__(templates, least)
        self._ids = {"": 0}
        for _, pairs in self._pairs:
            for word, _ in pairs:
                self._ids.setdefault(word, len(self._ids))
        coded = [{self._code(*pair): n for pair, n in pairs.items()} for _, pairs in self._pairs]
        self._codes = np.array(sorted({c for pairs in coded for c in pairs}))
        place = {c: i for i, c in enumerate(self._codes.tolist())}
        self._counts = [{place[c]: n for c, n in pairs.items()} for pairs in coded]
        self._has = np.zeros((len(coded), len(place) + 1), np.int8)
        for row, counts in zip(self._has, self._counts):
            row[list(counts)] = 1
        self._ends = [
            (next(b for a, b in pairs if a == ""), next(a for a, b in pairs if b == "")) for _, pairs in self._pairs
        ]

    def _code(self, a: str, b: str) -> int:
        return (self._ids[a] << 24) | self._ids[b]

    def scan(self, texts: Sequence[str]) -> Iterator[list[tuple[str, float, int, int]]]:
        """Of each text the licences found: name, Dice coefficient and span, none overlapping another."""
        normal = [normalised(t) for t in texts]
        words, borders = [""], [0]
        for text in normal:
            words += WORD.findall(text)
            borders.append(len(words))
            words.append("")
        ids = np.array(list(map(self._ids.get, words, repeat(-1))))
        codes = (ids[:-1] << 24) | ids[1:]
        pairs = np.searchsorted(self._codes, codes)
        pairs[self._codes[np.minimum(pairs, len(self._codes) - 1)] != codes] = len(self._codes)
        borders = np.array(borders)
        windows: list[list] = [[] for _ in texts]
        passages_too = np.zeros(len(texts) + 1, bool)
        for t, (name, template) in enumerate(self._pairs):
            size = template.total()
            sums = np.zeros(len(pairs) + 1, np.int32)
            np.cumsum(self._has[t][pairs], out=sums[1:])
            # A passage of another length can be as similar; it has this many of the pairs, two at its ends aside.
            fewest = ceil(size * self._least / (2 - self._least) - 1e-9) - 2
            if sums[-1] < fewest:
                continue
            longest = min(int(size * (2 - self._least) / self._least) + 1, len(pairs))
            some = np.flatnonzero(sums[longest:] - sums[:-longest] >= fewest)
            if not len(some):
                continue
            near = np.zeros(len(borders) + 1, np.int32)
            np.add.at(near, np.searchsorted(borders, some, "right") - 1, 1)
            np.add.at(near, np.searchsorted(borders, some + longest, "left"), -1)
            passages_too |= np.cumsum(near)[: len(texts) + 1] > 0
            inner = size - 2
            if not 0 <= inner < len(pairs):
                continue
            starts = np.flatnonzero(sums[inner:] - sums[: len(sums) - inner] >= self._least * size - 2 - 1e-9)
            starts = starts[starts < len(pairs)]
            text = np.searchsorted(borders, starts, "right") - 1
            inside = (starts > borders[text]) & (starts + inner < borders[np.minimum(text + 1, len(texts))])
            starts, text = starts[inside], text[inside]
            for run in np.split(np.arange(len(starts)), np.flatnonzero(np.diff(starts) > 1) + 1):
                if len(run):
                    first, last = int(starts[run[0]]), int(starts[run[-1]])
                    at = int(text[run[0]])
                    for start, share in self._compare(t, words, pairs, first, last):
                        begin = start - int(borders[at]) - 1
                        windows[at].append((name, share, size, begin, begin + inner))
        for k, text in enumerate(normal):
            found = []
            if windows[k]:
                spans = [m.span() for m in WORD.finditer(text)]
                found += [(3 * d * n - 2 * n, spans[b][1] - spans[a][0], name, d, spans[a][0], spans[b][1]) for name, d, n, a, b in windows[k]]
            if passages_too[k]:
                for start, end in passages(texts[k]):
                    if best := self.best(text[start:end]):
                        n = word_pairs(text[start:end]).total()
                        found.append((3 * best[0] * n - 2 * n, end - start, best[1], best[0], start, end))
            yield apart(found)

    def _compare(self, t: int, words: Sequence[str], pairs: np.ndarray, first: int, last: int) -> Iterator[tuple[int, float]]:
        """Similar windows among those that start from ``first`` to ``last``, and their Dice coefficients."""
        size = self._pairs[t][1].total()
        opening, closing = self._ends[t]
        wanted, have, shared = self._counts[t], Counter(), 0
        row = pairs[first : last + size - 1].tolist()
        for i, pair in enumerate(row):
            start = i - (size - 2)
            if start >= 0:
                total = shared + (words[first + start] == opening) + (words[first + i] == closing)
                if total >= self._least * size:
                    yield first + start, total / size
                old = row[start]
                if old in wanted:
                    shared -= have[old] <= wanted[old]
                    have[old] -= 1
            if pair in wanted:
                have[pair] += 1
                shared += have[pair] <= wanted[pair]


def apart(found: list[tuple]) -> list[tuple[str, float, int, int]]:
    """Of overlapping finds the one that explains most words."""
    kept: list[tuple[str, float, int, int]] = []
    for *_, name, share, start, end in sorted(found, reverse=True):
        if all(end <= a or b <= start for *_, a, b in kept):
            kept.append((name, share, start, end))
    return sorted(kept, key=lambda x: x[2])


def passages(text: str) -> Iterator[tuple[int, int]]:
    """Spans of the lines of a text, of its paragraphs of several lines, and of the whole."""
    seen = set()
    for pattern in (r"[^\n]+", r"[^\n]+(?:\n[^\n]+)*", r"(?s).+"):
        for m in re.finditer(pattern, text):
            if m.span() not in seen:
                seen.add(m.span())
                yield m.span()


def find_licences(
    docs: DataFrame, templates: Mapping[str, str] | Sequence[tuple[str, str]] | None = None, least: float = 0.8
) -> DataFrame:
    """Passages that state a licence: document, licence, Dice coefficient and span in code points.

    ``templates`` names licences and their wordings, by default the standard ones.
    A stretch of as many words as a template, a line, a paragraph or a whole text
    counts when it shares ``least`` or more of its word pairs with a template. Of
    overlapping ones the one that explains most words is reported. Missing and
    empty texts yield nothing, repeated rows are reported each, and a missing
    ``doc_id`` stays missing.
    """
    wanted = standard_templates() if templates is None else templates

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(wanted, least)
        for batch in batches:
            rows, ids, texts, size = [], [], [], 0
            for doc_id, value in zip([*batch.column("doc_id").to_pylist(), None], [*batch.column("text"), None]):
                if value is None or size > SLICE_BYTES:
                    rows += [(i, *found) for i, finds in zip(ids, scanner.scan(texts)) for found in finds]
                    ids, texts, size = [], [], 0
                if value is not None:
                    ids.append(doc_id)
                    texts.append(value.as_py())
                    size += len(texts[-1])
            columns = zip(*rows) if rows else [[]] * 5
            types = (pa.int64(), pa.string(), pa.float64(), pa.int32(), pa.int32())
            arrays = [pa.array(c, t) for c, t in zip(columns, types)]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "licence", "dice", "start", "end"])

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, FOUND)


def document_licences(spark: SparkSession, source: str | None) -> DataFrame:
    """Licence notices and texts in all ``documents``."""
    return find_licences(documents(spark, source))
