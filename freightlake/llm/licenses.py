"""License notices in texts, found by patience alignment.

Short notices, file headers and whole license texts are known, and SPDX tags are
read. Places that share a run of words with a notice are aligned with it: words
that occur once in both are anchors, the longest run of anchors in the same
order stays, and the gaps between them are aligned in the same way. Coverage is
the share of the notice's words that find a partner, so reflowed, shortened and
slightly edited notices count. Numbers in a notice must be there, as they tell
versions apart. Where notices of several licenses fit the same words, the one with
the most matched words less missing ones counts.

Words are runs of bytes outside ASCII white space, with A-Z lower-cased. They are
compared without the ASCII punctuation around them.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlake.llm import words as W
from freightlake.llm.passages import Seeds

#: Usual short notices by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}
_GNU_HEADER = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by "
               "the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
#: Other usual wordings and file headers.
WORDINGS = [
    ("AGPL-3.0", _GNU_HEADER.format("Affero General Public License", "3")),
    ("Apache-2.0", "under the Apache License, Version 2.0"),
    ("Apache-2.0", "under the Apache 2.0 License"),
    ("CC-BY-4.0", "under CC BY 4.0"),
    ("CC-BY-4.0", "under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-SA-4.0", "under CC BY-SA 4.0"),
    ("GPL-2.0", _GNU_HEADER.format("General Public License", "2")),
    ("GPL-2.0", "under the GNU General Public License, version 2"),
    ("GPL-3.0", _GNU_HEADER.format("General Public License", "3")),
    ("GPL-3.0", "under the GNU General Public License, version 3"),
    ("LGPL-2.1", _GNU_HEADER.format("Lesser General Public License", "2.1")),
    ("LGPL-3.0", _GNU_HEADER.format("Lesser General Public License", "3")),
    ("MIT", "under the MIT License"),
    ("MIT", "or the MIT License"),
]
#: Least share of a notice's words.
LEAST_COVERAGE = 0.85
#: Notices of more words are looked up by runs of four words, others by pairs.
SHORT_WORDS = 16
#: Texts of more words are whole licenses, whose numbers may differ.
NOTICE_WORDS = 60

_INNER = np.ones(256, dtype=bool)
_INNER[list(string.punctuation.encode())] = False

_TAG = re.compile(rb"SPDX-License-Identifier:", re.IGNORECASE)
_ID = rb"[a-z0-9][a-z0-9.+-]*"
_EXPRESSION = re.compile(rb"[ \t(]*(" + _ID + rb"(?:[ \t)]+(?:and|or|with)[ \t(]+" + _ID + rb")*)", re.IGNORECASE)
_TERM = re.compile(rb"(with[ \t(]+)?(" + _ID + rb")", re.IGNORECASE)


def standard_notices() -> list[tuple[str, str]]:
    """SPDX identifier and text of all known notices, whole license texts included."""
    files = resources.files("freightlake.llm").joinpath("license_texts").iterdir()
    whole = sorted((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in files if f.name.endswith(".txt"))
    return [*NOTICES.items(), *WORDINGS, *whole]


def matches(a: list, b: list) -> list[tuple[int, int]]:
    """Index pairs of equal elements in the same order, by patience alignment."""
    pairs, gaps = [], [(0, len(a), 0, len(b))]
    while gaps:
        low_a, high_a, low_b, high_b = gaps.pop()
        while low_a < high_a and low_b < high_b and a[low_a] == b[low_b]:
            pairs.append((low_a, low_b))
            low_a, low_b = low_a + 1, low_b + 1
        while low_a < high_a and low_b < high_b and a[high_a - 1] == b[high_b - 1]:
            high_a, high_b = high_a - 1, high_b - 1
            pairs.append((high_a, high_b))
        count_a, count_b = Counter(a[low_a:high_a]), Counter(b[low_b:high_b])
        place = {b[j]: j for j in range(low_b, high_b) if count_b[b[j]] == 1}
        piles: list[tuple[int, int]] = []  # the top card of each pile
        below: dict[tuple[int, int], tuple[int, int] | None] = {}
        for i in range(low_a, high_a):
            if count_a[a[i]] == 1 and (j := place.get(a[i])) is not None:
                pile = bisect_left(piles, j, key=lambda card: card[1])
                below[i, j] = piles[pile - 1] if pile else None
                piles[pile: pile + 1] = [(i, j)]
        anchor, end = piles[-1] if piles else None, (high_a, high_b)
        while anchor is not None:
            pairs.append(anchor)
            gaps.append((anchor[0] + 1, end[0], anchor[1] + 1, end[1]))
            end, anchor = anchor, below[anchor]
        if piles:
            gaps.append((low_a, end[0], low_b, end[1]))
    return sorted(pairs)


def _bare(texts: W.Texts, words: W.Words) -> tuple[W.Words, np.ndarray]:
    """The words without punctuation around them, and their places among all; words of punctuation only are left out."""
    inner = np.flatnonzero(_INNER[texts.data])
    before = np.concatenate([[0], np.cumsum(_INNER[texts.data])])
    first, last = before[words.starts], before[words.ends]
    kept = np.flatnonzero(first < last)
    starts, ends = inner[first[kept]], inner[last[kept] - 1] + 1
    return W.Words(starts, ends, W.hash_spans(texts, starts, ends, fold_case=True), np.searchsorted(kept, words.bounds)), kept


def _tags(texts: W.Texts, words: W.Words, names: dict[str, str]) -> Iterator[tuple[int, str, int, int]]:
    """Text, license, first and last word of the licenses in SPDX tags."""
    data = texts.data.tobytes()
    for tag in _TAG.finditer(data):
        text = int(np.searchsorted(texts.offsets, tag.start(), side="right")) - 1
        expression = _EXPRESSION.match(data, tag.end(), max(tag.end(), int(texts.offsets[text + 1])))
        for term in _TERM.finditer(data, *expression.span(1)) if expression else ():
            name = re.sub(r"(-only|-or-later|\+)$", "", term[2].decode().rstrip(".-"))
            if not term[1] and name.lower() not in ("and", "or"):
                first, last = np.searchsorted(words.starts, [tag.start(), term.start(2)], side="right") - 1 - words.bounds[text]
                yield text, names.get(name.lower(), name), int(first), int(last)


def find_notices(docs: DataFrame, notices: Sequence[tuple[str, str]] | None = None, least: float = LEAST_COVERAGE) -> DataFrame:
    """``doc_id``, ``license``, ``coverage``, ``first_word`` and ``last_word`` for each license that a text names or holds.

    The best notice of each license counts, the first of equals; words are counted
    from 0. ``notices`` has licenses and texts of two words or more, the standard
    ones by default. An SPDX tag counts for licenses without another notice. A
    null text has none, and repeated rows have results of their own.
    """
    bare = [(name, [w for word in text.split() if (w := word.strip(string.punctuation))])
            for name, text in (standard_notices() if notices is None else notices)]
    groups = []
    for run, group in ((2, [n for n in bare if len(n[1]) <= SHORT_WORDS]), (4, [n for n in bare if len(n[1]) > SHORT_WORDS])):
        numbers = [{i for i, w in enumerate(text) if len(text) <= NOTICE_WORDS and any(c.isdigit() for c in w)} for _, text in group]
        seeds = Seeds.of(pa.chunked_array([pa.array([" ".join(text) for _, text in group], pa.string())]), run)
        groups.append(([name for name, _ in group], numbers, seeds))
    shared = docs.sparkSession.sparkContext.broadcast(groups)
    names = {name.lower(): name for name, _ in bare}

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [(*group, group[2].sieve(), [words.tolist() for words in group[2].words]) for group in shared.value]
        for batch in batches:
            for texts in W.chunks(batch.column(1)):
                every = W.split(texts, fold_case=True)
                words, kept = _bare(texts, every)
                fits = []
                for licenses, numbers, seeds, sieve, templates in known:
                    for text, notice, start, end in seeds.places(words, sieve).tolist():
                        template = templates[notice]
                        if end - start < least * len(template):
                            continue
                        passage = words.hashes[start:end].tolist()
                        present = set(passage)
                        if sum(word in present for word in template) < least * len(template):
                            continue
                        pairs = matches(template, passage)
                        if len(pairs) / len(template) >= least and numbers[notice] <= {i for i, _ in pairs}:
                            fits.append((text, len(template) - 2 * len(pairs), start + pairs[0][1], licenses[notice],
                                         len(pairs) / len(template), [start + j for _, j in pairs]))
                found: dict[tuple[int, str], tuple[float, int, int]] = {}
                taken: dict[int, str] = {}
                for text, _, _, name, coverage, own in sorted(fits):
                    if 2 * sum(taken.get(word, name) != name for word in own) <= len(own):
                        taken |= {word: name for word in own if word not in taken}
                        first, last = (kept[[own[0], own[-1]]] - every.bounds[text]).tolist()
                        found.setdefault((text, name), (coverage, first, last))
                for text, name, first, last in _tags(texts, every, names):
                    found.setdefault((text, name), (1.0, first, last))
                ids = batch.column(0).take(pa.array([texts.first_row + text for text, _ in found], pa.int64()))
                coverage, first, last = zip(*found.values(), strict=True) if found else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array([name for _, name in found], pa.string()), pa.array(coverage, pa.float64()),
                     pa.array(first, pa.int64()), pa.array(last, pa.int64())], names=["doc_id", "license", "coverage", "first_word", "last_word"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", F.col("text").cast("string").alias("text"))
            .mapInArrow(rows, f"doc_id {id_type}, license string, coverage double, first_word long, last_word long"))
