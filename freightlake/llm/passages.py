"""Places in texts that may hold a version of a given short text.

Short texts, such as test items or notices, are looked up in a corpus by the
word runs that both have. They are taken in blocks of bounded size: each block
goes to all tasks, and the corpus is read once per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlake.llm import words as W

#: Short texts in a block, on average.
BLOCK_TEXTS = 20_000
#: Pairs of a run in a text and its place in a short text that are expanded at once, about.
PART_ROWS = 1 << 19

_SIEVE_BITS = np.uint64(20)


def blocks(items: DataFrame, id_column: str, size: int = BLOCK_TEXTS) -> Iterator[pa.Table]:
    """The (id, text) rows in blocks chosen by a hash; rows with a null text are left out."""
    items = items.select(F.col(id_column).alias("id"), F.col("text").cast("string").alias("text")).filter("text is not null")
    parts = max(1, -(-items.count() // size))
    for part in range(parts):
        yield items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).toArrow()


@dataclass
class Seeds:
    """Short texts as word hashes, and their runs of ``run`` words sorted by hash."""

    run: int
    words: list[np.ndarray]
    hashes: np.ndarray
    text: np.ndarray
    place: np.ndarray

    @classmethod
    def of(cls, texts: pa.ChunkedArray, run: int) -> Seeds:
        words, hashes, owner, place = [], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for chunk in W.chunks(texts):
            found = W.split(chunk, fold_case=True)
            at, own = W.windows(found, run)
            text = found.texts()[at]
            words += [found.hashes[a:b] for a, b in zip(found.bounds[:-1], found.bounds[1:], strict=True)]
            hashes.append(own)
            owner.append(text + chunk.first_row)
            place.append(at - found.bounds[text])
        hashes, owner, place = map(np.concatenate, (hashes, owner, place))
        order = np.argsort(hashes, kind="stable")
        return cls(run, words, hashes[order], owner[order], place[order])

    def sieve(self) -> np.ndarray:
        """Marks the leading bits that some run's hash has."""
        marks = np.zeros(1 << int(_SIEVE_BITS), dtype=bool)
        marks[self.hashes >> (np.uint64(64) - _SIEVE_BITS)] = True
        return marks

    def occurrences(self, words: W.Words, sieve: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First words of the runs that are seeds, and their hashes."""
        at, hashes = W.windows(words, self.run)
        likely = np.flatnonzero(sieve[hashes >> (np.uint64(64) - _SIEVE_BITS)])
        at, hashes = at[likely], hashes[likely]
        low = np.searchsorted(self.hashes, hashes)
        hit = self.hashes[np.minimum(low, len(self.hashes) - 1)] == hashes if len(self.hashes) else np.zeros(len(hashes), bool)
        return at[hit], hashes[hit]

    def frequencies(self, texts: DataFrame) -> np.ndarray:
        """How often each run occurs in the second column of ``texts``, in the order of ``hashes``.

        Each task counts into one array, so a run that is everywhere costs no more than any other.
        """
        nothing = np.zeros(0, np.int64)
        distinct = Seeds(self.run, [], np.unique(self.hashes), nothing, nothing)
        shared = texts.sparkSession.sparkContext.broadcast(distinct)

        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = shared.value
            sieve, counts = own.sieve(), np.zeros(len(own.hashes), np.int64)
            for batch in batches:
                for chunk in W.chunks(batch.column(1)):
                    _, hashes = own.occurrences(W.split(chunk, fold_case=True), sieve)
                    np.add.at(counts, np.searchsorted(own.hashes, hashes), 1)
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], names=["run", "n"])

        found = texts.mapInArrow(rows, "run long, n long").groupBy("run").agg(F.sum("n").alias("n")).toArrow()
        total = np.zeros(len(distinct.hashes), np.int64)
        total[found["run"].to_numpy()] = found["n"].to_numpy()
        return total[np.searchsorted(distinct.hashes, self.hashes)]

    def without_most_frequent(self, frequencies: np.ndarray, spare: np.ndarray) -> Seeds:
        """Leave out as many places of each short text as ``spare`` says, those of the most frequent runs first."""
        order = np.lexsort((self.place, -frequencies, self.text))
        text = self.text[order]
        rank = np.arange(len(order)) - np.searchsorted(text, text)
        kept = np.sort(order[rank >= spare[text]])
        return Seeds(self.run, self.words, self.hashes[kept], self.text[kept], self.place[kept])

    def places(self, words: W.Words, sieve: np.ndarray, gaps: float = 0.25) -> np.ndarray:
        """All of ``place_parts`` together."""
        return np.unique(np.concatenate([np.zeros((0, 4), np.int64), *self.place_parts(words, sieve, gaps)]), axis=0)

    def place_parts(self, words: W.Words, sieve: np.ndarray, gaps: float) -> Iterator[np.ndarray]:
        """Distinct (text, short text, first word, end) of the places to align, ends exclusive.

        They come in parts of bounded size, however many short texts have a run.

        A place reaches over all words that could take part if one of its runs
        stands where it does and up to ``gaps`` of the short text's length is
        inserted. So it is twice as long as the short text and the gaps.
        """
        at, hashes = self.occurrences(words, sieve)
        low, high = np.searchsorted(self.hashes, hashes), np.searchsorted(self.hashes, hashes, side="right")
        part = np.cumsum(high - low) // PART_ROWS
        lengths = np.array([len(w) for w in self.words], dtype=np.int64)
        for own in np.split(np.arange(len(at)), np.flatnonzero(np.diff(part)) + 1):
            if len(own):
                yield self._places(words, at[own], low[own], high[own] - low[own], lengths, gaps)

    def _places(self, words: W.Words, at: np.ndarray, low: np.ndarray, count: np.ndarray, lengths: np.ndarray, gaps: float) -> np.ndarray:
        seed = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
        at = np.repeat(at, count)
        owner, item = words.texts()[at], self.text[seed]
        length = lengths[item]
        start = (at - words.bounds[owner] - self.place[seed]) // length * length + words.bounds[owner]
        margin = (length * gaps).astype(np.int64) + 1
        rows = np.stack([owner, item, np.maximum(start - margin, words.bounds[owner]),
                         np.minimum(start + 2 * length + margin, words.bounds[owner + 1])], axis=1)
        return np.unique(rows, axis=0)
