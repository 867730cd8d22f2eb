"""Benchmark items inside training documents, edited copies included.

Places in a document are aligned with an item word by word (Smith-Waterman). The
score is the matches less the mismatches and gaps, as a share of the item's
words. Seeds are the rarer pairs of adjacent words of an item. Each edit costs a
point and parts at most one pair, so a copy that scores s words still has s - 1 of
the item's pairs. All but the s - 2 most frequent in the corpus are therefore
enough to point to each copy, however it was edited. Most places that seeds point
to share little else with the item; a bound on the score, which costs far less
than an alignment, rules these out.

Words are runs of bytes outside ASCII white space, with A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlake.llm import words as W
from freightlake.llm.passages import Seeds, blocks

SEED_WORDS = 2
#: Least score of a copy.
LEAST_SCORE = 0.4
#: Least score of a copy in words; less can't be told from chance.
LEAST_WORDS = 3
#: Alignments computed side by side.
TOGETHER = 256
#: Words of places whose scores are bounded at once, on average.
BOUND_WORDS = 1 << 18

_MARK_BITS = np.uint64(24)


def align(items: list[np.ndarray], passages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment of each item with its passage: score in words, and the passage word it ends before."""
    height, width = max(map(len, items)), max(map(len, passages))
    down, across = np.zeros((len(items), height), np.uint64), np.zeros((len(items), width), np.uint64)
    real = np.zeros((len(items), width), dtype=bool)
    for k, (item, passage) in enumerate(zip(items, passages, strict=True)):
        down[k, : len(item)], across[k, : len(passage)], real[k, : len(passage)] = item, passage, True
    lengths = np.array([len(item) for item in items])
    columns = np.arange(1, width + 1, dtype=np.int32)
    row = np.zeros((len(items), width + 1), dtype=np.int32)
    best, end = np.zeros(len(items), dtype=np.int32), np.zeros(len(items), dtype=np.int64)
    for i in range(height):
        same = (across == down[:, i: i + 1]) & real & (i < lengths)[:, None]
        new = np.maximum(np.maximum(row[:, :-1] + np.where(same, 1, -1), row[:, 1:] - 1), 0)
        row[:, 1:] = np.maximum.accumulate(new + columns, axis=1) - columns  # gaps along the passage
        top = row[:, 1:].argmax(axis=1)
        value = row[np.arange(len(items)), top + 1]
        end = np.where(value > best, top + 1, end)
        best = np.maximum(best, value)
    return best, end


class _Vocabulary:
    """Which words each item has; a few words seem to be in items that don't have them."""

    def __init__(self, items: list[np.ndarray]):
        self.lengths = np.array([len(item) for item in items])
        self.codes = W.mix(np.arange(1, len(items) + 1, dtype=np.uint64))
        self.marks = np.zeros(1 << int(_MARK_BITS), dtype=bool)
        for code, item in zip(self.codes, items, strict=True):
            self.marks[self._slot(item, code)] = True

    @staticmethod
    def _slot(words: np.ndarray, code: np.ndarray) -> np.ndarray:
        return (words ^ code) >> (np.uint64(64) - _MARK_BITS)

    def bound(self, hashes: np.ndarray, places: np.ndarray) -> np.ndarray:
        """For each place a score in words that its alignment can't exceed.

        Each passage word inside an alignment adds one if it is matched and takes
        one away if not. So the bound is the best run of words in which those
        that the item has count 1 and the others -1.
        """
        lengths = places[:, 3] - places[:, 2]
        first = np.cumsum(lengths) - lengths
        row = np.repeat(np.arange(len(places)), lengths)
        at = np.arange(len(row)) + (places[:, 2] - first)[row]
        step = np.where(self.marks[self._slot(hashes[at], self.codes[places[:, 1]][row])], 1, -1)
        after = np.cumsum(step) - row * (2 * lengths.max() + 1)  # lower in each place than in all before it
        return np.maximum.reduceat(after - np.minimum.accumulate(after - step), first)

    def likely(self, hashes: np.ndarray, places: np.ndarray, least: float) -> np.ndarray:
        """The places that may hold a copy."""
        if not len(places):
            return places
        group = np.cumsum(places[:, 3] - places[:, 2]) // BOUND_WORDS
        bound = np.concatenate([self.bound(hashes, part) for part in np.split(places, np.flatnonzero(np.diff(group)) + 1)])
        return places[(bound >= LEAST_WORDS) & (bound / self.lengths[places[:, 1]] >= least)]


def _rare(seeds: Seeds, texts: DataFrame, least: float) -> Seeds:
    """The seeds without those that each copy can spare."""
    lengths = np.array([len(item) for item in seeds.words], dtype=np.int64)
    score = np.ceil(least * lengths).astype(np.int64)
    score -= (score - 1) / np.maximum(lengths, 1) >= least  # the product may be rounded up
    return seeds.without_most_frequent(seeds.frequencies(texts), np.maximum(score, LEAST_WORDS) - SEED_WORDS)


def _search(seeds, least: float):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = seeds.value
        sieve, vocabulary = own.sieve(), _Vocabulary(own.words)
        for batch in batches:
            for texts in W.chunks(batch.column(1)):
                words = W.split(texts, fold_case=True)
                parts = [vocabulary.likely(words.hashes, part, least) for part in own.place_parts(words, sieve, gaps=1 - least)]
                places = np.unique(np.concatenate([np.zeros((0, 4), np.int64), *parts]), axis=0)
                found: dict[tuple[int, int], tuple[float, int]] = {}
                for k in range(0, len(places), TOGETHER):
                    part = places[k: k + TOGETHER]
                    items = [own.words[i] for i in part[:, 1]]
                    scores, ends = align(items, [words.hashes[a:b] for a, b in part[:, 2:]])
                    for (text, item, start, _), score, end in zip(part.tolist(), scores.tolist(), ends.tolist(), strict=True):
                        result = (score / len(own.words[item]), -(start + end - int(words.bounds[text])))
                        if score >= LEAST_WORDS and result[0] >= least and result > found.get((text, item), (0.0, 0)):
                            found[text, item] = result
                ids = batch.column(0).take(pa.array([texts.first_row + text for text, _ in found], pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array([item for _, item in found], pa.int32()), pa.array([s for s, _ in found.values()], pa.float64()),
                     pa.array([-e for _, e in found.values()], pa.int64())], names=["doc_id", "item", "score", "end_word"])

    return rows


def find_copies(docs: DataFrame, items: DataFrame, least: float = LEAST_SCORE) -> DataFrame:
    """The benchmark items that each document holds.

    Takes ``doc_id`` and ``text`` of documents, and ``item_id`` and ``text`` of
    items. Returns ``doc_id``, ``item_id``, ``score`` (1 for a literal copy) and
    ``end_word``, the number of words up to the end of the best copy (the
    first of equals), for each pair that scores ``least`` or more and three
    words at least. So items of fewer than three words find nothing. Null texts
    hold nothing. Repeated rows have results of their own.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    result = None
    for block in blocks(items, "item_id"):
        seeds = _rare(Seeds.of(block["text"], SEED_WORDS), texts, least)
        names = spark.createDataFrame(pa.table({"item": pa.array(range(len(block)), pa.int32()), "item_id": block["id"]}))
        pairs = (texts.mapInArrow(_search(spark.sparkContext.broadcast(seeds), least),
                                  f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item int, score double, end_word long")
                 .join(F.broadcast(names), "item").select("doc_id", "item_id", "score", "end_word"))
        result = pairs if result is None else result.union(pairs)
    return result
