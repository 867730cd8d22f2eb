"""Draw the documents that look most like a target corpus, by importance resampling.

Features are the runs of up to ``max_run`` consecutive words, hashed into buckets.
A bucket's gain is the log of how much more often the target has it than the
corpus. A document's weight sums the gains of its features, and its score adds
Gumbel noise that its id fixes. Taking the highest scores then draws documents
without replacement, in proportion to the exponential of their weights.

The scores stay distributed. The score at the cutoff is found by weighted
median-of-medians selection: every partition gives the median of the scores still
in question, the median of those weighted by the partitions' sizes splits the
rest, and a guaranteed fraction falls away each time. Only the drawn documents are
sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlake.llm import terms
from freightlake.llm.tables import stored

BUCKETS = 10_000
SEED = 2024
#: Share of the documents with enough words that is drawn, and how many words are enough.
PERCENT, LEAST_WORDS = 10, 20

_WORDS = terms.letter_table(b"0123456789")
_LEAST, _MOST = -(1 << 63), (1 << 63) - 1


def _buckets(words: list[bytes], max_run: int, buckets: int) -> np.ndarray:
    """The bucket of every run of 1 to ``max_run`` words, repeats included."""
    runs = [np.fromiter(map(crc32, words), np.int64, len(words))]
    for size in range(2, max_run + 1):
        joined = map(b" ".join, zip(*(words[i:] for i in range(size))))
        runs.append(np.fromiter(map(crc32, joined), np.int64))
    return np.concatenate(runs) % buckets


def bucket_counts(texts: DataFrame, max_run: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket. A null text has none."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                seen += np.bincount(_buckets(terms.split(text.as_py(), _WORDS), max_run, buckets), minlength=buckets)
        filled = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(seen[filled])], names=["bucket", "n"])

    counts = np.zeros(buckets, dtype=np.int64)
    summed = (texts.select(F.col("text").cast("binary")).mapInArrow(rows, "bucket long, n long")
              .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())  # one row for each bucket
    counts[summed["bucket"].to_numpy()] = summed["n"].to_numpy()
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of the smoothed shares that target and corpus give each bucket, rounded down."""
    n = len(corpus)
    own, other = float(corpus.sum() + n), float(target.sum() + n)
    return np.array([math.floor(1000 * math.log((t + 1) * own / ((s + 1) * other))) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)],
                    dtype=np.int64)


def _noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by the seed and the id; a null id counts as an empty one."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def score(docs: DataFrame, gains: np.ndarray, max_run: int = 1, seed: int = SEED) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` of each row's whole ``text``."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = shared.value
        for batch in batches:
            found = []
            for text in batch.column(1):
                words = terms.split(text.as_py(), _WORDS)
                features = _buckets(words, max_run, len(gain))
                found.append((len(words), len(features), int(gain[features].sum())))
            columns = np.array(found, dtype=np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], names=["doc_id", "n_words", "n_features", "weight"])

    weighed = docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        rows, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_features long, weight long")
    return weighed.withColumn("score", F.col("weight") + _noise(F.col("doc_id"), seed))


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> int:
    order = np.argsort(values)
    return int(values[order][np.searchsorted(np.cumsum(weights[order]), weights.sum() / 2)])


def _split_at(pivot: int):
    """(side, median, n) of a partition's values below (-1), at (0) and above (1) the pivot."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[int, list[tuple[int, int]]] = {-1: [], 0: [], 1: []}
        for batch in batches:
            values = batch.column(0).to_numpy()
            for side, own in ((-1, values[values < pivot]), (0, values[values == pivot]), (1, values[values > pivot])):
                if len(own):
                    blocks[side].append((int(np.partition(own, len(own) // 2)[len(own) // 2]), len(own)))
        found = [(side, _weighted_median(*np.array(own).T), sum(n for _, n in own)) for side, own in blocks.items() if own]
        columns = np.array(found, dtype=np.int64).reshape(-1, 3).T
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["side", "median", "n"])

    return rows


def nth_smallest(values: DataFrame, n: int) -> tuple[int, int]:
    """The ``n``-th smallest of a column of longs, counted from 1, and its place among its equals.

    ``values`` has one column without nulls and more than ``n`` - 1 rows. It is
    read once for each halving, so it should be a stored table. Each reading sends
    at most three rows for each partition to the driver.
    """
    column = F.col(values.columns[0])
    low, pivot, high = None, _LEAST, None
    while True:
        rest = values if low is None else values.filter(column > low)
        rest = rest if high is None else rest.filter(column < high)
        sides = rest.mapInArrow(_split_at(pivot), "side long, median long, n long").toArrow()
        side, medians, sizes = (sides[name].to_numpy() for name in ("side", "median", "n"))
        below, equal = (int(sizes[side == s].sum()) for s in (-1, 0))
        if below < n <= below + equal:
            return pivot, n - below
        if n <= below:
            chosen, high = side == -1, pivot
        elif (side == 1).any():
            chosen, low, n = side == 1, pivot, n - below - equal
        else:
            raise ValueError("there are fewer values than n")
        pivot = _weighted_median(medians[chosen], sizes[chosen])


def draw(scored: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS) -> DataFrame:
    """Add ``rank``: 1 for the highest score drawn, counting up, and null for rows that aren't drawn.

    Drawn are ``percent`` of the rows with at least ``least_words`` words, rounded
    down. Of equal scores the smaller ``doc_id`` (an integer) goes first, null ids
    last; rows that repeat an id are drawn one by one.
    """
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "scores")
    keys = [-F.col("score"), F.coalesce(F.col("doc_id").cast("long"), F.lit(_MOST)), F.col("row")]
    enough = scored.filter(F.col("n_words") >= least_words)
    left = enough.count() * percent // 100
    if not left:
        return scored.drop("row").withColumn("rank", F.lit(None).cast("long"))

    above, tied = F.lit(False), F.lit(True)
    for key in keys:  # the cutoff score, then the cutoff id among its ties, then the row
        last, left = nth_smallest(enough.filter(tied).select(key.alias("key")), left)
        above, tied = above | (tied & (key < last)), tied & (key == last)
    drawn = (F.col("n_words") >= least_words) & (above | tied)

    # Places within the partitions of the sorted rows, from which ranks follow without one task seeing all.
    winners = stored(scored.filter(drawn).orderBy(*keys).withColumn("place", F.monotonically_increasing_id()), "drawn")
    part = F.shiftright("place", 33).alias("part")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = winners.groupBy(part).agg(F.count("*").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    ranked = (winners.withColumn("part", part).join(F.broadcast(starts), "part")  # one row for each partition
              .withColumn("rank", F.col("start") + F.col("place").bitwiseAND((1 << 33) - 1) + 1))
    names = [c for c in scored.columns if c != "row"]
    return ranked.select(*names, "rank").union(scored.filter(~drawn).select(*names, F.lit(None).cast("long")))


def resample(docs: DataFrame, target: DataFrame, max_run: int = 1, buckets: int = BUCKETS, seed: int = SEED,
             percent: int = PERCENT, least_words: int = LEAST_WORDS) -> DataFrame:
    """Score the ``text`` of each row of ``docs`` against the texts of ``target``, and rank those drawn.

    Returns ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and
    ``rank`` for each row. A word is a run of digits, letters a-z (capitals
    folded) and characters outside ASCII. A text that is null or has no word has
    a weight of 0. With an empty target all gains favour what the corpus lacks.
    """
    gains = bucket_gains(bucket_counts(docs, max_run, buckets), bucket_counts(target, max_run, buckets))
    return draw(score(docs, gains, max_run, seed), percent, least_words)
