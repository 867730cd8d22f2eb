"""Removal of word passages that already occur earlier in the corpus.

A window is ``window`` consecutive words of one document. Every word covered by
a window whose word sequence also starts earlier (in a document with a smaller
id, or further up in the same one) is removed.

The search doubles the length of its candidates. Half-length windows are looked
up first, and only around those that repeat are windows of twice that length
looked up. At the half length it is enough to look up one anchor per full
window, the half-length window with the smallest hash in it: equal full windows
have equal anchors. That is about one row for every six words. Each task settles
the repeats among its own documents, a million rows at a time. So a passage that
many documents share reaches the shuffle about once per task, as the key of an
aggregation would, and no task has to take in a row for each of them.

Rows with a null or empty text have no words. ``doc_id`` identifies a document:
rows that repeat an id must repeat its text, and are not held against each
other. Rows with a null id stay whole, and nothing is removed on their account.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightlake.llm import words as W

#: Window of the usual rule: passages of 20 words.
WINDOW_WORDS = 20

#: Windows of one task whose repeats are settled together.
SETTLED_ROWS = 1 << 20

_POSITION_BITS = np.uint64(24)


def _anchors(words: W.Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First word of every window, and of the half-length window that anchors it."""
    half = window // 2
    at, hashes = W.windows(words, half)
    bits = max(_POSITION_BITS, np.uint64(len(words.hashes).bit_length()))
    lowest = np.full(len(words.hashes), np.iinfo(np.uint64).max, dtype=np.uint64)
    lowest[at] = (hashes >> bits << bits) | at.astype(np.uint64)
    span, reach = window - half + 1, 1
    while reach < span:  # lowest[i] covers `reach` half windows from i on
        step = min(reach, span - reach)
        lowest[:-step] = np.minimum(lowest[:-step], lowest[step:])
        reach += step
    last = np.repeat(words.bounds[1:], words.counts())
    full = np.flatnonzero(np.arange(len(last)) + window <= last)
    return full, (lowest[full] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def _by_order(hashes: np.ndarray, ids: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the earliest (id, position) of each hash, and of all that come later."""
    order = np.lexsort((at, ids, hashes))
    fresh = np.ones(len(order), dtype=bool)
    fresh[1:] = hashes[order][1:] != hashes[order][:-1]
    first = order[fresh]
    earliest = np.repeat(first, np.diff(np.flatnonzero(np.append(fresh, True))))
    later = (ids[order] != ids[earliest]) | (at[order] != at[earliest])
    return first, np.sort(order[later])


def _ids(column: pa.Array) -> np.ndarray:
    return column.cast(pa.int64()).fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)


def _gathered(parts: Iterator[tuple[np.ndarray, ...]]) -> Iterator[tuple[np.ndarray, ...]]:
    """Join consecutive parts until they have ``SETTLED_ROWS`` rows."""
    held, rows = [], 0
    for part in parts:
        held.append(part)
        rows += len(part[0])
        if rows >= SETTLED_ROWS:
            yield tuple(np.concatenate(columns) for columns in zip(*held, strict=True))
            held, rows = [], 0
    if held:
        yield tuple(np.concatenate(columns) for columns in zip(*held, strict=True))


def _half_windows(window: int):
    """(key, id, place): the anchors of the texts; ``place`` is twice the position, plus 1 if the anchor repeats.

    Anchors that repeat among those gathered are settled. One of them stands for
    all under the common key; the rest get keys of their own, which spreads them.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            ids = _ids(batch.column(0))
            for texts in W.chunks(batch.column(1)):
                words = W.split(texts)
                _, anchors = _anchors(words, window)
                anchors = anchors[np.diff(anchors, prepend=-1) != 0]
                at, hashes = W.windows(words, window // 2)
                owner = words.texts()[anchors]
                yield hashes[np.searchsorted(at, anchors)], ids[texts.first_row + owner], anchors - words.bounds[owner]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, owner, position in _gathered(found(batches)):
            _, inverse, copies = np.unique(hashes, return_inverse=True, return_counts=True)
            repeats = copies[inverse] > 1
            apart = np.flatnonzero(repeats)
            apart = np.delete(apart, _by_order(hashes[apart], owner[apart], position[apart])[0])
            hashes[apart] = W.mix(hashes[apart] + W.mix(owner[apart].view(np.uint64) + W.mix(position[apart].view(np.uint64))))
            yield pa.RecordBatch.from_arrays([pa.array(W.signed(hashes)), pa.array(owner), pa.array(position * 2 + repeats)], names=["key", "id", "place"])

    return rows


def _full_windows(window: int):
    """(key, id, range): windows around repeated anchors. ``range`` has the first word in its upper 32 bits.

    Windows that start earlier among those gathered are settled and travel as
    ranges under keys of their own, with the number of windows in the lower bits;
    the others have one row each, keyed by their hash, and 0 there.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            batch = batch.filter(batch.column(2).is_valid())
            ids = _ids(batch.column(0))
            for texts in W.chunks(batch.column(1)):
                words = W.split(texts)
                kept = batch.column(2).slice(texts.first_row, len(texts))
                alive = np.zeros(len(words.hashes) + 1, dtype=bool)
                alive[kept.flatten().to_numpy() + np.repeat(words.bounds[:-1], kept.value_lengths().to_numpy())] = True
                full, anchors = _anchors(words, window)
                at, hashes = W.windows(words, window)
                chosen = alive[anchors]
                at = at[chosen]
                owner = words.texts()[at]
                yield hashes[chosen], ids[texts.first_row + owner], at - words.bounds[owner]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, owner, position in _gathered(found(batches)):
            first, later = _by_order(hashes, owner, position)
            open_rows = [hashes[first], owner[first], position[first], np.zeros(len(first), dtype=np.int64)]
            late, late_owner = position[later], owner[later]
            heads = np.flatnonzero((np.diff(late, prepend=-2) != 1) | (np.diff(late_owner, prepend=0) != 0))
            tails = np.append(heads[1:], len(late))[: len(heads)] - 1
            keys = W.mix(late_owner[heads].view(np.uint64) + W.mix(late[heads].view(np.uint64)))
            settled = [keys, late_owner[heads], late[heads], late[tails] + 1 - late[heads]]
            key, owner, start, length = (np.concatenate(pair) for pair in zip(open_rows, settled, strict=True))
            yield pa.RecordBatch.from_arrays(
                [pa.array(W.signed(key)), pa.array(owner), pa.array(start << 32 | length)], names=["key", "id", "range"])

    return rows


def _cut(window: int):
    """(doc_id, n_words, n_removed, text, carried columns): texts without the words of repeated windows."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch.column(2)
            for texts in W.chunks(batch.column(1)):
                words = W.split(texts)
                removed = np.zeros(len(texts), dtype=np.int64)
                kept = []
                raw = texts.data.tobytes()
                for i in range(len(texts)):
                    begin, end = texts.offsets[i], texts.offsets[i + 1]
                    ranges = spans[texts.first_row + i]
                    if not ranges.is_valid:
                        kept.append(raw[begin:end])
                        continue
                    low, high = words.bounds[i], words.bounds[i + 1]
                    change = np.zeros(high - low + 1, dtype=np.int64)
                    packed = ranges.values.to_numpy()
                    start = packed >> 32
                    np.add.at(change, start, 1)
                    np.add.at(change, start + np.maximum(packed & 0xFFFFFFFF, 1) + window - 1, -1)
                    covered = np.cumsum(change[:-1]) > 0
                    removed[i] = covered.sum()
                    edges = np.flatnonzero(np.diff(covered, prepend=False, append=False))
                    word_starts = np.append(words.starts[low:high], end)
                    pieces, at = [], begin
                    for a, b in zip(word_starts[edges[::2]], word_starts[edges[1::2]], strict=True):
                        pieces.append(raw[at:a])
                        at = b
                    kept.append(b"".join([*pieces, raw[at:end]]))
                doc_id, _, _, *carried = (column.slice(texts.first_row, len(texts)) for column in batch.columns)
                yield pa.RecordBatch.from_arrays(
                    [doc_id, pa.array(words.counts().astype(np.int64)), pa.array(removed), pa.array(kept, pa.binary()).cast(pa.string()), *carried],
                    names=["doc_id", "n_words", "n_removed", "text", *batch.schema.names[3:]])

    return rows


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS, carry: Sequence[str] = ()) -> DataFrame:
    """Cut passages that start earlier in the corpus out of each text.

    Takes ``doc_id`` (integer) and ``text``; returns one row per row with
    ``doc_id``, ``n_words``, ``n_removed`` and ``text``, where removed words are
    gone with the white space behind them and the rest is unchanged (a null text
    becomes empty). ``window`` is an even number of words. The columns that
    ``carry`` names follow unchanged.
    """
    if window < 4 or window % 2:
        raise ValueError("window must be an even number of at least 4 words")
    carried = [f"carried_{i}" for i in range(len(carry))]
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                        *(F.col(c).alias(name) for c, name in zip(carry, carried, strict=True)))
    same_key = Window.partitionBy("key")

    anchors = texts.select("doc_id", "text").mapInArrow(_half_windows(window), "key long, id long, place long")
    alive = (anchors.withColumn("copies", F.count("*").over(same_key))
             .filter("place % 2 = 1 or copies > 1")
             .groupBy(F.col("id").alias("doc_id")).agg(F.collect_set(F.shiftright("place", 1).cast("int")).alias("positions")))

    candidates = (texts.join(alive, "doc_id", "left").select("doc_id", "text", "positions")
                  .mapInArrow(_full_windows(window), "key long, id long, range long"))
    spans = (candidates.withColumn("first_id", F.min("id").over(same_key))
             .filter((F.col("range").bitwiseAND(0xFFFFFFFF) > 0) | (F.col("id") > F.col("first_id")))
             .groupBy(F.col("id").alias("doc_id")).agg(F.collect_list("range").alias("spans")))

    types = "".join(f", {name} {docs.schema[c].dataType.simpleString()}" for c, name in zip(carry, carried, strict=True))
    return (texts.join(spans, "doc_id", "left").select("doc_id", "text", "spans", *carried)
            .mapInArrow(_cut(window), "doc_id long, n_words long, n_removed long, text string" + types)
            .toDF("doc_id", "n_words", "n_removed", "text", *carry))
