"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of up to ``ORDER`` bytes with counts
of the bytes that followed. A byte costs as many bits as the longest context
that has seen it gives it, plus the escapes from longer contexts that haven't
(escape method C: an escape weighs as much as the context's distinct bytes). The
language with the shortest code for the whole text wins. The statistics are
frozen after training, so a code length doesn't depend on the order of texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlake.llm import words as W

#: Bytes of context. A context and the byte after it fill 32 bits.
ORDER = 3
#: Different texts per language that the trees are learned from.
TRAIN_ROWS = 1000
UNKNOWN = "und"

_SLOTS = 21  # bits of the direct lookup table


def _grams(data: np.ndarray) -> np.ndarray:
    """Each byte with the three before it, the latest lowest."""
    grams = data.astype(np.uint32)
    for back in range(1, ORDER + 1):
        grams[back:] |= data[:-back].astype(np.uint32) << np.uint32(8 * back)
    return grams


class _Keys:
    """Row numbers of known 32-bit keys: a direct table, and binary search for keys that share a slot."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.table = np.zeros(1 << _SLOTS, dtype=np.int32)
        self.table[self._slot(keys)] = np.arange(len(keys))

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint32(2654435761)) >> np.uint32(32 - _SLOTS)

    def find(self, keys: np.ndarray) -> np.ndarray:
        rows = self.table[self._slot(keys)]
        lost = np.flatnonzero(self.keys[rows] != keys)
        if len(lost):
            at = np.minimum(np.searchsorted(self.keys, keys[lost]), len(self.keys) - 1)
            rows[lost] = np.where(self.keys[at] == keys[lost], at, -1)
        return rows


@dataclass
class Trees:
    """Per order: the known grams with their costs, and the known contexts with their escape costs, by language."""

    languages: list[str]
    orders: list[tuple[_Keys, np.ndarray, _Keys, np.ndarray]]

    @classmethod
    def build(cls, languages: list[str], language: np.ndarray, gram: np.ndarray, count: np.ndarray) -> Trees:
        """From the counts of grams of ``ORDER`` + 1 bytes in each language."""
        orders: list = []
        for order in range(ORDER + 1):
            own = gram & np.uint32((1 << 8 * (order + 1)) - 1)
            keys, row = np.unique(own, return_inverse=True)
            seen = np.zeros((len(keys), len(languages)))
            np.add.at(seen, (row, language), count)
            contexts, context = np.unique(keys >> np.uint32(8), return_inverse=True)
            total, kinds = np.zeros((2, len(contexts), len(languages)))
            np.add.at(total, context, seen)
            np.add.at(kinds, context, seen > 0)
            escape = np.log2(np.where(kinds > 0, (total + kinds) / np.maximum(kinds, 1), 1))
            shorter = 8.0
            if order:
                known, costs, _, _ = orders[-1]
                shorter = costs[known.find(keys & np.uint32((1 << 8 * order) - 1))]
            direct = np.log2(np.maximum(total + kinds, 1)[context] / np.maximum(seen, 1))
            orders.append((_Keys(keys), np.where(seen > 0, direct, escape[context] + shorter).astype(np.float32),
                           _Keys(contexts), escape.astype(np.float32)))
        return cls(languages, orders)

    def costs(self, grams: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Bits of each gram's last byte in each language, from contexts of up to ``order`` bytes."""
        if order < 0:
            return np.full((len(grams), len(self.languages)), 8, dtype=np.float32)
        known, costs, contexts, escapes = self.orders[order]
        own = grams & np.uint32((1 << 8 * (order + 1)) - 1)
        rows = known.find(own)
        out = costs[rows]
        new = np.flatnonzero(rows < 0)
        if len(new):
            context = contexts.find(own[new] >> np.uint32(8))
            out[new] = np.where((context >= 0)[:, None], escapes[context], 0) + self.costs(grams[new], order - 1)
        return out

    def code_lengths(self, texts: W.Texts) -> np.ndarray:
        """Bits of each text in each language."""
        grams = _grams(texts.data)
        bits = self.costs(grams)
        lengths = np.diff(texts.offsets)
        for place in range(ORDER):  # the first bytes of a text have less context
            at = texts.offsets[:-1][lengths > place] + place
            bits[at] = self.costs(grams[at], place)
        filled = lengths > 0
        out = np.zeros((len(texts), len(self.languages)))
        if filled.any():
            out[filled] = np.add.reduceat(bits, texts.offsets[:-1][filled], axis=0, dtype=np.float64)
        return out


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch.column(0).unique().to_pylist():
            own = batch.filter(pc.equal(batch.column(0), language)).column(1)
            for texts in W.chunks(own):
                grams = _grams(texts.data)
                early = np.repeat(texts.offsets[:-1], np.diff(texts.offsets)) + ORDER > np.arange(len(grams))
                keys, counts = np.unique(grams[~early], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(keys), pa.string()), pa.array(keys.astype(np.int64)), pa.array(counts)], names=["lang", "gram", "n"])


def train(labelled: DataFrame, rows: int = TRAIN_ROWS) -> Trees:
    """Learn from ``text`` and ``lang``: up to ``rows`` different texts of each language, chosen by their hashes.

    A text counts once for its language, however often it is repeated, so every
    language with a text is learned. Rows where either is null are passed over.
    """
    labelled = labelled.select(F.col("lang").cast("string"), F.col("text").cast("string")).filter("lang is not null and text is not null")
    hashed = labelled.withColumn("hash", F.xxhash64("text"))
    chosen = hashed.select("lang", "hash").distinct()
    for part in (F.pmod("hash", F.lit(64)), F.lit(0)):  # the first of each part, so that one task sees few of a large language
        first = Window.partitionBy("lang", part).orderBy("hash")
        chosen = chosen.withColumn("place", F.row_number().over(first)).filter(F.col("place") <= rows).drop("place")
    sample = (hashed.join(F.broadcast(chosen), ["lang", "hash"])  # at most `rows` for each language
              .dropDuplicates(["lang", "hash"]).select("lang", "text"))
    counts = (sample.mapInArrow(_count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow())
    languages = sorted(counts["lang"].unique().to_pylist())
    language = np.searchsorted(np.array(languages, dtype=object), np.array(counts["lang"].to_pylist(), dtype=object)) if languages else np.zeros(0, int)
    return Trees.build(languages, language, counts["gram"].to_numpy().astype(np.uint32), counts["n"].to_numpy())


def has_letter(text: Column) -> Column:
    """Whether a text has a letter of any script; a null text has none."""
    return F.coalesce(text.cast("string").rlike("\\p{L}"), F.lit(False))


def identify(docs: DataFrame, trees: Trees, carry: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``bits_per_byte`` of each row's whole ``text``.

    ``score`` is the winner's share of the probability that all languages give
    the text. A text that is null or has no letter is ``und`` with a score of 0,
    and so is every text if no language was learned. Of equally short codes the
    first language in the alphabet wins. The columns that ``carry`` names follow
    unchanged.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        names = np.array([*own.languages, UNKNOWN], dtype=object)
        for batch in batches:
            letters = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
            for texts in W.chunks(batch.column(1), W.CHUNK_BYTES // (1 + len(own.languages) // 8)):
                known = letters[texts.first_row: texts.first_row + len(texts)] & bool(own.languages)
                best, score, rate = np.full(len(texts), -1), np.zeros(len(texts)), np.zeros(len(texts))
                if known.any():
                    bits = own.code_lengths(texts)[known]
                    least = bits.min(axis=1)
                    best[known] = bits.argmin(axis=1)
                    score[known] = 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(axis=1)
                    rate[known] = least / np.diff(texts.offsets)[known]
                doc_id, _, _, *carried = (column.slice(texts.first_row, len(texts)) for column in batch.columns)
                yield pa.RecordBatch.from_arrays(
                    [doc_id, pa.array(names[best], pa.string()), pa.array(score), pa.array(rate), *carried],
                    names=["doc_id", "lang_pred", "score", "bits_per_byte", *batch.schema.names[3:]])

    text = F.col("text").cast("string")
    carried = [f"carried_{i}" for i in range(len(carry))]
    types = "".join(f", {name} {docs.schema[c].dataType.simpleString()}" for c, name in zip(carry, carried, strict=True))
    return (docs.select("doc_id", text.alias("text"), has_letter(text).alias("letters"),
                        *(F.col(c).alias(name) for c, name in zip(carry, carried, strict=True)))
            .mapInArrow(rows, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double, bits_per_byte double" + types)
            .toDF("doc_id", "lang_pred", "score", "bits_per_byte", *carry))
