"""Toxicity scores from character n-grams.

A text is the set of its runs of 6 and 9 characters, with A-Z lower-cased, each
hashed into one of 2^20 features. A feature's value is the log ratio of its
naive Bayes frequencies in toxic and in other texts. Logistic regression over
these values, in which both classes weigh the same, gives the score. It keeps
only features that tell the classes apart, which also makes scoring cheap: most
runs of a text weigh nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlake.llm import words as W

RUNS = (6, 9)
FEATURE_BITS = 20
#: Labelled texts that the classifier is fitted on, on average.
TRAIN_ROWS = 8000
#: Fewest texts that a feature occurs in, and its least log ratio either way.
LEAST_TEXTS, LEAST_RATIO = 5, 1.5
#: Steps and strength of regularisation of the regression.
STEPS, PENALTY = 300, 3e-3

def _features(texts: W.Texts, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct (text, feature) pairs; with ``weights``, only features that have one."""
    starts = np.flatnonzero(texts.data & 0xC0 != 0x80)  # the first byte of each character
    ends = np.append(starts, len(texts.data))
    owner = np.searchsorted(texts.offsets, starts, side="right") - 1
    keys = []
    for size in RUNS:
        n = max(len(starts) - size + 1, 0)
        first = np.flatnonzero(owner[:n] == owner[size - 1:])
        feature = W.hash_spans(texts, starts[first], ends[first + size], fold_case=True) >> np.uint64(64 - FEATURE_BITS)
        if weights is not None:
            used = weights[feature] != 0
            first, feature = first[used], feature[used]
        keys.append(owner[first].astype(np.uint64) << np.uint64(FEATURE_BITS) | feature)
    pairs = np.unique(np.concatenate(keys))
    return (pairs >> np.uint64(FEATURE_BITS)).astype(np.int64), (pairs & np.uint64((1 << FEATURE_BITS) - 1)).astype(np.int64)


def _feature_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in W.chunks(batch.column(1)):
            text, feature = _features(texts)
            bounds = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(texts.first_row, len(texts)), pa.ListArray.from_arrays(pa.array(bounds), pa.array(feature.astype(np.int32)))],
                names=["toxic", "features"])


def fit(toxic: np.ndarray, text: np.ndarray, feature: np.ndarray) -> tuple[float, np.ndarray]:
    """Intercept and feature weights from distinct (text, feature) pairs and the texts' labels."""
    size = 1 << FEATURE_BITS
    with_it = np.bincount(feature[toxic[text] == 1], minlength=size)
    without = np.bincount(feature[toxic[text] == 0], minlength=size)
    ratio = np.log((with_it + 1) / (with_it.sum() + size)) - np.log((without + 1) / (without.sum() + size))
    used = np.flatnonzero((with_it + without >= LEAST_TEXTS) & (np.abs(ratio) >= LEAST_RATIO))
    place = np.full(size, -1)
    place[used] = np.arange(len(used))
    inside = place[feature] >= 0
    text, column = text[inside], place[feature[inside]]
    value = ratio[used][column]

    share = np.where(toxic == 1, 0.5 / max(toxic.sum(), 1), 0.5 / max((1 - toxic).sum(), 1))
    weights, bias = np.zeros(len(used)), 0.0
    squares, bias_square = np.full(len(used), 1e-8), 1e-8
    for _ in range(STEPS):  # steps scaled by past gradients
        linear = bias + np.bincount(text, weights[column] * value, minlength=len(toxic))
        error = (1 / (1 + np.exp(-np.clip(linear, -30, 30))) - toxic) * share
        slope = np.bincount(column, error[text] * value, minlength=len(used)) + PENALTY * weights
        squares += slope ** 2
        bias_square += error.sum() ** 2
        weights -= 0.1 * slope / np.sqrt(squares)
        bias -= 0.1 * error.sum() / np.sqrt(bias_square)
    out = np.zeros(size, dtype=np.float32)
    out[used] = weights * ratio[used]
    return float(bias), out


def _fit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    toxic, lengths, features = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]
    for batch in batches:
        toxic.append(batch.column(0).to_numpy())
        lengths.append(batch.column(1).value_lengths().to_numpy())
        features.append(batch.column(1).flatten().to_numpy().copy())
    toxic, lengths = np.concatenate(toxic), np.concatenate(lengths)
    bias, weights = fit(toxic, np.repeat(np.arange(len(toxic)), lengths), np.concatenate(features))
    used = np.flatnonzero(weights)
    yield pa.RecordBatch.from_arrays([pa.array([bias]), pa.array([used], pa.list_(pa.int64())), pa.array([weights[used]], pa.list_(pa.float32()))],
                                     names=["bias", "features", "weights"])


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> tuple[float, np.ndarray]:
    """Fit the classifier on about ``rows`` rows of ``labels``, chosen by a hash of their ids.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows where either is null
    are passed over. The chosen texts meet in one task. Without any label there is
    nothing to tell texts apart, and each scores 0.5.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("long").alias("toxic")).filter("doc_id is not null and toxic in (0, 1)")
    share = rows * 1_000_000 // max(labels.count(), 1)
    chosen = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share)
    features = (docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")  # about `rows` rows
                .select("toxic", "text").mapInArrow(_feature_sets, "toxic long, features array<int>"))
    model = features.repartition(1).mapInArrow(_fit_rows, "bias double, features array<long>, weights array<float>").first()
    weights = np.zeros(1 << FEATURE_BITS, dtype=np.float32)
    if model is None:
        return 0.0, weights
    weights[model.features] = model.weights
    return model.bias, weights


def score(docs: DataFrame, model: tuple[float, np.ndarray]) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of each row's whole ``text``; a null text scores as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bias, weights = shared.value
        for batch in batches:
            for texts in W.chunks(batch.column(1)):
                text, feature = _features(texts, weights)
                linear = bias + np.bincount(text, weights[feature], minlength=len(texts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first_row, len(texts)), pa.array(1 / (1 + np.exp(-np.clip(linear, -500, 500))))], names=["doc_id", "score"])

    return (docs.select("doc_id", F.col("text").cast("string").alias("text"))
            .mapInArrow(rows, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double"))
