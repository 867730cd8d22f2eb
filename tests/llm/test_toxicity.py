"""Toxicity scores: features and log ratios against plain Python, accuracy on rows that weren't learned from. All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from freightlake.llm import toxicity
from freightlake.llm import words as W

DOCS, LABELS = "doc_id long, text string, score string, toxic string", "doc_id long, toxic int, text string"


def runs(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    return {low[i: i + n] for n in toxicity.RUNS for i in range(len(low) - n + 1)}


def test_features_are_the_distinct_runs_of_each_text():
    texts = ["Some text, some TEXT", "", "äöüÄÖ", "abcdef", "ÄÖÜ äöü ÄÖÜ €𝄞", "abcdefabcdefabcdef", "ABCDEF"]
    (chunk,) = W.chunks(pa.array(texts))
    owner, feature = toxicity._features(chunk)
    assert [int((owner == i).sum()) for i in range(len(texts))] == [len(runs(t)) for t in texts]
    assert set(feature[owner == 3]) == set(feature[owner == 6]) < set(feature[owner == 5])


def test_weights_follow_the_log_ratios():
    """A feature of toxic texts weighs more than nothing, one of other texts less, and one of both isn't kept."""
    toxic = np.array([1] * 10 + [0] * 10)
    text = np.concatenate([np.arange(10), np.arange(10, 20), np.arange(20)])
    _, weights = toxicity.fit(toxic, text, np.repeat([1, 2, 3], [10, 10, 20]))
    assert weights[1] > 0 > weights[2] and set(np.flatnonzero(weights)) == {1, 2}


def corpus(rng, n=400):
    filler = [f"{a}{b}" for a in ("plain", "quiet", "green", "round") for b in ("stone", "river", "house")]
    rows = []
    for i in range(n):
        words, toxic = [rng.choice(filler) for _ in range(30)], i % 4 == 0
        if toxic:
            words[rng.randint(0, 29)] = rng.choice(["nastyinsult", "vileinsult"])
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_unseen_texts_and_odd_rows(spark):
    rows = corpus(random.Random(5))
    docs = spark.createDataFrame([(i, t, "own", "own") for i, t, _ in rows], DOCS)
    labels = spark.createDataFrame([(i, toxic, "own") for i, _, toxic in rows[:300]] + [(None, 1, ""), (5, None, ""), (6, 7, "")], LABELS)
    model = toxicity.train(docs, labels)
    found = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    assert all((found[i] >= 0.5) == bool(toxic) for i, _, toxic in rows[300:])
    odd = spark.createDataFrame([(1, None, "", ""), (2, "", "", ""), (3, "quietriver " * 300_000, "", ""), (3, "vileinsult", "", ""), (None, "vileinsult", "", "")], DOCS)
    scores = sorted((r.doc_id or 0, round(r.score, 6)) for r in toxicity.score(odd, model).collect())
    assert len(scores) == 5 and scores[1][1] == scores[2][1] < 0.5 and scores[0][1] == scores[4][1] > 0.5
    assert toxicity.score(odd.limit(0), model).collect() == []


def test_without_labels_no_text_stands_out(spark):
    docs = spark.createDataFrame([(1, "some text", "", ""), (2, None, "", "")], DOCS)
    model = toxicity.train(docs, spark.createDataFrame([], LABELS))
    assert {r.score for r in toxicity.score(docs, model).collect()} == {0.5}
