"""Resampling against the same formulas in plain Python, and the selection of the cutoff against sorting."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

from freightlake.llm import resampling

SCHEMA = "doc_id long, text string, n_words string, rank int"


def words_of(text):
    folded = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)


def features_of(text, max_run):
    words = words_of(text)
    return [" ".join(words[i: i + n]) for n in range(1, max_run + 1) for i in range(len(words) - n + 1)]


def expected(docs, target, max_run, buckets, seed, percent, least):
    bucket = lambda feature: zlib.crc32(feature.encode()) % buckets
    own, other = [0] * buckets, [0] * buckets
    for counts, texts in ((own, [text for _, text in docs]), (other, target)):
        for text in texts:
            for feature in features_of(text, max_run):
                counts[bucket(feature)] += 1
    gain = [math.floor(1000 * math.log((t + 1) * (sum(own) + buckets) / ((s + 1) * (sum(other) + buckets)))) for s, t in zip(own, other)]
    rows = []
    for doc_id, text in docs:
        features = features_of(text, max_run)
        h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[bucket(f)] for f in features)
        rows.append((doc_id, len(words_of(text)), len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    enough = sorted((r for r in rows if r[1] >= least), key=lambda r: (-r[4], r[0] is None, r[0] or 0))
    drawn = [(*r, i + 1) for i, r in enumerate(enough[: len(enough) * percent // 100])]
    rest = list(rows)
    for r in drawn:
        rest.remove(r[:5])
    return drawn, [(*r, None) for r in rest]


def in_order(rows):
    return sorted(map(tuple, rows), key=repr)


def check(spark, docs, target, max_run=1, buckets=97, percent=30, least=3):
    frame = spark.createDataFrame([(i, t, "own", 7) for i, t in docs], SCHEMA)
    texts = spark.createDataFrame([(t,) for t in target], "text string")
    found = resampling.resample(frame, texts, max_run, buckets, percent=percent, least_words=least).collect()
    drawn, rest = expected(docs, target, max_run, buckets, resampling.SEED, percent, least)
    assert in_order(found) == in_order(drawn + rest)
    return drawn


def test_same_scores_and_draw_as_plain_python(spark):
    rng = random.Random(11)
    vocabulary = ["Alpha", "beta", "7", "ß", "ÄB", "x9", "x-y", "!", "\0", "gamma\tdelta", "日本"]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    docs = [(i, text(rng.randint(0, 30))) for i in range(300)] + [(300, None), (301, ""), (302, "-- !"), (303, "long " * 300_000), (None, text(9))]
    target = [text(20), None, "alpha alpha 日本"]
    assert len(check(spark, docs, target)) > 50
    check(spark, docs, target, max_run=3)


def test_ties_and_repeated_rows(spark):
    """The same row many times has one score; as many copies are drawn as fit."""
    docs = [(5, "one two three four")] * 40 + [(None, "one two three four")] * 10 + [(9, "one two")]
    assert len(check(spark, docs, ["one two"], percent=50)) == 25
    assert len(check(spark, docs, ["one two"], percent=100)) == 50


def test_empty_table_and_nothing_to_draw(spark):
    assert check(spark, [], ["one"]) == []
    check(spark, [(i, "one two three") for i in range(10)], [])
    assert check(spark, [(1, "one two three")], ["one"], percent=10) == []


def test_nth_smallest(spark):
    rng = random.Random(3)
    for spread in (2, 2**62):
        values = [rng.randint(-spread, spread) for _ in range(500)]
        frame = spark.createDataFrame([(v,) for v in values], "v long").repartition(7)
        for n in (1, 250, 500):
            value = sorted(values)[n - 1]
            assert resampling.nth_smallest(frame, n) == (value, n - sum(v < value for v in values))
