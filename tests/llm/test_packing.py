"""Token pieces against the tokenizers library; packing against its own promises and the least number of sequences."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from freightlake.llm import packing

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), packing.VOCABULARY_FILE)
needs_vocabulary = pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="TOKENIZER_DIR has no vocabulary")


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(VOCABULARY)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]


def odd_texts():
    rng = random.Random(12)
    parts = ["Hello", "it's", "'", "s", "1234", "é", "é", "́x", "ΑΣ", "Σ", " ", " ", "\x1c", "\x0b", "\n", " ", "  ", "\t", "\x85", "日本語", "İ",
             "<|endoftext|>", "<|startoftext|>", "<|endof", "text|>", "🎉", "\0", "don't", "_", "Ÿ", "ſ", "ŉ", "×", "÷", "ß", "I'LL", "'REx", "<|", "²", "Ⱥ", "한", "하", "word"]
    yield from (None, "", " ", "\n\n", "x" * 30_000, "many words " * 5_000)
    for _ in range(400):
        yield "".join(rng.choice(parts) for _ in range(rng.randint(1, 12)))


@needs_vocabulary
def test_same_ids_as_the_library(spark, library):
    texts = list(odd_texts())
    docs = spark.createDataFrame([(i, t, 0, "own") for i, t in enumerate(texts)], "doc_id long, text string, piece int, ids string")
    found = {}
    for row in packing.token_pieces(docs, capacity=64).orderBy("doc_id", "piece").collect():
        ids = found.setdefault(row.doc_id, [])
        assert row.start == len(ids) == 64 * row.piece and row.length == len(row.ids) // 4 <= 64
        ids += np.frombuffer(row.ids, "<u4").tolist()
    assert found == {i: library(t) for i, t in enumerate(texts)}


def documents(ids):
    """Cut a sequence behind each end id."""
    ends = [i + 1 for i, token in enumerate(ids) if token == packing.END_ID]
    return [tuple(ids[a:b]) for a, b in zip([0, *ends], ends)]


@needs_vocabulary
def test_sequences_hold_every_document_once(spark, library):
    rng = random.Random(4)
    texts = [" ".join(rng.choice(["a", "bird", "sang"]) for _ in range(rng.randint(0, 90))) for _ in range(200)] + [None, None]
    docs = spark.createDataFrame([(i % 150, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = packing.pack_documents(docs, capacity=100).collect()
    sequences = [np.frombuffer(row.ids, "<u4").tolist() for row in rows]
    assert [len(ids) for ids in sequences] == [row.length for row in rows] and max(map(len, sequences)) <= 100
    assert sorted(d for ids in sequences for d in documents(ids)) == sorted(tuple(library(t)) for t in texts)
    assert len(rows) <= -(-sum(map(len, sequences)) // 100) + 1


def full_up(lengths, capacity):
    """Check that nothing overlaps or leaves a hole, and return the number of sequences."""
    sequence, offset = packing.best_two_fit(np.array(lengths), capacity)
    for number in range(sequence.max() + 1):
        own = sorted((offset[i], lengths[i]) for i in np.flatnonzero(sequence == number))
        assert [at for at, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
        assert 0 < sum(n for _, n in own) <= capacity
    return sequence.max() + 1


def test_two_documents_replace_the_smallest():
    """Greedy filling alone pairs 6 with 3 and leaves 2 and 2, which don't fit with the other 6 and 3."""
    assert full_up([6, 3, 2, 2, 6, 4, 3, 4], 10) == 3
    assert full_up([10, 10, 10], 10) == 3
    assert full_up([7] * 5, 10) == 5


def test_few_sequences():
    rng = random.Random(2)
    for _ in range(20):
        lengths = [min(int(rng.lognormvariate(5, 1)) + 1, 1000) for _ in range(3000)]
        assert full_up(lengths, 1000) <= -(-sum(lengths) // 1000) + 1


def test_pack_carries_columns_over_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(packing, "TASK_PIECES", 300)
    pieces = spark.range(1000).select("id", (F.col("id") % 37 + 1).alias("length"), F.lit("x").alias("offset"), F.lit(None).cast("string").alias("odd name"))
    rows = packing.pack(pieces, capacity=50).collect()
    assert sorted(r.id for r in rows) == list(range(1000)) and {r["odd name"] for r in rows} == {None}
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in by_sequence.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 50
    assert len(by_sequence) <= -(-sum(r.length for r in rows) // 50) + 4


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, length long, ids binary")
    assert packing.pack(empty).collect() == [] and packing.sequences(packing.pack(empty)).collect() == []
