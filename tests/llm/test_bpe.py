"""Encoding and decoding against the tokenizers library."""

from __future__ import annotations

import os
import random
import sys
import unicodedata

import numpy as np
import pytest
from tokenizers import Tokenizer

from freightlake.llm import bpe


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE)


def check(spark, path, texts):
    library = Tokenizer.from_file(path)
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = bpe.decode(bpe.encode(frame, path), path).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.text == library.decode(ids, skip_special_tokens=False)


def test_odd_texts(spark, path):
    check(spark, path, [
        None, "", " ", "\n\n  x", "a  b   c ", "it's we'll I'M", "<|endoftext|>", "a  <|endoftext|>  b<|endoftext|><|endoftext|", "é" * 700,
        "a" * 5000, " " * 3000 + "end", "ab" * 300, "x\x00y\x1c\x1d\x85z", "漢字かな 🙂👩‍👩‍👧 ١٢٣ ½", "tab\tand\r\nline", "=" * 200 + "-" * 129])


def test_random_mixtures(spark, path):
    rng = random.Random(2)
    alphabet = ["the ", "ing", "é", " ", "  ", "\n", "'s", "7", "33", "!", " ", "　", "中", "​", "ß", "A", "\t", "<|endoftext|>"]
    check(spark, path, ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 300))) for _ in range(300)])


def test_every_assigned_character(spark, path):
    marks = [chr(c) for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c)) not in ("Cs", "Cn", "Co")]
    check(spark, path, ["".join(f"a{c} {c}1" for c in marks[i: i + 500]) for i in range(0, len(marks), 500)])


def test_unknown_ids_and_broken_characters(spark, path):
    half = bpe.Vocabulary.load(path).merge("é".encode()[:1])
    packed = np.array([*half, 4_000_000_000], "<u4").tobytes()
    frame = spark.createDataFrame([(1, bytearray(packed)), (2, None)], "doc_id long, ids binary")
    assert {r.doc_id: r.text for r in bpe.decode(frame, path).collect()} == {1: "�", 2: ""}
