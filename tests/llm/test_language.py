"""Language identification against a plain PPM, and what training learns from. All texts are made up."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from freightlake.llm import language

LETTERS = {"aa": "abcdé", "bb": "abxyz", "ру": "абвгд"}
SCHEMA = "doc_id long, text string, lang string, score string"


def invented(rng, lang, n=40):
    return " ".join("".join(rng.choice(LETTERS[lang]) for _ in range(rng.randint(1, 6))) for _ in range(n))


def plain_code_length(texts, text):
    """Bits of a text by escape method C over contexts of up to three bytes, learned from whole contexts only."""
    seen = defaultdict(Counter)
    for data in map(str.encode, texts):
        for i in range(language.ORDER, len(data)):
            for order in range(language.ORDER + 1):
                seen[data[i - order: i]][data[i]] += 1

    def bits(context, byte):
        counts = seen.get(context, {})
        total, kinds = sum(counts.values()), len(counts)
        if counts and byte in counts:
            return math.log2((total + kinds) / counts[byte])
        escape = math.log2((total + kinds) / kinds) if counts else 0
        return escape + (bits(context[1:], byte) if context else 8)

    data = text.encode()
    return sum(bits(data[max(0, i - language.ORDER): i], data[i]) for i in range(len(data)))


def test_same_winner_and_length_as_a_plain_ppm(spark):
    rng = random.Random(6)
    known = [(i, invented(rng, lang), lang) for i, lang in enumerate(list(LETTERS) * 8)]
    texts = [invented(rng, rng.choice(list(LETTERS)), rng.randint(1, 12)) for _ in range(60)] + ["a", "ж", "qqq qqq", "aba"]
    trees = language.train(spark.createDataFrame([(*row, "own") for row in known], SCHEMA))
    docs = spark.createDataFrame([(i, t, None, "own") for i, t in enumerate(texts)], SCHEMA)
    rows = language.identify(docs, trees).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id]
        lengths = {lang: plain_code_length([t for _, t, l in known if l == lang], text) for lang in LETTERS}
        assert row.bits_per_byte * len(text.encode()) == pytest.approx(min(lengths.values()), rel=1e-4)
        assert lengths[row.lang_pred] == pytest.approx(min(lengths.values()), rel=1e-4) and 0 < row.score <= 1


@pytest.mark.parametrize("text", ["abc dé aba", "bad cab", "éa éb"])
def test_a_language_of_equal_rows_is_learned(spark, text):
    """Thousands of copies of one text count once, and don't keep their language from being learned."""
    rng = random.Random(1)
    rows = [(i, text, "aa", "") for i in range(5000)] + [(i, invented(rng, "bb"), "bb", "") for i in range(2000)]
    trees = language.train(spark.createDataFrame(rows, SCHEMA), rows=100)
    assert trees.languages == ["aa", "bb"]
    found = language.identify(spark.createDataFrame([(1, text, None, "")], SCHEMA), trees).first()
    assert found.lang_pred == "aa"


def test_texts_without_a_language(spark):
    trees = language.train(spark.createDataFrame([(1, "abc abc", "aa", ""), (2, None, "bb", ""), (3, "text", None, "")], SCHEMA))
    assert trees.languages == ["aa"]
    docs = spark.createDataFrame([(None, None, None, ""), (2, "", None, ""), (3, "12 -", None, ""), (4, "abc " * 500_000, None, ""), (4, "b", None, "")], SCHEMA)
    assert sorted(r.lang_pred for r in language.identify(docs, trees).collect()) == ["aa", "aa", "und", "und", "und"]
    nothing = language.train(docs)
    assert nothing.languages == [] and {r.lang_pred for r in language.identify(docs, nothing).collect()} == {"und"}
    assert language.identify(docs.limit(0), trees).collect() == []
