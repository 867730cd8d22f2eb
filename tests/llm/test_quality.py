"""Repetition counts against a plain count per text."""

from __future__ import annotations

import random
import re
from collections import Counter

from freightlake.llm.quality import apply_rules, repetition


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)

    def inside(size):
        runs = [tuple(words[i: i + size]) for i in range(len(words) - size + 1)]
        often = Counter(runs)
        return {k for i, run in enumerate(runs) if often[run] > 1 for k in range(i, i + size)}

    lines, seen, dup, dup_chars = text.split("\n"), set(), 0, 0
    for line in lines:
        own = re.findall(r"[^\x20\x09-\x0D]+", line)
        if own and line in seen:
            dup += 1
            dup_chars += sum(map(len, own))
        seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(inside(5)), dup_chars,
            *(sum(len(words[k]) for k in inside(n)) for n in (5, 7, 10)))


def test_counts(spark):
    rng = random.Random(8)
    pieces = ["one two", "é|ß", "a", "b", "c#", "the same line here", "\n", "\n\n", " ", "\t", "<x>", "long passage of six words now"]
    texts = [None, "", "\n", " \n ", "x", "a\na\n a\na"]
    texts += [" ".join(rng.choice(pieces) for _ in range(rng.randint(0, 80))) for _ in range(200)]
    rows = apply_rules(repetition(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))).collect()
    assert len(rows) == len(texts)
    for row in rows:
        counts = expected(texts[row.doc_id])
        assert tuple(row)[1:-2] == counts
        assert row.base_failed == (counts[0] < 10 or 100 * counts[4] > 20 * counts[0])
        assert not (row.kept and row.base_failed)


def test_repeated_lines_alone_drop_a_text(spark):
    rng = random.Random(0)
    plain = [" ".join(f"w{rng.randint(0, 10 ** 9)}" for _ in range(4)) for _ in range(20)]
    rows = [(1, "\n".join(plain)), (2, "\n".join(plain[:10] + plain[:8]))]
    kept = {r.doc_id: (r.base_failed, r.kept) for r in apply_rules(repetition(spark.createDataFrame(rows, "doc_id long, text string"))).collect()}
    assert kept[1] == (False, True) and kept[2][1] is False


def test_empty_table(spark):
    assert apply_rules(repetition(spark.createDataFrame([], "doc_id long, text string, n_words int"))).collect() == []
