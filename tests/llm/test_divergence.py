"""The audit of sources against the same definitions in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from freightlake.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, n int"


def expected(docs, least, top):
    uses, holders, langs = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in docs:
        folded = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", folded)
        lang, source = lang or "", source or ""
        langs[lang].add(source)
        uses[lang, source].update(words)
        holders[lang].update(set(words))
    rows = []
    for lang, sources in langs.items():
        kept = [t for t, n in holders[lang].items() if n >= least]
        whole = Counter()
        for source in sources:
            whole.update(uses[lang, source])

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        gap = lambda p, q: (p - q) ** 2 // (p + q)
        q, by_source = shares(whole), {s: shares(uses[lang, s]) for s in sources}
        for source, p in by_source.items():
            pairs = [(sum(gap(p[t], o[t]) for t in kept), other) for other, o in by_source.items() if other != source]
            found = [(gap(p[t], q[t]), t) for t in kept if uses[lang, source][t] and p[t] > q[t]]
            for part, items in (("pair", pairs), ("term", found)):
                items.sort(key=lambda x: (-x[0], x[1].encode()))
                rows += [(lang, source, part, item, value, i + 1) for i, (value, item) in enumerate(items) if part == "pair" or i < top]
    return rows


def check(spark, docs, least=3, top=4):
    frame = spark.createDataFrame([(i, *doc, "own", 1) for i, doc in enumerate(docs)], SCHEMA)
    found = sorted(map(tuple, divergence.audit_sources(frame, least, top).collect()))
    assert found == sorted(expected(docs, least, top))
    return found


def test_same_as_plain_python(spark):
    rng = random.Random(13)
    words = [f"{a}{b}" for a in ["x", "Y", "ß", "日", "é-ö", "z9z"] for b in "abcdefg"]
    docs = []
    for _ in range(400):
        lang, source = rng.choice(["en", "de", None]), rng.choice(["s0", "s0", "s0", "s1", "s2", None, "Ä"])
        docs.append((" ".join(rng.choice(words[: rng.choice([5, 42])]) for _ in range(rng.randint(0, 40))), lang, source))
    docs += [(None, "en", "silent"), ("", "xx", "alone"), ("12 34", "yy", "a"), (None, "yy", "b"), ("word " * 400_000, "en", "s1")] + [docs[0]] * 5
    found = check(spark, docs)
    assert ("yy", "a", "pair", "b", 0, 1) in found


def test_ties_follow_the_bytes_of_the_term(spark):
    """All terms of a source have the same counts, so one cell holds them all."""
    letters = "qwertzuiopasdfg"
    docs = [(" ".join(letters), "en", "a")] * 3 + [("other words", "en", "b")] * 3
    terms = [row[3] for row in sorted(check(spark, docs), key=lambda r: r[5]) if row[:3] == ("en", "a", "term")]
    assert terms == sorted(letters)[:4]


def test_no_kept_terms_and_empty_table(spark):
    assert check(spark, [("one", "en", "a"), ("two", "en", "b")]) == [("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)]
    assert check(spark, []) == []


def test_counts_passed_on_in_parts(spark, monkeypatch):
    monkeypatch.setattr(divergence, "HELD_COUNTS", 2)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        check(spark, [("one two three", "en", s) for s in "aabbcc" * 4])
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
