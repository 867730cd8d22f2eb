"""Near-duplicate groups against all pairs of full shingle sets."""

from __future__ import annotations

import random
import re

from freightlake.llm.components import connected_components
from freightlake.llm.near_dedup import near_duplicates


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i: i + 5]) for i in range(len(words) - 4)}


def roots(nodes, links):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def expected(rows):
    sets = {i: shingles(t) for i, t in rows}
    ids = sorted(sets)
    links = [(a, b) for k, a in enumerate(ids) for b in ids[k + 1:]
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    root = roots(ids, links)
    return {i: (len(sets[i]), root[i], root[i] == i) for i in ids}


def test_edited_copies(spark):
    rng = random.Random(3)
    boilerplate = [f"b{i}" for i in range(40)]
    rows, i = [], 0
    for family in range(12):
        base = [f"f{family}w{rng.randint(0, 400)}" for _ in range(rng.choice([3, 4, 5, 8, 30, 200]))]
        base = base + boilerplate[: rng.choice([0, 20, 40])]
        for _ in range(rng.choice([1, 5, 25])):
            words = list(base)
            for _ in range(rng.randint(0, max(1, len(words) // 35))):
                words[rng.randrange(len(words))] = f"x{rng.random()}"
            rows.append((i * 37 % 1009, rng.choice([" ", "\n"]).join(words)))
            i += 1
    rows += [(2000, None), (2001, ""), (2002, " \t"), (2003, "One two"), (2004, "one TWO"), (2005, "one"), (2006, "É a b c d e"), (2007, "é a b c d e")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(frame).collect()} == expected(rows)


def test_fillings_of_a_template(spark):
    # most fillings are too long to be linked with any other; the short ones are linked
    rng = random.Random(8)
    template = " ".join(f"t{i}" for i in range(120))
    rows = [(i * 7 % 401, " ".join([template, *(f"own{i}n{k}" for k in range(rng.choice([2, 12, 19, 20, 21, 30, 45])))])) for i in range(150)]
    rows += [(1000 + i, f"{text} edited") for i, text in rows[:9]]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(frame).collect()} == expected(rows)


def test_null_ids_and_repeated_rows(spark):
    text = "the same words in this text as in the other one"
    frame = spark.createDataFrame([(None, text), (4, text), (4, text), (None, "alone here")], "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id, r.kept) for r in near_duplicates(frame).collect()), key=str)
    assert got == sorted([(None, 4, False), (4, 4, True), (4, 4, True), (None, None, True)], key=str)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string, value int, doc string")).collect() == []


def test_components_of_paths_and_stars(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(300, 300)]
    links += [(rng.randint(400, 480), rng.randint(400, 480)) for _ in range(50)]
    want = {n: r for n, r in roots({n for link in links for n in link}, links).items() if n != r}
    rng.shuffle(links)
    assert {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()} == want
