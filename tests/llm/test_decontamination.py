"""Edited benchmark copies, and the alignment against the textbook recurrence."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from freightlake.llm import passages
from freightlake.llm import words as W
from freightlake.llm.decontamination import align, find_copies
from freightlake.llm.passages import Seeds


def plain(a, b):
    grid, best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)], 0
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            grid[i][j] = max(0, grid[i - 1][j - 1] + (1 if x == y else -1), grid[i - 1][j] - 1, grid[i][j - 1] - 1)
            best = max(best, grid[i][j])
    return best


def test_alignment_scores():
    rng = np.random.default_rng(1)
    items = [rng.integers(0, 6, rng.integers(1, 20)).astype(np.uint64) for _ in range(200)]
    texts = [rng.integers(0, 6, rng.integers(0, 40)).astype(np.uint64) for _ in range(200)]
    assert align(items, texts)[0].tolist() == [plain(a, b) for a, b in zip(items, texts, strict=True)]


def test_edited_copies_are_found_and_clean_texts_are_not(spark):
    rng = random.Random(6)
    word = lambda: f"v{rng.randint(0, 300)}"
    items = [(i, " ".join(word() for _ in range(rng.randint(12, 50)))) for i in range(30)] + [(90, None), (91, ""), (92, "v1 v2"), (None, "none of these words here")]
    docs, copies = [(900, None), (901, ""), (902, "v1 v2 v3")], set()
    for i in range(300):
        words = [word() for _ in range(rng.randint(5, 400))]
        if i % 3 == 0:
            item, text = items[rng.randrange(30)]
            own = text.upper().split()
            for _ in range(len(own) // 8):
                own[rng.randrange(len(own))] = word()
            del own[rng.randrange(len(own))]
            at = rng.randint(0, len(words))
            words[at:at] = own
            copies.add((i, item))
        docs.append((i, " ".join(words)))
    found = find_copies(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                        spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == copies and len(found) == len(copies)


def test_copies_edited_throughout_are_found_beside_a_literal_one(spark):
    # the item and its edited copies are made up for this test
    item = [f"v{i}" for i in range(40)]
    every_fifth = [f"x{i}" if i % 5 == 4 else w for i, w in enumerate(item)]
    longer = [w for i in range(0, 40, 2) for w in (*item[i: i + 2], f"x{i}")]
    docs = [(1, item), (2, every_fifth), (3, item[:20]), (4, item[20:]), (5, longer), (6, item[:10])]
    found = find_copies(spark.createDataFrame([(i, " ".join(["a", "b", *words, "c"])) for i, words in docs], "doc_id long, text string"),
                        spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")).collect()
    assert {r.doc_id: r.score for r in found} == {1: 1.0, 2: 0.625, 3: 0.5, 4: 0.5, 5: 0.525}


def test_same_copies_as_aligning_everything(spark):
    rng = random.Random(3)
    text = lambda n: [f"v{int(9 * rng.random() ** 2)}" for _ in range(n)]
    items, docs = [text(rng.randint(2, 25)) for _ in range(25)], [text(rng.randint(0, 90)) for _ in range(60)]
    expected = {(d, i): plain(item, doc) / len(item) for d, doc in enumerate(docs) for i, item in enumerate(items)
                if plain(item, doc) >= max(3, 0.4 * len(item) - 1e-9)}
    found = find_copies(spark.createDataFrame([(d, " ".join(doc)) for d, doc in enumerate(docs)], "doc_id long, text string"),
                        spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id): r.score for r in found} == expected and 50 < len(expected) < 1400


def test_frequent_pairs_are_no_seeds():
    # the pair "of the" is in every item, and each copy has enough others
    items = [f"a{i} of the b{i} c{i} d{i} e{i} f{i} g{i} h{i}" for i in range(50)]
    seeds = Seeds.of(pa.chunked_array([items]), 2)
    common = seeds.hashes == np.unique(seeds.hashes)[np.unique(seeds.hashes, return_counts=True)[1].argmax()]
    rare = seeds.without_most_frequent(common.astype(np.int64) * 1000, np.full(50, 2))
    assert common.sum() == 50 and not np.isin(seeds.hashes[common], rare.hashes).any()
    assert np.bincount(rare.text).tolist() == [7] * 50


def test_places_come_in_bounded_parts(monkeypatch):
    monkeypatch.setattr(passages, "PART_ROWS", 1000)
    seeds = Seeds.of(pa.chunked_array([[f"of the x{i}" for i in range(400)]]), 2)
    words = W.split(next(W.chunks(pa.array(["of the " * 100, "of the x7"]))), fold_case=True)
    parts = list(seeds.place_parts(words, seeds.sieve(), 0.5))
    assert len(parts) > 10 and max(map(len, parts)) <= 1400
    monkeypatch.undo()
    assert (seeds.places(words, seeds.sieve(), 0.5) == np.unique(np.concatenate(parts), axis=0)).all()


def test_frequencies_count_every_text(spark):
    seeds = Seeds.of(pa.chunked_array([["a b c", "b c d", ""]]), 2)
    texts = spark.createDataFrame([(1, "A b a b"), (2, "b c"), (3, None), (4, ""), (5, "a b")], "doc_id long, text string").repartition(3)
    counts = dict(zip(zip(seeds.text.tolist(), seeds.place.tolist()), seeds.frequencies(texts).tolist()))
    assert counts == {(0, 0): 3, (0, 1): 1, (1, 0): 1, (1, 1): 0}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c d", 5)], "item_id long, text string, item int")
    assert find_copies(docs.limit(0), items).collect() == find_copies(docs, items.limit(0)).collect() == []
    assert [tuple(r) for r in find_copies(docs, items).collect()] == [(1, 1, 1.0, 4)]
