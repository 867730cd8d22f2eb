"""Passage removal against a plain dictionary of windows."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from freightlake.llm import substring_dedup
from freightlake.llm.substring_dedup import remove_repeats


def expected(rows, window):
    first = {}
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", text or "") for i, text in rows if i is not None}
    for i in sorted(split):
        for at in range(len(split[i]) - window + 1):
            first.setdefault(tuple(split[i][at: at + window]), (i, at))
    out = {}
    for i, words in split.items():
        gone = set()
        for at in range(len(words) - window + 1):
            if first[tuple(words[at: at + window])] != (i, at):
                gone.update(range(at, at + window))
        out[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    return out


def check(spark, rows, window):
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.n_words, r.n_removed, " ".join(re.findall(r"[^\x20\x09-\x0D]+", r.text)))
           for r in remove_repeats(frame, window).collect() if r.doc_id is not None}
    assert got == expected(rows, window)


def test_random_texts_with_shared_passages(spark):
    rng = random.Random(5)
    passages = [[rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(rng.randint(3, 40))] for _ in range(12)]
    rows = []
    for i in range(150):
        words = [w for _ in range(rng.randint(0, 6)) for w in rng.choice(passages)[rng.randint(0, 3):]]
        for _ in range(rng.randint(0, 2)):
            words.insert(rng.randint(0, len(words)), f"own{i}")
        rows.append((i * 7 % 151, rng.choice([" ", "\n", " \t"]).join(words)))
    for window in (4, 8, 20):
        check(spark, rows, window)


def test_a_shared_passage_leaves_a_task_once():
    """However many batches of a task hold a passage, one row of each of its windows has the common key."""
    line = " ".join(f"w{i}" for i in range(30))
    batches = [pa.RecordBatch.from_arrays([pa.array([i, i + 50]), pa.array([line, f"own{i} {line}"])], names=["doc_id", "text"]) for i in range(50)]
    (out,) = substring_dedup._half_windows(20)(iter(batches))
    (alone,) = substring_dedup._half_windows(20)(iter([batches[0].slice(0, 1)]))
    keys = out.column(0).to_numpy()
    assert len(keys) >= 100 and len(np.unique(keys)) == len(keys)
    assert set(alone.column(0).to_pylist()) <= set(keys.tolist())


def test_odd_rows(spark):
    line = " ".join(f"w{i}" for i in range(25))
    rows = [(1, None), (2, ""), (3, " \n "), (4, line), (5, line), (6, "x " + line + " é y"), (7, "a " * 500), (None, line),
            (8, line + "\n" + line)]
    check(spark, rows, 20)


def test_repeated_rows_keep_the_document(spark):
    line = " ".join(f"w{i}" for i in range(30))
    frame = spark.createDataFrame([(1, line), (1, line), (2, line)], "doc_id long, text string")
    got = sorted((r.doc_id, r.n_removed) for r in remove_repeats(frame).collect())
    assert got == [(1, 0), (1, 0), (2, 30)]


def test_layout_of_kept_words_stays(spark):
    line = " ".join(f"w{i}" for i in range(20))
    frame = spark.createDataFrame([(1, line), (2, f"Own  title\n\n{line}\nown end ")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in remove_repeats(frame).collect()} == {1: line, 2: "Own  title\n\nown end "}


def test_empty_table_and_foreign_columns(spark):
    frame = spark.createDataFrame([], "doc_id long, text string, key string, id string, positions int")
    assert remove_repeats(frame).collect() == []
