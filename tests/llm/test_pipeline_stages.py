"""The corpus pipeline on a small corpus with one case for each stage."""

from __future__ import annotations

import random

from freightlake.llm import bpe


def test_each_stage_takes_effect(spark, tmp_path):
    import corpus_pipeline

    rng = random.Random(7)
    text = lambda n: " ".join(f"w{rng.randint(0, 10 ** 6)}" for _ in range(n))
    clean, passage, item = [text(60) for _ in range(20)], text(25), text(20)
    rows = [*enumerate(clean), (100, clean[3]), (101, clean[4] + " end"), (102, "12 34 --"), (103, None), (104, f"{text(60)} {passage}"),
            (105, f"{text(60)} {passage}"), (106, f"{text(30)} {item}"), (19, clean[19]), (None, text(30))]
    folder = str(tmp_path)
    frame = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars int")
    frame.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == frame.columns
    result = bpe.decode(corpus_pipeline.run(spark, folder)).collect()
    assert sorted(str(r.doc_id) for r in result) == sorted(map(str, [*range(20), 104, 105, None]))
    texts = {r.doc_id: r.text for r in result}
    assert [texts[i] for i in range(20)] == clean
    assert texts[104].endswith(passage) and texts[105] and passage not in texts[105]


def test_documents_without_any_language_label_are_kept(spark):
    import corpus_pipeline

    rows = [(1, "some words", None), (2, "ещё слова", None), (3, "12 34 --", None), (4, None, None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2]
