"""How far the sources of a language differ in their words.

A language keeps the terms that enough of its documents have. Each source, and the
language as a whole, gives every kept term a smoothed share, as an integer in
billionths. The gap between two shares p and q is (p - q)^2 / (p + q), rounded
down. All arithmetic is exact.

Terms with the same counts have the same gap. So they are grouped into cells by
(count in the source, count in the language), the gap is computed and ranked once
for each cell, and only the cells that reach the report are expanded into terms.
Pairs of sources are compared in the same way: terms that only one of the two has
come from its cells, and single terms are looked up only where both have them.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlake.llm import terms
from freightlake.llm.tables import resettled, stored

#: Documents of a language that a kept term needs, and terms reported for each source.
LEAST_DOCS, TOP_TERMS = 10, 10
SCALE = 1_000_000_000
#: Counts that a task holds before it passes them on.
HELD_COUNTS = 300_000

_LETTERS = terms.letter_table()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, source, term, n, docs): occurrences, and documents with the term, of part of the rows."""
    uses, docs = defaultdict(Counter), defaultdict(Counter)

    def made():
        found = [(*group, term.decode(), n, docs[group][term]) for group, own in uses.items() for term, n in own.items()]
        columns = zip(*found, strict=True) if found else [[]] * 5
        types = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()]
        uses.clear()
        docs.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["lang", "source", "term", "n", "docs"])

    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns[:2]), batch.column(2), strict=True):
            words = terms.split(text.as_py(), _LETTERS)
            uses[lang, source].update(words)
            docs[lang, source].update(set(words))
        if sum(map(len, uses.values())) >= HELD_COUNTS:
            yield made()
    yield made()


def _share(n: Column, total: Column, kept: Column) -> Column:
    """1 + floor(SCALE * (n + 2) / (total + 2 * kept)); decimals, as the product may exceed 64 bits."""
    whole = lambda c: c.cast("decimal(20,0)")
    up, down = whole(n + 2) * F.lit(SCALE).cast("decimal(10,0)"), whole(F.greatest(total + 2 * kept, F.lit(1)))
    return F.call_function("div", up, down) + 1


def _gap(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _ranked(frame: DataFrame, part: str) -> DataFrame:
    return frame.select("lang", "source", F.lit(part).alias("part"), "item", F.col("value").cast("long").alias("value"), F.col("rank").cast("int").alias("rank"))


def _top_terms(counts: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    """The ``top`` terms of each source that it uses more than its language does."""
    group, cell = ["lang", "source"], ["lang", "source", "n", "lang_n"]
    p, q = _share(F.col("n"), F.col("total"), F.col("kept")), _share(F.col("lang_n"), F.col("lang_total"), F.col("kept"))
    cells = (counts.groupBy(*cell).agg(F.count("*").alias("terms")).join(groups, group)
             .select(*cell, "terms", p.alias("p"), q.alias("q")).filter("p > q").withColumn("value", _gap(F.col("p"), F.col("q"))))
    by_value = Window.partitionBy(*group).orderBy(F.desc("value"))
    # Each value has a term at least, so no more than ``top`` values can reach the report.
    values = (cells.groupBy(*group, "value").agg(F.sum("terms").alias("terms"))
              .withColumn("place", F.row_number().over(by_value)).filter(F.col("place") <= top)
              .withColumn("before", F.coalesce(F.sum("terms").over(by_value.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .filter(F.col("before") < top).select(*group, "value", "before"))
    chosen = cells.join(values, [*group, "value"]).select(*cell, "value", "before")
    ties = Window.partitionBy(*group, "value").orderBy("term")
    found = (counts.join(resettled(chosen), cell).withColumn("place", F.row_number().over(ties)).filter(F.col("place") <= top)
             .withColumn("rank", F.col("before") + F.col("place")).filter(F.col("rank") <= top))
    return _ranked(found.withColumnRenamed("term", "item"), "term")


def _source_pairs(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """The sum of gaps over all kept terms between each source and every other of its language.

    Start as if neither source had any term, and correct that for the terms of
    each alone (from its cells), then for those that both have.
    """
    zero = _share(F.lit(0).cast("long"), F.col("total"), F.col("kept"))
    none = groups.select("lang", "source", "kept", zero.alias("none"))
    shares = counts.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", _share(F.col("n"), F.col("total"), F.col("kept")).alias("p"), zero.alias("none"))
    other = none.select("lang", F.col("source").alias("item"), F.col("none").alias("other_none"))
    pairs = none.join(other, "lang").filter("source <> item")  # the report has a row for each
    p, q, p0, q0 = (F.col(c) for c in ("p", "q", "none", "other_none"))

    cells = shares.groupBy("lang", "source", "none", "p").agg(F.count("*").alias("terms"))
    alone = (cells.join(other, "lang").filter("source <> item")
             .groupBy("lang", "source", "item").agg(F.sum(F.col("terms") * (_gap(p, q0) - _gap(p0, q0))).alias("more")))
    theirs = shares.select("lang", "term", F.col("source").alias("item"), F.col("p").alias("q"), F.col("none").alias("other_none"))
    both = (shares.join(theirs, ["lang", "term"]).filter("source < item")
            .groupBy("lang", "source", "item").agg(F.sum(_gap(p, q) - _gap(p, q0) - _gap(p0, q) + _gap(p0, q0)).alias("more")))
    turned = lambda frame: frame.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "more")
    start = pairs.select("lang", "source", "item", (F.col("kept") * _gap(p0, q0)).alias("more"))
    summed = (start.union(alone).union(turned(alone)).union(both).union(turned(both))
              .groupBy("lang", "source", "item").agg(F.sum("more").alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return _ranked(summed.withColumn("rank", F.row_number().over(order)), "pair")


def audit_sources(docs: DataFrame, least_docs: int = LEAST_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """Compare the sources of each language by their terms.

    Takes ``text``, ``lang`` and ``source``, where null counts as empty. Returns
    ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Part ``pair``
    has every other source of the language with the sum of gaps to it (0 without
    kept terms). Part ``term`` has the ``top`` terms whose share in the source most
    exceeds that in the language. Ranks follow falling values, ties the bytes of
    the item. A term is a run of letters a-z (capitals folded) and characters
    outside ASCII.
    """
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counted = (texts.withColumn("text", F.col("text").cast("binary")).mapInArrow(_count, "lang string, source string, term string, n long, docs long")
               .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    counted = stored(counted, "term-counts")
    kept = (counted.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
            .filter(F.col("docs") >= least_docs).drop("docs"))
    counts = stored(counted.drop("docs").join(resettled(kept), ["lang", "term"]).select("lang", "source", "term", "n", "lang_n"), "kept-terms")

    langs = counts.groupBy("lang", "term").agg(F.first("lang_n").alias("lang_n")).groupBy("lang").agg(F.count("*").alias("kept"), F.sum("lang_n").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0)
    groups = stored(groups, "source-totals")
    return _source_pairs(counts, groups).union(_top_terms(counts, groups, top))
