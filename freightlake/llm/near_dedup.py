"""Groups of near-duplicate documents from bottom-k sketches.

Two documents are linked if the Jaccard similarity of their sets of five-word
shingles is at least 0.75. Words are runs of bytes outside ASCII white space,
with A-Z lower-cased; a text of one to four words has one shingle, all of it.

One hash function orders all shingles. A document's sketch is the lowest
``SKETCH`` hashes of its set. Linked sets share three quarters of the lowest
hashes of their union on average, and fewer than ``COMMON`` of 32 with a
probability below 3e-7. So two linked sketches, ordered from the rarest value
to the most frequent, meet among their first values, and only these go into the
inverted lists. Passages that many documents share are frequent and stay out.

Documents with equal sets are one class and go on as one. Those of which more
than a quarter of the set occurs in no other candidate can't have a link and
drop out. Each inverted list first compares its members with the one that has
the fewest shingles of its own. That is the least edited copy, or the shortest
filling of a template, so a large group needs as many comparisons as it has
members. Only members that are still in different groups, and whose size leaves
room for a partner in the list, are then compared with each other, by longer
sketches of their union. Every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlake.llm import words as W
from freightlake.llm.components import connected_components
from freightlake.llm.tables import resettled, stored

SHINGLE_WORDS = 5
#: Least similarity of a link, in hundredths.
SIMILARITY = 75
#: Hashes in a sketch, and how many of them two linked documents share at least.
SKETCH, COMMON = 32, 11
#: The same for the estimate of a pair's similarity (missed with a probability below 3e-7).
LONG_SKETCH, LONG_COMMON = 256, 156
#: Tasks among which the comparisons with one document are spread.
SPREAD = 64


def _sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted shingle hashes of each text."""
    for texts in W.chunks(column):
        words = W.split(texts, fold_case=True)
        at, hashes = W.windows(words, SHINGLE_WORDS)
        bounds = np.searchsorted(at, words.bounds)
        counts = words.counts()
        short = {}
        for size in range(1, SHINGLE_WORDS):
            if (counts == size).any():
                places, whole = W.windows(words, size)
                short[size] = dict(zip(places.tolist(), W.mix(whole + np.uint64(size)), strict=True))
        hashes = W.signed(hashes)
        for i, count in enumerate(counts.tolist()):
            if 0 < count < SHINGLE_WORDS:
                yield np.array([short[count][int(words.bounds[i])]], dtype=np.uint64).view(np.int64)
            else:
                yield np.unique(hashes[bounds[i]: bounds[i + 1]])


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, sums, others, lowest = [], [], [], []
        for hashes in _sets(batch.column(1)):
            unsigned = hashes.view(np.uint64)
            sizes.append(len(hashes))
            sums.append(int(W.signed(W.mix(unsigned).sum(keepdims=True))[0]))
            others.append(int(W.signed(W.mix(~unsigned).sum(keepdims=True))[0]))
            lowest.append(hashes[:SKETCH])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64()), pa.array(others, pa.int64()),
             pa.array(lowest, pa.list_(pa.int64()))],
            names=["doc_id", "n_shingles", "set_a", "set_b", "sketch"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_sets(batch.column(1)), pa.list_(pa.int64()))], names=["doc", "hashes"])


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each set with the last head, the row without ``other``, before it."""
    head = np.zeros(0, dtype=np.int64)
    for batch in batches:
        pairs = []
        for doc, other, hashes in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), batch.column(3), strict=True):
            own = hashes.values.to_numpy()
            if other is None:
                head = own.copy()
                continue
            common = len(np.intersect1d(head, own, assume_unique=True))
            if 100 * common >= SIMILARITY * (len(head) + len(own) - common):
                pairs.append((doc, other))
        yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], names=["doc", "other"])


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (doc, other) that are similar enough on their full sets.

    A document's set meets those of its partners in up to ``SPREAD`` tasks, one
    after the other, so neither copies of its set nor a large group of partners
    come together.
    """
    pairs = pairs.withColumn("part", F.pmod(F.xxhash64("other"), F.lit(SPREAD)).cast("int"))
    partners = pairs.join(sets.select(F.col("doc").alias("other"), "hashes"), "other").select("doc", "part", "other", "hashes")
    heads = pairs.select("doc", "part").distinct().join(sets, "doc").select("doc", "part", F.lit(None).cast("long").alias("other"), "hashes")
    tasks = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (heads.union(partners).repartition(tasks, "doc", "part")
            .sortWithinPartitions("doc", "part", F.col("other").asc_nulls_first())
            .mapInArrow(_confirm, "doc long, other long"))


def _possible(a: str, b: str) -> Column:
    """Whether two sets can be similar enough by their sizes and how much of them others share."""
    size, shared = F.col(f"{a}.size") + F.col(f"{b}.size"), F.least(f"{a}.shared", f"{b}.shared")
    return shared * 100 >= (size - shared) * SIMILARITY


def _room() -> Column:
    """``SIMILARITY`` times the size of the largest set that can be similar enough to this one."""
    return F.col("shared") * (100 + SIMILARITY) - F.col("size") * SIMILARITY


def _alike(a: str, b: str) -> Column:
    """Whether two sets are likely to be similar enough by the sketch of their union."""
    in_both = F.array_intersect(f"{a}.sketch", f"{b}.sketch")
    union = F.slice(F.array_sort(F.array_union(f"{a}.sketch", f"{b}.sketch")), 1, LONG_SKETCH)
    whole = F.greatest(f"{a}.size", f"{b}.size") <= LONG_SKETCH
    exact = F.size(in_both) * 100 >= (F.col(f"{a}.size") + F.col(f"{b}.size") - F.size(in_both)) * SIMILARITY
    return F.when(whole, exact).otherwise(F.size(F.array_intersect(union, in_both)) * LONG_SKETCH >= F.size(union) * LONG_COMMON)


def _inverted_lists(classes: DataFrame) -> DataFrame:
    """(value, doc): the rarest retained values of each class, if others have them too."""
    values = classes.select("doc", F.explode("sketch").alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("docs")).filter("docs > 1")
    shared = (values.join(resettled(shared), "value")
              .groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("docs", "value"))).alias("shared")))
    # the values that no other document has are the rarest and take up the first places
    length = F.least("size", F.lit(SKETCH))
    places = F.size("shared") - F.ceil(length * COMMON / SKETCH) + 1
    return (classes.select("doc", "size").join(shared, "doc").filter(places > 0)
            .select(F.explode(F.slice("shared", F.lit(1), places.cast("int"))["value"]).alias("value"), "doc"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The group of near duplicates that each document belongs to.

    Takes ``doc_id`` (integer) and ``text``; returns one row per row with
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that links
    lead to) and ``kept`` (whether that is the document's own id). A null or
    empty text has no shingles and is a component of its own. Rows with a null
    id are in the components of their text, but their ids don't count: where
    no other row is in it, ``component_id`` is null and ``kept`` is true.
    Repeated rows have equal results.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sets = stored(texts.mapInArrow(_sketches, "doc_id long, n_shingles long, set_a long, set_b long, sketch array<long>"), "sketches")

    first = sets.filter("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("doc"))
    members = stored(sets.join(resettled(first), ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("doc")).otherwise(F.col("doc_id")).alias("doc"),
        F.when(F.col("doc") == F.col("doc_id"), F.col("sketch")).alias("sketch")), "classes")
    classes = (members.filter("sketch is not null").dropDuplicates(["doc_id"])
               .select("doc", F.col("n_shingles").alias("size"), "sketch"))

    lists = stored(_inverted_lists(classes), "lists")
    sets = stored(texts.join(lists.select(F.col("doc").alias("doc_id")).distinct(), "doc_id")
                  .dropDuplicates(["doc_id"]).mapInArrow(_full_sets, "doc long, hashes array<long>"), "sets")
    alone = (sets.select("doc", F.explode("hashes").alias("hash")).groupBy("hash").agg(F.count("*").alias("docs"), F.min("doc").alias("doc"))
             .filter("docs = 1").groupBy("doc").agg(F.count("*").alias("alone")))
    able = stored(sets.join(alone, "doc", "left").select(
        "doc", F.size("hashes").alias("size"), (F.size("hashes") - F.coalesce("alone", F.lit(0))).alias("shared"),
        F.slice("hashes", 1, LONG_SKETCH).alias("sketch")).filter(F.col("shared") * 100 >= F.col("size") * SIMILARITY), "able")
    lists = stored(lists.join(able.drop("sketch"), "doc"), "lists")

    least_own = F.struct((F.col("size") - F.col("shared")).alias("own"), "doc", "size", "shared")
    heads = lists.groupBy("value").agg(F.min(least_own).alias("head"))
    stars = (lists.alias("own").join(resettled(heads), "value").filter((F.col("doc") != F.col("head.doc")) & _possible("own", "head"))
             .select(F.col("head.doc").alias("doc"), F.col("own.doc").alias("other")).distinct())
    stars = stored(stars.join(able.alias("a"), stars["doc"] == F.col("a.doc")).join(able.alias("b"), F.col("other") == F.col("b.doc"))
                   .filter(_alike("a", "b")).select(stars["doc"], "other"), "stars")
    roots = connected_components(_links(stars, sets))

    placed = lists.join(roots.withColumnRenamed("node", "doc"), "doc", "left").withColumn("root", F.coalesce("root", "doc"))
    mixed = (placed.groupBy("value").agg(
        F.min("root").alias("low"), F.max("root").alias("high"), F.min(F.struct(F.col("size") - F.col("shared"), "doc", "root")).alias("head"),
        F.min("size").alias("smallest"), F.max(_room()).alias("widest"))
        .filter("low < high").select("value", F.col("head.root").alias("main"), "smallest", "widest"))
    placed = stored(placed.join(resettled(mixed), "value")
                    .filter((_room() >= F.col("smallest") * SIMILARITY) & (F.col("widest") >= F.col("size") * SIMILARITY))
                    .drop("smallest", "widest"), "mixed")
    values = placed.groupBy("doc").agg(F.collect_list("value").alias("values"))
    placed = placed.join(values.join(able.select("doc", "sketch"), "doc"), "doc")
    # members outside the head's group, each with all in other groups, in the first list that they share
    rest = (placed.filter("root != main").alias("a").join(placed.alias("b"), F.col("a.value") == F.col("b.value"))
            .filter((F.col("a.root") != F.col("b.root")) & ((F.col("b.root") == F.col("b.main")) | (F.col("a.doc") < F.col("b.doc")))
                    & _possible("a", "b") & (F.array_min(F.array_intersect("a.values", "b.values")) == F.col("a.value")) & _alike("a", "b"))
            .select(F.least("a.doc", "b.doc").alias("doc"), F.greatest("a.doc", "b.doc").alias("other")))
    tried = stars.select(F.least("doc", "other").alias("doc"), F.greatest("doc", "other").alias("other"))
    rest = stored(rest.distinct().join(tried, ["doc", "other"], "left_anti"), "rest")
    roots = connected_components(_links(rest, sets).union(roots))

    return (members.join(roots.withColumnRenamed("node", "doc"), "doc", "left")
            .select("doc_id", "n_shingles", F.coalesce("root", "doc").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
