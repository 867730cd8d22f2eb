"""Shards of nearly equal size by way of fixed virtual slots.

A record's hash puts it into one of ``SLOTS`` virtual slots for good. The bytes
of each slot are summed up, and a small table maps slots to shards: the largest
slot first, each to the shard with the fewest bytes so far. The map is stored
under a version. Rebalancing edits it: a new version moves only the slots that
no longer fit their shard.

Everything is DataFrame code. What is handled in one task has at most as many
rows as there are slots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 8192
#: Bytes that a record takes besides its text.
RECORD_OVERHEAD = 8


def records(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``doc_id``, ``size`` in bytes, ``text_crc32`` and ``virtual_slot`` of each row; a null text is empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return (docs.select("doc_id", (F.octet_length(text) + RECORD_OVERHEAD).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
            .withColumn("virtual_slot", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(slots)).cast("int")))


def slot_loads(rows: DataFrame) -> DataFrame:
    """``virtual_slot``, its ``bytes`` and its ``docs``."""
    return rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("docs"))


def slot_map(loads: DataFrame, shards: int, current: DataFrame | None = None) -> DataFrame:
    """Assign each slot of ``loads`` to a ``shard`` from 0 to ``shards`` - 1.

    With ``current``, an earlier map, a slot stays where it is as long as its
    shard, filled from the largest slot down, doesn't exceed an equal share.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    if current is None:
        placed = loads.withColumn("shard", F.lit(None).cast("int"))
    else:
        filled = F.sum("bytes").over(Window.partitionBy("old").orderBy(F.desc("bytes"), "virtual_slot")
                                     .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        share = loads.agg((F.sum("bytes") / shards).alias("share"))
        placed = (loads.join(current.select("virtual_slot", F.col("shard").alias("old")), "virtual_slot", "left")
                  .crossJoin(F.broadcast(share))  # one row
                  .withColumn("shard", F.when((F.col("old") < shards) & (filled <= F.col("share")), F.col("old")))
                  .drop("old", "share"))

    slot = F.struct((-F.col("bytes")).alias("minus"), "virtual_slot", "docs", "shard")
    lists = placed.agg(F.sort_array(F.collect_list(slot)).alias("slots"))
    kept = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda shard: F.aggregate(
        F.filter("slots", lambda s: s["shard"] == shard), F.lit(0).cast("long"), lambda total, s: total - s["minus"]))

    def place(state, slot):
        """Add a slot to the shard with the fewest bytes, the first of several."""
        to = (F.array_position(state["fill"], F.array_min(state["fill"])) - 1).cast("int")
        return F.struct(
            F.transform(state["fill"], lambda total, k: F.when(k == to, total - slot["minus"]).otherwise(total)).alias("fill"),
            F.concat(state["shards"], F.array(to)).alias("shards"))

    free = F.filter("slots", lambda s: s["shard"].isNull())
    start = F.struct(kept.alias("fill"), F.array().cast("array<int>").alias("shards"))
    chosen = F.aggregate(free, start, place, lambda state: state["shards"])
    fixed = lists.select(F.explode(F.filter("slots", lambda s: s["shard"].isNotNull())).alias("slot")).select("slot", "slot.shard")
    dealt = (lists.select(F.explode(F.arrays_zip(free.alias("slot"), chosen.alias("shard"))).alias("pair"))
             .select("pair.slot", "pair.shard"))
    return fixed.union(dealt).select("slot.virtual_slot", "shard", (-F.col("slot.minus")).alias("bytes"), "slot.docs")


def store_map(mapping: DataFrame, folder: str, version: int) -> DataFrame:
    """Write a version of the map, which must be new, and read it back."""
    mapping.write.parquet(f"{folder}/version={version}")
    return load_map(mapping.sparkSession, folder, version)


def load_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{folder}/version={version}")


def place_records(rows: DataFrame, mapping: DataFrame) -> DataFrame:
    """Add ``shard`` and ``position``, the record's place in its shard counted from 0.

    Positions follow the slots of a shard and the ids within a slot. Repeated
    rows take places of their own; null ids come first.
    """
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = mapping.select("virtual_slot", "shard", F.coalesce(F.sum("docs").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return (rows.withColumn("rank", F.row_number().over(within))
            .join(F.broadcast(starts), "virtual_slot")  # one row for each slot
            .withColumn("position", F.col("start") + F.col("rank") - 1).drop("start", "rank"))
