"""Keep the star schema and the KPI marts up to date without rebuilding them.

:func:`refresh_gold` compares the clean table with the version of it that the gold
tables show, and reworks only the groups that changed events belong to, or belonged
to before. The steps can be repeated at any point: the version that the gold tables
show is recorded last, and every step leads to the same rows when it runs again.

The table format is the caller's. Delta tables are changed in place; a Parquet table
gets a new snapshot, into which the other rows are copied unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlake.operators import contributions as shares
from freightlake.operators import star
from freightlake.plans.loads import build_marts, build_star, incremental_clean_load
from freightlake.schema import MART_TABLES, SILVER_COLUMNS
from freightlake.sources.tables import cut_lineage, merge_table, new_run_folder, overwrite_table, read_table, source_table, table_version

#: What each shipment contributes to each group, and the version of the clean table that gold shows.
CONTRIBUTIONS, SHOWN = "shipment_contributions", "shown_version"


def _record(spark: SparkSession, root: str, version: int, format: str) -> None:
    overwrite_table(spark.createDataFrame([(version,)], "clean_version long"), f"{root}/{SHOWN}", format)


def build_gold(spark: SparkSession, clean_path: str, root: str, format: str = "parquet") -> None:
    """Build all gold tables under ``root`` from the clean table, ready for :func:`refresh_gold`."""
    version = table_version(spark, clean_path, format)
    events = read_table(spark, clean_path, format, version)
    build_star(spark, events, root, format)
    build_marts(spark, root, format)
    rows = shares.contributions(events).withColumn("clean_version", F.lit(version).cast("long"))
    overwrite_table(rows, f"{root}/{CONTRIBUTIONS}", format)
    _record(spark, root, version, format)


def changed_events(spark: SparkSession, clean_path: str, since: int, version: int, format: str = "parquet") -> tuple[DataFrame, DataFrame]:
    """Rows that came into the clean table after version ``since``, and the rows that they replaced.

    Clean tables grow by landing time, so the new rows are those that landed
    later than all rows of the earlier version.
    """
    before = read_table(spark, clean_path, format, since)
    newest = before.agg(F.max("ingestion_timestamp")).first()[0]
    fresh = read_table(spark, clean_path, format, version)
    if newest is not None:
        fresh = fresh.where(F.col("ingestion_timestamp") > F.lit(newest))
    return fresh, before.join(fresh.select("event_id"), "event_id", "left_semi").select(*before.columns)


def _add_contributions(spark: SparkSession, changes: DataFrame, path: str, version: int, format: str) -> None:
    """Add changes to the stored contributions, unless an interrupted run has done so already."""
    stored = read_table(spark, path, format)
    if stored.agg(F.max("clean_version")).first()[0] == version:
        return
    known = stored.join(changes.select(*shares.KEYS), shares.KEYS, "left_semi").select(*changes.columns)
    summed = shares.add_up(known.unionByName(changes)).withColumn("clean_version", F.lit(version).cast("long"))
    merge_table(spark, summed.withColumn("gone", F.col("events") == 0), path, shares.KEYS, format, deleted="gone")


def refresh_gold(spark: SparkSession, clean_path: str, root: str, format: str = "parquet") -> dict[str, int]:
    """Bring the gold tables under ``root`` up to the clean table's newest version.

    Returns the number of groups reworked in each dimension and mart; nothing is
    written, and nothing returned, if the clean table hasn't changed.
    """
    shown = read_table(spark, f"{root}/{SHOWN}", format).first()[0]
    version = table_version(spark, clean_path, format)
    if shown == version:
        return {}
    fresh, replaced = changed_events(spark, clean_path, shown, version, format)
    changes = shares.add_up(shares.contributions(fresh).unionByName(shares.contributions(replaced, sign=-1)))
    changes = cut_lineage(changes.where(" or ".join(f"{s} <> 0" for s in shares.SUMS)))

    merge_table(spark, star.build_fact(fresh), f"{root}/fact_shipment_events", ["event_id"], format)
    _add_contributions(spark, changes, f"{root}/{CONTRIBUTIONS}", version, format)

    touched = changes.select(*shares.GROUP).distinct()
    rows = read_table(spark, f"{root}/{CONTRIBUTIONS}", format).join(touched, shares.GROUP, "left_semi")
    totals = cut_lineage(touched.join(shares.group_totals(rows), shares.GROUP, "left"))
    groups = {row["kind"]: row["count"] for row in totals.groupBy("kind").count().collect()}  # a row for each kind
    reworked = {}
    for name, (kind, keys, columns) in shares.gold_columns().items():
        reworked[name] = groups.get(kind, 0)
        if reworked[name]:
            gone = F.col("events").isNull().alias("gone")
            source = totals.where(F.col("kind") == kind).select(*[c.alias(n) for n, c in columns.items()], gone)
            merge_table(spark, source, f"{root}/{name}", keys, format, deleted="gone")
    _record(spark, root, version, format)
    return reworked


def mart_measures(spark: SparkSession, root: str, format: str = "parquet") -> DataFrame:
    """All measures of the five marts, one per row: ``mart``, ``group_key``, ``measure`` and ``value``."""
    attributes = {"delivery_progress", "year", "month", "day"}
    parts = []
    for name in MART_TABLES:
        (key,) = shares.gold_columns()[name][1]
        mart = read_table(spark, f"{root}/{name}", format)
        measures = [c for c in mart.columns if c != key and c not in attributes]
        doubles = mart.select(F.lit(name).alias("mart"), F.col(key).cast("string").alias("group_key"), *[F.col(c).cast("double").alias(c) for c in measures])
        parts.append(doubles.unpivot(["mart", "group_key"], measures, "measure", "value"))
    first, *others = parts
    for part in others:
        first = first.unionByName(part)
    return first


def gold_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build gold from ``silver_shipments``, merge the newly landed raw rows and rework what they change.

    Returns the measures of the five updated marts.
    """
    run = new_run_folder(spark, "gold-upkeep")
    clean_path, root = f"{run}/silver", f"{run}/gold"
    merge_table(spark, source_table(spark, folder, "silver_shipments").select(*SILVER_COLUMNS), clean_path, ["event_id"])
    build_gold(spark, clean_path, root)
    incremental_clean_load(spark, source_table(spark, folder, "bronze_shipments"), clean_path)
    refresh_gold(spark, clean_path, root)
    return mart_measures(spark, root)
