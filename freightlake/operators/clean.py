"""Raw rows -> clean events: deduplicate, validate, derive.

The clean table holds one row per event id. The copy that represents an
event is chosen first (the most recent landing by broker time, partition,
offset, landing time) and validated afterwards, so an invalid latest copy
keeps the event out even when an older copy was valid.

Choosing a copy is a keyed ``max`` over a struct whose leading fields are
the ordering, which Spark aggregates partially on the map side: an event
id with many copies never concentrates its rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlake.functions import columns as C
from freightlake.schema import BRONZE_COLUMNS, COORDINATES, PAYLOAD_FIELDS, SILVER_COLUMNS

LATEST_COPY_ORDER = ["kafka_timestamp", "kafka_partition", "kafka_offset", "ingestion_timestamp"]


def pick_latest(df: DataFrame, keys: Sequence[str], order: Sequence[str], count_as: str | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    Rows with a NULL key are dropped. With ``count_as`` the number of rows per
    key is added under that name. Runs as a partial/final aggregation.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    best = F.max(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                          F.struct(*[F.col(c) for c in rest]).alias("row")))
    aggs = [best.alias("_best")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    keyed = df
    for k in keys:
        keyed = keyed.where(F.col(k).isNotNull())
    out = keyed.groupBy(*keys).agg(*aggs).select(*keys, "_best.row.*", *([count_as] if count_as else []))
    return out.select(*df.columns, *([count_as] if count_as else []))


# Columns the admission rule and the derived clean-table columns read.
RULE_INPUTS = ["event_id", "shipment_id", "status", "fuel_level_pct", "vehicle_speed_kmh", "temperature_c",
               "estimated_delivery_minutes", "elapsed_minutes", "event_time"]


def _narrow(columns: Sequence[str] | None, required: Sequence[str]) -> list[str]:
    if columns is None:
        return list(BRONZE_COLUMNS)
    wanted = set(columns) | set(required)
    return [c for c in BRONZE_COLUMNS if c in wanted]


def dedupe_events(bronze: DataFrame, with_copies: bool = False, columns: Sequence[str] | None = None) -> DataFrame:
    """The chosen copy per non-NULL event id (before validation).

    ``columns`` limits the raw columns carried through the choice (the
    ordering columns and ``event_id`` are always kept), so a report that
    needs a few fields does not move wide payload text through the shuffle.
    """
    cols = _narrow(columns, ["event_id", *LATEST_COPY_ORDER])
    return pick_latest(bronze.select(*cols), ["event_id"], LATEST_COPY_ORDER,
                       count_as="copies" if with_copies else None)


def require(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``columns`` is NULL (empty strings pass)."""
    for c in columns:
        df = df.where(F.col(c).isNotNull())
    return df


def validate(rows: DataFrame) -> DataFrame:
    """Keep rows that pass the admission rule of the clean table."""
    return rows.where(C.is_valid_event())


def derive(rows: DataFrame) -> DataFrame:
    """Add the six clean-table columns to raw rows, keeping the raw ones unchanged."""
    return rows.withColumns(
        {
            "event_timestamp": C.event_timestamp("event_time"),
            "delivery_progress": C.delivery_progress("status"),
            "is_delayed": C.is_delayed(),
            "fuel_risk": C.fuel_risk(),
            "speed_risk": C.speed_risk(),
            "temperature_risk": C.temperature_risk(),
        }
    )


def clean_events(bronze: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Clean-table rows from raw rows: choose, validate, derive.

    All 27 clean-table columns by default; ``columns`` selects a subset and
    only the raw columns that subset and the rules need are read.
    """
    if columns is None:
        return derive(validate(dedupe_events(bronze))).select(*SILVER_COLUMNS)
    chosen = dedupe_events(bronze, columns=[*columns, *RULE_INPUTS])
    return derive(validate(chosen)).select(*columns)


def mark_valid(bronze: DataFrame) -> DataFrame:
    """Every raw row with ``is_valid``: whether it passes the admission rule."""
    return bronze.select(*COORDINATES, "ingestion_timestamp", "event_id", C.is_valid_event().alias("is_valid"))


def distinct_records(bronze: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per topic record (topic, partition, offset): replayed landings collapse.

    The first landing of each record is kept. ``columns`` limits the raw
    columns carried (coordinates and landing time are always kept).
    """
    cols = _narrow(columns, [*COORDINATES, "ingestion_timestamp"])
    return pick_latest(
        bronze.select(*cols).withColumn("_first", -F.unix_micros("ingestion_timestamp")),
        COORDINATES, ["_first"],
    ).drop("_first")


def rejected_events(bronze: DataFrame) -> DataFrame:
    """Distinct records that fail an admission rule, with the first rule broken."""
    return (
        distinct_records(bronze, [*PAYLOAD_FIELDS, "raw_json"])
        .select(*COORDINATES, "event_id", "raw_json", C.rejection_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
    )
