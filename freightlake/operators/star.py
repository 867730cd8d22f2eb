"""Clean events -> star schema: six dimensions and the event fact.

Surrogate keys are deterministic functions of the natural key (a 64-bit
hash; ``yyyyMMddHH`` for the calendar), so the fact can carry its keys
without joining any dimension and every rebuild assigns the same keys.
When the fact must be resolved against dimensions that were already
written, :func:`build_fact` joins them instead; Spark broadcasts those it
measures to be small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlake.functions import columns as C
from freightlake.operators.clean import require
from freightlake.schema import FACT_COLUMNS


def _distinct_members(silver: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct non-NULL members; a NULL key gets no row (there is no unknown member)."""
    return require(silver.select(*cols), cols).distinct()


def dim_driver(silver: DataFrame) -> DataFrame:
    """Each distinct non-NULL driver id, with ``driver_sk``."""
    return _distinct_members(silver, ["driver_id"]).withColumn("driver_sk", C.surrogate_key("driver_id"))


def dim_vehicle(silver: DataFrame) -> DataFrame:
    """Each distinct non-NULL vehicle id, with ``vehicle_sk``."""
    return _distinct_members(silver, ["vehicle_id"]).withColumn("vehicle_sk", C.surrogate_key("vehicle_id"))


def dim_warehouse(silver: DataFrame) -> DataFrame:
    """Each distinct non-NULL origin warehouse, with ``warehouse_sk``."""
    return _distinct_members(silver, ["warehouse"]).withColumn("warehouse_sk", C.surrogate_key("warehouse"))


def dim_destination(silver: DataFrame) -> DataFrame:
    """Each distinct non-NULL destination, with ``destination_sk``."""
    return _distinct_members(silver, ["destination"]).withColumn(
        "destination_sk", C.surrogate_key("destination")
    )


def dim_status(silver: DataFrame) -> DataFrame:
    """Each distinct (status, delivery_progress), with ``status_sk``.

    Progress follows from the status, so the key hashes the status alone.
    """
    return _distinct_members(silver, ["status", "delivery_progress"]).withColumn(
        "status_sk", C.surrogate_key("status")
    )


def date_key(ts) -> F.Column:
    """``yyyyMMddHH`` of a timestamp in UTC, as a long."""
    d = C.utc_date(ts)
    return (
        F.year(d).cast("long") * 1_000_000
        + F.month(d) * 10_000
        + F.dayofmonth(d) * 100
        + C.utc_hour(ts)
    ).cast("long")


def dim_date(silver: DataFrame) -> DataFrame:
    """One row per observed UTC (date, hour) of ``event_timestamp``; no gaps filled."""
    ts = F.col("event_timestamp")
    return (
        silver.where(ts.isNotNull())
        .select(*C.calendar_parts(ts), date_key(ts).alias("date_sk"))
        .distinct()
    )


def build_dimensions(silver: DataFrame) -> dict[str, DataFrame]:
    """All six dimensions, by table name."""
    return {
        "dim_driver": dim_driver(silver),
        "dim_vehicle": dim_vehicle(silver),
        "dim_warehouse": dim_warehouse(silver),
        "dim_destination": dim_destination(silver),
        "dim_status": dim_status(silver),
        "dim_date": dim_date(silver),
    }


def duplicate_keys(dim: DataFrame, sk: str) -> DataFrame:
    """Surrogate key values held by more than one dimension row (should be empty)."""
    return dim.groupBy(sk).count().where(F.col("count") > 1)


def _member_key(natural: str) -> F.Column:
    """Surrogate key of a natural value, NULL when the value is NULL."""
    return F.when(F.col(natural).isNotNull(), C.surrogate_key(natural))


def fact_with_keys(silver: DataFrame) -> DataFrame:
    """The one-row-per-event fact, keys computed from the natural values (no joins)."""
    return silver.select(
        "event_id",
        "shipment_id",
        _member_key("driver_id").alias("driver_sk"),
        _member_key("vehicle_id").alias("vehicle_sk"),
        _member_key("warehouse").alias("warehouse_sk"),
        _member_key("destination").alias("destination_sk"),
        _member_key("status").alias("status_sk"),
        date_key("event_timestamp").alias("date_sk"),
        *FACT_COLUMNS[8:],
    )


def build_fact(silver: DataFrame, dims: dict[str, DataFrame] | None = None,
               date_join: str = "hour") -> DataFrame:
    """The event fact.

    Without ``dims`` the keys are computed directly (one narrow projection).
    With ``dims`` (the written dimension tables) each key is looked up by a
    left join, so an event with a NULL natural value keeps a NULL key.

    ``date_join="hour"`` (default) gives one row per event. ``"date"`` joins
    the calendar on the date alone, repeating each event once per observed
    hour of its day (a compatibility mode for marts defined that way).
    """
    if date_join not in ("hour", "date"):
        raise ValueError("date_join must be 'hour' or 'date'")
    if dims is None and date_join == "hour":
        return fact_with_keys(silver)
    ts = F.col("event_timestamp")
    events = silver.withColumn("_date", C.utc_date(ts)).withColumn("_date_sk", date_key(ts))
    if dims is None:
        events = events.withColumns(
            {
                "driver_sk": _member_key("driver_id"),
                "vehicle_sk": _member_key("vehicle_id"),
                "warehouse_sk": _member_key("warehouse"),
                "destination_sk": _member_key("destination"),
                "status_sk": _member_key("status"),
            }
        )
        calendar = dim_date(silver)
    else:
        for name, key in [("dim_driver", "driver_id"), ("dim_vehicle", "vehicle_id"),
                          ("dim_warehouse", "warehouse"), ("dim_destination", "destination")]:
            events = events.join(dims[name], key, "left")
        events = events.join(dims["dim_status"], ["status", "delivery_progress"], "left")
        calendar = dims["dim_date"]
    if date_join == "hour":
        cal = calendar.select(F.col("date_sk").alias("_cal_sk"), F.col("date_sk").alias("date_sk"))
        joined = events.join(cal, events["_date_sk"] == cal["_cal_sk"], "left")
    else:
        cal = calendar.select(F.col("event_date").alias("_cal_date"), "date_sk")
        joined = events.join(cal, events["_date"] == cal["_cal_date"], "left")
    return joined.select(*FACT_COLUMNS)


def fact_unmatched_keys(silver: DataFrame) -> DataFrame:
    """Per dimension, fact events whose key is NULL and their share of all events."""
    checks = [
        ("driver", "driver_id"),
        ("vehicle", "vehicle_id"),
        ("warehouse", "warehouse"),
        ("destination", "destination"),
        ("status", "status"),
        ("date", "event_timestamp"),
    ]
    counts = silver.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(src).isNull()).alias(name) for name, src in checks],
    )
    stacked = F.explode(
        F.array(*[F.struct(F.lit(name).alias("dimension"), F.col(name).alias("events_without_key"))
                  for name, _ in checks])
    )
    return counts.select(stacked.alias("s"), "_n").select(
        "s.dimension",
        "s.events_without_key",
        (F.col("s.events_without_key") / F.col("_n")).cast("double").alias("share"),
    )
