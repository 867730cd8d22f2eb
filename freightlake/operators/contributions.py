"""What each shipment contributes to each group of the gold tables.

One row per (kind of group, group, shipment) holds the sums that the KPI marts are
made of. All of them are integers, so the contributions of rows that a later copy
replaced can be taken away again exactly, and a group's distinct shipments are the
number of its rows. That makes the marts maintainable: a refresh adds up the changed
events instead of reading all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlake.functions import columns as C
from freightlake.operators.star import date_key
from freightlake.schema import DELIVERED

GROUP = ["kind", "group_key"]
KEYS = [*GROUP, "shipment_id"]
SUMS = ["events", "delivered", "delayed", "elapsed_sum", "elapsed_n", "speed_sum", "speed_n", "fuel_sum", "fuel_n", "low_fuel", "high_speed"]


def _groups() -> dict[str, Column]:
    """The groups that an event belongs to, as text; NULL for none."""
    ts = F.col("event_timestamp")
    return {
        "driver": F.col("driver_id"), "vehicle": F.col("vehicle_id"), "warehouse": F.col("warehouse"), "destination": F.col("destination"),
        "status": F.col("status"), "hour": date_key(ts).cast("string"), "date": C.utc_date(ts).cast("string"),
    }


def contributions(events: DataFrame, sign: int = 1) -> DataFrame:
    """Contributions of clean events to all their groups; with ``sign`` -1, what their removal changes."""
    one = F.lit(1)
    parts = {
        "events": one, "delivered": F.when(F.col("status") == DELIVERED, one), "delayed": F.when(F.col("is_delayed"), one),
        "low_fuel": F.when(F.col("fuel_risk") == "LOW_FUEL", one), "high_speed": F.when(F.col("speed_risk") == "HIGH_SPEED", one),
    }
    for name, source in (("elapsed", "elapsed_minutes"), ("speed", "vehicle_speed_kmh"), ("fuel", "fuel_level_pct")):
        parts |= {f"{name}_sum": F.col(source), f"{name}_n": F.when(F.col(source).isNotNull(), one)}
    groups = F.array(*[F.struct(F.lit(kind).alias("kind"), key.alias("group_key")) for kind, key in _groups().items()])
    rows = events.select("shipment_id", F.explode(groups).alias("g"), *[F.coalesce(parts[s].cast("long") * sign, F.lit(0)).alias(s) for s in SUMS])
    return add_up(rows.where(F.col("g.group_key").isNotNull()).select("g.*", "shipment_id", *SUMS))


def add_up(rows: DataFrame) -> DataFrame:
    """One row per group and shipment."""
    return rows.groupBy(*KEYS).agg(*[F.sum(s).alias(s) for s in SUMS])


def group_totals(rows: DataFrame) -> DataFrame:
    """Sums of each group and its distinct ``shipments``."""
    return rows.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("shipments"), *[F.sum(s).alias(s) for s in SUMS])


def _mean(name: str) -> Column:
    return F.when(F.col(f"{name}_n") > 0, F.col(f"{name}_sum").cast("double") / F.col(f"{name}_n"))


def _calendar(date: Column) -> dict[str, Column]:
    return {"event_date": date, "year": F.year(date), "month": F.month(date), "day": F.dayofmonth(date)}


def gold_columns() -> dict[str, tuple[str, list[str], dict[str, Column]]]:
    """Per mart and dimension: the kind of group it has a row for, its key columns, and its columns from the group's totals."""
    key = F.col("group_key")
    status = {"status": key, "delivery_progress": C.delivery_progress(key)}
    hour = {**_calendar(F.to_date(F.substring(key, 1, 8), "yyyyMMdd")), "hour": F.substring(key, 9, 2).cast("int"), "date_sk": key.cast("long")}
    member = lambda name: {name: key, f"{name.removesuffix('_id')}_sk": C.surrogate_key(key)}
    return {
        "dim_driver": ("driver", ["driver_id"], member("driver_id")),
        "dim_vehicle": ("vehicle", ["vehicle_id"], member("vehicle_id")),
        "dim_warehouse": ("warehouse", ["warehouse"], member("warehouse")),
        "dim_destination": ("destination", ["destination"], member("destination")),
        "dim_status": ("status", ["status"], {**status, "status_sk": C.surrogate_key(key)}),
        "dim_date": ("hour", ["date_sk"], hour),
        "warehouse_kpi": ("warehouse", ["warehouse"], {
            "warehouse": key, "total_shipments": F.col("shipments"), "delivered_shipments": F.col("delivered"),
            "delayed_events": F.col("delayed"), "avg_elapsed_minutes": _mean("elapsed")}),
        "driver_kpi": ("driver", ["driver_id"], {
            "driver_id": key, "shipments_handled": F.col("shipments"), "completed_deliveries": F.col("delivered"),
            "avg_speed": _mean("speed"), "avg_fuel": _mean("fuel")}),
        "vehicle_kpi": ("vehicle", ["vehicle_id"], {
            "vehicle_id": key, "avg_fuel": _mean("fuel"), "low_fuel_events": F.col("low_fuel"), "high_speed_events": F.col("high_speed")}),
        "status_kpi": ("status", ["status"], {**status, "total_events": F.col("events"), "total_shipments": F.col("shipments")}),
        "daily_kpi": ("date", ["event_date"], {
            **_calendar(key.cast("date")), "total_events": F.col("events"), "total_shipments": F.col("shipments"), "delayed_events": F.col("delayed")}),
    }
