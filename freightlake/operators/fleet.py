"""Who drove what, how full trucks run, and what waits in the warehouses.

Ordered results use :mod:`freightlake.operators.sequence`, so a driver or vehicle
with a large share of all events is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightlake.functions.columns import MICROS_PER_HOUR
from freightlake.operators.sequence import dealt_anew, ordered_scan, runs
from freightlake.schema import DELIVERED, PICKED_UP


def driver_vehicle_history(events: DataFrame) -> DataFrame:
    """Periods in which each driver's events name the same vehicle, one after the other.

    Events are ordered by time, then event id; those without a driver, vehicle
    or time are passed over. A period lasts until the next one starts.
    """
    known = events.where("driver_id is not null and vehicle_id is not null and event_timestamp is not null")
    periods = runs(known, "driver_id", "event_timestamp", ["event_timestamp", "event_id"], "vehicle_id")
    return periods.select("driver_id", F.col("run_no").alias("period_no"), "vehicle_id", F.col("first_event_timestamp").alias("valid_from"),
                          F.col("next_ts").alias("valid_to"), F.col("rows").alias("events"))


def carriages(events: DataFrame) -> DataFrame:
    """When each vehicle carried each shipment: from the first PICKED_UP to the first DELIVERED at or after it."""
    pair = ["vehicle_id", "shipment_id"]
    timed = events.where("vehicle_id is not null and event_timestamp is not null").select(*pair, "status", "event_timestamp")
    picked = timed.where(F.col("status") == PICKED_UP).groupBy(*pair).agg(F.min("event_timestamp").alias("picked_at"))
    delivered = timed.where(F.col("status") == DELIVERED).join(dealt_anew(picked), pair).where("event_timestamp >= picked_at")
    return delivered.groupBy(*pair).agg(F.min("picked_at").alias("picked_at"), F.min("event_timestamp").alias("delivered_at"))


def vehicle_utilisation(events: DataFrame) -> DataFrame:
    """Carriages per vehicle, hours with cargo aboard, and the most carriages under way at once.

    A sweep over the moments at which carriages start and end keeps the number
    under way. A carriage that ends as another starts doesn't overlap it, and one
    that ends at once is never under way.
    """
    trips = carriages(events)
    ends = F.explode(F.array(F.struct(F.col("picked_at").alias("at"), F.lit(1).alias("change")), F.struct(F.col("delivered_at").alias("at"), F.lit(-1).alias("change"))))
    changes = trips.select("vehicle_id", ends.alias("e")).groupBy("vehicle_id", F.col("e.at").alias("at")).agg(F.sum("e.change").cast("int").alias("change"))
    swept = ordered_scan(changes, "vehicle_id", "at", ["at"], previous_of="at", count_when=F.col("change"))
    loaded = F.when(F.col("running_count") - F.col("change") > 0, F.unix_micros("at") - F.unix_micros("previous_value")).otherwise(0)
    use = swept.groupBy("vehicle_id").agg((F.sum(loaded) / F.lit(float(MICROS_PER_HOUR))).alias("hours_loaded"), F.max("running_count").alias("max_at_once"))
    return trips.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("carriages")).join(use, "vehicle_id").select(
        "vehicle_id", "carriages", "hours_loaded", "max_at_once")


def warehouse_backlog_hourly(events: DataFrame) -> DataFrame:
    """Shipments opened, closed and left open per origin warehouse and UTC hour, quiet hours included.

    A shipment opens with its earliest event, which also names its warehouse, and
    closes with its earliest DELIVERED event. Each warehouse's hours run from its
    first opening to the newest event of all.
    """
    timed = events.where(F.col("event_timestamp").isNotNull())
    hour = lambda ts: F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR))
    last_hour = timed.agg(hour(F.max("event_timestamp"))).scalar()
    shipments = timed.groupBy("shipment_id").agg(
        F.min(F.struct("event_timestamp", "event_id", "warehouse")).alias("first"),
        F.min(F.when(F.col("status") == DELIVERED, F.col("event_timestamp"))).alias("closed_at"))
    moves = shipments.where("first.warehouse is not null").select(F.col("first.warehouse").alias("warehouse"), F.explode(F.array(
        F.struct(hour(F.col("first.event_timestamp")).alias("hour"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct(hour(F.col("closed_at")).alias("hour"), F.lit(0).alias("opened"), F.lit(1).alias("closed")))).alias("m")).where("m.hour is not null")
    counts = moves.groupBy("warehouse", "m.hour").agg(F.sum("m.opened").alias("opened"), F.sum("m.closed").alias("closed"))
    hours = counts.groupBy("warehouse").agg(F.min("hour").alias("first")).select("warehouse", F.explode(F.sequence("first", last_hour)).alias("hour"))
    so_far = Window.partitionBy("warehouse").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)  # a row for each hour
    filled = hours.join(counts, ["warehouse", "hour"], "left").na.fill(0, ["opened", "closed"])
    return filled.select("warehouse", F.timestamp_micros(F.col("hour") * MICROS_PER_HOUR).alias("hour_start"), "opened", "closed",
                         F.sum(F.col("opened") - F.col("closed")).over(so_far).alias("open_at_end"))
