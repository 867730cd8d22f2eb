"""KPI marts and grouped reports over clean events.

Every mart is one keyed aggregation over event rows that carry natural
keys (the clean table, or the fact joined back to its dimensions). Spark
runs each as a partial aggregation before the shuffle, so a hot group
(a warehouse, a date, a reused shipment id) is pre-combined on every map
task. Distinct shipment counts are exact and are not additive across
groups, so marts are recomputed rather than merged incrementally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlake.functions import columns as C
from freightlake.schema import DELIVERED


def _nonnull(df: DataFrame, *cols: str) -> DataFrame:
    for c in cols:
        df = df.where(F.col(c).isNotNull())
    return df


def _delivered() -> F.Column:
    return F.count_if(F.col("status") == DELIVERED)


def _delayed() -> F.Column:
    return F.count_if(F.col("is_delayed"))


def warehouse_kpi(events: DataFrame) -> DataFrame:
    """Per origin warehouse: distinct shipments, DELIVERED events, delayed events, mean elapsed minutes.

    ``delivered_shipments`` counts DELIVERED events, so two such events of one
    shipment count twice.
    """
    return _nonnull(events, "warehouse").groupBy("warehouse").agg(
        F.count_distinct("shipment_id").alias("total_shipments"),
        _delivered().alias("delivered_shipments"),
        _delayed().alias("delayed_events"),
        F.avg("elapsed_minutes").alias("avg_elapsed_minutes"),
    )


def destination_kpi(events: DataFrame) -> DataFrame:
    """The warehouse mart's measures per destination."""
    return _nonnull(events, "destination").groupBy("destination").agg(
        F.count_distinct("shipment_id").alias("total_shipments"),
        _delivered().alias("delivered_shipments"),
        _delayed().alias("delayed_events"),
        F.avg("elapsed_minutes").alias("avg_elapsed_minutes"),
    )


def driver_kpi(events: DataFrame) -> DataFrame:
    """Per driver: distinct shipments, DELIVERED events, mean speed (zeros included), mean fuel."""
    return _nonnull(events, "driver_id").groupBy("driver_id").agg(
        F.count_distinct("shipment_id").alias("shipments_handled"),
        _delivered().alias("completed_deliveries"),
        F.avg("vehicle_speed_kmh").alias("avg_speed"),
        F.avg("fuel_level_pct").alias("avg_fuel"),
    )


def vehicle_kpi(events: DataFrame) -> DataFrame:
    """Per vehicle: mean fuel, low-fuel events, high-speed events."""
    return _nonnull(events, "vehicle_id").groupBy("vehicle_id").agg(
        F.avg("fuel_level_pct").alias("avg_fuel"),
        F.count_if(F.col("fuel_risk") == "LOW_FUEL").alias("low_fuel_events"),
        F.count_if(F.col("speed_risk") == "HIGH_SPEED").alias("high_speed_events"),
    )


def status_kpi(events: DataFrame) -> DataFrame:
    """Per (status, progress): events and distinct shipments ever seen in that status."""
    return _nonnull(events, "status").groupBy("status", "delivery_progress").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_distinct("shipment_id").alias("total_shipments"),
    )


def _dated(events: DataFrame) -> DataFrame:
    ts = F.col("event_timestamp")
    return events.where(ts.isNotNull()).withColumn("event_date", C.utc_date(ts))


def daily_kpi(events: DataFrame) -> DataFrame:
    """Per UTC event date: events, distinct shipments, delayed events."""
    per_day = _dated(events).groupBy("event_date").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_distinct("shipment_id").alias("total_shipments"),
        _delayed().alias("delayed_events"),
    )
    return per_day.select(
        "event_date",
        F.year("event_date").alias("year"),
        F.month("event_date").alias("month"),
        F.dayofmonth("event_date").alias("day"),
        "total_events",
        "total_shipments",
        "delayed_events",
    )


def daily_kpi_from_fact(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """The daily mart from the stored fact and calendar (inner join on ``date_sk``).

    Over a fact built with ``date_join="date"`` event counts are inflated by
    the number of observed hours of each day; distinct shipment counts are
    unaffected.
    """
    joined = fact.join(dim_date, "date_sk")
    return joined.groupBy("event_date", "year", "month", "day").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_distinct("shipment_id").alias("total_shipments"),
        _delayed().alias("delayed_events"),
    )


def marts_from_star(fact: DataFrame, dims: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The five marts from stored star tables: fact joined to each needed dimension (inner)."""

    def joined(*names: str) -> DataFrame:
        df = fact
        for name in names:
            sk = {"dim_driver": "driver_sk", "dim_vehicle": "vehicle_sk", "dim_warehouse": "warehouse_sk",
                  "dim_status": "status_sk", "dim_date": "date_sk"}[name]
            df = df.join(dims[name], sk)
        return df

    return {
        "warehouse_kpi": warehouse_kpi(joined("dim_warehouse", "dim_status")),
        "driver_kpi": driver_kpi(joined("dim_driver", "dim_status")),
        "vehicle_kpi": vehicle_kpi(joined("dim_vehicle")),
        "status_kpi": status_kpi(joined("dim_status")),
        "daily_kpi": daily_kpi_from_fact(fact, dims["dim_date"]).select(
            "event_date", "year", "month", "day", "total_events", "total_shipments", "delayed_events"
        ),
    }


def route_kpi(events: DataFrame) -> DataFrame:
    """Per (warehouse, destination): shipments, events, deliveries, delays, mean elapsed minutes."""
    return _nonnull(events, "warehouse", "destination").groupBy("warehouse", "destination").agg(
        F.count_distinct("shipment_id").alias("total_shipments"),
        F.count(F.lit(1)).alias("events"),
        _delivered().alias("delivered_events"),
        _delayed().alias("delayed_events"),
        F.avg("elapsed_minutes").alias("avg_elapsed_minutes"),
    )


def warehouse_daily_kpi(events: DataFrame) -> DataFrame:
    """Per (warehouse, UTC event date): events, shipments, delays, low-fuel events, mean elapsed."""
    return _dated(_nonnull(events, "warehouse")).groupBy("warehouse", "event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("shipment_id").alias("shipments"),
        _delayed().alias("delayed_events"),
        F.count_if(F.col("fuel_risk") == "LOW_FUEL").alias("low_fuel_events"),
        F.avg("elapsed_minutes").alias("avg_elapsed_minutes"),
    )


def driver_daily_kpi(events: DataFrame) -> DataFrame:
    """Per (driver, UTC event date): events, shipments, DELIVERED events, delayed events, mean speed."""
    return _dated(_nonnull(events, "driver_id")).groupBy("driver_id", "event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("shipment_id").alias("shipments"),
        _delivered().alias("delivered_events"),
        _delayed().alias("delayed_events"),
        F.avg("vehicle_speed_kmh").alias("avg_speed"),
    )


def hourly_event_volume(events: DataFrame) -> DataFrame:
    """Events and distinct shipments per (UTC hour of event time, status)."""
    ts = F.col("event_timestamp")
    return (
        events.where(ts.isNotNull())
        .groupBy(C.hour_start(ts).alias("hour_start"), "status")
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("shipment_id").alias("shipments"))
    )


def on_time_delivery_rate(events: DataFrame) -> DataFrame:
    """Per warehouse, DELIVERED events on time, late and unknown, and the on-time share."""
    delivered = _nonnull(events, "warehouse").where(F.col("status") == DELIVERED)
    counts = delivered.groupBy("warehouse").agg(
        F.count(F.lit(1)).alias("delivered_events"),
        F.count_if(~F.col("is_delayed")).alias("on_time_events"),
        F.count_if(F.col("is_delayed")).alias("late_events"),
        F.count_if(F.col("is_delayed").isNull()).alias("unknown_events"),
    )
    judged = F.col("on_time_events") + F.col("late_events")
    return counts.withColumn(
        "on_time_rate", F.when(judged > 0, F.col("on_time_events") / judged).cast("double")
    )


def cold_chain_exposure(events: DataFrame) -> DataFrame:
    """Fragile shipments with cold or heat readings: counts and temperature extremes."""
    t = F.col("temperature_c")
    finite = F.when(~F.isnan(t), t)
    per_shipment = events.where(F.col("is_fragile")).groupBy("shipment_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("temperature_risk") == "COLD_RISK").alias("cold_events"),
        F.count_if(F.col("temperature_risk") == "HEAT_RISK").alias("heat_events"),
        F.min(finite).alias("min_temp"),
        F.max(finite).alias("max_temp"),
    )
    return per_shipment.where(F.col("cold_events") + F.col("heat_events") > 0)


def top_shipments_by_events(events: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` shipment ids with most events, ranked; ``share`` of all events.

    Per-shipment counts are aggregated first; only the ranking of those
    counts is ordered, which Spark runs as a per-partition top-``n`` before
    a single small merge.
    """
    from pyspark.sql import Window

    counts = events.groupBy("shipment_id").agg(F.count(F.lit(1)).alias("events"))
    total = events.agg(F.count(F.lit(1))).scalar()
    top = counts.orderBy(F.col("events").desc(), F.col("shipment_id").asc()).limit(n)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("events").desc(), F.col("shipment_id").asc()))
    )
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        "shipment_id",
        "events",
        (F.col("events") / total).cast("double").alias("share"),
    )
