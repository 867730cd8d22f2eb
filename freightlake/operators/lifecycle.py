"""Per-shipment history: state, summaries, durations, trips and anomalies.

Per-shipment results are keyed aggregations (``max``/``min`` over structs
whose leading fields are the ordering), which Spark combines partially on
the map side. Results that need the order of a shipment's events use
:func:`freightlake.operators.sequence.ordered_scan`, which stays balanced
when one shipment id carries a large share of all events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightlake.functions import columns as C
from freightlake.operators.quantiles import exact_quantiles
from freightlake.operators.sequence import dealt_anew, ordered_scan
from freightlake.schema import CREATED, DELIVERED, STATUS_FLOW

EVENT_ORDER = ["event_timestamp", "delivery_progress", "event_id"]


def shipment_state(events: DataFrame) -> DataFrame:
    """Latest event per shipment and whether the shipment is still in flight.

    Latest: event time descending with NULL times last, then progress
    descending, then event id descending.
    """
    ts = F.col("event_timestamp")
    latest = F.max(
        F.struct(
            ts.isNotNull().alias("_has_ts"),
            ts.alias("event_timestamp"),
            F.col("delivery_progress"),
            F.col("event_id"),
            F.col("status"),
            F.col("driver_id"),
            F.col("vehicle_id"),
        )
    )
    return (
        events.groupBy("shipment_id")
        .agg(latest.alias("_l"))
        .select(
            "shipment_id",
            "_l.event_id",
            "_l.status",
            "_l.delivery_progress",
            "_l.event_timestamp",
            "_l.driver_id",
            "_l.vehicle_id",
            F.coalesce(F.col("_l.status") != DELIVERED, F.lit(True)).alias("in_flight"),
        )
    )


def in_flight_shipments(events: DataFrame, stuck_hours: float = 24.0) -> DataFrame:
    """Undelivered shipments with hours since their last report, measured from the newest event overall."""
    as_of = events.agg(F.max("event_timestamp")).scalar()
    state = shipment_state(events).where(F.col("in_flight") & F.col("event_timestamp").isNotNull())
    silent = (F.unix_micros(as_of) - F.unix_micros("event_timestamp")) / F.lit(3600.0 * 1_000_000)
    return state.select(
        "shipment_id",
        "status",
        "delivery_progress",
        F.col("event_timestamp").alias("last_event_at"),
        silent.alias("hours_silent"),
    ).withColumn("stuck", F.col("hours_silent") >= stuck_hours)


def shipment_summary(events: DataFrame) -> DataFrame:
    """One row per shipment: span, furthest step, delivery, delays, drivers, vehicles, low fuel."""
    return events.groupBy("shipment_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("event_timestamp").alias("first_event_at"),
        F.max("event_timestamp").alias("last_event_at"),
        F.max("delivery_progress").alias("max_progress"),
        F.coalesce(F.bool_or(F.col("status") == DELIVERED), F.lit(False)).alias("delivered"),
        F.count_if(F.col("is_delayed")).alias("delayed_events"),
        F.count_distinct("driver_id").alias("drivers"),
        F.count_distinct("vehicle_id").alias("vehicles"),
        F.count_if(F.col("fuel_risk") == "LOW_FUEL").alias("low_fuel_events"),
    )


def shipment_reassignments(events: DataFrame) -> DataFrame:
    """Shipments seen with more than one driver, vehicle or origin warehouse."""
    counts = events.groupBy("shipment_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("driver_id").alias("drivers"),
        F.count_distinct("vehicle_id").alias("vehicles"),
        F.count_distinct("warehouse").alias("warehouses"),
    )
    return counts.where((F.col("drivers") > 1) | (F.col("vehicles") > 1) | (F.col("warehouses") > 1))


def elapsed_since_start(events: DataFrame) -> DataFrame:
    """Whole minutes since the shipment's earliest event, for events with a time."""
    timed = events.where(F.col("event_timestamp").isNotNull()).select("event_id", "shipment_id", "elapsed_minutes", "event_timestamp")
    starts = timed.groupBy("shipment_id").agg(F.min("event_timestamp").alias("first_timestamp"))
    minutes = F.floor(
        (F.unix_micros("event_timestamp") - F.unix_micros("first_timestamp")) / F.lit(60 * 1_000_000)
    )
    return timed.join(dealt_anew(starts), "shipment_id").select("event_id", "shipment_id", "elapsed_minutes", minutes.cast("long").alias("minutes_since_start"))


def shipment_trip_split(events: DataFrame) -> DataFrame:
    """Number trips of reused shipment ids by the CREATED events at or before each event."""
    timed = events.where(F.col("event_timestamp").isNotNull()).select("event_id", "shipment_id", "status", *EVENT_ORDER[:2])
    scanned = ordered_scan(timed, "shipment_id", "event_timestamp", EVENT_ORDER,
                           count_when=F.col("status") == CREATED)
    return scanned.select(
        "event_id",
        "shipment_id",
        F.greatest(F.col("running_count"), F.lit(1)).cast("long").alias("trip_no"),
        F.greatest(F.col("key_count"), F.lit(1)).cast("long").alias("trips"),
    )


def status_sequence_anomalies(events: DataFrame) -> DataFrame:
    """Shipments whose step sequence goes backwards or that carry statuses outside the flow."""
    base = events.select("shipment_id", "event_id", "event_timestamp", "delivery_progress")
    timed = base.where(F.col("event_timestamp").isNotNull())
    scanned = ordered_scan(timed, "shipment_id", "event_timestamp", EVENT_ORDER, previous_of="delivery_progress")
    prev, cur = F.col("previous_value"), F.col("delivery_progress")
    backward = F.coalesce((prev > 0) & (cur > 0) & (prev > cur), F.lit(False)).cast("long")
    steps = scanned.select("shipment_id", "delivery_progress", backward.alias("_back"))
    untimed = base.where(F.col("event_timestamp").isNull()).select(
        "shipment_id", "delivery_progress", F.lit(0).cast("long").alias("_back")
    )
    per_shipment = steps.unionByName(untimed).groupBy("shipment_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("_back").cast("long").alias("backward_steps"),
        F.count_if(F.col("delivery_progress") == 0).alias("unknown_status_events"),
    )
    return per_shipment.where((F.col("backward_steps") > 0) | (F.col("unknown_status_events") > 0))


def _reached_steps(events: DataFrame) -> DataFrame:
    """Per shipment, for each step k: (first time reached, event id, warehouse) of that event."""
    timed = events.where(F.col("event_timestamp").isNotNull() & F.col("delivery_progress").between(1, 6))
    firsts = []
    for k in range(1, len(STATUS_FLOW) + 1):
        first = F.min(
            F.when(
                F.col("delivery_progress") == k,
                F.struct(F.col("event_timestamp").alias("ts"), "event_id", "warehouse"),
            )
        )
        firsts.append(first.alias(f"s{k}"))
    return timed.groupBy("shipment_id").agg(*firsts)


def stage_durations(events: DataFrame, with_warehouse: bool = False) -> DataFrame:
    """Minutes between first reaching step k and step k+1, per shipment and k in 1-5."""
    reached = _reached_steps(events)
    pairs = []
    for k in range(1, len(STATUS_FLOW)):
        a, b = F.col(f"s{k}"), F.col(f"s{k + 1}")
        pairs.append(
            F.when(
                a.isNotNull() & b.isNotNull(),
                F.struct(
                    F.lit(STATUS_FLOW[k - 1]).alias("from_status"),
                    F.lit(STATUS_FLOW[k]).alias("to_status"),
                    C.minutes_between(a["ts"], b["ts"]).alias("minutes"),
                    a["warehouse"].alias("warehouse"),
                ),
            )
        )
    exploded = reached.select("shipment_id", F.explode(F.array(*pairs)).alias("p")).where(F.col("p").isNotNull())
    cols = ["shipment_id", "p.from_status", "p.to_status", "p.minutes"]
    if with_warehouse:
        cols.append("p.warehouse")
    return exploded.select(*cols)


def stage_duration_stats(events: DataFrame) -> DataFrame:
    """Per origin warehouse and step pair: shipments, mean, exact median and maximum minutes.

    The warehouse is that of the shipment's first event at the starting step.
    """
    keys = ["warehouse", "from_status", "to_status"]
    durations = stage_durations(events, with_warehouse=True).where(F.col("warehouse").isNotNull())
    stats = durations.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("shipments"),
        F.avg("minutes").alias("avg_minutes"),
        F.max("minutes").alias("max_minutes"),
    )
    medians = exact_quantiles(durations, keys, "minutes", [0.5], names=["median_minutes"]).drop("n")
    return stats.join(medians, on=keys, how="inner").select(
        *keys, "shipments", "avg_minutes", "median_minutes", "max_minutes"
    )


def lead_times(events: DataFrame) -> DataFrame:
    """Delivery lead time per shipment and the route it ran on.

    Among a shipment's DELIVERED events with elapsed minutes, the one with the
    most minutes (ties: smallest event id) gives ``lead_minutes``, its route
    and its delay label. Shipments whose route is incomplete are dropped.
    """
    delivered = events.where((F.col("status") == DELIVERED) & F.col("elapsed_minutes").isNotNull())
    pick = F.min(
        F.struct(
            (-F.col("elapsed_minutes").cast("long")).alias("_neg"),
            F.col("event_id"),
            F.col("elapsed_minutes").alias("lead_minutes"),
            F.col("warehouse"),
            F.col("destination"),
            F.col("is_delayed"),
            F.col("event_timestamp"),
        )
    )
    picked = delivered.groupBy("shipment_id").agg(pick.alias("_p")).select(
        "shipment_id", "_p.event_id", "_p.lead_minutes", "_p.warehouse", "_p.destination",
        "_p.is_delayed", "_p.event_timestamp",
    )
    return picked.where(F.col("warehouse").isNotNull() & F.col("destination").isNotNull())


def route_lead_time_percentiles(events: DataFrame) -> DataFrame:
    """Exact lead-time distribution per route: count, mean, p50, p90, p99 (linear interpolation).

    Quantiles are exact and computed without holding a route's lead times in
    one task (see :func:`freightlake.operators.quantiles.exact_quantiles`).
    """
    keys = ["warehouse", "destination"]
    leads = lead_times(events)
    per_route = leads.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("shipments"), F.avg("lead_minutes").alias("avg_minutes")
    )
    quantiles = exact_quantiles(leads, keys, "lead_minutes", [0.5, 0.9, 0.99], names=["p50", "p90", "p99"])
    return per_route.join(quantiles.drop("n"), on=keys, how="inner").select(
        *keys, "shipments", "avg_minutes", "p50", "p90", "p99"
    )


def route_undelivered_curve(events: DataFrame) -> DataFrame:
    """Per route, the share of shipments still undelivered after each number of minutes (Kaplan-Meier).

    A delivered shipment counts with its lead time, as in :func:`lead_times`. One
    that was never delivered counts as undelivered up to its most elapsed minutes
    (ties: smallest event id), on the route of that event, and says nothing about
    later ones. So parcels in flight or lost don't make a route look faster than
    it is. Shipments without any such minutes or with an incomplete route are left
    out. There is one row per minute at which something was delivered.

    Shipments are counted per route and minute first, so a task puts no more than
    one row per whole minute of a route in order.
    """
    delivered = F.col("status").eqNullSafe(DELIVERED)
    longest = F.when(F.col("elapsed_minutes").isNotNull(), F.struct(
        (-F.col("elapsed_minutes").cast("long")).alias("_neg"), "event_id", F.col("elapsed_minutes").alias("minutes"), "warehouse", "destination"))
    route = ["warehouse", "destination"]
    seen = events.groupBy("shipment_id").agg(
        F.bool_or(delivered).alias("done"), F.min(F.when(delivered, longest)).alias("delivery"), F.min(longest).alias("last"))
    seen = seen.select("done", F.when(F.col("done"), F.col("delivery")).otherwise(F.col("last")).alias("_o"))
    counts = (
        seen.select(*[f"_o.{c}" for c in (*route, "minutes")], "done").dropna(subset=[*route, "minutes"])
        .groupBy(*route, "minutes").agg(F.count(F.lit(1)).alias("_seen"), F.count_if("done").alias("delivered"))
    )
    whole, so_far = Window.partitionBy(*route), Window.partitionBy(*route).orderBy("minutes").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = F.sum("_seen").over(whole) - F.sum("_seen").over(so_far) + F.col("_seen")
    return (
        counts.withColumn("at_risk", at_risk).where("delivered > 0")
        .withColumn("undelivered_share", F.product(1 - F.col("delivered") / F.col("at_risk")).over(so_far))
        .select(*route, "minutes", "at_risk", "delivered", "undelivered_share")
    )


def delay_attribution(events: DataFrame) -> DataFrame:
    """For each late delivery, the leg of the flow that took longest against what is usual.

    A shipment's delivery is its DELIVERED event with most elapsed minutes. The
    usual time of a leg is its exact median over punctual shipments. Late
    shipments without a leg that has one are left out.
    """
    delivered = events.where((F.col("status") == DELIVERED) & F.col("elapsed_minutes").isNotNull())
    last = F.min(F.struct((-F.col("elapsed_minutes").cast("long")).alias("minus"), "event_id", "is_delayed"))
    judged = delivered.groupBy("shipment_id").agg(last.alias("_l")).select("shipment_id", F.col("_l.is_delayed").alias("late")).where(F.col("late").isNotNull())
    leg = ["from_status", "to_status"]
    legs = stage_durations(events).join(judged, "shipment_id")
    usual = exact_quantiles(legs.where(~F.col("late")), leg, "minutes", [0.5], names=["usual_minutes"]).drop("n")
    excess = F.col("minutes") - F.col("usual_minutes")
    worst = F.min(F.struct((-excess).alias("minus"), C.delivery_progress("from_status").alias("step"), *leg, "minutes", "usual_minutes", excess.alias("excess_minutes")))
    found = legs.where("late").join(usual, leg).groupBy("shipment_id").agg(worst.alias("w"))
    return found.select("shipment_id", *[f"w.{c}" for c in (*leg, "minutes", "usual_minutes", "excess_minutes")])
