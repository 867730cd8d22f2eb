"""Read-only jobs: each reads tables from a folder and returns one report.

Every function takes ``(spark, folder)``, where ``folder`` holds the feed's
tables as ``<name>.parquet`` (``shipment_messages``, ``bronze_shipments``,
``silver_shipments``), and returns a lazy DataFrame. Only the columns a
report needs are selected before any shuffle, so the Parquet scan reads
just those columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlake.operators import clean, fleet, lifecycle, marts, messages, quality, sketches, star
from freightlake.sources.tables import source_table


def _silver(spark: SparkSession, folder: str) -> DataFrame:
    return source_table(spark, folder, "silver_shipments")


def _bronze(spark: SparkSession, folder: str) -> DataFrame:
    return source_table(spark, folder, "bronze_shipments")


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return source_table(spark, folder, "shipment_messages")


# --- topic records -----------------------------------------------------------


def message_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Topic records decoded into the raw-table layout (without landing time)."""
    return messages.decode_messages(_messages(spark, folder))


def message_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Offset range, record count and NULL values per topic partition (batch form)."""
    return messages.offset_ranges(_messages(spark, folder))


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Payload field names outside the declared schema, with record counts and first sighting."""
    return messages.schema_drift_fields(messages.decode_envelope(_messages(spark, folder)))


def duplicate_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Event ids carried by several topic records: copies, payload variants, time spread."""
    return messages.duplicate_messages(messages.decode_messages(_messages(spark, folder)))


def encoded_events(spark: SparkSession, folder: str) -> DataFrame:
    """Clean events encoded as keyed JSON records (event id, key, value)."""
    return messages.encode_events(_silver(spark, folder))


# --- raw -> clean ------------------------------------------------------------


def chosen_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The copy chosen per event id before validation, with the number of raw copies."""
    return clean.dedupe_events(_bronze(spark, folder), with_copies=True, columns=[]).select(
        "event_id", "kafka_partition", "kafka_offset", "ingestion_timestamp", "copies"
    )


def validity(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row marked valid or not by the admission rule."""
    return clean.mark_valid(_bronze(spark, folder))


def parsed_event_times(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw record's event time text and parsed UTC timestamp."""
    return quality.event_time_parse(_bronze(spark, folder))


def status_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw status value, its flow step and its raw row count."""
    return quality.status_progress(_bronze(spark, folder))


def delay_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Delay flag of each clean event built from the raw table."""
    return clean.clean_events(
        _bronze(spark, folder), ["event_id", "elapsed_minutes", "estimated_delivery_minutes", "is_delayed"]
    )


def risk_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Fuel, speed and temperature labels of each clean event built from the raw table."""
    return clean.clean_events(_bronze(spark, folder), ["event_id", "fuel_risk", "speed_risk", "temperature_risk"])


def clean_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of clean rows a load from the raw table produces (one row)."""
    return clean.clean_events(_bronze(spark, folder), ["event_id"]).agg(F.count(F.lit(1)).alias("rows"))


def rejected(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records that cannot enter the clean table, with the first rule each breaks."""
    return clean.rejected_events(_bronze(spark, folder))


def quality_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily landed, replayed, rejected, unparseable, resent and late record counts."""
    return quality.data_quality_summary(_bronze(spark, folder))


def conflicting_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Event ids landed with differing payloads."""
    return quality.conflicting_event_copies(_bronze(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per event date: records that reached the broker over an hour late, and the worst delay."""
    return quality.late_arrivals_daily(_bronze(spark, folder))


# --- star schema over the clean table ----------------------------------------


def driver_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Driver dimension: each distinct driver id of the clean table with its surrogate key."""
    return star.dim_driver(_silver(spark, folder))


def vehicle_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle dimension: each distinct vehicle id of the clean table with its surrogate key."""
    return star.dim_vehicle(_silver(spark, folder))


def warehouse_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse dimension: each distinct origin warehouse name (exact spelling) with its key."""
    return star.dim_warehouse(_silver(spark, folder))


def destination_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Destination dimension: each distinct destination (exact spelling) with its key."""
    return star.dim_destination(_silver(spark, folder))


def status_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Status dimension: each distinct status with its flow step and key; unknown statuses get step 0."""
    return star.dim_status(_silver(spark, folder))


def date_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar dimension: one row per observed UTC date and hour of event time, with its parts."""
    return star.dim_date(_silver(spark, folder))


def event_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The one-row-per-event fact with surrogate keys."""
    return star.build_fact(_silver(spark, folder))


def event_fact_date_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """The fact in date-join compatibility mode: one row per event and observed hour of its day."""
    return star.build_fact(_silver(spark, folder), date_join="date").select(
        "event_id", "shipment_id", "driver_sk", "status_sk", "date_sk", "elapsed_minutes", "is_delayed",
        "event_timestamp",
    )


def unmatched_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Fact events missing each dimension key."""
    return star.fact_unmatched_keys(_silver(spark, folder))


# --- marts -------------------------------------------------------------------


def warehouse_kpi(spark: SparkSession, folder: str) -> DataFrame:
    """Per origin warehouse: shipments, DELIVERED events, delayed events, mean elapsed minutes."""
    return marts.warehouse_kpi(_silver(spark, folder))


def driver_kpi(spark: SparkSession, folder: str) -> DataFrame:
    """Per driver: shipments handled, DELIVERED events, mean speed and mean fuel level."""
    return marts.driver_kpi(_silver(spark, folder))


def vehicle_kpi(spark: SparkSession, folder: str) -> DataFrame:
    """Per vehicle: mean fuel level, low-fuel events and high-speed events."""
    return marts.vehicle_kpi(_silver(spark, folder))


def status_kpi(spark: SparkSession, folder: str) -> DataFrame:
    """Per status: events and distinct shipments ever seen in that status."""
    return marts.status_kpi(_silver(spark, folder))


def daily_kpi(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC event date: events, distinct shipments and delayed events; late events count on their own date."""
    return marts.daily_kpi(_silver(spark, folder))


def daily_kpi_date_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """The daily mart over the date-join compatibility fact, with its hour-inflated event counts."""
    silver = _silver(spark, folder)
    calendar = star.dim_date(silver)
    hours = calendar.groupBy("event_date").agg(F.count("*").alias("hours"))
    # joining on the date repeats each event once per observed hour of its day
    return marts.daily_kpi_from_fact(star.build_fact(silver), calendar).join(hours, "event_date").select(
        "event_date", "year", "month", "day", (F.col("total_events") * F.col("hours")).alias("total_events"),
        "total_shipments", (F.col("delayed_events") * F.col("hours")).alias("delayed_events")
    )


def route_kpi(spark: SparkSession, folder: str) -> DataFrame:
    """Per origin warehouse and destination: shipments, events, deliveries, delays and mean elapsed minutes."""
    return marts.route_kpi(_silver(spark, folder))


def destination_kpi(spark: SparkSession, folder: str) -> DataFrame:
    """Per destination: shipments, DELIVERED events, delayed events and mean elapsed minutes."""
    return marts.destination_kpi(_silver(spark, folder))


def warehouse_daily_kpi(spark: SparkSession, folder: str) -> DataFrame:
    """Per warehouse and UTC event date: events, shipments, delays, low-fuel events, mean elapsed minutes."""
    return marts.warehouse_daily_kpi(_silver(spark, folder))


def driver_daily_kpi(spark: SparkSession, folder: str) -> DataFrame:
    """Per driver and event date: events, shipments, deliveries, delays and mean speed."""
    return marts.driver_daily_kpi(_silver(spark, folder))


def hourly_event_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Events and distinct shipments per UTC hour of event time and status, for load monitoring."""
    return marts.hourly_event_volume(_silver(spark, folder))


def on_time_delivery_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per origin warehouse: DELIVERED events on time, late and unknown, and the on-time share."""
    return marts.on_time_delivery_rate(_silver(spark, folder))


def cold_chain_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Fragile shipments with cold or heat readings: counts and temperature extremes."""
    return marts.cold_chain_exposure(_silver(spark, folder))


def top_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty shipment ids with the most clean events."""
    return marts.top_shipments_by_events(_silver(spark, folder), n=20)


# --- shipment history ----------------------------------------------------------


def shipment_state(spark: SparkSession, folder: str) -> DataFrame:
    """Latest clean event of every shipment and whether the shipment is still in flight."""
    return lifecycle.shipment_state(_silver(spark, folder))


def in_flight_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Undelivered shipments with hours since their last report, to chase stuck parcels."""
    return lifecycle.in_flight_shipments(_silver(spark, folder))


def shipment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per shipment: span, furthest step, delivery, delays, drivers, vehicles, low fuel."""
    return lifecycle.shipment_summary(_silver(spark, folder))


def shipment_reassignments(spark: SparkSession, folder: str) -> DataFrame:
    """Shipments seen with more than one driver, vehicle or origin warehouse."""
    return lifecycle.shipment_reassignments(_silver(spark, folder))


def minutes_since_start(spark: SparkSession, folder: str) -> DataFrame:
    """Whole minutes from each shipment's earliest event to each of its events."""
    return lifecycle.elapsed_since_start(_silver(spark, folder))


def trip_split(spark: SparkSession, folder: str) -> DataFrame:
    """Trip number of each event of a reused shipment id, counted by CREATED events up to it."""
    return lifecycle.shipment_trip_split(_silver(spark, folder))


def sequence_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Shipments whose step sequence runs backwards or that carry statuses outside the flow."""
    return lifecycle.status_sequence_anomalies(_silver(spark, folder))


def stage_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes each shipment took between first reaching consecutive steps of the flow."""
    return lifecycle.stage_durations(_silver(spark, folder))


def stage_duration_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per warehouse and step pair: shipments, mean, exact median and maximum minutes."""
    return lifecycle.stage_duration_stats(_silver(spark, folder))


def lead_time_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per route: delivered shipments, mean and exact p50/p90/p99 lead time in minutes."""
    return lifecycle.route_lead_time_percentiles(_silver(spark, folder))


def undelivered_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Per route and minute: the share of shipments still undelivered, those in flight or lost included."""
    return lifecycle.route_undelivered_curve(_silver(spark, folder))


# --- approximate -------------------------------------------------------------


def approx_daily_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC event date: exact events and an HLL++ estimate of distinct shipments (1 % RSD)."""
    return sketches.approx_daily_shipments(_silver(spark, folder))


def approx_lead_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per route: exact shipment count and sketched median and 90th percentile lead time."""
    return sketches.approx_route_lead_time_quantiles(_silver(spark, folder))


def approx_heavy_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Shipment ids holding at least 1 % of clean events (Misra-Gries, one pass)."""
    return sketches.approx_heavy_hitters(_silver(spark, folder), "shipment_id", support=0.01)


def layer_states(spark: SparkSession, folder: str) -> DataFrame:
    """Where each event stands between the raw and the clean table, before the marts are trusted."""
    return quality.layer_reconciliation(_bronze(spark, folder), _silver(spark, folder))


# --- fleet and warehouses ------------------------------------------------------


def driver_vehicle_history(spark: SparkSession, folder: str) -> DataFrame:
    """Which vehicle each driver drove from when to when, to trace damage and fines to a driver."""
    return fleet.driver_vehicle_history(_silver(spark, folder))


def vehicle_utilisation(spark: SparkSession, folder: str) -> DataFrame:
    """Hours with cargo aboard and the most shipments carried at once, per vehicle."""
    return fleet.vehicle_utilisation(_silver(spark, folder))


def warehouse_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Undelivered shipments per origin warehouse at the end of every hour."""
    return fleet.warehouse_backlog_hourly(_silver(spark, folder))


def delay_causes(spark: SparkSession, folder: str) -> DataFrame:
    """The leg of the flow that made each late delivery late."""
    return lifecycle.delay_attribution(_silver(spark, folder))
