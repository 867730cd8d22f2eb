"""Streaming jobs over the topic, run to completion over what is readable.

Each function reads ``shipment_messages`` from ``folder`` as a stream
(``availableNow``: every readable record, then stop), writes its tables
and checkpoint into a fresh folder under the session's checkpoint
directory, and returns the resulting table. Pointed at a broker with
:func:`freightlake.sources.topic.read_message_stream` and a processing-time
trigger, the same pipelines run continuously.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from freightlake.operators.lifecycle import shipment_state
from freightlake.operators.marts import warehouse_kpi
from freightlake.operators.messages import offset_ranges
from freightlake.sources.tables import new_run_folder, read_table, source_table
from freightlake.sources.topic import read_message_stream
from freightlake.streaming import alerts, ingest, merge

TOPIC_TABLE = "shipment_messages.parquet"


def topic_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's topic records as a stream."""
    return read_message_stream(spark, os.path.join(folder, TOPIC_TABLE))


def land_topic(spark: SparkSession, records: DataFrame, run: str) -> DataFrame:
    """Land a record stream in ``<run>/bronze`` (audit in ``<run>/offsets``) and return the raw table."""
    ingest.run_ingest(records, f"{run}/bronze", f"{run}/checkpoints/bronze", f"{run}/offsets")
    return read_table(spark, f"{run}/bronze")


def bronze_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Land every topic record, decoded and parsed, in a new raw table and return it."""
    run = new_run_folder(spark, "bronze-ingest")
    return land_topic(spark, topic_stream(spark, folder), run)


def stream_offset_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Offset range, record count and NULL values per topic partition, kept by a streaming aggregation."""
    run = new_run_folder(spark, "offset-ranges")
    ranges = offset_ranges(topic_stream(spark, folder))

    (
        ranges.writeStream.outputMode("update")
        .foreachBatch(merge.append_changes(f"{run}/ranges"))
        .option("checkpointLocation", f"{run}/checkpoints/ranges")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    schema = "topic string, partition int, min_offset long, max_offset long, records long, null_values long"
    return merge.newest_rows(spark, f"{run}/ranges", schema, ["topic", "partition"])


def stream_event_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per event id seen on the topic, with the kept record and the copy count."""
    run = new_run_folder(spark, "event-dedup")
    merge.start_event_dedup(topic_stream(spark, folder), f"{run}/events", f"{run}/checkpoints/dedup").awaitTermination()
    return merge.deduplicated_events(spark, f"{run}/events")


def stream_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid events and distinct shipments per event-time hour, late events included."""
    run = new_run_folder(spark, "hourly-counts")
    merge.start_hourly_counts(topic_stream(spark, folder), f"{run}/pairs", f"{run}/checkpoints/hourly").awaitTermination()
    return merge.hourly_counts(spark, f"{run}/pairs")


def stream_windowed_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per 15-minute event-time window counts, final once the watermark passes."""
    run = new_run_folder(spark, "windowed-counts")
    merge.start_windowed_counts(topic_stream(spark, folder), f"{run}/windows", f"{run}/checkpoints/windows").awaitTermination()
    return read_table(spark, f"{run}/windows")


def _merged(spark: SparkSession, folder: str, name: str, initial: DataFrame | None = None) -> DataFrame:
    """Clean events after the whole topic was merged in."""
    run = new_run_folder(spark, name)
    merge.start_clean_merge(topic_stream(spark, folder), f"{run}/events", f"{run}/checkpoints/events").awaitTermination()
    return merge.merged_events(spark, f"{run}/events", initial)


def stream_silver_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The clean table (starting from ``silver_shipments``) with the topic's winning copies merged in."""
    return _merged(spark, folder, "silver-merge", source_table(spark, folder, "silver_shipments")).select(
        "event_id", "shipment_id", "status", "kafka_partition", "kafka_offset", "fuel_level_pct", "event_timestamp",
        "delivery_progress", "is_delayed", "temperature_risk", "ingestion_timestamp",
    )


def stream_shipment_state(spark: SparkSession, folder: str) -> DataFrame:
    """Latest state per shipment, from the topic's winning copies."""
    return shipment_state(_merged(spark, folder, "shipment-state")).select(
        "shipment_id", "event_id", "status", "delivery_progress", "event_timestamp", "in_flight"
    )


def stream_warehouse_kpi(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse KPIs from the topic's winning copies."""
    return warehouse_kpi(_merged(spark, folder, "warehouse-kpi"))


def stream_vehicle_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle activity sessions (30 minutes of silence ends one), from the topic's winning copies."""
    return merge.vehicle_sessions(_merged(spark, folder, "vehicle-sessions"))


def stream_event_dedup_watermarked(spark: SparkSession, folder: str) -> DataFrame:
    """One record per event id, with ids remembered only while repeats can still arrive."""
    run = new_run_folder(spark, "recent-dedup")
    merge.start_recent_dedup(topic_stream(spark, folder), f"{run}/events", f"{run}/checkpoints/dedup").awaitTermination()
    return read_table(spark, f"{run}/events")


def stream_risk_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """One alert per episode of risky fuel, speed or temperature readings of a shipment."""
    run = new_run_folder(spark, "risk-alerts")
    alerts.start_risk_alerts(topic_stream(spark, folder), run, f"{run}/checkpoints/alerts").awaitTermination()
    return alerts.alerts(spark, run)
