"""Fixed schemas, status flow and thresholds of the shipment-event feed."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 14 fields of one event payload, in payload order, all nullable.
PAYLOAD_SCHEMA = StructType(
    [
        StructField("event_id", StringType()),
        StructField("shipment_id", StringType()),
        StructField("driver_id", StringType()),
        StructField("vehicle_id", StringType()),
        StructField("warehouse", StringType()),
        StructField("destination", StringType()),
        StructField("status", StringType()),
        StructField("temperature_c", DoubleType()),
        StructField("vehicle_speed_kmh", IntegerType()),
        StructField("fuel_level_pct", IntegerType()),
        StructField("is_fragile", BooleanType()),
        StructField("estimated_delivery_minutes", IntegerType()),
        StructField("elapsed_minutes", IntegerType()),
        StructField("event_time", StringType()),
    ]
)
PAYLOAD_FIELDS = [f.name for f in PAYLOAD_SCHEMA.fields]

# The topic record envelope (the columns a Kafka source yields).
ENVELOPE_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
    ]
)

# Record coordinates as they appear in the raw table.
COORDINATES = ["kafka_topic", "kafka_partition", "kafka_offset"]
ENVELOPE_COLUMNS = ["kafka_key", "raw_json", *COORDINATES, "kafka_timestamp"]

# Raw (bronze) table: envelope, payload, landing time.
BRONZE_COLUMNS = [*ENVELOPE_COLUMNS, *PAYLOAD_FIELDS, "ingestion_timestamp"]

# Columns the clean (silver) table adds to the raw ones, in order.
DERIVED_COLUMNS = [
    "event_timestamp",
    "delivery_progress",
    "is_delayed",
    "fuel_risk",
    "speed_risk",
    "temperature_risk",
]
SILVER_COLUMNS = [*BRONZE_COLUMNS, *DERIVED_COLUMNS]

# Types of the clean table, in column order.
SILVER_SCHEMA = StructType(
    [
        StructField("kafka_key", StringType()),
        StructField("raw_json", StringType()),
        StructField("kafka_topic", StringType()),
        StructField("kafka_partition", IntegerType()),
        StructField("kafka_offset", LongType()),
        StructField("kafka_timestamp", TimestampType()),
        *PAYLOAD_SCHEMA.fields,
        StructField("ingestion_timestamp", TimestampType()),
        StructField("event_timestamp", TimestampType()),
        StructField("delivery_progress", IntegerType()),
        StructField("is_delayed", BooleanType()),
        StructField("fuel_risk", StringType()),
        StructField("speed_risk", StringType()),
        StructField("temperature_risk", StringType()),
    ]
)

# The delivery flow, in order; a status's step is its 1-based position.
STATUS_FLOW = [
    "CREATED",
    "PICKED_UP",
    "IN_TRANSIT",
    "ARRIVED_AT_HUB",
    "OUT_FOR_DELIVERY",
    "DELIVERED",
]
DELIVERED = "DELIVERED"
CREATED = "CREATED"
PICKED_UP = "PICKED_UP"

# Risk thresholds: low fuel below 15 %, high speed above 100 km/h,
# cold below 0 degrees C, heat above 22 degrees C.
LOW_FUEL_PCT = 15
HIGH_SPEED_KMH = 100
COLD_C = 0.0
HOT_C = 22.0

# Validation ranges for admitting an event to the clean table.
FUEL_MIN, FUEL_MAX = 0, 100
SPEED_MIN = 0

# Star schema: dimension name -> (natural key columns, surrogate key column).
DIMENSIONS = {
    "driver": (["driver_id"], "driver_sk"),
    "vehicle": (["vehicle_id"], "vehicle_sk"),
    "warehouse": (["warehouse"], "warehouse_sk"),
    "destination": (["destination"], "destination_sk"),
    "status": (["status", "delivery_progress"], "status_sk"),
    "date": (["event_date", "year", "month", "day", "hour"], "date_sk"),
}

FACT_COLUMNS = [
    "event_id",
    "shipment_id",
    "driver_sk",
    "vehicle_sk",
    "warehouse_sk",
    "destination_sk",
    "status_sk",
    "date_sk",
    "temperature_c",
    "vehicle_speed_kmh",
    "fuel_level_pct",
    "is_fragile",
    "estimated_delivery_minutes",
    "elapsed_minutes",
    "is_delayed",
    "event_timestamp",
    "fuel_risk",
    "speed_risk",
    "temperature_risk",
]

STAR_TABLES = [
    "dim_driver",
    "dim_vehicle",
    "dim_warehouse",
    "dim_destination",
    "dim_status",
    "dim_date",
    "fact_shipment_events",
]
MART_TABLES = ["warehouse_kpi", "driver_kpi", "vehicle_kpi", "status_kpi", "daily_kpi"]
GOLD_TABLES = [*STAR_TABLES, *MART_TABLES]
