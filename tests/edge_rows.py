"""A small raw table built by the tests, with every edge the rules must handle.

All values are made up for the tests. Offsets 3 and 4 are two landings of
one event; offsets 9-16 break one admission rule each; offset 17 stands
for a payload that did not parse (all fields NULL).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlake.schema import BRONZE_COLUMNS, PAYLOAD_SCHEMA

# offset, event_id, shipment_id, driver_id, vehicle_id, warehouse, destination, status, temperature_c,
# vehicle_speed_kmh, fuel_level_pct, is_fragile, estimated_delivery_minutes, elapsed_minutes, event_time
EDGE_ROWS = [
    (0, "e01", "S1", "D1", "V1", "W1", "X1", "CREATED", 0.0, 0, 100, True, 120, 0, "2024-01-01T08:00:00+00:00"),
    (1, "e02", "S1", "D1", "V1", "W1", "X1", "PICKED_UP", -0.01, 0, 15, True, 120, 30,
     "2024-01-01T08:30:00.250000+00:00"),
    (2, "e03", "S1", "D1", "V1", "W1", "X1", "IN_TRANSIT", 22.0, 100, 14, True, 120, 120, "2024-01-01T10:00:00+00:00"),
    (3, "e04", "S1", "D1", "V1", "W1", "X1", "DELIVERED", 22.01, 0, 0, True, 120, 121, "2024-01-01T10:01:00+00:00"),
    (4, "e04", "S1", "D1", "V1", "W1", "X1", "DELIVERED", 22.01, 0, 0, True, 120, 121, "2024-01-01T10:01:00+00:00"),
    (5, "e05", "S2", "D2", "V2", "W2", "X2", "ARRIVED_AT_HUB", None, 0, 50, False, 600, None,
     "2024-01-02T01:30:00+02:00"),
    (6, "e06", "S2", "D2", "V2", "W2", "X2", "OUT_FOR_DELIVERY", 5.0, 101, 40, False, 600, 700,
     "2024-01-02T09:00:00+00:00"),
    (7, "e07", "S3", None, "V2", None, "X2", "LOST", 5.0, 0, 60, False, 300, 10, "2024-01-02T09:15:00+00:00"),
    (8, "e08", "S4", "D2", None, "W2", None, "DELIVERED", 5.0, 0, 70, False, 300, 20, "not-a-time"),
    (9, "e09", "S5", "D3", "V3", "W3", "X3", "CREATED", 5.0, 0, 101, False, 300, 0, "2024-01-03T00:00:00+00:00"),
    (10, "e10", "S5", "D3", "V3", "W3", "X3", "CREATED", 5.0, 0, -1, False, 300, 0, "2024-01-03T00:00:00+00:00"),
    (11, "e11", "S5", "D3", "V3", "W3", "X3", "CREATED", 5.0, 0, None, False, 300, 0, "2024-01-03T00:00:00+00:00"),
    (12, "e12", "S5", "D3", "V3", "W3", "X3", "CREATED", 5.0, -1, 50, False, 300, 0, "2024-01-03T00:00:00+00:00"),
    (13, "e13", "S5", "D3", "V3", "W3", "X3", "CREATED", 5.0, None, 50, False, 300, 0, "2024-01-03T00:00:00+00:00"),
    (14, "e14", "S5", "D3", "V3", "W3", "X3", None, 5.0, 0, 50, False, 300, 0, "2024-01-03T00:00:00+00:00"),
    (15, "e15", None, "D3", "V3", "W3", "X3", "CREATED", 5.0, 0, 50, False, 300, 0, "2024-01-03T00:00:00+00:00"),
    (16, None, "S5", "D3", "V3", "W3", "X3", "CREATED", 5.0, 0, 50, False, 300, 0, "2024-01-03T00:00:00+00:00"),
    (17, None, None, None, None, None, None, None, None, None, None, None, None, None, None),
]

BROKER_TIME = dt.datetime(2024, 1, 5, 12, 0, 0, tzinfo=dt.timezone.utc)
LANDED_AT = dt.datetime(2024, 1, 5, 12, 1, 0, tzinfo=dt.timezone.utc)


def edge_bronze(spark: SparkSession) -> DataFrame:
    """The edge rows in the raw-table layout (one topic, partition 0, one broker time)."""
    schema = "kafka_offset long, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in PAYLOAD_SCHEMA)
    rows = spark.createDataFrame(EDGE_ROWS, schema)
    return rows.select(
        F.col("shipment_id").alias("kafka_key"),
        F.when(F.col("kafka_offset") == 17, F.lit("{truncated")).otherwise(F.lit("{}")).alias("raw_json"),
        F.lit("shipments").alias("kafka_topic"),
        F.lit(0).alias("kafka_partition"),
        "kafka_offset",
        (F.lit(BROKER_TIME).cast("timestamp") + F.make_interval(secs=F.col("kafka_offset").cast("int")))
        .alias("kafka_timestamp"),
        *[f.name for f in PAYLOAD_SCHEMA],
        F.lit(LANDED_AT).cast("timestamp").alias("ingestion_timestamp"),
    ).select(*BRONZE_COLUMNS)
