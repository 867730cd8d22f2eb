"""Encoding and decoding of keyed JSON records."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from freightlake.operators.messages import decode_messages, encode_events, schema_drift_fields
from freightlake.schema import PAYLOAD_FIELDS, PAYLOAD_SCHEMA

# Made-up events for the round trip, with odd text, NULLs and a NaN reading.
EVENTS = [
    ("e1", "SHP-1", "DRV-1", "VEH-1", " Sølvberg Terminal ", "Żarnowo Park", "delivered", float("nan"), 0, 15,
     True, 120, 121, "2026-02-05T06:52:08Z"),
    ("e2", "SHP-2", None, None, None, None, "IN_TRANSIT", -3.5, 101, 0, None, None, None, None),
    ("e3", "SHP-3", "DRV-\"q\"", "VEH-3", "W", "D", "", 22.0, -1, 100, False, 0, 0, "not-a-time"),
]


def _records(spark, encoded):
    return encoded.select(
        "key", "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"),
    )


def test_encode_then_decode_is_identity(spark):
    events = spark.createDataFrame(EVENTS, PAYLOAD_SCHEMA)
    encoded = encode_events(events)
    decoded = decode_messages(_records(spark, encoded))
    back = {r["event_id"]: r for r in decoded.collect()}
    for row in EVENTS:
        got = back[row[0]]
        for name, want in zip(PAYLOAD_FIELDS, row):
            have = got[name]
            if isinstance(want, float) and math.isnan(want):
                assert math.isnan(have)
            else:
                assert have == want, (row[0], name)
        assert got["kafka_key"] == row[1]


def test_malformed_payloads(spark):
    texts = [
        '{"event_id": 5, "vehicle_speed_kmh": "7", "fuel_level_pct": 1.5, "elapsed_minutes": 3000000000,'
        ' "is_fragile": "true", "temperature_c": 2, "Status": "X", "extra": 1}',
        '[{"event_id": "a"}]',
        '{"event_id": "a"',
        "heartbeat ok",
        "",
    ]
    df = spark.createDataFrame([(t.encode(),) for t in texts] + [(None,)], "value binary").select(
        F.lit(b"k").alias("key"), "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"),
    )
    rows = decode_messages(df).orderBy("kafka_offset").collect()
    first = rows[0]
    assert first["event_id"] == "5" and first["temperature_c"] == 2.0
    assert first["vehicle_speed_kmh"] is None and first["fuel_level_pct"] is None
    assert first["elapsed_minutes"] is None and first["is_fragile"] is None and first["status"] is None
    for row in rows[1:]:
        assert all(row[f] is None for f in PAYLOAD_FIELDS)
    drift = {r["field_name"]: r["records"] for r in schema_drift_fields(decode_messages(df)).collect()}
    assert drift == {"Status": 1, "extra": 1}
