"""Strict and tolerant reading of payloads, admission of repaired events, and reconciliation of the layers. All records are made up."""

from __future__ import annotations

import datetime as dt
import json
import math
import tempfile

from pyspark.sql import functions as F

from freightlake.operators import clean, quality
from freightlake.operators.messages import decode_messages, parse_payload, schema_drift_fields, stamp_ingestion
from freightlake.operators.repair import repaired_events
from freightlake.schema import ENVELOPE_SCHEMA, PAYLOAD_FIELDS
from freightlake.sources.topic import read_message_stream

START = dt.datetime(2026, 2, 2)
SOUND = {"event_id": "e", "shipment_id": "S", "status": "CREATED", "vehicle_speed_kmh": 5, "fuel_level_pct": 50, "event_time": "2026-02-02T00:00:00Z"}
NOT_ONE_OBJECT = [
    "", " ", "null", "5", '"x"', "plain text", '{"event_id":"a"} trailing', '{"event_id":"a"}{"event_id":"b"}', '{"event_id":"a"},{"event_id":"b"}', "{'event_id':'a'}",
    '[{"event_id":"a"}]', '{"event_id":"a"}]', '{"event_id":"a"}],[', '{"event_id":"a"},{"event_id":"b"}],[3', '{"event_id":"a","stat', '{"event_id":"a",}', '{event_id:"a"}']


def raw_rows(spark, texts, hours=0):
    """Raw rows of one text each, in order of offset; ``None`` is a record without a value."""
    rows = [(b"", None if t is None else t.encode(), "topic", 0, i + 1000 * hours, START + dt.timedelta(hours=hours, seconds=i)) for i, t in enumerate(texts)]
    return stamp_ingestion(decode_messages(spark.createDataFrame(rows, ENVELOPE_SCHEMA)), at=START + dt.timedelta(hours=hours, minutes=30))


def test_text_that_is_not_one_object_has_no_fields(spark):
    rows = raw_rows(spark, NOT_ONE_OBJECT).select("raw_json", *PAYLOAD_FIELDS).collect()
    assert len(rows) == len(NOT_ONE_OBJECT)
    assert {r.raw_json for r in rows if any(v is not None for v in r[1:])} == set()


def test_text_that_is_not_one_object_in_a_stream(spark):
    run = tempfile.mkdtemp(prefix="run-")
    texts = [*NOT_ONE_OBJECT, '{"event_id":"a","temperature_c":NaN,"fuel_level_pct":1.5,"own":[1,{"b":2}]} ']
    rows = [(None, t.encode(), "topic", 0, i, START) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).write.parquet(f"{run}/topic")
    query = (decode_messages(read_message_stream(spark, f"{run}/topic")).writeStream.format("parquet").option("path", f"{run}/out")
             .option("checkpointLocation", f"{run}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    parsed = spark.read.parquet(f"{run}/out").where("coalesce(" + ", ".join(f"cast({f} as string)" for f in PAYLOAD_FIELDS) + ") is not null").collect()
    assert [(r.event_id, math.isnan(r.temperature_c), r.fuel_level_pct) for r in parsed] == [("a", True, None)]


def test_fields_beside_nan_are_named(spark):
    texts = ['{"temperature_c": NaN, "Status": "x", "more": 1}', '{"more": 2} trailing', '{"more": null}']
    assert {r.field_name: r.records for r in schema_drift_fields(raw_rows(spark, texts)).collect()} == {"Status": 1, "more": 2}


def changed(**fields):
    payload = {k: v for k, v in {**SOUND, **fields}.items() if v is not ...}
    return json.dumps(payload)


def test_repaired_fields(spark):
    texts = {
        "case": changed(event_id="case", status=..., Status="LOST"),
        "null": changed(event_id="null", status=None, STATUS=None, Status="A", sTatus="B"),
        "text": changed(event_id="text", vehicle_speed_kmh="7", fuel_level_pct="050", elapsed_minutes="-3"),
        "typed": changed(event_id="typed", status=..., STATUS="X", Temperature_c=1.5, Is_fragile=True),
        "quoted": changed(event_id="quoted", status=..., STATUS="X", Temperature_C="1.5", Is_Fragile="true"),
        "plus": changed(event_id="plus", vehicle_speed_kmh="+7"), "half": changed(event_id="half", fuel_level_pct="7.0"), "line": changed(event_id="line", fuel_level_pct="7\n"),
        "large": changed(event_id="large", vehicle_speed_kmh="3000000000"), "empty": changed(event_id="empty", vehicle_speed_kmh=None), "sound": changed(event_id="sound"),
        "kelvin": changed(event_id="kelvin", vehicle_speed_kmh=..., **{"vehicle_speed_Kmh": 5}), "range": changed(event_id="range", fuel_level_pct="101"),
        "wrong": changed(event_id="wrong", vehicle_speed_kmh="fast", Vehicle_speed_kmh=5)}
    found = {r.event_id: r for r in repaired_events(raw_rows(spark, [*texts.values(), *NOT_ONE_OBJECT, None])).collect()}
    assert set(found) == {"case", "null", "text", "typed", "quoted"}
    assert (found["case"].status, found["case"].reason, found["null"].status) == ("LOST", "missing_status", "A")
    assert (found["text"].vehicle_speed_kmh, found["text"].fuel_level_pct, found["text"].elapsed_minutes) == (7, 50, -3)
    assert [(found[k].temperature_c, found[k].is_fragile) for k in ("typed", "quoted")] == [(1.5, True), (None, None)]


def test_layer_reconciliation(spark):
    bronze = raw_rows(spark, [changed(event_id=e, temperature_c=math.nan) for e in ("same", "same", "moved", "kept")])
    table = clean.clean_events(bronze.union(raw_rows(spark, [changed(event_id="gone")])))
    later = raw_rows(spark, [changed(event_id="same", temperature_c=math.nan), changed(event_id="moved", temperature_c=None), changed(event_id="kept", status=None),
                             changed(event_id="bad", status=None), changed(event_id="fresh"), changed(event_id=None)], hours=1)
    found = {r.event_id: (r.state, r.landed_rows) for r in quality.layer_reconciliation(bronze.union(later).union(later), table).collect()}
    assert found == {"same": ("current", 4), "moved": ("outdated", 3), "kept": ("kept", 3), "bad": ("rejected", 2), "fresh": ("pending", 2), "gone": ("clean_only", 0)}
