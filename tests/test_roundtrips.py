"""Laws of the encode, publish, ingest and date-join jobs on the sf0.01 tables."""

from __future__ import annotations

import os

import duckdb
from pyspark.sql import functions as F

from freightlake.operators.messages import decode_messages
from freightlake.plans import reports, streams
from freightlake.schema import PAYLOAD_FIELDS


def _payload_text(df):
    # text form, so NaN readings compare equal
    return sorted(map(str, df.select(*PAYLOAD_FIELDS).collect()))


def _as_records(df):
    return df.select("key", "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"),
                     F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"))


def test_encode_then_decode_returns_clean_payload(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    silver = spark.read.parquet(f"{folder}/silver_shipments.parquet")
    encoded = reports.encoded_events(spark, folder)
    assert encoded.count() == silver.count()
    assert _payload_text(decode_messages(_as_records(encoded))) == _payload_text(silver)
    keys = encoded.select(F.col("key").cast("string").alias("k"), "event_id")
    joined = keys.join(silver.select("event_id", "shipment_id"), "event_id")
    assert joined.where(F.col("k") != F.col("shipment_id")).count() == 0


def test_streamed_landing_equals_batch_decoding(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    landed = streams.bronze_stream_ingest(spark, folder)
    decoded = reports.message_decode(spark, folder)
    assert sorted(map(str, landed.drop("ingestion_timestamp").collect())) == sorted(map(str, decoded.collect()))
    assert landed.where(F.col("ingestion_timestamp").isNull()).count() == 0


def test_date_join_fact_multiplicity(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    expected = duckdb.sql(f"""
        WITH e AS (SELECT CAST(timezone('UTC', event_timestamp) AS DATE) AS d,
                          hour(timezone('UTC', event_timestamp)) AS h
                   FROM read_parquet('{folder}/silver_shipments.parquet')),
             hours AS (SELECT d, count(DISTINCT h) AS n FROM e WHERE d IS NOT NULL GROUP BY d)
        SELECT sum(coalesce(hours.n, 1)) FROM e LEFT JOIN hours USING (d)""").fetchall()[0][0]
    fact = reports.event_fact_date_fanout(spark, folder)
    assert fact.count() == expected
    assert fact.where("event_timestamp IS NULL AND date_sk IS NOT NULL").count() == 0
