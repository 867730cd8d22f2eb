"""Streaming jobs: results independent of the micro-batch split, replays and restarts."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F
from freightlake.operators.lifecycle import shipment_state
from freightlake.operators.marts import warehouse_kpi
from freightlake.operators.messages import decode_messages
from freightlake.plans import streams
from freightlake.sources.topic import read_message_stream, read_messages


@pytest.fixture(scope="module")
def topic_files(spark, data_dir):
    """The sf0.01 topic split by partition into three files, so the stream sees three batches."""
    folder = tempfile.mkdtemp(prefix="run-")
    records = spark.read.parquet(f"{data_dir}/sf0.01/shipment_messages.parquet")
    for i in range(3):
        records.where(F.pmod("partition", F.lit(3)) == i).coalesce(1).write.parquet(f"{folder}/topic/part-{i}")
    return f"{folder}/topic", records


def _stream(spark, path):
    return read_message_stream(spark, f"{path}/*", options={"maxFilesPerTrigger": "1"})


def test_topic_is_one_file_or_a_folder_with_any_name(spark, topic_files, data_dir):
    _, records = topic_files
    run = tempfile.mkdtemp(prefix="run-")
    records.repartition(3).write.parquet(f"{run}/folder/shipment_messages.parquet")
    expected = sorted(records.select("topic", "partition", "offset").collect())
    for folder in (f"{run}/folder", f"{data_dir}/sf0.01"):
        landed = streams.bronze_stream_ingest(spark, folder).select("kafka_topic", "kafka_partition", "kafka_offset")
        assert sorted(landed.collect()) == expected, folder
        read = read_messages(spark, f"{folder}/shipment_messages.parquet").select("topic", "partition", "offset")
        assert sorted(read.collect()) == expected, folder


@pytest.fixture(scope="module")
def tables_with_topic_folder(spark, data_dir):
    """The smallest tables, with the topic as a folder of two files under its usual name."""
    folder = tempfile.mkdtemp(prefix="run-")
    for name, files in (("shipment_messages", 2), ("silver_shipments", 1)):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").repartition(files).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", [
    streams.bronze_stream_ingest,
    streams.stream_offset_ranges,
    streams.stream_event_dedup_watermarked,
    streams.stream_event_dedup,
    streams.stream_hourly_counts,
    streams.stream_risk_alerts,
    streams.stream_shipment_state,
    streams.stream_silver_merge,
    streams.stream_vehicle_sessions,
    streams.stream_windowed_counts,
    streams.stream_warehouse_kpi,
])
def test_job_reads_a_topic_folder(spark, tables_with_topic_folder, data_dir, job):
    """A topic in several files gives the rows that it gives as one file."""
    def rows(folder):
        result = job(spark, folder)
        # which of an event's repeats is kept is free, and so is the landing time
        free = [c for c in result.columns if c.startswith("kafka_") or c == "ingestion_timestamp"]
        return sorted(map(str, result.drop(*free).collect()))

    found = rows(tables_with_topic_folder)
    assert found and found == rows(f"{data_dir}/sf0.001")
