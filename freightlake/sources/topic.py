"""The shipment topic as a source and a sink.

With a broker, the topic is read and written through Spark's ``kafka``
format and the caller's options. Without one, a folder of record files
with the same envelope columns (key, value, topic, partition, offset,
timestamp) stands in for the topic, so the same jobs run on files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlake.schema import ENVELOPE_SCHEMA
from freightlake.sources.tables import is_file

# Producer settings for publishing: acknowledged by all in-sync replicas,
# up to five retries per failed send, idempotent so retries add no copies.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "5",
    "kafka.enable.idempotence": "true",
}


def _stream_path(spark: SparkSession, path: str) -> str:
    """``path`` as the file stream source takes it: a folder as it is, one file as a pattern that only it matches."""
    if not is_file(spark, path):
        return path
    folder, name = os.path.split(path)
    return os.path.join(folder, f"{{{name}}}")


def read_messages(spark: SparkSession, path: str | None = None, format: str = "parquet",
                  options: dict | None = None) -> DataFrame:
    """Topic records as a batch DataFrame with the envelope columns."""
    opts = dict(options or {})
    if format == "kafka":
        return spark.read.format("kafka").options(**opts).load()
    return spark.read.schema(ENVELOPE_SCHEMA).options(**opts).format(format).load(path)


def read_message_stream(spark: SparkSession, path: str | None = None, format: str = "parquet",
                        options: dict | None = None) -> DataFrame:
    """Topic records as a streaming DataFrame, from the earliest offset on first start.

    For ``kafka`` pass ``kafka.bootstrap.servers`` and ``subscribe`` in
    ``options``; ``startingOffsets`` defaults to ``earliest``. For files,
    ``maxFilesPerTrigger`` bounds the size of a micro-batch.
    """
    opts = dict(options or {})
    if format == "kafka":
        opts.setdefault("startingOffsets", "earliest")
        return spark.readStream.format("kafka").options(**opts).load()
    return spark.readStream.schema(ENVELOPE_SCHEMA).options(**opts).format(format).load(_stream_path(spark, path))


def assign_partitions(records: DataFrame, partitions: int) -> DataFrame:
    """Partition by key (NULL keys to partition 0) so one shipment stays in one partition."""
    return records.withColumn(
        "partition", F.coalesce(F.pmod(F.xxhash64("key"), F.lit(partitions)), F.lit(0)).cast("int")
    )


def publish(records: DataFrame, topic: str, format: str = "parquet", path: str | None = None,
            options: dict | None = None, partitions: int = 12) -> None:
    """Publish keyed records (``key``, ``value``) to a topic.

    With ``kafka`` the producer acknowledges each write with all in-sync
    replicas and retries a failed send up to five times, idempotently. With
    a file format the records are written once to ``path`` with the
    envelope columns: a partition chosen from the key, an offset unique
    within the partition and the write time as broker timestamp.
    """
    if format == "kafka":
        opts = {**PRODUCER_OPTIONS, **(options or {})}
        records.select("key", "value").write.format("kafka").options(**opts).option("topic", topic).save()
        return
    envelope = assign_partitions(records.select("key", "value"), partitions).select(
        "key",
        "value",
        F.lit(topic).alias("topic"),
        "partition",
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
    )
    envelope.write.format(format).options(**(options or {})).mode("errorifexists").save(path)
