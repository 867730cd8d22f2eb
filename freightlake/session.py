"""A SparkSession configured for the lake's jobs.

Callers that own their session only need ``spark.checkpoint.dir`` on
storage every executor can reach; the other settings here are the sizing
the jobs are written for:

* adaptive execution coalesces small shuffle partitions, splits skewed
  ones in sort-merge joins and switches joins to broadcast when a side
  turns out small at run time;
* shuffle and scan partitions target about 256 MB, which keeps a task's
  working set well inside executor memory while a 100 TB scan stays near
  400,000 tasks;
* session time zone UTC (results do not depend on it, but displayed
  timestamps then read as UTC).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def lake_conf(shuffle_partitions: int = 2000) -> dict[str, str]:
    """Spark settings for large runs; ``shuffle_partitions`` is the initial count before coalescing."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }


def build_session(app_name: str, checkpoint_dir: str, master: str | None = None,
                  shuffle_partitions: int = 2000, extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with :func:`lake_conf` and the given checkpoint folder."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**lake_conf(shuffle_partitions), **(extra or {})}.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()
