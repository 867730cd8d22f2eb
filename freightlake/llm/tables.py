"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from freightlake.sources.tables import new_run_folder


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` as Parquet and read it back.

    Later steps then neither repeat its work nor depend on the executors that
    did it. The table lies under ``spark.checkpoint.dir`` and stays there, since
    the caller's lazy results read it.
    """
    spark = frame.sparkSession
    path = new_run_folder(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def resettled(frame: DataFrame) -> DataFrame:
    """Deal an aggregate's rows out anew, so that a join with it has a shuffle on each side.

    Adaptive execution splits an over-large partition of a join only then.
    """
    return frame.repartition(int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions")))
