"""Job output goes under the session's checkpoint folder, in a fresh folder per run."""

from __future__ import annotations

from freightlake.session import lake_conf
from freightlake.sources.tables import new_run_folder, workspace


def test_runs_live_under_the_checkpoint_folder(spark):
    base = workspace(spark)
    assert base == spark.sparkContext.getCheckpointDir().rstrip("/")
    first, second = new_run_folder(spark, "job"), new_run_folder(spark, "job")
    assert first != second
    assert first.startswith(base + "/") and second.startswith(base + "/")


def test_lake_conf_enables_adaptive_skew_handling():
    conf = lake_conf(shuffle_partitions=4000)
    assert conf["spark.sql.adaptive.enabled"] == "true"
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert conf["spark.sql.shuffle.partitions"] == "4000"
    assert int(conf["spark.sql.files.maxPartitionBytes"]) == 256 * 1024 * 1024
