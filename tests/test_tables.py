"""Upsert and idempotent writes on snapshot tables."""

from __future__ import annotations

import os
import tempfile

from freightlake.operators.clean import clean_events
from freightlake.operators.lifecycle import lead_times
from freightlake.sources.tables import (
    append_batch,
    conditional_upsert,
    merge_table,
    overwrite_table,
    read_table,
    snapshot_versions,
)


def test_first_load_upsert_and_repeat(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "t")
    merge_table(spark, spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int"), path, ["k"])
    assert sorted(read_table(spark, path).collect()) == [("a", 1), ("b", 2)]
    update = spark.createDataFrame([("b", None), ("c", 3)], "k string, v int")
    merge_table(spark, update, path, ["k"])
    assert sorted(read_table(spark, path).collect(), key=str) == sorted([("a", 1), ("b", None), ("c", 3)], key=str)
    merge_table(spark, update, path, ["k"])
    assert sorted(read_table(spark, path).collect(), key=str) == sorted([("a", 1), ("b", None), ("c", 3)], key=str)


def test_fixed_version_rewrites_same_snapshot(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "t")
    merge_table(spark, spark.createDataFrame([("a", 1)], "k string, v int"), path, ["k"], version=0)
    batch = spark.createDataFrame([("a", 2), ("b", 1)], "k string, v int")
    merge_table(spark, batch, path, ["k"], version=1)
    merge_table(spark, batch, path, ["k"], version=1)
    assert snapshot_versions(spark, path) == [0, 1]
    assert sorted(read_table(spark, path).collect()) == [("a", 2), ("b", 1)]


def test_conditional_upsert_keeps_newest(spark):
    target = spark.createDataFrame([("a", 5, "new"), ("b", 1, "old")], "k string, t int, v string")
    source = spark.createDataFrame([("a", 3, "stale"), ("b", 2, "newer")], "k string, t int, v string")
    got = sorted(conditional_upsert(target, source, ["k"], ["t"]).collect())
    assert got == [("a", 5, "new"), ("b", 2, "newer")]


def test_replayed_batch_adds_no_copy(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "raw")
    batch = spark.createDataFrame([(1, "x"), (2, "y")], "offset long, v string")
    append_batch(batch, path, 0)
    append_batch(spark.createDataFrame([(3, "z")], "offset long, v string"), path, 1)
    append_batch(batch, path, 0)
    assert sorted(read_table(spark, path).collect()) == [(1, "x"), (2, "y"), (3, "z")]


def test_upsert_into_a_plain_table_keeps_its_rows(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "t")
    overwrite_table(spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int"), path)
    for version in (None, 1):
        merge_table(spark, spark.createDataFrame([("b", 3)], "k string, v int"), path, ["k"], version=version)
        assert sorted(read_table(spark, path).collect()) == [("a", 1), ("b", 3)]


def test_lead_time_of_the_least_integer(spark):
    row = spark.createDataFrame([("e", "s", "DELIVERED", -2**31, "w", "d", False, None)],
                                "event_id string, shipment_id string, status string, elapsed_minutes int, warehouse string, destination string, "
                                "is_delayed boolean, event_timestamp timestamp")
    assert lead_times(row).first().lead_minutes == -2**31
