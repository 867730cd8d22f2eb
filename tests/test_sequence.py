"""The bucketed ordered scan equals a plain per-key window on the same order."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from freightlake.operators.sequence import ordered_scan

ORDER = ["ts", "step", "event_id"]


def _rows(seed: int):
    rnd = random.Random(seed)
    base = dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(600):
        # one hot key with half of the rows, spread over a few hours, with timestamp ties
        key = "HOT" if rnd.random() < 0.5 else f"K{rnd.randint(0, 30)}"
        ts = base + dt.timedelta(seconds=rnd.choice([0, 30, 59, 60, 61]) + 60 * rnd.randint(0, 240))
        rows.append((f"E{i:04d}", key, ts, rnd.randint(0, 6)))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_scan_matches_plain_window(spark, seed):
    df = spark.createDataFrame(_rows(seed), "event_id string, key string, ts timestamp, step int")
    scanned = ordered_scan(df, "key", "ts", ORDER, previous_of="step", count_when=F.col("step") == 1)
    w = Window.partitionBy("key").orderBy(*ORDER)
    plain = df.select(
        "event_id",
        F.min("ts").over(Window.partitionBy("key")).alias("key_first_ts"),
        F.lag("step").over(w).alias("previous_value"),
        F.sum((F.col("step") == 1).cast("long")).over(w.rowsBetween(Window.unboundedPreceding, 0))
        .alias("running_count"),
        F.sum((F.col("step") == 1).cast("long")).over(Window.partitionBy("key")).alias("key_count"),
    )
    cols = ["event_id", "key_first_ts", "previous_value", "running_count", "key_count"]
    assert sorted(scanned.select(*cols).collect()) == sorted(plain.select(*cols).collect())
