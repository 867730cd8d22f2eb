"""Bounded exact quantiles against Spark's exact percentile and a brute-force reading."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from freightlake.operators.quantiles import exact_quantiles


def _brute(values, q):
    v = sorted(values)
    pos = q * (len(v) - 1)
    lo, hi = int(pos // 1), -int(-pos // 1)
    return v[lo] + (pos - lo) * (v[hi] - v[lo])


def test_exact_quantiles_match_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for g in ["a", "b", "c"]:
        size = {"a": 1, "b": 2, "c": 5000}[g]
        for _ in range(size):
            # continuous values with heavy ties, so whole numbers hold repeated values
            rows.append((g, rnd.choice([1.5, 2.0, 2.0, 7.25]) if rnd.random() < 0.3 else rnd.gauss(100, 40)))
    rows.append(("c", None))
    df = spark.createDataFrame(rows, "g string, v double")
    qs = [0.0, 0.5, 0.9, 0.99, 1.0]
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", qs).collect()}
    for g in ["a", "b", "c"]:
        values = [v for k, v in rows if k == g and v is not None]
        assert got[g]["n"] == len(values)
        for i, q in enumerate(qs):
            assert got[g][f"q{i}"] == pytest.approx(_brute(values, q), rel=1e-12, abs=1e-9), (g, q)


def test_exact_quantiles_equal_spark_percentile(spark, data_dir):
    from freightlake.operators.lifecycle import stage_durations

    silver = spark.read.parquet(f"{data_dir}/sf0.01/silver_shipments.parquet")
    d = stage_durations(silver)
    ours = exact_quantiles(d, ["from_status"], "minutes", [0.5], names=["m"])
    spark_exact = d.groupBy("from_status").agg(F.percentile("minutes", 0.5).alias("p"))
    joined = ours.join(spark_exact, "from_status").collect()
    assert len(joined) == 5
    for r in joined:
        assert r["m"] == pytest.approx(r["p"], rel=1e-12)
