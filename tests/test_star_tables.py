"""Dimensions and fact against brute-force answers on the sf0.01 and odd tables."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from freightlake.plans import reports

DIMS = {
    "driver_dimension": (["driver_id"], "driver_sk"),
    "vehicle_dimension": (["vehicle_id"], "vehicle_sk"),
    "warehouse_dimension": (["warehouse"], "warehouse_sk"),
    "destination_dimension": (["destination"], "destination_sk"),
    "status_dimension": (["status", "delivery_progress"], "status_sk"),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_dimensions_are_distinct_members_with_unique_keys(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    silver = f"read_parquet('{folder}/silver_shipments.parquet')"
    for job, (cols, sk) in DIMS.items():
        dim = getattr(reports, job)(spark, folder)
        got = sorted(tuple(r) for r in dim.select(*cols).collect())
        where = " AND ".join(f"{c} IS NOT NULL" for c in cols)
        want = sorted(duckdb.sql(f"SELECT DISTINCT {', '.join(cols)} FROM {silver} WHERE {where}").fetchall())
        assert got == want, job
        assert dim.select(sk).distinct().count() == dim.count(), job
    dates = reports.date_dimension(spark, folder)
    want = duckdb.sql(f"SELECT count(DISTINCT date_trunc('hour', timezone('UTC', event_timestamp))) FROM {silver}").fetchall()[0][0]
    assert dates.count() == want == dates.select("date_sk").distinct().count()


def test_fact_keys_resolve_to_natural_values(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    silver = spark.read.parquet(f"{folder}/silver_shipments.parquet")
    fact = reports.event_fact(spark, folder)
    assert fact.count() == silver.count() == fact.select("event_id").distinct().count()
    rebuilt = (
        fact.join(reports.driver_dimension(spark, folder), "driver_sk", "left")
        .join(reports.warehouse_dimension(spark, folder), "warehouse_sk", "left")
        .join(reports.date_dimension(spark, folder), "date_sk", "left")
        .select("event_id", "driver_id", "warehouse", "event_date")
    )
    expected = silver.select(
        "event_id", "driver_id", "warehouse",
        F.to_date(F.from_utc_timestamp("event_timestamp", "UTC")).alias("event_date"),
    )
    assert sorted(map(str, rebuilt.collect())) == sorted(map(str, expected.collect()))
