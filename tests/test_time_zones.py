"""Results do not depend on the session time zone or on ANSI mode."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from freightlake.plans import reports

JOBS = [reports.daily_kpi, reports.hourly_event_volume, reports.parsed_event_times, reports.date_dimension,
        reports.late_arrivals, reports.quality_by_day, reports.trip_split, reports.stage_durations]


def _snapshot(df):
    cols = [
        F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, TimestampType)
        else F.col(f.name).cast("string").alias(f.name)
        for f in df.schema.fields
    ]
    return sorted(map(str, df.select(*cols).collect()))


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_result_in_any_time_zone(spark, data_dir, job):
    folder = os.path.join(data_dir, "sf0.001")
    results = []
    try:
        for tz, ansi in [("UTC", "true"), ("Pacific/Chatham", "false"), ("America/Los_Angeles", "true")]:
            spark.conf.set("spark.sql.session.timeZone", tz)
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            results.append(_snapshot(job(spark, folder)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        spark.conf.set("spark.sql.ansi.enabled", "true")
    assert results[0] == results[1] == results[2]
