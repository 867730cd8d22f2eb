"""Physical-plan checks over every report: no Cartesian products, no row-at-a-time
Python UDFs, no window over a whole table, and scans that read only needed columns."""

from __future__ import annotations

import inspect
import os
import re

import pytest

from freightlake.plans import reports

REPORTS = [
    (name, fn) for name, fn in inspect.getmembers(reports, inspect.isfunction)
    if not name.startswith("_") and fn.__module__ == reports.__name__
]
# The ranking of the top-20 report numbers its 20 rows with an unpartitioned window.
SMALL_GLOBAL_WINDOWS = {"top_shipments"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,job", REPORTS, ids=[n for n, _ in REPORTS])
def test_plan_shape(spark, data_dir, name, job):
    plan = _plan(job(spark, os.path.join(data_dir, "sf0.001")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    if name not in SMALL_GLOBAL_WINDOWS:
        assert not re.search(r"Window \[[^\]]*\], \[\]", plan), plan


def test_scan_prunes_payload_text(spark, data_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    for job in (reports.warehouse_kpi, reports.delay_flags, reports.chosen_copies, reports.trip_split):
        plan = _plan(job(spark, os.path.join(data_dir, "sf0.001")))
        schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
        assert schemas and all("raw_json" not in s for s in schemas), job.__name__
