"""Golden values of the clean, star and mart rules on the hand-built edge rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from freightlake.operators import clean, lifecycle, marts, star
from tests.edge_rows import edge_bronze


@pytest.fixture(scope="module")
def bronze(spark):
    return edge_bronze(spark).cache()


@pytest.fixture(scope="module")
def silver(bronze):
    return clean.clean_events(bronze).cache()


def by_key(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_clean_rows_and_derived_columns(silver):
    got = by_key(silver, "event_id")
    assert sorted(got) == ["e01", "e02", "e03", "e04", "e05", "e06", "e07", "e08"]
    expected = {
        # event_id: (event_timestamp, progress, is_delayed, fuel, speed, temperature)
        "e01": (dt.datetime(2024, 1, 1, 8, 0), 1, False, "NORMAL", "NORMAL", "NORMAL"),
        "e02": (dt.datetime(2024, 1, 1, 8, 30, 0, 250000), 2, False, "NORMAL", "NORMAL", "COLD_RISK"),
        "e03": (dt.datetime(2024, 1, 1, 10, 0), 3, False, "LOW_FUEL", "NORMAL", "NORMAL"),
        "e04": (dt.datetime(2024, 1, 1, 10, 1), 6, True, "LOW_FUEL", "NORMAL", "HEAT_RISK"),
        "e05": (dt.datetime(2024, 1, 1, 23, 30), 4, None, "NORMAL", "NORMAL", "NORMAL"),
        "e06": (dt.datetime(2024, 1, 2, 9, 0), 5, True, "NORMAL", "HIGH_SPEED", "NORMAL"),
        "e07": (dt.datetime(2024, 1, 2, 9, 15), 0, False, "NORMAL", "NORMAL", "NORMAL"),
        "e08": (None, 6, False, "NORMAL", "NORMAL", "NORMAL"),
    }
    for event_id, (ts, progress, delayed, fuel, speed, temp) in expected.items():
        row = got[event_id]
        assert row["event_timestamp"] == ts, event_id
        assert row["delivery_progress"] == progress, event_id
        assert row["is_delayed"] == delayed, event_id
        assert (row["fuel_risk"], row["speed_risk"], row["temperature_risk"]) == (fuel, speed, temp), event_id


def test_duplicate_landing_keeps_latest_copy(bronze):
    copies = by_key(clean.dedupe_events(bronze, with_copies=True), "event_id")
    assert copies["e04"]["copies"] == 2
    assert copies["e04"]["kafka_offset"] == 4


def test_rejection_reasons(bronze):
    reasons = {r["kafka_offset"]: r["reason"] for r in clean.rejected_events(bronze).collect()}
    assert reasons == {
        9: "fuel_out_of_range",
        10: "fuel_out_of_range",
        11: "fuel_out_of_range",
        12: "speed_invalid",
        13: "speed_invalid",
        14: "missing_status",
        15: "missing_shipment_id",
        16: "missing_event_id",
        17: "unparseable",
    }


def test_dimension_sizes_and_unique_keys(silver):
    dims = star.build_dimensions(silver)
    sizes = {name: df.count() for name, df in dims.items()}
    assert sizes == {"dim_driver": 2, "dim_vehicle": 2, "dim_warehouse": 2, "dim_destination": 2,
                     "dim_status": 7, "dim_date": 4}
    for name, df in dims.items():
        sk = [c for c in df.columns if c.endswith("_sk")][0]
        assert star.duplicate_keys(df, sk).count() == 0, name


def test_fact_keys_match_dimension_lookup(silver):
    dims = star.build_dimensions(silver)
    direct = star.build_fact(silver)
    looked_up = star.build_fact(silver, dims=dims)
    assert direct.count() == 8
    assert sorted(direct.collect()) == sorted(looked_up.collect())
    e07 = direct.where("event_id = 'e07'").first()
    assert e07["driver_sk"] is None and e07["warehouse_sk"] is None and e07["vehicle_sk"] is not None
    assert direct.where("event_id = 'e08'").first()["date_sk"] is None


def test_marts_one_row_per_event(silver):
    wh = by_key(marts.warehouse_kpi(silver), "warehouse")
    assert (wh["W1"]["total_shipments"], wh["W1"]["delivered_shipments"], wh["W1"]["delayed_events"]) == (1, 1, 1)
    assert wh["W1"]["avg_elapsed_minutes"] == pytest.approx(67.75)
    assert (wh["W2"]["total_shipments"], wh["W2"]["delivered_shipments"], wh["W2"]["delayed_events"]) == (2, 1, 1)
    assert wh["W2"]["avg_elapsed_minutes"] == pytest.approx(360.0)
    drv = by_key(marts.driver_kpi(silver), "driver_id")
    assert drv["D1"]["avg_speed"] == pytest.approx(25.0) and drv["D1"]["avg_fuel"] == pytest.approx(32.25)
    assert drv["D2"]["shipments_handled"] == 2 and drv["D2"]["avg_speed"] == pytest.approx(101 / 3)
    veh = by_key(marts.vehicle_kpi(silver), "vehicle_id")
    assert (veh["V1"]["low_fuel_events"], veh["V1"]["high_speed_events"]) == (2, 0)
    assert (veh["V2"]["low_fuel_events"], veh["V2"]["high_speed_events"]) == (0, 1)
    status = by_key(marts.status_kpi(silver), "status")
    assert (status["DELIVERED"]["total_events"], status["DELIVERED"]["total_shipments"]) == (2, 2)
    assert status["LOST"]["delivery_progress"] == 0
    daily = by_key(marts.daily_kpi(silver), "event_date")
    assert [daily[dt.date(2024, 1, 1)][k] for k in ("total_events", "total_shipments", "delayed_events")] == [5, 2, 1]
    assert [daily[dt.date(2024, 1, 2)][k] for k in ("total_events", "total_shipments", "delayed_events")] == [2, 2, 1]


def test_date_join_mode_repeats_events_per_hour(silver):
    fact = star.build_fact(silver, date_join="date")
    assert fact.count() == 18
    daily = by_key(marts.daily_kpi_from_fact(fact, star.dim_date(silver)), "event_date")
    assert [daily[dt.date(2024, 1, 1)][k] for k in ("total_events", "total_shipments", "delayed_events")] == [15, 2, 3]
    assert [daily[dt.date(2024, 1, 2)][k] for k in ("total_events", "total_shipments", "delayed_events")] == [2, 2, 1]


def test_star_marts_equal_direct_marts(silver):
    dims = star.build_dimensions(silver)
    fact = star.build_fact(silver)
    from_star = marts.marts_from_star(fact, dims)
    direct = {
        "warehouse_kpi": marts.warehouse_kpi(silver),
        "driver_kpi": marts.driver_kpi(silver),
        "vehicle_kpi": marts.vehicle_kpi(silver),
        "status_kpi": marts.status_kpi(silver),
        "daily_kpi": marts.daily_kpi(silver),
    }
    for name, df in direct.items():
        assert sorted(from_star[name].select(*df.columns).collect()) == sorted(df.collect()), name


def test_minutes_since_start_and_latest_state(silver):
    minutes = {r["event_id"]: r["minutes_since_start"] for r in lifecycle.elapsed_since_start(silver).collect()}
    assert minutes == {"e01": 0, "e02": 30, "e03": 120, "e04": 121, "e05": 0, "e06": 570, "e07": 0}
    state = by_key(lifecycle.shipment_state(silver), "shipment_id")
    assert {k: v["event_id"] for k, v in state.items()} == {"S1": "e04", "S2": "e06", "S3": "e07", "S4": "e08"}
    assert {k for k, v in state.items() if v["in_flight"]} == {"S2", "S3"}


def test_null_status_rows_never_reach_status_marts(silver):
    assert silver.where(F.col("status").isNull()).count() == 0


def test_split_loads_equal_one_load(spark, bronze):
    import tempfile

    from freightlake.sources.tables import merge_table, read_table

    root = tempfile.mkdtemp(prefix="run-")
    merge_table(spark, clean.clean_events(bronze), f"{root}/one", ["event_id"])
    for part in (bronze.where("kafka_offset < 6"), bronze.where("kafka_offset >= 6")):
        merge_table(spark, clean.clean_events(part), f"{root}/split", ["event_id"])
    one = sorted(map(str, read_table(spark, f"{root}/one").collect()))
    split = sorted(map(str, read_table(spark, f"{root}/split").collect()))
    assert one == split
