"""Driver history, vehicle use, warehouse backlog and delay causes against plain Python. All events are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from itertools import groupby
from statistics import median

import pytest

from freightlake.functions import columns as C
from freightlake.operators import fleet, lifecycle
from freightlake.schema import STATUS_FLOW

START = dt.datetime(2026, 2, 2, 22, 50)
SCHEMA = "event_id string, shipment_id string, driver_id string, vehicle_id string, warehouse string, status string, event_timestamp timestamp, elapsed_minutes int, is_delayed boolean"


def random_events(seed, rows=500):
    """Few distinct times, ids and statuses, so that ties, repeats and zero lengths are common."""
    rng = random.Random(seed)
    pick = lambda *values: rng.choice(values)
    events = []
    for i in range(rows):
        at = None if rng.random() < 0.05 else START + dt.timedelta(minutes=10 * rng.randint(0, 60), seconds=pick(0, 0, 30))
        events.append((f"e{rng.randint(0, 10 ** 6)}-{i}", f"S{pick(0, 0, 0, *range(40))}", pick(None, "D1", "D1", "D2", "Ä"), pick(None, "V1", "V2", "V2", "v1"),
                       pick(None, "W1", "W1", "w1", "W2"), pick(*STATUS_FLOW, "PICKED_UP", "DELIVERED", "LOST"), at, pick(None, *range(50)), pick(None, True, False)))
    return events


@pytest.fixture(scope="module", params=[1, 2])
def both(spark, request):
    events = random_events(request.param)
    frame = spark.createDataFrame(events, SCHEMA).withColumn("delivery_progress", C.delivery_progress("status"))
    return frame.repartition(5), [dict(zip([f.split()[0] for f in SCHEMA.split(", ")], e)) for e in events]


def in_order(events):
    return sorted((e for e in events if e["event_timestamp"]), key=lambda e: (e["event_timestamp"], e["event_id"]))


def same(frame, expected):
    assert sorted(map(tuple, frame.collect()), key=repr) == sorted(expected, key=repr)


def test_driver_vehicle_history(both):
    frame, events = both
    expected = []
    for driver in {e["driver_id"] for e in events} - {None}:
        own = [e for e in in_order(events) if e["driver_id"] == driver and e["vehicle_id"]]
        periods = [(vehicle, list(run)) for vehicle, run in groupby(own, lambda e: e["vehicle_id"])]
        starts = [run[0]["event_timestamp"] for _, run in periods] + [None]
        expected += [(driver, i + 1, vehicle, starts[i], starts[i + 1], len(run)) for i, (vehicle, run) in enumerate(periods)]
    same(fleet.driver_vehicle_history(frame), expected)


def test_vehicle_utilisation(both):
    frame, events = both
    trips = defaultdict(list)
    for vehicle, shipment in {(e["vehicle_id"], e["shipment_id"]) for e in events if e["vehicle_id"]}:
        times = lambda status: [e["event_timestamp"] for e in in_order(events) if (e["vehicle_id"], e["shipment_id"], e["status"]) == (vehicle, shipment, status)]
        picked = min(times("PICKED_UP"), default=None)
        ends = [t for t in times("DELIVERED") if picked and t >= picked]
        if ends:
            trips[vehicle].append((picked, min(ends)))
    expected = []
    for vehicle, own in trips.items():
        moments = sorted({t for trip in own for t in trip})
        aboard = [sum(a <= t < b for a, b in own) for t in moments]
        loaded = sum((b - a).total_seconds() for a, b, n in zip(moments, moments[1:], aboard) if n)
        expected.append((vehicle, len(own), loaded / 3600, max(aboard)))
    found = {r.vehicle_id: tuple(r)[1:] for r in fleet.vehicle_utilisation(frame).collect()}
    assert found == {v: pytest.approx(rest) for v, *rest in expected}


def test_carriage_of_no_length(spark):
    rows = [("e1", "S", None, "V", None, "PICKED_UP", START, None, None), ("e2", "S", None, "V", None, "DELIVERED", START, None, None)]
    assert [tuple(r) for r in fleet.vehicle_utilisation(spark.createDataFrame(rows, SCHEMA)).collect()] == [("V", 1, 0.0, 0)]
    assert fleet.vehicle_utilisation(spark.createDataFrame([], SCHEMA)).collect() == []


def test_warehouse_backlog(both):
    frame, events = both
    hour = lambda t: t.replace(minute=0, second=0)
    shipments = defaultdict(list)
    for e in in_order(events):
        shipments[e["shipment_id"]].append(e)
    spans = [(own[0]["warehouse"], hour(own[0]["event_timestamp"]), next((hour(e["event_timestamp"]) for e in own if e["status"] == "DELIVERED"), None)) for own in shipments.values()]
    last, expected = hour(max(e["event_timestamp"] for e in in_order(events))), []
    for warehouse in {w for w, _, _ in spans} - {None}:
        own = [(a, b) for w, a, b in spans if w == warehouse]
        at = min(a for a, _ in own)
        while at <= last:
            expected.append((warehouse, at, sum(a == at for a, _ in own), sum(b == at for _, b in own), sum(a <= at and (b is None or b > at) for a, b in own)))
            at += dt.timedelta(hours=1)
    same(fleet.warehouse_backlog_hourly(frame), expected)


def test_delay_attribution(both):
    frame, events = both
    late, legs = {}, defaultdict(dict)
    for shipment in {e["shipment_id"] for e in events}:
        own = [e for e in events if e["shipment_id"] == shipment]
        last = min((e for e in own if e["status"] == "DELIVERED" and e["elapsed_minutes"] is not None), key=lambda e: (-e["elapsed_minutes"], e["event_id"]), default=None)
        if last and last["is_delayed"] is not None:
            late[shipment] = last["is_delayed"]
        reached = [min((e["event_timestamp"] for e in in_order(own) if e["status"] == s), default=None) for s in STATUS_FLOW]
        for i, (a, b) in enumerate(zip(reached, reached[1:])):
            if a and b:
                legs[shipment][i] = (b - a).total_seconds() / 60
    usual = {}
    for i in range(5):
        times = [legs[s][i] for s, is_late in late.items() if not is_late and i in legs[s]]
        if times:
            usual[i] = median(times)
    expected = {}
    for shipment in (s for s, is_late in late.items() if is_late):
        found = [(legs[shipment][i] - usual[i], -i) for i in legs[shipment] if i in usual]
        if found:
            excess, i = max(found)
            expected[shipment] = (STATUS_FLOW[-i], STATUS_FLOW[1 - i], legs[shipment][-i], usual[-i], excess)
    assert {r.shipment_id: tuple(r)[1:] for r in lifecycle.delay_attribution(frame).collect()} == expected
    assert expected


def test_share_still_undelivered(spark):
    """Each share is the product over the deliveries so far, counted shipment by shipment."""
    rng = random.Random(4)
    pick = lambda *values: rng.choice(values)
    events = [(f"e{i}", f"S{rng.randint(0, 90)}", pick("IN_TRANSIT", "IN_TRANSIT", "DELIVERED", "delivered"), pick("W1", "W1", "w1", None), pick("A", "A", "B"),
               pick(None, *range(12))) for i in range(260)]
    observed = defaultdict(list)
    for shipment in {e[1] for e in events}:
        own = [e for e in events if e[1] == shipment]
        done = any(e[2] == "DELIVERED" for e in own)
        timed = [e for e in own if e[5] is not None and (e[2] == "DELIVERED" or not done)]
        if timed:
            last = min(timed, key=lambda e: (-e[5], e[0]))
            if last[3] is not None:
                observed[last[3], last[4]].append((last[5], done))
    expected = {}
    for route, seen in observed.items():
        share = 1.0
        for minutes in sorted({m for m, done in seen if done}):
            at_risk, delivered = sum(m >= minutes for m, _ in seen), seen.count((minutes, True))
            share *= 1 - delivered / at_risk
            expected[*route, minutes] = (at_risk, delivered, pytest.approx(share))
    frame = spark.createDataFrame(events, "event_id string, shipment_id string, status string, warehouse string, destination string, elapsed_minutes int")
    found = lifecycle.route_undelivered_curve(frame.repartition(5))
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()} == expected and len(expected) > 15
    assert lifecycle.route_undelivered_curve(frame.limit(0)).collect() == []
