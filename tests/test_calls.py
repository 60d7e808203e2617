"""Calls and riders between stops, against a plain-Python walk along each trip."""

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest

from transitprep.operators import calls as ops
from transitprep.plans import ridership

DAY = dt.date(2023, 5, 1)
ROWS = ("agency string, transit_date date, trip_id long, route_id int, stop_sequence int, stop_id string, "
        "ons int, offs int, arrival_time timestamp_ntz, departure_time timestamp_ntz")


def plain_calls(rows):
    """Calls of each trip in order: {trip: (route, [(stop, ons, offs)])}."""
    trips, routes = defaultdict(lambda: defaultdict(lambda: [0, 0])), {}
    for r in rows:
        trip = r.agency, r.transit_date, r.trip_id
        routes[trip] = min(routes.get(trip, r.route_id), r.route_id)
        call = trips[trip][r.stop_sequence, None if r.stop_id is None else r.stop_id.strip()]
        call[0] += max(r.ons or 0, 0)
        call[1] += max(r.offs or 0, 0)
    order = lambda key: (key[0], key[1] is None, key[1] or "")
    return {t: (routes[t], [(key[1], *calls[key]) for key in sorted(calls, key=order)]) for t, calls in trips.items()}


def plain_flows(rows):
    riders, trips = defaultdict(float), defaultdict(set)
    for trip, (route, calls) in plain_calls(rows).items():
        aboard = []  # [stop, riders still on board] of the earlier calls
        for stop, ons, offs in calls:
            total = sum(n for _, n in aboard)
            leaving = 1.0 if offs >= round(total, 6) else offs / total
            for group in aboard:
                if total > 1e-9 and group[1] * leaving > 0:
                    riders[trip[0], route, group[0], stop] += group[1] * leaving
                    trips[trip[0], route, group[0], stop].add(trip)
                group[1] = 0.0 if leaving == 1 else group[1] * (1 - leaving)
            aboard = [g for g in aboard if g[1] > 0] + ([[stop, float(ons)]] if ons else [])
    return {k: (pytest.approx(n, rel=1e-9), len(trips[k])) for k, n in riders.items() if n > 0}


def flows(df):
    return {(r.agency, r.route_id, r.origin, r.destination): (r.riders, r.trips) for r in df.collect()}


def test_riders_are_shared_out_over_earlier_calls(spark):
    trips = {
        1: [("A", 6, 0), ("B", 2, 2), ("C", 0, 3), ("D", 0, 9)],  # everyone alights in the end
        2: [("A", 4, 5), ("B", 3, 4), ("A", 1, 0), ("C", 0, 2), ("C", 5, 1)],  # empties on the way, comes back to A, some stay on
        3: [("A", None, None), (" B ", -3, 7), (None, 2, 0), ("B", 0, 1)],  # missing and negative counts, no stop code
        4: [("A", 0, 4)],
    }
    rows = [("x", DAY, trip, 7 + i % 2, 10 * i, stop, ons, offs, None, None) for trip, calls in trips.items() for i, (stop, ons, offs) in enumerate(calls)]
    df = spark.createDataFrame(rows, ROWS)
    got = flows(ops.stop_flows(ops.trip_calls(df)))
    assert got == plain_flows(df.collect())
    assert got["x", 7, "A", "B"] == (pytest.approx(2 + 4), 2) and got["x", 7, None, "B"] == (1.0, 1)
    assert got["x", 7, "A", "D"][0] + got["x", 7, "B", "D"][0] == pytest.approx(3)


def test_records_of_a_call_are_added_up(spark):
    at = lambda minute: dt.datetime(2023, 5, 1, 8, minute)
    rows = [("x", DAY, 1, 9, 5, "S", 1, 2, at(3), at(4)), ("x", DAY, 1, 8, 5, "S ", 2, None, None, at(6)), ("x", DAY, 1, 9, 5, None, 1, 1, None, None),
            ("x", DAY, 1, 9, 2, "s", 1, 1, at(1), None)]
    got = ops.trip_calls(spark.createDataFrame(rows, ROWS)).orderBy("call").collect()
    assert [(r.call, r.stop, r.ons, r.offs, r.route_id, r.arrival, r.departure) for r in got] == [
        (1, "s", 1, 1, 8, at(1), None), (2, "S", 3, 2, 8, at(3), at(6)), (3, None, 1, 1, 8, None, None)]


def test_flows_of_stored_counts(spark, data_root):
    folder = f"{data_root}/sf0.01"
    expected = plain_flows(ridership.clean(spark, folder).collect())
    assert flows(ridership.stop_to_stop_flows(spark, folder)) == expected and len(expected) > 1000


def least_change(calls):
    """Least total correction by trying every number of riders on board after each step."""
    most = sum(ons + offs for _, ons, offs in calls) + 1
    costs = {0: 0}
    for _, ons, offs in calls:
        alighted = {}
        for riders, cost in costs.items():
            for left in range(riders + 1):
                alighted[left] = min(alighted.get(left, 10**9), cost + abs(riders - left - offs))
        costs = {}
        for riders, cost in alighted.items():
            for now in range(riders, most):
                costs[now] = min(costs.get(now, 10**9), cost + abs(now - riders - ons))
    return costs[0]


def test_corrected_counts_change_as_little_as_possible(spark):
    draw = random.Random(5)
    trips = {t: [(f"S{i}", draw.randint(0, 4), draw.randint(0, 4)) for i in range(draw.randint(1, 5))] for t in range(150)}
    trips[900] = [("A", 3, 0), ("B", 1, 2), ("C", 0, 2)]  # right as it is
    rows = [("x", DAY, t, 1, i, stop, ons, offs, None, None) for t, calls in trips.items() for i, (stop, ons, offs) in enumerate(calls)]
    got = defaultdict(list)
    for r in ops.balanced_counts(ops.trip_calls(spark.createDataFrame(rows, ROWS))).orderBy("stop_sequence").collect():
        got[r.trip_id].append(r)
    for trip, calls in trips.items():
        riders = 0
        for r, (stop, ons, offs) in zip(got[trip], calls, strict=True):
            assert (r.stop, r.ons, r.offs) == (stop, ons, offs) and 0 <= r.new_offs <= riders and r.new_ons >= 0
            riders += r.new_ons - r.new_offs
            assert r.riders == riders
        change = sum(abs(r.new_ons - r.ons) + abs(r.new_offs - r.offs) for r in got[trip])
        assert riders == 0 and {r.trip_change for r in got[trip]} == {change} and change == least_change(calls)
    assert got[900][0].trip_change == 0


def test_running_times_of_stored_counts(spark, data_root):
    folder = f"{data_root}/sf0.01"
    times = defaultdict(list)
    trips = defaultdict(list)
    for r in ops.trip_calls(ridership.clean(spark, folder)).collect():
        trips[r.agency, r.transit_date, r.trip_id].append(r)
    for calls in trips.values():
        calls.sort(key=lambda r: r.call)
        for a, b in zip(calls, calls[1:]):
            if a.departure and b.arrival and b.arrival >= a.departure:
                times[a.agency, a.route_id, a.stop, b.stop, a.departure.hour].append((b.arrival - a.departure).total_seconds())
    got = {tuple(r)[:5]: tuple(r)[5:] for r in ridership.segment_running_times(spark, folder).collect()}
    assert got == {k: (len(v), pytest.approx(np.percentile(v, 50)), pytest.approx(np.percentile(v, 90))) for k, v in times.items()} and len(got) > 1000


@pytest.mark.parametrize("job", ["stop_to_stop_flows", "segment_running_times", "balance_trip_counts"])
def test_tasks_that_follow_trips_grow_in_number_and_not_in_size(spark, data_root, monkeypatch, job):
    monkeypatch.setattr(ridership, "RECORDS_PER_TASK", 500)
    records = ridership.apc(spark, f"{data_root}/sf0.001").count()
    plan = getattr(ridership, job)(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    tasks = -(-records // 500)
    assert tasks > 4
    assert f"{tasks}), REPARTITION_BY_NUM" in plan
