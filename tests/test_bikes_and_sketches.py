"""Matched stations, duration sketches and single bikes on made-up rows."""

import datetime as dt
from itertools import permutations

import numpy as np
import pytest

from spokeshare.plans import bikes, durations, matching
from spokeshare.sources.tables import STATIONS_SCHEMA, TRIP_BIKES_SCHEMA, TRIP_ENDS_SCHEMA
from tests import fixtures as fx

START = dt.datetime(2025, 6, 1, 9)


@pytest.mark.parametrize(("few", "many"), [(0, 3), (1, 1), (3, 3), (2, 6), (4, 6), (5, 7)])
def test_partners_have_the_least_total_distance(few, many):
    rng = np.random.default_rng(few * 10 + many)
    for _ in range(20):
        a, b = np.sort(rng.integers(1, 12, few)).astype(float), np.sort(rng.integers(1, 12, many)).astype(float)
        chosen = matching.nearest_partners(a, b)
        assert len(set(chosen)) == few
        least = min(sum((x - b[j]) ** 2 for x, j in zip(a, p, strict=True)) for p in permutations(range(many), few))
        assert ((a - b[chosen]) ** 2).sum() == pytest.approx(least)


def test_matched_charging_effect(spark):
    register = [(1, "urban", True), (2, "urban", False), (3, "urban", False), (4, "suburban", False), (5, "suburban", True), (6, "suburban", True), (7, "urban", None), (8, "rural", True)]
    counts = {1: (6, 4), 2: (8, 1), 3: (30, 10), 4: (10, 10), 5: (1, 3), 6: (9, 9), 7: (5, 5), 8: (5, 5)}
    trips = fx.trips(spark, [(START, 5.0, s, t, "Casual") for s, n in counts.items() for t, k in zip(("classic", "electric"), n, strict=True) for _ in range(k)])
    stations = spark.createDataFrame([(i, "s", "w", area, c) for i, area, c in [*register, register[0]]], STATIONS_SCHEMA)
    found = sorted(map(tuple, matching.matched_charging_effect(trips, stations, fx.bike_types(spark)).collect()))
    assert found == [(1, 2, "urban", 10, 9, pytest.approx(40 - 100 / 9)), (6, 4, "suburban", 18, 20, 0.0)]
    assert matching.matched_charging_effect(fx.trips(spark, []), stations, fx.bike_types(spark)).count() == 0


def test_merged_sketches_keep_ranks(spark):
    rng = np.random.default_rng(2)
    days = {d: np.round(rng.lognormal(3, 1, 4000), 1) for d in range(6)}
    trips = fx.trips(spark, [(START + dt.timedelta(d), float(v), 1, " Classic", "Casual") for d, values in days.items() for v in values] + [(START, -2.0, 1, None, "Casual"), (START, None, 1, None, "Casual")])
    sketches = durations.daily_duration_sketches(trips).persist()
    ranges = spark.createDataFrame([(START.date() + dt.timedelta(a), START.date() + dt.timedelta(b)) for a, b in ((0, 5), (2, 3), (5, 9), (7, 9))], "from_date date, to_date date")
    found = {((r.from_date - START.date()).days, (r.to_date - START.date()).days, r.bike_type): r for r in durations.durations_in_ranges(sketches, ranges).collect()}
    assert set(found) == {(0, 5, "classic"), (0, 5, None), (2, 3, "classic"), (5, 9, "classic")}
    assert tuple(found[0, 5, None])[3:] == (1, -2.0, -2.0, -2.0)
    for (first, last, _), r in ((k, r) for k, r in found.items() if k[2]):
        inside = np.sort(np.concatenate([v for d, v in days.items() if first <= d <= last]))
        assert r.trips == len(inside) and r.p50_duration <= r.p90_duration <= r.p95_duration
        for value, p in ((r.p50_duration, 0.5), (r.p90_duration, 0.9), (r.p95_duration, 0.95)):
            below, upto = np.searchsorted(inside, [value, value]), np.searchsorted(inside, value, "right")
            assert value in inside and below[0] - 0.01 * len(inside) <= p * len(inside) <= upto + 0.01 * len(inside)


@pytest.fixture(scope="module")
def tracked(spark):
    """Bike 7 rides 1 to 2, is moved to 3, rides on; bike 8 vanishes after its second trip."""
    trips = [(0, 0, 1, "electric"), (1, 2, 3, " Electric"), (2, 40, 2, "classic"), (3, 0, 1, "classic"), (4, 1, 5, "cargo"), (5, 41, 1, "classic"), (6, 3, 9, "classic")]
    rows = [(START + dt.timedelta(day), 10.0, station, kind, "Casual") for _, day, station, kind in trips]
    ridden = spark.createDataFrame([(0, 7), (1, 7), (2, 7), (3, 8), (4, 8), (6, None), (0, 7)], TRIP_BIKES_SCHEMA)
    ends = spark.createDataFrame([(0, 2), (1, 2), (2, 1), (3, 4), (4, None), (3, 4)], TRIP_ENDS_SCHEMA)
    return fx.trips(spark, rows), ridden, ends


def test_relocations(spark, tracked):
    stations = spark.createDataFrame([(i, "s", "w", "urban", True) for i in (1, 2, 3, 4, 3)], STATIONS_SCHEMA)
    # Bike 7 went from 2 to 3 by truck; bike 8 from 4 to 5, which the register doesn't know.
    assert [tuple(r) for r in bikes.bike_relocations(*tracked, stations).collect()] == [(2, 3, 1, 1)]


def test_idle_bikes(spark, tracked):
    assert [tuple(r) for r in bikes.idle_bike_report(*tracked).collect()] == [(8, "cargo", 4, START + dt.timedelta(days=1, minutes=10), None, 39)]
    assert bikes.idle_bike_report(fx.trips(spark, []), *tracked[1:]).count() == 0


def test_observed_fleet(spark, tracked):
    found = {(r.month.month, r.bike_type): tuple(r)[3:] for r in bikes.observed_fleet(*tracked[:2], fx.bike_types(spark)).collect()}
    # Bike 7 is electric by two trips of three and serves 30 + 11 days; bike 8 is classic, as cargo isn't listed.
    assert found == {(6, "electric"): (1, 30, 2, 2 / 30), (7, "electric"): (1, 11, 1, 1 / 11), (6, "classic"): (1, 2, 2, 1.0), (7, "classic"): (0, 0, 0, None)}
