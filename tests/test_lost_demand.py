"""Trips lost at empty stations, against a walk through time in half minutes."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from spokeshare.plans import lost_demand
from spokeshare.plans.bikes import ridden
from spokeshare.sources.tables import STATIONS_SCHEMA, TRIP_BIKES_SCHEMA, TRIP_ENDS_SCHEMA
from tests import fixtures as fx

START = dt.datetime(2025, 6, 6)  # a Friday
DAYS, STEPS = 4, 2880  # steps of 30 seconds in a day


def walk(rides, stations):
    """`rides` per bike: (start minute, end minute, from, to), in order."""
    stock = {s: [0] * (DAYS * STEPS) for s in stations}

    def stand(station, since, until):
        for k in range(since, min(until, DAYS * STEPS)):
            if station in stock:
                stock[station][k] += 1

    departures = defaultdict(int)
    for own in rides.values():
        stand(own[0][2], 0, 2 * own[0][0])
        for (_, end, _, to), (start, _, at, _) in zip(own, own[1:], strict=False):
            moved = end + start if at != to else 2 * start  # half-way, in half minutes
            stand(to, 2 * end, moved)
            stand(at, moved, 2 * start)
        stand(own[-1][3], 2 * own[-1][1], DAYS * STEPS)
        for start, _, at, _ in own:
            departures[at, start // 1440 in (1, 2), start // 60 % 24] += 1
    out = {}
    for s in stations:
        empty = defaultdict(int)
        for k, n in enumerate(stock[s]):
            empty[k // STEPS in (1, 2), k // 120 % 24] += n == 0
        slots = [(w, h) for w in (False, True) for h in range(24)]
        left = {slot: departures[s, *slot] for slot in slots}
        with_bikes = {slot: 2 * 120 - empty[slot] for slot in slots}
        usual = sum(left.values()) / sum(with_bikes.values()) if sum(with_bikes.values()) else 0
        lost = sum(empty[k] * (left[k] / with_bikes[k] if with_bikes[k] else usual) for k in slots)
        out[s] = (pytest.approx(sum(empty.values()) / 120), sum(left.values()), pytest.approx(lost))
    return out


def tables(spark, rides):
    rows = [(start, end, at, to, bike) for bike, own in rides.items() for start, end, at, to in own]
    trips = fx.trips(spark, [(START + dt.timedelta(minutes=start), float(end - start), at, "classic", "Casual") for start, end, at, _, _ in rows])
    ends = spark.createDataFrame([(i, r[3]) for i, r in enumerate(rows)], TRIP_ENDS_SCHEMA)
    return trips, ends, spark.createDataFrame([(i, r[4]) for i, r in enumerate(rows)], TRIP_BIKES_SCHEMA)


def found(spark, rides, stations):
    register = spark.createDataFrame([(s, "s", "w", "urban", True) for s in [*stations, *stations]], STATIONS_SCHEMA)
    return {r.station_id: (r.empty_hours, r.departures, r.lost_trips) for r in lost_demand.lost_demand_by_station(*tables(spark, rides), register).collect()}


def test_equals_a_walk_through_time(spark):
    rng = random.Random(4)
    rides = {}
    for bike in range(5):
        own, minute, at = [], rng.randrange(300), rng.choice([1, 2, 3])
        while minute < DAYS * 1440 - 400:
            end, to = minute + rng.randint(1, 90), rng.choice([1, 2, 3, 9])
            own.append((minute, end, at, to))
            minute, at = end + rng.randint(1, 400), to if rng.random() < 0.7 else rng.choice([1, 2, 3])
        rides[bike] = own
    rides[5] = [(DAYS * 1440 - 30, DAYS * 1440 - 10, 1, 2)]  # makes the last date a full one
    assert found(spark, rides, [1, 2, 3, 4]) == walk(rides, [1, 2, 3, 4])


def test_recovers_removed_demand(spark):
    # An hourly trip out and back, but from just before 8 until 20 h of the third date both bikes are elsewhere.
    hourly = [(60 * h + 5, 60 * h + 10, 1, 1) for h in range(96) if not 56 <= h < 68]
    leave, back = (56 * 60 - 5, 56 * 60, 1, 2), (68 * 60 - 5, 68 * 60, 2, 1)
    assert found(spark, {1: sorted([*hourly, leave, back]), 2: [leave, back]}, [1])[1][2] == pytest.approx(12, abs=1)


def test_without_trips(spark):
    assert found(spark, {}, [1]) == {1: (0.0, 0, 0.0)}


def test_trips_are_resolved_once_and_only_with_the_columns_in_use(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(lost_demand, "ridden", lambda trips, bikes: seen.append(set(trips.columns)) or ridden(trips, bikes))
    assert found(spark, {1: [(5, 10, 1, 1)]}, [1])[1][1] == 1
    assert seen == [{"trip_id", "received_at", "trip_start_time", "trip_end_time", "start_station_id"}]
