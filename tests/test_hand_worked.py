"""Analyses of small made-up tables against values worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest

from spokeshare.plans import adoption, economics, flows, scenarios, utilization
from spokeshare.sources.tables import ALERT_RULES_SCHEMA, STATION_DOCKS_SCHEMA, STATIONS_SCHEMA, TRIP_ENDS_SCHEMA
from tests import fixtures as fx


def at(day, hour, minute=0, month=6):
    return dt.datetime(2025, month, day, hour, minute)


def rows(df, *columns):
    return {tuple(r[: len(columns) or 1]): tuple(r[len(columns) or 1 :]) for r in df.collect()}


@pytest.fixture(scope="module")
def fleet(spark):
    """80 classic and 60 electric trips within 3 days and an hour, so on 4 days: 2 and 3 trips per bike and day."""
    trips = [(at(1, 9), 10.0, 1, "classic", "Casual"), (at(4, 10), 10.0, 1, "electric", "Casual")]
    trips += [(at(2, 9), 10.0, 1, "classic", "Casual")] * 79 + [(at(2, 9), 10.0, 1, "electric", "Casual")] * 59
    return fx.trips(spark, [*trips, (at(2, 9), 10.0, 1, "Classic ", "Casual")]), fx.bike_types(spark, 10, 5)


@pytest.fixture(scope="module")
def plan(spark):
    listed = fx.scenarios(spark, [(1, "mixed", D("50000"), None), (2, "small", D("12000"), None), (3, "draft", None, None)])
    return listed, fx.allocations(spark, [(1, "classic", D("0.6")), (1, "electric", D("0.4")), (2, "classic", D("1")), (2, "tandem", D("0.5")), (3, "classic", D("1"))])


def test_scenario_lines(fleet, plan):
    # 30,000 buys 25 classic bikes; 20,000 buys one bundle of three e-bikes and a dock for 19,900.
    assert rows(scenarios.scenario_lines(*fleet, *plan), "scenario_id", "bike_type") == {
        (1, "classic"): (25, 0, 25 * 2 * 365, 32850.0, 25 * (280 + 240), 30000.0, 0.0),
        (1, "electric"): (3, 1, 3 * 3 * 365, 11497.5, 3 * (650 + 760) + 850, 11400.0, 8500.0),
        (2, "classic"): (10, 0, 7300, 13140.0, 5200.0, 12000.0, 0.0),
    }


def test_scenario_tradeoffs(fleet, plan):
    # Returns on cost: 26,268 / 18,080 = 145.3 % and 7,940 / 5,200 = 152.7 %.
    assert rows(scenarios.scenario_tradeoffs(*fleet, *plan)) == {(1,): ("mixed", 28, 60.0, 100.0, 95.2), (2,): ("small", 10, 0.0, 35.7, 100.0)}


def test_type_comparison(fleet):
    found = rows(economics.type_comparison(*fleet), "bike_type", "metric")
    cost = 650 + 760 + 850 / 3
    want = {"trips_per_bike_per_day": (3, 2, 1.5), "trips_per_year": (1095, 730, 1.5), "annual_revenue": (3832.5, 1314, 2.92), "annual_total_cost": (cost, 520, 3.26), "annual_profit": (3832.5 - cost, 794, 2.69)}
    for metric, values in want.items():
        assert found["electric", metric] == pytest.approx(values)
        assert found["classic", metric] == pytest.approx((values[1], values[1], 1.0))
    assert found["electric", "roi_pct"][:2] == pytest.approx((100 * (3832.5 - cost) / cost, 100 * 794 / 520))
    assert found["electric", "roi_pct"][2] is None and len(found) == 12


def test_trip_vs_fleet_share(fleet):
    # 80 of 140 trips on 10 of 15 bikes; the misspelt type counts for none.
    assert rows(utilization.trip_vs_fleet_share(*fleet)) == {("classic",): (57.1, 66.7, 0.86), ("electric",): (42.9, 33.3, 1.29)}


def test_adoption_by_charging(spark):
    register = [(1, "a", "W1", "urban", True), (2, "b", "W1", "urban", False), (3, "c", "W2", "urban", False), (4, "d", "W2", "suburban", None), (5, "e", None, None, True), (1, "a", "W1", "urban", True)]
    starts = [(1, "electric"), (1, "electric"), (1, "classic"), (2, "classic"), (3, "electric"), (3, "classic"), (3, None), (99, "electric"), (None, "electric")]
    trips = fx.trips(spark, [(at(1, 9), 5.0, s, b, "Casual") for s, b in starts])
    assert rows(adoption.adoption_by_charging(trips, spark.createDataFrame(register, STATIONS_SCHEMA)), "area_type", "ward_has_charging") == {
        ("urban", True): (2, 1, 4, 2, 50.0),
        ("urban", False): (1, 0, 3, 1, 33.3),
        ("suburban", False): (1, 0, 0, 0, None),
        (None, True): (1, 1, 0, 0, None),
    }


def test_monthly_threshold_monitor(spark):
    june = [(at(d, 9), 5.0, 1, "classic", "Casual") for d in (1, 2) for _ in range(6)]
    july = [(at(3, 9, month=7), 5.0, 1, b, "Casual") for b, n in (("classic", 3), ("electric", 5)) for _ in range(n)]
    rules = [(1, "classic", "trips_per_bike_per_day", "below", 3.0), (2, "electric", "trips_per_bike_per_day", "above", 0.5), (3, "electric", "dock_cost", "above", 8000.0), (4, "tandem", "revenue_per_trip", "below", 9.0)]
    found = rows(economics.monthly_threshold_monitor(fx.trips(spark, june + july), fx.bike_types(spark, 2, 5), spark.createDataFrame(rules, ALERT_RULES_SCHEMA)), "month", "rule_id")
    first, second = dt.date(2025, 6, 1), dt.date(2025, 7, 1)
    assert {k: (v[2], v[4]) for k, v in found.items()} == {
        (first, 1): (3.0, False), (second, 1): (1.5, True),  # a value at the threshold is no breach
        (first, 2): (None, False), (second, 2): (1.0, True),
        (first, 3): (8500.0, True), (second, 3): (8500.0, True),
        (first, 4): (None, False), (second, 4): (None, False),
    }


@pytest.fixture(scope="module")
def rides(spark):
    """Five trips between stations 1 and 2; one ends after midnight, one outside a dock."""
    trips = [(at(1, 8), 10.0, 1, "electric", "Casual"), (at(1, 9), 10.0, 1, "classic", "Casual"), (at(1, 10), 20.0, 2, " Electric", "Casual"), (at(1, 23, 55), 10.0, 2, "electric", "Casual"), (at(2, 8), 10.0, 1, "classic", "Casual")]
    ends = spark.createDataFrame([(0, 2), (1, 2), (2, 1), (3, 1), (4, None), (0, 2)], TRIP_ENDS_SCHEMA)
    register = spark.createDataFrame([(1, "a", "A", "urban", True), (2, "b", "B", "urban", False), (3, "c", "B", "urban", False), (1, "a", "A", "urban", True)], STATIONS_SCHEMA)
    return fx.trips(spark, trips), ends, register


@pytest.fixture(scope="module")
def docks(spark):
    return spark.createDataFrame([(1, 4), (2, None), (3, 0)], STATION_DOCKS_SCHEMA)


def test_station_net_flow(rides):
    first, second = dt.date(2025, 6, 1), dt.date(2025, 6, 2)
    assert rows(flows.station_net_flow(*rides[:2]), "flow_date", "station_id") == {
        (first, 1): (2, 1, -1, 1, 1, 0), (first, 2): (2, 2, 0, 2, 1, -1), (second, 1): (1, 1, 0, 0, 1, 1), (second, None): (0, 1, 1, 0, 0, 0),
    }


def test_trip_flows_by_ward(rides):
    assert rows(flows.trip_flows_by_ward(*rides), "from_ward", "to_ward") == {("A", "B"): (2, 1, 50.0, 10.0), ("B", "A"): (2, 2, 100.0, 15.0)}


def test_station_dock_utilization(rides, docks):
    assert rows(flows.station_dock_utilization(rides[0], rides[2], docks), "station_id", "hour") == {
        (1, 8): (2, 1, 4, 0.25, 0.25), (1, 9): (1, 1, 4, 0.125, 0.25), (2, 10): (1, 1, None, None, None), (2, 23): (1, 1, None, None, None),
    }


def test_dock_need_by_station(rides, docks):
    # Station 1 loses two bikes before one returns; station 2 gains two before it loses them.
    first = dt.date(2025, 6, 1)
    assert rows(flows.dock_need_by_station(*rides, docks)) == {(1,): (4, 2, first, 0), (2,): (None, 2, first, None), (3,): (0, 0, None, 0)}


def test_ebike_rebalancing_plan(spark):
    moves = [(1, 2)] * 3 + [(3, 4)] * 2 + [(1, 4)]
    trips = fx.trips(spark, [(at(1, 9), 5.0, start, "electric", "Casual") for start, _ in moves])
    ends = spark.createDataFrame([(i, end) for i, (_, end) in enumerate(moves)], TRIP_ENDS_SCHEMA)
    register = spark.createDataFrame([(i, "s", "w", "urban", True) for i in range(1, 5)], STATIONS_SCHEMA)
    # Stations 2 and 4 gained 3 each; station 1 lost 4 and station 3 lost 2.
    day = dt.date(2025, 6, 1)
    assert rows(flows.ebike_rebalancing_plan(trips, ends, register), "date", "from", "to") == {(day, 2, 1): (3,), (day, 4, 1): (1,), (day, 4, 3): (2,)}
