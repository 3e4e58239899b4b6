"""Scenario analyses checked against a brute-force recomputation through scenario_comparison."""

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from spokeshare.plans import economics, scenarios
from spokeshare.sources.tables import ALLOCATIONS_SCHEMA, SCENARIOS_SCHEMA, Tables


@pytest.fixture(scope="module")
def t(spark, sf001):
    return Tables(spark, sf001)


def test_unchanged_override_reproduces_comparison(spark, t):
    args = (t.trips(), t.bike_types(), t.scenarios(), t.allocations())
    comp = {r.scenario_id: (r.year1_profit, r.roi_pct_year1) for r in scenarios.scenario_comparison(*args).collect()}
    cases = spark.createDataFrame(
        [(1, "electric", "revenue_per_trip", D("3.5")), (2, "electric", "dock_cost", D("8500"))],
        "case_id int, bike_type string, parameter string, value decimal(16,4)")
    current = {r.bike_type: r for r in t.bike_types().collect()}
    assert float(current["electric"].revenue_per_trip) == 3.5 and float(current["electric"].dock_cost) == 8500
    grid = scenarios.sensitivity_grid(*args, cases).collect()
    for r in grid:
        assert (r.year1_profit, r.roi_pct_year1) == comp[r.scenario_id]


def test_dock_cost_override_changes_bundles(spark, t):
    args = (t.trips(), t.bike_types(), t.scenarios(), t.allocations())
    cases = spark.createDataFrame([(1, "electric", "dock_cost", D("14000"))],
                                  "case_id int, bike_type string, parameter string, value decimal(16,4)")
    grid = {r.scenario_id: r for r in scenarios.sensitivity_grid(*args, cases).collect()}
    bt = t.bike_types().withColumn(
        "dock_cost", F.when(F.col("bike_type") == "electric", F.lit(D("14000")).cast("decimal(12,2)")).otherwise(F.col("dock_cost")))
    direct = {r.scenario_id: r for r in scenarios.scenario_comparison(t.trips(), bt, t.scenarios(), t.allocations()).collect()}
    for sid, r in grid.items():
        assert (r.year1_profit, r.roi_pct_year1) == (direct[sid].year1_profit, direct[sid].roi_pct_year1)


def test_split_optimizer_matches_brute_force(spark, t):
    budget = [r for r in t.scenarios().collect() if r.scenario_id == 1][0].budget
    scen = spark.createDataFrame([(i, f"s{i}", budget, None) for i in range(21)], SCENARIOS_SCHEMA)
    alloc = spark.createDataFrame(
        [(i, "classic", D(i) / D(20)) for i in range(21)] + [(i, "electric", 1 - D(i) / D(20)) for i in range(21)],
        ALLOCATIONS_SCHEMA)
    comp = scenarios.scenario_comparison(t.trips(), t.bike_types(), scen, alloc).collect()
    best = max(comp, key=lambda r: (r.year1_profit, -r.scenario_id))
    got = [r for r in scenarios.budget_split_optimizer(t.trips(), t.bike_types(), t.scenarios(), t.allocations()).collect()
           if r.scenario_id == 1][0]
    assert got.best_classic_share == best.scenario_id / 20
    assert (got.best_year1_profit, got.best_roi_pct_year1) == (best.year1_profit, best.roi_pct_year1)


def test_tipping_values_equalize_returns(t):
    e = {r.bike_type: r for r in economics.unit_economics_unrounded(t.trips(), t.bike_types()).collect()}
    c, el = e["classic"], e["electric"]
    ratio = c.annual_revenue / c.annual_total_cost
    tips = {r.parameter: r for r in economics.tipping_points(t.trips(), t.bike_types()).collect()}
    rpt = tips["revenue_per_trip"].tipping_value
    assert el.u * 365 * rpt / el.annual_total_cost == pytest.approx(ratio, rel=1e-9)
    rate = tips["trips_per_bike_per_day"].tipping_value
    assert rate * 365 * float(el.revenue_per_trip) / el.annual_total_cost == pytest.approx(ratio, rel=1e-9)
    dock = tips["dock_cost"].tipping_value
    cost = float(el.annual_maint) + float(el.acquisition_cost) / el.lifespan_years + dock / el.dock_lifespan_years / el.bikes_per_bundle
    assert el.annual_revenue / cost == pytest.approx(ratio, rel=1e-9)
    assert tips["dock_cost"].electric_leads == (el.roi_pct > c.roi_pct)


def test_charging_rollout_places_every_dock(spark):
    import datetime as dt

    from spokeshare.plans import flows
    from tests import fixtures as fx

    counts = {1: 5, 2: 3, 3: 3, 4: 9, 5: 0}  # e-bike departures; station 4 has charging already
    trips = fx.trips(spark, [(dt.datetime(2025, 6, 1), 5.0, s, "electric", "Casual") for s, n in counts.items() for _ in range(n)])
    places = fx.stations(spark, [(s, "S", f"Ward {s}", "urban", s == 4) for s in counts] + [(1, "S", "Ward 1", "urban", False)])
    plans = spark.createDataFrame([(1, 7), (2, 1), (3, 0), (4, 11)], "scenario_id int, n_charging_docks long")
    got = {(r.scenario_id, r.station_id): (r.ebike_trips, r.docks) for r in flows.charging_rollout_plan(trips, places, plans).collect()}
    # 7 docks: 3.18, 1.91 and 1.91; 1 dock: 0.45, 0.27 and 0.27; 11 docks: 5, 3 and 3.
    assert got == {(1, 1): (5, 3), (1, 2): (3, 2), (1, 3): (3, 2), (2, 1): (5, 1), (4, 1): (5, 5), (4, 2): (3, 3), (4, 3): (3, 3)}
