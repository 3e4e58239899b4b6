"""The six report tables reproduce the original case study's published results.

The input is a generated trip table with the study's published totals (see ``fixtures``).
"""

import pytest

from spokeshare.plans import adoption, durations, economics, report, scenarios, utilization
from tests import fixtures as fx


@pytest.fixture(scope="module")
def parity(spark):
    trips = fx.parity_trips(spark).cache()
    return {
        "trips": trips,
        "stations": fx.parity_stations(spark),
        "bike_types": fx.bike_types(spark),
        "scenarios": fx.scenarios(spark),
        "allocations": fx.allocations(spark),
    }


def test_utilization(parity):
    rows = {r.bike_type: r for r in utilization.utilization_elapsed(parity["trips"], parity["bike_types"]).collect()}
    assert rows["classic"].total_trips == 286397 and rows["electric"].total_trips == 148735
    assert rows["classic"].trips_per_bike_per_day == pytest.approx(1.6812071475533015, rel=1e-12)
    assert rows["electric"].trips_per_bike_per_day == pytest.approx(3.095550283050283, rel=1e-12)
    assert rows["electric"].utilization_ratio == pytest.approx(1.841266430228605, rel=1e-12)
    assert rows["classic"].utilization_ratio == 1.0


def test_unit_economics(parity):
    rows = {r.bike_type: r for r in economics.unit_economics(parity["trips"], parity["bike_types"]).collect()}
    c, e = rows["classic"], rows["electric"]
    assert (c.trips_per_year, c.annual_revenue, c.amortized_acq, c.infrastructure_share) == (614, 1105, 240, 0)
    assert (c.annual_total_cost, c.annual_profit, c.roi_pct) == (520, 585, 112)
    assert (e.trips_per_year, e.annual_revenue, e.amortized_acq, e.infrastructure_share) == (1130, 3955, 760, 283)
    assert (e.annual_total_cost, e.annual_profit, e.roi_pct) == (1693, 2261, 134)


def test_adoption_by_user(parity):
    rows = {r.user_type: r for r in adoption.adoption_by_user(parity["trips"]).collect()}
    assert (rows["Annual Member"].classic, rows["Annual Member"].electric) == (206577, 107118)
    assert rows["Annual Member"].ebike_share_pct == 34.1
    assert (rows["Casual"].classic, rows["Casual"].electric, rows["Casual"].ebike_share_pct) == (79820, 41617, 34.3)


def test_ward_shares(parity):
    got = sorted(r.ebike_share_pct for r in adoption.adoption_by_ward(parity["trips"], parity["stations"]).collect())
    published = [37.7, 37.3, 36.2, 35.0, 34.8, 33.4, 29.9, 29.4, 29.4, 28.9, 28.9, 28.9, 28.7,
                 28.7, 28.3, 28.2, 28.1, 28.1, 28.0, 27.9, 27.5, 26.8, 26.7, 26.7, 26.5]
    assert got == sorted(published)


def test_scenario_comparison(parity):
    rows = {r.scenario: r for r in scenarios.scenario_comparison(
        parity["trips"], parity["bike_types"], parity["scenarios"], parity["allocations"]).collect()}
    want = {
        "A": (4166, 0, 0, 2556426, 4601568, 2166320, 2435248, 112.4, 2.05),
        "B": (0, 753, 251, 850796, 2977788, 1275080, 1702708, 133.5, 2.93),
        "C": (1666, 450, 150, 1530769, 3619740, 1628320, 1991420, 122.3, 2.50),
    }
    for name, w in want.items():
        r = rows[name]
        got = (r.n_classic, r.n_ebikes, r.n_charging_docks, r.total_new_trips_year, r.year1_revenue,
               r.year1_cost, r.year1_profit, r.roi_pct_year1, r.payback_years)
        assert got == w, name


def test_fractional_ranking(parity):
    rows = {r.scenario: r for r in scenarios.scenario_ranking(
        parity["trips"], parity["bike_types"], parity["scenarios"], parity["allocations"]).collect()}
    assert (rows["A"].n_classic, rows["A"].year1_revenue, rows["A"].year1_cost, rows["A"].year1_profit) == (
        4167, 4602305, 2166667, 2435638)
    assert (rows["C"].n_classic, rows["C"].n_ebikes, rows["C"].n_charging) == (1667, 453, 151)
    assert (rows["B"].year1_revenue, rows["B"].roi_pct) == (2980828, 133.5)


def test_trip_characteristics(parity):
    rows = {r.bike_type: r for r in durations.trip_characteristics(parity["trips"]).collect()}
    assert (rows["classic"].median_duration_min, rows["classic"].p90_duration_min, rows["classic"].mean_duration_min) == (13.0, 27.0, 15.2)
    assert (rows["electric"].median_duration_min, rows["electric"].p90_duration_min, rows["electric"].mean_duration_min) == (18.0, 34.0, 20.0)


def test_recommendation_picks_highest_profit(parity):
    r = report.recommendation_summary(
        parity["trips"], parity["bike_types"], parity["scenarios"], parity["allocations"]).collect()[0]
    assert r.recommended_scenario == "A"
    assert (r.ebike_annual_revenue, r.classic_annual_revenue) == (3955, 1105)
