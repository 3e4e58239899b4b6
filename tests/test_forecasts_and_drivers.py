"""Forecasts, resampled profits, choice drivers, rollout and change points on made-up rows."""

import datetime as dt
import math
import random
from decimal import Decimal as D

import numpy as np
import pytest

from spokeshare.operators.regression import linear_fit, logistic_fit, product_sums
from spokeshare.plans import choice, forecast, monitoring, rollout, scenarios, uncertainty
from spokeshare.sources.tables import STATIONS_SCHEMA, WEATHER_SCHEMA
from tests import fixtures as fx

START = dt.datetime(2025, 6, 1, 9)


def stations(spark, rows):
    """(station_id, area_type, has_charging)"""
    return spark.createDataFrame([(i, f"s{i}", "w", area, charging) for i, area, charging in rows], STATIONS_SCHEMA)


def day_trips(spark, counts, bikes=None):
    """`counts[station][d]` departures on the d-th date; `bikes[station]` names the type if not classic."""
    bikes = bikes or {}
    return fx.trips(spark, [(START + dt.timedelta(d), 10.0, s, bikes.get(s, "classic"), "Casual") for s, days in counts.items() for d, n in enumerate(days) for _ in range(n)])


def test_linear_fit_equals_least_squares_on_rows(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(5, 3, (60, 3))
    x[:, 2] = 7.0  # never varies
    y, w = x @ [2.0, -1.0, 0.0] + rng.normal(0, 1, 60), rng.uniform(0.5, 2, 60)
    df = spark.createDataFrame([(*map(float, r), float(t), float(v)) for r, t, v in zip(x, y, w, strict=True)], "a double, b double, c double, y double, w double")
    fit = linear_fit(product_sums(df, ["a", "b", "c"], "y", df.w).first(), ["a", "b", "c"], ridge=0.0)
    root = np.sqrt(w)[:, None]
    direct = np.linalg.lstsq(np.column_stack([np.ones(60), x[:, :2]]) * root, y * root[:, 0], rcond=None)[0]
    assert fit.slopes == pytest.approx([*direct[1:], 0.0], abs=1e-6)
    predicted = [r[0] for r in df.select(fit.predicted()).collect()]
    assert predicted == pytest.approx((np.column_stack([np.ones(60), x[:, :2]]) @ direct).tolist(), abs=1e-6)


def forecast_case(spark, after):
    """Two stations with weekday and weekend demand and a falling trend; `after` changes the test dates."""
    def demand(level, d):
        return round(level * (1 - d / 150) * (1.5 if (START + dt.timedelta(d)).weekday() >= 5 else 1.0))

    counts = {s: [demand(level, d) if d < 72 else after(demand(level, d)) for d in range(100)] for s, level in ((1, 30), (2, 8))}
    counts |= {3: [0] * 80 + [4] * 20, 9: [2] * 100}  # new after the training dates; unknown to the register
    return counts, day_trips(spark, counts)


def test_station_forecast_beats_the_mean_and_sees_no_test_trips(spark):
    register = stations(spark, [(1, "urban", True), (2, "urban", False), (3, "urban", False), (1, "urban", True)])
    seen = spark.createDataFrame([(START.date() + dt.timedelta(d), None if d % 7 else 20.0, 0.0, None) for d in range(0, 100, 2)], WEATHER_SCHEMA)
    counts, trips = forecast_case(spark, lambda n: n)
    rows = {(r.station_id, (r.forecast_date - START.date()).days): r for r in forecast.station_demand_forecast(trips, register, seen).collect()}
    assert set(rows) == {(s, d) for s in (1, 2) for d in range(72, 100)}
    assert all(r.actual == counts[s][d] and r.predicted >= 0 for (s, d), r in rows.items())
    by_mean = sum((np.mean(counts[s][:72]) - counts[s][d]) ** 2 for s, d in rows)
    assert sum((r.predicted - r.actual) ** 2 for r in rows.values()) < 0.1 * by_mean
    _, other = forecast_case(spark, lambda n: n + 3)
    changed = forecast.station_demand_forecast(other, register, seen).collect()
    assert {(r.station_id, (r.forecast_date - START.date()).days): pytest.approx(r.predicted) for r in changed} == {k: r.predicted for k, r in rows.items()}


def test_station_forecast_without_past_dates(spark):
    register, seen = stations(spark, [(1, "urban", True)]), spark.createDataFrame([], WEATHER_SCHEMA)
    assert forecast.station_demand_forecast(day_trips(spark, {1: [5] * 20}), register, seen).count() == 0
    assert forecast.station_demand_forecast(day_trips(spark, {}), register, seen).count() == 0
    flat = forecast.station_demand_forecast(day_trips(spark, {1: [5] * 40}), register, seen).collect()
    assert [r.predicted for r in flat] == pytest.approx([5.0] * 28)


def test_profit_uncertainty_equals_direct_resampling(spark):
    rng = np.random.default_rng(5)
    n = 25
    daily = {"classic": rng.integers(5, 40, n), "electric": rng.integers(0, 25, n)}
    rows = [(START + dt.timedelta(d), 10.0, 1, t, "Casual") for t, days in daily.items() for d, k in enumerate(days.tolist()) for _ in range(k)]
    types = fx.bike_types(spark, 20, 8)
    listed = fx.scenarios(spark, [(1, "A", D("500000"), None), (2, "B", D("500000"), None), (3, "same as A", D("500000"), None), (4, "alone", D("70000"), None), (5, "nothing", D("70000"), None), (6, "draft", None, None)])
    shares = fx.allocations(spark, [(1, "classic", D("1")), (2, "classic", D("0.4")), (2, "electric", D("0.6")), (3, "classic", D("1")), (4, "electric", D("1")), (6, "classic", D("1"))])
    found = {r.scenario_id: r for r in uncertainty.scenario_profit_uncertainty(fx.trips(spark, rows), types, listed, shares).collect()}
    picks = rng.integers(0, n, (200_000, n))
    use = {t: days[picks].sum(axis=1) / n / fleet for (t, days), fleet in zip(daily.items(), (20, 8), strict=True)}

    def profit(classic, electric, docks):
        revenue = 365 * (classic * use["classic"] * 1.8 + electric * use["electric"] * 3.5)
        return revenue - classic * (280 + 1200 / 5) - electric * (650 + 3800 / 5) - docks * 850

    bundles = 300_000 // (3 * 3800 + 8500)
    want = {1: profit(500_000 // 1200, 0, 0), 2: profit(200_000 // 1200, 3 * bundles, bundles), 4: profit(0, 9, 3), 5: np.zeros(len(picks))}
    want[3] = want[1]
    assert set(found) == set(want)
    rivals = {1: [2, 3], 2: [1, 3], 3: [1, 2], 4: [5], 5: [4]}
    for s, values in want.items():
        low, middle, high = np.percentile(values, [5, 50, 95])
        got = found[s]
        assert got.profit_p05 <= got.profit_p50 <= got.profit_p95
        assert [got.profit_p05, got.profit_p50, got.profit_p95] == pytest.approx([low, middle, high], abs=0.1 * (high - low) + 1e-6)
        assert got.win_probability == pytest.approx(np.mean([values >= want[o] - 1e-6 for o in rivals[s]], axis=0).__eq__(1).mean(), abs=0.03)


def test_profit_uncertainty_without_trips(spark):
    found = uncertainty.scenario_profit_uncertainty(fx.trips(spark, []), fx.bike_types(spark), fx.scenarios(spark), fx.allocations(spark), draws=10).collect()
    assert len(found) == 3 and all(r.profit_p05 == r.profit_p95 < 0 for r in found)


def likelihood_of_rows(x, y, b):
    return sum(t * (r @ b) - math.log1p(math.exp(r @ b)) for r, t in zip(x, y, strict=True))


def test_choice_drivers_equal_a_fit_on_rows(spark):
    rng = random.Random(3)
    places = [(i, "urban" if i % 3 else "suburban", i % 2 == 0) for i in range(8)]
    rows = []
    for _ in range(1500):
        station, user, day = rng.choice(places), rng.choice(["Annual Member", " casual"]), rng.randrange(14)
        score = 0.8 * station[2] - 0.5 * (station[1] == "urban") + 0.3 * (user == " casual")
        rows.append((START + dt.timedelta(day), 5.0, station[0], " Electric" if rng.random() < 1 / (1 + math.exp(-score)) else "classic", user))
    register = stations(spark, [*places, places[0], (20, "rural", True), (21, "urban", None)])
    ignored = [(START, 5.0, 20, "electric", "Casual"), (START, 5.0, 21, "electric", "Casual"), (START, 5.0, 1, "electric", "Guest")]
    found = {r.factor: r for r in choice.ebike_choice_drivers(fx.trips(spark, rows + ignored), register, fx.bike_types(spark)).collect()}
    by_id = {s[0]: s for s in places}
    x = np.array([[1, by_id[s][2], by_id[s][1] == "urban", u == " casual", t.weekday() >= 5] for t, _, s, _, u in rows], float)
    y = np.array([b == " Electric" for _, _, _, b, _ in rows], float)
    assert [found[f].trips for f in choice.FACTORS] == x[:, 1:].sum(axis=0).tolist()
    b = np.array([0.0, *(math.log(found[f].odds_ratio) for f in choice.FACTORS)])
    for _ in range(50):  # the intercept isn't returned
        p = 1 / (1 + np.exp(-x @ b))
        b[0] += (y - p).sum() / (p * (1 - p)).sum()
    assert np.abs(x.T @ (y - p)).max() < 1e-4  # no slope is left at the maximum
    best = likelihood_of_rows(x, y, b)
    assert all(likelihood_of_rows(x, y, b + step) < best for step in np.vstack([np.eye(5), -np.eye(5)]) * 0.01)
    errors = np.sqrt(np.diag(np.linalg.inv(x.T @ (x * (p * (1 - p))[:, None]))))
    for k, f in enumerate(choice.FACTORS, 1):
        assert math.log(found[f].ci_high / found[f].ci_low) == pytest.approx(2 * 1.96 * errors[k], rel=1e-6)


def test_choice_drivers_without_a_finite_answer(spark):
    register = stations(spark, [(1, "urban", True), (2, "urban", False)])
    always = [(START + dt.timedelta(d), 5.0, s, "electric" if s == 1 else "classic", u) for d in range(7) for s in (1, 2) for u in ("Casual", "Annual Member")]
    for rows in ([], always):
        found = choice.ebike_choice_drivers(fx.trips(spark, rows), register, fx.bike_types(spark)).collect()
        assert len(found) == 4 and all(r.odds_ratio is r.ci_low is r.ci_high is None for r in found)


@pytest.mark.parametrize(("hits", "finite"), [([5, 5, 5, 5], True), ([0, 0, 10, 10], False), ([0, 3, 10, 10], False), ([0, 3, 0, 10], False), ([1, 3, 0, 10], True), ([0, 5, 5, 0], True), ([0, 0, 0, 0], False)])
def test_separated_counts_have_no_fit(hits, finite):
    factors = np.array([[0, 0], [0, 1], [1, 0], [1, 1]], float)
    assert (logistic_fit(factors, np.array(hits, float), np.full(4, 10.0)) is not None) == finite


def test_rollout_waits_for_docks_and_adds_up(spark):
    types, listed = fx.bike_types(spark), fx.scenarios(spark)
    plan = [(1, "classic", D("1")), (2, "electric", D("1")), (3, "classic", D("0.4")), (3, "electric", D("0.6")), (3, "tandem", D("0.1"))]
    shares = fx.allocations(spark, plan)
    found = {(r.scenario_id, r.bike_type, r.month): r for r in rollout.rollout_schedule(types, listed, shares).collect()}
    # 5,000,000 buys 251 bundles of three e-bikes and one dock.
    assert [found[2, "electric", m].docks_built for m in range(1, 13)] == [0, 31, 62, 94, 125, 156, 188, 219, 251, 251, 251, 251]
    assert [found[2, "electric", m].bikes_in_service for m in range(1, 13)] == [0, 0, 0, 83, 167, 251, 334, 418, 502, 585, 669, 753]
    assert [found[1, "classic", m].new_bikes for m in range(1, 6)] == [1388, 1389, 1389, 0, 0]
    assert found[2, "electric", 4].investment == 83 * 3800 + 32 * 8500
    for line in scenarios.scenario_lines(fx.trips(spark, []), types, listed, shares).collect():
        months = [found.pop((line.scenario_id, line.bike_type, m)) for m in range(1, 13)]
        assert (months[-1].bikes_in_service, months[-1].docks_built) == (line.bikes, line.docks)
        assert sum(m.investment for m in months) == line.bike_capital + line.dock_capital
        assert all(line.docks == 0 or m.bikes_in_service <= 3 * m.docks_built for m in months)
    assert not found


def test_change_points_find_planted_shifts(spark):
    noise = [0, 2, 1, 3, 0, 1, 2]
    classic = [20 + noise[d % 7] + (15 if d >= 50 else 0) - (25 if d >= 100 else 0) for d in range(140)]
    trips = day_trips(spark, {1: classic, 2: [4] * 140}, {2: " Electric"})
    found = monitoring.utilization_change_points(trips, fx.bike_types(spark, 10, 2)).orderBy("change_date").collect()
    assert [(r.bike_type, (r.change_date - START.date()).days, r.direction) for r in found] == [("classic", 50, "up"), ("classic", 100, "down")]
    assert found[0].rate_before == pytest.approx(np.mean(classic[:28]) / 10) and found[0].rate_after == pytest.approx(np.mean(classic[51:79]) / 10)
    assert monitoring.utilization_change_points(fx.trips(spark, []), fx.bike_types(spark)).count() == 0


def test_change_points_by_hand():
    flat = [5.0] * 28
    assert monitoring.change_points(np.array(flat)) == []
    assert monitoring.change_points(np.array([*flat, 6.0])) == [(28, "up", 5.0, None)]
    assert monitoring.change_points(np.array([*flat, 5.0, 4.0, 9.0, 7.0])) == [(29, "down", 5.0, 8.0)]
    # Level 0 and 2 in turn: mean 1, deviation s; three dates at 1 + 3 s add up to 7.5 s.
    turns = [0.0, 2.0] * 14
    s = float(np.std(turns, ddof=1))
    assert monitoring.change_points(np.array([*turns, *[1 + 3 * s] * 5]))[0][:2] == (30, "up")
