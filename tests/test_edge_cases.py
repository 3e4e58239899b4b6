"""Edge cases of day counts, rounding, joins, percentiles and scenario arithmetic."""

import datetime as dt
import random
from decimal import Decimal as D

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokeshare.functions.rounding import ratio_half_up, round_half_even
from spokeshare.operators.percentiles import exact_percentiles
from spokeshare.plans import adoption, durations, quality, scenarios, utilization
from tests import fixtures as fx

T = dt.datetime


def test_day_bases(spark):
    trips = fx.trips(spark, [(T(2025, 6, 1, 23), 10.0, 1, "classic", "Casual"),
                             (T(2025, 6, 5, 1), 10.0, 1, "electric", "Casual")])
    bt = fx.bike_types(spark, 1, 1)
    elapsed = {r.bike_type: r.days for r in utilization.type_rates(trips, bt, "elapsed").collect()}
    per_type = {r.bike_type: r.days for r in utilization.type_rates(trips, bt, "active_per_type").collect()}
    glob = {r.bike_type: r.days for r in utilization.type_rates(trips, bt, "active_global").collect()}
    assert elapsed == {"classic": 4, "electric": 4}
    assert per_type == {"classic": 1, "electric": 1}
    assert glob == {"classic": 2, "electric": 2}
    p = utilization.study_period(trips).collect()[0]
    assert (p.elapsed_days, p.calendar_days, p.active_dates) == (4, 5, 2)


def test_rounding_rules(spark):
    df = spark.createDataFrame([(1, 16, 6.25), (1, 8, 0.125), (2, 3, 2.675)], "n long, m long, x double")
    got = df.select(
        ratio_half_up("n", "m", 1, scale=100).alias("up"), round_half_even("x", 1).alias("even1"),
        round_half_even("x", 2).alias("even2")).collect()
    assert [r.up for r in got] == [6.3, 12.5, 66.7]
    assert [r.even1 for r in got] == [6.2, 0.1, 2.7]
    assert got[2].even2 == float(np.round(2.675, 2))


def test_share_rules_differ(spark):
    trips = fx.trips(spark, [(T(2025, 6, 1), 5.0, 1, "electric", "Casual")]
                     + [(T(2025, 6, 1), 5.0, 1, "classic", "Casual")] * 15)
    st = fx.stations(spark, [(1, "a", "W", "urban", True)])
    ward = adoption.adoption_by_ward(trips, st).collect()[0]
    area = adoption.adoption_by_ward_area(trips, st).collect()[0]
    assert ward.ebike_share_pct == 6.2 and area.ebike_share_pct == 6.3


def test_other_types_in_divisor(spark):
    trips = fx.trips(spark, [(T(2025, 6, 1), 5.0, 1, t, "Casual") for t in ("classic", "electric", "cargo")])
    st = fx.stations(spark, [(1, "a", "W", "urban", True)])
    assert adoption.adoption_by_ward(trips, st).collect()[0].ebike_share_pct == 50.0
    assert adoption.adoption_by_ward_area(trips, st).collect()[0].ebike_share_pct == 33.3


def test_null_keys_never_match_and_repeated_station_pairs_twice(spark):
    trips = fx.trips(spark, [(T(2025, 6, 1), 5.0, None, "electric", "Casual"),
                             (T(2025, 6, 1), 5.0, 2, "electric", "Casual")])
    st = fx.stations(spark, [(None, "n", "W", "urban", True), (2, "b", "W", "urban", True),
                             (2, "b", "W", "urban", True), (3, "c", "W", "urban", True)])
    area = adoption.adoption_by_ward_area(trips, st).collect()[0]
    assert area.total_trips == 2
    prod = adoption.charging_productivity(trips, st).collect()[0]
    assert (prod.charging_stations, prod.ebike_trips) == (2, 2)


def test_idle_charging_station(spark):
    trips = fx.trips(spark, [(T(2025, 6, 1), 5.0, 1, "electric", "Casual")] * 5)
    st = fx.stations(spark, [(1, "a", "W", "urban", True), (2, "b", "W", "urban", True)])
    r = adoption.charging_productivity(trips, st).collect()[0]
    assert (r.charging_stations, r.ebike_trips, r.ebike_trips_per_station) == (2, 5, 3)


def test_null_user_type(spark):
    trips = fx.trips(spark, [(T(2025, 6, 1), 5.0, 1, "electric", None), (T(2025, 6, 1), 5.0, 1, "classic", "Casual")])
    assert {r.user_type for r in adoption.adoption_by_user(trips).collect()} == {"Casual"}
    assert {r.user_type for r in adoption.type_mix_by_user(trips).collect()} == {None, "Casual"}


def test_percentiles_small(spark):
    trips = fx.trips(spark, [(T(2025, 6, 1), d, 1, "classic", "Casual") for d in (1.0, 2.0, 3.0, 10.0, None)])
    r = durations.duration_distribution(trips).collect()[0]
    assert (r.trips, r.avg_duration_min, r.median_duration) == (5, 4.0, 2.5)
    assert r.p90_duration == pytest.approx(7.9)


@pytest.mark.parametrize("buckets,max_window", [(16, 1_000_000), (16, 8), (4, 1)])
def test_exact_percentiles_match_numpy(spark, buckets, max_window):
    rng = random.Random(7)
    rows = []
    for g in ("a", "b", None):
        for _ in range(rng.randint(1, 3000)):
            v = rng.choice([None, round(rng.gauss(20, 8), 2), float(rng.randint(0, 5))])
            rows.append((g, v))
    rows.append(("empty", None))
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.1, 0.5, 0.9, 0.95, 1.0]
    got = {r.g: r for r in exact_percentiles(df, ["g"], "v", probs, [f"p{i}" for i in range(6)],
                                                buckets=buckets, max_window=max_window).collect()}
    for g in ("a", "b", None):
        vals = np.array([v for k, v in rows if k == g and v is not None])
        for i, p in enumerate(probs):
            assert getattr(got[g], f"p{i}") == pytest.approx(float(np.quantile(vals, p)), rel=1e-12, abs=1e-12)
    assert got["empty"].p2 is None


def test_whole_and_fractional_units(spark):
    trips = fx.trips(spark, [(T(2025, 6, 1) + dt.timedelta(days=i), 5.0, 1, "classic", "Casual") for i in range(10)])
    bt = fx.bike_types(spark, 1, 1)
    sc = fx.scenarios(spark, [(1, "K", D("2000.00"), None)])
    al = fx.allocations(spark, [(1, "classic", D("1.000000"))])
    whole = scenarios.scenario_comparison(trips, bt, sc, al).collect()[0]
    frac = scenarios.scenario_ranking(trips, bt, sc, al).collect()[0]
    assert (whole.n_classic, whole.year1_cost) == (1, 520.0)
    assert (frac.n_classic, frac.year1_cost) == (2, 867.0)


def test_type_without_trips(spark):
    trips = fx.trips(spark, [(T(2025, 6, 1), 5.0, 1, "classic", "Casual")])
    bt = fx.bike_types(spark, 1, 1)
    rates = {r.bike_type: r.trips_per_bike_per_day for r in utilization.utilization_elapsed(trips, bt).collect()}
    assert rates["electric"] == 0.0
    assert {r.bike_type for r in utilization.utilization_active_days(trips, bt).collect()} == {"classic"}
    rank = {r.scenario: r for r in scenarios.scenario_ranking(trips, bt, fx.scenarios(spark), fx.allocations(spark)).collect()}
    assert rank["A"].year1_revenue is not None and rank["B"].year1_revenue is None and rank["C"].year1_revenue is None


def test_no_baseline_trips_gives_null_ratio(spark):
    trips = fx.trips(spark, [(T(2025, 6, 1), 5.0, 1, "electric", "Casual")])
    rows = {r.bike_type: r for r in utilization.utilization_elapsed(trips, fx.bike_types(spark, 1, 1)).collect()}
    assert rows["electric"].utilization_ratio is None


def test_loss_payback_equals_capital(spark):
    trips = fx.trips(spark, [(T(2025, 6, 1), 5.0, 1, "classic", "Casual")])
    bt = fx.bike_types(spark, 1_000_000, 1)
    sc = fx.scenarios(spark, [(1, "L", D("12000.00"), None)])
    al = fx.allocations(spark, [(1, "classic", D("1.000000"))])
    r = scenarios.scenario_comparison(trips, bt, sc, al).collect()[0]
    assert r.year1_profit < 0 and r.payback_years == 12000.0


def test_top_k_ties_keep_first_ward(spark):
    rows = []
    for i, ward in enumerate(["B", "A", "C"]):
        rows += [(T(2025, 6, 1), 5.0, i, "electric", "Casual"), (T(2025, 6, 1), 5.0, i, "classic", "Casual")]
    trips = fx.trips(spark, rows)
    st = fx.stations(spark, [(i, "s", w, "urban", True) for i, w in enumerate(["B", "A", "C"])])
    got = [(r.rank, r.ward) for r in adoption.top_ebike_wards(trips, st, k=2).orderBy("rank").collect()]
    assert got == [(1, "A"), (2, "B")]


def test_dedupe_is_order_and_repeat_invariant(spark):
    base = [(T(2025, 6, 1), 5.0, 1, "classic", "Casual", 7, T(2025, 6, 2)),
            (T(2025, 6, 1), 6.0, 1, "classic", "Casual", 7, T(2025, 6, 9)),
            (T(2025, 6, 3), 4.0, 2, "electric", "Casual", 8, T(2025, 6, 4))]
    a = quality.dedupe_trips(fx.trips(spark, base)).collect()
    b = quality.dedupe_trips(fx.trips(spark, list(reversed(base)) + base[:2]).repartition(3)).collect()
    assert sorted(a) == sorted(b)
    assert {r.trip_id: r.trip_duration_min for r in a} == {7: 6.0, 8: 4.0}


def test_validation_reasons_in_order(spark):
    trips = fx.trips(spark, [
        (None, None, None, None, None),
        (T(2025, 6, 1), None, 1, "classic", "Casual"),
        (T(2025, 6, 1), -1.0, 1, "classic", "Casual"),
        (T(2025, 6, 1), 1.0, 1, "e-bike", "Casual"),
        (T(2025, 6, 1), 1.0, None, " Classic ", "Casual"),
        (T(2025, 6, 1), 1.0, 99, "classic", "Casual"),
        (T(2025, 6, 1), 1.0, 1, "ELECTRIC", "casual "),
    ])
    st = fx.stations(spark, [(1, "a", "W", "urban", True)])
    got = [r.reject_reason for r in quality.validate_trips(trips, st, fx.bike_types(spark)).orderBy("trip_id").collect()]
    assert got == ["missing_start_time", "missing_duration", "negative_duration", "unknown_bike_type",
                   "missing_station", "unknown_station", None]
    clean = quality.clean_trips(trips, st, fx.bike_types(spark)).collect()
    assert [(r.bike_type, r.user_type) for r in clean] == [("electric", "Casual")]


def test_assumption_problems(spark):
    bt = fx.bike_types(spark).withColumn("is_baseline", F.lit(False))
    sc = fx.scenarios(spark, [(1, "A", None, None), (2, "B", D("10"), None)])
    al = fx.allocations(spark, [(1, "scooter", D("0.7")), (1, "classic", D("0.6")), (3, "classic", D("1"))])
    got = {tuple(r) for r in quality.validate_assumptions(bt, sc, al).collect()}
    assert got == {("bike_types", "*", "baseline_count"), ("scenarios", "1", "no_budget"),
                   ("scenarios", "2", "no_allocations"), ("scenarios", "1", "over_allocated"),
                   ("allocations", "1:scooter", "unknown_bike_type"), ("allocations", "3:classic", "unknown_scenario")}


def test_capital_never_exceeds_budget_when_shares_fit(spark, sf001):
    from spokeshare import jobs
    for r in jobs.scenario_capital_check(spark, sf001).collect():
        if r.share_total <= 1:
            assert not r.over_budget and r.capital <= r.budget


def test_shares_sum_to_100(spark, sf001):
    from spokeshare import jobs
    sums = jobs.user_type_monthly_mix(spark, sf001).groupBy("month", "user_type").agg(F.sum("pct_of_user_type").alias("s")).collect()
    assert all(abs(r.s - 100) < 1e-9 for r in sums)


def test_fleet_split_sums_to_total(spark):
    rows = {r.bike_type: r for r in quality.fleet_split(fx.bike_types(spark), total=1200, shares={"electric": 0.22}).collect()}
    assert (rows["classic"].fleet_size, rows["electric"].fleet_size) == (936, 264)


def test_hourly_share_counts_station_copies_once(spark):
    trips = fx.trips(spark, [(T(2025, 6, 2, 8, 5), 5.0, 1, "electric", "Casual"),
                             (T(2025, 6, 3, 8, 50), 5.0, 1, "classic", "Casual"),
                             (T(2025, 6, 3, 17), 5.0, 2, "electric", "Member"),
                             (T(2025, 6, 3, 17), 5.0, 3, "electric", "Member"),
                             (None, 5.0, 1, "electric", "Casual"),
                             (T(2025, 6, 3, 9), 5.0, 99, "electric", "Casual")])
    st = fx.stations(spark, [(1, "a", "W", "urban", True), (1, "a", "W", "urban", True),
                             (2, "b", "W", "urban", False), (3, "c", "V", None, False)])
    got = {(r.area_type, r.hour): (r.total_trips, r.ebike_trips, r.ebike_share_pct, r.pct_of_area_ebike)
           for r in adoption.hourly_ebike_share_by_area(trips, st).collect()}
    assert got == {("urban", 8): (2, 1, 50.0, 50.0), ("urban", 17): (1, 1, 100.0, 50.0),
                   (None, 17): (1, 1, 100.0, 100.0)}
