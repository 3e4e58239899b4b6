"""Weather-adjusted utilization: planted effects, missing readings, types without trips or bikes."""

import datetime as dt

import pytest

from spokeshare.plans import weather
from spokeshare.sources.tables import WEATHER_SCHEMA
from tests import fixtures as fx

FIRST = dt.date(2025, 6, 1)


def observations(spark, days, reading):
    return spark.createDataFrame([(FIRST + dt.timedelta(d), *reading(d)) for d in days], WEATHER_SCHEMA)


def trips(spark, per_day):
    """`per_day[type][d]` trips on the d-th date."""
    start = dt.datetime.combine(FIRST, dt.time(9))
    return fx.trips(spark, [(start + dt.timedelta(d), 10.0, 1, t, "Casual") for t, days in per_day.items() for d, n in enumerate(days) for _ in range(n)])


def adjusted(spark, per_day, observed, fleet=(10, 5)):
    rows = weather.weather_adjusted_utilization(trips(spark, per_day), fx.bike_types(spark, *fleet), observed).collect()
    return {r.bike_type: r.adjusted_trips_per_bike_per_day for r in rows}


def test_a_year_has_its_own_share_of_warm_days(spark):
    # 20 trips at 20 degrees and 10 at 10; the trips saw as many of either, the year has 3 cold of 4.
    warm = [d % 2 == 0 for d in range(20)]
    observed = observations(spark, range(60), lambda d: (20.0 if d < 20 and warm[d] or d >= 50 else 10.0, 0.0, 10.0))
    found = adjusted(spark, {"classic": [20 if w else 10 for w in warm], "electric": [5] * 20}, observed)
    assert found["classic"] == pytest.approx((20 * 20 + 10 * 40) / 60 / 10, rel=0.01)
    assert found["electric"] == pytest.approx(1.0, abs=1e-12)


def test_flat_demand_needs_no_adjustment_whatever_the_weather(spark):
    flat = {"classic": [3] * 12, "electric": [2] * 12}
    for reading in (lambda d: (d * 2.0, d % 3.0, 50.0 - d), lambda d: (None, None, None), lambda d: (None if d % 2 else 5.0, 4.0, None)):
        assert adjusted(spark, flat, observations(spark, range(3, 40), reading)) == pytest.approx({"classic": 0.3, "electric": 0.4}, abs=1e-9)
    assert adjusted(spark, flat, observations(spark, [], None)) == pytest.approx({"classic": 0.3, "electric": 0.4}, abs=1e-9)


def test_types_without_trips_or_bikes(spark):
    observed = observations(spark, range(5), lambda d: (10.0, 0.0, 10.0))
    assert adjusted(spark, {"classic": [1, 0, 2]}, observed, fleet=(0, 5)) == {"classic": None, "electric": 0.0}
    assert adjusted(spark, {}, observed) == {"classic": 0.0, "electric": 0.0}


def test_no_date_is_expected_below_zero(spark):
    observed = observations(spark, range(40), lambda d: (float(d % 20), 0.0, 0.0))
    found = adjusted(spark, {"classic": [max(0, d % 20 - 10) for d in range(40)]}, observed)
    assert found["classic"] >= sum(max(0, d - 10) for d in range(20)) / 20 / 10 * 0.95
