"""Property checks of the rounding helpers and latest-version resolution on generated rows."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from spokeshare.functions.rounding import floor_div_decimal, ratio_half_up, round_half_even
from spokeshare.plans import quality
from tests import fixtures as fx

PAIRS = st.lists(
    st.tuples(st.integers(0, 10**12), st.integers(1, 10**12)), min_size=1, max_size=40
)


@settings(max_examples=5, deadline=None)
@given(PAIRS, st.integers(0, 2))
def test_ratio_half_up_is_exact(spark, pairs, places):
    df = spark.createDataFrame(pairs, "n long, m long")
    got = [r.x for r in df.select(ratio_half_up("n", "m", places, scale=100).alias("x")).collect()]
    q = Decimal(1).scaleb(-places)
    want = [float((Decimal(100 * n) / Decimal(m)).quantize(q, rounding=ROUND_HALF_UP)) for n, m in pairs]
    assert got == want


@settings(max_examples=5, deadline=None)
@given(st.lists(st.floats(-1e6, 1e6, allow_nan=False), min_size=1, max_size=40), st.integers(0, 2))
def test_round_half_even_matches_numpy(spark, xs, places):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r.y for r in df.select(round_half_even("x", places).alias("y")).collect()]
    assert got == [float(np.round(x, places)) for x in xs]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**9), st.integers(0, 999999), st.integers(1, 10**7)), min_size=1, max_size=30))
def test_floor_div_decimal_is_exact(spark, rows):
    data = [(Decimal(a) + Decimal(b).scaleb(-6), Decimal(c).scaleb(-2)) for a, b, c in rows]
    df = spark.createDataFrame(data, "a decimal(24,8), b decimal(16,2)")
    got = [r.q for r in df.select(floor_div_decimal("a", "b").alias("q")).collect()]
    assert got == [int(a // b) for a, b in data]


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 6), st.integers(0, 5), st.floats(0, 60, allow_nan=False)), min_size=1, max_size=25),
       st.integers(0, 3))
def test_latest_version_ignores_order_and_repeats(spark, versions, repeat):
    base = dt.datetime(2025, 6, 1)
    rows = [(base, dur, 1, "classic", "Casual", tid, base + dt.timedelta(hours=h)) for tid, h, dur in versions]
    # Exact repeats of the same (trip, arrival) share every column.
    by_key = {}
    for r in rows:
        by_key.setdefault((r[5], r[6]), r)
    rows = list(by_key.values())
    shuffled = list(reversed(rows)) + rows[:repeat]
    a = sorted(quality.dedupe_trips(fx.trips(spark, rows)).collect())
    b = sorted(quality.dedupe_trips(fx.trips(spark, shuffled).repartition(3)).collect())
    assert a == b
    assert sorted(r.trip_id for r in a) == sorted({r[5] for r in rows})


def test_session_time_zone_and_partitioning_change_nothing(spark, sf001):
    from spokeshare.plans import economics, utilization
    from spokeshare.sources.tables import Tables

    t = Tables(spark, sf001)

    def results(trips):
        return [
            sorted(map(tuple, utilization.study_period(trips).collect()), key=repr),
            sorted(map(tuple, utilization.utilization_elapsed(trips, t.bike_types()).collect()), key=repr),
            sorted(map(tuple, economics.monthly_revenue_share(trips, t.bike_types()).collect()), key=repr),
            sorted(map(tuple, utilization.hourly_demand_profile(trips).collect()), key=repr),
        ]

    before = results(t.trips())
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Toronto")
        shifted = results(t.trips().repartition(5, "trip_id"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert shifted == before
