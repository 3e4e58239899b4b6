"""Late feed data, written tables, and analyses with hand-computed results."""

import datetime as dt
import glob
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokeshare import jobs
from spokeshare.plans import durations, economics, forecast, quality, report, scenarios, utilization
from spokeshare.streaming import feed
from tests import fixtures as fx

T = dt.datetime


@pytest.fixture()
def checkpoints(spark, scratch):
    spark.sparkContext.setCheckpointDir(os.path.join(scratch, "shared"))


def _file(trips, src, name, age_days):
    """One file of the feed, last modified `age_days` before now."""
    out = os.path.join(src, name)
    trips.coalesce(1).write.parquet(out)
    at = dt.datetime.now().timestamp() - age_days * 86_400
    for f in glob.glob(os.path.join(out, "*.parquet")):
        os.utime(f, (at, at))


def test_corrections_and_backfills_count_however_late(spark, scratch):
    # Made-up feed: a correction 200 days late, and a file from long before that arrives last.
    first = fx.trips(spark, [(T(2025, 6, 1, 8), 9.0, 1, "classic", "Casual", 1, T(2025, 6, 1, 9)),
                             (T(2025, 6, 1, 9), 9.0, 1, "classic", "Casual", 2, T(2025, 12, 30))])
    correction = fx.trips(spark, [(T(2025, 6, 2, 8), 7.0, 2, "electric", "Casual", 1, T(2025, 12, 31))])
    backfill = fx.trips(spark, [(T(2025, 6, 1, 8), 5.0, 3, None, "Casual", 3, T(2025, 6, 1, 9))])
    everything = first.union(correction).union(backfill)
    src, versions, counts = (os.path.join(scratch, n) for n in ("src", "versions", "counts"))
    for part, name, age in ((first, "a=1", 30), (correction, "a=2", 1), (backfill, "a=3", 400)):
        _file(part, src, name, age)
        feed.ingest_trip_versions(spark, src, versions, os.path.join(scratch, "c1"))
        feed.stream_daily_departures(spark, src, counts, os.path.join(scratch, "c2"))
    latest = quality.dedupe_trips(everything)
    assert sorted(feed.latest_trips(spark, versions).collect()) == sorted(latest.collect())
    got = feed.current_departures(spark, counts).collect()
    assert sorted(got, key=repr) == sorted(feed.daily_departures(latest).collect(), key=repr) and len(got) == 3


def test_cleared_alerts_stay_cleared(spark, scratch):
    rules = spark.createDataFrame([(1, "classic", "trips_per_bike_per_day", "below", 1.5)],
                                  "rule_id int, bike_type string, metric string, direction string, threshold double")
    few = fx.trips(spark, [(T(2025, 6, 1, 8), 9.0, 1, "classic", "Casual", 1, T(2025, 6, 1, 9))])
    more = fx.trips(spark, [(T(2025, 6, 1, 8), 9.0, 1, "classic", "Casual", i, T(2025, 6, 2)) for i in range(5)])
    src, out, ckpt = (os.path.join(scratch, n) for n in ("src", "out", "ckpt"))
    _file(few, src, "a=1", 2)
    feed.stream_threshold_alerts(spark, src, fx.bike_types(spark, 1, 1), rules, out, ckpt)
    assert feed.current_alerts(spark, out).count() == 1
    _file(more, src, "a=2", 1)
    feed.stream_threshold_alerts(spark, src, fx.bike_types(spark, 1, 1), rules, out, ckpt)
    assert feed.current_alerts(spark, out).count() == 0


def test_clean_and_quarantine_tables_add_up(spark, sf001, checkpoints):
    from spokeshare.session import output_dir

    raw = spark.read.parquet(f"{sf001}/trips.parquet")
    checked = jobs.validate_trips(spark, sf001)
    assert checked.count() == raw.count()
    out = output_dir(spark, sf001, "validated-trips")
    clean, bad = (quality.read_checked_trips(spark, f"{out}/trips").where(F.col("outcome") == o) for o in ("clean", "quarantine"))
    assert clean.count() + bad.count() == raw.count() and clean.where("reject_reason is not null").count() == 0
    rejects = {r.reject_reason: r.records for r in spark.read.parquet(f"{out}/rejects").collect()}
    assert rejects == {r.reject_reason: r["count"] for r in bad.groupBy("reject_reason").count().collect()}
    assert sum(rejects.values()) == checked.where("not is_valid").count() > 0
    kept = jobs.clean_trips(spark, sf001)
    versions = quality.read_checked_trips(spark, output_dir(spark, sf001, "clean-trips"))
    assert versions.count() == raw.select("trip_id").distinct().count() > kept.count()


@pytest.mark.parametrize("baselines", [0, 2])
def test_baseline_must_be_single(spark, baselines):
    types = fx.bike_types(spark).withColumn("is_baseline", F.lit(baselines == 2))
    trips = fx.trips(spark, [(T(2025, 6, 1), 5.0, 1, "classic", "Casual")])
    rows = utilization.utilization_elapsed(trips, types).collect()
    assert len(rows) == 2 and all(r.utilization_ratio is None for r in rows)
    with pytest.raises(quality.AssumptionError):
        quality.require_single_baseline(types)


@pytest.mark.parametrize("baselines", [0, 2])
def test_reports_stop_without_a_single_baseline(spark, sf001, tmp_path, baselines):
    from spokeshare.plans import report

    for name in report.REPORT_INPUTS:
        table = spark.read.parquet(f"{sf001}/{name}.parquet")
        if name == "bike_types":
            table = table.withColumn("is_baseline", F.col("bike_type") != "cargo" if baselines else F.lit(False))
        table.limit(50).write.parquet(f"{tmp_path}/in/{name}.parquet")
    for job in (report.script_report_job, report.sql_report_job, report.ordered_sql_report):
        with pytest.raises(quality.AssumptionError):
            job(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    with pytest.raises(quality.AssumptionError):
        jobs.chart_series(spark, f"{tmp_path}/in")
    assert not (tmp_path / "out").exists()


def test_percentiles_read_the_trips_once(spark, sf001):
    plan = durations.duration_distribution(spark.read.parquet(f"{sf001}/trips.parquet"))
    plan.collect()
    text = plan._jdf.queryExecution().executedPlan().toString()
    final = text.split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == 1


def test_reports_replace_earlier_runs(spark, sf001, checkpoints):
    from spokeshare.session import output_dir

    for _ in range(2):
        counts = {r.output_name: r.rows for r in jobs.sql_report_job(spark, sf001).collect()}
        assert len(counts) == 7
        assert {name: spark.table(name).count() for name in counts} == counts
    assert sorted(counts) == sorted(n for n in os.listdir(output_dir(spark, sf001, "sql-report")) if n[0] not in "._")
    shares = economics.monthly_revenue_share(*(spark.table(t) for t in ("trips", "bike_types")))
    assert sorted(spark.table("monthly_revenue_share").collect(), key=repr) == sorted(shares.collect(), key=repr)


def test_ordered_reports_read_from_the_top(spark, sf001, checkpoints):
    from spokeshare.session import output_dir

    rows = jobs.ordered_sql_report(spark, sf001).collect()
    assert [(r.report_name, r.position) for r in rows] == sorted((r.report_name, r.position) for r in rows)
    out = output_dir(spark, sf001, "ordered-report")
    wards = [r.ebike_share_pct for r in spark.read.parquet(f"{out}/adoption_by_ward_area").collect()]
    assert wards == sorted(wards, key=lambda v: (v is not None, -(v or 0))) and len(wards) > 5
    months = [(r.key_1, r.key_2) for r in rows if r.report_name == "monthly_revenue_share"]
    assert months == sorted(months, key=lambda k: (k[0] is None, k[0] or "", k[1])) and months[0][0] == "2025-06-01"


def test_forecast_uses_every_year(spark):
    # 2 trips on one June day, 4 on one June day a year later, 1 on one July day; no cargo trip.
    days = [(2024, 6)] * 2 + [(2025, 6)] * 4 + [(2025, 7)]
    trips = fx.trips(spark, [(T(y, m, 1, 8), 5.0, 1, "classic", "Casual") for y, m in days])
    rows = {(r.bike_type, r.month.month): r for r in forecast.seasonal_demand_forecast(trips, fx.bike_types(spark)).collect()}
    assert len(rows) == 24
    june, july, january = (rows["classic", m] for m in (6, 7, 1))
    assert june.month == dt.date(2026, 6, 1) and june.forecast_trips == pytest.approx(3 * 30) and june.basis == "observed"
    assert july.forecast_trips == pytest.approx(31) and january.basis == "nearest_month"
    assert june.flat_forecast_trips == pytest.approx(7 / 3 * 30)
    assert {(r.basis, r.forecast_trips) for (kind, _), r in rows.items() if kind == "electric"} == {("no_trips", 0.0)}


def test_chart_labels(spark):
    trips = fx.trips(spark, [(T(2025, 6, 1 + i % 2, 8), 5.0, 1, ("classic", "electric")[i % 4 == 0], "Casual") for i in range(8)])
    places = fx.stations(spark, [(1, "S", "Ward 1", "urban", True)])
    rows = report.chart_series(trips, places, fx.bike_types(spark, 2, 1), fx.scenarios(spark), fx.allocations(spark)).collect()
    by = {(r.chart, r.series, r.category): r for r in rows}
    classic, electric = (by["utilization", "trips_per_bike_per_day", t] for t in ("classic", "electric"))
    # 6 classic trips of 2 bikes and 2 electric trips of 1 bike over the 2 days that the starts span.
    assert (classic.position, classic.value, classic.label) == (0, 1.5, "1.50")
    assert (electric.position, electric.value, electric.label) == (1, 1.0, "1.00")
    # 1.5 trips a day at 1.80 each, 365 days.
    assert by["unit_economics", "annual_revenue", "classic"].label == "$986"
    ward = next(r for r in rows if r.chart == "ebike_by_ward")
    assert (ward.position, ward.value, ward.label) == (1, 25.0, "25.0%")


def test_breakeven_search_agrees_with_single_cases(spark):
    trips = fx.trips(spark, [(T(2025, 6, 1, i % 24), 5.0, 1, ("classic", "electric")[i % 3 == 0], "Casual") for i in range(60)])
    types, plans, shares = fx.bike_types(spark, 10, 2), fx.scenarios(spark), fx.allocations(spark)
    schema = "case_id int, bike_type string, parameter string, value decimal(16,4)"
    from decimal import Decimal as D

    cases = spark.createDataFrame([(1, "electric", "revenue_per_trip", D(4))], schema)
    found = scenarios.sensitivity_breakeven_search(trips, types, plans, shares, cases).first()
    assert found.current_value == 3.5

    def winner(value):
        case = spark.createDataFrame([(1, "electric", "revenue_per_trip", D(str(round(value, 4))))], schema)
        grid = scenarios.sensitivity_grid(trips, types, plans, shares, case)
        return grid.where("profit_rank = 1").first().scenario_id

    assert winner(3.5) == found.current_winner
    assert found.switch_value is not None and winner(found.switch_value) == found.new_winner != found.current_winner
    nearer = found.switch_value + (0.0051 * 3.5 if found.switch_value < 3.5 else -0.0051 * 3.5)
    assert winner(nearer) == found.current_winner


def test_approximate_percentiles_are_near_in_rank(spark):
    values = np.random.default_rng(1).exponential(12, 4000).round(2)
    trips = fx.trips(spark, [(T(2025, 6, 1), float(v), 1, "classic", "Casual") for v in values])
    row = durations.approx_duration_percentiles(trips).first()
    ordered = np.sort(values)
    for p, v in ((0.5, row.p50_duration), (0.9, row.p90_duration), (0.95, row.p95_duration)):
        low, high = np.searchsorted(ordered, v), np.searchsorted(ordered, v, side="right")
        assert v in values and low - 40 <= p * 4000 <= high + 40
