"""Physical plans: no Python evaluation, filters and columns pushed to the scan, trips
aggregated before they meet the station register."""

import pytest

from spokeshare import jobs

ANALYSES = [
    "utilization_active_days", "monthly_revenue_share", "type_mix_by_user", "adoption_by_ward_area",
    "duration_distribution", "charging_productivity", "scenario_ranking", "scenario_comparison",
    "station_departures", "clean_trips", "sensitivity_grid", "trip_characteristics",
    "weather_adjusted_utilization", "hourly_ebike_share_by_area",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ANALYSES)
def test_no_python_evaluation(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.adoption_by_user(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "trips" in line][0]
    assert "ReadSchema: struct<bike_type:string,user_type:string>" in scan
    assert "IsNotNull(user_type)" in scan


def test_station_join_sees_aggregated_trips(spark, sf001):
    plan = jobs.adoption_by_ward_area(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.find("Join Inner")
    assert join_at >= 0 and "Aggregate [start_station_id" in plan[join_at:]


def test_hourly_station_join_sees_aggregated_trips(spark, sf001):
    plan = jobs.hourly_ebike_share_by_area(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.find("Join Inner")
    assert join_at >= 0 and "Aggregate [start_station_id" in plan[join_at:]


@pytest.mark.parametrize("name", ["utilization_elapsed", "unit_economics", "scenario_comparison", "scenario_ranking"])
def test_rates_read_the_trips_once(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    df.collect()
    final = _plan(df).split("== Initial Plan ==")[0]
    assert sum("FileScan parquet" in line and "trips.parquet" in line for line in final.splitlines()) == 1


def test_rebalancing_never_looks_ahead_from_every_station(spark, sf001):
    # Spark goes through such a frame again for each row: the square of a date's stations.
    assert "unboundedfollowing" not in _plan(jobs.ebike_rebalancing_plan(spark, sf001)).lower()
