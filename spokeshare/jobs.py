"""One entry point per analysis: ``job(spark, data_dir) -> DataFrame``.

Each job reads the typed input tables of ``data_dir`` (one Parquet table per name) and returns
the analysis as a lazy DataFrame; nothing is collected. Jobs that also write tables put them
under the session's shared checkpoint folder (``spark.checkpoint.dir``), in a folder named after the
job and the input folder, and replace what an earlier run wrote there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokeshare.plans import (
    adoption,
    bikes,
    choice,
    durations,
    economics,
    flows,
    forecast,
    lost_demand,
    matching,
    monitoring,
    quality,
    report,
    rollout,
    scenarios,
    uncertainty,
    utilization,
    weather,
)
from spokeshare.session import output_dir
from spokeshare.sources.tables import Tables


def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def _priced(t: Tables) -> DataFrame:
    """The assumptions for economics, which stop with an error without a single baseline type."""
    bike_types = t.bike_types()
    quality.require_single_baseline(bike_types)
    return bike_types


# Utilization
def study_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return utilization.study_period(_t(spark, data_dir).trips())


def utilization_active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return utilization.utilization_active_days(t.trips(), t.bike_types())


def utilization_elapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return utilization.utilization_elapsed(t.trips(), t.bike_types())


def trip_vs_fleet_share(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return utilization.trip_vs_fleet_share(t.trips(), t.bike_types())


def daily_trips_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return utilization.daily_trips_by_type(_t(spark, data_dir).trips())


def hourly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return utilization.hourly_demand_profile(_t(spark, data_dir).trips())


def peak_day_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return utilization.peak_day_by_type(_t(spark, data_dir).trips())


def monthly_trip_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return utilization.monthly_trip_trend(t.trips(), t.bike_types())


def weekday_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return utilization.weekday_demand_profile(_t(spark, data_dir).trips())


def fleet_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.fleet_split(_t(spark, data_dir).bike_types())


def utilization_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return monitoring.utilization_change_points(t.trips(), t.bike_types())


# Economics
def unit_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return economics.unit_economics(t.trips(), _priced(t))


def monthly_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return economics.monthly_revenue_share(t.trips(), _priced(t))


def revenue_by_user_type(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return economics.revenue_by_user_type(t.trips(), _priced(t))


def type_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return economics.type_comparison(t.trips(), _priced(t))


def monthly_unit_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return economics.monthly_unit_economics(t.trips(), _priced(t))


def payback_by_bike_type(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return economics.payback_by_bike_type(t.trips(), _priced(t))


def breakeven_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return economics.breakeven_utilization(t.trips(), _priced(t))


def tipping_points(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return economics.tipping_points(t.trips(), _priced(t))


def monthly_threshold_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return economics.monthly_threshold_monitor(t.trips(), _priced(t), t.alert_rules())


def seasonal_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return forecast.seasonal_demand_forecast(t.trips(), _priced(t))


def station_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return forecast.station_demand_forecast(t.trips(), t.stations(), t.weather())


def weather_adjusted_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return weather.weather_adjusted_utilization(t.trips(), t.bike_types(), t.weather())


# Adoption and stations
def type_mix_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return adoption.type_mix_by_user(_t(spark, data_dir).trips())


def hourly_ebike_share_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return adoption.hourly_ebike_share_by_area(t.trips(), t.stations())


def adoption_by_ward_area(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return adoption.adoption_by_ward_area(t.trips(), t.stations())


def adoption_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return adoption.adoption_by_user(_t(spark, data_dir).trips())


def adoption_by_ward(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return adoption.adoption_by_ward(t.trips(), t.stations())


def top_ebike_wards(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return adoption.top_ebike_wards(t.trips(), t.stations())


def station_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return adoption.station_departures(t.trips(), t.stations())


def ward_monthly_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return adoption.ward_monthly_adoption(t.trips(), t.stations())


def charging_productivity(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return adoption.charging_productivity(t.trips(), t.stations())


def charging_gap_by_ward(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return adoption.charging_gap_by_ward(t.trips(), t.stations())


def charging_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return adoption.charging_candidates(t.trips(), t.stations())


def user_type_monthly_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return adoption.user_type_monthly_mix(_t(spark, data_dir).trips())


def adoption_by_charging(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return adoption.adoption_by_charging(t.trips(), t.stations())


def station_rank_in_ward(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return adoption.station_rank_in_ward(t.trips(), t.stations())


def charging_station_load(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return adoption.charging_station_load(t.trips(), t.stations())


def ebike_choice_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return choice.ebike_choice_drivers(t.trips(), t.stations(), t.bike_types())


def matched_charging_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return matching.matched_charging_effect(t.trips(), t.stations(), t.bike_types())


def approx_active_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return adoption.approx_active_stations(t.trips(), t.stations())


def approx_top_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return adoption.approx_top_stations(_t(spark, data_dir).trips())


# Durations
def duration_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return durations.duration_distribution(_t(spark, data_dir).trips())


def trip_characteristics(spark: SparkSession, data_dir: str) -> DataFrame:
    return durations.trip_characteristics(_t(spark, data_dir).trips())


def duration_by_user_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return durations.duration_by_user_type(_t(spark, data_dir).trips())


def duration_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return durations.duration_bands(_t(spark, data_dir).trips())


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return durations.approx_duration_percentiles(_t(spark, data_dir).trips())


def duration_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a summary of durations per start date and bike type; returns percentiles of trailing 28 dates."""
    out = output_dir(spark, data_dir, "duration-sketches")
    summaries = durations.daily_duration_sketches(_t(spark, data_dir).trips())
    summaries.write.mode("overwrite").parquet(out)
    written = spark.read.schema(summaries.schema).parquet(out)
    return durations.durations_in_ranges(written, durations.trailing_ranges(written)).drop("from_date")


# Scenarios
def _plan_args(spark: SparkSession, data_dir: str):
    t = _t(spark, data_dir)
    return t, (t.trips(), _priced(t), t.scenarios(), t.allocations())


def scenario_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    _, a = _plan_args(spark, data_dir)
    return scenarios.scenario_lines(*a)


def scenario_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    _, a = _plan_args(spark, data_dir)
    return scenarios.scenario_comparison(*a)


def scenario_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    _, a = _plan_args(spark, data_dir)
    return scenarios.scenario_ranking(*a)


def scenario_tradeoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    _, a = _plan_args(spark, data_dir)
    return scenarios.scenario_tradeoffs(*a)


def scenario_capital_check(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return scenarios.scenario_capital_check(_priced(t), t.scenarios(), t.allocations())


def sensitivity_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    t, a = _plan_args(spark, data_dir)
    return scenarios.sensitivity_grid(*a, t.sensitivity_cases())


def sensitivity_breakeven_search(spark: SparkSession, data_dir: str) -> DataFrame:
    t, a = _plan_args(spark, data_dir)
    return scenarios.sensitivity_breakeven_search(*a, t.sensitivity_cases())


def budget_split_optimizer(spark: SparkSession, data_dir: str) -> DataFrame:
    _, a = _plan_args(spark, data_dir)
    return scenarios.budget_split_optimizer(*a)


def scenario_profit_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    _, a = _plan_args(spark, data_dir)
    return uncertainty.scenario_profit_uncertainty(*a)


def rollout_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return rollout.rollout_schedule(_priced(t), t.scenarios(), t.allocations())


def recommendation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    _, a = _plan_args(spark, data_dir)
    return report.recommendation_summary(*a)


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return report.chart_series(
        t.trips(), t.stations(), _priced(t), t.scenarios(), t.allocations()
    )


# Data quality
def dedupe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dedupe_trips(_t(spark, data_dir).trips())


def validate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every record; write the clean and quarantine tables and the rejects per reason."""
    t = _t(spark, data_dir)
    out = output_dir(spark, data_dir, "validated-trips")
    checked = quality.with_reject_reason(t.trips(), t.stations(), t.bike_types())
    quality.write_checked_trips(checked, f"{out}/trips")
    written = quality.read_checked_trips(spark, f"{out}/trips")
    quality.reject_counts(written).write.mode("overwrite").parquet(f"{out}/rejects")
    return quality.validity(written)


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the analysis-ready trips and the quarantined ones; returns the former."""
    t = _t(spark, data_dir)
    out = output_dir(spark, data_dir, "clean-trips")
    quality.write_checked_trips(quality.checked_clean_trips(t.trips(), t.stations(), t.bike_types()), out)
    written = quality.read_checked_trips(spark, out)
    return written.where("outcome = 'clean'").select(*quality.TRIP_COLUMNS)


def unmatched_trips_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return quality.unmatched_trips_report(t.trips(), t.stations())


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_arrival_report(_t(spark, data_dir).trips())


def duplicate_records_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return quality.duplicate_records_report(t.trips(), t.stations())


def validate_assumptions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return quality.validate_assumptions(t.bike_types(), t.scenarios(), t.allocations())


# Report jobs (write outputs under the shared checkpoint folder)
def script_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.script_report_job(spark, data_dir, output_dir(spark, data_dir, "script-report"))


def sql_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.sql_report_job(spark, data_dir, output_dir(spark, data_dir, "sql-report"))


def ordered_sql_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.ordered_sql_report(spark, data_dir, output_dir(spark, data_dir, "ordered-report"))


# Flows between stations
def station_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return flows.station_net_flow(t.trips(), t.trip_ends())


def trip_flows_by_ward(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return flows.trip_flows_by_ward(t.trips(), t.trip_ends(), t.stations())


def station_dock_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return flows.station_dock_utilization(t.trips(), t.stations(), t.station_docks())


def dock_need_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return flows.dock_need_by_station(t.trips(), t.trip_ends(), t.stations(), t.station_docks())


def ebike_rebalancing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return flows.ebike_rebalancing_plan(t.trips(), t.trip_ends(), t.stations())


def charging_rollout_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return flows.charging_rollout_plan(t.trips(), t.stations(), scenario_comparison(spark, data_dir))


# Single bikes
def observed_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return bikes.observed_fleet(t.trips(), t.trip_bikes(), t.bike_types())


def idle_bike_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return bikes.idle_bike_report(t.trips(), t.trip_bikes(), t.trip_ends())


def bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return bikes.bike_relocations(t.trips(), t.trip_bikes(), t.trip_ends(), t.stations())


def lost_demand_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return lost_demand.lost_demand_by_station(t.trips(), t.trip_ends(), t.trip_bikes(), t.stations())


def station_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return flows.station_communities(t.trips(), t.trip_ends(), t.stations())
