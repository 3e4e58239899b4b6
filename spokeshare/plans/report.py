"""The report: headline summary, chart data, and the two end-to-end report jobs.

``script_report_job`` produces the six result tables of the written report as headed CSV;
``sql_report_job`` runs the seven SQL-style analyses and stores each as a Parquet table. Both
read every input first, so a missing input fails the job before anything is written, and both
replace their outputs on every run.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokeshare.functions.text import label_prefix
from spokeshare.plans import adoption, durations, economics, scenarios, utilization
from spokeshare.plans.quality import require_single_baseline
from spokeshare.sources.csv import write_csv
from spokeshare.sources.tables import Tables

CHART_COLUMNS = ("chart", "series", "position", "category", "value", "label")


def recommendation_summary(
    trips: DataFrame, bike_types: DataFrame, scenario_rows: DataFrame, allocations: DataFrame
) -> DataFrame:
    """One row: e-bike utilization ratio, both main types' revenue per bike, best scenario."""
    util = utilization.utilization_elapsed(trips, bike_types).agg(
        F.max(F.when(F.col("bike_type") == "electric", F.col("utilization_ratio"))).alias(
            "utilization_ratio"
        )
    )
    econ = economics.unit_economics(trips, bike_types).agg(
        F.max(F.when(F.col("bike_type") == "electric", F.col("annual_revenue"))).alias(
            "ebike_annual_revenue"
        ),
        F.max(F.when(F.col("bike_type") == "classic", F.col("annual_revenue"))).alias(
            "classic_annual_revenue"
        ),
    )
    comp = scenarios.scenario_comparison(trips, bike_types, scenario_rows, allocations).agg(
        F.max_by("scenario", F.struct(F.col("year1_profit"), -F.col("scenario_id"))).alias(
            "recommended_scenario"
        )
    )
    return util.crossJoin(econ).crossJoin(comp)


def _series(df: DataFrame, chart: str, series: str, category: Column, value: Column,
            label: Column, position: Column) -> DataFrame:
    return df.select(
        F.lit(chart).alias("chart"),
        F.lit(series).alias("series"),
        position.cast("int").alias("position"),
        category.cast("string").alias("category"),
        value.cast("double").alias("value"),
        label.alias("label"),
    )


def _money(v: Column, places: int = 0) -> Column:
    return F.concat(F.lit("$"), F.format_number(v, places))


def chart_series(
    trips: DataFrame,
    stations: DataFrame,
    bike_types: DataFrame,
    scenario_rows: DataFrame,
    allocations: DataFrame,
    top_wards: int = 15,
) -> DataFrame:
    """The numbers and labels behind the report's four charts, as one long table.

    Charts: utilization per type; revenue and cost per bike; first-year profit and payback per
    scenario (labels cut to 20 characters); e-bike share of the top wards.
    """
    util = utilization.utilization_elapsed(trips, bike_types)
    econ = economics.unit_economics(trips, bike_types)
    comp = scenarios.scenario_comparison(trips, bike_types, scenario_rows, allocations)
    wards = adoption.top_ebike_wards(trips, stations, top_wards)
    # The baseline type comes first, the others follow by name.
    by_type = Window.orderBy(F.col("is_baseline").desc_nulls_last(), "bike_type")
    places = bike_types.select("bike_type", (F.row_number().over(by_type) - 1).alias("place"))
    type_pos = F.col("place")
    util, econ = util.join(places, "bike_type"), econ.join(places, "bike_type")
    parts = [
        _series(util, "utilization", "trips_per_bike_per_day", F.col("bike_type"),
                F.col("trips_per_bike_per_day"), F.format_number("trips_per_bike_per_day", 2),
                type_pos),
        _series(econ, "unit_economics", "annual_revenue", F.col("bike_type"),
                F.col("annual_revenue"), _money(F.col("annual_revenue")), type_pos),
        _series(econ, "unit_economics", "annual_total_cost", F.col("bike_type"),
                F.col("annual_total_cost"), _money(F.col("annual_total_cost")), type_pos),
        _series(comp, "scenarios", "year1_profit", label_prefix("scenario", 20),
                F.col("year1_profit"),
                F.concat(_money(F.col("year1_profit") / 1000.0), F.lit("K")), F.col("scenario_id")),
        _series(comp, "scenarios", "payback_years", label_prefix("scenario", 20),
                F.col("payback_years"),
                F.concat(F.col("payback_years").cast("string"), F.lit("y")), F.col("scenario_id")),
        _series(wards, "ebike_by_ward", "ebike_share_pct", F.col("label"),
                F.col("ebike_share_pct"),
                F.concat(F.col("ebike_share_pct").cast("string"), F.lit("%")), F.col("rank")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _script_outputs(t: Tables) -> dict[str, DataFrame]:
    trips, stations, bike_types = t.trips(), t.stations(), t.bike_types()
    scen, alloc = t.scenarios(), t.allocations()
    return {
        "utilization_by_bike_type": utilization.utilization_elapsed(trips, bike_types),
        "unit_economics": economics.unit_economics(trips, bike_types),
        "adoption_by_user_type": adoption.adoption_by_user(trips),
        "ebike_share_by_ward": adoption.adoption_by_ward(trips, stations),
        "scenario_comparison": scenarios.scenario_comparison(trips, bike_types, scen, alloc),
        "trip_characteristics": durations.trip_characteristics(trips),
    }


def _sql_outputs(spark: SparkSession) -> dict[str, DataFrame]:
    trips, stations, bike_types = spark.table("trips"), spark.table("stations"), spark.table("bike_types")
    scen, alloc = spark.table("scenarios"), spark.table("allocations")
    return {
        "utilization_active_days": utilization.utilization_active_days(trips, bike_types),
        "monthly_revenue_share": economics.monthly_revenue_share(trips, bike_types),
        "type_mix_by_user": adoption.type_mix_by_user(trips),
        "adoption_by_ward_area": adoption.adoption_by_ward_area(trips, stations),
        "duration_distribution": durations.duration_distribution(trips),
        "charging_productivity": adoption.charging_productivity(trips, stations),
        "scenario_ranking": scenarios.scenario_ranking(trips, bike_types, scen, alloc),
    }


REPORT_INPUTS = ("trips", "stations", "bike_types", "scenarios", "allocations")


def _write_all(
    spark: SparkSession,
    outputs: dict[str, DataFrame],
    write: Callable[[DataFrame, str], None],
) -> DataFrame:
    counts = []
    for name, df in outputs.items():
        result = df.persist()
        try:
            write(result, name)
            counts.append((name, result.count()))
        finally:
            result.unpersist()
    return spark.createDataFrame(counts, "output_name string, rows long")


def script_report_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Compute the six report tables and write each as a folder of headed CSV under ``out_dir``.

    Every input is resolved before the first write, so a missing input, or assumptions without a
    single baseline type, fail without partial outputs. Returns one row per output with its row count.
    """
    t = Tables(spark, data_dir)
    for name in REPORT_INPUTS:
        t.read(name).schema  # resolves the file now: a missing input raises before any write
    require_single_baseline(t.bike_types())
    outputs = _script_outputs(t)

    def write(df: DataFrame, name: str) -> None:
        write_csv(df, os.path.join(out_dir, name), files=1)

    return _write_all(spark, outputs, write)


def register_input_views(spark: SparkSession, data_dir: str) -> None:
    """Expose the typed inputs as temporary views named after the tables, for ``spark.sql``.

    The assumptions have to name a single baseline type.
    """
    t = Tables(spark, data_dir)
    require_single_baseline(t.bike_types())
    for name in REPORT_INPUTS:
        t.read(name).createOrReplaceTempView(name)


def sql_report_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Run the seven SQL-style analyses over named views and store each as a named table.

    The rows lie as Parquet under ``out_dir``; a view in the session's catalog, named after the
    analysis, reads them. A later run replaces both.
    """
    register_input_views(spark, data_dir)
    outputs = _sql_outputs(spark)

    def write(df: DataFrame, name: str) -> None:
        path = os.path.join(out_dir, name)
        df.write.mode("overwrite").parquet(path)
        spark.read.schema(df.schema).parquet(path).createOrReplaceTempView(name)

    return _write_all(spark, outputs, write)


#: Order of each report from the top: column and whether it descends. Key columns break ties.
REPORT_ORDER = {
    "utilization_active_days": (("trips_per_bike_per_day", True), ("bike_type",)),
    "monthly_revenue_share": (None, ("month", "bike_type")),
    "type_mix_by_user": (None, ("user_type", "bike_type")),
    "adoption_by_ward_area": (("ebike_share_pct", True), ("ward", "area_type")),
    "charging_productivity": (("ebike_trips_per_station", True), ("ward",)),
    "scenario_ranking": (("year1_profit", True), ("scenario_id",)),
}


def ordered_sql_report(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write six SQL analyses in reading order; returns the order: report, position, key columns.

    Each report is one file under ``out_dir``, so that reading it back gives the rows from the
    top. The measured column descends with NULLs first, and its ties and the other reports follow
    the key columns with NULLs last. The reports hold a row per ward, month or scenario, never
    trips, so one sorted file each is small.
    """
    register_input_views(spark, data_dir)
    outputs = _sql_outputs(spark)
    listed = []
    for name, (measure, keys) in REPORT_ORDER.items():
        order = [F.col(measure[0]).desc_nulls_first()] if measure else []
        order += [F.col(k).asc_nulls_last() for k in keys]
        path = os.path.join(out_dir, name)
        outputs[name].orderBy(*order).coalesce(1).write.mode("overwrite").parquet(path)
        rows = spark.read.schema(outputs[name].schema).parquet(path)
        text = [F.col(k).cast("string") for k in keys] + [F.lit(None).cast("string")]
        listed.append(
            rows.select(
                F.lit(name).alias("report_name"),
                F.row_number().over(Window.orderBy(*order)).cast("long").alias("position"),
                text[0].alias("key_1"),
                text[1].alias("key_2"),
            )
        )
    return reduce(DataFrame.unionByName, listed).orderBy("report_name", "position")
