"""Utilization per bike type adjusted for weather.

The trips cover part of a year, so their average reflects the weather of those months. Each type's
daily trips are regressed on the day's temperature, rain and wind, and the fit is averaged over all
dates with weather observations, a full year. Trips are first reduced to one row per date and type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokeshare.functions.rounding import safe_div
from spokeshare.operators.regression import linear_fit, product_sums
from spokeshare.plans.utilization import daily_type_counts, type_rates
from spokeshare.session import staged

#: Rain from which a day counts as wet.
WET_MM = 1.0
CONDITIONS = ("temperature", "wet", "wind")


def conditions(days: DataFrame, weather: DataFrame) -> DataFrame:
    """`days` (column day) with the day's temperature, wetness (0 or 1) and wind.

    A reading that is missing takes the mean of the days that have it, or 0 if none has.
    """
    readings = {"temperature": F.col("mean_temp_c"), "wet": (F.col("precip_mm") >= WET_MM).cast("double"), "wind": F.col("max_wind_kmh")}
    seen = days.join(weather.withColumnRenamed("obs_date", "day"), "day", "left")
    mean = {name: F.avg(value).over(Window.partitionBy()) for name, value in readings.items()}
    return seen.select(*days.columns, *(F.coalesce(value, mean[name], F.lit(0.0)).alias(name) for name, value in readings.items()))


def weather_adjusted_utilization(trips: DataFrame, bike_types: DataFrame, weather: DataFrame) -> DataFrame:
    """Each type's trips per bike and day as observed, and as expected over a year's weather.

    Dates between the first and the last start count as observed, those without a trip too. Weather
    beyond what these dates saw counts as the nearest seen, and no date is expected below zero. A
    type without trips has 0, one without bikes NULL.
    """
    daily = staged(daily_type_counts(trips).where("trip_date is not null"), "daily-trips")
    period = daily.agg(F.min("trip_date").alias("first"), F.max("trip_date").alias("last"))
    days = period.select(F.explode(F.sequence("first", "last")).alias("day"))
    seen = conditions(days, weather)
    listed = bike_types.select("bike_type").join(seen)
    counts = daily.select("bike_type", F.col("trip_date").alias("day"), "trips")
    rows = listed.join(counts, ["bike_type", "day"], "left").fillna(0, "trips")
    fits = [(r["bike_type"], linear_fit(r, CONDITIONS)) for r in product_sums(rows, CONDITIONS, "trips", by=["bike_type"]).collect()]
    slopes = daily.sparkSession.createDataFrame([(t, f.mean, f.centres, f.slopes) for t, f in fits], "bike_type string, mean double, centres array<double>, slopes array<double>")
    limits = seen.agg(*(f(c).alias(f"{name}_{c}") for c in CONDITIONS for name, f in (("least", F.min), ("most", F.max))))
    year = conditions(weather.select(F.col("obs_date").alias("day")), weather).join(limits)
    expected = F.col("mean")
    for k, c in enumerate(CONDITIONS):
        expected += F.col("slopes")[k] * (F.greatest(F.least(F.col(c), F.col(f"most_{c}")), F.col(f"least_{c}")) - F.col("centres")[k])
    adjusted = slopes.join(year, how="left").groupBy("bike_type").agg(F.avg(F.when(expected > 0, expected).when(expected <= 0, 0.0)).alias("expected"), F.max("mean").alias("mean"))
    return type_rates(trips, bike_types).join(adjusted, "bike_type", "left").select(
        "bike_type",
        F.col("u").alias("trips_per_bike_per_day"),
        safe_div(F.coalesce("expected", "mean", F.lit(0.0)), F.col("fleet_size")).alias("adjusted_trips_per_bike_per_day"),
    )
