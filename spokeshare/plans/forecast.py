"""Demand forecasts: next year's monthly trips per bike type, and the next weeks per station.

Seasonal forecast.
The flat annualization multiplies today's daily rate by 365. Here each calendar month keeps its
own daily rate: a month observed in the data is forecast at its observed trips per active date
times the days of that month next year; a month without data borrows the seasonal index of the
nearest observed calendar month (distance measured around the year). The seasonal index is the
month's daily rate over the type's mean daily rate across observed months. Work is one small
monthly aggregate of the trips joined to twelve calendar months per listed type.

Station forecast. Every station follows the city: its mean daily departures times a factor for the
date. The factor is a regression on weekday, weather and trend over past dates, the recent ones
counting most. Its target is the factor that fits all stations of a date best, so the fit minimizes
the squared error over stations and dates, yet reads only one row per date.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokeshare.functions.calendar import month_start, trip_date
from spokeshare.functions.rounding import safe_div
from spokeshare.operators.regression import linear_fit, product_sums
from spokeshare.plans.quality import dedupe_trips
from spokeshare.plans.weather import CONDITIONS, conditions
from spokeshare.session import staged

#: Days after which a past date counts half in the station forecast.
HALF_LIFE = 21
WEEKDAYS = [f"weekday_{k}" for k in range(2, 8)]


def seasonal_demand_forecast(trips: DataFrame, bike_types: DataFrame) -> DataFrame:
    """Rows per (next-year month, listed bike type): forecast, index, flat forecast, basis.

    A calendar month observed in several years counts with all of them. A listed type without
    trips is forecast at zero, with basis ``no_trips``.
    """
    spark = trips.sparkSession
    dated = trips.where(F.col("trip_start_time").isNotNull())
    daily = dated.groupBy(month_start().alias("month"), trip_date().alias("d"), "bike_type").agg(
        F.count(F.lit(1)).alias("n")
    )
    month_dates = daily.groupBy("month").agg(F.count_distinct("d").alias("dates"))
    listed = month_dates.crossJoin(bike_types.select("bike_type").distinct())
    per = daily.groupBy("month", "bike_type").agg(F.sum("n").alias("trips"))
    # A month in which a type was never ridden counts for it with zero trips.
    per = listed.join(per, ["month", "bike_type"], "left").fillna(0, "trips")
    mean_rate = per.groupBy("bike_type").agg(
        (F.sum("trips") / F.sum("dates")).alias("mean_rate"),
        F.max("month").alias("last_month"),
    )
    observed = (
        per.groupBy("bike_type", F.month("month").alias("cal_month"))
        .agg((F.sum("trips") / F.sum("dates")).alias("rate"))
        .join(mean_rate.select("bike_type", "mean_rate"), "bike_type")
        .select("bike_type", "cal_month", safe_div(F.col("rate"), F.col("mean_rate")).alias("index"))
    )
    cal = spark.range(1, 13).select(F.col("id").cast("int").alias("target"))
    apart = F.abs(F.col("target") - F.col("cal_month"))
    cand = cal.crossJoin(mean_rate).join(observed, "bike_type").withColumn("dist", F.least(apart, 12 - apart))
    w = Window.partitionBy("bike_type", "target").orderBy("dist", "cal_month")
    nearest = cand.withColumn("r", F.row_number().over(w)).where(F.col("r") == 1)
    month = F.make_date(F.year("last_month") + 1, F.col("target"), F.lit(1))
    days = F.dayofmonth(F.last_day(month))
    return nearest.select(
        month.alias("month"),
        "bike_type",
        F.when(F.col("mean_rate") == 0, F.lit("no_trips"))
        .when(F.col("dist") == 0, F.lit("observed"))
        .otherwise(F.lit("nearest_month"))
        .alias("basis"),
        F.col("index").alias("seasonal_index"),
        (F.col("mean_rate") * F.coalesce("index", F.lit(0.0)) * days).alias("forecast_trips"),
        (F.col("mean_rate") * days).alias("flat_forecast_trips"),
    )


def station_demand_forecast(trips: DataFrame, stations: DataFrame, weather: DataFrame, days: int = 28) -> DataFrame:
    """Forecast departures per station for the last `days` dates from the dates before them.

    One row per date and known station with a past departure: the actual departures there and the
    forecast, made without any trip of those dates. Only their calendar and weather are used; missing
    weather counts as average.
    """
    started = dedupe_trips(trips).where("trip_start_time is not null")
    per_day = started.groupBy(F.col("start_station_id").alias("station_id"), trip_date().alias("day")).agg(F.count("*").alias("n"))
    daily = staged(per_day, "station-days")
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    if last is None:
        return daily.select("station_id", F.col("day").alias("forecast_date"), F.col("n").alias("actual"), F.lit(0.0).alias("predicted"))
    opens = last - timedelta(days=days - 1)
    past = daily.join(stations.select("station_id").distinct(), "station_id").where(F.col("day") < F.lit(opens))
    means = past.groupBy("station_id").agg((F.sum("n") / max((opens - first).days, 1)).alias("mean"))
    # The factor f that minimizes the sum of (n - f * mean)^2 over the stations of a date.
    squares = means.agg(F.sum(F.col("mean") * F.col("mean")).alias("squares"))
    together = past.join(means, "station_id").groupBy("day").agg(F.sum(F.col("n") * F.col("mean")).alias("together"))
    calendar = squares.select("squares", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    dates = conditions(calendar, weather).withColumn("trend", F.datediff("day", F.lit(opens)) / 30)
    dates = dates.withColumns({f: (F.dayofweek("day") == k).cast("double") for k, f in enumerate(WEEKDAYS, 2)})
    factors = dates.where(F.col("day") < F.lit(opens)).join(together, "day", "left").withColumn("factor", F.coalesce(F.col("together") / F.col("squares"), F.lit(0.0)))
    features = [*WEEKDAYS, *CONDITIONS, "trend"]
    recent = F.pow(F.lit(0.5), F.datediff(F.lit(opens), "day") / HALF_LIFE)
    highest = factors.agg(F.coalesce(F.max("factor"), F.lit(0.0))).first()[0]
    fit = linear_fit(product_sums(factors, features, "factor", recent).first(), features)
    factor = F.least(F.greatest(fit.predicted(), F.lit(0.0)), F.lit(highest))
    ahead = means.join(dates.where(F.col("day") >= F.lit(opens)).select("day", factor.alias("factor")))
    return ahead.join(daily, ["station_id", "day"], "left").select(
        "station_id",
        F.col("day").alias("forecast_date"),
        F.coalesce("n", F.lit(0)).cast("long").alias("actual"),
        (F.col("mean") * F.col("factor")).alias("predicted"),
    )
