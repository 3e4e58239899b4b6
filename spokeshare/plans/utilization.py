"""Fleet utilization: how many trips each bike of a type makes per day, under three day bases.

All rates start from one small aggregate of the trip feed, ``(bike_type, date) -> trips,
first start, last start``, whose size is bounded by types x calendar dates however many trips
there are. Every later step (totals per type, the study period, the join to the fleet table)
works on that aggregate, so the raw trips are scanned once, partially aggregated on the
executors, and never shuffled for a join.

Day bases:

- ``elapsed``: whole 24-hour periods from the first to the last start over all trips, plus one.
- ``active_global``: distinct calendar dates with any trip.
- ``active_per_type``: distinct calendar dates on which that type was ridden.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokeshare.functions.calendar import (
    calendar_days,
    elapsed_days,
    hour_of_day,
    month_start,
    trip_date,
)
from spokeshare.functions.rounding import pct, ratio_half_up, round_half_even, safe_div

DAY_BASES = ("elapsed", "active_global", "active_per_type")


def daily_type_counts(trips: DataFrame) -> DataFrame:
    """``(bike_type as stored, trip_date) -> trips, first_start, last_start``.

    Trips with a null start land in the ``trip_date`` NULL row, so counts stay complete.
    """
    return trips.groupBy("bike_type", trip_date().alias("trip_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.min("trip_start_time").alias("first_start"),
        F.max("trip_start_time").alias("last_start"),
    )


def period_from_daily(daily: DataFrame) -> DataFrame:
    """One row: first and last start, elapsed days, calendar days and active dates."""
    return daily.agg(
        F.min("first_start").alias("first_start"),
        F.max("last_start").alias("last_start"),
        F.count_distinct("trip_date").alias("active_dates"),
    ).select(
        "first_start",
        "last_start",
        elapsed_days("first_start", "last_start").alias("elapsed_days"),
        calendar_days("first_start", "last_start").alias("calendar_days"),
        F.when(F.col("first_start").isNotNull(), F.col("active_dates")).alias("active_dates"),
    )


def study_period(trips: DataFrame) -> DataFrame:
    """The period the feed covers: first and last start, elapsed days, calendar days, dates."""
    return period_from_daily(daily_type_counts(trips))


def type_totals(daily: DataFrame) -> DataFrame:
    """``bike_type as stored -> total_trips, active_days`` from the daily aggregate."""
    return daily.groupBy("bike_type").agg(
        F.sum("trips").alias("total_trips"),
        F.count("trip_date").alias("active_days"),
    )


def type_rates(trips: DataFrame, bike_types: DataFrame, day_basis: str = "elapsed") -> DataFrame:
    """Every bike_types row with its trips, day count and unrounded trips per bike per day.

    Trips match a type by exact text; a type without trips has ``total_trips`` 0. ``u`` is
    ``total_trips / fleet_size / days``, NULL when a divisor is zero. All bike_types columns are
    kept so economics can be computed on the same rows.
    """
    if day_basis not in DAY_BASES:
        raise ValueError(f"day_basis must be one of {DAY_BASES}")
    # Days of the whole period come from the types' own, unlisted types included, so that the trips
    # are read once.
    totals = daily_type_counts(trips).groupBy("bike_type").agg(
        F.sum("trips").alias("total_trips"),
        F.count("trip_date").alias("active_days"),
        F.min("first_start").alias("first_start"),
        F.max("last_start").alias("last_start"),
        F.collect_set("trip_date").alias("dates"),
    )
    whole = Window.partitionBy()
    days = {
        "elapsed": elapsed_days(F.min("first_start").over(whole), F.max("last_start").over(whole)),
        "active_global": F.size(F.array_distinct(F.flatten(F.collect_list("dates").over(whole)))),
        "active_per_type": F.coalesce("active_days", F.lit(0)),
    }
    every = bike_types.withColumn("listed", F.lit(True)).join(totals, "bike_type", "full")
    rows = every.withColumn("days", days[day_basis].cast("long")).where("listed").select(
        *bike_types.columns, F.coalesce("total_trips", F.lit(0)).cast("long").alias("total_trips"), "days"
    )
    return rows.withColumn(
        "u", safe_div(safe_div(F.col("total_trips"), F.col("fleet_size")), F.col("days"))
    )


def utilization_active_days(trips: DataFrame, bike_types: DataFrame) -> DataFrame:
    """Trips per bike per day over the dates on which each type was ridden.

    Types without trips are omitted. The rate is ``total_trips / fleet_size / active_days``,
    rounded exactly to 2 places with halves away from zero.
    """
    totals = type_totals(daily_type_counts(trips))
    return totals.join(bike_types.select("bike_type", "fleet_size"), "bike_type").select(
        "bike_type",
        "fleet_size",
        F.col("total_trips").cast("long").alias("total_trips"),
        F.col("active_days").cast("long").alias("active_days"),
        ratio_half_up(
            "total_trips", F.col("fleet_size") * F.col("active_days"), places=2
        ).alias("trips_per_bike_per_day"),
    )


def utilization_elapsed(trips: DataFrame, bike_types: DataFrame) -> DataFrame:
    """Trips per bike per elapsed day for every listed type and its ratio to the baseline.

    Without exactly one baseline type there is nothing to compare with, and the ratio is NULL.
    """
    rates = type_rates(trips, bike_types, "elapsed")
    is_baseline = F.col("is_baseline") == F.lit(True)
    baseline = rates.agg(
        F.when(F.count_if(is_baseline) == 1, F.max(F.when(is_baseline, F.col("u")))).alias(
            "baseline_u"
        )
    )
    return rates.crossJoin(baseline).select(
        "bike_type",
        "fleet_size",
        "total_trips",
        F.col("u").alias("trips_per_bike_per_day"),
        F.when(F.col("baseline_u") != 0, F.col("u") / F.col("baseline_u")).alias(
            "utilization_ratio"
        ),
    )


def trip_vs_fleet_share(trips: DataFrame, bike_types: DataFrame) -> DataFrame:
    """Each listed type's share of trips against its share of the fleet."""
    rates = type_rates(trips, bike_types, "elapsed")
    w = Window.partitionBy()
    shares = rates.select(
        "bike_type",
        pct("total_trips", F.sum("total_trips").over(w)).alias("trip_share"),
        pct("fleet_size", F.sum("fleet_size").over(w)).alias("fleet_share"),
    )
    return shares.select(
        "bike_type",
        round_half_even("trip_share", 1).alias("trip_share_pct"),
        round_half_even("fleet_share", 1).alias("fleet_share_pct"),
        round_half_even(safe_div(F.col("trip_share"), F.col("fleet_share")), 2).alias(
            "usage_index"
        ),
    )


def daily_trips_by_type(trips: DataFrame) -> DataFrame:
    """Departures per calendar date and bike type; null starts left out."""
    return (
        trips.where(F.col("trip_start_time").isNotNull())
        .groupBy(trip_date().alias("trip_date"), "bike_type")
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def hourly_demand_profile(trips: DataFrame) -> DataFrame:
    """Trips per hour of day and type, as counts, share of the type, and mean per active day."""
    hourly_daily = (
        trips.where(F.col("trip_start_time").isNotNull())
        .groupBy(
            hour_of_day().alias("hour"), "bike_type", trip_date().alias("trip_date")
        )
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    per_type = hourly_daily.groupBy("bike_type").agg(
        F.sum("trips").alias("type_trips"),
        F.count_distinct("trip_date").alias("type_dates"),
    )
    hourly = hourly_daily.groupBy("hour", "bike_type").agg(F.sum("trips").alias("trips"))
    return hourly.join(per_type, hourly.bike_type.eqNullSafe(per_type.bike_type)).select(
        F.col("hour").cast("int").alias("hour"),
        hourly.bike_type,
        F.col("trips").cast("long").alias("trips"),
        pct("trips", "type_trips").alias("share_pct"),
        safe_div(F.col("trips").cast("double"), F.col("type_dates")).alias("avg_per_day"),
    )


def peak_day_by_type(trips: DataFrame) -> DataFrame:
    """Busiest date per type (earliest on a tie), its count and the mean per active date."""
    daily = daily_trips_by_type(trips)
    return daily.groupBy("bike_type").agg(
        F.min_by("trip_date", F.struct(-F.col("trips"), F.col("trip_date"))).alias("peak_date"),
        F.max("trips").alias("peak_trips"),
        safe_div(F.sum("trips").cast("double"), F.count("trip_date")).alias(
            "mean_daily_trips"
        ),
    )


def monthly_trip_trend(trips: DataFrame, bike_types: DataFrame) -> DataFrame:
    """Monthly trips of every listed type, gap months included, and the change on last month."""
    monthly = (
        trips.where(F.col("trip_start_time").isNotNull())
        .groupBy(month_start().alias("month"), "bike_type")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    bounds = monthly.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    months = bounds.select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    grid = months.crossJoin(bike_types.select("bike_type"))
    w = Window.partitionBy("bike_type").orderBy("month")
    return (
        grid.join(monthly, ["month", "bike_type"], "left")
        .select("month", "bike_type", F.coalesce("trips", F.lit(0)).cast("long").alias("trips"))
        .withColumn("prev_trips", F.lag("trips").over(w))
        .withColumn(
            "change_pct",
            safe_div(
                (F.col("trips") - F.col("prev_trips")).cast("double") * 100.0,
                F.col("prev_trips").cast("double"),
            ),
        )
    )


def weekday_demand_profile(trips: DataFrame) -> DataFrame:
    """Departures per day of week (1 = Monday) and bike type, share of the type, mean per date.

    ``avg_per_date`` divides by the dates of that weekday on which the type had any trip, so
    weekdays are comparable however many of them the period holds.
    """
    daily = daily_trips_by_type(trips)
    per = daily.groupBy(
        ((F.dayofweek("trip_date") + 5) % 7 + 1).alias("weekday"), "bike_type"
    ).agg(F.sum("trips").alias("trips"), F.count(F.lit(1)).alias("dates"))
    type_trips = F.sum("trips").over(Window.partitionBy("bike_type"))
    return per.select(
        F.col("weekday").cast("int").alias("weekday"),
        "bike_type",
        F.col("trips").cast("long").alias("trips"),
        pct("trips", type_trips).alias("share_pct"),
        safe_div(F.col("trips").cast("double"), F.col("dates")).alias("avg_per_date"),
    )
