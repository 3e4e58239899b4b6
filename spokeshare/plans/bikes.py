"""What single bikes tell: how many are in service, which lie idle, and which trucks moved.

The bikes' trackers report which bike made each trip. Trips are resolved to their latest version and
joined to them by trip id; everything after that groups by bike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokeshare.functions.calendar import month_start, trip_date, whole_days_between
from spokeshare.functions.rounding import safe_div
from spokeshare.functions.text import normalize_bike_type
from spokeshare.plans.quality import dedupe_trips
from spokeshare.session import staged

IDLE_DAYS = 7


def ridden(trips: DataFrame, trip_bikes: DataFrame) -> DataFrame:
    """Latest trip versions that have a start, with their `bike_id`, NULL where it is unknown."""
    bikes = trip_bikes.select("trip_id", "bike_id").repartition("trip_id").distinct()  # dealt once, as the join needs them
    return dedupe_trips(trips).where("trip_start_time is not null").join(bikes, "trip_id", "left")


def observed_fleet(trips: DataFrame, trip_bikes: DataFrame, bike_types: DataFrame) -> DataFrame:
    """Bikes in service, their days in service and their trips, per month and listed type.

    A bike is in service from its first to its last trip, and of the type that most of its trips
    name, the first in text order among equals. Bikes whose trips name no listed type are left out.
    """
    known = ridden(trips, trip_bikes).where("bike_id is not null")
    months = staged(
        known.groupBy("bike_id", month_start().alias("month"), normalize_bike_type("bike_type").alias("type")).agg(
            F.count("*").alias("trips"), F.min(trip_date()).alias("first"), F.max(trip_date()).alias("last")
        ),
        "bike-months",
    )
    listed = bike_types.select("bike_type", normalize_bike_type("bike_type").alias("type"))
    named = months.join(listed, "type").groupBy("bike_id", "bike_type").agg(F.sum("trips").alias("n"))
    types = named.groupBy("bike_id").agg(F.min(F.struct(-F.col("n"), "bike_type")).alias("most")).select("bike_id", "most.bike_type")
    spans = months.groupBy("bike_id").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    month = F.explode(F.sequence(F.trunc("first", "month"), F.trunc("last", "month"), F.expr("interval 1 month"))).alias("month")
    served = types.join(spans, "bike_id").select("*", month)
    days = F.datediff(F.least("last", F.last_day("month")), F.greatest("first", "month")) + 1
    made = months.groupBy("bike_id", "month").agg(F.sum("trips").alias("trips"))
    per_type = served.join(made, ["bike_id", "month"], "left").groupBy("month", "bike_type").agg(
        F.count("*").alias("bikes"), F.sum(days).alias("days"), F.sum("trips").alias("trips")
    )
    period = months.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first is not null").select(month)
    filled = period.join(bike_types.select("bike_type", "fleet_size")).join(per_type, ["month", "bike_type"], "left").fillna(0, ["bikes", "days", "trips"])
    return filled.select(
        "month", "bike_type", "fleet_size", F.col("bikes").alias("bikes_in_service"), F.col("days").alias("bike_days"), "trips",
        safe_div("trips", "days").alias("trips_per_bike_day"),
    )


def idle_bike_report(trips: DataFrame, trip_bikes: DataFrame, trip_ends: DataFrame, idle_days: int = IDLE_DAYS) -> DataFrame:
    """Bikes unused for `idle_days` times 24 hours before the latest start of any trip, and where they were left.

    A trip that ends before it starts, or has no end, counts as used at its start.
    """
    order = F.struct("trip_start_time", "trip_id")
    last = F.max_by(F.struct("trip_id", "bike_type", "trip_start_time", "trip_end_time"), order).alias("last")
    bikes = staged(ridden(trips, trip_bikes).groupBy("bike_id").agg(last, F.max("trip_start_time").alias("latest")), "last-trips")
    now = bikes.agg(F.max("latest").alias("now"))
    used = F.greatest("last.trip_start_time", F.coalesce("last.trip_end_time", "last.trip_start_time"))
    rows = bikes.where("bike_id is not null").join(now).select("bike_id", "last.bike_type", F.col("last.trip_id").alias("last_trip_id"), used.alias("last_used_at"), "now")
    idle = rows.where(F.col("last_used_at") <= F.col("now") - F.make_dt_interval(F.lit(idle_days)))
    ends = trip_ends.select(F.col("trip_id").alias("last_trip_id"), F.col("end_station_id").alias("last_station_id")).distinct()
    return idle.join(ends, "last_trip_id", "left").select(
        "bike_id", "bike_type", "last_trip_id", "last_used_at", "last_station_id", whole_days_between("last_used_at", "now").alias("idle_days")
    )


def bike_relocations(trips: DataFrame, trip_bikes: DataFrame, trip_ends: DataFrame, stations: DataFrame) -> DataFrame:
    """Moves without a trip between two stations: a bike left at one starts its next trip at the other."""
    ends = trip_ends.select("trip_id", "end_station_id").distinct()
    rides = ridden(trips, trip_bikes).where("bike_id is not null").join(ends, "trip_id", "left")
    by_bike = Window.partitionBy("bike_id").orderBy("trip_start_time", "trip_id")
    starts = rides.select(
        F.lag("end_station_id").over(by_bike).alias("from_station_id"), F.col("start_station_id").alias("to_station_id"),
        (normalize_bike_type("bike_type") == "electric").alias("electric"),
    )
    moves = starts.where("from_station_id <> to_station_id").groupBy("from_station_id", "to_station_id").agg(F.count("*").alias("moves"), F.count_if("electric").alias("ebike_moves"))
    known = stations.select("station_id").distinct()
    for side in ("from_station_id", "to_station_id"):
        moves = moves.join(known.withColumnRenamed("station_id", side), side, "left_semi")
    return moves.select("from_station_id", "to_station_id", "moves", "ebike_moves")
