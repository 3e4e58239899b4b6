"""Trips lost while a station had no bikes.

Investment cases assume that new bikes are as busy as today's. They would be busier where riders now
find empty stations. The bikes' trackers tell where each bike stood between its trips, which gives
the stock of every station at any time. While a station is empty, riders are taken to keep coming at
the rate at which they left it with a bike in the same hour of the day, weekends apart.

The stock is a running sum over bikes that come and go. Each date opens with the sum of the dates
before, so a busy station is summed up date by date and not in one go.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokeshare.functions.rounding import pct, safe_div
from spokeshare.plans.bikes import IDLE_DAYS, ridden
from spokeshare.session import staged

DAY, HOUR = 86_400, 3_600
STAY = "struct({} as station_id, {} as since, {} as until)"


def timed_rides(trips: DataFrame, trip_ends: DataFrame, trip_bikes: DataFrame) -> DataFrame:
    """Latest trip versions that have a start: trip_id, bike_id, start, end, from, to.

    Times are in seconds since 1970 on the local clock, stations and bike NULL where unknown.
    """
    ends = trip_ends.select("trip_id", "end_station_id").repartition("trip_id").distinct()
    times = {name: F.expr(f"timestampdiff(SECOND, timestamp_ntz'1970-01-01 00:00:00', {column})") for name, column in (("start", "trip_start_time"), ("end", "trip_end_time"))}
    versions = trips.select("trip_id", "received_at", "trip_start_time", "trip_end_time", "start_station_id")
    known = ridden(versions, trip_bikes).join(ends, "trip_id", "left").withColumns(times).withColumn("end", F.greatest("start", "end"))
    return known.select("trip_id", "bike_id", "start", "end", F.col("start_station_id").alias("from"), F.col("end_station_id").alias("to"))


def bike_stays(rides: DataFrame) -> DataFrame:
    """Where bikes stood between `timed_rides`: station_id, since, until.

    A bike that starts elsewhere than it was left was moved half-way between. It stood at its first
    station from the first date on, and counts at its last for a week, after which it is taken for
    broken or lost.
    """
    period = rides.agg((F.min("start") - F.min("start") % DAY).alias("opens"), (F.max("start") - F.max("start") % DAY + DAY).alias("closes"))
    by_bike = Window.partitionBy("bike_id").orderBy("start", "trip_id")
    before = {c: F.lag(c).over(by_bike).alias(f"last_{c}") for c in ("end", "to")}
    gaps = rides.where("bike_id is not null").select("start", "end", "from", "to", *before.values(), F.lead("start").over(by_bike).isNull().alias("final")).join(period)
    half = "last_end + (start - last_end) div 2"
    stood = F.expr(
        "filter(array("
        + ", ".join([
            f"if(last_end is null, {STAY.format('`from`', 'opens', 'start')}, null)",
            f"if(last_end is not null, {STAY.format('last_to', 'last_end', f'if(`from` <=> last_to, start, {half})')}, null)",
            f"if(last_end is not null and not `from` <=> last_to, {STAY.format('`from`', half, 'start')}, null)",
            f"if(final, {STAY.format('`to`', '`end`', f'least(closes, `end` + {IDLE_DAYS * DAY})')}, null)",
        ])
        + "), s -> s.station_id is not null and s.until > s.since)"
    )
    return gaps.select(F.explode(stood).alias("s")).select("s.*")


def empty_hours(stays: DataFrame, stations: DataFrame, first: int, last: int) -> DataFrame:
    """Seconds without a bike: station_id, day (number since 1970), hour, empty."""
    changes = stays.select(F.explode(F.expr("array(struct(station_id, since as at, 1 as change), struct(station_id, until as at, -1 as change))")).alias("c")).select("c.*")
    # A change of nothing at midnight opens every date.
    midnights = stations.select("station_id", F.explode(F.sequence(F.lit(first * DAY), F.lit(last * DAY), F.lit(DAY))).alias("at"), F.lit(0).alias("change"))
    changes = changes.join(stations, "station_id", "left_semi").unionByName(midnights).withColumn("day", F.expr(f"at div {DAY}"))
    dates = changes.groupBy("station_id", "day").agg(F.sum("change").alias("change"))
    # Dealt by date at once, the changes stay where they are for the sums by moment and over the date.
    moments = changes.repartition("station_id", "day").groupBy("station_id", "day", "at").agg(F.sum("change").alias("change"))
    earlier = Window.partitionBy("station_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opening = dates.select("station_id", "day", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("opening"))
    by_date = Window.partitionBy("station_id", "day").orderBy("at")
    stock = F.col("opening") + F.sum("change").over(by_date)
    until = F.coalesce(F.lead("at").over(by_date), (F.col("day") + 1) * DAY)
    empty = moments.join(opening, ["station_id", "day"]).select("station_id", "day", "at", until.alias("until"), stock.alias("stock")).where((F.col("stock") == 0) & F.col("day").between(first, last))
    hours = empty.select("station_id", "day", "at", "until", F.explode(F.expr(f"sequence(at div {HOUR}, (until - 1) div {HOUR})")).alias("slot"))
    inside = F.least("until", (F.col("slot") + 1) * HOUR) - F.greatest("at", F.col("slot") * HOUR)
    return hours.groupBy("station_id", "day", (F.col("slot") % 24).alias("hour")).agg(F.sum(inside).alias("empty"))


def lost_demand_by_station(trips: DataFrame, trip_ends: DataFrame, trip_bikes: DataFrame, stations: DataFrame) -> DataFrame:
    """Hours without a bike, departures, and the trips lost meanwhile, per known station.

    An hour of the day in which a station never had a bike has no rate of its own and takes the
    station's over all hours. A station that never had a bike loses nothing that could be told.
    """
    known = stations.select("station_id").distinct()
    rides = staged(timed_rides(trips, trip_ends, trip_bikes), "rides")
    started = staged(
        rides.groupBy(F.col("from").alias("station_id"), F.floor(F.col("start") / DAY).cast("int").alias("day"), F.expr(f"pmod(start, {DAY}) div {HOUR}").cast("int").alias("hour")).agg(F.count("*").alias("n")),
        "departures",
    )
    first, last = started.agg(F.min("day"), F.max("day")).first()
    if first is None:
        return known.select("station_id", F.lit(0.0).alias("empty_hours"), F.lit(0).cast("long").alias("departures"), F.lit(0.0).alias("lost_trips"), F.lit(None).cast("double").alias("lost_pct"))
    weekend = ((F.col("day") + 3) % 7 >= 5).alias("weekend")  # day 0 was a Thursday
    stays = staged(bike_stays(rides), "stays")
    empty = empty_hours(stays, known, first, last).groupBy("station_id", weekend, "hour").agg(F.sum("empty").alias("empty"))
    left = started.groupBy("station_id", weekend, "hour").agg(F.sum("n").alias("n"))
    calendar = trips.sparkSession.range(first, last + 1).select(F.col("id").alias("day")).groupBy(weekend).agg((F.count("*") * HOUR).alias("open"))
    slots = known.join(calendar).select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    rows = slots.join(empty, ["station_id", "weekend", "hour"], "left").join(left, ["station_id", "weekend", "hour"], "left").fillna(0, ["empty", "n"])
    station = Window.partitionBy("station_id")
    usual = safe_div(F.sum("n").over(station), F.sum(F.col("open") - F.col("empty")).over(station))
    rate = F.coalesce(safe_div("n", F.col("open") - F.col("empty")), usual, F.lit(0.0))
    per_station = rows.withColumn("lost", rate * F.col("empty")).groupBy("station_id").agg((F.sum("empty") / HOUR).alias("empty_hours"), F.sum("n").alias("departures"), F.sum("lost").alias("lost_trips"))
    return per_station.withColumn("lost_pct", pct("lost_trips", F.col("departures") + F.col("lost_trips")))
