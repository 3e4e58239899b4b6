"""Where bikes go: station flows, ward-to-ward trips, dock need, rebalancing moves, new docks.

The docks report where each trip ended in a feed of their own, so trips are first resolved to
their latest version and joined to it by trip id, the one large join here. Everything after that
starts with a partial aggregate bounded by stations x dates, so a busy station costs one row per
task in each later shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeshare.functions.calendar import trip_date
from spokeshare.functions.text import normalize_bike_type
from spokeshare.operators.communities import communities
from spokeshare.operators.percentiles import exact_percentiles
from spokeshare.plans.quality import dedupe_trips


def ended_trips(trips: DataFrame, trip_ends: DataFrame) -> DataFrame:
    """Latest trip versions with ``end_station_id`` (NULL without a record) and ``is_ebike``."""
    ends = trip_ends.select("trip_id", "end_station_id").distinct()
    ebike = F.coalesce(normalize_bike_type("bike_type") == "electric", F.lit(False))
    return dedupe_trips(trips).join(ends, "trip_id", "left").withColumn("is_ebike", ebike)


def _events(trips: DataFrame) -> DataFrame:
    """Two rows per trip: its start (change -1) and its end (change 1) with time and station."""
    start = F.struct(F.col("trip_start_time").alias("at"), F.col("start_station_id").alias("station_id"), F.lit(-1).alias("change"))
    end = F.struct(F.col("trip_end_time").alias("at"), F.col("end_station_id").alias("station_id"), F.lit(1).alias("change"))
    return trips.select("is_ebike", F.explode(F.array(start, end)).alias("e")).select("is_ebike", "e.*")


def station_net_flow(trips: DataFrame, trip_ends: DataFrame) -> DataFrame:
    """Departures, arrivals and their difference per date and station, for all bikes and e-bikes.

    Unknown dates and stations are groups of their own, so every trip has one departure and one
    arrival and the differences add up to zero.
    """
    events = _events(ended_trips(trips, trip_ends))

    def count(change: int, ebikes: bool = False) -> Column:
        wanted = F.col("change") == change
        return F.count_if(wanted & F.col("is_ebike") if ebikes else wanted)

    flows = events.groupBy(F.to_date("at").alias("flow_date"), "station_id").agg(
        count(-1).alias("departures"),
        count(1).alias("arrivals"),
        count(-1, ebikes=True).alias("ebike_departures"),
        count(1, ebikes=True).alias("ebike_arrivals"),
    )
    return flows.select(
        "flow_date", "station_id", "departures", "arrivals",
        (F.col("arrivals") - F.col("departures")).alias("net_flow"),
        "ebike_departures", "ebike_arrivals",
        (F.col("ebike_arrivals") - F.col("ebike_departures")).alias("ebike_net_flow"),
    )


def trip_flows_by_ward(trips: DataFrame, trip_ends: DataFrame, stations: DataFrame) -> DataFrame:
    """Trips, e-bike share and median duration between each pair of wards, over known stations."""
    wards = stations.select("station_id", "ward").distinct()
    start = wards.select(F.col("station_id").alias("start_station_id"), F.col("ward").alias("from_ward"))
    end = wards.select(F.col("station_id").alias("end_station_id"), F.col("ward").alias("to_ward"))
    rides = ended_trips(trips, trip_ends).join(start, "start_station_id").join(end, "end_station_id")
    keys = ["from_ward", "to_ward"]
    medians = exact_percentiles(rides, keys, "trip_duration_min", [0.5], ["median_duration_min"]).alias("m")
    counts = rides.groupBy(*keys).agg(F.count("*").alias("trips"), F.count_if("is_ebike").alias("ebike_trips")).alias("c")
    same = [F.col(f"c.{k}").eqNullSafe(F.col(f"m.{k}")) for k in keys]
    return counts.join(medians, same[0] & same[1]).select(
        "c.from_ward", "c.to_ward", "trips", "ebike_trips",
        (100 * F.col("ebike_trips") / F.col("trips")).alias("ebike_share_pct"), "median_duration_min",
    )


def station_dock_utilization(trips: DataFrame, stations: DataFrame, station_docks: DataFrame) -> DataFrame:
    """Departures per station and hour of day, on average and at most, against its docks."""
    started = dedupe_trips(trips).where("trip_start_time is not null")
    daily = started.groupBy("start_station_id", trip_date().alias("day"), F.hour("trip_start_time").alias("hour")).agg(F.count("*").alias("n"))
    dates = daily.agg(F.count_distinct("day").alias("dates"))
    hourly = daily.groupBy(F.col("start_station_id").alias("station_id"), "hour").agg(F.sum("n").alias("departures"), F.max("n").alias("peak_departures"))
    known = stations.select("station_id").distinct()
    docks = F.when(F.col("dock_count") > 0, F.col("dock_count"))
    return hourly.join(known, "station_id").join(station_docks, "station_id", "left").crossJoin(dates).select(
        "station_id", "hour", "departures", "peak_departures", "dock_count",
        (F.col("departures") / F.col("dates") / docks).alias("avg_per_dock"),
        (F.col("peak_departures") / docks).alias("peak_per_dock"),
    )


def dock_need_by_station(trips: DataFrame, trip_ends: DataFrame, stations: DataFrame, station_docks: DataFrame) -> DataFrame:
    """Docks that each station's busiest day needs without trucks, and the days it falls short.

    A day's need is the span between the highest and the lowest balance of returns and departures,
    which opens at zero. Events at one instant count together.
    """
    events = _events(ended_trips(trips, trip_ends)).where("at is not null and station_id is not null")
    moments = events.groupBy("station_id", F.to_date("at").alias("day"), "at").agg(F.sum("change").alias("change"))
    so_far = Window.partitionBy("station_id", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    balances = moments.withColumn("balance", F.sum("change").over(so_far))
    highest, lowest = F.greatest(F.max("balance"), F.lit(0)), F.least(F.min("balance"), F.lit(0))
    days = balances.groupBy("station_id", "day").agg((highest - lowest).alias("need"))
    listed = stations.select("station_id").distinct().join(station_docks, "station_id", "left")
    busiest = F.max_by(F.struct("need", "day"), F.struct("need", -F.datediff("day", F.lit("1970-01-01"))))
    return listed.join(days, "station_id", "left").groupBy("station_id", "dock_count").agg(busiest.alias("top"), F.count_if(F.col("need") > F.col("dock_count")).alias("short")).select(
        "station_id", "dock_count",
        F.coalesce("top.need", F.lit(0)).alias("peak_need"),
        F.when(F.col("top.need") > 0, F.col("top.day")).alias("peak_date"),
        F.when(F.col("dock_count").isNotNull(), F.col("short")).alias("days_short"),
    )


def ebike_rebalancing_plan(trips: DataFrame, trip_ends: DataFrame, stations: DataFrame) -> DataFrame:
    """Moves that return a day's surplus e-bikes to the stations that lost them, largest first.

    Surplus and missing bikes of a date stand in two lines. Both lines are cut wherever a station
    ends in either, and every piece is one move from the station of one line to that of the other.
    """
    known = stations.select("station_id").distinct()
    events = _events(ended_trips(trips, trip_ends).where("is_ebike")).where("at is not null").join(known, "station_id")
    gains = events.groupBy(F.to_date("at").alias("move_date"), "station_id").agg(F.sum("change").alias("gain")).where("gain <> 0")
    line = Window.partitionBy("move_date", F.col("gain") > 0).orderBy(F.abs("gain").desc(), "station_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = gains.withColumn("until", F.sum(F.abs("gain")).over(line))
    cuts = placed.groupBy("move_date", "until").agg(
        F.max(F.when(F.col("gain") > 0, F.col("station_id"))).alias("surplus"),
        F.max(F.when(F.col("gain") < 0, F.col("station_id"))).alias("missing"),
    )
    # From the far end back, the last station met is the one that a piece belongs to.
    backwards = Window.partitionBy("move_date").orderBy(F.desc("until"))
    met = backwards.rowsBetween(Window.unboundedPreceding, 0)
    moves = cuts.select(
        "move_date",
        F.last("surplus", ignorenulls=True).over(met).alias("from_station_id"),
        F.last("missing", ignorenulls=True).over(met).alias("to_station_id"),
        (F.col("until") - F.lead("until", 1, 0).over(backwards)).alias("bikes"),
    )
    both = moves.where("from_station_id is not null and to_station_id is not null")
    return both.groupBy("move_date", "from_station_id", "to_station_id").agg(F.sum("bikes").alias("bikes"))


def charging_rollout_plan(trips: DataFrame, stations: DataFrame, comparison: DataFrame) -> DataFrame:
    """Place each scenario's charging docks at stations without charging, by e-bike departures.

    ``comparison`` holds the scenarios with their ``n_charging_docks``. Shares are whole docks, and
    the docks left over go to the largest fractions cut off.
    """
    candidates = stations.where(F.col("has_charging") == F.lit(False)).select("station_id", "ward").distinct()
    departures = trips.where("bike_type = 'electric'").groupBy(F.col("start_station_id").alias("station_id")).agg(F.count("*").alias("ebike_trips"))
    weighed = candidates.join(departures, "station_id").withColumn("all_trips", F.sum("ebike_trips").over(Window.partitionBy()))
    wanted = comparison.where("n_charging_docks > 0").select("scenario_id", F.col("n_charging_docks").cast("long").alias("n"))
    shares = wanted.join(weighed).withColumn("exact", F.col("n").cast("decimal(19,0)") * F.col("ebike_trips").cast("decimal(19,0)"))
    shares = shares.withColumn("whole", F.expr("exact div all_trips")).withColumn("rest", F.expr("exact % all_trips"))
    scenario = Window.partitionBy("scenario_id")
    left = F.col("n") - F.sum("whole").over(scenario)
    extra = F.when(F.row_number().over(scenario.orderBy(F.desc("rest"), "station_id")) <= left, 1).otherwise(0)
    return shares.select("scenario_id", "station_id", "ward", "ebike_trips", (F.col("whole") + extra).cast("long").alias("docks")).where("docks > 0")


def station_communities(trips: DataFrame, trip_ends: DataFrame, stations: DataFrame) -> DataFrame:
    """Areas within which people mostly ride: stations grouped by the trips between them.

    One row per known station with a trip to or from another one: its area (named by the lowest
    station in it), its trips, and those that stay in the area. The grouping works on one row per pair
    of stations, whatever the number of trips.
    """
    versions = dedupe_trips(trips.select("trip_id", "received_at", "start_station_id"))
    rides = versions.join(trip_ends.select("trip_id", "end_station_id").distinct(), "trip_id")
    ends = F.array_sort(F.array("start_station_id", "end_station_id"))
    pairs = (
        rides.where(F.col("start_station_id") != F.col("end_station_id"))
        .groupBy(ends[0].alias("a"), ends[1].alias("b"))
        .agg(F.count("*").alias("weight"))
    )
    known = stations.select("station_id")
    pairs = pairs.join(known, F.col("a") == F.col("station_id"), "left_semi")
    pairs = pairs.join(known, F.col("b") == F.col("station_id"), "left_semi")
    return communities(pairs).select(
        F.col("node").alias("station_id"), F.col("community").alias("community_id"),
        F.col("degree").alias("trips"), F.col("inside").alias("trips_inside"),
    )
