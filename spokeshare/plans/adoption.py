"""Adoption of e-bikes by rider segment, station, ward and charging coverage.

Trips are always aggregated to ``start_station_id`` (plus any time bucket) before they meet the
station register. Partial aggregation on the executors collapses a hot departure station to one
row per task, and the join then pairs two tables bounded by the number of stations, so the raw
trips are never shuffled for a join and a skewed station cannot overload a join task. Whether
that join broadcasts is left to adaptive execution, which decides from measured sizes.

Pairing rules follow the register as delivered: where a station row is listed twice the
analyses that pair trips with station rows count its trips twice; the others first reduce the
register to one row per station id (repeated rows are identical copies).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeshare.functions.calendar import hour_of_day, month_start, trip_date
from spokeshare.functions.rounding import pct, ratio_half_up, round_half_even, safe_div
from spokeshare.functions.text import label_prefix
from spokeshare.operators.ranking import top_k, top_k_per_group


def is_type(name: str) -> Column:
    return F.col("bike_type") == F.lit(name)


def station_counts(trips: DataFrame, keys: Sequence = ()) -> DataFrame:
    """``(start_station_id, *keys) -> trips, electric, classic`` (exact type text)."""
    return trips.groupBy("start_station_id", *keys).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(is_type("electric")).alias("electric"),
        F.count_if(is_type("classic")).alias("classic"),
    )


def distinct_stations(stations: DataFrame) -> DataFrame:
    """One row per station id (repeated register rows are identical copies)."""
    return stations.dropDuplicates(["station_id"])


def paired(counts: DataFrame, stations: DataFrame) -> DataFrame:
    """Attach station rows to per-station counts; unmatched and NULL ids drop out."""
    return counts.join(stations, counts.start_station_id == stations.station_id)


def type_mix_by_user(trips: DataFrame) -> DataFrame:
    """Each bike type's share of a rider segment's trips (values as stored, NULL a group)."""
    counts = trips.groupBy("user_type", "bike_type").agg(F.count(F.lit(1)).alias("trips"))
    seg = F.sum("trips").over(Window.partitionBy("user_type"))
    return counts.select(
        "user_type",
        "bike_type",
        "trips",
        ratio_half_up("trips", seg, places=1, scale=100).alias("pct_of_user_type"),
    )


def adoption_by_ward_area(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """E-bike share of departures by ward and area type over trips matched to station rows."""
    pairs = paired(station_counts(trips), stations)
    agg = pairs.groupBy("ward", "area_type").agg(
        F.sum("electric").alias("ebike_trips"),
        F.sum("classic").alias("classic_trips"),
        F.sum("trips").alias("total_trips"),
    )
    return agg.select(
        "ward",
        "area_type",
        "ebike_trips",
        "classic_trips",
        "total_trips",
        ratio_half_up("ebike_trips", "total_trips", places=1, scale=100).alias("ebike_share_pct"),
    )


def hourly_ebike_share_by_area(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """E-bike share of departures per area type and hour of day, for placing e-bikes by time.

    Trips are counted per (station, hour) before the join, so the join sees at most
    stations x 24 rows; repeated register rows of a station count once. ``pct_of_area_ebike`` is
    the hour's share of the area type's e-bike departures. Trips without a start time or a
    known station drop out.
    """
    counts = station_counts(
        trips.where(F.col("trip_start_time").isNotNull()), [hour_of_day().alias("hour")]
    )
    pairs = paired(counts, distinct_stations(stations).select("station_id", "area_type"))
    agg = pairs.groupBy("area_type", "hour").agg(
        F.sum("trips").alias("total_trips"), F.sum("electric").alias("ebike_trips")
    )
    area_ebike = F.sum("ebike_trips").over(Window.partitionBy("area_type"))
    return agg.select(
        "area_type",
        F.col("hour").cast("int").alias("hour"),
        "total_trips",
        "ebike_trips",
        ratio_half_up("ebike_trips", "total_trips", places=1, scale=100).alias("ebike_share_pct"),
        ratio_half_up("ebike_trips", area_ebike, places=1, scale=100).alias("pct_of_area_ebike"),
    )


def adoption_by_user(trips: DataFrame) -> DataFrame:
    """Classic and electric counts and e-bike share per (non-null) rider segment, wide."""
    agg = (
        trips.where(F.col("user_type").isNotNull())
        .groupBy("user_type")
        .agg(
            F.count_if(is_type("classic")).alias("classic"),
            F.count_if(is_type("electric")).alias("electric"),
        )
    )
    return agg.withColumn(
        "ebike_share_pct",
        round_half_even(pct("electric", F.col("classic") + F.col("electric")), 1),
    )


def adoption_by_ward(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Classic, electric and total departures and e-bike share per ward."""
    pairs = paired(station_counts(trips), stations).where(F.col("ward").isNotNull())
    agg = pairs.groupBy("ward").agg(
        F.sum("classic").alias("classic"), F.sum("electric").alias("electric")
    )
    return agg.select(
        "ward",
        "classic",
        "electric",
        (F.col("classic") + F.col("electric")).alias("total"),
        round_half_even(pct("electric", F.col("classic") + F.col("electric")), 1).alias(
            "ebike_share_pct"
        ),
    )


def top_ebike_wards(trips: DataFrame, stations: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` wards with the highest (rounded) e-bike share; ties by ward text."""
    wards = adoption_by_ward(trips, stations).where(F.col("ebike_share_pct").isNotNull())
    best = top_k(wards, [F.col("ebike_share_pct").desc(), F.col("ward").asc()], k)
    return best.select(
        "rank", "ward", label_prefix("ward", 20).alias("label"), "ebike_share_pct", "total"
    )


def station_departures(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Departures, e-bike departures and e-bike share per station, idle stations included."""
    counts = station_counts(trips)
    st = distinct_stations(stations).select("station_id", "ward", "has_charging")
    j = st.join(counts, st.station_id == counts.start_station_id, "left")
    return j.select(
        "station_id",
        "ward",
        "has_charging",
        F.coalesce("trips", F.lit(0)).alias("trips"),
        F.coalesce("electric", F.lit(0)).alias("ebike_trips"),
        pct("electric", "trips").alias("ebike_share_pct"),
    )


def ward_monthly_adoption(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """E-bike share of departures per ward and calendar month."""
    counts = station_counts(
        trips.where(F.col("trip_start_time").isNotNull()), [month_start().alias("month")]
    )
    pairs = paired(counts, distinct_stations(stations).select("station_id", "ward"))
    agg = pairs.groupBy("ward", "month").agg(
        F.sum("classic").alias("classic"),
        F.sum("electric").alias("electric"),
        F.sum("trips").alias("total"),
    )
    return agg.withColumn("ebike_share_pct", pct("electric", "total"))


def charging_productivity(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """E-bike departures per charging station by ward, idle charging stations included."""
    charging = stations.where(F.col("has_charging") == F.lit(True)).select("station_id", "ward")
    counts = station_counts(trips).select("start_station_id", "electric")
    j = charging.join(counts, charging.station_id == counts.start_station_id, "left")
    agg = j.groupBy("ward").agg(
        F.count_distinct("station_id").alias("charging_stations"),
        F.coalesce(F.sum("electric"), F.lit(0)).alias("ebike_trips"),
    )
    return agg.select(
        "ward",
        "charging_stations",
        "ebike_trips",
        ratio_half_up("ebike_trips", "charging_stations").cast("long").alias(
            "ebike_trips_per_station"
        ),
    )


def _station_electric(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Distinct stations with their trips and e-bike trips (0 for idle stations)."""
    counts = station_counts(trips)
    st = distinct_stations(stations)
    return st.join(counts, st.station_id == counts.start_station_id, "left").select(
        "station_id",
        "ward",
        "area_type",
        "has_charging",
        F.coalesce("trips", F.lit(0)).alias("trips"),
        F.coalesce("electric", F.lit(0)).alias("electric"),
    )


def charging_gap_by_ward(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Rank wards by e-bike departures per charging station; wards without chargers first.

    The rows come in the order of their rank.
    """
    per = _station_electric(trips, stations)
    wards = per.groupBy("ward").agg(
        F.sum("electric").alias("ebike_trips"),
        F.count_if(F.col("has_charging") == F.lit(True)).alias("charging_stations"),
    )
    wards = wards.withColumn(
        "ebike_trips_per_charger",
        F.when(F.col("charging_stations") > 0, F.col("ebike_trips") / F.col("charging_stations")),
    )
    order = [
        (F.col("charging_stations") > 0).asc(),
        F.when(F.col("charging_stations") == 0, F.col("ebike_trips")).desc_nulls_last(),
        F.col("ebike_trips_per_charger").desc_nulls_last(),
        F.col("ward").asc_nulls_last(),
    ]
    ranked = wards.withColumn("gap_rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.orderBy("gap_rank")


def charging_candidates(trips: DataFrame, stations: DataFrame, k: int = 10) -> DataFrame:
    """Stations without charging that have the most e-bike departures: where to add docks."""
    per = _station_electric(trips, stations).where(F.col("has_charging") == F.lit(False))
    best = top_k(per, [F.col("electric").desc(), F.col("station_id").asc()], k)
    return best.select("rank", "station_id", "ward", F.col("electric").alias("ebike_trips"))


def user_type_monthly_mix(trips: DataFrame) -> DataFrame:
    """Monthly bike-type mix of each rider segment, as counts and unrounded shares."""
    counts = (
        trips.where(F.col("trip_start_time").isNotNull())
        .groupBy(month_start().alias("month"), "user_type", "bike_type")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    seg = F.sum("trips").over(Window.partitionBy("month", "user_type"))
    return counts.withColumn("pct_of_user_type", pct("trips", seg))


def adoption_by_charging(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """E-bike share and charging coverage by area type and whether the ward has any charging."""
    per = _station_electric(trips, stations)
    wards = per.groupBy("ward").agg(
        F.max(F.coalesce(F.col("has_charging"), F.lit(False))).alias("ward_has_charging")
    )
    per = per.join(wards, per.ward.eqNullSafe(wards.ward)).drop(wards.ward)
    agg = per.groupBy("area_type", "ward_has_charging").agg(
        F.count(F.lit(1)).alias("stations"),
        F.count_if(F.col("has_charging") == F.lit(True)).alias("charging_stations"),
        F.sum("trips").alias("total_trips"),
        F.sum("electric").alias("ebike_trips"),
    )
    return agg.withColumn(
        "ebike_share_pct", ratio_half_up("ebike_trips", "total_trips", places=1, scale=100)
    )


def station_rank_in_ward(trips: DataFrame, stations: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` busiest departure stations of each ward and their share of the ward's trips."""
    per = _station_electric(trips, stations)
    totals = per.groupBy("ward").agg(F.sum("trips").alias("ward_trips"))
    per = per.join(totals, per.ward.eqNullSafe(totals.ward)).drop(totals.ward)
    best = top_k_per_group(
        per,
        ["ward"],
        [F.col("trips").desc(), F.col("station_id").asc()],
        k,
        split_by=F.col("station_id"),
    )
    return best.select(
        "ward",
        "rank",
        "station_id",
        "trips",
        pct("trips", "ward_trips").alias("share_of_ward_pct"),
    )


def charging_station_load(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Daily e-bike departure load at each charging station, idle stations included."""
    daily = (
        trips.where(is_type("electric") & F.col("trip_start_time").isNotNull())
        .groupBy("start_station_id", trip_date().alias("trip_date"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per = daily.groupBy("start_station_id").agg(
        F.sum("n").alias("ebike_trips"),
        F.count(F.lit(1)).alias("active_days"),
        F.min_by("trip_date", F.struct(-F.col("n"), F.col("trip_date"))).alias("peak_day"),
        F.max("n").alias("peak_trips"),
    )
    charging = (
        distinct_stations(stations)
        .where(F.col("has_charging") == F.lit(True))
        .select("station_id", "ward")
    )
    j = charging.join(per, charging.station_id == per.start_station_id, "left")
    return j.select(
        "station_id",
        "ward",
        F.coalesce("ebike_trips", F.lit(0)).alias("ebike_trips"),
        F.coalesce("active_days", F.lit(0)).alias("active_days"),
        safe_div(F.col("ebike_trips").cast("double"), F.col("active_days")).alias(
            "avg_per_active_day"
        ),
        "peak_day",
        F.coalesce("peak_trips", F.lit(0)).alias("peak_trips"),
    )


def approx_active_stations(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Distinct departure stations and matched trips per ward and month.

    Attaching a ward needs trips aggregated to ``(station, month)`` first; that aggregate
    already holds one row per active station, so the distinct count here comes out exact at no
    extra cost. The aggregate is bounded by stations x months, never by trips.
    """
    counts = station_counts(
        trips.where(F.col("trip_start_time").isNotNull()), [month_start().alias("month")]
    )
    pairs = paired(counts, distinct_stations(stations).select("station_id", "ward"))
    return pairs.groupBy("ward", "month").agg(
        F.sum("trips").alias("trips"),
        F.count(F.lit(1)).alias("active_stations"),
    )


def approx_top_stations(trips: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Departure stations holding at least ``min_share`` of all departures.

    Counting per station partially aggregates on the executors and its result is bounded by the
    number of stations, so the counts reported are exact; the share threshold compares each
    count with the total over all rows.
    """
    counts = trips.groupBy("start_station_id").agg(F.count(F.lit(1)).alias("est_trips"))
    total = counts.agg(F.sum("est_trips").alias("n"))
    return (
        counts.where(F.col("start_station_id").isNotNull())
        .crossJoin(total)
        .where(F.col("est_trips") >= F.col("n") * F.lit(min_share))
        .select("start_station_id", "est_trips")
    )
