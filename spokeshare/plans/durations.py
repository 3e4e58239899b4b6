"""Trip-duration statistics per bike type and rider segment.

Exact percentiles go through :func:`spokeshare.operators.percentiles.exact_percentiles`, which
keeps per-task memory bounded however large one bike type's group is. The approximate variant
uses Spark's Greenwald-Khanna ``percentile_approx`` in a single partial-aggregating pass.

For percentiles of any range of dates, each day's durations are kept as a small KLL sketch per bike
type. Sketches of several days merge into one, so a range never needs the trips again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokeshare.functions.calendar import trip_date
from spokeshare.functions.rounding import pct, round_half_even, round_half_up
from spokeshare.functions.text import normalize_bike_type
from spokeshare.operators.percentiles import exact_percentiles
from spokeshare.plans.quality import dedupe_trips

#: Size of a duration sketch: ranks are off by about 0.3 % of the trips, and small days are exact.
SKETCH_SIZE = 1024


def duration_distribution(trips: DataFrame) -> DataFrame:
    """Trip count, mean and exact 50th, 90th, 95th percentile duration per bike type."""
    return exact_percentiles(
        trips,
        ["bike_type"],
        "trip_duration_min",
        [0.5, 0.9, 0.95],
        ["median_duration", "p90_duration", "p95_duration"],
        rows_col="trips",
        mean_col="mean",
    ).select(
        "bike_type",
        "trips",
        round_half_up("mean", 1).alias("avg_duration_min"),
        "median_duration",
        "p90_duration",
        "p95_duration",
    )


def trip_characteristics(trips: DataFrame) -> DataFrame:
    """Median, 90th percentile and mean duration per (non-null) bike type, to one decimal."""
    stats = exact_percentiles(
        trips.where(F.col("bike_type").isNotNull()),
        ["bike_type"],
        "trip_duration_min",
        [0.5, 0.9],
        ["median", "p90"],
        mean_col="mean",
    )
    return stats.select(
        "bike_type",
        round_half_even("median", 1).alias("median_duration_min"),
        round_half_even("p90", 1).alias("p90_duration_min"),
        round_half_even("mean", 1).alias("mean_duration_min"),
    )


def duration_by_user_type(trips: DataFrame) -> DataFrame:
    """Exact duration mean, median and 90th percentile per rider segment and bike type."""
    return exact_percentiles(
        trips,
        ["user_type", "bike_type"],
        "trip_duration_min",
        [0.5, 0.9],
        ["median_duration", "p90_duration"],
        rows_col="trips",
        mean_col="mean_duration",
    ).select("user_type", "bike_type", "trips", "mean_duration", "median_duration", "p90_duration")


def approx_duration_percentiles(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th, 95th percentile duration per bike type, in one bounded pass.

    Each returned value is an actual duration whose rank is within ``n / accuracy`` of the exact
    rank; memory per group is ``O(accuracy)``.
    """
    q = F.percentile_approx("trip_duration_min", [0.5, 0.9, 0.95], accuracy)
    return trips.groupBy("bike_type").agg(
        F.count(F.lit(1)).alias("trips"), q.alias("q")
    ).select(
        "bike_type",
        "trips",
        F.col("q")[0].alias("p50_duration"),
        F.col("q")[1].alias("p90_duration"),
        F.col("q")[2].alias("p95_duration"),
    )


# Upper bounds (minutes, exclusive) of the duration bands; the last band is open-ended.
DURATION_BANDS = (10, 20, 30, 60)


def duration_bands(trips: DataFrame, bounds=DURATION_BANDS) -> DataFrame:
    """Trips per bike type and duration band, and the band's share of the type's timed trips.

    Bands are labelled by their lower and upper bound in minutes (``0-10``, ..., ``60+``);
    negative durations form a ``negative`` band and missing ones are not counted. Shows whether
    e-bikes carry a different mix of short and long trips than classic bikes.
    """
    d = F.col("trip_duration_min")
    band = F.when(d < 0, F.lit("negative"))
    lower = 0
    for upper in bounds:
        band = band.when(d < upper, F.lit(f"{lower}-{upper}"))
        lower = upper
    band = band.otherwise(F.lit(f"{lower}+"))
    counts = (
        trips.where(d.isNotNull())
        .groupBy("bike_type", band.alias("band"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    type_trips = F.sum("trips").over(Window.partitionBy("bike_type"))
    return counts.select("bike_type", "band", "trips", pct("trips", type_trips).alias("share_pct"))


def daily_duration_sketches(trips: DataFrame) -> DataFrame:
    """One summary per start date and bike type: day, bike_type, trips, sketch."""
    timed = dedupe_trips(trips).where("trip_start_time is not null and trip_duration_min is not null")
    return timed.groupBy(trip_date().alias("day"), normalize_bike_type("bike_type").alias("bike_type")).agg(
        F.count("*").alias("trips"), F.kll_sketch_agg_double("trip_duration_min", SKETCH_SIZE).alias("sketch")
    )


def durations_in_ranges(sketches: DataFrame, ranges: DataFrame) -> DataFrame:
    """Trips and percentiles of duration per bike type within date ranges, from the summaries alone.

    `ranges` holds from_date and to_date, both included; they may overlap. A type without trips in a
    range has no row.
    """
    days = ranges.distinct().select("from_date", "to_date", F.explode(F.sequence("from_date", "to_date")).alias("day"))
    merged = days.join(sketches, "day").groupBy("from_date", "to_date", "bike_type").agg(
        F.sum("trips").alias("trips"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch")
    )
    ranks = {"p50_duration": 0.5, "p90_duration": 0.9, "p95_duration": 0.95}
    return merged.select(
        "from_date", "to_date", "bike_type", "trips", *(F.kll_sketch_get_quantile_double("sketch", F.lit(p)).alias(name) for name, p in ranks.items())
    )


def trailing_ranges(sketches: DataFrame, days: int = 28) -> DataFrame:
    """The range of `days` dates that ends on each date from the first to the last summary."""
    period = sketches.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    ends = period.select(F.explode(F.sequence("first", "last")).alias("to_date"))
    return ends.select(F.date_sub("to_date", days - 1).alias("from_date"), "to_date")
