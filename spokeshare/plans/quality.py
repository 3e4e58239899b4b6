"""Data quality for the trip feed, the station register and the assumption tables.

The raw feed re-sends records (exact repeats and later corrections), arrives late, carries
nulls, text variants and unknown stations. These jobs resolve versions, give every record a
reject reason or none, build the analysis-ready table, and report what was wrong. All checks
are column expressions plus at most one join against a table bounded by the register (station
ids, bike types), so they run in one pass over the feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokeshare.functions.calendar import hours_between, month_start
from spokeshare.functions.rounding import pct
from spokeshare.functions.text import normalize_bike_type, normalize_user_type
from spokeshare.operators.dedupe import latest_per_key
from spokeshare.operators.joins import salted_left_lookup
from spokeshare.sources.tables import TRIPS_SCHEMA

TRIP_COLUMNS = [f.name for f in TRIPS_SCHEMA.fields]

# Validation rules for one trip record, in the order they are checked.
REJECT_REASONS = (
    "missing_start_time",
    "missing_duration",
    "negative_duration",
    "unknown_bike_type",
    "missing_station",
    "unknown_station",
)


def dedupe_trips(trips: DataFrame) -> DataFrame:
    """The latest version (greatest ``received_at``) of every trip id."""
    return latest_per_key(trips, ["trip_id"], "received_at")


def with_reject_reason(trips: DataFrame, stations: DataFrame, bike_types: DataFrame) -> DataFrame:
    """Every trip row with ``reject_reason`` (first failing rule, else NULL); values unchanged.

    The bike type is checked after trimming and lower-casing. Station ids are checked against
    the register's distinct ids; a NULL id never matches. This is the one join on raw trips, and
    one departure station may hold a large share of them, so the station lookup is salted.
    """
    known_types = bike_types.select(F.col("bike_type").alias("__known_type")).distinct()
    known_stations = stations.select(F.col("station_id").alias("__known_station")).distinct()
    typed = trips.withColumn("__type_key", normalize_bike_type("bike_type")).join(
        known_types, F.col("__type_key") == F.col("__known_type"), "left"
    )
    j = salted_left_lookup(
        typed,
        known_stations,
        F.col("start_station_id"),
        "__known_station",
        salt_from=["trip_id", "received_at"],
    )
    reason = (
        F.when(F.col("trip_start_time").isNull(), F.lit(REJECT_REASONS[0]))
        .when(F.col("trip_duration_min").isNull(), F.lit(REJECT_REASONS[1]))
        .when(F.col("trip_duration_min") < 0, F.lit(REJECT_REASONS[2]))
        .when(F.col("__known_type").isNull(), F.lit(REJECT_REASONS[3]))
        .when(F.col("start_station_id").isNull(), F.lit(REJECT_REASONS[4]))
        .when(F.col("__known_station").isNull(), F.lit(REJECT_REASONS[5]))
    )
    return j.withColumn("reject_reason", reason).drop("__type_key", "__known_type", "__known_station")


def validate_trips(trips: DataFrame, stations: DataFrame, bike_types: DataFrame) -> DataFrame:
    """One row per raw trip record: its id, arrival time, validity and reject reason."""
    return validity(with_reject_reason(trips, stations, bike_types))


def validity(checked: DataFrame) -> DataFrame:
    """The id, arrival time, validity and reject reason of checked records."""
    return checked.select(
        "trip_id",
        "received_at",
        F.col("reject_reason").isNull().alias("is_valid"),
        "reject_reason",
    )


def reject_counts(checked: DataFrame) -> DataFrame:
    """Rejected records per reason."""
    return (
        checked.where(F.col("reject_reason").isNotNull())
        .groupBy("reject_reason")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def normalize_trips(trips: DataFrame) -> DataFrame:
    """Trips with bike type lower-cased and trimmed, rider segment in canonical spelling."""
    return trips.withColumn("bike_type", normalize_bike_type("bike_type")).withColumn(
        "user_type", normalize_user_type("user_type")
    )


def checked_clean_trips(trips: DataFrame, stations: DataFrame, bike_types: DataFrame) -> DataFrame:
    """Latest, normalized trip versions with their reject reason (NULL for kept trips)."""
    return with_reject_reason(normalize_trips(dedupe_trips(trips)), stations, bike_types)


def clean_trips(trips: DataFrame, stations: DataFrame, bike_types: DataFrame) -> DataFrame:
    """The analysis-ready trip table: latest version per trip, normalized, valid only."""
    checked = checked_clean_trips(trips, stations, bike_types)
    return checked.where(F.col("reject_reason").isNull()).select(*TRIP_COLUMNS)


def write_checked_trips(checked: DataFrame, out_dir: str) -> None:
    """Write the clean and the quarantine table in one pass over the checked records.

    They are the ``outcome=clean`` and ``outcome=quarantine`` parts of ``out_dir``; quarantined
    records keep their reason. An earlier run's tables are replaced.
    """
    outcome = F.when(F.col("reject_reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    rows = checked.select(*TRIP_COLUMNS, "reject_reason", outcome.alias("outcome"))
    rows.write.mode("overwrite").partitionBy("outcome").parquet(out_dir)


def read_checked_trips(spark: SparkSession, out_dir: str) -> DataFrame:
    """Both tables that :func:`write_checked_trips` wrote, with ``outcome`` and ``reject_reason``."""
    schema = T.StructType([*TRIPS_SCHEMA, T.StructField("reject_reason", T.StringType()), T.StructField("outcome", T.StringType())])
    return spark.read.schema(schema).parquet(out_dir)


def unmatched_trips_report(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Departure station ids the register does not know (NULL ids as one row), with volume."""
    per = trips.groupBy("start_station_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.min("trip_start_time").alias("first_start"),
        F.max("trip_start_time").alias("last_start"),
    )
    known = stations.select("station_id").distinct()
    return per.join(known, per.start_station_id == known.station_id, "left_anti")


def late_arrival_report(trips: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Per month of trip start: records, late records, their share and the largest delay."""
    ref = F.greatest(F.col("trip_start_time"), F.col("trip_end_time"))
    limit = ref + F.make_dt_interval(F.lit(0), F.lit(late_after_hours))
    rows = trips.where(F.col("trip_start_time").isNotNull()).select(
        month_start().alias("month"),
        (F.col("received_at") > limit).alias("late"),
        hours_between(ref, F.col("received_at")).alias("delay_hours"),
    )
    agg = rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("late").alias("late_records"),
        F.max("delay_hours").alias("max_delay_hours"),
    )
    return agg.select(
        "month",
        "records",
        "late_records",
        pct("late_records", "records").alias("late_pct"),
        "max_delay_hours",
    )


def _duplicates(df: DataFrame, table: str, key: str) -> DataFrame:
    whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    agg = whole.agg(
        F.sum("copies").alias("records"),
        F.count(F.lit(1)).alias("distinct_records"),
        F.count_distinct(key).alias("distinct_keys"),
    )
    return agg.select(
        F.lit(table).alias("table_name"),
        F.coalesce("records", F.lit(0)).cast("long").alias("records"),
        "distinct_records",
        "distinct_keys",
    )


def duplicate_records_report(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Exact re-deliveries and superseded versions in the trip feed and the station register."""
    both = _duplicates(trips, "trips", "trip_id").unionByName(
        _duplicates(stations, "stations", "station_id")
    )
    return both.select(
        "table_name",
        "records",
        "distinct_records",
        (F.col("records") - F.col("distinct_records")).alias("exact_repeats"),
        "distinct_keys",
        (F.col("distinct_records") - F.col("distinct_keys")).alias("superseded"),
    )


def _problem(table: str, item: Column, problem: str) -> list[Column]:
    return [F.lit(table).alias("table_name"), item.alias("item"), F.lit(problem).alias("problem")]


def validate_assumptions(
    bike_types: DataFrame, scenarios: DataFrame, allocations: DataFrame
) -> DataFrame:
    """Every inconsistency in the assumption and scenario tables, one row per problem."""
    baseline = bike_types.agg(F.count_if(F.col("is_baseline") == F.lit(True)).alias("n")).where(
        F.col("n") != 1
    ).select(*_problem("bike_types", F.lit("*"), "baseline_count"))
    zero_fleet = bike_types.where(F.col("fleet_size") <= 0).select(
        *_problem("bike_types", F.col("bike_type"), "zero_fleet")
    )
    sid = F.col("scenario_id").cast("string")
    no_budget = scenarios.where(F.col("budget").isNull()).select(
        *_problem("scenarios", sid, "no_budget")
    )
    alloc_ids = allocations.select("scenario_id").distinct()
    no_alloc = scenarios.join(alloc_ids, "scenario_id", "left_anti").select(
        *_problem("scenarios", sid, "no_allocations")
    )
    shares = allocations.groupBy("scenario_id").agg(F.sum("budget_share").alias("s"))
    over = (
        scenarios.join(shares, "scenario_id")
        .where(F.col("s") > 1)
        .select(*_problem("scenarios", sid, "over_allocated"))
    )
    line = F.concat(sid, F.lit(":"), F.col("bike_type"))
    unknown_type = allocations.join(
        bike_types.select("bike_type"), "bike_type", "left_anti"
    ).select(*_problem("allocations", line, "unknown_bike_type"))
    unknown_scenario = allocations.join(
        scenarios.select("scenario_id"), "scenario_id", "left_anti"
    ).select(*_problem("allocations", line, "unknown_scenario"))
    return (
        baseline.unionByName(zero_fleet)
        .unionByName(no_budget)
        .unionByName(no_alloc)
        .unionByName(over)
        .unionByName(unknown_type)
        .unionByName(unknown_scenario)
        .distinct()
    )


class AssumptionError(ValueError):
    """Raised when the assumption tables cannot support economics (no single baseline type)."""


def require_single_baseline(bike_types: DataFrame) -> None:
    """Stop before economics when the bike-type table has not exactly one baseline type."""
    n = bike_types.where(F.col("is_baseline") == F.lit(True)).count()
    if n != 1:
        raise AssumptionError(f"bike_types must hold exactly one baseline type, found {n}")


# Default share of the total fleet for each non-baseline bike type.
DEFAULT_FLEET_SHARES = {"electric": 0.22, "cargo": 0.01}


def fleet_split(
    bike_types: DataFrame, total: int | None = None, shares: dict[str, float] | None = None
) -> DataFrame:
    """Split a total fleet into per-type sizes; the baseline type takes the remainder."""
    spark = bike_types.sparkSession
    shares = DEFAULT_FLEET_SHARES if shares is None else shares
    share_rows = spark.createDataFrame(
        [(k, str(v)) for k, v in shares.items()], "bike_type string, share string"
    ).select("bike_type", F.col("share").cast("decimal(20,10)").alias("share"))
    t = (
        bike_types.agg(F.sum("fleet_size").alias("t"))
        if total is None
        else spark.range(1).select(F.lit(int(total)).cast("long").alias("t"))
    )
    j = bike_types.select("bike_type", "is_baseline").crossJoin(t).join(share_rows, "bike_type", "left")
    other = F.when(
        ~F.coalesce(F.col("is_baseline"), F.lit(False)),
        F.coalesce(F.floor(F.col("t").cast("decimal(20,0)") * F.col("share")), F.lit(0)),
    ).cast("long")
    j = j.withColumn("other_fleet", other)
    others_sum = F.sum("other_fleet").over(Window.partitionBy())
    j = j.withColumn(
        "fleet_size",
        F.when(F.coalesce(F.col("is_baseline"), F.lit(False)), F.col("t") - others_sum).otherwise(
            F.col("other_fleet")
        ),
    )
    return j.select(
        "bike_type",
        F.col("fleet_size").cast("long").alias("fleet_size"),
        (F.col("fleet_size") / F.col("t")).alias("fleet_share"),
    )
