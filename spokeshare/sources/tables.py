"""Declared schemas of the input tables and a typed Parquet reader.

Columns are always resolved by name and cast to the declared type, so a file with extra
columns or a different column order reads the same. Reading only the columns a plan uses is
left to Catalyst: every reader returns a plain projection over the scan, so unused columns are
pruned from the Parquet ``ReadSchema`` and filters reach ``PushedFilters``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TRIPS_SCHEMA = StructType(
    [
        StructField("trip_id", LongType()),
        StructField("trip_start_time", TimestampNTZType()),
        StructField("trip_end_time", TimestampNTZType()),
        StructField("trip_duration_min", DoubleType()),
        StructField("start_station_id", LongType()),
        StructField("bike_type", StringType()),
        StructField("user_type", StringType()),
        StructField("received_at", TimestampNTZType()),
    ]
)

STATIONS_SCHEMA = StructType(
    [
        StructField("station_id", LongType()),
        StructField("station_name", StringType()),
        StructField("ward", StringType()),
        StructField("area_type", StringType()),
        StructField("has_charging", BooleanType()),
    ]
)

MONEY = DecimalType(12, 2)

BIKE_TYPES_SCHEMA = StructType(
    [
        StructField("bike_type", StringType()),
        StructField("is_baseline", BooleanType()),
        StructField("fleet_size", LongType()),
        StructField("revenue_per_trip", MONEY),
        StructField("acquisition_cost", MONEY),
        StructField("annual_maint", MONEY),
        StructField("lifespan_years", IntegerType()),
        StructField("bikes_per_bundle", IntegerType()),
        StructField("docks_per_bundle", IntegerType()),
        StructField("dock_cost", MONEY),
        StructField("dock_lifespan_years", IntegerType()),
    ]
)

SCENARIOS_SCHEMA = StructType(
    [
        StructField("scenario_id", IntegerType()),
        StructField("scenario", StringType()),
        StructField("budget", DecimalType(16, 2)),
        StructField("notes", StringType()),
    ]
)

ALLOCATIONS_SCHEMA = StructType(
    [
        StructField("scenario_id", IntegerType()),
        StructField("bike_type", StringType()),
        StructField("budget_share", DecimalType(7, 6)),
    ]
)

SENSITIVITY_CASES_SCHEMA = StructType(
    [
        StructField("case_id", IntegerType()),
        StructField("bike_type", StringType()),
        StructField("parameter", StringType()),
        StructField("value", DecimalType(16, 4)),
    ]
)

ALERT_RULES_SCHEMA = StructType(
    [
        StructField("rule_id", IntegerType()),
        StructField("bike_type", StringType()),
        StructField("metric", StringType()),
        StructField("direction", StringType()),
        StructField("threshold", DoubleType()),
    ]
)

TRIP_ENDS_SCHEMA = StructType(
    [StructField("trip_id", LongType()), StructField("end_station_id", LongType())]
)

TRIP_BIKES_SCHEMA = StructType(
    [StructField("trip_id", LongType()), StructField("bike_id", LongType())]
)

STATION_DOCKS_SCHEMA = StructType(
    [StructField("station_id", LongType()), StructField("dock_count", IntegerType())]
)

WEATHER_SCHEMA = StructType(
    [
        StructField("obs_date", DateType()),
        StructField("mean_temp_c", DoubleType()),
        StructField("precip_mm", DoubleType()),
        StructField("max_wind_kmh", DoubleType()),
    ]
)

SCHEMAS: dict[str, StructType] = {
    "weather": WEATHER_SCHEMA,
    "trip_ends": TRIP_ENDS_SCHEMA,
    "trip_bikes": TRIP_BIKES_SCHEMA,
    "station_docks": STATION_DOCKS_SCHEMA,
    "trips": TRIPS_SCHEMA,
    "stations": STATIONS_SCHEMA,
    "bike_types": BIKE_TYPES_SCHEMA,
    "scenarios": SCENARIOS_SCHEMA,
    "allocations": ALLOCATIONS_SCHEMA,
    "sensitivity_cases": SENSITIVITY_CASES_SCHEMA,
    "alert_rules": ALERT_RULES_SCHEMA,
}


class MissingColumnError(ValueError):
    """Raised when an input lacks a column that its declared schema requires."""


def conform(df: DataFrame, schema: StructType, table: str = "input") -> DataFrame:
    """Select the declared columns by name, cast to their declared types, drop the rest.

    Casts to the type a column already has are removed by the optimizer, so conforming a
    Parquet scan costs nothing at run time.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnError(f"{table} is missing required column(s): {', '.join(missing)}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table inside a data folder (one Parquet file or folder per table)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named input table from Parquet, conformed to its declared schema."""
    return conform(spark.read.parquet(table_path(data_dir, name)), SCHEMAS[name], name)


class Tables:
    """The input tables of one data folder, read lazily and typed by name."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def trips(self) -> DataFrame:
        return self.read("trips")

    def stations(self) -> DataFrame:
        return self.read("stations")

    def bike_types(self) -> DataFrame:
        return self.read("bike_types")

    def scenarios(self) -> DataFrame:
        return self.read("scenarios")

    def allocations(self) -> DataFrame:
        return self.read("allocations")

    def sensitivity_cases(self) -> DataFrame:
        return self.read("sensitivity_cases")

    def alert_rules(self) -> DataFrame:
        return self.read("alert_rules")

    def trip_ends(self) -> DataFrame:
        return self.read("trip_ends")

    def trip_bikes(self) -> DataFrame:
        return self.read("trip_bikes")

    def station_docks(self) -> DataFrame:
        return self.read("station_docks")

    def weather(self) -> DataFrame:
        return self.read("weather")
