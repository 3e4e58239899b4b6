"""Small input tables built by the tests themselves."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeshare.sources.tables import (
    ALLOCATIONS_SCHEMA,
    BIKE_TYPES_SCHEMA,
    SCENARIOS_SCHEMA,
    STATIONS_SCHEMA,
    TRIPS_SCHEMA,
)


def bike_types(spark: SparkSession, classic_fleet: int = 936, electric_fleet: int = 264) -> DataFrame:
    rows = [
        ("classic", True, classic_fleet, D("1.80"), D("1200"), D("280"), 5, 1, 0, D("0"), 10),
        ("electric", False, electric_fleet, D("3.50"), D("3800"), D("650"), 5, 3, 1, D("8500"), 10),
    ]
    return spark.createDataFrame(rows, BIKE_TYPES_SCHEMA)


def scenarios(spark: SparkSession, rows=None) -> DataFrame:
    rows = rows or [
        (1, "A", D("5000000.00"), "all classic"),
        (2, "B", D("5000000.00"), "all electric"),
        (3, "C", D("5000000.00"), "hybrid"),
    ]
    return spark.createDataFrame(rows, SCENARIOS_SCHEMA)


def allocations(spark: SparkSession, rows=None) -> DataFrame:
    rows = rows or [
        (1, "classic", D("1.000000")),
        (2, "electric", D("1.000000")),
        (3, "classic", D("0.400000")),
        (3, "electric", D("0.600000")),
    ]
    return spark.createDataFrame(rows, ALLOCATIONS_SCHEMA)


def trips(spark: SparkSession, rows) -> DataFrame:
    """Trips from tuples of (start, duration, station, bike_type, user_type[, trip_id, received])."""
    out = []
    base = dt.datetime(2025, 12, 31)
    for i, r in enumerate(rows):
        start, dur, station, bike, user = r[:5]
        trip_id = r[5] if len(r) > 5 else i
        received = r[6] if len(r) > 6 else base
        end = start + dt.timedelta(minutes=dur) if (start is not None and dur is not None) else None
        out.append((trip_id, start, end, dur, station, bike, user, received))
    return spark.createDataFrame(out, TRIPS_SCHEMA)


def stations(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, STATIONS_SCHEMA)


# Per-ward classic and electric trip counts of a 25-ward city whose totals and shares are the
# published results of the original case study (classic 286,397, electric 148,735 trips).
WARD_COUNTS = [
    (34766, 21041), (34912, 20786), (35932, 20395), (36450, 19663), (36307, 19420),
    (37170, 18645), (2568, 1097), (39303, 16395), (2599, 1083), (1292, 526),
    (1248, 508), (1306, 530), (1257, 505), (1312, 528), (2610, 1031),
    (2682, 1051), (1335, 523), (2646, 1033), (1336, 519), (1305, 506),
    (1324, 503), (1362, 498), (1274, 465), (1368, 499), (2733, 985),
]
# Members among each type's trips; the rest are casual riders.
MEMBERS = {"classic": 206577, "electric": 107118}
# Durations by i % 100: positions 0-59, 60-84 and 85-99.
DURATIONS = {"classic": (13.0, 13.4, 27.0), "electric": (18.0, 16.4, 34.0)}


def parity_trips(spark: SparkSession) -> DataFrame:
    """A generated trip table with the same published statistics as the original case study.

    Per type, trips are numbered ``i``; starts cycle over 182 days from 1 June 12:00; each ward
    has one station and a consecutive run of ``i``.
    """
    parts = []
    for t_idx, bike in enumerate(("classic", "electric")):
        counts = [w[t_idx] for w in WARD_COUNTS]
        n = sum(counts)
        bounds = []
        acc = 0
        for c in counts:
            acc += c
            bounds.append(acc)
        station = F.lit(len(bounds))
        for w in reversed(range(len(bounds))):
            station = F.when(F.col("id") < bounds[w], F.lit(w + 1)).otherwise(station)
        d0, d1, d2 = DURATIONS[bike]
        r = F.col("id") % 100
        parts.append(
            spark.range(n).select(
                (F.col("id") + t_idx * 1_000_000).alias("trip_id"),
                (
                    F.lit(dt.datetime(2025, 6, 1, 12, 0)).cast("timestamp_ntz")
                    + F.make_dt_interval(F.col("id") % 182)
                ).alias("trip_start_time"),
                F.lit(None).cast("timestamp_ntz").alias("trip_end_time"),
                F.when(r < 60, d0).when(r < 85, d1).otherwise(d2).alias("trip_duration_min"),
                station.cast("long").alias("start_station_id"),
                F.lit(bike).alias("bike_type"),
                F.when(F.col("id") < MEMBERS[bike], "Annual Member").otherwise("Casual").alias(
                    "user_type"
                ),
                F.lit(dt.datetime(2026, 1, 1)).cast("timestamp_ntz").alias("received_at"),
            )
        )
    return parts[0].unionByName(parts[1])


def parity_stations(spark: SparkSession) -> DataFrame:
    rows = [(w + 1, f"Station {w + 1}", f"Ward {w + 1:02d}", "urban", True) for w in range(25)]
    return spark.createDataFrame(rows, STATIONS_SCHEMA)
