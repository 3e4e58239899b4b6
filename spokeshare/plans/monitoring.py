"""Dates on which a bike type's daily use left its earlier level.

The first 28 dates set a level. From then on, two running sums add up how far each date lies above
or below it, beyond half a standard deviation; chance cancels out, a lasting shift does not. When a
sum passes five standard deviations, that date is a change, and the next 28 dates set a new level.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeshare.functions.calendar import trip_date
from spokeshare.functions.rounding import safe_div
from spokeshare.functions.text import normalize_bike_type
from spokeshare.plans.quality import dedupe_trips
from spokeshare.session import staged

LEVEL_DATES = 28
#: In standard deviations: what a date may differ without counting, and the sum that is a change.
SLACK, LIMIT = 0.5, 5.0


def change_points(series: np.ndarray) -> list[tuple[int, str, float, float | None]]:
    """Position, direction, level before and level after of each change, in order."""
    found, start = [], 0
    while start + LEVEL_DATES < len(series):
        level = series[start : start + LEVEL_DATES]
        mean, deviation = level.mean(), level.std(ddof=1)
        up = down = 0.0
        for at in range(start + LEVEL_DATES, len(series)):
            up = max(0.0, up + series[at] - mean - SLACK * deviation)
            down = max(0.0, down + mean - series[at] - SLACK * deviation)
            if max(up, down) > LIMIT * deviation:
                after = series[at + 1 : at + 1 + LEVEL_DATES]
                found.append((at, "up" if up > LIMIT * deviation else "down", float(mean), float(after.mean()) if len(after) else None))
                start = at + 1
                break
        else:
            break
    return found


def _changes(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("day")
    rows = [(days["bike_type"].iloc[0], days["day"].iloc[at], *change) for at, *change in change_points(days["n"].to_numpy(float))]
    return pd.DataFrame(rows, columns=["bike_type", "change_date", "direction", "before", "after"])


def utilization_change_points(trips: DataFrame, bike_types: DataFrame) -> DataFrame:
    """One row per change of a type's daily trips: date, direction, rate per bike before and after.

    `rate_after` is the mean of up to 28 dates after the change, NULL when it came on the last one.
    Dates without trips count as 0. The search per type reads one row per calendar date.
    """
    started = dedupe_trips(trips).where("trip_start_time is not null")
    daily = staged(started.groupBy(normalize_bike_type("bike_type").alias("type"), trip_date().alias("day")).agg(F.count("*").alias("n")), "daily-trips")
    days = daily.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null").select(F.explode(F.sequence("first", "last")).alias("day"))
    listed = bike_types.select("bike_type", "fleet_size", normalize_bike_type("bike_type").alias("type"))
    series = listed.join(days).join(daily, ["type", "day"], "left").select("bike_type", "day", F.coalesce("n", F.lit(0)).alias("n"))
    changes = series.groupBy("bike_type").applyInPandas(_changes, "bike_type string, change_date date, direction string, before double, after double")
    return changes.join(listed, "bike_type").select(
        "bike_type", "change_date", "direction", safe_div("before", "fleet_size").alias("rate_before"), safe_div("after", "fleet_size").alias("rate_after")
    )
