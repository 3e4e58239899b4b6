"""What makes riders take an e-bike: the effect of charging, apart from area, rider and weekend.

A plain comparison of stations with and without charging mixes these up, since charging docks stand
where e-bikes are popular anyway. A logistic regression on all four tells them apart. It depends on
the trips only through their number for each combination of factors, so they are counted first.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeshare.operators.regression import logistic_fit
from spokeshare.plans.quality import clean_trips

FACTORS = ("charging", "urban", "casual", "weekend")
#: Standard errors on either side of a coefficient that hold it with 95 % confidence.
CONFIDENCE = 1.96


def choice_counts(trips: DataFrame, stations: DataFrame, bike_types: DataFrame) -> DataFrame:
    """Trips, and those by e-bike, for each combination of the factors."""
    weekend = F.dayofweek("trip_start_time").isin(1, 7)
    rides = clean_trips(trips, stations, bike_types).where("bike_type in ('classic', 'electric') and user_type in ('Annual Member', 'Casual')")
    at_stations = rides.groupBy(F.col("start_station_id").alias("station_id"), (F.col("user_type") == "Casual").alias("casual"), weekend.alias("weekend")).agg(
        F.count("*").alias("trips"), F.count_if(F.col("bike_type") == "electric").alias("electric")
    )
    known = stations.where("has_charging is not null and area_type in ('urban', 'suburban')")
    places = known.select("station_id", F.col("has_charging").alias("charging"), (F.col("area_type") == "urban").alias("urban")).distinct()
    return at_stations.join(places, "station_id").groupBy(*FACTORS).agg(F.sum("trips").alias("trips"), F.sum("electric").alias("electric"))


def ebike_choice_drivers(trips: DataFrame, stations: DataFrame, bike_types: DataFrame) -> DataFrame:
    """Odds ratio of taking an e-bike for each factor, the others being equal, with its 95 % range.

    `trips` counts those with the factor. The ratios are NULL when the data cannot settle them: a
    factor that never varies or only together with others, or one that decides the choice alone.
    """
    rows = choice_counts(trips, stations, bike_types).collect()  # 16 combinations at most
    factors = np.array([[r[f] for f in FACTORS] for r in rows], float).reshape(-1, len(FACTORS))
    totals, hits = (np.array([r[c] for r in rows], float) for c in ("trips", "electric"))
    fit = logistic_fit(factors, hits, totals)
    out = []
    for k, factor in enumerate(FACTORS):
        ratios: list[float | None] = [None] * 3
        if fit:
            value, reach = fit.coefficients[k + 1], CONFIDENCE * fit.errors[k + 1]
            ratios = [math.exp(v) for v in (value, value - reach, value + reach)]
        out.append((factor, sum(r["trips"] for r in rows if r[factor]), *ratios))
    return trips.sparkSession.createDataFrame(out, "factor string, trips long, odds_ratio double, ci_low double, ci_high double")
