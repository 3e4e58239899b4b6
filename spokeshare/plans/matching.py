"""Does charging raise e-bike use? Charging stations against similarly busy ones without.

Within an area type, every station of the smaller kind gets a partner of the other, so that the
squared log ratios of their trips add up to the least possible. On a line, partners chosen that way
never cross: in order of trips, the n-th station's partner comes before that of the next. A pass
over both orders therefore finds the best pairing. It runs on one row per station.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeshare.plans.quality import clean_trips

PAIR = "charging_station_id long, control_station_id long, area_type string, charging_trips long, control_trips long, share_difference_pct double"


def nearest_partners(few: np.ndarray, many: np.ndarray) -> np.ndarray:
    """For each value of `few`, in order, the place of its partner in `many`; both ascend.

    The k-th of `few` can only have skipped up to len(many) - len(few) others, so `cost[s]` is the
    least cost so far with s or fewer skipped, and `reached` tells where s itself is the best choice.
    """
    spare = len(many) - len(few) + 1
    cost, reached = np.zeros(spare), np.zeros((len(few), spare), bool)
    for k, value in enumerate(few):
        taken = cost + (value - many[k : k + spare]) ** 2
        cost = np.minimum.accumulate(taken)
        reached[k] = taken == cost
    partner, skipped = np.empty(len(few), int), spare - 1
    for k in reversed(range(len(few))):
        skipped = int(np.flatnonzero(reached[k, : skipped + 1])[-1])
        partner[k] = k + skipped
    return partner


def _pairs(area: pd.DataFrame) -> pd.DataFrame:
    area = area.sort_values(["trips", "station_id"])
    charging, control = area[area["charging"]], area[~area["charging"]]
    few, many = sorted((charging, control), key=len)
    many = many.iloc[nearest_partners(np.log(few["trips"].to_numpy(float)), np.log(many["trips"].to_numpy(float)))]
    a, b = (few, many) if few is charging else (many, few)
    share = [100.0 * s["electric"].to_numpy() / s["trips"].to_numpy() for s in (a, b)]
    return pd.DataFrame({
        "charging_station_id": a["station_id"].to_numpy(), "control_station_id": b["station_id"].to_numpy(), "area_type": a["area_type"].to_numpy(),
        "charging_trips": a["trips"].to_numpy(), "control_trips": b["trips"].to_numpy(), "share_difference_pct": share[0] - share[1],
    })


def matched_charging_effect(trips: DataFrame, stations: DataFrame, bike_types: DataFrame) -> DataFrame:
    """One row per pair of a charging station and one without: their trips and difference in e-bike share."""
    rides = clean_trips(trips, stations, bike_types).where("bike_type in ('classic', 'electric')")
    used = rides.groupBy(F.col("start_station_id").alias("station_id")).agg(F.count("*").alias("trips"), F.count_if(F.col("bike_type") == "electric").alias("electric"))
    known = stations.where("has_charging is not null and area_type in ('urban', 'suburban')").select("station_id", "area_type", F.col("has_charging").alias("charging")).distinct()
    return known.join(used, "station_id").groupBy("area_type").applyInPandas(_pairs, PAIR)
