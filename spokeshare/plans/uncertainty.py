"""How far scenario profits could differ by chance of the observed days.

A year is extrapolated from a limited number of dates. Resampling those dates with replacement
shows how much the profits depend on which ones were seen. A draw is a weight for each date, so it
only needs the daily trips per bike type, and all scenarios share it. Draws come from hashes of
their numbers: a rerun, or a task that runs again, makes the same ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokeshare.functions.calendar import trip_date
from spokeshare.functions.rounding import safe_div
from spokeshare.plans.scenarios import funded_plan, value_lines
from spokeshare.session import staged

DRAWS = 10_000
#: Profits that differ by a smaller share are equal: sums in another order may differ that much.
SAME = 1e-9


def drawn_trips(trips: DataFrame, draws: int = DRAWS) -> DataFrame:
    """draw, bike_type, daily_trips: the mean over as many dates as there are, drawn with replacement."""
    started = trips.where("trip_start_time is not null")
    daily = staged(started.groupBy(trip_date().alias("day"), "bike_type").agg(F.count("*").alias("n")), "daily-trips")
    dates = daily.select("day").distinct().select("day", (F.row_number().over(Window.orderBy("day")) - 1).alias("number"))
    size = dates.agg(F.count("*").alias("dates")).where("dates > 0")
    picks = daily.sparkSession.range(draws).withColumnRenamed("id", "draw").join(size).select("draw", "dates", F.explode(F.sequence(F.lit(1).cast("long"), "dates")).alias("pick"))
    drawn = picks.withColumn("number", F.pmod(F.xxhash64("draw", "pick"), F.col("dates")).cast("int")).join(dates, "number")
    return drawn.join(daily, "day").groupBy("draw", "bike_type").agg((F.sum("n") / F.max("dates")).alias("daily_trips"))


def scenario_profit_uncertainty(trips: DataFrame, bike_types: DataFrame, scenarios: DataFrame, allocations: DataFrame, draws: int = DRAWS) -> DataFrame:
    """5th, 50th and 95th percentile of each funded scenario's first-year profit, and how often it wins.

    A scenario wins a draw when no other of equal budget has a higher profit; equal ones both win. A
    scenario that buys nothing has a profit of 0.
    """
    # Revenue grows in proportion to trips per bike and day, so one trip's worth is enough.
    lines = value_lines(funded_plan(scenarios, allocations), bike_types.withColumn("u", F.lit(1.0)))
    earning = lines.join(bike_types.select("bike_type", "fleet_size"), "bike_type").select("scenario_id", "bike_type", safe_div("revenue", "fleet_size").alias("per_trip"))
    earned = drawn_trips(trips, draws).join(earning, "bike_type").groupBy("draw", "scenario_id").agg(F.sum(F.col("daily_trips") * F.col("per_trip")).alias("revenue"))
    costs = lines.groupBy("scenario_id").agg(F.sum("cost").alias("cost"))
    funded = scenarios.where("budget is not null").select("scenario_id", "budget").join(costs, "scenario_id", "left")
    every = trips.sparkSession.range(draws).withColumnRenamed("id", "draw").join(funded)
    profit = F.coalesce("revenue", F.lit(0.0)) - F.coalesce("cost", F.lit(0.0))
    valued = every.join(earned, ["draw", "scenario_id"], "left").select("draw", "scenario_id", "budget", profit.alias("profit"))
    best = F.max("profit").over(Window.partitionBy("draw", "budget"))
    won = valued.withColumn("won", F.col("profit") >= best - SAME * F.abs(best))
    found = won.groupBy("scenario_id").agg(F.percentile("profit", F.array(F.lit(0.05), F.lit(0.5), F.lit(0.95))).alias("p"), F.avg(F.col("won").cast("double")).alias("win_probability"))
    return found.select("scenario_id", *(F.col("p")[k].alias(f"profit_p{name}") for k, name in enumerate(("05", "50", "95"))), "win_probability")
