"""Revenue and per-bike economics.

Per-bike economics annualize a type's utilization over a 365-day year and set it against
straight-line costs: maintenance, the bike's price over its lifespan, and a share of a charging
dock's price over the dock's lifespan split across the bikes bought with it. All of it is
column arithmetic on the few rows of the bike-type table joined to rates aggregated from trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeshare.functions.calendar import month_start, trip_date
from spokeshare.functions.rounding import pct, ratio_half_up, round_half_even, round_half_up, safe_div
from spokeshare.plans.utilization import type_rates

DAYS_PER_YEAR = 365


def _d(name: str) -> Column:
    return F.col(name).cast("double")


def annual_cost_per_bike() -> Column:
    """Maintenance + price / lifespan + dock price / dock lifespan / bikes per bundle."""
    return (
        _d("annual_maint")
        + safe_div(_d("acquisition_cost"), _d("lifespan_years"))
        + safe_div(safe_div(_d("dock_cost"), _d("dock_lifespan_years")), _d("bikes_per_bundle"))
    )


def with_economics(rates: DataFrame, rate_col: str = "u") -> DataFrame:
    """Add unrounded per-bike economics to rows holding bike_types columns and a daily rate."""
    return (
        rates.withColumn("trips_per_year", F.col(rate_col) * F.lit(float(DAYS_PER_YEAR)))
        .withColumn("annual_revenue", F.col("trips_per_year") * _d("revenue_per_trip"))
        .withColumn("amortized_acq", safe_div(_d("acquisition_cost"), _d("lifespan_years")))
        .withColumn(
            "infrastructure_share",
            safe_div(safe_div(_d("dock_cost"), _d("dock_lifespan_years")), _d("bikes_per_bundle")),
        )
        .withColumn(
            "annual_total_cost",
            _d("annual_maint") + F.col("amortized_acq") + F.col("infrastructure_share"),
        )
        .withColumn("annual_profit", F.col("annual_revenue") - F.col("annual_total_cost"))
        .withColumn(
            "roi_pct", safe_div(F.col("annual_profit") * 100.0, F.col("annual_total_cost"))
        )
    )


def unit_economics_unrounded(trips: DataFrame, bike_types: DataFrame) -> DataFrame:
    return with_economics(type_rates(trips, bike_types, "elapsed"))


def unit_economics(trips: DataFrame, bike_types: DataFrame) -> DataFrame:
    """Annualized trips, revenue, cost, profit and return per bike, whole numbers (ties even)."""
    e = unit_economics_unrounded(trips, bike_types)

    def r(c: str) -> Column:
        return round_half_even(c, 0).alias(c)

    return e.select(
        "bike_type",
        r("trips_per_year"),
        _d("revenue_per_trip").alias("revenue_per_trip"),
        r("annual_revenue"),
        _d("acquisition_cost").alias("acquisition_cost"),
        _d("annual_maint").alias("annual_maint"),
        r("amortized_acq"),
        r("infrastructure_share"),
        r("annual_total_cost"),
        r("annual_profit"),
        r("roi_pct"),
    )


TYPE_METRICS = (
    "trips_per_bike_per_day",
    "trips_per_year",
    "annual_revenue",
    "annual_total_cost",
    "annual_profit",
    "roi_pct",
)


def type_comparison(trips: DataFrame, bike_types: DataFrame) -> DataFrame:
    """Each per-bike metric of every type as a multiple of the baseline type's."""
    e = unit_economics_unrounded(trips, bike_types).withColumn("trips_per_bike_per_day", F.col("u"))
    long = e.select(
        "bike_type",
        "is_baseline",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                    for m in TYPE_METRICS
                ]
            )
        ).alias("m"),
    ).select("bike_type", "is_baseline", "m.metric", "m.value")
    base = long.where(F.col("is_baseline")).select(
        "metric", F.col("value").alias("baseline_value")
    )
    return long.join(base, "metric", "left").select(
        "bike_type",
        "metric",
        "value",
        "baseline_value",
        F.when(
            F.col("metric") != "roi_pct",
            round_half_even(safe_div(F.col("value"), F.col("baseline_value")), 2),
        ).alias("ratio"),
    )


def payback_by_bike_type(trips: DataFrame, bike_types: DataFrame) -> DataFrame:
    """Capital per bike including its dock share, and the years one bike takes to repay it."""
    e = unit_economics_unrounded(trips, bike_types)
    capital = _d("acquisition_cost") + safe_div(
        _d("dock_cost") * _d("docks_per_bundle"), _d("bikes_per_bundle")
    )
    return e.select(
        "bike_type",
        capital.alias("capital_per_bike"),
        "annual_profit",
    ).withColumn(
        "payback_years",
        F.when(F.col("annual_profit") > 0, F.col("capital_per_bike") / F.col("annual_profit")),
    )


def breakeven_utilization(trips: DataFrame, bike_types: DataFrame) -> DataFrame:
    """Trips per bike per day each type needs to cover its annual cost, against its current rate."""
    rates = type_rates(trips, bike_types, "elapsed")
    be = safe_div(annual_cost_per_bike(), _d("revenue_per_trip") * float(DAYS_PER_YEAR))
    return rates.select(
        "bike_type", F.col("u").alias("current_rate"), be.alias("breakeven_rate")
    ).withColumn(
        "headroom_pct",
        safe_div(
            (F.col("current_rate") - F.col("breakeven_rate")) * 100.0, F.col("breakeven_rate")
        ),
    )


TIPPING_PARAMETERS = ("revenue_per_trip", "dock_cost", "trips_per_bike_per_day")


def tipping_points(trips: DataFrame, bike_types: DataFrame) -> DataFrame:
    """Value of each key e-bike assumption at which e-bike and classic per-bike ROI are equal.

    ROI is equal exactly when revenue / cost is equal, so each tipping value solves
    ``revenue_e / cost_e = revenue_c / cost_c`` for one electric assumption in closed form.
    """
    e = unit_economics_unrounded(trips, bike_types)
    pair = (
        e.where(F.col("bike_type") == "electric")
        .alias("e")
        .crossJoin(e.where(F.col("bike_type") == "classic").alias("c"))
    )
    ratio = safe_div(F.col("c.annual_revenue"), F.col("c.annual_total_cost"))
    cost_e = F.col("e.annual_total_cost")
    rev_tip = safe_div(ratio * cost_e, F.col("e.u") * float(DAYS_PER_YEAR))
    rate_tip = safe_div(ratio * cost_e, F.col("e.revenue_per_trip").cast("double") * float(DAYS_PER_YEAR))
    target_cost = safe_div(F.col("e.annual_revenue"), ratio)
    dock_tip = (
        (target_cost - F.col("e.annual_maint").cast("double") - F.col("e.amortized_acq"))
        * F.col("e.dock_lifespan_years").cast("double")
        * F.col("e.bikes_per_bundle").cast("double")
    )
    leads = F.coalesce(F.col("e.roi_pct") > F.col("c.roi_pct"), F.lit(False))
    rows = pair.select(
        F.explode(
            F.array(
                F.struct(
                    F.lit("revenue_per_trip").alias("parameter"),
                    F.col("e.revenue_per_trip").cast("double").alias("current_value"),
                    rev_tip.alias("tip"),
                ),
                F.struct(
                    F.lit("dock_cost").alias("parameter"),
                    F.col("e.dock_cost").cast("double").alias("current_value"),
                    dock_tip.alias("tip"),
                ),
                F.struct(
                    F.lit("trips_per_bike_per_day").alias("parameter"),
                    F.col("e.u").alias("current_value"),
                    rate_tip.alias("tip"),
                ),
            )
        ).alias("p"),
        leads.alias("electric_leads"),
    )
    return rows.select(
        "p.parameter",
        "p.current_value",
        F.when(F.col("p.tip") >= 0, F.col("p.tip")).alias("tipping_value"),
        "electric_leads",
    )


def revenue_shares(counts: DataFrame, bike_types: DataFrame) -> DataFrame:
    """Revenue and share of the month's revenue from ``(month, bike_type) -> trips`` counts.

    Only listed types count. Revenue is exact (count times price); the share is computed in
    cents with integer arithmetic and both are rounded with halves away from zero.
    """
    priced = counts.join(bike_types.select("bike_type", "revenue_per_trip"), "bike_type")
    cents = (F.col("trips") * F.col("revenue_per_trip") * F.lit(100)).cast("decimal(38,0)")
    month_total = F.sum("cents").over(Window.partitionBy("month"))
    return priced.withColumn("cents", cents).select(
        "month",
        "bike_type",
        F.col("trips").cast("long").alias("trips"),
        round_half_up(F.col("trips") * F.col("revenue_per_trip"), 2).alias("revenue"),
        ratio_half_up("cents", month_total, places=1, scale=100).alias("revenue_share_pct"),
    )


def monthly_revenue_share(trips: DataFrame, bike_types: DataFrame) -> DataFrame:
    """Revenue by calendar month and listed bike type, and each type's share of the month."""
    counts = trips.groupBy(month_start().alias("month"), "bike_type").agg(
        F.count(F.lit(1)).alias("trips")
    )
    return revenue_shares(counts, bike_types)


def revenue_by_user_type(trips: DataFrame, bike_types: DataFrame) -> DataFrame:
    """Modelled revenue per rider segment and listed type, and the type's share of the segment."""
    counts = trips.groupBy("user_type", "bike_type").agg(F.count(F.lit(1)).alias("trips"))
    priced = counts.join(bike_types.select("bike_type", "revenue_per_trip"), "bike_type")
    revenue = (F.col("trips") * F.col("revenue_per_trip")).cast("decimal(38,2)")
    seg_total = F.sum("revenue").over(Window.partitionBy("user_type"))
    return priced.withColumn("revenue", revenue).select(
        "user_type",
        "bike_type",
        F.col("trips").cast("long").alias("trips"),
        _d("revenue_per_trip").alias("revenue_per_trip"),
        _d("revenue").alias("revenue"),
        pct(F.col("revenue"), seg_total).alias("revenue_share_pct"),
    )


def monthly_type_day_counts(trips: DataFrame) -> DataFrame:
    """``(month, bike_type, trip_date) -> trips`` over trips with a start time (small)."""
    return (
        trips.where(F.col("trip_start_time").isNotNull())
        .groupBy(month_start().alias("month"), "bike_type", trip_date().alias("trip_date"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def monthly_unit_economics(trips: DataFrame, bike_types: DataFrame) -> DataFrame:
    """Per-bike revenue, cost and profit per month, annualized from that month's utilization.

    The month's rate divides its trips by the fleet and by the month's dates with any trip.
    """
    mtd = monthly_type_day_counts(trips)
    month_dates = mtd.groupBy("month").agg(F.count_distinct("trip_date").alias("dates"))
    month_type = mtd.groupBy("month", "bike_type").agg(F.sum("trips").alias("trips"))
    grid = month_dates.crossJoin(bike_types)
    rows = grid.join(month_type, ["month", "bike_type"], "left").withColumn(
        "rate",
        safe_div(
            safe_div(F.coalesce("trips", F.lit(0)).cast("double"), F.col("fleet_size")),
            F.col("dates"),
        ),
    )
    e = with_economics(rows, "rate")
    return e.select(
        "month",
        "bike_type",
        F.col("rate").alias("trips_per_bike_per_day"),
        "annual_revenue",
        "annual_total_cost",
        "annual_profit",
    )


MONITOR_METRICS = ("revenue_per_trip", "dock_cost", "trips_per_bike_per_day")


def monthly_metric_values(mtd: DataFrame, bike_types: DataFrame) -> DataFrame:
    """``(month, bike_type, metric) -> value`` for the watched metrics of every listed type.

    ``mtd`` is the ``(month, bike_type, trip_date) -> trips`` aggregate. The month's utilization
    divides its trips of the type by the fleet and by the dates in the month on which the type
    was ridden; it is NULL for a month without such a trip.
    """
    months = mtd.select("month").distinct()
    per = mtd.groupBy("month", "bike_type").agg(
        F.sum("trips").alias("trips"), F.count("trip_date").alias("dates")
    )
    grid = months.crossJoin(
        bike_types.select("bike_type", "fleet_size", "revenue_per_trip", "dock_cost")
    ).join(per, ["month", "bike_type"], "left")
    rate = safe_div(safe_div(F.col("trips").cast("double"), F.col("fleet_size")), F.col("dates"))
    return grid.select(
        "month",
        "bike_type",
        F.explode(
            F.array(
                F.struct(F.lit("revenue_per_trip").alias("metric"), _d("revenue_per_trip").alias("value")),
                F.struct(F.lit("dock_cost").alias("metric"), _d("dock_cost").alias("value")),
                F.struct(F.lit("trips_per_bike_per_day").alias("metric"), rate.alias("value")),
            )
        ).alias("m"),
    ).select("month", "bike_type", "m.metric", "m.value")


def breach_flag(value: Column, direction: Column, threshold: Column) -> Column:
    """Strict comparison against a threshold; false when the value is NULL."""
    return F.coalesce(
        F.when(direction == "below", value < threshold).when(direction == "above", value > threshold),
        F.lit(False),
    )


def evaluate_rules(values: DataFrame, months: DataFrame, alert_rules: DataFrame) -> DataFrame:
    """One row per (month, rule) with the rule's metric value and whether it is breached."""
    grid = months.crossJoin(alert_rules)
    return grid.join(values, ["month", "bike_type", "metric"], "left").select(
        "month",
        "rule_id",
        "bike_type",
        "metric",
        "value",
        "threshold",
        breach_flag(F.col("value"), F.col("direction"), F.col("threshold")).alias("breached"),
    )


def monthly_threshold_monitor(
    trips: DataFrame, bike_types: DataFrame, alert_rules: DataFrame
) -> DataFrame:
    """Flag months in which a watched metric of a bike type crosses its alert threshold."""
    mtd = monthly_type_day_counts(trips)
    values = monthly_metric_values(mtd, bike_types)
    return evaluate_rules(values, mtd.select("month").distinct(), alert_rules)
