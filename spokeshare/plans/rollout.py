"""Month-by-month delivery of a scenario's bikes and docks over the first year.

Bikes that need no dock arrive evenly within three months. Charging docks are built evenly from the
second to the ninth month. E-bikes arrive evenly from the fourth month on, but wait for docks: there
are never more than the built docks allow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeshare.plans.scenarios import funded_plan, value_lines


def docks_by(month: str) -> str:
    """Docks built by the end of a month, as SQL."""
    return f"if(docks_per_bundle = 0, 0, docks * greatest(least({month}, 9) - 1, 0) div 8)"


def bikes_by(month: str) -> str:
    """Bikes in service by the end of a month, as SQL."""
    with_docks = f"least(bikes * greatest({month} - 3, 0) div 9, {docks_by(month)} * bikes_per_bundle div docks_per_bundle)"
    return f"if(docks_per_bundle = 0, bikes * least({month}, 3) div 3, {with_docks})"


def rollout_schedule(bike_types: DataFrame, scenarios: DataFrame, allocations: DataFrame) -> DataFrame:
    """New bikes and docks, those in service and the investment, per scenario, bike type and month."""
    lines = value_lines(funded_plan(scenarios, allocations), bike_types.withColumn("u", F.lit(0.0)))
    months = lines.select("scenario_id", "bike_type", "bikes", "docks", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))

    def new(total: str) -> Column:
        return F.col(total) - F.col(f"{total}_before")

    built = months.join(bike_types, "bike_type").withColumns({
        "bikes_in_service": F.expr(bikes_by("month")),
        "docks_built": F.expr(docks_by("month")),
        "bikes_in_service_before": F.expr(bikes_by("(month - 1)")),
        "docks_built_before": F.expr(docks_by("(month - 1)")),
    })
    rows = built.withColumns({"new_bikes": new("bikes_in_service"), "new_docks": new("docks_built")})
    spent = F.col("new_bikes") * F.col("acquisition_cost") + F.col("new_docks") * F.col("dock_cost")
    counts = [F.col(c).cast("long").alias(c) for c in ("new_bikes", "new_docks", "bikes_in_service", "docks_built")]
    return rows.select("scenario_id", "bike_type", "month", *counts, spent.cast("double").alias("investment"))
