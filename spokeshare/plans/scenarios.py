"""Investment scenarios: turning budget shares into bikes and docks and valuing them.

A scenario is rows, not code: ``scenarios`` holds each budget, ``allocations`` the share of it
that buys each bike type. A share buys whole *bundles* of ``bikes_per_bundle`` bikes and
``docks_per_bundle`` charging docks; the bikes are assumed as busy as today's fleet of their
type. Leftover budget is not reassigned.

Every function here is keyed: ``keys`` name extra grouping columns (a sensitivity case, a
candidate split, a searched value) that ride along the plan and assumption rows, so one set of
joins values any number of variants at once instead of looping on the driver. The inputs are
bounded by assumptions x variants; trips enter only through the per-type rates aggregated in
:mod:`spokeshare.plans.utilization`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from spokeshare.functions.rounding import (
    floor_div_decimal,
    round_half_even,
    round_half_up,
    safe_div,
)
from spokeshare.plans.economics import DAYS_PER_YEAR
from spokeshare.plans.utilization import type_rates

ASSUMPTION_COLUMNS = (
    "fleet_size",
    "revenue_per_trip",
    "acquisition_cost",
    "annual_maint",
    "lifespan_years",
    "bikes_per_bundle",
    "docks_per_bundle",
    "dock_cost",
    "dock_lifespan_years",
)


def _d(c) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def funded_plan(scenarios: DataFrame, allocations: DataFrame) -> DataFrame:
    """Allocation lines of scenarios with a budget: scenario_id, bike_type, budget_share, budget."""
    funded = scenarios.where(F.col("budget").isNotNull()).select("scenario_id", "budget")
    return allocations.join(funded, "scenario_id").select(
        "scenario_id", "bike_type", "budget_share", "budget"
    )


def bundle_cost() -> Column:
    return F.col("bikes_per_bundle") * F.col("acquisition_cost") + F.col(
        "docks_per_bundle"
    ) * F.col("dock_cost")


def annual_bike_cost() -> Column:
    return _d("annual_maint") + safe_div(_d("acquisition_cost"), _d("lifespan_years"))


def annual_dock_cost() -> Column:
    return safe_div(_d("dock_cost"), _d("dock_lifespan_years"))


def value_lines(
    plan: DataFrame,
    assumptions: DataFrame,
    plan_keys: Sequence[str] = (),
    assumption_keys: Sequence[str] = (),
) -> DataFrame:
    """Whole-bundle purchase lines with their yearly trips, revenue, cost and capital.

    ``plan`` holds ``*plan_keys, scenario_id, bike_type, budget_share, budget``; ``assumptions``
    holds ``*assumption_keys, bike_type``, the bike-type columns and the daily rate ``u``.
    Lines whose type has no assumptions drop out. Bundles are counted in exact decimals.
    """
    j = plan.join(assumptions, [*assumption_keys, "bike_type"])
    spend = F.col("budget") * F.col("budget_share")
    bundles = F.coalesce(
        F.when(bundle_cost() > 0, floor_div_decimal(spend, bundle_cost())), F.lit(0)
    )
    j = j.withColumn("bundles", bundles.cast("long"))
    j = j.withColumn("bikes", F.col("bundles") * F.col("bikes_per_bundle").cast("long"))
    j = j.withColumn("docks", F.col("bundles") * F.col("docks_per_bundle").cast("long"))
    trips = _d("bikes") * F.col("u") * F.lit(float(DAYS_PER_YEAR))
    return j.select(
        *plan_keys,
        *[k for k in assumption_keys if k not in plan_keys],
        "scenario_id",
        "bike_type",
        "bikes",
        "docks",
        trips.alias("trips"),
        (trips * _d("revenue_per_trip")).alias("revenue"),
        (_d("bikes") * annual_bike_cost() + _d("docks") * annual_dock_cost()).alias("cost"),
        (F.col("bikes") * F.col("acquisition_cost")).alias("bike_capital_exact"),
        (F.col("docks") * F.col("dock_cost")).alias("dock_capital_exact"),
    )


def scenario_lines(
    trips: DataFrame, bike_types: DataFrame, scenarios: DataFrame, allocations: DataFrame
) -> DataFrame:
    """Each funded allocation line as whole bundles, valued on elapsed-day utilization."""
    lines = value_lines(funded_plan(scenarios, allocations), type_rates(trips, bike_types))
    return lines.select(
        "scenario_id",
        "bike_type",
        "bikes",
        "docks",
        "trips",
        "revenue",
        "cost",
        _d("bike_capital_exact").alias("bike_capital"),
        _d("dock_capital_exact").alias("dock_capital"),
    )


def scenario_totals(
    lines: DataFrame, scenario_rows: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Whole-unit scenario totals with first-year profit, return and payback.

    ``scenario_rows`` holds ``*keys, scenario_id, scenario, notes`` for every funded scenario
    (and variant); scenarios without lines get zeros.
    """
    k = list(keys)

    def bikes_of(cond: Column) -> Column:
        return F.sum(F.when(cond, F.col("bikes")).otherwise(F.lit(0)))

    agg = lines.groupBy(*k, "scenario_id").agg(
        bikes_of(F.col("bike_type") == "classic").alias("n_classic"),
        bikes_of(F.col("bike_type") == "electric").alias("n_ebikes"),
        bikes_of(~F.col("bike_type").isin("classic", "electric")).alias("n_other"),
        F.sum("docks").alias("n_charging_docks"),
        F.sum("trips").alias("trips_sum"),
        F.sum("revenue").alias("rev"),
        F.sum("cost").alias("cost_sum"),
        F.sum(F.col("bike_capital_exact") + F.col("dock_capital_exact")).alias("capital"),
    )
    j = scenario_rows.join(agg, [*k, "scenario_id"], "left")

    def zero(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0))

    j = j.select(
        *k,
        "scenario_id",
        "scenario",
        "notes",
        zero("n_classic").cast("long").alias("n_classic"),
        zero("n_ebikes").cast("long").alias("n_ebikes"),
        zero("n_other").cast("long").alias("n_other"),
        zero("n_charging_docks").cast("long").alias("n_charging_docks"),
        zero("trips_sum").cast("double").cast("long").alias("total_new_trips_year"),
        round_half_even(zero("rev").cast("double"), 0).alias("year1_revenue"),
        round_half_even(zero("cost_sum").cast("double"), 0).alias("year1_cost"),
        round_half_even((zero("rev") - zero("cost_sum")).cast("double"), 0).alias("year1_profit"),
        zero("capital").cast("double").alias("capital"),
    )
    roi = F.when(
        F.col("year1_cost") != 0,
        round_half_even(F.col("year1_profit") * 100.0 / F.col("year1_cost"), 1),
    )
    payback = round_half_even(
        F.col("capital") / F.greatest(F.col("year1_profit"), F.lit(1.0)), 2
    )
    return j.withColumn("roi_pct_year1", roi).withColumn("payback_years", payback)


COMPARISON_COLUMNS = (
    "scenario_id",
    "scenario",
    "n_classic",
    "n_ebikes",
    "n_other",
    "n_charging_docks",
    "total_new_trips_year",
    "year1_revenue",
    "year1_cost",
    "year1_profit",
    "notes",
    "roi_pct_year1",
    "payback_years",
)


def funded_scenarios(scenarios: DataFrame) -> DataFrame:
    return scenarios.where(F.col("budget").isNotNull()).select("scenario_id", "scenario", "notes")


def scenario_comparison(
    trips: DataFrame, bike_types: DataFrame, scenarios: DataFrame, allocations: DataFrame
) -> DataFrame:
    """Whole-unit totals per funded scenario: units, trips, revenue, cost, profit, ROI, payback."""
    lines = value_lines(funded_plan(scenarios, allocations), type_rates(trips, bike_types))
    return scenario_totals(lines, funded_scenarios(scenarios)).select(*COMPARISON_COLUMNS)


def scenario_capital_check(
    bike_types: DataFrame, scenarios: DataFrame, allocations: DataFrame
) -> DataFrame:
    """Whole-unit spending of each funded scenario against its budget."""
    plan = funded_plan(scenarios, allocations)
    rates = bike_types.withColumn("u", F.lit(0.0))
    lines = value_lines(plan, rates)
    capital = lines.groupBy("scenario_id").agg(
        F.sum(F.col("bike_capital_exact") + F.col("dock_capital_exact")).alias("capital")
    )
    shares = allocations.groupBy("scenario_id").agg(F.sum("budget_share").alias("share_total"))
    funded = scenarios.where(F.col("budget").isNotNull()).select("scenario_id", "budget")
    j = funded.join(shares, "scenario_id", "left").join(capital, "scenario_id", "left")
    cap = F.coalesce(F.col("capital"), F.lit(0).cast("decimal(38,2)"))
    return j.select(
        "scenario_id",
        _d("budget").alias("budget"),
        F.coalesce(_d("share_total"), F.lit(0.0)).alias("share_total"),
        cap.cast("double").alias("capital"),
        (F.col("budget") - cap).cast("double").alias("leftover"),
        (cap > F.col("budget")).alias("over_budget"),
    )


def scenario_ranking(
    trips: DataFrame, bike_types: DataFrame, scenarios: DataFrame, allocations: DataFrame
) -> DataFrame:
    """Scenarios valued on fractional purchases, with first-year profit and return.

    Utilization divides by the distinct dates with any trip; a type without trips has no rate
    and makes its scenario's revenue NULL. Unit counts shown are rounded bundles.
    """
    rates = type_rates(trips, bike_types, "active_global").withColumn(
        "u", F.when(F.col("total_trips") > 0, F.col("u"))
    )
    j = funded_plan(scenarios, allocations).join(rates, "bike_type")
    b = F.try_divide(F.col("budget") * F.col("budget_share"), bundle_cost())
    j = j.withColumn("b", b)
    bikes = _d("b") * _d("bikes_per_bundle")
    docks = _d("b") * _d("docks_per_bundle")
    j = j.select(
        "scenario_id",
        "bike_type",
        (bikes * F.col("u") * F.lit(float(DAYS_PER_YEAR)) * _d("revenue_per_trip")).alias("revenue"),
        (bikes * annual_bike_cost() + docks * annual_dock_cost()).alias("cost"),
        (F.round("b", 0) * F.col("bikes_per_bundle")).cast("long").alias("units"),
        (F.round("b", 0) * F.col("docks_per_bundle")).cast("long").alias("dock_units"),
        F.col("u").isNull().alias("no_rate"),
    )

    def units_of(cond: Column) -> Column:
        return F.sum(F.when(cond, F.col("units")).otherwise(F.lit(0)))

    agg = j.groupBy("scenario_id").agg(
        units_of(F.col("bike_type") == "classic").alias("n_classic"),
        units_of(F.col("bike_type") == "electric").alias("n_ebikes"),
        units_of(~F.col("bike_type").isin("classic", "electric")).alias("n_other"),
        F.sum("dock_units").alias("n_charging"),
        F.when(~F.bool_or("no_rate"), F.sum("revenue")).alias("rev"),
        F.sum("cost").alias("cost"),
    )
    out = agg.join(scenarios.select("scenario_id", "scenario"), "scenario_id")
    return out.select(
        "scenario_id",
        "scenario",
        F.col("n_classic").cast("long").alias("n_classic"),
        F.col("n_ebikes").cast("long").alias("n_ebikes"),
        F.col("n_other").cast("long").alias("n_other"),
        F.col("n_charging").cast("long").alias("n_charging"),
        round_half_up("rev", 0).alias("year1_revenue"),
        round_half_up("cost", 0).alias("year1_cost"),
        round_half_up(F.col("rev") - F.col("cost"), 0).alias("year1_profit"),
        round_half_up(safe_div((F.col("rev") - F.col("cost")) * 100.0, F.col("cost")), 1).alias(
            "roi_pct"
        ),
    )


def scenario_tradeoffs(
    trips: DataFrame, bike_types: DataFrame, scenarios: DataFrame, allocations: DataFrame
) -> DataFrame:
    """Fleet growth of each scenario, and its units and return relative to the best scenario."""
    comp = scenario_comparison(trips, bike_types, scenarios, allocations)
    comp = comp.withColumn(
        "new_bikes", F.col("n_classic") + F.col("n_ebikes") + F.col("n_other")
    )
    electric = bike_types.where(F.col("bike_type") == "electric").select(
        F.col("fleet_size").alias("ebike_fleet")
    )
    best = comp.agg(
        F.max("new_bikes").alias("best_units"), F.max("roi_pct_year1").alias("best_roi")
    )
    j = comp.crossJoin(best).join(electric, how="left")
    return j.select(
        "scenario_id",
        "scenario",
        "new_bikes",
        round_half_even(safe_div(_d("n_ebikes") * 100.0, _d("ebike_fleet")), 1).alias(
            "ebike_fleet_growth_pct"
        ),
        round_half_even(safe_div(_d("new_bikes") * 100.0, _d("best_units")), 1).alias(
            "units_vs_best_pct"
        ),
        round_half_even(safe_div(F.col("roi_pct_year1") * 100.0, F.col("best_roi")), 1).alias(
            "roi_vs_best_pct"
        ),
    )


# Assumptions used only in yearly cost arithmetic: overridden as doubles, so a searched value is
# not cut to a whole number. Bundle sizes and prices keep their exact types.
CONTINUOUS_COLUMNS = ("fleet_size", "lifespan_years", "dock_lifespan_years")


OVERRIDE_MONEY = DecimalType(16, 4)


def apply_overrides(rates: DataFrame, overrides: DataFrame) -> DataFrame:
    """Assumption rows per variant with one value replaced.

    ``overrides`` holds variant keys plus ``target_type``, ``parameter`` and ``value``. For each
    variant every assumption row is repeated; the row of ``target_type`` gets ``value`` in the
    column named by ``parameter``. ``trips_per_bike_per_day`` replaces the rate ``u`` directly;
    any other override recomputes ``u`` from the row's trips, fleet and days, so a changed fleet
    size changes utilization too.
    """
    types = {f.name: f.dataType for f in rates.schema.fields}
    j = overrides.crossJoin(rates)
    hit = F.col("bike_type") == F.col("target_type")
    out = []
    for name in rates.columns:
        if name == "u":
            continue
        if name in ASSUMPTION_COLUMNS:
            target = "double" if name in CONTINUOUS_COLUMNS else types[name]
            if isinstance(target, DecimalType):
                target = OVERRIDE_MONEY  # a case may set a price in hundredths of a cent
            out.append(
                F.when(hit & (F.col("parameter") == name), F.col("value").cast(target))
                .otherwise(F.col(name).cast(target))
                .alias(name)
            )
        else:
            out.append(F.col(name))
    keys = [c for c in overrides.columns if c not in ("target_type", "parameter", "value")]
    rate_hit = hit & (F.col("parameter") == "trips_per_bike_per_day")
    recomputed = safe_div(safe_div(_d("total_trips"), F.col("fleet_size")), F.col("days"))
    return j.select(*keys, *out, "parameter", "value", "target_type", rate_hit.alias("__rate_hit"), "u").select(
        *keys,
        *[c for c in rates.columns if c != "u"],
        F.when(F.col("__rate_hit"), _d("value"))
        .when(F.col("parameter") == "fleet_size", recomputed)
        .otherwise(F.col("u"))
        .alias("u"),
    )


def sensitivity_grid(
    trips: DataFrame,
    bike_types: DataFrame,
    scenarios: DataFrame,
    allocations: DataFrame,
    cases: DataFrame,
) -> DataFrame:
    """Every funded scenario revalued under each single-assumption override, ranked per case."""
    rates = type_rates(trips, bike_types)
    overrides = cases.select(
        "case_id", F.col("bike_type").alias("target_type"), "parameter", "value"
    )
    variant_rates = apply_overrides(rates, overrides)
    plan = funded_plan(scenarios, allocations)
    case_ids = cases.select("case_id")
    lines = value_lines(plan.crossJoin(case_ids), variant_rates, ["case_id"], ["case_id"])
    totals = scenario_totals(lines, funded_scenarios(scenarios).crossJoin(case_ids), ["case_id"])
    w = Window.partitionBy("case_id")
    ranked = totals.select(
        "case_id",
        "scenario_id",
        "year1_profit",
        "roi_pct_year1",
        F.row_number()
        .over(w.orderBy(F.col("year1_profit").desc(), F.col("scenario_id").asc()))
        .cast("int")
        .alias("profit_rank"),
        F.row_number()
        .over(w.orderBy(F.col("roi_pct_year1").desc_nulls_last(), F.col("scenario_id").asc()))
        .cast("int")
        .alias("roi_rank"),
    )
    return ranked.join(cases.select("case_id", "parameter", _d("value").alias("value")), "case_id").select(
        "case_id",
        "parameter",
        "value",
        "scenario_id",
        "year1_profit",
        "roi_pct_year1",
        "profit_rank",
        "roi_rank",
    )


def budget_split_optimizer(
    trips: DataFrame, bike_types: DataFrame, scenarios: DataFrame, allocations: DataFrame, steps: int = 20
) -> DataFrame:
    """For each funded budget, the classic/electric split (in 1/steps) with the best profit."""
    spark = trips.sparkSession
    splits = spark.range(steps + 1).select(F.col("id").cast("int").alias("split"))
    share = (F.col("split").cast("decimal(10,0)") / F.lit(steps)).cast("decimal(7,6)")
    funded = scenarios.where(F.col("budget").isNotNull()).select("scenario_id", "budget")
    cand = funded.crossJoin(splits)
    plan = cand.select(
        "split",
        "scenario_id",
        "budget",
        F.explode(
            F.array(
                F.struct(F.lit("classic").alias("bike_type"), share.alias("budget_share")),
                F.struct(
                    F.lit("electric").alias("bike_type"),
                    (F.lit(1).cast("decimal(7,6)") - share).cast("decimal(7,6)").alias("budget_share"),
                ),
            )
        ).alias("line"),
    ).select("split", "scenario_id", "line.bike_type", "line.budget_share", "budget")
    lines = value_lines(plan, type_rates(trips, bike_types), ["split"])
    rows = cand.join(funded_scenarios(scenarios), "scenario_id").select(
        "split", "scenario_id", "scenario", "notes"
    )
    totals = scenario_totals(lines, rows, ["split"])
    best = totals.groupBy("scenario_id").agg(
        F.max_by(
            F.struct("split", "year1_profit", "roi_pct_year1"),
            F.struct(F.col("year1_profit"), -F.col("split")),
        ).alias("b")
    )
    current = scenario_comparison(trips, bike_types, scenarios, allocations).select(
        "scenario_id", F.col("year1_profit").alias("current_year1_profit")
    )
    return best.join(current, "scenario_id", "left").select(
        "scenario_id",
        (F.col("b.split").cast("double") / float(steps)).alias("best_classic_share"),
        F.col("b.year1_profit").alias("best_year1_profit"),
        F.col("b.roi_pct_year1").alias("best_roi_pct_year1"),
        "current_year1_profit",
    )


def sensitivity_breakeven_search(
    trips: DataFrame,
    bike_types: DataFrame,
    scenarios: DataFrame,
    allocations: DataFrame,
    cases: DataFrame,
    step: float = 0.0025,
) -> DataFrame:
    """For each e-bike assumption named by a case, the nearest value that changes the winner.

    Candidate values run from half to twice the current value in steps of ``step`` times the
    current value; all candidates are valued in one keyed pass and the nearest candidate whose
    most profitable scenario differs from today's is reported.
    """
    spark = trips.sparkSession
    rates = type_rates(trips, bike_types)
    params = cases.where(F.col("bike_type") == "electric").select("parameter").distinct()
    electric = rates.where(F.col("bike_type") == "electric")
    current_cols = [
        F.when(F.col("parameter") == c, _d(c)) for c in ASSUMPTION_COLUMNS
    ] + [F.when(F.col("parameter") == "trips_per_bike_per_day", F.col("u"))]
    cur = params.crossJoin(electric).select(
        "parameter", F.coalesce(*current_cols).alias("current_value")
    )
    n = int(round(1.5 / step))
    grid = spark.range(n + 1).select(F.col("id").cast("int").alias("j"))
    cand = cur.crossJoin(grid).withColumn(
        "value", F.col("current_value") * (F.lit(0.5) + F.col("j") * F.lit(step))
    )
    overrides = cand.select(
        "parameter", "j", F.lit("electric").alias("target_type"), F.col("value")
    ).withColumnRenamed("parameter", "param_key")
    overrides = overrides.select("param_key", "j", "target_type", F.col("param_key").alias("parameter"), "value")
    variant_rates = apply_overrides(rates, overrides)
    keys = ["param_key", "j"]
    plan = funded_plan(scenarios, allocations).crossJoin(overrides.select(*keys))
    lines = value_lines(plan, variant_rates, keys, keys)
    rows = funded_scenarios(scenarios).crossJoin(overrides.select(*keys))
    totals = scenario_totals(lines, rows, keys)
    winners = totals.groupBy(*keys).agg(
        F.max_by("scenario_id", F.struct(F.col("year1_profit"), -F.col("scenario_id"))).alias(
            "winner"
        )
    )
    base = scenario_comparison(trips, bike_types, scenarios, allocations).agg(
        F.max_by("scenario_id", F.struct(F.col("year1_profit"), -F.col("scenario_id"))).alias(
            "current_winner"
        )
    )
    scored = (
        winners.join(cand.withColumnRenamed("parameter", "param_key"), keys)
        .crossJoin(base)
        .where(F.col("winner") != F.col("current_winner"))
    )
    nearest = scored.groupBy("param_key").agg(
        F.min_by(
            F.struct(F.col("value"), F.col("winner")),
            F.struct(F.abs(F.col("value") - F.col("current_value")), F.col("value")),
        ).alias("s")
    )
    return (
        cur.crossJoin(base)
        .join(nearest, cur.parameter == nearest.param_key, "left")
        .select(
            "parameter",
            "current_value",
            F.col("current_winner").cast("int").alias("current_winner"),
            F.col("s.value").alias("switch_value"),
            F.col("s.winner").cast("int").alias("new_winner"),
        )
    )
