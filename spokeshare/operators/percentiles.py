"""Exact continuous percentiles that never hold a whole group in one task.

``percentile`` / ``median`` keep every value of a group in one aggregation buffer, which is
unbounded when one group (a bike type) holds a third of all trips. This operator finds the same
order statistics in bounded steps:

1. ``(group, value) -> weight`` is the only pass over the input: duplicates collapse
   map-side, so a group contributes its distinct values, not its rows. Row counts, non-null
   counts and means come from these weights.
2. Approximate quantiles of each group's distinct values (Greenwald-Khanna, bounded memory) cut
   its value line into ``buckets`` ranges holding about the same number of distinct values.
   Exact per-bucket weights and their running totals locate the bucket holding each wanted rank.
3. A group with more than ``buckets * max_window`` distinct values also cuts each bucket into
   equal-width sub-ranges, as many as keep a sub-range near ``max_window`` distinct values. The
   count is a column computed per group at run time, so small inputs keep one range per bucket
   and add no stage; ``(bucket, sub-range)`` stays in value order, so ranks stay exact however
   the values spread inside a bucket (an uneven bucket only ranks more values at once).
4. Only the values of the few ranges holding a wanted rank are ranked exactly, inside
   ``(group, range)`` windows, so no task sorts a large share of a hot group.

The percentile at ``p`` interpolates linearly at 0-based position ``p * (n - 1)`` of the sorted
non-null values, as SQL ``percentile_cont`` does. Groups are compared null-safely through a
struct key, so a NULL group value is a group of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_GK = "__group"


def _with_edges(freq: DataFrame, edges: DataFrame, salts: int = 16) -> DataFrame:
    """Join each group's edges to its values, which a few hot groups may hold nearly all of.

    Values get a salt and the edges one copy per salt, so a group spreads over several tasks.
    """
    salted = freq.withColumn("__salt", F.pmod(F.xxhash64("v", "w"), F.lit(salts)).cast("int"))
    copies = edges.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted.join(copies, [_GK, "__salt"]).drop("__salt")


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: Sequence[float],
    out_cols: Sequence[str],
    rows_col: str | None = None,
    mean_col: str | None = None,
    buckets: int = 256,
    max_window: int = 1_000_000,
) -> DataFrame:
    """One row per group (with at least one row) holding one column per probability.

    ``rows_col`` and ``mean_col`` name optional output columns with the group's row count
    (NULL values included) and the mean of its non-null values. Groups whose values are all
    NULL get NULL percentiles and mean.
    """
    g = list(group_cols)
    fractions = [i / buckets for i in range(1, buckets)]
    all_freq = df.groupBy(
        F.struct(*[F.col(c) for c in g]).alias(_GK), F.col(value_col).alias("v")
    ).agg(F.count(F.lit(1)).alias("w"))
    # Every use of the counts reads the weights too. Spark then recognizes their shuffle each time
    # and runs it once; a use of the values alone would read and shuffle the input again.
    counted = F.when(F.col("w") > 0, F.col("v"))
    groups = all_freq.groupBy(_GK).agg(
        F.sum("w").alias("__rows"),
        F.coalesce(F.sum(F.when(F.col("v").isNotNull(), F.col("w"))), F.lit(0)).alias("__n"),
        F.sum(F.col("v") * F.col("w")).alias("__sum"),
        F.percentile_approx(counted, fractions, 10 * buckets).alias("__edges"),
        F.min(counted).alias("__lo"),
        F.max(counted).alias("__hi"),
        F.greatest(F.ceil(F.count(counted) / F.lit(buckets * max_window)), F.lit(1)).alias("__subs"),
    )
    extras = []
    if rows_col:
        extras.append(F.col("__rows").alias(rows_col))
    if mean_col:
        extras.append(F.try_divide(F.col("__sum"), F.col("__n")).alias(mean_col))

    # For the same reason NULL values drop out by a filter that can't move below the count.
    freq = all_freq.where(F.when(F.col("v").isNotNull(), F.col("w")) > 0)
    b0 = F.size(F.filter("__edges", lambda e: e < F.col("v")))
    lo = F.when(F.col("b0") == 0, F.col("__lo")).otherwise(F.element_at("__edges", F.col("b0")))
    hi = F.when(F.col("b0") == buckets - 1, F.col("__hi")).otherwise(
        F.element_at("__edges", F.col("b0") + 1)
    )
    sub = F.coalesce(
        F.least(
            F.greatest(F.floor((F.col("v") - lo) / (hi - lo) * F.col("__subs")), F.lit(0)),
            F.col("__subs") - 1,
        ),
        F.lit(0),
    )
    fb = (
        _with_edges(freq, groups.select(_GK, "__edges", "__lo", "__hi", "__subs"))
        .withColumn("b0", b0)
        .select(
            _GK,
            "v",
            "w",
            (F.col("b0") * F.col("__subs") + F.when(F.col("__subs") > 1, sub).otherwise(0)).alias(
                "bucket"
            ),
        )
    )
    bucket_w = fb.groupBy(_GK, "bucket").agg(F.sum("w").alias("bw"))
    bucket_w = bucket_w.withColumn(
        "before", F.sum("bw").over(Window.partitionBy(_GK).orderBy("bucket")) - F.col("bw")
    )

    def pos(p: float):
        return F.lit(float(p)) * (F.col("__n") - 1).cast("double")

    ranks = groups.where(F.col("__n") > 0).select(
        _GK,
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("pi"),
                        F.lit(side).alias("side"),
                        (
                            F.floor(pos(p)).cast("long")
                            if side == 0
                            else F.least(F.floor(pos(p)).cast("long") + 1, F.col("__n") - 1)
                        ).alias("r"),
                    )
                    for i, p in enumerate(probs)
                    for side in (0, 1)
                ]
            )
        ).alias("x"),
    ).select(_GK, "x.pi", "x.side", "x.r")

    located = ranks.join(bucket_w, _GK).where(
        (F.col("before") <= F.col("r")) & (F.col("r") < F.col("before") + F.col("bw"))
    ).select(_GK, "pi", "side", "r", "bucket", "before")

    inside = fb.join(located.select(_GK, "bucket"), [_GK, "bucket"], "left_semi").select(
        _GK,
        "bucket",
        "v",
        "w",
        F.sum("w").over(Window.partitionBy(_GK, "bucket").orderBy("v")).alias("cw"),
    )
    picked = located.join(inside, [_GK, "bucket"]).where(
        (F.col("before") + F.col("cw") - F.col("w") <= F.col("r"))
        & (F.col("r") < F.col("before") + F.col("cw"))
    )
    sides = picked.groupBy(_GK).agg(
        *[
            F.max(F.when((F.col("pi") == i) & (F.col("side") == s), F.col("v"))).alias(f"__v{i}_{s}")
            for i in range(len(probs))
            for s in (0, 1)
        ]
    )

    def interpolate(i: int, p: float):
        frac = pos(p) - F.floor(pos(p)).cast("double")
        lo, hi = F.col(f"__v{i}_0"), F.col(f"__v{i}_1")
        return F.when(frac == 0, lo).otherwise(lo + frac * (hi - lo))

    return groups.join(sides, _GK, "left").select(
        *[F.col(f"{_GK}.{c}").alias(c) for c in g],
        *extras,
        *[interpolate(i, p).alias(name) for i, (p, name) in enumerate(zip(probs, out_cols))],
    )
