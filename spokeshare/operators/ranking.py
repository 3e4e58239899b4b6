"""Top-k selection that stays bounded when one group is very large."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` with their 1-based position.

    ``orderBy(...).limit(k)`` plans as a distributed take-ordered (each task keeps its own top
    ``k``), so only ``k`` rows per task reach the final merge.
    """
    picked = df.orderBy(*order).limit(k)
    return picked.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    split_by: Column | None = None,
    splits: int = 16,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of every group under ``order``, with their 1-based rank.

    When ``split_by`` is given, each group is first cut into ``splits`` sub-groups by a hash of
    that column and trimmed to its own top ``k``: the global top ``k`` of a group is always among
    the union of its sub-groups' top ``k``, so a hot group never has to be sorted in one task.
    """
    g = list(group_cols)
    if split_by is not None:
        sub = F.pmod(F.xxhash64(split_by), F.lit(splits))
        pre = df.withColumn("__split", sub)
        w1 = Window.partitionBy(*g, "__split").orderBy(*order)
        df = pre.withColumn("__r", F.row_number().over(w1)).where(F.col("__r") <= k).drop(
            "__r", "__split"
        )
    w = Window.partitionBy(*g).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)
