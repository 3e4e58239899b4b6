"""Latest-version resolution (upsert semantics) for feeds that re-send corrected records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key_cols: Sequence[str], version_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``version_col``, columns unchanged.

    Rows are ranked within each key by version (newest first, then every other column as a
    tie-break, so identical copies collapse and the result does not depend on the order rows
    were read in) and the first is kept. Spark plans this as a per-task group limit before the
    shuffle by key, so each task forwards only its newest row per key, then a final ranking.
    """
    keys = list(key_cols)
    others = [c for c in df.columns if c not in keys and c != version_col]
    order = [F.col(version_col).desc_nulls_last(), *[F.col(c).desc_nulls_last() for c in others]]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") == 1).drop(
        "__rank"
    )
