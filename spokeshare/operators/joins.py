"""Joins of the large trip feed to small lookup tables whose keys may be heavily skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def salted_left_lookup(
    fact: DataFrame,
    lookup: DataFrame,
    fact_key: Column,
    lookup_key: str,
    salt_from: Sequence[str],
    salts: int = 16,
) -> DataFrame:
    """Left-join ``lookup`` (one row per key) to every ``fact`` row, safe for hot keys.

    Each fact row gets a salt from a hash of ``salt_from`` columns (deterministic, so a retried
    task puts every row in the same place), and every lookup row is repeated once per salt. A key
    that holds a third of all fact rows is then spread over ``salts`` join partitions instead of
    one. When the repeated lookup is small, Spark still broadcasts it and the salt costs nothing.
    NULL fact keys never match.
    """
    salted = fact.withColumn(
        "__salt", F.pmod(F.xxhash64(*[F.col(c) for c in salt_from]), F.lit(salts)).cast("int")
    ).withColumn("__key", fact_key)
    spread = lookup.withColumn(
        "__lsalt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))
    )
    joined = salted.join(
        spread,
        (F.col("__key") == F.col(lookup_key)) & (F.col("__salt") == F.col("__lsalt")),
        "left",
    )
    return joined.drop("__salt", "__lsalt", "__key")
