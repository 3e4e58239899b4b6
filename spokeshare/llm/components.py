"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeshare.llm.common import staged


def _both_ways(links: DataFrame) -> DataFrame:
    return links.union(links.select("b", "a"))


def _to_least(links: DataFrame, kept: str) -> DataFrame:
    """Link every neighbour b of a to the least node around a.

    The least nodes come from a partial aggregate, so a node with very many links costs one row per
    task there. For the join back its links meet in one task, as pairs of ids that are not held in
    memory; where that is too many, leave out nodes that are copies of others.
    """
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return links.join(least, "a").where(kept).select(F.col("b").alias("a"), F.col("least").alias("b"))


def components(links: DataFrame) -> DataFrame:
    """Component of each linked node: id, component_id (the least id that links reach).

    `links` has two columns of ids; order, repeats and links of a node to itself don't matter.
    Nodes without a link to another node have no row. Large-star and small-star steps alternate
    until nothing changes, which takes a number of steps in the logarithm of the longest chain.
    Each step is written to the shared checkpoint folder; the driver sees a count and a checksum.
    """
    a, b = links.columns
    links = staged(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct(), "links")
    before = None
    while True:
        large = _to_least(_both_ways(links), "b > a").where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("l")).select("l.*")
        links = staged(small.where("a <> b").distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            nodes = links.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
            return nodes.union(links.select(F.col("b"), F.col("b")).distinct())
        before = state
