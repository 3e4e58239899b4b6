"""Groups of nodes that are linked more closely than their degrees suggest (modularity).

A grouping's quality is the share of all link weight that lies inside groups, less the share expected
if links only followed the nodes' degrees. Nodes are dealt into blocks of bounded size. Each task moves
the nodes of a block, one after another, to the group that raises the quality most, while links to
other blocks come as one sum for each group. Moves of several blocks may spoil each other, so they only
count if the quality rises; otherwise fewer blocks move, in the end one. When no node can gain, whole
groups move as if they were nodes, and nodes are checked again.

Gains are whole numbers, so the result depends neither on the order of rows nor on partitions.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeshare.session import staged

BLOCK_NODES = 1024
EXACT = "decimal(19,0)"
#: A group by name: 0 and the lowest node of a group there was, or a number above 0 and the node that opened it.
GROUP = "opened int, named long"


def communities(links: DataFrame, block_nodes: int = BLOCK_NODES) -> DataFrame:
    """Group the nodes of ``links`` (a, b, weight; each pair once, a and b differ, whole weights).

    Returns node, community (its lowest node), degree (weight of the node's links) and inside (weight
    of those that stay in the community). No single node can raise the quality by moving elsewhere.
    Nodes without links have no row.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"), "weight"))
    both = staged(both.select("a", "b", F.col("weight").cast("long").alias("weight")), "links")
    double_weight = both.agg(F.sum("weight")).first()[0] or 0
    nodes = both.groupBy(F.col("a").alias("node")).agg(F.sum("weight").alias("degree"))
    settled, _ = _settle(both, _grouped(nodes, F.col("node")), double_weight, block_nodes)
    while True:
        groups = settled.select(F.col("community").alias("node"), F.col("total").alias("degree")).distinct()
        between = _between(both, settled).where("a <> b")
        merged, moved = _settle(staged(between, "links"), _grouped(groups, F.col("node")), double_weight, block_nodes)
        if not moved:
            break
        joined = merged.select(F.col("node").alias("community"), F.col("community").alias("joined"))
        nodes = settled.select("node", "degree", "community").join(joined, "community")
        settled, _ = _settle(both, _grouped(nodes, F.col("joined")), double_weight, block_nodes)
    other = settled.select(F.col("node").alias("b"), "community")
    inside = both.join(other, "b").groupBy(F.col("a").alias("node"), "community").agg(F.sum("weight").alias("inside"))
    result = settled.join(inside, ["node", "community"], "left")
    return result.select("node", "community", "degree", F.coalesce("inside", F.lit(0)).alias("inside"))


def _grouped(nodes: DataFrame, group: Column) -> DataFrame:
    """node, degree, community and the community's total degree, for nodes put into groups."""
    nodes = nodes.select("node", "degree", group.alias("group"))
    totals = nodes.groupBy("group").agg(F.min("node").alias("community"), F.sum("degree").alias("total"))
    return staged(nodes.join(totals, "group").drop("group"), "grouping")


def _between(both: DataFrame, nodes: DataFrame) -> DataFrame:
    """Link weight between and within communities."""
    a = nodes.select(F.col("node").alias("a"), F.col("community").alias("from"))
    b = nodes.select(F.col("node").alias("b"), F.col("community").alias("to"))
    pairs = both.join(a, "a").join(b, "b")
    return pairs.groupBy(F.col("from").alias("a"), F.col("to").alias("b")).agg(F.sum("weight").alias("weight"))


def _quality(both: DataFrame, nodes: DataFrame, double_weight: int) -> int:
    """The grouping's quality as a whole number."""
    inside = _between(both, nodes).where("a = b").agg(F.sum("weight")).first()[0] or 0
    # A community's total squared is the sum of its nodes' degrees times that total.
    squares = nodes.agg(F.sum(F.col("degree").cast(EXACT) * F.col("total").cast(EXACT))).first()[0] or 0
    return double_weight * inside - int(squares)


def _moved_in_blocks(both: DataFrame, nodes: DataFrame, double_weight: int, block: Column) -> DataFrame:
    """Each node with the group it has once its block is settled, all other blocks staying as they are."""
    nodes = nodes.withColumn("block", block)
    ends = nodes.select(F.col("node").alias("b"), F.col("block").alias("other"), F.col("community").alias("target"), F.col("total").alias("target_total"))
    linked = both.join(ends, "b").join(nodes.select(F.col("node").alias("a"), "block"), "a")
    near = F.when(F.col("other") == F.col("block"), F.col("b")).alias("neighbour")
    sums = linked.groupBy(F.col("a").alias("node"), near, "target", "target_total").agg(F.sum("weight").alias("weight"))

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        return settled_block(rows, double_weight)

    return nodes.join(sums, "node", "left").groupBy("block").applyInPandas(settle, f"block int, node long, degree long, {GROUP}, moved boolean")


def settled_block(rows: pd.DataFrame, double_weight: int) -> pd.DataFrame:
    """Move the nodes of a block until none gains.

    A node's score in a group is double_weight * (its links there) - degree * (the others' degrees).
    """
    own = rows.drop_duplicates("node").sort_values("node")
    degree = dict(zip(own["node"].tolist(), own["degree"].tolist(), strict=True))
    group = {n: (0, c) for n, c in zip(own["node"].tolist(), own["community"].tolist(), strict=True)}
    before, opened = dict(group), count(1)
    totals = defaultdict(int, {(0, c): t for c, t in zip(own["community"].tolist(), own["total"].tolist(), strict=True)})
    weights: dict = {n: defaultdict(int) for n in degree}
    neighbours: dict = {n: [] for n in degree}
    near = rows["neighbour"].notna()
    linked = rows[rows["weight"].notna()].astype({"target": "int64", "target_total": "int64", "weight": "int64"})
    for node, target, total, weight in linked[["node", "target", "target_total", "weight"]].itertuples(index=False, name=None):
        weights[node][0, target] += weight
        totals[0, target] = total
    for node, neighbour, weight in linked[near].astype({"neighbour": "int64"})[["node", "neighbour", "weight"]].itertuples(index=False, name=None):
        neighbours[node].append((neighbour, weight))
    changed = True
    while changed:
        changed = False
        for node, k in degree.items():
            here = group[node]
            totals[here] -= k
            scores = {g: double_weight * w - k * totals[g] for g, w in weights[node].items() if w}
            now = scores.get(here, -k * totals[here])
            best = min(scores, key=lambda g: (-scores[g], g), default=here)
            if max(scores.get(best, now), 0) > now:
                to = best if scores.get(best, -1) >= 0 else (next(opened), node)
                for neighbour, weight in neighbours[node]:
                    weights[neighbour][here] -= weight
                    weights[neighbour][to] += weight
                group[node], changed = to, True
            totals[group[node]] += k
    out = [(n, degree[n], *group[n], group[n] != before[n]) for n in degree]
    found = pd.DataFrame(out, columns=["node", "degree", "opened", "named", "moved"])
    return found.assign(block=rows["block"].iloc[0])


def _settle(both: DataFrame, nodes: DataFrame, double_weight: int, block_nodes: int) -> tuple[DataFrame, bool]:
    """Move nodes until none can raise the quality; returns them and whether any moved."""
    blocks = max(1, -(-nodes.count() // block_nodes))
    quality, halvings, attempt = _quality(both, nodes, double_weight), 0, 0
    while True:
        block = F.pmod(F.xxhash64("node", F.lit(attempt)), F.lit(blocks)).cast("int")
        moves = staged(_moved_in_blocks(both, nodes, double_weight, block), "moves")
        first = moves.where("moved").agg(F.min("block")).first()[0]
        if first is None:
            return nodes, attempt > 0
        stay = moves.join(nodes.select("node", "community"), "node")
        same = F.struct(F.lit(0).alias("opened"), F.col("community").alias("named"))
        while True:
            # Every 2^halvings-th block moves, the first with a move among them.
            goes = F.pmod("block", F.lit(1 << halvings)) == first % (1 << halvings)
            tried = _grouped(stay, F.when(goes, F.struct("opened", "named")).otherwise(same))
            reached = _quality(both, tried, double_weight)
            if reached > quality:
                break
            halvings += 1
        nodes, quality, halvings, attempt = tried, reached, max(0, halvings - 1), attempt + 1
