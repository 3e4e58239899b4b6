"""Approximate nearest neighbours by inner product, from a few stable projections.

Vectors get one more component that gives all the same length; the largest inner product is then
the least distance. Normal (2-stable) projections to `PROJECTIONS` dimensions keep distances up to a
chi-square factor, and a kd-tree over the projected points yields them in order of projected
distance, leaf by leaf. Each is verified on its original vector. The search stops when the
projected distance reached is so large that a vector nearer than the worst result kept would have
been met by now with probability `CONFIDENCE`.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokeshare.llm import vectors
from spokeshare.llm.common import partitions_for

PROJECTIONS = 8
CONFIDENCE = 0.98
LEAF = 64
#: Results kept beyond those asked for, so that few ties need a second look.
SPARE = 12
SHARD_VECTORS, QUERY_BLOCK = 8192, 512


def chi_square_limit(chance: float, degrees: int) -> float:
    """The value that a chi-square variable with an even number of degrees stays below with this chance."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        below = 1 - math.exp(-middle / 2) * sum((middle / 2) ** i / math.factorial(i) for i in range(degrees // 2))
        low, high = (middle, high) if below < chance else (low, middle)
    return high


class Tree(NamedTuple):
    """A kd-tree's leaves: rows in leaf order, where each leaf starts, and the box around it."""

    order: np.ndarray
    starts: np.ndarray
    least: np.ndarray
    greatest: np.ndarray


def build_tree(points: np.ndarray) -> Tree:
    """Halve at the median of the widest dimension until a part fits a leaf."""
    leaves, parts = [], [np.arange(len(points))]
    while parts:
        rows = parts.pop()
        own = points[rows]
        if len(rows) <= LEAF:
            leaves.append(rows)
            continue
        widest = np.ptp(own, axis=0).argmax()
        halves = np.argpartition(own[:, widest], len(rows) // 2)
        parts += [rows[halves[len(rows) // 2 :]], rows[halves[: len(rows) // 2]]]
    return Tree(np.concatenate(leaves), np.cumsum([0, *map(len, leaves)]), *(np.array([f(points[rows], axis=0) for rows in leaves]) for f in (np.min, np.max)))


class Shard:
    """The index of one shard."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, longest: float):
        rows = rows.astype(np.float64)
        self.longest = longest
        self.directions = np.random.Generator(np.random.PCG64(3)).normal(size=(rows.shape[1] + 1, PROJECTIONS))
        extra = np.sqrt(np.maximum(longest**2 - (rows**2).sum(axis=1), 0))
        self.tree = build_tree(np.hstack([rows, extra[:, None]]) @ self.directions)
        self.ids, self.rows = ids[self.tree.order], rows[self.tree.order]
        self.limit = chi_square_limit(CONFIDENCE, PROJECTIONS)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query ids, ids and inner products of the k nearest found for each query, its own row left out.

        All queries take their next leaves together, and each leaf is multiplied with all queries
        that have reached it.
        """
        tree, queries = self.tree, queries.astype(np.float64)
        points = queries @ self.directions[:-1]
        gap = np.maximum(np.maximum(tree.least - points[:, None], points[:, None] - tree.greatest), 0)
        reach = (gap**2).sum(axis=2)  # squared projected distance at which each leaf begins
        order = np.argsort(reach, axis=1)
        lengths = (queries**2).sum(axis=1) + self.longest**2
        kept = k + SPARE
        rows, scores = np.full((len(queries), kept), -1), np.full((len(queries), kept), -np.inf)
        at, done, step = np.arange(len(queries)), 0, 4
        while done < order.shape[1]:
            worst = -np.partition(-scores[at], k - 1, axis=1)[:, k - 1]
            ahead = reach[at, order[at, done]]
            at = at[ahead < self.limit * np.maximum(lengths[at] - 2 * worst, 0)] if done else at
            if not len(at):
                break
            leaves = order[at, done : done + step]
            new_rows, new_scores = self.verified(leaves, query_ids[at], queries[at])
            all_rows, all_scores = np.hstack([rows[at], new_rows]), np.hstack([scores[at], new_scores])
            best = np.argpartition(-all_scores, kept - 1, axis=1)[:, :kept]
            rows[at], scores[at] = np.take_along_axis(all_rows, best, axis=1), np.take_along_axis(all_scores, best, axis=1)
            # Where equal scores fill all spare places, the least ids have to be picked among all of them.
            level = -np.partition(-scores[at], k - 1, axis=1)[:, k - 1] - 1e-12 * self.longest**2
            for i in np.flatnonzero((scores[at].min(axis=1) >= level) & np.isfinite(level)):
                rivals = np.flatnonzero(all_scores[i] >= level[i])
                chosen = rivals[self.ranked(all_rows[i, rivals], queries[at[i]])[0][:kept]]
                rows[at[i]], scores[at[i]] = all_rows[i, chosen], all_scores[i, chosen]
            done, step = done + step, step * 2
        out = []
        for query_id, query, own in zip(query_ids, queries, rows, strict=True):
            own = own[own >= 0]
            first, exact = self.ranked(own, query)
            out.append((np.full(len(first[:k]), query_id), self.ids[own[first[:k]]], exact[first[:k]]))
        return tuple(np.concatenate(column) for column in zip(*out, strict=True))

    def verified(self, leaves: np.ndarray, query_ids: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and inner products of the vectors in each query's leaves, padded with -1 and -inf."""
        n, step = leaves.shape
        rows, scores = np.full((n * step, LEAF), -1), np.full((n * step, LEAF), -np.inf)
        by_leaf = np.argsort(leaves, axis=None, kind="stable")
        edges = np.searchsorted(leaves.ravel()[by_leaf], np.arange(len(self.tree.starts)))
        for leaf in np.unique(leaves):
            visits = by_leaf[edges[leaf] : edges[leaf + 1]]
            own = np.arange(self.tree.starts[leaf], self.tree.starts[leaf + 1])
            rows[visits, : len(own)] = own
            scores[visits, : len(own)] = queries[visits // step] @ self.rows[own].T
        rows, scores = rows.reshape(n, -1), scores.reshape(n, -1)
        itself = (rows >= 0) & (self.ids[rows] == query_ids[:, None])
        rows[itself], scores[itself] = -1, -np.inf
        return rows, scores

    def ranked(self, rows: np.ndarray, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the rows by inner product, greatest first and then least id; the products, summed alike for equal vectors."""
        exact = (self.rows[rows] * query).sum(axis=1)
        return np.lexsort([self.ids[rows], -exact]), exact


def nearest(embeddings: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The k nearest vectors found for each query: query_id, rank (from 1), vec_id, score.

    Both inputs have vec_id and embedding. Nearness is the inner product in double precision, ties
    go to the smaller vec_id, and a query's own row is no candidate of its. Queries with fewer
    candidates get all. Vectors that are null, zero, or hold null or non-finite components take no
    part. Every vector is indexed, in shards of about SHARD_VECTORS; queries visit every shard in
    blocks, and a shard passes on k results for each query. Needs distinct vec_ids in `queries`.
    """
    rows = vectors.usable(embeddings.select("vec_id", "embedding"))
    size = rows.agg(F.count("*"), F.max(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x))).first()
    shards, longest = max(1, -(-size[0] // SHARD_VECTORS)), math.sqrt(size[1] or 0) * (1 + 1e-9)
    asked = vectors.usable(queries.select("vec_id", "embedding"))
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    numbers = {"shards": F.lit(shards), "blocks": F.lit(blocks)}
    index = vectors.packed(rows.withColumn("shard", vectors.dealt(shards, 1)), "shard").withColumns(numbers)
    asked = vectors.packed(asked.withColumn("block", vectors.dealt(blocks, 2)), "block").withColumns(numbers)
    tasks = partitions_for(embeddings.sparkSession, shards * -(-blocks // vectors.VISITS), 1)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, shard = None, None
        for batch in batches:
            for number, block, ids, own in batch.itertuples(index=False):
                if block < 0:
                    held, shard = number, Shard(*vectors.unpacked(ids, own), longest)
                elif held == number:  # a shard that no vector was dealt to has no row
                    query_ids, found_ids, scores = shard.search(*vectors.unpacked(ids, own), k)
                    yield pd.DataFrame({"query_id": query_ids, "vec_id": found_ids, "score": scores})

    found = vectors.visited(index, asked, tasks=tasks).mapInPandas(search, "query_id long, vec_id long, score double")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
