"""Near-duplicate embeddings: every vector is compared with all others of its label.

Only vectors with the same label are compared. Equal vectors are one, however many there are.
The distinct vectors of a label are dealt into shards and, apart from that, into blocks. Each block
is compared with each shard as matrices, so every link is found from both of its ends. A search in
a graph of neighbours would miss some links, and takes longer on shards of this size. Links are
confirmed in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeshare.llm import vectors
from spokeshare.llm.common import partitions_for, staged
from spokeshare.llm.components import components

SHARD_VECTORS, QUERY_BLOCK = 8192, 2048
#: Queries that are compared at a time.
TOGETHER = 256
#: Single precision may miss a similarity by this much; what lies within is decided in double precision.
ROUNDING = 1e-5


def unit(rows: np.ndarray) -> np.ndarray:
    rows = rows.astype(np.float64)
    scale = np.abs(rows).max(axis=1, keepdims=True)
    return rows / scale / np.linalg.norm(rows / scale, axis=1, keepdims=True)


def least_reached(a: np.ndarray, b: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each node, the least id among the nodes that links a-b reach."""
    reached = ids.copy()
    while True:
        before = reached.copy()
        both = np.minimum(reached[a], reached[b])
        np.minimum.at(reached, a, both)
        np.minimum.at(reached, b, both)
        if np.array_equal(before, reached):
            return reached


def linked_nodes(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, weights: np.ndarray, similarity: float) -> pd.DataFrame:
    """Links between a block of queries and a shard, as a row for each node that has any.

    id; least: the least id that these links reach, so that the rows span the links' components;
    n: vectors linked with the node as a query, equal ones counted each. `TOGETHER` queries at a time
    are compared and summed up, and a vector of the shard may have a row for each time.
    """
    queries, rows = unit(queries), unit(rows)
    single = rows.astype(np.float32).T
    found = [pd.DataFrame({"id": ids[:0], "least": ids[:0], "n": ids[:0]})]
    for first in range(0, len(queries), TOGETHER):
        own, names = queries[first : first + TOGETHER], query_ids[first : first + TOGETHER]
        q, row = np.nonzero(own.astype(np.float32) @ single >= similarity - ROUNDING)
        parts = range(0, len(q), 65_536)
        cosines = [(own[q[i : i + 65_536]] * rows[row[i : i + 65_536]]).sum(axis=1) for i in parts]
        sure = (np.concatenate([*cosines, np.empty(0)]) >= similarity) & (names[q] != ids[row])
        q, row = q[sure], row[sure]
        nodes, at = np.unique(np.concatenate([names[q], ids[row]]), return_inverse=True)
        n = np.bincount(at[: len(q)], weights[row], minlength=len(nodes)).astype(np.int64)
        found.append(pd.DataFrame({"id": nodes, "least": least_reached(at[: len(q)], at[len(q) :], nodes), "n": n}))
    return pd.concat(found, ignore_index=True)


def near_duplicates(embeddings: DataFrame, similarity: float = 0.98) -> DataFrame:
    """Components of vectors with equal labels and a cosine of at least `similarity`.

    One row for each input row: vec_id, n_links (other vectors linked with it), component_id (the
    least vec_id that links reach, its own included), kept (whether it is that one). Vectors that
    are null, zero, or hold null or non-finite components, and rows without a label, are linked
    with nothing. Needs distinct vec_ids.
    """
    labelled = vectors.usable(embeddings.select("vec_id", "embedding", "label").where("label is not null"))
    distinct = staged(labelled.groupBy("label", "embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")), "distinct-vectors")
    sizes = distinct.groupBy("label").agg(F.ceil(F.count("*") / SHARD_VECTORS).cast("int").alias("shards"), F.ceil(F.count("*") / QUERY_BLOCK).cast("int").alias("blocks"))
    dealt = distinct.withColumnRenamed("first", "vec_id").join(sizes, "label")
    # Few rows, and each much work: an explicit number of partitions, which Spark doesn't merge again.
    tasks = partitions_for(embeddings.sparkSession, distinct.count(), QUERY_BLOCK)
    in_shards = dealt.withColumn("shard", vectors.dealt(F.col("shards"), 1)).repartition(tasks, "label", "shard")
    shards = vectors.packed(in_shards, "label", "shards", "blocks", "shard", weight="copies")
    asked = vectors.packed(dealt.withColumn("block", vectors.dealt(F.col("blocks"), 2)), "label", "shards", "blocks", "block")
    visits = vectors.visited(shards, asked, "label", tasks=tasks)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, shard = None, ()
        for batch in batches:
            for label, number, block, ids, rows, weights in batch.itertuples(index=False):
                if block < 0:
                    held, shard = (label, number), (*vectors.unpacked(ids, rows), np.frombuffer(weights, np.int64))
                elif held == (label, number):  # a shard that no vector was dealt to has no row
                    yield linked_nodes(*vectors.unpacked(ids, rows), *shard, similarity)

    found = staged(visits.mapInPandas(search, "id long, least long, n long"), "vector-links")
    joined = components(found.select("id", "least"))
    own = labelled.join(distinct, ["label", "embedding"]).select("vec_id", "first", "copies")
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    known = own.join(counts, own["first"] == counts["id"], "left").drop("id").join(joined, own["first"] == joined["id"], "left")
    result = known.select("vec_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "first").alias("component_id"))
    return embeddings.select("vec_id").join(result, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "vec_id") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
