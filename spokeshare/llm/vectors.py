"""Embeddings as blocks: many vectors in one row, so that tasks work on matrices."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = "ids binary, vectors binary"
#: Query blocks that visit one copy of a shard.
VISITS = 64


def usable(embeddings: DataFrame) -> DataFrame:
    """Rows with an id and a vector that is not null or zero and holds only finite numbers.

    Vectors of another length than most take no part: they can't be compared.
    """
    zero = F.lit(0.0)
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    rows = embeddings.where("vec_id is not null and embedding is not null").where(finite & F.exists("embedding", lambda x: x != zero))
    length = rows.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.where(F.size("embedding") == (length["length"] if length else 0))


def packed(rows: DataFrame, *keys: str, weight: str | None = None) -> DataFrame:
    """One row for each block: the keys, ids, vectors (32-bit, row after row) and perhaps weights, in order of id."""
    kinds = dict(rows.dtypes)
    schema = ", ".join([*(f"{k} {kinds[k]}" for k in keys), BLOCK, *(["weights binary"] if weight else [])])

    def pack(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("vec_id")
        vectors = np.stack(block["embedding"].to_numpy()).astype(np.float32)
        columns = [*key, block["vec_id"].to_numpy(np.int64).tobytes(), vectors.tobytes()]
        columns += [block[weight].to_numpy(np.int64).tobytes()] if weight else []
        return pd.DataFrame({i: [c] for i, c in enumerate(columns)})

    return rows.groupBy(*keys).applyInPandas(pack, schema)


def unpacked(ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    names = np.frombuffer(ids, np.int64)
    return names, np.frombuffer(vectors, np.float32).reshape(len(names), -1)


def dealt(n_blocks: Column | int, seed: int) -> Column:
    """A block for each row by a seeded hash of its id."""
    return F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(n_blocks) if isinstance(n_blocks, int) else n_blocks).cast("int")


def visited(shards: DataFrame, queries: DataFrame, *keys: str, tasks: int) -> DataFrame:
    """Rows for tasks that search shards: each shard, followed by the query blocks that visit it.

    Both inputs are packed blocks with `keys` and with `shards` and `blocks`, the numbers of shards and
    query blocks there are for these keys; one has its `shard`, the other its `block`. Every block visits
    every shard. A shard is sent once for `VISITS` blocks, and a task holds one shard at a time. Returns
    keys, shard, block (-1: the shard itself), ids, vectors and the shards' weights, if they have any.
    """
    weights = ["weights"] if "weights" in shards.columns else []
    columns = [*keys, "shard", "part", "block", "ids", "vectors", *weights]
    parts = F.sequence(F.lit(0), F.floor((F.col("blocks") - 1) / VISITS).cast("int"))
    held = shards.withColumn("part", F.explode(parts)).withColumn("block", F.lit(-1))
    visits = queries.withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
    visits = visits.withColumn("part", F.floor(F.col("block") / VISITS).cast("int")).withColumns({w: F.lit(None).cast("binary") for w in weights})
    rows = held.select(columns).union(visits.select(columns))
    where = [*keys, "shard", "part"]
    return rows.repartition(tasks, *where).sortWithinPartitions(*where, "block").drop("part")
