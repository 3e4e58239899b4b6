"""Helpers shared by the operators: held-out splits, staged tables and Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeshare.session import scratch_path

#: Lower-cases A-Z in UTF-8 bytes and leaves every other byte alone.
LOWER_ASCII = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def remainder(doc_id: Column, modulus: int) -> Column:
    """crc32 of the id as text, modulo `modulus`; -1 for a null id, which no split holds out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % modulus, F.lit(-1))


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write a result once to the session's shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, so a lost executor costs its
    running tasks and not the steps before. A local session without such a folder gets its own.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def parts_of(batch: pa.RecordBatch, column: int, size: int) -> Iterator[pa.RecordBatch]:
    """The rows in order, in parts with about `size` bytes of text in a column; a longer text has its own."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    reached = np.cumsum(lengths.astype(np.int64)) // size
    edges = [0, *(np.flatnonzero(np.diff(reached)) + 1).tolist(), batch.num_rows]
    for first, last in zip(edges, edges[1:], strict=False):
        if last > first:
            yield batch.slice(first, last - first)


def in_chunks(batch: pa.RecordBatch, column: int, size: int) -> Iterator[list[str | None]]:
    """The texts of those parts."""
    for part in parts_of(batch, column, size):
        yield part.column(column).to_pylist()


def map_batches(df: DataFrame, per_batch: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply a function to each Arrow batch of rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield per_batch(batch)

    return df.mapInArrow(run, schema)


def partitions_for(spark: SparkSession, rows: int, rows_each: int) -> int:
    """Partitions that hold about `rows_each` rows, and no fewer than the session shuffles into."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // rows_each))
