"""Near-duplicate documents by min-max hashing.

A document is the set of its distinct shingles of five words. Under each permutation of the
shingles, both the least and the greatest value are kept; two sets agree in either with the
probability of their Jaccard similarity, so half the permutations give a signature of full length.
Bands of the signature bring likely links together, and every link is confirmed on the full sets.

Groups of copies may be very large, so pairs within a band are never listed:

1. Documents with equal sets are one, however many there are.
2. In each band, all documents are compared with one centre. This joins most groups.
3. Bands that still hold several components are finished exactly: their documents are compared
   in blocks of `BLOCK` by a matrix product, and a block pair returns a spanning forest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeshare.llm.common import in_chunks, map_batches, staged
from spokeshare.llm.components import components
from spokeshare.llm.words import TEXT_AT_ONCE, WordHasher, mixed, odd_numbers

SHINGLE_WORDS = 5
#: Chance that a link of just the wanted similarity shares no band.
MISSED = 1e-5
BLOCK = 256
WORD_FACTORS = odd_numbers(SHINGLE_WORDS, np.uint64, 1)
MULTIPLIERS, SHIFTS, BAND_FACTORS = odd_numbers(4096, np.uint32, 2), odd_numbers(4096, np.uint32, 3), odd_numbers(256, np.uint64, 4)


def shingle_sets(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text in order, and how many each text has.

    A text of fewer words than a shingle has its whole sequence as the only one.
    """
    n = len(hashes)
    ends = np.cumsum(counts)
    left = np.repeat(ends, counts) - np.arange(n)  # words from here to the end of the text
    padded = np.concatenate([hashes, np.zeros(SHINGLE_WORDS, np.uint64)])
    total = np.zeros(n, np.uint64)
    for k, factor in enumerate(WORD_FACTORS):
        total += np.where(left > k, padded[k : k + n], np.uint64(0)) * factor
    first = np.zeros(n, bool)
    first[(ends - counts)[counts > 0]] = True
    keep = (left >= SHINGLE_WORDS) | first
    shingles = mixed(total)[keep]
    kept = np.where(counts > 0, np.maximum(counts - SHINGLE_WORDS + 1, 1), 0)
    edges = np.concatenate([[0], np.cumsum(kept)])
    sets = [np.unique(shingles[a:b]) for a, b in zip(edges, edges[1:], strict=False)]
    return np.concatenate(sets), np.array([len(s) for s in sets])


def banding(percent: int) -> tuple[int, int]:
    """Bands, and values in each, for links of at least this similarity in percent.

    A band agrees for about a fifth of the links at the limit; below it that chance falls fast.
    """
    similarity = percent / 100
    values = max(1, round(math.log(0.2) / math.log(similarity))) if percent < 100 else 16
    bands = math.ceil(math.log(MISSED) / math.log(1 - similarity**values)) if percent < 100 else 1
    return bands + bands * values % 2, values


def signatures(shingles: np.ndarray, sizes: np.ndarray, length: int) -> np.ndarray:
    """Least and greatest value under length / 2 permutations, a row for each text with shingles."""
    starts = (np.cumsum(sizes) - sizes)[sizes > 0]
    high = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(starts), length), np.uint32)
    for k in range(length // 2 if len(starts) else 0):
        value = high * MULTIPLIERS[k] + SHIFTS[k]
        out[:, 2 * k] = np.minimum.reduceat(value, starts)
        out[:, 2 * k + 1] = np.maximum.reduceat(value, starts)
    return out


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key for each band, which also tells the band."""
    values = signature.reshape(len(signature), bands, -1).astype(np.uint64)
    return mixed((values * BAND_FACTORS[: values.shape[2]]).sum(axis=2, dtype=np.uint64) + np.arange(bands, dtype=np.uint64)).view(np.int64)


def sets_in(batch: pa.RecordBatch, hasher: WordHasher) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for texts in in_chunks(batch, 1, TEXT_AT_ONCE):
        yield shingle_sets(*hasher(texts))


def signed(documents: DataFrame, percent: int) -> DataFrame:
    """doc_id, n_shingles, same (a digest that equal sets share) and band keys of every document."""
    bands, values = banding(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in (b for b in batches if b.num_rows):
            sizes, same, keys = [], [], []
            for shingles, n in sets_in(batch, hasher):
                found = band_keys(signatures(shingles, n, bands * values), bands)
                starts = (np.cumsum(n) - n)[n > 0]
                # Two sums of mixed hashes: 128 bits that tell sets apart.
                sums = [np.add.reduceat(mixed(shingles + np.uint64(k)), starts) if len(starts) else np.empty(0, np.uint64) for k in (1, 2)]
                digest = iter(np.stack(sums, axis=1))
                key = iter(found)
                sizes.append(n)
                same += [next(digest).tobytes() if k else None for k in n]
                keys += [next(key) if k else None for k in n]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(sizes).astype(np.int64)), pa.array(same, pa.binary()), pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "same", "bands"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, same binary, bands array<long>")


def full_sets(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """id and shingles (sorted 64-bit hashes as bytes) of the documents whose ids are listed."""
    wanted = documents.select(F.col("doc_id").alias("id"), "text").join(ids, "id", "left_semi")
    hasher: list[WordHasher] = []

    def sets(batch: pa.RecordBatch) -> pa.RecordBatch:
        hasher[:] = hasher or [WordHasher()]
        out: list[bytes] = []
        for shingles, n in sets_in(batch, hasher[0]):
            out += [s.tobytes() for s in np.split(shingles, np.cumsum(n)[:-1])]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.binary())], ["id", "shingles"])

    return map_batches(wanted, sets, "id long, shingles binary")


def linked(a: bytes, b: bytes, percent: int) -> bool:
    """Whether 100 * shared >= percent * all, for two sorted sets."""
    both = np.concatenate([np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)])
    both.sort(kind="stable")
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * shared >= percent * (len(both) - shared)


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs a, b whose full sets are as similar as wanted."""
    first = pairs.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("right")), "b")
    both = first.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("left")), "a")

    def check(batch: pa.RecordBatch) -> pa.RecordBatch:
        keep = [linked(x.as_py(), y.as_py(), percent) for x, y in zip(batch.column(2), batch.column(3), strict=True)]
        return batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return map_batches(both.select("a", "b", "left", "right"), check, "a long, b long")


def forest(unit: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links that span the components among the documents of a pair of blocks."""
    sets = [np.frombuffer(s, np.uint64) for s in unit["shingles"]]
    sizes = np.array([len(s) for s in sets])
    names, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = np.zeros((len(sets), len(sets)), np.float32)
    place = np.cumsum(seen > 1) - 1  # shingles of one document alone are in no intersection
    use = seen[column] > 1
    row, column = row[use], place[column[use]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [first, first + 4096])
        part = np.zeros((len(sets), 4096), np.float32)
        part[row[a:b], column[a:b] - first] = 1
        shared += part @ part.T
    together = shared.astype(np.int64)
    links = 100 * together >= percent * (sizes[:, None] + sizes - together)
    ids, left, out = unit["id"].to_numpy(), np.ones(len(sets), bool), []
    for start in range(len(sets)):
        reached = [start] if left[start] else []
        left[start] = False
        while reached:
            near = np.flatnonzero(links[reached.pop()] & left)
            left[near] = False
            reached += near.tolist()
            out += [(ids[start], ids[n]) for n in near]
    return pd.DataFrame(out, columns=["a", "b"], dtype=np.int64)


def in_block_pairs(members: DataFrame) -> DataFrame:
    """Deal the documents of each cluster into blocks, and each block to every pair it is part of."""
    sizes = members.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = members.join(sizes, "cluster").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    placed = dealt.withColumn("other", F.explode(others))
    return placed.select("cluster", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"), "id")


def near_duplicates(documents: DataFrame, percent: int = 80) -> DataFrame:
    """Components of documents whose shingle sets are similar.

    One row for each input row: doc_id, n_shingles (size of the set), component_id (least doc_id
    that links reach, its own included), kept (whether it is that document). Documents are linked
    when 100 * shared shingles >= percent * all shingles. Words are runs outside white space with
    A-Z in lower case; a text of fewer than five words is one shingle. A null, empty or blank text
    has an empty set and is linked with nothing. Needs distinct doc_ids; a null doc_id is linked
    with nothing.
    """
    marked = staged(signed(documents, percent), "signatures")
    usable = marked.where("doc_id is not null and n_shingles > 0")
    # Equal sets: one representative each.
    # Staged, so that Spark can split the join where one text has very many copies.
    first = staged(usable.groupBy("same").agg(F.min("doc_id").alias("first")), "firsts")
    copies = staged(usable.select("doc_id", "same").join(first, "same").where("doc_id <> first").select("doc_id", "first"), "copies")
    distinct = usable.join(copies, "doc_id", "left_anti")
    banded = distinct.select(F.col("doc_id").alias("id"), F.explode("bands").alias("band"))
    centres = banded.groupBy("band").agg(F.min("id").alias("centre"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = staged(banded.join(centres, "band"), "bands")
    sets = staged(full_sets(documents, members.select("id").distinct()), "shingles")
    # Every document of a band against the band's centre.
    pairs = members.where("id <> centre").select(F.col("centre").alias("a"), F.col("id").alias("b")).distinct()
    links = staged(confirmed(pairs, sets, percent), "near")
    # Bands that hold several components still: their documents, clustered by shared bands.
    joined = components(links)
    open_members = members.join(joined, "id", "left").select("band", "centre", "id", F.coalesce("component_id", "id").alias("own"))
    several = open_members.groupBy("band").agg(F.min("own").alias("least"), F.max("own").alias("greatest")).where("least <> greatest and least is not null")
    clustered = components(open_members.join(several.select("band"), "band", "left_semi").select("centre", "id"))
    units = in_block_pairs(clustered.select(F.col("component_id").alias("cluster"), "id")).join(sets, "id")
    rest = units.groupBy("cluster", "first", "second").applyInPandas(lambda unit: forest(unit, percent), "a long, b long")
    # Copies take no part in the search for components: each has that of its representative.
    joined = staged(components(links.union(rest)), "components")
    copied = copies.join(joined, copies["first"] == joined["id"], "left").select("doc_id", F.coalesce("component_id", "first").alias("component_id"))
    found = joined.withColumnRenamed("id", "doc_id").unionByName(copied)
    return marked.join(found, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "doc_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )
