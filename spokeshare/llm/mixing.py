"""Mix document sources to target weights by Sainte-Laguë apportionment of equal-sized blocks.

The mix is `share` times as many words as the documents hold. Sources share it by weight; no
source is read more than `most` times over, and what such a source cannot give is shared among
the others by weight again.

Documents are dealt into shards by a seeded hash. In each shard, a source's documents are laid end
to end in seeded order and cut into blocks of `BLOCK_WORDS` words. The shard's blocks are
apportioned to its sources by the highest quotients w / 1, w / 3, w / 5, ..., which gives every
source an integer quota, and the quota takes the first blocks in the seeded order, going round
again for repeats. So at most one document of a source and shard is cut, and shards need nothing
from one another.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeshare.llm.common import staged

#: White space between words, as a regular expression.
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 16
SHARD_WORDS = 1_000_000


def apportion(weights: np.ndarray, seats: int) -> np.ndarray:
    """Seats by highest quotient weight / (2 * seats so far + 1); ties go to the earlier entry.

    Every entry starts with what a divisor gives that is surely too large, so that only a few
    seats per entry are left for the quotients to award one by one.
    """
    total = weights.sum()
    if not total or seats <= 0:
        return np.zeros(len(weights), np.int64)
    given = np.maximum(0, np.floor(weights * (max(0, seats - len(weights)) / total) - 0.5)).astype(np.int64)
    heap = [(-w / (2 * s + 1), i) for i, (w, s) in enumerate(zip(weights, given, strict=True)) if w > 0]
    heapq.heapify(heap)
    for _ in range(seats - int(given.sum())):
        _, i = heap[0]
        given[i] += 1
        heapq.heapreplace(heap, (-weights[i] / (2 * given[i] + 1), i))
    return given


def source_targets(sized: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """One row per source: source, source_size, target (words).

    Sources take the weights in turn, in code point order with the null source last. A target is
    the smaller of `most` times the size and weight times a level common to all; the level comes
    from running sums over the sources, ordered by the level at which each reaches its limit.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("full_at", "place")
    listed = F.array(*[F.lit(float(w)) for w in weights])
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    levels = (
        totals.withColumn("place", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.element_at(listed, (F.col("place") % len(weights) + 1).cast("int")))
        .withColumn("limit", F.col("source_size") * F.lit(float(most)))
        .withColumn("full_at", F.col("limit") / F.col("weight"))
        .withColumn("wanted", F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share)))
        .withColumn("before", F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("open_weight", F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", (F.col("wanted") - F.coalesce("before", F.lit(0.0))) / F.col("open_weight"))
        # The first source that the level leaves below its limit sets the level for all.
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "place", "level"))).over(Window.partitionBy())["level"])
    )
    target = F.coalesce(F.least("limit", F.col("level") * F.col("weight")), F.col("limit"))
    return levels.select("source", "source_size", target.alias("target"))


def mix(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: int = 2, seed: int = 17) -> DataFrame:
    """Words that the mix takes from each document.

    One row for each input row: doc_id, source, size (words of the text), source_size, target
    (words wanted of its source), taken (words taken, repeats counted; at most `most` times the
    size). A document is taken whole some times over and then, if anything is left, by its first
    words. Null and empty texts have size 0 and give nothing. A null source is a source of its own.
    Rows with the same id count separately. The same input and seed give the same mix.
    """
    sized = staged(documents.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    shards = max(1, round((sized.agg(F.sum("size")).first()[0] or 0) / SHARD_WORDS))
    sized = sized.withColumn("shard", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(shards)).cast("int"))
    targets = source_targets(sized, weights, share, most)
    held = sized.groupBy("shard", "source").agg(F.sum("size").alias("held"))
    wanted = held.join(targets, held["source"].eqNullSafe(targets["source"])).select(
        "shard", held["source"], "held", "source_size", "target",
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size") * F.col("held") / BLOCK_WORDS).otherwise(0.0).alias("blocks"),
    )

    def quotas(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("source", na_position="last", kind="stable", ignore_index=True)
        given = apportion(shard["blocks"].to_numpy(), round(shard["blocks"].sum()))
        return shard.drop(columns="blocks").assign(quota=given * BLOCK_WORDS)

    quota = wanted.groupBy("shard").applyInPandas(quotas, "shard int, source string, held long, source_size long, target double, quota long")
    laid = Window.partitionBy("shard", "source").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = sized.withColumn("start", F.sum("size").over(laid) - F.col("size"))

    def overlap(taken_round: int) -> Column:
        left = F.col("quota") - F.col("held") * taken_round - F.col("start")
        return F.greatest(F.lit(0), F.least("size", left))

    on = (placed["shard"] == quota["shard"]) & placed["source"].eqNullSafe(quota["source"])
    return placed.join(quota, on).select(
        "doc_id", placed["source"], "size", "source_size", "target",
        sum((overlap(r) for r in range(1, most)), overlap(0)).cast("long").alias("taken"),
    )


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its n-th word, white space between words unchanged."""
    lead = F.when(text.rlike(f"^{SPACE}"), 1).otherwise(0)
    rest = F.element_at(F.split(text, SPACE, (n + lead + 1).cast("int")), -1)
    return F.regexp_replace(F.substring(text, F.lit(1), F.length(text) - F.length(rest)), f"{SPACE}$", "")


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The mix as documents: a row for each time a document is taken, with the input's columns.

    Whole takes keep the text; a part holds the document's first words, with n_chars to match.
    Documents of which the mix takes nothing are left out. Needs distinct doc_ids.
    """
    taken = mix(documents, **options).where("taken > 0").select("doc_id", "size", "taken")
    # Column references, not names: the documents may have columns of any name.
    text = documents["text"]
    whole, part = (taken["taken"] / taken["size"]).cast("int"), (taken["taken"] % taken["size"]).cast("int")
    none = F.array().cast("array<string>")
    texts = F.concat(F.array_repeat(text, whole), F.when(part > 0, F.array(first_words(text, part))).otherwise(none))
    both = documents.join(taken, documents["doc_id"] == taken["doc_id"])
    out = both.select(F.struct(*[documents[c] for c in documents.columns]).alias("document"), F.explode(texts).alias("mixed"))
    changed = {"text": F.col("mixed"), "n_chars": F.length("mixed").cast("long")}
    return out.select([changed.get(c, F.col("document")[c]).alias(c) for c in documents.columns])
