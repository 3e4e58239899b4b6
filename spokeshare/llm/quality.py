"""Score the quality of documents from statistics of their text.

Random Fourier features approximate a Gaussian kernel over the statistics. Every partition sums
its part of the normal equations, Spark adds the parts up, and the solution is a ridge regression
of the labels. Isotonic regression on labelled documents that the ridge has not seen turns its
output into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeshare.llm.common import in_chunks, map_batches, remainder, staged
from spokeshare.llm.words import TEXT_AT_ONCE, WordHasher

STATISTICS = ("log_words", "log_word_length", "capitals", "digits", "punctuation", "signs", "distinct_words", "distinct_pairs", "repeats")
FEATURES = 128
KERNEL_WIDTH = 2.0
RIDGE = 0.1
#: A document's score is at least this if it is predicted to be good.
ACCEPTED = 0.3
BYTE_KINDS = {"capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "punctuation": b".,;:'\"?()-", "signs": b"!#$%&*+/<=>@[\\]^_`{|}~"}


def text_statistics(texts: list[str | None], hasher: WordHasher) -> np.ndarray:
    """A row of STATISTICS for each text; zeros for a text without words."""
    words = hasher.find(texts)
    codes = np.frombuffer(words.text, np.uint8)
    counts = words.counts
    some = np.maximum(counts, 1)
    ends = np.cumsum(counts)
    columns = {}
    for kind, letters in BYTE_KINDS.items():
        table = np.zeros(256, bool)
        table[list(letters)] = True
        so_far = np.concatenate([[0], np.cumsum(table[codes], dtype=np.int64)])
        columns[kind] = np.diff(so_far[words.bounds]) / np.maximum(np.diff(words.bounds) - 1, 1)
    lengths = np.concatenate([[0], np.cumsum(words.ends - words.starts)])
    columns["log_words"] = np.log1p(counts)
    columns["log_word_length"] = np.log1p(np.diff(lengths[np.concatenate([[0], ends])]) / some)
    pairs = words.hashes[:-1] * np.uint64(3) + words.hashes[1:]
    distinct, distinct_pairs, repeats = [], [], []
    for first, last in zip(ends - counts, ends, strict=True):
        own = words.hashes[first:last]
        distinct.append(len(np.unique(own)))
        distinct_pairs.append(len(np.unique(pairs[first : max(first, last - 1)])))
        repeats.append(np.count_nonzero(own[1:] == own[:-1]))
    columns["distinct_words"] = np.array(distinct) / some
    columns["distinct_pairs"] = np.array(distinct_pairs) / np.maximum(counts - 1, 1)
    columns["repeats"] = np.array(repeats) / np.maximum(counts - 1, 1)
    return np.stack([np.where(counts > 0, columns[s], 0.0) for s in STATISTICS], axis=1)


def with_statistics(documents: DataFrame) -> DataFrame:
    """doc_id and the array `statistics` of every whole text."""
    hasher: list[WordHasher] = []

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        hasher[:] = hasher or [WordHasher(lower=False)]
        rows = np.concatenate([text_statistics(t, hasher[0]) for t in in_chunks(batch, 1, TEXT_AT_ONCE)])
        values = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * len(STATISTICS), pa.int32()), pa.array(rows.ravel()))
        return pa.RecordBatch.from_arrays([batch.column(0), values], ["doc_id", "statistics"])

    return map_batches(documents.select("doc_id", "text"), run, "doc_id long, statistics array<double>")


class Model(NamedTuple):
    """Scaling of the statistics, ridge weights, and the steps of the calibration."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    levels: np.ndarray
    chances: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Random Fourier features of the scaled statistics, and a constant."""
        rng = np.random.Generator(np.random.PCG64(7))
        directions = rng.normal(0, 1 / KERNEL_WIDTH, (len(STATISTICS), FEATURES))
        phases = rng.uniform(0, 2 * np.pi, FEATURES)
        scaled = np.clip((statistics - self.centre) / self.scale, -6, 6)
        return np.hstack([np.sqrt(2 / FEATURES) * np.cos(scaled @ directions + phases), np.ones((len(statistics), 1))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(statistics), self.levels, self.chances)


def statistics_of(batch: pa.RecordBatch, column: int) -> np.ndarray:
    return batch.column(column).flatten().to_numpy().reshape(-1, len(STATISTICS))


def isotonic(levels: np.ndarray, good: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool neighbours until the share of good documents never falls; returns mean level and share."""
    pools: list[list[float]] = []
    for x, g, n in zip(levels, good, seen, strict=True):
        pools.append([x * n, g, n])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    pooled = np.array(pools)
    return pooled[:, 0] / pooled[:, 2], pooled[:, 1] / pooled[:, 2]


def fit(labelled: DataFrame) -> Model:
    """Train on rows of statistics, quality (0 or 1) and part (a number that splits the rows).

    Rows of part 4 calibrate and all others fit the ridge. Only sums reach the driver: one row of
    means, (FEATURES + 2)^2 / 2 sums of products, and counts for each thousandth of the output.
    Without labelled rows every score is 0.5.
    """
    fitted, calibrating = labelled.where("part <> 4"), labelled.where("part = 4")
    moments = fitted.agg(*[f(F.element_at("statistics", i + 1)) for f in (F.avg, F.stddev_pop) for i in range(len(STATISTICS))]).first()
    width = len(STATISTICS)
    if moments[0] is None:
        return Model(np.zeros(width), np.ones(width), np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))
    blank = Model(np.array(moments[:width]), np.maximum(np.array(moments[width:]), 1e-3), np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 2, FEATURES + 2))
        for batch in batches:
            rows = np.hstack([blank.features(statistics_of(batch, 0)), batch.column(1).to_numpy()[:, None]])
            total += rows.T @ rows
        cells = np.flatnonzero(np.triu(total))
        yield pa.RecordBatch.from_arrays([pa.array(cells, pa.int32()), pa.array(total.ravel()[cells])], ["cell", "value"])

    sums = np.zeros((FEATURES + 2) ** 2)
    for cell, value in fitted.select("statistics", "quality").mapInArrow(products, "cell int, value double").groupBy("cell").agg(F.sum("value")).collect():
        sums[cell] = value
    sums = sums.reshape(FEATURES + 2, FEATURES + 2)
    sums = sums + np.triu(sums, 1).T
    penalty = RIDGE * np.eye(FEATURES + 1)
    penalty[-1, -1] = 1e-6
    model = blank._replace(weights=np.linalg.solve(sums[:-1, :-1] + penalty, sums[:-1, -1]))

    def outputs(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.round(model.raw(statistics_of(batch, 0)), 3)), batch.column(1)], ["level", "quality"])

    counts = map_batches(calibrating.select("statistics", "quality"), outputs, "level double, quality int").groupBy("level").agg(F.sum("quality"), F.count("*")).orderBy("level").collect()
    if not counts:  # too few labels to hold any back: the ridge's output as it is
        return model._replace(levels=np.array([0.0, 1.0]), chances=np.array([0.0, 1.0]))
    levels, chances = isotonic(*np.array(counts, float).T)
    return model._replace(levels=levels, chances=chances)


def scored(documents: DataFrame, labels: DataFrame, held_out_part: int = 0) -> DataFrame:
    """Quality of every document: doc_id, held_out, score (0 to 1), predicted (1 if good).

    Labels count only for documents whose crc32(doc_id) modulo 5 is not `held_out_part`, and only
    where `quality` is not null. Null and empty texts are scored by their statistics, all zero.
    One row for each input row; the language, source and id of a document don't enter its score.
    """
    statistics = staged(with_statistics(documents).withColumn("part", remainder(F.col("doc_id"), 5)), "text-statistics")
    known = labels.where("quality is not null and doc_id is not null").select("doc_id", F.col("quality").cast("int").alias("quality"))
    model = fit(statistics.where(F.col("part") != held_out_part).join(known, "doc_id").select("statistics", "quality", "part"))

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = np.clip(model.score(statistics_of(batch, 2)), 0, 1)
        return pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(scores), pa.array((scores >= ACCEPTED).astype(np.int32))], ["doc_id", "held_out", "score", "predicted"])

    rows = statistics.select("doc_id", (F.col("part") == held_out_part).alias("held_out"), "statistics")
    return map_batches(rows, score, "doc_id long, held_out boolean, score double, predicted int")
