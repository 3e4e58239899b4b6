"""Identify the language of documents from character n-grams.

A text is the sequence of its letters in lower case, with one mark for whatever stands between
them. Runs of one to three characters are hashed to `BUCKETS` features and weighted by TF-IDF.
A multinomial logistic regression, trained with the follow-the-regularised-leader rule and an
elastic-net penalty, leaves most weights at zero; a temperature, fitted on documents that the
training has not seen, makes its probabilities honest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeshare.llm.common import map_batches, remainder

BUCKETS = 1 << 15
#: Documents of each language that may train the classifier; document frequencies come from all.
SAMPLE_OF_LANGUAGE = 800
ALPHA, BETA, LASSO, RIDGE = 0.5, 1.0, 0.02, 0.01
EPOCHS = 3
UNDETERMINED = "und"


@lru_cache(maxsize=1)
def letter_codes() -> np.ndarray:
    """A number for each code point: its own if it is a letter, else 0."""
    return np.array([c if chr(c).isalpha() else 0 for c in range(0x110000)], np.uint32)


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of a whole text and how often each occurs; nothing without a letter."""
    letters = letter_codes()[np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)]
    letters = letters[(letters != 0) | np.concatenate([[True], letters[:-1] != 0])[: len(letters)]]
    if not letters.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    one = np.concatenate([[0], letters, [0]]).astype(np.uint32) * np.uint32(0x9E3779B1)
    two = (one[:-1] ^ (one[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA6B) + one[1:]
    three = (two[:-1] ^ (two[:-1] >> np.uint32(13))) * np.uint32(0xC2B2AE35) + one[2:]
    counts = np.bincount(np.concatenate([one, two, three]) >> np.uint32(17), minlength=BUCKETS)
    found = np.flatnonzero(counts)
    return found, counts[found]


class Model(NamedTuple):
    languages: list[str]
    rarity: np.ndarray  # inverse document frequency of each bucket
    weights: np.ndarray  # buckets x languages
    temperature: float

    def vector(self, found: np.ndarray, counts: np.ndarray) -> np.ndarray:
        values = np.log1p(counts) * self.rarity[found]
        return values / (np.sqrt(values @ values) or 1.0)

    def chances(self, found: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return softmax(self.vector(found, counts) @ self.weights[found] / self.temperature)

    def predict(self, text: str | None) -> tuple[str, float]:
        found, counts = ngram_counts(text)
        if not len(found) or not self.languages:
            return UNDETERMINED, 0.0
        chances = self.chances(found, counts)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def leader(total: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """Weights that the elastic net leaves for summed gradients: zero within LASSO of zero."""
    pulled = np.sign(total) * LASSO - total
    return np.where(np.abs(total) <= LASSO, 0.0, pulled / ((BETA + np.sqrt(squares)) / ALPHA + RIDGE))


def train(rows: list[tuple[int, np.ndarray, np.ndarray]], languages: list[str], rarity: np.ndarray) -> Model:
    """Follow the regularised leader over (language, buckets, counts) rows; every fifth row sets the temperature."""
    total, squares = np.zeros((2, BUCKETS, len(languages)))
    model = Model(languages, rarity, total, 1.0)
    rng = np.random.Generator(np.random.PCG64(11))
    held = rows[::5] if len(rows) >= 50 else []
    learning = [r for i, r in enumerate(rows) if i % 5] if held else rows
    for _ in range(EPOCHS):
        for i in rng.permutation(len(learning)):
            label, found, counts = learning[i]
            x = model.vector(found, counts)
            weights = leader(total[found], squares[found])
            error = softmax(x @ weights)
            error[label] -= 1
            gradient = x[:, None] * error
            more = squares[found] + gradient**2
            total[found] += gradient - (np.sqrt(more) - np.sqrt(squares[found])) / ALPHA * weights
            squares[found] = more
    model = model._replace(weights=leader(total, squares))
    if held:
        outputs = np.stack([model.vector(f, c) @ model.weights[f] for _, f, c in held])
        labels = np.array([label for label, _, _ in held])
        losses = {t: -np.log(softmax(outputs / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in np.geomspace(0.02, 5, 60)}
        model = model._replace(temperature=min(losses, key=losses.get))
    return model


def fit(training: DataFrame) -> Model:
    """Train on rows of doc_id, text and lang.

    Document frequencies cover every row. The classifier itself learns from about
    SAMPLE_OF_LANGUAGE rows of each language, chosen by a hash of the id.
    """

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for text in batch.column(0):
                seen[ngram_counts(text.as_py())[0]] += 1
            seen[BUCKETS] += batch.num_rows
        found = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(seen[found])], ["bucket", "seen"])

    seen = np.zeros(BUCKETS + 1, np.int64)
    for bucket, n in training.select("text").mapInArrow(frequencies, "bucket int, seen long").groupBy("bucket").agg(F.sum("seen")).collect():
        seen[bucket] = n
    rarity = np.log((1 + seen[BUCKETS]) / (1 + seen[:BUCKETS])) + 0.1
    sizes = {r["lang"]: r["count"] for r in training.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    share = F.lit(0.0)
    for lang in languages:
        share = F.when(F.col("lang") == lang, SAMPLE_OF_LANGUAGE / sizes[lang]).otherwise(share)
    chosen = training.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)

    def grams(batch: pa.RecordBatch) -> pa.RecordBatch:
        pairs = [ngram_counts(t.as_py()) for t in batch.column(2)]
        arrays = [pa.array([p[k].astype(np.int32) for p in pairs], pa.list_(pa.int32())) for k in (0, 1)]
        return pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *arrays], ["doc_id", "lang", "found", "counts"])

    sample = map_batches(chosen.select("doc_id", "lang", "text"), grams, "doc_id long, lang string, found array<int>, counts array<int>").toArrow().sort_by("doc_id")
    place = {lang: i for i, lang in enumerate(languages)}
    rows = [(place[lang.as_py()], f.values.to_numpy(), c.values.to_numpy()) for lang, f, c in zip(*(sample.column(i) for i in (1, 2, 3)), strict=True) if len(f.values)]
    return train(rows, languages, rarity)


def identified(documents: DataFrame, held_out_part: int = 2) -> DataFrame:
    """Language of every document: doc_id, held_out, lang_pred, score (probability of lang_pred).

    Learns from documents with a language whose crc32(doc_id) modulo 4 is not `held_out_part`.
    Predictions read the whole text and nothing else. A text that is null or has no letter, and
    every text if there is nothing to learn from, is `und` with score 0. One row for each input row.
    """
    rows = documents.select("doc_id", "text", "lang", (remainder(F.col("doc_id"), 4) == held_out_part).alias("held_out"))
    model = fit(rows.where("lang is not null and not held_out"))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [shared.value.predict(t.as_py()) for t in batch.column(2)]
        columns = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
        return pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], ["doc_id", "held_out", "lang_pred", "score"])

    return map_batches(rows.select("doc_id", "held_out", "text"), predict, "doc_id long, held_out boolean, lang_pred string, score double")
