"""The operators applied to the tables of a data folder; each job takes (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeshare.llm import (
    bpe,
    divergence,
    language,
    lm,
    minhash,
    mixing,
    near_vectors,
    neighbours,
    quality,
    ranked_search,
    repeats,
    secrets,
    token_counts,
)

WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sha256(text: F.Column) -> F.Column:
    return F.sha2(F.encode(text, "utf-8"), 256)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again: token count and digests of ids and text."""
    vocabulary = bpe.read_vocabulary(tokenizer_file(WORD_VOCABULARY))
    decoded = bpe.decode(bpe.encode(documents(spark, data_dir), vocabulary), vocabulary)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        sha256(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
        sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all documents to source weights 5, 2, 1 takes from each document."""
    return mixing.mix(documents(spark, data_dir)).select("doc_id", "size", "source_size", "target", "taken")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern, a digest of the pattern spans, and all spans."""
    found = secrets.summary(documents(spark, data_dir))

    def listed(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> F.Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s["kind"] != "random")
    counts = map(count, secrets.BASE)
    return found.select("doc_id", *counts, sha256(listed(base)).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share 85 % of their shingles, and the one kept of each."""
    return minhash.near_duplicates(documents(spark, data_dir), percent=85)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    return quality.scored(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from those whose language is known."""
    return language.identified(documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a language model of the corpus."""
    return lm.scored(documents(spark, data_dir))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and tokens of every document under the ranked piece vocabulary."""
    return token_counts.counted(documents(spark, data_dir), token_counts.ranked_pieces(tokenizer_file(PIECE_VOCABULARY)))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, by inner product."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return neighbours.nearest(embeddings, embeddings.where("vec_id % 20 = 0"), k=20)


def vector_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of equally labelled embeddings with a cosine of at least 0.98."""
    return near_vectors.near_duplicates(spark.read.parquet(f"{data_dir}/embeddings.parquet"), similarity=0.98)


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that fit each benchmark item best by the words they share."""
    return ranked_search.best_documents(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"), k=20)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of every document that passages of 200 bytes found elsewhere cover, and a digest of the rest."""
    found = repeats.without_repeats(documents(spark, data_dir), length=200)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the sources of each language differ in their words, and the words that mark each."""
    return divergence.source_divergence(documents(spark, data_dir))
