"""A corpus pipeline: from raw documents to the token ids of a training mix.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is written as Parquet and
read again as the next stage's documents. All stages but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeshare.llm import bpe, minhash, mixing, quality, secrets
from spokeshare.llm.common import staged
from spokeshare.llm.jobs import WORD_VOCABULARY, tokenizer_file


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose doc_id is not in `rejected`, which is the smaller side of the join."""
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out the documents that the quality classifier rejects; it learns from the folder's labels."""
    scores = quality.scored(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return without(docs, scores.where(F.col("predicted") == 0))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares at least 80 % of its shingles."""
    return without(docs, minhash.near_duplicates(docs, percent=80).where("not kept"))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace every secret in the texts by a mark; all documents stay."""
    return secrets.redacted(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents by source weight, some twice and some not at all; one row for each time."""
    return mixing.mixed_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """doc_id and token ids of every row of the mix."""
    return bpe.encode(docs, bpe.read_vocabulary(tokenizer_file(WORD_VOCABULARY)))


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mix", mix_sources),
    ("encode", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stages to the folder's documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name)
    return docs
