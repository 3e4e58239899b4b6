"""The corpus pipeline, stage by stage, on a small folder of documents."""

import os

import corpus_pipeline
from spokeshare.llm.common import staged


def test_stages_keep_the_columns_and_take_effect(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, {"start": docs.count()}
    for name, stage in corpus_pipeline.STAGES:
        docs = staged(stage(spark, docs, folder), name)
        left[name] = docs.select("doc_id").distinct().count()
        assert docs.columns == (columns if name != "encode" else ["doc_id", "ids"])
    assert left["start"] > left["quality"] > left["near_duplicates"] == left["secrets"] >= left["mix"] == left["encode"] > 0
