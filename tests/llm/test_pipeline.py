"""The pipeline keeps clean documents, one of each group of copies, and places all that it keeps."""

from __future__ import annotations

import os

import corpus_pipeline
from tests.conftest import data_root


def test_stages_keep_columns_and_clean_documents(spark):
    folder = os.path.join(data_root(), "sf0.01")
    source = docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.materialise(stage(spark, docs, folder), "pipeline-test")
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        if name != "packing":
            assert docs.columns == source.columns and kept[name]
    good = {r.doc_id for r in spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1").collect()}
    assert len(good & kept["quality classifier"]) >= 0.99 * len(good)
    assert kept["near duplicates"] < kept["quality classifier"]
    assert kept["packing"] == kept["source mixing"]
    assert docs.columns[-2:] == ["sequence_id", "offset"]
