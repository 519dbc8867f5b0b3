"""From raw documents to packed training sequences, stage by stage.

Every stage takes the documents that the one before it kept and returns those it keeps, with the columns of the documents table; the last
returns the places of their tokens in sequences. ``run`` writes each result to the shared folder and reads it back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm import minhash_dedup, mixing, packing, quality, substring_dedup
from leadflow.llm.queries import MIXTURE_TREE, MIXTURE_WEIGHTS, TOKENIZER_FILE
from leadflow.llm.shared import materialise
from leadflow.llm.tokens import read_tokenizer


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects."""
    model = quality.fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.score_quality(docs, model).where("good").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 percent of its five-word shingles; equal rows stay once."""
    others = minhash_dedup.near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 13 words or more that an earlier document has; a document of which nothing is left goes."""
    cut = substring_dedup.remove_repeats(docs).where("n_removed = 0 or n_removed < n_words")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and choose documents so that domains, languages and sources reach their weights."""
    return mixing.mix_sources(docs, MIXTURE_TREE, MIXTURE_WEIGHTS).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 2048."""
    return packing.pack(docs, read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)))


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), "pipeline")
    return docs
