"""The operators with production parameters, each over a whole table of a folder.

Every function takes the session and the folder that holds ``<table>.parquet``.
"""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm import divergence, embedding_dedup, fingerprints, html_extract, minhash_dedup, mixing, packing, quality, substring_dedup, token_files, toxicity, warc
from leadflow.llm.tokens import read_tokenizer
from leadflow.session import new_run_dir

#: The tokenizer file of the token queries, in the folder that TOKENIZER_DIR names.
TOKENIZER_FILE = "byte_bpe_50k.json"

#: The mixture's tree. The sources have no domains of their own, so they are dealt to three by their names.
MIXTURE_TREE = {"domain": "concat('domain', crc32(coalesce(source, '')) % 3)", "lang": "lang", "source": "source"}
MIXTURE_WEIGHTS = {"domain": {"domain0": 3, "domain1": 2, "domain2": 2}, "lang": {"en": 5, "de": 2, "fr": 2, "es": 2}}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer() -> str:
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of embeddings with equal labels and a cosine of 0.93 or more."""
    return embedding_dedup.near_duplicate_vectors(_table(spark, folder, "embeddings"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    return html_extract.extract_pages(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def token_files_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to files and read back each document's place, size and checksum."""
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), path, _tokenizer(), end_id=2)
    return token_files.read_token_files(spark, path, with_ids=False)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of earlier documents, and a digest of the words kept."""
    cut = substring_dedup.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"), window=13)
    kept = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept.cast("binary"), 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share 80 percent of their word pairs."""
    return minhash_dedup.near_duplicates(_table(spark, folder, "documents"), replace(minhash_dedup.DEFAULT_RULE, shingle_words=2))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, how it follows an edit of half the text, and how many documents are as near as lightly edited copies."""
    found = fingerprints.edit_likeness(_table(spark, folder, "documents"))
    near = fingerprints.near_counts(found.select(F.unhex("fingerprint").alias("fingerprint")))
    near = near.select(F.lower(F.hex("fingerprint")).alias("fingerprint"), "n_near")
    return found.join(near, "fingerprint").select(*found.columns, "n_near")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A place for every piece of every document in sequences of 2048 tokens."""
    return packing.pack(_table(spark, folder, "documents"), _tokenizer(), size=2048, end_id=0)


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a mixture as large as the table, by domain, language and source; at most four epochs."""
    mixed = mixing.mix_sources(_table(spark, folder, "documents"), MIXTURE_TREE, MIXTURE_WEIGHTS)
    return mixed.select("doc_id", "epoch", "lang", "source", mixing.word_count(F.col("text")).alias("n_words"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its toxicity. The labels have two categories; low quality comes first in the chain."""
    docs = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels, ("low_quality", "toxic")))
    score = F.col("toxicity.toxic")
    return scored.select("doc_id", (score >= 0.5).alias("toxic"), score.alias("toxic_score"), F.col("toxicity.low_quality").alias("low_quality_score"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality from its own form and its source and language."""
    docs = _table(spark, folder, "documents")
    scored = quality.score_quality(docs, quality.fit_quality(docs, _table(spark, folder, "labels")))
    return scored.select("doc_id", F.col("good").alias("kept"), "quality_score", "document_score", "site_score")


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source of documents is from the others of its language, and its ten most telling terms."""
    return divergence.audit_sources(_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and read back, in the order of their index, what each record holds or refers to."""
    path = new_run_dir(spark, "archives")
    warc.write_archives(_table(spark, folder, "pages"), path)
    found = warc.capture_index(warc.read_archives(spark, path).drop("payload"))
    page = lambda record: F.regexp_extract(record, "<page:(.+)>", 1).cast("long")
    refers_to = F.when(F.col("refers_to").isNotNull(), page("refers_to"))
    return found.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", refers_to.alias("refers_to"))
