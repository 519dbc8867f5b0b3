"""Every operator on documents and every stage of the pipeline takes odd rows, clashing column names and empty tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from leadflow.llm import divergence, fingerprints, minhash_dedup, mixing, packing, quality, substring_dedup, token_files, toxicity
from leadflow.llm.queries import MIXTURE_TREE, MIXTURE_WEIGHTS, TOKENIZER_FILE
from leadflow.llm.tokens import read_tokenizer
from leadflow.session import new_run_dir

#: Names that the operators use for columns of their own.
CLASHING = "chunk cut epochs rest partly mean spread strength n good_ part number block row id tokens budget rank term share hash class fold".split()
TOKENIZER = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


@pytest.fixture(scope="module")
def odd_documents(spark):
    """Made-up texts: nulls in every column, empty, very long and repeated ones."""
    prose = [" ".join(f"w{(i * k) % 97}" for k in range(60)) + "." for i in range(12)]
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in enumerate(prose)]
    rows += [(20, None, "en", "s1", None), (21, "", None, "s1", 0), (22, "word " * 30_000, "de", None, 9), (None, prose[0], None, None, None), (23, prose[1], "en", "s1", 1)]
    docs = spark.createDataFrame(rows + rows[-5:], "doc_id long, text string, lang string, source string, n_chars long")
    return docs.withColumns({c: F.lit(c) for c in CLASHING})


@pytest.fixture(scope="module")
def folder(spark):
    path = new_run_dir(spark, "odd-tables")
    spark.createDataFrame([(i, i % 2, (i // 2) % 2) for i in range(12)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def labels(spark, folder):
    return spark.read.parquet(f"{folder}/labels.parquet")


def token_round_trip(spark, docs, folder):
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(docs, path, TOKENIZER, 2)
    return token_files.read_token_files(spark, path)


#: Operators with the least and most rows that they return for n documents.
OPERATORS = {
    "quality": (lambda spark, docs, folder: quality.score_quality(docs, quality.fit_quality(docs, labels(spark, folder))), 1, 1),
    "toxicity": (lambda spark, docs, folder: toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels(spark, folder), ("quality", "toxic"))), 1, 1),
    "repeats": (lambda spark, docs, folder: substring_dedup.remove_repeats(docs), 1, 1),
    "near duplicates": (lambda spark, docs, folder: minhash_dedup.near_duplicates(docs), 0.5, 1),
    "mixture": (lambda spark, docs, folder: mixing.mix_sources(docs, MIXTURE_TREE, MIXTURE_WEIGHTS), 0, 4),
    "packing": (lambda spark, docs, folder: packing.pack(docs, TOKENIZER), 1, 20),
    "fingerprints": (lambda spark, docs, folder: fingerprints.edit_likeness(docs), 0.5, 1),
    "token files": (token_round_trip, 1, 1),
    "divergence": (lambda spark, docs, folder: divergence.audit_sources(docs, divergence.AuditRule(least_docs=1)), 0.1, 20),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operators(spark, odd_documents, folder, name):
    run, least, most = OPERATORS[name]
    n = odd_documents.count()
    got = run(spark, odd_documents, folder)
    assert least * n <= got.count() <= most * n
    if name in ("quality", "toxicity", "repeats", "mixture"):
        assert set(odd_documents.columns) <= set(got.columns)
        assert all(row[c] == c for row in got.select(*CLASHING).collect() for c in CLASHING)
    assert run(spark, odd_documents.limit(0), folder).count() == 0


def test_stages(spark, odd_documents, folder):
    for name, stage in corpus_pipeline.STAGES:
        got = stage(spark, odd_documents, folder)
        assert name == "packing" or got.columns == odd_documents.columns
        got.collect()
        assert stage(spark, odd_documents.limit(0), folder).count() == 0
