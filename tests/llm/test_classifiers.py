"""Quality and toxicity scores on held-out documents that the tests make up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from leadflow.llm.quality import fit_quality, score_quality
from leadflow.llm.toxicity import fit_toxicity, score_toxicity

# Invented words; the "rude" ones stand for insults.
PLAIN = [a + b for a in "ba de ki lo mu na pe ri so tu".split() for b in "ba de ki lo mu na pe ri so tu".split()]
RUDE, HARSH = ["zurk", "fnab", "grolp"], ["zzkill", "zzmaim"]


def made_up(n, seed):
    """Rows of id, text, source, lang, and labels quality, rude and harsh."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        own = rng.choices(PLAIN, k=rng.randrange(20, 200))
        rude = rng.random() < 0.3
        harsh = rude and rng.random() < 0.5
        for mark, vocabulary in ((rude, RUDE), (harsh, HARSH)):
            for _ in range(rng.randrange(1, 4) * mark):
                own[rng.randrange(1, len(own))] = rng.choice(vocabulary).title() + rng.choice(["", ",", "."])
        if harsh:
            own[0] = HARSH[0]
        good = rng.random() < 0.7
        if not good:
            own = rng.choice([[w + "$$$" for w in own], own[:2] * (len(own) // 2), [w.upper() + "!!" for w in own]])
        rows.append((i, " ".join(own), f"s{i % 5}", "en", int(good), int(rude), int(harsh)))
    return rows


SCHEMA = "doc_id long, text string, source string, lang string, quality int, rude int, harsh int"


@pytest.fixture(scope="module")
def tables(spark):
    train, test = (spark.createDataFrame(made_up(1500, s), SCHEMA) for s in (1, 2))
    return train.select("doc_id", "text"), train.drop("text"), test


def test_quality_of_held_out_documents(spark, tables):
    docs, labels, test = tables
    model = fit_quality(docs, labels)
    odd = spark.createDataFrame([(-1, None, None, None, 0, 0, 0), (-2, " ", "x", None, 0, 0, 0)], SCHEMA)
    rows = score_quality(test.union(odd).withColumn("good", test.quality), model).collect()
    assert len(rows) == 1502 and not any(r.good for r in rows if r.doc_id < 0)
    assert np.mean([r.good == bool(r.quality) for r in rows]) > 0.98


def test_sites_with_few_documents_keep_close_to_the_whole(spark, tables):
    docs, labels, test = tables
    model = fit_quality(docs, labels)
    bad = test.where("quality = 0")
    sites = test.union(bad.limit(1).selectExpr("9999", "text", "'few'", "lang", "0", "0", "0")).union(bad.selectExpr("doc_id", "text", "'many'", "lang", "0", "0", "0"))
    rate = {r.source: r.site_score for r in score_quality(sites, model).select("source", "site_score").distinct().collect()}
    assert rate["many"] < 0.2 < 0.4 < rate["few"] < rate["s1"]


def test_chain_finds_rude_and_harsh_documents(spark, tables):
    docs, labels, test = tables
    model = fit_toxicity(docs, labels, ("rude", "harsh"))
    rows = score_toxicity(test, model).collect()
    for c in ("rude", "harsh"):
        assert np.mean([(r.toxicity[c] >= 0.5) == bool(r[c]) for r in rows]) > 0.98
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert all(r.toxicity.rude < 0.5 for r in score_toxicity(odd, model).collect())


def test_no_labelled_documents(spark, tables):
    docs, labels, _ = tables
    assert score_quality(docs.withColumns({"source": docs.text, "lang": docs.text}).limit(3), fit_quality(docs, labels.limit(0))).count() == 3
    assert score_toxicity(docs.limit(3), fit_toxicity(docs, labels.limit(0), ("rude",))).count() == 3
