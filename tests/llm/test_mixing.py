"""Budgets of a small tree by hand, and the documents chosen for them."""

from __future__ import annotations

from collections import Counter

import pytest

from leadflow.llm.mixing import leaf_budgets, mix_sources

TREE = {"domain": "domain", "lang": "lang"}


def budgets(spark, rows, weights, total, epochs):
    leaves = spark.createDataFrame(rows, "domain string, lang string, tokens long")
    return {(r.domain, r.lang): round(r.budget, 6) for r in leaf_budgets(leaves, ["domain", "lang"], weights, total, epochs).collect()}


def test_shortages_go_to_siblings_before_other_branches(spark):
    rows = [("a", "x", 100), ("a", "y", 1000), ("b", "x", 1000), ("b", "y", 1000)]
    weights = {"domain": {"a": 3, "b": 1}, "lang": {"x": 2}}
    # a: 600 of 800, of which x could take 400 but holds 100.
    assert budgets(spark, rows, weights, 800, 1) == {("a", "x"): 100, ("a", "y"): 500, ("b", "x"): 133.333333, ("b", "y"): 66.666667}
    # a is full with 1100 of its 1500; b takes the rest.
    assert budgets(spark, rows, weights, 2000, 1) == {("a", "x"): 100, ("a", "y"): 1000, ("b", "x"): 600, ("b", "y"): 300}
    assert budgets(spark, rows, weights, 10**6, 2) == {("a", "x"): 200, ("a", "y"): 2000, ("b", "x"): 2000, ("b", "y"): 2000}
    assert budgets(spark, rows, {"domain": {"b": 0}}, 600, 1) == {("a", "x"): 100, ("a", "y"): 500}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, "w " * (1 + i % 7), "ab"[i % 3 == 0], None if i % 5 == 0 else "x", 1) for i in range(3000)]
    return spark.createDataFrame([*rows, (9000, None, "a", "z", 1)], "doc_id long, text string, domain string, lang string, epoch int").cache()


def test_leaves_fill_their_budgets_with_whole_epochs_and_a_prefix(docs):
    weights = {"domain": {"a": 1, "b": 3}}
    out = mix_sources(docs, TREE, weights, total=12_000, max_epochs=4, seed=1)
    assert out.columns == docs.columns
    rows = out.collect()
    size = {b: sum(len(r.text.split()) for r in rows if r.text and r.domain == b) for b in "ab"}
    assert 2980 < size["a"] <= 3000 and 8980 < size["b"] <= 9000
    times = Counter((r.domain, r.doc_id) for r in rows)
    assert {times[k] for k in times if k[0] == "b"} == {1, 2, 4} and max(r.epoch for r in rows) == 4
    assert sum(r.doc_id == 9000 for r in rows) == 1
    again = mix_sources(docs.repartition(7), TREE, weights, total=12_000, max_epochs=4, seed=1)
    assert Counter((r.domain, r.doc_id) for r in again.collect()) == times
    other = mix_sources(docs, TREE, weights, total=12_000, max_epochs=4, seed=2)
    assert Counter((r.domain, r.doc_id) for r in other.collect()) != times


def test_whole_table_and_empty_table(docs):
    assert mix_sources(docs, TREE, {}, total=10**9, max_epochs=1).count() == 3001
    assert mix_sources(docs.limit(0), TREE, {}).count() == 0
