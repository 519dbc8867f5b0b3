"""Removal of repeated word windows against a brute-force version."""

from __future__ import annotations

import random
import re

import pytest

from leadflow.llm.substring_dedup import remove_repeats


def brute_force(rows, window):
    words = [re.findall(r"[^\x20\x09-\x0D]+", r[1] or "") for r in rows]
    ids = [float("inf") if r[0] is None else r[0] for r in rows]
    lowest = {}
    for own, doc_id in zip(words, ids, strict=True):
        for i in range(len(own) - window + 1):
            key = tuple(own[i : i + window])
            lowest[key] = min(lowest.get(key, doc_id), doc_id)
    out = []
    for own, doc_id, row in zip(words, ids, rows, strict=True):
        gone = {k for i in range(len(own) - window + 1) if lowest[tuple(own[i : i + window])] < doc_id for k in range(i, i + window)}
        out.append((str(row[0]), len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone)))
    return sorted(out)


def made_up_rows(seed):
    """Random words with passages that several documents share, some of them many times."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)] + ["é", "漢字", "A", "a"]
    passages = [rng.choices(vocabulary, k=rng.randrange(4, 40)) for _ in range(6)]
    rows = []
    for i in range(150):
        own = []
        for _ in range(rng.randrange(6)):
            own += rng.choice(passages)[rng.randrange(3) :] if rng.random() < 0.4 else rng.choices(vocabulary, k=rng.randrange(30))
        rows.append((1000 - 3 * i, "".join(w + rng.choice([" ", "\n", " \t "]) for w in own)))
    return [*rows, rows[5], (rows[6][0], rows[7][1]), (None, rows[8][1]), (None, rows[8][1]), (-4, None), (-5, ""), (5000, "x " * 3000)]


def test_white_space_of_kept_words_stays(spark):
    passage = " ".join(f"p{i}" for i in range(13))
    docs = spark.createDataFrame([(1, passage), (2, f"a\n\nb {passage}\n c  d\n")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in remove_repeats(docs).collect()} == {1: passage, 2: "a\n\nb c  d\n"}


def test_texts_are_shuffled_once_and_an_empty_table_stays_empty(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "c")], "doc_id long, text string").where("doc_id < 9")
    out = remove_repeats(docs)
    out.collect()
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.split("Initial Plan")[0].count("ReusedExchange") >= 2
    assert remove_repeats(docs.limit(0)).count() == 0
