"""Near-duplicate components against a brute-force comparison of all sets."""

from __future__ import annotations

import random
from dataclasses import replace
from math import comb

import numpy as np

from leadflow.llm.graph import components
from leadflow.llm.minhash_dedup import DEFAULT_RULE, least_matches, near_duplicates


def brute_force(rows, words, percent):
    """Smallest reachable id of each row; rows of one id count as one document."""
    sets = []
    for _, text in rows:
        own = (text or "").lower().split()
        sets.append({tuple(own[i : i + words]) for i in range(len(own) - words + 1)} or ({tuple(own)} if own else set()))
    low = [r[0] for r in rows]
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b) and low[i] > low[j]:
                    low[i], changed = low[j], True
    return [(r[0], len(s), c) for r, s, c in zip(rows, sets, low, strict=True)]


def made_up_rows(seed: int, copies: int):
    """Random word sequences, with edited and exact copies of some."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.choice([1, 2, 5, 40, 150]))) for _ in range(40)]
    for _ in range(copies):
        own = texts[rng.randrange(5)].split()
        for _ in range(rng.randrange(1 + len(own) // 20)):
            own[rng.randrange(len(own))] = rng.choice(vocabulary)
        texts.append(" ".join(own).upper() if rng.random() < 0.3 else " ".join(own))
    rows = list(enumerate([*texts, None, "", " \n"]))
    rng.shuffle(rows)
    return rows


def check(spark, rows, rule):
    # The extra columns have names that the operator uses itself.
    docs = spark.createDataFrame([(*r, 7, "x") for r in rows], "doc_id long, text string, component long, band string")
    got = sorted((r.doc_id, r.n_shingles, r.component_id) for r in near_duplicates(docs, rule).collect())
    assert got == sorted(brute_force(rows, rule.shingle_words, rule.percent))


def test_components_match_brute_force(spark):
    check(spark, made_up_rows(1, 60), replace(DEFAULT_RULE, shingle_words=2))


def test_groups_divided_into_blocks(spark):
    check(spark, made_up_rows(2, 60), replace(DEFAULT_RULE, shingle_words=2, block_classes=4, block_shingles=1500))


def test_empty_table_and_missing_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(empty).count() == 0
    docs = spark.createDataFrame([(None, "a b c d e f"), (None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (2, "A b c d e f")], "doc_id long, text string")
    got = sorted((r.doc_id or -1, r.component_id or -1, r.kept) for r in near_duplicates(docs).collect())
    assert got == [(-1, -1, True), (-1, -1, True), (2, 2, True), (3, 2, False), (3, 2, False)]


def test_match_bounds_never_drop_a_likely_pair():
    for n, least in least_matches(DEFAULT_RULE):
        assert 0 < least < 0.8 * n


def test_pruning_loses_no_more_pairs_than_the_bands():
    rule, share = DEFAULT_RULE, DEFAULT_RULE.percent / 100
    match = share + (1 - share) / 256
    chances, done, lost = np.ones(1), 0, 0.0
    for n, least in least_matches(rule):
        more = n - done
        chances = np.convolve(chances, [comb(more, k) * match**k * (1 - match) ** (more - k) for k in range(more + 1)])
        lost += chances[:least].sum()
        chances[:least], done = 0, n
    assert lost <= (1 - share**rule.band_hashes) ** rule.bands


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, k) for k in range(8, 60)] + [(5, 5), (61, 62), (62, 61), (None, 4)]
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{k: 7 for k in range(7, 60)}, 61: 61, 62: 61}
