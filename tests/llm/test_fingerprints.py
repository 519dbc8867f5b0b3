"""Fingerprints: the edit experiment in plain Python and the search against all pairs."""

from __future__ import annotations

import hashlib
import random

import pyarrow as pa

from leadflow.llm.fingerprints import edit_likeness, near_counts, simhash


def test_edits_follow_descending_ids(spark):
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(500)] + ["é", "漢字😀"]
    rows = [(7 * i, " ".join(rng.choices(vocabulary, k=rng.randrange(200)))) for i in range(700)]
    rows += [(1, None), (2, ""), (3, "a"), (-1, rows[9][1])]
    shuffled = rng.sample(rows, len(rows))
    found = {r.doc_id: r for r in edit_likeness(spark.createDataFrame([(*r, 1) for r in shuffled], "doc_id long, text string, part int")).collect()}
    assert len(found) == len(rows)
    rows.sort(reverse=True)
    prints = {}
    for (doc_id, text), (after, following) in zip(rows, rows[1:] + rows[:1], strict=True):
        text, following, got = text or "", following or "", found[doc_id]
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert (got.n_chars, got.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert prints.setdefault(text, got.fingerprint) == got.fingerprint
        assert got.edited_fingerprint == bytes(simhash(pa.array([edited]))[0]).hex()
        for near, other in ((got.near_edited, got.edited_fingerprint), (got.near_next, found[after].fingerprint)):
            assert near == 1 - (int(got.fingerprint, 16) ^ int(other, 16)).bit_count() / 128
    long = [r for r in found.values() if r.n_chars > 200]
    assert sum(r.near_edited > r.near_next for r in long) > 0.95 * len(long)


def test_search_finds_all_within_the_radius(spark):
    rng = random.Random(3)
    base = [rng.getrandbits(128) for _ in range(12)]
    values = [b ^ sum(1 << k for k in rng.sample(range(128), rng.randrange(6))) for b in base for _ in range(15)]
    values += values[:20] + [rng.getrandbits(128) for _ in range(50)]
    prints = spark.createDataFrame([(v.to_bytes(16, "big"),) for v in values] + [(None,)], "fingerprint binary")
    for radius, block_rows in ((3, 4096), (3, 4), (0, 4096), (6, 50)):
        got = {int.from_bytes(r.fingerprint, "big"): (r.copies, r.n_near) for r in near_counts(prints, radius, block_rows).collect()}
        assert got == {v: (values.count(v), sum((v ^ w).bit_count() <= radius for w in values)) for v in values}


def test_search_finds_lightly_edited_copies(spark):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(2000)]
    texts = [rng.choices(vocabulary, k=300) for _ in range(200)]
    edited = [list(t) for t in texts]
    for words in edited:
        for k in rng.sample(range(300), 3):
            words[k] = rng.choice(vocabulary)
    prints = [bytes(p) for p in simhash(pa.array([" ".join(t) for t in texts + edited]))]
    found = {bytes(r.fingerprint): r.n_near for r in near_counts(spark.createDataFrame([(p,) for p in prints], "fingerprint binary")).collect()}
    assert sum(found[p] == 2 for p in prints) > 0.9 * len(prints)


def test_empty_tables(spark):
    assert edit_likeness(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert near_counts(spark.createDataFrame([], "fingerprint binary")).count() == 0
    assert [r.near_next for r in edit_likeness(spark.createDataFrame([(4, "a b")], "doc_id long, text string")).collect()] == [1.0]
