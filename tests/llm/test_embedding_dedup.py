"""Links and components of vectors against a comparison of all pairs."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest

from leadflow.llm.embedding_dedup import DEFAULT_RULE, near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, cell int"


def made_up_vectors():
    """Random vectors, many of them near one of a few, with odd ones between."""
    rng = np.random.default_rng(4)
    base = rng.normal(size=(6, 8))
    near = base[rng.integers(0, 6, 250)] + rng.normal(size=(250, 8)) * rng.choice([0.05, 0.2, 0.4], (250, 1))
    rows = [(int(i), [float(x) for x in v.astype(np.float32)], int(rng.integers(0, 2)), 5) for i, v in zip(rng.permutation(400), np.concatenate([near, rng.normal(size=(150, 8))]), strict=True)]
    odd = [None, [], [0.0] * 8, [1.0, None] * 4, [float("nan")] * 8, [float("inf")] * 8, [1.0, 2.0]]
    return rows, [(500 + i, v, 1, 5) for i, v in enumerate(odd)] + [(600, rows[0][1], None, 5), (None, rows[0][1], 1, 5)]


@pytest.mark.parametrize("sizes", [{}, {"cell_rows": 20, "block_rows": 30}])
def test_links_match_all_pairs(spark, sizes):
    rows, odd = made_up_vectors()
    x = np.array([r[1] for r in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    near = (x @ x.T >= 0.93) & (label[:, None] == label)
    ids = np.array([r[0] for r in rows])
    low = ids.copy()
    for _ in range(len(ids)):
        low = np.where(near, low, 10**6).min(axis=1)
    expected = {r[0]: (0, r[0], True) for r in odd} | {i: (n - 1, c, i == c) for i, n, c in zip(ids.tolist(), near.sum(axis=1).tolist(), low.tolist(), strict=True)}
    got = near_duplicate_vectors(spark.createDataFrame(rows + odd + rows[:3], SCHEMA), replace(DEFAULT_RULE, **sizes)).collect()
    assert len(got) == len(expected) and {r[0]: tuple(r)[1:] for r in got} == expected


def test_empty_table(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
