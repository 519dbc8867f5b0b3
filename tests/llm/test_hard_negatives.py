"""Hard negatives against a plain search over all rows."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadflow.llm.hard_negatives import DEFAULT_RULE, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, row int, block string"


def made_up_vectors():
    """Small vectors with many equal scores, repeated vectors and odd rows."""
    rng = np.random.default_rng(3)
    x = rng.integers(-3, 6, size=(300, 6)) / 8 + rng.choice([0, 0.001], (300, 1))
    x[50:90] = x[50]
    rows = [(i, [float(v) for v in x[i].astype(np.float32)], int(rng.integers(0, 3)), 1, "b") for i in range(300)]
    rows[10] = (10, [2.0e5] * 6, 1, 1, "b")
    rows += [(20, rows[20][1], rows[20][2], 1, "b"), (30, rows[30][1], 2 - rows[30][2], 1, "b")]
    odd = [None, [1.0, None] * 3, [float("nan")] * 6, [float("-inf")] * 6, [3.0e38] * 6, [1.0, 2.0], []]
    return rows, [(1000 + 10 * i, v, 1, 1, "b") for i, v in enumerate(odd)] + [(2000, rows[0][1], None, 1, "b"), (None, rows[0][1], 1, 1, "b")]


def plain(rows, every: int, rule):
    ints = [[int(np.floor(rule.scale * float(np.float32(v)))) for v in r[1]] for r in rows]
    out = []
    for i, (anchor, _, label, *_) in enumerate(rows):
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(ints[i], q, strict=True)), r[0], k) for k, (r, q) in enumerate(zip(rows, ints, strict=True)) if k != i)
        positives = [s for s in scored if rows[s[2]][2] == label][: rule.positives]
        for p, positive, _ in positives:
            fit = [(-n, other) for n, other, k in scored if rows[k][2] != label and rule.lowest * -p <= 100 * -n <= rule.highest * -p]
            out += [(anchor, positive, rank, other, -p, n) for rank, (n, other) in enumerate(fit[: rule.negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("sizes", [{}, {"block_rows": 40, "block_anchors": 7, "lowest": 50, "highest": 95, "positives": 3}])
def test_matches_plain_search(spark, sizes):
    rows, odd = made_up_vectors()
    rule = replace(DEFAULT_RULE, **sizes)
    got = mine_hard_negatives(spark.createDataFrame(rows + odd, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0, rule).collect()
    expected = plain(rows, 10, rule)
    assert len(expected) > 200 and sorted(tuple(r) for r in got) == expected


def test_no_rows_and_no_anchors(spark):
    rows, _ = made_up_vectors()
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    assert mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") < 0).count() == 0


def test_window_above_the_positive_is_refused(spark):
    with pytest.raises(ValueError, match="100 at most"):
        mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True), replace(DEFAULT_RULE, highest=120))
