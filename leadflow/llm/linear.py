"""Logistic regression on a bounded sample of labelled rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows that a fit holds in double precision at a time.
ROWS = 2048


def labelled_sample(docs: DataFrame, labels: DataFrame, columns: list[str], rows: int) -> DataFrame:
    """The documents with all of these labels, ``rows`` ids at most, chosen by a hash of their ids.

    The chosen ids are few by definition, so they are sent to the texts and not the other way round.
    """
    chosen = labels.select("doc_id", *columns).dropna().dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text is not null")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(
    x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 50, counts: np.ndarray | None = None, start: np.ndarray | None = None
) -> np.ndarray:
    """Weights of ``x``'s columns and, last, the intercept, which has next to no penalty.

    ``counts`` says how often each row occurs. Newton steps, halved where they would overshoot, lead to the one
    optimum from any ``start``; a near one saves steps. Only ``ROWS`` rows at a time are held in double precision.
    """
    ridge = np.full(x.shape[1] + 1, penalty)
    ridge[-1] = 1e-3
    counts = np.ones(len(x)) if counts is None else counts
    parts = [slice(at, at + ROWS) for at in range(0, len(x), ROWS)]

    def loss(w: np.ndarray, margin: np.ndarray) -> float:
        return counts @ (np.logaddexp(0, margin) - y * margin) + ridge @ (w * w) / 2

    def times(w: np.ndarray) -> np.ndarray:
        return np.concatenate([np.zeros(0), *(x[part] @ w[:-1] + w[-1] for part in parts)])

    w = np.zeros(len(ridge)) if start is None else start
    margin = times(w)
    for _ in range(steps):
        p = sigmoid(margin)
        slope, curve = ridge * w, np.diag(ridge)
        for part in parts:
            rows = np.column_stack([x[part], np.ones(len(x[part]))])
            slope += rows.T @ (counts * (p - y))[part]
            # The curvature only steers the steps, so single precision is enough for it.
            scaled = (rows * np.sqrt(counts * p * (1 - p))[part, None]).astype(np.float32)
            curve += scaled.T @ scaled
        step = np.linalg.solve(curve, slope)
        along, now, size = times(step), loss(w, margin), 1.0
        while size > 1e-3 and loss(w - size * step, margin - size * along) > now:
            size /= 2
        w, margin = w - size * step, margin - size * along
        if np.abs(step).max() < 1e-4:
            break
    return w


def predict(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return sigmoid(x @ weights[:-1] + weights[-1])
