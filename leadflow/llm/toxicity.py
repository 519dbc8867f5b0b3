"""Toxicity scores from a chain of linear classifiers.

The categories are predicted in turn. Each category's model reads which telling words a document has
and the probabilities of the categories before it. In training these come from models that haven't
seen the document, so that a later model learns how far to trust them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.llm.linear import fit_logistic, labelled_sample, predict
from leadflow.llm.shared import materialise
from leadflow.llm.words import mix, words

#: The chi-squared value from which a word is telling. All such words count.
LEAST_CHI2 = 40.0
FOLDS = 5
#: A light one: a single telling word can be enough.
PENALTY = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """Telling words (sorted hashes) and, for each category, the weights of the words, earlier categories and intercept."""

    categories: tuple[str, ...]
    words: np.ndarray
    weights: tuple[np.ndarray, ...]

    def score(self, column: pa.Array) -> np.ndarray:
        """A row of probabilities for every text, in the order of the categories."""
        out = [np.zeros((0, len(self.categories)))]
        for at in range(0, len(column), 1000):
            x = word_table(column.slice(at, 1000), self.words)
            for weights in self.weights:
                x = np.column_stack([x, predict(x, weights)])
            out.append(x[:, len(self.words) :])
        return np.concatenate(out)


def word_table(column: pa.Array, telling: np.ndarray) -> np.ndarray:
    """Which of the telling words each whole text has."""
    out = np.zeros((len(column), len(telling)), dtype=np.float32)
    if len(telling):
        for found in words(column, lower=True, plain=True):
            at = np.minimum(np.searchsorted(telling, found.hashes), len(telling) - 1)
            hit = np.flatnonzero(telling[at] == found.hashes)
            out[found.row + found.row_of_word()[hit], at[hit]] = 1
    return out


def _document_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each different word of each document, with the document's fold and labels."""
    for batch in batches:
        labels = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(1, batch.num_columns)], axis=1)
        for found in words(batch.column("text"), lower=True, plain=True):
            rows = found.row_of_word()
            first = np.unique(found.hashes ^ mix(rows.astype(np.uint64) + np.uint64(1)), return_index=True)[1]
            lists = labels[found.row + rows[first]].astype(np.int64)
            ends = np.arange(len(first) + 1, dtype=np.int32) * np.int32(labels.shape[1])
            yield pa.RecordBatch.from_arrays([pa.array(found.hashes[first].view(np.int64)), pa.ListArray.from_arrays(pa.array(ends), pa.array(lists.reshape(-1)))], names=["word", "labels"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...], rows: int = 20_000) -> ToxicityModel:
    """Fit the chain on ``rows`` labelled documents at most; ``labels`` has a column of 0 and 1 for each category.

    Documents with equal texts count once. The words of a model that predicts for a fold are chosen without that fold.
    Without labelled documents every score is one half.
    """
    sample = labelled_sample(docs, labels, list(categories), rows).dropDuplicates(["text"])
    fold = F.pmod(F.xxhash64("text"), F.lit(FOLDS)).alias("fold")
    sample = materialise(sample.select("text", fold, *(F.col(c).cast("long").alias(f"label_{i}") for i, c in enumerate(categories))), "labelled")
    # For every fold, and for each word in it: documents, and those of each category.
    tallies = [(k, i) for k in range(FOLDS) for i in range(len(categories) + 1)]
    tally = lambda label: [F.coalesce(F.sum(F.when(label(0) == k, label(i) if i else F.lit(1))), F.lit(0)).alias(f"n_{k}_{i}") for k, i in tallies]
    totals = sample.agg(*tally(lambda i: F.col(f"label_{i - 1}") if i else F.col("fold"))).first()
    in_words = sample.mapInArrow(_document_words, "word long, labels array<long>")
    has = in_words.groupBy("word").agg(F.count("*").alias("n"), *tally(lambda i: F.col("labels")[i])).where("n >= 5")

    def telling(i: int, out: int | None) -> Column:
        """Whether a word tells category i apart, by all folds but one."""
        folds = [k for k in range(FOLDS) if k != out]
        n, positive = (float(sum(totals[f"n_{k}_{x}"] for k in folds)) for x in (0, i + 1))
        uses, own = (sum(F.col(f"n_{k}_{x}") for k in folds) for x in (0, i + 1))
        gap = own * (n - positive) - (uses - own) * positive
        return n * gap * gap / F.greatest(F.lit(positive * (n - positive)) * uses * (n - uses), F.lit(1.0)) >= LEAST_CHI2

    parts = [*range(FOLDS), None]
    found = has.select("word", F.array(*[telling(i, k) for i in range(len(categories)) for k in parts]).alias("tells")).where(F.exists("tells", lambda x: x)).collect()
    found.sort(key=lambda r: r.word % (1 << 64))
    chosen = np.array([r.word % (1 << 64) for r in found], dtype=np.uint64)
    tells = np.array([r.tells for r in found], dtype=bool).reshape(len(chosen), len(categories), len(parts))

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = np.packbits(word_table(batch.column("text"), chosen) > 0, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in packed], pa.binary()), *batch.columns[1:]], names=["bits", *batch.schema.names[1:]])

    known = ["fold", *(f"label_{i}" for i in range(len(categories)))]
    rows_of = sample.mapInArrow(bits, ", ".join(["bits binary", *(f"{c} long" for c in known)])).toPandas()
    # Documents with the same telling words and labels are one row with their number.
    rows_of = rows_of.groupby(["bits", *known], as_index=False).size()
    counts, fold = rows_of["size"].to_numpy(float), rows_of["fold"].to_numpy()
    width = -(-len(chosen) // 8)
    x = np.unpackbits(np.frombuffer(b"".join(rows_of["bits"]), np.uint8).reshape(len(rows_of), width), axis=1)[:, : len(chosen)]
    weights, before = [], np.zeros((len(x), 0), dtype=np.float32)
    for i in range(len(categories)):
        y = rows_of[f"label_{i}"].to_numpy(float)

        def fitted(rest: np.ndarray, part: int, i=i, before=before, y=y, start=None) -> np.ndarray:
            """Weights for all columns; words that don't tell in these rows have none."""
            used = np.concatenate([tells[:, i, part], np.ones(i + 1, dtype=bool)])
            out = np.zeros(len(used))
            design = np.column_stack([x[np.ix_(rest, tells[:, i, part])], before[rest]])
            out[used] = fit_logistic(design, y[rest], PENALTY, counts=counts[rest], start=None if start is None else start[used])
            return out

        whole, unseen = fitted(np.ones(len(x), dtype=bool), FOLDS), np.zeros(len(x))
        for k in range(FOLDS):
            unseen[fold == k] = predict(np.column_stack([x[fold == k], before[fold == k]]), fitted(fold != k, k, start=whole))
        weights.append(whole)
        before = np.column_stack([before, unseen]).astype(np.float32)
    return ToxicityModel(tuple(categories), chosen, tuple(weights))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """All columns of ``docs`` with ``toxicity``, a struct of each category's probability, in place of any such column.

    A null text counts as empty, and every row is scored, also a repeated one. An empty table stays empty.
    """

    @F.arrow_udf(", ".join(f"{c} double" for c in model.categories))
    def score(text: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array(p) for p in model.score(text).T], names=list(model.categories))

    return docs.withColumn("toxicity", score("text"))
