"""A quality score that joins a document's own evidence with that of its site.

A linear classifier reads a document's form: symbols, capitals, repetition, word and line
lengths. Its probabilities are averaged by host and, within a host, by path. These rates are
shrunk as hierarchical empirical Bayes does: a path with few documents takes
its host's rate, and a host with few documents the rate of all. How strongly, the spread
of the hosts' rates decides. A document's log odds then move by how far its path lies from the whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.llm.linear import fit_logistic, labelled_sample, predict
from leadflow.llm.shared import materialise
from leadflow.llm.words import Words, mix, words

_CLASSES = np.zeros(256, dtype=np.uint8)  # 0: control and white space
_CLASSES[ord("a") : ord("z") + 1] = 1
_CLASSES[128:] = 1
_CLASSES[ord("A") : ord("Z") + 1] = 2
_CLASSES[ord("0") : ord("9") + 1] = 3
_CLASSES[[ord(c) for c in ".,;:'\"()-?"]] = 4
_CLASSES[[ord(c) for c in "!#$%&*+/<=>@[\\]^_`{|}~"]] = 5


@dataclass(frozen=True)
class QualityModel:
    """Weights for a document's features after these are centred and scaled."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        return predict(_widened((features - self.mean) / self.scale), self.weights)


def _widened(x: np.ndarray) -> np.ndarray:
    x = np.clip(x, -5, 5)
    return np.concatenate([x, x * x], axis=1)


def _distinct(found: Words, hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """How many different hashes each text has."""
    key = np.sort((rows.astype(np.uint64) << np.uint64(52)) | (hashes >> np.uint64(12)))
    first = np.concatenate([[True], key[1:] != key[:-1]]) if len(key) else np.zeros(0, bool)
    return np.bincount((key[first] >> np.uint64(52)).astype(np.int64), minlength=found.rows)


def form_features(column: pa.Array) -> np.ndarray:
    """A row of numbers for the form of each whole text; one without words has zeros."""
    out = [np.zeros((0, 12))]
    for found in words(column, lower=True):
        rows, n = found.row_of_word(), np.maximum(np.diff(found.first), 1)
        kinds = _CLASSES[found.data]
        sums = [np.concatenate([[0], np.cumsum(kinds == k)])[found.offsets] for k in range(6)]
        counts = np.stack([np.diff(s) for s in sums], axis=1)
        size = np.maximum(counts[:, 1:].sum(axis=1), 1)
        last = found.data[found.ends - 1] if len(rows) else np.zeros(0, np.uint8)
        same = (found.hashes[1:] == found.hashes[:-1]) & (rows[1:] == rows[:-1]) if len(rows) else np.zeros(0, bool)
        pairs = mix(found.hashes[:-1]) + found.hashes[1:] if len(rows) else found.hashes
        lines = np.diff(np.concatenate([[0], np.cumsum(found.data == 10)])[found.offsets]) + 1
        single = found.ends - found.starts == 1
        share = lambda what: np.bincount(rows[: len(what)][what], minlength=found.rows) / n
        part = np.column_stack([
            np.sqrt(counts[:, 2:].T / size).T,
            np.sqrt(share(_CLASSES[last] == 5)),
            np.sqrt(share(same)),
            _distinct(found, found.hashes, rows) / n,
            _distinct(found, pairs, rows[: len(pairs)]) / n,
            np.log1p(size / n),
            np.log1p(n),
            np.log1p(n / lines),
            np.sqrt(share(single & (_CLASSES[found.data[found.starts]] == 5))) if len(rows) else np.zeros(found.rows),
        ])
        part[np.diff(found.first) == 0] = 0
        out.append(part)
    return np.concatenate(out)


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = 20_000) -> QualityModel:
    """Fit the document classifier on ``rows`` labelled documents at most (``quality`` 1: good)."""

    @F.arrow_udf("array<double>")
    def form(text: pa.Array) -> pa.Array:
        return pa.array(form_features(text).tolist(), pa.list_(pa.float64()))

    features = labelled_sample(docs, labels, ["quality"], rows).select("quality", form("text").alias("x")).toPandas()
    x = np.stack(features["x"]) if len(features) else np.zeros((0, 12))
    mean, scale = (x.mean(axis=0), x.std(axis=0) + 1e-6) if len(x) else (np.zeros(12), np.ones(12))
    return QualityModel(mean, scale, fit_logistic(_widened((x - mean) / scale), features["quality"].to_numpy(float)))


def _logit(p):
    p = F.greatest(F.least(p, F.lit(0.9999)), F.lit(0.0001))
    return F.log(p / (1 - p))


def score_quality(docs: DataFrame, model: QualityModel, host: str = "source", path: str = "lang") -> DataFrame:
    """All columns of ``docs`` with ``document_score``, ``site_score``, ``quality_score`` and ``good`` (score of 0.5 or more).

    ``host`` and ``path`` name the columns of a document's site and its part of it; a null counts as a site of its own. A text
    without words, null included, scores 0 and adds nothing to its site. Columns of the new names are replaced.
    """
    new = ["document_score", "site_score", "quality_score", "good"]

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        features = form_features(text)
        return pa.array(np.where(features.any(axis=1), model.score(features), 0.0))

    # The documents' own columns travel in one, so that their names don't matter.
    site = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((host, "_host"), (path, "_path"))]
    scored = docs.select(F.struct(*docs.drop(*new).columns).alias("row"), score("text").alias("document_score"), *site)
    # One row for each path; its size doesn't depend on the number of documents.
    paths = materialise(scored.where("document_score > 0").groupBy("_host", "_path").agg(F.count("*").alias("n"), F.sum("document_score").alias("good")), "sites")
    hosts = paths.groupBy("_host").agg(F.sum("n").alias("host_n"), F.sum("good").alias("host_good"))
    rate = F.col("host_good") / F.col("host_n")
    whole = hosts.agg((F.sum("host_good") / F.sum("host_n")).alias("mean"), F.coalesce(F.var_samp(rate), F.lit(0.0)).alias("spread"))
    # The strength of a beta prior with this mean and spread, in documents.
    strength = F.greatest(F.least(F.col("mean") * (1 - F.col("mean")) / F.greatest("spread", F.lit(1e-9)) - 1, F.lit(1000.0)), F.lit(10.0))
    hosts = hosts.crossJoin(whole.withColumn("strength", strength))  # one row on the right
    hosts = hosts.withColumn("host_rate", (F.col("host_good") + F.col("strength") * F.col("mean")) / (F.col("host_n") + F.col("strength")))
    sites = paths.join(hosts, "_host").select("_host", "_path", "mean", ((F.col("good") + F.col("strength") * F.col("host_rate")) / (F.col("n") + F.col("strength"))).alias("site_score"))
    odds = _logit(F.col("document_score")) + _logit(F.col("site_score")) - _logit(F.col("mean"))
    joined = scored.join(materialise(sites, "sites"), ["_host", "_path"], "left")
    joined = joined.withColumn("quality_score", F.when(F.col("document_score") > 0, 1 / (1 + F.exp(-odds))).otherwise(0.0))
    return joined.withColumn("good", F.col("quality_score") >= 0.5).select("row.*", *new)
