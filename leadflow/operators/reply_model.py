"""Telling automatic replies from human ones by words learned from past replies, in any language.

The model is a table of counts: in how many automatic and human replies each word or pair of words occurs, per fold
of addresses. Counts add up, so the model that judges a fold is the sum over the other folds, and one pass over
the replies fits all of them. No reply is so judged by a model that saw a reply of the same address.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions.columns import clean_email
from leadflow.operators.journeys import unique_events

FOLDS = 10
# Replies of the other type that a term's first occurrences are worth; keeps rare words from deciding alone.
SMOOTHING = 1.0
# Log odds when all known replies have one type.
CERTAIN = 30.0


class ReplyModel(NamedTuple):
    judged: DataFrame
    weights: DataFrame
    recall: DataFrame


def labelled_replies(events: DataFrame) -> DataFrame:
    """Each reply with a text once: ``labelled`` is true for automatic ones; ``fold`` depends on the address alone."""
    once = unique_events(events, ties=("event_type", "email", "message_text"))
    replies = once.filter(F.col("event_type").isin("auto_reply_received", "reply_received") & F.col("message_text").isNotNull())
    return replies.select("event_id", "email", "message_text", (F.col("event_type") == "auto_reply_received").alias("labelled"),
                          F.pmod(F.xxhash64(clean_email("email")), F.lit(FOLDS)).cast("int").alias("fold"))


def with_terms(replies: DataFrame) -> DataFrame:
    """One row per reply and distinct term: its words, pairs of neighbouring words, and '' for the reply itself.

    Lines quoted from the mail that is answered don't count, unless nothing else is left.
    """
    lower = F.lower("message_text")
    own = F.regexp_replace(lower, r"(?m)^[ \t]*>.*$", "")
    text = F.when(own.rlike(r"\p{L}"), own).otherwise(lower)
    words = replies.withColumn("_words", F.regexp_extract_all(text, F.lit(r"([\p{L}\p{M}]+)"), 1))
    pairs = F.zip_with("_words", F.slice("_words", F.lit(2), F.greatest(F.size("_words") - 1, F.lit(0))), lambda a, b: F.concat(a, F.lit(" "), b))
    pairs = F.filter(pairs, lambda p: p.isNotNull())
    terms = F.array_distinct(F.concat("_words", pairs, F.array(F.lit(""))))
    return words.withColumn("term", F.explode(terms)).drop("_words", "message_text")


def term_counts(terms: DataFrame) -> DataFrame:
    """Automatic and human replies per fold and term."""
    return terms.groupBy("fold", "term").agg(F.count_if("labelled").alias("automatic"), F.count_if(~F.col("labelled")).alias("human"))


def _weights(counts: DataFrame, totals: DataFrame, keys: list[str]) -> DataFrame:
    """Log odds per term from counts ``a`` and ``h``; ``totals`` holds those of all replies as ``all_a`` and ``all_h``."""
    joined = counts.join(F.broadcast(totals), keys) if keys else counts.crossJoin(F.broadcast(totals))
    a, h, all_a, all_h = (F.col(c).cast("double") for c in ("a", "h", "all_a", "all_h"))
    share = F.try_divide(all_a, all_a + all_h)
    both = (all_a > 0) & (all_h > 0)
    prior = (F.when(F.col("only") == "human", -CERTAIN).when(F.col("only") == "automatic", CERTAIN).when(both, F.log(all_a / all_h))
             .when(all_a > 0, CERTAIN).when(all_h > 0, -CERTAIN).otherwise(0.0))
    # Without evidence a term has the odds of all replies, that is no weight.
    odds = F.log((a + SMOOTHING * share) / (h + SMOOTHING * (1 - share))) - F.log(all_a) + F.log(all_h)
    return joined.select(*keys, "term", F.when(F.col("term") == "", prior).when(both, odds).otherwise(0.0).alias("weight"))


def _totals(counts: DataFrame) -> DataFrame:
    """Replies of each type outside each fold, at most ``FOLDS`` rows, and the type that all replies have, if one."""
    everywhere = Window.partitionBy("term")
    a, h = F.sum("automatic").over(everywhere), F.sum("human").over(everywhere)
    only = F.when(a == 0, F.lit("human")).when(h == 0, F.lit("automatic"))
    return counts.filter(F.col("term") == "").select("fold", (a - F.col("automatic")).alias("all_a"), (h - F.col("human")).alias("all_h"), only.alias("only"))


def held_out_weights(counts: DataFrame) -> DataFrame:
    """Per fold, the weights of its terms learned from all other folds."""
    everywhere = Window.partitionBy("term")
    others = counts.select("fold", "term", (F.sum("automatic").over(everywhere) - F.col("automatic")).alias("a"),
                           (F.sum("human").over(everywhere) - F.col("human")).alias("h"))
    return _weights(others, _totals(counts), ["fold"])


def model_weights(counts: DataFrame) -> DataFrame:
    """The weights learned from all replies, to judge new ones."""
    sums = counts.groupBy("term").agg(F.sum("automatic").alias("a"), F.sum("human").alias("h"))
    only = F.when(F.col("a") == 0, F.lit("human")).when(F.col("h") == 0, F.lit("automatic"))
    totals = sums.filter(F.col("term") == "").select(F.col("a").alias("all_a"), F.col("h").alias("all_h"), only.alias("only"))
    return _weights(sums, totals, [])


def judge(terms: DataFrame, weights: DataFrame, keys: list[str]) -> DataFrame:
    """Adds ``probability`` and ``automatic`` to each reply; terms without a weight are passed over."""
    on = [c for c in ("fold", "term") if c in weights.columns]
    score = F.sum("weight")
    # Beyond this the probability rounds to 0 or 1 anyway.
    score = F.greatest(F.least(score, F.lit(CERTAIN)), F.lit(-CERTAIN))
    out = terms.join(weights, on).groupBy(*keys).agg((1 / (1 + F.exp(-score))).alias("probability"))
    return out.withColumn("automatic", F.col("probability") >= 0.5)


def learn_replies(events: DataFrame) -> ReplyModel:
    """Judges every reply by what replies of other addresses taught, and returns the model for new ones.

    ``recall`` holds, per type, the replies and the share of them that was recognised by a model that hadn't seen them.
    """
    terms = with_terms(labelled_replies(events))
    counts = term_counts(terms)
    judged = judge(terms, held_out_weights(counts), ["event_id", "email", "labelled"])
    recall = judged.groupBy("labelled").agg(F.count(F.lit(1)).alias("replies"), F.avg((F.col("automatic") == F.col("labelled")).cast("double")).alias("recall"))
    return ReplyModel(judged, model_weights(counts), recall)
