"""Hard negatives for contrastive training, by a secondary sort of pair scores.

A positive of an anchor opens a window of scores a little below its own, and the first rows of other labels in that
window are its hard negatives. Scores are integers, so equal ones tie in any order of summation.

1. Blocks of anchors meet blocks of all rows. A block pair passes on only the best rows with an anchor's label, of
   which the anchor's positives are chosen.
2. The blocks meet again, and pass on only the first rows of other labels in each positive's window.
3. These pairs are shuffled by their anchor and sorted by descending score and id. One pass over a partition opens the
   positives' windows and fills them; it holds no more than one anchor's open windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflow.llm.shared import materialise

_PAIRS = "anchor long, anchor_id long, negative boolean, score long, id long, row long"
_TRIPLES = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


@dataclass(frozen=True)
class MiningRule:
    """How many positives and negatives, and where a positive's window lies."""

    positives: int = 5
    negatives: int = 5
    # A negative has at least and at most these percentages of the positive's score; the second is 100 or less.
    lowest: int = 80
    highest: int = 100
    # Components are multiplied by this and rounded down.
    scale: int = 256
    # Vectors and anchors that meet in one call, on average.
    block_rows: int = 16_384
    block_anchors: int = 1_024


DEFAULT_RULE = MiningRule()


def _whole(table: pa.Table, scale: int) -> np.ndarray:
    """The vectors of rows of one width, as whole numbers."""
    flat = np.floor(scale * table.column("vector").combine_chunks().flatten().to_numpy())
    return flat.reshape(table.num_rows, len(flat) // max(table.num_rows, 1))


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products: no partial sum exceeds the product of the lengths."""
    longest = [float(np.sqrt((x * x).sum(axis=1).max(initial=0))) for x in (a, b)]
    if longest[0] * longest[1] < 2**52:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def _first(scores: np.ndarray, places: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` of these places with the highest scores; of equal ones the earlier."""
    if len(places) <= n:
        return places
    own = scores[places]
    least = np.partition(own, len(own) - n)[len(own) - n]
    above = places[own > least]
    return np.concatenate([above, places[own == least][: n - len(above)]])


def _met(rule: MiningRule, negatives: bool):
    """The pairs of a block of rows and a block of anchors that can matter."""

    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        rows = rows.sort_by([("vec_id", "ascending"), ("row", "ascending")])
        found: list[tuple[np.ndarray, ...]] = []
        x, ids, own_rows, labels = _whole(rows, rule.scale), *(rows.column(c).to_numpy() for c in ("vec_id", "row", "label"))
        q, anchor_ids, anchor_rows, anchor_labels = _whole(anchors, rule.scale), *(anchors.column(c).to_numpy() for c in ("vec_id", "row", "label"))
        windows = anchors.column("windows").to_pylist() if negatives else []
        for at in range(0, len(q) if len(x) else 0, 64):
            for i, scores in enumerate(_products(q[at : at + 64], x), at):
                same = labels == anchor_labels[i]
                if negatives:
                    others = np.flatnonzero(~same)
                    scored = scores[others]
                    parts = []
                    for positive in set(windows[i]):
                        low, high = -(-rule.lowest * positive // 100), rule.highest * positive // 100
                        parts.append(_first(scores, others[(scored >= low) & (scored <= high)], rule.negatives))
                    chosen = np.unique(np.concatenate(parts)) if parts else others[:0]
                else:
                    chosen = _first(scores, np.flatnonzero(same & (own_rows != anchor_rows[i])), rule.positives)
                found.append((np.full(len(chosen), anchor_rows[i]), np.full(len(chosen), anchor_ids[i]), scores[chosen], ids[chosen], own_rows[chosen]))
        anchor, anchor_id, score, vec_id, row = (np.concatenate([f[k] for f in found]) if found else np.zeros(0, np.int64) for k in range(5))
        return pa.table({"anchor": anchor, "anchor_id": anchor_id, "negative": np.full(len(anchor), negatives), "score": score, "id": vec_id, "row": row})

    return run


def _windows(rule: MiningRule):
    """Triples from pairs sorted by anchor, descending score, positives first, and id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, open_windows = None, []
        for batch in batches:
            out: list[tuple] = []
            for own, anchor_id, negative, score, vec_id in zip(*(batch.column(c).to_pylist() for c in ("anchor", "anchor_id", "negative", "score", "id")), strict=True):
                if own != anchor:
                    anchor, open_windows = own, []
                if not negative:
                    open_windows.append([vec_id, score, 0])
                    continue
                # Scores only fall, so a window that is full or lies above stays closed.
                open_windows = [w for w in open_windows if w[2] < rule.negatives and rule.lowest * w[1] <= 100 * score]
                for window in open_windows:
                    if 100 * score <= rule.highest * window[1]:
                        window[2] += 1
                        out.append((anchor_id, window[0], window[2], vec_id, window[1], score))
            columns = list(zip(*out, strict=True)) or [()] * 6
            kinds = [pa.int64(), pa.int64(), pa.int32(), *[pa.int64()] * 3]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=[f.split()[0] for f in _TRIPLES.split(", ")])

    return run


def mine_hard_negatives(vectors: DataFrame, anchors: Column, rule: MiningRule = DEFAULT_RULE) -> DataFrame:
    """The hard negatives of every positive of every anchor.

    ``vectors`` has ``vec_id``, ``embedding`` (array of numbers) and ``label``; other columns serve only the condition ``anchors``, which
    tells the rows that are anchors. An anchor's positives are the first ``rule.positives`` other rows with its label, by descending score and
    then id. Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without an id, label or vector take no part, nor do those with a component that is null or not finite or with a scaled length of 2^31 or
    more, whose scores 64 bits can't hold. Vectors of different widths don't meet. Rows that repeat an id count one by one. An empty table gives no rows.
    """
    if rule.highest > 100:
        raise ValueError("highest is a percentage of the positive's score, 100 at most")
    columns = {"vec_id": F.col("vec_id").cast("long"), "label": F.col("label").cast("long"), "vector": F.col("embedding").cast("array<double>"), "is_anchor": F.coalesce(anchors, F.lit(False))}
    rows = vectors.select(*[c.alias(name) for name, c in columns.items()])
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < 1e150))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x * float(rule.scale) ** 2)
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.when(finite, length < 2.0**62))
    rows = materialise(rows.withColumns({"width": F.size("vector"), "row": F.monotonically_increasing_id()}), "mining-rows")
    size = rows.agg(F.count("*").alias("rows"), F.count_if("is_anchor").alias("anchors")).first()
    many, few = -(-size.rows // rule.block_rows) or 1, -(-size.anchors // rule.block_anchors) or 1

    key = ["width", "block", "anchor_block"]
    block = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    targets = rows.select("width", block(many).alias("block"), every(few).alias("anchor_block"), "vec_id", "row", "label", "vector")

    def meet(chosen: DataFrame, negatives: bool) -> DataFrame:
        # New column identities: both sides come from the same rows.
        queries = chosen.select(every(many).alias("block"), block(few).alias("anchor_block"), *[F.col(c).alias(c) for c in chosen.columns])
        return targets.groupBy(*key).cogroup(queries.groupBy(*key)).applyInArrow(_met(rule, negatives), _PAIRS)

    chosen = rows.where("is_anchor").drop("is_anchor")
    best = Window.partitionBy("anchor").orderBy(F.desc("score"), "id", "row")
    positives = meet(chosen, False).withColumn("place", F.row_number().over(best)).where(F.col("place") <= rule.positives).drop("place")
    positives = materialise(positives, "positives")
    # A list holds the scores of rule.positives rows at most.
    windows = positives.groupBy(F.col("anchor").alias("row")).agg(F.collect_list("score").alias("windows"))
    pairs = meet(chosen.join(windows, "row"), True).union(positives)
    by_score = pairs.repartition("anchor").sortWithinPartitions("anchor", F.desc("score"), "negative", "id", "row")
    return by_score.mapInArrow(_windows(rule), _TRIPLES)
