"""Mixing sources to target weights within a token budget.

Documents form a tree, for example of domains, languages and sources. The budget goes from the root down:
each node divides its own among its children by their weights. A child that has too few tokens, even when all its documents
are repeated as often as allowed, takes what it has; the rest goes to its siblings by their weights. Only what all siblings
together can't take stays with other branches, since no node is given more than its leaves hold.

A leaf fills its budget with whole epochs of its documents, and the last part with the first documents of
a further epoch, which has a random order of its own. All steps are DataFrame operations; texts are not shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflow.llm.shared import materialise

#: Bits of a document's random place that number the sections of a leaf. Only one section of each leaf is ordered.
_SECTION_BITS = 12


def word_count(text: Column) -> Column:
    """The words of a text; 0 for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _divided(nodes: DataFrame, parents: list[str]) -> DataFrame:
    """``nodes`` with a ``budget``: their parent's, by ``weight``, within each node's ``capacity``.

    Children fill up in the order of capacity to weight. ``level`` is the budget for a weight of 1 that remains once all before are full; the first child
    that isn't filled by it fixes the level for all after it.
    """
    siblings = Window.partitionBy(*parents, "parent_budget")
    order = siblings.orderBy(F.col("capacity") / F.col("weight"), "name")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("parent_budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    nodes = nodes.withColumn("level", level)
    open_level = F.when(F.col("capacity") > F.col("level") * F.col("weight"), F.col("level"))
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    nodes = nodes.withColumn("level", F.first(open_level, ignorenulls=True).over(whole))
    return nodes.withColumn("budget", F.least("capacity", F.coalesce(F.col("level") * F.col("weight"), F.col("capacity")))).drop("level")


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], total: int | None, max_epochs: int) -> DataFrame:
    """The ``budget`` of each leaf, from its ``tokens``; the levels' columns name the path to it.

    ``weights[level][name]`` is a node's weight among its siblings, 1 where none is given. A weight of 0 takes nothing. ``total`` is the sum of all tokens if it is None.
    """
    budget = F.sum("tokens").cast("double") if total is None else F.lit(float(total))
    root = leaves.agg(budget.alias("budget"), (F.sum("tokens") * F.lit(float(max_epochs))).alias("most"))
    given = root.select(F.least("budget", "most").alias("parent_budget"))  # one row
    parents: list[str] = []
    for level in levels:
        named = weights.get(level, {})
        table = F.create_map(*[F.lit(x) for pair in named.items() for x in (pair[0], float(pair[1]))]) if named else None
        weight = F.lit(1.0) if table is None else F.coalesce(F.element_at(table, F.col(level)), F.lit(1.0))
        nodes = leaves.groupBy(*parents, level).agg((F.sum("tokens") * F.lit(float(max_epochs))).alias("capacity"))
        nodes = nodes.withColumns({"weight": weight, "name": F.col(level)}).where("weight > 0")
        nodes = nodes.join(given, parents) if parents else nodes.crossJoin(given)
        given = _divided(nodes, parents).select(*parents, level, F.col("budget").alias("parent_budget"))
        parents = [*parents, level]
    return given.withColumnRenamed("parent_budget", "budget")


def mix_sources(docs: DataFrame, tree: dict[str, str], weights: dict[str, dict[str, float]], total: int | None = None, max_epochs: int = 4, seed: int = 0, tokens: Column | None = None) -> DataFrame:
    """The documents that make up the mixture: all columns, and ``epoch`` (from 1).

    ``tree`` names the levels from the root down, each with an SQL expression for it; a null is a node of its own, named ''. ``total`` is the budget in
    tokens, that of the whole table if it is None. ``tokens`` counts a document's, its words by default. A document is repeated ``max_epochs``
    times at most. A leaf takes documents as long as their sum stays within its budget. Rows with equal ids and texts stand at the same place, so they are taken together. A column ``epoch`` is replaced.
    """
    docs = docs.drop("epoch")
    levels = [f"_{name}" for name in tree]
    path = {level: F.coalesce(F.expr(value).cast("string"), F.lit("")) for level, value in zip(levels, tree.values(), strict=True)}
    text_hash = F.xxhash64("doc_id", "text")
    sizes = docs.select(*(c.alias(k) for k, c in path.items()), text_hash.alias("id"), (word_count(F.col("text")) if tokens is None else tokens.cast("long")).alias("tokens"))
    sizes = materialise(sizes, "mixture")
    leaves = materialise(sizes.groupBy(*levels).agg(F.sum("tokens").alias("tokens")), "mixture")
    budgets = leaf_budgets(leaves, levels, {f"_{k}": v for k, v in weights.items()}, total, max_epochs).join(leaves, levels)
    # Leaves without any tokens are taken once.
    epochs = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-12)).otherwise(1)
    budgets = budgets.withColumn("epochs", epochs).withColumn("rest", F.col("budget") - F.col("epochs") * F.col("tokens"))
    budgets = materialise(budgets.select(*levels, "epochs", "rest"), "mixture")

    # The random order of the epoch that is used in part; a section is a range of places.
    place = F.xxhash64("id", F.lit(seed), "epochs")
    placed = sizes.join(budgets.where("rest > 0"), levels).withColumn("place", place)
    placed = placed.withColumn("section", F.shiftright("place", 64 - _SECTION_BITS))
    before = Window.partitionBy(*levels).orderBy("section").rowsBetween(Window.unboundedPreceding, -1)
    sections = placed.groupBy(*levels, "section", "rest").agg(F.sum("tokens").alias("size"))
    sections = sections.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))
    last = materialise(sections.where("before <= rest and before + size > rest").select(*levels, "section", "before"), "mixture")
    running = F.sum("tokens").over(Window.partitionBy(*levels).orderBy("place"))
    within = placed.join(last, [*levels, "section"]).withColumn("sum", F.col("before") + running).where("sum <= rest")
    cuts = within.groupBy(*levels).agg(F.max("place").alias("inside"))
    start = F.shiftleft(F.col("section").cast("long"), 64 - _SECTION_BITS)
    # Places before ``cut`` are in; without documents inside the last section, all sections before it.
    cuts = last.join(cuts, levels, "left").select(*levels, F.coalesce(F.col("inside"), start - 1).alias("cut"), F.lit(True).alias("partly"))
    plan = materialise(budgets.join(cuts, levels, "left"), "mixture")

    # The documents' own columns travel in one, so that their names don't matter.
    chosen = docs.select(F.struct("*").alias("row"), *(c.alias(k) for k, c in path.items()), text_hash.alias("id_")).join(plan, levels)
    more = F.when(F.col("partly") & (F.xxhash64("id_", F.lit(seed), "epochs") <= F.col("cut")), 1).otherwise(0)
    chosen = chosen.withColumn("_times", (F.col("epochs") + more).cast("int")).where("_times > 0")
    return chosen.withColumn("epoch", F.explode(F.sequence(F.lit(1), "_times"))).select("row.*", "epoch")
