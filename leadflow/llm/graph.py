"""Connected components of a graph held in a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.llm.shared import materialise


def _rank(column: str):
    return F.struct(F.xxhash64(column).alias("rank"), F.col(column).alias("id"))


def components(links: DataFrame) -> DataFrame:
    """The component of every id that has a link: columns ``id`` and ``component``, its smallest id.

    ``links`` has the columns ``a`` and ``b`` (long); order, repeats, loops and rows with nulls don't matter.
    Each round maps every id to the neighbour that comes first in a random order and joins the links to
    these, which shrinks the graph by a constant factor: a star or a clique takes two or three
    rounds. No round gathers a component in one task.
    """
    links = links.select("a", "b").where("a != b")
    live = materialise(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    steps = []
    while not live.isEmpty():
        ends = live.select(F.col("a").alias("id"), "b").union(live.select("b", "a"))
        best = ends.groupBy("id").agg(F.min(_rank("b")).alias("best"))
        step = materialise(best.select("id", F.least("best", _rank("id"))["id"].alias("parent")), "parents")
        steps.append(step)
        a, b = (step.select(F.col("id").alias(x), F.col("parent").alias(f"to_{x}")) for x in ("a", "b"))
        moved = live.join(a, "a").join(b, "b").where("to_a != to_b")
        live = materialise(moved.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "links")
    if not steps:
        return live.select(F.col("a").alias("id"), F.col("b").alias("component"))
    roots = steps.pop().withColumnRenamed("parent", "root")
    for step in reversed(steps):
        later = roots.select(F.col("id").alias("parent"), "root")
        roots = step.join(later, "parent", "left").select("id", F.coalesce("root", "parent").alias("root"))
    roots = materialise(roots, "roots")
    lowest = materialise(roots.groupBy("root").agg(F.min("id").alias("component")), "roots")
    return roots.join(lowest, "root").select("id", "component")
