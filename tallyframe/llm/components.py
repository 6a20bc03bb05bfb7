"""Connected components of a large graph, found by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.text import stored


def connected_components(links: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Smallest reachable id of every node that can reach a smaller one than its own: (id, component).

    ``links`` has columns ``a`` and ``b``; loops and repeated links change nothing. ``known`` is an
    earlier result to which the links are added.

    Every pass points each component at its smallest neighbour. That makes trees, whose nodes are
    then all pointed at the root. Links that still run between components go into the next pass; at
    least every second pass, each component with such links has joined another. Each pass is a written table.
    """
    links = stored(links.select("a", "b"), "component_links")
    found = known
    while True:
        if found is None:
            ends = links.select(F.col("a").alias("of_a"), F.col("b").alias("of_b"))
        elif links.isEmpty():
            return found
        else:
            ends = between_components(links, found)
        ends = ends.select(F.greatest("of_a", "of_b").alias("id"), F.least("of_a", "of_b").alias("v")).where("id > v")
        parents = ends.groupBy("id").agg(F.min("v").alias("component"), F.max("v").alias("last"))
        parents = stored(parents, "component_parents")
        forest = parents.select("id", "component")
        if parents.isEmpty():
            return forest if found is None else found
        found = _flattened(forest if found is None else forest.unionByName(found))
        if parents.where("component < last").isEmpty():  # every link became an edge of a tree
            return found


def between_components(links: DataFrame, components: DataFrame) -> DataFrame:
    """The links whose ends aren't in one component, with the components of their ends: (a, b, of_a, of_b)."""
    of = lambda side: components.select(F.col("id").alias(side), F.col("component").alias(f"of_{side}"))
    both = links.join(of("a"), "a", "left").join(of("b"), "b", "left")
    both = both.select("a", "b", F.coalesce("of_a", "a").alias("of_a"), F.coalesce("of_b", "b").alias("of_b"))
    return both.where("of_a != of_b")


def _flattened(forest: DataFrame) -> DataFrame:
    """Point every node of a forest at its root; each step halves the way that is left."""
    while True:
        above = forest.select(F.col("id").alias("component"), F.col("component").alias("higher"))
        jumped = forest.join(above, "component", "left").select(
            "id", F.coalesce("higher", "component").alias("component"), F.col("higher").isNotNull().alias("moved")
        )
        jumped = stored(jumped, "component_trees")
        forest = jumped.select("id", "component")
        if jumped.where("moved").isEmpty():
            return forest
