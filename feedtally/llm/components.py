"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtally.llm.scratch import saved


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every linked node but the smallest of each component.

    ``links`` holds pairs ``(a, b)``.  ``component`` is the smallest node reachable; a node that
    is missing from the result is its own component.  Each pass hooks every node to its smallest
    neighbour, follows the hooks to their roots and contracts the links to those roots, so links
    shrink quickly and no node's neighbours are gathered in one place.
    """
    ends = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
    edges = saved(ends.where("node > component").distinct())
    found = None
    while not edges.isEmpty():
        roots = _to_roots(saved(edges.groupBy("node").agg(F.min("component").alias("component"))))
        found = roots if found is None else saved(_relabel(found, roots, "component").unionByName(roots))
        moved = _relabel(_relabel(edges, roots, "node"), roots, "component")
        edges = saved(
            moved.select(F.greatest("node", "component").alias("node"), F.least("node", "component").alias("component"))
            .where("node > component")
            .distinct()
        )
    return edges if found is None else found


def _relabel(df: DataFrame, roots: DataFrame, column: str) -> DataFrame:
    to = roots.select(F.col("node").alias("_from"), F.col("component").alias("_to"))
    joined = df.join(to, df[column] == to["_from"], "left")
    return joined.withColumn(column, F.coalesce("_to", column)).drop("_from", "_to")


def _to_roots(hooks: DataFrame) -> DataFrame:
    """Follow each hook to the node that is not hooked itself, doubling the distance per step."""
    inner = hooks.select("component").join(hooks.select(F.col("node").alias("component")), "component", "semi")
    while not inner.isEmpty():
        hooks = saved(_relabel(hooks, hooks, "component"))
        inner = hooks.select("component").join(hooks.select(F.col("node").alias("component")), "component", "semi")
    return hooks
