"""Connected components of an undirected graph by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limitwise.session import stored


def _followed(parents: DataFrame) -> DataFrame:
    """(node, parent) with each parent replaced by the last one of its chain; every step doubles how far they reach."""
    while True:
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("last"))
        reached = parents.select("node", "parent").join(above, "parent")
        reached = stored(reached.select("node", F.col("last").alias("parent"), (F.col("last") != F.col("parent")).alias("moved")), "parents")
        if not reached.filter("moved").head(1):
            return reached.select("node", "parent")
        parents = reached


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (a, b) that has another one beside it: the smallest node reachable.

    In each pass a node points at its smallest neighbour, or itself, and merges
    into the end of the chain that these pointers form. At least half of the
    nodes go, whatever shape the graph has. A node with very many edges only
    meets partial minima and joins that Spark can split. An empty edge table
    gives an empty result.
    """
    passes: list[DataFrame] = []
    edges = stored(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).filter("a < b").distinct(), "links")
    while edges.head(1):
        both_ways = edges.union(edges.select("b", "a"))
        nearest = both_ways.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
        merged = _followed(stored(nearest.select("node", F.least("node", "b").alias("parent")), "parents"))
        passes.append(merged)
        for end in ("a", "b"):
            edges = edges.join(merged.select(F.col("node").alias(end), F.col("parent").alias(f"{end}_parent")), end)
        edges = edges.select(F.least("a_parent", "b_parent").alias("a"), F.greatest("a_parent", "b_parent").alias("b"))
        edges = stored(edges.filter("a < b").distinct(), "links")
    if not passes:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    # Later passes know fewer nodes; each earlier one follows them to the end.
    components = passes.pop().withColumnRenamed("parent", "component")
    while passes:
        later = components.withColumnRenamed("node", "parent")
        found = passes.pop().join(later, "parent", "left").select("node", F.coalesce("component", "parent").alias("component"))
        components = stored(found, "components")
    return components
