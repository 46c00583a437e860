"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .stored import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node of the ``u``-``v`` edges; the least node names a component.

    Each round merges every node into the neighbour of least random priority
    and keeps the edges between what is left, so the graph shrinks by a
    constant factor even along chains, and a star is gone after one round.
    Every round is stored: a lost executor costs no more than the round.
    Edges with a null end are ignored.
    """
    edges = stored(edges.select("u", "v").where("u <> v").distinct(), "edges")
    merges: list[DataFrame] = []
    while not edges.isEmpty():
        def first(node: str):
            return F.struct(F.xxhash64(F.lit(len(merges)), F.col(node)).alias("h"),
                            F.col(node).alias("id"))

        ends = edges.select("u", first("v").alias("other")).unionByName(
            edges.select(F.col("v").alias("u"), first("u").alias("other")))
        into = stored(ends.groupBy("u").agg(F.min("other").alias("other")).select(
            F.col("u").alias("node"), F.least("other", first("u"))["id"].alias("into")), "merges")
        merges.append(into)
        edges = stored(edges.join(into.select(F.col("node").alias("u"), F.col("into").alias("a")), "u")
                       .join(into.select(F.col("node").alias("v"), F.col("into").alias("b")), "v")
                       .where("a <> b")
                       .select(F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v"))
                       .distinct(), "edges")
    if not merges:
        return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = merges.pop()
    while merges:
        before = merges.pop()
        roots = (before.join(roots.select(F.col("node").alias("into"), F.col("into").alias("root")),
                             "into", "left")
                 .select("node", F.coalesce("root", "into").alias("into")))
    least = roots.groupBy("into").agg(F.min("node").alias("component"))
    return stored(roots.join(least, "into").select("node", "component"), "components")
