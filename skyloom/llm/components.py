"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.staging import materialise


def components(links: DataFrame) -> DataFrame:
    """``node``, ``component``: for every node of the links (``a``, ``b``: long), the smallest node it reaches.

    Each round contracts the graph: every node joins the neighbour (or itself)
    that a hash of the round puts first, and the links between the merged nodes
    go on. A fresh hash each round leaves a constant share of the nodes, so the
    rounds grow with the logarithm of the graph. A round's tables are written to
    the shared folder; nothing is gathered per node but a minimum.
    """
    edges = materialise(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    steps: list[DataFrame] = []
    while not edges.isEmpty():
        rank = lambda c: F.struct(F.xxhash64(F.lit(len(steps)), c).alias("rank"), F.col(c).alias("node"))
        both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = materialise(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min(rank("b")), F.min(rank("a"))).getField("node").alias("into")), "contraction")
        to = lambda c: step.select(F.col("node").alias(c), F.col("into").alias(f"{c}_into"))
        edges = materialise(
            edges.join(to("a"), "a").join(to("b"), "b").where("a_into <> b_into")
            .select(F.least("a_into", "b_into").alias("a"), F.greatest("a_into", "b_into").alias("b")).distinct(), "links")
        steps.append(step)
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = steps[0].select("node", F.col("into").alias("root"))
    for step in steps[1:]:
        found = found.join(step.select(F.col("node").alias("root"), "into"), "root", "left").select("node", F.coalesce("into", "root").alias("root"))
    found = materialise(found, "roots")
    least = found.groupBy("root").agg(F.min("node").alias("component"))
    return found.join(least, "root").select("node", "component")
