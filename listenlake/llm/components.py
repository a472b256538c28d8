"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlake.llm.stored import stored


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node around it.

    With `larger`, nodes link their larger neighbours; otherwise their smaller ones and
    themselves. Alternating both turns every component into a star around its smallest node.
    """
    if larger:
        pairs = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        pairs = edges
    lowest = pairs.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("low", "a"))
    linked = pairs.join(lowest, "a")
    if larger:
        found = linked.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        found = linked.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(lowest.select("a", F.col("low").alias("b")))
    return found.where("a != b").distinct()


def components(edges: DataFrame, rounds: int = 100) -> DataFrame:
    """(node, component) for all nodes with an edge; a component is named by its smallest node.

    `edges` has long columns a and b. Every round is written to the shared work folder, so
    lineage stays short. The number of rounds grows with the logarithm of the graph's width.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "edges")
    before = None
    for _ in range(rounds):
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        edges = stored(_stars(_stars(edges, larger=True), larger=False), "edges")
    else:
        raise RuntimeError(f"components did not settle in {rounds} rounds")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(edges.select("b", "b").distinct().toDF("node", "component"))
