"""Connected components of a graph that no task can hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corridorlab.llm.storage import stored


def _to_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Links every neighbour of a node, and the node, to the least of them;
    with ``larger_only`` just the neighbours above the node."""
    least = edges.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    linked = edges.join(least, "a")
    if larger_only:
        found = linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        found = linked.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
    return found.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` of every linked node; ``links`` has ``a`` and
    ``b``, and a component is named by its least node.

    Each round points the neighbours of every node to the least one near it,
    first those above the node, then those below, until only stars are left."""
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        state = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = stored(_to_least(_to_least(both, larger_only=True), larger_only=False))
