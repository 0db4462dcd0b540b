"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``(node, component_id)`` for each node of ``links(a, b)``; the id is the smallest node.

    Each round points every node at its smallest neighbour, follows the pointers one
    step further, and replaces the ends of all links by what they point at. Links
    inside a node vanish, so the graph shrinks until none are left. No node's links
    are ever gathered in one place. Every round is written below ``folder``, which
    must be new and shared by all executors; that cuts the lineage.
    """
    spark = links.sparkSession

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    both = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e")
    links = stored(links.filter("a != b"), "links-0")
    labels = None
    step = 0
    while not links.isEmpty():
        step += 1
        near = links.select(both).select("e.*").groupBy("a").agg(F.min("b").alias("b"))
        near = stored(near.select(F.col("a").alias("node"), F.least("a", "b").alias("to")), f"near-{step}")
        next_hop = near.select(F.col("node").alias("to"), F.col("to").alias("root"))
        jump = stored(near.join(next_hop, "to").select("node", "root"), f"jump-{step}")
        if labels is None:
            labels = jump.withColumnRenamed("root", "component_id")
        else:
            moved = jump.select(F.col("node").alias("component_id"), "root")
            labels = labels.join(moved, "component_id", "left").select("node", F.coalesce("root", "component_id").alias("component_id"))
        labels = stored(labels, f"labels-{step}")
        for end in ("a", "b"):
            links = links.join(jump.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("root", end)
        links = stored(links.filter("a != b").distinct(), f"links-{step}")
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("a").alias("component_id"))
    return labels
