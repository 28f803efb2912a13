"""Connected components of a graph that is stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.llm.common import saved


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest node among them and itself.

    ``larger_only`` moves the neighbours that are larger than the node; without
    it, the smaller ones and the node itself.
    """
    if larger_only:
        around = links.union(links.select("b", "a")).toDF("node", "near")
    else:
        around = links.select(F.greatest("a", "b"), F.least("a", "b")).toDF("node", "near")
    least = saved(around.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("least")), "component-least")
    moved = around.join(least, "node")
    if larger_only:
        moved = moved.where("near > node").select(F.col("near").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("near").alias("a"), F.col("least").alias("b")).union(least.select("node", "least"))
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b`` (longs); a component is named by its smallest node.

    Alternates two steps that pull every node towards the smallest one near it
    until nothing changes, which takes about log(nodes) rounds. Each round is
    written to the shared folder. Nodes without a link have no row.
    """
    links = saved(links.where("a != b").distinct(), "component-links")
    seen = None
    while True:
        links = saved(_to_smallest(_to_smallest(links, True), False), "component-links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
