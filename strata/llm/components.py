"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import saved


def _to_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link neighbours to the smallest node around each node.

    ``links`` has ``a > b``. With ``both_ways``, every larger neighbour of a
    node moves to the smallest node around it; otherwise the node itself and
    its smaller neighbours do.
    """
    if both_ways:
        links = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = links.join(least, "a")
    if both_ways:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", "m"))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Component of each linked node, as (``node``, ``component``), the smallest node in it.

    ``links`` has two columns of node ids; order, repeats and self-links don't
    matter. Nodes without a link to another node aren't returned. Alternates
    moving neighbours to the smallest node seen from each side until every
    component is a star, in a number of steps that grows with the logarithm of
    its diameter. Work per step is in proportion to the links; no component is
    gathered in one place.
    """
    left, right = (F.col(f"`{name}`") for name in links.columns)
    links = links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b")).where("a <> b")
    links, before = saved(links.distinct(), "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        before = state
        links = saved(_to_smallest(_to_smallest(links, True), False), "links")
