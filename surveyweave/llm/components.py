"""Connected components of a link table by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .scratch import Scratch


def only_stars(edges: DataFrame) -> bool:
    """Whether every node has one link down, to a node that has none."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("top"))
    ends = ends.unionAll(edges.select("b", F.lit(0), F.lit(1)))
    nodes = ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("top").alias("top"))
    return nodes.where("down + top > 1").isEmpty()


def connected_components(links: DataFrame, scratch: Scratch, name: str = "links") -> DataFrame:
    """Map each linked node to the smallest node of its component.

    ``links`` has two bigint columns ``a`` and ``b`` in any order, repeats and
    loops allowed.  Returns (node, component) for every node but the smallest of
    each component.  Each step keeps only a minimum per node and joins it back,
    so a hub's neighbours never meet in one group and the number of links never
    grows.  The steps repeat until all components are stars.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, step = scratch.keep(edges, f"{name}-0"), 0
    while not only_stars(edges):
        step += 1
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = scratch.keep(small.unionAll(lowest.select("a", F.col("low").alias("b"))).distinct(), f"{name}-{step}")
        scratch.drop(f"{name}-{step - 1}")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
