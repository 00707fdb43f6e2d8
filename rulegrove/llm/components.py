"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulegrove.session import materialize


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """One contraction: hang the neighbours of every node on the smallest one.

    ``edges`` has columns a > b.  A large star moves the larger neighbours of
    a node, a small star the smaller ones and the node itself.
    """
    if large:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = edges
    lowest = materialize(
        both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low")), "lowest")
    joined = both.join(lowest, "a")
    if large:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")) \
            .union(lowest.select("a", F.col("low").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node with a link; component is its smallest node.

    Each round writes its shrunken link table to the shared work folder, so
    plans stay short and a lost executor costs one round at most.  Hot nodes
    meet in a plain equi-join that adaptive execution can split.
    """
    edges = materialize(
        links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
        .where("a <> b").distinct(), "links")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            break
        state = now
        edges = materialize(_star(materialize(_star(edges, True), "large-star"), False), "small-star")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
