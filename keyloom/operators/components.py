"""Connected components of an edge table by alternating star contraction.

Each round hangs every node's larger neighbours on its smallest neighbour and then does
the same for the smaller ones, so paths shrink by a constant factor and a chain of n links
takes about log n rounds.  Rounds go on until the edges no longer change.  Every round is
checkpointed, so its lineage stays short and a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.session import checkpoint_root


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m"))
    hung = both.where("v > u").join(least, "u")
    return hung.select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """``edges`` point from a larger node to a smaller one."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v"))).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component): the smallest node of the component, for each node with an edge.

    Loops and nulls link nothing.  A node that has no edge is absent.
    """
    checkpoint_root(edges.sparkSession)
    links = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    links = links.distinct().checkpoint()
    before = _state(links)
    while before[0]:
        links = _small_star(_large_star(links)).checkpoint()
        now = _state(links)
        if now == before:
            break
        before = now
    roots = links.select(F.col("v").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
