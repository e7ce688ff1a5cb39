"""Connected components of a graph whose edges are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import store


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node that has an edge with the smallest node it can reach.

    Alternates two rewrites of the edge table until it no longer changes: every node hands
    its larger neighbours, then its smaller ones, to the smallest neighbour it knows. Both
    keep the components and flatten them into stars, in a number of passes that grows with
    the logarithm of their width. Only minima are aggregated, so a node with very many
    edges is never gathered in one place.

    Args:
        edges: columns ``a`` and ``b`` of one type, in either order. Loops and repeats are
            allowed, rows with a null are ignored.

    Returns:
        ``node``, ``component``: one row per node with an edge to another node.
    """
    now = edges.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
    now, before = store(now.distinct(), "edges"), None
    while (state := now.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(20,0)"))).first()) != before:
        before = state
        up = now.groupBy(F.col("hi").alias("lo")).agg(F.min("lo").alias("least"))
        now = now.join(up, "lo", "left").select("hi", F.coalesce("least", "lo").alias("lo")).distinct()
        up = now.groupBy("hi").agg(F.min("lo").alias("least"))
        down = now.join(up, "hi").where("lo <> least").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
        now = store(down.union(up).distinct(), "edges")
    return now.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
