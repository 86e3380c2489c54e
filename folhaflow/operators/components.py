"""Connected components of an edge table that never leaves the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folhaflow.runtime import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of each node: ``node`` and ``component``, the smallest node in it.

    ``edges`` has the columns ``a`` and ``b`` of one orderable type. Each round
    links the larger neighbours of a node, then the smaller ones, to the
    smallest node seen, until every node points at its component's smallest.
    Rounds run until nothing changes, and their number grows with the logarithm
    of the node count. Edges with a NULL end are ignored; an edge from a node to
    itself makes a component of one.
    """
    loops = edges.where(F.col("a") == F.col("b")).select("a").distinct()
    links = stored(_directed(edges.select("a", "b")), "component-links")
    seen = _digest(links)
    while True:
        links = stored(_small_star(_large_star(links)), "component-links")
        now = _digest(links)
        if now == seen:
            break
        seen = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component"))
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    alone = loops.select(F.col("a").alias("node"), F.col("a").alias("component"))
    return nodes.union(roots).union(alone).groupBy("node").agg(F.min("component").alias("component"))


def _directed(pairs: DataFrame) -> DataFrame:
    """Distinct edges from the larger end ``a`` to the smaller end ``b``."""
    return (
        pairs.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    return both.where(F.col("b") > F.col("a")).join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    links = _directed(links)
    smallest = links.groupBy("a").agg(F.min("b").alias("low"))
    joined = links.join(smallest, "a")
    return _directed(
        joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            smallest.select("a", F.col("low").alias("b"))
        )
    )


def _digest(links: DataFrame) -> tuple:
    """Count and order-free checksum of an edge table."""
    row = links.agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("x")
    ).first()
    return row["n"], row["x"]
