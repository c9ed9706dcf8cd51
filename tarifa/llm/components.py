"""Connected components of a link table, computed with joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarifa.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node.

    ``links`` holds two BIGINT columns ``a`` and ``b``, one row per link in any
    direction; links with a NULL end and links from a node to itself are
    ignored. Returns ``node`` and ``component``, one row per node that has a
    link.

    Each round hangs every node's larger neighbours, then every node's parents,
    under its smallest neighbour. After about log(nodes) rounds each component
    is a star around its smallest node. A hub's links collapse in a partial
    aggregate, and each round's links are written to the shared folder, so a
    lost executor never replays earlier rounds.
    """
    edges = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return _with_roots(edges)
        before = state
        edges = materialize(_parents_to_smallest(_larger_to_smallest(edges)).distinct(), "links")


def _larger_to_smallest(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node among it and its neighbours."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _parents_to_smallest(edges: DataFrame) -> DataFrame:
    """Link each node and all its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(smallest.select("a", F.col("m").alias("b")))


def _with_roots(stars: DataFrame) -> DataFrame:
    leaves = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return leaves.unionByName(stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
