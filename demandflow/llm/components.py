"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandflow.sources.tables import materialize



def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _ordered(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller node, without loops."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (columns ``a``, ``b``) with the smallest node of its component.

    Returns ``node`` and ``component``. Each step links the larger neighbours of a node to its smallest
    neighbour, then the smaller ones; the edges stay as many as before at most, and turn into stars around the
    smallest nodes in a number of steps logarithmic in the longest path. Every step is written to the shared
    checkpoint folder. Loops and repeated edges do no harm; nodes without an edge do not appear.
    """
    edges = materialize(_ordered(edges))
    state = _fingerprint(edges)
    while True:
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = _ordered(large)
        root = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(root, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(root)
        edges = materialize(_ordered(small))
        previous, state = state, _fingerprint(edges)
        if state == previous:
            break
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(edges.select("b", "b").distinct())
