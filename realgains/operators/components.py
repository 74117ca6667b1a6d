"""Connected components of a graph that no machine holds whole."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from realgains.sources.sinks import save


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's neighbours (only larger or only smaller ones) to the smallest node around it."""
    both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    arcs = both if larger else both.where("b < a")
    least = arcs.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    moved = arcs.where("b > a") if larger else arcs
    linked = moved.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger:
        linked = linked.unionAll(least.select("a", F.col("least").alias("b")))
    return linked.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node (``root``) that each linked ``node`` reaches.

    ``edges`` has ``a`` and ``b``, two orderable columns of one type without
    nulls; loops and repeated edges are allowed. Rounds of large-star and
    small-star steps turn the graph into stars around the roots; each round
    is a few joins and groupings, and its edges never outnumber the last's.
    """
    edges = save(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum")).first()
        if state.n == 0 or state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        edges = save(_star(_star(edges, larger=True), larger=False), "edges")
