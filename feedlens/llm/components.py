"""Connected components of a graph of links, as joins and minimum aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.tables import stored


def _lowest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low"))


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the lowest node around it."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = _lowest_neighbour(both).select("a", F.least("a", "low").alias("low"))
    return both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the lowest of these."""
    low = _lowest_neighbour(links)
    moved = links.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(low.select("a", F.col("low").alias("b"))).distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every linked node but the roots: the lowest node it can reach.

    ``links`` has two columns of node numbers, in any order and with repeats.
    Alternates the large-star and small-star steps, which shorten every path to
    the lowest node and settle in a number of rounds that grows with the
    logarithm of the largest component.
    """
    a, b = links.columns
    edges = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    before = None
    while True:
        edges = stored(edges, "component-links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        edges = _small_star(_large_star(edges))
