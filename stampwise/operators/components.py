"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stampwise.sources.sinks import write_out


def _tidy(links: DataFrame) -> DataFrame:
    return links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _star(near: DataFrame) -> DataFrame:
    """Link every ``v`` beside a node ``u`` to the smallest of these, or to ``u`` itself if that is smaller."""
    least = near.groupBy("u").agg(F.min("v").alias("v")).select("u", F.least("u", "v").alias("m"))
    return near.join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"), "u")


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` for every node of ``links`` (columns ``a`` and ``b``, both without nulls).

    A component's name is its smallest node. Two steps alternate until nothing changes: each node hands its larger
    neighbours to the smallest one, then its smaller ones. The number of turns grows with the logarithm of the
    component's size. Links only pass through aggregates and joins, so a node with very many neighbours is split over
    tasks, and each turn's links are written to the shared work folder.
    """
    links = write_out(_tidy(links), "links")
    before = None
    while True:
        both = links.select(F.col("a").alias("u"), F.col("b").alias("v"))
        both = both.unionByName(links.select(F.col("b").alias("u"), F.col("a").alias("v")))
        large = _tidy(_star(both).where("a > u"))
        down = large.select(F.col("a").alias("u"), F.col("b").alias("v"))
        own = down.groupBy("u").agg(F.min("v").alias("v")).select(F.col("u").alias("a"), F.col("v").alias("b"))
        links = write_out(_tidy(_star(down).select("a", "b").unionByName(own)), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
