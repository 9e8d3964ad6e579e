"""Connected components of links held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``id`` and ``component`` (its smallest reachable id) for every linked id.

    ``links`` has the two id columns ``a`` and ``b``.  Each round hangs the
    neighbours of every id below the smallest of them, until each component
    is a star around its smallest id.  That takes a number of rounds that
    grows with the logarithm of the longest chain.  Ids without links, and
    links with a null end, are left out; an empty table gives an empty one.
    """
    shared_dir(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = edges.distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        edges = _lower_star(_upper_star(edges)).checkpoint()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())


def _upper_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of an id to the smallest of the id and its neighbours."""
    both = edges.union(edges.select("b", "a"))
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _lower_star(edges: DataFrame) -> DataFrame:
    """Link an id and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(lowest).distinct()
