"""Connected components of links that are too many for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.tables import look_up, saved


def smallest_reachable(linked: np.ndarray, own: np.ndarray) -> np.ndarray:
    """For each node of a small symmetric link matrix, the smallest value of
    ``own`` among the nodes that it reaches."""
    roots = own.copy()
    top = np.iinfo(own.dtype).max
    while True:
        near = np.minimum(roots, np.where(linked, roots[None, :], top).min(axis=1))
        if np.array_equal(near, roots):
            return roots
        roots = near


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node in ``links(a, b)`` that has a link to
    another node; ``component`` is the smallest node it reaches.

    Alternates two steps until nothing moves: every node hands its larger
    neighbours, then its smaller ones, to the smallest neighbour.  Minima are
    combined before the shuffle, and the few nodes with very many links get
    theirs by broadcast, so the links of one node stay spread over all tasks.
    The number of steps grows with the logarithm of the longest chain.
    """
    stars = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where("a != b").distinct())
    mark = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = saved(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"), F.count("*").alias("links")))
        outer = saved(look_up(both, smallest, "a", "links").where("b > a")
                      .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        smallest = saved(outer.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("links")))
        inner = look_up(outer, smallest, "a", "links").select(
            F.explode(F.array(F.struct(F.col("a"), F.col("low").alias("b")),
                              F.struct(F.greatest("b", "low").alias("a"), F.least("b", "low").alias("b")))).alias("link"))
        stars = saved(inner.select("link.*").where("a != b").distinct())
        seen = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == mark:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        mark = seen
