"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tumbleweed.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link.

    ``links`` has the 64-bit ids ``a`` and ``b``, in any order; repeated links
    and links of a node to itself do no harm.  Returns ``node`` and ``component``,
    the smallest id that the node reaches.  Each round links nodes to the
    smallest neighbour of their own neighbours, larger ones first and then
    smaller ones, which takes some log² of the longest path in rounds.  Every
    round is written to the shared work folder.
    """
    stars = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(), "links")
    state = None
    while (now := _state(stars)) != state:
        state = now
        if not state[0]:
            break
        stars = materialize(_small_star(_large_star(stars)), "links")
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")),
                           F.bit_xor(F.xxhash64("b", "a"))).head())


def _large_star(links: DataFrame) -> DataFrame:
    """Link each larger neighbour of a node to the node's least neighbour."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    return (
        both.where("b > a").join(least, "a")
        .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b <> least").select(F.col("b").alias("a"), "least")
    return moved.union(least).select("a", F.col("least").alias("b")).distinct()
