"""Connected components of a link table, in a logarithmic number of passes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staykit.session import pin


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """One row ``(node, component)`` per linked node; the component is its smallest node.

    Alternates two steps until the links stop changing.  The first ties the
    larger neighbours of each node to its smallest neighbour; the second ties
    the smaller ones to it.  Chains shrink geometrically, so there is no limit
    on rounds.  A node's smallest neighbour is a map-side ``min``, and the join
    back to the links may split a hub over many tasks.  Links with a null end
    and links of a node to itself are ignored.
    """
    edges = pin(links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
                .where(F.col(left).isNotNull() & F.col(right).isNotNull()).where("u <> v").distinct())
    state = _fingerprint(edges)
    while state[0]:
        edges = pin(_small_star(_large_star(edges)))
        previous, state = state, _fingerprint(edges)
        if state == previous:
            break
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and order-free digest of the links: equal when a round changed nothing."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("v"), F.col("u")).toDF("u", "v"))
    nearest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (both.join(nearest, "u").where("v > u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    nearest = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(nearest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(nearest.select("u", F.col("m").alias("v"))).distinct()
