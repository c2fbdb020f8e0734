"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.llm.storage import stored


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first()
    return tuple(row)


def components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node of an edge; a component is its smallest node.

    Star contraction: each round links every node's larger neighbours, then its
    smaller ones, to the smallest node that it sees. The rounds grow with the
    logarithm of the longest chain. A hub's rows are pre-aggregated, and its
    join partition can be split, so a hub may hold any share of the edges.
    Edges that hold a NULL or join a node to itself add nothing.
    """
    lo, hi = F.least(a, b), F.greatest(a, b)
    current = stored(
        edges.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .select(hi.alias("hi"), lo.alias("lo")).distinct(), "edges")
    mark = _fingerprint(current)
    while True:
        both = current.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(
            current.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
        seen = stored(both.groupBy("u").agg(F.min("v").alias("m"))
                      .select("u", F.least("u", "m").alias("m")), "star")
        large = stored(both.where("v > u").join(seen, "u")
                       .select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct(), "edges")
        lowest = stored(large.groupBy("hi").agg(F.min("lo").alias("m")), "star")
        small = (large.join(lowest, "hi").where("lo <> m")
                 .select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
                 .union(lowest.select("hi", F.col("m").alias("lo"))).distinct())
        current = stored(small, "edges")
        now = _fingerprint(current)
        if now == mark:
            break
        mark = now
    return current.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
        current.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct())
