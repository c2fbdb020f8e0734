"""Many-to-one left joins that stay balanced when a few keys hold a large share of the facts.

A sort-merge join sends every fact row of one key to one task, so a key with
a third of the facts makes one task do a third of the work. ``left_join_split_hot``
finds the keys whose fact count exceeds ``hot_share`` of all facts (partial
aggregation, one row per key), joins the facts of those keys to their
dimension rows through a broadcast, and joins the rest with the usual
shuffle join. At most ``1 / hot_share`` keys can be hot, and the dimension
holds at most one row per key, so the broadcast side has a proven bound
whatever the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_KEY = "_hot_key"


def hot_keys(fact: DataFrame, key: str, hot_share: float) -> DataFrame:
    """Keys of ``fact`` carried by more than ``hot_share`` of its rows (at most 1/hot_share)."""
    total = fact.select(F.count(F.lit(1))).scalar()
    return (fact.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > total * F.lit(hot_share))
            .select(F.col(key).alias(HOT_KEY)))


def left_join_split_hot(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                        hot_share: float = 0.01) -> DataFrame:
    """``fact LEFT JOIN dim ON fact_key = dim_key`` with hot keys joined by broadcast.

    ``dim`` must hold at most one row per non-NULL ``dim_key``; its columns
    must not collide with the fact's. Rows and columns equal the plain left join.
    """
    hot = F.broadcast(hot_keys(fact, fact_key, hot_share))
    marked = fact.join(hot, F.col(fact_key) == F.col(HOT_KEY), "left")
    fact_hot = marked.where(F.col(HOT_KEY).isNotNull()).drop(HOT_KEY)
    fact_cold = marked.where(F.col(HOT_KEY).isNull()).drop(HOT_KEY)
    dim_hot = dim.join(hot, F.col(dim_key) == F.col(HOT_KEY), "left_semi")
    cond = F.col(fact_key) == F.col(dim_key)
    return (fact_hot.join(F.broadcast(dim_hot), cond, "left")
            .unionByName(fact_cold.join(dim, cond, "left")))
