"""Exact top-k search by inner product, as a Voronoi k-nearest-neighbour join.

Queries are grouped around pivots. From a pivot, a group's radius and the
length of a data vector follow a lower and an upper bound of that vector's
score for every query of the group. A data vector is sent to a group only if
its upper bound reaches the group's k-th best lower bound.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayline.llm.storage import stored
from quayline.llm.vectors import bounded_sample, matrix, usable

_SLICE = 8192  # data vectors that meet a block of queries at once
_BLOCK = 2048  # queries of a group that are scored at once
_EXACT = 2.0**53  # whole numbers below this are exact in double precision


def _scores(q: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors."""
    if np.sqrt((q.astype(float)**2).sum(1).max() * (x.astype(float)**2).sum(1).max()) < _EXACT:
        return (q.astype(float) @ x.astype(float).T).astype(np.int64)
    return q @ x.T


def _assign(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return ((pivots**2).sum(1) - 2 * x @ pivots.T).argmin(1)


def _best(k: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        asked, data = group[group["asks"]], group[~group["asks"]]
        if asked.empty or data.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        q_ids, ids = asked["id"].to_numpy(), data["id"].to_numpy()
        # In ascending order of id, a stable sort settles ties.
        data, ids = data.iloc[ids.argsort()], np.sort(ids)
        score = _scores(np.stack(asked["v"].to_numpy()), np.stack(data["v"].to_numpy()))
        out = []
        for q_id, row in zip(q_ids, score):
            near = np.arange(len(row))
            if len(row) > k:
                near = np.flatnonzero(row >= np.partition(row, len(row) - k)[len(row) - k])
            top = near[np.argsort(-row[near], kind="stable")[:k]]
            out.append(pd.DataFrame({"query_id": q_id, "vec_id": ids[top], "score": row[top]}))
        return pd.concat(out)
    return run


def top_inner_products(queries: DataFrame, data: DataFrame, k: int = 20,
                       group_rows: int = 1024, most_pivots: int = 4096) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` highest scores of every query, exactly.

    Both tables hold ``(id, v)``, with ids that don't repeat and ``v`` an array
    of longs. A row whose id is the query's own is no candidate; ties go to the
    smaller id. Pivots are at most ``most_pivots`` of the queries, about
    one for every ``group_rows``. Equal queries are searched once, and groups
    and data meet in blocks, so a crowded region costs more tasks, not larger ones.
    """
    spark, everyone = queries.sparkSession, queries
    queries = stored(everyone.groupBy("v").agg(F.min("id").alias("id")), "distinct")
    n_queries = queries.count()
    schema = "query_id long, rank int, vec_id long, score long"
    if not n_queries:
        return spark.createDataFrame([], schema)
    count = min(most_pivots, -(-n_queries // group_rows))
    pivots = matrix(bounded_sample(queries, count)["v"])

    def grouped(batches):
        for batch in batches:
            x = matrix(batch["v"])
            group = _assign(x, pivots)
            yield batch.assign(group=group, far=np.linalg.norm(x - pivots[group], axis=1))

    asked = stored(queries.mapInPandas(
        grouped, "id long, v array<long>, group long, far double"), "queries")
    radii = asked.groupBy("group").agg(F.max("far").alias("far")).toPandas()
    radius = np.full(len(pivots), -np.inf)  # a pivot without queries needs no data
    radius[radii["group"]] = radii["far"]
    live = np.flatnonzero(radius >= 0)

    def bounds(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        middle = x @ pivots[live].T
        slack = np.linalg.norm(x, axis=1)[:, None] * radius[live] * (1 + 1e-9) + 1e-6
        return middle - slack, middle + slack

    def summary(batches):
        for batch in batches:
            lower = bounds(matrix(batch["v"]))[0]
            keep = min(k + 1, len(lower))  # one more, as a query isn't its own candidate
            top = -np.partition(-lower, keep - 1, axis=0)[:keep]
            yield pd.DataFrame({"group": np.tile(live, keep), "bound": top.ravel()})

    ranked = Window.partitionBy("group").orderBy(F.desc("bound"))
    sure = (data.select("v").mapInPandas(summary, "group long, bound double")
            .withColumn("n", F.row_number().over(ranked)).where(F.col("n") <= k + 1)
            .groupBy("group").agg(F.min("bound").alias("bound"), F.max("n").alias("n")).toPandas())
    reach = np.full(len(pivots), -np.inf)
    full = sure[sure["n"] == k + 1]
    reach[full["group"]] = full["bound"]

    def needed(batches):
        for batch in batches:
            at, group = np.nonzero(bounds(matrix(batch["v"]))[1] >= reach[live])
            yield batch.iloc[at].assign(group=live[group])

    sent = stored(data.mapInPandas(needed, "id long, v array<long>, group long"), "needed")
    layout = stored(
        sent.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / _SLICE).alias("slices")).join(
            asked.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / _BLOCK).alias("blocks")), "group"), "layout")

    def part(n: str):
        return F.pmod(F.xxhash64("id"), n)

    def every(n: str):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))

    met = (sent.join(layout, "group")
           .select("group", part("slices").alias("slice"), every("blocks").alias("block"), "id", "v",
                   F.lit(False).alias("asks"))
           .unionByName(asked.join(layout, "group").select(
               "group", every("slices").alias("slice"), part("blocks").alias("block"), "id", "v",
               F.lit(True).alias("asks"))))
    # One match more than asked for, as each of the equal queries leaves out its own row.
    found = met.groupBy("group", "slice", "block").applyInPandas(
        _best(k + 1), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = (found.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1)
            .groupBy("query_id").agg(F.sort_array(F.collect_list(F.struct("n", "vec_id", "score"))).alias("best"))
            .join(queries.withColumnRenamed("id", "query_id"), "query_id").select("v", "best"))
    own = F.slice(F.filter("best", lambda x: x["vec_id"] != F.col("id")), 1, k)
    return (everyone.join(best, "v").select(F.col("id").alias("query_id"), F.posexplode(own).alias("at", "match"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "match.vec_id", "match.score"))


def whole_numbers(df: DataFrame, id_col: str = "vec_id", vec_col: str = "embedding",
                  scale: int = 64) -> DataFrame:
    """``(id, v)`` with every component ``x`` as ``floor(scale * x)``; unusable vectors are left out.

    Of rows that repeat an id, the one with the greatest vector counts.
    """
    whole = F.transform("v", lambda x: F.floor(x.cast("double") * scale))
    return usable(df, id_col, vec_col).groupBy("id").agg(F.max(whole).alias("v"))


def nearest_embeddings(spark, folder: str) -> DataFrame:
    """The 20 best matches of every 20th vector among all of ``folder``'s ``embeddings``."""
    data = stored(whole_numbers(spark.read.parquet(f"{folder}/embeddings.parquet")), "vectors")
    return top_inner_products(data.where("id % 20 = 0"), data)
