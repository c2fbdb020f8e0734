"""Near-duplicate embeddings by an inverted multi-index.

Each half of the vectors has its own codebook; their product is a grid of
cells. A vector is filed in one cell and searches the cells nearest to it, in
the order of the summed distances of both halves.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayline.llm.graph import components
from quayline.llm.storage import stored
from quayline.llm.vectors import bounded_sample, matrix, usable

_BLOCK = 2048  # filed vectors, and searching vectors, compared at once


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (x**2).sum(1)[:, None] - 2 * x @ centres.T + (centres**2).sum(1)


def codebook(x: np.ndarray, size: int, rounds: int = 8) -> np.ndarray:
    """k-means centres, seeded with evenly spaced rows."""
    centres = x[np.linspace(0, len(x) - 1, size).astype(int)].copy()
    for _ in range(rounds):
        nearest = _distances(x, centres).argmin(1)
        count = np.bincount(nearest, minlength=size)
        total = np.zeros_like(centres)
        np.add.at(total, nearest, x)
        centres = np.where(count[:, None] > 0, total / np.maximum(count, 1)[:, None], centres)
    return centres


def nearest_cells(x: np.ndarray, books: tuple[np.ndarray, np.ndarray], visits: int) -> np.ndarray:
    """The ``visits`` nearest grid cells of each row, nearest first.

    The n-th nearest cell pairs the i-th nearest centre of one half with the
    j-th of the other, where i * j <= n, so only those pairs are looked at.
    """
    half = len(books[0][0])
    size = len(books[1])
    first, second = _distances(x[:, :half], books[0]), _distances(x[:, half:], books[1])
    by_first, by_second = first.argsort(1, kind="stable"), second.argsort(1, kind="stable")
    visits = min(visits, len(books[0]) * size)
    pairs = np.array([(i, j) for i in range(min(visits, len(books[0])))
                      for j in range(min(visits // (i + 1), size))])
    a, b = by_first[:, pairs[:, 0]], by_second[:, pairs[:, 1]]
    total = np.take_along_axis(first, a, 1) + np.take_along_axis(second, b, 1)
    best = total.argsort(1, kind="stable")[:, :visits]
    return np.take_along_axis(a * size + b, best, 1)


def cell_ranks(first: np.ndarray, second: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """How many grid cells are as near as each of ``cells``, itself included.

    ``first`` and ``second`` are one vector's distances to both codebooks. Their
    sums aren't listed: for each centre of one half, the other half's sorted
    distances tell how many cells are near enough.
    """
    total = first[cells // len(second)] + second[cells % len(second)]
    room = total[:, None] - first + 1e-12  # equally near cells count, whatever the rounding
    return np.searchsorted(np.sort(second), room, side="right").sum(1)


def _visits_needed(vectors: DataFrame, sample: np.ndarray, books, similarity: float,
                   recall: float) -> int:
    """How many cells find a share ``recall`` of the sample's links, found by brute force."""
    half = len(books[0][0])

    def link(batches):
        for batch in batches:
            x = _unit(matrix(batch["v"]))
            cosine = x @ sample.T
            at, of = np.nonzero((cosine >= similarity) & (cosine < 1 - 1e-12))
            yield pd.DataFrame({"probe": of, "cell": nearest_cells(x, books, 1)[at, 0]})

    def rank(batches):
        for batch in batches:
            for probe, rows in batch.groupby("probe"):
                x = sample[probe: probe + 1]
                near = cell_ranks(_distances(x[:, :half], books[0])[0], _distances(x[:, half:], books[1])[0],
                                  rows["cell"].to_numpy())
                yield rows[["probe", "n"]].assign(rank=near)

    # Every probe weighs the same, however many links it has.
    ranks = (vectors.select("v").mapInPandas(link, "probe long, cell long").groupBy("probe", "cell")
             .agg(F.count(F.lit(1)).alias("n")).mapInPandas(rank, "probe long, n long, rank long"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("probe"))
    found = (ranks.withColumn("share", share).groupBy("rank").agg(F.sum("share").alias("share"))
             .toPandas().sort_values("rank"))
    if found.empty:
        return 1
    reached = found["share"].cumsum() / found["share"].sum()
    return int(found["rank"][reached >= recall - 1e-9].iloc[0])


def _local_roots(q: np.ndarray, d: np.ndarray, q_ids: np.ndarray, d_ids: np.ndarray):
    """Smallest id that each row reaches through the hits (q[i], d[i])."""
    low_q, low_d = q_ids.copy(), d_ids.copy()
    by_q, by_d = np.argsort(q, kind="stable"), np.argsort(d, kind="stable")
    only_q, start_q = np.unique(q[by_q], return_index=True)
    only_d, start_d = np.unique(d[by_d], return_index=True)
    while True:
        before = low_q.copy(), low_d.copy()
        low_q[only_q] = np.minimum(low_q[only_q], np.minimum.reduceat(low_d[d[by_q]], start_q))
        low_d[only_d] = np.minimum(low_d[only_d], np.minimum.reduceat(low_q[q[by_d]], start_d))
        if (before[0] == low_q).all() and (before[1] == low_d).all():
            return low_q, low_d


def _compare(similarity: float):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        filed, searching = group[group["filed"]], group[~group["filed"]]
        if filed.empty or searching.empty:
            return pd.DataFrame({"id": [], "n": [], "root": []})
        x, y = _unit(matrix(searching["v"])), _unit(matrix(filed["v"]))
        q_ids, d_ids = searching["id"].to_numpy(), filed["id"].to_numpy()
        q, d = np.nonzero((x @ y.T >= similarity) & (q_ids[:, None] != d_ids))
        if not len(q):
            return pd.DataFrame({"id": [], "n": [], "root": []})
        # A link found from both ends counts where its smaller id searches.
        visited, own = np.stack(filed["cells"].to_numpy()), searching["own"].to_numpy()
        later = np.flatnonzero(q_ids[q] > d_ids[d])
        twice = later[(visited[d[later]] == own[q[later]][:, None]).any(1)]
        once = np.ones(len(q), bool)
        once[twice] = False
        n_q = np.bincount(q[once], filed["copies"].to_numpy()[d[once]], len(q_ids))
        n_d = np.bincount(d[once], searching["copies"].to_numpy()[q[once]], len(d_ids))
        low_q, low_d = _local_roots(q, d, q_ids, d_ids)
        out = pd.DataFrame({"id": np.r_[q_ids, d_ids], "n": np.r_[n_q, n_d].astype(np.int64),
                            "root": np.r_[low_q, low_d]})
        return out[(out["n"] > 0) | (out["root"] != out["id"])]
    return run


def near_duplicate_vectors(df: DataFrame, id_col: str = "vec_id", vec_col: str = "embedding",
                           similarity: float = 0.9, recall: float = 0.995,
                           sample_rows: int = 16_384, probe_rows: int = 2048,
                           cell_rows: int = 64) -> DataFrame:
    """``(id_col, n_links, component_id, kept)`` for every row of ``df``.

    Two vectors link when their cosine is at least ``similarity``. Every vector
    is filed and searches; the codebooks are fitted on at most ``sample_rows``
    vectors. The number of cells that a search visits is the smallest that
    finds a share ``recall`` of the links of at most ``probe_rows`` vectors,
    whose links are all found by brute force over the whole table.

    Equal vectors are compared once and counted as often as they occur. Large
    cells are compared block by block; a block returns counts and a spanning
    forest, never its pairs.

    A vector that is NULL, zero, of an odd length, or holds a NULL or non-finite
    component has no links; so has a row without an id.
    """
    rows = usable(df, id_col, vec_col).where(F.exists("v", lambda x: x != 0))
    members = stored(rows.select("id", F.xxhash64("v").alias("h1"), F.sha1(
        F.concat_ws(",", F.transform("v", lambda x: x.cast("string")))).alias("h2")), "members")
    classes = stored(members.groupBy("h1", "h2").agg(
        F.min("id").alias("rep"), F.count(F.lit(1)).alias("copies")), "classes")
    vectors = stored(classes.select(F.col("rep").alias("id"), "copies").join(rows, "id")
                     .dropDuplicates(["id"]), "vectors")
    everyone = df.select(F.col(id_col))
    sample = bounded_sample(vectors.select("id", "v"), sample_rows)
    if sample.empty:
        return (everyone.withColumn("n_links", F.lit(0).cast("long"))
                .withColumn("component_id", F.col(id_col)).withColumn("kept", F.lit(True)))
    x = _unit(matrix(sample["v"]))
    half = max(1, x.shape[1] // 2)
    size = max(1, min(len(x), int((vectors.count() / cell_rows) ** 0.5)))
    books = codebook(x[:, :half], size), codebook(x[:, half:], size)
    visits = _visits_needed(vectors, x[:probe_rows], books, similarity, recall)

    def place(batches):
        for batch in batches:
            cells = nearest_cells(_unit(matrix(batch["v"])), books, visits)
            yield batch.assign(own=cells[:, 0], cells=list(cells))

    kind = dict(vectors.dtypes)["v"]
    placed = stored(vectors.select("id", "copies", "v").mapInPandas(
        place, f"id long, copies long, v {kind}, own long, cells array<long>"), "placed")
    searches = placed.select("id", "copies", "v", "own", F.explode("cells").alias("cell"))
    # Blocks of each cell: by the vectors filed there and by those that search it.
    filed = placed.groupBy(F.col("own").alias("cell")).agg(
        F.ceil(F.count(F.lit(1)) / _BLOCK).alias("blocks"))
    asked = placed.select(F.explode("cells").alias("cell")).groupBy("cell").agg(
        F.ceil(F.count(F.lit(1)) / _BLOCK).alias("turns"))
    layout = stored(filed.join(asked, "cell"), "layout")

    def part(n: str):
        return F.pmod(F.xxhash64("id"), F.col(n))

    def every(n: str):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))

    both = (placed.withColumn("cell", F.col("own")).join(layout, "cell")
            .select("cell", part("blocks").alias("block"), every("turns").alias("turn"), "id",
                    "copies", "v", "own", "cells", F.lit(True).alias("filed"))
            .unionByName(searches.join(layout, "cell").select(
                "cell", every("blocks").alias("block"), part("turns").alias("turn"), "id", "copies",
                "v", "own", F.lit(None).cast("array<long>").alias("cells"),
                F.lit(False).alias("filed"))))
    found = stored(both.groupBy("cell", "block", "turn").applyInPandas(
        _compare(similarity), "id long, n long, root long"), "found")
    links = found.groupBy("id").agg(F.sum("n").alias("n"))
    groups = components(found, "id", "root").withColumnRenamed("node", "id")
    result = stored(
        classes.withColumnRenamed("rep", "id").join(links, "id", "left").join(groups, "id", "left")
        .select("h1", "h2", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "id").alias("component_id")), "result")
    linked = members.join(result, ["h1", "h2"]).select(
        F.col("id").alias(id_col), "n_links", "component_id").dropDuplicates([id_col])
    return (everyone.join(linked, id_col, "left")
            .select(id_col, F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", id_col).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))


def near_duplicate_embeddings(spark, folder: str) -> DataFrame:
    """Links and group of every vector in ``folder``'s ``embeddings`` table."""
    return near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
