"""Incremental loads: cursor filter, merge (upsert) and the combined load step.

A load step reads the source rows stamped after the target's high-water mark,
transforms them, keeps the latest row per key and merges the result into the
target. When several load runs are pending (a catch-up after downtime or a
first load), the step applies them as if one after another: the latest row
per key wins across runs, and rows with a NULL key, which never match a key,
are kept one per run. So one catch-up step equals the runs applied in order,
in a single shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.functions.parsing import utc_instant
from quayline.operators.relational import high_water_mark, latest_per_key

# Cursor floor used when the target exists but is empty.
DEFAULT_FLOOR = "1900-01-01 00:00:00"


def incremental_filter(src: DataFrame, target: DataFrame | None, cursor: str = "ingested_at",
                       floor: str | None = DEFAULT_FLOOR) -> DataFrame:
    """Source rows whose cursor is strictly above the target's greatest cursor.

    No target (a first run) means no filter. With ``floor=None`` an empty
    target compares against NULL and loads nothing.
    """
    if target is None:
        return src
    bound = high_water_mark(target, cursor)
    if floor is not None:
        bound = F.coalesce(bound, utc_instant(floor))
    return src.where(F.col(cursor) > bound)


def merge_upsert(target: DataFrame | None, src: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace target rows whose key appears in ``src``, insert new keys, delete nothing.

    ``src`` must hold at most one row per non-NULL key. Keys compare by plain
    equality, so NULL-key rows never replace anything and are always inserted.
    """
    if target is None:
        return src
    src_keys = src.select(*keys).where(
        F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in keys))).distinct()
    kept = target.join(src_keys, list(keys), "left_anti")
    return kept.unionByName(src.select(*target.columns))


def incremental_model(src: DataFrame, target: DataFrame | None, keys: Sequence[str],
                      order_by: Sequence[Column],
                      transform: Callable[[DataFrame], DataFrame] | None = None,
                      cursor: str = "ingested_at", floor: str | None = DEFAULT_FLOOR,
                      drop: Sequence[str] = (), source_unique: bool = False) -> DataFrame:
    """One load step: new rows, transform, latest per key (per run for NULL keys), merge.

    ``drop`` names helper columns used only for ordering, removed before the merge.
    ``source_unique`` states that ``src`` already holds one row per key (per
    run for NULL keys), as a staging table does, so the per-key choice is
    skipped instead of shuffling the rows once more to re-prove it.
    """
    new = incremental_filter(src, target, cursor, floor)
    if transform is not None:
        new = transform(new)
    latest = new if source_unique else latest_per_key(new, keys, order_by, null_key_split=cursor)
    if drop:
        latest = latest.drop(*drop)
    return merge_upsert(target, latest, keys)


def run_log(src: DataFrame, keys: Sequence[str], cursor: str = "ingested_at") -> DataFrame:
    """Per load run: rows read, keys inserted, keys updated and rows after the run.

    Computed from the source alone: a non-NULL key inserts in the first run
    that carries it and updates in every later one; each run with NULL-key
    rows inserts one row. The running total needs one window over the load
    runs, whose number is set by the load schedule, not by the data volume.
    """
    from pyspark.sql import Window

    is_null = F.lit(False)
    for k in keys:
        is_null = is_null | F.col(k).isNull()
    per_key_run = (src.where(~is_null).groupBy(*keys, cursor).agg(F.lit(1).alias("_one"))
                   .withColumn("_first", F.min(cursor).over(Window.partitionBy(*keys))))
    key_stats = per_key_run.groupBy(cursor).agg(
        F.count_if(F.col(cursor) == F.col("_first")).alias("keys_inserted_nn"),
        F.count_if(F.col(cursor) > F.col("_first")).alias("keys_updated"))
    run_stats = src.groupBy(cursor).agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.max(is_null.cast("int")).alias("null_rows"))
    out = (run_stats.join(key_stats, cursor, "left")
           .select(F.col(cursor),
                   F.col("rows_read"),
                   (F.coalesce("keys_inserted_nn", F.lit(0)) + F.col("null_rows")).cast("bigint")
                   .alias("keys_inserted"),
                   F.coalesce("keys_updated", F.lit(0)).cast("bigint").alias("keys_updated")))
    w = Window.orderBy(cursor).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return out.withColumn("rows_after", F.sum("keys_inserted").over(w).cast("bigint"))
