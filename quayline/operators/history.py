"""SCD Type 2 history: snapshot operators, change folds and point-in-time reads.

Two forms of the same rules:

- *Stateful* operators (``snapshot_check``, ``snapshot_timestamp``,
  ``scd2_fold``) take the history so far plus one new input and return the
  next history. A scheduled job calls them once per run.
- *Replay* operators (``history_from_states``, ``timestamp_history``) build
  the history a series of runs would leave, from one row per key and run, in
  a single pass partitioned by key: ``lag`` finds changes, ``lead`` closes
  intervals. Rebuilding history for a backfill therefore costs one shuffle,
  not one job per run.

Intervals are half-open: ``valid_from`` inclusive, ``valid_to`` exclusive and
NULL while the version is open.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayline.functions.parsing import utc_instant

VALID_FROM = "valid_from"
VALID_TO = "valid_to"


def _not_null(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def _tracked(cols: Sequence[str], prefix: str = "") -> Column:
    return F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in cols])


def snapshot_check(history: DataFrame | None, current: DataFrame, keys: Sequence[str],
                   check_cols: Sequence[str], as_of: Column | str) -> DataFrame:
    """One snapshot run by the check rule.

    Keys of ``current`` with no open version get one opened at ``as_of``. A key
    whose open version differs from ``current`` in any ``check_cols`` (NULL
    equals NULL) has it closed at ``as_of`` and a new one opened there. Other
    versions, including those of keys missing from ``current``, are unchanged.
    """
    as_of = utc_instant(as_of) if isinstance(as_of, str) else as_of
    cur = current.where(_not_null(keys))
    opened = cur.withColumn(VALID_FROM, as_of).withColumn(VALID_TO, F.lit(None).cast("timestamp"))
    if history is None:
        return opened
    open_v = history.where(F.col(VALID_TO).isNull())
    closed_v = history.where(F.col(VALID_TO).isNotNull())
    cur_t = cur.select(*keys, _tracked(check_cols).alias("_cur"))
    open_t = open_v.select(*keys, _tracked(check_cols).alias("_open"))
    cmp = cur_t.join(open_t, list(keys), "left")
    to_open = cmp.where(F.col("_open").isNull() | ~F.col("_cur").eqNullSafe(F.col("_open"))).select(*keys)
    to_close = cmp.where(F.col("_open").isNotNull() & ~F.col("_cur").eqNullSafe(F.col("_open"))).select(*keys)
    closing = open_v.join(to_close, list(keys), "left_semi").withColumn(VALID_TO, as_of)
    staying = open_v.join(to_close, list(keys), "left_anti")
    new_rows = opened.join(to_open, list(keys), "left_semi")
    cols = history.columns
    return (closed_v.select(*cols).unionByName(staying.select(*cols))
            .unionByName(closing.select(*cols)).unionByName(new_rows.select(*cols)))


def snapshot_changes(history: DataFrame | None, current: DataFrame, keys: Sequence[str],
                     check_cols: Sequence[str], as_of: Column) -> DataFrame:
    """What one snapshot run by the check rule writes: versions it opens and versions it closes.

    Opened versions have no ``valid_to``. Closed ones repeat the stored version,
    with ``valid_to`` set. ``newest_versions`` merges them into the history, so a
    run's cost of writing follows what changed. ``current`` needs to hold only
    keys that may have changed.
    """
    cur = current.where(_not_null(keys))
    never = F.lit(None).cast("timestamp")
    if history is None:
        return cur.withColumn(VALID_FROM, as_of).withColumn(VALID_TO, never)
    columns = current.columns
    stored = history.where(F.col(VALID_TO).isNull()).select(
        *keys, _tracked(check_cols).alias("_held"), F.struct(
            *columns, VALID_FROM, as_of.alias(VALID_TO)).alias("_closed"))
    new = F.struct(*columns, as_of.alias(VALID_FROM), never.alias(VALID_TO))
    seen = cur.select(*keys, _tracked(check_cols).alias("_seen"), new.alias("_opened"))
    return (seen.join(stored, list(keys), "left")
            .where(F.col("_held").isNull() | ~F.col("_seen").eqNullSafe(F.col("_held")))
            .select(F.explode(F.array_compact(F.array("_opened", "_closed"))).alias("_version"))
            .select("_version.*"))


def newest_versions(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The history that ``snapshot_changes`` of all runs make up: closing a version replaces it."""
    w = Window.partitionBy(*keys, VALID_FROM).orderBy(F.col(VALID_TO).desc_nulls_last())
    return rows.withColumn("_n", F.row_number().over(w)).where("_n = 1").drop("_n")


def snapshot_timestamp(history: DataFrame | None, current: DataFrame, keys: Sequence[str],
                       updated_at: str) -> DataFrame:
    """One snapshot run by the timestamp rule.

    A key with no version gets one when its ``updated_at`` is non-NULL. A key
    whose current ``updated_at`` is greater than its open version's has that
    version closed and a new one opened, both at the new ``updated_at``.
    Equal, older or NULL update times change nothing.
    """
    cur = current.where(_not_null(keys) & F.col(updated_at).isNotNull())
    opened = (cur.withColumn(VALID_FROM, F.col(updated_at))
              .withColumn(VALID_TO, F.lit(None).cast("timestamp")))
    if history is None:
        return opened
    open_v = history.where(F.col(VALID_TO).isNull())
    closed_v = history.where(F.col(VALID_TO).isNotNull())
    cmp = (cur.select(*keys, F.col(updated_at).alias("_cur"))
           .join(open_v.select(*keys, F.col(updated_at).alias("_open")), list(keys), "left"))
    to_open = cmp.where(F.col("_open").isNull() | (F.col("_cur") > F.col("_open")))
    to_close = cmp.where(F.col("_cur") > F.col("_open"))
    closing = (open_v.join(to_close.select(*keys, "_cur"), list(keys), "inner")
               .withColumn(VALID_TO, F.col("_cur")).drop("_cur"))
    staying = open_v.join(to_close.select(*keys), list(keys), "left_anti")
    new_rows = opened.join(to_open.select(*keys), list(keys), "left_semi")
    cols = history.columns
    return (closed_v.select(*cols).unionByName(staying.select(*cols))
            .unionByName(closing.select(*cols)).unionByName(new_rows.select(*cols)))


def history_from_states(states: DataFrame, keys: Sequence[str], check_cols: Sequence[str],
                        at: str) -> DataFrame:
    """The check-rule history left by snapshots taken at each ``at`` value.

    ``states`` holds one row per key and snapshot instant ``at`` where the
    key's current row may have changed (instants where it cannot have
    changed may be left out). A version opens at the first instant and at
    every instant whose tracked values differ from the previous state's.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(at))
    tracked = _tracked(check_cols)
    changed = (states.where(_not_null(keys))
               .withColumn("_prev", F.lag(tracked).over(w))
               .where(F.col("_prev").isNull() | ~tracked.eqNullSafe(F.col("_prev")))
               .drop("_prev"))
    return close_intervals(changed.withColumn(VALID_FROM, F.col(at)), keys)


def timestamp_history(states: DataFrame, keys: Sequence[str], updated_at: str,
                      at: str) -> DataFrame:
    """The timestamp-rule history left by snapshots taken at each ``at`` value.

    A state opens a version when its ``updated_at`` exceeds every earlier
    state's non-NULL ``updated_at`` (the open version always holds the
    greatest so far), and its ``valid_from`` is that ``updated_at``.
    """
    w = (Window.partitionBy(*keys).orderBy(F.col(at))
         .rowsBetween(Window.unboundedPreceding, -1))
    opened = (states.where(_not_null(keys) & F.col(updated_at).isNotNull())
              .withColumn("_best", F.max(updated_at).over(w))
              .where(F.col("_best").isNull() | (F.col(updated_at) > F.col("_best")))
              .drop("_best"))
    return close_intervals(opened.withColumn(VALID_FROM, F.col(updated_at)), keys)


def close_intervals(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Set ``valid_to`` of each version to the next version's ``valid_from`` of the key."""
    w = Window.partitionBy(*keys).orderBy(F.col(VALID_FROM))
    return versions.withColumn(VALID_TO, F.lead(VALID_FROM).over(w))


def scd2_fold(history: DataFrame | None, changes: DataFrame, keys: Sequence[str],
              sequence_by: str, order_by: Sequence[Column]) -> DataFrame:
    """Fold a batch of changes into a sequenced history (one version per key and sequence).

    Only keys present in ``changes`` are recomputed: their stored versions and
    the new rows are unioned, the winner per key and sequence value is kept
    by ``order_by``, and every interval of those keys is recomputed, so late
    or replayed batches give the same history as in-order delivery.
    ``history`` must keep the columns ``order_by`` reads.
    """
    rows = changes.where(_not_null(keys)).withColumn(VALID_FROM, F.col(sequence_by))
    touched = rows.select(*keys).distinct()
    if history is not None:
        rows = history.join(touched, list(keys), "left_semi").drop(VALID_TO).unionByName(rows)
    # The winner per key and sequence value is the first row of its group in a
    # window partitioned by the key alone, so closing the intervals next reuses
    # the same shuffle.
    w = Window.partitionBy(*keys).orderBy(F.col(VALID_FROM).asc(), *order_by)
    best = (rows.withColumn("_prev_from", F.lag(VALID_FROM).over(w))
            .where(F.col("_prev_from").isNull() | (F.col("_prev_from") != F.col(VALID_FROM)))
            .drop("_prev_from"))
    folded = close_intervals(best, keys)
    if history is None:
        return folded
    untouched = history.join(touched, list(keys), "left_anti")
    return untouched.unionByName(folded.select(*history.columns))


def as_of(history: DataFrame, instant: Column | str) -> DataFrame:
    """Versions in force at ``instant``: ``valid_from <= t < valid_to`` (or still open)."""
    t = utc_instant(instant) if isinstance(instant, str) else instant
    return history.where((F.col(VALID_FROM) <= t)
                         & (F.col(VALID_TO).isNull() | (F.col(VALID_TO) > t)))


def join_as_of(facts: DataFrame, key: str, at: str, history: DataFrame, history_key: str,
               columns: dict[str, str]) -> DataFrame:
    """``facts`` with the version of their ``key`` that was in force at ``at``.

    ``columns`` maps columns of ``history`` to their names in the result. They
    are NULL where the key or the instant is NULL or no version was in force;
    facts are neither lost nor repeated.

    A key has at most one version per load run, so its versions travel as one
    short array and the join is on equal keys: no range is joined, and adaptive
    execution can split a key that holds a large share of the facts.
    """
    versions = history.where(F.col(history_key).isNotNull()).groupBy(F.col(history_key).alias("_key")).agg(
        F.collect_list(F.struct(F.col(VALID_FROM).alias("_from"), F.col(VALID_TO).alias("_to"),
                                *[F.col(c).alias(name) for c, name in columns.items()])).alias("_versions"))
    held = F.try_element_at(F.filter("_versions", lambda v: (v["_from"] <= F.col(at)) & (
        v["_to"].isNull() | (v["_to"] > F.col(at)))), F.lit(1))
    return (facts.join(versions, F.col(key) == F.col("_key"), "left").withColumn("_held", held)
            .select(*facts.columns, *[F.col("_held")[name].alias(name) for name in columns.values()]))
