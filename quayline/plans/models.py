"""The rental models as DataFrame functions: staging, silver, marts and history.

Stateful models take the previous table state (``None`` on a first run) and
return the next one, so a scheduled job, a streaming ``foreachBatch`` and a
test all run the same code. Nothing here reads or writes storage.

Row choice per key (staging and every fold): greatest ``ingested_at``, then
greatest parsed ``created_at`` (NULL lowest), then the greater raw row, its
text columns compared first to last (NULL lowest). The raw row travels as a
hidden struct column ``_raw`` until the choice is made.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayline.functions.derive import (
    multiply_and_round,
    price_tag,
    replace_spaces,
    response_rate_tag,
)
from quayline.functions.parsing import parse_as
from quayline.operators.history import (
    VALID_FROM,
    VALID_TO,
    close_intervals,
    history_from_states,
    timestamp_history,
)
from quayline.operators.incremental import incremental_filter, incremental_model, merge_upsert
from quayline.operators.joins import left_join_split_hot
from quayline.operators.relational import cast_columns, latest_per_key
from quayline.plans.entities import AUDIT, BOOKINGS, HOSTS, LISTINGS, RESCUE, Entity

RAW = "_raw"


def raw_order_column(raw: DataFrame, entity: Entity) -> Column:
    """Struct of the raw text columns in feed order, the last tie-breaker."""
    cols = [c for c in entity.raw_columns + ("source_file", RESCUE) if c in raw.columns]
    return F.struct(*[F.col(c) for c in cols])


def typed_rows(raw: DataFrame, entity: Entity, keep_raw: bool = True) -> DataFrame:
    """Parse a raw feed into the entity's typed columns (``_rescued_data`` dropped)."""
    df = raw.withColumn(RAW, raw_order_column(raw, entity)) if keep_raw else raw
    out = cast_columns(df, entity.typed, keep=AUDIT + ((RAW,) if keep_raw else ()))
    return out.withColumn("ingested_at", F.col("ingested_at").cast("timestamp"))


def arrival_order(extra: Column | None = None) -> list[Column]:
    """Latest arrival first, then latest business time, then ``extra`` descending."""
    order = [F.col("ingested_at").desc_nulls_last(), F.col("created_at").desc_nulls_last()]
    if extra is not None:
        order.append(extra.desc())
    return order


def derive_silver(df: DataFrame, entity: Entity) -> DataFrame:
    """Add (or rewrite) the silver columns of ``entity``."""
    if entity is BOOKINGS:
        return df.withColumn("total_amount", multiply_and_round("nights_booked", "booking_amount", 2))
    if entity is HOSTS:
        return (df.withColumn("host_name", replace_spaces("host_name"))
                .withColumn("response_rate_tag", response_rate_tag("response_rate")))
    if entity is LISTINGS:
        return df.withColumn("price_per_night_tag", price_tag("price_per_night"))
    raise ValueError(entity.name)


# ---------------------------------------------------------------- staging and silver

def slim_rows(raw: DataFrame, entity: Entity) -> DataFrame:
    """What the per-key choice needs: parsed key and ``created_at``, arrival, raw text.

    Typed columns are a pure function of the raw text, so the choice is made
    on these slim rows and only the winners are parsed (``parse_winners``):
    each column crosses the shuffle once, as raw text, instead of twice.
    """
    return raw.select(
        parse_as(entity.key, entity.kinds[entity.key]).alias(entity.key),
        parse_as("created_at", "timestamp").alias("created_at"),
        F.col("ingested_at").cast("timestamp").alias("ingested_at"),
        raw_order_column(raw, entity).alias(RAW))


def parse_winners(best: DataFrame, entity: Entity, keep_raw: bool = False) -> DataFrame:
    """Typed columns of chosen slim rows, parsed from their raw text.

    The key and ``created_at`` were parsed for the choice and are kept as they
    are, so a following window on the key sees the partitioning it needs.
    """
    already = (entity.key, "created_at")
    cols = [F.col(c) if c in already else parse_as(F.col(RAW)[c], kind).alias(c)
            for c, kind in entity.typed]
    tail = [F.col(RAW)] if keep_raw else []
    return best.select(*cols, "ingested_at", F.col(RAW)["source_file"].alias("source_file"),
                       *tail)


def pick_latest(raw: DataFrame, entity: Entity, by_run: bool = False,
                null_key_split: str | None = "ingested_at", keep_raw: bool = False) -> DataFrame:
    """The row staging keeps per key (and per load run when ``by_run``), typed.

    Per run, the winner is the first row of each run in a window partitioned
    by the key alone, so history windows that follow (also partitioned by the
    key) reuse the same shuffle. A key's rows are bounded by the load runs
    that carry it, times the few repeats within a run.
    """
    slim = slim_rows(raw, entity)
    if by_run:
        w = Window.partitionBy(entity.key).orderBy(F.col("ingested_at").asc(),
                                                   *arrival_order(F.col(RAW))[1:])
        best = (slim.where(F.col(entity.key).isNotNull())
                .withColumn("_prev_run", F.lag("ingested_at").over(w))
                .where(F.col("_prev_run").isNull() | (F.col("_prev_run") != F.col("ingested_at")))
                .drop("_prev_run"))
    else:
        best = latest_per_key(slim, [entity.key], arrival_order(F.col(RAW)),
                              null_key_split=null_key_split)
    return parse_winners(best, entity, keep_raw)


def staging(raw: DataFrame, entity: Entity, target: DataFrame | None = None) -> DataFrame:
    """One staging load step: new raw rows, latest per key, typed, merged into ``target``."""
    new = incremental_filter(raw, target, "ingested_at")
    return merge_upsert(target, pick_latest(new, entity), [entity.key]).select(
        *entity.typed_columns)


def silver(stg: DataFrame, entity: Entity, target: DataFrame | None = None,
           staging_unique: bool = False) -> DataFrame:
    """One silver load step over staging: new rows, derive, latest per key, merge.

    With ``staging_unique`` the caller vouches that ``stg`` came straight from
    ``staging`` (one row per key, per run for NULL keys), so the per-key
    choice, a no-op there, is skipped along with its shuffle.
    """
    tiebreak = F.struct(*[F.col(c) for c in entity.typed_columns])
    return incremental_model(
        stg, target, [entity.key], arrival_order(tiebreak),
        transform=lambda df: derive_silver(df, entity), source_unique=staging_unique,
    ).select(*entity.silver_columns())


def full_refresh_staging(raw: DataFrame, entity: Entity) -> DataFrame:
    """Staging rebuilt from scratch in one run: one row per key and one NULL-key row."""
    return pick_latest(raw, entity, null_key_split=None).select(*entity.typed_columns)


def per_run_latest(raw: DataFrame, entity: Entity) -> DataFrame:
    """The row each load run would keep per non-NULL key: the key's state after that run.

    Keeps ``_raw`` so folds over these rows can keep breaking ties exactly.
    """
    return pick_latest(raw, entity, by_run=True, keep_raw=True)


# ---------------------------------------------------------------- marts

# Share of booking rows above which a key counts as hot for ``left_join_split_hot``
# (at most 100 such keys). Used where the inputs are stored tables, which are cheap
# to scan twice; over lazily computed inputs adaptive execution splits skewed
# partitions at run time instead.
HOT_SHARE = 0.01


def _left_join(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
               hot_share: float | None) -> DataFrame:
    if hot_share is None:
        return fact.join(dim, F.col(fact_key) == F.col(dim_key), "left")
    return left_join_split_hot(fact, dim, fact_key, dim_key, hot_share)


def gold_fact_bookings(sb: DataFrame, sl: DataFrame, with_created_at: bool = True,
                       hot_share: float | None = None) -> DataFrame:
    """Bookings with their listing's city and property type; ``ingested_at`` is the sync time."""
    listing = sl.select(F.col("listing_id").alias("_l_listing_id"), "city", "property_type")
    joined = _left_join(sb, listing, "listing_id", "_l_listing_id", hot_share)
    cols = ["booking_id", "listing_id", "city", "property_type", "booking_date", "total_amount",
            "booking_status"]
    tail = [F.col("created_at").alias("booking_created_at")] if with_created_at else []
    return joined.select(*cols, *tail, F.col("ingested_at").alias("last_sync_time"))


OBT_BOOKING = ("booking_id", "listing_id", "booking_date", "nights_booked", "booking_amount",
               "cleaning_fee", "service_fee", "total_amount", "booking_status")
OBT_LISTING = ("property_type", "room_type", "city", "country", "accommodates", "bathrooms",
               "bedrooms", "price_per_night", "price_per_night_tag")
OBT_HOST = ("host_id", "host_name", "host_since", "is_superhost", "response_rate",
            "response_rate_tag")


def obt(sb: DataFrame, sl: DataFrame, sh: DataFrame, stream_track: bool = False,
        hot_share: float | None = None) -> DataFrame:
    """One big table at booking grain: booking, then listing, then host columns.

    Colliding audit columns carry the side's prefix. ``host_id`` comes from the
    host side, so it is NULL when the listing or its host is missing. The
    streaming track leaves out the listing source file and the host audit
    columns.

    Hosts are joined to listings first, at listing grain, and bookings then
    join that one dimension: equal to joining bookings to listings and then to
    hosts (the host condition only reads listing and host columns and never
    matches NULL), but the booking table is shuffled once instead of twice.
    """
    b = sb.select(*OBT_BOOKING, F.col("created_at").alias("booking_created_at"),
                  F.col("ingested_at").alias("booking_ingested_at"),
                  F.col("source_file").alias("booking_source_file"))
    l_audit = [F.col("created_at").alias("listing_created_at"),
               F.col("ingested_at").alias("listing_ingested_at")]
    if not stream_track:
        l_audit.append(F.col("source_file").alias("listing_source_file"))
    listing = sl.select(F.col("listing_id").alias("_l_listing_id"),
                        F.col("host_id").alias("_l_host_id"), *OBT_LISTING, *l_audit)
    h_audit = [F.col("created_at").alias("host_created_at")]
    if not stream_track:
        h_audit += [F.col("ingested_at").alias("host_ingested_at"),
                    F.col("source_file").alias("host_source_file")]
    host = sh.select(*OBT_HOST, *h_audit)
    listing_host = listing.join(host, F.col("_l_host_id") == F.col("host_id"), "left")
    joined = _left_join(b, listing_host, "listing_id", "_l_listing_id", hot_share)
    return joined.drop("_l_listing_id", "_l_host_id")


# ---------------------------------------------------------------- history

def snapshot_replay(raw: DataFrame, entity: Entity) -> DataFrame:
    """Check-rule snapshot history as left by a snapshot after every load run.

    Silver changes for a key only in runs carrying the key, so the per-run
    winners are the only states a snapshot can see change.
    """
    states = derive_silver(per_run_latest(raw, entity), entity).drop(RAW)
    hist = history_from_states(states, [entity.key], entity.tracked, at="ingested_at")
    return hist.select(*entity.silver_columns(), VALID_FROM, VALID_TO)


def snapshot_catch_up(history: DataFrame | None, raw_new: DataFrame,
                      entity: Entity) -> DataFrame:
    """Continue a check-rule history through every load run in ``raw_new``, in one pass.

    The open versions act as each key's state before the new runs; the new
    runs' per-key winners follow. Closed versions are kept as they are. Equal
    to running ``snapshot_check`` after each of the new runs in turn.
    """
    states = (derive_silver(per_run_latest(raw_new, entity), entity).drop(RAW)
              .withColumn("_at", F.col("ingested_at")))
    closed = None
    if history is not None:
        opened = (history.where(F.col(VALID_TO).isNull())
                  .withColumn("_at", F.col(VALID_FROM)).drop(VALID_FROM, VALID_TO))
        closed = history.where(F.col(VALID_TO).isNotNull())
        states = opened.unionByName(states.select(*opened.columns))
    hist = history_from_states(states, [entity.key], entity.tracked, at="_at").select(
        *entity.silver_columns(), VALID_FROM, VALID_TO)
    return hist if closed is None else closed.select(*hist.columns).unionByName(hist)


def snapshot_replay_every_other(raw: DataFrame, entity: Entity, runs: DataFrame) -> DataFrame:
    """Check-rule history when snapshots follow only even-numbered runs and the last one.

    ``runs`` maps each ``ingested_at`` to ``run_no`` (from 0) and ``last_no``.
    Each state is assigned to the first snapshot run at or after it; the latest
    state per key and snapshot run is what that snapshot sees, as of the
    snapshot run's own time.
    """
    states = derive_silver(per_run_latest(raw, entity), entity).drop(RAW)
    slot_no = (F.when((F.col("run_no") % 2 == 0) | (F.col("run_no") == F.col("last_no")),
                      F.col("run_no")).otherwise(F.col("run_no") + 1))
    slots = runs.select(F.col("ingested_at").alias("_slot_at"), F.col("run_no").alias("_slot_no"))
    placed = (states.join(runs, "ingested_at", "inner").withColumn("_slot_no", slot_no)
              .join(slots, "_slot_no", "inner"))
    seen = latest_per_key(placed, [entity.key, "_slot_no"], [F.col("run_no").desc()])
    hist = history_from_states(seen, [entity.key], entity.tracked, at="_slot_at")
    return hist.select(*entity.silver_columns(), VALID_FROM, VALID_TO)


def snapshot_by_update_time_replay(raw: DataFrame, entity: Entity,
                                   updated_at: str = "created_at") -> DataFrame:
    """Timestamp-rule history as left by a snapshot after every load run."""
    states = derive_silver(per_run_latest(raw, entity), entity).drop(RAW)
    hist = timestamp_history(states, [entity.key], updated_at, at="ingested_at")
    return hist.select(*entity.silver_columns(), VALID_FROM, VALID_TO)


def dimension_replay(raw: DataFrame, entity: Entity) -> DataFrame:
    """Sequenced SCD2 dimension: one version per key and arrival, whatever changed."""
    states = derive_silver(per_run_latest(raw, entity), entity).drop(RAW)
    hist = close_intervals(states.withColumn(VALID_FROM, F.col("ingested_at")), [entity.key])
    return hist.select(*entity.stream_silver_columns(), VALID_FROM, VALID_TO)


def cdc_current(raw: DataFrame, entity: Entity) -> DataFrame:
    """SCD1 current state of the change stream: latest row per non-NULL key, derived."""
    best = pick_latest(raw, entity).where(F.col(entity.key).isNotNull())
    return derive_silver(best, entity).select(*entity.stream_silver_columns())
