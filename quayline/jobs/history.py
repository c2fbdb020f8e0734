"""History jobs: SCD Type 2 snapshots and dimensions, and reports over them.

A snapshot runs after every load run of a feed. Rebuilding the whole history
replays all runs in one pass per entity (see ``quayline.operators.history``);
a stored history is continued through the load runs that came after it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayline.operators.history import (
    VALID_FROM, VALID_TO, as_of, join_as_of, newest_versions, snapshot_changes)
from quayline.operators.quality import differing_rows
from quayline.operators.tables import KeyedTable
from quayline.plans import models
from quayline.plans.entities import BOOKINGS, HOSTS, LISTINGS, Entity
from quayline.plans.pipeline import SqlTrack
from quayline.plans.runs import load_runs
from quayline.session import workspace
from quayline.sources.feeds import read_feed

AS_OF_INSTANT = "2026-07-01 00:00:00"


def _stored_snapshot(spark: SparkSession, folder: str, entity: Entity, root: str | None) -> DataFrame:
    track = SqlTrack(spark, root or workspace(spark, "snapshots"))
    return track.snapshot_runs(read_feed(spark, folder, entity), entity)


def hosts_snapshot(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Host versions opened when name, superhost flag, response rate or tier change.

    The history is kept under ``root``; a later run with it adds newer load runs only.
    """
    return _stored_snapshot(spark, folder, HOSTS, root)


def listings_snapshot(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Listing versions opened when price, tier, room, size or place change.

    The history is kept under ``root``; a later run with it adds newer load runs only.
    """
    return _stored_snapshot(spark, folder, LISTINGS, root)


def listings_snapshot_by_update_time(spark: SparkSession, folder: str) -> DataFrame:
    """Listing versions opened whenever the current row carries a newer ``created_at``."""
    return models.snapshot_by_update_time_replay(read_feed(spark, folder, LISTINGS), LISTINGS)


def listings_snapshot_alternate_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Listing history when snapshots follow only every other load run and the last one."""
    raw = read_feed(spark, folder, LISTINGS)
    return models.snapshot_replay_every_other(raw, LISTINGS, load_runs(raw))


def snapshot_each_run(spark: SparkSession, raw: DataFrame, entity: Entity, path: str) -> DataFrame:
    """Take a snapshot after every load run of ``raw`` and log what each of them changed.

    The history is stored under ``path`` and carried from run to run; runs that
    it already holds are left as they are. Each run sorts only the versions of
    keys that arrived, and writes only those it opens and closes. A history
    that differs from the one built in a single pass over all runs is an error.
    """
    table = KeyedTable(spark, path, lambda rows: newest_versions(rows, [entity.key]))
    runs = sorted(r[0] for r in raw.select("ingested_at").distinct().collect())  # one for each scheduled load
    done = set(table.versions("change"))
    for number, run in enumerate(runs):
        if number not in done:
            arrived = raw.where(F.col("ingested_at") == F.lit(run))
            states = models.derive_silver(models.per_run_latest(arrived, entity), entity)
            states = states.select(*entity.silver_columns())
            arrivals = workspace(spark, f"{entity.name}-arrived")
            states.write.parquet(arrivals)
            states = spark.read.schema(states.schema).parquet(arrivals)
            table.append(snapshot_changes(table.read_keys(states.select(entity.key)), states, [entity.key],
                                          entity.tracked, F.lit(run)), number)
    if runs:
        wrong = differing_rows(table.read(), models.snapshot_replay(raw, entity)).count()
        if wrong:
            raise ValueError(f"{wrong} versions of {entity.name} differ from the history built in one pass")
    name = F.lit(f"{entity.name}_snapshot").alias("snapshot")
    every = raw.select(F.col("ingested_at").alias("as_of")).distinct()
    if not runs:
        return every.select(name, "as_of", *[F.lit(0).cast("long").alias(c) for c in (
            "versions_opened", "versions_closed", "open_versions")])
    closed = F.col(VALID_TO).isNotNull()
    counts = table.rows().groupBy(F.coalesce(VALID_TO, VALID_FROM).alias("as_of")).agg(
        F.count_if(~closed).alias("versions_opened"), F.count_if(closed).alias("versions_closed"))
    until = Window.orderBy("as_of").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return every.join(counts, "as_of", "left").na.fill(0).select(
        name, "as_of", "versions_opened", "versions_closed",
        F.sum(F.col("versions_opened") - F.col("versions_closed")).over(until).alias("open_versions"))


def snapshot_run_by_run_log(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Versions that each load run opened and closed in the host and listing histories.

    Both histories are kept under ``root`` and continued by a later call with it.
    """
    root = root or workspace(spark, "snapshot-runs")
    with ThreadPoolExecutor(2) as pool:
        hosts, listings = pool.map(lambda e: snapshot_each_run(
            spark, read_feed(spark, folder, e), e, f"{root}/{e.name}_snapshot"), (HOSTS, LISTINGS))
    return hosts.unionByName(listings)


def interval_problems(snapshot: str, hist: DataFrame, current: DataFrame,
                      entity: Entity) -> DataFrame:
    """Per key: open_count, overlap, gap, empty and stale_open problems of one history."""
    key = entity.key
    w = Window.partitionBy(key).orderBy(F.col(VALID_FROM), F.col(VALID_TO).asc_nulls_last())
    tracked = F.struct(*[F.col(c) for c in entity.tracked])
    v = (hist.withColumn("_next_from", F.lead(VALID_FROM).over(w))
         .withColumn("_prev_to", F.lag(VALID_TO).over(w))
         .withColumn("_prev_open", F.lag(F.col(VALID_TO).isNull()).over(w)))
    per_key = v.groupBy(key).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(F.col(VALID_TO).isNull()).alias("_open"),
        F.count_if(F.col("_prev_open") | (F.col("_prev_to") > F.col(VALID_FROM))).alias("_overlap"),
        F.count_if(F.col(VALID_TO).isNotNull() & F.col("_next_from").isNotNull()
                   & (F.col(VALID_TO) != F.col("_next_from"))).alias("_gap"),
        F.count_if(F.col(VALID_TO).isNotNull() & (F.col(VALID_TO) <= F.col(VALID_FROM)))
        .alias("_empty"),
        F.count_if(F.col(VALID_TO).isNotNull() & F.col("_next_from").isNull()).alias("_gap_end"),
    )
    cur = current.where(F.col(key).isNotNull()).select(key, tracked.alias("_cur"))
    opened = hist.where(F.col(VALID_TO).isNull()).select(key, tracked.alias("_open_t"))
    stale = (opened.join(cur, key, "inner").where(~F.col("_open_t").eqNullSafe(F.col("_cur")))
             .select(key).distinct().withColumn("_stale", F.lit(True)))
    checked = per_key.join(stale, key, "left")
    problems = F.array_compact(F.array(
        F.when(F.col("_open") != 1, F.lit("open_count")),
        F.when(F.col("_overlap") > 0, F.lit("overlap")),
        F.when((F.col("_gap") > 0) | (F.col("_gap_end") > 0), F.lit("gap")),
        F.when(F.col("_empty") > 0, F.lit("empty")),
        F.when(F.col("_stale").isNotNull(), F.lit("stale_open")),
    ))
    return (checked.select(F.lit(snapshot).alias("snapshot"), F.col(key).alias("key_id"),
                           F.explode(problems).alias("problem"),
                           F.col("versions").cast("bigint")))


def snapshot_interval_check(spark: SparkSession, folder: str) -> DataFrame:
    """Problems in the host and listing histories; correct histories give no rows."""
    out = None
    for name, entity in (("hosts_snapshot", HOSTS), ("listings_snapshot", LISTINGS)):
        raw = read_feed(spark, folder, entity)
        hist = models.snapshot_replay(raw, entity)
        cur = models.silver(models.staging(raw, entity), entity, staging_unique=True)
        part = interval_problems(name, hist, cur, entity)
        out = part if out is None else out.unionByName(part)
    return out


def listing_version_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per listing: versions, first appearance, city moves, and current city and price."""
    hist = models.snapshot_replay(read_feed(spark, folder, LISTINGS), LISTINGS)
    w = Window.partitionBy("listing_id").orderBy(VALID_FROM)
    marked = hist.withColumn("_prev_city", F.lag(F.struct("city")).over(w))
    moved = F.col("_prev_city").isNotNull() & ~F.struct("city").eqNullSafe(F.col("_prev_city"))
    return marked.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min(VALID_FROM).alias("first_valid_from"),
        F.count_if(moved).alias("city_changes"),
        F.max_by("city", F.when(F.col(VALID_TO).isNull(), F.lit(1)).otherwise(F.lit(0)))
        .alias("current_city"),
        F.max_by("price_per_night", F.when(F.col(VALID_TO).isNull(), F.lit(1)).otherwise(F.lit(0)))
        .alias("current_price"),
    ).select("listing_id", F.col("versions").cast("bigint"), "first_valid_from",
             F.col("city_changes").cast("bigint"), "current_city", "current_price")


def host_tier_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every change of a host's response-rate tier between consecutive versions."""
    hist = models.snapshot_replay(read_feed(spark, folder, HOSTS), HOSTS)
    w = Window.partitionBy("host_id").orderBy(VALID_FROM)
    prev = (hist.withColumn("from_tag", F.lag("response_rate_tag").over(w))
            .withColumn("from_rate", F.lag("response_rate").over(w))
            .withColumn("_has_prev", F.lag(F.lit(True)).over(w)))
    return (prev.where(F.col("_has_prev") & ~F.col("from_tag").eqNullSafe(F.col("response_rate_tag")))
            .select("host_id", F.col(VALID_FROM).alias("changed_at"), "from_tag",
                    F.col("response_rate_tag").alias("to_tag"), "from_rate",
                    F.col("response_rate").alias("to_rate")))


def listings_as_of(spark: SparkSession, folder: str, instant: str = AS_OF_INSTANT) -> DataFrame:
    """Every listing as it stood at ``instant``, from its recorded history."""
    hist = models.snapshot_replay(read_feed(spark, folder, LISTINGS), LISTINGS)
    cols = [c for c in LISTINGS.silver_columns() if c not in ("ingested_at", "source_file")]
    return as_of(hist, instant).select(*cols, VALID_FROM, VALID_TO)


def obt_at_booking_time(spark: SparkSession, folder: str) -> DataFrame:
    """Every current booking with its listing and host as they stood when it was made.

    The listing is the snapshot version in force at the booking's ``created_at``,
    the host that version's owner at the same instant. A side that wasn't known
    yet is NULL; a later version never stands in for it.
    """
    bookings = models.silver(models.staging(read_feed(spark, folder, BOOKINGS), BOOKINGS), BOOKINGS,
                             staging_unique=True)
    facts = bookings.select("booking_id", "listing_id", "booking_date", "nights_booked", "total_amount",
                            "booking_status", F.col("created_at").alias("booking_created_at"),
                            F.col("ingested_at").alias("booking_ingested_at"))
    listing = {c: c for c in ("property_type", "room_type", "city", "country", "price_per_night",
                              "price_per_night_tag")}
    host = {c: c for c in ("host_id", "host_name", "is_superhost", "response_rate", "response_rate_tag")}
    listed = join_as_of(facts, "listing_id", "booking_created_at",
                        models.snapshot_replay(read_feed(spark, folder, LISTINGS), LISTINGS), "listing_id",
                        listing | {VALID_FROM: "listing_valid_from", "host_id": "_owner"})
    return join_as_of(listed, "_owner", "booking_created_at",
                      models.snapshot_replay(read_feed(spark, folder, HOSTS), HOSTS), "host_id",
                      host | {VALID_FROM: "host_valid_from"}).drop("_owner")
