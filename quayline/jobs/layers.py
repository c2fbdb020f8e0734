"""Jobs over the batch layers: staging, silver, marts and the look-ups built on them.

Each job takes a session and the folder holding the raw feeds and returns a
DataFrame. Jobs named after a table also store it, by layer, under ``root``:
run again with the same ``root``, staging and silver read only newer load runs
and merge them by key, while marts are rebuilt in full. Without a ``root`` they
start a new one in the session's shared working folder. Load runs are the distinct ``ingested_at`` values of a feed;
building a layer from scratch applies all of them in one incremental step,
which equals applying them one after another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.functions.parsing import parse_as, utc_instant
from quayline.operators.incremental import incremental_filter, run_log
from quayline.operators.quality import key_test_counts
from quayline.operators.ranking import positions
from quayline.operators.relational import (
    filter_by_flag,
    filter_in,
    filter_min_nights,
    limit_rows,
    select_columns,
)
from quayline.plans import models
from quayline.plans.entities import BOOKINGS, HOSTS, LISTINGS, Entity
from quayline.plans.pipeline import SqlTrack
from quayline.session import workspace
from quayline.sources.feeds import read_feed

CUTOFF = "2026-07-01 00:00:00"


def _stg(spark: SparkSession, folder: str, entity: Entity) -> DataFrame:
    return models.staging(read_feed(spark, folder, entity), entity)


def _silver(spark: SparkSession, folder: str, entity: Entity) -> DataFrame:
    return models.silver(_stg(spark, folder, entity), entity, staging_unique=True)


def _track(spark: SparkSession, root: str | None) -> SqlTrack:
    return SqlTrack(spark, root or workspace(spark, "layers"))


def _stored_stg(spark: SparkSession, folder: str, entity: Entity, root: str | None) -> DataFrame:
    return _track(spark, root).load_staging(read_feed(spark, folder, entity), entity)


def _stored_silver(spark: SparkSession, folder: str, entity: Entity, root: str | None) -> DataFrame:
    track = _track(spark, root)
    new = incremental_filter(read_feed(spark, folder, entity), track.keyed("silver", entity).rows())
    return track.load_silver(models.staging(new, entity), entity, staging_unique=True)


def stg_bookings(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Typed bookings, latest row per booking_id across all load runs."""
    return _stored_stg(spark, folder, BOOKINGS, root)


def stg_hosts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Typed hosts, latest row per parsed host_id across all load runs."""
    return _stored_stg(spark, folder, HOSTS, root)


def stg_listings(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Typed listings, latest row per parsed listing_id across all load runs."""
    return _stored_stg(spark, folder, LISTINGS, root)


def silver_bookings(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Current bookings with ``total_amount = round(nights * amount, 2)``."""
    return _stored_silver(spark, folder, BOOKINGS, root)


def silver_hosts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Current hosts with underscored names and a response-rate tier."""
    return _stored_silver(spark, folder, HOSTS, root)


def silver_listings(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Current listings with a price tier."""
    return _stored_silver(spark, folder, LISTINGS, root)


def gold_fact_bookings(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Booking fact with listing city and property type, rebuilt in full."""
    return _track(spark, root).write("gold", "gold_fact_bookings", models.gold_fact_bookings(
        _silver(spark, folder, BOOKINGS), _silver(spark, folder, LISTINGS)))


def obt(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """One big reporting table at booking grain, rebuilt in full.

    The failures of its key's tests are stored beside it, as ``tests/obt_key``.
    """
    track = _track(spark, root)
    table = track.write("gold", "obt", models.obt(
        _silver(spark, folder, BOOKINGS), _silver(spark, folder, LISTINGS),
        _silver(spark, folder, HOSTS)))
    track.write("tests", "obt_key", key_test_counts("obt", table, "booking_id"))
    return table


def stg_bookings_full_refresh(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Bookings staging rebuilt from scratch as one single run, replacing the stored table."""
    return _track(spark, root).write("staging", "stg_bookings", models.full_refresh_staging(
        read_feed(spark, folder, BOOKINGS), BOOKINGS))


def bookings_min_nights(spark: SparkSession, folder: str, min_nights: int | None = None,
                        project_setting: int | None = None) -> DataFrame:
    """Current bookings of at least ``min_nights`` nights (default 2)."""
    return filter_min_nights(_stg(spark, folder, BOOKINGS), min_nights, project_setting)


def bookings_by_flag(spark: SparkSession, folder: str, flag: int = 2) -> DataFrame:
    """Multi-night bookings for flag 1, single-night ones otherwise, by ascending nights."""
    return filter_by_flag(_stg(spark, folder, BOOKINGS), flag)


def select_runtime_columns(spark: SparkSession, folder: str,
                           cols=("booking_id", "nights_booked", "booking_amount")) -> DataFrame:
    """Current bookings projected onto a run-time column list."""
    return select_columns(_stg(spark, folder, BOOKINGS), list(cols))


def preview_rows(spark: SparkSession, folder: str, n: int = 7) -> DataFrame:
    """Any ``n`` current hosts, for a quick look."""
    return limit_rows(_stg(spark, folder, HOSTS), n)


def raw_keys_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """Raw listing keys with their position in lexical (code point) order, NULL first.

    Positions come from range-partitioned ranking of the distinct keys, joined
    back to the raw rows, so no single task ranks the whole feed.
    """
    raw = read_feed(spark, folder, LISTINGS).select("listing_id", "ingested_at")
    ranks = positions(raw, "listing_id")
    return (raw.join(ranks, raw.listing_id.eqNullSafe(ranks.listing_id), "inner")
            .select(raw.listing_id, ranks.position, raw.ingested_at))


def high_water_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Greatest ``ingested_at`` of every raw, staging and silver table."""
    parts = []
    for e in (BOOKINGS, LISTINGS, HOSTS):
        parts.append(("feed", e, read_feed(spark, folder, e)))
    for e in (BOOKINGS, LISTINGS, HOSTS):
        parts.append(("stg", e, _stg(spark, folder, e)))
    for e in (BOOKINGS, LISTINGS, HOSTS):
        parts.append(("silver", e, _silver(spark, folder, e)))
    out = None
    for layer, e, df in parts:
        name = e.feed if layer == "feed" else f"{layer}_{e.name}"
        row = df.agg(F.max("ingested_at").alias("high_water_mark")).select(
            F.lit(name).alias("table_name"), "high_water_mark")
        out = row if out is None else out.unionByName(row)
    return out


def rows_after_high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    """Raw bookings an incremental run must load after a staging built before the cutoff."""
    raw = read_feed(spark, folder, BOOKINGS)
    target = models.staging(raw.where(F.col("ingested_at") < utc_instant(CUTOFF)),
                            BOOKINGS)
    return incremental_filter(raw, target, "ingested_at")


def stg_bookings_run_log(spark: SparkSession, folder: str) -> DataFrame:
    """Per load run of bookings staging: rows read, keys inserted and updated, rows after."""
    raw = read_feed(spark, folder, BOOKINGS)
    return run_log(raw, ["booking_id"]).select(
        "ingested_at", "rows_read", "keys_inserted", "keys_updated", "rows_after")


def key_lookup_across_layers(spark: SparkSession, folder: str,
                             keys: tuple[int, ...] = (4242424,)) -> DataFrame:
    """Trace listing 4242424 and the smallest staged listing through every layer.

    Every layer treats each key by itself, so only the raw rows of these
    listings are taken through them.
    """
    feed = read_feed(spark, folder, LISTINGS)
    key = parse_as("listing_id", "bigint")
    raw = feed.where(key.isin(*keys) | (key == feed.select(F.min(key)).scalar()))
    stg = models.staging(raw, LISTINGS)
    slv = models.silver(stg, LISTINGS, staging_unique=True)
    snap = models.snapshot_replay(raw, LISTINGS)
    null_ts = F.lit(None).cast("timestamp")
    raw_rows = raw.select(
        F.lit("raw").alias("layer"), key.alias("listing_id"),
        F.col("city"), parse_as("price_per_night", "double").alias("price_per_night"),
        parse_as("created_at", "timestamp").alias("created_at"), F.col("ingested_at"),
        null_ts.alias("valid_from"), null_ts.alias("valid_to"))

    def layer(df, name, with_validity=False):
        return df.select(F.lit(name).alias("layer"), "listing_id", "city", "price_per_night",
                         "created_at", "ingested_at",
                         F.col("valid_from") if with_validity else null_ts.alias("valid_from"),
                         F.col("valid_to") if with_validity else null_ts.alias("valid_to"))

    return (raw_rows.unionByName(layer(stg, "staging")).unionByName(layer(slv, "silver"))
            .unionByName(layer(snap, "snapshot", True)))


def lookup(spark: SparkSession, folder: str, listing_ids) -> DataFrame:
    """Silver listings for the given ids (a key lookup)."""
    return filter_in(_silver(spark, folder, LISTINGS), "listing_id", listing_ids)
