"""Whole runs of the batch track over the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.functions.parsing import utc_instant
from quayline.plans.entities import BOOKINGS, HOSTS, LISTINGS
from quayline.plans.pipeline import SqlTrack
from quayline.session import workspace
from quayline.sources.feeds import read_feed

CUTOFF = "2026-07-01 00:00:00"


def sql_track_run(spark: SparkSession, folder: str) -> DataFrame:
    """One scheduled run: staging, silver, marts, snapshots, then the tests and their report."""
    raws = {e.name: read_feed(spark, folder, e) for e in (BOOKINGS, LISTINGS, HOSTS)}
    return SqlTrack(spark, workspace(spark, "sql-track")).run(raws)


def refresh_listing_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Build every layer from rows before the cutoff, then carry only new listings through.

    The second run merges listing_feed's later load runs into the stored
    staging and silver listings and rebuilds both marts; bookings and hosts
    arriving after the cutoff are not read.
    """
    cut = utc_instant(CUTOFF)
    raws = {e.name: read_feed(spark, folder, e) for e in (BOOKINGS, LISTINGS, HOSTS)}
    track = SqlTrack(spark, workspace(spark, "refresh-listings"))
    track.run({n: df.where(F.col("ingested_at") < cut) for n, df in raws.items()})
    track.load_entity(raws["listings"], LISTINGS)
    track.build_marts()
    return track.read("gold", "obt")
