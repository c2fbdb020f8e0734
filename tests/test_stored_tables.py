"""Jobs that keep a table continue it with newer load runs instead of reading the feed again."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quayline.functions.parsing import utc_instant
from quayline.jobs import history, layers, stream
from quayline.operators.tables import VersionedTable
from quayline.plans.entities import BOOKINGS, HOSTS, LISTINGS
from quayline.plans.pipeline import SqlTrack
from quayline.sources.feeds import read_feed
from tests.compare import assert_same_rows, spark_rows

KEPT = [
    (layers.stg_bookings, BOOKINGS, "staging", "stg_bookings"),
    (layers.stg_listings, LISTINGS, "staging", "stg_listings"),
    (layers.silver_bookings, BOOKINGS, "silver", "silver_bookings"),
    (layers.silver_hosts, HOSTS, "silver", "silver_hosts"),
    (history.hosts_snapshot, HOSTS, "snapshots", "hosts_snapshot"),
    (history.listings_snapshot, LISTINGS, "snapshots", "listings_snapshot"),
]


@pytest.mark.parametrize("job, entity, layer, name", KEPT, ids=[k[-1] for k in KEPT])
def test_second_run_needs_only_newer_rows(spark, sf0001, tmp_path, job, entity, layer, name):
    feed = read_feed(spark, sf0001, entity)
    newer = F.col("ingested_at") >= utc_instant("2026-07-01 00:00")
    feed.where(~newer).write.parquet(f"{tmp_path}/old/{entity.feed}.parquet")
    feed.where(newer).write.parquet(f"{tmp_path}/new/{entity.feed}.parquet")
    root = f"{tmp_path}/tables"
    job(spark, f"{tmp_path}/old", root)
    continued = job(spark, f"{tmp_path}/new", root)
    assert_same_rows(spark_rows(continued), spark_rows(job(spark, sf0001)), name)
    assert_same_rows(spark_rows(SqlTrack(spark, root).read(layer, name)), spark_rows(continued), name)


def test_a_small_run_writes_its_own_rows_only(spark, sf0001, tmp_path):
    feed = read_feed(spark, sf0001, BOOKINGS)
    last = feed.agg(F.max("ingested_at")).first()[0]
    track = SqlTrack(spark, str(tmp_path))
    track.load_entity(feed.where(F.col("ingested_at") < F.lit(last)), BOOKINGS)
    track.load_entity(feed, BOOKINGS)
    table = track.keyed("silver", BOOKINGS)
    run = spark.read.parquet(f"{table.path}/change=2")
    assert 0 < run.count() < table.read().count() / 4
    assert [r[0] for r in run.select("ingested_at").distinct().collect()] == [last]


def test_marts_sort_the_changes_of_bookings_once(spark, sf0001, tmp_path, monkeypatch):
    track = SqlTrack(spark, str(tmp_path))
    feeds = {e: read_feed(spark, sf0001, e) for e in (BOOKINGS, LISTINGS, HOSTS)}
    plans, write = [], VersionedTable.write

    def spied(table, rows, version):
        plans.append((table.path.split("/")[-1], "Window" in rows._jdf.queryExecution().optimizedPlan().toString()))
        write(table, rows, version)
    monkeypatch.setattr(VersionedTable, "write", spied)
    for until in ("2026-07-01", "2027-01-01"):
        for e, feed in feeds.items():
            track.load_entity(feed.where(F.col("ingested_at") < until), e)
        before = spark_rows(track.read("silver", "silver_bookings"))
        track.build_marts()
        assert_same_rows(spark_rows(track.keyed("silver", BOOKINGS).merged()), before, "silver")
        assert_same_rows(spark_rows(track.read("silver", "silver_bookings")), before, "silver")
    assert plans == [("silver_bookings", True), ("silver_listings", True), ("silver_hosts", True),
                     ("gold_fact_bookings", False), ("obt", False)] * 2


def test_marts_are_stored_with_their_key_tests(spark, sf0001, tmp_path):
    root = f"{tmp_path}/tables"
    fact, table = layers.gold_fact_bookings(spark, sf0001, root), layers.obt(spark, sf0001, root)
    track = SqlTrack(spark, root)
    assert track.read("gold", "gold_fact_bookings").count() == fact.count() > 0
    assert track.read("gold", "obt").count() == table.count()
    failures = {r["test_name"]: r["failures"] for r in track.read("tests", "obt_key").collect()}
    assert failures == {"not_null_obt_booking_id": table.where("booking_id is null").count(),
                        "unique_obt_booking_id": 0}


def test_stream_marts_are_stored_with_their_expectations(spark, sf0001, tmp_path):
    table = stream.stream_track_update(spark, sf0001, str(tmp_path))
    for name in ("stream_gold_fact_bookings", "stream_obt"):
        assert spark.read.parquet(f"{tmp_path}/gold/{name}").count() == table.count() > 0
        counts = spark.read.parquet(f"{tmp_path}/gold/{name}_expectations").collect()
        assert [tuple(r) for r in counts] == [(name, "valid_booking_id", table.count(), 0)]
