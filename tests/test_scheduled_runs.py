"""Runs that follow one another over stored tables, against single passes over all their input."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quayline.jobs import history
from quayline.jobs.history import snapshot_each_run
from quayline.jobs.stream import update_from_files
from quayline.operators.relational import filter_by_flag
from quayline.operators.tables import KeyedTable
from quayline.plans import models
from quayline.plans.entities import BOOKINGS, HOSTS, LISTINGS
from quayline.plans.pipeline import SqlTrack
from quayline.sources.feeds import read_feed
from quayline.streaming.ingest import IngestSpec, read_raw
from tests.compare import assert_same_rows, spark_rows


def test_snapshot_log_run_by_run(spark, data_root, tmp_path):
    raw = read_feed(spark, f"{data_root}/odd", LISTINGS).where("ingested_at < '2026-02-20'")
    held, expected = {}, []
    for run in sorted(r[0] for r in raw.select("ingested_at").distinct().collect()):
        table = models.silver(models.staging(raw.where(F.col("ingested_at") <= F.lit(run)), LISTINGS), LISTINGS)
        now = {r.listing_id: tuple(r[c] for c in LISTINGS.tracked)
               for r in table.where("listing_id is not null").collect()}
        closed = sum(k in held and held[k] != v for k, v in now.items())
        expected.append((run, closed + len(now.keys() - held.keys()), closed, len(now)))
        held = now
    path = f"{tmp_path}/history"
    snapshot_each_run(spark, raw.where("ingested_at < '2026-02-01'"), LISTINGS, path)
    before = KeyedTable(spark, path, None).versions("change")
    log = snapshot_each_run(spark, raw, LISTINGS, path)  # goes on with the stored history
    assert [tuple(r)[1:] for r in log.orderBy("as_of").collect()] == expected
    assert 0 < len(before) < len(expected) and any(r[2] for r in expected)
    assert snapshot_each_run(spark, raw.limit(0), LISTINGS, f"{tmp_path}/none").collect() == []


def test_a_run_reads_the_versions_of_arrived_keys_only(spark, tmp_path, monkeypatch):
    merge, read = history.newest_versions, []

    def spied(rows, keys):
        read.append({r[0] for r in rows.select(*keys).collect()})
        return merge(rows, keys)
    monkeypatch.setattr(history, "newest_versions", spied)
    rest = ["7"] * (len(HOSTS.raw_columns) - 1)
    made_up = [[str(k), *rest, day, "made_up.csv"] for day, k in (
        ("2026-01-01", 1), ("2026-01-01", 2), ("2026-01-01", 3), ("2026-01-02", 2), ("2026-01-02", 4))]
    raw = spark.createDataFrame(made_up, [*HOSTS.raw_columns, "ingested_at", "source_file"]).withColumn(
        "ingested_at", F.col("ingested_at").cast("timestamp"))
    log = snapshot_each_run(spark, raw, HOSTS, f"{tmp_path}/history").orderBy("as_of").collect()
    assert [tuple(r)[2:] for r in log] == [(3, 0, 3), (1, 0, 4)]
    assert read[0] == {2} and read[-1] == {1, 2, 3, 4}


def test_a_wrong_history_is_an_error(spark, data_root, tmp_path):
    raw = read_feed(spark, f"{data_root}/odd", HOSTS).where("ingested_at < '2026-01-15'")
    snapshot_each_run(spark, raw, HOSTS, f"{tmp_path}/history")
    stored = KeyedTable(spark, f"{tmp_path}/history", lambda rows: rows)
    stored.append(stored.read().limit(1).withColumn("host_id", F.lit(-5).cast(
        dict(stored.read().dtypes)["host_id"])), 99)
    with pytest.raises(ValueError, match="1 versions of hosts differ"):
        snapshot_each_run(spark, raw, HOSTS, f"{tmp_path}/history")


def test_tables_after_each_delivery_of_files(spark, tmp_path):
    specs = {e: IngestSpec(e.name, f"{tmp_path}/in/{e.name}/*/*.csv", list(e.raw_columns),
                           f"{tmp_path}/raw/{e.name}_raw", f"{tmp_path}/checkpoints/{e.name}")
             for e in (HOSTS, LISTINGS, BOOKINGS)}

    def deliver(entity, name, *keys):
        folder = tmp_path / "in" / entity.name / "day"
        folder.mkdir(parents=True, exist_ok=True)
        rows = [",".join([str(k), *["7"] * (len(entity.raw_columns) - 1)]) for k in keys]
        (folder / f"{name}.csv").write_text("\n".join([",".join(entity.raw_columns), *rows]) + "\n")

    def update():
        sizes = {r.table_name: r.row_count for r in update_from_files(
            spark, list(specs.values()), f"{tmp_path}/raw", f"{tmp_path}/track").collect()}
        for e, spec in specs.items():
            raw = read_raw(spark, spec)
            assert sizes[f"bronze_{e.name}"] == raw.count()
            assert sizes[f"cdc_silver_{e.name}"] == models.cdc_current(raw, e).count()
            if e is not BOOKINGS:
                assert sizes[f"dim_{e.name}"] == models.dimension_replay(raw, e).count()
        return sizes

    for e in specs:
        (tmp_path / "in" / e.name / "day").mkdir(parents=True)
    deliver(LISTINGS, "one", 1, 2, 2)
    deliver(BOOKINGS, "one", 1, 2)
    first = update()
    assert first["bronze_hosts"] == 0 and first["stream_obt"] == 2 and first["dim_listings"] == 2
    deliver(HOSTS, "late", 7)
    deliver(LISTINGS, "two", 2, 3)
    second = update()
    assert (second["bronze_listings"], second["cdc_silver_listings"], second["dim_listings"]) == (5, 3, 4)
    assert second["stream_gold_fact_bookings"] == 2 and second["cdc_silver_hosts"] == 1


def test_loading_silver_does_not_sort_staging_again(spark, sf0001, tmp_path, monkeypatch):
    track, plans = SqlTrack(spark, str(tmp_path)), []
    append = KeyedTable.append

    def spied(table, rows, number=None):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        append(table, rows, number)
    monkeypatch.setattr(KeyedTable, "append", spied)
    raw = read_feed(spark, sf0001, BOOKINGS)
    for until in ("2026-06-01", "2026-09-01", "2027-01-01"):
        track.load_entity(raw.where(F.col("ingested_at") < until), BOOKINGS)
    assert ["Window" in p for p in plans] == [True, False] * 3
    whole = models.silver(models.staging(raw, BOOKINGS), BOOKINGS)
    assert_same_rows(spark_rows(track.read("silver", "silver_bookings")), spark_rows(whole), "silver")


def test_bookings_of_equal_nights_are_sorted_by_many_tasks(spark):
    made_up = spark.range(4000, numPartitions=4).selectExpr("id as booking_id", "1 as nights_booked")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = filter_by_flag(made_up).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(rows) > 1 and sum(r["count"] for r in rows) == 4000
