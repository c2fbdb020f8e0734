"""Operator tests on small inputs built here, odd rows included (NULL keys, ties, repeats)."""

from __future__ import annotations

import csv
import datetime as dt
import io
import random

import pytest
from pyspark.sql import functions as F

from quayline.functions import derive, parsing
from quayline.operators.history import snapshot_check, snapshot_timestamp
from quayline.operators.ranking import positions
from quayline.plans import models
from quayline.plans.entities import BOOKINGS, LISTINGS
from quayline.plans.runs import load_runs
from tests.compare import assert_same_rows, spark_rows

LISTING_COLS = LISTINGS.feed_columns
RUNS = [dt.datetime(2026, 1, 5, 2, 0) + dt.timedelta(days=7 * i) for i in range(6)]


# What a made-up boathouse sends unless a test says otherwise.
SENT = {"host_id": "31", "property_type": "Boathouse", "room_type": "Whole place", "city": "Varde",
        "country": "Norrland", "accommodates": "5", "bedrooms": "2", "bathrooms": "1.5",
        "price_per_night": "140", "created_at": "2025-11-02 08:00"}


def listing_feed(spark, events):
    """Raw listing rows from ``(run, listing_id, values that differ from SENT)``."""
    rows = []
    for run, key, changed in events:
        values = SENT | {"listing_id": key} | changed
        rows.append((*[values[c] for c in LISTINGS.raw_columns], RUNS[run], f"run{run}.csv", None))
    schema = ", ".join(f"{c} {'timestamp' if c == 'ingested_at' else 'string'}"
                       for c in LISTING_COLS)
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def odd_listings(spark):
    return listing_feed(spark, [
        (0, "20", {}), (0, "21", {}), (0, None, {}), (0, "twenty", {}),        # two rows without a usable key
        (1, "21", {}), (1, "21", {}),                                          # sent again, and twice
        (1, "22", {"price_per_night": "90"}), (1, "22", {"price_per_night": "91"}),  # a tie: greater text wins
        (2, "20", {"bedrooms": "3", "created_at": "2024-03-01 00:00"}),        # older, but arrives later
        (2, "21", {"host_id": "9"}),                                           # no tracked column changes
        (3, None, {}), (3, "22", {"price_per_night": "91", "created_at": "2026-01-20T10:00:00"}),
        (4, "20", {"bedrooms": "4", "created_at": "2026-02-01 12:00"}), (4, "20", {}),  # newest of its run wins
        (5, " 23 ", {"price_per_night": "n/a", "city": None, "created_at": None}),
    ])


def _runs(raw):
    return sorted(r[0] for r in raw.select("ingested_at").distinct().collect())


def test_catch_up_equals_run_by_run(spark, odd_listings):
    target = None
    slv = None
    for run in _runs(odd_listings):
        batch = odd_listings.where(F.col("ingested_at") <= F.lit(run))
        target = models.staging(batch, LISTINGS, target).checkpoint()
        slv = models.silver(target, LISTINGS, slv).checkpoint()
    one_shot = models.staging(odd_listings, LISTINGS)
    assert_same_rows(spark_rows(target), spark_rows(one_shot), "staging")
    assert_same_rows(spark_rows(slv), spark_rows(models.silver(one_shot, LISTINGS)), "silver")
    nulls = one_shot.where(F.col("listing_id").isNull()).count()
    assert nulls == 2  # one per run that holds such keys: runs 0 and 3


def test_staging_choices(spark, odd_listings):
    rows = {r["listing_id"]: r for r in models.staging(odd_listings, LISTINGS).collect()
            if r["listing_id"] is not None}
    assert set(rows) == {20, 21, 22, 23}
    assert rows[20]["bedrooms"] == 4.0 and rows[21]["host_id"] == 9
    assert rows[22]["price_per_night"] == 91.0
    assert (rows[23]["price_per_night"], rows[23]["city"], rows[23]["created_at"]) == (None, None, None)


def test_snapshot_replay_equals_stateful_runs(spark, odd_listings):
    hist = None
    for run in _runs(odd_listings):
        batch = odd_listings.where(F.col("ingested_at") <= F.lit(run))
        current = models.silver(models.staging(batch, LISTINGS), LISTINGS)
        hist = snapshot_check(hist, current, ["listing_id"], LISTINGS.tracked,
                              F.lit(run).cast("timestamp")).checkpoint()
    replay = models.snapshot_replay(odd_listings, LISTINGS)
    assert_same_rows(spark_rows(hist.select(*replay.columns)), spark_rows(replay), "snapshot")
    versions = {r[0]: r[1] for r in replay.groupBy("listing_id").count().collect()}
    assert versions == {20: 3, 21: 1, 22: 1, 23: 1}


def test_every_other_run_snapshot(spark, odd_listings):
    runs = _runs(odd_listings)
    hist = None
    for i, run in enumerate(runs):
        if i % 2 and i != len(runs) - 1:
            continue
        batch = odd_listings.where(F.col("ingested_at") <= F.lit(run))
        current = models.silver(models.staging(batch, LISTINGS), LISTINGS)
        hist = snapshot_check(hist, current, ["listing_id"], LISTINGS.tracked,
                              F.lit(run).cast("timestamp")).checkpoint()
    replay = models.snapshot_replay_every_other(odd_listings, LISTINGS, load_runs(odd_listings))
    assert_same_rows(spark_rows(hist.select(*replay.columns)), spark_rows(replay), "alternate")


def test_timestamp_snapshot_replay(spark, odd_listings):
    hist = None
    for run in _runs(odd_listings):
        batch = odd_listings.where(F.col("ingested_at") <= F.lit(run))
        current = models.silver(models.staging(batch, LISTINGS), LISTINGS)
        hist = snapshot_timestamp(hist, current, ["listing_id"], "created_at").checkpoint()
    replay = models.snapshot_by_update_time_replay(odd_listings, LISTINGS)
    assert_same_rows(spark_rows(hist.select(*replay.columns)), spark_rows(replay), "timestamp")


def test_parsers_and_tags(spark):
    df = spark.createDataFrame(
        [(" 12", "2.0", "2026-02-30", "2026-01-05T08:09:10", "TRUE", "1,234.50", "99.99"),
         ("-7", "3", "2026-02-28", "2026-01-05 08:09", "false", "$120", "100"),
         ("n/a", "", "2026-2-1", "2026-01-05 08:09:10.123456", "yes", " 5.5 ", "199.99"),
         ("0", "0", "2024-02-29", "2026-01-05T23:59", "False ", "0.", "200"),
         (None, None, None, None, None, None, "200")],
        "a string, b string, c string, d string, e string, f string, p string")
    out = df.select(parsing.parse_bigint("a"), parsing.parse_int("b"), parsing.parse_date("c"),
                    parsing.parse_timestamp("d"), parsing.parse_boolean("e"),
                    parsing.parse_double("f"), derive.price_tag(parsing.parse_double("p")),
                    derive.response_rate_tag(parsing.parse_double("p"))).collect()
    assert [tuple(r) for r in out] == [
        (12, None, None, dt.datetime(2026, 1, 5, 8, 9, 10), True, None, "low", "very_good"),
        (-7, 3, dt.date(2026, 2, 28), dt.datetime(2026, 1, 5, 8, 9), False, None, "medium",
         "very_good"),
        (None, None, None, dt.datetime(2026, 1, 5, 8, 9, 10, 123456), None, 5.5, "medium",
         "very_good"),
        (0, 0, dt.date(2024, 2, 29), dt.datetime(2026, 1, 5, 23, 59), False, 0.0, "high",
         "very_good"),
        (None, None, None, None, None, None, "high", "very_good"),
    ]
    rates = spark.createDataFrame([(96.0,), (95.0,), (80.0,), (60.0,), (None,)], "r double")
    assert [r[0] for r in rates.select(derive.response_rate_tag("r")).collect()] == [
        "very_good", "good", "fair", "poor", "poor"]
    names = spark.createDataFrame([("Ann  Lee ",)], "n string")
    assert names.select(derive.replace_spaces("n")).first()[0] == "Ann__Lee_"
    m = spark.range(1).select(derive.multiply_and_round(F.lit(5), F.lit(5), 2),
                              derive.multiply_and_round(F.lit(None), F.lit(5), 2)).first()
    assert tuple(m) == (25.0, None)


# Made-up CSV bodies for the test: drifted headers, quoted commas, CRLF, short and long lines.
BODIES = [
    "listing_id,host_id,city\n1,2,Holt\n3,,\"Va, rde\"\n",
    "city,listing_id,amenities\r\n\"Say \"\"hi\"\"\",7,\"{\"\"a\"\":1}\"\r\n8\r\n",
    "listing_id,city\n9,Elm,extra,more\n\n10,Oak",
    "listing_id,host_id,city\n",
]


def _brute_force(body, expected):
    lines = [ln[:-1] if ln.endswith("\r") else ln for ln in body.split("\n")]
    header = next(csv.reader([lines[0]]))
    out = []
    for ln in lines[1:]:
        if ln == "":
            continue
        fields = next(csv.reader(io.StringIO(ln)))
        fields = [None if f == "" else f for f in fields]
        row = {c: (fields[header.index(c)] if c in header and header.index(c) < len(fields)
                   else None) for c in expected}
        extra = {}
        for i, v in enumerate(fields):
            name = header[i] if i < len(header) else f"_c{i}"
            if name not in expected and v is not None:
                extra[name] = v
        out.append(tuple(row[c] for c in expected) + (extra or None,))
    return out


def test_positions_match_brute_force(spark):
    vals = ["10", "9", " 7", "7", None, "10", "a", "B", None]
    df = spark.createDataFrame([(v,) for v in vals], "k string")
    got = {r["k"]: r["position"] for r in positions(df, "k", num_ranges=3).collect()}
    for v in set(vals):
        smaller = sum(1 for w in vals if (v is not None and (w is None or w < v)))
        assert got[v] == smaller + 1


def test_low_amount_rule(spark):
    from quayline.operators.quality import check_low_amount
    raw = spark.createDataFrame([("199.99",), ("200",), ("abc",), (None,), (" 12 ",)], "booking_amount string")
    assert sorted(r[0] for r in check_low_amount(raw).collect()) == [" 12 ", "199.99"]


def test_booking_total_amount(spark):
    rows = [("b1", "1", "2026-01-01", "3", "10.50", "1", "1", "confirmed", "2026-01-01 00:00",
             RUNS[0], "f", None)]
    schema = ", ".join(f"{c} {'timestamp' if c == 'ingested_at' else 'string'}"
                       for c in BOOKINGS.feed_columns)
    raw = spark.createDataFrame(rows, schema)
    slv = models.silver(models.staging(raw, BOOKINGS), BOOKINGS).first()
    assert slv["total_amount"] == 31.5


def test_split_hot_join_equals_plain_left_join(spark):
    from quayline.operators.joins import hot_keys, left_join_split_hot

    # One key carries half of the facts; NULL and unmatched keys included.
    facts = [(i, 7 if i % 2 == 0 else (None if i % 11 == 0 else i % 13)) for i in range(400)]
    fact = spark.createDataFrame(facts, "fid int, k int")
    dim = spark.createDataFrame([(k, f"v{k}") for k in range(0, 12)], "dk int, v string")
    assert [r[0] for r in hot_keys(fact, "k", 0.1).collect()] == [7]
    split = left_join_split_hot(fact, dim, "k", "dk", hot_share=0.1)
    plain = fact.join(dim, F.col("k") == F.col("dk"), "left")
    assert_same_rows(spark_rows(split.select(*plain.columns)), spark_rows(plain), "split join")


def test_persisted_track_equals_lazy_marts(spark, sf0001):
    from quayline.jobs import layers
    from quayline.plans.pipeline import SqlTrack
    from quayline.session import workspace
    from quayline.sources.feeds import read_feed
    from quayline.plans.entities import HOSTS

    raws = {e.name: read_feed(spark, sf0001, e) for e in (BOOKINGS, LISTINGS, HOSTS)}
    track = SqlTrack(spark, workspace(spark, "test-track"))
    report = {r["check_name"]: r for r in track.run(raws).collect()}
    assert report["source_test"]["status"] in ("PASS", "WARN")
    assert report["unique_obt_booking_id"]["failures"] == 0
    lazy = layers.obt(spark, sf0001)
    stored = track.read("gold", "obt")
    assert_same_rows(spark_rows(stored.select(*lazy.columns)), spark_rows(lazy), "obt")
    replay = models.snapshot_replay(raws["hosts"], HOSTS)
    assert_same_rows(spark_rows(track.read("snapshots", "hosts_snapshot")), spark_rows(replay),
                     "hosts snapshot")


def test_snapshot_catch_up_in_two_steps(spark, odd_listings):
    cut = RUNS[3]
    first = models.snapshot_catch_up(None, odd_listings.where(F.col("ingested_at") < F.lit(cut)),
                                     LISTINGS).checkpoint()
    second = models.snapshot_catch_up(
        first, odd_listings.where(F.col("ingested_at") >= F.lit(cut)), LISTINGS)
    replay = models.snapshot_replay(odd_listings, LISTINGS)
    assert_same_rows(spark_rows(second), spark_rows(replay), "catch-up")


def test_general_operators(spark):
    from pyspark.errors import PySparkException
    from pyspark.errors.exceptions.captured import NumberFormatException

    from quayline.functions.derive import coalesce_default, trim_upper
    from quayline.functions.parsing import safe_cast, strict_cast
    from quayline.operators.relational import (
        count_rows,
        filter_in,
        filter_min_nights,
        left_join_chain,
        prefix_columns,
        sort_rows,
        union_table_counts,
    )

    b = spark.createDataFrame([("b1", 1, 3), ("b2", 2, 1), ("b3", None, 2), ("b4", 9, None)],
                              "booking_id string, listing_id int, nights_booked int")
    lst = spark.createDataFrame([(1, 10, "x"), (2, 20, "y")], "l_id int, l_host int, city string")
    h = spark.createDataFrame([(10, "Ann")], "h_id int, host_name string")
    chained = left_join_chain(b, [(lst, F.col("listing_id") == F.col("l_id")),
                                  (h, F.col("l_host") == F.col("h_id"))])
    got = {r["booking_id"]: (r["city"], r["host_name"]) for r in chained.collect()}
    assert got == {"b1": ("x", "Ann"), "b2": ("y", None), "b3": (None, None), "b4": (None, None)}
    assert prefix_columns(b, "booking_", ["nights_booked"]).columns[-1] == "booking_nights_booked"
    assert count_rows(b).first()[0] == 4
    assert [r[0] for r in sort_rows(b.where("listing_id IS NOT NULL"), ["listing_id"])
            .collect()] == ["b1", "b2", "b4"]
    assert {r[0] for r in filter_in(b, "listing_id", [1, 9]).collect()} == {"b1", "b4"}
    assert {r[0] for r in filter_min_nights(b).collect()} == {"b1", "b3"}
    assert {r[0] for r in filter_min_nights(b, project_setting=3).collect()} == {"b1"}
    assert {r[0] for r in filter_min_nights(b, 1, project_setting=3).collect()} == {"b1", "b2", "b3"}
    counts = {r[0]: r[1] for r in union_table_counts({"b": b, "l": lst}).collect()}
    assert counts == {"b": 4, "l": 2}
    s = spark.createDataFrame([("3.0", " São Velinha ", None)], "t string, c string, ts timestamp")
    row = s.select(safe_cast("t", "int"), trim_upper("c"),
                   coalesce_default(F.col("ts"), F.lit("1900-01-01").cast("timestamp"))).first()
    assert tuple(row) == (None, "SÃO VELINHA", dt.datetime(1900, 1, 1))
    with pytest.raises((PySparkException, NumberFormatException)):
        s.select(strict_cast("t", "int")).collect()


def test_approx_distinct_keys_within_five_percent(spark, sf001):
    from quayline.jobs.quality import approx_distinct_keys
    from quayline.sources.feeds import read_feed
    from quayline.plans.entities import HOSTS

    est = {r["feed"]: r["distinct_keys"] for r in approx_distinct_keys(spark, sf001).collect()}
    for e in (BOOKINGS, LISTINGS, HOSTS):
        exact = read_feed(spark, sf001, e).where(F.col(e.key).isNotNull()).select(e.key).distinct().count()
        assert abs(est[e.feed] - exact) <= 0.05 * exact


def test_results_do_not_depend_on_session_time_zone(spark, sf0001):
    from quayline.jobs import history, layers

    def instants(df):
        cols = [F.unix_micros(F.col(f.name)).alias(f.name) if f.dataType.typeName() == "timestamp"
                else F.col(f.name) for f in df.schema.fields]
        return spark_rows(df.select(*cols))

    jobs = [layers.stg_listings, layers.rows_after_high_water_mark, history.listings_as_of]
    baseline = [instants(job(spark, sf0001)) for job in jobs]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        shifted = [instants(job(spark, sf0001)) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for a, b in zip(shifted, baseline):
        assert_same_rows(a, b, "session time zone")
