"""Data-quality jobs over the raw feeds and the layers built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.functions.parsing import parse_as
from quayline.operators import quality as q
from quayline.plans import models
from quayline.plans.entities import BOOKINGS, HOSTS, LISTINGS
from quayline.sources.feeds import read_feed

FEEDS = (BOOKINGS, LISTINGS, HOSTS)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def low_amount_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Raw bookings with an amount below 200, flagged for review (warn severity)."""
    raw = read_feed(spark, folder, BOOKINGS)
    return q.check_low_amount(raw, 200.0).select("booking_id", "listing_id", "booking_amount")


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Raw key texts sent more than once per feed, with rows and distinct loads."""
    parts = []
    for e in FEEDS:
        raw = read_feed(spark, folder, e)
        parts.append(raw.where(F.col(e.key).isNotNull()).groupBy(e.key)
                     .agg(F.count(F.lit(1)).alias("occurrences"),
                          F.countDistinct("ingested_at").alias("loads"))
                     .where(F.col("occurrences") > 1)
                     .select(F.lit(e.feed).alias("feed"), F.col(e.key).alias("key_text"),
                             "occurrences", "loads"))
    return _union(parts)


def null_key_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows without a usable key (NULL, or a numeric key that does not parse)."""
    parts = []
    for e in FEEDS:
        raw = read_feed(spark, folder, e)
        kind = e.kinds[e.key]
        missing = F.col(e.key).isNull() if kind == "text" else parse_as(e.key, kind).isNull()
        parts.append(raw.where(missing).select(F.lit(e.feed).alias("feed"),
                                               F.col(e.key).alias("raw_key"),
                                               "ingested_at", "source_file"))
    return _union(parts)


def typed_value_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Non-NULL raw values that typing rejects, per feed and column, with counts.

    Every column is read and checked on its own: together they read what one
    scan of the feed would, and each check stays small enough to be compiled.
    """
    parts = []
    for e in FEEDS:
        raw = read_feed(spark, folder, e)
        for column, kind in e.typed:
            if kind != "text":
                value = F.col("raw_value")
                parts.append(raw.select(F.lit(e.feed).alias("feed"), F.lit(column).alias("column_name"),
                                        F.col(column).alias("raw_value"))
                             .where(value.isNotNull() & parse_as(value, kind).isNull()))
    return (_union(parts).groupBy("feed", "column_name", "raw_value")
            .agg(F.count(F.lit(1)).alias("occurrences")))


def exact_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows landed more than once with every column identical."""
    parts = []
    for e in FEEDS:
        raw = read_feed(spark, folder, e)
        parts.append(q.exact_duplicates(raw).select(
            F.lit(e.feed).alias("feed"), F.col(raw.columns[0]).alias("key_text"),
            "ingested_at", "source_file", F.col("copies").cast("bigint")))
    return _union(parts)


def approx_distinct_keys(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct raw keys per feed (1% relative standard error)."""
    parts = []
    for e in FEEDS:
        raw = read_feed(spark, folder, e)
        parts.append(raw.agg(F.approx_count_distinct(e.key, rsd=rsd).cast("double")
                             .alias("distinct_keys"))
                     .select(F.lit(e.feed).alias("feed"), "distinct_keys"))
    return _union(parts)


def _layers(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    raws = {e.name: read_feed(spark, folder, e) for e in FEEDS}
    stg = {n: models.staging(raws[n], e) for n, e in
           (("bookings", BOOKINGS), ("listings", LISTINGS), ("hosts", HOSTS))}
    slv = {n: models.silver(stg[n], e, staging_unique=True) for n, e in
           (("bookings", BOOKINGS), ("listings", LISTINGS), ("hosts", HOSTS))}
    return {
        "raw": raws, "stg": stg, "silver": slv,
        "gold_fact_bookings": models.gold_fact_bookings(slv["bookings"], slv["listings"]),
        "obt": models.obt(slv["bookings"], slv["listings"], slv["hosts"]),
    }


def _key_tests(lay: dict) -> DataFrame:
    models_keys = [
        ("stg_bookings", lay["stg"]["bookings"], "booking_id"),
        ("stg_listings", lay["stg"]["listings"], "listing_id"),
        ("stg_hosts", lay["stg"]["hosts"], "host_id"),
        ("silver_bookings", lay["silver"]["bookings"], "booking_id"),
        ("silver_listings", lay["silver"]["listings"], "listing_id"),
        ("silver_hosts", lay["silver"]["hosts"], "host_id"),
        ("gold_fact_bookings", lay["gold_fact_bookings"], "booking_id"),
        ("obt", lay["obt"], "booking_id"),
    ]
    return _union([q.key_test_counts(m, df.select(k), k) for m, df, k in models_keys])


def key_tests(spark: SparkSession, folder: str) -> DataFrame:
    """The sixteen not-NULL and unique tests on the key of every model."""
    return _key_tests(_layers(spark, folder))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """All data tests with failure counts and PASS / WARN / ERROR status."""
    lay = _layers(spark, folder)
    return _report(lay)


def _report(lay: dict) -> DataFrame:
    keys = _key_tests(lay).select(F.col("test_name").alias("check_name"), "model",
                                  F.lit("error").alias("severity"), "failures")
    low = (q.check_low_amount(lay["raw"]["bookings"], 200.0)
           .agg(F.count(F.lit(1)).alias("failures"))
           .select(F.lit("source_test").alias("check_name"), F.lit("booking_feed").alias("model"),
                   F.lit("warn").alias("severity"), F.col("failures").cast("bigint")))
    return q.quality_report(keys.unionByName(low))


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings whose listing is missing and listings whose host is missing (current state)."""
    lay = _layers(spark, folder)
    sb, sl, sh = lay["silver"]["bookings"], lay["silver"]["listings"], lay["silver"]["hosts"]
    b = q.check_relationships(sb, "listing_id", sl, "listing_id").select(
        F.lit("bookings.listing_id").alias("relation"), F.col("booking_id").alias("child_key"),
        F.col("listing_id").alias("missing_id"))
    lst = q.check_relationships(sl, "host_id", sh, "host_id").select(
        F.lit("listings.host_id").alias("relation"),
        F.col("listing_id").cast("string").alias("child_key"), F.col("host_id").alias("missing_id"))
    return b.unionByName(lst)


def obt_join_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the three-way join next to the booking count, to expose fan-out."""
    lay = _layers(spark, folder)
    bookings = lay["silver"]["bookings"].agg(F.count(F.lit(1)).alias("booking_rows"))
    return lay["obt"].agg(F.count(F.lit(1)).alias("obt_rows")).select(
        "obt_rows", bookings.select("booking_rows").scalar().alias("booking_rows"))


def fanout_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Booking counts per layer against the distinct source keys: PASS, FAIL or INFO."""
    lay = _layers(spark, folder)
    raw = lay["raw"]["bookings"]

    def count(df):
        return df.agg(F.count(F.lit(1)).alias("row_count"))

    distinct_nn = raw.where(F.col("booking_id").isNotNull()).agg(
        F.countDistinct("booking_id").alias("n"))
    null_runs = raw.where(F.col("booking_id").isNull()).agg(
        F.countDistinct("ingested_at").alias("n"))
    source_keys = distinct_nn.select(
        (F.col("n") + null_runs.select("n").scalar()).alias("row_count"))
    expected = source_keys.select("row_count").scalar()
    obt_distinct = lay["obt"].where(F.col("booking_id").isNotNull()).agg(
        F.countDistinct("booking_id").alias("row_count"))
    return q.reconcile_counts([
        ("raw", count(raw), None),
        ("source_keys", source_keys, None),
        ("staging", count(lay["stg"]["bookings"]), expected),
        ("silver", count(lay["silver"]["bookings"]), expected),
        ("gold_fact", count(lay["gold_fact_bookings"]), expected),
        ("obt", count(lay["obt"]), expected),
        ("obt_distinct", obt_distinct, distinct_nn.select("n").scalar()),
    ])


def layer_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """One labelled row count per table of every layer."""
    from quayline.operators.relational import union_table_counts

    lay = _layers(spark, folder)
    raws = lay["raw"]
    tables = {
        "booking_feed": raws["bookings"], "listing_feed": raws["listings"],
        "host_feed": raws["hosts"],
        "stg_bookings": lay["stg"]["bookings"], "stg_listings": lay["stg"]["listings"],
        "stg_hosts": lay["stg"]["hosts"],
        "silver_bookings": lay["silver"]["bookings"], "silver_listings": lay["silver"]["listings"],
        "silver_hosts": lay["silver"]["hosts"],
        "hosts_snapshot": models.snapshot_replay(raws["hosts"], HOSTS),
        "listings_snapshot": models.snapshot_replay(raws["listings"], LISTINGS),
        "gold_fact_bookings": lay["gold_fact_bookings"], "obt": lay["obt"],
    }
    return union_table_counts(tables)


def late_row_overwrites(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings whose kept row is older in business time than another row of the key.

    One aggregation finds both rows: the kept one arrived last, the newest one
    has the latest ``created_at`` and, among equals, arrived first.
    """
    created, arrived = F.col("created_at"), F.col("ingested_at")
    rows = read_feed(spark, folder, BOOKINGS).where(F.col("booking_id").isNotNull()).select(
        "booking_id", parse_as("created_at", "timestamp").alias("created_at"), "ingested_at")
    both = rows.groupBy("booking_id").agg(
        F.max(F.struct(arrived, created)).alias("kept"),
        F.max(F.struct(created, (-F.unix_micros(arrived)).alias("earliest"))).alias("newest"))
    kept, newest = F.col("kept.created_at"), F.col("newest.created_at")
    return both.where((newest > kept) | (kept.isNull() & newest.isNotNull())).select(
        "booking_id", kept.alias("kept_created_at"), F.col("kept.ingested_at").alias("kept_ingested_at"),
        newest.alias("newest_created_at"),
        F.timestamp_micros(-F.col("newest.earliest")).alias("newest_ingested_at"))


__all__ = [
    "approx_distinct_keys", "duplicate_keys", "exact_duplicate_rows", "fanout_reconciliation",
    "key_tests", "late_row_overwrites", "layer_row_counts", "low_amount_bookings",
    "null_key_rows", "obt_join_row_count", "orphan_references",
    "quality_report", "typed_value_rejects",
]
