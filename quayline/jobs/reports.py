"""Small reporting jobs over the raw feeds and the silver layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.functions.derive import trim_upper
from quayline.plans import models
from quayline.plans.entities import HOSTS, LISTINGS
from quayline.sources.feeds import read_feed


def city_name_normalization(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw city spelling with its trimmed upper-case form and row count."""
    raw = read_feed(spark, folder, LISTINGS)
    return (raw.where(F.col("city").isNotNull()).groupBy("city")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.col("city").alias("raw_city"), trim_upper("city").alias("normalized"),
                    "rows"))


def response_tag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Current hosts per response-rate tier."""
    slv = models.silver(models.staging(read_feed(spark, folder, HOSTS), HOSTS), HOSTS,
                        staging_unique=True)
    return slv.groupBy("response_rate_tag").agg(F.count(F.lit(1)).alias("hosts"))


def price_tag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Current listings per price tier."""
    slv = models.silver(models.staging(read_feed(spark, folder, LISTINGS), LISTINGS),
                        LISTINGS, staging_unique=True)
    return slv.groupBy("price_per_night_tag").agg(F.count(F.lit(1)).alias("listings"))


def booking_revenue_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly bookings, nights and total amount per listing city, cancelled bookings excluded.

    Built on the one big table; the month is the booking date's month. Booking
    status is compared after trimming and lower-casing, since the feed sends it
    in mixed case. Bookings without a listing (or city) fall under a NULL city.
    """
    from quayline.jobs.layers import obt

    big = obt(spark, folder)
    status = F.lower(F.trim(F.col("booking_status")))
    kept = big.where(status.isNull() | (status != "cancelled"))
    return (kept.groupBy("city", F.date_trunc("month", F.col("booking_date")).cast("date")
                         .alias("month"))
            .agg(F.count(F.lit(1)).alias("bookings"),
                 F.sum("nights_booked").cast("bigint").alias("nights"),
                 F.round(F.sum("total_amount"), 2).alias("total_amount")))


def host_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    """Per current host: listings owned, bookings taken on them and their total amount.

    Bookings are counted per listing first (one row per listing), then rolled
    up per host, so a host with a hot listing never gathers booking rows in
    one task.
    """
    from quayline.jobs.layers import silver_bookings, silver_hosts, silver_listings

    sb, sl, sh = (silver_bookings(spark, folder), silver_listings(spark, folder),
                  silver_hosts(spark, folder))
    per_listing = (sb.where(F.col("listing_id").isNotNull()).groupBy("listing_id")
                   .agg(F.count(F.lit(1)).alias("_b"), F.sum("total_amount").alias("_t")))
    owned = (sl.where(F.col("listing_id").isNotNull() & F.col("host_id").isNotNull())
             .select("listing_id", "host_id")
             .join(per_listing, "listing_id", "left"))
    per_host = owned.groupBy("host_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.coalesce(F.sum("_b"), F.lit(0)).cast("bigint").alias("bookings"),
        F.round(F.coalesce(F.sum("_t"), F.lit(0.0)), 2).alias("total_amount"))
    hosts = sh.where(F.col("host_id").isNotNull()).select("host_id", "host_name",
                                                          "response_rate_tag")
    return (hosts.join(per_host, "host_id", "left")
            .select("host_id", "host_name", "response_rate_tag",
                    F.coalesce("listings", F.lit(0)).cast("bigint").alias("listings"),
                    F.coalesce("bookings", F.lit(0)).cast("bigint").alias("bookings"),
                    F.coalesce("total_amount", F.lit(0.0)).alias("total_amount")))
