"""Jobs of the streaming track: bronze streams, change folds, dimensions and marts.

Each job runs the entity streams it needs in a fresh folder under the
session's checkpoint directory and returns the resulting table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from quayline.operators.quality import check_track_parity
from quayline.operators.relational import union_table_counts
from quayline.plans import models
from quayline.plans.entities import BOOKINGS, HOSTS, LISTINGS
from quayline.session import workspace
from quayline.sources.feeds import read_feed
from quayline.streaming.cdc import EntityTrack, run_tracks
from quayline.streaming.ingest import IngestSpec, create_raw_table, ingest_tables


def _tracks(spark: SparkSession, folder: str, entities=(HOSTS, LISTINGS, BOOKINGS)):
    return run_tracks(spark, folder, workspace(spark, "stream-track"), entities)


def bronze_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, append-only bookings stream; nothing deduplicated, failing rows kept."""
    return _tracks(spark, folder, (BOOKINGS,))["bookings"].bronze()


def bronze_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, append-only listings stream; nothing deduplicated, failing rows kept."""
    return _tracks(spark, folder, (LISTINGS,))["listings"].bronze()


def bronze_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, append-only hosts stream; nothing deduplicated, failing rows kept."""
    return _tracks(spark, folder, (HOSTS,))["hosts"].bronze()


def cdc_silver_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings folded into one current row per key (SCD Type 1), with total_amount last."""
    return _tracks(spark, folder, (BOOKINGS,))["bookings"].current_state()


def cdc_silver_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Listings folded into one current row per key (SCD Type 1), with the price tier last."""
    return _tracks(spark, folder, (LISTINGS,))["listings"].current_state()


def cdc_silver_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Hosts folded into one current row per key (SCD Type 1), with the response tier last."""
    return _tracks(spark, folder, (HOSTS,))["hosts"].current_state()


def dim_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Host dimension folded from the host change stream (SCD Type 2 by arrival)."""
    return _tracks(spark, folder, (HOSTS,))["hosts"].dimension()


def dim_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Listing dimension folded from the listing change stream (SCD Type 2 by arrival)."""
    return _tracks(spark, folder, (LISTINGS,))["listings"].dimension()


def _store_mart(spark: SparkSession, root: str, name: str, rows: DataFrame) -> DataFrame:
    """Rebuild a mart in full. Its key expectation is counted while it is written; all rows are kept."""
    seen = Observation(name)
    (rows.observe(seen, F.count(F.lit(1)).alias("checked"),
                  F.count_if(F.col("booking_id").isNull()).alias("failed"))
     .write.mode("overwrite").parquet(f"{root}/gold/{name}"))
    counts = [(name, "valid_booking_id", seen.get["checked"], seen.get["failed"])]
    spark.createDataFrame(counts, "dataset string, expectation string, rows_checked long, rows_failed long"
                          ).write.mode("overwrite").parquet(f"{root}/gold/{name}_expectations")
    return spark.read.parquet(f"{root}/gold/{name}")


def build_stream_marts(spark: SparkSession, tracks: dict[str, EntityTrack], root: str,
                       names=("stream_gold_fact_bookings", "stream_obt")) -> dict[str, DataFrame]:
    """Rebuild the named marts from the folded tables and return what was stored."""
    sb, sl, sh = (tracks[name].current_state() for name in ("bookings", "listings", "hosts"))
    plans = {"stream_gold_fact_bookings": lambda: models.gold_fact_bookings(sb, sl, with_created_at=False),
             "stream_obt": lambda: models.obt(sb, sl, sh, stream_track=True)}
    return {name: _store_mart(spark, root, name, plans[name]()) for name in names}


def stream_gold_fact_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """The streaming track's booking fact, rebuilt in batch from the folded tables."""
    root, name = workspace(spark, "stream-track"), "stream_gold_fact_bookings"
    return build_stream_marts(spark, run_tracks(spark, folder, root), root, (name,))[name]


def stream_obt(spark: SparkSession, folder: str) -> DataFrame:
    """The streaming track's one big table, rebuilt in batch from the folded tables."""
    root = workspace(spark, "stream-track")
    return build_stream_marts(spark, run_tracks(spark, folder, root), root, ("stream_obt",))["stream_obt"]


def stream_track_update(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """One full update of the streaming track; returns the rows of the big table.

    Run again with the same ``root``, it reads only files not seen before.
    """
    root = root or workspace(spark, "stream-update")
    return build_stream_marts(spark, run_tracks(spark, folder, root), root)["stream_obt"]


def update_from_files(spark: SparkSession, specs: Sequence[IngestSpec], raw_folder: str, root: str) -> DataFrame:
    """Land the files that have arrived, update the streaming track and return every table's ``row_count``.

    ``specs`` describe one raw table for each entity, ``<raw_folder>/<entity>_raw``.
    These are read as streams, so with the same folders a later call reads new
    files and new raw rows only. The marts are rebuilt.
    """
    for spec in specs:
        create_raw_table(spark, spec)
    ingest_tables(spark, specs)
    tracks = run_tracks(spark, raw_folder, root, file_pattern="{entity}_raw")
    tables = {f"bronze_{name}": track.bronze() for name, track in tracks.items()}
    tables |= {f"cdc_silver_{name}": track.current_state() for name, track in tracks.items()}
    tables |= {f"dim_{name}": track.dimension() for name, track in tracks.items() if track.keep_history}
    return union_table_counts(tables | build_stream_marts(spark, tracks, root))


def expectation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows checked and failing per dataset and named expectation of the streaming track."""
    root = workspace(spark, "stream-track")
    tracks = run_tracks(spark, folder, root)
    parts = [tracks[name].expectation_counts() for name in ("bookings", "listings", "hosts")]
    parts += [spark.read.parquet(f"{root}/gold/{name}_expectations")
              for name in build_stream_marts(spark, tracks, root)]
    return reduce(DataFrame.unionByName, parts)


def cdc_out_of_order_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Fold bookings delivered out of order (runs mod 3: 2, 0, 1) and delivery 0 twice."""
    raw = read_feed(spark, folder, BOOKINGS)
    runs = raw.select("ingested_at").distinct().withColumn(
        "_run", F.row_number().over(Window.orderBy("ingested_at")) - 1)
    numbered = raw.join(F.broadcast(runs), "ingested_at")  # one row per load run
    track = EntityTrack(spark, BOOKINGS, workspace(spark, "cdc-replay"))
    for batch_id, delivery in enumerate((2, 0, 1, 0)):
        batch = numbered.where(F.col("_run") % 3 == delivery).drop("_run").select(*raw.columns)
        track.fold(batch, batch_id)
    return track.current_state()


def track_parity(spark: SparkSession, folder: str) -> DataFrame:
    """Rows on which the batch SQL track and the streaming track disagree (none expected)."""
    tracks = _tracks(spark, folder)
    out = None
    for e in (BOOKINGS, LISTINGS, HOSTS):
        sql_side = models.silver(models.staging(read_feed(spark, folder, e), e), e,
                                 staging_unique=True).where(
            F.col(e.key).isNotNull())
        diff = check_track_parity(sql_side, tracks[e.name].current_state(), e.key).select(
            F.lit(e.name).alias("entity"), "side", "key_text")
        out = diff if out is None else out.unionByName(diff)
    return out
