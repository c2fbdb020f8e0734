"""The batch SQL track as a scheduled job over persisted tables.

``SqlTrack`` keeps every table under one root, by layer: ``staging``,
``silver``, ``gold`` and ``snapshots``. A run takes the raw feeds, merges new
rows into staging and silver (incremental steps against the stored state),
rebuilds the marts in full, takes a snapshot of each dimension and runs the
data tests. Staging and silver are ``KeyedTable`` folders, to which a load adds
its own rows only; building the marts merges those of silver. All other states
are ``VersionedTable`` folders. So a run never overwrites a table it is reading,
and each stored table cuts the lineage of the next step.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.functions.parsing import utc_instant
from quayline.operators import quality as q
from quayline.operators.history import VALID_FROM
from quayline.operators.incremental import DEFAULT_FLOOR, incremental_filter
from quayline.operators.relational import latest_per_key
from quayline.operators.tables import KeyedTable, VersionedTable
from quayline.plans import models
from quayline.plans.entities import BOOKINGS, ENTITIES, HOSTS, LISTINGS, Entity

ENTITY_ORDER = (BOOKINGS, LISTINGS, HOSTS)


class SqlTrack:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, layer: str, name: str) -> VersionedTable:
        if layer in ("staging", "silver"):
            return self.keyed(layer, ENTITIES[name.split("_", 1)[1]])
        return VersionedTable(self.spark, f"{self.root}/{layer}/{name}")

    def keyed(self, layer: str, entity: Entity) -> KeyedTable:
        """The staging or silver table of ``entity``.

        Later load runs replace a key's row, whatever it says. Rows without a
        key replace nothing: there is one for each load run that had any.
        """
        name = f"{'stg' if layer == 'staging' else layer}_{entity.name}"
        return KeyedTable(self.spark, f"{self.root}/{layer}/{name}", lambda rows: latest_per_key(
            rows, [entity.key], [F.col("ingested_at").desc()], null_key_split="ingested_at"))

    def read(self, layer: str, name: str) -> DataFrame | None:
        return self.table(layer, name).read()

    def write(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        """Store ``df`` as the table's next state and return what was stored."""
        t = self.table(layer, name)
        version = max([0, *t.versions(), *t.versions("change")]) + 1
        t.write(df, version)
        return t.read()

    # ---------------------------------------------------------------- steps

    def load_staging(self, raw: DataFrame, entity: Entity) -> DataFrame:
        """Merge a feed's new rows into staging; only those are written."""
        table = self.keyed("staging", entity)
        table.append(models.staging(incremental_filter(raw, table.rows()), entity))
        return table.read()

    def load_silver(self, stg: DataFrame, entity: Entity, staging_unique: bool = False) -> DataFrame:
        """Merge staging rows newer than silver into it; only those are written."""
        table = self.keyed("silver", entity)
        table.append(models.silver(incremental_filter(stg, table.rows()), entity,
                                   staging_unique=staging_unique))
        return table.read()

    def load_entity(self, raw: DataFrame, entity: Entity) -> None:
        """Merge a feed's new rows into staging, then staging's new rows into silver."""
        self.load_staging(raw, entity)
        # Its stored rows differ in key or load run, and reading silver picks each key's latest.
        self.load_silver(self.keyed("staging", entity).rows(), entity, staging_unique=True)

    def build_marts(self) -> None:
        # Both marts go through the bookings several times, so their changes are merged and stored first.
        sb, sl, sh = (self.keyed("silver", e).merged() for e in ENTITY_ORDER)
        # Stored inputs are cheap to scan twice, so hot listings join by broadcast.
        self.write("gold", "gold_fact_bookings",
                    models.gold_fact_bookings(sb, sl, hot_share=models.HOT_SHARE))
        self.write("gold", "obt", models.obt(sb, sl, sh, hot_share=models.HOT_SHARE))

    def snapshot_runs(self, raw: DataFrame, entity: Entity) -> DataFrame:
        """Snapshot after every load run in ``raw`` newer than the history, in one pass."""
        name = f"{entity.name}_snapshot"
        history = self.read("snapshots", name)
        new = raw
        if history is not None:
            known = F.coalesce(history.select(F.max(VALID_FROM)).scalar(), utc_instant(DEFAULT_FLOOR))
            new = raw.where(F.col("ingested_at") > known)
        return self.write("snapshots", name, models.snapshot_catch_up(history, new, entity))

    def run(self, raws: Mapping[str, DataFrame]) -> DataFrame:
        """One scheduled run: staging, silver, marts, snapshots, then the data tests.

        A run may catch up several load runs at once; the snapshots still
        record the state after each of them.
        """
        for e in ENTITY_ORDER:
            if e.name in raws:
                self.load_entity(raws[e.name], e)
        self.build_marts()
        for e in (HOSTS, LISTINGS):
            if e.name in raws:
                self.snapshot_runs(raws[e.name], e)
        return self.test_report(raws.get("bookings"))

    # ---------------------------------------------------------------- tests

    def key_tests(self) -> DataFrame:
        checks = [("staging", "stg_bookings", "booking_id"), ("staging", "stg_listings", "listing_id"),
                  ("staging", "stg_hosts", "host_id"), ("silver", "silver_bookings", "booking_id"),
                  ("silver", "silver_listings", "listing_id"), ("silver", "silver_hosts", "host_id"),
                  ("gold", "gold_fact_bookings", "booking_id"), ("gold", "obt", "booking_id")]
        out = None
        for layer, name, key in checks:
            part = q.key_test_counts(name, self.read(layer, name).select(key), key)
            out = part if out is None else out.unionByName(part)
        return out

    def test_report(self, raw_bookings: DataFrame | None) -> DataFrame:
        keys = self.key_tests().select(F.col("test_name").alias("check_name"), "model",
                                       F.lit("error").alias("severity"), "failures")
        if raw_bookings is not None:
            low = (q.check_low_amount(raw_bookings, 200.0).agg(F.count(F.lit(1)).alias("failures"))
                   .select(F.lit("source_test").alias("check_name"),
                           F.lit("booking_feed").alias("model"), F.lit("warn").alias("severity"),
                           F.col("failures").cast("bigint")))
            keys = keys.unionByName(low)
        report = q.quality_report(keys)
        return self.write("tests", "quality_report", report)
