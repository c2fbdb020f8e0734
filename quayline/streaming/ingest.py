"""Checkpointed file ingest: land every new CSV file of a folder once, with audit columns.

Spark's file stream source keeps the paths it has loaded in its checkpoint,
so a restart loads only paths never seen before and a file rewritten under an
old name is ignored. Each micro-batch is a bounded set of files, read line by
line, so that a large file is shared by many tasks; the lines are parsed with
``quayline.sources.landing`` (bind by header, rescue extras) and written under a folder named by the batch id, so a replayed batch overwrites
its own output instead of appending twice. A file log records every loaded
file with its row count, including header-only files.

The arrival clock is injectable: by default ``ingested_at`` is the time the
batch runs; ``arrival_times`` (``source_file``, ``arrived_at``) stamps each
file with a known arrival time instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayline.sources.landing import file_headers, logical_path, parse_lines, scan_lines, stamped
from quayline.plans.entities import AUDIT, RESCUE


@dataclass
class IngestSpec:
    """Where one entity's files arrive and where its raw table and checkpoint live."""

    entity: str
    source_glob: str                 # e.g. <root>/volumes/source/bookings/*/*.csv
    expected: Sequence[str]          # expected business columns
    table_dir: str                   # raw table (append-only, one folder per batch)
    checkpoint: str                  # stream checkpoint, one per table
    logical_root: str | None = None  # prefix stripped from physical paths for source_file
    arrival_times: DataFrame | None = None
    files_per_batch: int = 1000      # most files in one micro-batch
    batches: list[int] = field(default_factory=list)

    @property
    def file_log_dir(self) -> str:
        return f"{self.table_dir}_files"


def _write_batch(spec: IngestSpec, spark: SparkSession):
    def write(batch: DataFrame, batch_id: int) -> None:
        lines = batch.withColumn("at", F.monotonically_increasing_id()).persist(
            StorageLevel.MEMORY_AND_DISK)
        try:
            files = stamped(file_headers(lines), spec.arrival_times)
            rows = parse_lines(lines, files, spec.expected)
            (rows.select(*spec.expected, *AUDIT, RESCUE).write.mode("overwrite")
             .parquet(f"{spec.table_dir}/batch_id={batch_id}"))
            (files.select("source_file", "ingested_at", "rows").write.mode("overwrite")
             .parquet(f"{spec.file_log_dir}/batch_id={batch_id}"))
        finally:
            lines.unpersist()
        spec.batches.append(batch_id)
    return write


def start_ingest(spark: SparkSession, spec: IngestSpec):
    """Start the file stream of one entity; it stops once the files present are loaded."""
    stream = scan_lines(spark.readStream.option("maxFilesPerTrigger", spec.files_per_batch),
                        spec.source_glob)
    if spec.logical_root:
        stream = stream.withColumn("source_file", logical_path("source_file", spec.logical_root))
    return (stream.writeStream.foreachBatch(_write_batch(spec, spark))
            .option("checkpointLocation", spec.checkpoint)
            .trigger(availableNow=True)
            .start())


def ingest_tables(spark: SparkSession, specs: Sequence[IngestSpec],
                  concurrency: int = 3) -> dict[str, dict | None]:
    """Run the ingest of several entities, at most ``concurrency`` streams at once.

    Returns each entity's last progress report (batch id and figures).
    """
    progress: dict[str, dict | None] = {}
    for start in range(0, len(specs), concurrency):
        group = specs[start:start + concurrency]
        running = [(s, start_ingest(spark, s)) for s in group]
        for s, q in running:
            q.awaitTermination()
            if q.exception() is not None:
                raise q.exception()
            progress[s.entity] = q.lastProgress
    return progress


def read_raw(spark: SparkSession, spec: IngestSpec) -> DataFrame:
    """The raw table an ingest has written (empty when nothing has been loaded)."""
    cols = [*spec.expected, *AUDIT, RESCUE]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in spec.expected]
                          + [T.StructField("ingested_at", T.TimestampType()),
                             T.StructField("source_file", T.StringType()),
                             T.StructField(RESCUE, T.StringType())])
    if not spec.batches and not _exists(spark, spec.table_dir):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(spec.table_dir).select(*cols)


def create_raw_table(spark: SparkSession, spec: IngestSpec) -> None:
    """Make an empty raw table if there is none, so that it can be read before its first file arrives."""
    if not _exists(spark, spec.table_dir):
        read_raw(spark, spec).write.parquet(f"{spec.table_dir}/batch_id=-1")


def read_file_log(spark: SparkSession, spec: IngestSpec) -> DataFrame:
    """Loaded files with their stamp, row count and batch id."""
    schema = "source_file string, ingested_at timestamp, rows bigint, batch_id bigint"
    if not spec.batches and not _exists(spark, spec.file_log_dir):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(spec.file_log_dir).select(
        "source_file", "ingested_at", "rows", F.col("batch_id").cast("bigint"))


def ingest_report(spark: SparkSession, specs: Sequence[IngestSpec]) -> DataFrame:
    """Per entity: the last micro-batch written, and the files and rows loaded so far."""
    parts = [read_file_log(spark, spec).agg(
        F.max("batch_id").alias("last_batch_id"), F.countDistinct("source_file").alias("files_loaded"),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows_loaded"))
        .select(F.lit(spec.entity).alias("entity"), "*") for spec in specs]
    return reduce(DataFrame.unionByName, parts)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
