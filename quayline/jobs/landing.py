"""Checks over the landing log: every CSV file arrival with its path, time and body."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayline.plans.entities import ENTITIES
from quayline.sources.feeds import read_table
from quayline.sources.landing import header_drift, malformed_lines

EXPECTED = {name: list(e.raw_columns) for name, e in ENTITIES.items()}


def csv_arrivals(landing: DataFrame) -> DataFrame:
    """Arrivals of data files (paths ending ``.csv``); manifests and other files are not data."""
    return landing.where(F.col("path").endswith(".csv"))


def first_arrivals(landing: DataFrame) -> DataFrame:
    """The loading arrival of each ``.csv`` path: earliest ``arrived_at``, then ``file_id``."""
    w = Window.partitionBy("path").orderBy("arrived_at", "file_id")
    return (csv_arrivals(landing).withColumn("_rn", F.row_number().over(w))
            .where("_rn = 1").drop("_rn"))


def landing_header_drift(spark: SparkSession, folder: str) -> DataFrame:
    """CSV arrivals whose header misses, adds or reorders expected columns."""
    files = csv_arrivals(read_table(spark, folder, "landing_files")).select(
        "file_id", "entity", "path", "body")
    return header_drift(files, EXPECTED).select(
        "file_id", "entity", "path", "missing_columns", "extra_columns", "reordered")


def malformed_landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines of loaded CSV files whose field count differs from their header's."""
    files = first_arrivals(read_table(spark, folder, "landing_files")).select(
        "file_id", "path", "body")
    return malformed_lines(files).select("file_id", "path", "line_no", "fields", "header_fields")
