"""Batch readers for raw feeds and other Parquet tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.plans.entities import Entity


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch scan of one Parquet table; filters and projections reach the scan."""
    return spark.read.parquet(table_path(folder, name))


def read_feed(spark: SparkSession, folder: str, entity: Entity) -> DataFrame:
    """The raw feed of ``entity``: business columns as text plus audit columns."""
    df = read_table(spark, folder, entity.feed)
    return df.withColumn("ingested_at", F.col("ingested_at").cast("timestamp"))
