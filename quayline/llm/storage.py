"""Intermediate tables in the session's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayline.session import workspace

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _write(df: DataFrame, path: str) -> None:
    """Write ``df`` and delete its shuffle files at once.

    Otherwise they stay on disk until the driver's garbage collector finds them unused.
    """
    conf = df.sparkSession.conf
    before = conf.get(_CLEANUP, None)
    conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.unset(_CLEANUP) if before is None else conf.set(_CLEANUP, before)


class Scratch:
    """Stored tables that are deleted on leaving the ``with`` block, once nothing reads them."""

    def __init__(self, spark: SparkSession):
        self.spark, self.paths = spark, []

    def __enter__(self) -> Scratch:
        return self

    def stored(self, df: DataFrame, name: str) -> DataFrame:
        self.paths.append(workspace(self.spark, name))
        _write(df, self.paths[-1])
        return self.spark.read.schema(df.schema).parquet(self.paths[-1])

    def __exit__(self, *_) -> None:
        for path in self.paths:
            folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new Parquet folder under the checkpoint root and read it back.

    This cuts the lineage so that a lost executor costs no earlier stage, and it
    gives the planner the table's real size: a side below the broadcast
    threshold is broadcast, any other is shuffled.
    """
    path = workspace(df.sparkSession, name)
    _write(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
