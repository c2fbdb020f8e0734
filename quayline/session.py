"""Spark session settings and the shared working folder for persisted tables."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, ANSI casts, adaptive execution
# that coalesces small shuffle partitions, splits skewed join partitions and
# turns a join into a broadcast only after it has measured the small side.
SESSION_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "quayline",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings in ``SESSION_CONFIG``."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(SESSION_CONFIG)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_config(spark)
    return spark


def apply_runtime_config(spark: SparkSession) -> None:
    """Apply the runtime-settable part of ``SESSION_CONFIG`` to a live session."""
    for key, value in SESSION_CONFIG.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names shared storage visible to every executor.
    Only when it is unset (a local session, as in tests) is a fresh local
    folder created and registered as the checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="quayline-")
        spark.sparkContext.setCheckpointDir(root)
    # Spark reports its files as file:///..., and file names are matched with this root.
    return re.sub("^file:/(?!/)", "file:///", root.rstrip("/"))


def workspace(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/quayline/{name}-{uuid.uuid4().hex[:12]}"
