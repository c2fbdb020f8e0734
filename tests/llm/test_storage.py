"""Intermediate tables and what they leave on disk."""

from __future__ import annotations

import time
from pathlib import Path

from quayline.llm.storage import stored


def test_storing_a_table_leaves_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        return {f for top in disk.localDirs() for f in Path(top.getPath()).rglob("shuffle_*")}
    before = shuffled()
    counts = stored(spark.range(1000).selectExpr("id % 10 as k").groupBy("k").count(), "counts")
    until = time.time() + 10
    while shuffled() - before and time.time() < until:  # executors delete them on their own time
        time.sleep(0.1)
    assert not shuffled() - before and counts.count() == 10
