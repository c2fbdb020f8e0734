"""Load runs: the distinct arrival stamps of a feed, numbered in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def load_runs(raw: DataFrame, cursor: str = "ingested_at") -> DataFrame:
    """``(ingested_at, run_no, last_no)``: each load run numbered from 0 by time.

    The number of load runs is set by the load schedule (one per week), not by
    the data volume, so numbering the distinct stamps in a single ordered
    window is cheap; the rows themselves are aggregated away first.
    """
    runs = raw.select(cursor).distinct()
    numbered = runs.withColumn("run_no", F.row_number().over(Window.orderBy(cursor)) - 1)
    return numbered.withColumn("last_no", F.max("run_no").over(Window.partitionBy(F.lit(1))))
