"""Global ordering positions without a single-task window.

A window with no ``partitionBy`` moves every row to one task. ``positions``
instead counts rows per distinct value, range-partitions the distinct values,
ranks them inside each range and adds the row count of all earlier ranges.
Only one row per range partition is ever combined globally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayline.session import checkpoint_root


def positions(df: DataFrame, col: str, num_ranges: int | None = None) -> DataFrame:
    """``(col, position)``: 1 plus the number of rows of ``df`` whose ``col`` sorts before.

    NULL sorts before every value; equal values share a position (rank).
    Strings compare by code point, as Spark compares UTF-8 bytes.
    """
    spark = df.sparkSession
    n = num_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    per_value = df.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    ranged = (per_value.repartitionByRange(n, F.col(col).asc_nulls_first())
              .withColumn("_pid", F.spark_partition_id()))
    # Pin the range assignment: both uses below must see the same partitions.
    checkpoint_root(spark)
    ranged = ranged.checkpoint(eager=True)
    per_range = ranged.groupBy("_pid").agg(F.sum("_n").alias("_range_rows"))
    before_range = per_range.withColumn(
        "_offset",
        F.coalesce(F.sum("_range_rows").over(
            Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_pid", "_offset")
    within = Window.partitionBy("_pid").orderBy(F.col(col).asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1)
    ranked = ranged.withColumn("_before", F.coalesce(F.sum("_n").over(within), F.lit(0)))
    return (ranked.join(F.broadcast(before_range), "_pid", "inner")
            .select(col, (F.col("_offset") + F.col("_before") + 1).cast("bigint").alias("position")))
