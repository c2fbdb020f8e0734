"""Shared steps of the embedding operators."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(df: DataFrame, id_col: str, vec_col: str) -> DataFrame:
    """``(id, v)`` of rows that have an id and a vector of finite numbers.

    ``v`` keeps the input's element type. Where lengths differ, only vectors of
    the most frequent length (the longer one on a tie) can be compared.
    """
    rows = df.select(F.col(id_col).alias("id"), F.col(vec_col).alias("v")).where(
        F.col("id").isNotNull() & (F.size("v") > 0)
        & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    lengths = rows.groupBy(F.size("v").alias("n")).count()
    length = lengths.orderBy(F.desc("count"), F.desc("n")).first()
    return rows.where(F.size("v") == (length["n"] if length else 0))


def matrix(column: pd.Series) -> np.ndarray:
    """Rows of an array column as one matrix in double precision."""
    return np.stack(column.to_numpy()).astype(np.float64)


def bounded_sample(df: DataFrame, rows: int) -> pd.DataFrame:
    """At most ``rows`` rows, the same ones on every run."""
    return df.orderBy(F.xxhash64("id"), "id").limit(rows).toPandas()
