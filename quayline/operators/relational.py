"""Relational building blocks: typing, projections, filters, joins, counts, top-1 per key.

Each function returns a lazy DataFrame, so Catalyst still prunes columns,
pushes filters into the Parquet scan and picks the join strategy.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayline.functions.parsing import parse_as


def cast_columns(df: DataFrame, types: Sequence[tuple[str, str]],
                 keep: Sequence[str] = ()) -> DataFrame:
    """Parse each named raw column to its kind and drop every unlisted column.

    ``types`` is an ordered list of ``(column, kind)``; ``keep`` names columns
    appended unchanged (audit columns). Columns bind by name, never position.
    """
    cols = [parse_as(F.col(name), kind).alias(name) for name, kind in types]
    return df.select(*cols, *[F.col(c) for c in keep])


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Project onto a column list supplied at run time, in the given order."""
    return df.select(*[F.col(c) for c in cols])


def prefix_columns(df: DataFrame, prefix: str, cols: Iterable[str]) -> DataFrame:
    """Rename colliding columns, e.g. ``created_at`` to ``booking_created_at``."""
    return df.withColumnsRenamed({c: f"{prefix}{c}" for c in cols})


def filter_min_nights(df: DataFrame, min_nights: int | None = None,
                      project_setting: int | None = None, default: int = 2) -> DataFrame:
    """Keep ``nights_booked >= n``; the call-time value beats the project setting beats 2."""
    n = next(v for v in (min_nights, project_setting, default) if v is not None)
    return df.where(F.col("nights_booked") >= F.lit(int(n)))


def filter_by_flag(df: DataFrame, flag: int = 2) -> DataFrame:
    """Flag 1 keeps multi-night bookings, any other flag single-night ones; sorted by nights.

    Bookings of equal nights go by a hash of the row, so that many tasks share their sorting.
    """
    cond = F.col("nights_booked") > 1 if flag == 1 else F.col("nights_booked") == 1
    return df.where(cond).orderBy(F.col("nights_booked").asc(), F.xxhash64(*df.columns))


def filter_in(df: DataFrame, col: str, values: Iterable) -> DataFrame:
    """Key lookup: rows whose ``col`` is one of ``values``."""
    return df.where(F.col(col).isin(list(values)))


def left_join_chain(fact: DataFrame, hops: Sequence[tuple[DataFrame, Column]]) -> DataFrame:
    """Chained many-to-one left joins; unmatched facts stay with NULLs.

    No broadcast is forced: dimensions grow with the data, so adaptive
    execution broadcasts a side only after measuring it, and otherwise runs a
    sort-merge join whose skewed partitions it splits.
    """
    out = fact
    for dim, cond in hops:
        out = out.join(dim, cond, "left")
    return out


def count_rows(df: DataFrame, alias: str = "row_count") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(alias))


def high_water_mark(df: DataFrame, col: str = "ingested_at") -> Column:
    """``max(col)`` of ``df`` as an uncorrelated scalar subquery column."""
    return df.select(F.max(col)).scalar()


def duplicate_keys(df: DataFrame, keys: Sequence[str], alias: str = "occurrences") -> DataFrame:
    """Non-NULL key values carried by more than one row, with their row count."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return (df.where(cond).groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))
            .where(F.col(alias) > 1))


def union_table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One labelled row count per table, stacked with ``UNION ALL``."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
               .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column],
                   null_key_split: str | None = None) -> DataFrame:
    """Keep the first row per key under ``order_by`` (``row_number() = 1``).

    Rows whose key is NULL never match each other as keys; when
    ``null_key_split`` names a column, they are kept one per value of that
    column (one per load run), otherwise they form one group.

    The ``row_number() = 1`` shape lets Spark run a partial top-1 before the
    shuffle, so a key sent many times costs one row in the exchange.
    """
    part = [F.col(k) for k in keys]
    if null_key_split is not None:
        any_null = F.lit(False)
        for k in keys:
            any_null = any_null | F.col(k).isNull()
        part.append(F.when(any_null, F.col(null_key_split)))
    w = Window.partitionBy(*part).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def sort_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.orderBy(*[F.col(c).asc() for c in cols])


def limit_rows(df: DataFrame, n: int) -> DataFrame:
    """An unordered preview of ``n`` rows (any ``n`` rows are a correct answer)."""
    return df.limit(n)
