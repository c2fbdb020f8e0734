"""Data-quality checks: each returns violating rows or a count, never drops data.

Counts for many checks are built as one unioned plan, so Spark computes
shared inputs once (exchange reuse) instead of once per check.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayline.functions.parsing import parse_double


def key_test_counts(model: str, df: DataFrame, col: str) -> DataFrame:
    """Failures of the not-NULL and unique tests on one model's key, as two rows.

    One aggregation answers both: grouping by the key puts NULL keys in one
    group (the not-NULL failures) and every other group with more than one
    row is a unique failure. Grouping is partial before the shuffle.
    """
    per_key = df.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    both = per_key.agg(
        F.coalesce(F.sum(F.when(F.col(col).isNull(), F.col("_n"))), F.lit(0)).alias("_nulls"),
        F.count_if(F.col(col).isNotNull() & (F.col("_n") > 1)).alias("_dups"))
    return both.select(F.explode(F.array(
        F.struct(F.lit(f"not_null_{model}_{col}").alias("test_name"), F.lit(model).alias("model"),
                 F.lit(col).alias("column_name"), F.col("_nulls").cast("bigint").alias("failures")),
        F.struct(F.lit(f"unique_{model}_{col}").alias("test_name"), F.lit(model).alias("model"),
                 F.lit(col).alias("column_name"), F.col("_dups").cast("bigint").alias("failures")),
    )).alias("t")).select("t.*")


def check_low_amount(raw: DataFrame, threshold: float = 200.0,
                     col: str = "booking_amount") -> DataFrame:
    """Raw rows whose amount text parses to a number below ``threshold``.

    Unparseable and NULL amounts are not flagged and never raise.
    """
    return raw.where(parse_double(col) < F.lit(threshold))


def quality_report(checks: DataFrame) -> DataFrame:
    """PASS when a check has no failures, else WARN or ERROR by its severity.

    ``checks`` has ``check_name, model, severity, failures``. Warnings never
    stop a run: the report is data, not an exception.
    """
    status = (F.when(F.col("failures") == 0, F.lit("PASS"))
              .when(F.col("severity") == "warn", F.lit("WARN")).otherwise(F.lit("ERROR")))
    return checks.select("check_name", "model", "severity",
                         F.col("failures").cast("bigint").alias("failures"), status.alias("status"))


def expectation_counts(dataset: str, df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Rows checked and rows failing per named row predicate; a NULL predicate fails.

    Rows are kept; only counts are produced, in one pass over ``df``.
    """
    aggs = [F.count(F.lit(1)).alias("rows_checked")]
    aggs += [F.count_if(~F.coalesce(pred, F.lit(False))).alias(f"_f{i}")
             for i, pred in enumerate(rules.values())]
    counted = df.agg(*aggs)
    parts = [counted.select(F.lit(dataset).alias("dataset"), F.lit(name).alias("expectation"),
                            F.col("rows_checked").cast("bigint"),
                            F.col(f"_f{i}").cast("bigint").alias("rows_failed"))
             for i, name in enumerate(rules)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_relationships(child: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-NULL ``col`` matches no parent ``key``."""
    parent_keys = parent.select(F.col(key).alias("_parent_key")).where(
        F.col("_parent_key").isNotNull())
    return (child.where(F.col(col).isNotNull())
            .join(parent_keys, F.col(col) == F.col("_parent_key"), "left_anti"))


def exact_duplicates(df: DataFrame) -> DataFrame:
    """Distinct rows occurring at least twice (NULL equals NULL), with ``copies``."""
    return (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def check_track_parity(a: DataFrame, b: DataFrame, key: str, tolerance: float = 1e-12) -> DataFrame:
    """Rows on one side only (or more often on one side), over the common columns.

    NULL equals NULL, and doubles are equal within ``tolerance`` of the larger
    one. Rows that agree in all other columns are paired in the order of their
    doubles.
    """
    types = dict(a.dtypes)
    common = [c for c in a.columns if c in b.columns]
    doubles = [c for c in common if types[c] == "double"]
    exact = F.struct(*[F.col(c) for c in common if c not in doubles]).alias("_exact")

    def numbered(df: DataFrame, side: str) -> DataFrame:
        order = Window.partitionBy("_exact").orderBy(*doubles or [F.lit(0)])
        return df.select(exact, *doubles).select(
            "_exact", F.row_number().over(order).alias("_n"), F.struct(
                F.lit(side).alias("side"), F.col("_exact")[key].cast("string").alias("key_text"),
                *doubles).alias(side))

    left, right = "sql_only", "stream_only"
    joined = numbered(a, left).join(numbered(b, right), ["_exact", "_n"], "full_outer")
    same = F.lit(True)
    for c in doubles:
        x, y = F.col(left)[c], F.col(right)[c]
        near = F.abs(x - y) <= tolerance * F.greatest(F.abs(x), F.abs(y))
        same = same & (x.eqNullSafe(y) | F.coalesce(near, F.lit(False)))
    named = [F.struct(F.col(s)["side"].alias("side"), F.col(s)["key_text"].alias("key_text"))
             for s in (left, right)]
    apart = joined.where(F.col(left).isNull() | F.col(right).isNull() | ~same)
    return (apart.select(F.explode(F.array(*named)).alias("r")).select("r.*")
            .where(F.col("side").isNotNull()))


def reconcile_counts(counts: Sequence[tuple[str, DataFrame, Column | None]]) -> DataFrame:
    """Stack labelled one-row count frames with their expected value and a status."""
    out = None
    for layer, counted, expected in counts:
        exp = expected if expected is not None else F.lit(None).cast("bigint")
        row = counted.select(F.lit(layer).alias("layer"),
                             F.col("row_count").cast("bigint"), exp.cast("bigint").alias("expected"))
        out = row if out is None else out.unionByName(row)
    status = (F.when(F.col("expected").isNull(), F.lit("INFO"))
              .when(F.col("row_count") == F.col("expected"), F.lit("PASS")).otherwise(F.lit("FAIL")))
    return out.withColumn("status", status)


def differing_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows that both tables don't hold equally often, with ``surplus`` on the left side.

    One shuffle over both tables; columns are matched by name.
    """
    columns = left.columns
    both = left.withColumn("surplus", F.lit(1)).unionByName(right.withColumn("surplus", F.lit(-1)))
    return both.groupBy(*columns).agg(F.sum("surplus").alias("surplus")).where("surplus != 0")
