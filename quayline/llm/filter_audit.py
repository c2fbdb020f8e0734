"""How filters interact: what each one removes in every order of applying them.

Every document becomes a bit mask of the filters that it fails. A recursive
query then extends orders of filters by one unused filter at a time, and each
level says what its step does with every mask. Documents are only counted per
mask, so all orders cost one pass over the texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayline.llm.storage import stored

_SPACE = r"[\x20\x09-\x0D]+"
_MOST_FILTERS = 6  # 2^n masks times all prefixes have to stay below Spark's limit for recursion

# Level n holds, for every order of n filters and every mask, what the last filter does:
# ``alive`` documents came to it, ``fails`` says that it rejects them.
_ORDERS = """
WITH RECURSIVE steps(filter_order, applied, letter, mask, alive, fails) AS (
  SELECT '', 0, '', mask, true, false FROM {masks}
  UNION ALL
  SELECT concat(filter_order, substr(:filters, n + 1, 1)), applied | shiftleft(1, n),
         substr(:filters, n + 1, 1), mask, mask & applied = 0, mask & shiftleft(1, n) != 0
  FROM (SELECT *, explode(filter(sequence(0, length(:filters) - 1),
                                 n -> applied & shiftleft(1, n) = 0)) AS n FROM steps)
)
SELECT * FROM steps WHERE letter != ''
"""


def quality_failures(text: Column) -> dict[str, Column]:
    """Conditions under which a text fails a filter of its own, by filter letter.

    A: under 50 words. B: under 65% of its words are distinct. C: over 5% of
    its characters are capitals A to Z. D: it holds one of ``#$%&*|``. A word
    is a run of anything but ASCII white space.
    """
    words = F.filter(F.split(text, _SPACE), lambda w: w != "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {"A": F.size(words) < 50,
            "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
            "C": 100 * capitals > 5 * F.length(text),
            "D": text.rlike("[#$%&*|]")}


def failed_filters(docs: DataFrame) -> DataFrame:
    """``(doc_id, part, mask)`` for each document: bit n is set if it fails the n-th filter.

    The filters are those of ``quality_failures`` and, last, E: the text equals
    that of a document with a smaller id. ``part`` is the document's source,
    empty for NULL. A NULL text is empty. A document without an id never fails
    E, and repeated rows don't fail it because of each other.
    """
    text = F.coalesce("text", F.lit(""))
    rules = list(quality_failures(text).values())
    mask = reduce(lambda a, b: a + b, [F.when(rule, 1 << n).otherwise(0) for n, rule in enumerate(rules)])
    rows = stored(docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), mask.alias("mask"),
                              F.unhex(F.sha2(text, 256)).alias("same")), "failures")
    # The id is part of the join's key, so that a text with many copies is spread.
    first = rows.groupBy("same").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    repeats = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return rows.join(first, ["same", "doc_id"], "left").select(
        "doc_id", "part", (F.col("mask") + F.when(repeats, 1 << len(rules)).otherwise(0)).alias("mask"))


def audit_orders(cells: DataFrame, filters: str) -> DataFrame:
    """Effect of every filter at every step of all orders of ``filters``, one letter each.

    ``cells`` holds ``part``, ``mask`` (bit n: fails the n-th filter) and the
    numbers of its documents: ``docs``, and of these ``good`` and ``toxic``.
    Rows of equal part and mask add up. Returns one row per part, order and
    step; its filter is the order's letter at that step. No cells give no rows.

    ``kept`` documents are left after the step and ``removed`` ones go in it;
    ``redundant`` ones fail its filter, but went earlier. ``unique_fails`` fail
    no other filter. ``good_lost`` and ``toxic_lost`` are removed good and toxic
    documents. ``shapley`` is what the filter removes in all orders together.
    """
    if not 0 < len(set(filters)) == len(filters) <= _MOST_FILTERS:
        raise ValueError(f"filters must be 1 to {_MOST_FILTERS} different letters")
    spark = cells.sparkSession
    masks = spark.range(1 << len(filters)).select(F.col("id").cast("int").alias("mask"))
    steps = stored(spark.sql(_ORDERS, args={"filters": filters}, masks=masks), "filter-steps")
    orders = (steps.where((F.col("mask") == 0) & (F.length("filter_order") == len(filters)))
              .select(F.col("filter_order").alias("whole"),
                      F.explode(F.sequence(F.lit(1), F.lit(len(filters)))).alias("step"))
              .withColumn("filter_order", F.expr("left(whole, step)")))

    def total(numbers: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(numbers)).otherwise(0))

    alive, fails = F.col("alive"), F.col("fails")
    cells = cells.groupBy("part", "mask").agg(*[F.sum(c).alias(c) for c in ("docs", "good", "toxic")])
    effect = cells.join(steps, "mask").groupBy("part", "filter_order", "letter").agg(
        total("docs", alive & ~fails).alias("kept"),
        total("docs", alive & fails).alias("removed"),
        total("docs", ~alive & fails).alias("redundant"),
        total("docs", fails & (F.bit_count("mask") == 1)).alias("unique_fails"),
        total("good", alive & fails).alias("good_lost"),
        total("toxic", alive & fails).alias("toxic_lost"))
    return (effect.join(orders, "filter_order")
            .withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "letter")))
            .select("part", F.col("whole").alias("filter_order"), "step", "kept", "removed", "redundant",
                    "unique_fails", "good_lost", "toxic_lost", "shapley"))


def document_filter_audit(spark, folder: str) -> DataFrame:
    """Audit of five filters over ``folder``'s ``documents``, per source, with what ``labels`` say of them.

    A document counts as good or toxic if any of its labels says so.
    """
    labels = spark.read.parquet(f"{folder}/labels.parquet").groupBy("doc_id").agg(
        *[F.max(F.when(F.col(c) == 1, 1).otherwise(0)).alias(n)
          for c, n in (("quality", "good"), ("toxic", "toxic"))])
    failures = failed_filters(spark.read.parquet(f"{folder}/documents.parquet"))
    cells = failures.join(labels, "doc_id", "left").groupBy("part", "mask").agg(
        F.count(F.lit(1)).alias("docs"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("good", "toxic")])
    return audit_orders(stored(cells, "mask-cells"), "ABCDE")
