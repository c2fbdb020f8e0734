"""Mixing sources to target token counts by entropy balancing.

Among all document rates that meet every source's token target, the ones
closest to 1 in entropy are exponential in the document's size. One multiplier
per source fixes them; Newton steps on the convex dual find it from a size
histogram. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from quayline.llm.storage import stored
from quayline.operators.ranking import positions

_WORD = r"[^\x20\x09-\x0D]+"
_BINS = 1024
_STEPS = 60  # halving alone reaches double precision in this many


def n_words(text: Column | str) -> Column:
    """Words of a text, split at ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float = 1.5, weights: tuple[int, ...] = (5, 2, 1),
                   most: float = 2.0) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, size)`` rows.

    Sources, in code point order with NULL last, take the weights in turn and
    share ``share`` times the total size. No target exceeds ``most`` times its
    source's size; the excess is shared again by weight.
    """
    per_source = stored(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "sources")
    named = per_source.where("source is not null")
    place = positions(named.select("source"), "source").select(
        "source", (F.col("position") - 1).alias("place"))
    last = named.count()
    turn = F.array(*map(F.lit, weights))[F.pmod(F.coalesce("place", F.lit(last)),
                                                 F.lit(len(weights))).cast("int")]
    weighted = stored(per_source.join(place, "source", "left").select(
        "source", "source_size", turn.cast("long").alias("weight")), "weights")
    cap = most * F.col("source_size")
    total = share * (weighted.agg(F.sum("source_size")).first()[0] or 0)
    level = 0.0  # what a weight of 1 receives; grows until no more targets reach their cap
    while True:
        capped = level * F.col("weight") >= cap
        row = weighted.agg(F.sum(F.when(capped, F.col("source_size"))).alias("full"),
                           F.sum(F.when(~capped, F.col("weight"))).alias("open")).first()
        if not row["open"]:
            break
        now = (total - most * (row["full"] or 0)) / row["open"]
        if now <= level:
            break
        level = now
    return weighted.select("source", "source_size", F.least(
        F.lit(float(level)) * F.col("weight"), cap).alias("target"))


def _rate(most: float) -> Column:
    """Tilted rate of a document: ``tilt`` is NULL where every document is taken ``most`` times."""
    tilted = F.exp(F.least(F.lit(50.0), F.col("tilt") * F.col("size") / F.col("scale")))
    return F.when(F.col("tilt").isNull(), F.lit(most)).otherwise(F.least(F.lit(most), tilted))


def _tilts(sized: DataFrame, targets: DataFrame, most: float) -> DataFrame:
    """``(source_key, scale, tilt)``: the multiplier that meets each source's target."""
    counts = stored(sized.where("size > 0").groupBy("source_key", "size").agg(
        F.count(F.lit(1)).alias("n")), "histogram")
    scale = counts.groupBy("source_key").agg(
        (F.sum(F.col("n") * F.col("size")) / F.sum("n")).alias("scale"), F.min("size").alias("least"))
    free = F.col("target") < most * F.col("source_size") * (1 - 1e-9)
    # At the upper end even the smallest document has the full rate.
    state = stored(targets.join(scale, "source_key").select(
        "source_key", "scale", "target", F.lit(-700.0).alias("low"),
        (F.log(F.lit(most)) * F.col("scale") / F.col("least")).alias("high"),
        F.when(free, F.lit(0.0)).alias("tilt"), (~free).alias("done")), "tilts")
    for _ in range(_STEPS):
        if not state.where("not done").limit(1).count():
            break
        tokens = F.col("n") * F.col("size") * _rate(most)
        slope = F.when(_rate(most) < most, tokens * F.col("size") / F.col("scale")).otherwise(0.0)
        sums = counts.join(state.where("not done"), "source_key").groupBy("source_key").agg(
            F.sum(tokens).alias("tokens"), F.sum(slope).alias("slope"))
        over = F.col("tokens") > F.col("target")
        low = F.when(over, F.col("low")).otherwise(F.col("tilt"))
        high = F.when(over, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") + (F.col("target") - F.col("tokens")) / F.nullif("slope", F.lit(0.0))
        # A Newton step that leaves the bracket is replaced by halving it.
        step = F.when((newton > low) & (newton < high), newton).otherwise((low + high) / 2)
        near = (F.abs(F.col("tokens") - F.col("target")) <= 1e-7 * F.col("target")) | (
            high - low < 1e-12)
        moved = F.col("tokens").isNotNull() & ~near
        state = stored(state.join(sums, "source_key", "left").select(
            "source_key", "scale", "target", F.when(moved, low).otherwise(F.col("low")).alias("low"),
            F.when(moved, high).otherwise(F.col("high")).alias("high"),
            F.when(moved, step).otherwise(F.col("tilt")).alias("tilt"),
            (F.col("done") | ~moved).alias("done")), "tilts")
    # Sums of doubles differ in their last digits from run to run; rates must not.
    return state.select("source_key", "scale", F.round("tilt", 6).alias("tilt"))


def mixed_to_targets(docs: DataFrame, share: float = 1.5, weights: tuple[int, ...] = (5, 2, 1),
                     most: int = 2) -> DataFrame:
    """``(doc_id, size, source_size, target, rate, copies, taken)`` for every document.

    ``copies`` (0 to ``most``) is the document's tilted rate, rounded up or
    down by a hash of its id. One cut-off per source on these hashes brings the
    words taken as near to the source's target as whole documents allow.

    A NULL text has no words, a NULL source is a source of its own, and rows
    that repeat or lack an id are each decided by their id and size alone.
    Other columns are ignored. Every run gives the same copies.
    """
    sized = stored(docs.select("doc_id", "source", n_words("text").alias("size")), "sizes")
    # A key that tells NULL from any name and can be joined by equality.
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key")
    targets = stored(source_targets(sized, share, weights, most).select(
        key, "source_size", "target"), "targets")
    sized = sized.select("doc_id", key, "size")
    tilts = stored(_tilts(sized, targets, most), "tilts")
    rated = sized.join(targets, "source_key").join(tilts, "source_key", "left").withColumn(
        "rate", F.when(F.col("size") > 0, _rate(most)).otherwise(1.0))
    part = F.col("rate") - F.floor("rate")
    draw = (F.pmod(F.xxhash64("doc_id", "size"), F.lit(1 << 40)) + 0.5) / (1 << 40)
    # Documents are rounded up in this order; at 0.5 their hash equals their part.
    order = F.when(part > 0, draw / (draw + part)).otherwise(1.0)
    rated = stored(rated.withColumn("whole", F.floor("rate")).withColumn("order", order), "rates")

    cut = rated.groupBy("source_key").agg(
        (F.max("target") - F.sum(F.col("whole") * F.col("size"))).alias("missing")).withColumn(
        "from", F.lit(0.0))
    width = 1.0
    for _ in range(3):
        # Narrow each source's cut-off to one of _BINS parts of the last range.
        width /= _BINS
        cut = stored(cut, "cuts")
        place = F.floor((F.col("order") - F.col("from")) / width)
        sums = rated.where("order < 1").join(cut, "source_key").where(
            (place >= 0) & (place < _BINS)).groupBy("source_key", place.alias("bin")).agg(
            F.sum("size").alias("size"))
        upto = Window.partitionBy("source_key").orderBy("bin")
        passed = (sums.withColumn("total", F.sum("size").over(upto)).join(cut, "source_key")
                  .where("total <= missing").groupBy("source_key")
                  .agg(F.max("bin").alias("bin"), F.max("total").alias("total")))
        cut = cut.join(passed, "source_key", "left").select(
            "source_key", (F.col("missing") - F.coalesce("total", F.lit(0))).alias("missing"),
            (F.col("from") + (F.coalesce("bin", F.lit(-1)) + 1) * width).alias("from"))
    cut = stored(cut.select("source_key", F.col("from").alias("cut")), "cuts")
    copies = F.col("whole") + F.when(F.col("order") < F.col("cut"), 1).otherwise(0)
    return rated.join(cut, "source_key").select(
        "doc_id", "size", "source_size", "target", "rate", copies.cast("int").alias("copies"),
        (copies * F.col("size")).cast("long").alias("taken"))


def mixed_documents(spark, folder: str) -> DataFrame:
    """Words that a balanced mix takes from every document of ``folder``'s ``documents``."""
    return mixed_to_targets(spark.read.parquet(f"{folder}/documents.parquet"))
