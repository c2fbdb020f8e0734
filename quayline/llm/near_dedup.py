"""Near-duplicate documents by Order MinHash and banded alignment.

Order MinHash samples, in each of several tables, the few occurrence-labelled
word k-mers with the smallest hashes and keeps their text order. Texts agree in
a table only if they share these k-mers in the same order, so the sketch
follows edit similarity, not just shared vocabulary.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.llm.alignment import edits_within
from quayline.llm.graph import components
from quayline.llm.storage import stored
from quayline.llm.words import kmer_hashes, mixed, word_hashes

_CELLS = 2_000_000  # k-mer hashes permuted at once, which bounds a task's memory
_SAMPLE = 5000  # texts from which common k-mers are learned
_COMMON = 200_000  # common k-mers kept


def order_minhash(kmers: np.ndarray, tables: int, width: int) -> np.ndarray:
    """One key per table: the ``width`` smallest labelled k-mers, hashed in text order."""
    order = np.argsort(kmers, kind="stable")
    ranked = kmers[order]
    place = np.arange(len(kmers))
    first = np.r_[True, ranked[1:] != ranked[:-1]]
    occurrence = np.empty(len(kmers), np.uint64)
    occurrence[order] = place - np.maximum.accumulate(np.where(first, place, 0))
    labelled = mixed(kmers + occurrence * np.uint64(0xD6E8FEB86659FD93))
    seeds = mixed(np.arange(1, tables + 1, dtype=np.uint64)) | np.uint64(1)
    width = min(width, len(kmers))
    keys = np.empty(tables, np.uint64)
    step = max(1, _CELLS // len(kmers))
    for t in range(0, tables, step):
        permuted = labelled[None, :] * seeds[t: t + step, None]
        picked = np.sort(np.argpartition(permuted, width - 1, axis=1)[:, :width], axis=1)
        key = seeds[t: t + step].copy()
        for column in kmers[picked].T:
            key = mixed(key ^ column)
        keys[t: t + step] = key
    return keys


def _sketch(k: int, tables: int, width: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = word_hashes(text)
                if not len(words):
                    rows.append((doc_id, 0, None, None))
                    continue
                keys = order_minhash(kmer_hashes(words, k), tables, width)
                rows.append((doc_id, len(words), xxhash.xxh3_128_digest(words.tobytes()),
                             keys.view(np.int64)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "digest", "keys"])
    return run


def _alike(k: int, similarity: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        @lru_cache(maxsize=32)
        def parsed(text: str) -> tuple[np.ndarray, np.ndarray]:
            words = word_hashes(text)
            return words, np.unique(kmer_hashes(words, k))

        def same(one: str, other: str) -> bool:
            (a, ka), (b, kb) = parsed(one), parsed(other)
            shared = len(np.intersect1d(ka, kb, assume_unique=True))
            if shared < similarity * (len(ka) + len(kb) - shared):
                return False
            return edits_within(a, b, int((1 - similarity) * max(len(a), len(b)))) is not None

        for batch in batches:
            keep = [same(x, y) for x, y in zip(batch["text_a"], batch["text_b"])]
            yield batch.loc[keep, ["a", "b"]]
    return run


def _verified(docs: DataFrame, pairs: DataFrame, k: int, similarity: float) -> DataFrame:
    """The pairs whose texts are alike; only texts named in a pair are shuffled."""
    named = stored(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct(),
                   "named")
    texts = stored(docs.join(named, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "texts")
    joined = (pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
              .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a"))
    return stored(joined.select("a", "b", "text_a", "text_b")
                  .mapInPandas(_alike(k, similarity), "a long, b long"), "links")


def _common_kmers(docs: DataFrame, k: int, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """K-mers that recur in a sample of the texts, sorted, and in how many texts each does."""
    def run(batches):
        for batch in batches:
            found = [np.unique(kmer_hashes(word_hashes(text), k)) for text in batch["text"]]
            if found:
                yield pd.DataFrame({"kmer": np.concatenate(found).view(np.int64)})

    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1e6 * min(1, _SAMPLE / max(1, rows)))
    found = (docs.where(drawn).mapInPandas(run, "kmer long").groupBy("kmer").count().where("count > 1")
             .orderBy(F.desc("count"), "kmer").limit(_COMMON).toPandas().sort_values("kmer"))
    return found["kmer"].to_numpy(np.int64), found["count"].to_numpy(np.int64)


def _rarest(k: int, similarity: float, common: np.ndarray, counts: np.ndarray):
    """The rarest k-mers of each text, of which it shares one with every longer or shorter near copy.

    ``reach`` is the largest size of a near copy with which a k-mer can be the
    first one shared: what follows it has to hold all the others.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kept, sizes, lengths, places, reach = [], [], [], [], []
            for text in batch["text"]:
                kmers = np.unique(kmer_hashes(word_hashes(text), k)).view(np.int64)
                n, often = len(kmers), np.zeros(len(kmers), np.int64)
                if len(common):
                    at = np.minimum(np.searchsorted(common, kmers), len(common) - 1)
                    often = np.where(common[at] == kmers, counts[at], 0)
                as_longer = n - math.ceil(similarity * n - 1e-9) + 1
                rare = kmers[np.lexsort((kmers, often))[:as_longer]]
                kept.append(rare)
                sizes.append(n)
                lengths.append(len(rare))
                places.append(np.arange(len(rare)))
                reach.append(np.floor((n - places[-1]) * (1 + similarity) / similarity - n + 1e-6))
            if kept:
                yield pd.DataFrame({
                    "kmer": np.concatenate(kept), "n": np.repeat(sizes, lengths), "place": np.concatenate(places),
                    "reach": np.concatenate(reach).astype(np.int64),
                    **{c: np.repeat(batch[c].to_numpy(), lengths) for c in ("doc_id", "g", "members")}})
    return run


def _meetings(rows: DataFrame) -> DataFrame:
    """Rare k-mers that texts of different groups share early enough to be near copies.

    Texts of a k-mer's largest group are met by the others only, never by each other.
    """
    met = stored(rows.groupBy("kmer").agg(F.min("g").alias("low"), F.max("g").alias("high"), F.min("n").alias("least"),
                                          F.max(F.struct("members", "g"))["g"].alias("main"))
                 .where("low < high").select("kmer", "least", "main"), "met")
    rows = stored(rows.join(met, "kmer").where("reach >= least"), "met")
    others = rows.select("kmer", "main", *[F.col(c).alias(f"{c}_b") for c in ("doc_id", "g", "n", "place", "reach")])
    return rows.drop("main").where(F.col("g") != F.col("main")).join(others, "kmer").where(
        (F.col("g") != F.col("g_b")) & (F.col("n_b") <= F.col("reach")) & (F.col("n") <= F.col("reach_b"))
        & ((F.col("doc_id") < F.col("doc_id_b")) | (F.col("g_b") == F.col("main"))))


def _still_possible(docs: DataFrame, apart: DataFrame, k: int, similarity: float) -> DataFrame:
    """All pairs of texts from different groups ``g`` that can still be near copies.

    Sets of ``n`` k-mers with a Jaccard similarity of ``similarity`` share so
    many that, in any common order, one of them is among the first few of both.
    From rare to common, these are k-mers that few texts hold, so texts that
    share only a template hardly ever meet. The order is fitted to a sample;
    no pair depends on it.
    """
    common = _common_kmers(docs, k, apart.count())
    apart = apart.join(apart.groupBy("g").agg(F.count(F.lit(1)).alias("members")), "g")
    rows = stored(docs.join(apart, "doc_id").mapInPandas(
        _rarest(k, similarity, *common),
        "kmer long, doc_id long, g long, members long, n int, place int, reach int"), "rare")
    # What two texts share up to their last common row is counted; the rest bounds what may follow.
    most = F.count(F.lit(1)) + F.least(F.col("n") - F.max("place"), F.col("n_b") - F.max("place_b")) - 1
    return (_meetings(rows).groupBy("doc_id", "doc_id_b", "n", "n_b").agg(most.alias("most"))
            .where(F.col("most") >= similarity / (1 + similarity) * (F.col("n") + F.col("n_b")) - 1e-9)
            .select(F.least("doc_id", "doc_id_b").alias("a"), F.greatest("doc_id", "doc_id_b").alias("b"))
            .distinct())


def near_duplicates(docs: DataFrame, k: int = 5, similarity: float = 0.8, tables: int = 20,
                    width: int = 4) -> DataFrame:
    """``(doc_id, n_words, class_id, kept)``: the group of near copies of every document.

    Two texts are near copies when their sets of ``k``-word shingles have a
    Jaccard similarity of at least ``similarity`` and their word sequences can
    be aligned with at most ``1 - similarity`` edits per word. Groups are the
    connected components of these links; ``class_id`` is a group's smallest
    ``doc_id`` and ``kept`` marks that document.

    Texts with equal words form one class before anything is compared, so
    exact copies cost one row each. Within a bucket of equal sketch keys every
    class is compared with the bucket's smallest one only, so a large group
    costs a multiple of its size, not of its square. Where a bucket still holds
    different groups, an exact set-similarity join of their members finds
    every link between them.

    Letter case, punctuation and white space don't count. A text that is NULL
    or has no words is a group of its own, as is every row without a
    ``doc_id``. Repeated rows are each returned. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    sketches = stored(docs.mapInPandas(
        _sketch(k, tables, width),
        "doc_id long, n_words long, digest binary, keys array<long>"), "sketches")
    classes = stored(
        sketches.where("digest is not null and doc_id is not null").groupBy("digest")
        .agg(F.min(F.struct("doc_id", "n_words", "keys")).alias("r"))
        .select("digest", "r.*"), "classes")

    rows = classes.select("doc_id", "n_words", F.explode("keys").alias("key"))
    hubs = stored(rows.groupBy("key").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last"))
                  .where("hub < last").select("key", "hub"), "hubs")
    members = stored(rows.join(hubs, "key"), "members")
    first = stored(members.where("doc_id <> hub")
                   .select(F.col("hub").alias("a"), F.col("doc_id").alias("b")).distinct(), "pairs")
    links = _verified(docs, first, k, similarity)

    groups = stored(components(links, "a", "b"), "groups")
    # A bucket's members were compared with its hub only, which can hide links between others.
    apart = classes.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", F.coalesce("component", "doc_id").alias("g"))
    apart = stored(apart, "apart")
    # So documents whose sketches meet that of another group are compared once more.
    mixed_keys = stored(members.join(apart, "doc_id").groupBy("key").agg(
        F.min("g").alias("low"), F.max("g").alias("high")).where("low < high").select("key"), "mixed")
    meeting = members.join(mixed_keys, "key", "left_semi").select("doc_id").distinct()
    apart = stored(apart.join(meeting, "doc_id", "left_semi"), "meeting")
    rest = _still_possible(docs, apart, k, similarity)
    more = _verified(docs, stored(rest, "pairs"), k, similarity)
    groups = components(links.union(more), "a", "b")

    named = classes.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        F.col("digest"), F.coalesce("component", "doc_id").alias("class_id"))
    return (sketches.join(stored(named, "named"), "digest", "left")
            .select("doc_id", "n_words", F.coalesce("class_id", "doc_id").alias("class_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("class_id"), F.lit(True))))


def near_duplicate_documents(spark, folder: str) -> DataFrame:
    """Group of near copies of every document in ``folder``'s ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
