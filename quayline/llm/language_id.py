"""Language identification with one Bloom filter of letter n-grams per language.

The filters are bit-sliced: slot by slot, one bit for each language lies side
by side, so a single look-up answers for all languages at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.llm.words import mixed

UNKNOWN = "und"
_LETTER = re.compile(r"[^\W\d_]")
_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)
# Code points below 128 that aren't letters count as a space.
_PLAIN = np.array([c if chr(c).isalpha() else 32 for c in range(128)], np.uint64)


def ngrams(text: str, n: int) -> np.ndarray:
    """Hash of every run of ``n`` characters of the lower-cased text."""
    code = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    code = np.concatenate([[np.uint64(32)], code, [np.uint64(32)]])
    code = np.where(code < 128, _PLAIN[np.minimum(code, np.uint64(127))], code)
    out = code[: max(0, len(code) - n + 1)]
    for i in range(1, n):
        out = (out << np.uint64(21)) ^ (out >> np.uint64(43)) ^ code[i: len(code) - n + 1 + i]
    return mixed(out)


@dataclass
class LanguageFilters:
    """Bit-sliced Bloom filters: ``slots`` has a row per slot and a bit per language."""

    languages: list[str]
    slots: np.ndarray
    probes: int
    n: int

    @staticmethod
    def build(languages: list[str], grams: np.ndarray, masks: np.ndarray, n: int,
              slots_per_gram: int = 12, probes: int = 3) -> LanguageFilters:
        """``masks`` has, for each gram, a byte for every eight languages."""
        size = 1 << int(np.ceil(np.log2(max(64, slots_per_gram * len(grams)))))
        filters = LanguageFilters(languages, np.zeros((size, masks.shape[1]), np.uint8), probes, n)
        for at in filters._places(grams):
            np.bitwise_or.at(filters.slots, at, masks)
        return filters

    def _places(self, grams: np.ndarray) -> Iterator[np.ndarray]:
        for i in range(self.probes):
            yield ((grams >> np.uint64(20 * i)) & np.uint64(len(self.slots) - 1)).astype(np.int64)

    def shares(self, text: str) -> np.ndarray:
        """Share of the text's n-grams known in each language, less the expected false positives."""
        grams, found = ngrams(text, self.n), None
        if not len(grams):
            return np.zeros(len(self.languages))
        for at in self._places(grams):
            found = self.slots[at] if found is None else found & self.slots[at]
        hits = np.concatenate([np.bincount(column, minlength=256) @ _BITS for column in found.T])
        false = self.false_positives
        return np.maximum(0, (hits[: len(false)] / len(grams) - false) / (1 - false))

    @property
    def false_positives(self) -> np.ndarray:
        """Chance that a foreign n-gram is found, per language."""
        if not hasattr(self, "_false"):
            filled = np.concatenate([np.bincount(c, minlength=256) @ _BITS for c in self.slots.T])
            self._false = (filled[: len(self.languages)] / len(self.slots))**self.probes
        return self._false

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not self.languages or not _LETTER.search(text):
            return UNKNOWN, 0.0
        shares = self.shares(text)
        best = int(shares.argmax())
        return self.languages[best], float(min(1.0, shares[best]))


def fit_languages(labelled: DataFrame, n: int = 4, rows_per_language: int = 4000,
                  grams_per_language: int = 40_000, share_of_best: float = 0.4) -> LanguageFilters:
    """Filters learned from ``(text, lang)``; rows with a NULL in either are left out.

    About ``rows_per_language`` texts of each language are read in full, chosen
    by a hash of the text. Of the n-grams found in at least two of them the
    ``grams_per_language`` most frequent can enter a filter. An n-gram enters
    every language in which its share of texts is at least ``share_of_best`` of
    its highest share, so common fragments don't favour a large language.
    """
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    counts = labelled.groupBy("lang").count().toPandas().sort_values("lang")
    languages = counts["lang"].tolist()
    if not languages:
        return LanguageFilters([], np.zeros((1, 1), np.uint8), 1, n)
    odds = F.create_map(*[F.lit(x) for lang, rows in zip(languages, counts["count"])
                          for x in (lang, min(1.0, rows_per_language / rows))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000

    def run(batches):
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                found = [np.unique(ngrams(text, n)) for text in texts]
                grams, rows = np.unique(np.concatenate(found), return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": grams.view(np.int64), "n": rows})
                yield pd.DataFrame({"lang": [lang], "gram": [None], "n": [len(texts)]})

    seen = (labelled.where(draw < odds[F.col("lang")])
            .mapInPandas(run, "lang string, gram long, n long").groupBy("lang", "gram")
            .agg(F.sum("n").alias("n")).where("n > 1 or gram is null").persist())
    rows = {r["lang"]: r["n"] for r in seen.where("gram is null").collect()}
    top = pd.concat([
        seen.where((F.col("lang") == lang) & F.col("gram").isNotNull())
        .orderBy(F.desc("n"), "gram").limit(grams_per_language).toPandas() for lang in languages])
    top = top.astype({"gram": np.int64})
    seen.unpersist()
    table = top.assign(share=top["n"] / top["lang"].map(rows)).pivot_table(
        index="gram", columns="lang", values="share", fill_value=0.0).reindex(
            columns=languages, fill_value=0.0)
    share = table.to_numpy(float)
    member = share >= share_of_best * share.max(1, keepdims=True) if len(share) else share > 0
    masks = np.packbits(member, axis=1, bitorder="little")
    return LanguageFilters.build(languages, table.index.to_numpy(np.int64).view(np.uint64), masks, n)


def identify(docs: DataFrame, filters: LanguageFilters, *keep: Column | str) -> DataFrame:
    """``keep`` columns of ``docs`` with ``lang_pred`` and ``score`` for every whole text.

    ``score`` is the share of the text's n-grams known in that language, 0 for
    a text too short to have one. A text that is NULL or has no letter is ``und`` with score 0. Ties go to the
    language that sorts first.
    """
    rows = docs.select(*keep, F.col("text").alias("_text"))
    kept = rows.columns[:-1]

    def run(batches):
        for batch in batches:
            found = [filters.predict(text) for text in batch["_text"]]
            yield batch[kept].assign(lang_pred=[x[0] for x in found], score=[x[1] for x in found])

    fields = [f"`{name}` {kind}" for name, kind in rows.dtypes[:-1]]
    return rows.mapInPandas(run, ", ".join([*fields, "lang_pred string", "score double"]))


def document_languages(spark, folder: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of the labelled ones.

    ``held_out`` marks the third whose labels were not learned from.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    filters = fit_languages(docs.where(~held_out))
    return identify(docs, filters, "doc_id", held_out.alias("held_out"))
