"""A corpus pipeline: from raw documents to packed training sequences.

Each stage is a function ``(spark, docs, folder) -> DataFrame``. Its result is
written as Parquet and read again as the next stage's ``docs``. All stages but
the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.llm.language_id import UNKNOWN, fit_languages, identify
from quayline.llm.mixing import mixed_to_targets
from quayline.llm.near_dedup import near_duplicates
from quayline.llm.packing import packed
from quayline.llm.passages import remove_repeats
from quayline.llm.storage import stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


# Share of a text's letter n-grams that its language has to know. Held-out documents in
# learned languages reached 0.57 or more.
LEAST_KNOWN = 0.3


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose text is in no learned language.

    So do texts that are NULL, have no letter or are too short to tell. Repeated
    rows and rows without an id are judged like any other.
    """
    docs = docs.select(*COLUMNS)
    found = identify(docs, fit_languages(docs), *COLUMNS)
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_KNOWN)).select(*COLUMNS)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of every group of near copies.

    Rows without an id, and texts without words, are never dropped. Rows that
    repeat a kept id all stay.
    """
    dropped = stored(near_duplicates(docs).where(~F.col("kept")).select("doc_id"), "dropped")
    return docs.select(*COLUMNS).join(dropped, "doc_id", "left_anti").select(*COLUMNS)


def first_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut out passages that repeat one of an earlier document; drop texts left without words.

    Rows without an id or a text stay as they are. Rows that repeat an id are
    cut alike.
    """
    return remove_repeats(docs.select(*COLUMNS))


def balanced_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that every source meets its share of words.

    A NULL source is a source, too. Texts without words count nothing and, like
    rows without an id, which can't be told apart, stay once.
    """
    copies = stored(mixed_to_targets(docs).groupBy("doc_id").agg(F.max("copies").alias("copies")),
                    "copies")
    times = F.when(F.col("doc_id").isNull(), 1).otherwise(F.col("copies"))
    return (docs.select(*COLUMNS).join(copies, "doc_id", "left").withColumn("copies", times)
            .where("copies > 0")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*COLUMNS))


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack all documents into token sequences, similar ones side by side.

    A NULL text is packed as its end token. Every row is packed, repeats included.
    """
    return packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("known_language", known_language),
    ("one_of_each", one_of_each),
    ("first_passages", first_passages),
    ("balanced_sources", balanced_sources),
    ("sequences", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``folder``'s ``documents``, storing what each of them keeps."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
