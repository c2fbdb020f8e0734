"""License notices in documents: phrases, and an exact set-similarity join with notice templates.

Everything runs as DataFrame operations.
"""

from __future__ import annotations

import math
import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.llm.storage import stored

# Phrases that name a license wherever their words stand one after another.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Customary license notices, and the label of each.
NOTICES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files"),
    ("gpl-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the "
            "terms of the GNU General Public License as published by the Free Software Foundation"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or "
            "neighboring rights to this work"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
]

# Words are runs of ASCII letters, ASCII digits and characters beyond ASCII.
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words(text: str) -> list[str]:
    """Distinct words of a template (plain ASCII text)."""
    kept = "".join(c if c.isalnum() else " " for c in text.lower())
    return sorted(set(kept.split()))


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _phrase(words: str) -> str:
    """Pattern of whole words in a text with single spaces; A-Z and a-z are equal."""
    return rf"(?i)(?<![^ ]){words}(?![^ ])"


def notice_matches(blocks: DataFrame, templates: list[tuple[str, list[str]]],
                   containment: float) -> DataFrame:
    """``(doc_id, label, score)``: every block that holds enough of a template's words.

    ``blocks`` has ``(doc_id, words)``: the distinct template words of a block.
    Words are ranked from rare to frequent over all blocks. A block that shares
    ``need`` of a template's ``n`` words shares one of its ``n - need + 1``
    rarest, so only those are joined. Length and position then bound what else
    can be shared, and the remaining pairs are counted.
    """
    spark = blocks.sparkSession
    known = {w for _, words in templates for w in words}
    least = min(math.ceil(containment * len(words) - 1e-9) for _, words in templates)
    long_enough = blocks.where(F.size("words") >= least)
    counts = {r["word"]: r["count"] for r in long_enough.select(
        F.explode("words").alias("word")).groupBy("word").count().collect()}  # at most ``known``
    rank = {w: i for i, w in enumerate(sorted(known, key=lambda w: (counts.get(w, 0), w)))}
    rows = []
    for number, (label, words) in enumerate(templates):
        order = sorted(rank[w] for w in words)
        need = math.ceil(containment * len(order) - 1e-9)
        rows += [(r, at, number, label, order, need)
                 for at, r in enumerate(order[: len(order) - need + 1])]
    prefixes = spark.createDataFrame(
        rows, "rank int, at int, template int, label string, ranks array<int>, need int")
    ranks = F.create_map(*[F.lit(x) for pair in rank.items() for x in pair])
    ordered = long_enough.select("doc_id", F.array_sort(F.transform("words", lambda w: ranks[w])).alias(
        "block"))
    rarest = ordered.select("doc_id", "block", F.posexplode("block").alias("place", "rank"))
    # Words before and from this one on that the two can still share.
    within = (F.size("block") >= F.col("need")) & (
        F.least("at", "place") + F.least(F.size("ranks") - F.col("at"), F.size("block") - F.col("place"))
        >= F.col("need"))
    shared = F.size(F.array_intersect("block", "ranks"))
    return (rarest.join(F.broadcast(prefixes), "rank").where(within)
            .withColumn("shared", shared).where("shared >= need")
            .groupBy("doc_id", "label")
            .agg(F.max(F.col("shared") / F.size("ranks")).alias("score")))


def license_scan(docs: DataFrame, phrases: dict[str, str] = PHRASES,
                 notices: list[tuple[str, str]] = NOTICES, containment: float = 0.9) -> DataFrame:
    """License labels of every document, and where its phrases stand.

    ``(doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score)``:
    ``n_base`` counts the places of all phrases; ``first_word`` and
    ``last_word`` are the smallest and largest word (from 0) at which one
    begins, NULL without any. ``labels`` adds those of every notice of which
    some run of neighbouring words, at most about twice as long as the longest
    notice, holds a share ``containment`` of the distinct words; ``score`` is
    the largest such share, or 1 where a phrase was found, else 0. Label lists
    are sorted and joined by commas.

    A NULL text is empty. Rows that repeat an id share their labels; rows
    without one have phrase labels only. Other columns are ignored.
    """
    templates = [(label, _words(text)) for label, text in notices]
    known = F.array(*map(F.lit, sorted({w for _, words in templates for w in words})))
    none = F.array().cast("array<string>")
    text = F.coalesce("text", F.lit(""))
    # Runs of twice the longest notice, one begun every such length, hold each notice as a whole,
    # wherever its lines break.
    long = math.ceil(max((len(re.findall(r"\w+", notice)) for _, notice in notices), default=1) / containment)
    runs = F.transform(F.sequence(F.lit(0), F.floor(F.size("all_words") / long).cast("int")),
                       lambda i: F.array_intersect(F.slice("all_words", i * long + 1, 2 * long), known))
    line = F.trim(F.regexp_replace(text, _BETWEEN, " "))
    plain = F.lower("line")
    # Few documents name a license; a plain search spares the others the patterns.
    named = F.col("named")
    anywhere = _phrase("(?:" + "|".join(phrases) + ")")
    places = sum(F.regexp_count("line", F.lit(_phrase(p))) for p in phrases)
    scanned = stored(
        docs.withColumn("all_words", F.split(F.lower(text), _BETWEEN))
        .select("doc_id", line.alias("line"), F.filter(runs, lambda x: F.size(x) > 1).alias("blocks"))
        .withColumn("named", reduce(or_, [F.contains(plain, F.lit(p)) for p in phrases]))
        .select(
            "doc_id", "blocks",
            F.when(F.col("line") == "", 0).otherwise(_spaces(F.col("line")) + 1)
            .cast("long").alias("n_words"),
            F.when(named, places).otherwise(0).cast("long").alias("n_base"),
            F.when(named, F.regexp_extract("line", rf"(?s)^(.*?){anywhere}", 1)).alias("to_first"),
            F.when(named, F.regexp_extract("line", rf"(?s)^(.*){anywhere}", 1)).alias("to_last"),
            F.when(named, F.array_compact(F.array(*[
                F.when(F.col("line").rlike(_phrase(p)), F.lit(label))
                for p, label in phrases.items()]))).otherwise(none).alias("base"))
        .select(
            "doc_id", "blocks", "n_words", "n_base",
            *[F.when(F.col("n_base") > 0, _spaces(F.col(before))).cast("long").alias(name)
              for name, before in (("first_word", "to_first"), ("last_word", "to_last"))],
            F.array_sort(F.array_distinct("base")).alias("base")), "scanned")
    blocks = scanned.where("doc_id is not null").select("doc_id", F.explode("blocks").alias("words"))
    found = stored(notice_matches(blocks, templates, containment).groupBy("doc_id").agg(
        F.collect_set("label").alias("more"), F.max("score").alias("share")), "notices")
    return scanned.join(found, "doc_id", "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join("base", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", F.coalesce("more", none))), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))


def document_licenses(spark, folder: str) -> DataFrame:
    """License labels of every document in ``folder``'s ``documents`` table."""
    return license_scan(spark.read.parquet(f"{folder}/documents.parquet"))
