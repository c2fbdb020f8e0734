"""Document operators against brute force, round trips and held-out accuracy."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quayline.llm import near_dedup
from quayline.llm.alignment import edits_within
from quayline.llm.language_id import document_languages, fit_languages
from quayline.llm.licenses import NOTICES, PHRASES, license_scan
from quayline.llm.mixing import mixed_to_targets
from quayline.llm.near_dedup import near_duplicates
from quayline.llm.packing import hilbert_index, packed
from quayline.llm.words import kmer_hashes, word_hashes
from tests.llm.made_up import words


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_edits_match_the_full_table():
    rng = random.Random(1)
    for _ in range(500):
        a, b = ([rng.randrange(1, 4) for _ in range(rng.randrange(14))] for _ in range(2))
        limit, edits = rng.randrange(12), _edits(a, b)
        found = edits_within(np.array(a, np.uint64) << np.uint64(3),
                             np.array(b, np.uint64) << np.uint64(3), limit)
        assert found == (edits if edits <= limit else None)


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(2)
    common = words(rng, 60)  # a passage that many unlike texts share
    texts = []
    for _ in range(25):
        base = words(rng, rng.randint(40, 200)) + common * rng.randint(0, 1)
        texts.append(base)
        for _ in range(rng.randint(0, 3)):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(copy)
    rng.shuffle(texts)
    kmers = [set(kmer_hashes(word_hashes(" ".join(t)), 5).tolist()) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            alike = len(kmers[i] & kmers[j]) >= 0.8 * len(kmers[i] | kmers[j])
            if alike and _edits(texts[i], texts[j]) <= 0.2 * max(len(texts[i]), len(texts[j])):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_duplicates(docs).collect()}
    assert [found[i] for i in range(len(texts))] == group


def test_near_duplicates_within_a_template(spark):
    rng = random.Random(9)
    template, texts = words(rng, 174), []
    for i in range(300):  # 60 pairs of near copies, after 180 texts that share only the template
        own = words(rng, 26) if i < 180 or i % 2 == 0 else own[:7] + words(rng, 19)
        texts.append(template + own)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    kmers = [set(kmer_hashes(word_hashes(" ".join(t)), 5).tolist()) for t in texts]
    alike = {(i, j) for j in range(300) for i in range(j)
             if len(kmers[i] & kmers[j]) >= 0.8 * len(kmers[i] | kmers[j])}
    assert alike == {(i, i + 1) for i in range(180, 300, 2)}
    found = {r.doc_id: r.class_id for r in near_duplicates(docs).collect()}
    assert found == {i: i - i % 2 if i >= 180 else i for i in range(300)}


def test_a_family_of_distant_copies_is_not_joined_pair_by_pair(spark, monkeypatch):
    rng, rows, met = random.Random(8), [], []
    base = words(rng, 150)
    for i in range(80):
        text = list(base)
        for at in range(rng.randrange(8, 20), 150, 35):
            text[at] = f"own{i}x{at}"
        rows.append((i, " ".join(text)))
    rows.append((80, rows[7][1] + " more"))  # the only near copy
    meetings = near_dedup._meetings

    def counted(found):
        met.append(meetings(found).count())
        return meetings(found)

    monkeypatch.setattr(near_dedup, "_meetings", counted)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    apart = docs.select("doc_id", F.col("doc_id").alias("g"))
    pairs = near_dedup._still_possible(docs, apart, 5, 0.8).collect()
    assert (7, 80) in {(r.a, r.b) for r in pairs}
    assert met[0] < 2 * len(rows)


def test_sources_meet_their_targets(spark):
    rng = random.Random(5)
    sizes = {"a": 900, "b": 200, "ä": 200, None: 200}
    rows = [(n, "w " * int(rng.lognormvariate(4, 1)), s) for n, s in enumerate(
        s for s, count in sizes.items() for _ in range(count))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixed_to_targets(docs)
    found = mix.join(docs, "doc_id").groupBy("source").agg(
        F.sum("taken").alias("taken"), F.first("target").alias("target"),
        F.first("source_size").alias("size")).collect()
    total = sum(r["size"] for r in found)
    assert abs(sum(r.target for r in found) - 1.5 * total) < 1e-6 * total
    assert all(abs(r.taken - r.target) <= 0.02 * r.target for r in found)
    weight = {"a": 5, "b": 2, "ä": 1, None: 5}
    open_levels = [r.target / weight[r.source] for r in found if r.target < 1.999 * r["size"]]
    assert max(open_levels) - min(open_levels) < 1e-6 * max(open_levels)
    assert sorted(map(tuple, mix.collect())) == sorted(map(tuple, mixed_to_targets(docs).collect()))


def test_held_out_languages(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, sf001).where("held_out").join(docs, "doc_id").where("lang is not null")
    right, rows = found.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("lang")).first()
    assert rows > 200 and right / rows > 0.98


def test_phrases_match_a_word_by_word_search(spark):
    rng = random.Random(6)
    parts = ["MIT", "License", "licenses", "the", "GNU General Public License", "Apache license.", "CC",
             "BY", "by-nc", "K", "é", "mit-license", "\n", "__", "cc  by", "Apache"]
    texts = ["".join(rng.choice([" ", "  ", "-", ""]) + rng.choice(parts) for _ in range(30))
             for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in license_scan(docs).collect()}
    upper = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    for i, text in enumerate(texts):
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate(upper))
        places = [(at, label) for phrase, label in PHRASES.items() for at in range(len(own))
                  if own[at: at + len(phrase.split())] == phrase.split()]
        r = found[i]
        assert (r.n_words, r.n_base) == (len(own), len(places))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert (r.first_word, r.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert set(r.base_labels.split(",")) <= set(r.labels.split(","))


def test_notices_need_most_of_their_words(spark):
    texts = ["x\nLicensed under CC BY-SA 4.0.", "licensed under the terms of cc", "MIT under released License the"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.labels for r in license_scan(docs).collect()}
    assert found == {0: "cc-by,cc-by-sa", 1: "", 2: "mit"}


def test_wrapped_notices_are_found(spark):
    rng, wrapped = random.Random(10), {}
    for i, (label, notice) in enumerate(NOTICES):
        own = notice.split()
        lines = [" * " + " ".join(own[at: at + 4]) for at in range(0, len(own), 4)]
        wrapped[i] = label, "\n".join([*words(rng, 7 * i), *lines, *words(rng, 40)])
    docs = spark.createDataFrame([(i, text) for i, (_, text) in wrapped.items()], "doc_id long, text string")
    found = {r.doc_id: (r.labels.split(","), r.score) for r in license_scan(docs).collect()}
    assert all(label in found[i][0] and found[i][1] >= 0.9 for i, (label, _) in wrapped.items())


def test_hilbert_neighbours_touch():
    cube = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    place = hilbert_index(cube, 3)
    assert sorted(place) == list(range(512))
    assert (np.abs(np.diff(cube[np.argsort(place)], axis=0)).sum(1) == 1).all()


def test_every_token_is_packed_once(spark, sf0001):
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").union(
        spark.createDataFrame([(-1, "a<|endoftext|> b"), (-2, None)], "doc_id long, text string"))
    pieces = packed(docs, os.path.join(folder, "byte_bpe_50k.tiktoken")).toPandas()
    library = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = {r.doc_id: r.text for r in docs.collect()}
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(own["ids"]), "<u4").tolist()
        assert ids == [*library.encode(texts[doc_id] or "", add_special_tokens=False).ids, 1]
    assert set(pieces["doc_id"]) == set(texts)
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()][:-1]
        total = own["length"].sum()
        assert total <= 2048 and total & (total - 1) == 0


def test_first_phrase_after_wide_characters(spark):
    docs = spark.createDataFrame([(1, "\U0001F600" * 20 + " mit license a b c d e f")], "doc_id long, text string")
    found = license_scan(docs).first()
    assert (found.first_word, found.last_word, found.n_base) == (1, 1, 1)


def test_notice_words_far_apart_are_no_notice(spark):
    rng = random.Random(12)
    label, notice = NOTICES[0]
    spread = [w for part in notice.split() for w in [part, *words(rng, 600)]]
    near = [*words(rng, 900), *notice.split(), *words(rng, 900)]
    docs = spark.createDataFrame([(1, " ".join(spread)), (2, " ".join(near))], "doc_id long, text string")
    found = {r.doc_id: r.labels for r in license_scan(docs, phrases={"no such phrase": "none"}).collect()}
    assert found == {1: "", 2: label}


def test_texts_of_few_letters_prove_no_language(spark):
    learned = spark.createDataFrame([("the house and the garden", "en"), ("das Haus und der Garten", "de")] * 3,
                                    "text string, lang string")
    filters = fit_languages(learned)
    assert [filters.predict(t) for t in ("x", "7", "")] == [("de", 0.0), ("und", 0.0), ("und", 0.0)]
    assert filters.predict("the garden")[0] == "en" and filters.predict("und")[1] <= 1.0
