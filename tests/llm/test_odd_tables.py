"""Every document operator and pipeline stage on odd rows and on an empty table."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from quayline.llm.language_id import fit_languages, identify
from quayline.llm.licenses import license_scan
from quayline.llm.mixing import mixed_to_targets
from quayline.llm.near_dedup import near_duplicates
from quayline.llm.packing import packed
from tests.llm.made_up import SCHEMA, odd_rows


def _packed(docs):
    return packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates(odd, empty):
    rows = near_duplicates(odd).collect()
    assert len(rows) == len(odd_rows())
    groups = {r.doc_id: r.class_id for r in rows}
    assert [groups[i] for i in (1, 2, 3)] == [1, 1, 1]  # case and punctuation don't count
    assert [groups[i] for i in (4, 5, 6, 7, 12)] == [4, 5, 6, 7, 12]  # nothing to compare
    assert groups[8] == groups[9] == 8
    assert [r.kept for r in rows if r.doc_id is None] == [True, True]
    assert near_duplicates(empty).collect() == []


def test_mixed_to_targets(odd, empty):
    rows = mixed_to_targets(odd).collect()
    assert len(rows) == len(odd_rows())
    assert all(r.taken == r.copies * r["size"] and 0 <= r.copies <= 2 for r in rows)
    assert {r["size"] for r in rows if r.doc_id in (4, 5, 12)} == {0}
    assert mixed_to_targets(empty).collect() == []


def test_languages(odd, empty):
    found = {r.doc_id: r for r in identify(odd, fit_languages(odd), "doc_id").collect()}
    assert {i for i, r in found.items() if r.lang_pred == "und"} >= {4, 5, 6, 12}
    assert found[14].lang_pred == "de" and found[1].lang_pred == "en"
    assert all(0 <= r.score <= 1 for r in found.values())
    assert identify(empty, fit_languages(empty), "doc_id").collect() == []
    unlearned = identify(odd, fit_languages(empty), "doc_id").collect()
    assert {r.lang_pred for r in unlearned} == {"und"}


def test_licenses(odd, empty):
    rows = {r.doc_id: r for r in license_scan(odd).collect()}
    assert rows[4].n_words == rows[5].n_words == rows[6].n_words == 0
    assert rows[8].n_words == 2 and rows[10].n_words == 60_000
    assert {(r.labels, r.score, r.first_word) for r in rows.values()} == {("", 0.0, None)}
    assert license_scan(empty).collect() == []


def test_packing(odd, empty):
    rows = _packed(odd).collect()
    assert sum(r.length for r in rows if r.doc_id in (4, 5, 12)) == 3  # their end tokens
    assert sum(r.length for r in rows if r.start == 0 and r.doc_id == 2) > 0
    assert _packed(empty).collect() == []


def test_pipeline_stages(spark, odd, empty):
    for docs in (odd, empty):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            docs = corpus_pipeline.stored(stage(spark, docs, ""), name)
            assert docs.columns == corpus_pipeline.COLUMNS, name
        packed_rows = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
        assert bool(packed_rows) == bool(docs.count())
