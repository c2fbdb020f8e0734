"""The filter audit against applying every order of filters document by document."""

from __future__ import annotations

import os
import re
from collections import Counter
from itertools import permutations

import pandas as pd
import pytest

from quayline.llm.filter_audit import audit_orders, document_filter_audit
from tests.llm.made_up import SCHEMA, document, odd_rows, words


def _failures(rows):
    smallest = {}
    for r in rows:
        if r[0] is not None:
            smallest[r[1] or ""] = min(r[0], smallest.get(r[1] or "", r[0]))
    for r in rows:
        text = r[1] or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        yield "".join(f for f, fails in (
            ("A", len(found) < 50), ("B", 100 * len(set(found)) < 65 * len(found)),
            ("C", 100 * len(re.findall("[A-Z]", text)) > 5 * len(text)),
            ("D", re.search(r"[#$%&*|]", text)), ("E", r[0] is not None and smallest[text] < r[0])) if fails)


def _brute_force(rows, labels):
    out, failures = Counter(), list(_failures(rows))
    parts = {r[3] or "" for r in rows}
    names = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
    for order in map("".join, permutations("ABCDE")):
        for row, failed in zip(rows, failures):
            part, gone = row[3] or "", False
            for step, letter in enumerate(order, 1):
                removed = letter in failed and not gone
                good, toxic = labels.get(row[0], (0, 0))
                for name, holds in zip(names, (
                        not gone and not removed, removed, letter in failed and gone, failed == letter,
                        removed and good, removed and toxic)):
                    out[part, order, step, name] += bool(holds)
                out[part, letter, "shapley"] += removed
                gone = gone or removed
    return {(part, order, step, *(out[part, order, step, n] for n in names), out[part, order[step - 1], "shapley"])
            for part in parts for order in map("".join, permutations("ABCDE")) for step in range(1, 6)}


def test_audit_matches_applying_every_order(spark, tmp_path):
    import random
    rng = random.Random(6)
    rows = odd_rows()
    for i in range(100, 160):
        text = " ".join(words(rng, rng.choice([20, 60, 90]), rng.choice(["a b c d", "ba do ke li mu na po"])))
        text = rng.choice([str, str.upper, str.title])(text) + rng.choice(["", " #", "|"])
        rows += [document(i, text, source=rng.choice(["a", "b", "", None]))] * rng.choice([1, 1, 2])
        if i % 3 == 0:
            rows.append(document(i + 1000, text, source="b"))
    labels = {r[0]: (rng.randrange(2), rng.randrange(2)) for r in rows if r[0] is not None and r[0] % 2}
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    pd.DataFrame([(i, *x) for i, x in labels.items()], columns=["doc_id", "quality", "toxic"]).to_parquet(
        os.path.join(tmp_path, "labels.parquet"))
    found = document_filter_audit(spark, str(tmp_path)).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == _brute_force(rows, labels)


def test_no_documents_and_bad_filter_names(spark):
    cells = spark.createDataFrame([], "part string, mask int, docs long, good long, toxic long")
    assert audit_orders(cells, "XY").collect() == []
    for filters in ("", "AA", "ABCDEFG"):
        with pytest.raises(ValueError):
            audit_orders(cells, filters)
