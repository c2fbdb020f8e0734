"""Input as it really arrives: odd white space, quotes, headers, and tables stored as folders."""

from __future__ import annotations

import datetime as dt

from quayline.functions.derive import trim_upper
from quayline.functions.parsing import parse_as
from quayline.jobs.history import interval_problems
from quayline.jobs.layers import preview_rows
from quayline.operators.quality import check_relationships, check_track_parity
from quayline.plans.entities import LISTINGS

# File contents made up for the tests.
QUOTED = 'id,name,note\r\n1,"say ""hi"", x",""\r\n2,,"a ""b"""\r\n'


def test_white_space_of_any_kind_is_trimmed(spark):
    values = {"bigint": "12", "double": "1.5", "date": "2026-03-04", "timestamp": "2026-03-04 10:00",
              "boolean": "True"}
    around = ["\t{}", "{}\r\n", " {} ", "  {}　"]
    for kind, value in values.items():
        rows = spark.createDataFrame([(a.format(value),) for a in [*around, "{}"]], "t string")
        found = {r[0] for r in rows.select(parse_as("t", kind)).collect()}
        assert len(found) == 1 and None not in found, kind
    city = spark.createDataFrame([(" Sëa  Town\t",)], "c string").select(trim_upper("c"))
    assert city.first()[0] == "SËA  TOWN"


def test_broken_histories_are_reported(spark):
    day = [dt.datetime(2026, 1, d) for d in range(1, 10)]
    versions = {
        1: [(1, 3), (3, None)], 2: [(1, 3), (4, None)], 3: [(1, 5), (3, None)],
        4: [(1, 3)], 5: [(2, 2), (2, None)], 6: [(1, None), (3, None)]}
    current = {c: "x" for c in LISTINGS.tracked}
    fields = [f.name for f in spark.createDataFrame([current]).schema]
    rows = [(k, day[a], b and day[b], *[current[f] for f in fields]) for k, v in versions.items() for a, b in v]
    names = ", ".join(f"{f} string" for f in fields)
    history = spark.createDataFrame(rows, f"listing_id long, valid_from timestamp, valid_to timestamp, {names}")
    now = history.select("listing_id", *fields).distinct()
    found = {}
    for r in interval_problems("s", history, now, LISTINGS).collect():
        found.setdefault(r.key_id, set()).add(r.problem)
    assert 1 not in found
    assert found[2] == {"gap"} and found[3] == {"overlap", "gap"}
    assert "open_count" in found[4] and "empty" in found[5] and {"open_count", "overlap"} <= found[6]


def test_parity_is_relative(spark):
    schema = "k long, city string, amount double"
    a = spark.createDataFrame([(1, "x", 0.001), (2, None, 1e9), (3, "x", None), (4, "x", 1.0), (4, "x", 1.0)], schema)
    b = spark.createDataFrame([(1, "x", 0.0010000000001), (2, None, 1e9 + 1e-6), (3, "x", None), (4, "x", 1.0),
                               (5, "y", 1.0)], schema)
    found = sorted(map(tuple, check_track_parity(a, b, "k").collect()))
    assert found == [("sql_only", "1"), ("sql_only", "4"), ("stream_only", "1"), ("stream_only", "5")]


def test_orphans_with_repeated_parents(spark):
    child = spark.createDataFrame([(1,), (1,), (2,), (None,)], "ref long")
    parent = spark.createDataFrame([(1,), (1,), (None,)], "id long")
    assert [r.ref for r in check_relationships(child, "ref", parent, "id").collect()] == [2]


def test_preview(spark, sf0001):
    assert preview_rows(spark, sf0001, 3).count() == 3
