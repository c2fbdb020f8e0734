"""Reading CSV files from folders: long quoted fields, odd quotes, and one file in many tasks."""

from __future__ import annotations

import csv

import pytest
from quayline.streaming.ingest import IngestSpec, ingest_report, ingest_tables, read_file_log, read_raw


@pytest.fixture
def folder(tmp_path):
    """Made-up files: a long one, one with other columns and CRLF, a header, and an empty one."""
    (tmp_path / "in").mkdir()
    files = {"long": "id,name\n" + "".join(f'{i},"n, {i}"\n' for i in range(5000)),
             "other": "name,extra,id\r\nx,y,-1\r\n\r\nz\r\n", "header": "id,name", "empty": ""}
    for name, body in files.items():
        (tmp_path / "in" / f"{name}.csv").write_text(body)
    return tmp_path


EXPECTED = {(str(i), f"n, {i}") for i in range(5000)} | {("-1", "x"), (None, "z")}


def test_ingest_in_batches_of_few_files(spark, folder):
    spec = IngestSpec("things", f"{folder}/in/*.csv", ["id", "name"], f"{folder}/raw", f"{folder}/state",
                      files_per_batch=1)
    ingest_tables(spark, [spec])
    rows = read_raw(spark, spec).collect()
    assert len(rows) == len(EXPECTED) and {(r.id, r.name) for r in rows} == EXPECTED
    assert [r._rescued_data for r in rows if r.id == "-1"] == ['{"extra":"y"}']
    log = {r.source_file.rsplit("/", 1)[1]: r.rows for r in read_file_log(spark, spec).collect()}
    assert log == {"long.csv": 5000, "other.csv": 2, "header.csv": 0} and len(spec.batches) == 4
    assert [tuple(r) for r in ingest_report(spark, [spec]).collect()] == [("things", max(spec.batches), 3, 5002)]
