"""Tables that are updated in place on plain Parquet.

Spark cannot overwrite a Parquet table while reading it, and plain Parquet has
no ``MERGE``. A ``VersionedTable`` writes each next state to a new folder
``v=<n>`` and reads the newest complete one (Spark writes ``_SUCCESS`` last).
Numbering a version by the micro-batch that produced it makes a stateful
``foreachBatch`` idempotent: a replayed batch reads the state before it and
rewrites its own version with the same result.

A ``KeyedTable`` spares a small load from writing the whole table again: it
appends each load's own rows as a folder ``change=<n>`` and finds out on read
which row of a key holds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return jvm, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def versions(self, kind: str = "v") -> list[int]:
        """Complete versions, oldest first."""
        jvm, fs = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        if not fs.exists(root):
            return []
        out = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith(f"{kind}=") and fs.exists(
                    jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(int(name.removeprefix(f"{kind}=")))
        return sorted(out)

    def read(self, before: int | None = None) -> DataFrame | None:
        """The newest complete version (below ``before`` when given), or None."""
        vs = [v for v in self.versions() if before is None or v < before]
        if not vs:
            return None
        return self.spark.read.parquet(f"{self.path}/v={vs[-1]}")

    def write(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/v={version}")


class KeyedTable(VersionedTable):
    """A table of rows by key that is stored as the changes made to it.

    ``resolve`` turns all stored rows into the table: it keeps, for instance,
    each key's latest row. A whole state written with ``write`` replaces
    everything before it.
    """

    def __init__(self, spark: SparkSession, path: str, resolve: Callable[[DataFrame], DataFrame]):
        super().__init__(spark, path)
        self.resolve = resolve

    def _stored(self) -> tuple[list[int], list[int]]:
        """The newest whole state, if there is one, and the changes made since."""
        whole = self.versions()[-1:]
        return whole, [n for n in self.versions("change") if not whole or n > whole[0]]

    def rows(self) -> DataFrame | None:
        """All stored rows since the last whole state, replaced ones included."""
        whole, changes = self._stored()
        paths = [f"{self.path}/v={n}" for n in whole] + [f"{self.path}/change={n}" for n in changes]
        return self.spark.read.parquet(*paths) if paths else None

    def read(self, before: int | None = None) -> DataFrame | None:
        if before is not None:
            raise ValueError("a keyed table is read as a whole")
        rows = self.rows()
        return None if rows is None else self.resolve(rows)

    def merged(self) -> DataFrame | None:
        """The table as it is stored, for those who go through it several times.

        Changes made since the last whole state are merged into a new one first,
        so rows are sorted by key once and not by every reader.
        """
        _, changes = self._stored()
        if changes:
            self.write(self.read(), changes[-1])
        return super().read()

    def read_keys(self, keys: DataFrame) -> DataFrame | None:
        """The table's rows whose key is in ``keys``, whose columns are the table's key.

        Other stored rows are left out before any are sorted. If ``keys`` is a
        stored table, Spark knows its size and sends a small one to the rows.
        """
        rows = self.rows()
        return None if rows is None else self.resolve(rows.join(keys, keys.columns, "left_semi"))

    def append(self, rows: DataFrame, number: int | None = None) -> None:
        """Store a load's rows; the same ``number`` again replaces what it stored."""
        if number is None:
            number = max([0, *self.versions(), *self.versions("change")]) + 1
        rows.write.mode("overwrite").parquet(f"{self.path}/change={number}")
