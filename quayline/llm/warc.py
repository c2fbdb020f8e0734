"""Web archives (WARC 1.1): write pages with segmented records, and read them back whole.

Spark's own writers and readers move the bytes, so archives can lie in any
store that Spark reaches, and a task that is lost is simply run again.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.llm.storage import stored
from quayline.session import workspace

_END = "\r\n\r\n"  # closes every record
_HTTP = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
         b"Transfer-Encoding: chunked\r\n\r\n")
_SENT_BYTES = 8_000_000  # records handed to Spark's writer at once
_DATE = "2000-01-01T00:00:00Z"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes, size: int) -> bytes:
    """The payload in HTTP's chunked transfer framing."""
    parts = [b"%x\r\n%s\r\n" % (len(part), part)
             for part in (payload[i: i + size] for i in range(0, len(payload), size))]
    return b"".join([*parts, b"0\r\n\r\n"])


def unchunked(body: bytes) -> bytes:
    """Undo chunked transfer framing; chunk extensions and trailers are dropped."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        part = body[end + 2: end + 2 + size]
        if len(part) < size:
            raise ValueError("a chunk is cut short")
        parts.append(part)
        at = end + 4 + size


def _record(fields: dict, block: bytes) -> bytes:
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block


def _records(row, segment_bytes: int) -> Iterator[bytes]:
    """The WARC records of one page: one revisit, or a response and its continuations."""
    name, payload = f"<{row.record_id}>", row.payload or b""
    fields = {"WARC-Type": "response", "WARC-Record-ID": name, "WARC-Date": _DATE,
              "WARC-Target-URI": quote(row.uri, safe=":/?#[]@!$&'()*+,;=%~") if row.uri else None,
              "WARC-Payload-Digest": f"sha1:{digest(payload)}",
              "Content-Type": "application/http; msgtype=response"}
    if row.refers_to:
        yield _record(fields | {"WARC-Type": "revisit", "WARC-Profile": _PROFILE,
                                "WARC-Refers-To": f"<{row.refers_to}>"}, b"")
        return
    block = _HTTP + chunked(payload, segment_bytes // 4)
    if len(block) <= segment_bytes:
        yield _record(fields, block)
        return
    for n, at in enumerate(range(0, len(block), segment_bytes), 1):
        own = {"WARC-Segment-Number": n}
        if n > 1:
            own |= {"WARC-Type": "continuation", "WARC-Record-ID": f"<{row.record_id}:{n}>",
                    "WARC-Segment-Origin-ID": name, "WARC-Payload-Digest": None}
        if at + segment_bytes >= len(block):
            own["WARC-Segment-Total-Length"] = len(block)
        yield _record(fields | own, block[at: at + segment_bytes])


def write_archives(pages: DataFrame, path: str, segment_bytes: int = 65_536,
                   records_per_file: int = 500) -> None:
    """Write ``(record_id, uri, payload, refers_to)`` as WARC files under ``path``.

    A row that refers to another becomes a revisit record without payload.
    Larger responses continue in records of ``segment_bytes``, which with
    ``records_per_file`` bounds every file. A NULL payload is an empty one.
    """
    def run(batches):
        held, size = [], 0
        for batch in batches:
            for row in batch.itertuples():
                for record in _records(row, segment_bytes):
                    held.append(record)
                    size += len(record)
                    if size > _SENT_BYTES:
                        yield pd.DataFrame({"value": held})
                        held, size = [], 0
        yield pd.DataFrame({"value": held})

    (pages.select("record_id", "uri", "payload", "refers_to").mapInPandas(run, "value binary")
     .select(F.col("value").cast("string")).write
     .option("lineSep", _END).option("maxRecordsPerFile", records_per_file).text(path))


def parsed(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, with lower-case names, and block of every record of an archive."""
    at = 0
    while (start := archive.find(b"WARC/", at)) >= 0:
        end = archive.index(b"\r\n\r\n", start)
        lines = archive[start:end].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
        at = end + 4 + int(fields["content-length"])
        yield fields, archive[end + 4: at]


_FIELDS = ("record_id string, record_type string, uri string, refers_to string, "
           "payload_digest string, segment int, total_length long, block binary")
_PAYLOADS = ("record_id string, record_type string, uri string, refers_to string, "
             "payload_digest string, payload binary")


def _read(segmented: bool):
    def run(batches):
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for fields, block in parsed(content):
                    number = fields.get("warc-segment-number")
                    if (number is not None) != segmented:
                        continue
                    origin = fields.get("warc-segment-origin-id") or fields["warc-record-id"]
                    rows.append((
                        origin.strip("<>"), fields["warc-type"], fields.get("warc-target-uri"),
                        fields.get("warc-refers-to", "").strip("<>") or None,
                        fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                        int(number or 1), fields.get("warc-segment-total-length"), block))
                yield pd.DataFrame(rows, columns=[x.split()[0] for x in _FIELDS.split(", ")]).astype(
                    {"total_length": "float"}).astype({"total_length": "Int64"})
    return run


def _payload(block: bytes | None, kind: str) -> bytes | None:
    """A response's body without transfer framing; None if the block is damaged."""
    if block is None or kind == "revisit":
        return None
    head, _, body = block.partition(b"\r\n\r\n")
    try:
        return unchunked(body) if re.search(rb"(?im)^transfer-encoding:\s*chunked", head) else body
    except ValueError:
        return None


def _decode(batches):
    for batch in batches:
        payload = [_payload(b, k) for b, k in zip(batch["block"], batch["record_type"])]
        stated = [s if p is None else digest(p) for s, p in zip(batch["payload_digest"], payload)]
        yield batch.drop(columns="block").assign(payload_digest=stated, payload=payload)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every response and revisit under ``path``, with its whole payload and that payload's digest.

    Continuation records are grouped by the record that they continue, put in
    segment order and joined. A response with a segment missing, a total length
    that disagrees, or broken chunks has a NULL payload. A revisit has none of
    its own; its digest is the stated one.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    whole = files.mapInPandas(_read(False), _FIELDS)
    parts = files.mapInPandas(_read(True), _FIELDS).groupBy("record_id").agg(
        F.array_sort(F.collect_set(F.struct("segment", "block"))).alias("parts"),
        F.max("total_length").alias("total_length"),
        F.min_by(F.struct("record_type", "uri", "refers_to", "payload_digest"), "segment").alias("r"))
    block = F.aggregate("parts", F.lit(b"").cast("binary"), lambda a, x: F.concat(a, x["block"]))
    complete = ((F.element_at("parts", -1)["segment"] == F.size("parts"))
                & (F.octet_length("block") == F.col("total_length")))
    joined = parts.withColumn("block", block).select(
        "record_id", "r.*", F.when(complete, F.col("block")).alias("block"))
    return whole.select(joined.columns).union(joined).mapInPandas(_decode, _PAYLOADS)


def archived_pages(pages: DataFrame, path: str) -> DataFrame:
    """Archive ``(page_id, url, html)`` under ``path`` and return what the archives hold.

    ``(page_id, payload_bytes, payload_digest, record_type, refers_to)``: of
    pages with equal html the one with the smallest id is a response, the
    others are revisits that refer to it. NULL html is empty. Rows without an
    id are left out; of rows that repeat an id the one with the greatest html
    is archived. Other columns are ignored.
    """
    spark = pages.sparkSession
    rows = pages.where("page_id is not null").select(
        "page_id", F.col("url").alias("uri"), F.coalesce("html", F.lit("")).alias("html"))
    if rows.groupBy("page_id").count().where("count > 1").limit(1).count():
        rows = rows.groupBy("page_id").agg(F.max(F.struct("html", "uri")).alias("r")).select(
            "page_id", "r.*")
    marks = stored(rows.select("page_id", F.unhex(F.sha1("html")).alias("mark")), "marks")
    first = stored(marks.groupBy("mark").agg(F.min("page_id").alias("first"),
                                             F.max("page_id").alias("last"))
                   .where("first < last").select("mark", "first"), "repeated")
    again = stored(marks.join(first, "mark").where("page_id <> first")
                   .select("page_id", "first"), "revisits")
    name = "urn:page:"
    write_archives(rows.join(again, "page_id", "left").select(
        F.concat(F.lit(name), "page_id").alias("record_id"), "uri",
        F.col("html").cast("binary").alias("payload"),
        F.concat(F.lit(name), "first").alias("refers_to")), path)

    def page(column: str):
        return F.substring(column, len(name) + 1, 20).cast("long")

    held = stored(read_archives(spark, path).select(
        page("record_id").alias("page_id"), F.octet_length("payload").cast("long").alias("size"),
        "payload_digest", "record_type", page("refers_to").alias("refers_to")), "held")
    origins = held.where("record_type = 'response'").join(
        first.select(F.col("first").alias("page_id")), "page_id", "left_semi")
    sizes = stored(origins.select(F.col("page_id").alias("refers_to"), F.col("size").alias("first_size")),
                   "sizes")
    return held.join(sizes, "refers_to", "left").select(
        "page_id", F.coalesce("size", "first_size").alias("payload_bytes"), "payload_digest",
        "record_type", "refers_to")


def page_archive(spark, folder: str) -> DataFrame:
    """Archive all of ``folder``'s ``pages`` and report every record read back."""
    return archived_pages(spark.read.parquet(f"{folder}/pages.parquet"), workspace(spark, "warc"))
