"""Packing documents into fixed-length token sequences along a space-filling curve.

Similar documents get nearby points in a few dimensions; a Hilbert curve puts
the points in one order that keeps neighbours together. Documents are then cut
and laid end to end in that order.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.llm.storage import stored

_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_END_OF_TEXT = "<|endoftext|>"
_DIMS, _BITS = 4, 8
_HASHED = 512  # length of a document's hashed vector


@lru_cache(maxsize=1)
def byte_encoding(ranks_path: str) -> tiktoken.Encoding:
    """The byte-level BPE of a rank file: a line per token, base64 and id."""
    with open(ranks_path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("byte_bpe", pat_str=_PATTERN, mergeable_ranks=ranks,
                             special_tokens={_END_OF_TEXT: len(ranks)})


def token_ids(text: str | None, ranks_path: str, end_id: int = 1) -> np.ndarray:
    """Byte-level BPE ids of the whole text, then ``end_id``."""
    ids = byte_encoding(ranks_path).encode(text or "", allowed_special="all")
    return np.fromiter([*ids, end_id], "<u4", len(ids) + 1)


def _projection() -> np.ndarray:
    return np.random.default_rng(0).standard_normal((_HASHED, _DIMS))


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Position of each whole-number point on the Hilbert curve through a cube of 2**bits a side."""
    x = points.T.astype(np.int64).copy()
    dims = len(x)
    for bit in (1 << b for b in range(bits - 1, 0, -1)):
        for i in range(dims):
            swap = np.where(x[i] & bit, 0, (x[0] ^ x[i]) & (bit - 1))
            x[0] ^= np.where(x[i] & bit, bit - 1, swap)
            x[i] ^= swap
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for bit in (1 << b for b in range(bits - 1, 0, -1)):
        flip ^= np.where(x[-1] & bit, bit - 1, 0)
    x ^= flip
    out = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(dims):
            out = (out << 1) | ((x[i] >> b) & 1)
    return out


def _pack(length: int):
    """Lay documents end to end; cut where a sequence is full."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sequence = TaskContext.get().partitionId() << 40
        held, filled = [], 0  # pieces of the open sequence: (doc_id, start, ids, doc_tokens)

        def rows(pieces, number):
            at, out = 0, []
            for doc_id, start, ids, total in pieces:
                out.append((doc_id, start, len(ids), ids.tobytes(), total, number, at))
                at += len(ids)
            return out

        columns = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        for batch in batches:
            done = []
            for doc_id, data in zip(batch["doc_id"], batch["ids"]):
                ids = np.frombuffer(data, "<u2" if data[:1] == b"2" else "<u4", offset=4).astype("<u4")
                start = 0
                while start < len(ids):
                    piece = ids[start: start + length - filled]
                    held.append((doc_id, start, piece, len(ids)))
                    filled += len(piece)
                    start += len(piece)
                    if filled == length:
                        done += rows(held, sequence)
                        sequence, held, filled = sequence + 1, [], 0
            yield pd.DataFrame(done, columns=columns)
        # The partition's last tokens fill sequences as long as powers of two.
        done = []
        while held:
            size, taken, rest = 1 << (filled.bit_length() - 1), [], []
            room = size
            for doc_id, start, ids, total in held:
                if room:
                    taken.append((doc_id, start, ids[:room], total))
                if len(ids) > room:
                    rest.append((doc_id, start + room, ids[room:], total))
                room -= min(room, len(ids))
            done += rows(taken, sequence)
            sequence, held, filled = sequence + 1, rest, filled - size
        yield pd.DataFrame(done, columns=columns)
    return run


def packed(docs: DataFrame, ranks_path: str, length: int = 2048) -> DataFrame:
    """Pieces of all documents, packed into sequences of ``length`` tokens without padding.

    ``(doc_id, start, length, ids, doc_tokens, sequence_id, offset)``: ``ids``
    holds the piece's token ids as little-endian unsigned 32-bit numbers,
    ``start`` its place in its document and ``offset`` its place in the
    sequence. The last sequences of a partition are as long as powers of two.

    ``ranks_path`` names a byte-level BPE rank file that every executor can
    open. A NULL text is empty, so that only its end token is packed. Rows may
    repeat or lack an id; each is packed. Equal documents lie side by side, and
    any number of them is spread over the range partitions by ``doc_id``.
    """
    wide = "4\0\0\0".encode()
    narrow = "2\0\0\0".encode()

    def tokenize(batches):
        matrix = _projection()
        for batch in batches:
            data, points = [], np.empty((len(batch), _DIMS))
            for i, text in enumerate(batch["text"]):
                ids = token_ids(text, ranks_path)
                # Two bytes an id are enough for most vocabularies.
                data.append(narrow + ids.astype("<u2").tobytes() if ids.max() < 65_536
                            else wide + ids.tobytes())
                counts = np.sqrt(np.bincount(ids % _HASHED, minlength=_HASHED))
                points[i] = (counts / np.linalg.norm(counts)) @ matrix
            yield pd.DataFrame({"doc_id": batch["doc_id"], "ids": data, "point": list(points)})

    tokens = stored(docs.select("doc_id", "text").mapInPandas(
        tokenize, "doc_id long, ids binary, point array<double>"), "tokens")
    axes = [F.col("point")[i] for i in range(_DIMS)]
    spread = tokens.agg(*[f(x) for x in axes for f in (F.mean, F.stddev_pop)]).first()
    mean = np.array([x or 0.0 for x in spread[::2]])
    scale = np.array([x or 1.0 for x in spread[1::2]])

    def place(batches):
        for batch in batches:
            cube = np.empty((0, _DIMS)) if batch.empty else np.stack(batch["point"].to_numpy())
            cube = np.clip(((cube - mean) / scale / 6 + 0.5) * 2**_BITS, 0, 2**_BITS - 1)
            yield batch[["doc_id", "ids"]].assign(place=hilbert_index(cube.astype(np.int64), _BITS))

    parts = max(1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return (tokens.mapInPandas(place, "doc_id long, ids binary, place long")
            .repartitionByRange(parts, "place", "doc_id").sortWithinPartitions("place", "doc_id")
            .mapInPandas(_pack(length), "doc_id long, start long, length long, ids binary, "
                         "doc_tokens long, sequence_id long, offset long"))


def packed_documents(spark, folder: str) -> DataFrame:
    """Where every token of ``folder``'s ``documents`` lies, with a checksum of each piece."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = packed(spark.read.parquet(f"{folder}/documents.parquet"), ranks)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
