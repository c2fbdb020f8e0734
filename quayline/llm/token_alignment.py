"""Aligning the tokens of two tokenizers over whole texts.

Both tokenizers cut the same bytes. Wherever a token of each ends at the same
byte, the tokens since the last such place form a group, and the two that end
there are linked. Finding these places means merging two sorted lists of token
ends. Binary searches on the diagonals of the merge cut it into pieces of equal
work, which any task can merge by itself; groups that reach over a cut are
joined afterwards.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.llm.packing import byte_encoding
from quayline.llm.storage import stored

_PIECE = "doc_id long, row long, piece int, pieces int, a_at long, a binary, b_at long, b binary"
_RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
_ROWS = 500  # documents or pieces that are handed on at once


class Vocabularies(NamedTuple):
    """Bytes of every token id of tokenizers A and B, their lengths, and a type that holds any id."""

    a: np.ndarray
    b: np.ndarray
    a_size: np.ndarray
    b_size: np.ndarray
    stored_as: str


@lru_cache(maxsize=1)
def _piece_model(path: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=path)


@lru_cache(maxsize=1)
def vocabularies(ranks_path: str, model_path: str) -> Vocabularies:
    encoding = byte_encoding(ranks_path)
    a = np.full(encoding.n_vocab, b"", object)
    for token in encoding.token_byte_values():
        a[encoding.encode_single_token(token)] = token
    model = _piece_model(model_path)
    b = np.array([bytes([int(p[3:5], 16)]) if model.IsByte(i) else p.replace("▁", " ").encode()
                  for i, p in ((i, model.IdToPiece(i)) for i in range(len(model)))], object)
    return Vocabularies(a, b, *(np.array([len(x) for x in tokens], np.int64) for tokens in (a, b)),
                        "<u2" if max(len(a), len(b)) <= 1 << 16 else "<u4")


def merge_path(a: np.ndarray, b: np.ndarray, work: int) -> tuple[np.ndarray, np.ndarray]:
    """Where to cut two ascending lists so that each pair of parts merges in about ``work`` steps.

    Returns the cuts in ``a`` and in ``b``, ends included. The parts between
    two cuts hold the same range of values; equal values stay together.
    """
    diagonal = np.arange(0, len(a) + len(b) + work, work).clip(max=len(a) + len(b))
    low, high = np.maximum(0, diagonal - len(b)), np.minimum(diagonal, len(a))
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        before = a[middle] <= b[diagonal[open_] - 1 - middle]
        low[open_[before]] = middle[before] + 1
        high[open_[~before]] = middle[~before]
    at = diagonal - low
    cut = np.flatnonzero((low > 0) & (at < len(b)))
    at[cut] += a[low[cut] - 1] == b[at[cut]]
    return low, at


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in two ascending lists of distinct values where they hold the same value."""
    at = np.searchsorted(a, b)
    same = np.flatnonzero(at < len(a))
    same = same[a[at[same]] == b[same]]
    return at[same], same


def _tokenized(ranks_path: str, model_path: str, work: int):
    """Both token lists of every text, cut into pieces."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = vocabularies(ranks_path, model_path)
        first, second = byte_encoding(ranks_path), _piece_model(model_path)
        columns = [f.split()[0] for f in _PIECE.split(", ")]
        rows = []
        for batch in batches:
            for doc_id, row, text in zip(batch["doc_id"], batch["row"], batch["text"]):
                a = b = np.empty(0, np.int64)
                if text:
                    a = np.array(first.encode_ordinary(" " + text), np.int64)
                    b = np.array(second.EncodeAsIds(text), np.int64)
                    whole = (" " + text).encode("utf-8", "surrogatepass")
                    if b"".join(words.a[a]) != whole or b"".join(words.b[b]) != whole:
                        a = b = a[:0]
                ends_a, ends_b = np.cumsum(words.a_size[a]), np.cumsum(words.b_size[b])
                cut_a, cut_b = merge_path(ends_a, ends_b, work)
                pieces = max(1, len(cut_a) - 1)
                for n in range(pieces):
                    i, j = cut_a[n: n + 2], cut_b[n: n + 2]
                    rows.append((doc_id, row, n, pieces,
                                 ends_a[i[0] - 1] if i[0] else 0,
                                 a[slice(*i)].astype(words.stored_as).tobytes(),
                                 ends_b[j[0] - 1] if j[0] else 0,
                                 b[slice(*j)].astype(words.stored_as).tobytes()))
                if len(rows) >= _ROWS:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
        yield pd.DataFrame(rows, columns=columns)
    return run


def _ids(data: bytes, words: Vocabularies) -> np.ndarray:
    return np.frombuffer(data, words.stored_as).astype(np.int64)


def _links(ranks_path: str, model_path: str):
    """Linked pairs of each batch of pieces, counted."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = vocabularies(ranks_path, model_path)
        for batch in batches:
            found = [np.empty(0, np.int64)]
            for a_at, a, b_at, b in zip(batch["a_at"], batch["a"], batch["b_at"], batch["b"]):
                a, b = _ids(a, words), _ids(b, words)
                i, j = common_ends(a_at + np.cumsum(words.a_size[a]), b_at + np.cumsum(words.b_size[b]))
                found.append(a[i] << 32 | b[j])
            pairs, links = np.unique(np.concatenate(found), return_counts=True)
            yield pd.DataFrame({"a_id": pairs >> 32, "b_id": pairs & 0xFFFFFFFF, "links": links})
    return run


def _written(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray, marked: np.ndarray) -> str:
    """Groups as ``a1,a2|b1;``, given the last token of each group on both sides."""
    sizes_a, sizes_b = np.diff(i, prepend=-1), np.diff(j, prepend=-1)
    at_a = np.arange(i[-1] + 1) + np.repeat(j + 1 - sizes_b, sizes_a)
    at_b = np.arange(j[-1] + 1) + np.repeat(i + 1, sizes_b)
    out = np.empty(len(at_a) + len(at_b), np.int64)
    out[at_a], out[at_b] = 3 * a[: len(at_a)], 3 * b[: len(at_b)]
    out[at_a[i]] += 1
    out[at_b[j]] += 2
    return "".join(marked[out])


def _stitched(ranks_path: str, model_path: str, pairs: np.ndarray, links: np.ndarray, best: np.ndarray):
    """One row per text from its pieces, which come in order."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = vocabularies(ranks_path, model_path)
        marked = np.array([f"{n}{end}" for n in range(max(len(words.a), len(words.b))) for end in ",|;"],
                          object)
        rest_a = rest_b = np.empty(0, np.int64)
        totals, groups, rows = np.zeros(6, np.int64), [], []
        for batch in batches:
            for doc_id, piece, pieces, a_at, a, b_at, b in zip(
                    *(batch[c] for c in ("doc_id", "piece", "pieces", "a_at", "a", "b_at", "b"))):
                a, b = _ids(a, words), _ids(b, words)
                totals[:2] += len(a), len(b)
                # Tokens of a group that an earlier piece left open come first.
                a_at -= words.a_size[rest_a].sum()
                b_at -= words.b_size[rest_b].sum()
                a, b = np.concatenate([rest_a, a]), np.concatenate([rest_b, b])
                i, j = common_ends(a_at + np.cumsum(words.a_size[a]), b_at + np.cumsum(words.b_size[b]))
                if len(i):
                    at = np.searchsorted(pairs, a[i] << 32 | b[j])
                    totals[2:] += len(i), len(i), best[at].sum(), links[at].sum()
                    groups.append(_written(a, b, i, j, marked))
                    a, b = a[i[-1] + 1:], b[j[-1] + 1:]
                rest_a, rest_b = a, b
                if piece == pieces - 1:
                    rows.append((doc_id, *totals.tolist(), "".join(groups)[:-1]))
                    rest_a = rest_b = a[:0]
                    totals, groups = np.zeros(6, np.int64), []
                if len(rows) == _ROWS:
                    yield pd.DataFrame(rows, columns=[f.split()[0] for f in _RESULT.split(", ")])
                    rows = []
        yield pd.DataFrame(rows, columns=[f.split()[0] for f in _RESULT.split(", ")])
    return run


def token_pieces(docs: DataFrame, ranks_path: str, model_path: str, work: int = 1 << 16) -> DataFrame:
    """Both tokenizations of every text in stored pieces of about ``work`` tokens."""
    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), "text")
    return stored(rows.mapInPandas(_tokenized(ranks_path, model_path, work), _PIECE), "token-pieces")


def linked_pairs(pieces: DataFrame, ranks_path: str, model_path: str) -> DataFrame:
    """``(a_id, b_id, links)``: how often each pair of tokens ends at the same byte.

    Of two tokens that end together one ends with the other. So there are at
    most as many pairs as both vocabularies have bytes, however large the corpus.
    """
    return (pieces.select("a_at", "a", "b_at", "b")
            .mapInPandas(_links(ranks_path, model_path), "a_id long, b_id long, links long")
            .groupBy("a_id", "b_id").agg(F.sum("links").alias("links")))


def aligned_tokens(docs: DataFrame, ranks_path: str, model_path: str, work: int = 1 << 16) -> DataFrame:
    """Aligned token groups of every whole text, with its links rated over the corpus.

    Tokenizer A is a byte-level BPE (``ranks_path``) and reads a space and the
    text; B is a sentencepiece model (``model_path``), which adds that space
    itself. Returns ``(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum,
    groups)``. A link's count is how many links of the corpus hold the same
    two ids: ``count_sum`` adds these up, ``n_best`` counts the links whose
    count is the highest of their B id. ``groups`` lists the ids, as in
    ``a1,a2|b1;a3|b2,b3``.

    A text that is NULL or empty, or that one of the tokenizers changes, has
    no tokens: its numbers are 0 and ``groups`` is empty. Rows may repeat or
    lack an id; each gives a row. Other columns are ignored.
    """
    pieces = token_pieces(docs, ranks_path, model_path, work)
    counts = linked_pairs(pieces, ranks_path, model_path).toPandas()
    pairs = (counts["a_id"].to_numpy(np.int64) << 32) | counts["b_id"].to_numpy(np.int64)
    order = np.argsort(pairs)
    best = (counts["links"] == counts.groupby("b_id")["links"].transform("max")).to_numpy(bool)
    stitch = _stitched(ranks_path, model_path, pairs[order], counts["links"].to_numpy(np.int64)[order],
                       best[order])
    # Only texts of several pieces have to be brought together.
    short = pieces.where("pieces = 1")
    long = pieces.where("pieces > 1").repartition("row").sortWithinPartitions("row", "piece")
    return short.mapInPandas(stitch, _RESULT).unionByName(long.mapInPandas(stitch, _RESULT))


def aligned_documents(spark, folder: str) -> DataFrame:
    """Token alignment of every text in ``folder``'s ``documents``, its groups as a SHA-256 digest."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    rows = aligned_tokens(spark.read.parquet(f"{folder}/documents.parquet"),
                          os.path.join(tokenizers, "byte_bpe_50k.tiktoken"),
                          os.path.join(tokenizers, "piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return rows.select("*", digest.alias("groups_sha256")).drop("groups")
