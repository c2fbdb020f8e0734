"""Quality scores of texts by a small neural network on word vectors.

Random indexing gives every word a fixed random vector of its own and, as its
meaning, the sum of its neighbours' vectors over many texts. A document is the
mean of its words' meanings, with a measure of how alike neighbouring words are
and its length. A two-layer network turns that into a probability, whose
sharpness is then fitted on documents that it wasn't trained on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.llm.storage import stored
from quayline.llm.words import encoded, span_hashes

_SLOTS, _DIMS = 1 << 15, 32  # slots for words, found by hash, and the length of a vector
_STEP = 1 << 16  # words of a text that are looked up at once
_PARTS = 8  # tasks that sum up word vectors

# Kinds of bytes: white space 0, letters, digits and beyond ASCII 1, any other character 2.
_KIND = np.array([0 if b == 32 or 9 <= b <= 13 else 1 if b > 127 or chr(b).isalnum() else 2
                  for b in range(256)], np.uint8)


def word_slots(text: str | None) -> np.ndarray:
    """Slot of every word and every run of other characters, in order; case counts."""
    data = np.frombuffer(encoded(text, lower=False), np.uint8)
    kind = np.concatenate([[0], _KIND[data], [0]])
    edges = np.flatnonzero(np.diff(kind))
    starts, ends = edges[:-1], edges[1:]
    real = kind[starts + 1] > 0
    return (span_hashes(data, starts[real], ends[real]) % np.uint64(_SLOTS)).astype(np.int64)


@lru_cache(maxsize=1)
def index_vectors() -> np.ndarray:
    """A sparse random vector of length 1 for each slot."""
    found = np.random.default_rng(0).choice(
        np.array([-1, 0, 1], np.float32), (_SLOTS, _DIMS), p=[0.1, 0.8, 0.1])
    return _unit(found)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(1e-6, np.linalg.norm(vectors, axis=1, keepdims=True))


def _word_vectors(texts: DataFrame) -> np.ndarray:
    """Index vectors of each slot's neighbours, summed over all texts and scaled to length 1."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, total = index_vectors(), np.zeros((_SLOTS, _DIMS), np.float32)
        for batch in batches:
            for text in batch["text"]:
                slots = word_slots(text)
                for at in range(0, len(slots), _STEP):
                    part = slots[at: at + _STEP + 1]
                    np.add.at(total, part[:-1], own[part[1:]])
                    np.add.at(total, part[1:], own[part[:-1]])
        yield pd.DataFrame({"total": [total.tobytes()]})

    total = index_vectors().copy()
    for row in texts.select("text").coalesce(_PARTS).mapInPandas(run, "total binary").toLocalIterator():
        total += np.frombuffer(row["total"], np.float32).reshape(total.shape)
    return _unit(total)


def pooled(text: str | None, vectors: np.ndarray) -> np.ndarray:
    """A document's vector; all 0 for a text without words."""
    slots, own, out = word_slots(text), index_vectors(), np.zeros(_DIMS + 2, np.float32)
    for at in range(0, len(slots), _STEP):
        part = slots[at: at + _STEP + 1]
        out[:_DIMS] += vectors[part[:_STEP]].sum(0)
        out[_DIMS] += np.vdot(own[part[:-1]], own[part[1:]])
    out /= max(1, len(slots))
    out[-1] = np.log1p(len(slots))
    return out


@dataclass
class QualityModel:
    """Word vectors, the scaling of a document's vector, and the network's two layers."""

    vectors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    out: np.ndarray
    temperature: float = 1.0

    def _logits(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        one = np.ones((len(x), 1))
        inner = np.tanh(np.hstack([x, one]) @ self.hidden)
        return np.hstack([inner, one]) @ self.out, inner

    def probabilities(self, documents: np.ndarray) -> np.ndarray:
        """Chance that each document is good, from its pooled vector."""
        logits = self._logits((documents - self.mean) / self.scale)[0]
        return 0.5 * np.tanh(0.5 * logits / self.temperature) + 0.5

    @staticmethod
    def fit(vectors: np.ndarray, documents: np.ndarray, labels: np.ndarray, units: int = 16,
            epochs: int = 60, rate: float = 0.01, decay: float = 1e-4) -> QualityModel:
        """Adam steps on four fifths of the documents; the rest fit the temperature."""
        rng = np.random.default_rng(0)
        order = rng.permutation(len(labels))
        aside, order = order[::5], np.delete(order, np.s_[::5])
        x = documents[order] if len(order) else documents
        model = QualityModel(vectors, x.mean(0), x.std(0) + 1e-6,
                             rng.standard_normal((documents.shape[1] + 1, units)) / 8, np.zeros(units + 1))
        x, y = (x - model.mean) / model.scale, labels[order] if len(order) else labels
        weights = [model.hidden, model.out]
        mean, square, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
        for epoch in range(epochs):
            for at in np.array_split(rng.permutation(len(y)), max(1, len(y) // 128)):
                logits, inner = model._logits(x[at])
                error = (0.5 * np.tanh(0.5 * logits) + 0.5 - y[at]) / len(at)
                one = np.ones((len(at), 1))
                down = np.outer(error, model.out[:-1]) * (1 - inner**2)
                grads = [np.hstack([x[at], one]).T @ down, np.hstack([inner, one]).T @ error]
                step += 1
                for w, g, m, s in zip(weights, grads, mean, square):
                    g = g + decay * w
                    m += 0.1 * (g - m)
                    s += 0.01 * (g**2 - s)
                    w -= rate * (1 - epoch / epochs) * (m / (1 - 0.9**step)) / (
                        np.sqrt(s / (1 - 0.99**step)) + 1e-8)
        if len(order):
            logits = model._logits((documents[aside] - model.mean) / model.scale)[0]
            tried = np.geomspace(0.25, 8, 61)
            losses = np.logaddexp(0, np.where(labels[aside] > 0, -1, 1) * logits / tried[:, None]).mean(1)
            model.temperature = float(tried[losses.argmin()])
        return model


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = 20_000) -> QualityModel | None:
    """A model learned from about ``rows`` labelled documents, chosen by a hash of their id.

    ``labels`` holds ``doc_id`` and ``quality``, 0 or 1; a document with both
    labels counts as bad. Word vectors, network and temperature all come from
    these documents, read whole. None if no document is labelled.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(
        F.min("quality").alias("quality"))
    share = min(1.0, rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    # About ``rows`` small rows, whatever the size of both tables.
    texts = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                   .select("text", "quality"), "labelled")
    vectors = _word_vectors(texts)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"quality": batch["quality"],
                                "x": [pooled(text, vectors).tobytes() for text in batch["text"]]})

    found = texts.mapInPandas(run, "quality int, x binary").toPandas().sort_values(["x", "quality"])
    if found.empty:
        return None
    documents = np.stack([np.frombuffer(x, np.float32) for x in found["x"]]).astype(np.float64)
    return QualityModel.fit(vectors, documents, found["quality"].to_numpy(float))


def quality_scores(docs: DataFrame, model: QualityModel | None, *keep: Column | str) -> DataFrame:
    """``keep`` columns of ``docs`` with ``score``, the chance that its whole text is good.

    Only the text counts. Without a model every score is 0.5. NULL is an empty
    text. Rows may repeat; each is scored.
    """
    rows = docs.select(*keep, F.col("text").alias("_text"))
    kept = rows.columns[:-1]
    if model is None:
        return rows.select(*kept, F.lit(0.5).alias("score"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.zeros((len(batch), _DIMS + 2))
            for i, text in enumerate(batch["_text"]):
                found[i] = pooled(text, model.vectors)
            yield batch[kept].assign(score=model.probabilities(found))

    fields = [f"`{name}` {kind}" for name, kind in rows.dtypes[:-1]]
    return rows.mapInPandas(run, ", ".join([*fields, "score double"]))


def document_quality(spark, folder: str, least: float = 0.7) -> DataFrame:
    """Quality of every document in ``folder``, learned from three quarters of the labelled ones.

    ``held_out`` marks the quarter whose labels were not learned from.
    ``predicted`` is 1 where the score is ``least`` or more.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    return quality_scores(docs, fit_quality(docs, labels), "doc_id", held_out.alias("held_out")).withColumn(
        "predicted", (F.col("score") >= least).cast("int"))
