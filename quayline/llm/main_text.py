"""Main text of web pages by a recurrent labeller of text blocks.

A bidirectional LSTM reads a page's text blocks in order. Each is described by
the elements around it and by hashed words, and judged in the context of the
whole page.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.llm.html_blocks import Block, page_blocks
from quayline.llm.sample_pages import sample_page
from quayline.llm.words import word_hashes

_AROUND, _OWN, _WORDS, _COUNTS = 96, 32, 32, 4
_INPUTS = _AROUND + _OWN + _WORDS + _COUNTS
_BATCH_STEPS = 20_000  # blocks, padding included, that the network reads at once


@lru_cache(maxsize=20_000)
def _path_vector(path: str) -> np.ndarray:
    """Hashed element and class names of all elements around a block, and of the innermost."""
    vector = np.zeros(_AROUND + _OWN, np.float32)
    elements = path.split("/")
    for element in elements:
        for name in element.replace("-", ".").replace("_", ".").split("."):
            vector[crc32(name.encode()) % _AROUND] = 1
    vector[_AROUND + crc32(elements[-1].split(".")[0].encode()) % _OWN] = 1
    return vector


def block_vectors(blocks: list[Block]) -> np.ndarray:
    out = np.zeros((len(blocks), _INPUTS), np.float32)
    if not blocks:
        return out
    out[:, : _AROUND + _OWN] = [_path_vector(b.path) for b in blocks]
    # One pass over the page's words; a mark of its own tells where each block ends.
    words = word_hashes(" �end ".join(b.text for b in blocks))
    ends = words == word_hashes("�end")[0]
    owner = np.minimum(np.cumsum(ends), len(blocks) - 1)[~ends]
    words = words[~ends]
    cells = owner * _WORDS + (words % np.uint64(_WORDS)).astype(np.int64)
    counts = np.bincount(cells, minlength=len(blocks) * _WORDS).reshape(-1, _WORDS)
    total = np.maximum(1, counts.sum(1))
    size = np.array([len(b.text) for b in blocks])
    out[:, _AROUND + _OWN: -_COUNTS] = counts / np.sqrt(total)[:, None]
    out[:, -4] = np.log1p(total) / 4
    out[:, -3] = [b.linked for b in blocks] / size
    out[:, -2] = np.linspace(0, 1, len(blocks))
    out[:, -1] = 1
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class BlockLabeller:
    """A bidirectional LSTM with one output per block, in numpy."""

    def __init__(self, hidden: int = 16, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.hidden = hidden

        def weights(rows, columns):
            return (rng.standard_normal((rows, columns)) / np.sqrt(rows)).astype(np.float32)

        self.w = {f"{kind}{way}": weights(rows, 4 * hidden)
                  for way in "fb" for kind, rows in (("x", _INPUTS), ("h", hidden))}
        self.w["out"] = weights(2 * hidden + 1, 1)

    def _read(self, x: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """Hidden states of one direction; ``x`` is (steps, pages, inputs)."""
        n, wh = self.hidden, self.w["h" + way]
        given = x @ self.w["x" + way]
        h = c = np.zeros((x.shape[1], n), np.float32)
        states, kept = np.empty((len(x), x.shape[1], n), np.float32), []
        for t in range(len(x)):
            gates = given[t] + h @ wh
            opened = _sigmoid(gates[:, : 3 * n])
            i, f, o, g = opened[:, :n], opened[:, n: 2 * n], opened[:, 2 * n:], np.tanh(gates[:, 3 * n:])
            before, last = c, h
            c = f * c + i * g
            h = o * np.tanh(c)
            states[t] = h
            kept.append((i, f, o, g, before, c, last))
        return states, kept

    def _forward(self, x: np.ndarray, flip: np.ndarray):
        """``flip`` reverses each page in place, leaving its padding at the end."""
        ahead, kept_f = self._read(x, "f")
        back = np.take_along_axis(x, flip[:, :, None], 0)
        behind, kept_b = self._read(back, "b")
        both = np.concatenate([ahead, np.take_along_axis(behind, flip[:, :, None], 0),
                               np.ones((*x.shape[:2], 1), np.float32)], 2)
        return _sigmoid((both @ self.w["out"])[:, :, 0]), both, back, kept_f, kept_b

    def _backward(self, x: np.ndarray, kept: list, down: np.ndarray, way: str) -> dict:
        """Gradients of one direction from those of its hidden states."""
        wh, dh, dc = self.w["h" + way], 0.0, 0.0
        gates, grad_h = np.empty((*x.shape[:2], 4 * self.hidden), np.float32), 0.0
        for t in range(len(x) - 1, -1, -1):
            i, f, o, g, before, c, last = kept[t]
            dh, tc = down[t] + dh, np.tanh(c)
            dc = dc + dh * o * (1 - tc**2)
            gates[t] = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f),
                                       dh * tc * o * (1 - o), dc * i * (1 - g**2)], 1)
            grad_h = grad_h + last.T @ gates[t]
            dh, dc = gates[t] @ wh.T, dc * f
        return {"x" + way: np.tensordot(x, gates, ([0, 1], [0, 1])), "h" + way: grad_h}

    @staticmethod
    def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sizes = np.array([len(p) for p in pages])
        step = np.arange(sizes.max())[:, None]
        x = np.zeros((len(step), len(pages), _INPUTS), np.float32)
        for n, page in enumerate(pages):
            x[: len(page), n] = page
        return x, np.where(step < sizes, sizes - 1 - step, step), step < sizes

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], epochs: int = 12,
            batch: int = 80, rate: float = 0.015) -> BlockLabeller:
        """Adam steps on the log loss of all blocks."""
        mean = {k: np.zeros_like(w) for k, w in self.w.items()}
        square = {k: np.zeros_like(w) for k, w in self.w.items()}
        order, step = np.random.default_rng(1), 0
        sizes = np.array([len(page) for page in pages])
        for epoch in range(epochs):
            # Pages of like length share a batch, in other company each time.
            rank = np.argsort(sizes * order.uniform(0.8, 1.2, len(pages)))
            batches = np.array_split(rank, -(-len(pages) // batch))
            for at in (batches[i] for i in order.permutation(len(batches))):
                x, flip, real = self._padded([pages[i] for i in at])
                want = np.zeros(real.shape, np.float32)
                for n, i in enumerate(at):
                    want[: len(labels[i]), n] = labels[i]
                found, both, back, kept_f, kept_b = self._forward(x, flip)
                error = ((found - want) * real / real.sum())[:, :, None].astype(np.float32)
                down = error @ self.w["out"].T
                behind = np.take_along_axis(down[:, :, self.hidden: -1], flip[:, :, None], 0)
                grads = {"out": np.tensordot(both, error, ([0, 1], [0, 1]))}
                grads |= self._backward(x, kept_f, down[:, :, : self.hidden], "f")
                grads |= self._backward(back, kept_b, behind, "b")
                step += 1
                for k, g in grads.items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.01 * (g**2 - square[k])
                    self.w[k] -= rate * (1 - epoch / epochs) * (mean[k] / (1 - 0.9**step)) / (
                        np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
        return self

    def predict(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Chance of each block to be main text. Pages of like length are read together."""
        out: list[np.ndarray] = [np.empty(0, np.float32)] * len(pages)
        order = [i for i in np.argsort([len(p) for p in pages], kind="stable").tolist() if len(pages[i])]
        while order:
            n = max(1, _BATCH_STEPS // len(pages[order[-1]]))
            group, order = order[-n:], order[:-n]
            x, flip, _ = self._padded([pages[i] for i in group])
            found = self._forward(x, flip)[0]
            for n, i in enumerate(group):
                out[i] = found[: len(pages[i]), n]
        return out


@lru_cache(maxsize=1)
def trained_labeller(pages: int = 2400, seed: int = 0) -> BlockLabeller:
    """A labeller trained on ``pages`` invented pages; the same one for the same arguments."""
    rng = np.random.default_rng(seed)
    vectors, labels = [], []
    while len(vectors) < pages:
        page, main = sample_page(rng)
        blocks = page_blocks(page)
        if blocks and len(blocks) == len(main):
            vectors.append(block_vectors(blocks))
            labels.append(np.array(main, np.float32))
    return BlockLabeller(seed=seed).fit(vectors, labels)


def main_texts(pages: DataFrame, labeller: BlockLabeller | None = None) -> DataFrame:
    """``(page_id, url, text)``: the main text of every page, from its whole ``html``.

    Blocks that the labeller takes for main text are joined by single spaces in
    page order. NULL or empty html, and a page without such a block, give an
    empty text. Rows may repeat or lack an id. Other columns are ignored.
    """
    labeller = labeller or trained_labeller()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at: at + 500]
                blocks = [page_blocks(page) for page in part["html"]]
                chances = labeller.predict([block_vectors(b) for b in blocks])
                yield part[["page_id", "url"]].assign(text=[
                    " ".join(b.text for b, p in zip(own, chance) if p > 0.5)
                    for own, chance in zip(blocks, chances)])

    return pages.select("page_id", "url", "html").mapInPandas(
        run, "page_id long, url string, text string")


def page_texts(spark, folder: str) -> DataFrame:
    """Main text, and its length, of every page in ``folder``'s ``pages`` table."""
    return main_texts(spark.read.parquet(f"{folder}/pages.parquet")).withColumn(
        "n_chars", F.length("text").cast("long"))
