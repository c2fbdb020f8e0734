"""Banded edit distance between two word sequences."""

from __future__ import annotations

import numpy as np

_WIDEST = 4096


def _padded(x: np.ndarray, filler: int) -> np.ndarray:
    return np.concatenate([x.astype(np.int64), np.full(_WIDEST, filler, np.int64)])


def edits_within(a: np.ndarray, b: np.ndarray, limit: int) -> int | None:
    """Fewest inserted, deleted or replaced items that turn ``a`` into ``b``; None if over ``limit``.

    Keeps the furthest position reached on each diagonal for 0, 1, 2, ... edits,
    so only a band as wide as the edits found so far is ever visited.
    """
    n, m = len(a), len(b)
    if abs(n - m) > limit:
        return None
    # Fillers beyond either end never match, so a run of matches stops there.
    pa, pb = _padded(a >> np.uint64(1), -1), _padded(b >> np.uint64(1), -2)

    def slide(row: np.ndarray, diagonal: np.ndarray) -> np.ndarray:
        active, width = np.flatnonzero((row >= 0) & (row + diagonal >= 0)), 16
        while active.size:
            step = np.arange(width)
            at = row[active][:, None]
            same = pa[at + step] == pb[at + diagonal[active][:, None] + step]
            run = np.where(same.all(1), width, same.argmin(1))
            row[active] += run
            active, width = active[run == width], min(width * 4, _WIDEST)
        return row

    reach = slide(np.zeros(1, np.int64), np.zeros(1, np.int64))
    for edits in range(limit + 1):
        if edits:
            diagonal = np.arange(-edits, edits + 1)
            before = np.full(2 * edits + 3, -1, np.int64)
            before[2:-2] = reach
            row = np.maximum(np.maximum(before[:-2], before[1:-1] + 1), before[2:] + 1)
            row = np.minimum(row, np.minimum(n, m - diagonal))
            reach = slide(row, diagonal)
        if abs(m - n) <= edits and reach[m - n + edits] >= n:
            return edits
    return None
