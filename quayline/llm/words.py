"""Words of whole texts, and hashes of words and word k-mers, as numpy arrays.

A word is a run of ASCII letters, ASCII digits and characters beyond ASCII.
"""

from __future__ import annotations

import numpy as np

_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 2**64)
_IN_WORD = np.array([chr(b).isalnum() or b > 127 for b in range(256)])
_KEPT_POWERS = 1_000_000


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash's base and of its inverse, modulo 2**64."""
    steps = np.full((2, n), [[_ODD], [_INVERSE]], np.uint64)
    steps[:, :1] = 1
    return tuple(np.multiply.accumulate(steps, axis=1))


_kept = _powers(1 << 16)


def encoded(text: str | None, lower: bool = True) -> bytes:
    """The text in UTF-8, in lower case unless told otherwise; empty for NULL.

    Case changes no word's boundaries in the order of words.
    """
    text = text or ""
    return (text.lower() if lower else text).encode("utf-8", "surrogatepass")


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte, and byte after the last, of every word."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _IN_WORD[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of a text's lower-cased words, in order; empty for NULL."""
    data = np.frombuffer(encoded(text), np.uint8)
    return span_hashes(data, *word_spans(data))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes of every span.

    Each is a polynomial in the span's bytes, read off one running sum.
    """
    global _kept
    if not len(starts):
        return np.empty(0, np.uint64)
    powers, inverse = _kept
    if len(data) > len(powers):
        powers, inverse = _powers(len(data))
        if len(data) <= _KEPT_POWERS:
            _kept = powers, inverse
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * powers[: len(data)], out=total[1:])
    return mixed((total[ends] - total[starts]) * inverse[starts])


def kmer_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Hash of every run of ``k`` words; a shorter text is one run of all its words."""
    k = min(k, len(words))
    if not k:
        return words[:0]
    out = words[: len(words) - k + 1].copy()
    for i in range(1, k):
        out = out * np.uint64(_ODD) + words[i: len(words) - k + 1 + i]
    return mixed(out)
