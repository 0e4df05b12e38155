"""Words and word shingles of many texts at once, as numpy arrays of hashes.

A word is a maximal run of letters, digits and underscores (``\\w+``), without
regard to case. Texts are handled in blocks of bounded size, so memory does
not depend on how many rows an Arrow batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np

BLOCK_CHARS = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (the splitmix finalizer)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=1)
def letter_values() -> np.ndarray:
    """Per code point, 0 outside words, else a hash of its lower-case form."""
    points = np.arange(0x110000, dtype=np.uint64)
    lower, inside = points.copy(), np.zeros(len(points), bool)
    for p in range(0x110000):
        char = chr(p)
        if char.isalnum() or char == "_":
            inside[p] = True
            small = char.lower()
            if len(small) == 1:
                lower[p] = ord(small)
    return np.where(inside, mix(lower + np.uint64(1)) | np.uint64(1), np.uint64(0))


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 .. length of the hash base, and of its inverse."""
    def up(base: int) -> np.ndarray:
        out = np.full(length + 1, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return up(_BASE), up(_BASE_INVERSE)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def blocks(texts: Sequence[str | None], limit: int = BLOCK_CHARS) -> Iterator[tuple[int, list[str]]]:
    """(position of the first text, texts) in blocks of about ``limit`` characters; null is empty."""
    start, size, block = 0, 0, []
    for i, text in enumerate(texts):
        text = text or ""
        if block and size + len(text) > limit:
            yield start, block
            start, size, block = i, 0, []
        block.append(text)
        size += len(text) + 1
    if block:
        yield start, block


class Words(NamedTuple):
    """Word hashes of several texts in order; text i has those from offsets[i] to offsets[i + 1]."""

    hashes: np.ndarray
    offsets: np.ndarray
    heads: np.ndarray  # hashes of the words' first letters


def words(texts: Sequence[str], head: int = 0) -> Words:
    """Hash every word of ``texts``; with ``head``, also its first ``head`` letters."""
    values = letter_values()[code_points("\n".join(texts) + "\n")]
    size = max(BLOCK_CHARS, 1 << int(len(values)).bit_length())
    powers, inverse = _powers(size)
    edges = np.flatnonzero(np.diff(values != 0, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    sums = np.empty(len(values) + 1, np.uint64)
    sums[0] = 0
    np.cumsum(values * powers[: len(values)], out=sums[1:])
    first = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=first[1:])

    def hashed(stops: np.ndarray) -> np.ndarray:
        return mix((sums[stops] - sums[starts]) * inverse[starts])

    heads = hashed(np.minimum(ends, starts + head)) if head else np.zeros(0, np.uint64)
    return Words(hashed(ends), np.searchsorted(starts, first), heads)


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, in order, with the texts' offsets.

    A text of fewer words (but at least one) has one shingle of all of them.
    """
    hashes, offsets = found.hashes, found.offsets
    counts = np.diff(offsets)
    missing = np.where(counts > 0, np.maximum(size - counts, 0), 0)
    if missing.any():
        hashes = np.insert(hashes, np.repeat(offsets[1:], missing), np.uint64(0))
        counts = counts + missing
        offsets = np.concatenate([[0], np.cumsum(counts)])
    if not len(hashes):
        return hashes, np.zeros(len(counts) + 1, np.int64)
    out = np.zeros(len(hashes), np.uint64)
    for k in range(size):
        out[: len(out) - k] += hashes[k:]
        if k < size - 1:
            out *= np.uint64(_BASE)
    whole = np.ones(len(out), bool)
    for k in range(1, size):  # the last size - 1 words of a text start no shingle
        whole[offsets[1:][counts > 0] - k] = False
    totals = np.where(counts > 0, counts - size + 1, 0)
    return mix(out[whole]), np.concatenate([[0], np.cumsum(totals)])


def shingle_sets(texts: Sequence[str], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text in ascending order, how often each occurs, and offsets.

    Shingles are 40-bit hashes here, which leaves room for the text's number
    in one sort key.
    """
    hashes, offsets = shingles(words(texts), size)
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(offsets))
    keys = np.sort((owner << np.uint64(40)) | (hashes >> np.uint64(24)))
    new = np.flatnonzero(np.diff(keys, prepend=~keys[:1]) != 0) if len(keys) else np.zeros(0, np.int64)
    times = np.diff(new, append=len(keys))
    distinct = keys[new]
    bounds = np.searchsorted(distinct >> np.uint64(40), np.arange(len(texts) + 1, dtype=np.uint64))
    return distinct & np.uint64((1 << 40) - 1), times, bounds
