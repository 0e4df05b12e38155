"""Document sketches: every five-word shingle whose hash lies below a fixed fraction.

The fraction is the same for all texts, so a sketch grows with its text and
the sketches of a short and a very long document still tell how much of the
one the other holds. The sketch of several documents is the union of theirs.

Null and empty texts, and many texts of a few words, have an empty sketch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from orrery.llm.words import blocks, shingles, words

FRACTION = 1 / 8
SHINGLE = 5


def sketch_texts(texts: list[str | None], fraction: float = FRACTION, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """The kept hashes of all texts, ascending and distinct within each, and the texts' offsets."""
    bound = np.uint64(int(fraction * 2**63))
    kept, counts = [np.zeros(0, np.uint64)], []
    for _, block in blocks(texts):
        hashes, offsets = shingles(words(block), size)
        hashes = hashes >> np.uint64(1)  # fits a signed number
        at = np.flatnonzero(hashes < bound)
        owner = np.searchsorted(offsets, at, side="right") - 1
        order = np.lexsort((hashes[at], owner))
        hashes, owner = hashes[at][order], owner[order]
        new = np.ones(len(at), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
        kept.append(hashes[new])
        counts.append(np.bincount(owner[new], minlength=len(block)))
    return np.concatenate(kept), np.concatenate([[0], *counts]).cumsum()


def sketch(text: Column, fraction: float = FRACTION, size: int = SHINGLE) -> Column:
    """The sketch of a text, as an ascending array of hashes."""
    @arrow_udf("array<bigint>")
    def make(texts: pa.Array) -> pa.Array:
        hashes, offsets = sketch_texts(texts.to_pylist(), fraction, size)
        return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(hashes.view(np.int64)))

    return make(text)


def merged(a: Column, b: Column) -> Column:
    """The sketch of two documents taken as one."""
    return F.array_sort(F.array_union(a, b))


def containment(a: Column, b: Column) -> Column:
    """The share of the smaller document that the larger one holds, estimated; 0 if a sketch is empty."""
    smaller = F.least(F.size(a), F.size(b))
    return F.when(smaller > 0, F.size(F.array_intersect(a, b)) / smaller).otherwise(F.lit(0.0))


def fingerprint(text: Column, sketched: Column) -> Column:
    """A sketch as text, led by a hash of the whole text, which also tells very short texts apart."""
    return F.concat(F.hex(F.xxhash64(text)), F.lit(":"), F.array_join(F.transform(sketched, F.hex), ","))


def likeness(text_a: Column, sketch_a: Column, text_b: Column, sketch_b: Column) -> Column:
    """Containment, where equal texts are alike even if their sketches are empty."""
    return F.when(F.xxhash64(text_a) == F.xxhash64(text_b), F.lit(1.0)).otherwise(containment(sketch_a, sketch_b))
