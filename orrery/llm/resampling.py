"""Drawing documents so that they resemble a target collection.

Words are hashed into buckets. A bucket's gain is the log of how much more
common it is in the target texts than in the corpus, and a document's weight is
the mean gain of its words. Adding Gumbel noise to the weights and taking the
highest sums draws documents without replacement, in proportion to the
exponential of their weights. The noise is a hash of the id, so a draw can be repeated.

A null or empty text has no words, weight 0 and is never drawn. A null id has
noise of its own and counts as the largest id in ties; rows that repeat an id
are separate documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from orrery.llm.ranking import key_parts, ranked
from orrery.session import materialize

BUCKETS = 10_000
PIECE_BYTES = 1 << 20
KNOWN_WORDS = 1 << 18
# digits, letters and all bytes of other characters make words; capital letters A-Z become small
WORD_BYTES = bytes(b + 32 if chr(b) in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
LARGEST = (1 << 63) - 1


class _Buckets(dict):
    """Buckets of words; a bounded number of them is remembered."""

    def __missing__(self, word: bytes) -> int:
        bucket = crc32(word) % BUCKETS
        if len(self) < KNOWN_WORDS:
            self[word] = bucket
        return bucket


def word_buckets(text: str | None, known: dict) -> Iterator[np.ndarray]:
    """The buckets of a text's words in order, piece by piece."""
    letters = (text or "").encode().translate(WORD_BYTES)
    start = 0
    while start < len(letters):
        end = letters.find(b" ", start + PIECE_BYTES)
        end = len(letters) if end < 0 else end
        words = letters[start:end].split()
        yield np.fromiter(map(known.__getitem__, words), np.int64, len(words))
        start = end


def bucket_counts(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many words of all texts fall into each bucket."""
    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, known = np.zeros(BUCKETS, np.int64), _Buckets()
        for batch in batches:
            for text in batch.column(0):
                for found in word_buckets(text.as_py(), known):
                    counts += np.bincount(found, minlength=BUCKETS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(used), "words": pa.array(counts[used])})

    found = docs.select(text_col).mapInArrow(per_task, "bucket bigint, words bigint")
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, words in found.groupBy("bucket").agg(F.sum("words")).collect():  # at most one row a bucket
        counts[bucket] = words
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the log of its share of the target over that of the corpus, rounded down."""
    all_corpus, all_target = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def document_weight(text: Column, gains: np.ndarray) -> Column:
    """A text's number of words and the mean gain of their buckets, rounded down."""
    @arrow_udf("struct<n_features:bigint,weight:bigint>")
    def weigh(texts: pa.Array) -> pa.Array:
        known, counts, weights = _Buckets(), [], []
        for text in texts:
            n = total = 0
            for found in word_buckets(text.as_py(), known):
                n, total = n + len(found), total + int(gains[found].sum())
            counts.append(n)
            weights.append(total // n if n else 0)
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(weights, pa.int64())], ["n_features", "weight"])

    return weigh(text)


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise times 1000, rounded down, from a hash of the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    part = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((part + 0.5) / 4294967296.0))).cast("long")


def resampled(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024,
              id_col: str = "doc_id", text_col: str = "text", target_col: str = "text") -> DataFrame:
    """Every document's ``n_features``, ``weight`` and ``score``, and its ``rank`` if it is drawn.

    ``percent`` of the documents with at least ``least_words`` words are drawn,
    those of the highest scores, ties by the smaller id.
    """
    gains = bucket_gains(bucket_counts(docs, text_col), bucket_counts(target, target_col))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), document_weight(F.col(text_col), gains).alias("w"))
    rows = rows.select("doc_id", "w.*", (F.col("w.weight") + noise(F.col("doc_id"), seed)).alias("score"))
    scored = materialize(rows, "weights")
    able = scored.where(F.col("n_features") >= least_words)
    place = F.coalesce("doc_id", F.lit(LARGEST))
    count, top, least = able.agg(F.count(F.lit(1)), F.max("score"), F.min(place)).first()
    order = ranked(able, [F.lit(top or 0) - F.col("score"), *key_parts(place, least or 0)])
    drawn = order.withColumn("rank", F.when(F.col("rank") <= count * percent // 100, F.col("rank")))
    return drawn.unionByName(scored.where(F.col("n_features") < least_words).withColumn("rank", F.lit(None).cast("long")))
