"""Language identification: multinomial naive Bayes over hashed character trigrams.

Training counts trigrams per language over all given rows; the matrix of log
probabilities is small and fixed in size, and is broadcast. A text's score is
the share of its language when each trigram's evidence is averaged, so that
it says how clearly the text as a whole speaks for one language, at any length.
A text is ``known`` if its trigrams are about as likely as those of the
language's own texts; one in a language that was not learned falls far below.
A language with few texts is hard to tell from others, and rejects little.

Texts that are null or hold no letter get the language ``und`` and score 0,
as does every text when nothing could be learned. They are not known.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from orrery.llm.totals import summed
from orrery.llm.words import blocks, code_points, mix

BITS = 15
UNDETERMINED = "und"
SHARPNESS = 8.0
STRANGE = 3.2  # a trigram's mean log probability may lie so far below that of the language's own texts
FEW = 5  # ordinary trigrams that are added to each text, so that a rare word alone is not strange


@dataclass
class LanguageModel:
    languages: list[str]
    log_probabilities: np.ndarray  # a row per trigram hash, a column per language
    log_priors: np.ndarray

    def __post_init__(self) -> None:
        """The mean log probability of a trigram in each language's own texts."""
        self.usual = np.array([np.exp(x) @ x for x in self.log_probabilities.T.astype(np.float64)])


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Per code point, the lower-case letter, or 0 for anything else."""
    out = np.zeros(0x110000, np.uint32)
    for p in range(0x110000):
        char = chr(p)
        if char.isalpha():
            small = char.lower()
            out[p] = ord(small) if len(small) == 1 else p
    return out


def trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all trigrams with a letter in the middle, and the texts' offsets.

    Letters are lower-cased; anything else counts as one kind of gap.
    """
    chars = _letters()[code_points("\n" + "\n".join(texts) + "\n")].astype(np.uint64)
    grams = mix((chars[:-2] << np.uint64(42)) | (chars[1:-1] << np.uint64(21)) | chars[2:]) >> np.uint64(64 - BITS)
    ends = np.cumsum([0, *(len(t) + 1 for t in texts)])
    at = np.flatnonzero(chars[1:-1])
    return grams[at].astype(np.int64), np.searchsorted(at, ends)


def fit(rows: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn from every row with a text and a language."""
    known = rows.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    languages = sorted(r[0] for r in known.select("lang").distinct().collect())
    place, width = {x: i for i, x in enumerate(languages)}, 1 << BITS

    def count(batch: pa.RecordBatch) -> np.ndarray:
        out = np.zeros(len(languages) * width)
        of = np.array([place[x] for x in batch["lang"].to_pylist()], np.int64)
        for start, block in blocks(batch["text"].to_pylist()):
            grams, offsets = trigrams(block)
            row = np.repeat(of[start: start + len(block)] * width, np.diff(offsets))
            out += np.bincount(grams + row, minlength=len(out))
        return out

    if not languages:
        return LanguageModel([], np.zeros((width, 0), np.float32), np.zeros(0))
    counts = summed(known, count, len(languages) * width).reshape(len(languages), width)
    smooth = counts + 0.5
    totals = smooth.sum(axis=1, keepdims=True)
    priors = np.log((counts.sum(axis=1) + 1) / (counts.sum() + len(languages)))
    return LanguageModel(languages, np.log(smooth / totals).T.astype(np.float32).copy(), priors)


def predict(model: LanguageModel, texts: list[str]) -> Iterator[tuple[str, float, bool]]:
    """(language, score, whether the text fits that language) of each text."""
    grams, offsets = trigrams(texts)
    counts = np.diff(offsets)
    if not len(grams) or not model.languages:
        yield from [(UNDETERMINED, 0.0, False)] * len(texts)
        return
    # the sparse product of (text, trigram) counts with the matrix, summed text by text
    filled = counts > 0
    evidence = np.zeros((len(texts), len(model.languages)))
    for k in range(len(model.languages)):
        gathered = model.log_probabilities[:, k][grams].astype(np.float64)
        evidence[filled, k] = np.add.reduceat(gathered, offsets[:-1][filled])
    best = np.argmax(evidence + model.log_priors, axis=1)
    mean = SHARPNESS * evidence / np.maximum(counts, 1)[:, None]
    share = np.exp(mean - mean.max(axis=1, keepdims=True))
    share /= share.sum(axis=1, keepdims=True)
    lacking = (model.usual[best] * counts - evidence[np.arange(len(texts)), best]) / (counts + FEW)
    for i, k in enumerate(best.tolist()):
        yield (model.languages[k], float(share[i, k]), bool(lacking[i] < STRANGE)) if filled[i] else (UNDETERMINED, 0.0, False)


def language(model: LanguageModel, text: Column, spark) -> Column:
    """A struct of the predicted language (``lang``), its ``score`` from 0 to 1, and whether the text is ``known`` to fit it."""
    shared = spark.sparkContext.broadcast(model)

    @arrow_udf("struct<lang:string,score:double,known:boolean>")
    def identify(texts: pa.Array) -> pa.Array:
        found = [x for _, block in blocks(texts.to_pylist()) for x in predict(shared.value, block)]
        kinds = {"lang": pa.string(), "score": pa.float64(), "known": pa.bool_()}
        return pa.StructArray.from_arrays([pa.array([x[i] for x in found], t) for i, t in enumerate(kinds.values())], list(kinds))

    return identify(text)
