"""Text quality by co-training two classifiers on different views of a document.

One sees the words and signs of the text, the other its metadata: source, language,
length and layout (line length, capitals, symbols, repetition). Both are naive
Bayes models of hashed features. After learning from labelled documents, each
labels the others for its partner wherever it is confident, for a few rounds.
A part of the labelled documents is kept from learning. It calibrates each
view's score and tells how much the log-odds of each view count together, so a
weak view doesn't spoil the other.

Null texts count as empty; texts without words are judged by metadata alone.
Without labels of both kinds, every score is 0.5.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from orrery.llm.totals import summed
from orrery.llm.toxicity import logistic
from orrery.llm.words import blocks, code_points, words

WORD_BITS, PAGE_BITS = 18, 12
ROUNDS = 2
CONFIDENT = 0.95
PRIORS = 30.0, 5.0  # texts that a feature's prior counts for, by view
SIGNS = re.compile(r"[^\w\s.,;:!?'\"()-]+")  # signs that aren't usual between words tell as much as words
BINS = 80
JUDGED = 5  # one labelled text of so many only tells what the views are worth


@dataclass
class QualityModel:
    odds: list[np.ndarray]  # log-odds of good quality, by feature of each view
    base: float
    curves: list[tuple[float, float]]
    shares: np.ndarray | None = None  # what each view's log-odds count for together, and a constant

    def evidence(self, view: int, features: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
        """The features' log-odds added up, less for texts of many features, which aren't independent."""
        n = np.bincount(owner, minlength=texts)
        return np.bincount(owner, weights=self.odds[view][features], minlength=texts) / np.sqrt(np.maximum(n, 1))

    def log_odds(self, view: int, features: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
        slope, intercept = self.curves[view]
        return slope * self.evidence(view, features, owner, texts) + intercept


def views(texts: list[str], sources: list, languages: list) -> list[tuple[np.ndarray, np.ndarray]]:
    """The distinct features of each text, and the text that each belongs to, for both views."""
    found = words(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(found.offsets))
    signs = [(i << WORD_BITS) | (crc32(run.encode()) >> (32 - WORD_BITS)) for i, t in enumerate(texts) for run in set(SIGNS.findall(t))]
    seen = np.unique((owner << WORD_BITS) | (found.hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64))
    size = (1 << WORD_BITS) - 1
    tokens, types = np.diff(found.offsets), np.bincount(seen >> WORD_BITS, minlength=len(texts))
    lengths = np.array([len(t) for t in texts])
    capitals = np.concatenate([[0], np.cumsum(_capitals()[code_points("".join(texts))])])[np.concatenate([[0], np.cumsum(lengths)])]
    lines = np.array([t.count("\n") + 1 for t in texts])
    layout = {
        "source": sources,
        "language": languages,
        "length": np.log2(lengths + 1).astype(int).tolist(),
        "line": np.log2(lengths / lines + 1).astype(int).tolist(),
        "capitals": np.rint(8 * np.diff(capitals) / np.maximum(lengths, 1)).astype(int).tolist(),
        "word": np.rint(lengths / np.maximum(tokens, 1)).clip(0, 30).astype(int).tolist(),
        "repeats": np.rint(10 * types / np.maximum(tokens, 1)).astype(int).tolist(),
    }
    pages = [[crc32(f"{name}={value}".encode()) >> (32 - PAGE_BITS) for value in values] for name, values in layout.items()]
    seen = np.unique(np.concatenate([seen, np.array(signs, np.int64)]))
    return [(seen & size, seen >> WORD_BITS), (np.array(pages).ravel(), np.tile(np.arange(len(texts)), len(layout)))]


@lru_cache(maxsize=1)
def _capitals() -> np.ndarray:
    return np.array([chr(p).isupper() for p in range(0x110000)])


def fit(labelled: DataFrame, docs: DataFrame, rounds: int = ROUNDS) -> QualityModel:
    """Learn from ``labelled`` texts (text, source, lang, and label: 1 good, 0 bad), then from all of ``docs``.

    Labelled texts that are among ``docs`` count once more, like any other.
    """
    columns = ["text", F.col("source").cast("string"), F.col("lang").cast("string")]
    labelled = labelled.select(*columns, F.col("label").cast("double")).where(F.col("label").isin(0, 1))
    part = F.pmod(F.xxhash64("text"), F.lit(JUDGED))
    judged, labelled = labelled.where(part == 0), labelled.where(part != 0)
    rows = labelled.union(docs.select(*columns, F.lit(None).cast("double")))
    total, good = labelled.agg(F.count("*"), F.sum("label")).first()
    sizes = [1 << WORD_BITS, 1 << PAGE_BITS]
    if not good or good == total:
        return QualityModel([np.zeros(n) for n in sizes], 0.5, [(1.0, 0.0)] * 2)
    model = None
    for _ in range(rounds + 1):
        known = labelled if model is None else rows
        shared = rows.sparkSession.sparkContext.broadcast(model)

        def count(batch: pa.RecordBatch, shared=shared) -> np.ndarray:
            """By view, label and feature, the number of texts; and by view and label, of all texts."""
            out = [np.zeros((2, n + 1)) for n in sizes]
            for seen, labels in _read(batch):
                guesses = [np.full(len(labels), np.nan)] * 2
                if shared.value:
                    odds = [shared.value.log_odds(v, *seen[v], len(labels)) for v in (0, 1)]
                    sure = np.log(CONFIDENT / (1 - CONFIDENT))
                    guesses = [np.where(np.abs(o) >= sure, o > 0, np.nan) for o in odds]
                for v in (0, 1):
                    taught = np.where(np.isnan(labels), guesses[1 - v], labels)
                    features, owner = seen[v]
                    for y in (0, 1):
                        out[v][y, :-1] += np.bincount(features[taught[owner] == y], minlength=sizes[v])
                        out[v][y, -1] += (taught == y).sum()
            return np.concatenate([x.ravel() for x in out])

        counts = np.split(summed(known, count, 2 * sum(sizes) + 4), [2 * sizes[0] + 2])
        model = QualityModel([_odds(*c) for c in zip(counts, PRIORS, strict=True)], good / total, [(1.0, 0.0)] * 2)
        model.curves, model.shares = _calibrated(model, judged)
    return model


def _odds(counts: np.ndarray, prior: float) -> np.ndarray:
    """Each feature's log-odds of good quality."""
    bad, fine = counts.reshape(2, -1)
    share = fine[-1] / (fine[-1] + bad[-1]) if fine[-1] and bad[-1] else 0.5
    return np.log((fine[:-1] + prior * share) / (bad[:-1] + prior * (1 - share))) - np.log(share / (1 - share))


def _read(batch: pa.RecordBatch):
    sources, languages = batch["source"].to_pylist(), batch["lang"].to_pylist()
    labels = batch["label"].to_numpy(zero_copy_only=False) if "label" in batch.schema.names else np.full(len(batch), np.nan)
    for start, block in blocks(batch["text"].to_pylist()):
        part = slice(start, start + len(block))
        yield views(block, sources[part], languages[part]), labels[part]


def _calibrated(model: QualityModel, judged: DataFrame) -> tuple[list[tuple[float, float]], np.ndarray]:
    """For each view, the logistic curve from evidence to quality, and the weights of both views together.

    They follow from counts of labelled texts by the evidence of both views. No view
    has learned these texts' labels, or the one that knows texts by heart would
    count for more than it is worth.
    """
    shared = judged.sparkSession.sparkContext.broadcast(model)

    def count(batch: pa.RecordBatch) -> np.ndarray:
        out = np.zeros((2, BINS + 1, BINS + 1))
        for seen, labels in _read(batch):
            levels = []
            for v in (0, 1):
                evidence = shared.value.evidence(v, *seen[v], len(labels))
                levels.append((np.rint(2 * evidence).clip(-BINS / 2, BINS / 2) + BINS / 2).astype(int))
            np.add.at(out, (labels.astype(int), *levels), 1)
        return out.ravel()

    counts = summed(judged, count, 2 * (BINS + 1) ** 2).reshape(2, BINS + 1, BINS + 1)
    level = (np.arange(BINS + 1) - BINS / 2) / 2
    label = np.repeat([0.0, 1.0], BINS + 1)
    curves = [logistic(np.tile(level, 2), label, counts.sum(axis=2 - v).ravel()) for v in (0, 1)]
    y, *at = np.nonzero(counts)
    known = np.column_stack([slope * level[i] + intercept for i, (slope, intercept) in zip(at, curves, strict=True)])
    return curves, view_shares(known, y, counts[y, at[0], at[1]])


def view_shares(known: np.ndarray, y: np.ndarray, times: np.ndarray, steps: int = 30) -> np.ndarray:
    """Weights of the views' log-odds, and a constant, that fit counted 0/1 outcomes best; with a weak prior for half of each."""
    design, start = np.column_stack([known, np.ones(len(known))]), np.array([0.5, 0.5, 0.0])
    beta = start
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        gradient = design.T @ (times * (p - y)) + beta - start
        step = np.linalg.solve((design * (times * p * (1 - p))[:, None]).T @ design + np.eye(3), gradient)
        beta = beta - step / max(1.0, np.abs(step).max())
    return np.array([*np.maximum(beta[:2], 0), beta[2]])


def quality(model: QualityModel, text: Column, source: Column, lang: Column, spark) -> Column:
    """A struct of the probability of good quality by all views (``score``), by text and by metadata."""
    shared = spark.sparkContext.broadcast(model)
    names = ["score", "text_score", "page_score"]

    @arrow_udf("struct<score:double,text_score:double,page_score:double>")
    def score(texts: pa.Array, sources: pa.Array, languages: pa.Array) -> pa.Array:
        batch, out = pa.RecordBatch.from_arrays([texts, sources, languages], ["text", "source", "lang"]), [np.zeros((3, 0))]
        prior = np.log(shared.value.base / (1 - shared.value.base))
        shares = np.array([0.5, 0.5, 0.0]) if shared.value.shares is None else shared.value.shares
        for seen, labels in _read(batch):
            a, b = (shared.value.log_odds(v, *seen[v], len(labels)) for v in (0, 1))
            a = np.where(np.bincount(seen[0][1], minlength=len(labels)) > 0, a, prior)
            out.append(1 / (1 + np.exp(-np.clip([np.stack([a, b, np.ones(len(a))], axis=1) @ shares, a, b], -30, 30))))
        return pa.StructArray.from_arrays([pa.array(x) for x in np.concatenate(out, axis=1)], names)

    return score(text, source.cast("string"), lang.cast("string"))
