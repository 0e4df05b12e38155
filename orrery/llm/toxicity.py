"""Toxic passages: maximum-scoring segments of word log-odds.

Words are weighed by the odds that a labelled text with them is toxic:
log-odds under a Dirichlet prior, less a margin for chance.
A word's first letters are weighed in the same way and count where they speak
more clearly, so that a new ending of a known insult is found as well. A
linear scan then finds every maximal passage whose weights add up to more than chance would give; how high
clean texts score by chance is an exponential tail fitted to them.

Null and empty texts hold no passage and get the lowest score. Without toxic
or without clean labelled rows nothing can be learned, and every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from orrery.llm.totals import summed
from orrery.llm.words import blocks, words
from orrery.session import materialize

HEAD = 4  # letters of a word's beginning
PRIOR = 1.0  # texts that the prior counts for
CERTAINTY = 1.2  # standard errors that are taken off a word's log-odds
DRIFT = 0.05  # cost of an ordinary word within a passage
LEAST = 1.0  # lower passages are ignored


@dataclass
class Lexicon:
    """Hashes of words (or beginnings) in order, with the labelled texts that hold each."""

    hashes: np.ndarray
    toxic: np.ndarray = field(default_factory=lambda: np.zeros(0))
    all: np.ndarray = field(default_factory=lambda: np.zeros(0))
    cached: np.ndarray | None = None

    def __post_init__(self) -> None:
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.hashes >> np.uint64(44)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``hashes`` of the known ones, and their places in the lexicon."""
        at = np.flatnonzero(self.maybe[hashes >> np.uint64(44)])
        place = np.minimum(np.searchsorted(self.hashes, hashes[at]), max(len(self.hashes) - 1, 0))
        known = self.hashes[place] == hashes[at] if len(self.hashes) else np.zeros(len(at), bool)
        return at[known], place[known]

    def odds(self, base: float) -> np.ndarray:
        if self.cached is None:
            self.cached = log_odds(self.all, self.toxic, base)
        return self.cached


def log_odds(texts: np.ndarray, toxic: np.ndarray, base: float) -> np.ndarray:
    """Lower bounds of the log-odds that a text with the word is toxic: above 0 if most such texts surely are.

    Words of a much-copied toxic text are frequent in toxic texts, too, but not absent from clean ones.
    """
    toxic = np.clip(toxic, 0, np.maximum(texts, 0)) + PRIOR * base
    clean = np.maximum(texts - toxic, 0) + PRIOR
    return np.log(toxic / clean) - CERTAINTY * np.sqrt(1 / toxic + 1 / clean)


@dataclass
class ToxicityModel:
    words: Lexicon
    heads: Lexicon
    base: float  # share of toxic texts
    decay: float = 1.0  # passages of clean texts: scores fall off as exp(-decay * score)
    rate: float = 1e-4  # and so many a word exceed LEAST
    slope: float = 1.0
    intercept: float = -2.0

    def weights(self, hashes: np.ndarray, heads: np.ndarray, own: np.ndarray | None = None) -> np.ndarray:
        """Log-odds of each word; ``own``: the label of its text, which is then left out of the counts."""
        out = np.full(len(hashes), -DRIFT)
        for lexicon, found in ((self.heads, heads), (self.words, hashes)):
            at, place = lexicon.find(found)
            odds = lexicon.odds(self.base)[place] if own is None else log_odds(
                lexicon.all[place] - 1, lexicon.toxic[place] - own[at], self.base)
            out[at] = np.maximum(out[at], odds)
        return out

    def passages(self, texts: list[str], labels: np.ndarray | None = None) -> Iterator[tuple[int, list]]:
        """(number of words, passages) of each text; a passage is (first word, end, score)."""
        found = words(texts, HEAD)
        own = None if labels is None else np.repeat(labels, np.diff(found.offsets))
        weights = self.weights(found.hashes, found.heads, own)
        sums = np.concatenate([[0.0], np.cumsum(weights)])
        up = weights > 0
        edges = np.flatnonzero(np.diff(up, prepend=False, append=False))
        begins, ends = edges[::2], edges[1::2]
        # a run of positive weights must not reach from one text into the next
        cuts = np.setdiff1d(found.offsets[1:-1], np.concatenate([begins, ends]))
        cuts = cuts[up[np.minimum(cuts, len(up) - 1)] & (cuts < len(up))] if len(up) else cuts[:0]
        begins, ends = np.sort(np.concatenate([begins, cuts])), np.sort(np.concatenate([ends, cuts]))
        of = np.searchsorted(begins, found.offsets)
        for i in range(len(texts)):
            first = found.offsets[i]
            runs = [(b - first, e - first, sums[b], sums[e])
                    for b, e in zip(begins[of[i]:of[i + 1]].tolist(), ends[of[i]:of[i + 1]].tolist(), strict=True)]
            yield int(found.offsets[i + 1] - first), maximal_segments(runs) if runs else []

    def evidence(self, length: int, scores: list[float]) -> float:
        """How far the passages exceed what a clean text of this length shows by chance."""
        chance = np.log(max(length * self.rate, 1e-3))
        return float(sum(max(0.0, self.decay * (s - LEAST) - chance) for s in scores))

    def probability(self, evidence: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * evidence + self.intercept, -30, 30))))


def maximal_segments(runs: list[tuple]) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments of a sequence, in one pass over its runs of positive weights.

    A run is (begin, end, running sum before it, running sum after it). Each
    new run joins earlier candidates while that raises their total: it looks
    for the last candidate that starts lower, and merges with it if that one
    also ends lower.
    """
    kept: list[tuple] = []
    for run in runs:
        while True:
            j = len(kept) - 1
            while j >= 0 and kept[j][2] >= run[2]:
                j = kept[j][4]
            if j < 0 or kept[j][3] >= run[3]:
                kept.append((*run[:4], j))
                break
            run = (kept[j][0], run[1], kept[j][2], run[3])
            del kept[j:]
    return [(b, e, after - before) for b, e, before, after, _ in kept if after - before >= LEAST]


def fit(labelled: DataFrame, text: str = "text", toxic: str = "toxic") -> ToxicityModel:
    """Learn from rows with a text and a 0/1 label; others are ignored."""
    rows = labelled.select(F.col(text).alias("text"), F.col(toxic).cast("double").alias("toxic")).where(
        F.col("text").isNotNull() & F.col("toxic").isin(0, 1))
    total, toxic_total = rows.agg(F.count("*"), F.sum("toxic")).first()
    if not toxic_total or toxic_total == total:
        return ToxicityModel(Lexicon(np.zeros(0, np.uint64)), Lexicon(np.zeros(0, np.uint64)), 0.5, intercept=-30.0)

    lexicons = _vocabulary(rows.where("toxic = 1"))
    model = ToxicityModel(*lexicons, base=toxic_total / total)
    _count(model, rows, model.words)
    _count(model, rows, model.heads)
    _calibrate(model, rows)
    return model


def _vocabulary(toxic: DataFrame, support: int = 2) -> tuple[Lexicon, Lexicon]:
    """Words and beginnings that at least ``support`` toxic texts hold; no others can speak for toxicity."""
    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, block in blocks(batch["text"].to_pylist()):
                found = words(block, HEAD)
                owner = np.repeat(np.arange(len(block)), np.diff(found.offsets))
                for kind, hashes in ((0, found.hashes), (1, found.heads)):
                    _, at = np.unique(hashes ^ (owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
                    yield pa.RecordBatch.from_pydict({
                        "kind": pa.array(np.full(len(at), kind, np.int32)), "hash": pa.array(hashes[at].view(np.int64))})

    held = toxic.select("text").mapInArrow(distinct, "kind int, hash bigint")
    known = held.groupBy("kind", "hash").count().where(F.col("count") >= support).select("kind", "hash").toArrow()
    kind, hashes = known["kind"].to_numpy(), known["hash"].to_numpy().view(np.uint64)
    return Lexicon(np.sort(hashes[kind == 0])), Lexicon(np.sort(hashes[kind == 1]))


def _count(model: ToxicityModel, rows: DataFrame, lexicon: Lexicon) -> None:
    """Count the texts that hold each entry of ``lexicon``.

    A beginning doesn't count where it belongs to a word that speaks for
    toxicity by itself: "loser" says nothing about other words in "lose".
    """
    n, heads = len(lexicon.hashes), lexicon is model.heads
    shared = rows.sparkSession.sparkContext.broadcast((model.words, model.heads, model.base))

    def count(batch: pa.RecordBatch) -> np.ndarray:
        out = np.zeros(2 * n)
        known_words, known_heads, base = shared.value
        labels = batch["toxic"].to_numpy()
        for start, block in blocks(batch["text"].to_pylist()):
            found = words(block, HEAD)
            owner = np.repeat(np.arange(len(block)), np.diff(found.offsets))
            at, place = (known_heads if heads else known_words).find(found.heads if heads else found.hashes)
            if heads:
                own, entry = known_words.find(found.hashes)
                rest = np.ones(len(owner), bool)
                rest[own[known_words.odds(base)[entry] > 0]] = False
                at, place = at[rest[at]], place[rest[at]]
            pairs = np.unique(owner[at] * n + place)
            np.add.at(out, pairs % n, 1)
            np.add.at(out, n + pairs % n, labels[start + pairs // n])
        return out

    if n:
        lexicon.all, lexicon.toxic = np.split(summed(rows, count, 2 * n), 2)


def _calibrate(model: ToxicityModel, rows: DataFrame) -> None:
    """Fit the tail of clean passages, then the probability that evidence stands for.

    Each labelled text is scored as if it had not been counted.
    """
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["toxic"].to_numpy()
            for start, block in blocks(batch["text"].to_pylist()):
                mine = labels[start: start + len(block)]
                found = list(shared.value.passages(block, mine))
                yield pa.RecordBatch.from_pydict({
                    "toxic": pa.array(mine), "length": pa.array([float(n) for n, _ in found]),
                    "scores": pa.array([[s for *_, s in p] for _, p in found], pa.list_(pa.float64()))})

    scanned = materialize(rows.mapInArrow(scan, "toxic double, length double, scores array<double>"), "passages")
    excess = F.aggregate("scores", F.lit(0.0), lambda a, s: a + s - LEAST)
    length, passages, above = scanned.where("toxic = 0").agg(F.sum("length"), F.sum(F.size("scores")), F.sum(excess)).first()
    model.decay = float(np.clip((passages + 1) / (above + 1), 0.2, 2.0))
    model.rate = (passages + 1) / (length + 1)
    chance = F.log(F.greatest(F.col("length") * model.rate, F.lit(1e-3)))
    evidence = F.aggregate("scores", F.lit(0.0), lambda a, s: a + F.greatest(F.lit(0.0), (s - LEAST) * model.decay - chance))
    table = scanned.groupBy("toxic", F.least(F.round(evidence * 4), F.lit(400.0)).alias("level")).count().toPandas()
    model.slope, model.intercept = logistic(table["level"].to_numpy() / 4, table["toxic"].to_numpy(), table["count"].to_numpy(float))


def logistic(x: np.ndarray, y: np.ndarray, times: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and intercept of a logistic curve through counted 0/1 outcomes, with a weak prior for slope 1."""
    design, start = np.column_stack([x, np.ones(len(x))]), np.array([1.0, -2.0])

    def loss(beta: np.ndarray) -> float:
        z = design @ beta
        return float((times * (np.logaddexp(0, z) - y * z)).sum() + 0.05 * ((beta - start) ** 2).sum())

    beta = start
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        gradient = design.T @ (times * (p - y)) + 0.1 * (beta - start)
        curvature = (design * (times * p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2)
        step = np.linalg.solve(curvature, gradient)
        while loss(beta - step) > loss(beta) and np.abs(step).max() > 1e-6:
            step = step / 2
        beta = beta - step
    return float(max(beta[0], 0.05)), float(beta[1])


def toxicity(model: ToxicityModel, text: Column | str, spark) -> Column:
    """The probability that a text is toxic, from 0 to 1."""
    shared = spark.sparkContext.broadcast(model)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        out = []
        for _, block in blocks(texts.to_pylist()):
            m = shared.value
            out += [m.probability(m.evidence(n, [s for *_, s in found])) for n, found in m.passages(block)]
        return pa.array(out, pa.float64())

    return score(text)


def toxic_passages(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per significant passage: the document's id, first word, end (word numbers) and score."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("array<struct<first_word:bigint,end_word:bigint,score:double>>")
    def find(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("first_word", pa.int64()), ("end_word", pa.int64()), ("score", pa.float64())]))
        out = []
        for _, block in blocks(texts.to_pylist()):
            m = shared.value
            out += [[dict(first_word=b, end_word=e, score=s) for b, e, s in found if m.evidence(n, [s]) > 0]
                    for n, found in m.passages(block)]
        return pa.array(out, kind)

    rows = docs.select(F.col(id_col).alias("id"), F.explode(find(F.col(text_col))).alias("p"))
    return rows.select(F.col("id").alias(id_col), "p.first_word", "p.end_word", "p.score")
