"""Words, sketches, near-duplicates, pieces and mixing against plain versions on small made-up rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from orrery.llm import mixing, near_texts, pieces, sketches
from orrery.llm.words import shingle_sets, words

ODD = [None, "", " ", "!!! ???", "one", "ONE", "a b c", "naïve Straße 東京 x_1", "x" * 5000, "same line\n" * 40]


def text(seed: int, length: int = 60) -> str:
    source = random.Random(seed)
    return " ".join("".join(source.choices("abcdefghij", k=source.randint(1, 7))) for _ in range(length))


def plain_shingles(value: str) -> set:
    found = re.findall(r"\w+", value.lower())
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def test_words_and_shingles_match_plain_ones():
    texts = [t or "" for t in ODD] + [text(i) for i in range(5)]
    found = words(texts)
    assert np.diff(found.offsets).tolist() == [len(re.findall(r"\w+", t)) for t in texts]
    _, _, bounds = shingle_sets(texts, 5)
    assert np.diff(bounds).tolist() == [len(plain_shingles(t)) for t in texts]


def test_sketches_estimate_containment(spark):
    long, part = text(1, 4000), " ".join(text(1, 4000).split()[:1000])
    row = spark.createDataFrame([(long, part, text(2, 900))], "a string, b string, c string")
    a, b, c = (sketches.sketch(F.col(x)) for x in "abc")
    sketched = row.select(a.alias("a"), b.alias("b"), c.alias("c"))
    near, far, whole = sketched.select(
        sketches.containment(F.col("a"), F.col("b")), sketches.containment(F.col("a"), F.col("c")),
        F.size(sketches.merged(F.col("a"), F.col("b")))).first()
    assert near > 0.95 and far < 0.05 and whole >= sketched.select(F.size("a")).first()[0]


def test_near_duplicates_match_all_pairs(spark):
    base = text(7, 200).split()
    rows = [*ODD, *(text(i) for i in range(20))]
    for k in range(40):  # copies with one to six words changed
        copy, source = list(base), random.Random(k)
        for _ in range(1 + k % 6):
            copy[source.randrange(200)] = f"new{source.random()}"
        rows.append(" ".join(copy))
    rows += [rows[-1]] * 3
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(rows)], "doc_id long, text string, id string")
    sets, group = [plain_shingles(t or "") for t in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            alike = len(a & sets[j]) >= 0.82 * len(a | sets[j]) if a else (rows[i] or "") == (rows[j] or "")
            if alike and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    found = {r["doc_id"]: r["group_id"] for r in near_texts.grouped_ids(docs).collect()}
    for i in range(len(rows)):
        assert found[i] == found[group[i]], i
    assert len({found[i] for i in range(len(ODD), len(ODD) + 20)}) == 20
    kept = near_texts.without_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(found.values()))


def test_near_duplicates_of_nothing(spark):
    assert near_texts.grouped_ids(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.fixture(scope="module")
def model() -> pieces.PieceModel:
    listed = ["<unk>", *(f"<0x{b:02X}>" for b in range(256)), "▁", "▁a", "a", "b", "ab", "▁ab", "bb", "abb", "é", "▁▁", "c"]
    kinds = ["unknown", *["byte"] * 256, *["normal"] * (len(listed) - 257)]
    return pieces.PieceModel.build(listed, [0.0] * 257 + [-(i * 1.7) % 5 - 1 for i in range(len(listed) - 257)], kinds)


def test_pieces_have_the_best_score(model):
    known = {model.data[model.starts[i]:model.starts[i + 1]].tobytes(): model.scores[i] for i in range(257, len(model.scores))}
    source = random.Random(3)
    texts = ["".join(source.choices("abc é", k=source.randint(1, 12))) for _ in range(200)] + ["ab" * 400]
    tokens, offsets = pieces.encode(model, texts)
    for i, value in enumerate(texts):
        data = (" " + value).encode()
        best = [0.0] + [-np.inf] * len(data)
        for end in range(1, len(data) + 1):
            best[end] = max(best[k] + known.get(data[k:end], -np.inf) for k in range(max(0, end - 4), end))
        assert model.scores[tokens[offsets[i]:offsets[i + 1]]].sum() == pytest.approx(best[-1])


def test_pieces_restore_every_text(spark, model):
    rows = [*ODD, " two  spaces ▁ mark \n", "日本🎉" * 200]
    docs = spark.createDataFrame([(t,) for t in rows], "text string").select("text", pieces.encoded(model, F.col("text"), spark).alias("ids"))
    assert [r[0] for r in docs.select(pieces.decoded(model, F.col("ids"), spark)).collect()] == rows


def test_mixture_meets_its_targets(spark):
    source = random.Random(5)
    rows = [(i, "w " * source.randint(0, 30), source.choice(["a", "a", "a", "b", "c", None])) for i in range(3000)]
    docs = spark.createDataFrame(rows + [(None, None, None)], "doc_id long, text string, source string")
    plan = mixing.mixture_plan(mixing.document_sizes(docs)).toPandas()
    sums = plan.assign(taken=plan["size"] * plan.copies).groupby("source", dropna=False).agg(
        taken=("taken", "sum"), target=("target", "max"), size=("size", "sum"))
    assert (abs(sums.taken - sums.target) <= 30).all() and (sums.target <= 2 * sums["size"] + 1e-6).all()
    assert sums.target.sum() == pytest.approx(1.5 * sums["size"].sum())
    assert mixing.mixed(docs).count() == plan.copies.sum()


def plain_targets(sizes: dict, share: float = 1.5, most: float = 2.0) -> dict:
    """Budgets dealt by weight; what a full source can't take is dealt again among the others."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, open_ = {}, set(names)
    while open_:
        left = share * sum(sizes.values()) - sum(target.values())
        level = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        full = {s for s in open_ if level[s] >= most * sizes[s]}
        target |= {s: most * sizes[s] for s in full} if full else level
        open_ -= full or open_
    return target


def test_sources_without_words_take_their_turn_in_the_weights(spark):
    """The second source has no words, so the third still weighs 1 and the fourth 5."""
    words = {"a": [50] * 4, "b": [0, 0], "c": [25] * 40, "d": [100] * 8, None: [1, 900, 30, 30, 30, 30, 30]}
    rows = [(i, "w " * n, s) for i, (s, n) in enumerate((s, n) for s, counts in words.items() for n in counts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.mixture_plan(mixing.document_sizes(docs)).toPandas()
    wanted = plain_targets({s: sum(n) for s, n in words.items()})
    found = {s: g for s, g in plan.assign(source=plan.source.astype(object).where(plan.source.notna(), None)).groupby("source", dropna=False)}
    found = {None if s != s else s: g for s, g in found.items()}
    for s, target in wanted.items():
        assert found[s].target.max() == pytest.approx(target)
        assert (found[s].copies <= 2).all()
    for s, step in {"a": 0, "c": 13, "d": 51}.items():  # within half a document
        assert abs((found[s]["size"] * found[s].copies).sum() - wanted[s]) <= step


def test_a_large_document_at_the_limit_is_passed_by(spark):
    source = random.Random(2)
    rows = [(i, "w " * (5000 if i % 40 == 0 else source.randint(1, 60)), "ab"[i % 2]) for i in range(800)]
    plan = mixing.mixture_plan(mixing.document_sizes(spark.createDataFrame(rows, "doc_id long, text string, source string"))).toPandas()
    sums = plan.assign(taken=plan["size"] * plan.copies).groupby("source").agg(taken=("taken", "sum"), target=("target", "max"))
    assert (abs(sums.taken - sums.target) <= 60).all()
