"""Ranking, resampling, quality rules and clustering against plain versions on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from orrery.llm import clusters, ranking, resampling, rules

CLASHING = "doc_id long, text string, lang string, source string, rank string, score string, at string, digit string, c string"


def prose(seed: int, words: int, letters: str = "abcdefgh") -> str:
    source = random.Random(seed)
    return " ".join("".join(source.choices(letters, k=source.randint(1, 6))) for _ in range(words))


def documents(spark, texts):
    rows = [(i, t, "xy"[i % 2], None if i % 5 == 0 else "s", "r", "s", "a", "d", "c") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, CLASHING)


def test_ranks_follow_all_keys_and_keep_every_row(spark):
    source = random.Random(1)
    rows = [(source.choice([0, 7, 5000, 1 << 40]), source.randrange(3), f"n{i}") for i in range(700)] + [(7, 1, "same")] * 300
    found = ranking.ranked(spark.createDataFrame(rows, "a long, b long, at_home string"), [F.col("a"), 2 - F.col("b")]).collect()
    assert sorted(r["rank"] for r in found) == list(range(1, 1001))
    ordered = [(r["a"], r["b"]) for r in sorted(found, key=lambda r: r["rank"])]
    assert ordered == sorted(((a, b) for a, b, _ in rows), key=lambda k: (k[0], -k[1]))
    assert Counter((r["a"], r["b"], r["at_home"]) for r in found) == Counter(rows)


def test_key_parts_order_any_two_whole_numbers(spark):
    values = [-(1 << 63), -5, -1, 0, 3, 1 << 33, (1 << 63) - 1]
    for least in (values[0], 0):
        shown = [v for v in values if v >= least]
        parts = ranking.key_parts(F.col("v"), least)
        found = spark.createDataFrame([(v,) for v in shown], "v long").select("v", *[p.alias(f"p{i}") for i, p in enumerate(parts)]).collect()
        assert [r["v"] for r in sorted(found, key=lambda r: r[1:])] == shown and all(min(r[1:]) >= 0 for r in found)


def test_long_texts_are_read_in_pieces(monkeypatch):
    text = prose(3, 400) + " Ünï " + "x" * 300
    whole = np.concatenate(list(resampling.word_buckets(text, resampling._Buckets())))
    hashes = rules._word_hashes(text)
    monkeypatch.setattr(resampling, "PIECE_BYTES", 17)
    monkeypatch.setattr(rules, "PIECE_BYTES", 17)
    assert np.array_equal(whole, np.concatenate(list(resampling.word_buckets(text, resampling._Buckets()))))
    assert np.array_equal(hashes, rules._word_hashes(text))


def plain_draw(texts, target, percent):
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    small = {c: c + 32 for c in range(65, 91)}

    def buckets(text):
        return [crc32(w.encode()) % 10000 for w in pattern.findall((text or "").translate(small))]

    found, wanted = [buckets(t) for t in texts], Counter(b for t in target for b in buckets(t))
    held = Counter(b for f in found for b in f)
    s, t = sum(held.values()) + 10000, sum(wanted.values()) + 10000
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * s / ((held[b] + 1) * t))) for b in range(10000)]
    rows = []
    for i, f in enumerate(found):
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: n + 1 for n, r in enumerate(able[: len(able) * percent // 100])}
    return [(*r, rank.get(r[0])) for r in rows]


def test_draw_matches_a_plain_one(spark):
    texts = [None, "", "few words", "Ärger 東京 " * 30, "A1-b2_C3 " * 20, *(prose(i, 15 + i) for i in range(60)), *[prose(1, 30)] * 9]
    target = [None, "", prose(90, 50), prose(91, 50, "abc")]
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    found = resampling.resampled(documents(spark, texts), wanted, percent=30)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, found.collect())) == plain_draw(texts, target, 30)


def test_draw_of_nothing_and_of_null_ids(spark):
    empty = documents(spark, [])
    assert resampling.resampled(empty, empty).count() == 0
    unnamed = documents(spark, [prose(4, 30)] * 4).withColumn("doc_id", F.lit(None).cast("long"))
    assert sorted(r["rank"] for r in resampling.resampled(unnamed, empty, percent=100).collect()) == [1, 2, 3, 4]


def plain_counts(text):
    text, word = text or "", re.compile(r"[^\x20\x09-\x0D]+")
    words, seen, repeated = word.findall(text), set(), 0
    for line in text.split("\n"):
        if word.search(line):
            repeated += line in seen
            seen.add(line)
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    times = Counter(runs)
    inside = {k for i, run in enumerate(runs) if times[run] > 1 for k in range(i, i + 8)}
    failed = len(words) < 20 or 100 * len(inside) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(inside), failed


ODD = [None, "", " \t\r\n\v\f", "a", "a " * 9, "x y z\x1c " * 25, "same line\n" * 30, "\n\na b\r\na b\n a b\na b", prose(5, 40) + " | # " + prose(5, 12),
       "東京 " * 21, prose(8, 5000)]


def test_text_counts_match_plain_ones(spark):
    texts = ODD + [prose(i, 40) for i in range(5)]
    found = {r["doc_id"]: r for r in rules.judged(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        assert tuple(found[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")) == plain_counts(text)
        assert not (found[i]["base_failed"] and found[i]["kept"])


def test_rules_drop_what_is_unusual_for_its_source(spark):
    """In one source every text is full of bars, so they say nothing there; in the other only three are."""
    usual, barred = [prose(i, 60) for i in range(300)], [prose(i, 60).replace(" ", " | ") for i in range(300)]
    rows = [(i, t, "x", "plain") for i, t in enumerate(usual + barred[:3])] + [(1000 + i, t, "x", "tables") for i, t in enumerate(barred)]
    found = rules.judged(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r["doc_id"] for r in found.where("not kept").collect()} == {300, 301, 302}


def test_sketches_add_up_and_give_quartiles(spark):
    source = np.random.default_rng(0)
    values = [("a" if i % 3 else None, float(v)) for i, v in enumerate([0.0] * 10 + source.lognormal(0, 2, 3000).tolist())]
    own = rules.sketches(spark.createDataFrame(values, "g string, value double"), ["g"])
    row = rules.quartiles(rules.merged(own, []), []).first()
    low, high = np.quantile([v for _, v in values], [0.25, 0.75], method="inverted_cdf")
    assert row["docs"] == len(values) and abs(row["q1"] / low - 1) < 0.011 and abs(row["q3"] / high - 1) < 0.011


def test_rules_on_an_empty_table(spark):
    assert rules.judged(documents(spark, [])).count() == 0


def plain_clusters(rows, k, rounds, size, seed):
    ids = [i for i, v in rows if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    kept = dict(rows)
    points = np.array([[math.floor(1024 * x) for x in kept[i]] for i in ids], np.int64)
    start = sorted(range(len(ids)), key=lambda n: hashlib.sha256(f"{seed}:{ids[n]}".encode()).hexdigest())[:k]
    centroids = points[start]
    for _ in range(rounds):
        of = ((points[:, None] - centroids) ** 2).sum(-1).argmin(1)
        centroids = np.array([points[of == j].sum(0) // (of == j).sum() if (of == j).any() else c for j, c in enumerate(centroids)])
    far = ((points[:, None] - centroids) ** 2).sum(-1)
    return {i: (int(f.argmin()), int(f.min())) for i, f in zip(ids, far, strict=True)}, centroids


@pytest.mark.parametrize("rounds", [1, 4, 12])
def test_clusters_match_full_scans(spark, rounds):
    source = np.random.default_rng(rounds)
    middles = source.normal(0, 2, (6, 4))
    vectors = [(middles[i % 6] + source.normal(0, 0.6, 4)).tolist() for i in range(400)] + [[1.0, 1.0, 1.0, 1.0]] * 40
    vectors += [None, [], [1.0, 2.0, 3.0], [1.0, None, 0.0, 0.0], [math.nan, 0.0, 0.0, 0.0], [math.inf, 0.0, 0.0, 0.0], [0.0] * 4, [-0.0001] * 4]
    rows = list(enumerate(vectors))
    frame = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], "vec_id long, embedding array<double>, point string, cluster int")
    found, centroids = clusters.clustered(frame, k=7, rounds=rounds, size=4)
    wanted, moved = plain_clusters(rows, 7, rounds, 4, 3)
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in found.collect()} == wanted
    assert np.array_equal(centroids, moved)
    summed = clusters.with_inertia(found, centroids).collect()
    assert len(summed) == len(wanted) and {r["inertia"] for r in summed} == {sum(d for _, d in wanted.values())}


def test_bounds_hold_for_points_in_the_sphere():
    """No point of a cluster's sphere comes nearer to a moved centroid by more than the bound, which is often below the full way."""
    source, saved = np.random.default_rng(5), 0
    for _ in range(200):
        old = source.normal(0, 100, (2, 3)).round().astype(np.int64)
        new, radius = old + source.normal(0, 20, (2, 3)).round().astype(np.int64), source.uniform(0, 120)
        ways = source.normal(0, 1, (300, 3))
        points = old[0] + ways / np.linalg.norm(ways, axis=1)[:, None] * radius * source.uniform(0, 1, (300, 1)) ** 0.2
        nearer = np.linalg.norm(points - old[1], axis=1) - np.linalg.norm(points - new[1], axis=1)
        bound = clusters.nearer_by(old, new, np.array([radius, 0.0]))[0]
        assert nearer.max() <= bound + 1e-9
        saved += bound < 0.9 * np.linalg.norm(new[1] - old[1])
    assert saved > 50


def test_clusters_of_nothing_and_of_few(spark):
    frame = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert clusters.with_inertia(*clusters.clustered(frame)).count() == 0
    one = spark.createDataFrame([(None, [0.5, 0.5])], "vec_id long, embedding array<float>")
    assert [r["distance"] for r in clusters.clustered(one, size=2)[0].collect()] == [0]
