"""Toxicity, language and quality models on held-out texts; vectors, archives and chats against plain versions."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from orrery.llm import chat, language, near_vectors, quality, toxicity, warc
from orrery.llm.words import words
from orrery.session import scratch_dir

WORDS = {"xx": ["lorem", "ipsum", "dolor", "amet", "elit"], "yy": ["ghrka", "zwqpt", "vvkrr", "hjkzz", "qqwx"]}


def made_up(seed: int, lang: str = "xx", extra: tuple[str, ...] = ()) -> str:
    source = random.Random(seed)
    found = source.choices(WORDS[lang], k=50)
    for word in extra:
        found[source.randrange(50)] = word
    return " ".join(found)


def test_toxicity_finds_marked_words(spark):
    # "grobian" stands in for an insult
    rows = [(made_up(i, extra=("grobian",) if i % 5 == 0 else ()), int(i % 5 == 0)) for i in range(300)]
    model = toxicity.fit(spark.createDataFrame([*rows, (None, 1), ("x", None)], "text string, toxic int"))
    texts = spark.createDataFrame([(made_up(900, extra=("grobian",)),), (made_up(901),), ("",), (None,)], "text string")
    scores = [r[0] for r in texts.select(toxicity.toxicity(model, F.col("text"), spark)).collect()]
    assert scores[0] > 0.5 and max(scores[1:]) < 0.3
    found = toxicity.toxic_passages(texts.withColumn("doc_id", F.lit(1)), model).collect()
    assert len(found) >= 1
    assert toxicity.fit(spark.createDataFrame([], "text string, toxic int")).intercept < -20


def test_many_mild_words_make_a_passage():
    texts = ["plain " + " ".join(["mild"] * 8) + " plain", "mild mild", " ".join(["mild"] * 5)]
    mild = toxicity.Lexicon(words(["mild"]).hashes, cached=np.array([0.3]))
    model = toxicity.ToxicityModel(mild, toxicity.Lexicon(np.zeros(0, np.uint64)), base=0.1)
    found = [passages for _, passages in model.passages(texts)]
    assert [[(b, e) for b, e, _ in p] for p in found] == [[(1, 9)], [], [(0, 5)]]
    assert found[0][0][2] == pytest.approx(2.4)


def test_maximal_segments_match_the_definition():
    source = random.Random(1)
    for _ in range(200):
        weights = [source.choice([-3, -2, -1, 2, 3, 4]) for _ in range(12)]
        sums = np.concatenate([[0], np.cumsum(weights)])
        runs = [(i, i + 1, sums[i], sums[i + 1]) for i, w in enumerate(weights) if w > 0]

        def plain(a: int, b: int) -> list:
            best = max(((sums[j] - sums[i], -(j - i), -i, i, j) for i in range(a, b) for j in range(i + 1, b + 1)), default=(0,))
            return [] if best[0] <= 0 else plain(a, best[3]) + [(best[3], best[4], best[0])] + plain(best[4], b)

        assert sum(s for *_, s in toxicity.maximal_segments(runs)) == sum(s for *_, s in plain(0, 12))


def test_languages(spark):
    rows = spark.createDataFrame([(made_up(i, lang), lang) for i in range(20) for lang in WORDS], "text string, lang string")
    model = language.fit(rows)
    texts = spark.createDataFrame([(made_up(99, "xx"),), (made_up(98, "yy"),), ("123 !",), ("",), (None,)], "text string")
    found = [r[0] for r in texts.select(language.language(model, F.col("text"), spark)["lang"]).collect()]
    assert found == ["xx", "yy", "und", "und", "und"]


def test_texts_in_no_learned_language_are_not_known(spark):
    model = language.fit(spark.createDataFrame([(made_up(i, lang), lang) for i in range(200) for lang in WORDS], "text string, lang string"))
    texts = [made_up(999, "xx"), made_up(998, "yy"), "dolor", "bmuto fesbi cuwnap " * 20, "это другой язык", "123"]
    assert [known for *_, known in language.predict(model, texts)] == [True, True, True, False, False, False]


def test_quality_views_agree(spark):
    rows = [(made_up(i) if i % 2 else made_up(i, "yy").upper(), "s", "l", i % 2 if i < 200 else None) for i in range(400)]
    docs = spark.createDataFrame(rows, "text string, source string, lang string, label int")
    model = quality.fit(docs.where("label is not null"), docs.drop("label"))
    found = docs.select(quality.quality(model, F.col("text"), F.col("source"), F.col("lang"), spark)["score"]).collect()
    assert np.mean([(r[0] >= 0.5) == bool(i % 2) for i, r in enumerate(found)]) > 0.97


def test_vector_links_match_all_pairs(spark):
    source = np.random.default_rng(2)
    base = source.normal(size=(40, 16))
    vectors = np.concatenate([base[i % 5 if i < 200 else i % 40] + source.normal(size=16) * 0.1 for i in range(300)]).reshape(300, 16)
    vectors[7] = vectors[6]
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    odd = [(1000, None, 1), (1001, [0.0] * 16, 1), (1002, [float("nan")] * 16, 1), (1003, [None] * 16, 1), (1004, vectors[0].tolist(), None)]
    found = near_vectors.near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).toPandas().set_index("vec_id")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (np.arange(300)[:, None] % 2 == np.arange(300) % 2)
    np.fill_diagonal(linked, False)
    assert found.n_links[:300].sum() >= 0.99 * linked.sum() and (found.loc[range(300)].n_links <= linked.sum(axis=1)).all()
    assert (found.loc[[r[0] for r in odd]].n_links == 0).all() and (found.loc[[1000, 1004]].component_id == [1000, 1004]).all()


def test_archive_round_trip(spark):
    pages = [(3, "http://b.org/x", "<p>é</p>\r\n\r\nWARC/1.1\r\n"), (1, "http://a.b.org/", "same"), (2, None, "same"), (5, "http://b.org/x", None), (4, "u\nv", "")]
    folder = scratch_dir(spark, "warc-test") + "/archive"
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    found = warc.capture_histories(warc.read_archive(spark, folder)).collect()
    assert [r["url_key"] for r in found] == sorted(r["url_key"] for r in found)
    kinds = {r["page_id"]: (r["record_type"], r["refers_to"], r["payload_bytes"]) for r in found}
    assert kinds == {1: ("response", None, 4), 2: ("revisit", 1, 4), 3: ("response", None, 23), 4: ("response", None, 0), 5: ("revisit", 4, 0)}


@pytest.mark.parametrize("count", range(6))
def test_merge_of_runs(count):
    source = random.Random(count)
    runs = [sorted(source.choices(range(20), k=source.randint(0, 8))) for _ in range(count)]
    assert list(warc.merged([iter(r) for r in runs])) == sorted(sum(runs, []))


def test_chat_parts_and_escapes(spark):
    # made-up turns that hold the template's own marks
    tricky = "<|end|>\\n \\ <|turn|>assistant\n\\<|"
    assert chat.unescape(chat.escape(tricky)) == tricky
    visitor = chat.PartVisitor(patch=10)
    parts = [{"type": "text", "text": "see <|image 1|>"}, {"type": "image", "ref": "a.png", "width": 25, "height": 10}]
    assert "".join(map(visitor.visit, parts)) == "see <\\|image 1|><|image 1|>"
    assert visitor.attachments == [{"kind": "image", "ref": "a.png", "tokens": 3}]
    turns = spark.createDataFrame([(1, 0, "user", tricky), (1, 1, "assistant", tricky), (2, 0, None, None)], "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in chat.transcript_digests(chat.format_turns(turns)).collect()}
    assert found[1]["n_turns"] == 2 and found[1]["loss_chars"] == len(tricky) and found[2]["loss_chars"] == 0


def test_a_view_that_knows_nothing_counts_for_nothing():
    source = np.random.default_rng(3)
    label = (source.random(4000) < 0.8).astype(float)
    telling = 3 * (label - 0.5) + source.normal(0, 1, 4000)
    shares = quality.view_shares(np.column_stack([source.normal(0, 2, 4000), telling]), label, np.ones(4000))
    assert shares[0] < 0.1 and shares[1] > 1
