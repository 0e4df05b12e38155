"""The stages from raw documents to encoded text, over the smallest sample folder with odd rows added."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from orrery.llm.queries import table


def test_selecting_stages_keep_columns_and_drop_copies(spark, sf_small):
    docs = table(spark, sf_small, "documents")
    first = docs.where(F.length("text") > 500).orderBy("doc_id").limit(1)
    copies = first.withColumn("doc_id", F.explode(F.array(F.lit(-1).cast("long"), F.lit(-2).cast("long"))))
    given = docs.unionByName(copies).unionByName(first.withColumns({"doc_id": F.lit(-3).cast("long"),
                                                                    "text": F.lit(None).cast("string")}))
    original = first.first()["doc_id"]
    kept = pipeline.drop_near_duplicates(spark, given, sf_small)
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.select("doc_id").collect()]
    assert len(ids) == len(set(ids)) and -2 in ids and not {-1, original} & set(ids)
    for stage in (pipeline.drop_toxic, pipeline.drop_unknown_language):
        found = stage(spark, given, sf_small)
        assert found.columns == docs.columns
        assert found.join(given, "doc_id", "left_anti").count() == 0
        assert found.count() > 0.7 * given.count()


def test_stages_run_in_their_order():
    assert [name for name, _ in pipeline.STAGES] == ["toxicity", "language", "near duplicates", "mixing", "pieces"]


@pytest.mark.parametrize("stage", [pipeline.drop_near_duplicates, pipeline.mix_sources])
def test_stages_accept_an_empty_table(spark, sf_small, stage):
    docs = table(spark, sf_small, "documents")
    assert stage(spark, docs.limit(0), sf_small).count() == 0
