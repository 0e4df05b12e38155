"""From raw documents to encoded training text, in five stages.

Each stage takes the session, the documents that the one before kept, and the
folder of source tables. All but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.llm import language, mixing, near_texts, pieces, toxicity
from orrery.llm.queries import learned_languages, learned_toxicity, piece_model, table
from orrery.session import materialize

TOXIC_FROM = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't likely to be toxic, by a model of the labelled ones."""
    model = learned_toxicity(docs, table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity(model, F.col("text"), spark) < TOXIC_FROM)


def drop_unknown_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the corpus names; others and those without letters go."""
    found = language.language(learned_languages(docs), F.col("text"), spark)
    return docs.where(found["known"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, that of the smallest doc_id."""
    return near_texts.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target shares."""
    return mixing.mixed(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's piece ids."""
    return docs.select("doc_id", "source", pieces.encoded(piece_model(), F.col("text"), spark).alias("piece_ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("pieces", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each stage's result is stored before the next begins."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
