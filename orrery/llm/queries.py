"""The operators of this package over a folder of source tables, one function per job."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.llm import clusters
from orrery.llm import language as lid
from orrery.llm import mixing, near_texts, near_vectors, pieces, quality, resampling, rules
from orrery.llm import toxicity as tox
from orrery.llm import warc
from orrery.session import materialize, scratch_dir


LABELLED_LIMIT = 400_000  # labelled documents that a model learns from


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """Whether a document is kept from learning: a quarter of them, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def labelled(docs: DataFrame, labels: DataFrame, mark: str) -> DataFrame:
    """The documents to learn from, with their ``label``: those with a mark that aren't held out.

    At most about LABELLED_LIMIT marks are used, chosen by a hash of the id.
    That bounds their size to a few megabytes, so they are sent to the documents
    and no text is shuffled.
    """
    marks = labels.where(~held_out() & F.col(mark).isNotNull()).groupBy("doc_id").agg(F.max(mark).alias("label"))
    share = LABELLED_LIMIT / max(marks.count(), 1)
    if share < 1:
        marks = marks.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    return materialize(docs.join(F.broadcast(marks), "doc_id").drop("doc_id"), "labelled")


def learned_toxicity(docs: DataFrame, labels: DataFrame) -> tox.ToxicityModel:
    """A model from the labelled documents that are not held out; null ids have no label."""
    return tox.fit(labelled(docs.select("doc_id", "text"), labels, "toxic"), toxic="label")


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being toxic, learned from the labelled ones."""
    docs = table(spark, folder, "documents")
    model = learned_toxicity(docs, table(spark, folder, "labels"))
    scored = docs.select("doc_id", held_out().alias("held_out"), tox.toxicity(model, F.col("text"), spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def learned_languages(docs: DataFrame) -> lid.LanguageModel:
    """A model from all documents that are not held out."""
    return lid.fit(docs.where(~held_out()).select("text", "lang"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the texts and languages of three quarters of them."""
    docs = table(spark, folder, "documents")
    found = lid.language(learned_languages(docs), F.col("text"), spark)
    rows = docs.select("doc_id", held_out().alias("held_out"), found.alias("found"))
    return rows.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mixture of the sources by weight takes."""
    plan = mixing.mixture_plan(mixing.document_sizes(table(spark, folder, "documents")))
    return plan.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, by its smallest doc_id."""
    return near_texts.grouped_ids(table(spark, folder, "documents"))


def link_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links between embeddings of one label, and the vectors that are kept, one of each group."""
    found = near_vectors.near_vectors(table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives, read these back and list every capture in the order of the merged index."""
    archive = f"{scratch_dir(spark, 'warc')}/archive"
    warc.write_archive(table(spark, folder, "pages"), archive)
    captures = warc.capture_histories(warc.read_archive(spark, archive))
    return captures.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")


def piece_model(folder: str | None = None) -> pieces.PieceModel:
    """The piece vocabulary in a folder of tokenizers, by default the one that TOKENIZER_DIR names."""
    return pieces.PieceModel.load(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def encode_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's piece ids, and whether decoding them gives back its text."""
    model = piece_model()
    rows = table(spark, folder, "documents").select("doc_id", "text", pieces.encoded(model, F.col("text"), spark).alias("piece_ids"))
    back = pieces.decoded(model, F.col("piece_ids"), spark)
    return rows.select("doc_id", F.size("piece_ids").alias("n_pieces"), back.eqNullSafe(F.col("text")).alias("restored"), "piece_ids")


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being of good quality, by its text, its metadata and both."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "source", "lang")
    model = quality.fit(labelled(docs, table(spark, folder, "labels"), "quality"), docs)
    scored = docs.select("doc_id", held_out().alias("held_out"), quality.quality(
        model, F.col("text"), F.col("source"), F.col("lang"), spark).alias("q")).select("doc_id", "held_out", "q.*")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def resample_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark's texts, and the rank of the tenth drawn by it."""
    found = resampling.resampled(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")


def apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts, and whether it passes the rules of its language and source."""
    found = rules.judged(table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def cluster_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding, with the sums of squared distances."""
    return clusters.with_inertia(*clusters.clustered(table(spark, folder, "embeddings")))
