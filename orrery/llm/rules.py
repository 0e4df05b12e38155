"""Quality rules whose thresholds follow from the corpus itself.

Two plain rules hold everywhere: a text must have enough words, and not too many
of them in repeated passages. The others compare a document with its own kind.
For each language and source, sketches of the rules' values tell the quartiles,
and a document goes if it lies far outside them. A sketch is a histogram over
buckets of growing width, so that quantiles are right to about one percent at
any range, and sketches of several groups add up to that of all. A group of few
documents is judged by the sketch of its language, or else of the whole corpus.

Null and empty texts have no words and fail. A null language or source counts as
one of its own.
"""

from __future__ import annotations

import io
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from orrery.session import materialize

WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED = 30  # percent of the words
GROWTH = 1.02  # each bucket's bounds, one over the other
SMALLEST = 1e-6
GROUP_DOCS = 200  # documents from which a group has thresholds of its own
REACH = 3.0  # how many times the distance between the quartiles a value may lie beyond them
BLANKS = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
PIECE_BYTES = 1 << 20

#: Each rule's value in SQL, and the least distance between quartiles that it assumes.
RULES = {
    "word_length": ("try_divide(word_chars, n_words)", 0.5),
    "symbols": ("try_divide(n_symbols, n_words)", 0.04),
    "repeated_lines": ("try_divide(n_dup_lines, n_lines)", 0.15),
}


def _word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word, in order; long texts are split piece by piece."""
    data, start, found = text.encode(), 0, []
    blank = re.compile(rb"[ \t\n\v\f\r]")
    while start < len(data):
        cut = blank.search(data, start + PIECE_BYTES)
        end = cut.start() if cut else len(data)
        words = data[start:end].split()  # of bytes, at the six ASCII blanks alone
        found.append(np.fromiter(map(hash, words), np.int64, len(words)))
        start = end
    return np.concatenate(found).view(np.uint64) if found else np.zeros(0, np.uint64)


def repeated_words(words: np.ndarray, size: int = WINDOW) -> int:
    """How many words lie in a run of ``size`` words that the text holds twice or more."""
    if len(words) <= size:
        return 0
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        runs = (runs ^ (runs >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + words[k:k + len(runs)]
    _, which, times = np.unique(runs, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[which] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    edges[starts] += 1
    np.add.at(edges, starts + size, -1)
    return int(np.count_nonzero(np.cumsum(edges)))


def _line_counts(text: str) -> tuple[int, int]:
    """Lines with a word, and those of them that equal an earlier line."""
    if "\n" not in text:
        return int(bool(text.strip(BLANKS))), 0
    seen, lines = set(), 0
    for line in io.StringIO(text, newline="\n"):
        if line.strip(BLANKS):
            lines += 1
            seen.add(line.removesuffix("\n"))
    return lines, lines - len(seen)


def text_counts(text: Column) -> Column:
    """A text's words, their characters, symbols, lines, repeated lines and words in repeated passages."""
    names = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]

    @arrow_udf(f"struct<{','.join(f'{n}:bigint' for n in names)}>")
    def count(texts: pa.Array) -> pa.Array:
        rows = np.zeros((len(texts), len(names)), np.int64)
        for i, value in enumerate(texts):
            text = value.as_py() or ""
            words = _word_hashes(text)
            rows[i] = (len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)),
                       *_line_counts(text), repeated_words(words))
        return pa.StructArray.from_arrays([pa.array(c) for c in rows.T.copy()], names)

    return count(text)


def sketches(values: DataFrame, keys: list[str]) -> DataFrame:
    """Histograms of ``value`` by ``keys``: one row per bucket that has rows, with their number ``n``."""
    bucket = F.when(F.col("value") > SMALLEST, F.ceil(F.log(F.col("value") / SMALLEST) / float(np.log(GROWTH)))).otherwise(0)
    return values.groupBy(*keys, bucket.cast("int").alias("bucket")).agg(F.count(F.lit(1)).alias("n"))


def merged(found: DataFrame, keys: list[str]) -> DataFrame:
    """Sketches of larger groups, from those of the groups they consist of."""
    return found.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def quartiles(found: DataFrame, keys: list[str]) -> DataFrame:
    """Each sketch's first and third quartile, ``q1`` and ``q3``, and its number of rows, ``docs``."""
    group = Window.partitionBy(*keys)
    rows = found.withColumn("docs", F.sum("n").over(group)).withColumn("upto", F.sum("n").over(group.orderBy("bucket")))
    value = F.when(F.col("bucket") > 0, SMALLEST * F.pow(F.lit(GROWTH), F.col("bucket") - 0.5)).otherwise(0.0)
    return rows.groupBy(*keys).agg(
        F.max("docs").alias("docs"), F.min(F.when(F.col("upto") >= 0.25 * F.col("docs"), value)).alias("q1"),
        F.min(F.when(F.col("upto") >= 0.75 * F.col("docs"), value)).alias("q3"))


def thresholds(counted: DataFrame, group_docs: int = GROUP_DOCS) -> DataFrame:
    """The least and greatest value that each rule allows, as ``low`` and ``high``, for each language and source."""
    named = F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.expr(v).alias("value")) for n, (v, _) in RULES.items()]))
    values = counted.select("lang", "source", named.alias("r")).select("lang", "source", "r.*")
    own = materialize(sketches(values, ["lang", "source", "rule"]), "sketches")
    wider = quartiles(merged(own, ["lang", "rule"]), ["lang", "rule"])
    widest = quartiles(merged(own, ["rule"]), ["rule"])

    def named_as(frame: DataFrame, name: str, keys: list[str]) -> DataFrame:
        return frame.select(*[F.col(k).alias(f"{name}_{k}") for k in keys], F.struct("docs", "q1", "q3").alias(name))

    rows = quartiles(own, ["lang", "source", "rule"]).select("lang", "source", "rule", F.struct("docs", "q1", "q3").alias("own"))
    rows = rows.join(named_as(wider, "wider", ["lang", "rule"]), F.col("lang").eqNullSafe(F.col("wider_lang")) & (F.col("rule") == F.col("wider_rule")))
    rows = rows.join(named_as(widest, "widest", ["rule"]), F.col("rule") == F.col("widest_rule"))
    q = F.when(F.col("own.docs") >= group_docs, F.col("own")).when(F.col("wider.docs") >= group_docs, F.col("wider")).otherwise(F.col("widest"))
    least = F.create_map(*[F.lit(x) for n, (_, width) in RULES.items() for x in (n, width)])[F.col("rule")]
    beyond = REACH * F.greatest(q["q3"] - q["q1"], least)
    return rows.select("lang", "source", "rule", (q["q1"] - beyond).alias("low"), (q["q3"] + beyond).alias("high"))


def judged(docs: DataFrame, group_docs: int = GROUP_DOCS, id_col: str = "doc_id", text_col: str = "text",
           lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Every document's counts, whether it failed a plain rule, and whether it is kept."""
    counts = docs.select(F.col(id_col).alias("doc_id"), F.col(lang_col).alias("lang"), F.col(source_col).alias("source"),
                         text_counts(F.col(text_col)).alias("c")).select("doc_id", "lang", "source", "c.*")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    counted = materialize(counts.withColumn("base_failed", failed), "text-counts")
    limits = thresholds(counted.where(~F.col("base_failed")), group_docs)
    bounds = limits.groupBy(F.col("lang").alias("of_lang"), F.col("source").alias("of_source")).agg(
        *[F.max(F.when(F.col("rule") == n, F.struct("low", "high"))).alias(n) for n in RULES])
    rows = counted.join(bounds, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")), "left")
    usual = F.lit(True)
    for name, (value, _) in RULES.items():
        usual = usual & F.expr(value).between(F.col(name)["low"], F.col(name)["high"])
    kept = F.when(F.col("base_failed"), F.lit(False)).otherwise(usual)
    return rows.select("doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines",
                       "n_repeat_words", "base_failed", kept.alias("kept"))
