"""Mixing sources to target weights with hash thresholds.

Each source gets a budget of words. It takes its documents whole as often as
the budget allows, and once more those whose hash lies below a threshold. The
threshold comes from a histogram of sizes by source and hash bucket: the
bucket in which the budget runs out is cut into finer buckets, level by level,
until it holds about one document. What is left then is filled in the same way
with smaller documents from the places after it. Only sums per bucket are ever grouped or ordered;
documents are filtered, never sorted.

Null texts have size 0. Null sources form a source of their own, the last in
order. Rows that repeat an id share its hash and are taken together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orrery.session import materialize

PLACE_BITS = 60
LEVEL_BITS = 16
LEVELS = 3
FINEST_BITS = PLACE_BITS - LEVELS * LEVEL_BITS
PASSES = 2
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """The budget of each source (``source``, ``source_size``): its ``target``.

    ``share`` of all words is dealt out by weight (the given ones in turn, by
    source name). No source gets more than ``most`` times its size; what it
    can't take goes to the others by weight.
    """
    each = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room", F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    turn = F.array(*[F.lit(float(w)) for w in weights])[(F.row_number().over(each) - 1) % len(weights)]
    rows = sizes.withColumn("weight", turn).withColumn("limit", F.col("source_size") * F.lit(float(most)))
    rows = rows.withColumn("room", F.col("limit") / F.col("weight"))
    # with the sources of least room full, the level that the rest shares by weight
    left = F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    level = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    rows = rows.withColumn("level", level)
    reached = F.min(F.when(F.col("level") <= F.col("room"), F.struct("room", "level"))).over(everything)["level"]
    target = F.least(F.col("limit"), F.coalesce(reached * F.col("weight"), F.col("limit")))
    return rows.select("source", "source_size", target.alias("target"))


def _boundaries(sizes: DataFrame, budget: DataFrame) -> DataFrame:
    """Where each source's budget runs out beyond the place ``below``: the ``start`` of the finest
    bucket, its ``words``, and the ``left`` budget before it. Sources that are used up first have no row.

    Documents larger than the source's ``most`` are passed by."""
    found = budget.select("source", "most", F.col("rest").alias("left"), F.col("below").alias("start"), F.lit(0).cast("long").alias("words"))
    width = PLACE_BITS
    for _ in range(LEVELS):
        known = [F.col(c) for c in ("of", "most", "left", "start")]
        inside = sizes.join(found.drop("words").withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        offset = F.col("place") - F.col("start")
        inside = inside.where((offset >= 0) & (F.shiftright(offset, width) == 0) & (F.col("size") <= F.col("most")))
        width -= LEVEL_BITS
        words = inside.groupBy(*known, F.shiftright(offset, width).alias("bucket")).agg(F.sum("size").alias("words"))
        words = words.withColumn("end", F.sum("words").over(Window.partitionBy("of").orderBy("bucket")))
        cut = words.where("end > left").groupBy(*known).agg(F.min(F.struct("bucket", "words", "end")).alias("cut"))
        found = cut.select(
            F.col("of").alias("source"), "most", (F.col("left") - F.col("cut.end") + F.col("cut.words")).alias("left"),
            (F.col("start") + F.shiftleft(F.col("cut.bucket"), width)).alias("start"), F.col("cut.words").alias("words"))
    return found


def thresholds(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Per source its size and target, how often all its documents are taken (``whole``), and which
    ones are taken once more.

    Those are the documents at places below ``below`` that aren't larger than the
    ``most`` of the last of ``steps`` that starts before them: where the budget runs
    out, only documents that fit into what is left are taken on, PASSES times. In the
    end, one of the documents at which it ran out is added (those in the ``extra``
    bucket) if that brings the source nearer to its target.
    ``sizes`` has source, size and place. Sources without words have target 0.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    whole = F.floor(F.try_divide(F.col("target"), F.col("source_size")))
    budget = source_targets(totals, weights, share, most).withColumn("whole", F.coalesce(whole, F.lit(0)).cast("long"))
    any_size = F.lit(float("inf"))
    budget = budget.withColumns({
        "rest": F.col("target") - F.col("whole") * F.col("source_size"), "below": F.lit(0).cast("long"), "most": any_size,
        "steps": F.array(F.struct(F.lit(0).cast("long").alias("start"), any_size.alias("most"))),
        "passed": F.array().cast("array<struct<bucket:bigint,words:bigint>>")})
    for _ in range(PASSES):
        budget = materialize(budget, "budget")
        of = sizes.withColumnRenamed("source", "of")
        same = F.col("source").eqNullSafe(F.col("of"))
        beyond = of.join(budget.select("source", "below", "most"), same & (F.col("place") >= F.col("below")) & (F.col("size") <= F.col("most")))
        found = beyond.groupBy("of").agg(F.sum("size").alias("more")).join(
            _boundaries(sizes, budget.where("source_size > 0")).drop("most"), same, "left").drop("source")
        cut = F.col("words").isNotNull()
        bucket = F.struct(F.shiftright("start", FINEST_BITS).alias("bucket"), F.col("words").alias("words"))
        budget = budget.join(found, same, "left").select(
            "source", "source_size", "target", "whole",
            F.coalesce(F.col("left"), F.col("rest") - F.col("more"), F.col("rest")).alias("rest"),
            F.coalesce(F.col("start"), F.lit(1 << PLACE_BITS)).alias("below"), F.coalesce("left", "most").alias("most"),
            F.when(cut, F.concat("steps", F.array(F.struct("start", F.col("left").alias("most"))))).otherwise(F.col("steps")).alias("steps"),
            F.when(cut, F.concat("passed", F.array(bucket))).otherwise(F.col("passed")).alias("passed"))
    nearest = F.array_min(F.transform("passed", lambda p: F.struct(F.abs(F.col("rest") - p["words"]).alias("miss"), p["bucket"].alias("bucket"))))
    extra = F.when(nearest["miss"] < F.col("rest"), nearest["bucket"])
    return budget.select("source", "source_size", "target", "whole", "below", "steps", extra.alias("extra"))


def place(doc_id: Column) -> Column:
    """A document's fixed place from 0 to below 2^60; the order of places means nothing."""
    return F.shiftrightunsigned(F.xxhash64(doc_id.cast("string"), F.lit("mixture")), 64 - PLACE_BITS)


def document_sizes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """A small stored table of each document's id, source, size in words and place."""
    return materialize(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        word_count(F.col(text_col)).alias("size"), place(F.col(id_col)).alias("place")), "sizes")


def with_copies(rows: DataFrame, limits: DataFrame, source: Column, at: Column, size: Column, name: str = "copies") -> DataFrame:
    """``rows`` with the number of times each is taken, and its source's limits as a struct ``<name>_limits``."""
    packed = limits.select(F.struct("source").alias("_of"), F.struct(*limits.columns).alias(f"{name}_limits"))
    joined = rows.join(packed, source.eqNullSafe(F.col("_of.source")), "left").drop("_of")
    found = F.col(f"{name}_limits")
    step = F.array_max(F.filter(found["steps"], lambda s: s["start"] <= at))
    more = ((at < found["below"]) & (size <= step["most"])) | found["extra"].eqNullSafe(F.shiftright(at, FINEST_BITS))
    return joined.withColumn(name, F.coalesce(found["whole"] + more.cast("long"), F.lit(0)).cast("long"))


def mixture_plan(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The sizes with how often each document is taken (``copies``) and its source's size and target."""
    limits = materialize(thresholds(sizes, weights, share, most), "thresholds")
    rows = with_copies(sizes, limits, F.col("source"), F.col("place"), F.col("size"))
    return rows.select(
        "id", "source", "size", "copies",
        F.coalesce("copies_limits.source_size", F.lit(0)).cast("long").alias("source_size"),
        F.coalesce("copies_limits.target", F.lit(0.0)).alias("target"))


def mixed(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The mixture itself: the rows of ``docs`` (with doc_id, text and source), each as often as it is taken."""
    limits = materialize(thresholds(document_sizes(docs), weights, share, most), "thresholds")
    rows = docs.select(F.struct(*docs.columns).alias("doc"))
    taken = with_copies(rows, limits, F.col("doc.source"), place(F.col("doc.doc_id")), word_count(F.col("doc.text"))).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))).select("doc.*")
