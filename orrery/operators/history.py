"""Dated versions of dimension members, and the version that was valid on a day.

A change log says when attributes of a member changed. Each day at whose end a
member differs from the day before starts a version, so several changes in a
day make one version, and a change undone the same day makes none. Changes are
reduced to one row per member and day before anything is ordered, so a member
with very many changes takes no more room than the calendar has days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orrery.operators.dimensions import DimensionSpec
from orrery.operators.keys import number_rows

DAYS = 1 << 16  # more than the versions a member can have: one per day over 179 years


def versions(spec: DimensionSpec, members: DataFrame, changes: DataFrame) -> DataFrame:
    """The versions of every member: ``history_key``, the member's columns, ``version``, ``valid_from`` and ``valid_to``.

    ``changes`` has the natural key, ``changed_at`` and the attributes, null where
    a change leaves one alone. Changes of unknown members are ignored; of several
    values at one time the greatest counts. ``valid_from`` is null for the first
    version, ``valid_to`` (itself excluded) for the last.
    """
    key, attributes = spec.natural_key, list(spec.attributes)
    day = F.to_date("changed_at").alias("valid_from")

    def last_set(a: str) -> Column:
        return F.max(F.when(F.col(a).isNotNull(), F.struct("changed_at", a)))[a].cast(members.schema[a].dataType).alias(a)

    daily = changes.groupBy(key, day).agg(*[last_set(a) for a in attributes])
    daily = daily.join(members.select(key, spec.key), key)
    first = members.select(key, F.lit(None).cast("date").alias("valid_from"), *attributes, spec.key)
    through = Window.partitionBy(key).orderBy(F.col("valid_from").asc_nulls_first())
    state = first.unionByName(daily).select(
        key, spec.key, "valid_from", *[F.last(a, ignorenulls=True).over(through).alias(a) for a in attributes])
    values = F.struct(*attributes)
    new = state.withColumn("_new", F.col("valid_from").isNull() | ~values.eqNullSafe(F.lag(values).over(through))).where("_new")
    dated = new.select(
        key, spec.key, *attributes, F.row_number().over(through).alias("version"), "valid_from",
        F.lead("valid_from").over(through).alias("valid_to"))
    placed = dated.withColumn("_place", F.col(spec.key) * DAYS + F.col("version"))
    return number_rows(placed, ["_place"], "history_key", block_size=DAYS << 20).select(
        "history_key", spec.key, key, "version", "valid_from", "valid_to", *attributes)


def as_of(rows: DataFrame, history: DataFrame, key: str, day: str, take: Sequence[str]) -> DataFrame:
    """``rows`` with the columns ``take`` of the version of ``key`` that was valid on ``day``.

    The caller reduces the rows to one per key and day first where it can, so
    that no key has more of them than the calendar has days.
    """
    valid = history.select(F.col(key).alias("_of"), F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"), *take)
    on = F.col(day)
    within = (F.col("_from").isNull() | (on >= F.col("_from"))) & (F.col("_to").isNull() | (on < F.col("_to")))
    return rows.join(valid, (rows[key] == F.col("_of")) & within).drop("_of", "_from", "_to")


def credited(facts: DataFrame, history: DataFrame, key: str) -> DataFrame:
    """Every version with the number and revenue of the facts that fell into it (0 if none)."""
    daily = facts.groupBy(key, "order_date").agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("amount"))
    sums = as_of(daily, history, key, "order_date", ["history_key"]).groupBy("history_key").agg(
        F.sum("n").alias("fact_count"), F.sum("amount").alias("revenue"))
    return history.join(sums, "history_key", "left").withColumns({
        "fact_count": F.coalesce("fact_count", F.lit(0)).cast("long"),
        "revenue": F.coalesce("revenue", F.lit(0)).cast("decimal(22,2)")})
