"""Which customers bought in which months, kept so that distinct customers add up.

Counts of distinct customers can't be summed over months, but sets can be
united. The summary holds, per order month, the customers as bitmaps over their
keys: 32,768 customers take at most 4 KB. Distinct customers of any run of months
then come from the summary alone, and are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orrery.functions.labels import year_month_label

ACTIVE_MONTHS = 3  # a customer stays active in the month of a purchase and the two after it
YEAR = 12


def monthly_buyers(facts: DataFrame) -> DataFrame:
    """``year_month``, ``bucket`` and ``buyers``: a bitmap of the bucket's customers that bought in the month.

    ``facts`` have ``year_month`` and ``customer_key``. Unknown customers (key 0)
    can't be told apart and don't count.
    """
    key = F.col("customer_key")
    return facts.where(key > 0).groupBy("year_month", F.bitmap_bucket_number(key).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(key)).alias("buyers"))


def distinct_buyers(summary: DataFrame, period: Column) -> DataFrame:
    """Distinct customers per ``period``, an expression over ``year_month``."""
    united = summary.groupBy(period.alias("period"), "bucket").agg(F.bitmap_or_agg("buyers").alias("buyers"))
    return united.groupBy("period").agg(F.sum(F.bitmap_count("buyers")).alias("customers"))


def customer_balance(summary: DataFrame) -> DataFrame:
    """Active, new, returned and lapsed customers of every calendar month from the first to the last with sales.

    All figures follow from the distinct customers of runs of months that end
    with the month. The customers active in it or the month before are those of
    the last four months: without the active ones, the lapsed; without those
    active before, the new and the returned.
    """
    year_month = F.split("year_month", "-")
    stored = summary.select((year_month[0].cast("int") * 12 + year_month[1].cast("int") - 1).alias("month"), "bucket", "buyers")
    span = stored.agg(F.min("month").alias("first"), F.max("month").alias("last")).first()
    months = F.explode(F.sequence(F.lit(span["first"]).cast("int"), F.lit(span["last"]).cast("int")))
    every = stored.select("bucket").distinct().select("bucket", months.alias("month")).join(stored, ["bucket", "month"], "left")
    until = Window.partitionBy("bucket").orderBy("month")

    def bought_within(months: int | None) -> Column:
        start = Window.unboundedPreceding if months is None else 1 - months
        return F.bitmap_or_agg("buyers").over(until.rowsBetween(start, Window.currentRow))

    runs = {"ever": None, "active": ACTIVE_MONTHS, "either": ACTIVE_MONTHS + 1, "yearly": YEAR}
    united = every.select("month", *[bought_within(n).alias(name) for name, n in runs.items()])
    counts = united.groupBy("month").agg(*[F.sum(F.bitmap_count(name)).alias(name) for name in runs])
    before = Window.orderBy("month")  # one row a month
    new = F.col("ever") - F.lag("ever", 1, 0).over(before)
    return counts.select(
        year_month_label(F.floor(F.col("month") / 12), F.col("month") % 12 + 1).alias("year_month"),
        F.col("active").alias("active_customers"),
        new.alias("new_customers"),
        (F.col("either") - F.lag("active", 1, 0).over(before) - new).alias("returned_customers"),
        (F.col("either") - F.col("active")).alias("lapsed_customers"),
        F.col("yearly").alias("yearly_customers"),
    )
