"""Plan checks: reports stay on the JVM, and results do not depend on partitioning."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from orrery.functions.parse import PRICE_LIMIT, fits_cents, parse_order_date
from orrery.plans import queries


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_fact_dedupe_adds_no_second_shuffle_on_spread_input(spark, sf_small):
    plan = _plan(queries.sales_by_region(spark, sf_small))
    assert plan.count("Exchange hashpartitioning(sale_id") == 1


def test_star_join_reads_members_from_tables(spark, sf_small):
    """A join can spread the sales of one large account over tasks only if no grouping lies between it and the members."""
    read = queries.star_join_view(spark, sf_small).inputFiles()
    assert any("/sales_feed" in f for f in read) and not any("/customer_feed" in f or "/product_feed" in f for f in read)


def test_customer_history_looks_up_no_customer_ids(spark, sf_small):
    read = queries.customer_history_load(spark, sf_small).inputFiles()
    assert any("/fact_sales__v" in f for f in read) and not any("/dim_customer__v" in f for f in read)


def test_dates_and_limits_are_checked_without_patterns_and_rounding(spark):
    texts = ["2024-02-29", "2024-02-29T23:59:59", "2023-02-29", "2024-01-01\n", " 2024-01-01", "2024-01-01 24:00:00"]
    dates = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_order_date(F.col("t")).cast("string").alias("d"))
    assert [r["d"] for r in dates.collect()] == ["2024-02-29", "2024-02-29", None, None, None, None]
    prices = spark.createDataFrame([("99999999.994999",), ("99999999.995",), ("-99999999.995",)], "p string")
    fits = prices.select(fits_cents(F.col("p").cast("decimal(18,6)"), PRICE_LIMIT).alias("fits"))
    assert [r["fits"] for r in fits.collect()] == [True, False, False]
    assert "yyyy-MM-dd" not in _plan(dates) and "bround" not in _plan(fits)


@pytest.mark.parametrize("name", ["revenue_by_category", "sales_summary_view", "top_customers"])
def test_results_do_not_depend_on_partition_count(spark, sf_small, name):
    results = []
    for n in ("3", "11"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        results.append(sorted((tuple(r) for r in getattr(queries, name)(spark, sf_small).collect()), key=repr))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]
