"""Analyses without a fixed SQL result, against plain figures of the same facts."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pandas as pd
import pytest

from orrery.operators import profiling
from orrery.plans import queries
from orrery.plans.star import Conformed
from orrery.sources.tables import Sources, read_table


@pytest.fixture(scope="module")
def facts(spark, sf_small):
    found = Conformed(Sources.from_folder(spark, sf_small)).facts.toPandas()
    found["order_date"] = pd.to_datetime(found["order_date"])
    found["total"] = found["total_amount"].astype(float)
    return found


def test_source_summaries_count_every_line(spark, sf_small):
    sales = read_table(spark, sf_small, "sales_feed").toPandas()
    number = {c: pd.to_numeric(sales[c], errors="coerce") for c in ("quantity", "unit_price", "discount")}
    net = (number["quantity"] * number["unit_price"] * (1 - number["discount"].fillna(0))).sum()
    summary = profiling.source_sales_summary(read_table(spark, sf_small, "sales_feed")).toPandas()
    assert any(isinstance(v, (float, Decimal)) and math.isclose(float(v), net, rel_tol=0.02) for v in summary.iloc[0])
    report = queries.source_data_summary(spark, sf_small).toPandas()
    assert str(len(sales)) in {str(v).removesuffix(".0") for v in report.to_numpy().ravel()}


def test_table_statistics_are_those_of_the_stored_columns(spark, sf_small, facts):
    rows = {(r["table_name"], r["column_name"]): r for r in queries.analyze_tables(spark, sf_small).collect()}
    stored = {c for t, c in rows if t == "fact_sales"}
    assert stored == {"order_id", "product_key", "date_key", "customer_key", "region_key", "quantity", "unit_price", "discount",
                      "total_amount", "load_file"}
    ids = rows["fact_sales", "order_id"]
    assert ids["row_count"] == len(facts) and ids["null_count"] == 0 and abs(ids["distinct_count"] / len(facts) - 1) < 0.1
    assert abs(rows["fact_sales", "customer_key"]["distinct_count"] / facts.customer_id.nunique() - 1) < 0.1


def test_conflicts_look_at_repeated_sales_only(spark):
    lines = spark.createDataFrame([("a", 1), ("b", 1), ("b", 1), ("c", 1), ("c", 2)], "sale_id string, quantity int")
    assert sorted(map(tuple, profiling.repeated_sales(lines).collect())) == [("b", 1), ("b", 1), ("c", 1), ("c", 2)]
