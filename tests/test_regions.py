"""Region-label matching on a small region sheet built here."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from orrery.operators.regions import AliasMap, normalize_region_labels

# A made-up region sheet for the test.
SHEET = [
    ("North America", "USA", "North America", 2), ("North America", "Canada", "North America", 3),
    ("Europe West", "UK", "Europe", 4), ("Europe West", "France", "Europe", 5),
    ("Europe Central", "Germany", "Europe", 6), ("Europe South", "Spain", "Europe", 7),
    ("Europe South", "Italy", "Europe", 8), ("Asia Pacific", "Australia", "Oceania", 9),
]

CASES = [
    (None, None, None, False),
    ("", None, None, False),
    (" EUROPE WEST ", "Europe West", "exact", True),
    ("Europe South", "Europe South", "exact", True),
    ("apj", "Asia Pacific", "exact", True),
    ("Western Europe", "Europe West", "partial", True),
    ("eu", "Europe Central", "partial", True),
    ("   ", "Europe Central", "partial", True),
    ("Southern Europe", "South America", "partial", False),
    ("Southeast Asia", "Europe East", "partial", False),
    ("AFRICA", "Europe Middle East Africa", "partial", False),
    ("latam", "Latam", "none", False),
    ("nord-amerika\t", "Nord-Amerika", "none", False),
]


@pytest.fixture(scope="module")
def aliases(spark):
    sheet = spark.createDataFrame(SHEET, "region_name string, country string, continent string, row_no bigint")
    return AliasMap.from_region_sheet(sheet)


def test_alias_order(aliases):
    keys = [k for k, _ in aliases.entries]
    assert keys[0] == "europe central" and keys[-1] == "europe south"
    assert len(keys) == 17


@pytest.mark.parametrize("label,resolved,kind,loads", CASES)
def test_label(spark, aliases, label, resolved, kind, loads):
    sales = spark.createDataFrame([(label,)], "region string")
    row = normalize_region_labels(sales, aliases).collect()[0]
    assert (row["resolved"], row["match_kind"], row["loads"], row["line_count"]) == (resolved, kind, loads, 1)


def test_fast_path_agrees_with_reported_resolution(spark, aliases):
    sales = spark.createDataFrame([(c[0],) for c in CASES], "region string")
    fast = aliases.resolve_into(sales, "region", "r", title_fallback=False).collect()
    for row, (_, resolved, kind, _) in zip(fast, CASES):
        assert row["r"] == (resolved if kind in ("exact", "partial") else None)


def test_many_region_names_leave_the_code_compiled(spark):
    """The JVM only interprets a method of over 8,000 bytes, which made the checks of sale lines twice as slow."""
    many = AliasMap.build([f"Region {i}" for i in range(200)])
    labels = spark.range(1).select(F.concat(F.lit("region "), "id").alias("region"))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        many.annotate(labels, "region", "r", loads="l", title_fallback=False).explain("codegen")
    assert all(int(size) < 8000 for size in re.findall(r"maxMethodCodeSize:(\d+)", out.getvalue()))
