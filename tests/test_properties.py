"""Property checks: label matching against a brute-force version, and report totals that agree."""

from __future__ import annotations

from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from orrery.operators import reports
from orrery.operators.regions import AliasMap, JoinedAliases, normalize_region_labels
from orrery.plans.star import Conformed
from orrery.sources.tables import Sources

NAMES = ["North America", "Europe West", "Europe Central", "Europe East", "South America", "Asia Pacific", "Nordics"]
ALIASES = AliasMap.build(NAMES)


def brute_force(label):
    """The matching rules written out directly in Python."""
    if label is None or label == "":
        return None, None
    s = label.strip().lower()
    mapping = dict(ALIASES.entries)
    if s in mapping:
        return mapping[s], "exact"
    for key, value in ALIASES.entries:
        if key in s or s in key:
            return value, "partial"
    return s.title(), "none"


FRAGMENTS = ["north", "america", "europe", "west", "east", "asia", "pacific", "nordics", "latam", "eu", "am",
             "Nord-Amerika", "Amérique du Nord", "apj", "emea", "south", "-", ".", "x"]
labels = st.one_of(
    st.none(),
    st.lists(st.sampled_from(FRAGMENTS), min_size=0, max_size=4).flatmap(
        lambda parts: st.tuples(st.sampled_from(["", " ", "\t", " ", "  "]),
                                st.sampled_from([" ", "", "-"]), st.sampled_from(["", " ", "\n"]),
                                st.booleans())
        .map(lambda t: t[0] + t[1].join(p.upper() if t[3] else p for p in parts) + t[2])),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(labels, min_size=1, max_size=30))
def test_label_resolution_matches_brute_force(spark, batch):
    sales = spark.createDataFrame([(x,) for x in batch], "region string")
    got = {r["raw_label"]: (r["resolved"], r["match_kind"]) for r in normalize_region_labels(sales, ALIASES).collect()}
    for label in set(batch):
        assert got[label] == brute_force(label), label


def test_reports_agree_on_total_revenue(spark, sf_small):
    s = Conformed(Sources.from_folder(spark, sf_small))
    facts = s.facts
    total = reports.revenue_kpis(facts).first()["total_revenue"]

    def summed(df, col):
        return sum((r[col] for r in df.collect()), Decimal(0))

    assert summed(reports.revenue_by_category(facts, s.products), "revenue") == total
    assert summed(reports.monthly_sales_trend(facts), "revenue") == total
    assert summed(reports.sales_by_region(facts), "revenue") == total
    assert summed(reports.customer_segments(facts, s.customers), "total_revenue") == total
    assert summed(reports.quarterly_performance(facts), "revenue") == total
    assert summed(reports.sales_summary(facts, s.products, s.customers), "total_revenue") == total
    assert summed(reports.monthly_summary(facts), "monthly_revenue") == total


def test_loaded_plus_rejected_is_every_line(spark, sf_small):
    s = Conformed(Sources.from_folder(spark, sf_small))
    assert s.full_load_facts.count() + s.rejects.count() == s.sources.sales.count()


@pytest.fixture(scope="module")
def joined(spark):
    sheet = spark.createDataFrame([(n, "X", "Y", i + 2) for i, n in enumerate(NAMES)],
                                  "region_name string, country string, continent string, row_no bigint")
    return JoinedAliases(sheet)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(labels, min_size=1, max_size=30))
def test_join_based_matching_matches_brute_force(spark, joined, batch):
    sales = spark.createDataFrame([(x,) for x in batch], "region string")
    got = {r["raw_label"]: (r["resolved"], r["match_kind"]) for r in normalize_region_labels(sales, joined).collect()}
    for label in set(batch):
        assert got[label] == brute_force(label), label


def test_join_based_matching_gives_the_same_facts(spark, sf_small):
    from orrery.operators.quality import check_foreign_keys

    inline = Conformed(Sources.from_folder(spark, sf_small))
    by_join = Conformed(Sources.from_folder(spark, sf_small))
    by_join.__dict__["aliases"] = JoinedAliases(by_join.sources.regions)
    assert sorted(map(tuple, inline.facts.collect())) == sorted(map(tuple, by_join.facts.collect()))
    refs = [sorted(map(tuple, check_foreign_keys(c.sources.sales, c.lookups.product_ids, c.lookups.customer_ids,
                                                  c.aliases).collect()), key=repr) for c in (inline, by_join)]
    assert refs[0] == refs[1]


def test_large_sheet_switches_to_join_matching(spark):
    from orrery.operators.regions import region_resolver

    # Made-up sheet with more region names than the compiled map holds.
    sheet = spark.createDataFrame([(f"Region {i}", "X", "Y", i + 2) for i in range(600)],
                                  "region_name string, country string, continent string, row_no bigint")
    resolver = region_resolver(sheet)
    assert isinstance(resolver, JoinedAliases)
    sales = spark.createDataFrame([("region 7",), ("  REGION 599 ",), ("apj",), ("zz",)], "region string")
    got = {r["raw_label"]: (r["resolved"], r["loads"]) for r in normalize_region_labels(sales, resolver).collect()}
    assert got["region 7"] == ("Region 7", True)
    assert got["  REGION 599 "] == ("Region 599", True)
    assert got["apj"] == ("Asia Pacific", False)
    assert got["zz"] == ("Zz", False)
