"""A hand-checked load of eight sale lines through the star and its reports."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from orrery.operators import reports
from orrery.operators.money import net_revenue_kpis
from orrery.plans.star import Conformed
from orrery.sources.tables import Sources

ARRIVED = dt.datetime(2024, 4, 5, 2, 0)


@pytest.fixture(scope="module")
def star(spark):
    # Made-up regions, catalog, customers and sale lines for the test.
    regions = spark.createDataFrame([
        ("North America", "USA", "North America", 2), ("North America", "Canada", "North America", 3),
        ("Europe West", "UK", "Europe", 4), ("Europe West", "France", "Europe", 5),
        ("Europe Central", "Germany", "Europe", 6), ("Europe South", "Spain", "Europe", 7),
        ("Europe South", "Italy", "Europe", 8), ("Asia Pacific", "Australia", "Oceania", 9),
    ], "region_name string, country string, continent string, row_no bigint")
    products = spark.createDataFrame([
        ("PROD00001", "Phones Product 1", "Technology", "Phones", "176.36", None, "p.csv", 1),
        ("PROD00057", "Chairs Product 57", "Furniture", "Chairs", "1863.01", None, "p.csv", 2),
        ("PROD00117", "Paper Product 117", "Office Supplies", "Paper", "1165.73", None, "p.csv", 3),
    ], "product_id string, product_name string, category string, subcategory string, unit_price string, "
       "brand string, load_file string, record_no bigint")
    customers = spark.createDataFrame([
        ("CUST00001", "Customer 1", "Consumer", "USA", "Boston", "c.json", 1),
        ("CUST00002", "Customer 2", "Corporate", "UK", "Leeds", "c.json", 2),
        ("CUST00001", "Customer 1", "Home Office", "USA", "Boston", "c.json", 3),
    ], "customer_id string, customer_name string, segment string, country string, city string, "
       "load_file string, record_no bigint")
    lines = [
        ("SALE1", "2024-01-06", "CUST00001", "PROD00001", "North America", "2", "176.36", "0.10"),
        ("SALE2", "2024-01-08", "CUST00002", "PROD00057", "EUROPE WEST", "1", "1863.01", "0"),
        ("SALE3", "2024-04-01", "CUST00001", "PROD00117", "america", "3", "1165.73", None),
        ("SALE4", "2024-04-01", "CUST00001", "PROD99999", "North America", "1", "10.00", "0"),
        ("SALE5", "2024-04-02", "CUST99999", "PROD00001", "North America", "1", "176.36", "0"),
        ("SALE6", "2024-04-02", "CUST00002", "PROD00001", "Other", "1", "176.36", "0"),
        ("SALE7", "2024-04-03", "CUST00002", "PROD00001", "Europe West", "0", "176.36", "0"),
        ("SALE8", "2024-04-03", "CUST00002", "PROD00001", "Europe West", "1", "176.36", "1.50"),
    ]
    sales = spark.createDataFrame([(*r, "sales_20240405_000.csv", ARRIVED) for r in lines],
                                  "sale_id string, order_date string, customer_id string, product_id string, "
                                  "region string, quantity string, unit_price string, discount string, "
                                  "load_file string, arrived_at timestamp_ntz")
    return Conformed(Sources(sales, customers, products, regions))


def test_facts_and_rejects(star):
    facts = {r["order_id"]: r for r in star.facts.collect()}
    assert set(facts) == {"SALE1", "SALE2", "SALE3"}
    assert facts["SALE1"]["total_amount"] == Decimal("352.72")
    assert facts["SALE3"]["discount"] == Decimal("0.00")
    assert facts["SALE2"]["region_name"] == "Europe West"
    reasons = {r["sale_id"]: r["reject_reason"] for r in star.rejects.collect()}
    assert reasons == {"SALE4": "unknown_product", "SALE5": "unknown_customer", "SALE6": "unknown_region",
                       "SALE7": "bad_quantity", "SALE8": "bad_discount"}


def test_dimensions(star):
    assert star.customers.count() == 2
    assert star.customers.where("customer_id = 'CUST00001'").first()["segment"] == "Consumer"
    assert star.regions.count() == 5
    weekend = [r["full_date"] for r in star.dates.where("is_weekend").collect()]
    assert weekend == [dt.date(2024, 1, 6)]


def test_reports(star):
    cat = {r["category"]: (r["revenue"], r["order_count"]) for r in reports.revenue_by_category(star.facts, star.products).collect()}
    assert cat == {"Office Supplies": (Decimal("3497.19"), 1), "Furniture": (Decimal("1863.01"), 1),
                   "Technology": (Decimal("352.72"), 1)}
    months = [(r["year_month"], r["revenue"], r["unique_customers"]) for r in reports.monthly_sales_trend(star.facts).collect()]
    assert months == [("2024-01", Decimal("2215.73"), 2), ("2024-04", Decimal("3497.19"), 1)]
    share = {r["region_name"]: round(r["share_pct"], 1) for r in reports.region_revenue_share(star.facts).collect()}
    assert share == {"North America": 67.4, "Europe West": 32.6}
    kpi = reports.revenue_kpis(star.facts).first()
    assert kpi["total_revenue"] == Decimal("5712.92") and kpi["avg_monthly_revenue"] == pytest.approx(2856.46)
    assert net_revenue_kpis(star.facts).first()["net_revenue"] == Decimal("5677.65")


def test_loaded_plus_rejected_is_input(star):
    assert star.full_load_facts.count() + star.rejects.count() == star.sources.sales.count()
