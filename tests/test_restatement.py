"""Changes to stored sales, on a few made-up sale lines worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from orrery.operators import dimensions as dims
from orrery.operators import history
from orrery.operators.buyers import customer_balance, distinct_buyers
from orrery.operators.facts import LoadOptions, evaluate_lines, first_accepted_of_files, first_accepted_per_order
from orrery.operators.money import country_regions
from orrery.operators.reports import monthly_summary
from orrery.plans import restatement, warehouse
from orrery.plans.star import Conformed
from orrery.plans.warehouse import Warehouse
from orrery.session import materialize
from orrery.sources.tables import Sources

TS = dt.datetime(2026, 1, 1)
LINES = [  # sale, date, customer, product, region, quantity, price, discount, file (a day in 2025)
    ("S1", "2025-01-05", "C1", "P1", "North America", "1", "10.00", "0", "0110"),
    ("S1", "2025-02-05", "C1", "P1", "North America", "1", "10.00", "0.00", "0210"),  # moved to another month
    ("S2", "2025-01-06", "C2", "P1", "North America", "2", "10.00", "0.1", "0110"),
    ("S2", "2025-01-06", "C2", "P1", "North America", "2", "10.00", "0.10", "0210"),  # the same values again
    ("S3", "2025-03-01", "C1", "P2", "Nordics", "1", "5.00", None, "0310"),
    ("S3", "2025-03-01", "C1", "P2", "Nordics", "0", "5.00", None, "0311"),  # rejected, so it corrects nothing
    ("S4", "31/12/2024", "C1", "P1", "Nordics", "3", "2.00", "0", "0110"),
    ("S4", "31/12/2024", "C1", "P1", "Nordics", "3", "2.00", "0", "0110"),
    ("S5", "30/02/2025", "C1", "P1", "Nordics", "1", "2.00", "0", "0110"),
    ("S6", "2025-03-02", "C2", "P2", " Scandinavia ", "1", "7.00", "0", "0310"),  # in no region as it is
    ("S6", "2025-03-02", "C2", "P2", "North America", "1", "8.00", "0", "0311"),
]


def sales(spark, lines):
    rows = [(*r[:8], f"sales_2025{r[8]}_000.csv", dt.datetime(2025, int(r[8][:2]), int(r[8][2:]))) for r in lines]
    return spark.createDataFrame(rows, "sale_id string, order_date string, customer_id string, product_id string, region string, "
                                       "quantity string, unit_price string, discount string, load_file string, arrived_at timestamp_ntz")


@pytest.fixture(scope="module")
def sources(spark):
    customers = [("C1", "One", "Consumer", "USA", "Boston", "c", 1), ("C2", "Two", None, "Norway", None, "c", 2)]
    products = [("P1", "A", "Furniture", None, "10.00", "p", 1), ("P2", "B", "Technology", None, "5.00", "p", 2)]
    regions = [("North America", "USA", "America", 2), ("Nordics", "Norway", "Europe", 3)]
    return Sources(
        sales(spark, LINES),
        spark.createDataFrame(customers, "customer_id string, customer_name string, segment string, country string, city string, "
                                         "load_file string, record_no bigint"),
        spark.createDataFrame(products, "product_id string, product_name string, category string, subcategory string, "
                                        "unit_price string, load_file string, record_no bigint"),
        spark.createDataFrame(regions, "region_name string, country string, continent string, row_no bigint"))


@pytest.fixture
def loaded(spark, sources):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    wh.incremental_load(sources, TS)
    return wh


def facts(wh):
    """Order date, region and total of each stored sale; the summary must agree with them."""
    rows = wh.fact_rows()
    assert sorted(map(tuple, wh.table("monthly_sales").collect())) == sorted(map(tuple, monthly_summary(rows).collect()))
    assert rows.count() == rows.select("order_id").distinct().count()
    return {r["order_id"]: (str(r["order_date"]), r["region_name"], float(r["total_amount"]), r["load_file"][6:14]) for r in rows.collect()}


def rejects(wh):
    return sorted((r["sale_id"], r["reject_reason"]) for r in wh.table("sales_rejects").collect())


BEFORE = {"S1": ("2025-01-05", "North America", 10.0, "20250110"), "S2": ("2025-01-06", "North America", 20.0, "20250110"),
          "S3": ("2025-03-01", "Nordics", 5.0, "20250310"), "S6": ("2025-03-02", "North America", 8.0, "20250311")}
REFUSED = [("S3", "bad_quantity"), ("S4", "bad_date"), ("S4", "bad_date"), ("S5", "bad_date"), ("S6", "unknown_region")]


class Stopped(Exception):
    pass


def stop_at(monkeypatch, wh, method, call):
    """Let the given call of a warehouse's method fail before it does anything."""
    done, real = [], getattr(wh, method)

    def failing(*args, **kwargs):
        done.append(1)
        if len(done) == call:
            raise Stopped
        return real(*args, **kwargs)

    monkeypatch.setattr(wh, method, failing)


def test_corrections_move_a_sale_and_leave_other_months_alone(spark, sources, loaded, monkeypatch):
    assert facts(loaded) == BEFORE and rejects(loaded) == REFUSED
    aliases = Conformed(sources).aliases

    def files_on_disk():
        return sorted((f, os.path.getmtime(os.path.join(d, f))) for d, _, names in os.walk(loaded.location) if "2025-03" in d for f in names)

    untouched = files_on_disk()
    stop_at(monkeypatch, loaded, "replace_partitions", 1)
    with pytest.raises(Stopped):
        restatement.apply_corrections(loaded, sources.sales, aliases, TS)
    revised = {r["order_id"]: r["revised"] for r in restatement.apply_corrections(loaded, sources.sales, aliases, TS).collect()}
    assert revised == {"S1": True, "S2": False, "S3": False, "S6": False}
    after = BEFORE | {"S1": ("2025-02-05", "North America", 10.0, "20250210"), "S2": BEFORE["S2"][:3] + ("20250210",)}
    assert facts(loaded) == after and files_on_disk() == untouched
    current = loaded.physical("fact_sales")
    restatement.apply_corrections(loaded, sources.sales, aliases, TS)
    assert loaded.physical("fact_sales") == current and facts(loaded) == after
    again = Warehouse(spark, loaded.location, database="corrected_again")  # a catalog that doesn't know the tables
    assert facts(again) == after
    more = sales(spark, [("S9", "2025-03-09", "C1", "P1", "Nordics", "1", "1.00", "0", "0401")])
    again.incremental_load(Sources(more, sources.customers, sources.products, sources.regions), TS)
    assert facts(again) == after | {"S9": ("2025-03-09", "Nordics", 1.0, "20250401")}


def test_corrections_check_only_sales_with_several_lines(sources, loaded, monkeypatch):
    checked = []
    monkeypatch.setattr(restatement, "evaluate_lines", lambda lines, *args, **kwargs: checked.append(lines) or evaluate_lines(lines, *args, **kwargs))
    restatement.apply_corrections(loaded, sources.sales, Conformed(sources).aliases, TS)
    assert {r["sale_id"] for r in checked[0].collect()} == {"S1", "S2", "S3", "S4", "S6"}  # S5 has a single line


def test_a_withdrawal_works_its_facts_out_once(spark, sources, loaded, monkeypatch):
    given, restate = [], loaded.restate
    monkeypatch.setattr(loaded, "restate", lambda wanted, ts: given.append(wanted) or restate(wanted, ts))
    files = spark.createDataFrame([("sales_20250110_000.csv",)], "load_file string")
    restatement.withdraw_files(loaded, sources.sales, files, Conformed(sources).aliases, TS)
    assert given[0].inputFiles() and all("/wanted-" in f for f in given[0].inputFiles())
    assert {k: v[3] for k, v in facts(loaded).items()} == {"S1": "20250210", "S2": "20250210", "S3": "20250310", "S6": "20250311"}


def test_a_later_batch_writes_no_facts_of_stored_sales(spark, sources, loaded, monkeypatch):
    labels = []
    monkeypatch.setattr(warehouse, "materialize", lambda df, label: labels.append(label) or materialize(df, label))
    later = sales(spark, LINES[:2] + [("S9", "2025-03-09", "C1", "P1", "Nordics", "1", "1.00", "0", "0401")])
    loaded.incremental_load(replace(sources, sales=later), TS)
    assert "candidates" not in labels and facts(loaded) == BEFORE | {"S9": ("2025-03-09", "Nordics", 1.0, "20250401")}


def test_a_first_load_writes_no_copy_of_its_facts(spark, sources, monkeypatch):
    labels = []
    monkeypatch.setattr(warehouse, "materialize", lambda df, label: labels.append(label) or materialize(df, label))
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    wh.incremental_load(sources, TS)
    assert "keyed-facts" not in labels and facts(wh)


@pytest.mark.parametrize("stop", [None, ("write_facts", 1), ("write_snapshot", 2), ("write_snapshot", 3), ("write_snapshot", 4)])
def test_replay_moves_lines_once_wherever_it_stops(sources, loaded, monkeypatch, stop):
    aliases, options = Conformed(sources).aliases, LoadOptions(date_layouts=("dd/MM/yyyy",))
    if stop:
        stop_at(monkeypatch, loaded, *stop)
        with pytest.raises(Stopped):
            restatement.replay_rejects(loaded, aliases, options, TS)
    new = restatement.replay_rejects(loaded, aliases, options, TS)
    after = BEFORE | {"S4": ("2024-12-31", "Nordics", 6.0, "20250110")}
    assert facts(loaded) == after and rejects(loaded) == [r for r in REFUSED if r[0] != "S4"]
    if not stop:
        assert [r["order_id"] for r in new.collect()] == ["S4"]
        assert restatement.replay_rejects(loaded, aliases, options, TS).count() == 0 and facts(loaded) == after


@pytest.mark.parametrize("stop", [("write_facts", 1), ("append", 3), ("append", 4), ("refresh_monthly_sales", 1)])
def test_a_stopped_load_repeats_nothing(spark, sources, monkeypatch, stop):
    """However far a batch came, the index of stored sales fits the facts when it runs again."""
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    first = sources.sales.where("load_file = 'sales_20250110_000.csv'")
    wh.incremental_load(Sources(first, sources.customers, sources.products, sources.regions), TS)
    stop_at(monkeypatch, wh, *stop)
    with pytest.raises(Stopped):
        wh.incremental_load(sources, TS)
    wh.incremental_load(sources, TS)
    assert facts(wh) == BEFORE and rejects(wh) == REFUSED
    assert sorted(r["order_id"] for r in wh.table("sale_index").collect()) == sorted(BEFORE)


def test_a_small_batch_reads_few_parts_of_the_index_and_no_facts(spark, loaded):
    batch = spark.createDataFrame([("S1",), ("S7",)], "order_id string")
    found = loaded.stored_sales(batch)
    assert [r["order_id"] for r in found.collect()] == ["S1"]
    assert all("/sale_index" in f for f in found.inputFiles()) and len(found.inputFiles()) <= 2


def test_checked_lines_bring_the_keys_of_their_members(sources, loaded):
    """So that a load looks up customers and products once, not again for the facts."""
    lines = evaluate_lines(sources.sales, loaded.stored_lookups(Conformed(sources).aliases), keep=("arrived_at",))
    lines = materialize(lines, "lines")
    found = first_accepted_of_files(lines)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, first_accepted_per_order(lines).collect()))
    keyed = loaded.keyed_facts(found)
    stored = loaded.table("fact_sales").select(*keyed.columns)
    assert sorted(map(tuple, keyed.collect())) == sorted(map(tuple, stored.collect()))
    assert not any("/dim_customer" in f or "/dim_product" in f for f in keyed.inputFiles())


def test_date_layouts_are_an_option_of_any_load(spark, sources):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    wh.incremental_load(sources, TS, options=LoadOptions(date_layouts=("dd/MM/yyyy",)))
    assert facts(wh)["S4"][0] == "2024-12-31" and ("S5", "bad_date") in rejects(wh)


def test_withdrawn_files_leave_no_trace_and_stay_out(spark, sources, loaded):
    files = spark.createDataFrame([("sales_20250110_000.csv",), ("sales_20250311_000.csv",), ("sales_29990101_000.csv",)], "load_file string")
    aliases = Conformed(sources).aliases
    found = restatement.withdraw_files(loaded, sources.sales, files, aliases, TS)
    assert {r[0] for r in found.collect()} == {"S1", "S2", "S6"}
    rest = {r[0] for r in files.collect()}
    without = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    without.incremental_load(Sources(sources.sales.where(~F.col("load_file").isin(*rest)), sources.customers, sources.products, sources.regions), TS)
    assert facts(loaded) == facts(without) and rejects(loaded) == rejects(without) == [("S6", "unknown_region")]
    assert restatement.withdraw_files(loaded, sources.sales, files, aliases, TS).count() == 0
    assert loaded.incremental_load(sources, TS) == 0 and facts(loaded) == facts(without)


def test_corrected_regions_equal_a_load_with_them(spark, sources, loaded):
    options = LoadOptions(region_corrections=(("scandinavia", "Nordics"), ("north america", "Nowhere")))
    aliases = Conformed(sources).aliases
    old = {r["order_id"]: r["old_region"] for r in restatement.realign_regions(loaded, sources.sales, aliases, options, TS).collect()}
    assert old == {s: "North America" for s in ("S1", "S2", "S6")}
    fresh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    fresh.incremental_load(sources, TS, options=options)
    assert facts(loaded) == facts(fresh) == {"S3": BEFORE["S3"], "S6": ("2025-03-02", "Nordics", 7.0, "20250310")}
    assert rejects(loaded) == rejects(fresh)


def test_realigned_regions_look_up_only_lines_with_other_labels(sources, loaded, monkeypatch):
    written = {}
    monkeypatch.setattr(restatement, "materialize", lambda df, label: written.setdefault(label, materialize(df, label)))
    options = LoadOptions(region_corrections=(("scandinavia", "Nordics"),))
    restatement.realign_regions(loaded, sources.sales, Conformed(sources).aliases, options, TS)
    labels = {}
    for line in sources.sales.collect():
        labels.setdefault(line["sale_id"], set()).add((line["region"] or "").strip().lower() == "scandinavia")
    assert {r["sale_id"] for r in written["ids-with-other-labels"].collect()} == {s for s, own in labels.items() if len(own) == 2} == {"S6"}


def test_versions_follow_the_ends_of_days(spark, sources):
    members = Conformed(sources).dimension_rows(dims.CUSTOMER)
    day = dt.datetime
    changes = spark.createDataFrame([
        ("C1", None, "Corporate", None, None, day(2025, 1, 5, 9)), ("C1", None, "Home Office", None, None, day(2025, 1, 5, 10)),
        ("C1", None, "Home Office", None, None, day(2025, 1, 5, 10)),  # two changes in a day, one of them twice
        ("C1", None, None, None, "Lima", day(2025, 2, 1, 9)), ("C1", None, None, None, "Boston", day(2025, 2, 1, 23)),  # undone
        ("C1", None, "Consumer", None, None, day(2025, 3, 1)), ("C2", None, None, None, "Oslo", day(2025, 3, 1)),
        ("C2", None, None, None, "Bergen", day(2025, 3, 1)), ("C9", "Nobody", None, None, None, day(2025, 1, 1)),
    ], "customer_id string, customer_name string, segment string, country string, city string, changed_at timestamp_ntz")
    found = history.versions(dims.CUSTOMER, members, changes)
    rows = [(r["customer_id"], r["version"], str(r["valid_from"]), str(r["valid_to"]), r["segment"], r["city"])
            for r in found.orderBy("history_key").collect()]
    assert rows == [
        ("C1", 1, "None", "2025-01-05", "Consumer", "Boston"), ("C1", 2, "2025-01-05", "2025-03-01", "Home Office", "Boston"),
        ("C1", 3, "2025-03-01", "None", "Consumer", "Boston"), ("C2", 1, "None", "2025-03-01", None, None),
        ("C2", 2, "2025-03-01", "None", None, "Oslo")]
    assert sorted(r["history_key"] for r in found.collect()) == [1, 2, 3, 4, 5]
    credited = history.credited(Conformed(sources).facts, found, "customer_id")
    sums = {(r["customer_id"], r["version"]): (r["fact_count"], float(r["revenue"])) for r in credited.collect()}
    assert sums == {("C1", 1): (0, 0.0), ("C1", 2): (1, 10.0), ("C1", 3): (1, 5.0), ("C2", 1): (1, 20.0), ("C2", 2): (1, 8.0)}


def test_an_added_dimension_serves_later_loads(spark, sources):
    """Load, add two dimensions, load again: all facts have keys, those of values nobody described too."""
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    early = sources.sales.where(F.col("arrived_at") < F.lit("2025-03-01").cast("timestamp_ntz"))
    wh.incremental_load(Sources(early, sources.customers, sources.products, sources.regions), TS)
    files = sources.sales.groupBy("load_file").agg(F.min("arrived_at").alias("arrived_at"))
    wh.add_dimension("landing", files.where("load_file < 'sales_20250310'"), "load_file")
    wh.add_dimension("area", spark.createDataFrame([("Nordics", "cold")], "region_name string, climate string"), "region_name")
    wh.incremental_load(sources, TS)
    rows = wh.table("fact_sales").join(wh.table("dim_area"), "area_key").join(wh.table("dim_landing"), "landing_key").collect()
    assert {r["order_id"]: (r["climate"], r["arrived_at"] is None) for r in rows} == {
        "S1": (None, False), "S2": (None, False), "S3": ("cold", True), "S6": (None, True)}
    keys = {r["load_file"]: r["landing_key"] for r in wh.table("dim_landing").collect()}
    wh.add_dimension("landing", files, "load_file")
    now = wh.table("dim_landing").collect()
    assert {r["load_file"]: r["landing_key"] for r in now} == keys and all(r["arrived_at"] for r in now)
    restatement.apply_corrections(wh, sources.sales, Conformed(sources).aliases, TS)
    assert wh.table("fact_sales").where("landing_key IS NULL OR area_key IS NULL").count() == 0 and len(facts(wh)) == 4


# Made-up sales of members that no feed knows.
STRANGE = [("S7", "2025-04-01", None, "P9", "Atlantis", "1", "3.00", "0", "0401"),
           ("S8", "2025-04-01", "C2", "P1", "Atlantis", "1", "4.00", "0", "0401"),
           ("S9", "2025-04-01", "C2", "P9", "Nordics", "0", "4.00", "0", "0401")]


def members(wh):
    return {r["order_id"]: (r["product_id"], r["customer_id"], r["region_name"], r["known"]) for r in wh.fact_rows().collect()}


def test_unknown_members_get_placeholders(spark, sources):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    options = LoadOptions(country_regions=country_regions(sources.regions))
    strange = replace(sources, sales=sales(spark, LINES + STRANGE))
    wh.incremental_load(strange, TS, options=options)
    assert members(wh) == {
        "S1": ("P1", "C1", "North America", True), "S2": ("P1", "C2", "North America", True), "S3": ("P2", "C1", "Nordics", True),
        "S6": ("P2", "C2", "Nordics", False), "S7": ("Unknown", "Unknown", "Other", False), "S8": ("P1", "C2", "Nordics", False)}
    assert ("S9", "bad_quantity") in rejects(wh) and ("S7", "unknown_product") not in rejects(wh)
    assert wh.table("dim_product").where("product_key = 0").count() == 1
    # a later load without placeholders stores known members only, and a placeholder's id stays unknown
    later = [("S10", "2025-04-02", "C1", "P1", "Nordics", "1", "4.00", "0", "0402"),
             ("S11", "2025-04-02", "Unknown", "P1", "Nordics", "1", "4.00", "0", "0402")]
    wh.incremental_load(replace(sources, sales=sales(spark, LINES + STRANGE + later)), TS)
    assert members(wh)["S10"] == ("P1", "C1", "Nordics", True)
    assert ("S11", "unknown_customer") in rejects(wh)


def test_rejected_sales_replayed_under_placeholders(spark, sources):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    wh.incremental_load(replace(sources, sales=sales(spark, LINES + STRANGE)), TS)
    aliases = Conformed(sources).aliases
    options = LoadOptions(country_regions=country_regions(sources.regions))
    new = restatement.replay_rejects(wh, aliases, options, TS)
    assert sorted(r["order_id"] for r in new.collect()) == ["S7", "S8"]
    assert {k for k, v in members(wh).items() if not v[3]} == {"S7", "S8"}
    assert members(wh)["S1"] == ("P1", "C1", "North America", True)
    facts(wh)
    # corrections leave what is known of the others alone
    restatement.apply_corrections(wh, sales(spark, LINES + STRANGE), aliases, TS, options)
    assert members(wh)["S7"] == ("Unknown", "Unknown", "Other", False) and members(wh)["S2"][3]


def test_buyers_of_any_months_add_up(spark, sources, loaded):
    def check():
        rows = loaded.fact_rows().withColumn("year_month", F.date_format("order_date", "yyyy-MM"))
        for period in (F.col("year_month"), F.left("year_month", F.lit(4)), F.lit("all")):
            again = rows.groupBy(period.alias("period")).agg(F.count_distinct("customer_id"))
            summed = distinct_buyers(loaded.table("monthly_buyers"), period)
            assert sorted(map(tuple, summed.collect())) == sorted(map(tuple, again.collect()))

    assert customer_balance(loaded.keep_monthly_buyers().limit(0)).count() == 0
    check()
    restatement.apply_corrections(loaded, sources.sales, Conformed(sources).aliases, TS)  # moves a sale to another month
    check()
    later = [("S12", "2025-01-07", "C1", "P1", "Nordics", "1", "4.00", "0", "0801"),
             ("S13", "2025-08-01", "C2", "P1", "Nordics", "1", "4.00", "0", "0801")]
    loaded.incremental_load(replace(sources, sales=sales(spark, LINES + later)), TS)
    check()
    balance = {r[0]: tuple(r)[1:] for r in customer_balance(loaded.table("monthly_buyers")).collect()}
    assert list(sorted(balance)) == [f"2025-0{m}" for m in range(1, 9)]
    assert balance["2025-01"] == (2, 2, 0, 0, 2)
    assert balance["2025-06"] == (0, 0, 0, 2, 2)  # both bought last in March
    assert balance["2025-08"] == (1, 0, 1, 0, 2)
