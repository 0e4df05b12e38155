"""Stored-warehouse behaviour: repeatable loads, refresh, updates, re-clustering."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orrery.operators import dimensions as dims
from orrery.operators.reports import monthly_summary, sales_summary
from orrery.plans.warehouse import MissingColumnsError, Warehouse
from orrery.sources.tables import Sources

TS = dt.datetime(2026, 1, 1)


@pytest.fixture(scope="module")
def sources(spark, sf_small):
    return Sources.from_folder(spark, sf_small)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_incremental_load_is_repeatable_and_resumable(spark, sources):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    first_half = sources.sales.where(F.col("arrived_at") < F.lit("2025-01-01").cast("timestamp_ntz"))
    wh.incremental_load(Sources(first_half, sources.customers, sources.products, sources.regions), TS)
    wh.incremental_load(sources, TS, files_per_batch=50)
    after = _rows(wh.fact_rows())
    assert wh.incremental_load(sources, TS) == 0
    assert _rows(wh.fact_rows()) == after
    ids = [r[0] for r in after]
    assert len(ids) == len(set(ids))

    one_shot = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    one_shot.incremental_load(sources, TS)
    assert _rows(one_shot.fact_rows()) == after
    assert _rows(wh.table("monthly_sales")) == _rows(monthly_summary(wh.fact_rows()))
    summary = sales_summary(wh.fact_rows(), wh.table("dim_product"), wh.table("dim_customer"))
    assert Counter(map(tuple, wh.table("vw_sales_summary").collect())) == Counter(map(tuple, summary.collect()))


def test_dimension_update_keeps_keys(spark, sources, sf_small):
    from orrery.plans.star import Conformed
    from orrery.sources.tables import read_table

    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    wh.load_dimensions(Conformed(sources), TS, only=("dim_product",))
    before = {r["product_id"]: r for r in wh.table("dim_product").collect()}
    updated = wh.update_dimension(dims.PRODUCT, read_table(spark, sf_small, "product_updates"), TS)
    after = {r["product_id"]: r for r in updated.collect()}
    assert set(before) == set(after)
    for pid, row in after.items():
        assert row["product_key"] == before[pid]["product_key"]
        assert row["created_at"] == before[pid]["created_at"]
        if not row["changed"]:
            assert row["unit_price"] == before[pid]["unit_price"]

    pid = min(before)
    changes = spark.createDataFrame(
        [(pid, "Old name", None, None, None, dt.datetime(2025, 1, 1)), (pid, "New name", None, None, None, dt.datetime(2025, 1, 3)),
         (pid, None, "Furniture", None, None, dt.datetime(2025, 1, 2)), ("nobody", "x", None, None, None, TS)],
        "product_id string, product_name string, category string, subcategory string, unit_price decimal(10,2), changed_at timestamp")
    wh.update_dimension(dims.PRODUCT, changes, TS)
    now = {r["product_id"]: r for r in wh.table("dim_product").collect()}
    assert (now[pid]["product_name"], now[pid]["category"]) == ("New name", "Furniture")
    assert now[pid]["unit_price"] == after[pid]["unit_price"]
    assert len(now) == len(before)


def test_cluster_keeps_rows(spark, sources):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    wh.incremental_load(sources, TS)
    before = _rows(wh.table("fact_sales").drop("created_at"))
    wh.cluster_facts()
    assert _rows(wh.table("fact_sales").drop("created_at")) == before


def test_missing_columns_named_before_any_write(spark, sources):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    broken = Sources(sources.sales.drop("discount", "region"), sources.customers, sources.products, sources.regions)
    with pytest.raises(MissingColumnsError, match="region, discount"):
        wh.full_load(broken, TS)
    assert not wh.exists("dim_product")


def test_create_star_schema_keeps_tables_unless_asked(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    wh.create_star_schema()
    assert wh.table("fact_sales").count() == 0
    assert dict(wh.table("dim_product").dtypes)["unit_price"] == "decimal(10,2)"
    first = wh.physical("dim_region")
    wh.create_star_schema()
    assert wh.physical("dim_region") == first
    wh.create_star_schema(drop=True)
    assert wh.physical("dim_region") != first
    assert spark.catalog.getTable(wh.physical("fact_sales")).description


def test_stored_warehouse_opens_again(spark, sf_small):
    """Under the same name, and in a catalog that doesn't know its tables yet."""
    folder = tempfile.mkdtemp(prefix="wh-")
    wh = Warehouse(spark, folder)
    sources = Sources.from_folder(spark, sf_small)
    wh.incremental_load(sources, TS)
    before = wh.fact_rows().count(), wh.table("monthly_sales").count()
    for again in (Warehouse(spark, folder), Warehouse(spark, folder, database="reopened_warehouse")):
        assert again.incremental_load(sources, TS) == 0
        assert (again.fact_rows().count(), again.table("monthly_sales").count()) == before


def test_second_full_load_keeps_its_rejects(spark, sf_small):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    sources = Sources.from_folder(spark, sf_small)
    first = wh.full_load(sources, TS)
    wh.full_load(sources, TS)
    assert wh.table("sales_rejects").count() == 2 * first.rejected_lines


def test_writes_go_on_after_a_stopped_rewrite(spark):
    """A write that was stopped leaves an unfinished folder, which later writes must pass by."""
    folder = tempfile.mkdtemp(prefix="wh-")
    wh = Warehouse(spark, folder)
    wh.write_snapshot("notes", spark.range(3))
    spark.range(1).write.parquet(f"{folder}/notes__v2/_temporary/0")
    assert wh.table("notes").count() == 3
    wh.write_snapshot("notes", spark.range(5))
    wh.append("notes", spark.range(2))
    assert wh.table("notes").count() == 7


def test_summary_snapshots_do_not_pile_up(spark, sources):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    wh.incremental_load(sources, TS)
    before = _rows(wh.table("monthly_sales"))
    for _ in range(3):
        wh.refresh_monthly_sales()
    assert _rows(wh.table("monthly_sales")) == before
    assert spark.sql(f"SHOW TABLES IN {wh.db} LIKE 'monthly_sales__v*'").count() == 2


def test_full_load_makes_no_copy_of_its_staged_facts(spark, sources, monkeypatch):
    from orrery.plans import warehouse

    written, real = [], warehouse.materialize
    monkeypatch.setattr(warehouse, "materialize", lambda df, label="stage": written.append(label) or real(df, label))
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    report = wh.full_load(sources, TS)
    assert wh.table("fact_sales").count() == report.loaded_lines
    assert not [label for label in written if "facts" in label]
