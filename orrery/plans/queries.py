"""Jobs that read a source folder and return a result DataFrame.

Each function takes ``(spark, source_dir)``: the folder holds the landed
sources as Parquet tables (see :mod:`orrery.sources.tables`). Report jobs
derive the star from the sources lazily and aggregate it; load jobs write a
warehouse (see :mod:`orrery.plans.warehouse`) and report what they wrote.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.operators import buyers, history, money, profiling, quality, regions, reports
from orrery.operators import dimensions as dims
from orrery.operators.facts import FACT_COLUMNS, RAW_SALES_COLUMNS, LoadOptions, outcome
from orrery.plans import restatement
from orrery.plans.star import Conformed
from orrery.plans.warehouse import Warehouse
from orrery.session import materialize, scratch_dir
from orrery.sources.tables import Sources, read_table


def _star(spark: SparkSession, source_dir: str) -> Conformed:
    return Conformed(Sources.from_folder(spark, source_dir))


# ---------------------------------------------------------------- reports

def revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and number of sale lines per product category, largest first."""
    s = _star(spark, source_dir)
    return reports.revenue_by_category(s.facts, s.products)


def monthly_sales_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue and distinct buying customers, in calendar order."""
    return reports.monthly_sales_trend(_star(spark, source_dir).facts)


def sales_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and sale lines per canonical region."""
    return reports.sales_by_region(_star(spark, source_dir).facts)


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buying customers and their revenue per customer segment."""
    s = _star(spark, source_dir)
    return reports.customer_segments(s.facts, s.customers)


def quarterly_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per calendar quarter."""
    return reports.quarterly_performance(_star(spark, source_dir).facts)


def sales_summary_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five-way summary, also registered as the temporary view ``vw_sales_summary``."""
    s = _star(spark, source_dir)
    out = reports.sales_summary(s.facts, s.products, s.customers)
    out.createOrReplaceTempView("vw_sales_summary")
    return spark.table("vw_sales_summary")


def revenue_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total revenue and average revenue per month with sales."""
    return reports.revenue_kpis(_star(spark, source_dir).facts)


def region_revenue_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each region's percentage of revenue."""
    return reports.region_revenue_share(_star(spark, source_dir).facts)


def segment_revenue_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer segment's percentage of revenue."""
    s = _star(spark, source_dir)
    return reports.segment_revenue_share(s.facts, s.customers)


def top_products(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` best-selling product names by revenue."""
    s = _star(spark, source_dir)
    return reports.top_products(s.facts, s.products, n)


def top_customers(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` customer names with the highest lifetime revenue."""
    s = _star(spark, source_dir)
    return reports.top_customers(s.facts, s.customers, n)


def sales_by_continent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, sale lines and regions per continent."""
    s = _star(spark, source_dir)
    return reports.sales_by_continent(s.facts, s.regions)


def weekday_sales_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and sale lines per weekday, with the weekend flag."""
    s = _star(spark, source_dir)
    return reports.weekday_sales_profile(s.facts, s.dates)


def dashboard_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    """The six-panel sales dashboard and its KPI footer as one long table."""
    s = _star(spark, source_dir)
    return reports.dashboard_panels(s.facts, s.products, s.customers, reports.SALES_DASHBOARD, top_n=10)


def kpi_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four-panel KPI dashboard as one long table."""
    s = _star(spark, source_dir)
    return reports.dashboard_panels(s.facts, s.products, s.customers, reports.KPI_DASHBOARD, top_n=5)


# ---------------------------------------------------------------- shared helpers

def _scratch_warehouse(spark: SparkSession, label: str) -> Warehouse:
    """A new, empty warehouse in its own folder under the shared checkpoint folder."""
    return Warehouse(spark, scratch_dir(spark, label))


def _load_ts() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def _incremental(spark: SparkSession, source_dir: str, label: str, options: LoadOptions = LoadOptions()) -> Warehouse:
    wh = _scratch_warehouse(spark, label)
    wh.incremental_load(Sources.from_folder(spark, source_dir), _load_ts(), options=options)
    return wh


# ---------------------------------------------------------------- analyses


def net_sales_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross and net amount of every stored sale."""
    return money.net_sales_amount(_star(spark, source_dir).facts)


def net_revenue_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net revenue headline figures beside the gross ones."""
    return money.net_revenue_kpis(_star(spark, source_dir).facts)


def star_join_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each fact with the attributes of its product, date, customer and region."""
    s = _star(spark, source_dir)
    # One account can hold a tenth of the sales. Joins spread its lines over tasks only if the members come from a
    # table, not from the grouping that chose them.
    products, customers = materialize(s.products, "products"), materialize(s.customers, "customers")
    s.lookups = replace(s.lookups, product_ids=products.select("product_id"), customer_ids=customers.select("customer_id"))
    return money.star_join(s.facts, products, customers, s.regions, s.dates)


def customer_region_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer with the region of its country, 'Other' when unknown."""
    s = _star(spark, source_dir)
    return money.customer_region_lookup(s.customers, s.sources.regions)


# ---------------------------------------------------------------- load outcomes

def normalize_region_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct raw region label with its canonical region."""
    s = _star(spark, source_dir)
    return regions.normalize_region_labels(s.sources.sales, s.aliases)


def load_audit_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines per load outcome: loaded or the first broken rule."""
    ev = _star(spark, source_dir).evaluated(keep=())
    return ev.groupBy(outcome(ev).alias("outcome")).agg(F.count(F.lit(1)).alias("line_count"))


def load_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landed file: lines received, loaded and rejected, and loaded revenue."""
    ev = _star(spark, source_dir).evaluated(keep=("arrived_at",))
    ok = F.col("reject_reason").isNull()
    total = F.bround(F.col("_qty").cast("decimal(10,0)") * F.col("_price"), 2)
    return ev.groupBy("load_file").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(ok).alias("loaded"),
        F.count_if(~ok).alias("rejected"),
        F.coalesce(F.sum(F.when(ok, total)), F.lit(0)).cast("decimal(22,2)").alias("loaded_revenue"),
    )


def sale_version_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales sent with differing contents and the file whose version was stored."""
    sources = Sources.from_folder(spark, source_dir, spread_sales=False)
    repeated = materialize(profiling.repeated_sales(sources.sales), "repeated-sales")
    return profiling.sale_version_conflicts(repeated, Conformed(replace(sources, sales=repeated)).facts)


def arrival_lag_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines per day of lag between order date and file arrival."""
    return profiling.arrival_lag_profile(Sources.from_folder(spark, source_dir).sales)


# ---------------------------------------------------------------- quality

def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing required values among rows about to be loaded."""
    return _not_null(Conformed(Sources.from_folder(spark, source_dir, spread_sales=False)))


def _not_null(s: Conformed) -> DataFrame:
    return quality.check_not_null(s.sources.sales, s.products, s.customers, s.sources.regions)


def check_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values outside the warehouse's allowed ranges."""
    return _ranges(Conformed(Sources.from_folder(spark, source_dir, spread_sales=False)))


def _ranges(s: Conformed) -> DataFrame:
    return quality.check_ranges(s.sources.sales, s.products)


def check_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Natural keys occurring more than once in the sources."""
    return _unique(Sources.from_folder(spark, source_dir, spread_sales=False))


def _unique(src: Sources) -> DataFrame:
    return quality.check_unique_keys(src.sales, src.customers, src.products, src.regions)


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product, customer and region references that match no dimension member."""
    return _references(Conformed(Sources.from_folder(spark, source_dir, spread_sales=False)))


def _references(s: Conformed) -> DataFrame:
    return quality.check_foreign_keys(s.sources.sales, s.lookups.product_ids, s.lookups.customer_ids, s.aliases)


def check_types_lengths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source values that do not fit their warehouse column."""
    return _types(Sources.from_folder(spark, source_dir, spread_sales=False))


def _types(src: Sources) -> DataFrame:
    return quality.check_types_lengths(src.sales, src.customers, src.products)


def data_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """All data-quality checks in one report."""
    s = Conformed(Sources.from_folder(spark, source_dir, spread_sales=False))
    return quality.data_quality_report(_not_null(s), _ranges(s), _types(s.sources), _unique(s.sources),
                                       _references(s))


# ---------------------------------------------------------------- source profiles

def source_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of each source."""
    src = Sources.from_folder(spark, source_dir)
    return profiling.source_row_counts(src.sales, src.customers, src.products, src.regions)


def source_sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Control totals on the raw sales feed."""
    return profiling.source_sales_summary(Sources.from_folder(spark, source_dir).sales)


def products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products per catalog category."""
    return profiling.products_per_category(_star(spark, source_dir).products)


def customers_per_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw customer records per segment."""
    return profiling.customers_per_segment(Sources.from_folder(spark, source_dir).customers)


def distinct_source_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct raw values of the matched-on columns."""
    src = Sources.from_folder(spark, source_dir)
    return profiling.distinct_source_values(src.sales, src.products)


def source_data_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts, control totals and breakdowns of the raw sources in one report."""
    return profiling.source_data_summary(
        source_row_counts(spark, source_dir), source_sales_summary(spark, source_dir),
        products_per_category(spark, source_dir), customers_per_segment(spark, source_dir))


# ---------------------------------------------------------------- loads into a warehouse

def _dimension_job(spark: SparkSession, source_dir: str, spec: dims.DimensionSpec) -> DataFrame:
    wh = _scratch_warehouse(spark, spec.name)
    wh.load_dimensions(_star(spark, source_dir), _load_ts(), only=(spec.name,))
    return wh.table(spec.name).select(*spec.columns)


def load_dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the product dimension into a new warehouse and return its members."""
    return _dimension_job(spark, source_dir, dims.PRODUCT)


def load_dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the customer dimension into a new warehouse and return its members."""
    return _dimension_job(spark, source_dir, dims.CUSTOMER)


def load_dim_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the region dimension into a new warehouse and return its members."""
    return _dimension_job(spark, source_dir, dims.REGION)


def build_date_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the date dimension into a new warehouse and return its rows."""
    return _dimension_job(spark, source_dir, dims.DATE)


def _full(spark: SparkSession, source_dir: str, label: str) -> Warehouse:
    wh = _scratch_warehouse(spark, label)
    wh.full_load(Sources.from_folder(spark, source_dir), _load_ts())
    return wh


def warehouse_full_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full load into a new warehouse; one row per written table with its row count."""
    wh = _full(spark, source_dir, "full-load")
    names = ("dim_product", "dim_customer", "dim_region", "dim_date", "fact_sales", "sales_rejects", "monthly_sales")
    parts = [wh.table(n).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
             for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full load; the stored facts with their natural ids."""
    return _full(spark, source_dir, "fact-load").fact_rows()


def split_rejected_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full load; the stored rejects with their reasons."""
    wh = _full(spark, source_dir, "rejects")
    return wh.table("sales_rejects").select(*RAW_SALES_COLUMNS, "reject_reason")


def warehouse_incremental_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeatable load of the landed files in arrival order; the stored facts."""
    return _incremental(spark, source_dir, "incremental").fact_rows()


def load_unknown_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeatable load that takes sales of unknown products, customers and regions under placeholder members."""
    by_country = money.country_regions(read_table(spark, source_dir, "region_sheet"))
    return _incremental(spark, source_dir, "unknown-members", LoadOptions(country_regions=by_country)).fact_rows()


def active_customer_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeatable load; active, new, returned and lapsed customers per month from the stored summary of buyers."""
    return buyers.customer_balance(_incremental(spark, source_dir, "balance").keep_monthly_buyers())


def monthly_sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeatable load; the stored monthly summary, read by name."""
    return _incremental(spark, source_dir, "monthly").table("monthly_sales")


def cluster_fact_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Re-cluster the stored facts by month, customer and product; per-month figures of the new table."""
    wh = _incremental(spark, source_dir, "cluster")
    before = wh.table("fact_sales").groupBy("year_month").agg(
        F.count(F.lit(1)).alias("fact_count"), F.sum("total_amount").cast("decimal(22,2)").alias("revenue")).collect()
    wh.cluster_facts()
    after = wh.table("fact_sales").groupBy("year_month").agg(
        F.count(F.lit(1)).alias("fact_count"), F.sum("total_amount").cast("decimal(22,2)").alias("revenue"))
    if sorted(map(tuple, before)) != sorted(map(tuple, after.collect())):
        raise RuntimeError("re-clustering changed the fact table's per-month figures")
    return after


def analyze_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Collect catalog statistics on the stored tables; per table and column figures."""
    wh = _incremental(spark, source_dir, "analyze")
    wh.analyze()
    tables = {
        "dim_product": wh.table("dim_product").select(*dims.PRODUCT.columns),
        "dim_customer": wh.table("dim_customer").select(*dims.CUSTOMER.columns),
        "dim_region": wh.table("dim_region").select(*dims.REGION.columns),
        "dim_date": wh.table("dim_date").select(*dims.DATE.columns),
        "fact_sales": wh.table("fact_sales").select(
            "order_id", "product_key", "date_key", "customer_key", "region_key", "quantity", "unit_price", "discount",
            "total_amount", "load_file"),
    }
    return table_profiles(tables)


def table_profiles(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, nulls (exact) and distinct values (HyperLogLog, 1% error)."""
    parts = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for c in df.columns:
            aggs += [F.count_if(F.col(c).isNull()).alias(f"n_{c}"), F.approx_count_distinct(c, 0.01).alias(f"d_{c}")]
        row = df.agg(*aggs)
        cols = [F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").cast("long").alias("null_count"),
                         F.col(f"d_{c}").cast("double").alias("distinct_count")) for c in df.columns]
        parts.append(row.select(F.lit(name).alias("table_name"), F.col("_rows").alias("row_count"),
                                F.explode(F.array(*cols)).alias("_c"))
                     .select("table_name", "_c.column_name", "row_count", "_c.null_count", "_c.distinct_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _dimension_update(spark: SparkSession, source_dir: str, spec: dims.DimensionSpec, updates: str) -> DataFrame:
    wh = _scratch_warehouse(spark, f"{spec.name}-update")
    wh.load_dimensions(_star(spark, source_dir), _load_ts(), only=(spec.name,))
    changes = read_table(spark, source_dir, updates)
    updated = wh.update_dimension(spec, changes, _load_ts())
    return updated.select(*spec.columns, "changed")


def product_dimension_update(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the product attribute changes to the stored product dimension."""
    return _dimension_update(spark, source_dir, dims.PRODUCT, "product_updates")


def customer_dimension_update(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the customer attribute changes to the stored customer dimension."""
    return _dimension_update(spark, source_dir, dims.CUSTOMER, "customer_updates")


def add_dimension_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add a landed-file dimension and its key on the facts, backfilled for stored facts."""
    wh = _incremental(spark, source_dir, "add-dimension")
    sales = read_table(spark, source_dir, "sales_feed")
    wh.add_dimension("load_file", sales.groupBy("load_file").agg(F.min("arrived_at").alias("arrived_at")), "load_file")
    f = wh.table("fact_sales")
    return f.groupBy("load_file_key").agg(F.count(F.lit(1)).alias("fact_count")).join(
        wh.table("dim_load_file").select("load_file_key", "load_file", "arrived_at"), "load_file_key", "left")


# ---------------------------------------------------------------- changes to stored sales

REGION_CORRECTIONS = (
    ("southern europe", "Europe West"), ("southeast asia", "Asia Pacific"), ("apac", "Asia Pacific"),
    ("latam", "South America"), ("nord-amerika", "North America"), ("scandinavia", "Nordics"),
)


def apply_sale_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeatable load, then the corrected lines of later files; the stored facts and whether they were revised."""
    wh, s = _incremental(spark, source_dir, "corrections"), _star(spark, source_dir)
    return restatement.apply_corrections(wh, s.sources.sales, s.aliases, _load_ts())


def customer_history_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeatable load, then the dated versions of every customer with the sales that fell into each."""
    wh = _incremental(spark, source_dir, "history")
    versions = wh.load_history(dims.CUSTOMER, read_table(spark, source_dir, "customer_updates"))
    # stored customers are told apart by their keys, so no ids are looked up
    days = wh.table("dim_date").select("date_key", F.col("full_date").alias("order_date"))
    facts = wh.table("fact_sales").select("customer_key", "date_key", "total_amount").join(days, "date_key")
    found = history.credited(facts, versions, "customer_key")
    return found.select("customer_id", "version", "valid_from", "valid_to", *dims.CUSTOMER.attributes, "fact_count", "revenue")


def replay_rejected_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeatable load, then the rejected lines again, with dates like 31/12/2024 accepted; the new facts."""
    wh = _incremental(spark, source_dir, "replay")
    options = LoadOptions(date_layouts=("dd/MM/yyyy",))
    return restatement.replay_rejects(wh, _star(spark, source_dir).aliases, options, _load_ts())


def withdraw_sales_files(spark: SparkSession, source_dir: str, first: str = "2025-03-01", end: str = "2025-04-01") -> DataFrame:
    """Repeatable load, then without the files that landed from ``first`` to before ``end``; the facts that are stored then."""
    wh, s = _incremental(spark, source_dir, "withdrawal"), _star(spark, source_dir)
    landed = F.to_date("arrived_at")
    files = s.sources.sales.where((landed >= F.lit(first).cast("date")) & (landed < F.lit(end).cast("date"))).select("load_file")
    concerned = restatement.withdraw_files(wh, s.sources.sales, files, s.aliases, _load_ts())
    restored = concerned.withColumn("restored", F.lit(True))
    return wh.fact_rows().join(restored, "order_id", "left").fillna(False, ["restored"])


def realign_sales_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeatable load, then with corrected region labels; the stored facts and their regions before."""
    wh, s = _incremental(spark, source_dir, "regions"), _star(spark, source_dir)
    options = LoadOptions(region_corrections=REGION_CORRECTIONS)
    before = restatement.realign_regions(wh, s.sources.sales, s.aliases, options, _load_ts()).withColumn("_moved", F.lit(True))
    rows = wh.fact_rows().join(before, "order_id", "left")
    return rows.select(*FACT_COLUMNS, F.when(F.col("_moved"), F.col("old_region")).otherwise(F.col("region_name")).alias("old_region"))


# ---------------------------------------------------------------- exports
