"""Sales reports over the star.

Every report is a function of fact rows (natural ids plus measures) and the
dimension members it needs. Sums and counts are first taken per dimension
id on the facts, which Spark combines map side, so the join to a dimension
sees one row per product or customer rather than one per sale; only then are
rows grouped by the dimension's attribute. Revenue is the sum of the gross
``total_amount`` and is returned as ``decimal(22,2)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orrery.functions.labels import share_pct, year_month_label, year_quarter_label
from orrery.session import materialize

REVENUE_TYPE = "decimal(22,2)"


def _revenue(col: str | Column = "total_amount") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c).cast(REVENUE_TYPE)


def _lines(facts: DataFrame) -> Column:
    """Number of sale lines: counted on facts, summed on a reduced grain."""
    return F.sum("lines") if "lines" in facts.columns else F.count(F.lit(1))


def reduce_grain(facts: DataFrame) -> DataFrame:
    """Facts summed per (order date, region, product, customer), with their line count.

    Every report in this module reads this grain exactly as it reads facts
    (sums stay sums, line counts become sums of ``lines``, distinct customers
    are unchanged). A dashboard built from one reduced grain shuffles the facts
    once: Spark reuses that exchange for every panel.
    """
    return facts.groupBy("order_date", "region_name", "product_id", "customer_id").agg(
        F.sum("total_amount").alias("total_amount"),
        F.sum("quantity").alias("quantity"),
        F.count(F.lit(1)).alias("lines"),
    )


def _per_id(facts: DataFrame, id_col: str) -> DataFrame:
    """Revenue, lines and units per dimension id (pre-aggregation before a join)."""
    return facts.groupBy(id_col).agg(
        F.sum("total_amount").alias("_revenue"),
        _lines(facts).alias("_lines"),
        F.sum("quantity").alias("_units"),
    )


def revenue_by_category(facts: DataFrame, products: DataFrame) -> DataFrame:
    """``category, revenue, order_count``; revenue descending, category ascending."""
    per_product = _per_id(facts, "product_id").join(products.select("product_id", "category"), "product_id")
    return (
        per_product.groupBy("category")
        .agg(_revenue("_revenue").alias("revenue"), F.sum("_lines").cast("long").alias("order_count"))
        .orderBy(F.desc("revenue"), F.asc("category"))
    )


def monthly_sales_trend(facts: DataFrame) -> DataFrame:
    """``year, month, revenue, unique_customers, year_month`` in calendar order."""
    d = F.col("order_date")
    return (
        facts.groupBy(F.year(d).alias("year"), F.month(d).alias("month"))
        .agg(_revenue().alias("revenue"), F.count_distinct("customer_id").alias("unique_customers"))
        .withColumn("year_month", year_month_label(F.col("year"), F.col("month")))
        .orderBy("year", "month")
    )


def sales_by_region(facts: DataFrame) -> DataFrame:
    """``region_name, revenue, orders``; revenue descending, name ascending."""
    return (
        facts.groupBy("region_name")
        .agg(_revenue().alias("revenue"), _lines(facts).cast("long").alias("orders"))
        .orderBy(F.desc("revenue"), F.asc("region_name"))
    )


def customer_segments(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """``segment, customer_count, total_revenue`` over buying customers; null segment is a group."""
    per_customer = _per_id(facts, "customer_id").join(customers.select("customer_id", "segment"), "customer_id")
    return (
        per_customer.groupBy("segment")
        .agg(F.count(F.lit(1)).alias("customer_count"), _revenue("_revenue").alias("total_revenue"))
        .orderBy(F.desc("total_revenue"), F.asc("segment"))
    )


def quarterly_performance(facts: DataFrame) -> DataFrame:
    """``year, quarter, revenue, year_quarter`` in calendar order."""
    d = F.col("order_date")
    return (
        facts.groupBy(F.year(d).alias("year"), F.quarter(d).alias("quarter"))
        .agg(_revenue().alias("revenue"))
        .withColumn("year_quarter", year_quarter_label(F.col("year"), F.col("quarter")))
        .orderBy("year", "quarter")
    )


def sales_by_continent(facts: DataFrame, regions: DataFrame) -> DataFrame:
    """``continent, revenue, orders, regions``; revenue descending, continent ascending.

    Facts are reduced to one row per region before the (tiny) region
    dimension is joined; a region's continent is that of its first sheet row.
    """
    per_region = facts.groupBy("region_name").agg(
        F.sum("total_amount").alias("_revenue"), _lines(facts).alias("_lines"))
    joined = per_region.join(regions.select("region_name", "continent"), "region_name")
    return (
        joined.groupBy("continent")
        .agg(_revenue("_revenue").alias("revenue"), F.sum("_lines").cast("long").alias("orders"),
             F.count(F.lit(1)).alias("regions"))
        .orderBy(F.desc("revenue"), F.asc("continent"))
    )


def weekday_sales_profile(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """``day_of_week, is_weekend, revenue, orders, days`` with Monday first.

    Facts are reduced to one row per order date, then joined to the date
    dimension for the weekday attributes; ``days`` counts dates with sales.
    """
    per_day = facts.groupBy("order_date").agg(F.sum("total_amount").alias("_revenue"), _lines(facts).alias("_lines"))
    joined = per_day.join(dates.select(F.col("full_date").alias("order_date"), "day_of_week", "is_weekend"),
                          "order_date")
    return (
        joined.groupBy("day_of_week", "is_weekend")
        .agg(_revenue("_revenue").alias("revenue"), F.sum("_lines").cast("long").alias("orders"),
             F.count(F.lit(1)).alias("days"), F.min(F.weekday("order_date")).alias("_wd"))
        .orderBy("_wd").drop("_wd")
    )


def sales_summary(facts: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """The five-way summary by year, month, region, category and segment.

    Facts are first reduced to one row per (month, region, product, customer),
    which is what the dimension joins then see.
    """
    d = F.col("order_date")
    reduced = facts.groupBy(
        F.year(d).alias("year"), F.month(d).alias("month"), "region_name", "product_id", "customer_id"
    ).agg(
        _lines(facts).alias("_lines"),
        F.sum("quantity").alias("_units"),
        F.sum("total_amount").alias("_revenue"),
    )
    joined = reduced.join(products.select("product_id", "category"), "product_id").join(
        customers.select("customer_id", "segment"), "customer_id"
    )
    out = joined.groupBy("year", "month", "region_name", "category", "segment").agg(
        F.sum("_lines").cast("long").alias("total_orders"),
        F.sum("_units").cast("long").alias("total_quantity"),
        _revenue("_revenue").alias("total_revenue"),
        F.count_distinct("customer_id").alias("_customers"),
    )
    return out.withColumn(
        "avg_revenue_per_customer", F.try_divide(F.col("total_revenue").cast("double"), F.col("_customers").cast("double"))
    ).drop("_customers")


def revenue_kpis(facts: DataFrame) -> DataFrame:
    """One row: total revenue, months with sales, and revenue per such month."""
    d = F.col("order_date")
    agg = facts.agg(
        F.coalesce(_revenue(), F.lit(0).cast(REVENUE_TYPE)).alias("total_revenue"),
        F.count_distinct(F.year(d), F.month(d)).alias("months_with_sales"),
    )
    return agg.withColumn(
        "avg_monthly_revenue",
        F.when(F.col("months_with_sales") > 0,
               F.col("total_revenue").cast("double") / F.col("months_with_sales").cast("double")),
    )


def with_share(report: DataFrame, revenue_col: str) -> DataFrame:
    """Add ``share_pct``: 100 * revenue / all revenue of the (already aggregated) report."""
    everything = Window.partitionBy()
    return report.withColumn("share_pct", share_pct(F.col(revenue_col), F.sum(revenue_col).over(everything)))


def region_revenue_share(facts: DataFrame) -> DataFrame:
    """``region_name, revenue, share_pct``."""
    return with_share(sales_by_region(facts).select("region_name", "revenue"), "revenue")


def segment_revenue_share(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """``segment, total_revenue, share_pct``."""
    return with_share(customer_segments(facts, customers).select("segment", "total_revenue"), "total_revenue")


def _ranked(report: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based ``position``.

    ``orderBy().limit()`` plans as a top-k (each partition keeps its best n
    before one task merges them), so the ranking window only sees n rows.
    """
    top = report.orderBy(*order).limit(n)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_products(facts: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """``position, product_name, revenue, units_sold`` for the best ``n`` names."""
    per_product = _per_id(facts, "product_id").join(products.select("product_id", "product_name"), "product_id")
    by_name = per_product.groupBy("product_name").agg(
        _revenue("_revenue").alias("revenue"), F.sum("_units").cast("long").alias("units_sold")
    )
    ranked = _ranked(by_name, [F.desc("revenue"), F.asc("product_name")], n)
    return ranked.select("position", "product_name", "revenue", "units_sold")


def top_customers(facts: DataFrame, customers: DataFrame, n: int = 10) -> DataFrame:
    """``position, customer_name, lifetime_value`` for the best ``n`` names."""
    per_customer = _per_id(facts, "customer_id").join(customers.select("customer_id", "customer_name"), "customer_id")
    by_name = per_customer.groupBy("customer_name").agg(_revenue("_revenue").alias("lifetime_value"))
    ranked = _ranked(by_name, [F.desc("lifetime_value"), F.asc("customer_name")], n)
    return ranked.select("position", "customer_name", "lifetime_value")


def monthly_summary(facts: DataFrame) -> DataFrame:
    """``year, month, monthly_revenue, unique_customers, total_orders``."""
    d = F.col("order_date")
    return facts.groupBy(F.year(d).alias("year"), F.month(d).alias("month")).agg(
        _revenue().alias("monthly_revenue"),
        F.count_distinct("customer_id").alias("unique_customers"),
        _lines(facts).cast("long").alias("total_orders"),
    )


def _panel(name: str, report: DataFrame, label: Column, value: Column, order: list[Column]) -> DataFrame:
    """Rows of one dashboard panel: ``panel, position, label, value``."""
    w = Window.orderBy(*order)
    return report.select(
        F.lit(name).alias("panel"),
        F.row_number().over(w).cast("int").alias("position"),
        label.cast("string").alias("label"),
        value.cast("double").alias("value"),
    )


def dashboard_panels(facts: DataFrame, products: DataFrame, customers: DataFrame,
                     panels: tuple[str, ...], top_n: int) -> DataFrame:
    """The named panels of a dashboard as one long table.

    Each panel is an aggregated report of at most a few hundred rows, so its
    position window runs over aggregated rows only. All panels read one
    reduced grain of the facts, computed once and checkpointed, so the facts
    are evaluated once for the whole dashboard.
    """
    facts = materialize(reduce_grain(facts))
    built: list[DataFrame] = []
    for name in panels:
        if name == "category":
            r = revenue_by_category(facts, products)
            built.append(_panel(name, r, F.col("category"), F.col("revenue"),
                                [F.desc("revenue"), F.asc("category")]))
        elif name == "monthly":
            r = monthly_sales_trend(facts)
            built.append(_panel(name, r, F.col("year_month"), F.col("revenue"), [F.asc("year"), F.asc("month")]))
        elif name == "region":
            r = sales_by_region(facts)
            built.append(_panel(name, r, F.col("region_name"), F.col("revenue"),
                                [F.desc("revenue"), F.asc("region_name")]))
        elif name == "top_products":
            r = top_products(facts, products, top_n)
            built.append(_panel(name, r, F.col("product_name"), F.col("revenue"), [F.asc("position")]))
        elif name == "segment":
            r = customer_segments(facts, customers)
            built.append(_panel(name, r, F.col("segment"), F.col("total_revenue"),
                                [F.desc("total_revenue"), F.asc("segment")]))
        elif name == "quarterly":
            r = quarterly_performance(facts)
            built.append(_panel(name, r, F.col("year_quarter"), F.col("revenue"), [F.asc("year"), F.asc("quarter")]))
        elif name == "kpi":
            k = revenue_kpis(facts)
            kpis = k.select(F.stack(F.lit(2), F.lit(1), F.lit("total_revenue"), F.col("total_revenue").cast("double"),
                                    F.lit(2), F.lit("avg_monthly_revenue"), F.col("avg_monthly_revenue"))
                            .alias("_pos", "_label", "_value"))
            built.append(_panel(name, kpis, F.col("_label"), F.col("_value"), [F.asc("_pos")]))
        else:
            raise ValueError(f"unknown dashboard panel {name!r}")
    out = built[0]
    for b in built[1:]:
        out = out.unionByName(b)
    return out


SALES_DASHBOARD = ("category", "monthly", "region", "top_products", "segment", "quarterly", "kpi")
KPI_DASHBOARD = ("category", "monthly", "region", "top_products")
