"""Profiles of the raw sources taken before a load: counts, control totals,
breakdowns, distinct values, arrival lags and conflicting resends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orrery.functions.parse import parse_order_date
from orrery.session import materialize


def source_row_counts(sales: DataFrame, customers: DataFrame, products: DataFrame, regions: DataFrame) -> DataFrame:
    """``source, row_count`` for the four sources, repeated rows included."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("source"), "row_count")
        for name, df in (("sales_feed", sales), ("customer_feed", customers),
                         ("product_feed", products), ("region_sheet", regions))
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def net_amount_text(sales: DataFrame) -> DataFrame:
    """Each line's unrounded net amount from its text, null when it has none.

    Quantity and price must parse as numbers; a null or empty discount counts
    as 0, otherwise it must parse too.
    """
    q = F.col("quantity").try_cast("double")
    p = F.col("unit_price").try_cast("double")
    d = F.when(F.col("discount").isNull() | (F.col("discount") == ""), F.lit(0.0)).otherwise(
        F.col("discount").try_cast("double"))
    net = q * p * (F.lit(1.0) - d)
    # "NaN" and "Infinity" parse as numbers, but are no amounts
    return sales.select("*", F.when(F.abs(net) < float("inf"), net).alias("_net"))


def source_sales_summary(sales: DataFrame) -> DataFrame:
    """One row of control totals over every raw sale line."""
    dated = net_amount_text(sales).select("_net", parse_order_date(F.col("order_date")).alias("_d"))
    agg = dated.agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("_net").alias("net_revenue"),
        F.min("_d").alias("first_date"),
        F.max("_d").alias("last_date"),
    )
    return agg.select(
        "line_count", "net_revenue", "first_date", "last_date",
        F.when(F.col("line_count") > 0, F.col("net_revenue") / F.col("line_count")).alias("avg_net_per_line"),
    )


def products_per_category(products: DataFrame) -> DataFrame:
    """``category, product_count`` over the chosen product members."""
    return products.groupBy("category").agg(F.count(F.lit(1)).alias("product_count"))


def customers_per_segment(customers_raw: DataFrame) -> DataFrame:
    """``segment, record_count`` over every raw customer record."""
    return customers_raw.groupBy("segment").agg(F.count(F.lit(1)).alias("record_count"))


def distinct_source_values(sales: DataFrame, products_raw: DataFrame) -> DataFrame:
    """Distinct raw values of the columns the load matches on, with occurrences."""
    def counted(df: DataFrame, *names: str) -> DataFrame:
        values = F.array(*[F.struct(F.lit(n).alias("kind"), F.col(n).alias("value")) for n in names])
        return df.select(F.inline(values)).groupBy("kind", "value").agg(F.count(F.lit(1)).alias("occurrences"))

    return counted(sales, "region", "order_date", "product_id").unionByName(counted(products_raw, "category"))


def source_data_summary(row_counts: DataFrame, sales_summary: DataFrame, per_category: DataFrame,
                        per_segment: DataFrame) -> DataFrame:
    """The source summary as ``metric, value`` rows."""
    rows = row_counts.select(F.concat(F.lit("rows_"), "source").alias("metric"),
                             F.col("row_count").cast("double").alias("value"))
    totals = sales_summary.select(
        F.explode(F.array(
            F.struct(F.lit("net_revenue").alias("metric"), F.col("net_revenue").cast("double").alias("value")),
            F.struct(F.lit("avg_net_per_line").alias("metric"), F.col("avg_net_per_line").cast("double").alias("value")),
        )).alias("_m")).select("_m.*")
    cats = per_category.select(F.concat(F.lit("products_"), F.coalesce("category", F.lit("null"))).alias("metric"),
                               F.col("product_count").cast("double").alias("value"))
    segs = per_segment.select(F.concat(F.lit("customers_"), F.coalesce("segment", F.lit("null"))).alias("metric"),
                              F.col("record_count").cast("double").alias("value"))
    return rows.unionByName(totals).unionByName(cats).unionByName(segs)


def arrival_lag_profile(sales: DataFrame) -> DataFrame:
    """Lines per number of days between order date and the file's arrival date."""
    lag = F.datediff(F.to_date(F.col("arrived_at")), parse_order_date(F.col("order_date")))
    return (
        sales.select(lag.cast("int").alias("lag_days"))
        .where(F.col("lag_days").isNotNull())
        .groupBy("lag_days")
        .agg(F.count(F.lit(1)).alias("line_count"))
        .withColumn("late", F.col("lag_days") > 7)
    )


BUSINESS_COLUMNS = ("sale_id", "order_date", "customer_id", "product_id", "region", "quantity", "unit_price", "discount")


def repeated_sales(sales: DataFrame) -> DataFrame:
    """All lines of the sales that have more than one; only ids are shuffled to find them.

    The ids are written down first. Their size is then known, so that the lines
    aren't shuffled either while the ids are few enough for a broadcast.
    """
    repeated = sales.groupBy("sale_id").agg(F.count(F.lit(1)).alias("_lines")).where("_lines > 1").select("sale_id")
    return sales.join(materialize(repeated, "repeated-ids"), "sale_id", "left_semi")


def sale_version_conflicts(sales: DataFrame, stored_facts: DataFrame) -> DataFrame:
    """Sales sent with two or more distinct contents, and which file's version was stored.

    Sales with a single line can't conflict, so :func:`repeated_sales` will do for ``sales``.

    Versions are counted with ``count_distinct`` over a struct of the business
    columns, so nulls compare equal. The stored fact's file is attached with a
    join on the (few) conflicting sale ids.
    """
    conflicts = (
        sales.groupBy("sale_id")
        .agg(
            F.count_distinct(F.struct(*BUSINESS_COLUMNS)).alias("versions"),
            F.count_distinct("load_file").alias("files"),
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
        )
        .where(F.col("versions") >= 2)
    )
    kept = stored_facts.select(F.col("order_id").alias("sale_id"), F.col("load_file").alias("kept_file"))
    return conflicts.join(kept, "sale_id", "left").select(
        "sale_id", "versions", "files", "first_arrival", "last_arrival", "kept_file")
