"""Net amounts, the flattened star, and the customer-to-region lookup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orrery.functions.text import strip_unicode
from orrery.operators.keys import first_per_key
from orrery.operators.reports import REVENUE_TYPE


def net_amount(quantity: Column, unit_price: Column, discount: Column) -> Column:
    """``quantity * unit_price * (1 - discount)``, a missing discount counting as 0,
    rounded half-up to cents (exact decimal arithmetic throughout)."""
    d = F.coalesce(discount, F.lit(0).cast("decimal(4,2)"))
    return F.round(quantity.cast("decimal(10,0)") * unit_price * (F.lit(1).cast("decimal(4,2)") - d), 2) \
        .cast("decimal(12,2)")


def net_sales_amount(facts: DataFrame) -> DataFrame:
    """``order_id, gross_amount, net_amount`` per stored sale."""
    return facts.select(
        "order_id", F.col("total_amount").alias("gross_amount"),
        net_amount(F.col("quantity"), F.col("unit_price"), F.col("discount")).alias("net_amount"),
    )


def net_revenue_kpis(facts: DataFrame) -> DataFrame:
    """One row of gross and net revenue, discount given and monthly net average."""
    d = F.col("order_date")
    zero = F.lit(0).cast(REVENUE_TYPE)
    agg = facts.agg(
        F.coalesce(F.sum("total_amount").cast(REVENUE_TYPE), zero).alias("gross_revenue"),
        F.coalesce(F.sum(net_amount(F.col("quantity"), F.col("unit_price"), F.col("discount")))
                   .cast(REVENUE_TYPE), zero).alias("net_revenue"),
        F.count_distinct(F.year(d), F.month(d)).alias("months_with_sales"),
    )
    return agg.select(
        "gross_revenue", "net_revenue",
        (F.col("gross_revenue") - F.col("net_revenue")).cast(REVENUE_TYPE).alias("discount_given"),
        "months_with_sales",
        F.when(F.col("months_with_sales") > 0,
               F.col("net_revenue").cast("double") / F.col("months_with_sales").cast("double")).alias("avg_monthly_net"),
    )


def star_join(facts: DataFrame, products: DataFrame, customers: DataFrame, regions: DataFrame,
              dates: DataFrame) -> DataFrame:
    """Every fact with the attributes of its product, date, customer and region.

    Each dimension is projected to the columns carried before the join, so
    colliding names (country, unit_price) never meet.
    """
    p = products.select("product_id", "product_name", "category", "subcategory")
    c = customers.select("customer_id", "customer_name", "segment", F.col("country").alias("customer_country"))
    r = regions.select("region_name", "continent")
    d = dates.select(F.col("full_date").alias("order_date"), "year", "quarter", "month")
    joined = facts.join(p, "product_id").join(c, "customer_id").join(r, "region_name").join(d, "order_date")
    return joined.select(
        "order_id", F.col("order_date").alias("full_date"), "year", "quarter", "month",
        "product_id", "product_name", "category", "subcategory",
        "customer_id", "customer_name", "segment", "customer_country",
        "region_name", "continent", "quantity", "unit_price", "discount", "total_amount",
    )


def country_regions(region_sheet: DataFrame) -> DataFrame:
    """``country`` and ``region_name``: the region of each country's sheet row with the lowest row number."""
    return first_per_key(
        region_sheet.where(F.col("country").isNotNull())
        .select("country", strip_unicode(F.col("region_name")).alias("region_name"), "row_no"),
        ["country"], ["row_no"],
    ).select("country", "region_name")


def customer_region_lookup(customers: DataFrame, region_sheet: DataFrame) -> DataFrame:
    """Each customer's region: the sheet row for its exact country with the
    lowest row number, else ``'Other'``."""
    by_country = country_regions(region_sheet).withColumnRenamed("region_name", "_region")
    return customers.select("customer_id", "country").join(by_country, "country", "left").select(
        "customer_id", "country", F.coalesce(F.col("_region"), F.lit("Other")).alias("region_name"))
