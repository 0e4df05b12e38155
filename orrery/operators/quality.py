"""Data-quality checks: the warehouse's constraints as queries that count violations.

Parquet tables do not enforce NOT NULL, CHECK, UNIQUE or FOREIGN KEY, so the
load evaluates them itself. Each check is one pass over its input with one
conditional count per rule (``count_if``), and reports zero counts too, so a
clean run is visible as zeros rather than as missing rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orrery.functions.parse import PRICE_LIMIT, fits_cents, parse_order_date, parse_price, parse_quantity
from orrery.functions.text import longer_than, strip_unicode
from orrery.operators.keys import first_per_key
from orrery.operators.regions import AliasMap, JoinedAliases


def _unpivot_counts(df: DataFrame, labelled: list[tuple[tuple[str, ...], Column]], names: tuple[str, ...],
                    value: str) -> DataFrame:
    """One aggregate pass computing every count, then one row per label."""
    aggs = [F.count_if(pred).alias(f"_c{i}") for i, (_, pred) in enumerate(labelled)]
    row = df.agg(*aggs)
    parts = []
    for i, (label, _) in enumerate(labelled):
        parts.append(F.struct(*[F.lit(v).alias(n) for n, v in zip(names, label)],
                              F.col(f"_c{i}").cast("long").alias(value)))
    return row.select(F.explode(F.array(*parts)).alias("_r")).select("_r.*")


def _missing_text(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) == F.lit(""))


def region_check_candidates(regions: DataFrame) -> DataFrame:
    """One row per distinct stripped region name (blank names form one group)."""
    named = regions.select(
        F.when(strip_unicode(F.col("region_name")) != "", strip_unicode(F.col("region_name"))).alias("region_name"),
        "country", "continent", "row_no",
    )
    return first_per_key(named, ["region_name"], ["row_no"])


def check_not_null(sales: DataFrame, products: DataFrame, customers: DataFrame, regions: DataFrame) -> DataFrame:
    """Missing required values among the rows each table is about to receive.

    ``products`` and ``customers`` are the chosen dimension members; regions
    are grouped by stripped name; every sale line is a fact candidate, where
    empty text also counts as missing.
    """
    names = ("table_name", "column_name")
    parts = [
        _unpivot_counts(products, [(("dim_product", c), F.col(c).isNull())
                                   for c in ("product_id", "product_name", "category")]
                        + [(("dim_product", "unit_price"), F.col("price_text").isNull())], names, "missing"),
        _unpivot_counts(customers, [(("dim_customer", c), F.col(c).isNull())
                                    for c in ("customer_id", "customer_name")], names, "missing"),
        _unpivot_counts(region_check_candidates(regions),
                        [(("dim_region", c), F.col(c).isNull()) for c in ("region_name", "country", "continent")],
                        names, "missing"),
        _unpivot_counts(sales, [(("fact_sales", "order_id"), _missing_text("sale_id"))]
                        + [(("fact_sales", c), _missing_text(c))
                           for c in ("order_date", "product_id", "customer_id", "region", "quantity", "unit_price")],
                        names, "missing"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_ranges(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Values outside the allowed ranges; a value that is null or does not convert passes."""
    qty = parse_quantity(F.col("quantity"))
    price = parse_price(F.col("unit_price"))
    disc = F.col("discount").try_cast("decimal(4,2)")
    product_price = parse_price(F.col("price_text"))
    names = ("rule",)
    p = _unpivot_counts(products, [(("product_price_min",), F.coalesce(product_price < 0, F.lit(False)))],
                        names, "violations")
    s = _unpivot_counts(sales, [
        (("quantity_min",), F.coalesce(qty <= 0, F.lit(False))),
        (("price_min",), F.coalesce(price < 0, F.lit(False))),
        (("discount_range",), F.coalesce((disc < 0) | (disc > 1), F.lit(False))),
        (("total_min",), F.coalesce(qty.cast("decimal(10,0)") * price < 0, F.lit(False))),
    ], names, "violations")
    return p.unionByName(s)


def check_unique_keys(sales: DataFrame, customers: DataFrame, products: DataFrame, regions: DataFrame) -> DataFrame:
    """Natural keys held by two or more source rows, with how many distinct versions they have.

    A version is a distinct row over every column except the file and
    position columns. Counting versions with ``count_distinct`` over a struct
    treats nulls as equal values, as a version comparison should.
    """
    skip = {"load_file", "arrived_at", "record_no", "row_no"}

    def dupes(df: DataFrame, table: str, key: Column) -> DataFrame:
        content = [c for c in df.columns if c not in skip]
        return (
            df.select(key.alias("key_value"), F.struct(*content).alias("_row"))
            .where(F.col("key_value").isNotNull())
            .groupBy("key_value")
            .agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct("_row").alias("versions"))
            .where(F.col("occurrences") >= 2)
            .select(F.lit(table).alias("table_name"), "key_value", "occurrences", "versions")
        )

    return (
        dupes(sales, "sales_feed", F.col("sale_id"))
        .unionByName(dupes(customers, "customer_feed", F.col("customer_id")))
        .unionByName(dupes(products, "product_feed", F.col("product_id")))
        .unionByName(dupes(regions, "region_sheet", strip_unicode(F.col("region_name"))))
    )


def check_foreign_keys(sales: DataFrame, product_ids: DataFrame, customer_ids: DataFrame,
                       aliases: AliasMap | JoinedAliases) -> DataFrame:
    """Unmatched product, customer and region references of the sale lines.

    Lines are first reduced to distinct referenced values with their line
    counts (a partial aggregate), and only those values are matched.
    """
    def unmatched(col: str, ids: DataFrame, dim: str) -> DataFrame:
        counts = sales.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("line_count"))
        known = ids.where(F.col(col).isNotNull()).select(F.col(col).alias("value"))
        return counts.join(known, "value", "left_anti").select(F.lit(dim).alias("dimension"), "value", "line_count")

    labels = sales.groupBy(F.col("region").alias("value")).agg(F.count(F.lit(1)).alias("line_count"))
    resolved = aliases.annotate(labels, "value", "_r", title_fallback=False)
    # An anti join against the region names, rather than a filter: a filter on
    # the label would be pushed below the aggregate and resolve every line.
    names = aliases.names_table(sales.sparkSession).select(F.col("name").alias("_r"))
    region = resolved.join(names, "_r", "left_anti").select(
        F.lit("region").alias("dimension"), "value", "line_count"
    )
    return unmatched("product_id", product_ids, "product").unionByName(
        unmatched("customer_id", customer_ids, "customer")
    ).unionByName(region)


def check_types_lengths(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Source values that do not fit the warehouse column; null and empty text pass."""
    def present(c: str) -> Column:
        return F.col(c).isNotNull() & (F.col(c) != F.lit(""))

    def bad_decimal(c: str, limit: int) -> Column:
        v = parse_price(F.col(c))
        return present(c) & (v.isNull() | ~fits_cents(v, limit))

    names = ("table_name", "column_name")
    s = _unpivot_counts(sales, [
        (("sales_feed", "order_date"), present("order_date") & parse_order_date(F.col("order_date")).isNull()),
        (("sales_feed", "quantity"), present("quantity") & parse_quantity(F.col("quantity")).isNull()),
        (("sales_feed", "unit_price"), bad_decimal("unit_price", PRICE_LIMIT)),
        (("sales_feed", "discount"), bad_decimal("discount", 100)),
        (("sales_feed", "customer_id"), longer_than(F.col("customer_id"), 50)),
        (("sales_feed", "product_id"), longer_than(F.col("product_id"), 50)),
    ], names, "violations")
    c = _unpivot_counts(customers, [
        (("customer_feed", col), longer_than(F.col(col), n))
        for col, n in (("customer_id", 50), ("customer_name", 200), ("segment", 50), ("country", 100), ("city", 100))
    ], names, "violations")
    p = _unpivot_counts(products, [
        (("product_feed", col), longer_than(F.col(col), n))
        for col, n in (("product_id", 50), ("product_name", 200), ("category", 100), ("subcategory", 100))
    ] + [(("product_feed", "unit_price"), bad_decimal("unit_price", PRICE_LIMIT))], names, "violations")
    return s.unionByName(c).unionByName(p)


def data_quality_report(not_null: DataFrame, ranges: DataFrame, types: DataFrame, unique: DataFrame,
                        references: DataFrame) -> DataFrame:
    """All checks as ``check, subject, count, passed``."""
    tables = unique.sparkSession.createDataFrame(
        [("sales_feed",), ("customer_feed",), ("product_feed",), ("region_sheet",)], "subject string"
    )
    unique_counts = tables.join(
        unique.groupBy(F.col("table_name").alias("subject")).agg(F.count(F.lit(1)).alias("count")), "subject", "left"
    ).select(F.lit("unique").alias("check"), "subject", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))
    dims = unique.sparkSession.createDataFrame([("product",), ("customer",), ("region",)], "subject string")
    ref_counts = dims.join(
        references.groupBy(F.col("dimension").alias("subject")).agg(F.sum("line_count").alias("count")),
        "subject", "left",
    ).select(F.lit("reference").alias("check"), "subject", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))
    out = (
        not_null.select(F.lit("not_null").alias("check"),
                        F.concat_ws(".", "table_name", "column_name").alias("subject"), F.col("missing").alias("count"))
        .unionByName(ranges.select(F.lit("range").alias("check"), F.col("rule").alias("subject"),
                                   F.col("violations").alias("count")))
        .unionByName(types.select(F.lit("type").alias("check"),
                                  F.concat_ws(".", "table_name", "column_name").alias("subject"),
                                  F.col("violations").alias("count")))
        .unionByName(unique_counts)
        .unionByName(ref_counts)
    )
    return out.withColumn("passed", F.col("count") == 0)
