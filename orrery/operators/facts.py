"""Turning landed sale lines into fact rows, and setting aside the rest.

Every line is checked against the load rules in a fixed order, and the first
rule it breaks becomes its reject reason:

``bad_date``         order_date is not ``yyyy-MM-dd`` (optionally with a time)
``unknown_product``  product_id is null or not a catalog product
``unknown_customer`` customer_id is not exactly a stored customer id
``unknown_region``   the normalized region label is not a region name
``bad_quantity``     quantity is not a whole number above 0 that fits an int
``bad_price``        price is missing, unparseable, negative or too large
``bad_discount``     discount is unparseable or outside 0..1 (missing is 0)
``bad_total``        quantity * price, rounded to cents, is too large

The line total is gross: quantity times the unrounded price, rounded
half-even to cents; the discount is stored but not applied. The check is a
single projection over the sales lines plus two lookups (product and
customer ids); one plan yields both the accepted facts and the rejects.

A load may take sales of unknown products, customers and regions instead of
rejecting them (``LoadOptions.country_regions``). They go to placeholder
members, and each fact then tells in ``known`` whether it needed none.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orrery.functions.parse import (
    PRICE_LIMIT,
    TOTAL_LIMIT,
    fits_cents,
    parse_discount,
    parse_order_date,
    parse_price,
    parse_quantity,
    round_cents,
)
from orrery.functions.text import strip_unicode
from orrery.operators.regions import AliasMap, JoinedAliases
from orrery.session import materialize

REJECT_REASONS = (
    "bad_date",
    "unknown_product",
    "unknown_customer",
    "unknown_region",
    "bad_quantity",
    "bad_price",
    "bad_discount",
    "bad_total",
)

FACT_COLUMNS = (
    "order_id", "order_date", "product_id", "customer_id", "region_name",
    "quantity", "unit_price", "discount", "total_amount", "load_file",
)

MEMBER_KEYS = ("product_key", "customer_key")

UNKNOWN = "Unknown"  # placeholder product and customer
OTHER_REGION = "Other"  # placeholder region

RAW_SALES_COLUMNS = (
    "sale_id", "order_date", "customer_id", "product_id", "region",
    "quantity", "unit_price", "discount", "load_file",
)


@dataclass(frozen=True)
class LoadOptions:
    """What a load accepts beyond the usual."""

    date_layouts: tuple[str, ...] = ()  # further layouts of order dates, such as dd/MM/yyyy
    region_corrections: tuple[tuple[str, str], ...] = ()  # labels (small letters, no outer white space) and their regions
    # Regions by country (see money.country_regions). If given, no sale is rejected for an unknown product,
    # customer or region: it gets a placeholder, or the region of its customer's country.
    country_regions: DataFrame | None = None

    def corrected(self, region: Column) -> Column:
        """The region that a correction names for a label, else the label."""
        if not self.region_corrections:
            return region
        return F.coalesce(self.correction(region), region)

    def correction(self, region: Column) -> Column:
        """The region that a correction names for a label, else null."""
        known = F.create_map(*[F.lit(text) for pair in self.region_corrections for text in pair])
        # few labels hold a corrected one, and only those can need stripping
        possible = reduce(or_, [F.lower(region).contains(label) for label, _ in self.region_corrections])
        return F.when(possible, known[F.lower(strip_unicode(region))])


@dataclass(frozen=True)
class Lookups:
    """What the rules check sale lines against."""

    product_ids: DataFrame  # product_id, distinct; also product_key if the facts are to be stored
    customer_ids: DataFrame  # customer_id, distinct; also customer_key likewise, and country where the options give regions by country
    aliases: AliasMap | JoinedAliases
    options: LoadOptions = LoadOptions()


def _known(ids: DataFrame, col: str, flag: str) -> DataFrame:
    """A distinct id list as ``(<flag>_id, <flag> = true)`` for a left join, with the surrogate keys that it has."""
    keys = [F.col(k).alias(f"_{k}") for k in MEMBER_KEYS if k in ids.columns]
    return ids.where(F.col(col).isNotNull()).select(F.col(col).alias(f"{flag}_id"), F.lit(True).alias(flag), *keys)


def evaluate_lines(sales: DataFrame, lookups: Lookups, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every sale line with its converted values and ``reject_reason`` (null when it loads).

    Output columns: the raw sale columns, ``keep`` extras, the parsed
    ``_date``, ``_qty``, ``_price``, ``_discount``, ``_region`` and
    ``reject_reason``. Where unknown members get placeholders, ``_product``,
    ``_customer`` and ``known`` are added. If the id lists have surrogate keys,
    ``_product_key`` and ``_customer_key`` are too.

    Product and customer ids are checked with left joins against the distinct
    id lists. Those lists are far smaller than the sales, so adaptive
    execution broadcasts them once their real size is known; a very large
    customer list instead gets a sort-merge join, whose skewed partitions
    (one account holds a tenth of the lines) adaptive execution splits.
    """
    base = sales.select(*RAW_SALES_COLUMNS, *[c for c in keep if c not in RAW_SALES_COLUMNS])
    label = "region"
    if lookups.options.region_corrections:
        label, base = "_label", base.withColumn("_label", lookups.options.corrected(F.col("region")))
    kp = _known(lookups.product_ids, "product_id", "_kp")
    kc = _known(lookups.customer_ids, "customer_id", "_kc")
    placeholders = lookups.options.country_regions is not None
    home = []
    if placeholders:
        kc = lookups.customer_ids.join(lookups.options.country_regions, "country", "left").select(
            F.col("customer_id").alias("_kc_id"), F.lit(True).alias("_kc"), F.col("region_name").alias("_home"),
            *[F.col(k).alias(f"_{k}") for k in MEMBER_KEYS if k in lookups.customer_ids.columns])
        home = ["_home"]
    joined = base.join(kp, base["product_id"] == kp["_kp_id"], "left") \
        .join(kc, base["customer_id"] == kc["_kc_id"], "left").drop("_kp_id", "_kc_id")
    # labels are resolved after the joins, which then have less to move
    joined = lookups.aliases.annotate(joined, label, "_region", loads="_region_loads", title_fallback=False)
    keys = [f"_{k}" for k in MEMBER_KEYS if f"_{k}" in joined.columns]

    qty = parse_quantity(F.col("quantity"))
    price = parse_price(F.col("unit_price"))
    disc = parse_discount(F.col("discount"))
    date = parse_order_date(F.col("order_date"), lookups.options.date_layouts)
    converted = joined.select(
        *base.columns, "_region", "_region_loads", *keys, date.alias("_date"), qty.alias("_qty"), price.alias("_price"), disc.alias("_discount"),
        F.coalesce(F.col("_kp"), F.lit(False)).alias("_known_product"),
        F.coalesce(F.col("_kc"), F.lit(False)).alias("_known_customer"), *home,
    )
    known_product, known_customer, region_loads = F.col("_known_product"), F.col("_known_customer"), F.col("_region_loads")
    if placeholders:
        converted = converted.withColumns({
            "_product": F.when(known_product, F.col("product_id")).otherwise(UNKNOWN),
            "_customer": F.when(known_customer, F.col("customer_id")).otherwise(UNKNOWN),
            "_region": F.when(region_loads, F.col("_region")).otherwise(F.coalesce("_home", F.lit(OTHER_REGION))),
            "known": known_product & known_customer & region_loads,
        })
        known_product = known_customer = region_loads = F.lit(True)
    qty, price, disc = F.col("_qty"), F.col("_price"), F.col("_discount")
    price_ok = price.isNotNull() & (price >= 0) & fits_cents(price, PRICE_LIMIT)
    total = qty.cast("decimal(10,0)") * price
    reason = (
        F.when(F.col("_date").isNull(), F.lit("bad_date"))
        .when(~known_product, F.lit("unknown_product"))
        .when(~known_customer, F.lit("unknown_customer"))
        .when(~region_loads, F.lit("unknown_region"))
        .when(qty.isNull() | (qty <= 0), F.lit("bad_quantity"))
        .when(~price_ok, F.lit("bad_price"))
        .when(disc.isNull() | (disc < 0) | (disc > 1), F.lit("bad_discount"))
        .when(~fits_cents(total, TOTAL_LIMIT), F.lit("bad_total"))
    )
    cols = [c for c in converted.columns if c not in ("_known_product", "_known_customer", "_region_loads", "_label", "_home")]
    return converted.select(*cols, reason.alias("reject_reason"))


def fact_columns(rows: DataFrame) -> list[str]:
    """The fact columns that ``rows`` have: the usual ones, and ``known`` if a load used placeholders."""
    return [*FACT_COLUMNS, *(["known"] if "known" in rows.columns else [])]


def _fact_values(evaluated: DataFrame, keep: tuple[str, ...] = ()) -> list[Column]:
    """Fact columns computed from an evaluated line."""
    placeholders = "known" in evaluated.columns
    qty, price = F.col("_qty"), F.col("_price")
    return [
        F.col("sale_id").alias("order_id"),
        F.col("_date").alias("order_date"),
        F.col("_product" if placeholders else "product_id").alias("product_id"),
        F.col("_customer" if placeholders else "customer_id").alias("customer_id"),
        F.col("_region").alias("region_name"),
        qty.alias("quantity"),
        round_cents(price, 10).alias("unit_price"),
        round_cents(F.col("_discount"), 4).alias("discount"),
        round_cents(qty.cast("decimal(10,0)") * price, 12).alias("total_amount"),
        F.col("load_file"),
        *([F.col("known")] if placeholders else []),
        *[F.col(c) for c in keep],
    ]


def accepted_facts(evaluated: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Fact rows of the lines that pass every rule, in the fact columns."""
    return evaluated.where(F.col("reject_reason").isNull()).select(*_fact_values(evaluated, keep), *member_keys(evaluated))


def with_fact(evaluated: DataFrame) -> DataFrame:
    """Evaluated lines with the fact row that each would make, as a struct ``fact``."""
    return evaluated.withColumn("fact", F.struct(*_fact_values(evaluated)))


def member_keys(evaluated: DataFrame) -> list[Column]:
    """The surrogate keys of the members that evaluated lines name, if they were looked up."""
    return [F.col(f"_{k}").alias(k) for k in MEMBER_KEYS if f"_{k}" in evaluated.columns]


def first_accepted_per_order(evaluated: DataFrame, with_arrival: bool = False) -> DataFrame:
    """One fact per order id: its accepted line from the earliest file.

    ``with_arrival`` adds ``arrived_at``, the time at which that file landed.
    Surrogate keys that the lines have follow.

    Files are ordered by ``(arrived_at, load_file)``; if one file holds two
    differing accepted lines for an order, the greatest by value is kept, so
    the choice is deterministic. The choice is a grouped ``max`` over a struct
    led by the arrival columns, turned round so that the earliest is greatest.
    Spark combines it map side, so repeated copies of a line cost one row per
    partition in the shuffle.

    Rejected lines enter the ``max`` as nulls, which it skips, instead of
    being filtered out first: a filter on the reject reason would be pushed
    below the projection that computes it and evaluate every conversion twice.
    Orders with no accepted line are dropped after the aggregate.
    """
    backwards = F.concat(F.translate(F.hex("load_file"), "0123456789ABCDEF", "FEDCBA9876543210"), F.lit("G"))
    age = F.expr("timestamp_ntz'9999-12-31' - arrived_at")
    picked = _greatest_per_order(evaluated, [age.alias("_age"), backwards.alias("_backwards")])
    names = [*fact_columns(evaluated)[1:], *(["arrived_at"] if with_arrival else []), *_key_names(evaluated)]
    return picked.select("order_id", *[F.col(f"_f.{n}").alias(n) for n in names])


def first_accepted_of_files(evaluated: DataFrame) -> DataFrame:
    """The same facts as :func:`first_accepted_per_order`, for stored lines of a bounded number of files.

    The files are numbered first, so that each line carries a number through
    the shuffle instead of its file's name and time.
    """
    latest_first = Window.orderBy(F.desc_nulls_first("_at"), F.desc_nulls_first("_file"))
    files = F.broadcast(materialize(evaluated.select(F.col("arrived_at").alias("_at"), F.col("load_file").alias("_file")).distinct()
                                    .withColumn("_place", F.row_number().over(latest_first)), "files"))
    placed = evaluated.join(files, F.col("arrived_at").eqNullSafe(F.col("_at")) & F.col("load_file").eqNullSafe(F.col("_file")))
    values = [v for v, name in zip(_fact_values(evaluated), fact_columns(evaluated)) if name not in ("order_id", "load_file")]
    accepted = F.col("reject_reason").isNull()
    picked = placed.groupBy(F.col("sale_id").alias("order_id")).agg(
        F.max(F.when(accepted, F.struct("_place", *values, *member_keys(evaluated)))).alias("_f")).where(F.col("_f").isNotNull())
    named = picked.select("order_id", "_f.*").join(files, "_place").withColumnRenamed("_file", "load_file")
    return named.select(*fact_columns(evaluated), *_key_names(evaluated))


def _key_names(evaluated: DataFrame) -> list[str]:
    return [k for k in MEMBER_KEYS if f"_{k}" in evaluated.columns]


def last_accepted_per_order(evaluated: DataFrame) -> DataFrame:
    """One fact per order id: its accepted line from the latest file, the greatest if that holds several.

    ``revised`` tells whether the order's accepted lines differ in anything but their file.
    """
    picked = _greatest_per_order(evaluated, [F.col("arrived_at").alias("_at"), F.col("load_file").alias("_file")])
    names = [*fact_columns(evaluated)[1:], *_key_names(evaluated)]
    return picked.select("order_id", *[F.col(f"_f.{n}").alias(n) for n in names], (F.col("_low") != F.col("_high")).alias("revised"))


def _greatest_per_order(evaluated: DataFrame, order: list[Column]) -> DataFrame:
    """Per order id the accepted line ``_f`` that is greatest by ``order`` and then by its values, and the
    least and greatest values of all its accepted lines."""
    values, accepted = _fact_values(evaluated), F.col("reject_reason").isNull()
    own = F.struct(*values[1:len(FACT_COLUMNS) - 1])
    return evaluated.groupBy(F.col("sale_id").alias("order_id")).agg(
        F.max(F.when(accepted, F.struct(*order, *values[1:], F.col("arrived_at").alias("arrived_at"), *member_keys(evaluated)))).alias("_f"),
        F.min(F.when(accepted, own)).alias("_low"), F.max(F.when(accepted, own)).alias("_high"),
    ).where(F.col("_f").isNotNull())


def rejected_lines(evaluated: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The lines that break a rule, raw text unchanged, with the first broken rule."""
    return evaluated.where(F.col("reject_reason").isNotNull()).select(
        *RAW_SALES_COLUMNS, *keep, "reject_reason"
    )


def outcome(evaluated: DataFrame) -> Column:
    """``'loaded'`` or the reject reason."""
    return F.coalesce(F.col("reject_reason"), F.lit("loaded"))
