"""Conforming and loading the four dimensions of the sales star.

Each dimension is described by a :class:`DimensionSpec`. Loading is
insert-only: the first record of a natural key in source order becomes the
member, members already stored never change, and new members are numbered
after the largest stored key, in source order. Rows about to be inserted are
checked against the warehouse's not-null, length and range rules first, and
the load stops before writing anything if one breaks them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orrery.functions.labels import date_key, is_weekend, weekday_name
from orrery.functions.parse import PRICE_LIMIT, fits_cents, parse_order_date, parse_price, round_cents
from orrery.functions.text import longer_than, strip_unicode
from orrery.operators.keys import first_per_key, number_rows


class DimensionRuleError(ValueError):
    """Raised when rows about to be loaded break the warehouse's rules."""


@dataclass(frozen=True)
class DimensionSpec:
    """How one dimension is keyed and checked."""

    name: str
    key: str
    natural_key: str
    attributes: tuple[str, ...]
    order: tuple[str, ...]
    required: tuple[str, ...] = ()
    max_lengths: dict[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [self.key, self.natural_key, *self.attributes]


PRODUCT = DimensionSpec(
    name="dim_product",
    key="product_key",
    natural_key="product_id",
    attributes=("product_name", "category", "subcategory", "unit_price"),
    order=("load_file", "record_no"),
    required=("product_id", "product_name", "category", "unit_price"),
    max_lengths={"product_id": 50, "product_name": 200, "category": 100, "subcategory": 100},
)

CUSTOMER = DimensionSpec(
    name="dim_customer",
    key="customer_key",
    natural_key="customer_id",
    attributes=("customer_name", "segment", "country", "city"),
    order=("load_file", "record_no"),
    required=("customer_id", "customer_name"),
    max_lengths={"customer_id": 50, "customer_name": 200, "segment": 50, "country": 100, "city": 100},
)

REGION = DimensionSpec(
    name="dim_region",
    key="region_key",
    natural_key="region_name",
    attributes=("country", "continent"),
    order=("row_no",),
    required=("region_name", "country", "continent"),
    max_lengths={"region_name": 100, "country": 100, "continent": 50},
)

DATE = DimensionSpec(
    name="dim_date",
    key="date_key",
    natural_key="full_date",
    attributes=("day", "month", "year", "quarter", "day_of_week", "is_weekend"),
    order=("full_date",),
    required=("full_date",),
    max_lengths={"day_of_week": 20},
)


# ---------------------------------------------------------------- candidates

def product_candidates(products: DataFrame) -> DataFrame:
    """First line per product_id of the catalog, in (load_file, record_no) order.

    Keeps the text as given plus the raw price text for checking; extra
    catalog columns such as brand are not carried.
    """
    picked = first_per_key(
        products.select("product_id", "product_name", "category", "subcategory",
                        F.col("unit_price").alias("price_text"), "load_file", "record_no"),
        ["product_id"], ["load_file", "record_no"],
    )
    price = parse_price(F.col("price_text"))
    ok = price.isNotNull() & (price >= 0) & fits_cents(price, PRICE_LIMIT)
    return picked.withColumn("unit_price", F.when(ok, round_cents(price, 10)))


def customer_candidates(customers: DataFrame) -> DataFrame:
    """First record per customer_id of the export, in (load_file, record_no) order."""
    return first_per_key(
        customers.select("customer_id", "customer_name", "segment", "country", "city", "load_file", "record_no"),
        ["customer_id"], ["load_file", "record_no"],
    )


def region_candidates(regions: DataFrame) -> DataFrame:
    """One row per stripped, non-blank region name: the row with the lowest row_no."""
    named = regions.select(
        strip_unicode(F.col("region_name")).alias("region_name"), "country", "continent", "row_no"
    ).where(F.col("region_name").isNotNull() & (F.col("region_name") != ""))
    return first_per_key(named, ["region_name"], ["row_no"])


def date_candidates(sales: DataFrame, layouts: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct order date that parses, rejected lines included."""
    return calendar_days(sales.select(parse_order_date(F.col("order_date"), layouts).alias("full_date")))


def calendar_days(dates: DataFrame) -> DataFrame:
    """One row with its calendar attributes per distinct ``full_date``."""
    dates = dates.where(F.col("full_date").isNotNull()).distinct()
    d = F.col("full_date")
    return dates.select(
        date_key(d).alias("date_key"),
        d,
        F.dayofmonth(d).alias("day"),
        F.month(d).alias("month"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        weekday_name(d).alias("day_of_week"),
        is_weekend(d).alias("is_weekend"),
    )


# ---------------------------------------------------------------- checks

def rule_violations(spec: DimensionSpec, rows: DataFrame) -> dict[str, Column]:
    """Named violation predicates for rows about to enter ``spec``'s table."""
    checks: dict[str, Column] = {}
    for c in spec.required:
        checks[f"{c}_null"] = F.col(c).isNull()
    for c, n in spec.max_lengths.items():
        checks[f"{c}_longer_than_{n}"] = longer_than(F.col(c), n)
    if spec is PRODUCT:
        checks["unit_price_invalid"] = F.col("price_text").isNotNull() & F.col("unit_price").isNull()
    return checks


def check_rows(spec: DimensionSpec, rows: DataFrame) -> int:
    """Count each violation in one aggregate pass; raise if any is non-zero.

    Returns the number of rows checked, counted in the same pass.
    """
    checks = rule_violations(spec, rows)
    counts = rows.agg(F.count(F.lit(1)).alias("_rows"),
                      *[F.count_if(pred).alias(name) for name, pred in checks.items()]).first()
    found = {name: counts[name] for name in checks if counts[name]}
    if found:
        detail = ", ".join(f"{k}={v}" for k, v in sorted(found.items()))
        raise DimensionRuleError(f"{spec.name}: rows about to be loaded break the rules: {detail}")
    return int(counts["_rows"])


# ---------------------------------------------------------------- loading

def new_members(spec: DimensionSpec, candidates: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Candidates whose natural key is not stored yet (all of them without a table)."""
    if existing is None:
        return candidates
    return candidates.join(existing.select(spec.natural_key), spec.natural_key, "left_anti")


def max_key(spec: DimensionSpec, existing: DataFrame | None) -> int:
    """Largest stored surrogate key, 0 for an empty or missing table."""
    if existing is None:
        return 0
    top = existing.agg(F.max(spec.key).alias("m")).first()["m"]
    return int(top or 0)


def number_members(spec: DimensionSpec, members: DataFrame, start: int = 0) -> DataFrame:
    """Number members ``start + 1 ...`` in source order; dates use their smart key."""
    if spec is DATE:
        return members
    return number_rows(members, list(spec.order), spec.key, start=start)


def conform(spec: DimensionSpec, candidates: DataFrame, existing: DataFrame | None = None,
            check: bool = True) -> DataFrame:
    """New members of ``spec``, checked and keyed, in the dimension's columns."""
    fresh = new_members(spec, candidates, existing)
    if check:
        check_rows(spec, fresh)
    keyed = number_members(spec, fresh, max_key(spec, existing) if spec is not DATE else 0)
    return keyed.select(*spec.columns)


def dimension_rows(spec: DimensionSpec, candidates: DataFrame) -> DataFrame:
    """The members a load into an empty table would insert, without the rule check."""
    return number_members(spec, candidates).select(*spec.columns)
