"""Conversion of source text into warehouse types.

Every conversion uses Spark's ``try_*`` functions, so a value that does not
convert becomes null instead of aborting the job under ANSI mode; the load
rules then turn those nulls into reject reasons.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest magnitudes that fit the warehouse's decimal columns.
PRICE_LIMIT = 10**8  # decimal(10,2): below 100,000,000.00
TOTAL_LIMIT = 10**10  # decimal(12,2): below 10,000,000,000.00
INT_MAX = 2**31 - 1

# A cast reads these texts much faster than a date pattern does. It would also take outer white space.
_DATE_ONLY = r"^\d{4}-\d{2}-\d{2}\z"
_DATE_TIME = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}\z"


def parse_order_date(col: Column, layouts: Sequence[str] = ()) -> Column:
    """``yyyy-MM-dd``, optionally followed by a time of day, as a date.

    The time of day is dropped. ``layouts`` names further ones, such as
    ``dd/MM/yyyy``, whose letters each stand for one digit. Anything else
    (other layouts, impossible dates, empty text) gives null.
    """
    others = [F.when(col.rlike("^" + re.sub(r"[A-Za-z]", r"\\d", re.escape(layout)) + "$"), F.try_to_date(col, layout)) for layout in layouts]
    return (
        F.when(col.rlike(_DATE_ONLY), col.try_cast("date"))
        .when(col.rlike(_DATE_TIME), col.try_cast("timestamp_ntz").cast("date"))
        .otherwise(F.coalesce(*others, F.lit(None).cast("date")))
    )


def parse_number(col: Column) -> Column:
    """Text as a double, null when it does not parse."""
    return col.try_cast("double")


def parse_quantity(col: Column) -> Column:
    """Whole-number text (``'2.0'`` counts) as an int; otherwise null.

    Fractions, non-numbers and values beyond the int range give null.
    """
    num = col.try_cast("double")
    whole = (num == F.floor(num)) & (F.abs(num) <= F.lit(INT_MAX))
    return F.when(whole, num.cast("long").cast("int")).otherwise(F.lit(None).cast("int"))


def parse_price(col: Column) -> Column:
    """Price text as ``decimal(18,6)``; null when it does not parse."""
    return col.try_cast("decimal(18,6)")


def parse_discount(col: Column) -> Column:
    """Discount text as ``decimal(18,6)``; null or empty text is 0."""
    return F.when(col.isNull() | (col == F.lit("")), F.lit(0).cast("decimal(18,6)")).otherwise(
        col.try_cast("decimal(18,6)")
    )


def round_cents(col: Column, precision: int) -> Column:
    """Round half-even to cents and store as ``decimal(precision, 2)``.

    The caller must have checked that the value fits.
    """
    return F.bround(col, 2).cast(f"decimal({precision},2)")


def fits_cents(col: Column, limit: int) -> Column:
    """True when the value, rounded half-even to cents, is below ``limit``, a whole number, in magnitude.

    Half a cent below the limit rounds up to it, so nothing needs rounding here.
    """
    return F.abs(col) < F.lit(limit - Decimal("0.005"))
