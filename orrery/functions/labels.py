"""Calendar attributes and display labels for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def year_month_label(year: Column, month: Column) -> Column:
    """``2024-03``: the year and the zero-padded month."""
    return F.format_string("%d-%02d", year, month)


def year_quarter_label(year: Column, quarter: Column) -> Column:
    """``2024-Q1``."""
    return F.format_string("%d-Q%d", year, quarter)


def weekday_name(d: Column) -> Column:
    """Full English weekday name, Monday to Sunday."""
    return F.date_format(d, "EEEE")


def is_weekend(d: Column) -> Column:
    """True for Saturday and Sunday (``weekday`` numbers Monday as 0)."""
    return F.weekday(d).isin(5, 6)


def date_key(d: Column) -> Column:
    """Smart key for a calendar day: ``yyyyMMdd`` as a long."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("long")


def month_index(d: Column, base_year: int = 2024) -> Column:
    """Whole calendar months since January of ``base_year``."""
    return (F.year(d) - F.lit(base_year)) * 12 + F.month(d) - 1


def share_pct(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` as a double; null when the whole is zero or null."""
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))
