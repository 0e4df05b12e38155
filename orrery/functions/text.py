"""Text helpers built from Spark's JVM-side string functions.

All of them are plain ``Column -> Column`` expressions, so they stay inside
whole-stage code generation and never ship rows to Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values that the pandas CSV reader treats as missing by default, and that a
# CSV load therefore turns into nulls (case matters, as in pandas).
CSV_NULL_TOKENS = ("NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A")


def strip_unicode(col: Column) -> Column:
    """Remove leading and trailing Unicode white space.

    ``F.trim`` only removes the ASCII space; tabs, line breaks and other
    Unicode spaces survive it, so a regular expression with the Unicode
    character classes is used instead.
    """
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def is_blank(col: Column) -> Column:
    """True for null, or for text that is empty after stripping white space."""
    return col.isNull() | (strip_unicode(col) == F.lit(""))


def title_case(col: Column) -> Column:
    """Upper-case every letter that follows a non-letter (or starts the text)
    and lower-case every other letter, the way Python's ``str.title`` does.

    ``F.initcap`` only capitalizes after a space, so ``nord-amerika`` would
    come out as ``Nord-amerika``; this walks the characters instead, still as
    a single JVM expression.
    """
    chars = F.split(col, "")
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(
        F.array_join(
            F.transform(
                chars,
                lambda c, i: F.when(
                    (i == 0) | ~F.get(chars, i - 1).rlike(r"\p{L}"), F.upper(c)
                ).otherwise(F.lower(c)),
            ),
            "",
        )
    )


def null_tokens_to_null(col: Column, tokens: tuple[str, ...] = CSV_NULL_TOKENS) -> Column:
    """Turn empty text and the given missing-value tokens into null."""
    return F.when((col == F.lit("")) | col.isin(*tokens), F.lit(None).cast("string")).otherwise(col)


def longer_than(col: Column, n: int) -> Column:
    """True when the text has more than ``n`` Unicode characters (null is False)."""
    return F.coalesce(F.length(col) > F.lit(n), F.lit(False))
