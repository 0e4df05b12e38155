"""Selecting one member per natural key and numbering members densely.

Both are written to scale with the data and to be deterministic, so that a
retried task or a recomputed stage gives the same answer:

* ``first_per_key`` keeps, per key, the row that comes first in source order.
  It is a grouped ``min`` over a struct led by the order columns, which Spark
  runs as a partial aggregate before the shuffle, so a key that holds a third
  of the rows still reaches the shuffle as one row per input partition.
* ``number_rows`` gives rows the numbers ``start + 1, start + 2, ...`` in a
  total order. A global ``row_number()`` would sort every row in one task;
  instead rows are cut into blocks by their order columns, blocks are
  counted (one small row each), the counts are turned into running offsets,
  and each block numbers its own rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_SIZE = 1 << 20


def first_per_key(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row whose ``order_cols`` come first.

    ``order_cols`` must identify a row (ties are broken by the remaining
    columns, so the choice is still deterministic). Null keys form a group.
    """
    others = [c for c in df.columns if c not in keys and c not in order_cols]
    packed = F.struct(*[F.col(c) for c in order_cols], *[F.col(c) for c in others])
    return df.groupBy(*keys).agg(F.min(packed).alias("_first")).select(
        *keys, *[F.col(f"_first.{c}").alias(c) for c in [*order_cols, *others]]
    )


def number_rows(
    df: DataFrame,
    order_cols: Sequence[str],
    key_col: str,
    start: int | Column = 0,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Add ``key_col`` = ``start`` + the row's 1-based place in ``order_cols`` order.

    The last order column must be integral (a line or row number); blocks are
    the leading order columns plus that number divided by ``block_size``, so
    a block never holds more than ``block_size`` rows of one source file.
    ``order_cols`` must be unique across rows.
    """
    *prefix, last = order_cols
    block = [*prefix, "_block"]
    tagged = df.withColumn("_block", F.floor(F.col(last) / F.lit(block_size)))
    counts = tagged.groupBy(*block).agg(F.count(F.lit(1)).alias("_rows"))
    running = Window.orderBy(*block).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*block, F.coalesce(F.sum("_rows").over(running), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*block).orderBy(*order_cols)
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        tagged.join(offsets, block)
        .withColumn(key_col, (start_col + F.col("_offset") + F.row_number().over(within)).cast("long"))
        .drop("_block", "_offset")
    )
