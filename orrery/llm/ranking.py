"""Ranks in a global order by a radix sort that is spread over the cluster.

Every row has a position. Each pass takes one digit of the sort keys, the least
significant first: rows are counted by digit and block of positions, running
sums of the counts give the place at which each block's rows of a digit start,
and every block moves its rows there, in order. As a pass keeps the order of
rows with equal digits, the rows are in order after the last one. A block has a
bounded number of rows whatever their keys are, so equal keys never gather in
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orrery.session import materialize

DIGIT_BITS = 12
BLOCK_ROWS = 1 << 20  # rows of a block at most


def key_parts(value: Column, least: int) -> list[Column]:
    """A whole number, not below ``least``, as two sort keys that can't overflow."""
    return [F.shiftright(value, 32) - (least >> 32), value.bitwiseAND(F.lit((1 << 32) - 1))]


def _numbered(rows: DataFrame) -> DataFrame:
    """Stored rows with a position ``at``, 0, 1, 2 ..., in the order of their files."""
    found = rows.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    sizes = found.groupBy("_file").count()
    before = F.sum("count").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("_file", F.coalesce(before, F.lit(0)).alias("_start"))
    return found.join(starts, "_file").withColumn("at", F.col("_start") + F.col("_row")).drop("_file", "_row", "_start")


def _move(rows: pa.Table, starts: pa.Table) -> pa.Table:
    """The rows of a block with their new positions: those of a digit follow its start in their old order."""
    at, digit = rows["at"].to_numpy(), rows["digit"].to_numpy().astype(np.int16)
    if not len(at):
        return rows.select([c for c in rows.column_names if c not in ("digit", "block")])
    order = np.empty(len(at), np.int64)
    order[at - at.min()] = np.arange(len(at))  # a block's positions have no gaps
    order = order[np.argsort(digit[order], kind="stable")]
    counts = np.bincount(digit, minlength=1 << DIGIT_BITS)
    start = np.zeros(1 << DIGIT_BITS, np.int64)
    start[starts["of_digit"].to_numpy()] = starts["start"].to_numpy()
    to = np.empty(len(at), np.int64)
    to[order] = np.repeat(start - (np.cumsum(counts) - counts), counts) + np.arange(len(at))
    moved = rows.set_column(rows.column_names.index("at"), "at", pa.array(to))
    return moved.select([c for c in moved.column_names if c not in ("digit", "block")])


def _sorted_by(rows: DataFrame, digit: Column, size: int) -> DataFrame:
    """Rows with positions in the order of one digit; rows of equal digits stay in order."""
    dealt = rows.withColumns({"digit": digit.cast("int"), "block": F.floor(F.col("at") / size)})
    counts = dealt.groupBy("digit", "block").count()
    totals = counts.groupBy("digit").agg(F.sum("count").alias("total"))
    lower = F.sum("total").over(Window.orderBy("digit").rowsBetween(Window.unboundedPreceding, -1))
    earlier = F.sum("count").over(Window.partitionBy("digit").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.withColumn("earlier", F.coalesce(earlier, F.lit(0))).join(
        totals.select("digit", F.coalesce(lower, F.lit(0)).alias("lower")), "digit")
    starts = starts.select(F.col("block").alias("of_block"), F.col("digit").alias("of_digit"), (F.col("lower") + F.col("earlier")).alias("start"))
    return dealt.groupBy("block").cogroup(starts.groupBy("of_block")).applyInArrow(_move, rows.schema)


def ranked(rows: DataFrame, keys: Sequence[Column]) -> DataFrame:
    """``rows`` with their ``rank``, 1, 2, 3 ..., in ascending order of ``keys``.

    Keys are whole numbers from 0, the most significant first. Rows with equal
    keys get successive ranks. The result has the columns of ``rows``.
    """
    named = {f"_key{i}": key.cast("long") for i, key in enumerate(keys)}
    current = _numbered(materialize(rows.withColumns(named), "unranked"))
    count, *most = current.agg(F.count(F.lit(1)), *[F.max(k) for k in named]).first()
    blocks = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = min(BLOCK_ROWS, -(-count // blocks) or 1)
    for key, top in reversed(list(zip(named, most, strict=True))):
        for low in range(0, int(top or 0).bit_length(), DIGIT_BITS):
            digit = F.shiftright(F.col(key), low).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1))
            current = materialize(_sorted_by(current, digit, size), "sorted")
    return current.select(*rows.columns, (F.col("at") + 1).alias("rank"))
