"""Comparing all rows of a group with each other, in blocks of bounded size.

A large group is cut into chunks, and every two chunks meet in one block. A
task holds one block at a time, whatever the size of the group, and reports
what it found per row instead of writing out pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = 1000


def in_blocks(rows: DataFrame, group: str, key: str, size: int = CHUNK) -> DataFrame:
    """``rows`` with a column ``block``, once for each block that a row is part of, blocks together.

    ``side`` tells the chunks of a block apart: rows of side 0 and 1 are to be
    compared with the other side, and rows of side 2 among themselves.
    """
    counts = rows.groupBy(group).agg(F.ceil(F.count("*") / size).cast("int").alias("chunks"))
    cut = rows.join(counts, group).withColumn("chunk", F.pmod(F.xxhash64(key, F.lit("chunk")), F.col("chunks")).cast("int"))
    met = cut.select("*", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("other"))
    side = F.when(F.col("chunk") == F.col("other"), 2).otherwise((F.col("chunk") > F.col("other")).cast("int"))
    block = F.xxhash64(group, F.least("chunk", "other"), F.greatest("chunk", "other"))
    dealt = met.withColumn("side", side).withColumn("block", block).drop("chunks", "chunk", "other")
    return dealt.repartition("block").sortWithinPartitions("block", key)


def each_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one block after the other, from batches ordered by ``block``."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        blocks = batch["block"].to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)]
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            if waiting and b > a and waiting[-1]["block"][0].as_py() != blocks[a]:
                yield pa.Table.from_batches(waiting)
                waiting = []
            if b > a:
                waiting.append(batch.slice(a, b - a))
    if waiting:
        yield pa.Table.from_batches(waiting)


def comparable(side: np.ndarray) -> np.ndarray:
    """Which rows of a block are to be compared, as a matrix without its diagonal."""
    allowed = side[:, None] + side[None, :]
    allowed = (allowed == 1) | (allowed == 4)
    np.fill_diagonal(allowed, False)
    return allowed
