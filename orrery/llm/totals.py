"""Corpus-wide count vectors of fixed size, added up across the cluster."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def summed(frame: DataFrame, count: Callable[[pa.RecordBatch], np.ndarray], size: int) -> np.ndarray:
    """The sum of ``count(batch)``, vectors of ``size`` numbers, over all rows.

    Each task adds up its own batches, and tasks' vectors are added in a tree,
    so that neither a task nor the driver holds more than a few of them.
    """
    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.float32)
        for batch in batches:
            total += count(batch)
        used = np.flatnonzero(total)
        if len(used):
            yield pa.RecordBatch.from_pydict({
                "at": pa.array([used.astype(np.uint32).tobytes()], pa.binary()),
                "total": pa.array([total[used].tobytes()], pa.binary())})

    def spread(row) -> np.ndarray:
        out = np.zeros(size, np.float64)
        out[np.frombuffer(row["at"], np.uint32)] = np.frombuffer(row["total"], np.float32)
        return out

    def add(a: np.ndarray | None, b) -> np.ndarray:
        b = spread(b) if hasattr(b, "at") else b
        return b if a is None else a if b is None else a + b

    parts = frame.mapInArrow(per_task, "at binary, total binary").rdd
    if not parts.getNumPartitions():
        return np.zeros(size)
    total = parts.treeAggregate(None, add, add, depth=3)
    return np.zeros(size) if total is None else total
