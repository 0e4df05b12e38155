"""Near-duplicate embeddings by lattice hashing.

In each of several tables, a vector is projected at random to eight dimensions
and decoded to the nearest point of the E8 lattice; it also probes the lattice
points next nearest to it. Vectors that meet in a cell are compared by cosine
in double precision, block by block. Each pair is counted where it meets first,
and only counts per vector and links that join groups are written out.

Only vectors with equal labels are compared. Vectors that are null, zero, or
hold null or non-finite numbers, and those with a null label, link with
nothing. Equal vectors are handled as one that counts several times.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from orrery.llm.components import components
from orrery.llm.pairing import comparable, each_block, in_blocks
from orrery.llm.words import mix
from orrery.session import materialize

TABLES, PROBES = 5, 3
SCALE = 0.6  # of the projection: finer cells hold fewer vectors, and fewer of a vector's neighbours


@lru_cache(maxsize=1)
def shortest_points() -> np.ndarray:
    """The 240 lattice points next to the origin."""
    out = []
    for i, j in combinations(range(8), 2):
        for a, b in product((1, -1), repeat=2):
            out.append([a if k == i else b if k == j else 0 for k in range(8)])
    out += [s for s in product((0.5, -0.5), repeat=8) if s.count(-0.5) % 2 == 0]
    return np.array(out, float)


def nearest_points(points: np.ndarray) -> np.ndarray:
    """The nearest point of E8: whole numbers of even sum, or all of them shifted by a half."""
    def even(x: np.ndarray) -> np.ndarray:
        near = np.rint(x)
        odd = np.flatnonzero(near.sum(axis=1) % 2)
        worst = np.abs(x - near)[odd].argmax(axis=1)
        near[odd, worst] += np.where(x[odd, worst] >= near[odd, worst], 1, -1)
        return near

    a, b = even(points), even(points - 0.5) + 0.5
    return np.where((((points - a) ** 2).sum(axis=1) <= ((points - b) ** 2).sum(axis=1))[:, None], a, b)


def cells(vectors: np.ndarray) -> np.ndarray:
    """Hashes of the cells of unit vectors: by vector and table, its own cell and those it probes."""
    out = np.zeros((len(vectors), TABLES, 1 + PROBES), np.int64)
    around = shortest_points()
    for t in range(TABLES):
        projection = np.random.default_rng(t).normal(size=(vectors.shape[1], 8)) * SCALE
        # summed row by row: the same vector must get the same cells in any company
        at = np.stack([(vectors * projection[:, k]).sum(axis=1) for k in range(8)], axis=1)
        home = nearest_points(at)
        away = sum((at - home)[:, k, None] * around[:, k] for k in range(8))
        closest = np.argsort(-away, axis=1, kind="stable")[:, :PROBES]
        points = np.concatenate([home[:, None], home[:, None] + around[closest]], axis=1)
        codes = np.full(points.shape[:2], t + 1, np.uint64)
        for k in range(8):
            codes = mix(codes * np.uint64(0x9E3779B97F4A7C15) + np.rint(2 * points[:, :, k]).astype(np.int64).astype(np.uint64))
        out[:, t] = codes.view(np.int64)
    return out


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: finite numbers, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of length 1, in double precision."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _met_cells(vectors: pa.Array) -> pa.Array:
    lengths = vectors.value_lengths().to_numpy()
    out: list = [None] * len(vectors)
    for n in np.unique(lengths):
        at = np.flatnonzero(lengths == n)
        for i, found in zip(at.tolist(), cells(as_matrix(vectors.take(pa.array(at)))).tolist(), strict=True):
            out[i] = [{"cell": c, "probe": k > 0} for table in found for k, c in enumerate(table)]
    return pa.array(out, pa.list_(pa.struct([("cell", pa.int64()), ("probe", pa.bool_())])))


def near_vectors(
    rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", threshold: float = 0.93
) -> DataFrame:
    """One row per vector: its id, the number of other vectors that it links with, and the
    smallest id that it can reach by links (``component_id``)."""
    rows = rows.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    alone = ~(usable(F.col("vector")) & F.col("label").isNotNull())
    rows = rows.withColumn("key", F.when(~alone, F.unhex(F.md5(F.to_json(F.struct("label", "vector"))))))
    distinct = materialize(rows.where("key is not null").groupBy("key").agg(
        F.first("label").alias("label"), F.first("vector").alias("vector"), F.count("*").alias("times")), "vectors")

    find = arrow_udf(_met_cells, "array<struct<cell:bigint,probe:boolean>>")
    met = distinct.select("key", "times", "vector", F.xxhash64("label", F.size("vector")).alias("kind"), F.explode(find("vector")).alias("m"))
    met = met.select("key", "times", "vector", "m.probe", F.col("m.cell").alias("code"), F.xxhash64("kind", "m.cell").alias("cell"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in each_block(batches):
            found = _links(block, threshold)
            if found is not None:
                yield found

    links = materialize(in_blocks(met, "cell", "key").mapInArrow(compare, "key binary, links bigint, joined binary"), "links")
    counts = links.groupBy("key").agg(F.sum("links").alias("links"))
    groups = components(links.select(F.col("key").alias("a"), F.col("joined").alias("b")))
    nodes = distinct.select("key", "times").join(counts, "key", "left").join(groups.withColumnRenamed("node", "key"), "key", "left")
    nodes = nodes.select("key", (F.col("times") - 1 + F.coalesce("links", F.lit(0))).alias("links"), F.coalesce("component", "key").alias("group"))
    joined = materialize(rows.select("id", "key").join(nodes, "key", "left"), "linked")
    first = joined.where("group is not null").groupBy("group").agg(F.min("id").alias("first"))
    return joined.join(first, "group", "left").select(
        F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("group").isNull(), F.col("id")).otherwise(F.col("first")).alias("component_id"))


def _links(block: pa.Table, threshold: float) -> pa.RecordBatch | None:
    """Links within a block: for each vector that has any, how many meet here first, and the first of its group."""
    if len(block) < 2 or all(block["probe"].to_pylist()):
        return None
    vectors = as_matrix(block["vector"].combine_chunks())
    probe = block["probe"].to_numpy()
    near = (vectors @ vectors.T >= threshold) & comparable(block["side"].to_numpy()) & ~(probe[:, None] & probe[None, :])
    a, b = np.nonzero(near)
    if not len(a):
        return None

    # a pair can meet in several cells; it counts in the one of the smallest code
    used, place = np.unique(a, return_inverse=True)
    other = np.searchsorted(used, b)
    own = cells(vectors[used])
    homes, probes, here = own[:, :, 0], own[:, :, 1:], block["code"][0].as_py()
    first = np.zeros(len(a), bool)
    for start in range(0, len(a), 100_000):
        i, j = place[start:start + 100_000], other[start:start + 100_000]
        at_i = (homes[i] == homes[j]) | (homes[i][:, :, None] == probes[j]).any(axis=2)
        at_j = (homes[j][:, :, None] == probes[i]).any(axis=2)
        none = np.iinfo(np.int64).max
        codes = np.minimum(np.where(at_i, homes[i], none), np.where(at_j, homes[j], none))
        first[start:start + 100_000] = codes.min(axis=1) == here
    times = block["times"].to_numpy()
    counts = np.bincount(a[first], weights=times[b[first]], minlength=len(block)).astype(np.int64)

    lowest = np.arange(len(block))
    while True:
        before = lowest.copy()
        np.minimum.at(lowest, a, lowest[b])
        lowest = lowest[lowest]
        if np.array_equal(before, lowest):
            break
    keys = block["key"].combine_chunks()
    return pa.RecordBatch.from_arrays(
        [keys.take(pa.array(used)), pa.array(counts[used]), keys.take(pa.array(lowest[used]))], ["key", "links", "joined"])
