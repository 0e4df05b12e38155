"""Clustering vectors around centroids, exactly, with few distances computed.

Vectors and centroids are whole numbers, so results don't depend on how rows are
dealt out. Each vector keeps an upper bound on the distance to its own centroid
and a lower bound on that to any other. When centroids move, the upper bound
grows by the own centroid's way. The lower bound shrinks by less than the
longest way: all vectors of a cluster lie in a sphere around its old centroid,
and a centroid that moved from q to q' came nearer to a point by at most |qq'|
times the cosine of the angle at which the point is seen from the middle of q
and q', against the direction of the move. The tangent from there to the sphere
gives the greatest such cosine. While the upper bound stays below the lower one,
a vector can't change its cluster; all others are compared with every centroid.

Vectors that are null, of another length, or with null or non-finite components
are left out, and so are those of length 2^20 and more, whose squared distances
don't fit a whole number of 64 bits. Rows that repeat an id are separate vectors,
and a null id is hashed as empty text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orrery.session import materialize

SCALE = 1024
LONGEST = float(1 << 20)
SLACK = 1e-6  # for rounding in the bounds
STATE = "vec_id bigint, point array<int>, cluster int, upper double, lower double"


def whole_vectors(vectors: DataFrame, size: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Vectors of ``size`` usable components, each as the whole number below SCALE times it."""
    v = F.col(vector_col)
    length = F.aggregate(v, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    whole = F.transform(v, lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    found = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.when((F.size(v) == size) & (length < LONGEST**2), whole).alias("point"))
    return found.where(F.col("point").isNotNull())


def first_centroids(points: DataFrame, k: int, seed: int) -> np.ndarray:
    """The points of the k smallest hashes of seed and id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = points.select("point", digest.alias("digest")).orderBy("digest", "point").limit(k).collect()
    return np.array([r["point"] for r in rows], np.int64)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances, a column for each centroid."""
    out = np.empty((len(points), len(centroids)), np.int64)
    for j, centroid in enumerate(centroids):
        way = points - centroid
        out[:, j] = np.einsum("ij,ij->i", way, way)
    return out


def nearer_by(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """Per cluster, how much nearer any other centroid can have come to a vector in its sphere."""
    old, new = old.astype(float), new.astype(float)
    moved = np.linalg.norm(new - old, axis=1)
    out = np.zeros(len(old))
    for i, (centre, r) in enumerate(zip(old, radius, strict=True)):
        for j in np.flatnonzero(moved):
            if i == j:
                continue
            sight = centre - (old[j] + new[j]) / 2
            far = np.linalg.norm(sight)
            cosine = 1.0
            if far > r:
                along = np.clip(sight @ (new[j] - old[j]) / (far * moved[j]), -1, 1)
                half = r / far  # sine of the angle between the sphere's centre and its tangent
                if along < np.sqrt(1 - half**2):  # the sphere lies beside the line of the move
                    cosine = along * np.sqrt(1 - half**2) + np.sqrt(1 - along**2) * half
            out[i] = max(out[i], (max(cosine, 0) + SLACK) * moved[j])
    return out


def _assigned(state: DataFrame, old: np.ndarray | None, new: np.ndarray, radius: np.ndarray | None) -> DataFrame:
    """The state of all vectors once centroids have moved from ``old`` to ``new``; without ``old``, their first one."""
    shared = state.sparkSession.sparkContext.broadcast(
        (new, None if old is None else np.linalg.norm((new - old).astype(float), axis=1), None if old is None else nearer_by(old, new, radius)))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids, own_way, other_way = shared.value
        for batch in batches:
            points = batch.column("point").flatten().to_numpy().reshape(batch.num_rows, centroids.shape[1]).astype(np.int64)
            if own_way is None:
                cluster, unsure = np.zeros(len(points), np.int32), np.arange(len(points))
                upper, lower = np.zeros(len(points)), np.zeros(len(points))
            else:
                cluster, upper, lower = (batch.column(c).to_numpy().copy() for c in ("cluster", "upper", "lower"))
                upper += own_way[cluster]
                lower -= other_way[cluster]
                unsure = np.flatnonzero(upper * (1 + SLACK) >= lower * (1 - SLACK))
            if len(unsure):
                far = squared_distances(points[unsure], centroids)
                cluster[unsure] = far.argmin(axis=1)  # the first of equal ones
                ordered = np.sqrt(np.partition(far, min(1, far.shape[1] - 1), axis=1).astype(float))
                upper[unsure] = ordered[:, 0]
                lower[unsure] = ordered[:, 1] if far.shape[1] > 1 else np.inf
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("point"), pa.array(cluster), pa.array(upper), pa.array(lower)],
                                             ["vec_id", "point", "cluster", "upper", "lower"])

    return state.mapInArrow(assign, STATE)


def moved_centroids(state: DataFrame, old: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The mean of each cluster's vectors, rounded down, and the greatest upper bound in it; empty ones stay."""
    k, size = old.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, radius = np.zeros((k, size + 1), np.int64), np.zeros(k)
        for batch in batches:
            cluster = batch.column("cluster").to_numpy()
            points = batch.column("point").flatten().to_numpy().reshape(batch.num_rows, size)
            for j in np.unique(cluster):
                own = cluster == j
                sums[j, :size] += points[own].sum(axis=0, dtype=np.int64)
                sums[j, size] += np.count_nonzero(own)
            np.maximum.at(radius, cluster, batch.column("upper").to_numpy())
        used = np.repeat(np.flatnonzero(sums[:, size]), size + 1)
        at = np.tile(np.arange(size + 1), len(used) // (size + 1))
        yield pa.RecordBatch.from_pydict({"cluster": pa.array(used, pa.int64()), "at": pa.array(at, pa.int64()),
                                          "total": pa.array(sums[used, at]), "radius": pa.array(radius[used])})

    parts = state.mapInArrow(add, "cluster bigint, at bigint, total bigint, radius double")
    totals = parts.groupBy("cluster", "at").agg(F.sum(F.col("total").cast("decimal(20,0)")).alias("total"), F.max("radius").alias("radius"))
    sums, radius = np.zeros((k, size + 1), object), np.zeros(k)
    for row in totals.collect():  # as many as the centroids have components
        sums[row["cluster"], row["at"]] = int(row["total"])
        radius[row["cluster"]] = row["radius"]
    new = [[int(x) // int(s[size]) for x in s[:size]] if s[size] else c.tolist() for s, c in zip(sums, old, strict=True)]
    return np.array(new, np.int64), radius


def _measured(state: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Each vector's cluster and exact squared distance to its centroid."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster = batch.column("cluster").to_numpy()
            way = batch.column("point").flatten().to_numpy().reshape(batch.num_rows, centroids.shape[1]) - centroids[cluster]
            distance = pa.array(np.einsum("ij,ij->i", way, way))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("cluster"), distance], ["vec_id", "cluster", "distance"])

    return state.mapInArrow(measure, "vec_id bigint, cluster int, distance bigint")


def clustered(vectors: DataFrame, k: int = 8, rounds: int = 10, size: int = 64, seed: int = 3,
              id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Each usable vector's ``cluster`` and squared ``distance`` to its centroid, and the centroids.

    The vectors' bounds are kept in memory, or on disk, from round to round. What
    is lost with an executor is computed again from the stored vectors.
    """
    points = materialize(whole_vectors(vectors, size, id_col, vector_col), "vectors")
    centroids = first_centroids(points, k, seed)
    if not len(centroids):
        return points.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    earlier, state = None, _assigned(points, None, centroids, None).persist(StorageLevel.MEMORY_AND_DISK)
    for _ in range(rounds):
        new, radius = moved_centroids(state, centroids)
        if earlier:
            earlier.unpersist()
        earlier = state
        if (new == centroids).all():
            break  # no later round would change anything
        state, centroids = _assigned(state, centroids, new, radius).persist(StorageLevel.MEMORY_AND_DISK), new
    found = materialize(_measured(state, centroids), "clusters")
    for kept in (earlier, state):
        if kept:
            kept.unpersist()
    return found, centroids


def with_inertia(found: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Clustered vectors with the distances summed over their cluster and over all, and a digest of the centroid."""
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    sums = {r["cluster"]: int(r["total"]) for r in found.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(20,0)")).alias("total")).collect()}
    rows = [(j, sums.get(j, 0), sum(sums.values()), digest) for j, digest in enumerate(digests)]
    known = found.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return found.join(F.broadcast(known), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
