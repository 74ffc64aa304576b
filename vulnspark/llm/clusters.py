"""Cluster vectors around centroids (k-means), measuring only the distances that can matter.

Every vector remembers its distance to each centroid and the round in which it was
measured.  Since then the distance has changed by no more than the way between the
centroid's place then and now, which the short history of centroids gives.  That
way is the norm of the whole displacement, not the sum of the steps of all rounds,
so the bounds stay tight when centroids wander back and forth.  A vector whose
bounds keep all other centroids behind its own stays where it is; for all others
the failing centroids are measured again, exactly.

Components become integers first, so distances and centroids are exact, and the
result depends neither on the order of rows nor on how they are partitioned.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnspark.llm.text import read_table, saved
from vulnspark.session import RewrittenTable

CLUSTERS = 8
ROUNDS = 10
DIMENSION = 64
SCALE = 1024
SEED = 3
# Integers beyond this are cut to it, so that no squared distance of 64 components exceeds a long.
LARGEST = 1 << 27
# Bounds are rounded numbers: centroids that seem farther by less than this share are measured.
ROUNDING = 1e-9
STATE = "vec_id long, point array<int>, cluster int, measured array<double>, measured_in array<int>"


def squared_distances(points: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    gaps = points - centroid
    return np.einsum("ij,ij->i", gaps, gaps)


def reassign(points: np.ndarray, own: np.ndarray, measured: np.ndarray, measured_in: np.ndarray,
             history: np.ndarray) -> np.ndarray:
    """The nearest of the newest centroids per point, and how many distances it took.

    ``history`` has the centroids of every round so far.  ``measured`` (distances)
    and ``measured_in`` (the rounds they are from, -1 for none) are updated in place.
    """
    now, rows, numbers = len(history) - 1, np.arange(len(points)), np.arange(history.shape[1])
    way = np.sqrt(((history[now] - history).astype(float) ** 2).sum(2))
    loose = np.where(measured_in < 0, np.inf, way[measured_in, numbers])
    lower = (measured - loose) * (1 - ROUNDING) - ROUNDING
    upper = (measured + loose)[rows, own] * (1 + ROUNDING)
    rivals = numbers != own[:, None]
    unsure = np.flatnonzero((rivals & (lower <= upper[:, None])).any(1))

    exact = np.full((len(unsure), len(numbers)), np.iinfo(np.int64).max)

    def measure(which: np.ndarray, centroid: int) -> None:
        exact[which, centroid] = squared_distances(points[unsure[which]], history[now, centroid])
        measured[unsure[which], centroid] = np.sqrt(exact[which, centroid])
        measured_in[unsure[which], centroid] = now

    for j in numbers:
        measure(np.flatnonzero(own[unsure] == j), j)
    upper = measured[unsure, own[unsure]] * (1 + ROUNDING)
    for j in numbers:
        measure(np.flatnonzero((own[unsure] != j) & (lower[unsure, j] <= upper)), j)
    nearest = own.copy()
    nearest[unsure] = exact.argmin(1)
    return nearest


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _lists(matrix: np.ndarray, kind: pa.DataType) -> pa.Array:
    ends = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(ends, pa.array(matrix.ravel(), kind))


def _next_state(state: DataFrame, history: np.ndarray) -> DataFrame:
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch["point"], history.shape[2]).astype(np.int64)
            measured, seen = (_matrix(batch[c], history.shape[1]).copy() for c in ("measured", "measured_in"))
            nearest = reassign(points, batch["cluster"].to_numpy().astype(np.int64), measured, seen, history)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["point"], pa.array(nearest, pa.int32()), _lists(measured, pa.float64()),
                 _lists(seen, pa.int32())], names=["vec_id", "point", "cluster", "measured", "measured_in"])

    return state.mapInArrow(step, STATE)


def _moved(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the floor of its vectors' mean; one without vectors stays."""
    shape = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((shape[0], shape[1] + 1), np.int64)
        for batch in batches:
            own = batch["cluster"].to_numpy()
            points = _matrix(batch["point"], shape[1]).astype(np.int64)
            for j in range(shape[0]):
                sums[j] += np.append(points[own == j].sum(0), (own == j).sum())
        cluster, place = np.indices(sums.shape)
        yield pa.RecordBatch.from_arrays([pa.array(x.ravel(), pa.int64()) for x in (cluster, place, sums)],
                                         names=["cluster", "place", "total"])

    parts = state.select("point", "cluster").mapInArrow(add, "cluster long, place long, total long")
    totals = {(r.cluster, r.place): int(r.total) for r in parts.groupBy("cluster", "place").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()}
    return np.array([[totals[j, i] // n for i in range(shape[1])] if (n := totals.get((j, shape[1]), 0)) else centroids[j]
                     for j in range(shape[0])], np.int64)


def integer_points(vectors: DataFrame, dimension: int = DIMENSION, scale: int = SCALE) -> DataFrame:
    """vec_id and point of the ``vectors`` (vec_id, embedding) with ``dimension`` finite components, scaled and floored."""
    values = F.col("embedding").cast("array<double>")
    whole = F.transform(values, lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x * scale))).cast("int"))
    usable = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return (vectors.select(vectors["vec_id"].cast("long").alias("vec_id"), vectors["embedding"].alias("embedding"))
            .where((F.size("embedding") == dimension) & usable).select("vec_id", whole.alias("point")))


def centroid_clusters(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimension: int = DIMENSION,
                      scale: int = SCALE, seed: int = SEED) -> DataFrame:
    """Clusters of ``vectors`` (vec_id, embedding) after ``rounds`` of k-means.

    Returns per usable vector vec_id, cluster, distance (squared, to its centroid),
    cluster_inertia and inertia (distances summed over its cluster and over all; null
    beyond a long) and centroid_sha256.  Vectors that are null, of another length or
    with a null or non-finite component are left out.  Rows that repeat a vec_id count
    each; fewer vectors than ``clusters`` give as many clusters as vectors, and an
    empty table gives no rows.  The first centroids are the vectors whose hashed
    vec_id comes first, so a vector without vec_id is never one of them.
    """
    spark = vectors.sparkSession
    points = saved(integer_points(vectors, dimension, scale), "cluster-points")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.where("vec_id is not null").orderBy(order, "point").limit(clusters).collect()
    result = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not first:
        return spark.createDataFrame([], result)
    history = np.array([[row.point for row in first]], np.int64)
    k = len(first)

    versions = RewrittenTable(spark, "cluster-rounds")
    state = points.select("vec_id", "point", F.lit(0).alias("cluster"), F.array_repeat(F.lit(0.0), k).alias("measured"),
                          F.array_repeat(F.lit(-1), k).alias("measured_in"))
    for _ in range(rounds):
        state = versions.replace(_next_state(state, history))
        history = np.concatenate([history, _moved(state, history[-1])[None]])

    def distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch["cluster"].to_numpy()
            gaps = _matrix(batch["point"], dimension) - history[-1][own]
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["cluster"], pa.array((gaps * gaps).sum(1), pa.int64())],
                                             names=["vec_id", "cluster", "distance"])

    placed = saved(_next_state(state, history).mapInArrow(distances, "vec_id long, cluster int, distance long"), "clusters")
    sums = {r.cluster: int(r.total) for r in
            placed.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    facts = spark.createDataFrame(
        [(j, *(x if x < 1 << 63 else None for x in (total, sum(sums.values()))),
          hashlib.sha256(",".join(map(str, history[-1][j].tolist())).encode()).hexdigest()) for j, total in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (placed.join(F.broadcast(facts), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))


def clustered_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clusters of the ``embeddings`` table."""
    return centroid_clusters(read_table(spark, base_dir, "embeddings"))
