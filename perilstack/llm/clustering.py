"""Exact k-means over integer vectors, with most centroids ruled out by a few distances.

The distances of a vector to ``PIVOTS`` fixed points are taken once and kept with it.
They place the vector as the apex of a simplex over the pivots (n-simplex projection,
Connor et al., 2017): coordinates within the pivots' span and a height above it.  For
two apexes, the distance of their coordinates and heights is a lower bound of the true
distance, and the same with one height turned over an upper bound.  In each round,
centroids whose lower bound exceeds the least upper bound can't be nearest; the others
are compared in whole numbers.  Bounds are widened by more than the rounding error, so
the result is that of comparing everything.

A round reads the kept table once and sends sums per cluster to the driver, which
depend on the number of clusters only.

Defined cases: vectors that are NULL, of another length than ``dimensions`` or with a
NULL component take no part; ties go to the smaller cluster number; a cluster without
vectors keeps its centroid; with fewer vectors than clusters, each vector starts one;
rows that repeat an id each count; a vector with a NULL id starts no cluster; an empty
table gives no rows.  Components beyond ``LARGEST`` are an error, as squares of
their differences would not fit 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perilstack.session import cut_lineage

PIVOTS = 24
LARGEST = 1 << 26
# Shares of the largest squared distance: what bounds are widened by, and how high each
# pivot stands above the span of those before it.
SLACK = 1e-6
LEAST_HEIGHT = 1e-3


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact squared distances of all rows of ``left`` to all rows of ``right``."""
    return np.stack([((left - row) ** 2).sum(axis=1) for row in right], axis=1)


class Simplex:
    """Pivots in general position, chosen from ``points``, each the farthest from the span so far."""

    def __init__(self, points: np.ndarray, most: int = PIVOTS):
        away = (points - points[0]).astype(float)
        height = (away**2).sum(axis=1)
        smallest = LEAST_HEIGHT * height.max()
        chosen, basis = [0], []
        while len(chosen) < most and height.max() > smallest:
            far = int(height.argmax())
            side = away[far] - sum((away[far] @ axis * axis for axis in basis), np.zeros(away.shape[1]))
            basis.append(side / np.linalg.norm(side))
            chosen.append(far)
            height = np.maximum(height - (away @ basis[-1])**2, 0)
            height[chosen] = 0
        self.pivots = points[chosen]
        between = squared_distances(self.pivots, self.pivots).astype(float)
        self.reach = between[0, 1:]
        products = (self.reach[:, None] + self.reach[None, :] - between[1:, 1:]) / 2
        self.solve = np.linalg.inv(np.linalg.cholesky(products)).T

    def apexes(self, to_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Coordinates in the pivots' span and heights above it, from squared distances."""
        first = to_pivots[:, :1].astype(float)
        inside = (first + self.reach - to_pivots[:, 1:]) / 2 @ self.solve
        return inside, np.sqrt(np.maximum(first[:, 0] - (inside**2).sum(axis=1), 0))


def nearest(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, simplex: Simplex
            ) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid."""
    inside, height = simplex.apexes(to_pivots)
    theirs = squared_distances(centroids, simplex.pivots)
    their_inside, their_height = simplex.apexes(theirs)
    flat = ((inside**2).sum(axis=1)[:, None] + (their_inside**2).sum(axis=1)
            - 2 * inside @ their_inside.T)
    lower = flat + (height[:, None] - their_height)**2
    upper = flat + (height[:, None] + their_height)**2
    slack = SLACK * max(to_pivots.max(initial=0), theirs.max())
    possible = lower <= upper.min(axis=1)[:, None] + slack
    best = np.full(len(vectors), np.iinfo(np.int64).max)
    number = np.zeros(len(vectors), np.int64)
    for k, centroid in enumerate(centroids):
        at = np.flatnonzero(possible[:, k])
        distance = ((vectors[at] - centroid)**2).sum(axis=1)
        closer = distance < best[at]
        best[at[closer]], number[at[closer]] = distance[closer], k
    return number, best


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), width)


def cluster_vectors(vectors: DataFrame, dimensions: int, first: DataFrame, rounds: int) -> DataFrame:
    """Clusters of all vectors after ``rounds`` rounds.

    ``vectors`` has ``vec_id`` and ``vector`` (array of long); ``first`` has the rows of
    it that start the clusters, a few, in a column ``vector`` and in the order of a
    column ``number``.  Returns ``vec_id``, ``cluster``, ``distance`` (squared, to the
    centroid), and for the cluster ``cluster_inertia`` and ``centroid``, and ``inertia``
    of all.
    """
    start = np.array([row.vector for row in first.orderBy("number").select("vector").collect()],
                     dtype=np.int64).reshape(-1, dimensions)
    spark = vectors.sparkSession
    if not len(start):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, "
                                         "inertia long, centroid array<long>")
    simplex = Simplex(start)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column(1), dimensions)
            if max(rows.max(initial=0), -rows.min(initial=0) - 1) > LARGEST:
                raise ValueError(f"a vector has a component beyond {LARGEST}")
            distances = squared_distances(rows, simplex.pivots)
            ends = pa.array(np.arange(len(rows) + 1) * distances.shape[1], pa.int32())
            yield pa.record_batch([*batch.columns, pa.ListArray.from_arrays(ends, pa.array(distances.ravel()))],
                                  names=["vec_id", "vector", "to_pivots"])

    whole = (F.size("vector") == dimensions) & F.forall("vector", lambda x: x.isNotNull())
    kept = cut_lineage(vectors.where(whole).select(F.col("vec_id").cast("long"), "vector").mapInArrow(
        measure, "vec_id long, vector array<long>, to_pivots array<long>"))

    def assign(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, ...]:
        rows = _matrix(batch.column(1), dimensions)
        return rows, *nearest(rows, _matrix(batch.column(2), len(simplex.pivots)), centroids, simplex)

    def new_centroids(centroids: np.ndarray) -> np.ndarray:
        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(centroids), dimensions + 1), np.int64)
            for batch in batches:
                rows, number, _ = assign(batch, centroids)
                np.add.at(total, number, np.column_stack([rows, np.ones(len(rows), np.int64)]))
            axis = np.arange(total.size)
            yield pa.record_batch([pa.array(axis), pa.array(total.ravel())], names=["place", "total"])

        sums = kept.mapInArrow(add_up, "place long, total long").groupBy("place").agg(F.sum("total"))
        total = np.zeros(len(centroids) * (dimensions + 1), np.int64)
        for place, value in sums.collect():
            total[place] = value
        total = total.reshape(len(centroids), -1)
        filled = total[:, -1] > 0
        moved = centroids.copy()
        moved[filled] = total[filled, :-1] // total[filled, -1:]
        return moved

    centroids = start
    for _ in range(rounds):
        centroids = new_centroids(centroids)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, number, distance = assign(batch, centroids)
            yield pa.record_batch([batch.column(0), pa.array(number, pa.int32()), pa.array(distance)],
                                  names=["vec_id", "cluster", "distance"])

    labelled = cut_lineage(kept.mapInArrow(label, "vec_id long, cluster int, distance long"))
    inertia = dict(labelled.groupBy("cluster").agg(F.sum("distance")).collect())
    clusters = spark.createDataFrame(
        [(k, inertia.get(k, 0), sum(inertia.values()), row.tolist()) for k, row in enumerate(centroids)],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    # One row per cluster.
    return (labelled.join(F.broadcast(clusters), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"))
