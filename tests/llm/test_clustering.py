"""Clusters against comparing every vector with every centroid (all vectors are made up)."""

import numpy as np
import pytest

from perilstack.llm.clustering import LARGEST, Simplex, cluster_vectors, nearest, squared_distances


@pytest.mark.parametrize("width, points, spread", [(1, 5, 9), (3, 2, 4), (8, 40, 3), (8, 40, 10**5), (4, 7, 0),
                                                   (64, 40, 300)])
def test_nearest_equals_comparing_all(width, points, spread):
    rng = np.random.default_rng(width + points)
    centroids = rng.integers(-spread, spread + 1, (points, width))
    vectors = np.concatenate([rng.integers(-spread, spread + 1, (500, width)), centroids])
    simplex = Simplex(centroids, most=6)
    everything = squared_distances(vectors, centroids)
    number, distance = nearest(vectors, squared_distances(vectors, simplex.pivots), centroids, simplex)
    assert number.tolist() == everything.argmin(axis=1).tolist()
    assert distance.tolist() == everything.min(axis=1).tolist()


def by_brute_force(rows: dict, centroids: list, rounds: int) -> dict:
    def assign():
        return {i: min((sum((a - b)**2 for a, b in zip(v, c, strict=True)), k)
                       for k, c in enumerate(centroids)) for i, v in rows.items()}
    for _ in range(rounds):
        found = assign()
        for k in range(len(centroids)):
            own = [rows[i] for i in rows if found[i][1] == k]
            if own:
                centroids[k] = [sum(part) // len(own) for part in zip(*own, strict=True)]
    return {i: (k, d) for i, (d, k) in assign().items()}


def test_rounds_equal_brute_force_and_broken_vectors_take_no_part(spark):
    rng = np.random.default_rng(3)
    rows = {i: rng.integers(-20, 20, 3).tolist() for i in range(200)}
    rows |= {300: rows[0], 301: rows[0]}
    odd = [(400, None), (401, [1, 2]), (402, [1, None, 2]), (403, [])]
    table = spark.createDataFrame([(i, v, 0, "x") for i, v in [*rows.items(), *odd]],
                                  "vec_id long, vector array<long>, cluster int, distance string")
    first = spark.createDataFrame([(k, rows[i]) for k, i in enumerate([0, 300, 7, 9, 11])],
                                  "number int, vector array<long>")
    found = cluster_vectors(table, 3, first, rounds=4).collect()
    expected = by_brute_force(rows, [rows[i] for i in [0, 300, 7, 9, 11]], 4)
    assert {r.vec_id: (r.cluster, r.distance) for r in found} == expected
    assert {r.inertia for r in found} == {sum(d for _, d in expected.values())}
    for r in found:
        assert r.cluster_inertia == sum(d for k, d in expected.values() if k == r.cluster)
    assert cluster_vectors(table.limit(0), 3, first.limit(0), 4).count() == 0
    assert cluster_vectors(table.limit(0), 3, first, 4).count() == 0


def test_components_too_large_to_square_are_an_error(spark):
    table = spark.createDataFrame([(1, [0, 0]), (2, [0, -LARGEST * 2])], "vec_id long, vector array<long>")
    first = table.limit(1).selectExpr("0 AS number", "vector")
    with pytest.raises(Exception, match="beyond"):
        cluster_vectors(table, 2, first, 1).count()
