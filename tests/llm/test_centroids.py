"""Walsh-Hadamard clustering against a plain k-means in Python integers."""

from hashlib import sha256
from math import floor, inf, nan

import numpy as np
import pytest

from cartsentry.llm.centroids import cluster_vectors, inverse_walsh, nearest, walsh


def plain_clusters(vectors, clusters, rounds, scale=64):
    ints = {i: [floor(scale * x) for x in v] for i, v in vectors.items()}
    centroids = [ints[i] for i in sorted(ints, key=lambda i: sha256(str(i).encode()).hexdigest())[:clusters]]

    def near(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for v in ints.values():
            groups.setdefault(near(v)[1], []).append(v)
        centroids = [[sum(x) // len(groups[k]) for x in zip(*groups[k])] if k in groups else c for k, c in enumerate(centroids)]
    found = {i: near(v) for i, v in ints.items()}
    return {i: (k, d, sum(e for e, j in found.values() if j == k), sum(e for e, _ in found.values()), centroids[k])
            for i, (d, k) in found.items()}


def test_transform_keeps_distances_and_can_be_undone():
    x = np.random.default_rng(1).integers(-1000, 1000, (50, 64))
    assert (inverse_walsh(walsh(x)) == x).all()
    assert (walsh(x)[:, 0] == x.sum(axis=1)).all()
    assert (((walsh(x) - walsh(x[:1])) ** 2).sum(axis=1) == 64 * ((x - x[0]) ** 2).sum(axis=1)).all()


def test_search_equals_a_full_one_with_ties():
    rng = np.random.default_rng(2)
    for span in (2, 5, 1000):
        vectors, centroids = rng.integers(-span, span, (400, 8)), rng.integers(-span, span, (9, 8))
        centroids[5] = centroids[2]
        full = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
        at, distance = nearest(walsh(vectors), walsh(centroids))
        assert (at == full.argmin(axis=1)).all() and (distance == full.min(axis=1)).all()


@pytest.mark.parametrize("size,clusters", [(64, 16), (8, 3)])
def test_clusters_match_plain_ones(spark, size, clusters):
    rng = np.random.default_rng(size)
    vectors = {i: [float(x) for x in rng.normal(0, 0.3, size).astype(np.float32)] for i in range(300)}
    vectors |= {i: vectors[7] for i in range(300, 420)}
    odd = [(900, None), (901, []), (902, [1.0] * (size - 1)), (903, [None] + [1.0] * (size - 1)),
           (904, [nan] + [1.0] * (size - 1)), (905, [-inf] + [1.0] * (size - 1))]
    rows = spark.createDataFrame([(i, v, "c", 1) for i, v in [*vectors.items(), *odd]],
                                 "id int, v array<float>, c string, cluster int").repartition(7)
    found = {r["id"]: tuple(r)[1:] for r in cluster_vectors(rows, "id", "v", size, clusters).collect()}
    assert found == plain_clusters(vectors, clusters, 3)


def test_few_and_no_vectors(spark):
    rows = spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 1.0]), (2, [0.5, 1.0]), (None, [3.0, -1.0])], "id int, v array<double>")
    found = cluster_vectors(rows, "id", "v", 2)
    assert sorted((r["id"] or 0, r["distance"]) for r in found.collect()) == [(0, 0), (1, 0), (2, 0), (2, 0)]
    none = cluster_vectors(rows.limit(0), "id", "v", 2)
    assert none.collect() == [] and none.columns == found.columns
    with pytest.raises(Exception, match="components beyond"):
        cluster_vectors(spark.createDataFrame([(1, [1e9, 0.0])], rows.schema), "id", "v", 2).collect()
