"""Clusters against a plain model on exact integers."""

import hashlib
import math

import numpy as np
import pytest

from leadflow.llm import centroids


def plain_clusters(rows, parts, count, rounds):
    """(key, cluster, distance) in any order, and the centroids, by comparing all with all."""
    kept = [(k, [math.floor(1024 * x) for x in v]) for k, v in rows if v and len(v) == parts and all(x is not None and math.isfinite(x) for x in v)]
    digest = lambda k: hashlib.sha256(f"3:{k}".encode()).hexdigest()
    middle = [v for _, v in sorted(kept, key=lambda r: (digest(r[0]), r[1]))[:count]]
    find = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(middle))
    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(find(v)[1], []).append(v)
        middle = [[sum(x) // len(x) for x in zip(*groups[i])] if i in groups else c for i, c in enumerate(middle)]
    return sorted((k, find(v)[1], find(v)[0]) for k, v in kept), middle


@pytest.mark.parametrize("count", [1, 8, 40])
def test_threshold_walk_finds_what_comparing_all_finds(count):
    pick = np.random.default_rng(count)
    points, middle = pick.integers(-9, 9, (3000, 5)), pick.integers(-9, 9, (count, 5))  # small numbers bring many ties
    number, distance = centroids.nearest(points, middle)
    every = ((points[:, None] - middle[None]) ** 2).sum(axis=2)
    assert (number == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
    shift = np.int64(1) << 40
    number, distance = centroids.nearest(points * shift, middle * shift)
    assert (number == every.argmin(axis=1)).all() and list(distance) == [int(d) << 80 for d in every.min(axis=1)]


def test_clusters_equal_the_model(spark):
    pick = np.random.default_rng(5)
    rows = [(i, [float(x) for x in pick.normal(i % 3, 0.6, 6)]) for i in range(400)]
    rows += [(400, None), (401, []), (402, [1.0] * 5), (403, [1.0, None] * 3), (404, [math.nan] * 6), (405, [math.inf] * 6)]
    rows += [rows[7], (406, rows[7][1]), (407, [1e5, -1e6, 0.0, 0.0, 1.0, 2.0])]
    vectors = spark.createDataFrame([(k, v, 1, 2) for k, v in rows], "vec_id long, embedding array<double>, cluster int, key int").repartition(5)
    found, middle = centroids.cluster(vectors, parts=6, rounds=4)
    wanted, model = plain_clusters(rows, 6, 8, 4)
    assert middle.tolist() == model
    assert sorted(map(tuple, found.collect())) == wanted
    told = centroids.centroid_digests(found, middle).collect()
    assert {r.inertia for r in told} == {sum(d for *_, d in wanted)}
    for r in told:
        assert r.cluster_inertia == sum(d for _, c, d in wanted if c == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, model[r.cluster])).encode()).hexdigest()


def test_few_and_no_vectors(spark):
    one = spark.createDataFrame([(1, [0.5, 1e300]), (None, [0.5, -1e300])], "vec_id long, embedding array<double>")
    found, middle = centroids.cluster(one, parts=2)
    assert len(middle) == 2 and sorted(r.cluster for r in found.collect()) == [0, 1]
    far, middle = centroids.cluster(one, parts=2, count=1, rounds=0)
    assert {(r.vec_id, r.distance) for r in far.collect()} == {(1, 0), (None, None)}
    assert {r.inertia for r in centroids.centroid_digests(far, middle).collect()} == {None}
    found, middle = centroids.cluster(one.limit(0))
    assert found.count() == 0 and centroids.centroid_digests(found, middle).count() == 0
