"""Neighbours against brute force on random vectors."""

import numpy as np
import pytest

from leadflow.llm import neighbours


def exact(rows, k=5):
    """The k nearest of each tenth key, over usable rows."""
    good = [(i, np.array(v, float)) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    out = {}
    for i, v in good:
        if i % 10 == 0:
            cos = [(-round(float(v @ w / np.linalg.norm(v) / np.linalg.norm(w)), 12), j) for j, w in good if j != i and len(w) == len(v)]
            out[i] = [(j, -c) for c, j in sorted(set(cos))[:k]]
    return out


def test_recall_ties_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 40)
    monkeypatch.setattr(neighbours, "PART_ROWS", 3000)
    random = np.random.default_rng(3)
    rows = [(i, random.normal(size=24).round(3).tolist()) for i in range(1500)]
    rows += [(i, rows[7][1]) for i in range(2000, 2300)]  # one vector that many rows have
    rows += [(3000, None), (3010, []), (3020, [0.0] * 24), (3030, [1.0, None] * 12), (3040, [float("nan")] * 24), (3050, [float("inf")] * 24)]
    rows += [(3060, [1.0, 2.0]), (3061, [2.0, 1.0]), (None, rows[0][1]), rows[3], rows[10]]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 as v", "2 as id")
    found = {}
    for r in sorted(neighbours.nearest(docs, lambda key: key % 10 == 0).collect(), key=lambda r: r["rank"]):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    wanted = exact(rows)
    assert set(found) == set(wanted) and found[3060][0][0] == 3061 and len(found[3060]) == 1
    assert [i for i, _ in found[2010]] == [7, 2000, 2001, 2002, 2003]
    hits = [j in {a for a, _ in found[i]} for i, best in wanted.items() for j, _ in best]
    assert np.mean(hits) >= 0.95
    scores = {(i, j): s for i, best in wanted.items() for j, s in best}
    assert all(abs(s - scores[i, j]) < 1e-6 for i, best in found.items() for j, s in best if (i, j) in scores)


@pytest.mark.parametrize("rows, cosine", [(2_000, 0.35), (100_000, 0.467), (300_000, 0.493), (600_000, 0.507), (1_000_000, 0.52)])
def test_queries_reach_neighbours_in_tables_of_every_size(rows, cosine):
    """`cosine` is that of the fifth neighbour among so many random vectors of 64 parts."""
    random, unit = np.random.default_rng(5), lambda m: m / np.linalg.norm(m, axis=1, keepdims=True)
    asking = unit(random.normal(size=(1000, 64)))
    other = random.normal(size=asking.shape)
    other = unit(other - (other * asking).sum(1, keepdims=True) * asking)
    near, second = cosine * asking + (1 - cosine**2) ** 0.5 * other, neighbours.second_axes(rows, 64)
    met = np.zeros(len(asking), bool)
    for table in range(neighbours.TABLES):
        visited = neighbours.buckets(asking, table, second, neighbours.visits(rows, 64))
        met |= (visited == neighbours.buckets(near, table, second, 1)).any(1)
    assert met.mean() >= 0.9


def test_no_rows(spark):
    docs = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest(docs, lambda key: key % 10 == 0).count() == 0


def test_few_vectors_all_meet(spark):
    for n in (1, 2, 4, 6):
        pick = np.random.default_rng(n)
        vectors = spark.createDataFrame([(i, pick.normal(size=64).tolist()) for i in range(n)], "vec_id long, embedding array<double>")
        found = neighbours.nearest(vectors, lambda key: key >= 0).groupBy("query_id").count().collect()
        assert sorted(r["count"] for r in found) == [min(5, n - 1)] * (n if n > 1 else 0)
