"""Clusters of vectors around centroids, with each vector's nearest centroid found by a threshold walk.

Every dimension has its own list of centroids in order of their values. From the value of a vector the
lists are walked outward, all dimensions at once, and a centroid's exact distance is taken where it is
first met. Centroids not yet met lie beyond the frontier in every dimension, so once the squared gaps to
the frontier add up to more than the best distance, none of them can be nearer or as near.

Vectors are whole numbers, so distances, sums and means are exact and do not depend on how Spark deals
the rows out. The driver holds the centroids alone: their number times the vectors' length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.llm.arrow_text import bound_batches
from leadflow.sources.tables import materialize

#: Vectors compared at once in a task.
BLOCK = 4096
#: Components up to this size have distances below 2^63 at up to 128 dimensions; others are computed as Python integers.
FITS = 1 << 27
#: Components are held within this size; no distance from beyond it would fit 64 bits.
LARGEST = 1 << 58


def whole_vectors(column: pa.Array, parts: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors have `parts` components, all finite, and floor(scale * component) of those."""
    sized = pc.fill_null(pc.equal(pc.list_value_length(column), parts), False)
    values = pc.fill_null(column.filter(sized).flatten().cast(pa.float64()), np.nan)
    values = values.to_numpy(zero_copy_only=False).reshape(-1, parts)
    finite = np.isfinite(values).all(axis=1)
    kept = np.asarray(sized).copy()
    kept[kept] = finite
    return kept, np.floor(np.clip(values[finite], -LARGEST / scale, LARGEST / scale) * scale).astype(np.int64)


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of whole numbers, the number of the nearest centroid, the smaller of equals, and its squared distance."""
    if max(np.abs(points).max(initial=0), np.abs(centroids).max(initial=0)) > FITS:
        points, centroids = points.astype(object), centroids.astype(object)
    count, parts = centroids.shape
    order = np.argsort(centroids, axis=0, kind="stable")
    lists = np.take_along_axis(centroids, order, axis=0)
    far = 2 * LARGEST if points.dtype == object else 4 * FITS
    every = np.arange(parts)
    right = np.stack([np.searchsorted(lists[:, j], points[:, j]) for j in every], axis=1)
    left = right - 1
    met = np.zeros((len(points), count), bool)
    best = np.full(len(points), np.iinfo(np.int64).max, np.int64).astype(points.dtype)
    if points.dtype == object:
        best[:] = parts * far * far
    number = np.full(len(points), count)
    rows = np.arange(len(points))
    while len(rows):
        own, l, r = points[rows], left[rows], right[rows]
        below = np.where(l >= 0, own - lists[np.maximum(l, 0), every], far)
        above = np.where(r < count, lists[np.minimum(r, count - 1), every] - own, far)
        frontier = np.minimum(below, above)
        on = ((frontier * frontier).sum(axis=1) <= best[rows]) & ~met[rows].all(axis=1)
        rows, l, r, down = rows[on], l[on], r[on], (below <= above)[on]
        fresh = np.zeros((len(rows), count), bool)
        fresh[np.arange(len(rows))[:, None], order[np.where(down, l, r), every]] = True
        at, who = np.nonzero(fresh & ~met[rows])
        met[rows] |= fresh
        at = rows[at]
        for a in range(0, len(at), BLOCK):
            i, c = at[a : a + BLOCK], who[a : a + BLOCK]
            gaps = points[i] - centroids[c]
            distance, before = (gaps * gaps).sum(axis=1), best[i]
            np.minimum.at(best, i, distance)
            number[i[best[i] < before]] = count
            equal = distance == best[i]
            np.minimum.at(number, i[equal], c[equal])
        left[rows] = l - down
        right[rows] = r + ~down
    return number, best


def cluster(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = 64, scale: int = 1024,
    count: int = 8, rounds: int = 10, seed: str = "3",
) -> tuple[DataFrame, np.ndarray]:
    """(key, cluster, distance) of each vector, and the final centroids by number.

    Vectors that are null, have another number of components than `parts`, or hold null or non-finite
    ones take no part; of the others each row takes part, repeated rows too. A component x counts as
    floor(scale * x), at most 2^58 either way. The first centroids are the `count` vectors with the
    smallest sha256 of `seed:key`, or all if there are fewer. Each round moves every centroid to the floor
    of its vectors' mean; one without vectors stays. A squared distance that does not fit 64 bits is null.
    Without vectors the result has no rows and no centroids.
    """
    spark = vectors.sparkSession
    bound_batches(vectors)
    rows = vectors.select(vectors[key].alias("key"), vectors[vector].cast("array<double>").alias("vector"))

    valid = F.col("vector").isNotNull() & (F.size("vector") == parts) & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    first = rows.where(valid).select("vector", F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256).alias("place"))
    first = first.orderBy(F.col("place").asc_nulls_last(), "vector").limit(count).collect()
    _, centroids = whole_vectors(pa.array([r.vector for r in first], pa.list_(pa.float64())), parts, scale)

    for _ in range(rounds if len(centroids) else 0):
        moved = _means(rows, centroids, scale)
        if np.array_equal(moved, centroids):
            break
        centroids = moved

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, points in _blocks(batches, parts, scale):
            number, distance = nearest(points, centroids)
            fits = [int(d) if d < 1 << 63 else None for d in distance] if distance.dtype == object else distance
            columns = [keys, pa.array(number, pa.int32()), pa.array(fits, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["key", "cluster", "distance"])

    kind = rows.schema["key"].dataType.simpleString()
    schema = f"key {kind}, cluster int, distance long"
    assigned = rows.mapInArrow(assign, schema) if len(centroids) else spark.createDataFrame([], schema)
    return materialize(spark, assigned, "clusters").withColumnRenamed("key", key), centroids


def _blocks(batches: Iterator[pa.RecordBatch], parts: int, scale: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            own = batch.slice(at, BLOCK)
            kept, points = whole_vectors(own.column("vector"), parts, scale)
            if len(points):
                yield own.column("key").filter(pa.array(kept)), points


def _means(rows: DataFrame, centroids: np.ndarray, scale: int) -> np.ndarray:
    """The floor of the mean of each centroid's vectors; Spark adds up one row for each centroid and part of a task."""
    count, parts = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros((count, parts), object), np.zeros(count, np.int64)
        for _, points in _blocks(batches, parts, scale):
            number, _ = nearest(points, centroids)
            large = np.abs(points).max() > FITS
            own = np.zeros((count, parts), object if large else np.int64)
            np.add.at(own, number, points)
            sums += own
            sizes += np.bincount(number, minlength=count)
        used = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(used, parts), pa.int32()), pa.array(np.tile(np.arange(parts), len(used)), pa.int32()),
            pa.array(np.repeat(sizes[used], parts), pa.int64()),
            pa.array([Decimal(int(s)) for s in sums[used].ravel()], pa.decimal128(38, 0)),
        ], ["cluster", "part", "size", "total"])

    sums = rows.mapInArrow(add, "cluster int, part int, size long, total decimal(38,0)")
    moved = centroids.copy()
    for r in sums.groupBy("cluster", "part").agg(F.sum("size").alias("size"), F.sum("total").alias("total")).collect():
        moved[r.cluster, r.part] = int(r.total) // r["size"]
    return moved


def centroid_digests(assigned: DataFrame, centroids: np.ndarray) -> DataFrame:
    """assigned with the summed distance of its cluster and of all, and a digest of its centroid.

    A sum that holds a null distance or does not fit 64 bits is null.
    """
    distance = F.col("distance").cast("decimal(38,0)")
    known = F.when(F.count("distance") == F.count(F.lit(1)), F.sum(distance))
    sums = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(known.alias("inertia")).collect()}
    fits = lambda total: int(total) if total is not None and total < 1 << 63 else None
    whole = fits(None if None in sums.values() else sum(sums.values()))
    digest = lambda c: hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest()
    told = [(c, fits(total), whole, digest(c)) for c, total in sums.items()]
    told = assigned.sparkSession.createDataFrame(told, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(told), "cluster").select(*assigned.columns, *told.columns[1:])
