"""Nearest vectors by cosine: cross-polytope hashing finds candidates, exact cosines rank them.

A pseudo-rotation (random signs and a fast Hadamard transform, three times) turns a unit vector; its
bucket is the signed axis it then points to most. Each table has a rotation of its own. As rows grow, a
second, smaller polytope splits the buckets, so that they keep their size; queries also look into the
next best buckets of each table, into more of them the more there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.session import checkpoint_root

#: Tables, and buckets that a query visits in each at least.
TABLES, PROBES = 12, 24
#: Rows wanted per bucket; and rows of one bucket that a task compares at once.
BUCKET_ROWS, BLOCK_ROWS = 64, 4096
#: Up to so many vectors of a length form a single bucket, so that each meets all others.
FEW_ROWS = 256
#: Hashed rows that one task holds at once, and rows that it hashes at once.
PART_ROWS, HASH_ROWS = 100_000, 1024


def rotated(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Unit rows after three rounds of sign flips and a Hadamard transform; columns: a power of two."""
    out = vectors
    for sign in signs:
        out, step = out * sign, 1
        while step < out.shape[1]:
            pairs = out.reshape(len(out), -1, 2, step)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(out), -1)
            step *= 2
    return out / np.sqrt(float(out.shape[1])) ** len(signs)


def axes(turned: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """For each row its `count` best signed axes (axis, or axis plus width if negative), and their lengths."""
    both = np.concatenate([turned, -turned], 1)
    best = np.argsort(-both, 1, kind="stable")[:, :count]
    return best, np.take_along_axis(both, best, 1)


def buckets(vectors: np.ndarray, table: int, second: int, probes: int) -> np.ndarray:
    """[row, probe]: bucket numbers in a table, likeliest first; `second` axes split each bucket."""
    width = _width(vectors.shape[1])
    padded = np.zeros((len(vectors), width))
    padded[:, : vectors.shape[1]] = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    random = np.random.default_rng([table, width])
    flips = random.choice([-1.0, 1.0], (2, 3, width))
    first, length = axes(rotated(padded, flips[0]), min(probes, 2 * width))
    if not second:
        return first
    other, more = axes(rotated(padded, flips[1])[:, :second], min(probes, 2 * second))
    # A pair of places i and j, from 1, has i * j - 1 others before it that are worth no less.
    i, j = np.nonzero(np.outer(np.arange(first.shape[1]) + 1, np.arange(other.shape[1]) + 1) <= probes)
    worth, number = length[:, i] + more[:, j], first[:, i] * 2 * second + other[:, j]
    return np.take_along_axis(number, np.argsort(-worth, 1, kind="stable")[:, :probes], 1)


def second_axes(rows: int, width: int) -> int:
    """Axes of the second polytope that bring buckets to about BUCKET_ROWS rows; 0 if one polytope does."""
    wanted, axes_ = rows / BUCKET_ROWS / (2 * width), 0
    while 2 * max(1, axes_) < wanted and axes_ < width:
        axes_ = max(1, 2 * axes_)
    return axes_


def visits(rows: int, width: int) -> int:
    """Buckets that a query visits in each table: they grow as the root of all buckets, which keeps true neighbours in reach."""
    return max(PROBES, round(0.75 * (2 * width * max(1, 2 * second_axes(rows, width))) ** 0.5))


def nearest(vectors: DataFrame, asks, k: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """query_id, rank, key and score: the k nearest found for each row that asks(key) chooses.

    The score is the cosine in double precision; ties go to the smaller key. A row is no neighbour of
    its own key. Null, empty and zero vectors, those with null or non-finite parts, and rows without a
    key take no part; vectors only meet others of their length. Equal vectors are searched as one.
    """
    checkpoint_root(vectors.sparkSession)
    value = F.col(vector).cast("array<double>")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = vectors.select(F.col(key).alias("id"), value.alias("v")).where(F.col("id").isNotNull() & F.forall("v", finite))
    rows = rows.where(F.exists("v", lambda x: x != 0)).distinct()
    # Of equal vectors, the smallest k + 1 keys are all that can be among the k nearest.
    order = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    few = rows.withColumn("n", order).where(F.col("n") <= k + 1)
    same = few.groupBy("v").agg(F.min("id").alias("class"), F.sort_array(F.collect_list("id")).alias("ids"))
    same = same.checkpoint()
    asked = rows.where(asks(F.col("id"))).join(same.select("v", "class"), "v").select(F.col("id").alias("query_id"), "class", "v")
    counts = {r.dim: r["count"] for r in same.groupBy(F.size("v").alias("dim")).count().collect()}  # a row for each length
    count, longest = sum(counts.values()), max(counts, default=1)
    asking = asked.select("class").distinct().checkpoint()
    parts = max(1, -(-TABLES * (count + asking.count() * visits(count, _width(longest))) // PART_ROWS))

    index = _hashed(same.select("class", "v"), counts, False)
    queries = _hashed(same.join(asking, "class", "left_semi").select("class", "v"), counts, True)
    sizes = index.groupBy("dim", "bucket").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks")).where("blocks > 1")
    blocks = F.coalesce("blocks", F.lit(1))
    index = index.join(sizes, ["dim", "bucket"], "left").withColumn("block", F.pmod(F.xxhash64("class"), blocks))
    queries = queries.join(sizes, ["dim", "bucket"], "left").withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1)))
    part = F.pmod(F.xxhash64("bucket", F.col("block").cast("long")), F.lit(parts)).alias("part")
    side = lambda df: df.select("dim", part, F.xxhash64("bucket", F.col("block").cast("long")).alias("place"), "class", "v").groupBy("dim", "part")

    def compare(asking: pa.Table, held: pa.Table) -> pa.Table:
        return _compare(asking, held, k + 4)

    met = side(queries).cogroup(side(index)).applyInArrow(compare, "class long, near long").distinct()
    near = met.join(same.select(F.col("class").alias("near"), F.col("v").alias("w"), "ids"), "near")
    near = near.join(asked, "class").select("query_id", "v", "w", F.explode("ids").alias("id")).where("query_id <> id")
    dot = lambda a, b: F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    near = near.select("query_id", "id", (dot("v", "w") / F.sqrt(dot("v", "v")) / F.sqrt(dot("w", "w"))).alias("score")).distinct()
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return near.withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")


def _matrix(column: pa.ChunkedArray | pa.Array, rows: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten()).reshape(rows, -1)


def _width(size: int) -> int:
    """The power of two, from 2, that holds `size` columns."""
    return 1 << max(1, size - 1).bit_length()


def _hashed(vectors: DataFrame, counts: dict[int, int], asking: bool) -> DataFrame:
    """(class, v) once for each table and bucket, its own or all to visit, with the length of the vector.

    counts has the number of vectors of each length.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.asarray(batch.column("dim"))
            for size in np.unique(sizes).tolist():
                every = batch.filter(pa.array(sizes == size))
                rows = counts[size]
                second, probes = second_axes(rows, _width(size)), visits(rows, _width(size)) if asking else 1
                for at in range(0, every.num_rows, HASH_ROWS):
                    own = every.slice(at, HASH_ROWS)
                    matrix = _matrix(own.column("v"), own.num_rows)
                    tables = range(TABLES if rows > FEW_ROWS else 0)
                    found = np.concatenate([(t << 40) + buckets(matrix, t, second, probes) for t in tables] or [np.zeros((len(matrix), 1))], 1)
                    lists = pa.array(list(found.astype(np.int64)), pa.list_(pa.int64()))
                    yield pa.RecordBatch.from_arrays([*own.columns, lists], names=["class", "v", "dim", "buckets"])

    sized = vectors.select(F.col("class").cast("long").alias("class"), "v", F.size("v").alias("dim"))
    out = sized.mapInArrow(run, "class long, v array<double>, dim int, buckets array<long>")
    return out.select("class", "v", "dim", F.explode("buckets").alias("bucket"))


def _compare(asking: pa.Table, held: pa.Table, most: int) -> pa.Table:
    """For each asking row, the `most` nearest held rows at the same place."""
    found: list[tuple[np.ndarray, np.ndarray]] = []
    if asking.num_rows and held.num_rows:
        unit = lambda m: m / np.linalg.norm(m, axis=1, keepdims=True)
        held = held.sort_by("place")
        places, classes = np.asarray(held["place"]), np.asarray(held["class"])
        vectors = unit(_matrix(held["v"], held.num_rows))
        asking = asking.sort_by("place")
        wanted, own = np.asarray(asking["place"]), np.asarray(asking["class"])
        seeking = unit(_matrix(asking["v"], asking.num_rows))
        begins = np.flatnonzero(np.append(True, wanted[1:] != wanted[:-1]))
        for a, b in zip(begins.tolist(), np.append(begins[1:], len(wanted)).tolist()):
            low, high = np.searchsorted(places, wanted[a]), np.searchsorted(places, wanted[a], "right")
            for at in range(a, b if high > low else a, 1024):
                to = min(b, at + 1024)
                near = -np.round(seeking[at:to] @ vectors[low:high].T, 12)
                take = np.argsort(near, 1, kind="stable")[:, :most] if high - low > most else np.tile(np.arange(high - low), (to - at, 1))
                found.append((np.repeat(own[at:to], take.shape[1]), classes[low:high][take].ravel()))
    join = lambda k: np.concatenate([f[k] for f in found] or [np.zeros(0, np.int64)])
    return pa.table({"class": join(0), "near": join(1)})
