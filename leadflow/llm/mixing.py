"""Mixing sources to target weights: blocks of a fixed length, drawn by source and by index.

The words of a source stand in one row, document after document, and are cut into blocks. Each output
shard draws how many blocks it takes from each source; the blocks that a source gives go through a
pseudorandom permutation of its indexes, again from the start once all are used.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflow.llm.arrow_text import bound_batches, release_memory, slices, text_bytes, word_hashes

#: Words per block.
BLOCK = 128
#: A source gives at most so many times its own words.
MOST_REPEATS = 3
#: Blocks per output shard, unless that makes over MOST_SHARDS shards.
SHARD_BLOCKS, MOST_SHARDS = 4096, 10_000
#: Documents laid out by one task.
SLICE_ROWS = 20_000


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def target_words(sizes: list[int], weights: list[float], most: float = MOST_REPEATS) -> list[float]:
    """Words wanted of each source: the sum of sizes shared by weight, none above `most` times its size.

    What a full source can't take is shared again by weight among the others.
    """
    targets, rest = [0.0] * len(sizes), float(sum(sizes))
    free = {k for k, (size, weight) in enumerate(zip(sizes, weights)) if size and weight > 0}
    while free:
        unit = rest / sum(weights[k] for k in free)
        full = {k for k in free if weights[k] * unit > most * sizes[k]}
        for k in full or free:
            targets[k] = float(most * sizes[k]) if full else weights[k] * unit
        if not full:
            break
        rest -= sum(targets[k] for k in full)
        free -= full
    return targets


def draw_shards(quotas: np.ndarray, seed: int) -> np.ndarray:
    """[shard, source]: blocks taken, by multinomial draws from what is left of the quotas, to the last."""
    total = int(quotas.sum())
    shards = min(MOST_SHARDS, -(-total // SHARD_BLOCKS))
    random, left = np.random.default_rng(seed), quotas.astype(np.int64).copy()
    drawn = np.zeros((shards, len(quotas)), np.int64)
    for k in range(shards):
        want = total * (k + 1) // shards - total * k // shards
        while want:
            take = np.minimum(random.multinomial(want, left / left.sum()), left)
            drawn[k] += take
            left -= take
            want -= int(take.sum())
    return drawn


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where a pseudorandom permutation of range(size), chosen by key, puts each index.

    Four Feistel rounds permute the next power of four; an index that lands beyond size goes again.
    """
    half = np.maximum(1, (np.ceil(np.log2(np.maximum(size, 2))) + 1) // 2).astype(np.uint64)
    mask, out, todo = (np.uint64(1) << half) - np.uint64(1), index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        left, right = out[todo] >> half[todo], out[todo] & mask[todo]
        for turn in range(4):
            mixed = (right + key[todo].astype(np.uint64) + np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask[todo])
        out[todo] = (left << half[todo]) | right
        todo = todo[out[todo] >= size[todo].astype(np.uint64)]
    return out.astype(np.int64)


def text_mark(text: str = "text"):
    """A number for a text."""
    return F.xxhash64(text)


def number_rows(docs: DataFrame, key: str = "doc_id", source: str = "source", mark: str = "mark", to: str = "row") -> DataFrame:
    """docs with a unique `to` that depends on what a row holds, never on where it is stored: its key, source, text mark, and which of equal rows it is."""
    same = [key, source, mark]
    return docs.withColumn(to, F.struct(*same, F.row_number().over(Window.partitionBy(*same).orderBy(mark)).alias("again")))


def mix(docs: DataFrame, weigh, row: str = "row", source: str = "source", size: str = "size", seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """The mixed blocks of documents, and the sources with their sizes and targets.

    docs needs a unique `row` that never changes (see `number_rows`), and its `size` in words. weigh(sources) gives a weight for each source, which come by code point, null last; their
    number must be one that a driver can list. The blocks have shard, slot (their place in all
    output), row, first (its first word taken, from 0) and words. Documents without words are in no
    block. The same rows and seed give the same blocks.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(row).alias("row"), F.col(source).alias("source"), F.col(size).alias("size"))
    known = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")).collect()
    known.sort(key=lambda r: (r.source is None, (r.source or "").encode()))
    sizes = [r["size"] for r in known]
    targets = target_words(sizes, weigh([r.source for r in known]))
    blocks = [-(-n // BLOCK) for n in sizes]
    quotas = np.array([min(MOST_REPEATS * b, round(b * t / n)) if n else 0 for b, n, t in zip(blocks, sizes, targets)], np.int64)
    about = "place int, source string, source_size long, target double, blocks long"
    sources = spark.createDataFrame([(k, r.source, sizes[k], targets[k], blocks[k]) for k, r in enumerate(known)], about)

    # Where each document begins in its source: after all earlier portions, and those before it in its own.
    portions = max(1, -(-sum(r.rows for r in known) // SLICE_ROWS))
    laid = rows.where("size > 0").join(F.broadcast(sources), rows.source.eqNullSafe(sources.source))
    laid = laid.select("place", "row", "size", F.pmod(F.xxhash64("row", F.lit(seed)), F.lit(portions)).alias("slice"))
    before = lambda keys, order: Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    sums = laid.groupBy("place", "slice").agg(F.sum("size").alias("n"))
    sums = sums.select("place", "slice", F.coalesce(F.sum("n").over(before(["place"], ["slice"])), F.lit(0)).alias("base"))
    own = F.coalesce(F.sum("size").over(before(["place", "slice"], ["row"])), F.lit(0))
    begins = laid.withColumn("own", own).join(sums, ["place", "slice"]).withColumn("begin", F.col("base") + F.col("own"))
    pieces = begins.select("place", "row", "size", "begin", F.explode(F.sequence(
        F.floor(F.col("begin") / BLOCK), F.floor((F.col("begin") + F.col("size") - 1) / BLOCK)
    )).alias("block"))
    first = F.greatest(F.col("block") * BLOCK - F.col("begin"), F.lit(0))
    last = F.least((F.col("block") + 1) * BLOCK - F.col("begin"), "size")
    pieces = pieces.select("place", "block", "row", first.alias("first"), (last - first).alias("words"))

    drawn = draw_shards(quotas, seed)
    until = np.cumsum(drawn, 0)
    shard, place = np.nonzero(drawn)
    ends = np.cumsum(drawn[shard, place])
    table = pd.DataFrame({
        "shard": shard, "place": place, "taken": drawn[shard, place], "from_slot": ends - drawn[shard, place],
        "from_draw": (until - drawn)[shard, place], "blocks": np.array(blocks, np.int64)[place],
    }).astype("int64")
    draws = spark.createDataFrame(table, "shard long, place long, taken long, from_slot long, from_draw long, blocks long")
    slots = draws.repartition(spark.sparkContext.defaultParallelism).select(
        "*", F.explode(F.sequence(F.lit(0), F.col("taken") - 1)).alias("k")
    )

    @F.pandas_udf("long")
    def shuffled(parts: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for index, count, key in parts:
            yield pd.Series(permuted(index.to_numpy(), count.to_numpy(), key.to_numpy()))

    # Each round over a source's blocks has a permutation of its own.
    draw = F.col("from_draw") + F.col("k")
    key = F.xxhash64(F.lit(seed), "place", F.floor(draw / F.col("blocks")))
    slots = slots.select(
        "shard", (F.col("from_slot") + F.col("k")).alias("slot"), "place", shuffled(draw % F.col("blocks"), "blocks", key).alias("block")
    )
    # Spark takes exploded rows for few and would broadcast them, though they grow with the input.
    return slots.join(pieces.hint("merge"), ["place", "block"]).select("shard", "slot", "row", "first", "words"), sources.drop("place", "blocks")


def taken_words(docs: DataFrame, blocks: DataFrame, row: str = "row") -> DataFrame:
    """docs with `taken`: the words of each that the mixed blocks hold, repeats counted."""
    sums = blocks.groupBy(F.col("row").alias(row)).agg(F.sum("words").alias("taken"))
    return docs.drop("taken").join(sums, row, "left").withColumn("taken", F.coalesce("taken", F.lit(0)))


def mixed_documents(docs: DataFrame, blocks: DataFrame, row: str = "row", text: str = "text") -> DataFrame:
    """docs as the mix takes them: one row for the words taken at least once, one for those taken twice, and so on.

    Documents of which nothing is taken go, others keep all columns. Words keep the white space
    after them, so a document taken whole keeps its text.
    """
    bound_batches(docs)
    times = blocks.groupBy("row", "first", "words").agg(F.count(F.lit(1)).alias("times"))
    cuts = times.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("first", "words", "times"))).alias("cuts"))
    cuts = cuts.withColumn("copy", F.explode(F.sequence(F.lit(1), F.array_max("cuts.times").cast("int"))))
    cuts = cuts.select(F.col("row").alias("cut_row"), F.filter("cuts", lambda c: c.times >= F.col("copy")).alias("cuts"))
    joined = docs.join(cuts, docs[row] == cuts.cut_row).drop("cut_row")
    schema = docs.schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                texts = [_cut(t, c) for t, c in zip(part.column(text), part.column("cuts").to_pylist())]
                columns = [pa.array(texts, pa.string()) if n == text else part.column(n) for n in schema.names]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)
        release_memory()

    return joined.mapInArrow(cut, schema)


def _cut(text: pa.Scalar, cuts: list[dict]) -> str:
    """The words of a text that cuts name, each with what follows it up to the next word."""
    data, starts = text_bytes(pa.array([text.as_py()], pa.string()))
    _, places = word_hashes(data, starts)
    edges = np.append(places, len(data))
    edges[0] = 0
    whole = data.tobytes()
    return b"".join(whole[edges[c["first"]] : edges[c["first"] + c["words"]]] for c in cuts).decode()
