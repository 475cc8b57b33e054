"""Texts of an Arrow column as flat numpy arrays: words, their hashes and per-text sums.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form feed and carriage
return. Work goes over the bytes of many texts at once, so no Python object is made per word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Bytes of text handled at once; a longer text still comes whole.
SLICE_BYTES = 1 << 20

#: Data that Spark hands to a Python worker at once, unless the session sets it. Spark's own default
#: is a number of rows, and ten thousand texts can be of any size.
BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "8m"

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Random numbers by (place in the word modulo 64, byte); a word's hash sums them.
_TABLE = np.random.default_rng(64).integers(1, 2**63, 64 * 256, dtype=np.uint64)


def add_columns(df: DataFrame, text: str, ddl: str, compute: Callable[[pa.Array], list]) -> DataFrame:
    """df and the columns `ddl` that compute(texts) returns as Arrow arrays or lists.

    Null texts arrive as null. A column of df with the name of a new one is replaced.
    """
    bound_batches(df)
    new = StructType.fromDDL(ddl)
    taken = {f.name.lower() for f in new}
    kept = [f for f in df.schema if f.name.lower() not in taken]
    keep = [f.name for f in kept]
    source = df.withColumn("__text", df[text]) if text.lower() in taken else df
    text = "__text" if text.lower() in taken else text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                columns = [part.column(name) for name in keep]
                made = [x if isinstance(x, pa.Array) else pa.array(x) for x in compute(part.column(text))]
                yield pa.RecordBatch.from_arrays(columns + made, names=keep + new.fieldNames())
        release_memory()

    return source.select(*dict.fromkeys([*keep, text])).mapInArrow(run, StructType(kept + list(new)))


def bound_batches(df: DataFrame) -> None:
    """Has the session of df send texts to Python in batches of BATCH_BYTES, unless it sets another size."""
    conf = df.sparkSession.conf
    if BATCH_SETTING not in conf.getAll:
        conf.set(BATCH_SETTING, BATCH_BYTES)


def release_memory() -> None:
    """Gives freed memory back to the system, which an idle Python worker would keep from its executor."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # the GNU C library only
        trim(0)


def slices(batch: pa.RecordBatch, text: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with about `size` bytes of text each, one row at least."""
    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch.column(text)), 0), np.int64))
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + size, "right")))
        yield batch.slice(at, to - at)
        at = to


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes in a row, and where each text starts, with the end; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def per_text(marks: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of marks between each two starts."""
    sums = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
    return sums[starts[1:]] - sums[starts[:-1]]


def word_hashes(data: np.ndarray, starts: np.ndarray, size: int = SLICE_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash of each word in order, and the place of its first byte."""
    hashes, places, at = [], [], 0
    while at < len(data):
        to = at + size
        while to < len(data) and not SPACE[data[to]]:
            to += 1
        part = data[at:to]
        word = ~SPACE[part]
        first = word.copy()
        first[1:] &= ~word[:-1]
        own = starts[np.searchsorted(starts, at) : np.searchsorted(starts, min(to, len(data)))] - at
        first[own] = word[own]
        if len(begins := np.flatnonzero(first)):
            place = np.arange(begins[0], len(part)) - np.repeat(begins, np.diff(np.append(begins, len(part))))
            part, word = part[begins[0] :], word[begins[0] :]
            values = _TABLE[((place & 63) << 8) + part] * word
            if (far := np.flatnonzero((place > 63) & word)).size:
                values[far] *= (2 * (place[far] >> 6) + 1).astype(np.uint64)
            hashes.append(mix(np.add.reduceat(values, begins - begins[0])))
            places.append(begins + at)
        at = to
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(hashes), np.concatenate(places)


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all others."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def word_starts(places: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each text, the number of its first word, with the end; places are those of the words."""
    return np.searchsorted(places, starts)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each `size` words in a row; windows may cross from a text to the next."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    last = len(hashes) - size + 1
    total = hashes[:last].copy()
    for k in range(1, size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + last]
    return mix(total)
